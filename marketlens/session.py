"""Spark configuration for the library's query plans, and concurrent job submission."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Settings that can be changed on a running session. None of them affects query results.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows that share a key compress unusually well,
    # so use a lower skew factor than Spark's default.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Small partitions keep all cores busy in local mode. On a cluster they would only add small files.
SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Settings that only take effect when the application starts.
STARTUP_DEFAULTS = {
    # Above 2,000 partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The reports share most of their stages, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "marketlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults.

    ``settings``, ``spark-submit`` options and ``spark-defaults.conf`` all override these defaults.
    """
    user_conf = SparkConf().setAll(list((settings or {}).items()))
    # The spark-submit configuration can only be read once the JVM has started.
    SparkContext._ensure_initialized(conf=user_conf)
    conf = SparkConf().setAll(user_conf.getAll())
    for name, value in STARTUP_DEFAULTS.items():
        conf.setIfMissing(name, value)
    spark = SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
    apply_defaults(spark)
    if is_single_machine(spark):
        # With the default 200 partitions, a stream would open 200 state stores per micro-batch.
        apply_defaults(
            spark, {_SHUFFLE_PARTITIONS: str(2 * spark.sparkContext.defaultParallelism)}
        )
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> None:
    """Apply ``defaults``, or the library's if omitted, to runtime settings that are not yet set."""
    if defaults is None:
        defaults = RUNTIME_DEFAULTS | (
            SINGLE_MACHINE_DEFAULTS if is_single_machine(spark) else {}
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that small jobs do not leave executors idle.

    Fails fast: the first error cancels the other actions and is re-raised, so a bad value in one
    table is reported without waiting hours for the rest to finish.
    """
    sc = spark.sparkContext
    tag = f"marketlens-{uuid.uuid4().hex}"

    def run_tagged(item: Item) -> Result:
        sc.addJobTag(tag)
        return action(item)

    with ThreadPoolExecutor(threads) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(run_tagged), item)
            for item in items
        }
        try:
            for future in as_completed(futures.values()):
                future.result()
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            # Cancel repeatedly, since an action that is between jobs would miss a single attempt.
            while running := [
                future for future in futures.values() if not future.done()
            ]:
                sc.cancelJobsWithTag(tag)
                wait(running, timeout=1)
    return {item: future.result() for item, future in futures.items()}
