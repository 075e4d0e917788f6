"""Shared streaming utilities: file sources, deduplication and exactly-once output."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.operators.counting import add_totals
from marketlens.session import apply_defaults
from marketlens.sources.folders import Folder
from marketlens.sources.releases import Release, Releases
from marketlens.sources.schemas import Table
from marketlens.sources.scratch import staging

log = logging.getLogger(__name__)

# Tens of millions of rows, few enough for a fixed-size filter to still prune the static tables.
MAX_BYTES_PER_BATCH = 1 << 30

# State retains every key ever seen, so use a disk-backed state store.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_DEFAULTS = {
    # Upload only the state changes from each batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric requires an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one RocksDB instance per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def prepare_session(spark: SparkSession) -> None:
    """Apply streaming defaults to unset configs. Call directly if not using :func:`read_feed`."""
    apply_defaults(spark)
    apply_defaults(spark, {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER})
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY) == _ROCKSDB_PROVIDER:
        apply_defaults(spark, _ROCKSDB_DEFAULTS)


def read_feed(
    spark: SparkSession,
    tables_dir: str,
    table: Table,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table's Parquet files as they arrive, up to about ``max_bytes`` per micro-batch."""
    if not Folder(spark, tables_dir).has(f"{table.name}.parquet"):
        raise FileNotFoundError(
            f"there is no {table.name}.parquet to stream in {tables_dir}"
        )
    prepare_session(spark)
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", max_bytes
    )
    # Use a glob so that the path matches either a directory or a single file.
    return reader.parquet(f"{tables_dir}/{{{table.name}.parquet}}")


def deduplicate_feed(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row only in the micro-batch where it first arrives.

    ``dropDuplicates`` would send all duplicates of a row to the same task, whereas an aggregation
    combines them before the shuffle. The aggregation runs in update mode and re-emits a row when a
    duplicate arrives; those rows are filtered out because their first and last batch times differ.
    """
    batch_times_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last"))
    )
    return batch_times_df.filter(F.col("_first") == F.col("_last")).select(
        stream_df.columns
    )


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as '1 minute', or ``availableNow`` if unset.

    The checkpoint is stored inside the output directory, so the two stay in sync and restarting
    with the same directory resumes the query.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class BatchOutput:
    """The release being written by the current batch and the one published by the previous."""

    release: Release
    previous: Release | None

    def add_to(
        self, dataset: str, increments: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Add this batch's increments to the previous running totals and write the result."""
        if self.previous is not None:
            increments = add_totals(
                self.previous.read(dataset, increments.schema), increments, key_columns
            )
        return self.release.write(dataset, increments)


def publish_batches(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, BatchOutput], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass each batch of new, distinct rows to ``write_batch`` and publish its output exactly once.

    Each batch is staged first, so the stateful operator runs only once and the remaining work runs
    in a non-streaming session, where adaptive query execution can handle skewed keys.
    """
    spark = stream_df.sparkSession
    releases = Releases(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(spark) as staging_area:
            # A replayed batch must be consumed to restore its state, even if already published.
            staged_df = staging_area.keep(batch_df)
            previous_release = releases.latest()
            last_published_id = (
                -1 if previous_release is None else int(previous_release.label)
            )
            if batch_id == last_published_id:
                log.info(
                    "batch %d of %s was published before a stop", batch_id, output_dir
                )
            elif batch_id == last_published_id + 1:
                with releases.publish(str(batch_id)) as release:
                    write_batch(staged_df, BatchOutput(release, previous_release))
            else:
                raise RuntimeError(
                    f"batch {batch_id} does not follow the newest release in {output_dir}; "
                    "that release or the job's progress is gone, so start again in a new folder"
                )

    writer = (
        deduplicate_feed(stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return start(writer, output_dir, trigger_interval)
