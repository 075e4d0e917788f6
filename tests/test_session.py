"""Tests for default session configuration and concurrent job execution."""

import time

import pytest
from pyspark.sql import functions as F

from marketlens.session import apply_defaults, run_concurrently
from marketlens.streaming.feeds import prepare_session
from tests.support import settings


def test_defaults_do_not_override_user_config(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {conf_key: "false"}):
        apply_defaults(spark)
        assert spark.conf.get(conf_key) == "false"


def test_advisory_partition_size_is_set_only_in_local_mode(spark, monkeypatch):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    local_session = spark.newSession()
    cluster_session = spark.newSession()
    apply_defaults(local_session)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    apply_defaults(cluster_session)
    assert (
        local_session.conf.get(conf_key, None),
        cluster_session.conf.get(conf_key, None),
    ) == ("8m", None)


def test_rocksdb_only_config_is_skipped_for_other_state_stores(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    )
    prepare_session(session)
    assert session.conf.get("spark.sql.streaming.join.stateFormatVersion", None) is None


def test_concurrent_results_preserve_input_order(spark):
    counts = run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2], threads=2
    )
    assert list(counts.items()) == [(3, 3), (1, 1), (2, 2)]


def test_first_failure_cancels_remaining_jobs(spark):
    def run_job(name):
        if name == "failing":
            time.sleep(1)
            raise ValueError("the first failure")
        # This job runs for many minutes unless it is cancelled.
        spark.range(10**12).agg(F.max(F.xxhash64("id"))).collect()

    start_time = time.monotonic()
    with pytest.raises(ValueError, match="the first failure"):
        run_concurrently(
            spark, run_job, ["running", "failing", "waiting", "last"], threads=2
        )
    assert time.monotonic() - start_time < 60
    assert spark.range(3).count() == 3
