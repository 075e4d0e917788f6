"""Check that queries that truncate lineage or assign row numbers recover from lost shuffle output."""

import threading
from contextlib import contextmanager

import pytest

from marketlens.catalog import QUERIES
from tests.support import assert_same_rows, run_sql_definition, settings

# Spark aborts a stage after four consecutive failed attempts.
EXECUTOR_LOSSES = 3
SHUFFLE_HEAVY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffle_output(spark, every_seconds=0.7):
    """Simulate executor loss by periodically unregistering all shuffle map output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(EXECUTOR_LOSSES):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name", ["encode_order_facts", "product_abc_classes", "linked_customer_groups"]
)
def test_recomputed_stages_produce_same_rows(spark, small_dir, name):
    expected = run_sql_definition(name, small_dir)
    with settings(spark, SHUFFLE_HEAVY_CONF), losing_shuffle_output(spark):
        assert_same_rows(QUERIES[name](spark, small_dir), expected)
