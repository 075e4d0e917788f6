"""Entry points for running the batch jobs on a directory of Parquet tables.

If ``output_dir`` is omitted, jobs write to shared, session-scoped scratch storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs import new_orders, quarantine, report_suite
from marketlens.jobs.order_history import OrderHistory
from marketlens.sources.schemas import CUSTOMERS, ORDER_UPDATES, ORDERS
from marketlens.sources.scratch import create_scratch_dir
from marketlens.sources.tables import Marketplace


def run_report_suite(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six quality checks and seventeen reports, and return their row counts.

    All outputs are computed from the same snapshot of the tables and published together, so their
    figures are consistent.
    """
    market = Marketplace.read(spark, tables_dir)
    return report_suite.run_reports(
        spark, market, output_dir or create_scratch_dir(spark)
    )


def quarantine_invalid_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid rows separately, and list the invalid ones.

    A row is quarantined if it fails a value check or references a missing or quarantined parent.
    The remaining rows pass a strict load, and no data is lost.
    """
    market = Marketplace.read(spark, tables_dir)
    return quarantine.quarantine_invalid_rows(
        spark, market, output_dir or create_scratch_dir(spark)
    )


def order_version_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge order updates into the SCD Type 2 history and return all versions of each order.

    Each version has a validity interval, which allows point-in-time reporting. Late-arriving
    versions are inserted in chronological order, and no-op updates do not start a new interval.
    """
    market = Marketplace.read(spark, tables_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    history = OrderHistory(spark, f"{output_dir}/history").initialise(market[ORDERS])
    history.apply(market.delivered(ORDER_UPDATES))
    return history.read()
