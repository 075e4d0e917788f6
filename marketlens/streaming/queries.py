"""Streaming jobs over a directory of Parquet tables: process available data and return the result.

Rerunning a job with the same ``output_dir`` processes only new files. If ``every`` is set, the job
keeps polling until it is stopped. If ``output_dir`` is omitted, it writes to a shared scratch
directory that lasts for the lifetime of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from marketlens.sources.releases import Releases
from marketlens.sources.schemas import CUSTOMERS, ITEMS, ORDER_UPDATES, ORDERS, REVIEWS
from marketlens.sources.scratch import create_scratch_dir
from marketlens.sources.tables import Marketplace
from marketlens.streaming import (
    category_revenue,
    complaints,
    delivery,
    order_checks,
    review_windows,
)
from marketlens.streaming.feeds import read_feed


def stream_order_checks(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return the order feed's accepted, rejected and violation counts per arrival date.

    Validates the stream against the constraints for new orders, and writes accepted and rejected
    rows to separate datasets.
    """
    market = Marketplace.read(spark, tables_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    updates = read_feed(spark, tables_dir, ORDER_UPDATES)
    query = order_checks.check_orders(
        updates, market.delivered(CUSTOMERS), output_dir, every
    )
    query.awaitTermination()
    return _read_current_dataset(spark, output_dir, order_checks.DAILY_FINDINGS)


def stream_category_revenue(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return units and revenue per month and category.

    Aggregates the item stream into running totals that match the item-level reports. Duplicate
    items are dropped no matter how late they arrive.
    """
    market = Marketplace.read(spark, tables_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    items = read_feed(spark, tables_dir, ITEMS)
    category_revenue.track_category_revenue(
        items, market, output_dir, every
    ).awaitTermination()
    return _read_current_dataset(spark, output_dir, category_revenue.CATEGORY_REVENUE)


def stream_late_delivery_complaints(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    lanes: int | None = None,
) -> DataFrame:
    """Return all negative reviews of late deliveries.

    Joins the order and review streams and writes each match as soon as both sides arrive, so that
    support can follow up. The review must be answered within 90 days of the purchase. Each order's
    reviews are distributed across ``lanes`` tasks. The default scales with cluster size, and the
    value is fixed once the stream has started.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    orders, reviews = (
        read_feed(spark, tables_dir, table) for table in (ORDERS, REVIEWS)
    )
    complaints.report_complaints(
        orders, reviews, output_dir, every, lanes=lanes
    ).awaitTermination()
    return complaints.read_complaints(spark, output_dir)


def stream_review_score_windows(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return the average score and negative review rate for each seven-day sliding window.

    Uses the review's answer timestamp as event time. A late-arriving review updates every window
    that contains it.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    reviews = read_feed(spark, tables_dir, REVIEWS)
    review_windows.track_review_scores(reviews, output_dir, every).awaitTermination()
    return _read_current_dataset(spark, output_dir, review_windows.SCORE_WINDOWS)


def _read_current_dataset(
    spark: SparkSession, output_dir: str, dataset: str
) -> DataFrame:
    return Releases(spark, output_dir).current().read(dataset)
