"""Stream-stream join of negative reviews to orders that were delivered late."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.business import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    is_delayed,
    is_negative,
)
from marketlens.functions.times import whole_days
from marketlens.session import shuffle_partitions
from marketlens.sources.folders import Folder
from marketlens.sources.schemas import (
    BIGINT,
    INTEGER,
    ORDERS,
    REVIEWS,
    TEXT,
    TIME,
    schema_of,
)
from marketlens.streaming.feeds import start

COMPLAINTS_SCHEMA = schema_of(
    review_id=TEXT,
    order_id=TEXT,
    review_score=INTEGER,
    answered_at=TIME,
    days_late=BIGINT,
)
MIN_SALT_BUCKETS = 8
_SALT_BUCKETS_FILE_PREFIX = "_lanes-"


def match_complaints(
    orders: DataFrame,
    reviews: DataFrame,
    within_days: int = 90,
    lanes: int = MIN_SALT_BUCKETS,
) -> DataFrame:
    """Return negative reviews of late orders answered at most ``within_days`` after purchase.

    Supports streaming and batch inputs. Both sides are filtered before any stateful operator.
    Stream-stream join state cannot be rebalanced, so the join is salted: an order's reviews are
    hashed into ``lanes`` salt buckets and the order is replicated to every bucket. ``lanes`` must
    not change when a job resumes from its checkpoint.
    """
    late_orders = (
        orders.filter(is_delayed() & F.col(PURCHASED).isNotNull())
        .select(
            "order_id", PURCHASED, whole_days(ESTIMATED, DELIVERED).alias("days_late")
        )
        .transform(_deduplicate, ORDERS.key)
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    )
    answered_at = F.col("review_answer_timestamp")
    negative_reviews = (
        reviews.filter(is_negative("review_score") & answered_at.isNotNull())
        .select(
            "review_id", "order_id", "review_score", answered_at.alias("answered_at")
        )
        .transform(_deduplicate, REVIEWS.key)
        .withColumn("lane", F.pmod(F.hash("review_id"), F.lit(lanes)))
    )
    deadline = F.col(PURCHASED) + F.lit(timedelta(days=within_days))
    return (
        negative_reviews.join(late_orders, ["order_id", "lane"])
        .filter(F.col("answered_at").between(F.col(PURCHASED), deadline))
        .select(COMPLAINTS_SCHEMA.fieldNames())
    )


def report_complaints(
    orders: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    within_days: int = 90,
    lanes: int | None = None,
) -> StreamingQuery:
    """Start appending :func:`match_complaints` results to an exactly-once Parquet file sink.

    The salt bucket count (``lanes``) is saved next to the checkpoint on the first run and reused.
    """
    lanes = _resolve_salt_buckets(orders.sparkSession, output_dir, lanes)
    writer = match_complaints(orders, reviews, within_days, lanes).writeStream.format(
        "parquet"
    )
    return start(
        writer.option("path", _table_path(output_dir)), output_dir, trigger_interval
    )


def read_complaints(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all complaints written so far."""
    return spark.read.schema(COMPLAINTS_SCHEMA).parquet(_table_path(output_dir))


def _resolve_salt_buckets(
    spark: SparkSession, output_dir: str, requested_buckets: int | None
) -> int:
    """Return the job's salt bucket count, choosing and persisting it on the first run.

    Salting spreads a hot order's reviews but replicates every order, so the default scales with
    the square root of the shuffle partition count.
    """
    folder = Folder(spark, output_dir)
    for name in folder.names(f"{_SALT_BUCKETS_FILE_PREFIX}*"):
        stored_buckets = int(name.removeprefix(_SALT_BUCKETS_FILE_PREFIX))
        if requested_buckets not in (None, stored_buckets):
            raise ValueError(
                f"the job in {output_dir} was started with {stored_buckets} lanes"
            )
        return stored_buckets
    if requested_buckets is not None and requested_buckets < 1:
        raise ValueError("there must be at least one lane")
    num_buckets = requested_buckets or max(
        MIN_SALT_BUCKETS, 2 * math.isqrt(shuffle_partitions(spark))
    )
    folder.create(f"{_SALT_BUCKETS_FILE_PREFIX}{num_buckets}", b"")
    return num_buckets


def _deduplicate(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Deduplicate per input partition, then globally, to avoid skew from heavily repeated keys."""
    partially_deduplicated = rows.withColumn(
        "origin", F.spark_partition_id()
    ).dropDuplicates([*key, "origin"])
    return partially_deduplicated.drop("origin").dropDuplicates(list(key))


def _table_path(output_dir: str) -> str:
    return f"{output_dir}/complaints.parquet"
