"""Approximate distinct buyer counts for any month range, from stored HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.business import PERSON
from marketlens.sources.releases import Releases

DATASET = "buyer_sketches"
# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
PRECISION = 14


def store_buyer_sketches(orders: DataFrame, sketch_dir: str) -> None:
    """Publish the order count and an HLL sketch of buyers for each month and state."""
    # Hash IDs first, because the sketch would skip the empty ID shared by unidentified buyers.
    sketches = orders.groupBy("state", "month").agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg(F.xxhash64(PERSON), PRECISION).alias("buyers"),
    )
    with Releases(orders.sparkSession, sketch_dir).publish() as release:
        release.write(DATASET, sketches)


def buyers_by_range(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Return order counts and estimated distinct buyers per state and month range.

    A null state means all states. Ranges without orders are omitted.

    Only the stored aggregates are read. Sketches are merged cumulatively, one month at a time, so
    the cost depends on the number of months rather than the number of orders.
    """
    state_sketches = Releases(spark, sketch_dir).current().read(DATASET)
    all_state_totals = state_sketches.groupBy("month").agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("buyers").alias("buyers")
    )
    months = state_sketches.agg(F.sort_array(F.collect_set("month"))).scalar()
    next_month = F.lead("month").over(Window.partitionBy("state").orderBy("month"))
    sketches = state_sketches.unionByName(
        all_state_totals, allowMissingColumns=True
    ).withColumns({"next_month": next_month, "months": months})

    start_months = F.filter("months", lambda month: month <= F.col("month"))
    cumulative_window = Window.partitionBy("state", "month_from").orderBy("month")
    running_totals = sketches.withColumn(
        "month_from", F.explode(start_months)
    ).withColumns(
        {
            "orders": F.sum("orders").over(cumulative_window),
            "buyers": F.hll_sketch_estimate(
                F.hll_union_agg("buyers").over(cumulative_window)
            ),
        }
    )
    # Forward-fill the totals until the state's next month with orders.
    end_months = F.filter(
        "months",
        lambda month: (month >= F.col("month"))
        & (F.col("next_month").isNull() | (month < F.col("next_month"))),
    )
    return running_totals.select(
        "state",
        "month_from",
        F.explode(end_months).alias("month_to"),
        "orders",
        F.least("buyers", "orders").alias("customers"),
    )
