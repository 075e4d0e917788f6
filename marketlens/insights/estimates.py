"""Approximate aggregations with guaranteed error bounds, computed from fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import DELIVERED, PURCHASED
from marketlens.functions.columns import or_default
from marketlens.functions.times import elapsed_days
from marketlens.operators.joins import join_parent
from marketlens.plans.views import (
    filter_commercial,
    commercial_order_ids,
    customer_orders,
)
from marketlens.sources.schemas import ITEMS
from marketlens.sources.tables import Marketplace

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch with k counters overcounts by at most _SKETCH_ERROR * total / k.
_SKETCH_ERROR = 3.5
# Pre-merge sketches in this many groups, so no single task receives one from every partition.
_MERGE_GROUPS = 256


def delivery_percentiles(market: Marketplace, rank_error: float = 0.0002) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per state, and overall under a null state.

    Each estimate is an observed value whose rank error is at most ``rank_error`` times the group
    size.
    """
    deliveries = filter_commercial(customer_orders(market)).select(
        or_default("customer_state", "").alias("state"),
        elapsed_days(PURCHASED, DELIVERED).alias("days"),
    )
    estimates = F.percentile_approx(
        "days", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        deliveries.dropna()
        .rollup("state")
        .agg(
            F.count("*").alias("orders"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def best_selling_products(
    market: Marketplace, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find every product with at least ``share`` of all units sold, without shuffling by product.

    Estimates never undercount, and overcount by at most ``error`` times the total units. Products
    within that margin below the threshold may be included as false positives.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    num_counters = F.lit(math.ceil(max(_SKETCH_ERROR / error, 1 / (share - error))))
    top_k = F.lit(math.ceil(1 / (share - error)))

    items = market[ITEMS].filter(F.col("product_id").isNotNull())
    partial_sketches = (
        join_parent(items, commercial_order_ids(market), "order_id")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "product_id", num_counters
            ).alias("sketch"),
            F.count("*").alias("units"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("units").alias("total_units"),
    )
    top_products = F.call_function("approx_top_k_estimate", "sketch", top_k)
    return merged_sketch.select(
        F.inline(top_products).alias("product_id", "estimated_units"), "total_units"
    ).filter(F.col("estimated_units") / F.col("total_units") >= share)
