"""Point-in-time seller metrics as of each purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import DELIVERED, PURCHASED, is_delayed
from marketlens.functions.columns import null_as_false
from marketlens.functions.numbers import average_per
from marketlens.operators.counting import union_all
from marketlens.operators.joins import join_parent
from marketlens.operators.ordering import with_running_totals
from marketlens.sources.schemas import ITEMS, ORDERS, REVIEWS
from marketlens.sources.scratch import materialize_table
from marketlens.sources.tables import Marketplace

_ANSWERED = "review_answer_timestamp"
_COUNTER_COLUMNS = ("orders", "deliveries", "delayed", "reviews", "points")


def seller_record_at_purchase(market: Marketplace) -> DataFrame:
    """Return the seller's order, delivery and review metrics known strictly before each purchase.

    The result has one row per order and seller, excluding orders without a purchase time.

    Self-joining each sale to the seller's earlier sales would be quadratic. Instead, every
    purchase, delivery and review becomes an event, timestamped no earlier than its order's
    purchase, and the metrics are distributed running totals over those events.
    """
    order_sellers = (
        market.delivered(ITEMS).select("order_id", "seller_id").dropna().distinct()
    )
    orders = market.filtered(ORDERS, lambda df: df.dropna(subset=[PURCHASED]))[ORDERS]
    sales = materialize_table(
        join_parent(order_sellers, orders, "order_id").select(
            "order_id",
            "seller_id",
            PURCHASED,
            DELIVERED,
            null_as_false(is_delayed()).alias("is_delayed"),
        )
    )
    scored = market.filtered(
        REVIEWS, lambda df: df.dropna(subset=["review_score", _ANSWERED])
    )
    events = materialize_table(_build_seller_events(sales, scored[REVIEWS]))

    # A final offsetting event per seller resets the counters, so that one global running total
    # works for all sellers.
    resets = events.groupBy("seller_id").agg(
        *((-F.sum(name)).alias(name) for name in _COUNTER_COLUMNS)
    )
    running_totals = with_running_totals(
        events.unionByName(resets, allowMissingColumns=True),
        ["seller_id", F.asc_nulls_last("known_at")],
        {f"all_{name}": name for name in _COUNTER_COLUMNS},
    )
    prior_totals = running_totals.filter(F.col("orders") > 0).select(
        "seller_id",
        F.col("known_at").alias(PURCHASED),
        *(
            (F.col(f"all_{name}") - F.col(name)).alias(f"prior_{name}")
            for name in _COUNTER_COLUMNS
        ),
    )
    return join_parent(sales, prior_totals, ["seller_id", PURCHASED]).select(
        "order_id",
        "seller_id",
        F.col(PURCHASED).alias("purchased_at"),
        *("prior_orders", "prior_deliveries", "prior_delayed", "prior_reviews"),
        average_per("prior_points", "prior_reviews").alias("prior_review_score"),
    )


def _build_seller_events(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate purchase, delivery and review counter increments by seller and ``known_at``."""

    def to_events(
        df: DataFrame, timestamp_col: str, **increments: Column | int
    ) -> DataFrame:
        return df.dropna(subset=[timestamp_col]).select(
            "seller_id",
            F.greatest(PURCHASED, timestamp_col).alias("known_at"),
            *(
                F.lit(increments.get(name, 0)).cast("long").alias(name)
                for name in _COUNTER_COLUMNS
            ),
        )

    reviewed_sales = join_parent(reviews, sales, "order_id")
    events = [
        to_events(sales, PURCHASED, orders=1),
        to_events(sales, DELIVERED, deliveries=1, delayed=F.col("is_delayed")),
        to_events(reviewed_sales, _ANSWERED, reviews=1, points=F.col("review_score")),
    ]
    sums = (F.sum(name).alias(name) for name in _COUNTER_COLUMNS)
    return union_all(events).groupBy("seller_id", "known_at").agg(*sums)
