"""Aggregations for the eight dashboard panels, each grouped by slice.

``orders`` comes from :func:`~marketlens.dashboard.slices.slice_orders` and ``items`` from
:func:`~marketlens.dashboard.slices.slice_items`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.dashboard.extracts import UNKNOWN_SELLER_DEFAULTS
from marketlens.dashboard.slices import Slice, tag_slices
from marketlens.functions.business import PERSON, delivery_bucket, is_negative
from marketlens.functions.columns import or_default
from marketlens.functions.numbers import (
    money_or_zero,
    ratio_or_zero,
    sum_money,
    sum_money_or_zero,
)
from marketlens.functions.times import day_of, month_label, months_apart
from marketlens.operators.joins import join_parent
from marketlens.operators.ordering import top_per_group

# Delivery days and review scores have four decimal places, so this factor scales them to integers.
_FIXED_POINT_SCALE = 10_000


def kpis(orders: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Return one row of KPIs per slice, with all zeros for slices that have no orders."""
    customer_totals = orders.groupBy("slice", PERSON).agg(
        F.count("*").alias("placed"),
        sum_money("slice_revenue").alias("spent"),
        sum_money("slice_freight").alias("shipping"),
        F.sum("item_count").alias("units"),
        _sum_fixed_point("delivery_days").alias("days"),
        F.count("delivery_days").alias("delivered"),
        F.sum("delayed").alias("late"),
        F.count("delayed").alias("timed"),
        _sum_fixed_point("review_score").alias("points"),
        F.count("review_score").alias("scored"),
        F.count_if(is_negative("review_score")).alias("negative"),
    )
    # One null placeholder row per slice keeps empty slices in the output without affecting totals.
    slice_names = F.explode(F.lit([slice_.name for slice_ in slices])).alias("slice")
    placeholders = orders.sparkSession.range(1, numPartitions=1).select(slice_names)
    return (
        customer_totals.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("slice")
        .agg(
            or_default(F.sum("placed"), 0).alias("orders"),
            sum_money_or_zero("spent").alias("revenue"),
            sum_money_or_zero("shipping").alias("freight"),
            _ratio_of_sums("spent", "placed").alias("aov"),
            F.count("placed").alias("customers"),
            ratio_or_zero(F.count_if(F.col("placed") > 1), F.count("placed")).alias(
                "retention"
            ),
            (_ratio_of_sums("days", "delivered") / _FIXED_POINT_SCALE).alias(
                "avg_delivery"
            ),
            _ratio_of_sums("late", "timed").alias("delayed_rate"),
            (_ratio_of_sums("points", "scored") / _FIXED_POINT_SCALE).alias(
                "avg_review"
            ),
            _ratio_of_sums("negative", "scored").alias("negative_rate"),
            _ratio_of_sums("units", "placed").alias("basket_size"),
        )
    )


def monthly_series(
    orders: DataFrame, calendar: DataFrame, slices: Sequence[Slice]
) -> DataFrame:
    """Return monthly revenue and order counts over each slice's range, filling gaps with zero."""
    month_spine = tag_slices(
        calendar.select("month"),
        {slice_.name: slice_.covers_month() for slice_ in slices},
    )
    sales = orders.groupBy("slice", "month").agg(
        sum_money("slice_revenue").alias("revenue"), F.count("*").alias("orders")
    )
    return month_spine.join(sales, ["slice", "month"], "left").withColumns(
        {"revenue": money_or_zero("revenue"), "orders": or_default("orders", 0)}
    )


def top_categories(items: DataFrame, limit: int = 12) -> DataFrame:
    """Return the top categories by revenue."""
    categories = items.groupBy("slice", "category").agg(
        sum_money("price").alias("revenue")
    )
    return _top_by_revenue(categories, limit, "category")


def top_states(
    df: DataFrame, limit: int = 10, amount: str = "slice_revenue"
) -> DataFrame:
    """Return the top states by revenue, from orders or items selected with ``ignore_state``."""
    states = df.groupBy("slice", "state").agg(sum_money(amount).alias("revenue"))
    return _top_by_revenue(states, limit, "state")


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the value and share of each payment type. Payments are not prorated by category."""
    totals_by_type = (
        join_parent(payments, orders.select("slice", "order_id"), "order_id")
        .groupBy("slice", "payment_type")
        .agg(sum_money("payment_value").alias("payment_value"))
    )
    slice_total = F.sum("payment_value").over(Window.partitionBy("slice"))
    return totals_by_type.withColumn(
        "share", ratio_or_zero("payment_value", slice_total)
    )


def delivery_reviews(orders: DataFrame) -> DataFrame:
    """Return the mean review score for each non-empty bucket of fractional delivery days."""
    return (
        orders.dropna(subset=["delivery_days", "review_score"])
        .groupBy("slice", delivery_bucket("delivery_days").alias("delivery_bucket"))
        .agg(
            (
                _sum_fixed_point("review_score") / F.count("*") / _FIXED_POINT_SCALE
            ).alias("avg_review"),
            F.count("*").alias("orders"),
        )
    )


def top_sellers(items: DataFrame, sellers: DataFrame, limit: int = 12) -> DataFrame:
    """Return the top sellers by revenue, joining seller details only after applying the limit."""
    sales = items.groupBy("slice", "seller_id").agg(
        sum_money("price").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    display_id = F.coalesce("id", F.col("seller_id").cast("string")).alias("seller_id")
    return (
        _top_by_revenue(sales, limit, "seller_id")
        .join(sellers, "seller_id", "left")
        .fillna(UNKNOWN_SELLER_DEFAULTS)
        .select("slice", display_id, "state", "city", "revenue", "orders")
    )


def cohort_matrix(
    orders: DataFrame, horizon: int = 8, max_cohorts: int = 14
) -> DataFrame:
    """Return the earliest cohorts' share of active customers in months ``m0`` to ``m<horizon>``.

    Cohort assignment ignores the slice, so ``orders`` must also include all other orders, with a
    null ``slice``. Only customers with an order in the slice are counted, and ``m0`` can be below 1
    if some of them made their first purchase outside it.
    """
    slice_month = F.struct("slice", day_of("month").alias("month"))
    # Each customer's set is bounded at one entry per slice and month, regardless of order count.
    customers = orders.groupBy(PERSON).agg(
        F.min(day_of("month")).alias("debut"),
        F.collect_set(F.when(F.col("slice").isNotNull(), slice_month)).alias("visits"),
    )
    offset = months_apart("debut", "month")
    offsets = {f"m{months}": months for months in range(horizon + 1)}
    activity = (
        customers.select(PERSON, "debut", F.inline("visits"))
        .groupBy("slice", "debut", PERSON)
        .agg(
            *(
                F.bool_or(offset == months).alias(name)
                for name, months in offsets.items()
            )
        )
    )
    matrix = activity.groupBy("slice", "debut").agg(
        month_label("debut").alias("cohort_month"),
        F.count("*").alias("cohort_size"),
        *((F.count_if(name) / F.count("*")).alias(name) for name in offsets),
    )
    return top_per_group(matrix, max_cohorts, "slice", ["debut"]).drop("debut")


def _top_by_revenue(totals: DataFrame, limit: int, tiebreaker: str) -> DataFrame:
    return top_per_group(totals, limit, "slice", [F.desc("revenue"), tiebreaker])


def _sum_fixed_point(measure: str) -> Column:
    """Sum a four-decimal measure as scaled integers to avoid order-dependent rounding errors."""
    return F.sum(F.rint(F.col(measure) * _FIXED_POINT_SCALE).cast("bigint"))


def _ratio_of_sums(numerator: str, denominator: str) -> Column:
    return ratio_or_zero(F.sum(numerator), F.sum(denominator))
