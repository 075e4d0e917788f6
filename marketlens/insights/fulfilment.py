"""Late delivery causes and the daily backlog of open orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.business import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    HANDED_TO_CARRIER,
    PURCHASED,
    UNKNOWN,
    is_commercial,
    order_date_violations,
)
from marketlens.functions.columns import first_match, null_as_false
from marketlens.functions.numbers import mean, rate
from marketlens.functions.times import day_of, whole_days
from marketlens.plans.views import filter_commercial, customer_orders, review_totals
from marketlens.sources.schemas import ITEMS, REVIEWS
from marketlens.sources.tables import Marketplace


def late_delivery_causes(market: Marketplace) -> DataFrame:
    """Aggregate late commercial orders by purchase month and the first step to miss its deadline.

    An order is handed to the carrier as a whole, so its shipping deadline is the latest among its
    items. The cause is 'unknown' if the deadline or the handover was not recorded.
    """
    deadlines = (
        market.delivered(ITEMS)
        .groupBy("order_id")
        .agg(F.max("shipping_limit_date").alias("deadline"))
    )
    causes = {
        "impossible_estimate": order_date_violations()["estimate_before_purchase"],
        "late_approval": F.col(APPROVED) > F.col("deadline"),
        "late_dispatch": F.col(HANDED_TO_CARRIER) > F.col("deadline"),
        "slow_transit": F.col(HANDED_TO_CARRIER) <= F.col("deadline"),
    }
    monthly_total = F.sum("late_orders").over(Window.partitionBy("order_month"))
    return (
        filter_commercial(
            customer_orders(market, deadlines, review_totals(market[REVIEWS]))
        )
        .filter("is_delayed")
        .groupBy("order_month", first_match(causes, UNKNOWN).alias("cause"))
        .agg(
            F.count("*").alias("late_orders"),
            mean(whole_days(ESTIMATED, DELIVERED)).alias("average_days_late"),
            mean("avg_review_score").alias("average_review_score"),
        )
        .withColumn("share_of_month", rate("late_orders", monthly_total))
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count commercial orders placed and delivered per day, and those open or overdue at day end.

    ``orders`` must have one row per order. The output covers every day from the first purchase to
    the last purchase or delivery. The backlog is a running total of daily inflows minus outflows,
    which avoids exploding each order into one row per open day.
    """

    def running_balance(inflow_col: str, outflow_col: str) -> Column:
        return F.sum(F.col(inflow_col) - F.col(outflow_col)).over(
            Window.orderBy("since")
        )

    def count_on_event_day(count_col: str) -> Column:
        return F.when(F.col("day") == F.col("since"), F.col(count_col)).otherwise(0)

    has_orders = F.col("placed") + F.col("delivered") > 0
    intervals = _daily_events(orders).withColumns(
        {
            "open_orders": running_balance("placed", "delivered"),
            "overdue_orders": running_balance("fell_due", "caught_up"),
            "until": F.date_sub(F.lead("since").over(Window.orderBy("since")), 1),
            "last_day": F.max(F.when(has_orders, F.col("since"))).over(
                Window.partitionBy()
            ),
        }
    )
    return (
        intervals.filter(F.col("since") <= F.col("last_day"))
        .withColumn("day", F.explode(F.sequence("since", F.least("until", "last_day"))))
        .select(
            "day",
            count_on_event_day("placed").alias("placed_orders"),
            count_on_event_day("delivered").alias("delivered_orders"),
            "open_orders",
            "overdue_orders",
        )
    )


def _daily_events(orders: DataFrame) -> DataFrame:
    """Count orders placed, delivered, newly overdue and delivered late per event date ``since``.

    Dates before the purchase are clamped to the purchase date. Orders marked as delivered without
    a delivery date are excluded, because they would otherwise stay open indefinitely.
    """

    def clamp_to_purchase_date(timestamp_col: str) -> Column:
        return F.when(
            F.isnotnull(timestamp_col), day_of(F.greatest(timestamp_col, PURCHASED))
        )

    delivery_date = clamp_to_purchase_date(DELIVERED)
    due_date = clamp_to_purchase_date(ESTIMATED)
    is_ever_overdue = due_date.isNotNull() & ~null_as_false(delivery_date <= due_date)
    events = {
        "placed": day_of(PURCHASED),
        "delivered": delivery_date,
        "fell_due": F.when(is_ever_overdue, due_date),
        "caught_up": F.when(is_ever_overdue, delivery_date),
    }
    is_undated_delivery = null_as_false(
        F.col("order_status") == "delivered"
    ) & F.isnull(DELIVERED)
    return (
        orders.filter(is_commercial() & F.isnotnull(PURCHASED) & ~is_undated_delivery)
        .withColumns(events)
        .unpivot([], list(events), "event", "since")
        .dropna()
        .groupBy("since")
        .agg(*(F.count_if(F.col("event") == name).alias(name) for name in events))
    )
