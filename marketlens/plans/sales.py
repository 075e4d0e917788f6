"""Headline KPIs, and revenue by month, category, state and seller.

``orders`` is the order summary view and ``items`` is the enriched item view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.business import PERSON
from marketlens.functions.columns import first_match, or_default
from marketlens.functions.numbers import (
    AVERAGE,
    MONEY,
    mean,
    money_or_zero,
    average_per,
    rate,
    sum_money,
)
from marketlens.functions.times import month_range
from marketlens.operators.ordering import rank_small, top_n_ranked
from marketlens.plans.views import filter_commercial


def item_sales_aggregates() -> list[Column]:
    """Return aggregate expressions over items: distinct orders, units sold and revenue."""
    return [
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("units_sold"),
        sum_money("price").alias("revenue"),
    ]


def headline_kpis(orders: DataFrame) -> DataFrame:
    """Return one row of KPIs: revenue, orders, repeat customers, delivery time and review score.

    Pre-aggregating by unique customer yields both order and customer metrics in one pass. Orders
    from unidentified customers count toward orders but not toward customers.
    """
    customer_totals = (
        filter_commercial(orders)
        .groupBy(PERSON)
        .agg(
            F.count("*").alias("placed"),
            sum_money("revenue").alias("spent"),
            F.sum("delivery_days").alias("days"),
            F.count("delivery_days").alias("delivered"),
            F.sum("avg_review_score").alias("scores"),
            F.count("avg_review_score").alias("scored"),
        )
    )
    repeat_customers = F.count_if(F.col(PERSON).isNotNull() & (F.col("placed") > 1))
    return customer_totals.agg(
        sum_money("spent").alias("revenue"),
        or_default(F.sum("placed"), 0).alias("orders"),
        average_per(F.sum("spent"), F.sum("placed")).alias("average_order_value"),
        F.count(PERSON).alias("customers"),
        repeat_customers.alias("repeat_customers"),
        rate(repeat_customers, F.count(PERSON)).alias("customer_retention_rate"),
        average_per(F.sum("days"), F.sum("delivered")).alias(
            "average_delivery_time_days"
        ),
        average_per(F.sum("scores"), F.sum("scored")).alias("average_review_score"),
    )


def monthly_revenue_trend(months: DataFrame) -> DataFrame:
    """Fill missing months in the monthly sales view and add the month-over-month change.

    If there are no dated sales, the result is a single zero-sales row with a null month.
    """
    # With one entry per calendar month, all entries fit in a single row and the view is read once.
    entries = F.collect_list(
        F.struct("orders", "revenue", "average_order_value", "order_month")
    )
    history = months.filter(F.col("order_month").isNotNull()).agg(
        month_range(F.min("order_month"), F.max("order_month")).alias("calendar"),
        F.map_from_arrays(entries["order_month"], entries).alias("sales"),
    )
    sales = F.try_element_at("sales", F.col("order_month"))
    gap_filled = history.withColumn("order_month", F.explode_outer("calendar")).select(
        "order_month",
        or_default(sales["orders"], 0).alias("orders"),
        money_or_zero(sales["revenue"]).alias("revenue"),
        or_default(sales["average_order_value"], 0)
        .cast(AVERAGE)
        .alias("average_order_value"),
    )

    month_window = Window.orderBy("order_month")
    previous_revenue = F.lag("revenue").over(month_window)
    change = F.col("revenue_mom_change")
    trend_conditions = {
        "first_month": change.isNull(),
        "growth": change > 0,
        "decline": change < 0,
    }
    return (
        gap_filled.withColumns(
            {
                "previous_month_revenue": previous_revenue,
                "next_month_revenue": F.lead("revenue").over(month_window),
                "revenue_mom_change": (F.col("revenue") - previous_revenue).cast(MONEY),
            }
        )
        .withColumn("revenue_trend", first_match(trend_conditions, "flat"))
        .orderBy("order_month")
    )


def category_revenue(items: DataFrame) -> DataFrame:
    """Rank categories by revenue."""
    return (
        filter_commercial(items)
        .groupBy("category_name")
        .agg(*item_sales_aggregates(), mean("price").alias("average_product_price"))
        .withColumn("revenue_rank", rank_small(F.desc_nulls_first("revenue")))
        .orderBy("revenue_rank", "category_name")
    )


def state_revenue(items: DataFrame) -> DataFrame:
    """Rank customer states by revenue, using a dense rank.

    Aggregating by order, then customer, then state gives both distinct counts without the row
    expansion that two ``count_distinct`` calls in one aggregation would cause.
    """
    items_by_order = filter_commercial(items).groupBy(
        "customer_state", PERSON, "order_id"
    )
    customer_totals = (
        items_by_order.agg(sum_money("price").alias("spent"))
        .groupBy("customer_state", PERSON)
        .agg(F.count("*").alias("placed"), sum_money("spent").alias("spent"))
    )
    return (
        customer_totals.groupBy("customer_state")
        .agg(
            F.sum("placed").alias("orders"),
            F.count(PERSON).alias("customers"),
            sum_money("spent").alias("revenue"),
        )
        .withColumn("average_order_value", average_per("revenue", "orders"))
        .withColumn("state_rank", rank_small(F.desc_nulls_first("revenue"), dense=True))
        .orderBy("state_rank", F.asc_nulls_last("customer_state"))
    )


def top_sellers(items: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` sellers by revenue."""
    sellers = filter_commercial(items).groupBy(
        "seller_id", "seller_state", "seller_city"
    )
    return top_n_ranked(
        sellers.agg(*item_sales_aggregates()),
        limit,
        "revenue",
        "seller_id",
        "seller_rank",
    )
