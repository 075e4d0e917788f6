"""The four base views for reports, at item, order, month and customer grain.

The first two contain all the large joins. If a warehouse has materialized them, they are read
instead of recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import (
    DELIVERED,
    PERSON,
    PURCHASED,
    is_commercial,
    is_delayed,
)
from marketlens.functions.columns import or_default
from marketlens.functions.numbers import mean, money_or_zero, sum_money
from marketlens.functions.times import month_start, whole_days
from marketlens.operators.joins import join_parent
from marketlens.plans.cleaning import CATEGORY, CATEGORY_ENGLISH, fill_blank_category
from marketlens.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from marketlens.sources.tables import Marketplace

ITEM_VIEW = "order_items_enriched"
ORDER_VIEW = "order_summary"


def filter_commercial(view: DataFrame) -> DataFrame:
    """Filter an order-level or item-level view to commercial orders, which count as sales."""
    return view.filter("is_commercial_order")


def prefilter_commercial_orders(market: Marketplace) -> Marketplace:
    """Prefilter a marketplace for views that will be passed to :func:`filter_commercial`.

    Spark cannot push that filter down through deduplication, so it is applied up front.
    """
    if market.stores(ORDER_VIEW):
        return market
    return market.filtered(ORDERS, lambda orders: orders.filter(is_commercial()))


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to customers and add the month, delivery metrics and commercial flag."""
    return join_parent(orders, customers, "customer_id").withColumns(
        {
            "order_month": month_start(PURCHASED),
            "delivery_days": whole_days(PURCHASED, DELIVERED),
            "is_delayed": is_delayed(),
            "is_commercial_order": is_commercial(),
        }
    )


def customer_orders(market: Marketplace, *order_totals: DataFrame) -> DataFrame:
    """Left join any per-order totals to all orders, then apply :func:`with_customer`.

    Deduplication leaves the orders partitioned by id, like the totals, so joining the totals
    before the customers avoids a shuffle.
    """
    orders = market[ORDERS]
    for totals in order_totals:
        orders = orders.join(totals, "order_id", "left")
    return with_customer(orders, market[CUSTOMERS])


def commercial_order_ids(market: Marketplace) -> DataFrame:
    """Return the distinct ids of commercial orders, including those with no matching customer."""
    return (
        market.delivered(ORDERS).filter(is_commercial()).select("order_id").distinct()
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate units, distinct products, revenue and freight by ``order_id``."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("items_count"),
        F.count_distinct("product_id").alias("distinct_products"),
        sum_money("price").alias("revenue"),
        sum_money("freight_value").alias("freight_value"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, amount paid and maximum installments by ``order_id``."""
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payments_count"),
        sum_money("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Compute the rounded mean, unrounded mean and minimum review score per ``order_id``."""
    return reviews.groupBy("order_id").agg(
        mean("review_score").alias("avg_review_score"),
        F.avg("review_score").alias("exact_review_score"),
        F.min("review_score").alias("min_review_score"),
    )


def order_items_enriched(
    market: Marketplace, orders: DataFrame | None = None, order_key: str = "order_id"
) -> DataFrame:
    """Return one row per unit sold that has a matching order, customer, product and seller.

    Orders are joined last so that the distinct order counts in most downstream reports do not
    need to shuffle the items again.

    To reuse an existing :func:`customer_orders` result, pass it as ``orders``. Its ``order_key``
    column is returned as ``order_id``.
    """
    orders = customer_orders(market) if orders is None else orders
    items = market.joined(ITEMS, fill_blank_category(market[PRODUCTS]), "product_id")
    items = join_parent(items, market[SELLERS], "seller_id")
    items = join_parent(items, market[CATEGORIES], CATEGORY, "left")
    items = items.withColumn("category_name", F.coalesce(CATEGORY_ENGLISH, CATEGORY))
    view = join_parent(items, orders, "order_id").select(
        F.col(order_key).alias("order_id"),
        "order_item_id",
        "order_status",
        PURCHASED,
        "order_month",
        PERSON,
        "customer_state",
        "customer_city",
        "product_id",
        "category_name",
        "seller_id",
        "seller_state",
        "seller_city",
        "price",
        "freight_value",
        "is_commercial_order",
    )
    return market.stored_or(ITEM_VIEW, view)


def order_summary(market: Marketplace) -> DataFrame:
    """Return one row per order that has a customer, with its item, payment and review totals.

    Each child table is aggregated to one row per order before the join. This prevents fan-out
    and lets Spark prune any of these joins that a report does not use.
    """
    orders = customer_orders(
        market,
        item_totals(market[ITEMS]),
        payment_totals(market[PAYMENTS]),
        review_totals(market[REVIEWS]),
    )
    view = orders.select(
        "order_id",
        "order_status",
        PURCHASED,
        "order_month",
        PERSON,
        "customer_state",
        or_default("items_count", 0).alias("items_count"),
        or_default("distinct_products", 0).alias("distinct_products"),
        money_or_zero("revenue").alias("revenue"),
        money_or_zero("freight_value").alias("freight_value"),
        money_or_zero("payment_value").alias("payment_value"),
        "max_installments",
        "avg_review_score",
        "min_review_score",
        "delivery_days",
        "is_delayed",
        "is_commercial_order",
    )
    return market.stored_or(ORDER_VIEW, view)


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate :func:`order_summary` sales by purchase month. Undated orders group under null."""
    return (
        filter_commercial(orders)
        .groupBy("order_month")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct(PERSON).alias("customers"),
            sum_money("revenue").alias("revenue"),
            *_order_averages(),
        )
    )


def customer_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate :func:`order_summary` sales by unique customer. Null ids form a single group."""
    return (
        filter_commercial(orders)
        .groupBy(PERSON)
        .agg(
            F.min(PURCHASED).alias("first_order_at"),
            F.max(PURCHASED).alias("last_order_at"),
            F.count("*").alias("order_count"),
            sum_money("revenue").alias("customer_lifetime_value"),
            *_order_averages(),
        )
    )


def joined_views(market: Marketplace) -> dict[str, DataFrame]:
    """Return the item and order views, keyed by name."""
    return {ITEM_VIEW: order_items_enriched(market), ORDER_VIEW: order_summary(market)}


def summary_views(market: Marketplace) -> dict[str, DataFrame]:
    """Return the monthly sales and customer metrics views, keyed by name."""
    orders = order_summary(market)
    plans = {
        "monthly_sales": monthly_sales(orders),
        "customer_metrics": customer_metrics(orders),
    }
    return {name: market.stored_or(name, plan) for name, plan in plans.items()}


def all_views(market: Marketplace) -> dict[str, DataFrame]:
    """Return all four views, keyed by name."""
    return joined_views(market) | summary_views(market)


def _order_averages() -> list[Column]:
    return [
        mean("revenue").alias("average_order_value"),
        mean("items_count").alias("average_basket_size"),
    ]
