"""Reconciliation of order counts, revenue and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import first_match
from marketlens.functions.numbers import (
    MONEY,
    money_or_zero,
    sum_money,
    sum_money_or_zero,
)
from marketlens.operators.joins import flag_parent_exists
from marketlens.plans.views import (
    filter_commercial,
    customer_orders,
    item_totals,
    payment_totals,
)
from marketlens.sources.schemas import ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS
from marketlens.sources.tables import Marketplace


def reconcile_report_and_dashboard(market: Marketplace) -> DataFrame:
    """Return monthly order counts and revenue under each of the three definitions in use.

    Order-level reports count every commercial order (``report_*``). Item-level reports require a
    known product and seller (``matched_*``). The dashboard requires a purchase time and an item.
    """
    items = flag_parent_exists(
        market[ITEMS], market.delivered(PRODUCTS), "product_id", "has_product"
    )
    items = flag_parent_exists(
        items, market.delivered(SELLERS), "seller_id", "has_seller"
    )
    is_matched = F.col("has_product") & F.col("has_seller")
    order_totals = items.groupBy("order_id").agg(
        sum_money("price").alias("all_items"),
        sum_money(F.when(is_matched, F.col("price"))).alias("matched_items"),
        F.bool_or(is_matched).alias("has_match"),
    )
    has_items = F.col("has_match").isNotNull()
    in_dashboard = has_items & F.col("order_month").isNotNull()
    return (
        filter_commercial(customer_orders(market, order_totals))
        .groupBy("order_month")
        .agg(
            F.count("*").alias("report_orders"),
            sum_money_or_zero("all_items").alias("report_revenue"),
            F.count_if("has_match").alias("matched_orders"),
            sum_money_or_zero("matched_items").alias("matched_revenue"),
            F.count_if(in_dashboard).alias("dashboard_orders"),
            sum_money_or_zero(F.when(in_dashboard, F.col("all_items"))).alias(
                "dashboard_revenue"
            ),
            F.count_if(~has_items).alias("orders_without_items"),
        )
    )


def reconcile_payments(market: Marketplace) -> DataFrame:
    """Find orders of any status whose payments do not exactly match item prices plus freight."""
    due = money_or_zero("revenue") + money_or_zero("freight_value")
    paid = money_or_zero("payment_value")
    findings = {
        "no_items": F.isnull("items_count"),
        "no_payments": F.isnull("payments_count"),
        "underpaid": paid < due,
    }
    return (
        market[ORDERS]
        .join(item_totals(market[ITEMS]), "order_id", "left")
        .join(payment_totals(market[PAYMENTS]), "order_id", "left")
        .filter(paid != due)
        .select(
            "order_id",
            "order_status",
            due.cast(MONEY).alias("amount_due"),
            paid.alias("amount_paid"),
            (paid - due).cast(MONEY).alias("difference"),
            first_match(findings, "overpaid").alias("finding"),
        )
    )
