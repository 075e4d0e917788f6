"""Six data quality reports. They are informational and never fail a job.

On raw tables they count the source rows. On a warehouse they count the stored rows, which have no
exact duplicates or blank categories; see the rebuild summary for the source counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import (
    APPROVED,
    DELIVERED,
    HANDED_TO_CARRIER,
    PURCHASED,
    UNKNOWN,
    is_blank,
    is_delayed,
)
from marketlens.operators.counting import (
    count_matches,
    count_unmatched,
    count_rows_per_key,
    union_all,
)
from marketlens.plans.cleaning import CATEGORY, CATEGORY_ENGLISH, fill_blank_category
from marketlens.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from marketlens.sources.tables import Marketplace

_BUSINESS_KEYS = {
    "customers.customer_id": CUSTOMERS,
    "orders.order_id": ORDERS,
    "products.product_id": PRODUCTS,
}
_AMOUNT_COLUMNS = {ITEMS: ("price", "freight_value"), PAYMENTS: ("payment_value",)}
_CHILD_TABLES = {
    CUSTOMERS: {"orders_without_customer": ORDERS},
    ORDERS: {
        "items_without_order": ITEMS,
        "payments_without_order": PAYMENTS,
        "reviews_without_order": REVIEWS,
    },
}


def missing_values(market: Marketplace) -> DataFrame:
    """Count source rows missing an approval date, delivery date, review comment or category."""
    table_checks = {
        ORDERS: {
            f"orders.{name}": F.col(name).isNull() for name in (APPROVED, DELIVERED)
        },
        REVIEWS: {"reviews.review_comment_message": is_blank("review_comment_message")},
        PRODUCTS: {
            f"products.{CATEGORY}": is_blank(CATEGORY) | (F.col(CATEGORY) == UNKNOWN)
        },
    }
    counts = (
        count_matches(market.delivered(table), checks)
        for table, checks in table_checks.items()
    )
    return union_all(counts).toDF("check_name", "missing_rows")


def duplicate_keys(market: Marketplace) -> DataFrame:
    """Count duplicated customer, order and product IDs. Tables without duplicates are omitted."""
    duplicates = union_all(
        count_rows_per_key(market.delivered(table), table.key)
        .filter(F.col("rows") > 1)
        .select(F.lit(name).alias("check_name"))
        for name, table in _BUSINESS_KEYS.items()
    )
    return duplicates.groupBy("check_name").agg(F.count("*").alias("duplicated_keys"))


def invalid_amounts(market: Marketplace) -> DataFrame:
    """Count source rows with a negative price, freight charge or payment value."""
    counts = (
        count_matches(
            market.delivered(table),
            {f"{table.name}.{name}": F.col(name) < 0 for name in columns},
        )
        for table, columns in _AMOUNT_COLUMNS.items()
    )
    return union_all(counts).toDF("check_name", "invalid_rows")


def lifecycle_anomalies(market: Marketplace) -> DataFrame:
    """Return one row counting order events dated before the purchase, and late deliveries."""
    event_cols = {
        "approved": APPROVED,
        "carrier": HANDED_TO_CARRIER,
        "delivered": DELIVERED,
    }
    before_purchase_counts = (
        F.count_if(F.col(timestamp_col) < F.col(PURCHASED)).alias(
            f"{event}_before_purchase"
        )
        for event, timestamp_col in event_cols.items()
    )
    delayed_count = F.count_if(is_delayed()).alias("delayed_orders")
    return market.delivered(ORDERS).agg(*before_purchase_counts, delayed_count)


def orphan_rows(market: Marketplace) -> DataFrame:
    """Count source rows with no parent. Unlike foreign key validation, this includes null keys."""
    counts = []
    for parent, checks in _CHILD_TABLES.items():
        children = {name: market.delivered(child) for name, child in checks.items()}
        counts.append(
            count_unmatched(children, market.delivered(parent), parent.key[0])
        )
    return union_all(counts).toDF("check_name", "orphan_rows")


def untranslated_categories(market: Marketplace) -> DataFrame:
    """Count products in each category whose English name is missing or equals the source name."""
    counts = (
        fill_blank_category(market[PRODUCTS])
        .groupBy(CATEGORY)
        .agg(F.count("*").alias("products_count"))
    )
    translated = market[CATEGORIES].filter(F.col(CATEGORY_ENGLISH) != F.col(CATEGORY))
    return counts.join(translated, CATEGORY, "left_anti").orderBy(
        F.desc("products_count"), CATEGORY
    )
