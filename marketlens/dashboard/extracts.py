"""Display-ready extracts of the uncleaned tables, with defaults in place of missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.business import DELIVERED, PERSON, PURCHASED, UNKNOWN
from marketlens.functions.columns import or_default
from marketlens.functions.numbers import mean, sum_money
from marketlens.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    elapsed_seconds,
    month_label,
    month_range,
)
from marketlens.operators.counting import union_all
from marketlens.operators.joins import join_parent
from marketlens.operators.ordering import with_row_number
from marketlens.plans.cleaning import CATEGORY, CATEGORY_ENGLISH
from marketlens.plans.views import (
    filter_commercial,
    commercial_order_ids,
    prefilter_commercial_orders,
    with_customer,
)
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
from marketlens.sources.scratch import materialize_table
from marketlens.sources.tables import Marketplace

# Delivery days and review scores are rounded to four decimal places.
MEASURE = "decimal(14,4)"
# Default location for sellers missing from the sellers table.
UNKNOWN_SELLER_DEFAULTS = {"state": "NA", "city": UNKNOWN}


def display_items(market: Marketplace) -> DataFrame:
    """Return all items, filling null seller, price and freight with defaults."""
    return market[ITEMS].select(*_item_columns())


def categorised_items(market: Marketplace) -> DataFrame:
    """Return :func:`display_items` with a category, using its English name when available."""
    products = market[PRODUCTS].select("product_id", CATEGORY)
    translations = market[CATEGORIES].select(
        CATEGORY, or_default(CATEGORY_ENGLISH, "").alias(CATEGORY_ENGLISH)
    )
    items = market.joined(ITEMS, products, "product_id", "left").select(
        *_item_columns(), CATEGORY
    )
    items = join_parent(
        items.withColumn(CATEGORY, _or_unknown(CATEGORY)),
        translations,
        CATEGORY,
        "left",
    )
    category = F.coalesce(CATEGORY_ENGLISH, CATEGORY).alias("category")
    return items.select(
        "order_id", "order_item_id", category, "seller_id", "price", "freight"
    )


def display_payments(market: Marketplace) -> DataFrame:
    """Return all payments, filling null type, installments and value with defaults."""
    return market[PAYMENTS].select(
        "order_id",
        "payment_sequential",
        _or_unknown("payment_type").alias("payment_type"),
        or_default("payment_installments", 0).alias("installments"),
        or_default("payment_value", 0).alias("payment_value"),
    )


def display_sellers(market: Marketplace) -> DataFrame:
    """Return ``(id, state, city)`` per seller, filling null state and city with empty strings."""
    return market[SELLERS].select(
        F.col("seller_id").alias("id"),
        or_default("seller_state", "").alias("state"),
        or_default("seller_city", "").alias("city"),
    )


def aggregate_order_totals(items: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate display items into revenue, freight and item count per order."""
    return items.groupBy("order_id").agg(
        sum_money("price").alias("revenue"),
        sum_money("freight").alias("freight"),
        F.count("*").alias("item_count"),
        *extra_aggs,
    )


def display_orders(
    market: Marketplace, order_totals: DataFrame | None = None
) -> DataFrame:
    """Return commercial orders of known customers, with month, customer, delivery and review data.

    If ``order_totals`` from :func:`aggregate_order_totals` is given, it is inner-joined, adding its
    columns and dropping unmatched orders.
    """
    scores = (
        market[REVIEWS]
        .groupBy("order_id")
        .agg(mean("review_score", MEASURE).alias("score"))
    )
    orders = prefilter_commercial_orders(market)[ORDERS].join(
        scores, "order_id", "left"
    )
    total_cols = []
    if order_totals is not None:
        orders = orders.join(order_totals, "order_id")
        total_cols = order_totals.drop("order_id").columns
    delivery_days = elapsed_seconds(PURCHASED, DELIVERED) / SECONDS_PER_DAY
    return filter_commercial(with_customer(orders, market[CUSTOMERS])).select(
        "order_id",
        F.col(PURCHASED).alias("purchased_at"),
        month_label(PURCHASED).alias("month"),
        or_default("customer_state", "").alias("state"),
        or_default(PERSON, "").alias(PERSON),
        *total_cols,
        delivery_days.cast(MEASURE).cast("double").alias("delivery_days"),
        F.col("is_delayed").cast("int").alias("delayed"),
        F.col("score").cast("double").alias("review_score"),
    )


def orders_with_items(market: Marketplace) -> DataFrame:
    """Return :func:`display_orders` that have items, with totals. ``purchased_at`` may be null."""
    return display_orders(market, aggregate_order_totals(display_items(market)))


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Drop display orders without a purchase timestamp, which cannot be assigned to a month."""
    return orders.filter(F.col("purchased_at").isNotNull())


def extract_items(market: Marketplace) -> DataFrame:
    """Return the items of commercial orders, including those with unknown products or sellers."""
    return _filter_commercial_items(categorised_items(market), market)


def extract_orders(market: Marketplace) -> DataFrame:
    """Return dashboard orders: commercial orders with a known customer, purchase time and items."""
    return filter_dated_orders(orders_with_items(market))


def extract_payments(market: Marketplace) -> DataFrame:
    """Return the payments for dashboard orders, each with its order's month."""
    order_months = extract_orders(market).select("order_id", "month")
    return join_parent(display_payments(market), order_months, "order_id").select(
        "order_id",
        "payment_sequential",
        "month",
        "payment_type",
        "installments",
        "payment_value",
    )


def extract_calendar(market: Marketplace) -> DataFrame:
    """Return indexed months spanning all purchases of any status, with the first and last dates."""
    period = market.delivered(ORDERS).agg(
        day_of(F.min(PURCHASED)).alias("period_start"),
        day_of(F.max(PURCHASED)).alias("period_end"),
    )
    months = F.posexplode(month_range("period_start", "period_end")).alias(
        "month_idx", "month"
    )
    return period.select(months, "*").withColumn("month", month_label("month"))


def state_dictionary(orders: DataFrame) -> DataFrame:
    """Build the ``(idx, value)`` dictionary of states in :func:`orders_with_items`."""
    return _build_dictionary(orders, "state")


def category_dictionary(items: DataFrame) -> DataFrame:
    """Build the ``(idx, value)`` dictionary of categories in :func:`extract_items`."""
    return _build_dictionary(items, "category")


def extract_dictionaries(market: Marketplace) -> DataFrame:
    """Union the category and state filter dictionaries, tagged with a ``dimension`` column."""
    dictionaries = {
        "category": category_dictionary(extract_items(market)),
        "state": state_dictionary(orders_with_items(market)),
    }
    return union_all(
        entries.select(F.lit(name).alias("dimension"), "*")
        for name, entries in dictionaries.items()
    )


def seller_codes(items: DataFrame) -> DataFrame:
    """Return ``(seller_idx, id)`` for the distinct sellers in ``items``, indexed in ID order."""
    ids = items.select(F.col("seller_id").alias("id")).distinct()
    return with_row_number(ids, ["id"], "seller_idx")


def seller_dictionary(market: Marketplace, items: DataFrame) -> DataFrame:
    """Enrich :func:`seller_codes` with each seller's state and city."""
    sellers = seller_codes(items).join(display_sellers(market), "id", "left")
    return sellers.fillna(UNKNOWN_SELLER_DEFAULTS).select(
        "seller_idx", "id", "state", "city"
    )


def extract_sellers(market: Marketplace) -> DataFrame:
    """Return the indexed sellers that have at least one sale, with their state and city."""
    return seller_dictionary(
        market, _filter_commercial_items(display_items(market), market)
    )


def first_purchase_month(orders: DataFrame) -> DataFrame:
    """Return each unique customer's earliest month across dashboard orders, regardless of slice."""
    first_month = F.min(day_of("month"))
    return orders.groupBy(PERSON).agg(month_label(first_month).alias("cohort_month"))


def _filter_commercial_items(items: DataFrame, market: Marketplace) -> DataFrame:
    """Anti-join items against non-commercial order IDs, usually few enough to broadcast."""
    order_ids = market.delivered(ITEMS).select("order_id").distinct()
    non_commercial_ids = materialize_table(
        order_ids.join(commercial_order_ids(market), "order_id", "left_anti")
    )
    return join_parent(
        items.dropna(subset=["order_id"]), non_commercial_ids, "order_id", "left_anti"
    )


def _item_columns() -> list[Column]:
    return [
        *map(F.col, ("order_id", "order_item_id", "product_id")),
        or_default("seller_id", "").alias("seller_id"),
        or_default("price", 0).alias("price"),
        or_default("freight_value", 0).alias("freight"),
    ]


def _or_unknown(column: str) -> Column:
    return F.when(F.col(column) != "", F.col(column)).otherwise(UNKNOWN)


def _build_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Index a filter column's distinct values. Low cardinality makes the global window safe."""
    values = df.select(F.col(column).alias("value")).distinct()
    return values.select(
        (F.row_number().over(Window.orderBy("value")) - 1).alias("idx"), "value"
    )
