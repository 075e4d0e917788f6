"""Dashboard extract and panel queries over a directory of Parquet tables.

A slice is a filter on month range, customer state and category. The ``slice_*`` queries accept
multiple slices and return a set of rows for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.dashboard import cube, encoding, extracts, panels, reach
from marketlens.dashboard import slices as selecting
from marketlens.dashboard.facts import TableFacts
from marketlens.dashboard.slices import Slice
from marketlens.functions.business import PERSON
from marketlens.sources.scratch import checkpoint, create_scratch_dir
from marketlens.sources.tables import Marketplace

Slices = Sequence[Slice]

# Default slices, using the largest state and category.
PRESETS = (
    Slice("all"),
    Slice("state", "2023-03", "2024-06", state="KA"),
    Slice("category", category="kites_gliders"),
    Slice("both", "2023-03", "2024-06", state="KA", category="kites_gliders"),
)


def extract_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the items of commercial orders with their display category.

    Unlike the reports' item view, this keeps items with unknown products or sellers and fills all
    missing values with defaults.
    """
    return extracts.extract_items(Marketplace.read(spark, tables_dir))


def extract_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return dashboard orders with totals, delivery days and mean review score.

    Dashboard orders are commercial orders with a customer, a purchase timestamp and at least one
    item. Delivery days are fractional.
    """
    return extracts.extract_orders(Marketplace.read(spark, tables_dir))


def extract_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the payments for dashboard orders.

    Each row includes the order month. Null payment types default to 'unknown' and null numbers to 0.
    """
    return extracts.extract_payments(Marketplace.read(spark, tables_dir))


def extract_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the month dimension and the period covered by the data.

    Includes every month from the first to the last purchase of any status, indexed from 0, so
    charts also show empty months.
    """
    return extracts.extract_calendar(Marketplace.read(spark, tables_dir))


def extract_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the encoding dictionaries for states and categories.

    They populate the dashboard's drop-downs and decode the facts. Only values with a sale appear.
    """
    return extracts.extract_dictionaries(Marketplace.read(spark, tables_dir))


def extract_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the indexed seller dimension.

    Used to decode the item facts. Sellers that have sales but are missing from the seller table
    default to state 'NA' and city 'unknown'.
    """
    return extracts.extract_sellers(Marketplace.read(spark, tables_dir))


def encode_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode order facts with integer keys for order, month, state and customer.

    Orders are indexed by purchase time and customers by their first order. Integer keys make the
    export much smaller than the original IDs would, and avoid exposing customer IDs.
    """
    market = Marketplace.read(spark, tables_dir)
    orders = checkpoint(extracts.orders_with_items(market))
    indexed_orders = encoding.add_order_index(extracts.filter_dated_orders(orders))
    calendar = extracts.extract_calendar(market)
    states = extracts.state_dictionary(orders)
    return encoding.encode_orders(indexed_orders, calendar, states).drop("month")


def encode_item_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode item facts with integer keys for order, category and seller.

    Returns one row per unit in the dashboard orders. Identical units produce duplicate rows, which
    must all be counted.
    """
    market = Marketplace.read(spark, tables_dir)
    items = checkpoint(extracts.extract_items(market))
    categories = extracts.category_dictionary(items)
    sellers = extracts.seller_codes(items)
    indexed_orders = _build_order_index(market, items)
    return encoding.encode_items(items, indexed_orders, categories, sellers).drop(
        "month"
    )


def encode_payment_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode payment facts with integer keys for order and month.

    Returns one row per payment for the dashboard orders, using the same keys as the order facts.
    """
    market = Marketplace.read(spark, tables_dir)
    indexed_orders = _build_order_index(market, extracts.display_items(market))
    payments = extracts.display_payments(market)
    calendar = extracts.extract_calendar(market)
    return encoding.encode_payments(payments, indexed_orders, calendar).drop("month")


def first_purchase_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each customer's cohort month.

    This is the month of their earliest dashboard order, regardless of the selected slice.
    """
    return extracts.first_purchase_month(extract_orders(spark, tables_dir))


def slice_orders(
    spark: SparkSession, tables_dir: str, slices: Slices = PRESETS
) -> DataFrame:
    """Return the orders in each slice, with order-level revenue and item count.

    An order is in a slice if its month and state match and it contains an item in the category.
    """
    orders = selecting.slice_orders(_load_facts(spark, tables_dir), slices)
    return orders.select(
        "slice", "order_id", "month", "state", PERSON, "revenue", "item_count"
    )


def slice_items(
    spark: SparkSession,
    tables_dir: str,
    slices: Slices = PRESETS,
    ignore_state: bool = False,
    ignore_category: bool = False,
) -> DataFrame:
    """Return the items in each slice.

    The category filter applies per item, so non-matching items in the same order are excluded.
    """
    items = selecting.slice_items(
        _load_facts(spark, tables_dir), slices, ignore_state, ignore_category
    )
    return items.drop("month", "state")


def slice_kpis(
    spark: SparkSession, tables_dir: str, slices: Slices = PRESETS
) -> DataFrame:
    """Compute the KPIs for each slice.

    Revenue and freight cover only the slice's items. Basket size, delivery and review metrics cover
    the full orders containing those items.
    """
    return panels.kpis(
        selecting.slice_orders(_load_facts(spark, tables_dir), slices), slices
    )


def slice_monthly_series(
    spark: SparkSession, tables_dir: str, slices: Slices = PRESETS
) -> DataFrame:
    """Compute monthly revenue and order counts for each slice.

    Every calendar month in the slice's range has a row; months without sales are zero-filled.
    """
    facts = _load_facts(spark, tables_dir)
    return panels.monthly_series(
        selecting.slice_orders(facts, slices), facts.calendar, slices
    )


def slice_top_categories(
    spark: SparkSession, tables_dir: str, slices: Slices = PRESETS
) -> DataFrame:
    """Return the top 12 categories by revenue for each slice.

    A slice with a category filter returns at most that category.
    """
    return panels.top_categories(slice_items(spark, tables_dir, slices))


def slice_top_states(
    spark: SparkSession, tables_dir: str, slices: Slices = PRESETS
) -> DataFrame:
    """Return the top 10 states by revenue for each slice.

    Month and category filters apply. The state filter is ignored so that the selected state can be
    compared with the others.
    """
    facts = _load_facts(spark, tables_dir)
    return panels.top_states(selecting.slice_orders(facts, slices, ignore_state=True))


def slice_payment_mix(
    spark: SparkSession, tables_dir: str, slices: Slices = PRESETS
) -> DataFrame:
    """Compute the breakdown by payment type for each slice.

    Payments are at order level, so they count in full even if only one item matches the category.
    """
    facts = _load_facts(spark, tables_dir)
    return panels.payment_mix(selecting.slice_orders(facts, slices), facts.payments)


def slice_delivery_reviews(
    spark: SparkSession, tables_dir: str, slices: Slices = PRESETS
) -> DataFrame:
    """Compute the mean review score per delivery-time bucket for each slice.

    Uses the same buckets as the report, but with fractional days: 3.5 falls in the second bucket.
    """
    return panels.delivery_reviews(
        selecting.slice_orders(_load_facts(spark, tables_dir), slices)
    )


def slice_top_sellers(
    spark: SparkSession, tables_dir: str, slices: Slices = PRESETS
) -> DataFrame:
    """Return the top 12 sellers for each slice.

    Ranked by revenue from the slice's items. Includes each seller's location and order count.
    """
    facts = _load_facts(spark, tables_dir)
    return panels.top_sellers(selecting.slice_items(facts, slices), facts.sellers)


def slice_cohort_matrix(
    spark: SparkSession, tables_dir: str, slices: Slices = PRESETS
) -> DataFrame:
    """Compute the cohort retention matrix for each slice.

    For the 14 earliest cohorts, returns the number of customers in the slice and the share of them
    who ordered within the slice 0 to 8 months after their first purchase.
    """
    return panels.cohort_matrix(
        selecting.tag_orders(_load_facts(spark, tables_dir), slices)
    )


def slice_kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a cube of orders, customers and revenue by month, state and category.

    Distinct counts are not additive, so every combination is precomputed. A null dimension means
    all values.
    """
    return cube.kpi_cube(_load_facts(spark, tables_dir))


def approx_distinct_customers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches, then estimate distinct customers for every state and month range.

    Estimates are accurate to within a few percent. Once the sketches are in ``output_dir``, any
    range can be queried without rescanning the orders.
    """
    sketch_dir = output_dir or create_scratch_dir(spark)
    reach.store_buyer_sketches(extract_orders(spark, tables_dir), sketch_dir)
    return reach.buyers_by_range(spark, sketch_dir)


def _load_facts(spark: SparkSession, tables_dir: str) -> TableFacts:
    return TableFacts(Marketplace.read(spark, tables_dir))


def _build_order_index(market: Marketplace, items: DataFrame) -> DataFrame:
    orders = extracts.filter_dated_orders(
        extracts.display_orders(market, extracts.aggregate_order_totals(items))
    )
    return encoding.add_order_index(orders.select("order_id", "purchased_at", "month"))
