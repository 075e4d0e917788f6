"""Entry points for running cleaning steps, checks, views and reports on Parquet tables.

A commercial order has any status except canceled or unavailable. Revenue is the sum of item prices,
excluding freight. Checks run on raw rows; everything else uses deduplicated rows.
On a warehouse, checks run on the stored data, which is cleaned and has no exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    cleaning,
    constraints,
    customers,
    payments,
    products,
    profiling,
    quality,
    sales,
    views,
)
from marketlens.sources.schemas import (
    CATEGORIES,
    GEOLOCATION,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    WAREHOUSE_TABLES,
)
from marketlens.sources.tables import Marketplace


def assign_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign a deterministic, consecutive surrogate key to each geolocation row.

    The source has no key and many duplicates. All rows are kept, sorted by value and numbered from
    1, so that other tables can reference them.
    """
    return cleaning.assign_surrogate_key(
        Marketplace.read(spark, tables_dir).delivered(GEOLOCATION)
    )


def fill_blank_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the products with missing categories replaced by 'unknown'.

    A category is missing if it is null, empty or only spaces. Filling it ensures that every product
    can appear in the category reports.
    """
    return cleaning.fill_blank_category(Marketplace.read(spark, tables_dir)[PRODUCTS])


def ensure_unknown_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the category table with an 'unknown' row for uncategorized products.

    If that exact name already exists, the table is unchanged, regardless of its translation.
    """
    categories = Marketplace.read(spark, tables_dir)[CATEGORIES]
    return cleaning.ensure_unknown_category(categories).drop("added")


def backfill_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the category table with any missing categories that products reference.

    New rows use the category name as their translation and are flagged as ``added``. Every category
    referenced by a product exists in the result.
    """
    market = Marketplace.read(spark, tables_dir)
    return cleaning.backfill_categories(market[CATEGORIES], market.delivered(PRODUCTS))


def validate_primary_keys(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations of each of the nine primary keys; ``strict`` raises on any violation.

    A row is a violation if any key column is null or its key is not unique. Every occurrence is
    counted, so a row that appears twice counts as two.
    """
    return constraints.validate_primary_keys(
        Marketplace.read(spark, tables_dir), strict
    )


def validate_foreign_keys(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations of each of the seven foreign keys; ``strict`` raises on any violation.

    A row is a violation if it references a parent that does not exist. Null foreign keys pass.
    """
    return constraints.validate_foreign_keys(
        Marketplace.read(spark, tables_dir), strict
    )


def validate_value_checks(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations of each of the eight value checks; ``strict`` raises, except for dates.

    The checks cover state codes, allowed statuses and payment types, numeric ranges and order
    dates. The date check is enforced only for new orders.
    """
    return constraints.validate_value_checks(
        Marketplace.read(spark, tables_dir), strict=strict
    )


def validate_state_codes(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Check that customer and seller states are two uppercase letters; ``strict`` raises if not."""
    market = Marketplace.read(spark, tables_dir)
    return constraints.validate_value_checks(market, constraints.STATE_CHECKS, strict)


def validate_domains(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Check that order statuses and payment types are allowed values; ``strict`` raises if not."""
    market = Marketplace.read(spark, tables_dir)
    return constraints.validate_value_checks(market, constraints.DOMAIN_CHECKS, strict)


def validate_ranges(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Check numeric ranges in items, payments and reviews; ``strict`` raises on any violation."""
    market = Marketplace.read(spark, tables_dir)
    return constraints.validate_value_checks(market, constraints.RANGE_CHECKS, strict)


def validate_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return existing orders that fail the date check enforced for new orders.

    Separate flags mark a missing purchase time, a delivery before the purchase, and an estimated
    delivery before the purchase date. Use the result to correct historical data.
    """
    return constraints.validate_order_dates(
        Marketplace.read(spark, tables_dir).delivered(ORDERS)
    )


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing values in four important columns.

    Counts raw rows with no approval time, delivery time, review comment or product category.
    The related reports cannot use these rows.
    """
    return quality.missing_values(Marketplace.read(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count duplicated customer, order and product ids in the raw data.

    Counts ids, not rows. Tables without duplicates are omitted, so an empty result is a pass.
    """
    return quality.duplicate_keys(Marketplace.read(spark, tables_dir))


def invalid_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count negative prices, freight charges and payments.

    Reports do not filter out these amounts, so the counts indicate how reliable the totals are.
    """
    return quality.invalid_amounts(Marketplace.read(spark, tables_dir))


def lifecycle_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count late deliveries and order events dated before the purchase.

    Aggregates all raw order rows into one row. Estimated delivery times are at midnight, so an
    order that arrives during the estimated day counts as late.
    """
    return quality.lifecycle_anomalies(Marketplace.read(spark, tables_dir))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count orders without a customer, and items, payments and reviews without an order.

    The views exclude orphan rows, so these counts show how much data is missing from the reports.
    """
    return quality.orphan_rows(Marketplace.read(spark, tables_dir))


def untranslated_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return categories in use that need an English translation.

    Includes those that are missing from the category table, have no translation or use their own
    name as the translation. Sorted by product count, descending.
    """
    return quality.untranslated_categories(Marketplace.read(spark, tables_dir))


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column: null, blank and distinct counts, minimum, maximum and mode.

    Runs on the nine raw exports to reveal data quality issues that the predefined checks miss.
    """
    market = Marketplace.read(spark, tables_dir)
    tables = {table.name: market.delivered(table) for table in WAREHOUSE_TABLES}
    return profiling.profile_tables(tables)


def order_items_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per unit sold, with its order, customer, category and seller.

    This is the base view for all item-level reports. Items without a matching order, customer,
    product or seller are dropped. Canceled orders are kept, with ``is_commercial_order`` false.
    """
    return views.order_items_enriched(Marketplace.read(spark, tables_dir))


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per order, with its totals and delivery metrics.

    This is the base view for all order-level reports. A matching customer is required, but items,
    payments and reviews are optional: missing counts and sums are 0, and missing scores are null.
    """
    return views.order_summary(Marketplace.read(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by month.

    Covers commercial orders and includes average order value and basket size. Months without sales
    are omitted.
    """
    return views.monthly_sales(_read_sold_orders(spark, tables_dir))


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute first and last purchase, order count and lifetime value per unique customer.

    Covers commercial orders across all of a customer's records. Lifetime value is revenue
    to date.
    """
    return views.customer_metrics(_read_sold_orders(spark, tables_dir))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the headline KPIs for the whole business.

    Aggregates commercial orders into one row: revenue, order value, customers, repeat customer
    rate, delivery time and review score.
    """
    return sales.headline_kpis(_read_sold_orders(spark, tables_dir))


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute revenue and month-over-month change for each calendar month.

    Spans the first through the last month with sales. Missing months are filled with zeros, so the
    change is always relative to the previous calendar month.
    """
    return sales.monthly_revenue_trend(monthly_sales(spark, tables_dir))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank categories by revenue.

    Covers items in commercial orders. Categories with the same English name are grouped together.
    """
    return sales.category_revenue(_read_sold_items(spark, tables_dir))


def state_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank customer states by revenue.

    Covers items in commercial orders, so orders without items are not counted. State codes are
    not normalized.
    """
    return sales.state_revenue(_read_sold_items(spark, tables_dir))


def top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 sellers by revenue.

    Covers items in commercial orders. Equal revenues share a rank, and ties at the cutoff are
    broken by lowest id.
    """
    return sales.top_sellers(_read_sold_items(spark, tables_dir))


def repeat_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the repeat customer rate and customer lifetime value.

    Returns one row. A repeat customer has two or more commercial orders.
    """
    return customers.repeat_customer_summary(customer_metrics(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 customers by lifetime value.

    Equal values share a rank, and ties at the cutoff are broken by lowest id.
    """
    return customers.top_customers(customer_metrics(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month.

    Comparing cohorts at the same age shows whether retention is improving. Months in which a
    cohort made no purchases are omitted.
    """
    return customers.cohort_retention(_read_sold_orders(spark, tables_dir))


def monthly_basket_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute average units and distinct products per order, by month.

    Comparing the two averages distinguishes multiple units of one product from mixed baskets.
    """
    return customers.monthly_basket_size(_read_sold_orders(spark, tables_dir))


def best_worst_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten best-selling and ten worst-selling products, including ties.

    Ranks by units sold, then revenue. Products with no sales are excluded, and all products tied
    at a qualifying rank are included.
    """
    return products.best_worst_products(_read_sold_items(spark, tables_dir))


def category_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute revenue minus freight per category.

    There is no cost data, so this is a margin proxy that shows where freight erodes revenue.
    """
    return products.category_margin(_read_sold_items(spark, tables_dir))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the value, share and rank of each payment type.

    Covers all payments, including those for canceled orders. An order with two payment types
    counts under both.
    """
    return payments.payment_mix(Marketplace.read(spark, tables_dir)[PAYMENTS])


def installment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate payments by number of installments.

    Shows how much is bought on credit, and whether larger payments use more installments.
    """
    return payments.installment_profile(Marketplace.read(spark, tables_dir)[PAYMENTS])


def _read_sold_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.order_items_enriched(
        views.prefilter_commercial_orders(Marketplace.read(spark, tables_dir))
    )


def _read_sold_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.order_summary(
        views.prefilter_commercial_orders(Marketplace.read(spark, tables_dir))
    )
