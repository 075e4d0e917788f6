"""Entry points for running the insight queries on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.insights import (
    accounts,
    allocation,
    assortment,
    baskets,
    cities,
    distance,
    estimates,
    fulfilment,
    loyalty,
    reconciliation,
    sellers,
    track_record,
)
from marketlens.plans.views import order_items_enriched, order_summary
from marketlens.sources.schemas import ORDERS
from marketlens.sources.tables import Marketplace


def reconcile_report_and_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile monthly order counts and revenue between the reports and the dashboard.

    Compares the three definitions in use and counts the orders that have no items.
    """
    return reconciliation.reconcile_report_and_dashboard(
        Marketplace.read(spark, tables_dir)
    )


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find orders whose payments do not match the amount due.

    The amount due is item prices plus freight. Each mismatch is classified as no items, no
    payments, underpaid or overpaid.
    """
    return reconciliation.reconcile_payments(Marketplace.read(spark, tables_dir))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return revenue, rank, delay rate and review metrics for every seller.

    Extends the top-20 report to all sellers. An order with several sellers counts once for each.
    """
    return sellers.seller_scorecard(Marketplace.read(spark, tables_dir))


def adjusted_seller_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return seller review scores adjusted for product mix.

    A raw mean penalises sellers of products that are rated poorly regardless of seller, and is
    noisy for sellers with few reviews. The adjusted score corrects for both.
    """
    return sellers.adjusted_seller_scores(Marketplace.read(spark, tables_dir))


def delivery_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return delivery time and delays per 250 km band of seller-to-customer distance.

    Distinguishes long routes from slow carriers. Origin and destination are geocoded to the median
    coordinates of their zip code prefixes.
    """
    return distance.delivery_by_distance(Marketplace.read(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with their lift.

    Lists every pair found in two or more commercial orders. A lift above 1 means that the products
    co-occur more often than expected by chance, which makes them candidates for a bundle.
    """
    return baskets.products_bought_together(Marketplace.read(spark, tables_dir))


def linked_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group customers that are linked by shared review ids.

    A review shared by two customers' orders suggests one buyer with two accounts, whose repeat
    purchases the customer reports miss. Each group is a connected component of these links.
    """
    return accounts.linked_customer_groups(Marketplace.read(spark, tables_dir))


def approx_delivery_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of delivery days.

    Results are per customer state, and overall under a null state. Percentiles expose the slow
    deliveries that cause complaints, which a mean hides.
    """
    return estimates.delivery_percentiles(Marketplace.read(spark, tables_dir))


def approx_best_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return products with at least 0.1 percent of all units sold, with estimated counts.

    Finds the heavy hitters without computing an exact count for every product.
    """
    return estimates.best_selling_products(Marketplace.read(spark, tables_dir))


def late_delivery_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down monthly late deliveries by the fulfilment step that caused the delay.

    Attributes delays to payment approval, sellers or carriers, with the review score for each.
    """
    return fulfilment.late_delivery_causes(Marketplace.read(spark, tables_dir))


def open_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day.

    The delivery reports only cover delivered orders, so the backlog reveals delays earlier.
    """
    return fulfilment.open_order_backlog(Marketplace.read(spark, tables_dir)[ORDERS])


def repurchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count repeat purchases by days since the previous purchase.

    Helps decide when to send a reminder and when to consider a buyer churned.
    """
    return loyalty.repurchase_intervals(
        order_summary(Marketplace.read(spark, tables_dir))
    )


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each month's revenue change by new, returning, retained and lapsed buyers.

    Explains the growth or decline shown in the monthly trend report.
    """
    return loyalty.revenue_bridge(order_summary(Marketplace.read(spark, tables_dir)))


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify sold products as A, B or C: the first 80, next 15 and last 5 percent of revenue.

    Extends the best and worst products report to the whole catalogue, to help prioritise products.
    """
    return assortment.product_abc_classes(
        order_items_enriched(Marketplace.read(spark, tables_dir))
    )


def canonical_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each spelling of a city to its canonical name.

    City names are free text, so differences in case, accents and whitespace break grouping.
    """
    return cities.canonical_city_names(Marketplace.read(spark, tables_dir))


def allocate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocate each order's payments to its items, per payment type.

    An order's allocations sum to its payments to the cent, so payments can be reported by seller
    or product without double counting.
    """
    return allocation.allocate_payments(Marketplace.read(spark, tables_dir))


def seller_record_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the seller's order count, late deliveries and review score as of each purchase.

    The metrics are point-in-time correct, so they show whether a bad order was predictable and can
    be used as model features without data leakage.
    """
    return track_record.seller_record_at_purchase(Marketplace.read(spark, tables_dir))
