"""All data-quality checks and business reports as one job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.counting import count_rows
from marketlens.operators.joins import join_parent
from marketlens.plans import (
    customers,
    delivery,
    payments,
    products,
    quality,
    sales,
    views,
)
from marketlens.session import run_concurrently
from marketlens.sources.releases import Releases
from marketlens.sources.schemas import (
    BUSINESS_TABLES,
    CUSTOMERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
)
from marketlens.sources.scratch import PARQUET_CODEC, Staging, staging
from marketlens.sources.tables import Marketplace


@dataclass(frozen=True)
class Report:
    """A report definition, named after its builder. ``inputs`` names the shared inputs it needs."""

    section: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.build.__name__


REPORTS = (
    Report("quality", quality.missing_values, ("market",)),
    Report("quality", quality.duplicate_keys, ("market",)),
    Report("quality", quality.invalid_amounts, ("market",)),
    Report("quality", quality.lifecycle_anomalies, ("market",)),
    Report("quality", quality.orphan_rows, ("market",)),
    Report("quality", quality.untranslated_categories, ("market",)),
    Report("kpi", sales.headline_kpis, ("orders",)),
    Report("sales", sales.monthly_revenue_trend, ("months",)),
    Report("sales", sales.category_revenue, ("items",)),
    Report("sales", sales.state_revenue, ("items",)),
    Report("sales", sales.top_sellers, ("items",)),
    Report("customers", customers.repeat_customer_summary, ("persons",)),
    Report("customers", customers.top_customers, ("persons",)),
    Report("customers", customers.cohort_retention, ("orders",)),
    Report("customers", customers.monthly_basket_size, ("orders",)),
    Report("products", products.best_worst_products, ("items",)),
    Report("products", products.category_margin, ("items",)),
    Report("delivery_reviews", delivery.delivery_by_state, ("orders",)),
    Report("delivery_reviews", delivery.review_by_delivery_bucket, ("orders",)),
    Report("delivery_reviews", delivery.review_by_category, ("items", "reviews")),
    Report("delivery_reviews", delivery.negative_review_reasons, ("orders",)),
    Report("payments", payments.payment_mix, ("payments",)),
    Report("payments", payments.installment_profile, ("payments",)),
)
# View columns that no report uses. Dropping them eliminates the payments join.
_UNUSED_COLUMNS = ("order_status", "customer_city", "payment_value", "max_installments")


def run_reports(spark: SparkSession, market: Marketplace, output_dir: str) -> DataFrame:
    """Publish all reports by name in a single release and return ``(report, section, row_count)``.

    Input files are listed once up front, so all reports read the same snapshot even if new files
    arrive during the run.
    """
    run_concurrently(spark, market.delivered, BUSINESS_TABLES)
    with Releases(spark, output_dir).publish() as release, staging(
        spark, PARQUET_CODEC
    ) as stage:
        inputs = _build_shared_inputs(market, stage)

        def write_report(report: Report) -> DataFrame:
            return release.write(
                report.name, report.build(*map(inputs.get, report.inputs))
            )

        report_dfs = run_concurrently(spark, write_report, REPORTS)
    counts = count_rows({report.name: df for report, df in report_dfs.items()})
    sections = F.create_map(
        *(F.lit(text) for r in REPORTS for text in (r.name, r.section))
    )
    return counts.select("name", sections[F.col("name")], "rows").toDF(
        "report", "section", "row_count"
    )


def _build_shared_inputs(
    market: Marketplace, stage: Staging
) -> dict[str, DataFrame | Marketplace]:
    """Build the shared report inputs, deduplicating and computing the two large views only once."""
    deduped = market.without_copies(stage, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS)
    orders = views.order_summary(deduped).drop(*_UNUSED_COLUMNS)
    reviews = deduped[REVIEWS]
    if market.stores(views.ORDER_VIEW):
        items = views.order_items_enriched(market)
    else:
        # Reports never output order IDs, so shuffle a numeric surrogate key instead.
        orders = stage.keep(
            orders.withColumn("order_no", F.monotonically_increasing_id())
        )
        keyed_reviews = join_parent(
            reviews, orders.select("order_id", "order_no"), "order_id"
        )
        reviews = keyed_reviews.withColumn("order_id", F.col("order_no"))
        null_columns = dict.fromkeys(_UNUSED_COLUMNS, F.lit(None))
        commercial_orders = (
            views.filter_commercial(orders)
            .drop("freight_value")
            .withColumns(null_columns)
        )
        items = stage.keep(
            views.order_items_enriched(market, commercial_orders, "order_no").drop(
                *_UNUSED_COLUMNS
            )
        )
    return {
        "market": market,
        "orders": orders,
        "items": items,
        "months": views.monthly_sales(orders),
        "persons": views.customer_metrics(orders),
        "reviews": reviews,
        "payments": deduped[PAYMENTS],
    }
