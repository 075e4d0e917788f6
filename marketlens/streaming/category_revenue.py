"""Monthly revenue per category, updated incrementally from a stream of order items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.numbers import sum_money
from marketlens.plans.views import filter_commercial, order_items_enriched
from marketlens.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, SELLERS
from marketlens.sources.tables import Marketplace
from marketlens.streaming.feeds import BatchOutput, publish_batches

CATEGORY_REVENUE = "category_revenue"
_KEY = ("order_month", "category_name")


def track_category_revenue(
    items: DataFrame,
    market: Marketplace,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that aggregates items into the ``category_revenue`` table.

    Items are enriched from ``market`` exactly as in the reports, so the totals match.
    """

    def write_batch(batch_df: DataFrame, output: BatchOutput) -> None:
        sold_items = filter_commercial(
            order_items_enriched(_prefilter_marketplace(batch_df, market))
        )
        increments = sold_items.groupBy(*_KEY).agg(
            F.count("*").alias("units_sold"), sum_money("price").alias("revenue")
        )
        output.add_to(CATEGORY_REVENUE, increments, _KEY)

    return publish_batches(
        items.drop("shipping_limit_date"), output_dir, write_batch, trigger_interval
    )


def _prefilter_marketplace(items: DataFrame, market: Marketplace) -> Marketplace:
    """Prefilter the marketplace to an item batch and its parents to avoid full-table shuffles."""
    for parent in (ORDERS, PRODUCTS, SELLERS):
        market = market.narrowed(parent, items)
    return market.narrowed(CUSTOMERS, market.delivered(ORDERS)).replacing(
        {ITEMS: items}
    )
