"""Market basket analysis of products frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.cooccurrence import find_recurring_pairs
from marketlens.operators.joins import join_parent
from marketlens.plans.views import commercial_order_ids
from marketlens.sources.schemas import ITEMS
from marketlens.sources.scratch import checkpoint
from marketlens.sources.tables import Marketplace


def products_bought_together(market: Marketplace) -> DataFrame:
    """Return all product pairs that co-occur in at least two commercial orders.

    ``lift`` is the ratio of observed co-occurrences to those expected for independent products.
    """
    order_products = (
        market.delivered(ITEMS).select("order_id", "product_id").dropna().distinct()
    )
    basket_items = checkpoint(
        join_parent(order_products, commercial_order_ids(market), "order_id").toDF(
            "basket", "item"
        )
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return find_recurring_pairs(basket_items).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("together").alias("orders_together"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (F.col("together").cast("double") * basket_count / support_product).alias(
            "lift"
        ),
    )
