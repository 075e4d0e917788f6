"""Product sales and category margin reports. ``items`` is the enriched item view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import mean, rate, sum_money
from marketlens.operators.counting import union_all
from marketlens.operators.ordering import top_with_ties
from marketlens.plans.sales import item_sales_aggregates
from marketlens.plans.views import filter_commercial
from marketlens.sources.scratch import checkpoint


def best_worst_products(items: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top and bottom products with sales, by units then revenue, including ties."""
    product_sales = checkpoint(
        filter_commercial(items)
        .groupBy("product_id", "category_name")
        .agg(*item_sales_aggregates(), mean("price").alias("average_price"))
    )
    segment_dfs = (
        top_with_ties(
            product_sales, limit, ["units_sold", "revenue"], "rank", descending
        ).select(
            F.lit(segment).alias("segment"),
            "rank",
            "product_id",
            "category_name",
            "units_sold",
            "orders",
            "revenue",
            "average_price",
        )
        for segment, descending in (("best_selling", True), ("worst_selling", False))
    )
    return union_all(segment_dfs).orderBy("segment", "rank", "product_id")


def category_margin(items: DataFrame) -> DataFrame:
    """Estimate margin per category as price minus freight, over items where both are non-null."""
    return (
        filter_commercial(items)
        .groupBy("category_name")
        .agg(
            sum_money("price").alias("revenue"),
            sum_money("freight_value").alias("freight_value"),
            sum_money(F.col("price") - F.col("freight_value")).alias("margin_proxy"),
        )
        .withColumn("margin_proxy_rate", rate("margin_proxy", "revenue"))
        .orderBy(F.desc_nulls_first("margin_proxy"), "category_name")
    )
