"""Seller performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import is_negative
from marketlens.functions.numbers import mean, rate, sum_money, sum_money_or_zero
from marketlens.operators.joins import join_parent
from marketlens.operators.ordering import with_rank
from marketlens.plans.views import (
    filter_commercial,
    commercial_order_ids,
    customer_orders,
    review_totals,
)
from marketlens.sources.schemas import ITEMS, PRODUCTS, REVIEWS, SELLERS
from marketlens.sources.scratch import checkpoint
from marketlens.sources.tables import Marketplace

# Sweeps between two checkpoints share one query plan, in which Spark shuffles the observations only
# once by seller and once by product.
_SWEEPS_PER_CHECKPOINT = 3


def seller_scorecard(market: Marketplace) -> DataFrame:
    """Return revenue, revenue rank, delay rate and review metrics for every seller.

    An order counts once for each of its sellers.
    """
    items = market[ITEMS]
    for table in (PRODUCTS, SELLERS):
        items = join_parent(items, market[table].select(*table.key), table.key)
    orders = filter_commercial(customer_orders(market, review_totals(market[REVIEWS])))
    shipments = (
        join_parent(items, orders, "order_id")
        .groupBy(
            "seller_id",
            "order_id",
            "is_delayed",
            F.col("avg_review_score").alias("score"),
        )
        .agg(F.count("*").alias("units"), sum_money("price").alias("price"))
    )
    seller_metrics = shipments.groupBy("seller_id").agg(
        F.sum("units").alias("units_sold"),
        sum_money_or_zero("price").alias("revenue"),
        F.count("*").alias("orders"),
        rate(F.count_if("is_delayed"), F.count("is_delayed")).alias("delayed_rate"),
        mean("score").alias("average_review_score"),
        rate(F.count_if(is_negative("score")), F.count("score")).alias("negative_rate"),
    )
    return with_rank(seller_metrics, "revenue", "revenue_rank").select(
        "seller_id",
        "units_sold",
        "revenue",
        "revenue_rank",
        "orders",
        "delayed_rate",
        "average_review_score",
        "negative_rate",
    )


def adjusted_seller_scores(
    market: Marketplace, sweeps: int = 10, shrinkage: float = 10.0
) -> DataFrame:
    """Return each seller's mean review score, both raw and adjusted for product effects.

    A score is modelled as the global mean plus a seller effect plus a product effect. Each
    backfitting sweep refits the seller effects and then the product effects. ``shrinkage`` adds
    that many zero-effect pseudo-observations, pulling sellers with few reviews towards the mean.
    """
    scores = checkpoint(_aggregate_seller_product_scores(market))
    global_mean = (
        scores.agg(F.try_divide(F.sum("points"), F.sum("observations"))).first()[0]
        or 0.0
    )
    scores = scores.withColumn(
        "excess", F.col("points") - F.col("observations") * global_mean
    )

    residual = F.sum(F.col("excess") - F.col("observations") * F.col("effect"))
    effect = residual / (F.sum("observations") + shrinkage)
    with_product_effects = scores.withColumn("effect", F.lit(0.0))
    # The final aggregation serves as the last sweep, whose product effects would go unused.
    for sweep in range(1, sweeps):
        seller_effects = with_product_effects.groupBy("seller_id").agg(
            effect.alias("effect")
        )
        with_seller_effects = join_parent(scores, seller_effects, "seller_id")
        product_effects = with_seller_effects.groupBy("product_id").agg(
            effect.alias("effect")
        )
        if sweep % _SWEEPS_PER_CHECKPOINT == 0:
            product_effects = checkpoint(product_effects)
        with_product_effects = join_parent(scores, product_effects, "product_id")
    return with_product_effects.groupBy("seller_id").agg(
        F.sum("observations").alias("observations"),
        (F.sum("points") / F.sum("observations")).alias("raw_score"),
        (effect + global_mean).alias("adjusted_score"),
    )


def _aggregate_seller_product_scores(market: Marketplace) -> DataFrame:
    """Return the sufficient statistics: scored order count and score sum per seller and product."""
    scores = (
        review_totals(market[REVIEWS]).select("order_id", "exact_review_score").dropna()
    )
    orders = scores.join(commercial_order_ids(market), "order_id")
    items = (
        market.delivered(ITEMS).select("order_id", "seller_id", "product_id").dropna()
    )
    return (
        join_parent(items.distinct(), orders, "order_id")
        .groupBy("seller_id", "product_id")
        .agg(
            F.count("*").alias("observations"),
            F.sum("exact_review_score").alias("points"),
        )
    )
