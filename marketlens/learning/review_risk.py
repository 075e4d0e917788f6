"""Negative review prediction from an order's delivery, basket and seller features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import DELIVERED, ESTIMATED, PURCHASED, is_negative
from marketlens.functions.times import day_of, elapsed_days
from marketlens.learning.order_model import OrderModel, log_scale
from marketlens.plans.views import (
    filter_commercial,
    customer_orders,
    item_totals,
    review_totals,
)
from marketlens.sources.schemas import ITEMS, REVIEWS
from marketlens.sources.scratch import checkpoint
from marketlens.sources.tables import Marketplace


def _build_features() -> list[Column]:
    days_late = elapsed_days(ESTIMATED, DELIVERED)
    return [
        F.isnull(DELIVERED),
        days_late > 0,
        log_scale(days_late),
        log_scale(elapsed_days(PURCHASED, DELIVERED)),
        log_scale("items_count"),
        log_scale("revenue"),
    ]


REVIEW_RISK = OrderModel(
    family="binomial",
    features=_build_features,
    traits=lambda: {"seller": "seller_id", "product": "product_id"},
    untrained_prediction=0.5,
)


def predict_negative_review(
    market: Marketplace, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on reviewed orders placed before ``cutoff``, save the model, and score later ones."""
    orders = checkpoint(_prepare_orders(market).filter(F.isnotnull("is_negative")))
    seller_products = checkpoint(_get_order_seller_products(market))
    is_train = day_of(PURCHASED) < cutoff
    train_df = orders.filter(is_train).withColumn(
        "label", F.col("is_negative").cast("double")
    )
    REVIEW_RISK.train(train_df, seller_products, model_dir)
    return REVIEW_RISK.score(
        orders.filter(~is_train), seller_products, model_dir
    ).select("order_id", "is_negative", F.col("prediction").alias("probability"))


def score_unreviewed_orders(market: Marketplace, model_dir: str) -> DataFrame:
    """Return ``(order_id, probability)`` for sales with no review score, using the saved model."""
    orders = checkpoint(_prepare_orders(market).filter(F.isnull("is_negative")))
    return REVIEW_RISK.score(
        orders, _get_order_seller_products(market), model_dir
    ).select("order_id", F.col("prediction").alias("probability"))


def _prepare_orders(market: Marketplace) -> DataFrame:
    totals = review_totals(market[REVIEWS]), item_totals(market[ITEMS])
    return (
        filter_commercial(customer_orders(market, *totals))
        .filter(F.isnotnull(PURCHASED))
        .select(
            "order_id",
            PURCHASED,
            DELIVERED,
            ESTIMATED,
            "items_count",
            "revenue",
            is_negative("exact_review_score").alias("is_negative"),
        )
    )


def _get_order_seller_products(market: Marketplace) -> DataFrame:
    return (
        market.delivered(ITEMS).select("order_id", "seller_id", "product_id").distinct()
    )
