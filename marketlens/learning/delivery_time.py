"""Delivery time prediction from features available at purchase time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import DELIVERED, ESTIMATED, PURCHASED
from marketlens.functions.columns import ColumnOrName
from marketlens.functions.times import day_of, elapsed_days
from marketlens.learning.order_model import OrderModel, log_scale
from marketlens.operators.joins import join_parent
from marketlens.plans.views import filter_commercial, customer_orders, item_totals
from marketlens.sources.schemas import ITEMS, SELLERS
from marketlens.sources.scratch import checkpoint
from marketlens.sources.tables import Marketplace

# Cap on log-scale predictions, so that converting them back to days cannot overflow a double.
_MAX_EXPONENT = 709.0


def _build_features() -> list[Column]:
    promised_days = elapsed_days(PURCHASED, ESTIMATED)
    return [
        promised_days > 0,
        log_scale(promised_days),
        log_scale(F.try_divide("freight_value", "items_count")),
        log_scale("items_count"),
        log_scale("revenue"),
        F.weekday(day_of(PURCHASED)) >= 4,
    ]


def _traits() -> dict[str, ColumnOrName]:
    return {
        "seller": "seller_id",
        "destination": "customer_state",
        "route": F.concat("seller_state", F.lit(">"), "customer_state"),
    }


# Fitted on log-transformed days, so that a few very slow deliveries do not skew predictions.
DELIVERY_TIME = OrderModel(
    family="gaussian",
    features=_build_features,
    traits=_traits,
    untrained_prediction=0.0,
)


def predict_delivery_days(
    market: Marketplace, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on delivered orders placed before ``cutoff``, save the model, and score later ones."""
    orders = checkpoint(_prepare_orders(market).filter(F.col("actual_days") >= 0))
    shipments = checkpoint(_prepare_shipments(market, orders))
    is_train = day_of(PURCHASED) < cutoff
    train_df = orders.filter(is_train).withColumn("label", log_scale("actual_days"))
    DELIVERY_TIME.train(train_df, shipments, model_dir)
    scored = DELIVERY_TIME.score(orders.filter(~is_train), shipments, model_dir)
    return scored.select("order_id", "actual_days", _predicted_days())


def score_open_orders(market: Marketplace, model_dir: str) -> DataFrame:
    """Return ``(order_id, predicted_days)`` for undelivered sales, using the saved model."""
    orders = checkpoint(_prepare_orders(market).filter(F.isnull("actual_days")))
    scored = DELIVERY_TIME.score(orders, _prepare_shipments(market, orders), model_dir)
    return scored.select("order_id", _predicted_days())


def _prepare_orders(market: Marketplace) -> DataFrame:
    return (
        filter_commercial(customer_orders(market, item_totals(market[ITEMS])))
        .filter(F.isnotnull(PURCHASED))
        .select(
            "order_id",
            PURCHASED,
            ESTIMATED,
            "customer_state",
            "items_count",
            "revenue",
            "freight_value",
            elapsed_days(PURCHASED, DELIVERED).alias("actual_days"),
        )
    )


def _prepare_shipments(market: Marketplace, orders: DataFrame) -> DataFrame:
    shipments = market.delivered(ITEMS).select("order_id", "seller_id").distinct()
    seller_states = market[SELLERS].select("seller_id", "seller_state")
    shipments = join_parent(shipments, seller_states, "seller_id", "left")
    return join_parent(
        shipments, orders.select("order_id", "customer_state"), "order_id"
    )


def _predicted_days() -> Column:
    days = F.expm1(F.least("prediction", F.lit(_MAX_EXPONENT)))
    return F.greatest(days, F.lit(0.0)).alias("predicted_days")
