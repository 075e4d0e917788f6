"""Entry points for running the models on a directory of Parquet tables.

Supervised models train on rows before a cutoff and return later rows with actual and predicted
values. If ``output_dir`` is omitted, models are saved to session-scoped scratch storage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.learning import delivery_time, forecast, review_risk, segments
from marketlens.plans.views import order_summary
from marketlens.sources.schemas import REVIEW_FOLLOWUPS, REVIEWS
from marketlens.sources.scratch import create_scratch_dir
from marketlens.sources.tables import Marketplace

TRAINING_CUTOFF = date(2024, 5, 1)
FIRST_FORECAST_MONTH = date(2024, 7, 1)


def predict_negative_review(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability of a negative review for orders placed on or after ``cutoff``.

    Uses delivery delay, basket features and target-encoded sellers and products to identify buyers
    worth contacting before they write a review.
    """
    market = Marketplace.read(spark, tables_dir)
    return review_risk.predict_negative_review(
        market, cutoff, output_dir or create_scratch_dir(spark)
    )


def predict_delivery_days(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict days to delivery for orders placed on or after ``cutoff``.

    Uses only features available at purchase time: the delivery estimate, basket, sellers and route.
    """
    market = Marketplace.read(spark, tables_dir)
    return delivery_time.predict_delivery_days(
        market, cutoff, output_dir or create_scratch_dir(spark)
    )


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments.

    Buyers are clustered by recency, frequency and monetary value (RFM). Segment 0 has the lowest
    lifetime values and segment 4 the highest.
    """
    return segments.customer_segments(
        order_summary(Marketplace.read(spark, tables_dir))
    )


def forecast_monthly_revenue(
    spark: SparkSession, tables_dir: str, cutoff: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Return three months of forecast and actual revenue per state.

    The forecast uses only orders before the cutoff month, so the actuals can be used to measure
    out-of-sample accuracy.
    """
    orders = order_summary(Marketplace.read(spark, tables_dir))
    return forecast.forecast_monthly_revenue(orders, cutoff)
