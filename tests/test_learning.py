"""Tests for held-out model accuracy and behaviour on edge-case or missing historical data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import Marketplace
from marketlens.learning import forecast, queries, review_risk
from marketlens.plans.views import order_summary
from marketlens.sources.schemas import CUSTOMERS, ORDERS, REVIEWS
from tests.samples import at
from tests.support import assert_same_rows, run_sql_definition, collect_rows


def area_under_curve(predictions_pdf):
    ranks = predictions_pdf["probability"].rank()
    labels = predictions_pdf["is_negative"]
    num_events = labels.sum()
    return (ranks[labels].sum() - num_events * (num_events + 1) / 2) / (
        num_events * (~labels).sum()
    )


def test_review_risk_is_accurate_without_label_leakage(spark, tmp_path, small_dir):
    scored_df = queries.predict_negative_review(spark, small_dir)
    scored_pdf = scored_df.toPandas()
    assert area_under_curve(scored_pdf) >= 0.68
    assert scored_pdf["probability"].mean() == pytest.approx(
        scored_pdf["is_negative"].mean(), abs=0.08
    )

    market = Marketplace.read(spark, small_dir)
    zeroed_score = F.when(
        F.col("order_id").isin(*scored_pdf["order_id"]), F.col("review_score") * 0
    )
    altered_df = market[REVIEWS].withColumn(
        "review_score", zeroed_score.otherwise(F.col("review_score"))
    )
    rescored_df = review_risk.predict_negative_review(
        market.replacing({REVIEWS: altered_df}), queries.TRAINING_CUTOFF, str(tmp_path)
    )
    assert_same_rows(rescored_df.drop("is_negative"), scored_df.drop("is_negative"))


def test_segments_have_low_within_cluster_variance(spark, small_dir):
    customers_pdf = queries.customer_segments(spark, small_dir).toPandas()
    features = customers_pdf[["recency_days", "order_count", "lifetime_value"]].astype(
        float
    )
    features.iloc[:, 1:] = np.log1p(features.iloc[:, 1:].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers_pdf["segment"]).transform("mean")

    assert set(customers_pdf["segment"]) == set(range(5))
    assert (
        features.groupby(customers_pdf["segment"])["lifetime_value"]
        .mean()
        .is_monotonic_increasing
    )
    assert (residuals**2).to_numpy().sum() <= 0.4 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("tables", ["odd_dir", "example_dir"])
def test_segments_cover_every_identified_customer(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    rows = collect_rows(queries.customer_segments(spark, tables_dir))

    assert_same_rows(
        [row[:-1] for row in rows], run_sql_definition("buyer_figures", tables_dir)
    )
    assert {row[-1] for row in rows} <= set(range(5))


def test_forecast_outperforms_historical_mean_baseline(spark, medium_dir):
    forecast_pdf = queries.forecast_monthly_revenue(spark, medium_dir).toPandas()
    actual = forecast_pdf["actual_revenue"].astype(float)
    baseline = forecast_pdf["state"].map(
        dict(run_sql_definition("mean_monthly_revenue", medium_dir))
    )

    assert (forecast_pdf["forecast_revenue"] - actual).abs().sum() <= 0.7 * (
        baseline - actual
    ).abs().sum()


def test_forecast_reports_actuals_without_data_leakage(spark, odd_dir):
    rows = collect_rows(queries.forecast_monthly_revenue(spark, odd_dir))
    history_df = order_summary(Marketplace.read(spark, odd_dir)).where(
        "order_month < '2024-07-01'"
    )
    forecast_df = forecast.forecast_monthly_revenue(
        history_df, queries.FIRST_FORECAST_MONTH
    )

    assert_same_rows(
        [row[:3] for row in rows], run_sql_definition("revenue_after_history", odd_dir)
    )
    assert_same_rows(
        forecast_df.drop("actual_revenue"), [(*row[:2], row[3]) for row in rows]
    )
    assert all(0 <= row[3] < float("inf") for row in rows)
