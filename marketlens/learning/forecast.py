"""Top-down revenue forecasts: a marketplace-wide trend allocated to states by recent share.

Monthly revenue in small states is too noisy to fit separate trends, but shares are fairly stable.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import or_default
from marketlens.functions.numbers import money_or_zero, sum_money
from marketlens.functions.times import month_range, months_apart
from marketlens.plans.views import filter_commercial
from marketlens.sources.scratch import checkpoint


def forecast_monthly_revenue(
    orders: DataFrame, first_month: date, horizon_months: int = 3, decay: float = 0.9
) -> DataFrame:
    """Return forecast and actual revenue per state, fitted on orders before ``first_month``.

    ``orders`` is the order summary view. History is exponentially weighted: each month has
    ``decay`` times the weight of the following month.
    """
    origin = F.lit(first_month.replace(day=1))
    sales = checkpoint(
        filter_commercial(orders)
        .filter(F.col("order_month").isNotNull())
        .groupBy(or_default("customer_state", "").alias("state"), "order_month")
        .agg(sum_money("revenue").alias("revenue"))
    )
    month_offset = months_apart(origin, "order_month")
    weight = F.pow(F.lit(decay), -month_offset)
    history = sales.filter(month_offset < 0)
    intercept, slope = _fit_daily_trend(history, month_offset, weight)

    weighted_revenue = F.greatest(F.sum(weight * F.col("revenue")), F.lit(0.0))
    share = F.try_divide("recent", F.sum("recent").over(Window.partitionBy()))
    forecast_month = F.explode(
        month_range(origin, F.add_months(origin, horizon_months - 1))
    )
    total_forecast = (
        F.greatest(intercept + slope * month_offset, F.lit(0.0)) * _days_in_month()
    )
    return (
        history.groupBy("state")
        .agg(weighted_revenue.alias("recent"))
        .withColumn("share", or_default(share, 0.0))
        .withColumn("order_month", forecast_month)
        .join(sales, ["state", "order_month"], "left")
        .select(
            "state",
            "order_month",
            money_or_zero("revenue").alias("actual_revenue"),
            (F.col("share") * total_forecast).alias("forecast_revenue"),
        )
    )


def _fit_daily_trend(
    history: DataFrame, month_offset: Column, weight: Column
) -> tuple[float, float]:
    """Fit the daily revenue intercept and slope by weighted least squares on months with sales."""
    monthly = history.groupBy("order_month").agg(
        F.sum("revenue").cast("double").alias("revenue")
    )
    daily_revenue = F.col("revenue") / _days_in_month()
    moments = (
        month_offset,
        daily_revenue,
        month_offset * month_offset,
        month_offset * daily_revenue,
    )
    means = (F.try_divide(F.sum(weight * moment), F.sum(weight)) for moment in moments)
    x, y, xx, xy = (mean or 0.0 for mean in monthly.agg(*means).first())
    variance = xx - x * x
    slope = (xy - x * y) / variance if variance > 1e-6 else 0.0
    return y - slope * x, slope


def _days_in_month() -> Column:
    return F.dayofmonth(F.last_day("order_month"))
