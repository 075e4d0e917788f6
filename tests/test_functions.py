"""Tests for column functions on edge cases where Spark's built-ins give different results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import business, geo, numbers, times
from tests.support import make_df, collect_rows


def test_mean_is_rounded_only_once(spark):
    amount = F.when(F.col("id") == 0, 100).otherwise(0).cast("decimal(12,2)")
    assert spark.range(20_001).agg(numbers.mean(amount)).first()[0] == 0


def test_division_rounds_half_up_and_handles_zero_and_null(spark):
    df = make_df(
        spark, "a int, b int", [(1, 8), (-1, 8), (201, 200), (1, 0), (None, 1)]
    )
    assert collect_rows(
        df.select(numbers.average_per("a", "b"), numbers.ratio_or_zero("a", "b"))
    ) == [
        (Decimal("0.13"), 0.125),
        (Decimal("-0.13"), -0.125),
        (Decimal("1.01"), 1.005),
        (None, 1.0),
        (None, 0.0),
    ]


@pytest.mark.parametrize(
    ("start", "end", "whole", "fractional"),
    [
        ("2020-01-01 23:00", "2020-01-05 11:00", 3, 3.5),
        ("2020-01-05 11:00", "2020-01-01 23:00", -3, -3.5),
        ("2023-03-12 02:30", "2023-03-13 02:30", 1, 1.0),
        ("2020-01-01 00:00:00.000001", "2020-01-02 00:00", 0, 1 - 1e-6 / 86_400),
    ],
)
def test_elapsed_days_are_timezone_independent(spark, start, end, whole, fractional):
    timestamps = [(datetime.fromisoformat(start), datetime.fromisoformat(end))]
    df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", timestamps)
    days = df.select(times.whole_days("a", "b"), times.elapsed_days("a", "b")).first()
    assert tuple(days) == (whole, pytest.approx(fractional, abs=1e-14))


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    df = make_df(
        spark,
        "text string",
        [(None,), ("",), ("  ",), ("\t",), ("\N{NO-BREAK SPACE}",)],
    )
    flags = [flag for (flag,) in collect_rows(df.select(business.is_blank("text")))]
    assert flags == [True, True, True, False, False]


@pytest.mark.parametrize(
    ("lat", "lng", "km"), [(10, 20, 0), (11, 20, 111.19), (-10, -160, 20015.09)]
)
def test_great_circle_distance(spark, lat, lng, km):
    def make_point(lat, lng):
        return F.struct(F.lit(lat).alias("lat"), F.lit(lng).alias("lng"))

    distance = (
        spark.range(1)
        .select(geo.great_circle_km(make_point(10, 20), make_point(lat, lng)))
        .first()[0]
    )
    assert distance == pytest.approx(km, abs=0.01)
