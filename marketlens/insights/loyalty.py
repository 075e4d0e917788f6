"""Repeat purchases and their effect on revenue. ``orders`` is the order summary view.

Orders are first aggregated to one row per person and day or month. This bounds each person's
window partition by the date range, regardless of how many orders they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.business import PERSON, PURCHASED
from marketlens.functions.columns import first_match
from marketlens.functions.numbers import rate, sum_money, sum_money_or_zero
from marketlens.functions.times import day_of, months_apart
from marketlens.plans.views import filter_commercial

# Bands of time between two purchases, with their inclusive upper bounds in days.
GAP_BANDS = {"001-007": 7, "008-030": 30, "031-090": 90, "091-180": 180, "181-365": 365}
LONGEST_BAND = "366+"

BUYER_TYPES = ("new", "returning", "retained", "lapsed", "unidentified")


def repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Return the distribution of days between a person's consecutive purchases.

    Orders on the same day count as one purchase. Each band reports the number of repeat purchases,
    how many of those were second purchases, and the cumulative share of all repeat purchases.
    """
    person_window = Window.partitionBy(PERSON).orderBy("day")
    purchases = (
        filter_commercial(orders)
        .select(PERSON, day_of(PURCHASED).alias("day"))
        .dropna()
        .distinct()
        .withColumn("gap", F.datediff("day", F.lag("day").over(person_window)))
        .withColumn("number", F.row_number().over(person_window))
    )
    band_conditions = {
        label: F.col("gap") <= bound for label, bound in GAP_BANDS.items()
    }
    repeats = F.sum("repeat_purchases")
    share = rate(
        repeats.over(Window.orderBy("gap_days")), repeats.over(Window.partitionBy())
    )
    return (
        purchases.filter(F.col("number") > 1)
        .groupBy(first_match(band_conditions, LONGEST_BAND).alias("gap_days"))
        .agg(
            F.count("*").alias("repeat_purchases"),
            F.count_if(F.col("number") == 2).alias("second_purchases"),
        )
        .withColumn("cumulative_share", share)
        .orderBy("gap_days")
    )


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """Break down the month-over-month revenue change by buyer type.

    ``new`` buyers have no earlier purchase; ``returning`` buyers do, but not in the previous month.
    ``retained`` buyers bought in both months and contribute their change in spend. ``lapsed``
    buyers subtract their previous month's spend. Together with the change for ``unidentified``
    buyers, these sum exactly to ``revenue`` minus ``previous_revenue``.
    """
    deltas = _revenue_deltas(orders)
    amount = F.col("amount")
    is_sale = F.col("is_sale")
    monthly = deltas.groupBy("order_month").agg(
        sum_money_or_zero(F.when(~is_sale, -amount)).alias("previous_revenue"),
        *(
            sum_money_or_zero(F.when(F.col("kind") == kind, amount)).alias(
                f"{kind}_change"
            )
            for kind in BUYER_TYPES
        ),
        sum_money_or_zero(F.when(is_sale, amount)).alias("revenue"),
    )
    # Drop the month after the data ends, in which every buyer would appear to have lapsed.
    in_range = F.col("order_month") < F.max("order_month").over(Window.partitionBy())
    return (
        monthly.withColumn("keep", in_range)
        .filter("keep")
        .drop("keep")
        .orderBy("order_month")
    )


def _revenue_deltas(orders: DataFrame) -> DataFrame:
    """Emit each person's monthly spend as two deltas: positive that month, negative the next."""

    def build_delta(month: Column, kind: Column, is_sale: bool) -> Column:
        amount = F.col("spent") if is_sale else -F.col("spent")
        fields = {
            "order_month": month,
            "kind": kind,
            "amount": amount,
            "is_sale": F.lit(is_sale),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    month = F.col("order_month")
    person_window = Window.partitionBy(PERSON).orderBy("order_month")
    prev_gap = months_apart(F.lag(month).over(person_window), month)
    next_gap = months_apart(month, F.lead(month).over(person_window))
    unidentified_rule = {"unidentified": F.isnull(PERSON)}
    inflow_rules = {
        **unidentified_rule,
        "new": prev_gap.isNull(),
        "retained": prev_gap == 1,
    }
    outflow_rules = {**unidentified_rule, "retained": next_gap == 1}
    deltas = F.array(
        build_delta(month, F.col("arrival"), is_sale=True),
        build_delta(F.add_months(month, 1), F.col("departure"), is_sale=False),
    )
    return (
        filter_commercial(orders)
        .filter(month.isNotNull())
        .groupBy(PERSON, month)
        .agg(sum_money("revenue").alias("spent"))
        .withColumn("arrival", first_match(inflow_rules, "returning"))
        .withColumn("departure", first_match(outflow_rules, "lapsed"))
        .select(F.inline(deltas))
    )
