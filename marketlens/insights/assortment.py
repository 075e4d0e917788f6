"""ABC analysis of revenue concentration across products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import first_match
from marketlens.functions.numbers import rate, sum_money_or_zero
from marketlens.operators.ordering import with_running_totals
from marketlens.plans.views import filter_commercial
from marketlens.sources.scratch import checkpoint


def product_abc_classes(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign class A, B or C to each sold product in the enriched item view.

    Class A is the smallest set of products that accounts for ``a_percent`` of revenue, and class B
    extends the cumulative share to ``b_percent``. Ties are broken by product ID. Products whose
    refunds exceed their sales contribute zero, so ``cumulative_share`` never decreases.
    """
    products = checkpoint(
        filter_commercial(items)
        .groupBy("product_id", "category_name")
        .agg(
            F.count("*").alias("units_sold"),
            sum_money_or_zero("price").alias("revenue"),
        )
    )
    contributions = products.withColumn("earned", F.greatest("revenue", F.lit(0)))
    total = contributions.agg(F.sum("earned")).scalar()
    ranked = with_running_totals(
        contributions, [F.desc("revenue"), "product_id"], {"so_far": "earned"}
    )
    prior_total_x100 = (F.col("so_far") - F.col("earned")) * 100
    classes = {
        "A": prior_total_x100 < total * a_percent,
        "B": prior_total_x100 < total * b_percent,
    }
    return ranked.select(
        *products.columns,
        rate("so_far", total).alias("cumulative_share"),
        first_match(classes, "C").alias("abc_class"),
    )
