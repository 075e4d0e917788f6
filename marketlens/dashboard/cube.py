"""Precomputed KPI cube by month, state and category, with rollups for each dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dashboard.facts import Facts
from marketlens.functions.business import PERSON
from marketlens.functions.numbers import sum_money
from marketlens.operators.joins import join_parent


def kpi_cube(facts: Facts) -> DataFrame:
    """Aggregate orders, customers and amounts for each dimension combination that has items.

    A null dimension marks a rollup over all its values. Distinct counts are not additive, because
    an order can span categories and a customer can span every dimension. To keep counts exact, the
    cube is expanded in two steps: category at order grain, then month and state at customer grain.
    """
    amount_aggs = [sum_money(name).alias(name) for name in ("revenue", "freight")]
    items = _add_rollup_rows(
        facts.items.withColumnRenamed("price", "revenue"), "category"
    )
    order_totals = items.groupBy("order_id", "category").agg(*amount_aggs)
    orders = join_parent(order_totals, facts.heads, "order_id")
    customer_totals = (
        _add_rollup_rows(_add_rollup_rows(orders, "month"), "state")
        .groupBy("month", "state", "category", PERSON)
        .agg(F.count("*").alias("placed"), *amount_aggs)
    )
    return customer_totals.groupBy("month", "state", "category").agg(
        F.sum("placed").alias("orders"),
        F.count("*").alias("customers"),
        F.count_if(F.col("placed") > 1).alias("repeat_customers"),
        *amount_aggs,
    )


def _add_rollup_rows(df: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice: once with its dimension value and once with null for the rollup."""
    return df.withColumn(dimension, F.explode(F.array(dimension, F.lit(None))))
