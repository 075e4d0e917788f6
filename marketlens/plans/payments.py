"""Payment type and instalment reports, covering all payments regardless of order status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import mean, rate, sum_money
from marketlens.operators.ordering import rank_small


def payment_mix(payments: DataFrame) -> DataFrame:
    """Return the total value, share and rank of each payment type."""
    grand_total = F.sum("payment_value").over(Window.partitionBy())
    return (
        payments.groupBy("payment_type")
        .agg(*_payment_aggregates())
        .withColumn("payment_value_share", rate("payment_value", grand_total))
        .withColumn("payment_rank", rank_small(F.desc_nulls_first("payment_value")))
        .orderBy("payment_rank", F.asc_nulls_last("payment_type"))
    )


def installment_profile(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, order count and payment value by number of instalments."""
    return (
        payments.groupBy("payment_installments")
        .agg(
            *_payment_aggregates(), mean("payment_value").alias("average_payment_value")
        )
        .orderBy(F.asc_nulls_last("payment_installments"))
    )


def _payment_aggregates() -> list[Column]:
    return [
        F.count("*").alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        sum_money("payment_value").alias("payment_value"),
    ]
