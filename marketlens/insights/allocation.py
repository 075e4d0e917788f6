"""Pro rata allocation of order payments to items, exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dashboard.extracts import display_payments
from marketlens.functions.columns import or_default
from marketlens.functions.numbers import MONEY
from marketlens.operators.joins import join_parent
from marketlens.operators.ordering import with_row_number_in_group
from marketlens.sources.schemas import ITEMS, ORDERS
from marketlens.sources.scratch import checkpoint
from marketlens.sources.tables import Marketplace


def allocate_payments(market: Marketplace) -> DataFrame:
    """Compute ``paid_value`` per item and payment type using the largest remainder method.

    Shares are proportional to price plus freight, or equal if no item has a positive total. All
    arithmetic uses integer cents. Cents left after rounding down go to the items with the largest
    remainders, with ties broken by ``order_item_id``.
    """
    weight = F.greatest(
        _to_cents(or_default("price", 0) + or_default("freight_value", 0)), F.lit(0)
    )
    items = market[ITEMS].select(
        *ITEMS.key, "product_id", "seller_id", weight.alias("weight")
    )
    order_totals = items.groupBy("order_id").agg(
        F.sum("weight").alias("total_weight"), F.count("*").alias("units")
    )
    payment_totals = (
        display_payments(market)
        .groupBy("order_id", "payment_type")
        .agg(_to_cents(F.sum("payment_value")).alias("amount"))
        .join(
            order_totals.join(market.delivered(ORDERS), "order_id", "left_semi"),
            "order_id",
        )
    )

    is_weighted = F.col("total_weight") > 0
    effective_weight = F.when(is_weighted, F.col("weight")).otherwise(1)
    numerator = F.abs("amount").cast("decimal(19,0)") * effective_weight
    denominator = F.when(is_weighted, F.col("total_weight")).otherwise(F.col("units"))
    shares = checkpoint(
        join_parent(items, payment_totals, "order_id")
        .withColumns(
            {
                "share": F.call_function("div", numerator, denominator),
                "remainder": numerator % denominator,
            }
        )
        .drop("weight", "total_weight", "units")
    )

    group_keys = ["order_id", "payment_type"]
    unallocated_cents = (F.max(F.abs("amount")) - F.sum("share")).alias("left_over")
    sort_keys = [F.desc("remainder"), "order_item_id"]
    ranked = with_row_number_in_group(
        shares, group_keys, sort_keys, "place", unallocated_cents
    )
    cents = F.col("share") + (F.col("place") <= F.col("left_over")).cast("long")
    signed_cents = F.when(F.col("amount") < 0, -cents).otherwise(cents)
    paid_value = (
        (signed_cents.cast("decimal(19,0)") / 100).cast(MONEY).alias("paid_value")
    )
    return ranked.select(
        *ITEMS.key, "payment_type", "product_id", "seller_id", paid_value
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("long")
