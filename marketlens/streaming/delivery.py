"""Delivery metrics per customer state, updated incrementally from a stream of order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.columns import null_as_false, or_default
from marketlens.functions.numbers import average_per
from marketlens.jobs.stored_orders import StoredOrders
from marketlens.operators.counting import add_totals
from marketlens.plans.views import filter_commercial, with_customer
from marketlens.sources.schemas import CUSTOMERS, ORDERS
from marketlens.sources.tables import Marketplace
from marketlens.streaming.feeds import start

DELIVERY_BY_STATE = "delivery_by_state"


def track_deliveries(
    updates: DataFrame,
    orders: StoredOrders,
    market: Marketplace,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start upserting a stream of order versions and maintaining ``delivery_by_state``.

    The query itself is stateless: the order store tracks each order's latest version, which also
    makes upserts idempotent for duplicates and replayed batches. ``market`` supplies the customers.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        orders.upsert(batch_df)
        refresh_delivery_metrics(orders, market, output_dir)

    refresh_delivery_metrics(orders, market, output_dir)
    return start(
        updates.writeStream.foreachBatch(process_batch), output_dir, trigger_interval
    )


def refresh_delivery_metrics(
    orders: StoredOrders, market: Marketplace, output_dir: str
) -> DataFrame:
    """Update the metrics by adding each new order version and retracting the previous one.

    The table also stores ``total_days`` so that the average can be updated incrementally.
    """

    def compute_metrics(orders_df: DataFrame) -> DataFrame:
        return _with_average_delivery_days(
            _aggregate_signed_totals(
                orders_df.withColumn("sign", F.lit(1)), market[CUSTOMERS]
            )
        )

    def apply_changes(
        metrics: DataFrame, changes: DataFrame, _orders: DataFrame
    ) -> DataFrame:
        additions = changes.select(*ORDERS.columns, F.lit(1).alias("sign"))
        retractions = changes.filter(F.isnotnull("previous")).select(
            "previous.*", F.lit(-1)
        )
        signed_orders = additions.union(retractions)
        deltas = _aggregate_signed_totals(
            signed_orders, market.narrowed(CUSTOMERS, signed_orders)[CUSTOMERS]
        )
        return _with_average_delivery_days(
            add_totals(metrics.select(deltas.columns), deltas, ["customer_state"])
        )

    return orders.maintain(
        output_dir, DELIVERY_BY_STATE, compute_metrics, apply_changes
    )


def _aggregate_signed_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    measures = {
        "orders": F.lit(1),
        "delivered_orders": F.isnotnull("delivery_days").cast("int"),
        "delayed_orders": null_as_false("is_delayed").cast("int"),
        "total_days": or_default("delivery_days", 0),
    }
    return (
        filter_commercial(with_customer(orders, customers))
        .groupBy("customer_state")
        .agg(
            *(
                F.sum(F.col("sign") * measure).alias(name)
                for name, measure in measures.items()
            )
        )
    )


def _with_average_delivery_days(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("orders") > 0).select(
        "customer_state",
        "orders",
        "delivered_orders",
        average_per("total_days", "delivered_orders").alias("average_delivery_days"),
        "delayed_orders",
        "total_days",
    )
