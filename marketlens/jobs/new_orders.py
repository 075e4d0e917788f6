"""Insert incoming orders into the stored table, enforcing its constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import first_match
from marketlens.jobs.stored_orders import StoredOrders
from marketlens.operators.joins import flag_parent_exists, join_parent
from marketlens.plans import constraints
from marketlens.sources.schemas import ORDER_UPDATES
from marketlens.sources.scratch import checkpoint

INSERTED = "inserted"
REJECTED = "rejected"


def append_orders(
    orders: StoredOrders,
    incoming: DataFrame,
    customers: DataFrame,
    batch_id: str | None = None,
) -> DataFrame:
    """Insert a batch of feed rows, and return ``(update_id, order_id, outcome)`` for each.

    Rejected rows are written to the ``rejected`` dataset with the constraint they violated, and
    published atomically with the inserted rows. The job is idempotent: replaying a published batch
    only reads back its outcomes. Without a ``batch_id``, a batch is identified by a fingerprint of
    its update ids.
    """
    label = f"insert-{batch_id or _fingerprint_batch(incoming)}"
    release = orders.releases.find(label)
    if release is None:
        classified = checkpoint(
            classify_inserts(incoming, orders.versions_for(incoming), customers)
        )
        is_inserted = F.col("outcome") == INSERTED
        release = orders.insert(
            label,
            classified.filter(is_inserted),
            **{REJECTED: classified.filter(~is_inserted)},
        )
    inserted = orders.changes(after=release.number - 1, until=release.number)
    return inserted.select(
        "update_id", "order_id", F.lit(INSERTED).alias("outcome")
    ).union(release.read(REJECTED).select("update_id", "order_id", "outcome"))


def classify_inserts(
    incoming: DataFrame, existing: DataFrame, customers: DataFrame
) -> DataFrame:
    """Deduplicate incoming rows and add the ``outcome`` of inserting them in ``update_id`` order.

    No sequential processing is needed: only an order's first valid row can be inserted, which
    makes every later row for that order a duplicate.
    """
    df = constraints.with_violation_flags(
        incoming.dropDuplicates(["update_id"]), customers
    )
    valid_rows = df.filter(
        ~(F.col("bad_dates") | F.col("bad_status") | F.col("unknown_customer"))
    )
    first_valid = valid_rows.groupBy("order_id").agg(F.min("update_id").alias("winner"))
    df = flag_parent_exists(
        join_parent(df, first_valid, "order_id", "left"), existing, "order_id", "taken"
    )
    violations = {
        constraints.ORDER_DATES.name: F.col("bad_dates"),
        constraints.ORDER_STATUS.name: F.col("bad_status"),
        constraints.ORDER_KEY.name: F.col("taken")
        | (F.col("update_id") > F.col("winner")),
        constraints.ORDER_CUSTOMER.name: F.col("unknown_customer"),
    }
    return df.select(
        *ORDER_UPDATES.columns, first_match(violations, INSERTED).alias("outcome")
    )


def _fingerprint_batch(incoming: DataFrame) -> str:
    update_ids = incoming.select("update_id").distinct()
    digest = F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64("update_id"))))
    return update_ids.agg(digest).first()[0]
