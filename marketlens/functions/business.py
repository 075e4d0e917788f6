"""Shared business rules and constants for the marketplace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    ColumnOrName,
    as_column,
    first_match,
    null_as_false,
)

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
HANDED_TO_CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
PERSON = "customer_unique_id"
# Partition column of the stored orders table.
PURCHASE_MONTH = "purchase_month"

UNKNOWN = "unknown"
HIGHEST_NEGATIVE_SCORE = 2

# Order statuses that generate no revenue.
NON_COMMERCIAL_STATUSES = ("canceled", "unavailable")

# Delivery-time buckets with their inclusive upper bounds in days.
DELIVERY_BUCKETS = {
    "00-03 days": 3,
    "04-07 days": 7,
    "08-14 days": 14,
    "15-30 days": 30,
}
SLOWEST_BUCKET = "31+ days"


def is_commercial() -> Column:
    """Return whether an order counts as a sale. Orders with a null status count as sales."""
    status = F.col("order_status")
    return status.isNull() | ~status.isin(*NON_COMMERCIAL_STATUSES)


def is_delayed() -> Column:
    """Return whether delivery was later than estimated; null if either timestamp is null."""
    return F.col(DELIVERED) > F.col(ESTIMATED)


def is_negative(score: ColumnOrName) -> Column:
    """Return whether an individual or mean score counts as a negative review."""
    return as_column(score) <= HIGHEST_NEGATIVE_SCORE


def is_blank(text: ColumnOrName) -> Column:
    """Return whether text is null, empty or only spaces. Tabs and line breaks are not blank."""
    return as_column(text).isNull() | (F.trim(text) == "")


def delivery_bucket(days: ColumnOrName) -> Column:
    """Return the bucket label for a non-null delivery time in days."""
    conditions = {
        label: as_column(days) <= bound for label, bound in DELIVERY_BUCKETS.items()
    }
    return first_match(conditions, SLOWEST_BUCKET)


def order_date_violations() -> dict[str, Column]:
    """Return a non-null violation flag for each order date validation rule.

    Delivery estimates are midnight timestamps, so they are compared with the purchase by date only.
    """
    purchased_at = F.col(PURCHASED)
    return {
        "missing_purchase": purchased_at.isNull(),
        "delivered_before_purchase": null_as_false(F.col(DELIVERED) < purchased_at),
        "estimate_before_purchase": null_as_false(
            F.col(ESTIMATED).cast("date") < purchased_at.cast("date")
        ),
    }
