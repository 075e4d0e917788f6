"""Dictionary encoding of fact tables, replacing IDs and labels with compact integer indexes.

Indexes depend only on the values, not on input order or partitioning. Each fact row also carries
its order's unencoded ``month``, which the export uses as the partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from marketlens.functions.business import PERSON
from marketlens.operators.joins import join_parent
from marketlens.operators.ordering import with_row_number
from marketlens.sources.schemas import BIGINT, INTEGER, TEXT, schema_of

NUMBER = DoubleType()

ORDER_FACTS = schema_of(
    order_idx=BIGINT,
    month_idx=INTEGER,
    state_idx=INTEGER,
    customer_idx=BIGINT,
    revenue=NUMBER,
    freight=NUMBER,
    item_count=BIGINT,
    delivery_days=NUMBER,
    delayed=INTEGER,
    review_score=NUMBER,
)
ITEM_FACTS = schema_of(
    order_idx=BIGINT,
    category_idx=INTEGER,
    seller_idx=BIGINT,
    price=NUMBER,
    freight=NUMBER,
)
PAYMENT_FACTS = schema_of(
    order_idx=BIGINT,
    month_idx=INTEGER,
    payment_type=TEXT,
    installments=INTEGER,
    payment_value=NUMBER,
)


def add_order_index(orders: DataFrame) -> DataFrame:
    """Add a zero-based ``order_idx`` to the extracted orders, ordered by purchase time."""
    return with_row_number(orders, ["purchased_at", "order_id"], "order_idx")


def encode_orders(
    indexed_orders: DataFrame, calendar: DataFrame, states: DataFrame
) -> DataFrame:
    """Build the encoded order facts, indexing unique customers in order of first purchase."""
    first_orders = indexed_orders.groupBy(PERSON).agg(F.min("order_idx").alias("debut"))
    orders = join_parent(
        indexed_orders, with_row_number(first_orders, ["debut"], "customer_idx"), PERSON
    )
    orders = join_parent(orders, calendar.select("month", "month_idx"), "month")
    return _cast_to_fact_schema(
        join_parent(orders, states.toDF("state_idx", "state"), "state"), ORDER_FACTS
    )


def encode_items(
    items: DataFrame,
    indexed_orders: DataFrame,
    categories: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Build the encoded item facts for the indexed orders."""
    seller_lookup = sellers.select("seller_idx", F.col("id").alias("seller_id"))
    items = join_parent(items, categories.toDF("category_idx", "category"), "category")
    items = join_parent(items, seller_lookup, "seller_id")
    items = join_parent(
        items, indexed_orders.select("order_id", "order_idx", "month"), "order_id"
    )
    return _cast_to_fact_schema(items, ITEM_FACTS)


def encode_payments(
    payments: DataFrame, indexed_orders: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the encoded payment facts for the indexed orders."""
    orders = join_parent(indexed_orders, calendar.select("month", "month_idx"), "month")
    order_lookup = orders.select("order_id", "order_idx", "month_idx", "month")
    return _cast_to_fact_schema(
        join_parent(payments, order_lookup, "order_id"), PAYMENT_FACTS
    )


def _cast_to_fact_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema), "month"
    )
