"""Marketplace table definitions: names, primary keys and schemas in file column order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(12, 2)
DEGREES = DecimalType(10, 7)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, primary key columns and source schema."""

    name: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CUSTOMERS = Table(
    "customers",
    ("customer_id",),
    schema_of(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=INTEGER,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
)
SELLERS = Table(
    "sellers",
    ("seller_id",),
    schema_of(
        seller_id=TEXT,
        seller_zip_code_prefix=INTEGER,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
)
CATEGORIES = Table(
    "product_categories",
    ("product_category_name",),
    schema_of(product_category_name=TEXT, product_category_name_english=TEXT),
)
PRODUCTS = Table(
    "products",
    ("product_id",),
    schema_of(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_length=INTEGER,
        product_description_length=INTEGER,
        product_photos_qty=INTEGER,
        product_weight_g=INTEGER,
        product_length_cm=INTEGER,
        product_height_cm=INTEGER,
        product_width_cm=INTEGER,
    ),
)
ORDERS = Table(
    "market_orders",
    ("order_id",),
    schema_of(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
)
ITEMS = Table(
    "order_items",
    ("order_id", "order_item_id"),
    schema_of(
        order_id=TEXT,
        order_item_id=INTEGER,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
)
PAYMENTS = Table(
    "order_payments",
    ("order_id", "payment_sequential"),
    schema_of(
        order_id=TEXT,
        payment_sequential=INTEGER,
        payment_type=TEXT,
        payment_installments=INTEGER,
        payment_value=AMOUNT,
    ),
)
REVIEWS = Table(
    "order_reviews",
    ("review_id", "order_id"),
    schema_of(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INTEGER,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
)
# Coordinate samples have no key in the source; the load generates a surrogate key.
GEOLOCATION = Table(
    "geolocation",
    ("geolocation_id",),
    schema_of(
        geolocation_zip_code_prefix=INTEGER,
        geolocation_lat=DEGREES,
        geolocation_lng=DEGREES,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
)
# Each row of the order change feed is a complete new version of an order.
ORDER_UPDATES = Table(
    "order_updates",
    ("update_id",),
    StructType(
        [
            *schema_of(update_id=BIGINT, updated_at=TIME, received_at=TIME),
            *ORDERS.schema,
        ]
    ),
)
# Buyer responses to follow-up requests about a review.
REVIEW_FOLLOWUPS = Table(
    "review_followups",
    ("followup_id",),
    schema_of(
        followup_id=BIGINT, review_id=TEXT, written_at=TIME, followup_message=TEXT
    ),
)
# CSV files split into records at ingestion; record 0 is the header.
CSV_RECORDS = Table(
    "csv_records",
    ("file_name", "record_no"),
    schema_of(file_name=TEXT, record_no=BIGINT, dataset=TEXT, record_text=TEXT),
)

BUSINESS_TABLES = (
    CUSTOMERS,
    SELLERS,
    CATEGORIES,
    PRODUCTS,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
)
WAREHOUSE_TABLES = (*BUSINESS_TABLES, GEOLOCATION)
