"""Dashboard export: three encoded fact tables, four dictionaries and metadata, as JSON Lines.

Fact tables are partitioned by month, e.g. ``items.json/month=2024-03``, so that views filtered by
month benefit from partition pruning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructType

from marketlens.dashboard import encoding, extracts
from marketlens.functions.business import DELIVERED, ESTIMATED, PERSON, PURCHASED
from marketlens.functions.numbers import MONEY, sum_money_or_zero
from marketlens.operators.counting import union_all
from marketlens.plans.cleaning import CATEGORY, CATEGORY_ENGLISH
from marketlens.session import run_concurrently
from marketlens.sources import schemas
from marketlens.sources.csv_files import csv_path, read_csv
from marketlens.sources.releases import Release, Releases
from marketlens.sources.schemas import BIGINT, INTEGER, TEXT, Table, schema_of
from marketlens.sources.scratch import PARQUET_CODEC, Staging, staging
from marketlens.sources.tables import Marketplace

CURRENCY = "BRL"

DATASETS = {
    "orders": encoding.ORDER_FACTS,
    "items": encoding.ITEM_FACTS,
    "payments": encoding.PAYMENT_FACTS,
    "months": schema_of(
        month_idx=INTEGER, month=TEXT, period_start=DateType(), period_end=DateType()
    ),
    "states": schema_of(idx=INTEGER, value=TEXT),
    "categories": schema_of(idx=INTEGER, value=TEXT),
    "sellers": schema_of(seller_idx=BIGINT, id=TEXT, state=TEXT, city=TEXT),
    "meta": schema_of(
        periodStart=DateType(),
        periodEnd=DateType(),
        currency=TEXT,
        orderColumns=ArrayType(TEXT),
        itemColumns=ArrayType(TEXT),
        paymentColumns=ArrayType(TEXT),
    ),
}
# Maps each fact table to the column summed for its control total.
_FACT_AMOUNT_COLUMNS = {
    "orders": "revenue",
    "items": "price",
    "payments": "payment_value",
}

# Columns required in addition to each table's key. Other columns may be missing or misnamed.
_REQUIRED_COLUMNS = {
    schemas.CUSTOMERS: (PERSON, "customer_state"),
    schemas.SELLERS: ("seller_city", "seller_state"),
    schemas.CATEGORIES: (CATEGORY_ENGLISH,),
    schemas.PRODUCTS: (CATEGORY,),
    schemas.ORDERS: ("customer_id", "order_status", PURCHASED, DELIVERED, ESTIMATED),
    schemas.ITEMS: ("product_id", "seller_id", "price", "freight_value"),
    schemas.PAYMENTS: ("payment_type", "payment_installments", "payment_value"),
    schemas.REVIEWS: ("review_score",),
}


def export_from_csv(
    spark: SparkSession,
    csv_dir: str,
    export_dir: str,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the eight CSV datasets by header name, publish the export and return control totals.

    A malformed record aborts the job before anything is published. So does an unparseable number
    or timestamp, even in a column that the dashboard does not use.
    """
    with staging(spark, PARQUET_CODEC) as staging_area:

        def load_table(table: Table) -> DataFrame:
            required_cols = (*table.key, *_REQUIRED_COLUMNS[table])
            validation_cols = [
                f.name
                for f in table.schema
                if f.dataType != TEXT and f.name not in required_cols
            ]
            schema = StructType(
                [table.schema[name] for name in (*required_cols, *validation_cols)]
            )
            path = csv_path(csv_dir, table, file_names)
            df = read_csv(
                spark, path, schema, by_header=True, optional=validation_cols
            ).select(*required_cols)
            return staging_area.keep(df)

        tables = run_concurrently(spark, load_table, _REQUIRED_COLUMNS)
        release = write_export(spark, Marketplace.of(tables), export_dir)
    return describe_export(release)


def write_export(spark: SparkSession, market: Marketplace, export_dir: str) -> Release:
    """Publish a marketplace's export, replacing any previous one.

    Facts are encoded against the dictionaries read back from the export, so every index resolves.
    """
    with Releases(spark, export_dir).publish() as release, staging(
        spark, PARQUET_CODEC
    ) as staging_area:
        # The other large tables are deduplicated during a shuffle that a join already requires.
        market = market.without_copies(
            staging_area, schemas.CUSTOMERS, schemas.PAYMENTS, schemas.REVIEWS
        )
        items, orders = _write_dictionaries(market, release, staging_area)
        months, states, categories, sellers = (
            read_dataset(release, name)
            for name in ("months", "states", "categories", "sellers")
        )
        payments = extracts.display_payments(market)
        builders = {
            "orders": lambda: encoding.encode_orders(orders, months, states),
            "items": lambda: encoding.encode_items(items, orders, categories, sellers),
            "payments": lambda: encoding.encode_payments(payments, orders, months),
            "meta": lambda: _build_metadata(months),
        }
        run_concurrently(
            spark,
            lambda name: _write_dataset(release, name, builders[name]()),
            builders,
        )
    return release


def read_dataset(
    release: Release, name: str, month_filter: Column | None = None
) -> DataFrame:
    """Read an exported dataset with its declared schema.

    ``month_filter`` is a predicate on ``month`` used to prune a fact table's partitions.
    """
    reader = release.spark.read.option("mode", "FAILFAST")
    path = release.location(name, "json")
    if name not in _FACT_AMOUNT_COLUMNS:
        return reader.json(path, DATASETS[name])
    facts = reader.json(path, StructType([*DATASETS[name], *schema_of(month=TEXT)]))
    return (facts if month_filter is None else facts.filter(month_filter)).drop("month")


def describe_export(release: Release) -> DataFrame:
    """Compute an export's control totals: row count and amount per dataset, plus the date range."""

    def compute_control_totals(name: str) -> DataFrame:
        null_date = F.lit(None).cast("date")
        amount = F.lit(None).cast(MONEY)
        if name in _FACT_AMOUNT_COLUMNS:
            amount = sum_money_or_zero(F.col(_FACT_AMOUNT_COLUMNS[name]).cast(MONEY))
        return read_dataset(release, name).agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            amount.alias("amount"),
            (F.min("periodStart") if name == "meta" else null_date).alias(
                "period_start"
            ),
            (F.max("periodEnd") if name == "meta" else null_date).alias("period_end"),
        )

    return union_all(map(compute_control_totals, DATASETS)).withColumns(
        {
            name: F.max(name).over(Window.partitionBy())
            for name in ("period_start", "period_end")
        }
    )


def _write_dictionaries(
    market: Marketplace, release: Release, staging_area: Staging
) -> tuple[DataFrame, DataFrame]:
    """Write the four dictionaries and return the extracted items and indexed orders.

    Items and orders are each joined once and staged for reuse by downstream steps.
    """
    items = staging_area.keep(extracts.extract_items(market))

    def write_states_and_index_orders() -> DataFrame:
        orders = staging_area.keep(
            extracts.display_orders(market, extracts.aggregate_order_totals(items))
        )
        _write_dataset(release, "states", extracts.state_dictionary(orders))
        return encoding.add_order_index(extracts.filter_dated_orders(orders))

    steps = {
        "orders": write_states_and_index_orders,
        "months": lambda: _write_dataset(
            release, "months", extracts.extract_calendar(market)
        ),
        "categories": lambda: _write_dataset(
            release, "categories", extracts.category_dictionary(items)
        ),
        "sellers": lambda: _write_dataset(
            release, "sellers", extracts.seller_dictionary(market, items)
        ),
    }
    return (
        items,
        run_concurrently(release.spark, lambda name: steps[name](), steps)["orders"],
    )


def _build_metadata(months: DataFrame) -> DataFrame:
    return months.agg(
        F.min("period_start").alias("periodStart"),
        F.max("period_end").alias("periodEnd"),
        F.lit(CURRENCY).alias("currency"),
        F.lit(DATASETS["orders"].fieldNames()).alias("orderColumns"),
        F.lit(DATASETS["items"].fieldNames()).alias("itemColumns"),
        F.lit(DATASETS["payments"].fieldNames()).alias("paymentColumns"),
    )


def _write_dataset(release: Release, name: str, df: DataFrame) -> None:
    writer = df.write
    if name in _FACT_AMOUNT_COLUMNS:
        # Rebalance to avoid one small file per task and month. Large partitions are still split.
        writer = df.hint("rebalance", "month").write.partitionBy("month")
    writer.json(release.location(name, "json"), ignoreNullFields=False)
