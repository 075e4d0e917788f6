"""Idempotent cleaning steps applied at load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import UNKNOWN, is_blank
from marketlens.operators.ordering import with_row_number
from marketlens.sources.schemas import GEOLOCATION

CATEGORY = "product_category_name"
CATEGORY_ENGLISH = "product_category_name_english"


def fill_blank_category(products: DataFrame) -> DataFrame:
    """Replace blank product categories with 'unknown', leaving other values unchanged."""
    return products.withColumn(
        CATEGORY, F.when(is_blank(CATEGORY), UNKNOWN).otherwise(F.col(CATEGORY))
    )


def ensure_unknown_category(categories: DataFrame) -> DataFrame:
    """Add the 'unknown' category if it is missing; ``added`` flags the new row."""
    return _add_missing_categories(categories, _unknown(categories))


def backfill_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Add 'unknown' and any categories used by products, if missing; ``added`` flags new rows."""
    used_names = fill_blank_category(products).select(CATEGORY)
    return _add_missing_categories(
        categories, used_names.union(_unknown(categories)).distinct()
    )


def assign_surrogate_key(geolocation: DataFrame) -> DataFrame:
    """Add a 1-based ``geolocation_id``, sorting by all columns so that IDs are deterministic."""
    order_by = [F.asc_nulls_last(name) for name in GEOLOCATION.columns]
    return with_row_number(
        geolocation.select(GEOLOCATION.columns), order_by, "geolocation_id", start=1
    )


def _unknown(categories: DataFrame) -> DataFrame:
    single_row_df = categories.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(F.lit(UNKNOWN).alias(CATEGORY))


def _add_missing_categories(
    categories: DataFrame, required_names: DataFrame
) -> DataFrame:
    merged_df = categories.withColumn("listed", F.lit(True)).join(
        required_names, CATEGORY, "full"
    )
    is_new = F.isnull("listed")
    english_name = F.when(is_new, F.col(CATEGORY)).otherwise(F.col(CATEGORY_ENGLISH))
    return merged_df.select(
        CATEGORY, english_name.alias(CATEGORY_ENGLISH), is_new.alias("added")
    )
