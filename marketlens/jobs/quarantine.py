"""Quarantine invalid rows and their dependent rows, so the remaining data passes a strict load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import any_of, first_match, null_as_false
from marketlens.operators.counting import union_all
from marketlens.operators.joins import join_parent
from marketlens.plans.constraints import CHECKS, FOREIGN_KEYS, ForeignKey
from marketlens.session import run_concurrently
from marketlens.sources.releases import Releases
from marketlens.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Table,
)
from marketlens.sources.scratch import PARQUET_CODEC, Staging, staging
from marketlens.sources.tables import Marketplace

# Parent tables are validated before their children. Tables at the same level are independent.
_DEPENDENCY_LEVELS = (
    (CUSTOMERS, SELLERS, PRODUCTS),
    (ORDERS,),
    (ITEMS, PAYMENTS, REVIEWS),
)


def quarantine_invalid_rows(
    spark: SparkSession, market: Marketplace, output_dir: str
) -> DataFrame:
    """Split each table's deduplicated rows into ``<table>`` and ``<table>_quarantined``.

    Quarantined rows are stored in full with a ``reason``. The result lists them as
    ``(table_name, row_id, sub_id, reason)``.
    """
    with Releases(spark, output_dir).publish() as release, staging(
        spark, PARQUET_CODEC
    ) as staging_area:
        validated: dict[Table, DataFrame] = {}

        def validate_table(table: Table) -> DataFrame:
            return _add_quarantine_reason(
                table,
                market.without_copies(staging_area, table)[table],
                validated,
                staging_area,
            )

        for tables in _DEPENDENCY_LEVELS:
            validated |= run_concurrently(spark, validate_table, tables)

        def split_and_write(table: Table) -> DataFrame:
            df = validated[table]
            is_valid = F.col("reason").isNull()
            release.write(table.name, df.filter(is_valid).drop("reason"))
            return release.write(f"{table.name}_quarantined", df.filter(~is_valid))

        quarantined = run_concurrently(spark, split_and_write, validated)
    return union_all(
        _list_quarantined_rows(table, df) for table, df in quarantined.items()
    )


def exclude_quarantined(
    spark: SparkSession, market: Marketplace, output_dir: str
) -> Marketplace:
    """Return the marketplace with only the rows that passed the latest quarantine run."""
    release = Releases(spark, output_dir).current()
    tables = (table for level in _DEPENDENCY_LEVELS for table in level)
    return market.replacing(
        {table: release.read(table.name, table.schema) for table in tables}
    )


def _add_quarantine_reason(
    table: Table,
    df: DataFrame,
    parents: Mapping[Table, DataFrame],
    staging_area: Staging,
) -> DataFrame:
    """Add a ``reason`` column with the first matching quarantine reason, or null for valid rows.

    The category foreign key is skipped because the load adds missing categories. Checks that apply
    only to new rows are skipped too. Rows are joined only to the invalid parent keys, which avoids
    shuffling them when those keys can be broadcast.
    """
    checks = [
        check for check in CHECKS if check.table is table and not check.new_rows_only
    ]
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.table is table and fk.parent is not CATEGORIES
    ]
    invalid_keys = run_concurrently(
        df.sparkSession,
        lambda fk: staging_area.keep(
            _find_invalid_parent_keys(fk, df, parents[fk.parent])
        ),
        foreign_keys,
    )
    for fk in foreign_keys:
        df = join_parent(df, invalid_keys[fk], fk.column, "left")
    reasons = {
        "check": any_of(check.is_violated() for check in checks),
        "missing_parent": any_of(~F.col(fk.name) for fk in foreign_keys),
        "quarantined_parent": any_of(F.col(fk.name) for fk in foreign_keys),
    }
    return df.select(*table.columns, first_match(reasons).alias("reason"))


def _find_invalid_parent_keys(
    fk: ForeignKey, children: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return invalid parent keys, flagged true if the parent is quarantined, false if missing."""
    references = children.select(fk.column, F.lit(None).cast("boolean").alias("stays"))
    parent_validity = parents.select(fk.column, F.isnull("reason").alias("stays"))
    return (
        references.unionByName(parent_validity)
        .dropna(subset=[fk.column])
        .groupBy(fk.column)
        .agg(F.bool_and("stays").alias("stays"))
        .filter(~null_as_false("stays"))
        .select(fk.column, F.isnotnull("stays").alias(fk.name))
    )


def _list_quarantined_rows(table: Table, df: DataFrame) -> DataFrame:
    row_id_col = "order_id" if "order_id" in table.key else table.key[0]
    other_key_cols = (
        F.col(name).cast("string") for name in table.key if name != row_id_col
    )
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col(row_id_col).alias("row_id"),
        next(other_key_cols, F.lit("")).alias("sub_id"),
        "reason",
    )
