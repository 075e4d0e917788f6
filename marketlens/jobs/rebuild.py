"""Full refresh of the warehouse from the nine CSV exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.copies import KeySplit, split_by_key
from marketlens.operators.counting import count_rows, union_all
from marketlens.plans import cleaning, constraints
from marketlens.plans.views import all_views, joined_views, summary_views
from marketlens.session import apply_defaults, run_concurrently
from marketlens.sources.csv_files import csv_path, read_csv
from marketlens.sources.folders import Folder
from marketlens.sources.releases import Release, Releases
from marketlens.sources.schemas import (
    BUSINESS_TABLES,
    CATEGORIES,
    GEOLOCATION,
    ORDERS,
    PRODUCTS,
    WAREHOUSE_TABLES,
    Table,
)
from marketlens.sources.scratch import PARQUET_CODEC, checkpoint, staging
from marketlens.sources.tables import Marketplace, write_partitioned_by_month

_SUMMARY_COLUMNS = ("kind", "name", "row_count")


def rebuild_tables(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str,
    strict: bool = False,
    file_names: Mapping[str, str] | None = None,
    store_views: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Load, clean, validate and publish all tables, then register the tables and views for SQL.

    Returns ``(kind, name, row_count)``: the row count of each table and view, and the number of
    source rows violating each constraint. Violating rows are still written unless ``strict`` is
    set, in which case :class:`~marketlens.plans.constraints.ConstraintViolation` is raised before
    any table is written. On that error or a parse failure, the previous release remains current.
    Orders are partitioned by purchase month.

    ``store_views`` also materialises the views, partitioning the item and order views by month.
    This roughly doubles storage, but lets reports avoid joins and use partition pruning.

    Tables and views are registered as temporary views. Set ``database`` to also publish them as
    persistent views visible to all catalog users; this implies ``store_views``.
    """
    apply_defaults(spark)
    with staging(spark, PARQUET_CODEC) as stage:

        def load_table(table: Table) -> DataFrame:
            return stage.keep(
                read_csv(spark, csv_path(csv_dir, table, file_names), table.schema)
            )

        raw_dfs = run_concurrently(spark, load_table, WAREHOUSE_TABLES)
        splits = run_concurrently(
            spark,
            lambda table: split_by_key(raw_dfs[table], table.key, stage),
            BUSINESS_TABLES,
        )
        violations_df = _validate(spark, Marketplace.of(raw_dfs), splits)
        if strict:
            constraints.enforce_constraints(violations_df)
        violation_counts = dict(violations_df.collect())
        unique_key_tables = {
            rule.table
            for rule in constraints.PRIMARY_KEYS
            if not violation_counts[rule.name]
        }

        with Releases(spark, warehouse_dir).publish() as release:

            def clean_and_write(table: Table) -> DataFrame:
                return _write_table(
                    release,
                    table,
                    _clean_table(table, raw_dfs, splits, table in unique_key_tables),
                )

            written_dfs = run_concurrently(spark, clean_and_write, raw_dfs)
            tables = {table.name: df for table, df in written_dfs.items()}
            if store_views or database:
                _write_views(release)
            views = all_views(Marketplace.in_warehouse(release))
            summary = release.write(
                "summary", _summarise(tables, views, violations_df).coalesce(1)
            )
    _register_temp_views(tables | views)
    if database:
        _publish_in_catalog(release, database, tables | views)
    return summary


def attach_warehouse(spark: SparkSession, warehouse_dir: str) -> None:
    """Register the current release's nine tables and four views as temporary views."""
    apply_defaults(spark)
    release = Releases(spark, warehouse_dir).current()
    warehouse = Marketplace.in_warehouse(release)
    tables = {table.name: warehouse.delivered(table) for table in WAREHOUSE_TABLES}
    _register_temp_views(
        tables
        | {GEOLOCATION.name: release.read(GEOLOCATION.name)}
        | all_views(warehouse)
    )


def _validate(
    spark: SparkSession, raw_market: Marketplace, splits: Mapping[Table, KeySplit]
) -> DataFrame:
    """Count constraint violations eagerly, while the source rows are still staged.

    Primary key checks only need the suspect rows, which include every violating row and all rows
    that share its key.
    """
    suspect_dfs = {table: split.doubtful for table, split in splits.items()}
    inputs = {
        constraints.validate_primary_keys: raw_market.replacing(
            suspect_dfs, distinct=False
        ),
        constraints.validate_foreign_keys: raw_market,
        constraints.validate_value_checks: raw_market,
    }
    counts = run_concurrently(
        spark, lambda check: checkpoint(check(inputs[check])), inputs
    )
    return union_all(counts.values())


def _write_table(release: Release, table: Table, df: DataFrame) -> DataFrame:
    if table is ORDERS:
        return write_partitioned_by_month(release, table.name, df)
    return release.write(table.name, df)


def _clean_table(
    table: Table,
    raw_dfs: Mapping[Table, DataFrame],
    splits: Mapping[Table, KeySplit],
    has_unique_key: bool,
) -> DataFrame:
    """Clean a table for writing. Drop exact duplicates but keep distinct rows that share a key.

    Tables that passed the primary key check have no duplicates and skip the deduplication shuffle.
    For the other tables, only the suspect rows are shuffled.
    """
    df = raw_dfs[table]
    if table is GEOLOCATION:
        return cleaning.assign_surrogate_key(df)
    if table is CATEGORIES:
        return (
            cleaning.backfill_categories(df, raw_dfs[PRODUCTS]).drop("added").distinct()
        )
    unique_df, suspect_df = splits[table]
    if table is PRODUCTS:
        df, unique_df, suspect_df = map(
            cleaning.fill_blank_category, (df, unique_df, suspect_df)
        )
    return df if has_unique_key else unique_df.unionByName(suspect_df.distinct())


def _write_views(release: Release) -> None:
    def write_all(
        views: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> None:
        run_concurrently(
            release.spark,
            lambda name: release.write(name, views[name], partition_by),
            views,
        )

    warehouse = Marketplace.in_warehouse(release)
    write_all(joined_views(warehouse), partition_by="order_month")
    write_all(summary_views(warehouse))


def _publish_in_catalog(
    release: Release, database: str, datasets: Mapping[str, DataFrame]
) -> None:
    """Create a persistent view per dataset in a release. Unlike tables, views are replaced in place."""
    spark = release.spark
    release_uri = Folder(release.spark, release.path).uri.replace("`", "``")
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    for name, df in datasets.items():
        # An empty view partitioned by month has no data files.
        is_empty = df.isEmpty()
        source = (
            "WHERE false"
            if is_empty
            else f"FROM parquet.`{release_uri}/{name}.parquet`"
        )
        columns = ", ".join(
            f"CAST({'NULL' if is_empty else column} AS {data_type}) AS {column}"
            for column, data_type in df.dtypes
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} {source}"
        )


def _summarise(
    tables: Mapping[str, DataFrame],
    views: Mapping[str, DataFrame],
    violations_df: DataFrame,
) -> DataFrame:
    counts = {
        "table": count_rows(tables),
        "view": count_rows(views),
        "constraint": violations_df,
    }
    return union_all(
        df.select(F.lit(kind), "*").toDF(*_SUMMARY_COLUMNS)
        for kind, df in counts.items()
    )


def _register_temp_views(datasets: Mapping[str, DataFrame]) -> None:
    for name, df in datasets.items():
        df.createOrReplaceTempView(name)
