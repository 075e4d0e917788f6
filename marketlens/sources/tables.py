"""Access to a set of marketplace tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from marketlens.functions.business import PURCHASE_MONTH, PURCHASED
from marketlens.functions.columns import null_as_false
from marketlens.functions.times import month_start, time_literal
from marketlens.operators.copies import split_by_key
from marketlens.operators.joins import join_parent, prefilter_by_keys
from marketlens.session import apply_defaults, run_concurrently
from marketlens.sources.releases import Release, Releases
from marketlens.sources.schemas import BUSINESS_TABLES, ORDERS, Table, schema_of
from marketlens.sources.scratch import Staging


class Marketplace:
    """The tables of one marketplace, each loaded lazily on first use.

    Exports may contain duplicate rows. Data quality checks count the raw rows from
    :meth:`delivered`; analyses use ``market[table]``, which is deduplicated. Tables listed in
    ``distinct`` are known to have no duplicates and skip the deduplication shuffle.
    """

    def __init__(
        self,
        load_table: Callable[[Table], DataFrame],
        distinct: Iterable[Table] = (),
        warehouse: Release | None = None,
    ):
        self._open_table = cache(load_table)
        self._distinct = frozenset(distinct)
        self._warehouse = warehouse

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> Marketplace:
        """Read a directory of raw ``<table>.parquet``, or the current release of a warehouse."""
        apply_defaults(spark)
        release = Releases(spark, tables_dir).latest()
        if release is not None:
            return cls.in_warehouse(release)

        def load_table(table: Table) -> DataFrame:
            return spark.read.schema(table.schema).parquet(
                f"{tables_dir}/{table.name}.parquet"
            )

        return cls(load_table)

    @classmethod
    def in_warehouse(cls, release: Release) -> Marketplace:
        """Read a warehouse release, whose tables were deduplicated at load time."""
        partitioned_schemas = {ORDERS: with_month_partition_column(ORDERS.schema)}

        def load_table(table: Table) -> DataFrame:
            return release.read(
                table.name, partitioned_schemas.get(table, table.schema)
            )

        return cls(load_table, BUSINESS_TABLES, release)

    @classmethod
    def of(
        cls, table_dfs: Mapping[Table, DataFrame], distinct: Iterable[Table] = ()
    ) -> Marketplace:
        """Create a marketplace using DataFrames from any source, such as a catalog."""
        apply_defaults(next(iter(table_dfs.values())).sparkSession)
        return cls(table_dfs.__getitem__, distinct)

    def delivered(self, table: Table) -> DataFrame:
        """Return the raw rows, including duplicates. Warehouse tables are already deduplicated."""
        df = self._open_table(table)
        return df.drop(PURCHASE_MONTH) if table is ORDERS else df

    def __getitem__(self, table: Table) -> DataFrame:
        """Return the deduplicated table.

        Rows with the same key are duplicates. Deduplicating by key, rather than by all columns,
        lets Spark prune the columns that a query does not use.
        """
        df = self.delivered(table)
        if table in self._distinct:
            return df
        has_key = set(table.key) <= set(table.columns)
        return df.dropDuplicates(list(table.key) if has_key else table.columns)

    def joined(
        self, table: Table, parent_df: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Return the deduplicated table joined to its parent table.

        Duplicates share a join key, so the join's shuffle co-locates them and deduplication needs
        no extra shuffle. Broadcasting the parent table would therefore save nothing.
        """
        df = self.delivered(table)
        if table in self._distinct:
            return join_parent(df, parent_df, on, how)
        return join_parent(df, parent_df.hint("merge"), on, how).dropDuplicates(
            [on, *table.key]
        )

    def without_copies(self, staging_area: Staging, *tables: Table) -> Marketplace:
        """Return a marketplace with ``tables`` deduplicated, detecting duplicates once up front.

        Only potential duplicates are shuffled. The result is valid while the staging area exists.
        """
        pending = {
            table: self.delivered(table)
            for table in tables
            if table not in self._distinct
        }
        if not pending:
            return self

        def deduplicate(table: Table) -> DataFrame:
            unique_df, possible_duplicates_df = split_by_key(
                pending[table], table.key, staging_area
            )
            return unique_df.unionByName(
                possible_duplicates_df.dropDuplicates(list(table.key))
            )

        spark = next(iter(pending.values())).sparkSession
        return self.replacing(run_concurrently(spark, deduplicate, pending))

    def stores(self, view: str) -> bool:
        """Return whether this is a warehouse with the view materialized and no tables replaced."""
        return self._warehouse is not None and self._warehouse.has(view)

    def stored_or(self, view: str, fallback_df: DataFrame) -> DataFrame:
        """Return the materialized view if it exists, or else ``fallback_df``, which computes it."""
        return (
            self._warehouse.read(view, fallback_df.schema)
            if self.stores(view)
            else fallback_df
        )

    def replacing(
        self, table_dfs: Mapping[Table, DataFrame], distinct: bool = True
    ) -> Marketplace:
        """Return a marketplace with tables replaced; ``distinct`` marks them as deduplicated."""
        return Marketplace(
            lambda table: (
                table_dfs[table] if table in table_dfs else self._open_table(table)
            ),
            (
                self._distinct.union(table_dfs)
                if distinct
                else self._distinct.difference(table_dfs)
            ),
        )

    def filtered(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Marketplace:
        """Return a marketplace with ``filter_fn`` applied to one table.

        Duplicates pass or fail together, so the filter precedes deduplication to shuffle less data.
        """
        return self.replacing(
            {table: filter_fn(self.delivered(table))}, table in self._distinct
        )

    def purchased_between(
        self, first_month: date | None, last_month: date | None
    ) -> Marketplace:
        """Return a marketplace with orders filtered to an inclusive range of purchase months.

        Months are given by their first day, and ``None`` means unbounded. The predicates are pushed
        down to the scan and enable partition pruning on a warehouse.
        """
        orders = self._open_table(ORDERS)
        # The month is null for rows outside a month partition; filter those by timestamp alone.
        month = (
            F.col(PURCHASE_MONTH) if PURCHASE_MONTH in orders.columns else F.lit(None)
        )
        if first_month is not None:
            start = time_literal(datetime(first_month.year, first_month.month, 1))
            orders = orders.filter(
                ~null_as_false(month < first_month) & (F.col(PURCHASED) >= start)
            )
        if last_month is not None:
            end = time_literal(datetime(last_month.year, last_month.month, 1)) + F.expr(
                "INTERVAL 1 MONTH"
            )
            orders = orders.filter(
                ~null_as_false(month > last_month) & (F.col(PURCHASED) < end)
            )
        return self.replacing({ORDERS: orders}, ORDERS in self._distinct)

    def narrowed(self, table: Table, batch_df: DataFrame) -> Marketplace:
        """Return a marketplace with one table prefiltered by the join keys in ``batch_df``."""
        return self.filtered(
            table, lambda df: prefilter_by_keys(df, batch_df, table.key[0])
        )


def with_month_partition_column(schema: StructType) -> StructType:
    """Return ``schema`` with the partition column added by :func:`write_partitioned_by_month`."""
    return StructType([*schema, *schema_of(**{PURCHASE_MONTH: DateType()})])


def write_partitioned_by_month(
    release: Release, dataset: str, orders: DataFrame
) -> DataFrame:
    """Write orders partitioned by purchase month and read them back without that column."""
    orders_with_month = orders.withColumn(PURCHASE_MONTH, month_start(PURCHASED))
    return release.write(dataset, orders_with_month, PURCHASE_MONTH).drop(
        PURCHASE_MONTH
    )
