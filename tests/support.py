"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.catalog import QUERIES
from marketlens.definitions import sql_definition
from marketlens.sources.folders import Folder
from marketlens.sources.schemas import (
    CSV_RECORDS,
    ORDER_UPDATES,
    REVIEW_FOLLOWUPS,
    WAREHOUSE_TABLES,
    Table,
)

ALL_TABLES = (*WAREHOUSE_TABLES, ORDER_UPDATES, CSV_RECORDS, REVIEW_FOLLOWUPS)

Rows = Sequence[tuple]


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_file(tables_dir: Path, table: Table, rows: Rows) -> None:
    """Add one Parquet file to a table."""
    table_path = tables_dir / f"{table.name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_path.iterdir()))
    pq.write_table(
        make_arrow_table(table.schema, rows), table_path / f"part-{part_number}.parquet"
    )


def write_tables(tables_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for table in ALL_TABLES:
        add_file(tables_dir, table, tables.get(table, []))
    return str(tables_dir)


def csv_line(values: Iterable[object]) -> str:
    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        if isinstance(value, Decimal):
            return f"{value:f}"
        return "" if value is None else str(value)

    return ",".join(map(format_field, values))


def write_csv_exports(csv_dir: Path, tables: Mapping[Table, Rows]) -> str:
    csv_dir.mkdir(parents=True)
    for table in WAREHOUSE_TABLES:
        rows = make_arrow_table(table.schema, tables.get(table, [])).to_pylist()
        lines = [",".join(table.columns), *(csv_line(row.values()) for row in rows)]
        (csv_dir / f"{table.name}.csv").write_bytes("\n".join(lines).encode())
    return str(csv_dir)


def run_duckdb(tables_dir: str, statement: str) -> list[tuple]:
    """Run SQL in DuckDB against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(tables_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
        return connection.execute(statement).fetchall()


def run_sql_definition(query_name: str, tables_dir: str) -> list[tuple]:
    return run_duckdb(tables_dir, sql_definition(query_name))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def expected_query_rows(
    spark: SparkSession, query_name: str, tables_dir: str
) -> list[tuple]:
    """Return the rows a job should write for a query.

    Use the query's SQL definition if it has one; otherwise run the Spark query.
    """
    if sql_definition(query_name):
        return run_sql_definition(query_name, tables_dir)
    return collect_rows(QUERIES[query_name](spark, tables_dir))


def collect_as_strings(df: DataFrame, *columns: str) -> list[str]:
    return [" ".join(map(str, row)) for row in collect_rows(df, *columns)]


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert that rows match in any order, counting duplicates. Only floats use a tolerance."""

    def sort_key(row: tuple) -> list[tuple]:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    def to_approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v for v in row
        )

    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=sort_key
        )
        for data in (actual, expected)
    )
    assert actual == list(map(to_approx_row, expected))


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped(when: str, skip: int = 0) -> Iterator[None]:
    """Inject a failure just 'before' or 'after' a release is published and expect it to propagate.

    The first ``skip`` releases are published normally.
    """
    original_touch, calls = Folder.touch, []

    def failing_touch(folder: Folder, name: str) -> None:
        calls.append(name)
        if len(calls) <= skip or when == "after":
            original_touch(folder, name)
        if len(calls) > skip:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Folder, "touch", failing_touch)
        yield
