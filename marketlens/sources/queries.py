"""Queries that load and audit the CSV batches in a tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.counting import union_all
from marketlens.sources import csv_records
from marketlens.sources.schemas import CSV_RECORDS, ITEMS, REVIEWS, Table
from marketlens.sources.tables import Marketplace

# Review files have a fixed column order but varying column names; item files are the opposite.
_PARSERS = {REVIEWS: csv_records.parse_by_position, ITEMS: csv_records.parse_by_header}


def load_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all valid review files, mapping columns by position.

    An unquoted empty field is null and a quoted one is an empty string. One bad record rejects the
    whole file, so the file can be resent without creating duplicates.
    """
    return csv_records.load_valid_files(
        _parse_table_records(Marketplace.read(spark, tables_dir), REVIEWS)
    )


def load_csv_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all valid item files, mapping columns by header name.

    Columns may appear in any order, and extra columns are ignored. A bad header or record rejects
    the whole file.
    """
    return csv_records.load_valid_files(
        _parse_table_records(Marketplace.read(spark, tables_dir), ITEMS)
    )


def csv_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the validation result and first bad record of each review and item file.

    Uses the same rules as the two loaders, so senders can be told exactly what to correct.
    """
    market = Marketplace.read(spark, tables_dir)
    audits = {
        table.name: csv_records.audit_files(_parse_table_records(market, table))
        for table in _PARSERS
    }
    return union_all(
        audit.select(F.lit(dataset).alias("dataset"), "*")
        for dataset, audit in audits.items()
    )


def _parse_table_records(market: Marketplace, table: Table) -> DataFrame:
    records = market.delivered(CSV_RECORDS).filter(F.col("dataset") == table.name)
    return _PARSERS[table](records, table.schema)
