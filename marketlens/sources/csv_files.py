"""Read and write UTF-8 CSV datasets without altering their text.

A dataset is one file or a directory of files, each with a header. Loads and audits use the same
grammar regardless of file size: commas separate fields, a double-quoted field may contain commas,
line breaks and doubled quotes, and any other quote is an error. Spark's CSV reader is not used
because it accepts malformed records and cannot split files with multiline values.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.csv_fields import (
    EXPORT_PATTERNS,
    EmptyFieldPolicy,
    FieldRules,
)
from marketlens.sources.csv_lines import read_records
from marketlens.sources.csv_records import (
    audit_files,
    parse_by_header,
    parse_by_position,
)
from marketlens.sources.schemas import Table

_POSITIONAL_RULES = FieldRules(EXPORT_PATTERNS)
_HEADER_RULES = FieldRules(
    EXPORT_PATTERNS,
    empty_number=EmptyFieldPolicy.NULL,
    empty_time=EmptyFieldPolicy.NULL,
)
_WRITER_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip is not splittable (one task reads each file), so large datasets are written as many files.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}


def csv_path(
    csv_dir: str, table: Table, file_names: Mapping[str, str] | None = None
) -> str:
    """Return a table's CSV path, using ``<table>.csv`` unless ``file_names`` overrides it."""
    return posixpath.join(
        csv_dir, (file_names or {}).get(table.name, f"{table.name}.csv")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by_header: bool = False,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a CSV dataset into typed columns, matched by position or by header name.

    An unquoted empty field is null and a quoted one is an empty string. Decimals are rounded to the
    column's scale. ``optional`` columns missing from the header are null. A malformed header,
    record, number or timestamp fails any action that reads the rows, reporting the file and record.
    """
    error = F.format_string(
        "bad CSV data in %s, record %d: %s", "file_name", "record_no", "fault"
    )
    validated_row = F.when(F.col("is_bad"), F.raise_error(error)).otherwise(
        F.col("row")
    )
    return (
        _parse_csv(spark, path, schema, by_header, optional)
        .filter((F.col("record_no") != 0) | ~F.col("header_ok"))
        .select(F.inline(F.array(validated_row)))
    )


def audit_csv(
    spark: SparkSession, path: str, schema: StructType, by_header: bool = False
) -> DataFrame:
    """Return one row per file, showing whether it would load and where its first error is."""
    return audit_files(_parse_csv(spark, path, schema, by_header, optional=()))


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a new CSV dataset, optionally gzipped, that round-trips through :func:`read_csv`."""
    # Unlike cast, try_cast never formats small decimals in scientific notation.
    string_df = df.select(
        *(F.col(name).try_cast("string").alias(name) for name in df.columns)
    )
    string_df.write.options(
        **_WRITER_OPTIONS, **(_GZIP_OPTIONS if compressed else {})
    ).csv(path)


def _parse_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by_header: bool,
    optional: Collection[str],
) -> DataFrame:
    dataset = read_records(spark, path)
    if by_header:
        return parse_by_header(
            dataset.records, schema, _HEADER_RULES, optional, dataset.headers
        )
    return parse_by_position(dataset.records, schema, _POSITIONAL_RULES)
