"""Parse CSV files stored as one row per record into typed columns.

Input DataFrames have ``file_name``, ``record_no`` (0 is the header) and ``record_text``. Records
are parsed within their input partitions, and only headers and per-file validation results are
exchanged, so a single file can be of any size.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.columns import all_of, any_of, first_match, null_as_false
from marketlens.functions.csv_fields import (
    STRICT_PATTERNS,
    EmptyFieldPolicy,
    FieldRules,
    ends_inside_quotes,
    split_record,
    unquote,
)
from marketlens.operators.joins import join_parent

POSITIONAL_RULES = FieldRules(STRICT_PATTERNS)
HEADER_RULES = FieldRules(
    STRICT_PATTERNS,
    empty_text=EmptyFieldPolicy.TEXT,
    empty_number=EmptyFieldPolicy.TEXT,
    empty_time=EmptyFieldPolicy.NULL,
)


def parse_by_position(
    records: DataFrame, schema: StructType, rules: FieldRules = POSITIONAL_RULES
) -> DataFrame:
    """Map each record's fields to the schema's columns by position, ignoring the header.

    Returns ``file_name``, ``record_no``, ``header_ok``, ``is_bad``, ``fault`` (the error message
    for a malformed record) and the struct ``row``.
    """
    split_df = records.withColumns(
        {"fields": split_record(F.col("record_text")), "header_ok": F.lit(True)}
    )
    positions = {name: F.lit(index) for index, name in enumerate(schema.fieldNames())}
    return _map_fields_to_schema(split_df, positions, F.lit(len(schema)), schema, rules)


def parse_by_header(
    records: DataFrame,
    schema: StructType,
    rules: FieldRules = HEADER_RULES,
    optional: Collection[str] = (),
    headers: DataFrame | None = None,
) -> DataFrame:
    """Parse records like :func:`parse_by_position`, but map fields using each file's header.

    A header must contain every required column exactly once and each ``optional`` column at most
    once. Extra columns are allowed. Passing ``headers`` avoids a second scan of the records.
    """
    header_names = F.col("names")
    header_text = F.regexp_replace("record_text", r"\A\ufeff", "")
    headers = (
        records.filter(F.col("record_no") == 0) if headers is None else headers
    ).select(
        "file_name", F.transform(split_record(header_text), unquote).alias("names")
    )
    expected_columns = schema.fieldNames()
    header_checks = (
        (F.size(header_names) - F.size(F.array_remove(header_names, name))).between(
            int(name not in optional), 1
        )
        for name in expected_columns
    )
    layouts = headers.select(
        "file_name",
        all_of(header_checks).alias("header_ok"),
        F.size(header_names).alias("width"),
        F.array(
            *(
                F.array_position(header_names, name).cast("int") - 1
                for name in expected_columns
            )
        ).alias("at"),
    )
    split_df = join_parent(records, layouts, "file_name", "left").withColumns(
        {
            "fields": split_record(F.col("record_text")),
            "header_ok": null_as_false("header_ok"),
        }
    )
    positions = {
        name: F.col("at")[index] for index, name in enumerate(expected_columns)
    }
    return _map_fields_to_schema(split_df, positions, F.col("width"), schema, rules)


def _cast_fields(
    df: DataFrame,
    raw_fields: Mapping[str, Column],
    schema: StructType,
    rules: FieldRules,
) -> DataFrame:
    """Cast raw string fields into the struct ``row`` and set ``is_bad`` if any cast fails."""
    raw_fields = {
        field.name: rules.read_empty(raw_fields[field.name], field.dataType)
        for field in schema
    }
    text, row = F.col("_text"), F.col("row")
    values = (
        rules.convert(text[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    cast_failures = (text[name].isNotNull() & row[name].isNull() for name in raw_fields)
    return (
        df.withColumn(
            "_text",
            F.struct(*(value.alias(name) for name, value in raw_fields.items())),
        )
        .withColumn("row", F.struct(*values))
        .withColumn("is_bad", any_of(cast_failures))
        .drop("_text")
    )


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's total and bad record counts, first bad record and validation result."""
    is_data = F.col("record_no") != 0
    bad_record_no = F.when(is_data & F.col("is_bad"), F.col("record_no"))
    return (
        parsed_df.withColumn("bad_record_no", bad_record_no)
        .groupBy("file_name")
        .agg(
            F.count_if(is_data).alias("data_records"),
            F.bool_and("header_ok").alias("header_ok"),
            F.count("bad_record_no").alias("bad_records"),
            F.min("bad_record_no").alias("first_bad_record"),
        )
        .withColumn("loadable", F.col("header_ok") & (F.col("bad_records") == 0))
    )


def load_valid_files(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the typed columns, skipping any file that fails validation."""
    rejected_files = (
        audit_files(parsed_df).filter(~F.col("loadable")).select("file_name")
    )
    data_df = parsed_df.filter(F.col("record_no") != 0).select("file_name", "row.*")
    return join_parent(data_df, rejected_files, "file_name", "left_anti")


def _map_fields_to_schema(
    split_df: DataFrame,
    positions: Mapping[str, Column],
    expected_field_count: Column,
    schema: StructType,
    rules: FieldRules,
) -> DataFrame:
    raw_fields = {
        name: unquote(F.get("fields", position)) for name, position in positions.items()
    }
    is_well_formed = F.col("header_ok") & null_as_false(
        F.array_size("fields") == expected_field_count
    )
    error_conditions = {
        f"the header must name {', '.join(schema.names)} once each": ~F.col(
            "header_ok"
        ),
        "a quote is never closed": F.isnull("fields")
        & ends_inside_quotes(F.col("record_text")),
        "a quote is out of place": F.isnull("fields"),
        "there are too few or too many fields": ~is_well_formed,
        "a number or time cannot be read": F.col("is_bad"),
    }
    return _cast_fields(split_df, raw_fields, schema, rules).select(
        "file_name",
        "record_no",
        "header_ok",
        (~is_well_formed | F.col("is_bad")).alias("is_bad"),
        first_match(error_conditions).alias("fault"),
        "row",
    )
