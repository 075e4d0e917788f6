"""Column profiling to find data quality issues that the predefined checks do not cover."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from marketlens.functions.business import is_blank
from marketlens.functions.columns import or_default
from marketlens.operators.counting import union_all
from marketlens.sources.schemas import TEXT, TIME

_COUNT_COLUMNS = ("row_count", "null_rows", "blank_rows", "distinct_values")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per column of each named table, including empty tables.

    Reports row, null, blank string and distinct counts, the minimum and maximum, and the mode
    (the smallest value on a tie) with its frequency. Values are compared in their native type
    before being cast to strings.
    """
    return union_all(
        _profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan and one large shuffle by unpivoting to a column per type."""
    types = dict.fromkeys([TEXT, *(field.dataType for field in df.schema)])
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(types)}

    def to_struct(position: int) -> Column:
        source_type = df.schema[position].dataType
        values = (
            (df[position] if dtype == source_type else F.lit(None).cast(dtype)).alias(
                col
            )
            for dtype, col in value_cols.items()
        )
        return F.struct(F.lit(position).alias("position"), *values)

    def to_string(value: Column) -> Column:
        return F.coalesce(
            *(_format_value(value[col], dtype) for dtype, col in value_cols.items())
        )

    frequencies = (
        df.select(F.inline(F.array(*map(to_struct, range(len(df.columns))))))
        .groupBy("position", *value_cols.values())
        .agg(F.count("*").alias("rows"))
    )
    not_null = F.array_contains(F.array(*map(F.isnotnull, value_cols.values())), True)
    value = F.struct(*value_cols.values())
    freq = F.col("rows")
    stats_df = frequencies.groupBy("position").agg(
        F.sum(freq).alias("row_count"),
        F.sum(F.when(~not_null, freq)).alias("null_rows"),
        F.sum(
            F.when(F.isnotnull(value_cols[TEXT]) & is_blank(value_cols[TEXT]), freq)
        ).alias("blank_rows"),
        F.count_if(not_null).alias("distinct_values"),
        F.min(F.when(not_null, value)).alias("least"),
        F.max(F.when(not_null, value)).alias("greatest"),
        F.min(
            F.when(not_null, F.struct((-freq).alias("rank"), value.alias("value")))
        ).alias("top"),
    )
    column_names = F.posexplode(F.lit(df.columns)).alias("position", "column_name")
    columns_df = df.sparkSession.range(1, numPartitions=1).select(column_names)
    return columns_df.join(stats_df, "position", "left").select(
        "column_name",
        *(or_default(name, 0).alias(name) for name in _COUNT_COLUMNS),
        to_string(F.col("least")).alias("min_value"),
        to_string(F.col("greatest")).alias("max_value"),
        to_string(F.col("top.value")).alias("top_value"),
        or_default(-F.col("top.rank"), 0).alias("top_rows"),
    )


def _format_value(value: Column, dtype: DataType) -> Column:
    """Cast to string, truncating timestamps to seconds. Decimals use full-scale plain notation."""
    text = value.try_cast("string")
    return F.substring_index(text, ".", 1) if dtype == TIME else text
