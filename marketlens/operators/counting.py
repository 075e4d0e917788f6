"""Aggregation helpers for reports of named counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import or_default


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def aggregate_named_counts(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    """Return ``(name, rows)`` for each named aggregate in a single pass. Nulls become zero."""
    entries = (
        F.struct(F.lit(name).alias("name"), or_default(count, 0).alias("rows"))
        for name, count in counts.items()
    )
    return df.agg(F.array(*entries).alias("counts")).select(F.inline("counts"))


def count_matches(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named condition as ``(name, rows)``, including zero counts."""
    return aggregate_named_counts(
        df, {name: F.count_if(cond) for name, cond in conditions.items()}
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(name, rows)`` for each named DataFrame, even if empty, in one aggregation."""
    tagged_dfs = (
        df.select(F.lit(index).alias("frame")) for index, df in enumerate(dfs.values())
    )
    conditions = {name: F.col("frame") == index for index, name in enumerate(dfs)}
    return count_matches(union_all(tagged_dfs), conditions)


def count_unmatched(
    children: Mapping[str, DataFrame], parents: DataFrame, key: str
) -> DataFrame:
    """Count the rows with a null or unmatched key in each child DataFrame, as ``(name, rows)``.

    Uses a single aggregation by key instead of one join per child. The parents are shuffled once,
    and partial aggregation reduces hot keys to counts before the shuffle.
    """
    tagged_dfs = [
        df.select(key, F.lit(name).alias("child")) for name, df in children.items()
    ]
    tagged_dfs.append(parents.select(key).dropna().withColumn("child", F.lit(None)))
    key_counts = (
        union_all(tagged_dfs)
        .groupBy(key)
        .agg(
            F.bool_or(F.isnull("child")).alias("has_parent"),
            *(F.count_if(F.col("child") == name).alias(name) for name in children),
        )
    )
    unmatched_df = key_counts.filter(~F.col("has_parent"))
    return aggregate_named_counts(
        unmatched_df, {name: F.sum(name) for name in children}
    )


def count_rows_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each distinct key with its row count in ``rows``."""
    return df.groupBy(*key_cols).agg(F.count("*").alias("rows"))


def add_totals(
    totals: DataFrame, increments: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add increments to running totals, summing non-key columns and preserving their types."""
    measures = [field for field in totals.schema if field.name not in key_cols]
    return (
        totals.unionByName(increments)
        .groupBy(*key_cols)
        .agg(
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in measures
            )
        )
    )
