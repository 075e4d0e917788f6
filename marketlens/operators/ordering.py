"""Row numbers, ranks, medians and top-N queries that avoid moving all rows to one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName
from marketlens.operators.joins import join_parent
from marketlens.session import shuffle_partitions
from marketlens.sources.scratch import checkpoint


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers in the given sort order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    count of the preceding partitions.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    sizes = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_slot").alias("first")
    )
    offsets = sizes.select(
        "_range", (_sum_preceding_ranges("rows") - F.col("first")).alias("_shift")
    )
    # Safe to broadcast: there is one offset per partition, regardless of row count.
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        (F.col("_slot") + F.col("_shift") + start).alias(output_col), *df.columns
    )


def with_row_number_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    *group_aggs: Column,
) -> DataFrame:
    """Add 1-based row numbers and optional aggregates for each group with a non-null key.

    Unlike a window function, this distributes a large group across many tasks.
    """
    numbered_df = with_row_number(df, [*group_cols, *order_by], output_col)
    groups = numbered_df.groupBy(*group_cols).agg(
        F.min(output_col).alias("_first"), *group_aggs
    )
    row_num = F.col(output_col) - F.col("_first") + 1
    return (
        join_parent(numbered_df, groups, group_cols)
        .withColumn(output_col, row_num)
        .drop("_first")
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: Mapping[str, str]
) -> DataFrame:
    """Add inclusive cumulative sums; ``totals`` maps output names to non-null input columns."""
    sorted_df = _range_partition_and_sort(df, order_by)
    sums = sorted_df.groupBy("_range").agg(
        *(F.sum(col).alias(name) for name, col in totals.items())
    )
    offset = F.struct(*(_sum_preceding_ranges(name).alias(name) for name in totals))
    window = Window.partitionBy("_range").orderBy("_slot")
    repartitioned_df = sorted_df.repartitionById(
        shuffle_partitions(df.sparkSession), "_range"
    )
    # Safe to broadcast: there is one offset per partition, regardless of row count.
    offsets = F.broadcast(sums.select("_range", offset.alias("_shift")))
    cumsums = {
        name: F.sum(col).over(window) + F.col("_shift")[name]
        for name, col in totals.items()
    }
    joined_df = repartitioned_df.join(offsets, "_range")
    return joined_df.withColumns(cumsums).select(*df.columns, *totals)


def with_rank(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Rank all rows by a non-null measure, descending; ties share a rank and leave gaps."""
    numbered_df = with_row_number(df, [F.desc(measure)], "_position", start=1)
    ranks = numbered_df.groupBy(measure).agg(F.min("_position").alias(output_col))
    return join_parent(numbered_df, ranks, measure).select(*df.columns, output_col)


def lower_medians(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Return the exact median of a non-null column per group, the lower one for even counts.

    Spark's exact percentile holds a whole group in memory. This instead numbers the rows with one
    distributed sort and selects the middle row of each group.
    """
    numbered_df = with_row_number(
        df.select(*group_cols, column), [*group_cols, column], "_position"
    )
    midpoint = F.min("_position") + F.shiftright(F.count("*") - 1, 1)
    median_positions = numbered_df.groupBy(*group_cols).agg(midpoint.alias("_position"))
    return numbered_df.join(median_positions, "_position", "left_semi").drop(
        "_position"
    )


def rank_small(order_by: Column, dense: bool = False) -> Column:
    """Rank over an unpartitioned window. Use only on small inputs, such as one row per state."""
    return (
        (F.dense_rank() if dense else F.rank())
        .over(Window.orderBy(order_by))
        .cast("bigint")
    )


def top_n_ranked(
    df: DataFrame, limit: int, measure: str, key: str, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows ranked by a measure, nulls first; ``key`` breaks cutoff ties.

    The limit is applied before ranking, so each task keeps only its local top rows. Ranks within
    a sorted prefix are the same as in the full dataset.
    """
    order_by = [F.desc_nulls_first(measure), F.asc_nulls_last(key)]
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(output_col, rank_small(order_by[0])).orderBy(*order_by)


def top_with_ties(
    df: DataFrame,
    limit: int,
    measures: Sequence[str],
    output_col: str,
    descending: bool = True,
) -> DataFrame:
    """Return all rows whose rank by the measures is at most ``limit``; nulls sort as highest.

    Any number of rows can tie, so the distinct combinations of measure values are ranked instead.
    The ranks are then broadcast-joined back, which avoids shuffling the rows.
    """
    direction = F.desc_nulls_first if descending else F.asc_nulls_last
    order_by = [direction(measure) for measure in measures]
    value_counts = df.groupBy(*measures).count().orderBy(*order_by).limit(limit)
    rank = F.sum("count").over(Window.orderBy(*order_by)) - F.col("count") + 1
    ranks = value_counts.select(
        F.struct(*measures).alias("_level"), rank.alias(output_col)
    )
    # Safe to broadcast: ``ranks`` has at most ``limit`` rows.
    return (
        df.withColumn("_level", F.struct(*measures))
        .join(F.broadcast(ranks.filter(F.col(output_col) <= limit)), "_level")
        .drop("_level")
    )


def top_per_group(
    df: DataFrame, limit: int, group_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first ``limit`` rows per group. Spark pushes the limit below the shuffle."""
    row_num = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return (
        df.withColumn("_place", row_num).filter(F.col("_place") <= limit).drop("_place")
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows, adding the partition ID ``_range`` and a row ID ``_slot``, consecutive within it.

    The source partition ID breaks ties, so even a heavily skewed sort key spreads across many
    partitions. Range boundaries are sampled, so the result is checkpointed to give every consumer
    the same partitioning.
    """
    return checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )


def _sum_preceding_ranges(column: str) -> Column:
    """Sum a column over all preceding range partitions. Expects one row per ``_range``."""
    return F.sum(column).over(Window.orderBy("_range")) - F.col(column)
