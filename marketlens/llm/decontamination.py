"""Measure benchmark contamination in training documents by n-gram overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.positional_index import PositionalIndex

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def measure_contamination(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per indexed row.

    A word is a hit if it is part of a :meth:`PositionalIndex.search` match for any n-gram in
    ``benchmark_df (item_id, text)``. A document is contaminated if it has a hit and at least
    ``min_hit_percent`` percent of its words are hits. Documents with no words are never flagged.

    ``item_ids`` is sorted and deduplicated. Items with a null id produce hits but are not listed.
    Duplicate documents are each returned, duplicate items have no effect, and other columns are
    ignored.
    """
    doc_keys = ["segment", "slot"]
    preceding_window = (
        Window.partitionBy(*doc_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_hit = F.col("end") - F.greatest("start", F.max("end").over(preceding_window))
    hits_df = (
        index.search(benchmark_df, window_words, slop)
        .withColumn("newly_hit", F.greatest(newly_hit, F.lit(0)))
        .groupBy(*doc_keys)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return (
        index.documents()
        .join(hits_df, doc_keys, "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
            is_contaminated.alias("contaminated"),
        )
    )
