"""Find all item pairs that co-occur in two or more baskets, using prefix filtering.

Enumerating every pair in every basket is quadratic in the largest basket's size. Instead, baskets
are ordered by size and each item's largest basket is excluded from its prefix (Chaudhuri, Ganti
and Kaushik, ICDE 2006). Two items that share two baskets still co-occur in the earlier one, so the
result is exact, while a huge basket only generates candidates for items that also appear in an
even larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import join_parent
from marketlens.sources.scratch import checkpoint


def find_recurring_pairs(basket_items_df: DataFrame, tile_size: int = 256) -> DataFrame:
    """Return ``(item_a, item_b, together, baskets_a, baskets_b)`` for pairs in two or more baskets.

    ``basket_items_df`` must hold distinct, non-null ``(basket, item)`` rows. It is scanned
    multiple times.
    """
    sizes_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    recurring_items_df = (
        join_parent(basket_items_df, sizes_df, "basket")
        .groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket")).alias("withheld"),
        )
        .filter(F.col("baskets") >= 2)
    )
    prefixes_df = join_parent(basket_items_df, recurring_items_df, "item").filter(
        F.col("basket") != F.col("withheld.basket")
    )
    candidates_df = (
        _generate_candidate_pairs(checkpoint(prefixes_df), tile_size)
        .groupBy("a", "b")
        .count()
    )

    # Only the earlier of a pair's two excluded baskets can contain both items.
    a_ends_first = F.col("a.withheld") <= F.col("b.withheld")
    probes_df = candidates_df.select(
        F.col("a.item").alias("item_a"),
        F.col("b.item").alias("item_b"),
        F.col("a.baskets").alias("baskets_a"),
        F.col("b.baskets").alias("baskets_b"),
        "count",
        F.least("a.withheld", "b.withheld")["basket"].alias("basket"),
        F.when(a_ends_first, F.col("b.item")).otherwise(F.col("a.item")).alias("item"),
    )
    joined_df = join_parent(
        probes_df,
        basket_items_df.withColumn("found", F.lit(1)),
        ["basket", "item"],
        "left",
    )
    cooccurrence_count = F.col("count") + F.coalesce("found", F.lit(0))
    return joined_df.select(
        "item_a",
        "item_b",
        cooccurrence_count.alias("together"),
        "baskets_a",
        "baskets_b",
    ).filter(F.col("together") >= 2)


def _generate_candidate_pairs(prefixes_df: DataFrame, tile_size: int) -> DataFrame:
    """Return one ``(a, b)`` row for each basket in which two prefix items co-occur.

    Each basket's items are hashed into buckets of about ``tile_size`` items. Every bucket pair
    gets its own join key, which spreads the work for a large basket across many tasks.
    """
    sizes_df = prefixes_df.groupBy("basket").count().filter(F.col("count") > 1)
    bucket_counts_df = sizes_df.select(
        "basket", F.ceil(F.col("count") / tile_size).alias("strips")
    )
    tiled_df = join_parent(prefixes_df, bucket_counts_df, "basket").select(
        "basket",
        F.pmod(F.xxhash64("item"), F.col("strips")),
        F.explode(F.sequence(F.lit(0), F.col("strips") - 1)),
        F.struct("item", "baskets", "withheld"),
    )
    left_df = tiled_df.toDF("basket", "row", "column", "a")
    right_df = tiled_df.toDF("basket", "column", "row", "b")
    return left_df.join(right_df, ["basket", "row", "column"]).filter(
        F.col("a.item") < F.col("b.item")
    )
