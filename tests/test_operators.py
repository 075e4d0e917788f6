"""Check the generic operators against brute-force results on multi-partition inputs."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from marketlens.operators import components, cooccurrence, counting, joins, ordering
from tests.support import assert_same_rows, final_plan, make_df, collect_rows, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_numbers_are_consecutive_regardless_of_partitioning(spark):
    values = random.Random(1).choices([None, *range(40)], k=500)
    expected = list(
        enumerate(sorted(values, key=lambda value: (value is None, value)), start=1)
    )
    df = make_df(spark, "value int", [(value,) for value in values])

    for partitioned_df in (df.coalesce(1), df.repartition(13)):
        numbered_df = ordering.with_row_number(
            partitioned_df, [F.asc_nulls_last("value")], "at", start=1
        )
        assert_same_rows(numbered_df, expected)


def test_row_numbering_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 32_000, numPartitions=32).select(
        (F.col("id") % 1).alias("value")
    )
    numbered_df = ordering.with_row_number(duplicates_df, ["value"], "at")

    partition_sizes = collect_rows(
        numbered_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) <= (6_000,)
    assert collect_rows(numbered_df.agg(F.count_distinct("at"), F.max("at"))) == [
        (32_000, 31_999)
    ]


def test_running_totals_accumulate_across_partitions(spark):
    values = random.Random(6).choices(range(-5, 20), k=300)
    df = make_df(spark, "at int, value int", list(enumerate(values))).repartition(7)
    totals_df = ordering.with_running_totals(df, ["at"], {"total": "value"})
    assert_same_rows(totals_df.drop("value"), list(enumerate(accumulate(values))))


def test_unmatched_counts_include_duplicates_and_null_keys(spark):
    def make_keys_df(*values):
        return make_df(spark, "key int", [(value,) for value in values])

    child_dfs = {
        "mixed": make_keys_df(1, 2, 2, None),
        "sound": make_keys_df(1, 1),
        "empty": make_keys_df(),
    }
    counts_df = counting.count_unmatched(child_dfs, make_keys_df(1, 1, 3, None), "key")
    assert_same_rows(counts_df, [("mixed", 3), ("sound", 0), ("empty", 0)])


def test_prefilter_broadcasts_batch_within_key_limit(spark, large_tables):
    df = spark.range(100)
    batch_df = make_df(spark, "id int", [(7,), (7,), (None,), (500,)])
    filtered_df = joins.prefilter_by_keys(df, batch_df, "id", max_keys=4)

    assert collect_rows(filtered_df) == [(7,)]
    assert "Exchange hashpartitioning" not in final_plan(filtered_df)


def test_prefilter_uses_fixed_size_filter_above_key_limit(spark, large_tables):
    df = spark.range(100_000)
    batch_df = spark.range(0, 100_000, 100)
    filtered_df = joins.prefilter_by_keys(df, batch_df, "id", max_keys=100)
    filtered_rows = set(collect_rows(filtered_df))

    assert set(collect_rows(batch_df)) <= filtered_rows and len(filtered_rows) < 12_000
    assert "bit_or" in final_plan(filtered_df)


def test_row_numbers_restart_in_each_group(spark):
    rows = [
        (key, value) for key, size in enumerate((1, 300, 2)) for value in range(size)
    ]
    df = make_df(spark, "key int, value int", rows)
    size = F.count("*").alias("size")
    numbered_df = ordering.with_row_number_in_group(
        df, ["key"], [F.desc("value")], "place", size
    )
    assert_same_rows(numbered_df.select("key", F.col("size") - F.col("place")), rows)
    assert numbered_df.filter(
        F.col("size") - F.col("place") != F.col("value")
    ).isEmpty()


def test_tied_values_have_same_rank(spark):
    values = random.Random(2).choices(range(6), k=200)
    ranked_df = ordering.with_rank(
        make_df(spark, "value int", [(v,) for v in values]), "value", "rank"
    )
    assert_same_rows(
        ranked_df, [(v, 1 + sum(other > v for other in values)) for v in values]
    )


def test_lower_medians(spark):
    rng = random.Random(3)
    groups = {
        key: rng.choices(range(50), k=size)
        for key, size in enumerate((1, 2, 3, 10, 400))
    }
    rows = [(key, value) for key, values in groups.items() for value in values]

    medians_df = ordering.lower_medians(
        make_df(spark, "key int, value int", rows), ["key"], "value"
    )
    assert_same_rows(
        medians_df, [(key, statistics.median_low(v)) for key, v in groups.items()]
    )


@pytest.mark.parametrize(
    ("descending", "expected"),
    [(True, [(None, 1), (9, 2), *[(5, 3)] * 30]), (False, [*[(1, 1)] * 3])],
)
def test_top_n_keeps_ties_and_treats_null_as_highest(spark, descending, expected):
    df = make_df(spark, "value int", [(None,), (9,), *[(5,)] * 30, *[(1,)] * 3])
    assert_same_rows(
        ordering.top_with_ties(df, 3, ["value"], "rank", descending), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    merge_spy = Mock(wraps=components._merge_ends)
    monkeypatch.setattr(components, "_merge_ends", merge_spy)

    edges_df = make_df(
        spark, "a int, b int", [*edges, *edges[:20], (7000, 7000), (7001, None)]
    )
    assert_same_rows(
        components.connected_components(edges_df, "a", "b"),
        [
            (node, min(members), len(members))
            for node, members in component_by_node.items()
            if len(members) > 1
        ],
    )
    assert merge_spy.call_count < 25


def test_recurring_pairs_with_several_large_baskets(spark):
    rng = random.Random(5)
    sizes = [70, 50, 50, *rng.choices([1, 2, 3, 5], k=80)]
    baskets = [sorted(rng.sample(range(100), size)) for size in sizes]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    support = Counter(item for _, item in rows)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))

    assert_same_rows(
        cooccurrence.find_recurring_pairs(
            make_df(spark, "basket int, item int", rows), tile_size=8
        ),
        [
            (a, b, count, support[a], support[b])
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def test_basket_with_all_items_avoids_pair_explosion(spark):
    items_df = spark.range(200_000).select(F.col("id").alias("item"))
    two_item_baskets_df = items_df.select(
        F.shiftright("item", 1).alias("basket"), "item"
    )
    all_items_basket_df = items_df.select(
        F.lit(-1).cast("bigint").alias("basket"), "item"
    )

    assert (
        cooccurrence.find_recurring_pairs(
            two_item_baskets_df.union(all_items_basket_df)
        ).count()
        == 100_000
    )
