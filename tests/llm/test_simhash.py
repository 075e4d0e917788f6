"""Tests for SimHash fingerprinting and near-duplicate clustering."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm import queries
from marketlens.llm.forests import find_roots
from marketlens.llm.simhash import (
    cluster_fingerprints,
    fingerprint_texts,
    near_duplicate_groups,
)
from marketlens.sources.scratch import Staging
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    random_text,
    split_on_whitespace,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df, collect_rows


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))
    ] * bool(words)
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if left not in components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a b c d e",
        random_text(1, 70_000),
        "same " * 70_000,
    ]
    actual = collect_by_doc_id(
        fingerprint_texts(documents(spark, texts)), "fingerprint"
    )
    assert [value % 2**64 for value in actual] == list(map(fingerprint, texts))


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    fingerprints_df = fingerprint_texts(documents(spark, ["Two\tWÖRDS"]))
    ((actual, expected),) = collect_rows(
        fingerprints_df.select("fingerprint", F.xxhash64(F.lit("two wÖrds")))
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("distance", "division"),
    [(4, {}), (4, {"shard_bytes": 3, "cell_size": 2}), (7, {"cell_size": 30})],
)
def test_clusters_match_brute_force_connected_components(spark, distance, division):
    rng, values = random.Random(distance), set()

    def flip_bits(value, count):
        for byte in rng.sample(range(8), count):
            value ^= 1 << 8 * byte + rng.randrange(8)
        return value

    for _ in range(300):
        centre = rng.getrandbits(64)
        values |= {centre, flip_bits(centre, distance), flip_bits(centre, distance + 1)}
    values |= {flip_bits(centre, rng.randrange(8)) for _ in range(400)}
    values = [value - 2**63 for value in values]

    fingerprints_df = make_df(spark, "fingerprint long", [(value,) for value in values])
    components = expected_components(values, brute_force_close_pairs(values, distance))
    expected = [
        (value, min(group))
        for value, group in components.items()
        if value != min(group)
    ]
    assert_same_rows(
        cluster_fingerprints(fingerprints_df, distance, **division), expected
    )


def test_find_roots_converges_quickly_on_chain_star_and_random_graphs(
    spark, monkeypatch
):
    rng = random.Random(1)
    staged_sizes = []
    original_keep = Staging.keep
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(200, 400), 200))]
    edges += [(450, leaf) for leaf in range(400, 500)]
    edges += [tuple(rng.choices(range(500, 700), k=2)) for _ in range(150)]

    def spy_keep(staging, df):
        staged_sizes.append(
            (staged_df := original_keep(staging, df))
            .agg(F.sum(F.size("parents")))
            .first()[0]
        )
        return staged_df

    monkeypatch.setattr(Staging, "keep", spy_keep)
    roots_df = find_roots(make_df(spark, "left long, right long", edges))
    expected_roots = {
        node: min(group)
        for node, group in expected_components(range(700), edges).items()
    }
    assert_same_rows(
        roots_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )
    assert len(staged_sizes) < 16 and max(staged_sizes) < 3 * len(edges)


def test_grouping_handles_null_and_duplicate_ids(spark):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (None, text_b),
        (7, None),
        (8, " "),
    ]
    expected = [(None, 5), (5, 5), (5, 5), (9, 5), (None, None), (7, 7), (8, 7)]
    groups_df = near_duplicate_groups(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert_same_rows(groups_df.drop("fingerprint"), expected)


def test_query_matches_brute_force(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    components = expected_components(
        fingerprints.values(), brute_force_close_pairs(set(fingerprints.values()), 4)
    )
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]

    assert len(min_doc_ids) < len(components)
    assert_same_rows(queries.simhash_groups(spark, small_dir), expected)
