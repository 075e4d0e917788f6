"""Tests for substring deduplication and the underlying suffix merge sort."""

import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from marketlens.llm import queries, suffix_runs
from marketlens.llm.substring_dedup import remove_repeats
from marketlens.llm.suffix_runs import Suffix, merge_runs, pack_run, unpack_run
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    sha256,
    read_table_rows,
)
from tests.support import assert_same_rows, final_plan, make_df, collect_rows


def place_of(row):
    doc_id, data = row
    return (
        doc_id is None,
        doc_id,
        int.from_bytes(xxh64_digest(data, 42), "big", signed=True),
    )


def brute_force_dedup(rows, window):
    seen = set()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, data in sorted(encoded, key=place_of):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, window, **partition_options):
    result_df = remove_repeats(
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3),
        window,
        **partition_options,
    )
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in collect_rows(result_df.drop("text"))
    ]
    assert_same_rows(actual, list(brute_force_dedup(rows, window)))


def run_of(texts):
    return unpack_run(
        pack_run([Suffix(text, b"lead", 1, -2, 3, 4) for text in sorted(texts)])
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=9
    )
)
def test_merge_runs_yields_sorted_suffixes_with_common_prefix_lengths(runs):
    texts = sorted(text for run in runs for text in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    expected = [
        (n, Suffix(text, b"lead", 1, -2, 3, 4))
        for n, text in zip(prefix_lengths, texts)
    ]
    assert list(merge_runs(map(run_of, runs))) == expected


def test_merge_runs_does_not_rescan_known_prefixes(monkeypatch):
    runs = [
        run_of(b"p" * 90 + b"%03d" % n for n in range(start, 400, 4))
        for start in range(4)
    ]
    original_common_prefix = suffix_runs.common_prefix
    scan_lengths = []

    def spy_common_prefix(left, right, known_length):
        scan_lengths.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + scan_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert len(list(merge_runs(runs))) == 400
    assert sum(length >= 90 for length in scan_lengths) == len(runs) - 1


@pytest.mark.parametrize(
    ("window", "division"),
    [
        (1, {}),
        (14, {}),
        (14, {"block_bytes": 700, "max_fan_out": 4}),
        (31, {"max_fan_out": 3}),
    ],
)
def test_dedup_matches_brute_force_on_small_alphabet(spark, window, division):
    rng = random.Random(window)
    weights = [1, 1, 0.05] if window < 20 else [12, 1, 0.05]
    rows = [
        (doc_id, "".join(rng.choices("a\0é", weights, k=rng.randrange(300))))
        for doc_id in rng.sample(range(-100, 100), 100)
    ]
    assert_matches_brute_force(spark, rows, window, **division)


def test_dedup_handles_shared_substrings_and_edge_case_rows(spark):
    rng = random.Random(5)
    source = random_text(0, 400)

    def make_overlapping_text(seed):
        starts = rng.sample(range(len(source)), 3)
        parts = [
            source[start : start + rng.choice([40, 99, 100, 101, 350])]
            for start in starts
        ]
        return random_text(seed, 10).join(
            ["", *parts, "the same footer, " + source[:120]]
        )

    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *map(make_overlapping_text, range(1, 300)),
                random_text(-1, 40_000) * 2,
            ]
        )
    )
    rows += [
        rows[20],
        rows[20],
        (21, random_text(700, 50)),
        (None, random_text(700, 60)),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize("block_bytes", [2000, 1 << 20])
def test_dedup_handles_null_and_duplicate_ids(spark, block_bytes):
    rows = [
        (n % 3 or None, f"{random_text(n, 10)} {random_text(n % 7, 30)}")
        for n in range(90)
    ]
    rows += [
        (2**63 - 1, random_text(0, 30)),
        (0, random_text(1, 30)),
        *[(1, random_text(50, 30))] * 40,
    ]
    assert_matches_brute_force(spark, rows, 100, block_bytes=block_bytes)


def test_identical_rows_do_not_cause_partition_skew(spark):
    docs_df = make_df(spark, DOCUMENT_SCHEMA, [(1, random_text(1, 40))] * 400)
    result_df = remove_repeats(docs_df, block_bytes=20_000)
    assert max(
        collect_rows(result_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (100,)


def test_matches_do_not_span_documents(spark):
    text = random_text(1, 40)[:150]
    rows = [(1, "a" + text[:75]), (1, text[75:]), (2, text)]
    assert (
        collect_rows(remove_repeats(make_df(spark, DOCUMENT_SCHEMA, rows)), "removed")
        == [([],)] * 3
    )


def test_query_matches_brute_force_and_shuffles_texts_once(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in brute_force_dedup(rows, 100)
    ]
    result_df = queries.substring_dedup(spark, small_dir)
    assert_same_rows(result_df, expected)
    assert final_plan(result_df).count("ReusedExchange") == 2
