"""Tests for the positional index and benchmark contamination metrics."""

import random

import pytest

from marketlens.llm import queries
from marketlens.llm.decontamination import measure_contamination
from marketlens.llm.positional_index import PositionalIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    normalized_words,
    random_text,
    sha256,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items, width, slop=0):
    phrases_by_first_word = {}
    for item_id, text in items:
        words = normalized_words(text)
        for pos in range(max(1, len(words) - width + 1) if words else 0):
            phrases_by_first_word.setdefault(words[pos], []).append(
                (item_id, words[pos : pos + width])
            )
    for doc_id, text in rows:
        words = normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                end = start
                try:
                    for term in phrase:
                        end = words.index(term, end, start + len(phrase) + slop) + 1
                except ValueError:
                    continue
                hit_positions.update(range(start, end))
                matched_ids.add(item_id)
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), contaminated


@pytest.mark.parametrize(("width", "slop"), [(5, 0), (6, 2), (1, 0)])
def test_phrase_and_proximity_search_match_brute_force(spark, width, slop):
    rng = random.Random(width)
    texts = EDGE_CASE_TEXTS + [
        random_text(n, rng.randrange(60), vocabulary=5) for n in range(150)
    ]
    items = [
        (n, random_text(-n, rng.randrange(3, 14), vocabulary=5).upper())
        for n in range(1, 25)
    ]
    items += [
        items[0],
        (None, "ONE"),
        (30, None),
        (31, "..."),
        (32, "la " * 50),
        (2, "日本語のテキスト"),
    ]
    index = PositionalIndex.build(documents(spark, texts), segment_bytes=900)
    result = measure_contamination(
        index, make_df(spark, ITEM_SCHEMA, items), width, slop=slop
    )
    assert_same_rows(
        result, list(brute_force_contamination(enumerate(texts), items, width, slop))
    )


def test_blockwise_search_of_persisted_index_returns_merged_spans(spark, tmp_path):
    texts = ["a b c d e f", "x a b", "c d", random_text(1, 300_000) + " b c d"]
    PositionalIndex.build(
        documents(spark, texts, partitions=1), path := str(tmp_path / "index")
    )
    items = make_df(spark, ITEM_SCHEMA, [(7, "B, c; d-e"), (8, "x a")])
    matches = PositionalIndex.open(spark, path).search(
        items, window_words=3, block_bytes=1
    )
    expected = [(0, 7, 1, 5), (1, 8, 0, 2), (3, 7, 300_000, 300_003)]
    assert (
        sorted(collect_rows(matches, "doc_id", "item_id", "start", "end")) == expected
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    passage = random_text(1, 13)
    texts = [
        f"{passage} {random_text(2, 247)}",
        f"{passage} {random_text(2, 248)}",
        random_text(1, 12),
    ]
    index = PositionalIndex.build(documents(spark, texts))
    result = measure_contamination(index, make_df(spark, ITEM_SCHEMA, [(1, passage)]))

    assert collect_by_doc_id(result, "contaminated") == [True, False, False]
    assert collect_by_doc_id(
        measure_contamination(index, make_df(spark, ITEM_SCHEMA, [])), "n_hit"
    ) == [0, 0, 0]


def test_query_matches_brute_force(spark, tiny_dir):
    rows = read_table_rows(tiny_dir, "documents", "doc_id", "text")
    items = read_table_rows(tiny_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(matched_ids),
            sha256(",".join(sorted(map(str, matched_ids)))),
            contaminated,
        )
        for *counts, matched_ids, contaminated in brute_force_contamination(
            rows, items, 13
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, tiny_dir), expected)
