"""Tests for document quality rules and host-level filtering."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.host_quality import (
    BetaPrior,
    extract_host,
    judge_documents,
    measure_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_on_whitespace,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df, collect_rows


def expected_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    ngram = random_text(0, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        f"{ngram} #<&> {ngram}",
        random_text(1, 300_000, vocabulary=5),
    ]
    texts += [random_text(seed, seed, vocabulary=2) for seed in range(40)]
    expected = [(doc_id, *expected_metrics(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(measure_texts(documents(spark, texts), keep=["doc_id"]), expected)


def test_query_computes_metrics_and_keeps_passing_documents(spark, small_dir):
    expected = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        counts = expected_metrics(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    result = queries.host_quality(spark, small_dir)
    assert_same_rows(result.select(result.columns[:8]), expected)


def test_drops_passing_documents_only_from_large_low_quality_hosts(spark):
    # Maps each host to its (passing, failing) document counts.
    hosts = {f"site{n}": (45 - n % 5, 5 + n % 5) for n in range(30)}
    hosts |= {"spam": (10, 90), "unlucky": (1, 2), None: (1, 50)}
    rows = [
        (0, text, host)
        for host, (passing, failing) in hosts.items()
        for text in [random_text(1, 30)] * passing + ["too short"] * failing
    ]
    result = judge_documents(
        make_df(spark, "doc_id long, text string, source string", rows)
    )
    kept_counts = dict(collect_rows(result.groupBy("host").agg(F.count_if("kept"))))
    assert kept_counts == {host: passing for host, (passing, _) in hosts.items()} | {
        "spam": 0
    }


def test_prior_recovers_known_beta_distribution():
    # Beta(2, 8) has mean 0.2 and variance 0.16 / 11; each host has 50 documents.
    variance = 0.16 / 11 + (0.16 - 0.16 / 11) / 50
    assert BetaPrior.from_moments(0.2, variance, 1 / 50).strength == pytest.approx(10)


def test_extracts_normalized_host_from_url(spark):
    expected = {
        "HTTPS://me@WWW.Example.org:8080/a?b": "example.org",
        " Crawl-7 ": "crawl-7",
        "file:///x": None,
        "": None,
        None: None,
    }
    sources = make_df(spark, "source string", [(source,) for source in expected])
    assert (
        dict(collect_rows(sources.select("source", extract_host(F.col("source")))))
        == expected
    )
