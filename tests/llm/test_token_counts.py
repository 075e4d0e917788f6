"""Tests for unigram token counts."""

import re

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries
from marketlens.llm.tables import PIECE_MODEL_FILE
from marketlens.llm.token_counts import (
    ScoreTrie,
    count_tokens,
    read_piece_scores,
    aggregate_token_counts,
)
from marketlens.llm.vocabularies import resolve_vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    read_table_rows,
)
from tests.support import collect_rows


def all_segmentations(word, scores):
    """Yield (negated score, token count) for every segmentation of a word."""
    if not word:
        yield 0, 0
        return
    unknown_score = min(scores.values(), default=0) - 10
    for cost, n_tokens in all_segmentations(word[1:], scores):
        yield cost - unknown_score, n_tokens + len(word[0].encode())
    for piece, score in scores.items():
        if word.startswith(piece):
            for cost, n_tokens in all_segmentations(word[len(piece) :], scores):
                yield cost - score, n_tokens + 1


def viterbi_count(text, scores):
    unknown_score = min(scores.values()) - 10
    total = 0
    for word in re.findall(r" +[^ \n]*|[^ \n]+|\n", f" {text}" if text else ""):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            candidates = [
                (best[-1][0] - unknown_score, best[-1][1] + len(word[end - 1].encode()))
            ]
            candidates += [
                (best[start][0] - scores[word[start:end]], best[start][1] + 1)
                for start in range(max(0, end - 16), end)
                if word[start:end] in scores
            ]
            best.append(min(candidates))
        total += best[-1][1]
    return total


@pytest.fixture(scope="module")
def scores():
    return read_piece_scores(resolve_vocabulary_file(PIECE_MODEL_FILE))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3), st.integers(-4, -1), max_size=10
    ),
    st.lists(st.text("abé", min_size=1, max_size=6), max_size=12),
    st.sampled_from([3, 1000]),
)
def test_trie_finds_optimal_segmentation(scores, words, max_nodes):
    trie = ScoreTrie(scores, max_nodes)
    assert [trie[word] for word in words] == [
        min(all_segmentations(w, scores))[1] for w in words
    ]


def test_trie_scores_shared_prefix_once():
    trie = ScoreTrie({"read": -1, "er": -1, "ing": -1})
    assert [trie[word] for word in ("reader", "reading", "read", "reader")] == [
        2,
        2,
        1,
        2,
    ]
    assert trie.nodes == 1 + len("read") + len("er") + len("ing")


def test_counts_match_viterbi_for_edge_case_and_long_texts(spark, scores):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 15_000).replace("1 ", "1   ")]
    counts_df = count_tokens(documents(spark, texts), scores, max_trie_nodes=500)
    expected = [viterbi_count(text, scores) for text in texts]
    assert collect_by_doc_id(counts_df, "n_tokens") == expected
    assert collect_rows(aggregate_token_counts(counts_df, []), "n_tokens") == [
        (sum(expected),)
    ]


def test_query_counts_tokens_for_every_document(spark, tiny_dir, scores):
    texts = [
        text
        for _, text in sorted(read_table_rows(tiny_dir, "documents", "doc_id", "text"))
    ]
    counts = collect_by_doc_id(queries.token_counts(spark, tiny_dir), "n_tokens")
    tokenizer = sentencepiece.SentencePieceProcessor(
        str(resolve_vocabulary_file(PIECE_MODEL_FILE))
    )

    assert counts == [viterbi_count(text, scores) for text in texts]
    assert sum(counts) == pytest.approx(
        sum(map(len, tokenizer.encode(texts))), rel=0.06
    )
