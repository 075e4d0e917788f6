"""Tests for license scanning and the underlying suffix automaton."""

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries
from marketlens.llm.license_scan import COMMON_NAMES, read_templates, scan_licenses
from marketlens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    normalized_words,
    random_text,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_rows

NOTICES = {
    template.label: template.text for template in read_templates() if template.is_notice
}


def expected_license_mentions(text):
    words = normalized_words(text)
    mentions = [
        (pos, label)
        for phrase, label in (
            (name.split(), label) for name, label in COMMON_NAMES.items()
        )
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_notices(spark, texts, templates=None):
    matches_by_doc = collect_by_doc_id(
        scan_licenses(documents(spark, texts), templates), "licenses"
    )
    return [
        [match for match in row if match.template.endswith(".txt")]
        for row in matches_by_doc
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_equal_brute_force_suffix_search(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in s for s in sequences)
        ]
        assert length == max(match_lengths, default=0)
        assert sorted(automaton.occurrences(state)) == [
            (sequence_index, pos)
            for sequence_index, sequence in enumerate(sequences)
            for pos in range(1, len(sequence) + 1)
            if sequence[:pos].endswith(text[end - length : end])
        ]


def test_query_finds_all_mentions_of_common_license_names(spark, small_dir, tmp_path):
    texts = [
        text for (text,) in read_table_rows(small_dir, "documents", "text")
    ] + EDGE_CASE_TEXTS
    texts += [*NOTICES.values(), "cc CC-BY cc_by by", "the MIT", "license émit license"]
    texts += [random_text(1, 250_000) + " gnu gnu general public license"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(queries.license_scan(spark, str(tmp_path)))

    expected = [
        (doc_id, *expected_license_mentions(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    for *_, common_labels, labels, score in actual:
        assert set(common_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.5 <= score <= 1 if labels else score == 0


def test_distinguishes_similar_notices_and_reports_their_spans(spark):
    matches_by_doc = find_notices(
        spark,
        [
            f"{random_text(1, 9)} {text} {random_text(2, 9)}"
            for text in NOTICES.values()
        ],
    )
    assert [[tuple(match) for match in row] for row in matches_by_doc] == [
        [(9, 9 + len(normalized_words(text)), label, f"{label}.txt", 1.0)]
        for label, text in NOTICES.items()
    ]


def test_matches_edited_notices_but_not_fragments(spark):
    words = normalized_words(NOTICES["mit"])
    edited = [
        "Example Ltd" if pos % 20 == 10 else word for pos, word in enumerate(words)
    ]
    reversed_chunks = [
        " ".join(words[pos : pos + 6]) for pos in range(0, len(words), 6)
    ][::-1]
    texts = [
        "\n# ".join(edited),
        " ".join(words[:30]),
        " ".join(reversed_chunks),
        NOTICES["mit"] * 2,
    ]
    (edited_match,), fragment_matches, reversed_matches, repeated_matches = (
        find_notices(spark, texts)
    )

    assert edited_match.label == "mit" and 0.9 < edited_match.coverage < 1
    assert fragment_matches == reversed_matches == []
    assert [match.start for match in repeated_matches] == [0, len(words)]


def test_loads_notice_templates_from_directory(spark, tmp_path):
    (tmp_path / "house.txt").write_text(random_text(3, 60))
    ((match,),) = find_notices(
        spark, [random_text(3, 45)], read_templates(str(tmp_path))
    )
    assert (match.label, match.coverage) == ("house", 0.75)
