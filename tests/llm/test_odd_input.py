"""Tests that every document operator returns one row per document on edge-case input."""

import pytest
from pyspark.sql import functions as F

from marketlens.llm.byte_bpe import ByteBpe, decode, encode, round_trip
from marketlens.llm.decontamination import measure_contamination
from marketlens.llm.host_quality import judge_documents
from marketlens.llm.license_scan import scan_licenses
from marketlens.llm.positional_index import PositionalIndex
from marketlens.llm.secret_scan import find_secrets, redact_secrets
from marketlens.llm.simhash import near_duplicate_groups
from marketlens.llm.substring_dedup import remove_repeats
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.toxicity import score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "doc_id long, text string, source string"
BYTES_ONLY = ByteBpe.from_ranks({bytes([byte]): byte for byte in range(256)})
OPERATORS = {
    "quality": judge_documents,
    "token_counts": lambda docs: count_tokens(docs, {"la": -1.0}),
    "secrets": find_secrets,
    "redaction": redact_secrets,
    "repeats": remove_repeats,
    "contamination": lambda docs: measure_contamination(
        PositionalIndex.build(docs), docs.withColumn("item_id", F.col("doc_id"))
    ),
    "toxicity": score_toxicity,
    "simhash": near_duplicate_groups,
    "licenses": scan_licenses,
    "bpe": lambda docs: decode(encode(docs, BYTES_ONLY), BYTES_ONLY),
    "bpe_round_trip": lambda docs: round_trip(docs, BYTES_ONLY, packed=True),
}
CONFLICTING_COLUMNS = "n_words N_Tokens score secrets fingerprint host node segment id token_ids kept _0 a.b"


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_and_conflicting_columns(spark, name):
    rows = [
        (n or None, text, None if n % 2 else "host")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs = make_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS.split(), F.lit("other"))
    )
    result = OPERATORS[name](docs)

    assert len(set(map(str.lower, result.columns))) == len(result.columns)
    assert_same_rows(
        [(row.doc_id,) for row in result.collect()], [row[:1] for row in rows]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no_rows", "no_text"])
@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_null_text(spark, name, rows):
    assert len(collect_rows(OPERATORS[name](make_df(spark, SCHEMA, rows)))) == len(rows)


def test_preserves_extra_columns_and_handles_invalid_utf8(spark):
    # The text deliberately ends with an invalid UTF-8 byte.
    malformed = F.unhex(F.lit("6120ff")).cast("string")
    columns = {"text": malformed, "a.b": F.create_map("doc_id", "doc_id")}
    result = count_tokens(
        documents(spark, [""]).withColumns(columns), {" a": -1.0, " ": -1.0}
    )
    assert collect_rows(result.drop("text")) == [(0, {0: 0}, 2, 2 + len("�".encode()))]
