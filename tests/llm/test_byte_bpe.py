"""Tests for byte-level BPE against two independent reference encoders."""

import base64
import random
import struct

import pytest
import tiktoken
from tokenizers import Tokenizer

from marketlens.llm import queries
from marketlens.llm.byte_bpe import decode, encode, round_trip
from marketlens.llm.tables import RANK_FILE, load_standard_bpe
from marketlens.llm.vocabularies import resolve_vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    sha256,
    read_table_rows,
)
from tests.support import assert_same_rows, final_plan, make_df, collect_rows

# Pre-tokenization regex used with the public rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def bpe():
    return load_standard_bpe()


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(
        bytes.split, resolve_vocabulary_file(RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, bpe, by_ranks):
    rng = random.Random(1)
    fragments = [
        *"ae0.=-'st \t\n\r\x1c\x85\xa0 é٣²😀",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    unicode_sample = [
        chr(code_point)
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 220_000).replace("1 ", "1 \n  "),
        "'s ".join(unicode_sample),
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [character * length for character in "a0.=-_*!" for length in range(1, 70)]
    decoded = decode(encode(documents(spark, texts), bpe), bpe)

    actual = sorted(collect_rows(decoded, "doc_id", "token_ids", "decoded_text"))
    mismatches = [
        doc_id
        for doc_id, ids, text in actual
        if ids != by_ranks(text) or text != (texts[doc_id] or "")
    ]
    assert (len(actual), mismatches) == (len(texts), [])


def test_offsets_match_huggingface_tokenizer(spark, bpe):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file("byte_bpe_50k.json")))
    rows = collect_rows(
        encode(documents(spark, texts), bpe), "doc_id", "token_starts", "token_ends"
    )
    offsets = [list(zip(starts, ends)) for _, starts, ends in sorted(rows)]
    assert offsets == [tokenizer.encode(text).offsets for text in texts]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_matches_encode_then_decode_in_one_arrow_pass(spark, bpe, packed):
    docs = documents(spark, EDGE_CASE_TEXTS)
    fused_df = round_trip(docs, bpe, packed)
    two_step_df = decode(encode(docs, bpe, packed), bpe)

    assert fused_df.dtypes == two_step_df.dtypes
    assert_same_rows(fused_df, two_step_df)
    assert final_plan(fused_df).count("MapInArrow") == 1


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, bpe, by_ranks):
    emoji_ids, (letter_id,) = by_ranks("😀"), by_ranks("a")
    sequences = [
        emoji_ids,
        emoji_ids[:-1],
        [letter_id, 50256, -1, None, letter_id],
        [],
        None,
    ]
    tokens = make_df(
        spark, "doc_id long, token_ids array<int>", list(enumerate(sequences))
    )
    assert len(emoji_ids) > 1
    assert collect_by_doc_id(decode(tokens, bpe), "decoded_text") == [
        "😀",
        "�",
        "a���a",
        "",
        "",
    ]


def test_query_returns_digests_for_every_document(spark, small_dir, by_ranks):
    expected = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        ids = by_ranks(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(text)))
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)
