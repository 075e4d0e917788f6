"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to text.

The ``tokenizers`` library pre-tokenizes with the regex of the public 50k vocabularies and applies
the merges. It operates on characters, so a fixed table maps each byte to a printable character.
Most words recur, so each worker caches their token ids and calls the library only on a cache miss.
"""

from __future__ import annotations

import base64
import struct
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer, models, pre_tokenizers

from marketlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffers,
)
from marketlens.llm.batches import annotate, text_or_empty

# Each worker clears its word cache when it reaches this many entries (about 80 MB).
MAX_CACHE_SIZE = 500_000

_OTHER, _LETTER, _ASCII_SIGN, _SPACE = range(4)
_TOKEN_ID_DTYPE = np.dtype("<u4")


def _build_byte_table() -> dict[int, str]:
    """Map printable Latin-1 bytes to themselves and the rest to characters starting at U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    remapped = {byte: chr(0x100 + i) for i, byte in enumerate(unprintable)}
    return {byte: remapped.get(byte, chr(byte)) for byte in range(256)}


BYTE_TO_CHARACTER = _build_byte_table()
CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in BYTE_TO_CHARACTER.items()
}


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary and its merge rules, serialized as ``tokenizers`` JSON."""

    definition: str

    @classmethod
    def from_rank_file(cls, path: str | Path) -> ByteBpe:
        """Read a ``.tiktoken`` file: one base64 token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks)

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> ByteBpe:
        """Build a model that merges adjacent pairs forming a known token, lowest rank first."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        vocabulary = {
            token.decode("latin-1").translate(BYTE_TO_CHARACTER): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split in range(1, len(token))
            if token[:split] in vocabulary and token[split:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())


def encode(
    docs: DataFrame,
    bpe: ByteBpe,
    packed: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize ``text``, adding ``n_tokens``, ``token_ids``, ``token_starts`` and ``token_ends``.

    Ids are returned as an array or, with ``packed``, as one binary value of little-endian unsigned
    32-bit integers. Offsets are in code points; a character split across tokens is included in
    each token's span. There are no special tokens, and null or empty text yields no tokens. Rows
    are encoded independently, without truncation or deduplication. Existing columns with the
    output names are replaced.
    """
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode_batch(texts: pa.Array) -> _Tokens:
        return _encode(texts, broadcast_bpe.value, packed)

    return annotate(
        docs, text_or_empty("text"), _Tokens.fields(packed), lambda: encode_batch, keep
    )


def decode(
    tokens_df: DataFrame, bpe: ByteBpe, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode packed or array ``token_ids``, adding ``decoded_bytes`` and ``decoded_text``.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across
    tokens. Incomplete characters, null ids and out-of-vocabulary ids each decode to U+FFFD. A null
    sequence is treated as empty.
    """
    broadcast_bpe = tokens_df.sparkSession.sparkContext.broadcast(bpe)
    packed = isinstance(tokens_df.schema["token_ids"].dataType, BinaryType)

    def decode_batch(sequences: pa.Array) -> list:
        return [_decode(sequences, broadcast_bpe.value, packed)]

    ids = F.coalesce(
        "token_ids", F.lit(b"") if packed else F.array().cast("array<int>")
    )
    decoded_df = annotate(
        tokens_df, ids, "decoded_bytes binary", lambda: decode_batch, keep
    )
    return decoded_df.withColumn("decoded_text", text_or_empty("decoded_bytes"))


def round_trip(
    docs: DataFrame,
    bpe: ByteBpe,
    packed: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the result of :func:`encode` followed by :func:`decode` in a single pass.

    Chaining the two requires a second Python worker per task, with its own copy of the vocabulary.
    """
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def round_trip_batch(texts: pa.Array) -> list:
        tokens = _encode(texts, broadcast_bpe.value, packed)
        return [*tokens, _decode(tokens.ids, broadcast_bpe.value, packed)]

    fields_ddl = f"{_Tokens.fields(packed)}, decoded_bytes binary"
    decoded_df = annotate(
        docs, text_or_empty("text"), fields_ddl, lambda: round_trip_batch, keep
    )
    return decoded_df.withColumn("decoded_text", text_or_empty("decoded_bytes"))


class _Tokens(NamedTuple):
    """Encoder output columns for a batch of texts."""

    counts: np.ndarray
    ids: pa.Array
    starts: pa.Array
    ends: pa.Array

    @staticmethod
    def fields(packed: bool) -> str:
        return (
            f"n_tokens long, token_ids {'binary' if packed else 'array<int>'},"
            " token_starts array<int>, token_ends array<int>"
        )


def _encode(texts: pa.Array, bpe: ByteBpe, packed: bool) -> _Tokens:
    ids, offsets = _get_encoder(bpe).encode(texts)
    spans = _character_spans(texts, _get_token_bytes(bpe).lengths[ids], offsets)
    if packed:
        token_ids = to_binary_array(
            ids.view(np.uint8), offsets * _TOKEN_ID_DTYPE.itemsize
        )
    else:
        token_ids = to_list_array(ids.astype(np.int32), offsets)
    return _Tokens(
        np.diff(offsets), token_ids, *(to_list_array(arr, offsets) for arr in spans)
    )


def _decode(sequences: pa.Array, bpe: ByteBpe, packed: bool) -> pa.Array:
    if packed:
        data, offsets = to_byte_buffers(sequences)
        if (offsets % _TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("packed token ids must take four bytes each")
        ids = data.view(_TOKEN_ID_DTYPE)
        offsets = offsets // _TOKEN_ID_DTYPE.itemsize
    else:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(sequences).to_numpy())
    return _get_token_bytes(bpe).spell(ids.astype(np.int64), offsets)


class _Encoder(dict):
    """Cache from word bytes to packed token ids that calls the tokenizer on a miss."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets at which each text's ids start."""
        data, offsets = to_byte_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        id_bytes, id_offsets = to_byte_buffers(
            pa.array(map(self.__getitem__, distinct), pa.large_binary())
        )
        id_offsets = id_offsets // _TOKEN_ID_DTYPE.itemsize
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(id_offsets)[word_indices]
        ids = id_bytes.view(_TOKEN_ID_DTYPE)[
            concat_ranges(id_offsets[word_indices], token_counts)
        ]
        return (
            ids,
            lengths_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)],
        )

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHE_SIZE:
            self.clear()
        text = word.decode()
        if text.removeprefix(" ").isalpha():
            # The pre-tokenizer would not split this word, and skipping it is several times faster.
            tokens = self._merge(word.decode("latin-1").translate(BYTE_TO_CHARACTER))
            ids = [token.id for token in tokens]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed_ids


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer always splits, regardless of context.

    It splits where whitespace begins, and where an ASCII digit or symbol follows a letter.
    """
    classes = _character_classes()[
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    ]
    before, after = classes[:-1], classes[1:]
    splits = (before != _SPACE) & (after == _SPACE) | (before == _LETTER) & (
        after == _ASCII_SIGN
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.flatnonzero(data & 0xC0 != 0x80)[1:]] = splits
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    classes = np.full(len(characters), _OTHER, np.uint8)
    classes[np.strings.isspace(characters)] = _SPACE
    # Python treats four control characters in this range as whitespace; Unicode does not.
    classes[0x0E:0x20] = classes[0x21:0x80] = _ASCII_SIGN
    classes[np.strings.isalpha(characters)] = _LETTER
    return classes


class _TokenBytes:
    """Lookup from token id to bytes, built by inverting the byte table. Ends with U+FFFD."""

    def __init__(self, vocabulary: Mapping[str, int]):
        tokens = ["\ufffd".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            tokens[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        self._data, self._starts = to_byte_buffers(pa.array(tokens))
        self.lengths = np.diff(self._starts)

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        unknown_id = len(self.lengths) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        lengths = self.lengths[ids]
        data = self._data[concat_ranges(self._starts[ids], lengths)]
        return to_binary_array(data, lengths_to_offsets(lengths)[offsets])


@lru_cache(maxsize=1)
def _get_encoder(bpe: ByteBpe) -> _Encoder:
    return _Encoder(Tokenizer.from_str(bpe.definition))


@lru_cache(maxsize=1)
def _get_token_bytes(bpe: ByteBpe) -> _TokenBytes:
    return _TokenBytes(_get_encoder(bpe).tokenizer.get_vocab())


def _character_spans(
    texts: pa.Array, token_byte_lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's ``[start, end)`` character span, including partly covered characters."""
    data, text_offsets = to_byte_buffers(texts)
    boundaries = lengths_to_offsets(token_byte_lengths)
    char_counts = lengths_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
    text_starts = np.repeat(char_counts[text_offsets[:-1]], np.diff(offsets))
    return (
        char_counts[boundaries[:-1] + 1] - 1 - text_starts,
        char_counts[boundaries[1:]] - text_starts,
    )
