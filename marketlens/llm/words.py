"""Vectorised word splitting for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from marketlens.llm.arrays import (
    to_binary_array,
    find_true_runs,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffers,
)

_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which of the 256 byte values match the pattern."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = build_byte_mask(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_mask: np.ndarray, lower: bool = False) -> Words:
        """Split texts into maximal runs of bytes in ``byte_mask``. ``lower`` only affects A-Z."""
        data, offsets = to_byte_buffers(texts)
        is_word_byte = byte_mask[data]
        starts, ends = find_true_runs(is_word_byte, offsets)
        word_data = data[is_word_byte]
        if lower:
            word_data = np.frombuffer(word_data.tobytes().lower(), np.uint8)
        values = to_binary_array(word_data, lengths_to_offsets(ends - starts))
        return cls(values, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.offsets)

    def window_codes(self, width: int) -> np.ndarray:
        """Encode ``width``-word n-grams so that only equal n-grams in the same text share a code.

        Prefix doubling factorises pairs of shorter n-gram codes until ``width`` is reached, which
        avoids hash collisions. An n-gram that crosses a text boundary gets a unique code.
        """
        size = len(self.values)
        term_ids = self.values.dictionary_encode().indices.to_numpy()
        codes = pd.factorize(self.owners * size + term_ids)[0]
        length = 1
        while length < width:
            step = min(length, width - length)
            codes = pd.factorize(codes[:-step] * size + codes[step:])[0]
            length = length + step
        return codes


def split_into_chunks(text: str, chunk_size: int = 1 << 16) -> Iterator[str]:
    """Split long text into chunks between a word and a space, preserving token boundaries."""
    start = 0
    while boundary := _SPACE_AFTER_WORD.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
