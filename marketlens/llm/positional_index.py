"""Positional inverted index over a corpus, supporting phrase and proximity search.

The index is partitioned by document, as in a search engine. Each segment holds the postings for a
few megabytes of text, so posting list length is bounded by the segment size, indexing needs no
shuffle, and all posting lists needed to match a phrase are in one row. Segments are stored as
Parquet and can be reused across searches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from marketlens.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    chunk_by_cost,
    concat_ranges,
)
from marketlens.llm.batches import split_batches, text_or_empty
from marketlens.llm.words import ALPHANUMERIC, Words
from marketlens.sources.scratch import Staging, create_scratch_dir
from marketlens.workers import map_batches

SEGMENT_BYTES = 4 << 20
# Maximum query text to buffer and broadcast at once. Larger inputs take multiple passes.
QUERY_BLOCK_BYTES = 8 << 20

_SEGMENT_SCHEMA = (
    "lengths array<int>, terms array<binary>, frequencies array<int>, positions binary"
)
_CANDIDATE_BATCH_SIZE = 1 << 19
# Rows are large, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index backed by Parquet segments.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased.
    Each input row is a separate document, identified by ``(segment, slot)``; its id may be null
    or duplicated. Null text has no words.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        id_column: str = "doc_id",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Build the index in the new directory ``path``, or in shared scratch space by default."""
        spark = docs.sparkSession
        rows = docs.select(
            F.col(id_column).alias("id"), text_or_empty("text").alias("text")
        )
        schema = StructType.fromDDL(_SEGMENT_SCHEMA).add(
            "ids", ArrayType(rows.schema["id"].dataType)
        )

        def build_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_build_segment, split_batches(batches, segment_bytes))

        path = path or f"{create_scratch_dir(spark)}/index"
        map_batches(rows, build_segments, schema).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from ``path``."""
        # File name and row index give a stable id, regardless of how the read is partitioned.
        segment_id = F.struct(
            F.xxhash64("_metadata.file_name").alias("file"), "_metadata.row_index"
        )
        return cls(spark.read.parquet(path).withColumn("segment", segment_id))

    def documents(self) -> DataFrame:
        """Return ``(segment, slot, doc_id, n_words)`` for every document."""
        exploded = F.posexplode(F.arrays_zip("ids", "lengths")).alias(
            "slot", "document"
        )
        return self.segments.select("segment", exploded).select(
            "segment",
            "slot",
            F.col("document.ids").alias("doc_id"),
            F.col("document.lengths").cast("long").alias("n_words"),
        )

    def search(
        self,
        items: DataFrame,
        window_words: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Search the documents for each ``window_words``-word n-gram of ``items (item_id, text)``.

        A shorter item is treated as a single phrase, and an item without words matches nothing.
        ``slop`` is the number of extra words allowed inside a match; word order is still enforced.

        Returns ``(segment, slot, doc_id, item_id, start, end)``: the word spans that each item row
        matches in each document, with ``end`` exclusive. Most overlapping or adjacent matches are
        merged, so a long shared passage produces few rows.
        """
        spark = items.sparkSession
        id_type = items.schema["item_id"].dataType
        schema = (
            StructType.fromDDL("slot int, start long, end long")
            .add("segment", self.segments.schema["segment"].dataType)
            .add("doc_id", self.segments.schema["ids"].dataType.elementType)
            .add("item_id", id_type)
        )
        staging = Staging(spark)
        matches = spark.createDataFrame([], schema).limit(0)
        for ids, texts in _iter_query_blocks(items, block_bytes):
            phrases = _Phrases.of(
                pa.array(ids, to_arrow_type(id_type)), texts, window_words
            )
            phrases_bc = spark.sparkContext.broadcast(phrases)
            matches = matches.union(
                staging.keep(self._search_block(phrases_bc, slop, schema))
            )
            phrases_bc.destroy()
        return matches.select("segment", "slot", "doc_id", "item_id", "start", "end")

    def _search_block(
        self, phrases_bc: Broadcast, slop: int, schema: StructType
    ) -> DataFrame:
        def search_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                for slots, items, starts, ends in _Segment(row).search(
                    phrases_bc.value, slop
                ):
                    columns = [
                        *(slots.astype(np.int32), starts, ends),
                        row["segment"].take(np.zeros_like(slots)),
                        row["ids"].flatten().take(slots),
                        phrases_bc.value.item_ids.take(items),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

        return map_batches(self.segments, search_segments, schema)


def _build_segment(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Build one segment. Positions are segment-wide word offsets, sorted within each term."""
    words = Words.of(rows["text"], ALPHANUMERIC, lower=True)
    encoded = words.values.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    # Delta-encode the positions: small deltas compress well with bytes grouped by significance.
    deltas = np.diff(positions, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4)
    arrays = {
        "lengths": words.counts.astype(np.int32),
        "terms": encoded.dictionary.cast(pa.binary()),
        "frequencies": np.bincount(term_ids).astype(np.int32),
    }
    columns = {
        name: to_list_array(values, [0, len(values)]) for name, values in arrays.items()
    }
    ids = to_list_array(rows["id"], [0, len(rows)])
    return pa.record_batch(columns | {"positions": [deltas.T.tobytes()], "ids": ids})


def _iter_query_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[list, list[bytes]]]:
    ids, texts, buffered_bytes = [], [], 0
    rows = items.select("item_id", text_or_empty("text").cast("binary"))
    for item_id, text in rows.toLocalIterator():
        if texts and buffered_bytes + len(text) > block_bytes:
            yield ids, texts
            ids, texts, buffered_bytes = [], [], 0
        if text:
            ids.append(item_id)
            texts.append(bytes(text))
            buffered_bytes += len(text)
    if texts:
        yield ids, texts


@dataclass(frozen=True)
class _Phrases:
    """A block of query items: dictionary-encoded words and each item's distinct word windows."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: list[bytes], width: int) -> _Phrases:
        if width < 1:
            raise ValueError("a window needs at least one word")
        words = Words.of(pa.array(texts), ALPHANUMERIC, lower=True)
        n_windows = np.where(
            words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
        )
        duplicates = np.flatnonzero(pd.Series(words.window_codes(width)).duplicated())
        starts = np.setdiff1d(
            concat_ranges(words.offsets[:-1], n_windows), duplicates, assume_unique=True
        )
        items = words.owners[starts]
        encoded = words.values.dictionary_encode()
        lengths = np.minimum(words.counts[items], width)
        return cls(
            item_ids,
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            lengths,
            items,
        )


class _Segment:
    """An in-memory segment, with all posting lists in one sorted array of (term, position)."""

    def __init__(self, row: pa.RecordBatch):
        self._terms = row["terms"].flatten().cast(pa.large_binary())
        self._frequencies = row["frequencies"].flatten().to_numpy()
        self._list_starts = lengths_to_offsets(self._frequencies)
        self._documents = lengths_to_offsets(row["lengths"].flatten().to_numpy())
        deltas = np.frombuffer(row["positions"][0].as_py(), np.uint8).reshape(4, -1)
        self._positions = np.cumsum(
            deltas.T.ravel().view("<u4"), dtype=np.uint32
        ).astype(np.int64)
        term_ids = np.repeat(np.arange(len(self._terms)), self._frequencies)
        self._postings = np.append(
            term_ids << 32 | self._positions, (len(self._terms) + 1) << 32
        )

    def search(self, phrases: _Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(slots, items, starts, ends)`` for the spans matched by the phrases."""
        term_ids = pc.index_in(phrases.vocabulary, self._terms).fill_null(-1).to_numpy()
        term_ids = term_ids[phrases.words].astype(np.int64)
        cum_missing = lengths_to_offsets(term_ids < 0)
        has_all_terms = (
            cum_missing[phrases.starts + phrases.lengths] == cum_missing[phrases.starts]
        )
        for length in np.unique(phrases.lengths[has_all_terms]):
            indices = np.flatnonzero(has_all_terms & (phrases.lengths == length))
            for batch in np.array_split(
                indices, len(indices) * length // _CANDIDATE_BATCH_SIZE + 1
            ):
                ngrams = term_ids[phrases.starts[batch, None] + np.arange(length)]
                for chunk in chunk_by_cost(
                    self._frequencies[ngrams].min(axis=1), _CANDIDATE_BATCH_SIZE
                ):
                    rows, starts, ends = self._intersect(ngrams[chunk], slop)
                    if len(rows):
                        yield self._stretches(
                            phrases.items[batch[chunk][rows]], starts, ends
                        )

    def _intersect(self, ngrams: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Intersect posting lists to match phrases, given as rows of term ids.

        Candidate starts are the rarest term's positions minus its offset in the phrase. They are
        then filtered against the other posting lists, rarest term first.
        """
        rarity_order = np.argsort(self._frequencies[ngrams], axis=1, kind="stable")
        rarest_terms = ngrams[np.arange(len(ngrams)), rarity_order[:, 0]]
        rows = np.repeat(np.arange(len(ngrams)), self._frequencies[rarest_terms])
        postings = concat_ranges(
            self._list_starts[rarest_terms], self._frequencies[rarest_terms]
        )
        max_starts = self._positions[postings] - rarity_order[rows, 0]
        rows = np.repeat(rows, slop + 1)
        starts = (max_starts[:, None] - np.arange(slop + 1)).ravel()
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in rarity_order.T[1:]:
            expected = starts + offsets[rows]
            within_slop = (
                self._next(ngrams[rows, offsets[rows]], expected) <= expected + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]

        # A match must start at the first term, contain the terms in order and stay in one document.
        start_matches = self._next(ngrams[rows, 0], starts) == starts
        ends = starts + 1
        for column in ngrams.T[1:]:
            ends = self._next(column[rows], ends) + 1
        doc_ends = self._documents[np.searchsorted(self._documents, starts, "right")]
        is_match = start_matches & (
            ends <= np.minimum(starts + ngrams.shape[1] + slop, doc_ends)
        )
        return rows[is_match], starts[is_match], ends[is_match]

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= the given one, or an out-of-range sentinel."""
        next_postings = self._postings[
            np.searchsorted(self._postings, term_ids << 32 | positions)
        ]
        return np.minimum(next_postings - (term_ids << 32), 1 << 31)

    def _stretches(
        self, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((starts, items))
        items = items[order]
        starts = starts[order]
        ends = ends[order]
        slots = np.searchsorted(self._documents, starts, "right") - 1
        max_ends = np.maximum.accumulate(items << 32 | ends) - (items << 32)
        is_boundary = (
            (np.diff(items) != 0) | (np.diff(slots) != 0) | (starts[1:] > max_ends[:-1])
        )
        first = np.append(True, is_boundary)
        last = np.append(is_boundary, True)
        doc_starts = self._documents[slots[first]]
        return (
            slots[first],
            items[first],
            starts[first] - doc_starts,
            max_ends[last] - doc_starts,
        )
