"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Two 64-bit fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight
bytes. Each fingerprint is therefore indexed by its (position, byte) pairs, and the exact distance
is computed only for pairs that co-occur in at least ``8 - d`` posting lists.

A global posting list would hold 1/256 of the corpus, so the index is sharded by the values of the
first few bytes that a pair shares, and posting lists are built per shard.

Large numbers of near duplicates cause shard skew. A skewed shard is hash-bucketed into cells, and
each pair of cells to compare forms a tile. The first pass compares each cell with only a few
others, which already connects most of a dense group. The second pass compares only the members
outside the shard's largest connected component against the rest of the shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.arrays import chunk_by_cost, concat_ranges
from marketlens.llm.batches import annotate, text_or_empty
from marketlens.llm.forests import find_roots, spanning_forest
from marketlens.operators.joins import join_parent
from marketlens.sources.scratch import materialize_table
from marketlens.workers import map_batches

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CELL_SIZE = 512

_FIRST_PASS_CELLS = 4
_FINGERPRINT_BYTES = 8
_PAIR_BATCH_SIZE = 1 << 20
_HASH_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are connected components, so matching is transitive. Texts without words, including
    null, have fingerprint zero and are matched like any other. Duplicate rows are all returned.
    A row with a null id can connect other rows but never supplies the component id, which is null
    if all ids in the group are null. Other columns are ignored. Fingerprints are deduplicated
    before comparison.
    """
    rows = materialize_table(fingerprint_texts(docs, shingle_words, keep=[id_column]))
    roots = cluster_fingerprints(
        materialize_table(rows.select("fingerprint").distinct()), max_distance
    )
    clustered = join_parent(rows, roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = clustered.groupBy("root").agg(F.min(id_column).alias("component_id"))
    return join_parent(clustered, components, "root").select(
        id_column, "fingerprint", "component_id"
    )


def fingerprint_texts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are weighted by frequency,
    and a text shorter than ``shingle_words`` is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list:
        return [[_fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    text = text_or_empty("text").cast("binary")
    return annotate(docs, text, "fingerprint long", lambda: fingerprint_batch, keep)


def cluster_fingerprints(
    distinct: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_bytes: int | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``(fingerprint, root)`` for every non-root member of a connected component.

    The root is the component's smallest fingerprint. Each task reduces its verified pairs to a
    spanning forest, which avoids emitting every pair of a dense group. ``shard_bytes`` and
    ``cell_size`` only affect how the work is partitioned, not the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("a shared byte is only guaranteed for distances from 0 to 7")
    if shard_bytes is None:
        shard_bytes = 2 if distinct.count() <= 256**2 * cell_size // 2 else 3
    index = _ByteIndex(
        max_distance, min(shard_bytes, _FINGERPRINT_BYTES - max_distance - 1)
    )

    entries = distinct.select(F.explode(index.shards()).alias("shard"), "fingerprint")
    cell_counts = entries.groupBy("shard").agg(
        F.ceil(F.count("*") / cell_size).alias("cells")
    )
    skewed_shards = materialize_table(cell_counts.filter(F.col("cells") > 1))
    bucketed = (
        join_parent(entries, skewed_shards, "shard", "left")
        .fillna({"cells": 1})
        .withColumn("cell", _hash_bucket("cells"))
    )
    roots = find_roots(index.links(_first_pass_tiles(bucketed))).toDF(
        "fingerprint", "root"
    )

    needs_second_pass = F.col("cells") > _FIRST_PASS_CELLS
    if skewed_shards.filter(needs_second_pass).isEmpty():
        return roots
    edges = index.links(
        _remaining_tiles(bucketed.filter(needs_second_pass), roots, cell_size)
    )
    return find_roots(edges.union(roots)).toDF("fingerprint", "root")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


@dataclass(frozen=True)
class _ByteIndex:
    """Assigns fingerprints to shards and compares the fingerprints within each tile."""

    max_distance: int
    shard_bytes: int

    @property
    def _leads(self) -> list[tuple[int, ...]]:
        """Possible positions of the first shared bytes, skipping at most ``max_distance`` bytes."""
        return list(
            combinations(range(self.max_distance + self.shard_bytes), self.shard_bytes)
        )

    def shards(self) -> Column:
        """Return a shard key per position combination: its index, then the selected bytes."""
        keys = []
        for i, positions in enumerate(self._leads):
            key = F.lit(i).cast("long")
            for position in positions:
                key = key * 256 + F.shiftright("fingerprint", 8 * position).bitwiseAND(
                    255
                )
            keys.append(key)
        return F.array(*keys)

    def links(self, tile_members: DataFrame) -> DataFrame:
        """Return ``(left, right)`` edges that connect the near duplicates within each tile."""
        tiles = (
            tile_members.repartition("shard", "tile")
            .groupBy("shard", "tile")
            .agg(F.collect_list("fingerprint").alias("members"))
            .filter(F.size("members") > 1)
        )
        return map_batches(tiles, self._compare, "left long, right long")

    def _compare(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix_lengths = np.array(
            [max(positions, default=-1) + 1 for positions in self._leads]
        )
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
            starts = prefix_lengths[batch["shard"].to_numpy() >> 8 * self.shard_bytes]
            for chunk in chunk_by_cost(sizes**2, _PAIR_BATCH_SIZE):
                members = batch["members"][chunk].flatten().to_numpy()
                left, right, n_shared = _count_shared_bytes(
                    members, sizes[chunk], starts[chunk]
                )
                is_candidate = (
                    self.shard_bytes + n_shared
                    >= _FINGERPRINT_BYTES - self.max_distance
                )
                left = left[is_candidate]
                right = right[is_candidate]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64))
                    <= self.max_distance
                )
                forest = spanning_forest(left[is_match], right[is_match])
                yield pa.RecordBatch.from_arrays(forest, ["left", "right"])


def _first_pass_tiles(bucketed: DataFrame) -> DataFrame:
    """Pair all cells within each small block. One block covers all but heavily skewed shards."""
    first_cell = F.col("cell") - F.col("cell") % _FIRST_PASS_CELLS
    block = F.sequence(
        first_cell, F.least(first_cell + _FIRST_PASS_CELLS, F.col("cells")) - 1
    )
    return _assign_to_tiles(
        bucketed, block, F.least("cell", "other"), F.greatest("cell", "other")
    )


def _remaining_tiles(
    bucketed: DataFrame, roots: DataFrame, cell_size: int
) -> DataFrame:
    """Pair each member outside its shard's largest component with every other shard member."""
    members = materialize_table(
        join_parent(bucketed, roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    component_sizes = members.groupBy("shard", "root").count()
    shards = component_sizes.groupBy("shard").agg(
        F.max_by("root", "count").alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / cell_size).alias("stray_cells"),
    )
    members = join_parent(
        members, materialize_table(shards.filter(F.col("stray_cells") > 0)), "shard"
    )
    remaining = members.filter(F.col("root") != F.col("largest"))
    remaining_cells, cells = (
        F.sequence(F.lit(0), F.col(n) - 1) for n in ("stray_cells", "cells")
    )
    return _assign_to_tiles(
        members, remaining_cells, F.col("other"), F.col("cell")
    ).union(
        _assign_to_tiles(remaining, cells, _hash_bucket("stray_cells"), F.col("other"))
    )


def _assign_to_tiles(
    members: DataFrame, other_cells: Column, row: Column, column: Column
) -> DataFrame:
    """Replicate each member to one tile per ``other`` cell it must be compared with."""
    tile_id = F.shiftleft(row.cast("long"), 32) + column
    return members.withColumn("other", F.explode(other_cells)).select(
        "shard", tile_id.alias("tile"), "fingerprint"
    )


def _hash_bucket(n_buckets_column: str) -> Column:
    return F.pmod(F.xxhash64("fingerprint"), F.col(n_buckets_column))


def _count_shared_bytes(
    members: np.ndarray, tile_sizes: np.ndarray, start_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that share a posting list within a tile, and how many lists they share."""
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    pair_keys = []
    for position in range(_FINGERPRINT_BYTES):
        indices = np.flatnonzero(start_positions[tile_ids] <= position)
        posting_keys = tile_ids[indices] * 256 + (
            members[indices] >> 8 * position & 255
        )
        order = np.argsort(posting_keys, kind="stable")
        posting_keys = posting_keys[order]
        postings = indices[order]
        next_indices = np.arange(1, len(posting_keys) + 1)
        pair_counts = (
            np.searchsorted(posting_keys, posting_keys, "right") - next_indices
        )
        right = postings[concat_ranges(next_indices, pair_counts)]
        pair_keys.append(np.repeat(postings, pair_counts) * len(members) + right)
    pairs, n_shared = np.unique(np.concatenate(pair_keys), return_counts=True)
    return members[pairs // len(members)], members[pairs % len(members)], n_shared
