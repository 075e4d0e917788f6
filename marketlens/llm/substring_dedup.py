"""Substring deduplication using a sparse suffix array built by a distributed merge sort.

1. Documents are hash-partitioned by id into blocks of a few megabytes. The three stages that need
   the texts reuse the same shuffle files. An extra shuffle assigns unique row numbers beforehand,
   but only if the rows of a single id would exceed the block size.
2. Spark counts the grams of all anchors. A gram that occurs once cannot be part of a duplicate
   window, so suffixes are only generated for anchors with recurring grams.
3. Each block sorts its suffixes and emits them as front-coded runs, one per destination node.
   With more than ``max_fan_out`` blocks, runs are merged and repartitioned over several levels,
   which keeps them long and limits each node to ``max_fan_out`` senders.
4. The final nodes merge their runs. The longest common prefix (LCP) lengths in merged order,
   together with each anchor's left context, identify duplicate windows exactly.
5. The spans of all occurrences after the first are sent back to their blocks and removed.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.anchors import find_anchors, gram_bytes
from marketlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    find_true_runs,
    lengths_to_offsets,
    to_byte_buffers,
)
from marketlens.llm.batches import text_or_empty
from marketlens.llm.suffix_runs import Entry, Suffix, merge_runs, pack_run, unpack_run
from marketlens.operators.ordering import with_row_number
from marketlens.session import shuffle_partitions
from marketlens.workers import prepare_workers

WINDOW_BYTES = 100
BLOCK_BYTES = 8 << 20
MAX_FAN_OUT = 256

_BLOCKS_PER_TASK = 16
_SUFFIX_BATCH_SIZE = 1 << 17
_MAX_DOC_ID = np.iinfo(np.int64).max
# A message holds either a run to merge or a span to remove from the destination node's block.
_MESSAGE_SCHEMA = pa.schema(
    {"node": pa.int32(), "run": pa.binary(), "start": pa.int64(), "end": pa.int64()}
)
_GRAM_COUNT_SCHEMA = "node int, gram long, count long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept_bytes binary"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same
    document. Substrings are matched against the original input, may overlap, and never span
    documents. Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans,
    ``kept_bytes``, and ``text``: the kept bytes decoded with U+FFFD where a character was split.

    Null text is treated as empty. Rows with the same id are ordered by ``xxhash64`` of their text,
    so duplicate rows are deduplicated too. Null ids sort last, and other columns are ignored.
    ``block_bytes`` and ``max_fan_out`` control partitioning and do not affect the result.
    """
    if not 1 <= window < 1 << 16 or max_fan_out < 2:
        raise ValueError(
            "the window must have 1 to 65,535 bytes, and the fan-out be at least 2"
        )
    spark = docs.sparkSession
    prepare_workers(spark)
    ranked_df, total_bytes = _rank_texts(docs, block_bytes)
    min_nodes = max(shuffle_partitions(spark), math.ceil(total_bytes / block_bytes))
    sorter = _MergeSort.sized(window, total_bytes, min_nodes, max_fan_out)
    num_partitions = max(shuffle_partitions(spark), sorter.nodes // _BLOCKS_PER_TASK)

    def group_by_node(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_partitions, "node").groupBy("node")

    blocks_df = ranked_df.withColumn(
        "node", F.pmod(F.xxhash64("rank"), sorter.nodes).cast("int")
    )
    grams_df = group_by_node(blocks_df).applyInArrow(
        lambda rows: sorter.count_grams(rows), _GRAM_COUNT_SCHEMA
    )
    # Counts are pre-aggregated, so even a frequent gram has at most one row per block.
    totals_df = grams_df.withColumn(
        "count", F.sum("count").over(Window.partitionBy("gram"))
    )
    recurring_df = totals_df.where(F.col("count") > 1)

    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    cogrouped = group_by_node(blocks_df).cogroup(group_by_node(recurring_df))
    messages_df = cogrouped.applyInArrow(
        lambda rows, grams: sorter.start_runs(rows, grams), schema
    )
    for level in range(1, sorter.levels):
        messages_df = group_by_node(messages_df).applyInArrow(
            sorter.relay_at(level), schema
        )
    spans_df = group_by_node(messages_df).applyInArrow(
        lambda messages: sorter.find_repeats(messages), schema
    )
    result_df = (
        group_by_node(blocks_df)
        .cogroup(group_by_node(spans_df))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )
    return result_df.withColumn("text", text_or_empty("kept_bytes"))


def _rank_texts(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts with a low-skew ordering key, ``rank``, and their total size in bytes."""
    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").cast("binary").alias("text")
    ).withColumn("digest", F.xxhash64("text"))
    size = F.octet_length("text")
    sizes_df = texts_df.groupBy("doc_id").agg(
        F.sum(size).alias("all"), F.max(size).alias("longest")
    )
    total_bytes, skew_bytes = sizes_df.agg(
        F.sum("all"), F.max(sizes_df.all - sizes_df.longest)
    ).first()
    if (skew_bytes or 0) > block_bytes:
        return (
            with_row_number(texts_df, [F.asc_nulls_last("doc_id"), "digest"], "rank"),
            total_bytes,
        )
    return (
        texts_df.withColumn("rank", F.coalesce("doc_id", F.lit(_MAX_DOC_ID))),
        total_bytes or 0,
    )


class _Block:
    """A node's documents, concatenated in deterministic order so offsets match across stages."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by(
            [(name, "ascending") for name in ("rank", "doc_id", "digest", "text")]
        )
        self.ids = rows["doc_id"].combine_chunks()
        self.ranks = rows["rank"].to_numpy()
        self.data, self.offsets = to_byte_buffers(rows["text"].combine_chunks())


@dataclass(frozen=True)
class _MergeSort:
    """Topology and per-node stages of the distributed merge sort.

    A node id has ``levels`` digits in base ``fan_out``. Each level sends a suffix to the node
    whose id matches one more digit of its routing key.
    """

    window: int
    fan_out: int
    levels: int
    crowded_count: int

    @classmethod
    def sized(
        cls, window: int, total_bytes: int, min_nodes: int, max_fan_out: int
    ) -> _MergeSort:
        """Size the sort, setting the hot-gram threshold to about a quarter of a block's anchors."""
        levels = max(1, math.ceil(math.log(min_nodes, max_fan_out)))
        hot_threshold = (
            total_bytes // min_nodes // (2 * (window - gram_bytes(window) + 1))
        )
        return cls(
            window, math.ceil(min_nodes ** (1 / levels)), levels, max(hot_threshold, 16)
        )

    @property
    def nodes(self) -> int:
        return self.fan_out**self.levels

    def count_grams(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        chunks = [
            anchors.gram
            for anchors in find_anchors(block.data, block.offsets, self.window)
        ]
        grams, counts = pc.value_counts(pa.chunked_array(chunks, pa.int64())).flatten()
        node = pa.repeat(rows["node"][0], len(grams))
        return pa.table({"node": node, "gram": grams, "count": counts})

    def start_runs(self, rows: pa.Table, recurring_grams: pa.Table) -> pa.Table:
        node = rows["node"][0].as_py()
        block = _Block(rows)
        duplicate_mask = np.zeros(len(block.data), bool)
        runs = self._send(
            self._suffixes(node, block, recurring_grams, duplicate_mask), node, level=0
        )
        starts, ends = find_true_runs(duplicate_mask, block.offsets)
        return pa.concat_tables(
            [runs, _build_span_messages(np.full(len(starts), node), starts, ends)]
        )

    def relay_at(self, level: int) -> Callable[[pa.Table], pa.Table]:
        def merge_and_forward(messages: pa.Table) -> pa.Table:
            merged, spans = _merge_messages(messages)
            suffixes = (suffix for _, suffix in merged)
            runs = self._send(suffixes, messages["node"][0].as_py(), level)
            return pa.concat_tables([runs, spans])

        return merge_and_forward

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        merged, spans = _merge_messages(messages)
        new_spans = [
            _find_duplicate_spans(batch, self.window)
            for batch in self._separable(merged)
        ]
        return pa.concat_tables([spans, *new_spans])

    def _suffixes(
        self,
        node: int,
        block: _Block,
        recurring_grams: pa.Table,
        duplicate_mask: np.ndarray,
    ) -> Iterator[Suffix]:
        """Yield a block's suffixes, flagging already seen content in ``duplicate_mask`` instead.

        All suffixes of a gram go to the same node, so a hot gram would cause skew. Its windows are
        therefore emitted individually, each routed by a hash of its full content.
        """
        data = block.data.tobytes()
        window = self.window
        gram_size = gram_bytes(self.window)
        gram_index = pd.Index(recurring_grams["gram"].to_numpy())
        hot_mask = recurring_grams["count"].to_numpy() > self.crowded_count
        seen_spans, seen_windows = set(), set()

        def mark_seen(seen: set[bytes], start: int, end: int) -> bool:
            """Record the span's content. Return True if new; otherwise flag it as a duplicate."""
            content = data[start:end]
            if content in seen:
                duplicate_mask[start:end] = True
                return False
            if len(seen) > 2 * _SUFFIX_BATCH_SIZE:
                seen.clear()
            seen.add(content)
            return True

        for anchors in find_anchors(block.data, block.offsets, window):
            indices = gram_index.get_indexer(anchors.gram)
            _, positions, starts, ends = (column[indices >= 0] for column in anchors)
            doc_ranks = block.ranks[
                np.searchsorted(block.offsets, positions, "right") - 1
            ]
            columns = (
                positions,
                starts,
                ends,
                doc_ranks,
                hot_mask[indices[indices >= 0]],
            )
            for pos, start, end, rank, is_hot in zip(*(c.tolist() for c in columns)):
                if not mark_seen(seen_spans, start, end):
                    continue
                if not is_hot:
                    route = zlib.crc32(data[pos : pos + gram_size])
                    yield Suffix(data[pos:end], data[start:pos], route, rank, node, pos)
                    continue
                for offset in range(start, end - window + 1):
                    if mark_seen(seen_windows, offset, offset + window):
                        text = data[offset : offset + window]
                        yield Suffix(text, b"", zlib.crc32(text), rank, node, offset)

    def _send(self, suffixes: Iterator[Suffix], node: int, level: int) -> pa.Table:
        """Partition suffixes into runs by one routing key digit. Only level 0 needs to sort."""
        stride, messages = self.fan_out**level, []
        base_node = node - node // stride % self.fan_out * stride
        while batch := list(islice(suffixes, _SUFFIX_BATCH_SIZE)):
            runs = defaultdict(list)
            for suffix in batch:
                runs[suffix.route // stride % self.fan_out].append(suffix)
            for digit, run in runs.items():
                packed = pack_run(run if level else sorted(run))
                messages.append({"node": base_node + digit * stride, "run": packed})
        return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)

    def _separable(self, merged: Iterable[Entry]) -> Iterator[list[Entry]]:
        """Yield the merged entries in batches, splitting only at gram boundaries."""
        gram_size, batch = gram_bytes(self.window), []
        for entry in merged:
            if entry[0] < gram_size and len(batch) >= _SUFFIX_BATCH_SIZE // 8:
                yield batch
                batch = []
            batch.append(entry)
        if batch:
            yield batch


def _merge_messages(messages: pa.Table) -> tuple[Iterator[Entry], pa.Table]:
    """Return the merged runs and the pass-through spans from a node's messages."""
    runs = messages["run"].drop_null().to_pylist()
    spans = (
        messages.filter(messages["run"].is_null())
        .select(_MESSAGE_SCHEMA.names)
        .cast(_MESSAGE_SCHEMA)
    )
    return merge_runs(map(unpack_run, runs)), spans


def _build_span_messages(
    nodes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    return pa.table(
        [nodes, pa.nulls(len(nodes)), starts, ends], _MESSAGE_SCHEMA.names
    ).cast(_MESSAGE_SCHEMA)


def _find_duplicate_spans(entries: Sequence[Entry], window: int) -> pa.Table:
    """Return, for each sorted suffix, the span covered by its windows that also occur earlier.

    A window starting ``shift`` bytes before an anchor consists of that much left context followed
    by a prefix of the suffix. Two windows are equal if both parts match. In sorted order, a part
    matches if no LCP between the two entries is shorter than that part. All windows of an anchor
    overlap, so its duplicates form a single span.
    """
    lcps, suffixes = zip(*entries)
    texts, contexts, _, *locations = zip(*suffixes)
    lcps, ranks, blocks, offsets = map(np.array, (lcps, *locations))
    text_lens, context_lens = (
        np.fromiter(map(len, values), np.int64) for values in (texts, contexts)
    )
    context_ranks, context_lcps = _sort_reversed_contexts(contexts, context_lens.max())

    corpus_order = np.lexsort((offsets, ranks))
    min_shift = (window - text_lens)[corpus_order]
    max_shift = context_lens[corpus_order]
    starts, ends = np.zeros((2, len(entries)), np.int64)
    for shift in range(context_lens.max() + 1):
        candidates = corpus_order[(min_shift <= shift) & (shift <= max_shift)]
        text_group = np.cumsum(lcps < window - shift)[candidates]
        context_group = np.cumsum(context_lcps < shift)[context_ranks[candidates]]
        duplicates = candidates[
            pd.Series(text_group * (len(entries) + 1) + context_group)
            .duplicated()
            .values
        ]
        starts[duplicates] = offsets[duplicates] - shift
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
    return _build_span_messages(blocks[ends > 0], starts[ends > 0], ends[ends > 0])


def _sort_reversed_contexts(
    contexts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the reversed left contexts and return their ranks and the LCP array."""
    padded = np.array([context[::-1] for context in contexts], f"S{width + 1}")
    order = np.argsort(padded)
    matrix = padded[order].view(np.uint8).reshape(len(contexts), -1)
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    return np.argsort(order), np.append(0, mismatches.argmax(axis=1))


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    block = _Block(rows)
    duplicate_mask = np.zeros(len(block.data), bool)
    for start, end in zip(spans["start"].to_numpy(), spans["end"].to_numpy()):
        duplicate_mask[start:end] = True
    starts, ends = find_true_runs(duplicate_mask, block.offsets)
    span_offsets = np.searchsorted(starts, block.offsets)
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    removed = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": np.diff(block.offsets),
            "removed": to_list_array(removed, span_offsets),
            "kept_bytes": to_binary_array(
                block.data[~duplicate_mask], kept_offsets
            ).cast(pa.binary()),
        }
    )
