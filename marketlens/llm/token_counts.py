"""Count tokens under a unigram model, caching Viterbi scores in a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie and computes one forward score per node: "read", "reader" and
"reading" share the computation for "read". A repeated pre-token needs only one lookup.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import Annotator, annotate, text_or_empty
from marketlens.llm.words import split_into_chunks

# A trie of this size uses about 150 MB. It is reset when full, which does not affect the counts.
MAX_TRIE_NODES = 1_000_000
# Longer prefixes rarely recur, so they are scored but not linked into the trie for reuse.
MAX_SHARED_PREFIX = 64
# An out-of-vocabulary character scores this much below the least likely piece.
UNKNOWN_PENALTY = 10.0

# Matches a word with its leading spaces, trailing spaces on a line, or a newline.
_PRE_TOKEN = re.compile(r" +[^ \n]*|[^ \n]+|\n")


def read_piece_scores(model_file: str | Path) -> dict[str, float]:
    """Read the log-probability of each non-special piece in a SentencePiece model.

    Unigram models store these directly. BPE models only store ranks, so probabilities are
    estimated from each piece's position in the file using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace("\u2581", " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(
    docs: DataFrame,
    piece_scores: Mapping[str, float],
    keep: Sequence[str] | None = None,
    max_trie_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the length of the text's most likely segmentation.

    As in SentencePiece, a space is prepended to the text, and out-of-vocabulary characters fall
    back to one token per UTF-8 byte. Ties go to the shortest segmentation. Null and empty texts
    have zero tokens. Rows are counted independently, including duplicates, and existing columns
    with the output names are overwritten. No shuffle is required.
    """
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(piece_scores))

    def create_counter() -> Annotator:
        trie = ScoreTrie(broadcast_scores.value, max_trie_nodes)

        def count_batch(texts: pa.Array) -> list:
            return list(zip(*(_count_text(text, trie) for text in texts.to_pylist())))

        return count_batch

    output_schema = "n_pre_tokens long, n_tokens long"
    return annotate(docs, text_or_empty("text"), output_schema, create_counter, keep)


def aggregate_token_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate :func:`count_tokens` output into per-group totals and tokens per pre-token."""
    return counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.try_divide(F.sum("n_tokens"), F.sum("n_pre_tokens")).alias(
            "tokens_per_pre_token"
        ),
    )


class ScoreTrie(dict):
    """Trie-backed cache mapping each pre-token to its token count, computed on first access.

    Each node stores the forward score and token count of its prefix's best segmentation.
    """

    def __init__(
        self, piece_scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES
    ):
        super().__init__()
        # The backward scan can stop at the first substring that is not a suffix of any piece.
        suffixes = (
            piece[start:] for piece in piece_scores for start in range(1, len(piece))
        )
        self._endings = dict.fromkeys(suffixes, -math.inf) | dict(piece_scores)
        self._unknown = min(piece_scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._start_afresh()

    @property
    def nodes(self) -> int:
        """The number of scored prefixes, including the empty prefix."""
        return len(self._scores)

    def __missing__(self, pre_token: str) -> int:
        if self.nodes > self._max_nodes:
            self._start_afresh()
        children, node, path = self._children, 0, [0]
        for character in pre_token:
            # Pack the parent node id and the 21-bit code point into one key.
            edge_key = node << 21 | ord(character)
            node = children.get(edge_key)
            if node is None:
                node = self._add_node(pre_token, path)
                if len(path) <= MAX_SHARED_PREFIX:
                    children[edge_key] = node
            path.append(node)
        count = self[pre_token] = self._counts[node]
        return count

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Score the prefix that extends ``path`` by one character and return its new node id."""
        scores = self._scores
        counts = self._counts
        suffix_scores = self._endings
        end = len(path)
        best_score = scores[path[-1]] + self._unknown
        best_count = counts[path[-1]] + len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(pre_token[start:end])
            if score is None:
                break
            prev_node = path[start]
            score += scores[prev_node]
            if (
                score > best_score
                or score == best_score
                and counts[prev_node] < best_count
            ):
                best_score = score
                best_count = counts[prev_node] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1

    def _start_afresh(self) -> None:
        self.clear()
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])


def _count_text(text: str, trie: ScoreTrie) -> tuple[int, int]:
    n_pre_tokens = n_tokens = 0
    for chunk in split_into_chunks(" " + text) if text else ():
        pre_tokens = _PRE_TOKEN.findall(chunk)
        n_pre_tokens += len(pre_tokens)
        n_tokens += sum(map(trie.__getitem__, pre_tokens))
    return n_pre_tokens, n_tokens
