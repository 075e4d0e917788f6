"""Toxicity scoring by clause matching, with an insult lexicon learnt from labelled data."""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.abuse_grammar import (
    Clause,
    ClauseMatcher,
    Grammar,
    seed_insults,
    tokens_of,
)
from marketlens.llm.batches import Annotator, annotate, text_or_empty
from marketlens.operators.joins import join_parent
from marketlens.sources.scratch import staging

THRESHOLD = 0.7
MAX_EXAMPLES = 100_000

# Candidate words occur mostly in toxic texts and beat the base rate by a likelihood ratio of e^4.
_MIN_LOG_LIKELIHOOD_RATIO = 4.0
# EM iteration count, sparsity penalty and pruning threshold. Each iteration subtracts half an
# example from a word's expected count, so the weights of redundant words decay to zero.
_PASSES, _CHARGE, _FADED = 30, 0.5, 0.05
# Weight of a seed insult's prior probability, as a pseudo-count of examples.
_SEED_PRIOR_WEIGHT = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Insult probabilities, clause grammar, and the baseline score for texts with no match."""

    insults: Mapping[str, float] = field(default_factory=seed_insults)
    grammar: Grammar = Grammar()
    floor: float = 0.005

    def score(self, clauses: Sequence[Clause]) -> float:
        """Score clauses, halving the weight at each rank so many mild matches cannot add up."""
        ranked = sorted((clause.evidence for clause in clauses), reverse=True)
        evidence = sum(value * 0.5**rank for rank, value in enumerate(ranked))
        return self.floor - (1 - self.floor) * math.expm1(-evidence)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel | None = None,
    threshold: float = THRESHOLD,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``toxic`` (``score >= threshold``) and the matched ``clauses``.

    Only the text column is used. Null and empty texts get ``model.floor``. Rows are scored
    independently and without truncation, including duplicates. Existing columns with the output
    names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model or ToxicityModel())

    def create_scorer() -> Annotator:
        matcher = ClauseMatcher(
            broadcast_model.value.insults, broadcast_model.value.grammar
        )

        def score_batch(texts: pa.Array) -> list:
            clauses = [list(matcher.clauses(text)) for text in texts.to_pylist()]
            scores = np.array(
                [broadcast_model.value.score(matches) for matches in clauses]
            )
            return [scores, scores >= threshold, clauses]

        return score_batch

    output_schema = (
        "score double, toxic boolean,"
        " clauses array<struct<start long, end long, kind string, evidence double>>"
    )
    return annotate(docs, text_or_empty("text"), output_schema, create_scorer, keep)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a language-agnostic insult lexicon from ``docs`` and ``labels (doc_id, toxic)``.

    At most ``max_examples`` labelled ids are sampled by hash, which bounds the broadcast size and
    the driver memory used by the final fit. Null ids and labels other than 0 or 1 are ignored,
    and ids with conflicting labels are treated as toxic. Duplicates and most near-duplicates count
    once. If either class has no examples, the built-in English lexicon is returned unchanged.
    """
    sample_df = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    features_df = annotate(
        labelled_df,
        text_or_empty("text"),
        "family long, words string",
        lambda: _extract_text_features,
        ["toxic"],
    )
    seeds = seed_insults()
    with staging(docs.sparkSession) as staging_area:
        deduplicated_df = features_df.groupBy("family", "toxic").agg(
            F.min("words").alias("words")
        )
        examples_df = staging_area.keep(deduplicated_df)
        base_rate = examples_df.agg(F.avg("toxic")).first()[0]
        if base_rate in (None, 0, 1):
            return ToxicityModel()
        occurrences_df = _explode_words(examples_df)
        candidates_df = staging_area.keep(
            _select_candidate_words(occurrences_df, base_rate, list(seeds))
        )
        occurrences_df = (
            join_parent(occurrences_df, candidates_df, "word", "left_semi")
            .toArrow()
            .to_pandas()
        )
    return ToxicityModel(
        seeds
        | _fit_word_weights(occurrences_df.sort_values(["example", "word"]), seeds)
    )


def _extract_text_features(texts: pa.Array) -> list:
    """Return each text's MinHash, which near-duplicates tend to share, and its distinct words."""
    min_hashes, words = [], []
    for tokens in map(tokens_of, texts.to_pylist()):
        shingles = map(
            " ".join, zip(*(tokens[offset:] for offset in range(min(3, len(tokens)))))
        )
        min_hashes.append(min(map(zlib.crc32, map(str.encode, shingles)), default=0))
        words.append(" ".join(dict.fromkeys(tokens)))
    return [min_hashes, words]


def _explode_words(examples_df: DataFrame) -> DataFrame:
    return examples_df.select(
        (2 * F.col("family") + F.col("toxic")).alias("example"),
        "toxic",
        F.explode(F.split("words", " ")).alias("word"),
    ).where(F.col("word") != "")


def _select_candidate_words(
    occurrences_df: DataFrame, base_rate: float, seeds: list[str]
) -> DataFrame:
    """Select words that are seed insults or are significantly associated with toxicity."""
    n_toxic = F.sum("toxic")
    n_clean = F.sum(1 - F.col("toxic"))
    rate = n_toxic / (n_toxic + n_clean)
    clean_llr = F.coalesce(n_clean * F.log((1 - rate) / (1 - base_rate)), F.lit(0.0))
    is_significant = (
        n_toxic * F.log(rate / base_rate) + clean_llr >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    words_df = occurrences_df.groupBy("word").agg(
        ((rate >= max(0.5, base_rate)) & is_significant).alias("suspect")
    )
    return words_df.where(F.col("suspect") | F.col("word").isin(seeds)).select("word")


def _fit_word_weights(
    occurrences_df: pd.DataFrame, seeds: Mapping[str, float]
) -> dict[str, float]:
    """Fit word weights, pruning non-seed words that only co-occur with toxic ones.

    Expectation maximisation fits a noisy-OR model that attributes each toxic label to the text's
    words. Each retained word is then weighted by the smoothed toxic rate of texts containing it.
    """
    word_ids, vocab = pd.factorize(occurrences_df["word"])
    example_ids = pd.factorize(occurrences_df["example"])[0]
    labels = occurrences_df["toxic"].to_numpy()
    doc_counts = np.bincount(word_ids)
    toxic_counts = np.bincount(word_ids, labels)
    word_probs = toxic_counts / (doc_counts + 1)
    for _ in range(_PASSES):
        p_clean = np.exp(np.bincount(example_ids, np.log1p(-word_probs[word_ids])))
        p_toxic = 1 - (1 - ToxicityModel.floor) * p_clean
        expected_counts = np.bincount(
            word_ids, labels * word_probs[word_ids] / p_toxic[example_ids]
        )
        word_probs = np.clip((expected_counts - _CHARGE) / doc_counts, 0, 0.99)

    weights = {}
    for word, n_toxic, n, is_retained in zip(
        vocab, toxic_counts.tolist(), doc_counts.tolist(), word_probs > _FADED
    ):
        if word in seeds:
            weights[word] = (n_toxic + _SEED_PRIOR_WEIGHT * seeds[word]) / (
                n + _SEED_PRIOR_WEIGHT
            )
        elif is_retained:
            weights[word] = n_toxic / (n + 1)
    return weights
