"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail the rules, its remaining documents are not trusted either.
Failure rates are noisy for hosts with few documents, so every rate is first shrunk towards a beta
prior estimated from all hosts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import to_byte_buffers
from marketlens.llm.batches import annotate, text_or_empty
from marketlens.llm.words import NOT_SPACE, Words, build_byte_mask
from marketlens.operators.joins import join_parent
from marketlens.sources.scratch import materialize_table

REPEAT_WINDOW_WORDS = 8
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_RANGE = (1.0, 1000.0)

_SYMBOLS = build_byte_mask(rb"[#*$%&|<>]")
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_URL_HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; all affect its host's failure rate."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_lines_per_word: float = 0.05
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the columns from :func:`measure_texts`."""
        n_words = F.col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeated_percent * n_words,
            "symbol_heavy": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_lines_per_word * n_words,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, with an effective sample size of ``strength`` documents."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> BetaPrior:
        """Fit the prior to host rates by the method of moments, subtracting sampling variance."""
        min_strength, max_strength = PRIOR_STRENGTH_RANGE
        max_variance = mean * (1 - mean)
        between_host_variance = variance - max_variance * mean_inverse_size
        if between_host_variance <= 1e-12:
            return cls(mean, max_strength)
        strength = max_variance * (1 - mean_inverse_size) / between_host_variance - 1
        return cls(mean, min(max(strength, min_strength), max_strength))

    def shrink(self, n_failures: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_docs + self.strength)


def judge_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return ``doc_id``, metrics, ``failed_rules``, host-level results and ``kept`` for each row.

    A document is kept unless it is too short or repetitive (``base_failed``) or its host is
    rejected. Null text has no words and fails. A document without a source has no host, so only
    document-level rules apply. Duplicate rows are each counted and returned, ids are not checked,
    and other columns are ignored. Only the metrics are materialized and shuffled, never the text.
    """
    failures = rules.failures()
    with_host_df = docs.select(
        "doc_id", extract_host(F.col(source)).alias("host"), "text"
    )
    failed_rules = F.array(*(F.when(failed, name) for name, failed in failures.items()))
    metrics_df = materialize_table(
        measure_texts(with_host_df, keep=["doc_id", "host"])
        .withColumn("base_failed", failures["too_short"] | failures["repetitive"])
        .withColumn("failed_rules", F.array_compact(failed_rules))
    )
    hosts_df = evaluate_hosts(metrics_df, rules).select(
        "host",
        F.col("failure_rate").alias("host_failure_rate"),
        F.col("rejected").alias("host_rejected"),
    )
    return (
        join_parent(metrics_df, materialize_table(hosts_df), "host", "left")
        .fillna({"host_rejected": False})
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return smoothed per-rule and overall failure rates and a ``rejected`` flag per ``host``.

    The observed rate must also exceed the threshold, so the prior can prevent a rejection but
    never cause one.
    """
    failures = rules.failures()
    failures["failure"] = F.greatest(*failures.values())
    n_docs = F.col("n_documents")
    hosts_df = materialize_table(
        metrics_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            *(F.count_if(failed).alias(name) for name, failed in failures.items()),
        )
    )

    def compute_moments(name: str) -> Column:
        rate = F.col(name) / n_docs
        return F.array(F.avg(rate), F.var_pop(rate), F.avg(1 / n_docs)).alias(name)

    moments = hosts_df.agg(*map(compute_moments, failures)).first()
    priors = {
        name: BetaPrior.from_moments(*(m or 0.0 for m in moments[name]))
        for name in failures
    }
    rates = {
        name: F.round(prior.shrink(F.col(name), n_docs), 9)
        for name, prior in priors.items()
    }
    is_rejected = (
        F.least(rates["failure"], F.col("failure") / n_docs)
        > rules.max_host_failure_rate
    )
    return hosts_df.select(
        "host",
        n_docs,
        F.col("failure").alias("n_failed"),
        *(rate.alias(f"{name}_rate") for name, rate in rates.items()),
        is_rejected.alias("rejected"),
    )


def extract_host(source: Column) -> Column:
    """Return the URL host or plain source name, lowercased and without ``www.``; null if blank."""
    name = F.lower(F.trim(source.cast("string")))
    host = F.when(
        name.rlike(_URL_HOST), F.regexp_extract(name, _URL_HOST, 1)
    ).otherwise(name)
    return F.nullif(F.regexp_replace(host, r"^www\.|\.$", ""), F.lit(""))


def measure_texts(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add the metrics used by the quality rules. Words are split on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by any 8-gram that repeats in the text, including its first occurrence.
    """
    return annotate(
        docs, text_or_empty("text"), _METRICS_SCHEMA, lambda: _compute_metrics, keep
    )


def _compute_metrics(texts: pa.Array) -> list:
    data, offsets = to_byte_buffers(texts)
    words = Words.of(texts, NOT_SPACE)

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))

    return [
        words.counts,
        pc.utf8_length(texts).to_numpy() - count_bytes(~NOT_SPACE),
        count_bytes(_SYMBOLS),
        [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_ids = words.window_codes(REPEAT_WINDOW_WORDS)
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    newly_covered = np.minimum(
        np.diff(starts, prepend=-REPEAT_WINDOW_WORDS), REPEAT_WINDOW_WORDS
    )
    return np.bincount(words.owners[starts], newly_covered, len(words.counts)).astype(
        np.int64
    )
