"""Queries that run each operator on a full corpus table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import stages
from marketlens.llm.chat_format import (
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from marketlens.llm.decontamination import measure_contamination
from marketlens.llm.host_quality import judge_documents
from marketlens.llm.license_scan import COMMON_NAMES, scan_licenses
from marketlens.llm.positional_index import PositionalIndex
from marketlens.llm.secret_scan import RULES, STRONG_KINDS, find_secrets
from marketlens.llm.simhash import near_duplicate_groups
from marketlens.llm.substring_dedup import remove_repeats
from marketlens.llm.tables import (
    PIECE_MODEL_FILE,
    is_held_out,
    read_table,
    fit_toxicity_from_tables,
)
from marketlens.llm.token_counts import count_tokens, read_piece_scores
from marketlens.llm.toxicity import score_toxicity
from marketlens.llm.vocabularies import resolve_vocabulary_file


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its host pass the quality rules."""
    return judge_documents(_documents(spark, tables_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "host", "host_failure_rate", "host_rejected"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    parsed = format_conversations(turns).select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("segments")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        _array_size(F.col("turns")).alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using the public 32,000-piece vocabulary."""
    scores = read_piece_scores(resolve_vocabulary_file(PIECE_MODEL_FILE, tokenizer_dir))
    return count_tokens(_documents(spark, tables_dir), scores, keep=["doc_id"])


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all reported spans.

    A strong finding's span covers the full match, so an assignment includes its keyword.
    """
    ordered_kinds = F.lit([rule.kind for rule in RULES])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = F.when(kind.isin(*STRONG_KINDS), finding["match_start"]).otherwise(
            finding["start"]
        )
        rank = F.array_position(ordered_kinds, kind)
        return F.struct(
            start.alias("start"), rank, kind.alias("kind"), finding["end"].alias("end")
        )

    def format_spans(findings: Column) -> Column:
        ordered = F.sort_array(F.transform(findings, to_span))
        spans = F.transform(
            ordered, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(_documents(spark, tables_dir), keep=["doc_id"]).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a digest of the remainder."""
    return remove_repeats(_documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        _array_size(F.col("removed")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of matched item ids."""
    index = PositionalIndex.build(_documents(spark, tables_dir))
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return measure_contamination(
        index, read_table(spark, tables_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    model = fit_toxicity_from_tables(spark, tables_dir)
    return score_toxicity(_documents(spark, tables_dir), model, keep=["doc_id"]).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        _array_size(F.col("clauses")).alias("n_clauses"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_documents(spark, tables_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return where each document mentions the four common licenses, plus all detected licenses."""

    def format_labels(column: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{column}.label")), ",")

    common = F.filter(
        "licenses", lambda finding: finding["template"].isin(*COMMON_NAMES)
    )
    scanned = scan_licenses(_documents(spark, tables_dir), keep=["doc_id"])
    return scanned.withColumn("common", common).select(
        "doc_id",
        "n_words",
        _array_size(F.col("common")).alias("n_base"),
        F.array_min("common.start").alias("first_word"),
        F.array_max("common.start").alias("last_word"),
        format_labels("common").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    tokenized = stages.tokenize(spark, docs, tables_dir, tokenizer_dir)
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")
