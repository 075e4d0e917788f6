"""Pipeline stages that wrap the operators. Each stage consumes the previous stage's output.

All stages except the last preserve the input columns, regardless of their names. Rows are keyed by
id and text, so rows with null or duplicate ids are still evaluated individually. Null and empty
texts pass every filter, except that they are near duplicates of each other. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe
from marketlens.llm.decontamination import measure_contamination
from marketlens.llm.positional_index import PositionalIndex
from marketlens.llm.secret_scan import redact_secrets
from marketlens.llm.simhash import near_duplicate_groups
from marketlens.llm.tables import (
    read_table,
    load_standard_bpe,
    fit_toxicity_from_tables,
)
from marketlens.llm.toxicity import score_toxicity
from marketlens.sources.scratch import materialize_table

# Each key takes about 100 bytes in the broadcast hash table, so this caps it at about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted to the labels in ``tables_dir``."""
    scored = score_toxicity(
        _wrap_rows(docs), fit_toxicity_from_tables(spark, tables_dir), keep=["row"]
    )
    return scored.filter(~F.col("toxic")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last).

    Ties on id and text are broken deterministically by the remaining columns. Partial aggregation
    reduces any number of tied rows to one per task before the shuffle.
    """
    rows = _wrap_rows(docs)
    groups = near_duplicate_groups(rows, id_column="key")
    keys = groups.groupBy(
        "key", (F.col("key") == F.col("component_id")).alias("is_first")
    ).count()
    duplicate_keys = materialize_table(
        keys.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    unique_rows = _filter_by_keys(rows, duplicate_keys, "left_anti")
    tied_rows = _filter_by_keys(rows, duplicate_keys.filter("is_first"), "left_semi")
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = tied_rows.groupBy("key").agg(
        F.min_by("row", tiebreaker).alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop documents contaminated by the ``benchmark`` table in ``tables_dir``."""
    rows = _wrap_rows(docs)
    index = PositionalIndex.build(rows, id_column="key")
    metrics = measure_contamination(index, read_table(spark, tables_dir, "benchmark"))
    rejected_keys = materialize_table(
        metrics.filter("contaminated").select(F.col("doc_id").alias("key"))
    )
    return _filter_by_keys(rows, rejected_keys, "left_anti").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Redact credentials, keeping all rows and updating ``n_chars`` where the text changed."""
    redacted = redact_secrets(_wrap_rows(docs).drop("key"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        row = row.withField("n_chars", F.coalesce(new_length, "row.n_chars"))
    return redacted.select(row.alias("row")).select("row.*")


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    tables_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add ``n_tokens``, packed ``token_ids``, and digests of the token ids and decoded bytes.

    Input columns whose names collide with encoder or decoder outputs are replaced or dropped.
    """
    tokenized = byte_bpe.round_trip(docs, load_standard_bpe(tokenizer_dir), packed=True)
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded_bytes", 256),
    }
    return tokenized.withColumns(digests).drop(
        "token_starts", "token_ends", "decoded_bytes", "decoded_text"
    )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Return ``(row, key, text)``, nesting the input in a struct to avoid column name clashes."""
    key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    return docs.select(F.struct("*").alias("row"), key.alias("key"), "text")


def _filter_by_keys(
    rows: DataFrame, materialized_keys: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join on ``key``, broadcasting small key sets to avoid shuffling the texts."""
    keys = materialized_keys.select("key")
    return rows.join(
        F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys, "key", how
    )
