"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\x0b\x0c\r",
    "one",
    "Ünï ÇODE stays whole İ K 😀 日本語のテキスト",
    "nul\x00inside \x1c\x1d\x85 control\r\nlines\r\nlines\r\n",
    "x" * 3000,
    "la " * 700,
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def documents(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of the texts, with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts))).repartition(
        partitions
    )


def read_table_rows(tables_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
