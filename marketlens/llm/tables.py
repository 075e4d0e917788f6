"""Read the tables in a corpus directory and build models from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.byte_bpe import ByteBpe
from marketlens.llm.toxicity import ToxicityModel, fit_toxicity
from marketlens.llm.vocabularies import resolve_vocabulary_file
from marketlens.session import apply_defaults

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` Parquet table."""
    apply_defaults(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag the third of ids that are held out from training. Null ids are never held out."""
    return (F.crc32(F.col(id_col).cast("string")) % 3).eqNullSafe(1)


def fit_toxicity_from_tables(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus's labelled documents, excluding the holdout set."""
    train_labels_df = read_table(spark, tables_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, tables_dir, "documents"), train_labels_df)


def load_standard_bpe(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the public byte-level BPE vocabulary with 50,000 merges."""
    return ByteBpe.from_rank_file(resolve_vocabulary_file(RANK_FILE, tokenizer_dir))
