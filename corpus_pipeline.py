"""Pipeline that turns raw documents into clean, tokenized training data.

Filters run first to reduce the input to later stages. Tokenization runs last so that it operates
on text with secrets already redacted.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import stages
from marketlens.llm.resumable import run_stages
from marketlens.llm.tables import read_table
from marketlens.session import build_session
from marketlens.sources.scratch import Staging

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("secrets", stages.hide_secrets),
    ("tokenization", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared scratch directory, so losing an
    executor recomputes at most part of one stage. Each checkpoint is deleted once the next one is
    written; the final one is retained until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_staging_area = None
    for _, stage in STAGES:
        staging_area = Staging(spark)
        docs = staging_area.keep(stage(spark, docs, sf_dir))
        if previous_staging_area:
            previous_staging_area.discard()
        previous_staging_area = staging_area
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Write each stage's output and show how many documents it retained."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables_dir", help="folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder for the results of the stages")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip stages that were finished for the same tables",
    )
    options = parser.parse_args(arguments)
    run_stages(build_session("corpus-pipeline"), STAGES, **vars(options)).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
