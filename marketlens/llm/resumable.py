"""Pipeline runner that can resume an interrupted run after its last completed stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.tables import read_table
from marketlens.sources.releases import Releases

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_DATASET = "documents"
_REPORT_SCHEMA = (
    "step int, stage string, reused boolean, rows_in long, rows_out long, path string"
)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    tables_dir: str,
    output_dir: str,
    resume: bool = False,
) -> DataFrame:
    """Run the named stages on the ``documents`` table and publish each stage's output.

    Returns one row per stage with its ``rows_in`` and ``rows_out``, the ``path`` of its Parquet
    output, and whether that was ``reused``. Nothing in ``output_dir`` is overwritten or deleted.

    With ``resume``, the caller guarantees that the tables in ``tables_dir`` are unchanged. An
    output is then reused if it was built from the current release of the previous stage.
    """
    docs = read_table(spark, tables_dir, _DATASET)
    report = []
    rows_in = docs.count()
    lineage_label = "from-corpus"
    for step, (name, stage) in enumerate(stages, 1):
        releases = Releases(spark, f"{output_dir}/{step}-{name}")
        release = releases.latest() if resume else None
        reused = release is not None and release.label == lineage_label
        if not reused:
            with releases.publish(lineage_label) as release:
                release.write(_DATASET, stage(spark, docs, tables_dir))
        docs = release.read(_DATASET)
        lineage_label = f"from-{name}-{release.number}"
        rows_out = docs.count()
        report.append(
            (step, name, reused, rows_in, rows_out, release.location(_DATASET))
        )
        rows_in = rows_out
    return spark.createDataFrame(report, _REPORT_SCHEMA)
