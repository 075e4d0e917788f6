"""Tests for resuming interrupted pipeline stages."""

import pytest

from marketlens.llm.resumable import run_stages
from tests.support import collect_rows, stopped

STAGES = [
    ("even", lambda spark, docs, tables_dir: docs.filter("doc_id % 2 = 0")),
    ("large", lambda spark, docs, tables_dir: docs.filter("doc_id >= 6")),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(num_docs, stages=STAGES, resume=False):
        corpus_dir = f"{tmp_path}/corpus-{num_docs}"
        spark.range(num_docs).toDF("doc_id").write.parquet(
            f"{corpus_dir}/documents.parquet", "ignore"
        )
        return run_stages(spark, stages, corpus_dir, f"{tmp_path}/output", resume)

    return run_pipeline


def collect_progress(report):
    return collect_rows(report, "reused", "rows_in", "rows_out")


@pytest.mark.parametrize("when", ["before", "after"])
def test_resume_reruns_only_unfinished_stages(spark, run, when):
    with stopped(when, skip=1):
        run(10)
    report = run(10, resume=True)

    assert collect_progress(report) == [(True, 10, 5), (when == "after", 5, 2)]
    assert sorted(collect_rows(spark.read.parquet(report.tail(1)[0].path))) == [
        (6,),
        (8,),
    ]


def test_output_from_stale_input_is_not_reused(run):
    run(10)
    with stopped("after"):
        run(20)
    assert collect_progress(run(20, resume=True)) == [(True, 20, 10), (False, 10, 7)]


def test_output_is_not_reused_when_upstream_stage_changes(run):
    run(10)
    changed_stages = [("all", lambda spark, docs, tables_dir: docs), STAGES[1]]
    assert collect_progress(run(10, changed_stages, resume=True)) == [
        (False, 10, 10),
        (False, 10, 4),
    ]


def test_resume_handles_empty_corpus_with_no_previous_run(run):
    assert collect_progress(run(0, resume=True)) == [(False, 0, 0)] * 2
