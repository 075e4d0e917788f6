"""Tests for the corpus pipeline and its stages. The toxic text and credential are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import stages
from tests.llm.support import random_text, sha256
from tests.support import assert_same_rows, final_plan, make_df, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC = f"{random_text(1, 60)}. You are an idiot."
LEAKED = f"{random_text(2, 60)} {random_text(99, 20)}"
SECRET = f"{random_text(3, 60)} password=made-up"
CLEAN = random_text(4, 60)
LONG = random_text(5, 200_000)
TEXTS = [
    *((1, TOXIC), (2, LEAKED), (3, SECRET), (4, CLEAN), (4, CLEAN), (5, CLEAN.upper())),
    *(
        (None, CLEAN),
        (None, random_text(6, 60)),
        (None, random_text(99, 20)),
        (2, LONG),
        (6, None),
        (7, ""),
    ),
]
ROWS = [(doc_id, text, None, "web", 0) for doc_id, text in TEXTS]
REDACTED = SECRET.replace("made-up", "[REDACTED]")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_df(spark, SCHEMA, ROWS),
        "labels": make_df(spark, "doc_id long, toxic int", [(1, 1), (4, 0)]),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, random_text(99, 20))]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows_excluding(*indices):
    return [row for index, row in enumerate(ROWS) if index not in indices]


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (stages.drop_toxic, rows_excluding(0)),
        (stages.drop_near_duplicates, rows_excluding(4, 5, 6, 11)),
        (stages.drop_contaminated, rows_excluding(1, 8)),
        (
            stages.hide_secrets,
            [*rows_excluding(2), (3, REDACTED, None, "web", len(REDACTED))],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stage_changes_only_targeted_rows(spark, corpus_dir, stage, expected):
    conflicting_columns = [
        "row",
        "key",
        "score",
        "toxic",
        "fingerprint",
        "place",
        "contaminated",
        "secrets",
    ]
    docs = make_df(spark, SCHEMA, ROWS).withColumns(
        {name: F.lit(name) for name in conflicting_columns}
    )
    result = stage(spark, docs, corpus_dir)

    assert result.dtypes == docs.dtypes
    assert_same_rows(result, [(*row, *conflicting_columns) for row in expected])


@pytest.mark.parametrize("max_broadcast", [stages.MAX_BROADCAST_ROWS, 0])
def test_deduplication_breaks_ties_on_remaining_columns(
    spark, corpus_dir, monkeypatch, max_broadcast
):
    monkeypatch.setattr(stages, "MAX_BROADCAST_ROWS", max_broadcast)
    tied_rows = [(None, CLEAN, lang, "web", 0) for lang in ("fr", "de", "en")] * 200
    docs = make_df(spark, SCHEMA, [*tied_rows, ROWS[0]]).repartition(5)
    assert_same_rows(
        stages.drop_near_duplicates(spark, docs, corpus_dir), [tied_rows[1], ROWS[0]]
    )


def test_drop_near_duplicates_does_not_shuffle_text(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    deduplicated_df = stages.drop_near_duplicates(spark, docs, tiny_dir)

    assert "Exchange hashpartitioning" not in final_plan(deduplicated_df)
    assert 0 < deduplicated_df.count() < docs.count()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert collect_rows(stage(spark, make_df(spark, SCHEMA, []), corpus_dir)) == []


def test_pipeline_tokenizes_documents_that_pass_all_stages(spark, corpus_dir):
    result = corpus_pipeline.run(spark, corpus_dir)
    expected_docs = [
        (3, REDACTED),
        (4, CLEAN),
        (None, random_text(6, 60)),
        (2, LONG),
        (6, ""),
    ]
    assert_same_rows(
        result.select(
            "doc_id", "decoded_sha256", F.length("token_ids") - 4 * F.col("n_tokens")
        ),
        [(doc_id, sha256(text), 0) for doc_id, text in expected_docs],
    )
