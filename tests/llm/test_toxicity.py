"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import math

import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.abuse_grammar import ClauseMatcher, Grammar
from marketlens.llm.tables import is_held_out, fit_toxicity_from_tables
from marketlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from marketlens.llm.transducers import Arc, Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    read_table_rows,
)
from tests.support import make_df, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_compose_chains_transducers_and_multiplies_weights():
    swap = Transducer.build(
        "ab", 0, lambda _, symbol: [Arc("ba"[symbol == "b"], 2.0, 0)]
    )
    single_b_acceptor = Transducer.build(
        "ab",
        0,
        lambda state, symbol: [Arc(symbol, 3.0, 1)] * (symbol == "b" and not state),
        float,
    )
    composed = swap.compose(single_b_acceptor)
    assert composed.arcs == [{"a": [Arc("b", 6.0, 1)], "b": []}, {"a": [], "b": []}]
    assert composed.finals == [0.0, 1.0]


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("what a zork", 1),
        ("zork and zork", 2),
        ("you are a zork", 2.5),
        ("zork that you are", 2.5),
        ("you came by in the end as a zork", 1),
        ("you aren’t a zork", 2.5 * 0.1),
        ("no, you zork", 2.5),
        ("the post said that you are a zork", 2.5 * 0.2),
        ('the word "zork" is rude', 0.2),
        ('"Fine. Zork" is its title', 0.2),
        ('"open\nzork', 1),
        ("the post said you are not a zork", 2.5 * 0.1 * 0.2),
    ],
)
def test_insult_weight_depends_on_context(clause, weight):
    (match,) = ClauseMatcher({"zork": 1 - 1 / math.e}, Grammar()).clauses(clause)
    assert (match.kind, match.evidence) == ("insult", pytest.approx(weight))


def test_default_model_scores_clauses_rather_than_keywords(spark):
    expected = {
        "You are an idiot.": True,
        "You are not an idiot.": False,
        'A witness said "you are an idiot".': False,
        "I'll kill you.": True,
        "I will never hurt you.": False,
        "We will kill the process.": False,
        "Take out the trash. " * 500: False,
        random_text(1, 200_000) + ". You moron!": True,
        **dict.fromkeys(EDGE_CASE_TEXTS, False),
    }
    scored_df = score_toxicity(documents(spark, list(expected)))
    assert collect_by_doc_id(scored_df, "toxic") == list(expected.values())
    assert [clause[:3] for clause in collect_by_doc_id(scored_df, "clauses")[3]] == [
        (0, 13, "threat")
    ]


def test_fit_learns_insults_without_overfitting_to_duplicate_documents(spark):
    clean = [random_text(seed, 40, vocabulary=300) for seed in range(300)]
    toxic = [
        f"{random_text(-n, 40, vocabulary=300)} {'zork' if n % 2 else 'grue'}"
        for n in range(1, 41)
    ]
    duplicates = [f"{toxic[0]} bystander"] * 100
    labels = [(n, int(n >= len(clean))) for n in range(440)] + [
        (None, 1),
        (0, None),
        (1, 7),
    ]
    model = fit_toxicity(
        documents(spark, clean + toxic + duplicates),
        make_df(spark, LABEL_SCHEMA, labels * 2),
    )
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"zork", "grue"}
    assert min(model.insults["zork"], model.insults["grue"]) > 0.9


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (4, 0)]])
def test_fit_returns_default_model_for_uninformative_labels(spark, labels):
    assert (
        fit_toxicity(
            documents(spark, EDGE_CASE_TEXTS), make_df(spark, LABEL_SCHEMA, labels)
        )
        == ToxicityModel()
    )


def test_held_out_recall_and_precision_exceed_thresholds(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    scored_rows = collect_rows(queries.toxicity_scores(spark, medium_dir))
    outcomes = [
        (labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels
    ]
    true_positives = outcomes.count((1, 1))

    assert all(
        0 <= score <= 1 and is_toxic == (score >= 0.7)
        for _, _, score, is_toxic, _ in scored_rows
    )
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.85
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert fit_toxicity_from_tables(spark, str(tmp_path)) == fit_toxicity_from_tables(
        spark, small_dir
    )
