"""End-to-end CLI tests, from CSV ingestion to query results."""

import pytest

from marketlens.catalog import QUERIES
from marketlens.cli import main
from tests import samples
from tests.support import assert_same_rows, collect_rows, write_csv_exports


def test_builds_report_and_dashboard_view_from_csv(spark, tmp_path, capsys):
    csv_dir = write_csv_exports(tmp_path / "csv", samples.five_orders())
    warehouse_dir, export_dir, output_dir = (
        str(tmp_path / name) for name in ("warehouse", "export", "saved")
    )

    def run_cli(*arguments):
        assert main(arguments) == 0
        return capsys.readouterr().out

    assert "true" in run_cli(
        "audit", f"{csv_dir}/sellers.csv", "sellers", "--by-header"
    )
    assert "pk_orders" in run_cli(
        "rebuild", csv_dir, warehouse_dir, "--strict", "--store-views"
    )
    assert "890.01" in run_cli(
        "sql", warehouse_dir, "SELECT sum(revenue) FROM monthly_sales"
    )
    run_cli("run", "slice_orders", warehouse_dir, "--state", "RJ", "--save", output_dir)
    assert collect_rows(spark.read.parquet(output_dir), "order_id") == [("o2",)]
    assert "890.01" in run_cli(
        "export", csv_dir, export_dir, "--file", "sellers", "sellers.csv"
    )
    assert "200.0" in run_cli(
        "panels", export_dir, "--from", "2020-01", "--category", "books"
    )


@pytest.mark.parametrize(
    ("training", "model", "waiting"),
    [
        ("predict_negative_review", "review_risk", [("o5",)]),
        ("predict_delivery_days", "delivery_days", [("o3",), ("o5",)]),
    ],
)
def test_saved_model_scores_pending_orders_in_another_dataset(
    spark, tmp_path, tiny_dir, example_dir, training, model, waiting
):
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "saved")
    assert main(["run", training, tiny_dir, "--output-dir", model_dir]) == 0
    assert main(["score", example_dir, model_dir, model, "--save", output_dir]) == 0

    scored_df = spark.read.parquet(output_dir)
    assert_same_rows(scored_df.select("order_id"), waiting)
    assert all(prediction > 0 for _, prediction in collect_rows(scored_df))


def test_constraint_violation_returns_nonzero_exit_code(spark, odd_dir, capsys):
    assert main(["run", "validate_value_checks", odd_dir, "--strict"]) == 1
    assert "chk_orders_status" in capsys.readouterr().err


@pytest.mark.parametrize("query", ["payment_mix", "stream_review_score_windows"])
def test_reports_missing_table_without_traceback(spark, tmp_path, capsys, query):
    assert main(["run", query, str(tmp_path)]) == 1
    assert ".parquet" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        "run nothing tables",
        "run payment_mix tables --state KA",
        "panels export --from 2020-13",
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_lists_all_queries(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_reads_arguments_from_file(tmp_path, capsys):
    (tmp_path / "arguments").write_text("describe\ncategory_margin\n")
    assert main([f"@{tmp_path / 'arguments'}"]) == 0
    assert "stands in for margin" in capsys.readouterr().out
