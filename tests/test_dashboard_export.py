"""Tests for the JSON export and the dashboard panels served from it."""

import json
from pathlib import Path

import pytest

from marketlens import Marketplace, Slice
from marketlens.dashboard.export import export_from_csv, read_dataset, write_export
from marketlens.dashboard.queries import PRESETS
from marketlens.dashboard.view import ExportFacts, compute_panels, serve_view
from marketlens.sources.releases import Releases
from tests import samples
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    stopped,
    write_csv_exports,
)


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("dashboard")
    csv_dir = write_csv_exports(base_dir / "csv", samples.make_edge_case_marketplace())
    return str(base_dir / "export"), export_from_csv(
        spark, csv_dir, str(base_dir / "export")
    )


def read_json_text(release, dataset):
    files = Path(release.location(dataset, "json")).rglob("part-*")
    return "".join(file.read_text(encoding="utf-8") for file in files)


def test_datasets_match_sql_definitions(spark, exported, odd_dir):
    export_dir, summary_df = exported
    dictionary_rows = run_sql_definition("extract_dictionaries", odd_dir)
    expected = {
        "orders": run_sql_definition("encode_order_facts", odd_dir),
        "items": run_sql_definition("encode_item_facts", odd_dir),
        "payments": run_sql_definition("encode_payment_facts", odd_dir),
        "months": run_sql_definition("extract_calendar", odd_dir),
        "states": [row[1:] for row in dictionary_rows if row[0] == "state"],
        "categories": [row[1:] for row in dictionary_rows if row[0] == "category"],
        "sellers": run_sql_definition("extract_sellers", odd_dir),
    }
    release = Releases(spark, export_dir).current()
    summaries = {r[0]: r for r in summary_df.collect()}
    for name, rows in expected.items():
        assert_same_rows(read_dataset(release, name), rows)
        assert summaries[name].row_count == len(rows)
    assert summaries["orders"].amount == summaries["items"].amount


@pytest.mark.parametrize(
    "record", ["o1,4,p1,s1", "o1,4,p1,s1,,1,1,1", "o1,4,p1,s1,not a time,1,1"]
)
def test_malformed_record_aborts_export(spark, tmp_path, record):
    csv_dir = write_csv_exports(tmp_path / "csv", samples.five_orders())
    # Append a deliberately malformed record.
    with Path(csv_dir, "order_items.csv").open("a") as items_file:
        items_file.write(f"\n{record}")
    with pytest.raises(Exception, match="order_items.csv, record 7"):
        export_from_csv(spark, csv_dir, str(tmp_path / "export"))
    assert Releases(spark, str(tmp_path / "export")).latest() is None


def test_export_does_not_require_unused_columns(spark, tmp_path):
    csv_dir = write_csv_exports(tmp_path / "csv", samples.five_orders())
    Path(csv_dir, "products.csv").write_text(
        "product_category_name,product_id\nlivros,p1"
    )
    summary_df = export_from_csv(spark, csv_dir, str(tmp_path / "export"))
    assert ("categories", 2) in collect_rows(summary_df, "dataset", "row_count")


def test_export_writes_metadata_and_preserves_nulls_and_unicode(spark, exported):
    release = Releases(spark, exported[0]).current()
    meta = json.loads(read_json_text(release, "meta"))
    orders = [
        json.loads(line) for line in read_json_text(release, "orders").splitlines()
    ]

    assert (meta["periodStart"], meta["periodEnd"]) == ("2023-02-28", "2024-07-01")
    assert meta["currency"] == "BRL"
    assert all(list(order) == meta["orderColumns"] for order in orders)
    assert any(order["delivery_days"] is None for order in orders)
    assert not read_json_text(release, "sellers").isascii()


@pytest.mark.parametrize(
    "choice", [PRESETS[0], PRESETS[-1]], ids=lambda preset: preset.name
)
def test_panels_from_export_match_sql_definitions(spark, exported, odd_dir, choice):
    for name, panel_df in compute_panels(
        ExportFacts.read(spark, exported[0]), choice
    ).items():
        expected = [
            row
            for row in run_sql_definition(f"slice_{name}", odd_dir)
            if row[0] == choice.name
        ]
        assert_same_rows(panel_df, expected)


def test_view_normalizes_reversed_month_range_and_revenue_reconciles(spark, exported):
    rows = collect_rows(
        serve_view(spark, exported[0], "2024-06", "2023-03", "KA", "tea_ware")
    )

    def get_revenues(panel):
        return [row[3] for row in rows if (row[0], row[2]) == (panel, "revenue")]

    assert len({row[0] for row in rows}) == 8
    assert len(get_revenues("monthly_series")) == 16
    assert (
        [pytest.approx(sum(get_revenues("monthly_series")))]
        == get_revenues("kpis")
        != [0]
    )


def test_view_prunes_month_partitions(spark, tmp_path, example_dir):
    release = write_export(spark, Marketplace.read(spark, example_dir), str(tmp_path))
    march_partitions = list(Path(release.path).glob("*.json/month=2020-03"))
    for partition_dir in march_partitions:
        # Add a corrupt file so that reading this partition would fail.
        (partition_dir / "broken.json").write_text("not JSON")

    facts = ExportFacts.read(spark, str(tmp_path))
    panels = compute_panels(facts, Slice("winter", "2020-02", "2020-01"))
    assert len(march_partitions) == 3 and all(
        collect_rows(panel_df) for panel_df in panels.values()
    )
    assert collect_rows(panels["kpis"], "orders", "revenue") == [(2, 850)]


def test_empty_view_returns_zeros(spark, exported):
    rows = collect_rows(
        serve_view(spark, exported[0], category="no such category"), "panel", "value"
    )
    assert set(rows) == {("kpis", 0), ("monthly_series", 0)}


def test_export_replaces_previous_release_atomically(
    spark, tmp_path, example_dir, empty_dir
):
    def export(tables_dir):
        write_export(spark, Marketplace.read(spark, tables_dir), str(tmp_path))

    export(example_dir)
    with stopped("before"):
        export(empty_dir)
    assert ExportFacts.read(spark, str(tmp_path)).orders.count() == 3
    export(empty_dir)
    assert ExportFacts.read(spark, str(tmp_path)).orders.count() == 0


def test_unparsable_number_aborts_export(spark, tmp_path):
    csv_dir = write_csv_exports(tmp_path / "csv", samples.five_orders())
    # Write a deliberately non-numeric review score.
    Path(csv_dir, "order_reviews.csv").write_text(
        "review_score,order_id,review_id\nfive,o1,r1\n"
    )

    with pytest.raises(Exception, match="bad CSV data"):
        export_from_csv(spark, csv_dir, str(tmp_path / "export"))
    assert Releases(spark, str(tmp_path / "export")).latest() is None
