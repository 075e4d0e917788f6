"""End-to-end tests for the warehouse full refresh, validation and quarantine jobs."""

import pytest

from marketlens import Marketplace, Slice
from marketlens.catalog import QUERIES
from marketlens.jobs.quarantine import quarantine_invalid_rows, exclude_quarantined
from marketlens.jobs.rebuild import attach_warehouse, rebuild_tables
from marketlens.jobs.report_suite import run_reports
from marketlens.plans import constraints, views
from marketlens.sources.releases import Release, Releases
from marketlens.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
)
from tests import samples
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    run_duckdb,
    final_plan,
    collect_rows,
    expected_query_rows,
    write_csv_exports,
)

TABLES_WITH_DUPLICATES = (CUSTOMERS, SELLERS, ORDERS, ITEMS, PAYMENTS, REVIEWS)
VALIDATIONS = (
    "validate_primary_keys",
    "validate_foreign_keys",
    "validate_value_checks",
)
VIEWS = ("order_items_enriched", "order_summary", "monthly_sales", "customer_metrics")


@pytest.fixture
def odd_csv(tmp_path):
    return write_csv_exports(tmp_path / "odd", samples.make_edge_case_marketplace())


def test_rebuild_stores_every_value_and_reports_every_violation(
    spark, tmp_path, odd_csv, odd_dir
):
    warehouse = str(tmp_path / "warehouse")
    summary_df = rebuild_tables(spark, odd_csv, warehouse)

    expected = {
        **{
            t.name: run_duckdb(odd_dir, f"SELECT DISTINCT * FROM {t.name}")
            for t in TABLES_WITH_DUPLICATES
        },
        **{view: expected_query_rows(spark, view, odd_dir) for view in VIEWS},
        "products": run_sql_definition("fill_blank_category", odd_dir),
        "product_categories": [
            row[:2] for row in run_sql_definition("backfill_categories", odd_dir)
        ],
        "geolocation": run_sql_definition("assign_surrogate_key", odd_dir),
    }
    session = spark.newSession()
    attach_warehouse(session, warehouse)
    for name, rows in expected.items():
        assert_same_rows(session.table(name), rows)
    row_counts = [
        ("view" if n in VIEWS else "table", n, len(rows))
        for n, rows in expected.items()
    ]
    violations = [
        ("constraint", *row)
        for v in VALIDATIONS
        for row in run_sql_definition(v, odd_dir)
    ]
    assert_same_rows(summary_df, row_counts + violations)
    for name in ("headline_kpis", "delivery_by_distance"):
        assert_same_rows(
            QUERIES[name](spark, warehouse), run_sql_definition(name, odd_dir)
        )


def test_single_month_slice_prunes_order_partitions(spark, tmp_path, example_dir):
    warehouse = str(tmp_path / "warehouse")
    march = [Slice("march", "2020-03", "2020-03")]
    rebuild_tables(
        spark, write_csv_exports(tmp_path / "csv", samples.five_orders()), warehouse
    )
    cohorts_df = QUERIES["slice_cohort_matrix"](spark, warehouse, march)
    assert collect_rows(cohorts_df, "cohort_month", "m2") == [("2020-01", 1)]

    # Corrupt the other months' partitions so that reading any of them would fail.
    other_files = list(
        tmp_path.glob("warehouse/*/market_orders.parquet/*=2020-0[14]-01/*.parquet")
    )
    assert (
        all(file.write_text("not Parquet") for file in other_files)
        and len(other_files) >= 2
    )
    for name in ("slice_orders", "slice_items", "slice_kpis"):
        expected_df = QUERIES[name](spark, example_dir, march)
        assert_same_rows(QUERIES[name](spark, warehouse, march), expected_df)


def test_warehouse_checks_count_stored_rows(spark, tmp_path):
    csv_dir = write_csv_exports(
        tmp_path / "csv", {ORDERS: [("a",), ("a",), ("b", "c"), ("b",)]}
    )
    summary_df = rebuild_tables(
        spark, csv_dir, warehouse := str(tmp_path / "warehouse")
    )

    assert ("constraint", "pk_orders", 4) in collect_rows(summary_df)
    assert collect_rows(QUERIES["duplicate_keys"](spark, warehouse)) == [
        ("orders.order_id", 1)
    ]


def test_rebuild_deduplicates_only_tables_with_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    plans, original_write = {}, Release.write

    def capture_plan_and_write(release, dataset, df, *layout):
        if dataset in (ITEMS.name, PAYMENTS.name):
            plans[dataset] = final_plan(df)
        return original_write(release, dataset, df, *layout)

    monkeypatch.setattr(Release, "write", capture_plan_and_write)
    tables = samples.five_orders()
    csv_dir = write_csv_exports(
        tmp_path / "csv", tables | {PAYMENTS: tables[PAYMENTS] * 2}
    )
    summary_rows = collect_rows(
        rebuild_tables(spark, csv_dir, str(tmp_path / "warehouse"))
    )

    assert "Exchange" in plans[PAYMENTS.name] and "Exchange" not in plans[ITEMS.name]
    assert all(
        ("table", table.name, len(tables[table])) in summary_rows
        for table in (ITEMS, PAYMENTS)
    )


def test_materialized_views_avoid_joins_in_reports(spark, tmp_path, odd_csv, odd_dir):
    warehouse = str(tmp_path / "warehouse")
    rebuild_tables(spark, odd_csv, warehouse, store_views=True)

    for name in (*VIEWS, "top_sellers"):
        result_df = QUERIES[name](spark, warehouse)
        assert_same_rows(result_df, expected_query_rows(spark, name, odd_dir))
        assert "Join" not in final_plan(result_df)
    june_df = spark.sql("SELECT * FROM order_summary WHERE order_month = '2024-06-01'")
    assert "PartitionFilters: [isnotnull(order_month" in final_plan(june_df)

    market = Marketplace.read(spark, warehouse)
    assert views.order_summary(
        market.replacing({ORDERS: market[ORDERS].limit(0)})
    ).isEmpty()


def test_database_exposes_latest_warehouse_to_other_sessions(
    spark, tmp_path, example_dir
):
    warehouse = str(tmp_path / "warehouse")
    other_session = spark.newSession()
    rebuild_tables(
        spark, write_csv_exports(tmp_path / "none", {}), warehouse, database="shop"
    )
    assert other_session.table("shop.order_summary").isEmpty()

    csv_dir = write_csv_exports(tmp_path / "five", samples.five_orders())
    rebuild_tables(spark, csv_dir, warehouse, database="shop")
    assert len(other_session.catalog.listTables("shop")) == 13
    for view in VIEWS:
        assert_same_rows(
            other_session.table(f"shop.{view}"),
            expected_query_rows(spark, view, example_dir),
        )


def test_failed_rebuild_preserves_data_and_next_rebuild_replaces_it(
    spark, tmp_path, odd_csv
):
    warehouse = str(tmp_path / "warehouse")
    valid_tables = samples.five_orders()
    valid_tables[ORDERS].append(("undated", "c1", "created"))
    rebuild_tables(
        spark,
        write_csv_exports(tmp_path / "valid", valid_tables),
        warehouse,
        strict=True,
    )

    with pytest.raises(constraints.ConstraintViolation, match="pk_orders"):
        rebuild_tables(spark, odd_csv, warehouse, strict=True)
    assert len(list((tmp_path / "warehouse").glob("*-full"))) == 1
    # Write a deliberately malformed CSV record.
    (tmp_path / "odd" / "other.csv").write_text("a,b,c,d\ns1,not a number,city,SP\n")
    with pytest.raises(Exception, match="bad CSV data"):
        rebuild_tables(spark, odd_csv, warehouse, file_names={"sellers": "other.csv"})
    assert Marketplace.read(spark, warehouse)[ORDERS].count() == 6

    rebuild_tables(
        spark, write_csv_exports(tmp_path / "one", {ORDERS: [("only",)]}), warehouse
    )
    assert collect_rows(spark.sql("SELECT order_id FROM market_orders")) == [("only",)]


@pytest.mark.parametrize(
    "name",
    [*VALIDATIONS, "validate_state_codes", "validate_domains", "validate_ranges"],
)
def test_strict_validation_reports_all_violations_except_date_checks(
    spark, odd_dir, name
):
    with pytest.raises(constraints.ConstraintViolation) as exc_info:
        QUERIES[name](spark, odd_dir, strict=True)

    expected = {
        rule: row_count
        for rule, row_count in run_sql_definition(name, odd_dir)
        if row_count
    }
    expected.pop("chk_orders_basic_dates", None)
    assert exc_info.value.violations == expected


def test_quarantine_preserves_all_rows_and_leaves_valid_tables(
    spark, tmp_path, odd_dir
):
    market = Marketplace.read(spark, odd_dir)
    quarantine_invalid_rows(spark, market, str(tmp_path))
    valid_market = exclude_quarantined(spark, market, str(tmp_path))

    release = Releases(spark, str(tmp_path)).current()
    for table in TABLES_WITH_DUPLICATES:
        quarantined_df = release.read(f"{table.name}_quarantined").drop("reason")
        assert_same_rows(valid_market[table].union(quarantined_df), market[table])
    constraints.validate_foreign_keys(valid_market, strict=True)
    constraints.validate_value_checks(valid_market, strict=True)
