"""Tests against hand-calculated results for a five-order dataset, including row order."""

from datetime import date
from decimal import Decimal

import pytest

from marketlens import Marketplace, Slice
from marketlens.catalog import QUERIES
from marketlens.dashboard.facts import TableFacts
from marketlens.dashboard.slices import slice_items
from marketlens.plans import cleaning
from marketlens.sources.schemas import CATEGORIES, CUSTOMERS, PRODUCTS
from tests.support import (
    collect_as_strings,
    assert_same_rows,
    collect_rows,
    write_tables,
)


@pytest.fixture
def run(spark, example_dir):
    return lambda name, *args: QUERIES[name](spark, example_dir, *args)


def test_cleaning_adds_unknown_and_missing_categories_idempotently(spark, example_dir):
    market = Marketplace.read(spark, example_dir)
    backfilled_df = cleaning.backfill_categories(market[CATEGORIES], market[PRODUCTS])
    products_df = cleaning.fill_blank_category(market[PRODUCTS])

    assert sorted(collect_as_strings(backfilled_df.filter("added"))) == [
        "novo novo True",
        "unknown unknown True",
    ]
    assert (
        cleaning.backfill_categories(backfilled_df.drop("added"), products_df)
        .filter("added")
        .isEmpty()
    )
    assert cleaning.ensure_unknown_category(market[CATEGORIES]).count() == 3
    assert cleaning.ensure_unknown_category(backfilled_df.drop("added")).count() == 4


def test_untranslated_categories(run):
    assert collect_as_strings(run("untranslated_categories")) == [
        "audio 1",
        "novo 1",
        "unknown 1",
    ]


def test_review_id_shared_by_two_orders_does_not_violate_primary_key(run):
    assert set(collect_rows(run("validate_primary_keys", True), "violating_rows")) == {
        (0,)
    }


def test_headline_kpis_include_order_without_items(run):
    assert collect_as_strings(run("headline_kpis")) == [
        "890.01 4 222.50 3 1 0.3333 9.00 1.67"
    ]


def test_revenue_trend_fills_missing_month_and_rounds_half_up(run):
    assert collect_as_strings(run("monthly_revenue_trend")) == [
        "2020-01-01 2 850.00 425.00 None 0.00 None first_month",
        "2020-02-01 0 0.00 0.00 850.00 40.01 -850.00 decline",
        "2020-03-01 2 40.01 20.01 0.00 None 40.01 growth",
    ]


def test_cohorts_track_unique_customers_across_customer_records(run):
    assert collect_rows(run("cohort_retention")) == [
        (date(2020, 1, 1), 0, 2, 2, 1),
        (date(2020, 1, 1), 2, 2, 1, Decimal("0.5")),
        (date(2020, 3, 1), 0, 1, 1, 1),
    ]


def test_products_rank_by_units_and_then_revenue(run):
    assert (
        collect_as_strings(run("best_worst_products"), "product_id")
        == "p1 p4 p2 p3 p3 p2 p4 p1".split()
    )


def test_margin_can_be_negative(run):
    assert (
        collect_as_strings(run("category_margin"))[-1]
        == "unknown 40.01 50.00 -9.99 -0.2497"
    )


def test_payment_mix_includes_the_canceled_order(run):
    assert (
        collect_as_strings(run("payment_mix"))[0] == "credit_card 3 3 947.00 0.8917 1"
    )


def test_backlog_tracks_orders_from_purchase_to_delivery(run):
    backlog_by_day = {
        row[0]: row[1:] for row in collect_rows(run("open_order_backlog"))
    }

    assert (min(backlog_by_day), max(backlog_by_day), len(backlog_by_day)) == (
        date(2020, 1, 10),
        date(2020, 3, 20),
        71,
    )
    assert backlog_by_day[date(2020, 1, 12)] == (0, 0, 1, 0)
    assert backlog_by_day[date(2020, 1, 13)] == (0, 1, 0, 0)
    assert backlog_by_day[date(2020, 2, 10)] == (0, 0, 1, 1)
    assert backlog_by_day[date(2020, 3, 15)] == (1, 0, 3, 1)


def test_late_order_without_carrier_handover_has_unknown_cause(run):
    assert collect_as_strings(run("late_delivery_causes")) == [
        "2020-03-01 unknown 1 0.00 1.00 1.0000"
    ]


def test_repeat_customer_churns_and_reactivates(run):
    assert collect_as_strings(run("repurchase_intervals")) == ["031-090 1 1 1.0000"]
    assert collect_as_strings(run("revenue_bridge")) == [
        "2020-01-01 0.00 850.00 0.00 0.00 0.00 0.00 850.00",
        "2020-02-01 850.00 0.00 0.00 0.00 -850.00 0.00 0.00",
        "2020-03-01 0.00 0.00 40.01 0.00 0.00 0.00 40.01",
    ]


def test_product_crossing_abc_threshold_stays_in_higher_class(run):
    classes = collect_as_strings(
        run("product_abc_classes"), "cumulative_share", "product_id", "abc_class"
    )
    assert sorted(classes) == [
        "0.6741 p4 A",
        "0.8989 p1 A",
        "0.9550 p2 B",
        "1.0000 p3 C",
    ]


def test_city_name_variants_map_to_most_frequent_spelling(spark, tmp_path):
    canonical = "são joão"
    decomposed = "sa\N{COMBINING TILDE}o joão"
    variants = [canonical, decomposed, "SAO JOAO", " são\N{NO-BREAK SPACE} joão\t"]
    cities = [canonical, *variants, "são josé", " ", None]
    customers = [(f"c{number}", None, None, city) for number, city in enumerate(cities)]

    names_df = QUERIES["canonical_city_names"](
        spark, write_tables(tmp_path, {CUSTOMERS: customers})
    )
    expected = dict.fromkeys(variants, canonical) | {"são josé": "são josé"}
    assert dict(collect_rows(names_df, "city", "canonical_city")) == expected


def test_calendar_includes_month_of_canceled_order(run):
    assert collect_as_strings(run("extract_calendar"), "month") == [
        "2020-01",
        "2020-02",
        "2020-03",
        "2020-04",
    ]


def test_slice_kpis(run):
    slices = [
        Slice("all"),
        Slice("books", category="books"),
        Slice("february", "2020-02", "2020-02"),
        Slice("reversed", "2020-04", "2020-02"),
        Slice("since", month_from="2020-02"),
        Slice("until", month_to="2020-02"),
    ]
    march_kpis = (1, Decimal("40.01"), 50, 40.01, 1, 0.0, 15.5, 1.0, 1.0, 1.0, 1.0)
    assert_same_rows(
        run("slice_kpis", slices),
        [
            (
                "all",
                3,
                Decimal("890.01"),
                95,
                296.67,
                2,
                0.5,
                9.5,
                0.5,
                5 / 3,
                1.0,
                5 / 3,
            ),
            ("books", 1, 200, 20, 200.0, 1, 0.0, 3.5, 0.0, 2.0, 1.0, 3.0),
            ("february", *[0] * 11),
            ("reversed", *march_kpis),
            ("since", *march_kpis),
            ("until", 2, 850, 45, 425.0, 2, 0.0, 3.5, 0.0, 2.0, 1.0, 2.0),
        ],
    )


def test_category_slice_payments_are_not_prorated(run):
    mix_df = run("slice_payment_mix", [Slice(category="books")]).drop("slice")
    assert_same_rows(
        mix_df, [("credit_card", 250, 250 / 275), ("voucher", 25, 25 / 275)]
    )


def test_state_ranking_ignores_state_filter(run):
    states_df = run("slice_top_states", [Slice(state="RJ")])
    assert sorted(collect_as_strings(states_df, "state", "revenue")) == [
        "RJ 40.01",
        "SP 850.00",
    ]


def test_cohort_can_start_outside_the_slice(run):
    matrix_df = run("slice_cohort_matrix", [Slice(state="RJ")])
    assert collect_rows(matrix_df, "cohort_month", "cohort_size", "m0", "m2") == [
        ("2020-01", 1, 0, 1)
    ]


def test_item_filters_can_be_disabled(spark, example_dir):
    facts = TableFacts(Marketplace.read(spark, example_dir))
    slices = [Slice(state="RJ", category="books")]

    assert slice_items(facts, slices).count() == 0
    assert slice_items(facts, slices, ignore_state=True).count() == 2
    assert slice_items(facts, slices, ignore_category=True).count() == 1


def test_rejects_invalid_slices(run):
    with pytest.raises(ValueError, match="yyyy-MM"):
        Slice(month_from="2020-1")
    with pytest.raises(ValueError, match="name of its own"):
        run("slice_kpis", [Slice(), Slice(state="RJ")])
