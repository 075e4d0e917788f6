"""Check approximate queries against error bounds and the seller model against a Python reference."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from marketlens import Marketplace
from marketlens.catalog import QUERIES
from marketlens.insights.estimates import QUANTILES, best_selling_products
from marketlens.sources.schemas import ITEMS, ORDERS
from tests.support import assert_same_rows, run_sql_definition, collect_rows

REALISTIC_AND_EDGE_CASES = pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])


@pytest.fixture
def tables_dir(request, tables):
    return request.getfixturevalue(tables)


@REALISTIC_AND_EDGE_CASES
def test_approx_distinct_customers_within_five_percent_for_all_ranges(
    spark, tables_dir
):
    customers_by_group = defaultdict(list)
    for _, _, month, state, customer_id, *_ in run_sql_definition(
        "extract_orders", tables_dir
    ):
        customers_by_group[state, month].append(customer_id)
        customers_by_group[None, month].append(customer_id)
    months = sorted({month for _, month in customers_by_group})
    exact_counts = {}
    for state in {state for state, _ in customers_by_group}:
        for start, end in combinations_with_replacement(months, 2):
            customers = [
                c
                for m in months
                if start <= m <= end
                for c in customers_by_group.get((state, m), ())
            ]
            if customers:
                exact_counts[state, start, end] = len(customers), len(set(customers))

    rows = collect_rows(QUERIES["approx_distinct_customers"](spark, tables_dir))
    assert_same_rows(
        [row[:4] for row in rows], [(*key, n) for key, (n, _) in exact_counts.items()]
    )
    for *key, _, estimate in rows:
        assert (
            1 <= estimate == pytest.approx(exact_counts[tuple(key)][1], rel=0.05, abs=2)
        )


@REALISTIC_AND_EDGE_CASES
def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, tables_dir
):
    deliveries = run_sql_definition("delivery_times", tables_dir)
    days_by_state = defaultdict(list)
    for state, days in sorted(deliveries, key=lambda row: row[1]):
        days_by_state[state].append(days)
        days_by_state[None].append(days)

    rows = QUERIES["approx_delivery_percentiles"](spark, tables_dir).collect()
    assert {row.state: row.orders for row in rows} == {
        key: len(v) for key, v in days_by_state.items()
    }
    for row in rows:
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(days_by_state[row.state], row[name] - 1e-13) + 1
            max_rank = bisect_right(days_by_state[row.state], row[name] + 1e-13)
            tolerance = 0.001 * row.orders + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.orders <= max_rank + tolerance


def assert_heavy_hitters(rows, exact_units):
    total = sum(exact_units.values())
    estimates = {product: estimate for product, estimate, _ in rows}
    assert {row[2] for row in rows} == {total} and len(estimates) == len(rows)
    assert {
        product for product, count in exact_units.items() if count >= 0.001 * total
    } <= estimates.keys()
    for product, estimate in estimates.items():
        assert exact_units[product] >= 0.0008 * total
        assert abs(estimate - exact_units[product]) <= 0.0002 * total


@REALISTIC_AND_EDGE_CASES
def test_best_selling_products_within_error_bounds(spark, tables_dir):
    rows = collect_rows(QUERIES["approx_best_selling_products"](spark, tables_dir))
    assert_heavy_hitters(
        rows, dict(run_sql_definition("units_per_product", tables_dir))
    )


def test_best_selling_products_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    product_id = F.when(row_id % 1000 < 50, row_id % 1000).when(
        row_id % 1300 < 50, -1 - row_id % 1300
    )
    items_df = spark.range(0, 400_000, numPartitions=5).select(
        row_id.alias("order_id"),
        product_id.otherwise(row_id + 50).cast("string").alias("product_id"),
    )
    orders_df = items_df.select("order_id", F.lit("delivered").alias("order_status"))
    market = Marketplace.of({ITEMS: items_df, ORDERS: orders_df}, distinct=[ITEMS])

    exact_units = Counter(items_df.toPandas()["product_id"])
    assert_heavy_hitters(collect_rows(best_selling_products(market)), exact_units)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_adjusted_seller_scores_match_python_reference(spark, tables_dir):
    observations = run_sql_definition("scored_offers", tables_dir)
    global_mean = fmean(row[2] for row in observations)
    effects = [defaultdict(float), defaultdict(float)]
    for factor in [0, 1] * 10:
        residuals = defaultdict(list)
        for row in observations:
            residuals[row[factor]].append(
                row[2] - global_mean - effects[1 - factor][row[1 - factor]]
            )
        effects[factor] = {
            key: sum(values) / (len(values) + 10) for key, values in residuals.items()
        }
    seller_scores = defaultdict(list)
    for seller, _, score in observations:
        seller_scores[seller].append(score)

    assert_same_rows(
        QUERIES["adjusted_seller_scores"](spark, tables_dir),
        [
            (key, len(scores), fmean(scores), global_mean + effects[0][key])
            for key, scores in seller_scores.items()
        ],
    )
