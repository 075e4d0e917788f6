"""Check queries against their SQL definitions on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlens.catalog import QUERIES
from marketlens.definitions import sql_definition
from tests.support import assert_same_rows, run_sql_definition, collect_rows

QUERIES_WITH_SQL = [name for name in QUERIES if sql_definition(name)]
# Queries without a SQL definition return no rows for empty input, except for these.
EMPTY_INPUT_ROW_COUNTS = {
    "ensure_unknown_category": 1,
    "lifecycle_anomalies": 1,
    "profile_tables": 52,
    "run_report_suite": 23,
}
SLOW_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "InPandas")


@pytest.fixture(scope="module")
def runs(spark, request):
    """Yield futures for the rows and physical plan of each selected test case.

    Small queries spend most of their time waiting, so they run concurrently.
    """

    def run_query(name, tables_dir):
        result_df = QUERIES[name](spark, tables_dir)
        return (
            collect_rows(result_df),
            result_df._jdf.queryExecution().sparkPlan().toString(),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_sql_definition(runs, request, name, tables):
    rows, plan = runs[name, tables].result()
    expected = run_sql_definition(name, request.getfixturevalue(tables))

    assert_same_rows(rows, expected)
    assert expected or tables == "empty_dir"
    assert not [node for node in SLOW_NODES if node in plan]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_queries_without_sql_definition_handle_empty_tables(runs, name, tables):
    assert len(runs[name, tables].result()[0]) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
