"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import pytest

from marketlens.catalog import QUERIES
from marketlens.sources.releases import Releases
from marketlens.sources.schemas import ITEMS, ORDER_UPDATES, ORDERS, REVIEWS
from marketlens.streaming.feeds import read_feed
from marketlens.streaming.review_windows import SCORE_WINDOWS, track_review_scores
from tests import samples
from tests.support import (
    add_file,
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("large_tables")

TABLES = samples.make_edge_case_marketplace()


def split_into_files(table):
    """Split a table's rows across three files, with some rows of the first repeated in the last."""
    rows = TABLES[table]
    return rows[0::3], rows[1::3], rows[2::3] + rows[0::6]


def test_stream_fails_if_output_is_ahead_of_checkpoint(spark, tmp_path, example_dir):
    with Releases(spark, str(tmp_path)).publish("41"):
        pass
    with pytest.raises(Exception, match="batch 0 does not follow"):
        QUERIES["stream_category_revenue"](spark, example_dir, str(tmp_path))


def test_order_checks_accept_or_reject_each_row_exactly_once(spark, tmp_path, odd_dir):
    tables_dir = write_tables(tmp_path, TABLES | {ORDER_UPDATES: []})
    output_dir = str(tmp_path / "out")
    for rows in split_into_files(ORDER_UPDATES):
        add_file(tmp_path, ORDER_UPDATES, rows)
        QUERIES["stream_order_checks"](spark, tables_dir, output_dir)

    expected_flags = [
        (row[0], *row[3:]) for row in run_sql_definition("checked_updates", odd_dir)
    ]
    accepted_df, rejected_df = map(
        Releases(spark, output_dir).read_all, ("accepted", "rejected")
    )
    assert_same_rows(
        accepted_df.select("update_id"),
        [row[:1] for row in expected_flags if not any(row[1:])],
    )
    assert_same_rows(
        rejected_df.select("update_id", "bad_dates", "bad_status", "unknown_customer"),
        [row for row in expected_flags if any(row[1:])],
    )


def test_complaints_join_is_independent_of_arrival_order(spark, tmp_path, odd_dir):
    name = "stream_late_delivery_complaints"
    tables_dir = write_tables(tmp_path, {})
    for orders, reviews in zip(split_into_files(ORDERS), split_into_files(REVIEWS)):
        add_file(tmp_path, ORDERS, orders)
        add_file(tmp_path, REVIEWS, reviews)
        result_df = QUERIES[name](spark, tables_dir, str(tmp_path / "output"))

    assert_same_rows(result_df, run_sql_definition(name, odd_dir))


def test_complaints_stream_resumes_after_failure_with_original_lane_count(
    spark, tmp_path, odd_dir
):
    run_query = QUERIES["stream_late_delivery_complaints"]
    output_dir = str(tmp_path / "output")
    tables_dir = write_tables(
        tmp_path, {ORDERS: TABLES[ORDERS], REVIEWS: split_into_files(REVIEWS)[0]}
    )
    run_query(spark, tables_dir, output_dir, lanes=3)

    add_file(tmp_path, REVIEWS, TABLES[REVIEWS])
    new_file = tmp_path / f"{REVIEWS.name}.parquet" / "part-1.parquet"
    original_bytes = new_file.read_bytes()
    # Corrupt the file so that the job fails mid-batch.
    new_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_query(spark, tables_dir, output_dir)
    new_file.write_bytes(original_bytes)

    with pytest.raises(ValueError, match="started with 3 lanes"):
        run_query(spark, tables_dir, output_dir, lanes=4)
    assert_same_rows(
        run_query(spark, tables_dir, output_dir),
        run_sql_definition(run_query.__name__, odd_dir),
    )


def test_polling_stream_updates_past_windows_for_late_review(spark, tmp_path):
    def make_review(review_id, score, day):
        return (review_id, "o1", score, None, None, None, samples.at(day))

    on_time_reviews = [make_review("a", 5, "01-07"), make_review("b", 5, "12-01")]
    tables_dir = write_tables(tmp_path, {REVIEWS: on_time_reviews})
    output_dir = str(tmp_path / "output")
    query = track_review_scores(
        read_feed(spark, tables_dir, REVIEWS), output_dir, every="1 second"
    )
    try:
        query.processAllAvailable()
        add_file(
            tmp_path,
            REVIEWS,
            [make_review("c", 1, "01-01"), make_review("a", 5, "01-07")],
        )
        query.processAllAvailable()
    finally:
        query.stop()

    windows_df = Releases(spark, output_dir).current().read(SCORE_WINDOWS)
    updated_window_df = windows_df.filter("window_start = '2020-01-01'").drop(
        "window_start"
    )
    assert collect_rows(updated_window_df) == [(2, 3, 1, 0.5)]
