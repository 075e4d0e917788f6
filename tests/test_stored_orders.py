"""Tests for order history updates with late, replayed or interrupted batches."""

import pytest

from marketlens import Marketplace
from marketlens.jobs import queries
from marketlens.jobs.order_history import OrderHistory
from marketlens.sources.schemas import CUSTOMERS, ITEMS, ORDER_UPDATES, ORDERS
from tests import samples
from tests.samples import at
from tests.support import (
    collect_as_strings,
    assert_same_rows,
    run_sql_definition,
    make_df,
    collect_rows,
    stopped,
)

pytestmark = pytest.mark.usefixtures("large_tables")


def make_feed_df(spark, *rows):
    """Build a feed from ``(update_id, order_id, customer_id, status, purchase time)`` tuples."""
    timestamped_rows = [
        (update_id, at("05-01"), at("05-01"), *order) for update_id, *order in rows
    ]
    return make_df(spark, ORDER_UPDATES.schema, timestamped_rows)


def test_history_is_unaffected_by_batching_failures_and_replays(
    spark, tmp_path, odd_dir
):
    updates = samples.make_edge_case_marketplace()[ORDER_UPDATES]
    first_df, second_df = (
        make_df(spark, ORDER_UPDATES.schema, updates[offset::2]) for offset in (0, 1)
    )
    history = OrderHistory(spark, str(tmp_path), max_batches=3)
    history.initialise(Marketplace.read(spark, odd_dir)[ORDERS])

    with stopped("before"):
        history.apply(first_df)
    history.apply(second_df)
    for batch_df in (first_df, second_df):
        history.apply(batch_df)
        assert_same_rows(
            history.read(), run_sql_definition("order_version_history", odd_dir)
        )


def test_late_update_can_turn_a_no_op_update_into_a_new_version(spark, tmp_path):
    def make_update(update_id, day, order_id, status):
        return (update_id, at(day), at("12-01"), order_id, None, status)

    history = OrderHistory(spark, str(tmp_path))
    history.initialise(make_df(spark, ORDERS.schema, [("a", None, "open")]))
    on_time_updates = [
        make_update(1, "03-01", "a", "open"),
        make_update(2, "03-01", "b", "open"),
    ]
    history.apply(make_df(spark, ORDER_UPDATES.schema, on_time_updates))
    assert history.read().count() == 2

    late_updates = [
        make_update(4, "02-01", "a", "held"),
        make_update(3, "02-01", "a", "outvoted"),
    ]
    history.apply(make_df(spark, ORDER_UPDATES.schema, late_updates))
    assert sorted(row[:5] + row[6:7] for row in collect_rows(history.read())) == [
        ("a", 1, None, at("02-01"), False, "open"),
        ("a", 2, at("02-01"), at("03-01"), False, "held"),
        ("a", 3, at("03-01"), None, True, "open"),
        ("b", 1, at("03-01"), None, True, "open"),
    ]
    assert collect_as_strings(
        history.as_of(at("02-01")), "order_id", "order_status"
    ) == ["a held"]
