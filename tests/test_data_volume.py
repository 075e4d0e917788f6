"""Tests for the shuffle volume and storage size of jobs. All IDs and comments are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import Marketplace
from marketlens.dashboard import extracts
from marketlens.jobs.quarantine import quarantine_invalid_rows
from marketlens.jobs.rebuild import rebuild_tables
from marketlens.jobs.report_suite import run_reports
from marketlens.operators.copies import split_by_key
from marketlens.sources import schemas
from marketlens.sources.csv_files import read_csv, write_csv
from marketlens.sources.releases import Releases
from marketlens.sources.scratch import staging
from tests import support
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
    write_tables,
)

ROWS, LONG_TEXT = 500, 2000
# Size of one long-text column. All other columns are negligible by comparison.
COLUMN_BYTES = ROWS * LONG_TEXT


def long_text(seed):
    return random.Random(seed).randbytes(LONG_TEXT // 2).hex()


def make_marketplace(order=str, seller=str, comment=str):
    """Build tables with one item, payment and review per order, duplicating each table's first row."""
    timestamp = datetime(2024, 3, 1)
    amount = Decimal(1)
    ids = range(ROWS)
    tables = {
        schemas.CUSTOMERS: [(f"c{n}", f"u{n}", 1, "town", "KA") for n in ids],
        schemas.SELLERS: [(seller(n), 1, "town", "KA") for n in ids],
        schemas.PRODUCTS: [(f"p{n}", "tea") for n in ids],
        schemas.CATEGORIES: [("tea", "tea")],
        schemas.ORDERS: [
            (order(n), f"c{n}", "shipped" if n else "canceled", timestamp) for n in ids
        ],
        schemas.ITEMS: [
            (order(n), 1, f"p{n}", seller(n), timestamp, amount, amount) for n in ids
        ],
        schemas.PAYMENTS: [(order(n), 1, "voucher", 1, amount) for n in ids],
        schemas.REVIEWS: [(f"r{n}", order(n), 5, None, comment(n)) for n in ids],
    }
    return {table: rows + rows[:1] for table, rows in tables.items()}


def measure_shuffle(spark, action):
    """Run an action and return its rows and shuffle write size as a multiple of COLUMN_BYTES."""

    def get_total_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return (
        collect_rows(action()),
        (get_total_shuffle_bytes() - bytes_before) / COLUMN_BYTES,
    )


@pytest.mark.parametrize("max_keys", [0, 10])
def test_repeated_and_null_keys_are_duplicate_candidates(spark, max_keys):
    unique_rows = [("a", 1), ("a", 2)]
    candidate_rows = [("b", 1), ("b", 1), ("c", None), (None, None)]
    df = make_df(spark, "id string, part int", unique_rows + candidate_rows)
    with staging(spark) as staging_area:
        unique_df, candidates_df = split_by_key(
            df, ["id", "part"], staging_area, max_keys
        )
        assert_same_rows(unique_df, unique_rows if max_keys else [])
        assert_same_rows(
            candidates_df, candidate_rows if max_keys else unique_rows + candidate_rows
        )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    table = schemas.SELLERS
    market = Marketplace.of(
        {table: make_df(spark, table.schema, [("a",), ("a",), ("b",), ("cc",)])}
    )
    with staging(spark) as staging_area:
        sellers_df = market.without_copies(staging_area, table)[table]
        assert_same_rows(sellers_df.select("seller_id"), [("a",), ("b",), ("cc",)])


def test_item_deduplication_shares_shuffle_with_product_join(spark, tmp_path):
    tables = make_marketplace(seller=long_text)
    tables[schemas.PRODUCTS] += [(long_text(n), "tea") for n in range(100)]
    market = Marketplace.read(spark, write_tables(tmp_path, tables))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        items, shuffle_ratio = measure_shuffle(
            spark, lambda: extracts.categorised_items(market)
        )
    assert len(items) == ROWS and 0 < shuffle_ratio < 2


def test_stored_ids_are_compressed(spark, tmp_path):
    with Releases(spark, str(tmp_path)).publish() as release:
        release.write(
            "ids", make_df(spark, "id string", [(long_text(n),) for n in range(ROWS)])
        )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
        < 0.7 * COLUMN_BYTES
    )


def test_gzipped_csv_round_trip(spark, tmp_path):
    df = make_df(
        spark, "id int, note string", [(1, None), (2, ""), (3, ' é,"two"\r\nlines ')]
    )
    write_csv(df, path := str(tmp_path / "set"), compressed=True)
    assert {file.suffix for file in tmp_path.glob("set/part-*")} == {".gz"}
    assert_same_rows(read_csv(spark, path, df.schema), df)


def test_rebuild_shuffles_only_duplicate_candidates(spark, tmp_path):
    csv_dir = support.write_csv_exports(
        tmp_path / "csv", make_marketplace(comment=long_text)
    )
    output_dir = str(tmp_path / "warehouse")
    summary, shuffle_ratio = measure_shuffle(
        spark, lambda: rebuild_tables(spark, csv_dir, output_dir)
    )
    assert {
        ("table", "order_reviews", ROWS),
        ("constraint", "pk_order_reviews", 2),
    } <= set(summary)
    assert 0 < shuffle_ratio < 0.7


def test_quarantine_shuffles_keys_instead_of_full_rows(spark, tmp_path):
    tables = make_marketplace(comment=long_text)
    tables[schemas.REVIEWS] += [("stray", "no such order", 5)] * 2
    market = Marketplace.read(spark, write_tables(tmp_path / "tables", tables))
    output_dir = str(tmp_path / "screened")
    rows, shuffle_ratio = measure_shuffle(
        spark, lambda: quarantine_invalid_rows(spark, market, output_dir)
    )
    assert rows == [("order_reviews", "no such order", "stray", "missing_parent")]
    assert 0 < shuffle_ratio < 0.5


def test_sold_items_are_filtered_without_shuffling_by_order_id(spark, tmp_path):
    tables = make_marketplace(seller=long_text)
    tables[schemas.ORDERS] += [(long_text(n), "c1", "shipped") for n in range(100)]
    tables[schemas.ITEMS] += [("no such order", 1), (None, 1)]
    market = Marketplace.read(spark, write_tables(tmp_path, tables))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        items, shuffle_ratio = measure_shuffle(
            spark, lambda: extracts.extract_items(market)
        )
    assert len(items) == ROWS - 1 and 0 < shuffle_ratio < 2
