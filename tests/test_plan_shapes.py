"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from marketlens import Marketplace, Slice
from marketlens.catalog import QUERIES
from marketlens.operators.joins import join_parent
from marketlens.plans import sales, views
from marketlens.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from tests.support import assert_same_rows, final_plan, settings, expected_query_rows

# Scale down size thresholds so test tables behave like tables too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ROWS = 60_000


def skewed_key(seed):
    """Return a key column that is '0' for about a third of the rows."""
    return (
        F.when(F.hash("id", F.lit(seed)) % 3 == 0, 0)
        .otherwise(F.col("id"))
        .cast("string")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_key_is_split_across_partitions(spark, how):
    child_df = spark.range(0, ROWS, numPartitions=16).select(
        skewed_key(1).alias("key"), F.rand(1)
    )
    parent_df = (
        spark.range(ROWS).select(F.col("id").cast("string").alias("key")).distinct()
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_parent(child_df, parent_df, "key", how)
        partition_ids = joined_df.withColumn("task", F.spark_partition_id()).toPandas()[
            "task"
        ]

    assert len(partition_ids) == ROWS
    assert partition_ids.value_counts().max() < ROWS / 10


def test_all_large_joins_in_item_view_use_skew_optimization(spark):
    def make_table_df(table, **overrides):
        columns = {name: F.sha1(F.col("id").cast("string")) for name in table.columns}
        columns |= dict.fromkeys(table.key, F.col("id")) | overrides
        typed_columns = {
            field.name: columns[field.name].try_cast(field.dataType)
            for field in table.schema
        }
        return (
            spark.range(0, ROWS, numPartitions=16).withColumns(typed_columns).drop("id")
        )

    tables = {table: make_table_df(table) for table in (CUSTOMERS, SELLERS, CATEGORIES)}
    tables[PRODUCTS] = make_table_df(PRODUCTS, product_category_name=skewed_key(1))
    tables[ORDERS] = make_table_df(ORDERS, customer_id=skewed_key(2))
    tables[ITEMS] = make_table_df(
        ITEMS,
        order_id=skewed_key(3),
        product_id=skewed_key(4),
        seller_id=skewed_key(5),
        price=F.hash("id"),
    )
    with settings(spark, LARGE_DATA_CONF):
        items_df = views.order_items_enriched(Marketplace.of(tables))
        plan = final_plan(sales.category_revenue(items_df))

    assert re.findall(r"Join(\(skew=true\))? \[", plan) == ["(skew=true)"] * 5


@pytest.mark.parametrize(
    ("name", "needless"),
    [
        (
            "monthly_sales",
            ["review_score", "payment_value", "product_id", "customer_city"],
        ),
        (
            "cohort_retention",
            ["review_score", "payment_value", "order_item_id", "customer_state"],
        ),
        ("slice_top_categories", ["review_score", "freight_value", "seller_id"]),
        ("extract_payments", ["review_score", "price", "product_category_name"]),
    ],
)
def test_unused_tables_and_columns_are_pruned(spark, tiny_dir, name, needless):
    plan = final_plan(QUERIES[name](spark, tiny_dir))
    assert [column for column in needless if f"{column}#" in plan] == []


def test_order_summary_shuffles_each_table_by_order_id_once(spark, tiny_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(QUERIES["order_summary"](spark, tiny_dir))
    # One shuffle each for orders, items, payments and reviews.
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+, \d+\)", plan)) == 4


@pytest.mark.parametrize(
    "name",
    [
        "slice_cohort_matrix",
        "slice_payment_mix",
        "load_csv_by_header",
        "canonical_city_names",
    ],
)
def test_results_match_with_broadcast_disabled_and_skew_splitting(spark, odd_dir, name):
    skew_split_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    expected = expected_query_rows(spark, name, odd_dir)
    with settings(spark, LARGE_DATA_CONF | skew_split_conf):
        assert_same_rows(QUERIES[name](spark, odd_dir), expected)


@pytest.mark.parametrize("name", ["slice_kpis", "slice_cohort_matrix"])
def test_all_slices_share_single_items_scan(spark, tiny_dir, name):
    plan = final_plan(QUERIES[name](spark, tiny_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*order_item_id", plan)) == 1


@pytest.mark.parametrize(
    ("name", "node"),
    [
        ("top_customers", "TakeOrderedAndProject"),
        ("top_sellers", "TakeOrderedAndProject"),
        ("slice_top_sellers", r"WindowGroupLimit .*Partial"),
        ("category_revenue", r"PushedFilters: \[Or\(IsNull\(order_status"),
        ("monthly_sales", r"PushedFilters: \[Or\(IsNull\(order_status"),
        ("load_csv_typed", r"PushedFilters: \[[^\]]*EqualTo\(dataset"),
    ],
)
def test_filters_and_limits_are_applied_before_shuffle(spark, tiny_dir, name, node):
    assert re.search(node, final_plan(QUERIES[name](spark, tiny_dir)))


@pytest.mark.parametrize("name", ["slice_orders", "slice_items"])
def test_slice_filters_are_pushed_down_to_scans(spark, tiny_dir, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(
            QUERIES[name](spark, tiny_dir, [Slice("", "2024-03", "2024-03", "KA")])
        )
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", plan))

    assert "GreaterThanOrEqual(order_purchase_timestamp,2024-03-01" in pushed_filters
    assert "LessThan(order_purchase_timestamp,2024-04-01" in pushed_filters
    assert (
        "EqualTo(customer_state,KA)" in pushed_filters
        and "IsNull(order_status)" in pushed_filters
    )
