"""Tests that multi-shuffle operators return the same rows when shuffle output is lost mid-job."""

import pytest

from marketlens.llm import queries
from tests.support import assert_same_rows, collect_rows, settings
from tests.test_lost_executors import SHUFFLE_HEAVY_CONF, losing_shuffle_output


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.simhash_groups])
def test_recomputed_stages_return_same_rows(spark, tiny_dir, query):
    expected = collect_rows(query(spark, tiny_dir))
    with settings(spark, SHUFFLE_HEAVY_CONF), losing_shuffle_output(spark):
        assert_same_rows(query(spark, tiny_dir), expected)
