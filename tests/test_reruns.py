"""Tests that rerunning a query with the same output directory is idempotent."""

import pytest

from corpledger.plans.catalog import discover_queries
from tests.support import data_dir, collect_sorted_rows


@pytest.mark.parametrize(
    "name",
    [
        "backfill_payload_hashes",
        "warehouse_build",
        "merge_current_profiles",
        "stream_feed_volume",
    ],
)
def test_rerun_is_idempotent(spark, tmp_path, name):
    query = discover_queries()[name]
    input_dir = data_dir("sf0.001")
    first_result = collect_sorted_rows(query(spark, input_dir, str(tmp_path)))
    assert (
        first_result
        and collect_sorted_rows(query(spark, input_dir, str(tmp_path))) == first_result
    )
