"""Tests for filtering a large table by the keys in a batch."""

import pytest

from corpledger.operators.grouping import KeyFilter
from corpledger.session import MAX_IN_FILTER_KEYS
from tests.support import make_df, collect_sorted_rows

N_COMPANIES = 400_000


@pytest.fixture(scope="module")
def sorted_table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("companies") / "table")
    numbers = spark.range(N_COMPANIES, numPartitions=2).selectExpr(
        "lpad(id, 8, '0') AS number"
    )
    numbers.write.option("parquet.page.row.count.limit", 100).parquet(path)
    return spark.read.parquet(path)


def make_evenly_spaced_keys(count):
    return [
        (f"{index * (N_COMPANIES - 1) // (count - 1):08}",) for index in range(count)
    ]


@pytest.mark.parametrize("count", [2, 110, MAX_IN_FILTER_KEYS])
def test_sparse_keys_skip_parquet_pages_in_sorted_table(spark, sorted_table, count):
    key_filter = KeyFilter(
        make_df(spark, "number string", *make_evenly_spaced_keys(count)), ["number"]
    )
    filtered = sorted_table.filter(key_filter.in_range)
    assert sorted(map(tuple, filtered.collect())) == make_evenly_spaced_keys(count)
    scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 200 * count


@pytest.mark.parametrize("count", [MAX_IN_FILTER_KEYS + 1, 3 * MAX_IN_FILTER_KEYS])
def test_matches_all_keys_when_in_filter_limit_is_exceeded(spark, sorted_table, count):
    key_filter = KeyFilter(
        make_df(spark, "number string", *make_evenly_spaced_keys(count)), ["number"]
    )
    assert collect_sorted_rows(key_filter(sorted_table)) == make_evenly_spaced_keys(
        count
    )


@pytest.mark.parametrize("wanted", ["true", "n IN (1, 2, 4)", "n IN (2, 5)", "n > 5"])
def test_matches_null_and_invalid_utf8_keys(spark, wanted):
    # The synthetic 0xFF byte is deliberately invalid UTF-8.
    values = "(1, 'a'), (2, NULL), (3, CAST(X'61FF' AS STRING)), (4, 'z'), (5, NULL)"
    table = spark.sql(f"SELECT * FROM VALUES {values} AS keys(n, number)")
    batch = table.filter(wanted)
    assert collect_sorted_rows(
        KeyFilter(batch, ["number", "n"])(table), "n"
    ) == collect_sorted_rows(batch, "n")
