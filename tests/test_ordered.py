"""Tests comparing block-wise windows and temporal joins with native windows and brute force."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lag,
    last,
    lead,
    least,
    row_number,
    unix_micros,
    zeroifnull,
)

from corpledger.functions.time import MICROS_PER_SECOND
from corpledger.operators import ordered, temporal
from corpledger.operators.ordered import (
    order_by_time,
    agg_last_non_null,
    agg_count,
    agg_max,
    agg_min,
)
from tests.support import at, make_df, collect_sorted_rows, collect_column_values

SCHEMA = "id int, key string, time timestamp, value int"


def events(seed, num_rows=400):
    """Generate rows with a hot key, tied timestamps, nulls and blocks of one, two and many rows."""
    rng = random.Random(seed)
    return [
        (
            n,
            rng.choice(["hot", "hot", "warm", f"cold-{n % 50}"]),
            at(rng.choice([rng.randrange(0, 200, 10), rng.randrange(900_000)])),
            rng.choice([None, None, rng.randrange(-50, 50)]),
        )
        for n in range(num_rows)
    ]


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(
        spark, SCHEMA, *events(1), (-1, None, at(0), 1), (-2, None, at(days=1), None)
    )


def make_ordering():
    return order_by_time(["key"], "time", "id")


def make_reference_window():
    return Window.partitionBy("key").orderBy("time", "id")


def test_lag_and_lead_match_native_window(rows):
    actual_df = ordered.with_lead(
        ordered.with_lag(rows, make_ordering(), a="value"), make_ordering(), b="id"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        rows.select(
            "*",
            lag("value").over(make_reference_window()),
            lead("id").over(make_reference_window()),
        )
    )


def test_running_aggregates_match_native_window(rows):
    actual_df = ordered.with_running_aggregates(
        rows,
        make_ordering(),
        a=agg_count(),
        b=ordered.agg_sum("value"),
        c=agg_max("value", include_current=False),
        d=agg_last_non_null("value"),
    )
    expected_df = rows.select(
        "*",
        row_number().over(make_reference_window()),
        zeroifnull(F.sum("value").over(make_reference_window())),
        F.max("value").over(
            make_reference_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        last("value", ignorenulls=True).over(make_reference_window()),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("partitions", [1, 100])
def test_running_aggregates_are_independent_of_partition_count(
    rows, settings, partitions
):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    descending = ordered.Ordering(["key"], ["value", "id"]).reversed()
    window = Window.partitionBy("key").orderBy(desc("value"), desc("id"))
    actual_df = ordered.with_running_aggregates(
        rows, descending, a=agg_count(), b=agg_last_non_null("value")
    )
    expected_df = rows.select(
        "*", row_number().over(window), last("value", True).over(window)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_running_count_without_keys_handles_duplicates_and_empty_input(rows):
    def collect_running_counts(df):
        counts_df = ordered.with_running_aggregates(
            df, order_by_time([], "time"), n=agg_count()
        )
        return collect_sorted_rows(counts_df, "n", "time")

    times = [time for (time,) in collect_sorted_rows(rows.union(rows), "time")]
    assert collect_running_counts(rows.union(rows)) == list(enumerate(times, 1))
    assert collect_running_counts(rows.limit(0)) == []


def test_group_aggregates_match_native_window(rows):
    window = Window.partitionBy("key")
    actual_df = ordered.with_group_aggregates(
        rows, ["key"], a=agg_count(), b=agg_min("value")
    )
    expected_df = rows.select("*", count("*").over(window), F.min("value").over(window))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_row_numbers_across_range_partitions(spark, rows, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ordered.with_row_number(rows, "n", ["value", "id"])
    expected = [row_id for _, row_id in collect_sorted_rows(rows, "value", "id")]
    assert collect_sorted_rows(numbered_df, "n", "id") == list(enumerate(expected, 1))


def test_exact_medians(spark):
    data = [row for row in events(2) if row[3] is not None]
    medians = ordered.exact_median(make_df(spark, SCHEMA, *data), ["key"], "value")
    assert collect_sorted_rows(medians) == [
        (key, statistics.median(row[3] for row in data if row[1] == key))
        for key in sorted({row[1] for row in data})
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    left, right = events(3), events(4)

    def find_nearest_id(key, time):
        candidates = [
            (t, n)
            for n, k, t, _ in right
            if k == key and (t >= time if forward else t <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    joined_df = temporal.as_of_join(
        make_df(spark, SCHEMA, *left),
        make_df(spark, SCHEMA, *right),
        ["key"],
        "time",
        ["time", "id"],
        forward,
    )
    actual = collect_column_values(
        joined_df.withColumn("found", col("match.id")), "id", "found"
    )
    assert actual == [find_nearest_id(key, time) for _, key, time, _ in left]


def test_rolling_sum(spark):
    data = events(5)
    result_df = temporal.with_rolling_sum(
        make_df(spark, SCHEMA, *data),
        "sum",
        ["key"],
        unix_micros("time"),
        ties=["id"],
        width=70 * MICROS_PER_SECOND,
        weight=col("id"),
    )
    for (n, key, time, _), actual in zip(
        data, collect_column_values(result_df, "id", "sum"), strict=True
    ):
        cumulative_rows = [
            (t, m) for m, k, t, _ in data if k == key and (t, m) <= (time, n)
        ]
        assert actual == sum(
            m for t, m in cumulative_rows if (time - t).total_seconds() < 70
        )


def test_overlapping_intervals(spark):
    rng = random.Random(6)
    starts = [rng.randrange(300) for _ in range(700)]
    intervals = [
        (n, n % 10 == 0, at(s), at(s + rng.randrange(-1, 5)))
        for n, s in enumerate(starts)
    ]
    intervals.append((-1, False, at(3), at(290)))
    expected = [
        tuple(sorted((a[0], b[0])))
        for a, b in itertools.combinations(intervals, 2)
        if a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    df = make_df(
        spark, "id int, key boolean, start timestamp, end timestamp", *intervals
    )
    pairs = temporal.find_overlapping_intervals(df, ["key"], "id", "start", "end")
    actual_df = pairs.select(least("id", "later_id"), greatest("id", "later_id"))
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_split_by_arrival_preserves_time_order_and_all_rows(rows):
    batches = [
        collect_sorted_rows(batch, "time")
        for batch in temporal.split_by_arrival(rows, "time", 3)
    ]
    assert all(batches) and sum(batches, []) == collect_sorted_rows(rows, "time")
