"""Tests comparing approximate usage metrics with exact values."""

import math
import random
from datetime import timedelta

import pytest

from corpledger.operators import usage
from tests.support import at, raw, collect_sorted_rows


def test_rolling_coverage_is_within_tolerance_and_zero_for_empty_windows(spark):
    rng = random.Random(10)
    served = [
        (day, str(rng.randrange(30_000))) for day in (0, 1, 6, 7) for _ in range(6000)
    ]
    served += [(45, ""), (45, "")]
    responses = [
        {"sent_at": at(days=day), "company_number": number} for day, number in served
    ]
    responses.append({"sent_at": at(days=-1), "http_status": 404})
    responses.append({"sent_at": at(days=46), "company_number": None})

    sketches_df = usage.build_daily_company_sketches(
        raw(spark, "responses", *responses)
    )
    rows = collect_sorted_rows(usage.estimate_rolling_coverage(sketches_df))
    assert [row[0] for row in rows] == [at(days=day).date() for day in range(-1, 47)]
    for end_day, (_, *estimates) in enumerate(rows, -1):
        exact = [
            len({n for day, n in served if 0 <= end_day - day < span})
            for span in (1, 7, 30)
        ]
        assert estimates == pytest.approx(exact, rel=0.03)


@pytest.mark.parametrize("count", [1, 2, 7, 101, 30_000])
def test_latency_percentiles_are_within_rank_error_bound(spark, count):
    rng = random.Random(11)
    latencies_us = sorted(rng.sample(range(5_000_000), count))
    log = [
        {"sent_at": at(), "received_at": at() + timedelta(microseconds=m)}
        for m in latencies_us
    ]
    rng.shuffle(log)
    ignored = [
        {"http_status": None},
        {"received_at": at(-5)},
        {**log[0], "response_id": 1},
    ]

    [row] = collect_sorted_rows(
        usage.estimate_latency_percentiles(raw(spark, "responses", *log, *ignored))
    )
    assert (*row[1:3], row[6]) == ("profile", count, latencies_us[-1] / 1000)
    for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:6]):
        rank = latencies_us.index(round(estimate * 1000)) + 1
        assert abs(rank - math.ceil(quantile * count)) <= math.ceil(0.001 * count)
