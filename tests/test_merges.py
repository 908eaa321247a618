"""Tests that incremental merges give the same result regardless of batching, order or replays."""

import pytest

from corpledger.jobs.merges import CurrentProfiles, StatusPeriods
from corpledger.operators.history import latest_profiles
from tests.support import at, profile, raw, collect_sorted_rows

SNAPSHOTS = [{"company_number": company, "fetched_at": at(10)} for company in "abc"]
OBSERVATIONS = [
    ("a", 20, "liquidation"),
    ("a", 30, "active"),
    ("b", 10, None),
    ("c", 5, "x"),
    ("d", 1, "x"),
]
FETCHES = [
    {
        "company_number": company,
        "response_id": n,
        "sent_at": at(time),
        "body": profile(status),
    }
    for n, (company, time, status) in enumerate(OBSERVATIONS)
]
BATCH_SPLITS = [[FETCHES], [FETCHES[1:3], FETCHES[:1] + FETCHES[3:], FETCHES[:2]]]


@pytest.mark.parametrize("batches", BATCH_SPLITS)
def test_current_profiles(spark, tmp_path, batches):
    for batch in batches:
        table = CurrentProfiles(spark, str(tmp_path))
        table.start_from(latest_profiles(raw(spark, "profile_snapshots", *SNAPSHOTS)))
        table.merge(raw(spark, "responses", *batch))
    assert collect_sorted_rows(
        table.read(), "company_number", "company_status", "last_seen_at", "action"
    ) == [
        ("a", "active", at(30), "confirmed"),
        ("b", None, at(10), "updated"),
        ("c", "active", at(10), "untouched"),
        ("d", "x", at(1), "inserted"),
    ]


@pytest.mark.parametrize("batches", BATCH_SPLITS)
def test_status_periods(spark, tmp_path, batches):
    for batch in batches:
        table = StatusPeriods(spark, str(tmp_path))
        table.start_from(raw(spark, "profile_snapshots", *SNAPSHOTS))
        table.merge(raw(spark, "responses", *batch))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, "active", at(10), at(20), at(10)),
        ("a", 2, "liquidation", at(20), at(30), at(20)),
        ("a", 3, "active", at(30), None, at(30)),
        ("b", 1, "active", at(10), at(10), at(10)),
        ("b", 2, None, at(10), None, at(10)),
        ("c", 1, "x", at(5), at(10), at(5)),
        ("c", 2, "active", at(10), None, at(10)),
        ("d", 1, "x", at(1), None, at(1)),
    ]
