"""Boundary tests for the request log audits, at and just past each limit. Times are in seconds."""

import pytest

from corpledger import FetchPolicy
from corpledger.operators import audits
from tests.support import at, raw, collect_sorted_rows, collect_column_values


def make_quota_headers(remaining, reset):
    return {
        "X-Ratelimit-Remain": str(remaining),
        "X-Ratelimit-Reset": str(at(reset).timestamp()),
    }


@pytest.mark.parametrize(
    ("limit", "times", "breaches"),
    [
        (3, [0, 0, 0, 0], [False, False, False, True]),
        (2, [0, 0, 10], [False, False, False]),
        (2, [0, 0, 9.999999], [False, False, True]),
        (2, [0, 11, 11, 11], [False, False, False, True]),
        (1, [5, 14, 23, 33], [False, True, True, False]),
    ],
)
def test_flags_sliding_window_rate_limit_breaches(spark, limit, times, breaches):
    log = raw(spark, "responses", *({"sent_at": at(time)} for time in times))
    audited = audits.audit_rate_window(
        log, FetchPolicy(max_requests=limit, window_seconds=10)
    )
    assert collect_column_values(audited, "response_id", "breach") == breaches


@pytest.mark.parametrize(
    ("announcements", "next_time", "until", "breach"),
    [
        ([make_quota_headers(0, 100)], 100, at(100), False),
        ([make_quota_headers(1, 100)], 99, at(100), True),
        ([make_quota_headers(2, 100)], 40, None, False),
        ([make_quota_headers(0, 40)], 40, None, False),
        ([make_quota_headers(0, 100), make_quota_headers(0, 50)], 60, at(100), True),
        ([make_quota_headers(0, 900_000)], 800_000, at(900_000), True),
    ],
)
def test_flags_requests_sent_during_cooldown(
    spark, announcements, next_time, until, breach
):
    responses = [{"sent_at": at(40), "headers": headers} for headers in announcements]
    audited = audits.audit_cooldowns(
        raw(spark, "responses", *responses, {"sent_at": at(next_time)})
    )
    actual = collect_sorted_rows(audited, "response_id", "cooldown_until", "breach")
    assert actual[0][1:] == (None, False) and actual[-1][1:] == (until, breach)


@pytest.mark.parametrize(
    ("attempt", "status", "retry_after", "basis", "required"),
    [
        (1, 429, "5", "retry_after", 5),
        (1, 503, "120", "retry_after", 120),
        (1, None, "5", "backoff", 1),
        (3, 500, "tomorrow", "backoff", 4),
        (7, 500, None, "backoff", 30),
    ],
)
def test_flags_retries_sent_too_early(
    spark, attempt, status, retry_after, basis, required
):
    failure = {
        "attempt": attempt,
        "http_status": status,
        "headers": {"Retry-After": retry_after},
    }
    log = []
    for request_id, wait in (("hasty", required - 0.000001), ("patient", required)):
        log.append({**failure, "request_id": request_id, "sent_at": at(0)})
        log.append(
            {"request_id": request_id, "attempt": attempt + 1, "sent_at": at(wait)}
        )
    audited = audits.audit_retry_waits(raw(spark, "responses", *log))
    assert collect_sorted_rows(
        audited, "request_id", "basis", "required_seconds", "too_early"
    ) == [
        ("hasty", basis, required, True),
        ("patient", basis, required, False),
    ]


def test_shared_credential_audit_ignores_adjacent_runs(spark):
    times = {"a": [0, 5, 10], "b": [10, 20], "c": [5, 7, 12]}
    log = [{"run_id": run, "sent_at": at(time)} for run in times for time in times[run]]
    assert collect_sorted_rows(
        audits.audit_shared_credentials(raw(spark, "responses", *log))
    ) == [
        ("label", "a", "c", at(5), at(10), 4),
        ("label", "b", "c", at(10), at(12), 2),
    ]


def test_quota_window_includes_start_and_excludes_end(spark):
    log = [
        {"sent_at": at(time), "headers": make_quota_headers(590, 300)}
        for time in (-1, 0, 299.999999, 300)
    ]
    audited = audits.audit_unlogged_usage(raw(spark, "responses", *log))
    assert collect_sorted_rows(audited) == [("label", at(300), 10, 2, 8)]


def test_outage_episode_spans_midnight_and_five_minute_gaps(spark):
    log = [
        {
            "sent_at": at(minutes=minute),
            "http_status": status,
            "run_id": f"run-{minute}",
        }
        for minute in (-2, 3, 9)
        for status in (500, 503, None, 200, 429, 404)
    ]
    assert collect_sorted_rows(
        audits.find_outage_episodes(raw(spark, "responses", *log))
    ) == [
        (at(minutes=-2), at(minutes=4), 2, 12, 6, 2),
        (at(minutes=9), at(minutes=10), 1, 6, 3, 1),
    ]
