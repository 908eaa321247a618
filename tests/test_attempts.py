"""Tests for response classification, header parsing and retry resolution in the request log."""

import pytest

from corpledger import FetchPolicy
from corpledger.operators.attempts import (
    classify_responses,
    resolve_attempts,
    with_throttle_columns,
)
from tests.support import raw, collect_sorted_rows


def test_classifies_responses_by_http_status(spark):
    expected = [
        (None, "transport_error", True),
        (200, "ok", False),
        (399, "ok", False),
        (400, "api_error", False),
        (401, "auth_error", False),
        (404, "not_found", False),
        (429, "retriable", True),
        (499, "api_error", False),
        (500, "retriable", True),
    ]
    log = raw(
        spark, "responses", *({"http_status": status} for status, _, _ in expected)
    )
    classified = classify_responses(log)
    assert (
        collect_sorted_rows(classified, "http_status", "response_class", "may_retry")
        == expected
    )


def test_outcome_uses_first_terminal_attempt_within_max_attempts(spark):
    cases = {
        (200,): (1, "ok"),
        (404, 200): (1, "not_found"),
        (401,): (1, "auth_error"),
        (400,): (1, "api_error"),
        (429, 200): (2, "ok"),
        (None, 200): (2, "ok"),
        (500, 500, 500): (3, "retries_exhausted"),
        (500, 500, 500, 200): (3, "retries_exhausted"),
        (503, 503): (2, "incomplete"),
    }
    log = [
        {"request_id": str(statuses), "attempt": attempt, "http_status": status}
        for statuses in cases
        for attempt, status in enumerate(statuses, 1)
    ]
    resolved = resolve_attempts(
        raw(spark, "responses", *log), FetchPolicy(max_attempts=3)
    )
    expected = sorted(
        (str(statuses), *resolution) for statuses, resolution in cases.items()
    )
    assert collect_sorted_rows(resolved, "request_id", "attempt", "outcome") == expected


def test_throttle_headers_are_case_insensitive_and_require_plain_numbers(spark):
    cases = [
        ({"rETRY-aFTER": " +2.50 "}, (2.5, None, None)),
        ({"Retry-After": "1", "retry-after": "1"}, (None, None, None)),
        ({"Retry-After": "Wed, 01 Apr 2026 00:00:00 GMT"}, (None, None, None)),
        ({"Retry-After": "1e3", "X-Ratelimit-Remain": "3"}, (None, None, None)),
        ({"Retry-After": "1\n"}, (None, None, None)),
        ({"X-Ratelimit-Remain": "3", "X-Ratelimit-Reset": "9"}, (None, 3, 9.0)),
        ({"X-Ratelimit-Remain": "3.0", "X-Ratelimit-Reset": "9"}, (None, None, None)),
        (None, (None, None, None)),
    ]
    parsed = with_throttle_columns(
        raw(spark, "responses", *({"headers": h} for h, _ in cases))
    )
    actual = collect_sorted_rows(
        parsed, "response_id", "retry_after", "remaining", "reset_epoch"
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_fetch_policy_defaults_and_env_overrides():
    policy = FetchPolicy.from_env({})
    assert (policy.max_attempts, policy.max_requests, policy.window_seconds) == (
        5,
        600,
        300,
    )
    environ = {"CORPLEDGER_MAX_ATTEMPTS": "2", "CORPLEDGER_WINDOW_SECONDS": ".5"}
    assert FetchPolicy.from_env(environ) == FetchPolicy(
        max_attempts=2, window_seconds=0.5
    )
    with pytest.raises(ValueError, match="max_attempts"):
        FetchPolicy(max_attempts=0)
