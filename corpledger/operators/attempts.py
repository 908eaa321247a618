"""Classify request log attempts, parse throttling headers and resolve retry outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    when,
)

from corpledger.functions import http
from corpledger.functions.documents import with_column_evaluated_once
from corpledger.operators.grouping import KeyFilter, get_latest_rows
from corpledger.policy import DEFAULT_POLICY, FetchPolicy

OUTCOMES = (
    "ok",
    "not_found",
    "auth_error",
    "api_error",
    "retries_exhausted",
    "incomplete",
)


def deduplicate_attempts(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``response_id`` with ``columns``, dropping re-ingested duplicates.

    Only these columns are shuffled, so extract any values needed from bodies and headers here.
    """
    return responses.select("response_id", *columns).distinct()


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``response_class`` and the ``may_retry`` flag based on each attempt's HTTP status."""
    status = col("http_status")
    return responses.withColumns(
        {
            "response_class": http.response_class(status),
            "may_retry": http.is_retriable(status),
        }
    )


def with_throttle_columns(responses: DataFrame) -> DataFrame:
    """Add ``retry_after``, ``remaining`` and ``reset_epoch`` from the headers.

    The last two are only meaningful together, so both are null if either is missing or invalid.
    """
    headers = col("headers")
    header_values = struct(
        http.parse_decimal_header(headers, http.RETRY_AFTER).alias("retry_after"),
        http.parse_integer_header(headers, http.QUOTA_REMAINING_HEADER).alias(
            "remaining"
        ),
        http.parse_decimal_header(headers, http.QUOTA_RESET_HEADER).alias(
            "reset_epoch"
        ),
    )
    parsed = with_column_evaluated_once(responses, "numbers", header_values).select(
        *responses.columns, "numbers.*"
    )
    has_quota_headers = isnotnull("remaining") & isnotnull("reset_epoch")
    return parsed.withColumns(
        {
            name: when(has_quota_headers, col(name))
            for name in ("remaining", "reset_epoch")
        }
    )


def resolve_attempts(
    responses: DataFrame,
    policy: FetchPolicy = DEFAULT_POLICY,
    carry: Sequence[str] = ("company_number",),
) -> DataFrame:
    """Select one attempt per request, with its ``outcome`` and the ``carry`` columns.

    Within the attempt limit, pick the first non-retriable attempt, or the last attempt if there is
    none. A request with only retriable failures is ``retries_exhausted`` if it reached the limit
    and ``incomplete`` otherwise.
    """
    status = col("http_status")
    attempt = col("attempt")
    response_id = col("response_id")
    is_terminal = ~http.is_retriable(status)
    precedence = [
        is_terminal,
        when(is_terminal, -attempt).otherwise(attempt),
        when(is_terminal, bitwise_not(response_id)).otherwise(response_id),
    ]
    attempts = responses.filter(attempt.between(1, policy.max_attempts)).select(
        "request_id",
        "response_id",
        "run_id",
        *carry,
        "attempt",
        "http_status",
        "received_at",
    )
    outcome = (
        when(is_terminal, http.response_class(status))
        .when(attempt == policy.max_attempts, "retries_exhausted")
        .otherwise("incomplete")
    )
    return get_latest_rows(attempts, ["request_id"], precedence).withColumn(
        "outcome", outcome
    )


def get_all_request_attempts(responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return all attempts for the requests in ``attempts``, possibly with a few false positives.

    A retry may be logged under a different run or key, so filter on ``request_id`` only.
    """
    return KeyFilter(attempts, ["request_id"]).cheaply(responses)


def run_progress(requests: DataFrame) -> DataFrame:
    """Count each run's resolved requests by outcome."""
    return requests.groupBy("run_id").agg(
        count("*").alias("requests"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
        F.max("received_at").alias("last_decided_at"),
    )


def filter_non_error_profile_responses(responses: DataFrame) -> DataFrame:
    """Return profile responses with a status below 400, whose bodies the fetcher decodes."""
    return responses.filter(isnotnull("company_number") & (col("http_status") < 400))


def filter_ok_profile_responses(responses: DataFrame) -> DataFrame:
    """Return profile responses with status 200, without validating their bodies."""
    return responses.filter(isnotnull("company_number") & (col("http_status") == 200))
