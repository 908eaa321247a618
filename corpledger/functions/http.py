"""HTTP status classification and rate-limit header parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    map_filter,
    map_values,
    regexp_substr,
    trim,
    when,
)

# Headers the API uses to report retry delays and rate-limit quota.
RETRY_AFTER = "Retry-After"
QUOTA_REMAINING_HEADER = "X-Ratelimit-Remain"
QUOTA_RESET_HEADER = "X-Ratelimit-Reset"

_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]+)?"


def is_outage(status: Column) -> Column:
    """Return true for a server error or a transport failure (null status)."""
    return status.isNull() | (status >= 500)


def is_retriable(status: Column) -> Column:
    """Return true if a retry may succeed: an outage or a throttled request."""
    return is_outage(status) | (status == 429)


def response_class(status: Column) -> Column:
    """Classify an attempt by status code. Everything below 400 is ``ok``, including redirects."""
    return (
        when(status.isNull(), "transport_error")
        .when(status < 400, "ok")
        .when(is_retriable(status), "retriable")
        .when(status == 401, "auth_error")
        .when(status == 404, "not_found")
        .otherwise("api_error")
    )


def parse_integer_header(headers: Column, name: str) -> Column:
    """Parse a header as a bigint; null if it is absent, ambiguous or not an integer."""
    return _extract_header(headers, name, _INTEGER_PATTERN).try_cast("bigint")


def parse_decimal_header(headers: Column, name: str) -> Column:
    """Parse a header as a double; null if it is absent, ambiguous or not a plain decimal."""
    return _extract_header(headers, name, _DECIMAL_PATTERN).try_cast("double")


def _extract_header(headers: Column, name: str, pattern: str) -> Column:
    matches = map_filter(headers, lambda key, _: key.rlike(rf"(?i)\A{name}\z"))
    # Case variants are comma-joined like repeated HTTP headers, so they fail the numeric pattern.
    value = array_join(map_values(matches), ",", null_replacement="")
    # A cast alone would also accept "nan", "inf" and "5d", hence the pattern.
    return regexp_substr(trim(value), lit(rf"\A{pattern}\z"))
