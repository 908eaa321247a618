"""Compute per-key batch results from a run's key list and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    split,
    when,
)

from corpledger.functions.text import strip_whitespace
from corpledger.operators.attempts import (
    filter_non_error_profile_responses,
    resolve_attempts,
    get_all_request_attempts,
)
from corpledger.operators.contracts import check_profiles
from corpledger.operators.grouping import (
    KeyFilter,
    repartition_for_fan_out,
    get_latest_rows,
    disable_broadcast,
    skew_join,
    union_all,
)
from corpledger.policy import DEFAULT_POLICY, FetchPolicy

RUN_KEY = ["run_id", "company_number"]


def clean_keys(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line of ``line_text`` as a ``company_number``, keeping duplicates."""
    line = explode(split("line_text", "[\r\n]")).alias("line")
    return (
        lines.select("run_id", line)
        .select("run_id", strip_whitespace("line").alias("company_number"))
        .filter(col("company_number") != "")
    )


def get_listed_requests(
    keys: DataFrame, responses: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Resolve the requests for each run's listed keys and validate each response ``body``.

    ``violations`` is empty for a valid profile. A successful request with any other body gets the
    outcome ``invalid_payload``. The log is prefiltered at the scan to requests with an attempt in
    the listed runs. Bodies make up most of the log, so retries are resolved without them and only
    the selected attempts' bodies are parsed.
    """
    run_attempts = KeyFilter(keys, ["run_id"]).cheaply(responses)
    attempts = get_all_request_attempts(responses, run_attempts)
    requests = resolve_attempts(
        attempts, policy, carry=("company_number", "credential_id")
    )
    listed = skew_join(requests, keys.select(RUN_KEY).distinct(), RUN_KEY, "left_semi")
    bodies = repartition_for_fan_out(
        filter_non_error_profile_responses(attempts).select("response_id", "body"),
        "response_id",
    )
    with_bodies = listed.join(
        disable_broadcast(bodies.distinct()), "response_id", "left"
    )
    violations = when(col("outcome") == "ok", col("violations"))
    outcome = when(violations != "", "invalid_payload").otherwise(col("outcome"))
    validated = check_profiles(with_bodies, "body").select(
        *listed.columns, "violations", "body"
    )
    return validated.withColumns({"violations": violations, "outcome": outcome})


def lookup_profiles(keys: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each row of ``keys`` to the run's latest request for that key.

    ``ok`` is true if the request returned a valid profile. Otherwise ``error`` is the request's
    outcome, or ``no_response`` if none was logged. Other request columns are passed through.
    """
    latest_requests = get_latest_rows(requests, RUN_KEY, ["received_at", "response_id"])
    outcome = coalesce("outcome", lit("no_response"))
    return (
        skew_join(keys, disable_broadcast(latest_requests), RUN_KEY, "left")
        .withColumns({"ok": outcome == "ok", "error": nullif(outcome, lit("ok"))})
        .drop("outcome")
    )


def get_key_results(keys: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the per-key results of `lookup_profiles` without the response bodies."""
    outcomes = requests.select(
        *RUN_KEY, "received_at", "response_id", "outcome", "http_status"
    )
    return lookup_profiles(keys, outcomes).select(
        *RUN_KEY, "ok", "error", "http_status"
    )


def summarise_batch(results: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Count each run's results and compute its ``exit_code``.

    Unknown companies and transient errors are expected, so a run fails only if it had keys and none
    succeeded, which suggests a systemic failure. Pass ``runs`` to include runs with no keys.
    """
    df = results if runs is None else union_all(results, runs.select("run_id"))
    total, succeeded = count("ok"), count_if("ok")
    not_found = count_if(col("error") == "not_found")
    return df.groupBy("run_id").agg(
        total.alias("total"),
        succeeded.alias("succeeded"),
        not_found.alias("not_found"),
        (total - succeeded - not_found).alias("other_failures"),
        ((total > 0) & (succeeded == 0)).cast("int").alias("exit_code"),
    )
