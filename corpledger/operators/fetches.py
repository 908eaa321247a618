"""Analyse each company's fetch history and schedule the companies to fetch next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from corpledger.functions.canonical import payload_digest
from corpledger.functions.text import normal_company_number
from corpledger.functions.time import start_of_day
from corpledger.operators.attempts import (
    deduplicate_attempts,
    filter_ok_profile_responses,
)
from corpledger.operators.contracts import parse_valid_profiles
from corpledger.operators.grouping import skew_join, union_all
from corpledger.operators.ordered import (
    order_by_time,
    agg_min,
    with_group_aggregates,
    with_lag,
    with_row_number,
)
from corpledger.operators.snapshots import CONTENT_KEY
from corpledger.policy import DEFAULT_POLICY, FetchPolicy

FETCH_ORDER = ["received_at", "response_id"]


def extract_observations(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the company, timestamp and ``columns`` of each attempt with a valid profile.

    ``columns`` may include response log columns, profile fields or ``payload_hash``.
    """
    profiles = parse_valid_profiles(filter_ok_profile_responses(responses), "body")
    if "payload_hash" in columns:
        profiles = profiles.withColumn("payload_hash", payload_digest("body"))
    return deduplicate_attempts(profiles, "company_number", "received_at", *columns)


def compute_fetch_yield(responses: DataFrame) -> DataFrame:
    """Count the profile attempts per run that returned new, changed or unchanged content."""
    observations = _with_previous_content(
        extract_observations(responses, "run_id", "payload_hash")
    )
    attempts = deduplicate_attempts(
        responses.filter(isnotnull("company_number")), "run_id"
    )
    combined = union_all(
        attempts, observations.select("run_id", "payload_hash", "previous_hash")
    )
    current_hash = col("payload_hash")
    previous_hash = col("previous_hash")
    first_seen_count = count_if(current_hash.isNotNull() & previous_hash.isNull())
    changed_count = count_if(current_hash != previous_hash)
    return combined.groupBy("run_id").agg(
        count("response_id").alias("attempts"),
        first_seen_count.alias("first_seen"),
        count_if(current_hash == previous_hash).alias("unchanged"),
        changed_count.alias("changed"),
        ((first_seen_count + changed_count) / count("response_id")).alias(
            "useful_share"
        ),
    )


def lost_reversions(responses: DataFrame) -> DataFrame:
    """Return the fetches where a company's profile reverted to an earlier payload.

    The snapshot table is deduplicated by content, so it does not record these changes.
    """
    observations = _with_previous_content(
        extract_observations(responses, "payload_hash")
    )
    changes = observations.filter(~col("payload_hash").eqNullSafe(col("previous_hash")))
    with_first = with_group_aggregates(
        changes, CONTENT_KEY, first=agg_min(struct(*FETCH_ORDER))
    )
    return with_first.filter(col("first.response_id") != col("response_id")).select(
        "response_id",
        "company_number",
        "received_at",
        "previous_response_id",
        col("first.received_at").alias("first_seen_at"),
    )


def find_vanished_companies(responses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return previously fetched companies whose latest definitive response is a 404."""
    vanished = _summarise_presence(responses, snapshots).filter(
        "gone AND last_seen_at IS NOT NULL"
    )
    not_found_attempts = deduplicate_attempts(
        responses.filter(col("http_status") == 404), "company_number", "received_at"
    )
    last_served = col("last_served")
    return (
        skew_join(not_found_attempts, vanished, ["company_number"], "inner")
        .filter(last_served.isNull() | (struct(*FETCH_ORDER) > last_served))
        .groupBy("company_number", "last_seen_at")
        .agg(
            F.min("received_at").alias("missing_since"),
            count("*").alias("not_found_count"),
        )
    )


def build_refetch_worklist(
    keys: DataFrame,
    responses: DataFrame,
    snapshots: DataFrame,
    fresh_since: date,
    starts_on: date,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Schedule the requested or stored companies with no successful fetch since ``fresh_since``.

    Companies whose latest definitive response is a 404 are excluded. Those never fetched
    successfully come first, then the stalest. ``planned_at`` keeps requests within the rate limit.
    """
    last_success = col("last_success_at")
    due = (
        _summarise_presence(responses, snapshots, keys)
        .filter("tracked AND NOT gone")
        .select("company_number", col("last_seen_at").alias("last_success_at"))
        .filter(last_success.isNull() | (last_success < start_of_day(fresh_since)))
    )
    ranked = with_row_number(
        due, "priority", [last_success.asc_nulls_first(), "company_number"]
    )
    window_index = floor((col("priority") - 1) / policy.max_requests)
    planned_micros = (
        unix_micros(start_of_day(starts_on)) + window_index * policy.window_micros
    )
    return ranked.withColumn("planned_at", timestamp_micros(planned_micros))


def mistyped_keys(
    keys: DataFrame, responses: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the listed keys that are not valid company numbers, with their attempt counts.

    ``suggested_number`` is the key with zero padding, case and whitespace normalised, provided
    that company has a snapshot.
    """
    normalised = normal_company_number("company_number")
    is_mistyped = ~normalised.eqNullSafe(col("company_number"))
    occurrences = union_all(
        keys.filter(is_mistyped),
        deduplicate_attempts(responses.filter(is_mistyped), "company_number"),
    )
    mistyped = (
        occurrences.groupBy(
            col("company_number").alias("key"), normalised.alias("mended")
        )
        .agg(
            count("run_id").alias("times_listed"),
            count("response_id").alias("attempts"),
        )
        .filter(col("times_listed") > 0)
    )
    stored = snapshots.select(
        col("company_number").alias("suggested_number")
    ).distinct()
    return skew_join(
        mistyped,
        stored.withColumn("mended", col("suggested_number")),
        ["mended"],
        "left",
    ).select("key", "times_listed", "attempts", "suggested_number")


def _with_previous_content(observations: DataFrame) -> DataFrame:
    return with_lag(
        observations,
        order_by_time(["company_number"], *FETCH_ORDER),
        previous_hash="payload_hash",
        previous_response_id="response_id",
    )


def _summarise_presence(
    responses: DataFrame, snapshots: DataFrame, *key_lists: DataFrame
) -> DataFrame:
    """Return when each company was last seen and whether it is still available from the API.

    ``gone`` is true if the latest definitive response (200 or 404) is a 404. ``tracked`` is false
    for a company number that appears only in the response log.
    """
    status = col("http_status")
    fetch_order = struct(*FETCH_ORDER)
    definitive_responses = responses.filter(
        isnotnull("company_number") & status.isin(200, 404)
    )
    combined = union_all(
        definitive_responses.select("company_number", "http_status", *FETCH_ORDER),
        snapshots.select("company_number", "fetched_at"),
        *(keys.select("company_number") for keys in key_lists),
    )
    last_served = F.max(when(status == 200, fetch_order))
    return combined.groupBy("company_number").agg(
        last_served.alias("last_served"),
        greatest(last_served["received_at"], F.max("fetched_at")).alias("last_seen_at"),
        max_by(status, fetch_order).eqNullSafe(404).alias("gone"),
        bool_or(status.isNull()).alias("tracked"),
    )
