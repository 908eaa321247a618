"""Combine profile versions, role changes and verifications into a per-company event timeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from corpledger.operators.contracts import check_profiles
from corpledger.operators.grouping import union_all
from corpledger.operators.ordered import (
    order_by_time,
    agg_count,
    with_lag,
    with_running_aggregates,
)
from corpledger.operators.verification import RECORD_ORDER, ROLE_KEY

TIMELINE_SCHEMA = """
    company_number string, event_no bigint, fetched_at timestamp, subject string, source_id bigint,
    role_id bigint, event string, name string, company_status string, effective_on date
"""
TIMELINE_KEY = ["company_number", "event_no"]


def company_timeline(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Return all snapshot and role events, numbered per company in fetch order."""
    profile_events = check_profiles(snapshots, "payload").select(
        "company_number",
        "fetched_at",
        lit("profile").alias("subject"),
        col("snapshot_id").alias("source_id"),
        lit("version").alias("event"),
        col("company_name").alias("name"),
        "company_status",
    )
    event_order = order_by_time(
        ["company_number"], "fetched_at", "subject", "source_id", "event"
    )
    events = union_all(profile_events, _extract_role_events(records))
    return with_running_aggregates(events, event_order, event_no=agg_count()).select(
        TIMELINE_SCHEMA.split()[::2]
    )


def _extract_role_events(records: DataFrame) -> DataFrame:
    """Emit events for a role's first record and each change to its end or verification date."""
    date_columns = ["started_on", "ended_on", "verified_on"]
    columns = [*ROLE_KEY, *RECORD_ORDER, "company_number", "full_name", *date_columns]
    deduplicated = records.filter("must_verify").select(columns).distinct()
    lagged = with_lag(
        deduplicated, order_by_time(ROLE_KEY, *RECORD_ORDER), old=struct(*date_columns)
    )

    def has_changed(name: str) -> Column:
        return ~col(name).eqNullSafe(col("old")[name])

    verification_event = (
        when(isnull("old.verified_on"), "verified")
        .when(isnull("verified_on"), "withdrawn")
        .otherwise("redated")
    )
    event_types = [
        when(isnull("old"), "first_seen"),
        when(has_changed("ended_on"), nvl2("ended_on", lit("ended"), lit("resumed"))),
        when(has_changed("verified_on"), verification_event),
    ]
    events = (
        struct(event_type.alias("event"), col(date_column).alias("effective_on"))
        for event_type, date_column in zip(event_types, date_columns)
    )
    return lagged.select(
        "company_number",
        "fetched_at",
        col("role_kind").alias("subject"),
        col("record_id").alias("source_id"),
        "role_id",
        col("full_name").alias("name"),
        inline(array(*events)),
    ).filter(isnotnull("event"))
