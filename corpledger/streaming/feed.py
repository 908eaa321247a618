"""Streaming jobs over the register's change feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    date_trunc,
    explode,
    expr,
    isnotnull,
    struct,
    to_date,
    when,
)

from corpledger.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, micros_between
from corpledger.operators import feed as events
from corpledger.operators.attempts import filter_ok_profile_responses
from corpledger.operators.contracts import check_profiles
from corpledger.operators.feed import EVENT_KEY, PUBLICATION_ORDER
from corpledger.operators.grouping import get_latest_rows, union_all
from corpledger.operators.snapshots import to_snapshots
from corpledger.runtime import run_concurrently
from corpledger.storage.snapshot_table import SnapshotTable
from corpledger.storage.tables import AppendOnlyTable, LiveTable
from corpledger.streaming.job import StreamJob, build_derived_job, build_upsert_job

_QUARANTINE_SCHEMA = """
    delivery_id bigint, shard string, timepoint bigint, company_number string,
    received_at timestamp, violations string, payload string
"""
_IS_CHANGE = "event_type = 'changed'"


def open_feed_quarantine(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """Open the table of invalid change payloads and their violations under ``output_dir``."""
    return AppendOnlyTable(
        spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA, key=["delivery_id"]
    )


def ingest_snapshots(
    feed: DataFrame, output_dir: str, table: SnapshotTable | None = None
) -> StreamJob:
    """Append new, valid profiles from the feed to ``table`` and quarantine invalid ones.

    Profiles are deduplicated against the table rather than streaming state, so duplicates are
    detected regardless of when, or by which job, the original was written.
    """
    spark = feed.sparkSession
    table = (table or SnapshotTable(spark, f"{output_dir}/snapshots")).ensure()
    quarantine = open_feed_quarantine(spark, output_dir)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            spark,
            lambda: table.append(
                to_snapshots(batch_df.filter("valid"), "payload", "delivery_id")
            ),
            lambda: quarantine.append(batch_df.filter("NOT valid")),
        )

    changes_df = check_profiles(feed.filter(_IS_CHANGE), "payload")
    changes_df = changes_df.select(*quarantine.schema.names, "valid")
    return StreamJob(changes_df, output_dir, write_batch, table.read)


def current_profiles(feed: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the latest published valid profile per company, omitting deleted companies.

    Tombstones are retained in state, so an older, late-arriving change cannot undo a deletion.
    """
    deliveries_df = (
        check_profiles(feed, "payload")
        .withColumn("deleted", col("event_type") == "deleted")
        .filter(f"deleted OR (valid AND {_IS_CHANGE})")
        .select(
            "company_number",
            "company_name",
            "company_status",
            "company_type",
            *PUBLICATION_ORDER,
            "deleted",
        )
    )
    latest_df = get_latest_rows(
        deliveries_df, ["company_number"], PUBLICATION_ORDER
    ).drop("delivery_id")
    return build_upsert_job(latest_df, output_dir, key=["company_number"])


def status_alerts(feed: DataFrame, output_dir: str) -> StreamJob:
    """Maintain a table of status changes, adding and retracting alerts as late events arrive."""
    is_valid_change = expr(f"valid AND {_IS_CHANGE}")
    validated_df = check_profiles(feed, "payload").withColumn("counts", is_valid_change)
    return build_derived_job(
        events.deduplicate_events(
            validated_df, "company_number", "published_at", "company_status", "counts"
        ),
        output_dir,
        fact_key=EVENT_KEY,
        key=EVENT_KEY,
        group=["company_number"],
        derive=lambda events_df: events.detect_status_changes(
            events_df.filter("counts")
        ),
    )


def hourly_volume(
    feed: DataFrame, output_dir: str, late_after_seconds: int = 600
) -> StreamJob:
    """Aggregate deliveries, events, replays and delays by shard and publication hour."""
    key = ["shard", "hour_start"]
    deliveries_df = feed.withColumn("hour_start", date_trunc("hour", "published_at"))
    # Streaming does not support distinct counts, so union in one deduplicated row per event.
    combined_df = union_all(
        deliveries_df.select(
            *key, micros_between("published_at", "received_at").alias("delay")
        ),
        deliveries_df.select(*key, "timepoint").dropDuplicates(),
    )
    metrics_df = combined_df.groupBy(key).agg(
        count("delay").alias("deliveries"),
        count("timepoint").alias("events"),
        (count("delay") - count("timepoint")).alias("replays"),
        count_if(col("delay") > late_after_seconds * MICROS_PER_SECOND).alias(
            "late_deliveries"
        ),
        (F.max("delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
    )
    return build_upsert_job(metrics_df, output_dir, key)


def silence_alerts(
    feed: DataFrame, output_dir: str, tolerated_hours: int = 6
) -> StreamJob:
    """Open an alert when a shard is idle beyond ``tolerated_hours``; close it when it resumes."""
    spark = feed.sparkSession
    updates_df = events.aggregate_activity_windows(feed, tolerated_hours)
    activity_table = LiveTable(
        spark, f"{output_dir}/facts", updates_df.schema, ["shard", "slot"]
    )
    schema = events.detect_delivery_gaps(activity_table.read(0), tolerated_hours).schema
    alerts_table = LiveTable(
        spark, f"{output_dir}/table", schema, ["shard", "silent_from"]
    )

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        # Any delivery advances the current time for all shards, so recompute every alert.
        # This is cheap because there are only a few windows per shard per day.
        activity_table.merge(batch_df, version)
        gaps_df = events.detect_delivery_gaps(
            activity_table.read(version), tolerated_hours
        )
        alerts_table.replace(alerts_table.read(version - 1), gaps_df, version)

    return StreamJob(updates_df, output_dir, merge_batch, alerts_table.read)


def change_to_fetch(
    feed: DataFrame, responses: DataFrame, output_dir: str
) -> StreamJob:
    """Match each change event to the first fetch of its company in the next 24 hours.

    A stream-stream join would pair every change of a high-volume company with all its fetches.
    Instead, both are grouped by company and day, and only the groups a batch affects are rematched.
    Each fetch is assigned to its own day and the previous one, whose changes it may also match.
    """
    events_df = events.deduplicate_events(
        feed, "company_number", "published_at", "event_type"
    )
    sent_date = to_date("sent_at")
    fetches_df = filter_ok_profile_responses(responses).select(
        "company_number",
        "response_id",
        "sent_at",
        explode(array(sent_date, date_sub(sent_date, 1))).alias("day"),
    )
    facts_df = union_all(
        events_df.withColumn("day", to_date("published_at")), fetches_df
    )
    fetch_day = when(isnotnull("response_id"), col("day")).alias("fetch_day")

    def match_changes_to_fetches(df: DataFrame) -> DataFrame:
        changes_df = df.filter(_IS_CHANGE)
        responses_df = df.filter(isnotnull("response_id"))
        matched_df = events.join_next_fetch(
            changes_df, responses_df, within_micros=MICROS_PER_DAY
        )
        return matched_df.withColumn("day", to_date("published_at"))

    job = build_derived_job(
        facts_df.withColumn("fact", struct(*EVENT_KEY, "response_id", fetch_day)),
        output_dir,
        fact_key=["fact"],
        key=EVENT_KEY,
        group=["company_number", "day"],
        derive=match_changes_to_fetches,
    )
    return replace(job, read=lambda: job.read().drop("day"))
