"""Deduplication, gap detection and fetch reconciliation for the register's change feed.

Several of these operators support both streaming and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lead, struct, unix_micros, when

from corpledger.functions.canonical import payload_digest
from corpledger.functions.time import (
    MICROS_PER_HOUR,
    floor_to_multiple,
    micros_between,
    seconds_between,
)
from corpledger.operators.fetches import FETCH_ORDER
from corpledger.operators.grouping import get_earliest_rows, get_latest_rows, skew_join
from corpledger.operators.ordered import Ordering, order_by_time, with_lead, with_lag
from corpledger.operators.temporal import as_of_join

EVENT_KEY = ["shard", "timepoint"]
ARRIVAL_ORDER = ["received_at", "delivery_id"]
PUBLICATION_ORDER = ["published_at", "timepoint", "delivery_id"]


def deduplicate_events(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events, keeping ``columns`` from each event's earliest delivery."""
    deliveries = feed.select(*EVENT_KEY, *ARRIVAL_ORDER, *columns)
    return get_earliest_rows(deliveries, EVENT_KEY, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


def feed_gaps(feed: DataFrame) -> DataFrame:
    """Find each shard's missing timepoint ranges and the publication times on either side."""
    events = feed.groupBy(EVENT_KEY).agg(
        F.min("published_at").alias("published_before")
    )
    timepoint_order = Ordering(["shard"], ["timepoint"])
    timepoint = col("timepoint")
    next_timepoint = col("following")
    return (
        with_lead(
            events,
            timepoint_order,
            following=timepoint,
            published_after="published_before",
        )
        .filter(next_timepoint - 1 > timepoint)
        .select(
            "shard",
            (timepoint + 1).alias("first_missing"),
            (next_timepoint - 1).alias("last_missing"),
            (next_timepoint - timepoint - 1).alias("missing_events"),
            "published_before",
            "published_after",
        )
    )


def reconcile_with_fetches(feed: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare each company's latest fetched payload with its latest event as of that fetch."""
    company_key = ["company_number"]
    latest_fetches = get_latest_rows(
        observations, company_key, FETCH_ORDER
    ).checkpoint()
    deliveries = feed.select(
        *company_key,
        *PUBLICATION_ORDER,
        "event_type",
        payload_digest("payload").alias("feed_hash"),
    )
    published = skew_join(
        deliveries,
        latest_fetches.select(*company_key, "received_at"),
        company_key,
        "inner",
    )
    published = published.filter(col("published_at") <= col("received_at")).drop(
        "received_at"
    )
    match_status = (
        when(isnull("event_type"), "no_event")
        .when(col("event_type") == "deleted", "deleted")
        .when(col("feed_hash") == col("payload_hash"), "same")
        .otherwise("different")
    )
    return latest_fetches.join(
        get_latest_rows(published, company_key, PUBLICATION_ORDER), company_key, "left"
    ).select(*company_key, "response_id", "published_at", match_status.alias("verdict"))


def detect_status_changes(events: DataFrame) -> DataFrame:
    """Return events whose ``company_status`` differs from that of the company's previous event."""
    publication_order = order_by_time(
        ["company_number"], "published_at", "timepoint", "shard"
    )
    status = struct("company_status")
    return (
        with_lag(events, publication_order, before=status)
        .filter(col("before") != status)
        .select(
            *EVENT_KEY,
            "company_number",
            "published_at",
            col("before.company_status").alias("old_status"),
            col("company_status").alias("new_status"),
        )
    )


def aggregate_activity_windows(feed: DataFrame, max_gap_hours: int) -> DataFrame:
    """Return each shard's first and last delivery time per tumbling window of ``max_gap_hours``.

    A longer gap cannot fit inside one window, so this is sufficient for `detect_delivery_gaps`.
    """
    window_start = floor_to_multiple(
        unix_micros("received_at"), max_gap_hours * MICROS_PER_HOUR
    )
    return feed.groupBy("shard", window_start.alias("slot")).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )


def detect_delivery_gaps(activity_windows: DataFrame, max_gap_hours: int) -> DataFrame:
    """Find periods longer than ``max_gap_hours`` in which a shard had no deliveries.

    An ongoing gap has a null ``resumed_at`` and is measured to the latest delivery of any shard.
    """
    # Each shard has one row per activity window, regardless of delivery volume.
    window_spec = Window.partitionBy("shard").orderBy("slot")
    gap_end = coalesce("resumed_at", "now")
    return (
        activity_windows.withColumn(
            "now", activity_windows.agg(F.max("last_at")).scalar()
        )
        .withColumn("resumed_at", lead("first_at").over(window_spec))
        .filter(micros_between("last_at", gap_end) > max_gap_hours * MICROS_PER_HOUR)
        .select(
            "shard",
            col("last_at").alias("silent_from"),
            "resumed_at",
            seconds_between("last_at", gap_end).alias("silent_seconds"),
        )
    )


def join_next_fetch(
    events: DataFrame, fetches: DataFrame, within_micros: int
) -> DataFrame:
    """Join each event to its company's next fetch, if one was sent within ``within_micros``."""
    changes = events.select(*EVENT_KEY, "company_number", "published_at")
    sent_order = ["sent_at", "response_id"]
    matched = as_of_join(
        changes,
        fetches.select("company_number", *sent_order),
        ["company_number"],
        "published_at",
        sent_order,
        forward=True,
    )
    within_tolerance = micros_between("published_at", "match.sent_at") <= within_micros
    return matched.select(
        *changes.columns,
        when(within_tolerance, col("match.response_id")).alias("response_id"),
        when(within_tolerance, seconds_between("published_at", "match.sent_at")).alias(
            "lag_seconds"
        ),
    )
