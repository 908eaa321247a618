"""Queries that replay the raw tables through the streaming jobs and return the final tables.

Rows are replayed in their original arrival order, in several batches, and every job is stopped
and resumed between batches.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corpledger.plans.inputs import AS_OF, open_history_table, resolve_output_dir
from corpledger.sources.raw import load_table
from corpledger.streaming import feed, requests
from corpledger.streaming.compliance import live_compliance, live_exposure
from corpledger.streaming.job import StreamJob
from corpledger.streaming.replay import Replay, run_replay

# The column that defines each table's arrival order.
_ARRIVAL_COLUMNS = {
    "change_feed": "received_at",
    "responses": "response_id",
    "officers": "record_id",
    "controllers": "record_id",
}


def stream_current_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each company's latest profile in the change feed, unless it was later deleted."""
    return _replay(spark, data_dir, output_dir, feed.current_profiles, "change_feed")


def stream_status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for each feed event that changes a company's status."""
    return _replay(spark, data_dir, output_dir, feed.status_alerts, "change_feed")


def stream_feed_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed's deliveries, replays and delay by hour and shard."""
    return _replay(spark, data_dir, output_dir, feed.hourly_volume, "change_feed")


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect gaps of more than six hours in each shard's deliveries."""
    return _replay(spark, data_dir, output_dir, feed.silence_alerts, "change_feed")


def stream_change_to_fetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each change event to the fetch that followed within a day, if any."""
    return _replay(
        spark, data_dir, output_dir, feed.change_to_fetch, "change_feed", "responses"
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each run's requests by outcome, resolving retries as they arrive."""
    return _replay(spark, data_dir, output_dir, requests.run_progress, "responses")


def stream_quota_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each credential's quota usage over five-minute windows that slide every minute."""
    return _replay(spark, data_dir, output_dir, requests.quota_usage, "responses")


def stream_compliance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each company's verification counts, updated as role records arrive."""
    job_factory = partial(live_compliance, as_of=as_of)
    return _replay(spark, data_dir, output_dir, job_factory, "officers", "controllers")


def stream_unverified_propagation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the companies under an unverified controller, updated as control statements arrive."""
    return _replay(
        spark, data_dir, output_dir, partial(live_exposure, as_of=as_of), "controllers"
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job_factory: Callable[..., StreamJob],
    *table_names: str,
) -> DataFrame:
    output_dir = resolve_output_dir(spark, output_dir)
    sources = [
        Replay(
            load_table(spark, data_dir, name),
            _ARRIVAL_COLUMNS[name],
            f"{output_dir}/inbox/{name}",
        )
        for name in table_names
    ]
    return run_replay(
        job_factory(*(source.stream for source in sources), output_dir), *sources
    )
