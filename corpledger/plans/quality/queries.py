"""Queries that test the raw tables and monitor their freshness, volume and schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from corpledger.operators import feed, monitors
from corpledger.operators.data_tests import (
    failing_rows,
    build_raw_table_tests,
    summarise_tests,
)
from corpledger.operators.fetches import extract_observations
from corpledger.operators.grouping import union_all
from corpledger.operators.snapshots import find_snapshot_problems
from corpledger.plans.inputs import AS_OF, resolve_output_dir
from corpledger.sources.raw import load_table
from corpledger.storage.tables import publish


def data_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test the raw tables, write failures to ``failing_rows`` and return one row per test."""
    suites = build_raw_table_tests(
        load_table(spark, data_dir, "profile_snapshots"),
        load_table(spark, data_dir, "officers"),
        load_table(spark, data_dir, "controllers"),
    )
    failures = publish(
        failing_rows(suites), f"{resolve_output_dir(spark, output_dir)}/failing_rows"
    )
    return summarise_tests(suites, failures)


def snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots with a missing or wrong hash, or a misfiled, invalid or duplicate payload."""
    return find_snapshot_problems(load_table(spark, data_dir, "profile_snapshots"))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the time since the last load for each raw source and feed shard."""
    ok_responses = load_table(spark, data_dir, "responses").filter(
        col("http_status") == 200
    )
    shard = concat(lit("change_feed/"), "shard")
    load_times = [
        monitors.get_last_load_time(ok_responses, "received_at", as_of, "responses"),
        monitors.get_last_load_time(
            load_table(spark, data_dir, "change_feed"), "received_at", as_of, shard
        ),
        *(
            monitors.get_last_load_time(
                load_table(spark, data_dir, name), "fetched_at", as_of, name
            )
            for name in ("profile_snapshots", "officers", "controllers")
        ),
    ]
    return monitors.freshness(union_all(*load_times), as_of)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily request log and feed volumes against the preceding four weeks."""
    volumes = [
        monitors.compute_daily_volume(
            load_table(spark, data_dir, name), name, "received_at", id_column
        )
        for name, id_column in (
            ("responses", "response_id"),
            ("change_feed", "delivery_id"),
        )
    ]
    return monitors.volume_anomalies(union_all(*volumes))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types found in each month's payloads."""
    return monitors.compute_schema_drift(
        load_table(spark, data_dir, "profile_snapshots")
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing feed events so they can be replayed."""
    return feed.feed_gaps(load_table(spark, data_dir, "change_feed"))


def feed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the change feed with each company's latest fetch."""
    observations = extract_observations(
        load_table(spark, data_dir, "responses"), "payload_hash"
    )
    return feed.reconcile_with_fetches(
        load_table(spark, data_dir, "change_feed"), observations
    )
