"""Queries that track company profile changes using snapshots and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpledger.jobs.merges import CurrentProfiles, StatusPeriods
from corpledger.jobs.migration import migrate_history
from corpledger.operators import fetches, history, snapshots
from corpledger.operators.temporal import split_by_arrival
from corpledger.plans.inputs import (
    load_listed_keys,
    resolve_output_dir,
    load_latest_profiles,
)
from corpledger.sources.raw import load_table


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots of the requested companies, numbered newest first."""
    stored_snapshots = load_table(spark, data_dir, "profile_snapshots")
    return snapshots.snapshot_history(
        stored_snapshots, load_listed_keys(spark, data_dir)
    )


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of stored versions of each company."""
    return snapshots.snapshot_counts(load_table(spark, data_dir, "profile_snapshots"))


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest valid snapshot as a flattened, typed row."""
    return load_latest_profiles(spark, data_dir)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status periods of each company."""
    return history.status_history(load_table(spark, data_dir, "profile_snapshots"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions and compute the median time spent in the previous status."""
    return history.status_transitions(load_table(spark, data_dir, "profile_snapshots"))


def profile_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields added, removed or changed between consecutive snapshots."""
    return history.detect_field_changes(
        load_table(spark, data_dir, "profile_snapshots")
    )


def register_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time company counts by status and type at each month end."""
    return history.compute_month_end_counts(
        load_table(spark, data_dir, "profile_snapshots")
    )


def lost_reversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches where a profile reverted to earlier content, which snapshots do not capture."""
    return fetches.lost_reversions(load_table(spark, data_dir, "responses"))


def vanished_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously fetched companies that the API now reports as not found."""
    return fetches.find_vanished_companies(
        load_table(spark, data_dir, "responses"),
        load_table(spark, data_dir, "profile_snapshots"),
    )


def merge_current_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Upsert the request log into the current profiles table in batches and return the table."""
    table = CurrentProfiles(spark, resolve_output_dir(spark, output_dir))
    table.start_from(load_latest_profiles(spark, data_dir))
    for batch in _split_log_into_batches(spark, data_dir, num_batches):
        table.merge(batch)
    return table.read()


def merge_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Merge the request log into the status periods table in batches and return the table."""
    table = StatusPeriods(spark, resolve_output_dir(spark, output_dir))
    table.start_from(load_table(spark, data_dir, "profile_snapshots"))
    for batch in _split_log_into_batches(spark, data_dir, num_batches):
        table.merge(batch)
    return table.read()


def backfill_payload_hashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the history, backfilling hashes and deduplicating. Return each row's outcome."""
    stored_snapshots = load_table(spark, data_dir, "profile_snapshots")
    return migrate_history(stored_snapshots, resolve_output_dir(spark, output_dir))


def _split_log_into_batches(
    spark: SparkSession, data_dir: str, num_batches: int
) -> list[DataFrame]:
    return split_by_arrival(
        load_table(spark, data_dir, "responses"), "response_id", num_batches
    )
