"""Queries that ingest the requested companies' profiles into a copy of the snapshot history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from corpledger.operators import batches, snapshots
from corpledger.operators.attempts import filter_ok_profile_responses
from corpledger.operators.temporal import split_by_arrival
from corpledger.plans.inputs import (
    load_checked_requests,
    open_history_table,
    load_listed_keys,
    resolve_output_dir,
)
from corpledger.runtime import run_concurrently
from corpledger.sources.raw import load_table

_STORED_CONTENT_COLUMNS = ["company_number", "payload_hash", "fetched_at", "payload"]


def append_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all fetched profiles, even unlisted or invalid ones, and return the inserted rows."""
    table = open_history_table(spark, data_dir, resolve_output_dir(spark, output_dir))
    return table.append(_load_served_documents(spark, data_dir)).select(
        _STORED_CONTENT_COLUMNS
    )


def compact_snapshot_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 4,
) -> DataFrame:
    """Append all fetched profiles in time order, compact the table by company and return it.

    The full input is appended again at the end to simulate a rerun, which inserts no rows.
    """
    table = open_history_table(spark, data_dir, resolve_output_dir(spark, output_dir))
    documents = _load_served_documents(spark, data_dir)
    for batch in split_by_arrival(documents, "fetched_at", num_batches):
        table.append(batch)
    table.compact()
    table.append(documents)
    return table.read().drop("snapshot_id")


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested key with its valid profile or an error. Writes no tables."""
    requests = load_checked_requests(spark, data_dir).select(
        *batches.RUN_KEY, "received_at", "response_id", "outcome", "body"
    )
    results = batches.lookup_profiles(load_listed_keys(spark, data_dir), requests)
    payload = when(col("ok"), col("body")).alias("payload")
    return results.select(*batches.RUN_KEY, "response_id", "ok", "error", payload)


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts and exit code for each run that has keys. Writes no tables."""
    results = batches.get_key_results(
        load_listed_keys(spark, data_dir), load_checked_requests(spark, data_dir)
    )
    return batches.summarise_batch(results)


def to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid profiles of all listed keys to the snapshot table's input schema."""
    return snapshots.to_snapshots(
        load_checked_requests(spark, data_dir).filter("outcome = 'ok'")
    )


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetched profiles by company and content, keeping the earliest fetch."""
    return snapshots.prepare_snapshots(_load_served_documents(spark, data_dir)).select(
        _STORED_CONTENT_COLUMNS
    )


def new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that an append would add to the history. Writes no tables."""
    history = load_table(spark, data_dir, "profile_snapshots")
    return snapshots.new_snapshots(dedupe_snapshots(spark, data_dir), history)


def _load_served_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.to_snapshots(
        filter_ok_profile_responses(load_table(spark, data_dir, "responses"))
    )
