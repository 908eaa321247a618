"""Input loaders and defaults shared across query packages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from corpledger.operators import batches, verification
from corpledger.operators.history import latest_profiles
from corpledger.runtime import new_scratch_path
from corpledger.sources.raw import load_table
from corpledger.storage.snapshot_table import SnapshotTable

# Default reporting date for queries that take ``as_of``.
AS_OF = date(2026, 7, 1)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new path in shared scratch storage if it is None."""
    return new_scratch_path(spark, "output") if output_dir is None else output_dir


def load_listed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the keys of all runs from the ``key_lines`` table."""
    return batches.clean_keys(load_table(spark, data_dir, "key_lines"))


def load_checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the resolved and validated requests for the keys of all runs."""
    responses = load_table(spark, data_dir, "responses")
    return batches.get_listed_requests(load_listed_keys(spark, data_dir), responses)


def open_history_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> SnapshotTable:
    """Open the snapshot table under ``output_dir``, seeding it from the stored history if new."""
    history = load_table(spark, data_dir, "profile_snapshots")
    return SnapshotTable(spark, f"{output_dir}/snapshots").ensure(history)


def load_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten each company's latest valid snapshot."""
    return latest_profiles(load_table(spark, data_dir, "profile_snapshots"))


def load_role_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all officer and controller records in the common role schema."""
    return verification.role_records(
        load_table(spark, data_dir, "officers"),
        load_table(spark, data_dir, "controllers"),
    )


def load_full_roster(
    spark: SparkSession, data_dir: str, as_of: date, carry: Sequence[str] = ()
) -> DataFrame:
    """Load all directors and individual controllers active on ``as_of``."""
    return verification.build_roster(load_role_records(spark, data_dir), as_of, carry)
