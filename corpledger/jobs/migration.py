"""Migration of a legacy snapshot history to a deduplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from corpledger.operators.data_tests import DataTestError, find_invalid_keys
from corpledger.operators.snapshots import CONTENT_KEY, apply_backfill, plan_backfill
from corpledger.storage.snapshot_table import SnapshotTable
from corpledger.storage.tables import publish


def migrate_history(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Copy a snapshot history, backfilling hashes and deduplicating by content.

    Writes the snapshot table ``snapshots`` under ``output_dir``, unless a previous run completed
    it. Returns ``id_mapping``, which records the outcome for every source row.
    """
    mapping = publish(plan_backfill(snapshots), f"{output_dir}/id_mapping")
    deduplicated = apply_backfill(snapshots, mapping).orderBy(
        "company_number", desc("fetched_at")
    )
    target_table = SnapshotTable(snapshots.sparkSession, f"{output_dir}/snapshots")
    target_table.ensure(deduplicated, check=_require_unique_content)
    return mapping


def _require_unique_content(snapshots: DataFrame) -> None:
    if not find_invalid_keys(
        snapshots.dropna(subset="payload_hash"), CONTENT_KEY
    ).isEmpty():
        raise DataTestError(
            "the migrated history would hold some content more than once"
        )
