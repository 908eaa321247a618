"""Shared abstractions for streaming jobs.

No job sets a watermark, so late data is never dropped. State is kept in the state store, and each
micro-batch is merged into its tables under a version derived from its batch ID. Writes are
idempotent: if Spark replays a committed batch after a restart, the merge is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from corpledger.runtime import transient_tables
from corpledger.storage.tables import DerivedTable, LiveTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that merges updates into a target table.

    Attributes:
        updates: The streaming DataFrame, consumed in update mode.
        output_dir: Directory for the job's tables and streaming checkpoint.
        merge: Writes one micro-batch as the given version, numbered from 1.
        read: Returns the job's current result.
    """

    updates: DataFrame
    output_dir: str
    merge: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        The query triggers at the given ``interval``, such as ``"1 minute"``. If omitted, it
        processes all available data and stops.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.updates.writeStream.outputMode("update")
            .foreachBatch(self._store)
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is only updated when a batch is evaluated, so materialize it exactly once, even
        # on a replay that the tables will ignore.
        with transient_tables(batch_df.sparkSession):
            self.merge(batch_df.checkpoint(), batch_id + 1)


def build_upsert_job(
    updates_df: DataFrame, output_dir: str, key: Sequence[str]
) -> StreamJob:
    """Build a job that upserts by ``key``, deleting keys whose optional ``deleted`` is true."""
    schema = updates_df.drop("deleted").schema
    table = LiveTable(updates_df.sparkSession, f"{output_dir}/table", schema, key)
    return StreamJob(updates_df, output_dir, table.merge, table.read)


def build_derived_job(
    facts_df: DataFrame,
    output_dir: str,
    fact_key: Sequence[str],
    key: Sequence[str],
    group: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that upserts a stream of facts and maintains a `DerivedTable` over them.

    Use this for results that a later fact can retract, which chained streaming aggregations
    cannot express.
    """
    facts_table = LiveTable(
        facts_df.sparkSession, f"{output_dir}/facts", facts_df.schema, fact_key, group
    )
    derived_table = DerivedTable(facts_table, f"{output_dir}/table", key, derive)
    return StreamJob(facts_df, output_dir, derived_table.merge, derived_table.read)
