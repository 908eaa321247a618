"""Ingestion of the fetcher's JSON Lines files into a typed request-log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    to_date,
    trim,
    when,
)

from corpledger.functions.documents import with_json_object
from corpledger.operators.grouping import (
    BROADCAST_KEYS,
    get_earliest_rows,
    disable_broadcast,
    exclude_existing_keys,
)
from corpledger.runtime import ScratchSpace, run_concurrently
from corpledger.sources.schemas import RESPONSES_SCHEMA
from corpledger.storage.tables import AppendOnlyTable

# An attempt cannot be added to the log without these fields.
REQUIRED_FIELDS = (
    "response_id",
    "run_id",
    "request_id",
    "attempt",
    "credential_id",
    "sent_at",
    "received_at",
)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into an ``entry`` struct and a ``damage`` error code.

    ``damage`` is ``malformed`` for a line that is not exactly one object of the declared schema,
    ``missing_field`` for one that lacks a required field, and null for a valid line.
    """
    has_missing_field = greatest(*(isnull(f"entry.{name}") for name in REQUIRED_FIELDS))
    error_code = when(isnull("entry"), "malformed").when(
        has_missing_field, "missing_field"
    )
    return with_json_object(lines, "entry", "line", RESPONSES_SCHEMA).withColumn(
        "damage", error_code
    )


class ResponseLog:
    """The request log under ``path``: attempts partitioned by day, and quarantined lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.attempts = AppendOnlyTable(
            spark,
            f"{path}/attempts",
            f"{RESPONSES_SCHEMA}, sent_day date",
            key=["sent_day", "response_id"],
            partition_by=["sent_day"],
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{path}/quarantine",
            "file string, line string, damage string",
            key=["file", "line"],
        )

    def land(self, files: str) -> None:
        """Ingest JSON Lines ``files``, deduplicating attempts and quarantining invalid lines."""
        lines = self.spark.read.text(files).select(
            col("_metadata.file_path").alias("file"), col("value").alias("line")
        )
        parsed = parse_log_lines(lines.filter(trim("line") != ""))
        is_invalid = isnotnull("damage")
        invalid_line = when(is_invalid, col("line")).alias("line")
        line_id = monotonically_increasing_id().alias("line_id")
        with ScratchSpace(self.spark) as scratch:
            parsed = scratch.save(
                parsed.select("file", invalid_line, "damage", line_id, "entry.*")
            )
            attempts = parsed.filter(~is_invalid).drop(*self.quarantine.schema.names)
            attempts = attempts.withColumn("sent_day", to_date("sent_at"))
            rejected_lines = (
                parsed.filter(is_invalid)
                .select(self.quarantine.schema.names)
                .distinct()
            )
            run_concurrently(
                self.spark,
                lambda: self.attempts.append(
                    self._unseen(attempts, scratch).drop("line_id")
                ),
                lambda: self.quarantine.append(rejected_lines),
            )

    def _unseen(self, attempts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the first line of each attempt not yet in the log, deduplicating on ids alone.

        Response bodies make up most of the data, so they are filtered without a shuffle unless
        both the ids to keep and the ids to drop are too many to broadcast.
        """
        ids = attempts.select(*self.attempts.key, "line_id")
        deduplicated_ids = scratch.save(
            get_earliest_rows(ids, ["response_id"], ["line_id"])
        )
        new_ids = exclude_existing_keys(
            deduplicated_ids, self.attempts.read(), self.attempts.key
        )
        new_ids = scratch.save(new_ids.select("line_id"))
        n_new = new_ids.count()
        n_duplicates = ids.count() - n_new
        if min(n_new, n_duplicates) > BROADCAST_KEYS:
            return attempts.join(disable_broadcast(new_ids), "line_id", "left_semi")
        if n_new <= n_duplicates:
            return attempts.join(broadcast(new_ids), "line_id", "left_semi")
        duplicate_ids = ids.select("line_id").join(
            disable_broadcast(new_ids), "line_id", "left_anti"
        )
        return attempts.join(
            broadcast(scratch.save(duplicate_ids)), "line_id", "left_anti"
        )
