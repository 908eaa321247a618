"""Create, deduplicate, backfill and audit content-addressed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from corpledger.functions.canonical import payload_digest
from corpledger.functions.documents import (
    as_text,
    with_column_evaluated_once,
    with_document,
)
from corpledger.operators.contracts import PROFILE_CONTRACT
from corpledger.operators.grouping import (
    KeyFilter,
    get_earliest_rows,
    disable_broadcast,
    skew_join,
    exclude_existing_keys,
)
from corpledger.operators.ordered import (
    Ordering,
    order_by_time,
    agg_count,
    agg_min,
    with_group_aggregates,
    with_running_aggregates,
)

CONTENT_KEY = ["company_number", "payload_hash"]
SNAPSHOT_ORDER = ["fetched_at", "snapshot_id"]


def snapshot_ordering() -> Ordering:
    """Return the ordering of each company's snapshots from oldest to newest."""
    return order_by_time(["company_number"], *SNAPSHOT_ORDER)


def to_snapshots(
    fetches: DataFrame, payload_col: str = "body", arrival_id_col: str = "response_id"
) -> DataFrame:
    """Wrap successfully fetched documents in the snapshot storage envelope.

    The key is the requested company number, even if the document contains a different one, and the
    payload is unmodified. ``arrival_id_col`` breaks ties between fetches with the same timestamp.
    """
    return fetches.select(
        "company_number",
        col("received_at").alias("fetched_at"),
        lit(200).alias("http_status"),
        col(payload_col).alias("payload"),
        col(arrival_id_col).alias("arrival_id"),
    )


def with_payload_hash(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``payload_hash``, which ignores JSON key order, whitespace padding and escaping."""
    return with_column_evaluated_once(df, "payload_hash", payload_digest(payload_col))


def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the earliest fetch per company and hash, so ``fetched_at`` is the first-seen time."""
    return get_earliest_rows(snapshots, CONTENT_KEY, ["fetched_at", "arrival_id"])


def prepare_snapshots(snapshots: DataFrame) -> DataFrame:
    """Hash and deduplicate a batch, dropping rows that lack required fields or a JSON object."""
    complete = snapshots.dropna(
        subset=["company_number", "fetched_at", "http_status", "payload"]
    )
    return dedupe_snapshots(
        with_payload_hash(complete).filter(isnotnull("payload_hash"))
    )


def new_snapshots(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of a deduplicated batch whose content key is not already in ``stored``.

    A payload that reverts to earlier content is not new. Stored rows without a hash never match.
    """
    return exclude_existing_keys(batch.checkpoint(), stored, CONTENT_KEY)


def snapshot_history(snapshots: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all stored versions of the companies in ``keys``; ``recency`` 1 is the latest."""
    companies = keys.select("company_number").distinct()
    prefiltered = KeyFilter(keys, ["company_number"]).cheaply(snapshots)
    versions = prefiltered.select("company_number", *SNAPSHOT_ORDER)
    matched = skew_join(versions, companies, ["company_number"], "left_semi")
    ranked = with_running_aggregates(
        matched, snapshot_ordering().reversed(), recency=agg_count()
    )
    payloads = disable_broadcast(
        prefiltered.select("snapshot_id", "http_status", "payload")
    )
    return ranked.join(payloads, "snapshot_id").select(
        "snapshot_id",
        "company_number",
        "recency",
        "fetched_at",
        "http_status",
        "payload",
    )


def snapshot_counts(snapshots: DataFrame) -> DataFrame:
    """Return each company's total and unhashed version counts, and first and last fetch times."""
    return snapshots.groupBy("company_number").agg(
        count("*").alias("versions"),
        count_if(isnull("payload_hash")).alias("unhashed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def plan_backfill(snapshots: DataFrame) -> DataFrame:
    """Determine each snapshot's hash and which row to keep for its content key.

    Stored hashes are not recomputed. The earliest row per key is kept to preserve first-seen times.
    """
    is_unhashed = isnull("payload_hash")
    digest = payload_digest(when(is_unhashed, col("payload")))
    hashed = snapshots.select(
        "company_number",
        *SNAPSHOT_ORDER,
        coalesce("payload_hash", digest).alias("payload_hash"),
        is_unhashed.alias("was_unhashed"),
    )
    action = (
        when(col("first_id") != col("snapshot_id"), "dropped")
        .when(col("was_unhashed") & ~is_unhashed, "backfilled")
        .otherwise("kept")
    )
    return _with_first_snapshot_id(hashed).select(
        "snapshot_id",
        *CONTENT_KEY,
        col("first_id").alias("kept_id"),
        action.alias("action"),
    )


def apply_backfill(snapshots: DataFrame, backfill_plan: DataFrame) -> DataFrame:
    """Return the snapshots retained by `plan_backfill`, with their hashes filled in."""
    retained = backfill_plan.filter(col("action") != "dropped").select(
        "snapshot_id", "payload_hash"
    )
    return snapshots.drop("payload_hash").join(retained, "snapshot_id")


def find_snapshot_problems(snapshots: DataFrame) -> DataFrame:
    """Audit snapshots using recomputed hashes, returning one row per snapshot and ``problem``."""
    hashed = with_payload_hash(
        snapshots.withColumnRenamed("payload_hash", "stored_hash")
    )
    stored_hash = col("stored_hash")
    checks = {
        "missing_hash": stored_hash.isNull(),
        "hash_mismatch": stored_hash.isNotNull()
        & ~stored_hash.eqNullSafe(col("payload_hash")),
        "invalid_profile": ~PROFILE_CONTRACT.holds(),
        "number_mismatch": as_text(col("document.company_number"))
        != col("company_number"),
    }
    flags = [condition.alias(name) for name, condition in checks.items()]
    parsed = with_document(hashed, "payload", PROFILE_CONTRACT.names)
    flagged = parsed.select(*CONTENT_KEY, *SNAPSHOT_ORDER, *flags)
    return (
        _with_first_snapshot_id(flagged)
        .withColumn("repeated_content", col("first_id") != col("snapshot_id"))
        .unpivot(
            ["snapshot_id", "company_number"],
            [*checks, "repeated_content"],
            "problem",
            "found",
        )
        .filter("found")
        .select("snapshot_id", "problem", "company_number")
    )


def _with_first_snapshot_id(snapshots: DataFrame) -> DataFrame:
    """Add ``first_id``: the earliest snapshot's ID per content key, or the row's own if unhashed."""
    grouped = with_group_aggregates(
        snapshots, CONTENT_KEY, first=agg_min(struct(*SNAPSHOT_ORDER))
    )
    first_id = nvl2("payload_hash", "first.snapshot_id", "snapshot_id")
    return grouped.withColumn("first_id", first_id).drop("first")
