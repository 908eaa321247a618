"""Models over the snapshot history: current profiles, status periods and field changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    map_zip_with,
    row_number,
    sequence,
    struct,
    when,
)

from corpledger.functions.canonical import leaf_values
from corpledger.functions.documents import (
    as_date,
    as_text,
    get_variant_at_path,
    with_column_evaluated_once,
)
from corpledger.functions.time import MICROS_PER_DAY, micros_between, start_of_month
from corpledger.operators.contracts import parse_valid_profiles
from corpledger.operators.grouping import get_latest_rows, skew_join
from corpledger.operators.ordered import (
    order_by_time,
    exact_median,
    agg_count,
    with_lag,
    with_running_aggregates,
)
from corpledger.operators.snapshots import SNAPSHOT_ORDER, snapshot_ordering

UNKNOWN = "unknown"


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """Return each company's latest valid snapshot as one flat, typed row."""
    fields = ["jurisdiction", "registered_office_address", "sic_codes", "accounts"]
    jurisdiction, address, sic_codes, accounts = map(col, fields)
    extra_columns = [
        as_text(jurisdiction).alias("jurisdiction"),
        as_text(get_variant_at_path(address, "$.locality")).alias("locality"),
        as_text(get_variant_at_path(address, "$.postal_code")).alias("postal_code"),
        as_text(get_variant_at_path(sic_codes, "$[0]")).alias("first_sic_code"),
        as_date(get_variant_at_path(accounts, "$.next_due")).alias("accounts_next_due"),
    ]
    profiles = parse_valid_profiles(snapshots, "payload", fields).select(
        "company_number",
        "snapshot_id",
        "fetched_at",
        "company_name",
        "company_status",
        "company_type",
        "date_of_creation",
        *extra_columns,
    )
    return get_latest_rows(profiles, ["company_number"], SNAPSHOT_ORDER)


def extract_snapshot_observations(snapshots: DataFrame) -> DataFrame:
    """Extract the status from each valid snapshot, as input for `build_status_periods`."""
    return _to_status_observations(
        parse_valid_profiles(snapshots, "payload"), "fetched_at", "snapshot_id", False
    )


def extract_fetch_observations(observations: DataFrame) -> DataFrame:
    """Extract the status from each valid fetch. Fetches sort after snapshots on timestamp ties."""
    return _to_status_observations(observations, "received_at", "response_id", True)


def build_status_periods(observations: DataFrame) -> DataFrame:
    """Collapse each company's consecutive observations with the same status into periods.

    A period is valid from its first observation to the first of the next period, whose status is
    its ``next_status``. A company's last period is open-ended.
    """
    ordering = order_by_time(["company_number"], "seen_at", "from_log", "sighting_id")
    status = col("company_status")
    is_start = col("opens")
    is_closing = col("closing")
    lagged = with_lag(observations, ordering, before=struct(status))
    flagged = lagged.withColumn("opens", ~struct(status).eqNullSafe(col("before")))
    numbered = with_running_aggregates(flagged, ordering, period_no=agg_count(is_start))
    # Copy the first observation of each period into the previous period to close it.
    return (
        numbered.withColumn("closing", explode(lit([False, True])))
        .filter(~is_closing | (is_start & (col("period_no") > 1)))
        .groupBy(
            "company_number",
            (col("period_no") - is_closing.cast("int")).alias("period_no"),
        )
        .agg(
            F.max(when(~is_closing, status)).alias("company_status"),
            F.min("seen_at").alias("valid_from"),
            F.max(when(is_closing, col("seen_at"))).alias("valid_to"),
            F.max(when(~is_closing, col("seen_at"))).alias("last_seen_at"),
            count_if(~is_closing).alias("sightings"),
            F.max(when(is_closing, status)).alias("next_status"),
        )
    )


def status_history(snapshots: DataFrame) -> DataFrame:
    """Return the validity periods of each company's status, with a snapshot count per period."""
    periods = build_status_periods(extract_snapshot_observations(snapshots))
    return periods.drop("last_seen_at", "next_status").withColumnRenamed(
        "sightings", "snapshots"
    )


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Compute the frequency of each status transition and the median days in the prior status."""
    pair_keys = ["from_status", "to_status"]
    transitions = (
        build_status_periods(extract_snapshot_observations(snapshots))
        .filter(isnotnull("valid_to"))
        .select(
            "company_number",
            coalesce("company_status", lit(UNKNOWN)).alias("from_status"),
            coalesce("next_status", lit(UNKNOWN)).alias("to_status"),
            micros_between("valid_from", "valid_to").alias("stay"),
        )
        .checkpoint()
    )
    counts = transitions.groupBy(pair_keys).agg(
        count("*").alias("moves"), count_distinct("company_number").alias("companies")
    )
    outgoing_totals = transitions.groupBy("from_status").agg(
        count("*").alias("departures")
    )
    transition_stats = counts.join(
        exact_median(transitions, pair_keys, "stay"), pair_keys
    )
    return skew_join(
        transition_stats, outgoing_totals, ["from_status"], "inner"
    ).select(
        *pair_keys,
        "moves",
        "companies",
        (col("moves") / col("departures")).alias("share"),
        (col("median") / MICROS_PER_DAY).alias("median_days"),
    )


def detect_field_changes(snapshots: DataFrame) -> DataFrame:
    """Diff each company's consecutive snapshots by field, including fields outside the contract."""
    flattened = (
        with_column_evaluated_once(snapshots, "leaves", leaf_values("payload"))
        .filter(isnotnull("leaves"))
        .select("company_number", *SNAPSHOT_ORDER, "leaves")
    )
    value_pairs = map_zip_with(
        "old_leaves",
        "leaves",
        lambda _, old, new: struct(old.alias("old_value"), new.alias("new_value")),
    )
    old = col("values.old_value")
    new = col("values.new_value")
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        with_lag(flattened, snapshot_ordering(), old_leaves="leaves")
        .select(
            "company_number",
            *SNAPSHOT_ORDER,
            explode(value_pairs).alias("path", "values"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "snapshot_id",
            "path",
            "company_number",
            "fetched_at",
            change.alias("change"),
            old,
            new,
        )
    )


def compute_month_end_counts(snapshots: DataFrame) -> DataFrame:
    """Count companies by their last known status and type as of each month end."""
    dimensions = ["company_status", "company_type"]
    profiles = parse_valid_profiles(snapshots, "payload").select(
        "company_number",
        start_of_month("fetched_at").alias("since"),
        *SNAPSHOT_ORDER,
        *dimensions,
    )
    # The window runs after deduplication, so it sees at most one row per company and month.
    by_month = Window.partitionBy("company_number").orderBy("since")
    periods = (
        get_latest_rows(profiles, ["company_number", "since"], SNAPSHOT_ORDER)
        .fillna(UNKNOWN, subset=dimensions)
        .withColumns(
            {
                "until": add_months(lead("since").over(by_month), -1),
                "is_first": row_number().over(by_month) == 1,
            }
        )
        .groupBy("since", "until", *dimensions)
        .agg(count("*").alias("companies"), count_if("is_first").alias("first_seen"))
        .checkpoint()
    )
    months = sequence(
        "since", coalesce("until", "last_month"), expr("INTERVAL 1 MONTH")
    )
    newly_seen = when(col("month") == col("since"), col("first_seen")).otherwise(0)
    return (
        periods.withColumn("last_month", periods.agg(F.max("since")).scalar())
        .withColumn("month", explode(months))
        .groupBy("month", *dimensions)
        .agg(
            F.sum("companies").alias("companies"), F.sum(newly_seen).alias("newly_seen")
        )
    )


def _to_status_observations(
    profiles: DataFrame, time_col: str, id_col: str, from_log: bool
) -> DataFrame:
    return profiles.select(
        "company_number",
        lit(from_log).alias("from_log"),
        col(id_col).alias("sighting_id"),
        col(time_col).alias("seen_at"),
        "company_status",
    )
