"""Identity verification of directors and individual controllers, by role and by company."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    lead,
    lit,
    median,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from corpledger.functions.time import start_of_day, start_of_month
from corpledger.operators.grouping import get_latest_rows, union_all
from corpledger.operators.history import UNKNOWN
from corpledger.operators.ordered import order_by_time, with_lag

ROLE_KEY = ["role_kind", "role_id"]
RECORD_ORDER = ["fetched_at", "record_id"]
ROLE_KINDS = ("director", "controller")
STATUSES = ("verified", "pending", "overdue")

# Columns required to derive a role's verification status.
_STATUS_INPUT_COLUMNS = [
    "must_verify",
    "started_on",
    "ended_on",
    "verified_on",
    "due_on",
]


def normalise_officer_records(officers: DataFrame) -> DataFrame:
    """Map officers to the common role schema, setting ``must_verify`` for directors."""
    return _to_role_records(
        officers, "director", "appointment_id", "officer_role", "director"
    )


def normalise_controller_records(controllers: DataFrame) -> DataFrame:
    """Map controllers to the common role schema, setting ``must_verify`` for individuals."""
    return _to_role_records(
        controllers, "controller", "control_id", "controller_kind", "individual"
    )


def role_records(officers: DataFrame, controllers: DataFrame) -> DataFrame:
    """Union the normalised officer and controller records."""
    return union_all(
        normalise_officer_records(officers), normalise_controller_records(controllers)
    )


def filter_fetched_before(records: DataFrame, day: date) -> DataFrame:
    """Return the records fetched before the start of ``day``."""
    return records.filter(col("fetched_at") < start_of_day(day))


def get_latest_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the latest record per role with its keys, status inputs and ``carry`` columns."""
    columns = [
        *ROLE_KEY,
        *RECORD_ORDER,
        "company_number",
        *_STATUS_INPUT_COLUMNS,
        *carry,
    ]
    return get_latest_rows(
        records.select(*dict.fromkeys(columns)), ROLE_KEY, RECORD_ORDER
    )


def is_active(as_of: Column) -> Column:
    """Return whether a role is active on ``as_of``. A null start or end date is unbounded."""
    has_started = isnull("started_on") | (col("started_on") <= as_of)
    return has_started & (isnull("ended_on") | (col("ended_on") > as_of))


def get_active_roles(latest_records: DataFrame, as_of: Column) -> DataFrame:
    """Filter to active roles that must verify and add ``status``. Expects one record per role."""
    status = (
        when(col("verified_on") <= as_of, "verified")
        .when(col("due_on") < as_of, "overdue")
        .otherwise("pending")
    )
    return latest_records.filter(col("must_verify") & is_active(as_of)).withColumn(
        "status", status
    )


def is_verified() -> Column:
    """Return whether the role holder in a roster row has verified their identity."""
    return col("status") == "verified"


def build_roster(
    records: DataFrame, as_of: date, carry: Sequence[str] = ()
) -> DataFrame:
    """Return active directors and individual controllers with status and ``carry`` columns."""
    days_overdue = when(col("status") == "overdue", datediff(lit(as_of), "due_on"))
    return get_active_roles(get_latest_records(records, carry), lit(as_of)).select(
        *ROLE_KEY,
        "company_number",
        *carry,
        "verified_on",
        "due_on",
        "status",
        days_overdue.alias("days_overdue"),
    )


def compute_company_compliance(roles: DataFrame) -> DataFrame:
    """Count each company's roles by status and derive ``compliance`` from the worst status."""
    counts = roles.groupBy("company_number").agg(
        F.count("*").alias("roles"), *_status_counts()
    )
    return counts.withColumn("compliance", _compliance_status())


def compliance_mart(
    profiles: DataFrame, roles: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Join each company's compliance to its profile's name, status and ``carry`` columns."""
    counts = {}
    for kind in ROLE_KINDS:
        matches_kind = col("role_kind") == kind
        counts[f"{kind}s"] = count_if(matches_kind)
        counts[f"{kind}s_verified"] = count_if(matches_kind & is_verified())
    company_metrics = roles.groupBy("company_number").agg(
        *(count.alias(name) for name, count in counts.items()),
        *_status_counts(),
        F.min(when(col("status") == "pending", col("due_on"))).alias("next_due_on"),
    )
    company_metrics = company_metrics.withColumn("compliance", _compliance_status())
    return profiles.join(company_metrics, "company_number", "full").select(
        "company_number",
        "company_name",
        "company_status",
        *(zeroifnull(name).alias(name) for name in (*counts, "overdue")),
        "next_due_on",
        coalesce("compliance", lit("no_people")).alias("compliance"),
        *carry,
    )


def compliance_rollup(profiles: DataFrame, roles: DataFrame) -> DataFrame:
    """Build a compliance cube by jurisdiction and company type, excluding dissolved companies."""
    dimensions = ["jurisdiction", "company_type"]
    levels = lit(["both", "jurisdiction", "company_type", "total"])
    role_count = F.sum(col("directors") + col("controllers"))
    verified_count = F.sum(col("directors_verified") + col("controllers_verified"))
    metrics = {
        "companies": F.count("*"),
        "compliant": count_if(col("compliance") == "compliant"),
        "overdue": count_if(col("compliance") == "overdue"),
        "roles": role_count,
        "verified_share": try_divide(verified_count, role_count),
    }
    return (
        compliance_mart(profiles, roles, carry=dimensions)
        .filter(~col("company_status").eqNullSafe("dissolved"))
        .fillna(UNKNOWN, subset=dimensions)
        .cube(*dimensions)
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .fillna("all", subset=dimensions)
        .select("level", *dimensions, *metrics)
    )


def compliance_trend(
    records: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute point-in-time roster metrics for the first day of each month in a range."""
    start = lit(first_month)
    end = lit(last_month)
    step = expr("INTERVAL 1 MONTH")
    known_from = greatest(add_months(start_of_month("fetched_at"), 1), start).alias(
        "known_from"
    )
    dated_records = records.select(
        *ROLE_KEY, *RECORD_ORDER, *_STATUS_INPUT_COLUMNS, known_from
    )
    # The window runs after deduplication, so it sees at most one record per role and month.
    role_window = Window.partitionBy(ROLE_KEY).orderBy("known_from")
    known_until = coalesce(add_months(lead("known_from").over(role_window), -1), end)
    monthly_roles = (
        get_latest_rows(
            dated_records.filter(col("known_from") <= end),
            [*ROLE_KEY, "known_from"],
            RECORD_ORDER,
        )
        .withColumn("known_until", known_until)
        .withColumn("as_of", explode(sequence("known_from", "known_until", step)))
    )
    month_kind_grid = (
        records.sparkSession.range(1, numPartitions=1)
        .select(explode(sequence(start, end, step)).alias("as_of"))
        .withColumn("role_kind", explode(lit(list(ROLE_KINDS))))
    )
    return (
        union_all(get_active_roles(monthly_roles, col("as_of")), month_kind_grid)
        .groupBy("as_of", "role_kind")
        .agg(F.count("status").alias("roles"), *_status_counts())
        .withColumn("verified_share", try_divide("verified", "roles"))
    )


def verification_changes(records: DataFrame) -> DataFrame:
    """Return the records where a role's verification is added, withdrawn or re-dated."""
    id_columns = ["role_kind", "record_id", "role_id", "company_number", "fetched_at"]
    deduplicated = (
        records.filter("must_verify").select(*id_columns, "verified_on").distinct()
    )
    old = col("old_verified_on")
    new = col("verified_on")
    change = (
        when(old.isNull(), "verified")
        .when(new.isNull(), "withdrawn")
        .otherwise("redated")
    )
    return (
        with_lag(
            deduplicated, order_by_time(ROLE_KEY, *RECORD_ORDER), old_verified_on=new
        )
        .filter(~old.eqNullSafe(new))
        .select(*id_columns, change.alias("change"), old, new.alias("new_verified_on"))
    )


def verification_timeliness(roles: DataFrame) -> DataFrame:
    """Count on-time, late and outstanding verifications by role kind and due month."""
    days_late = when(is_verified(), datediff("verified_on", "due_on"))
    return (
        roles.filter(isnotnull("due_on"))
        .groupBy("role_kind", start_of_month("due_on").alias("due_month"))
        .agg(
            F.count("*").alias("roles"),
            count_if(days_late <= 0).alias("on_time"),
            count_if(days_late > 0).alias("late"),
            count_if(~is_verified()).alias("outstanding"),
            # The exact median stores one counter per distinct value, not one entry per role.
            median(when(days_late > 0, days_late)).alias("median_days_late"),
        )
    )


def director_exposure(directors: DataFrame) -> DataFrame:
    """Rank directors by how many companies they are unverified at. Requires ``person_id``."""
    appointments = (
        directors.filter(isnotnull("person_id"))
        .groupBy("person_id", "company_number")
        .agg(*_status_counts())
    )
    unverified_directors = (
        appointments.groupBy("person_id")
        .agg(
            F.count("*").alias("companies"),
            count_if(col("pending") + col("overdue") > 0).alias("companies_unverified"),
            count_if(col("overdue") > 0).alias("companies_overdue"),
            bool_or(col("verified") > 0).alias("verified_elsewhere"),
        )
        .filter(col("companies_unverified") > 0)
        .checkpoint()
    )
    # n appointments yield fewer than sqrt(2n) distinct counts, so the histogram stays small.
    histogram = unverified_directors.groupBy("companies_unverified").count()
    cumulative_count = F.sum("count").over(Window.orderBy(desc("companies_unverified")))
    ranks = histogram.withColumn("exposure_rank", cumulative_count - col("count") + 1)
    return unverified_directors.join(broadcast(ranks), "companies_unverified").select(
        *unverified_directors.columns, "exposure_rank"
    )


def _to_role_records(
    df: DataFrame,
    role_kind: str,
    id_column: str,
    type_column: str,
    must_verify_type: str,
) -> DataFrame:
    return df.withColumns(
        {
            "role_kind": lit(role_kind),
            "role_id": col(id_column),
            "must_verify": col(type_column).eqNullSafe(must_verify_type),
            "verified_on": col("verification.verified_on"),
            "due_on": col("verification.due_on"),
        }
    )


def _status_counts() -> list[Column]:
    return [count_if(col("status") == status).alias(status) for status in STATUSES]


def _compliance_status() -> Column:
    return (
        when(col("overdue") > 0, "overdue")
        .when(col("pending") > 0, "pending")
        .otherwise("compliant")
    )
