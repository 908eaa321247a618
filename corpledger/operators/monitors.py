"""Monitors for source freshness, volume anomalies and schema drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_sub,
    expr,
    floor,
    inline,
    isnotnull,
    lead,
    lit,
    map_entries,
    posexplode,
    sequence,
    sqrt,
    to_date,
    unix_micros,
    when,
)

from corpledger.functions.canonical import member_types
from corpledger.functions.documents import with_column_evaluated_once
from corpledger.functions.time import MICROS_PER_SECOND, start_of_day, start_of_month
from corpledger.operators.contracts import PROFILE_CONTRACT
from corpledger.operators.grouping import skew_join


def get_last_load_time(
    df: DataFrame, time_col: str, as_of: date, source: Column | str
) -> DataFrame:
    """Return ``last_loaded_at`` up to the start of ``as_of``, as input for `freshness`.

    ``source`` is either the table name, which yields one row even if the table is empty, or a
    grouping expression that identifies each row's source.
    """
    latest = F.max(when(col(time_col) <= start_of_day(as_of), col(time_col))).alias(
        "last_loaded_at"
    )
    if isinstance(source, str):
        return df.agg(lit(source).alias("source"), latest)
    return df.groupBy(source.alias("source")).agg(latest)


def freshness(
    loads: DataFrame,
    as_of: date,
    warn_after_hours: int = 24,
    error_after_hours: int = 72,
) -> DataFrame:
    """Add each source's time since last load and freshness status at the start of ``as_of``."""
    age_micros = unix_micros(start_of_day(as_of)) - unix_micros("last_loaded_at")
    age_seconds = floor(age_micros / MICROS_PER_SECOND)
    status = (
        when(age_seconds <= warn_after_hours * 3600, "pass")
        .when(age_seconds <= error_after_hours * 3600, "warn")
        .otherwise("error")
    )
    return loads.withColumns({"age_seconds": age_seconds, "freshness": status})


def compute_daily_volume(
    df: DataFrame, source: str, time_col: str, id_col: str
) -> DataFrame:
    """Count a source's distinct rows per day for `volume_anomalies`, omitting days with no rows."""
    return df.groupBy(lit(source).alias("source"), to_date(time_col).alias("day")).agg(
        count_distinct(id_col).alias("row_count")
    )


def volume_anomalies(
    volumes: DataFrame,
    baseline_days: int = 28,
    min_days: int = 7,
    deviations: float = 3,
) -> DataFrame:
    """Compare each source's daily volume to a rolling baseline, including days with no rows."""
    # These windows hold one row per source and day.
    by_day = Window.partitionBy("source").orderBy("day")
    baseline = by_day.rowsBetween(-baseline_days, -1)
    day, count = col("day"), col("row_count")
    gap_filled = (
        volumes.withColumn("until", coalesce(date_sub(lead(day).over(by_day), 1), day))
        .select(
            "source",
            count,
            posexplode(sequence(day, "until")).alias("days_later", "day"),
        )
        .select(
            "source", day, expr("if(days_later = 0, row_count, 0)").alias("row_count")
        )
    )
    # Sum as decimals so that rounding error does not flag a day exactly on the threshold.
    exact_count = count.cast("decimal(14,0)")
    days = F.count("*").over(baseline)
    total = F.sum(exact_count).over(baseline)
    scaled_var = (
        days * F.sum(exact_count * exact_count).over(baseline) - total * total
    ).cast("double")
    mean = col("baseline_mean")
    stddev = col("baseline_stddev")
    verdict = (
        when(count == 0, "silent")
        .when(mean.isNull(), "no_baseline")
        .when(count - mean > deviations * stddev, "high")
        .when(mean - count > deviations * stddev, "low")
        .otherwise("normal")
    )
    return gap_filled.withColumns(
        {
            "baseline_mean": when(days >= min_days, total.cast("double") / days),
            "baseline_stddev": when(
                days >= min_days, sqrt(scaled_var / (days * (days - 1)))
            ),
        }
    ).withColumn("verdict", verdict)


def compute_schema_drift(snapshots: DataFrame) -> DataFrame:
    """Compute the monthly frequency of each field and JSON type found in the payloads."""
    # Most payloads share a few schemas, so aggregate by schema before exploding into fields.
    schema_counts = (
        with_column_evaluated_once(
            snapshots, "shape", map_entries(member_types("payload"))
        )
        .filter(isnotnull("shape"))
        .groupBy(start_of_month("fetched_at").alias("month"), "shape")
        .agg(F.count("*").alias("snapshots"))
        .checkpoint()
    )
    monthly_totals = schema_counts.groupBy("month").agg(
        F.sum("snapshots").alias("in_month")
    )
    field_counts = (
        schema_counts.select(
            "month", "snapshots", inline("shape").alias("path", "json_type")
        )
        .groupBy("month", "path", "json_type")
        .agg(F.sum("snapshots").alias("snapshots"))
    )
    # After aggregation, each path and type has at most one row per month.
    first_month = F.min("month").over(Window.partitionBy("path", "json_type"))
    return skew_join(field_counts, monthly_totals, ["month"], "inner").select(
        *field_counts.columns,
        (col("snapshots") / col("in_month")).alias("share"),
        first_month.alias("first_month"),
        col("path")
        .isin([field.name for field in PROFILE_CONTRACT.members])
        .alias("in_contract"),
    )
