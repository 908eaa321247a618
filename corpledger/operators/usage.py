"""API usage metrics: coverage, latency and the most requested keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    to_date,
    when,
    xxhash64,
)

from corpledger.functions.time import micros_between
from corpledger.operators.attempts import deduplicate_attempts
from corpledger.operators.grouping import union_all

# 2^14 registers give a standard error of 0.8% in at most 16 KB per day.
_SKETCH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
_PERCENTILES = (50, 95, 99)


def build_daily_company_sketches(responses: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of successfully fetched companies per day with attempts."""
    is_ok_profile = isnotnull("company_number") & (col("http_status") == 200)
    sketch = hll_sketch_agg(
        when(is_ok_profile, xxhash64("company_number")), _SKETCH_PRECISION
    )
    return responses.groupBy(to_date("sent_at").alias("day")).agg(
        sketch.alias("sketch")
    )


def estimate_rolling_coverage(
    sketches: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Merge daily sketches to estimate distinct companies in trailing windows of ``spans`` days."""
    calendar = sketches.agg(sequence(F.min("day"), F.max("day")).alias("days")).select(
        explode("days").alias("day"), lit(True).alias("in_range")
    )
    window_end_dates = sequence("day", date_add("day", max(spans) - 1))
    exploded_sketches = sketches.select(
        "sketch", posexplode(window_end_dates).alias("age", "day")
    )
    unions = {
        span: hll_union_agg(when(col("age") < span, col("sketch"))) for span in spans
    }
    estimates = [
        hll_sketch_estimate(unions[span]).alias(f"companies_{span}d") for span in spans
    ]
    return (
        union_all(exploded_sketches, calendar)
        .groupBy("day")
        .agg(bool_or("in_range").alias("in_range"), *estimates)
        .filter("in_range")
        .drop("in_range")
    )


def estimate_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Estimate daily latency percentiles per endpoint for attempts that received a response."""
    endpoint = (
        when(isnotnull("company_number"), "profile")
        .when(isnotnull("search_text"), "search")
        .otherwise("other")
    )
    latencies = deduplicate_attempts(
        responses.filter(
            isnotnull("http_status") & (col("received_at") >= col("sent_at"))
        ),
        to_date("sent_at").alias("day"),
        endpoint.alias("endpoint"),
        (micros_between("sent_at", "received_at") / 1000).alias("latency"),
    )
    estimates = percentile_approx(
        "latency", [p / 100 for p in _PERCENTILES], _RANK_ACCURACY
    )
    return latencies.groupBy("day", "endpoint").agg(
        count("*").alias("attempts"),
        *(estimates[index].alias(f"p{p}_ms") for index, p in enumerate(_PERCENTILES)),
        F.max("latency").alias("max_ms"),
    )


def find_heavy_hitters(
    responses: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return keys that account for at least ``1 / support_denominator`` of all profile attempts.

    Counts are exact because deduplicating the log already costs more than counting.
    """
    attempts = deduplicate_attempts(
        responses.filter(isnotnull("company_number")), "company_number"
    )
    counts = (
        attempts.groupBy("company_number")
        .agg(count("*").alias("attempts"))
        .checkpoint()
    )
    return counts.withColumn(
        "total_attempts", counts.agg(F.sum("attempts")).scalar()
    ).filter(col("attempts") * support_denominator >= col("total_attempts"))
