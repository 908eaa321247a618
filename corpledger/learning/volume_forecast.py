"""Forecast hourly event volume per shard from daily and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

from corpledger.functions.time import MICROS_PER_DAY, micros_between, start_of_day

# Half-life of the exponentially decaying weights, which let the forecast track a drifting level.
_HALF_LIFE_DAYS = 42
# Approximate event count at which an hour of the week's own history outweighs the baseline.
_PRIOR_EVENTS = 200
# Counts more than this many Poisson standard deviations above the hour-of-week median are treated
# as one-off bursts.
_BURST_DEVIATIONS = 4
# The z-score for a two-sided 90% interval of a normal distribution.
_BAND_DEVIATIONS = 1.645


def forecast_volume(feed: DataFrame, start: date, hours: int) -> DataFrame:
    """Forecast the ``expected`` event count per shard for each of the ``hours`` from ``start``.

    Only deliveries received before ``start`` are used for fitting. ``lower_bound`` and
    ``upper_bound`` form a 90% prediction interval; ``actual`` is the hour's count in the full feed.

    The baseline is the shard's mean times its day-of-week and hour-of-day factors. It is adjusted
    towards the history of each hour of the week as that hour accumulates data. Counts are modelled
    as overdispersed Poisson, since the rate itself is uncertain.
    """
    cleaned = col("usual")
    weight = col("weight")
    expected = col("expected")
    shard_key = ["shard"]
    slot_key = ["shard", "weekday", "hour"]

    # Each window partition holds at most one row per hour of a shard's calendar.
    def weighted_sum(value: Column, keys: list[str]) -> Column:
        return F.sum(value * weight).over(Window.partitionBy(keys))

    def weighted_mean(keys: list[str]) -> Column:
        return try_divide(weighted_sum(cleaned, keys), weighted_sum(lit(1), keys))

    def seasonal_factor(column: str) -> Column:
        return coalesce(
            try_divide(weighted_mean([*shard_key, column]), weighted_mean(shard_key)),
            lit(1.0),
        )

    median = F.median(when(weight > 0, col("known"))).over(Window.partitionBy(slot_key))
    is_burst = col("known") > median + _BURST_DEVIATIONS * sqrt(median + 1)
    baseline = col("smooth")
    correction = (weighted_sum(cleaned, slot_key) + _PRIOR_EVENTS) / (
        weighted_sum(baseline, slot_key) + _PRIOR_EVENTS
    )
    excess_variance = weighted_sum((cleaned - expected) ** 2 - expected, shard_key)
    dispersion = try_divide(excess_variance, weighted_sum(expected**2, shard_key))
    margin = _BAND_DEVIATIONS * sqrt(
        expected + greatest(dispersion, lit(0.0)) * expected**2
    )
    return (
        _compute_hourly_counts(feed, start, hours)
        .repartition(*shard_key)
        .withColumn("usual", when(is_burst, median).otherwise(col("known")))
        .withColumn(
            "smooth",
            weighted_mean(shard_key)
            * seasonal_factor("weekday")
            * seasonal_factor("hour"),
        )
        .withColumn("expected", baseline * correction)
        .withColumn("margin", margin)
        .filter(col("hour_start") >= start_of_day(start))
        .select(
            "shard",
            "hour_start",
            expected,
            greatest(expected - col("margin"), lit(0.0)).alias("lower_bound"),
            (expected + col("margin")).alias("upper_bound"),
            "actual",
        )
    )


def _compute_hourly_counts(feed: DataFrame, start: date, hours: int) -> DataFrame:
    """Return zero-filled hourly counts and decay weights for each shard seen before ``start``.

    ``known`` counts only the events received before ``start``.
    """
    cutoff = start_of_day(start)
    one_hour = expr("INTERVAL 1 HOUR")
    hour = col("hour_start")
    counts = (
        feed.groupBy(
            "shard", date_trunc("hour", "published_at").alias("hour_start"), "timepoint"
        )
        .agg(bool_or(col("received_at") < cutoff).alias("was_known"))
        .groupBy("shard", hour)
        .agg(count_if("was_known").alias("known"), count("*").alias("actual"))
    )
    first_hour = least(F.min(hour), cutoff - one_hour)
    last_hour = cutoff + one_hour * (hours - 1)
    calendar = (
        counts.filter(col("known") > 0)
        .groupBy("shard")
        .agg(sequence(first_hour, last_hour, one_hour).alias("hours"))
        .select("shard", explode("hours").alias("hour_start"))
    )
    half_lives = micros_between(hour, cutoff) / (_HALF_LIFE_DAYS * MICROS_PER_DAY)
    return (
        calendar.join(counts, ["shard", "hour_start"], "left")
        .fillna(0, subset=["known", "actual"])
        .withColumns(
            {
                "weekday": weekday(hour),
                "hour": F.hour(hour),
                "weight": when(hour < cutoff, F.pow(0.5, half_lives)).otherwise(0.0),
            }
        )
    )
