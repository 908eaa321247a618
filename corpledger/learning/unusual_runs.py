"""Anomaly detection for ingestion runs: fit a baseline and rank runs by deviation from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from corpledger.functions.http import is_outage
from corpledger.functions.time import seconds_between
from corpledger.operators.attempts import deduplicate_attempts
from corpledger.operators.fetches import compute_fetch_yield
from corpledger.operators.ordered import with_row_number

# Lower bound on the spread, so a feature that is nearly always zero does not dominate the score.
_MIN_SPREAD = 0.1
# Pseudocount added to the denominator of each proportion, so tiny runs do not cause false alarms.
_PRIOR_ATTEMPTS = 10


def compute_run_features(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute error, timing and yield features, as one ``value`` per ingestion run and ``trait``.

    Proportions and rates get variance-stabilising transforms, so differences are comparable across
    their range. Features that cannot be computed for a run are omitted.
    """
    status = col("http_status")
    attempts = col("attempts")
    deduplicated = deduplicate_attempts(
        responses.filter(isnotnull("company_number")),
        "run_id",
        "attempt",
        "http_status",
        "sent_at",
        "received_at",
    )
    error_conditions = {
        "not_found": status == 404,
        "rejected": (status >= 400) & (status < 500) & ~status.isin(404, 429),
        "throttled": status == 429,
        "outage": is_outage(status),
        "retried": col("attempt") > 1,
    }
    request_stats = deduplicated.groupBy("run_id").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ),
        count_if(status == 200).alias("served"),
        seconds_between(F.min("sent_at"), F.max("sent_at")).alias("seconds"),
        percentile_approx(seconds_between("sent_at", "received_at"), 0.5).alias(
            "latency"
        ),
    )
    key_counts = keys.groupBy("run_id").agg(F.count("*").alias("keys"))
    runs = request_stats.join(compute_fetch_yield(responses), "run_id").join(
        key_counts, "run_id", "full"
    )

    valid = col("first_seen") + col("unchanged") + col("changed")
    unrequested = greatest(col("keys") - zeroifnull(attempts - col("retried")), lit(0))
    features = {
        **{name: _share(col(name), attempts) for name in error_conditions},
        "unrequested_keys": _share(unrequested, col("keys")),
        "invalid_bodies": _share(col("served") - valid, col("served")),
        "changed_content": _share(col("changed"), attempts),
        "pace": log(try_divide(attempts - 1, "seconds")),
        "latency": log("latency"),
    }
    feature_cols = [value.alias(name) for name, value in features.items()]
    return runs.unpivot("run_id", feature_cols, "trait", "value").dropna()


def fit_baseline(features: DataFrame) -> DataFrame:
    """Estimate each feature's median (``typical``) and ``spread`` from outlier-robust quantiles."""
    # The 16th and 84th percentiles of a normal distribution are two standard deviations apart.
    quantiles = percentile_approx("value", [0.16, 0.5, 0.84])
    spread = greatest((quantiles[2] - quantiles[0]) / 2, lit(_MIN_SPREAD))
    return features.groupBy("trait").agg(
        quantiles[1].alias("typical"), spread.alias("spread")
    )


def rank_runs(
    features: DataFrame, baseline: DataFrame, anomaly_threshold: float = 6.0
) -> DataFrame:
    """Rank runs by anomaly ``score``, the Euclidean norm of their z-scores against the baseline.

    ``main_trait`` is the feature that deviates most, and ``deviation`` is its signed z-score.
    """
    z_score = (col("value") - col("typical")) / col("spread")
    top_feature = F.max(struct(F.abs(z_score), "trait", z_score.alias("deviation")))
    # The baseline is safe to broadcast: it has one row per feature, regardless of the run count.
    scored = (
        features.join(broadcast(baseline), "trait")
        .groupBy("run_id")
        .agg(
            F.round(sqrt(F.sum(z_score**2)), 6).alias("score"),
            top_feature["trait"].alias("main_trait"),
            top_feature["deviation"].alias("deviation"),
        )
        .withColumn("is_unusual", col("score") >= anomaly_threshold)
    )
    return with_row_number(scored, "rank", [desc("score"), "run_id"])


def _share(count: Column, total: Column) -> Column:
    return asin(sqrt(count / (total + _PRIOR_ATTEMPTS)))
