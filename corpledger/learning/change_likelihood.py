"""Prediction of profile changes in the coming months, based on snapshot history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    log,
    max_by,
    struct,
)

from corpledger.functions.canonical import payload_digest
from corpledger.functions.text import normalize_code
from corpledger.functions.time import add_months, start_of_day
from corpledger.learning.classifier import Features, fit_and_save, with_score
from corpledger.operators.contracts import parse_valid_profiles
from corpledger.operators.snapshots import SNAPSHOT_ORDER

# Smoothing prior for each company's change rate: one change in this many days.
_PRIOR_DAYS_PER_CHANGE = 180


def predict_change_scores(
    snapshots: DataFrame, start: date, months: int, model_path: str
) -> DataFrame:
    """Predict each company's change probability (``score``) in the ``months`` from ``start``.

    The model is trained on the equal-length window just before ``start``. Features come from the
    history before that window, and the label is whether different content was seen afterwards.
    ``digest`` is the content hash of the company's latest profile.
    """
    versions = (
        parse_valid_profiles(snapshots, "payload")
        .select(
            "company_number",
            *SNAPSHOT_ORDER,
            "company_status",
            "company_type",
            payload_digest("payload").alias("digest"),
        )
        .checkpoint()
    )
    cutoff = add_months(start, -months)
    before_cutoff = col("fetched_at") < start_of_day(cutoff)
    training_data = _with_changed_label(
        _summarize_company_history(versions.filter(before_cutoff)),
        versions.filter(~before_cutoff),
    )
    model = fit_and_save(training_data, _build_features(cutoff), "changed", model_path)
    return with_score(
        _summarize_company_history(versions), _build_features(start), model, "score"
    )


def with_feed_outcome(
    scores: DataFrame, feed: DataFrame, start: date, months: int
) -> DataFrame:
    """Add each scored company's ``changed`` label from feed events in the prediction window."""
    published_at = col("published_at")
    in_window = (published_at >= start_of_day(start)) & (
        published_at < start_of_day(add_months(start, months))
    )
    changes = parse_valid_profiles(
        feed.filter(in_window & (col("event_type") == "changed")), "payload"
    )
    labeled = _with_changed_label(
        scores, changes.withColumn("digest", payload_digest("payload"))
    )
    return labeled.select("company_number", "score", "changed")


def _summarize_company_history(versions: DataFrame) -> DataFrame:
    """Return each company's latest version, distinct digest count and first fetch time."""
    version = struct("company_status", "company_type", "digest")
    return (
        versions.groupBy("company_number")
        .agg(
            max_by(version, struct(*SNAPSHOT_ORDER)).alias("newest"),
            count_distinct("digest").alias("contents"),
            F.min("fetched_at").alias("known_since"),
        )
        .select("company_number", "newest.*", "contents", "known_since")
    )


def _with_changed_label(companies: DataFrame, later_versions: DataFrame) -> DataFrame:
    """Add ``changed``, true if any later ``digest`` differs. Checking the min and max suffices."""
    digest_bounds = later_versions.groupBy("company_number").agg(
        F.min("digest").alias("least"), F.max("digest").alias("greatest")
    )
    has_changed = (col("least") != col("digest")) | (col("greatest") != col("digest"))
    return companies.join(digest_bounds, "company_number", "left").select(
        *companies.columns, coalesce(has_changed, lit(False)).alias("changed")
    )


def _build_features(as_of: date) -> Features:
    history_days = greatest(datediff(lit(as_of), "known_since"), lit(0))
    return {
        "status": normalize_code("company_status"),
        "type": col("company_type"),
        "change_rate": log(
            col("contents") / (1 + history_days / _PRIOR_DAYS_PER_CHANGE)
        ),
    }
