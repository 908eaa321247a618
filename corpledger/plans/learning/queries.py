"""Queries that fit a model and apply it.

Models are saved to ``model`` and classifier holdout metrics to ``quality``. Predictions are
backtested on a period before the reporting date so they can be compared with actual outcomes.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from corpledger.functions.time import add_months
from corpledger.learning import (
    change_likelihood,
    identities,
    person_match,
    unusual_runs,
    verification_risk,
)
from corpledger.learning.classifier import evaluate_classifier, with_score
from corpledger.learning.volume_forecast import forecast_volume
from corpledger.plans.inputs import (
    AS_OF,
    load_role_records,
    load_full_roster,
    load_listed_keys,
    resolve_output_dir,
)
from corpledger.sources.raw import load_table
from corpledger.storage.tables import publish

_MONTHS_PER_QUARTER = 3
_HELD_OUT_MONTHS = 2


def learn_person_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict the match probability of each director and individual controller in a company."""
    output_dir = resolve_output_dir(spark, output_dir)
    roles = person_match.get_person_roles(
        load_role_records(spark, data_dir)
    ).checkpoint()
    labels = person_match.get_latest_labels(
        load_table(spark, data_dir, "match_labels"),
        test_from=add_months(as_of, -_HELD_OUT_MONTHS),
    )
    model = person_match.fit_match_model(roles, labels, f"{output_dir}/model")
    pairs = person_match.score_company_pairs(roles, labels, model).checkpoint()
    test_pairs = pairs.filter("label_use = 'test'")
    publish(
        evaluate_classifier(test_pairs, "score", "same_person"), f"{output_dir}/quality"
    )
    return pairs.drop("same_person")


def learn_person_identities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Resolve each role to a person, allowing for misspellings, initials and multiple IDs."""
    output_dir = resolve_output_dir(spark, output_dir)
    roles = person_match.get_person_roles(
        load_role_records(spark, data_dir)
    ).checkpoint()
    descriptions = identities.compute_description_frequencies(roles)
    labels = load_table(spark, data_dir, "identity_labels")
    pairs = identities.build_labelled_pairs(
        roles, descriptions, labels, add_months(as_of, -1)
    )
    model = identities.fit_identity_model(pairs, f"{output_dir}/model")
    test_pairs = with_score(
        pairs.filter("held_out"), identities.build_identity_features(), model, "score"
    )
    publish(
        evaluate_classifier(test_pairs, "score", "same_person"), f"{output_dir}/quality"
    )
    return identities.resolve_identities(roles, descriptions, model)


def learn_change_likelihood(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict each profile's change probability for the last quarter and add the feed outcome."""
    output_dir = resolve_output_dir(spark, output_dir)
    start = add_months(as_of, -_MONTHS_PER_QUARTER)
    snapshots = load_table(spark, data_dir, "profile_snapshots")
    scores = change_likelihood.predict_change_scores(
        snapshots, start, _MONTHS_PER_QUARTER, f"{output_dir}/model"
    )
    feed = load_table(spark, data_dir, "change_feed")
    labelled_scores = change_likelihood.with_feed_outcome(
        scores, feed, start, _MONTHS_PER_QUARTER
    ).checkpoint()
    publish(
        evaluate_classifier(labelled_scores, "score", "changed"),
        f"{output_dir}/quality",
    )
    return labelled_scores


def learn_verification_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict the risk that roles unverified a quarter ago stay unverified and add the outcome."""
    output_dir = resolve_output_dir(spark, output_dir)
    records = load_role_records(spark, data_dir)
    start = add_months(as_of, -_MONTHS_PER_QUARTER)
    scores = verification_risk.predict_risk_scores(
        records, start, _MONTHS_PER_QUARTER, f"{output_dir}/model"
    )
    labelled_scores = verification_risk.with_verification_outcome(
        scores, load_full_roster(spark, data_dir, as_of)
    ).checkpoint()
    publish(
        evaluate_classifier(labelled_scores, "risk", "still_unverified"),
        f"{output_dir}/quality",
    )
    return labelled_scores


def learn_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 14
) -> DataFrame:
    """Return forecast and actual hourly event counts per shard for the last ``days`` days."""
    feed = load_table(spark, data_dir, "change_feed")
    return forecast_volume(feed, as_of - timedelta(days=days), hours=24 * days)


def learn_unusual_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank ingestion runs by anomalies in errors, throughput and yield, and report the reason."""
    responses = load_table(spark, data_dir, "responses")
    features = unusual_runs.compute_run_features(
        load_listed_keys(spark, data_dir), responses
    ).checkpoint()
    model_path = f"{resolve_output_dir(spark, output_dir)}/model"
    return unusual_runs.rank_runs(
        features, publish(unusual_runs.fit_baseline(features), model_path)
    )
