"""Predict which unverified directors and controllers will remain unverified."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from corpledger.functions.time import add_months
from corpledger.learning.classifier import Features, fit_and_save, with_score
from corpledger.operators.verification import (
    ROLE_KEY,
    is_verified,
    filter_fetched_before,
    build_roster,
)

_TYPICAL_AGE = 50


def predict_risk_scores(
    records: DataFrame, as_of: date, months: int, model_path: str
) -> DataFrame:
    """Predict the ``risk`` that each role unverified on ``as_of`` remains so ``months`` later.

    Only records fetched before ``as_of`` are used. The model is trained on the roles that were
    unverified ``months`` earlier, labelled with their verification status on ``as_of``.
    """
    history = filter_fetched_before(records, as_of)
    train_as_of = add_months(as_of, -months)
    examples = with_verification_outcome(
        _get_unverified_roles(history, train_as_of), build_roster(history, as_of)
    )
    model = fit_and_save(
        examples.dropna(subset="still_unverified"),
        _build_features(train_as_of, months),
        "still_unverified",
        model_path,
    )
    return with_score(
        _get_unverified_roles(history, as_of),
        _build_features(as_of, months),
        model,
        "risk",
    ).select(*ROLE_KEY, "company_number", "risk")


def with_verification_outcome(roles: DataFrame, later_roster: DataFrame) -> DataFrame:
    """Add a ``still_unverified`` flag from ``later_roster``; null for roles missing from it."""
    outcomes = later_roster.select(
        *ROLE_KEY, (~is_verified()).alias("still_unverified")
    )
    return roles.join(outcomes, ROLE_KEY, "left")


def _get_unverified_roles(records: DataFrame, as_of: date) -> DataFrame:
    roles = build_roster(
        filter_fetched_before(records, as_of), as_of, carry=["birth_year", "address"]
    )
    return roles.filter(~is_verified())


def _build_features(as_of: date, months: int) -> Features:
    age = as_of.year - col("birth_year").cast("double")
    return {
        "kind": col("role_kind"),
        "status": col("status"),
        "country": col("address.country"),
        "decades_older": when(age.between(16, 110), (age - _TYPICAL_AGE) / 10),
        "dated_within_span": col("verified_on") <= lit(add_months(as_of, months)),
    }
