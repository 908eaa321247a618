"""Queries that classify, resolve, validate and hash the attempts in the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from corpledger.operators import attempts
from corpledger.operators.attempts import (
    deduplicate_attempts,
    filter_non_error_profile_responses,
)
from corpledger.operators.contracts import PROFILE_CONTRACT, check_profiles
from corpledger.operators.snapshots import with_payload_hash
from corpledger.plans.inputs import resolve_output_dir
from corpledger.policy import DEFAULT_POLICY, FetchPolicy
from corpledger.sources.raw import load_table
from corpledger.storage.tables import publish


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each attempt's result and flag whether it is retryable."""
    statuses = deduplicate_attempts(
        load_table(spark, data_dir, "responses"), "http_status"
    )
    return attempts.classify_responses(statuses)


def resolve_attempts(
    spark: SparkSession, data_dir: str, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each request's outcome and the attempt that determined it."""
    return attempts.resolve_attempts(load_table(spark, data_dir, "responses"), policy)


def throttle_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each attempt's retry and quota headers into typed columns."""
    parsed = attempts.with_throttle_columns(load_table(spark, data_dir, "responses"))
    return deduplicate_attempts(parsed, "retry_after", "remaining", "reset_epoch")


def validate_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate each profile. Write invalid rows to ``quarantine`` with their raw body."""
    responses = filter_non_error_profile_responses(
        load_table(spark, data_dir, "responses")
    )
    is_invalid = ~col("valid")
    validated = deduplicate_attempts(
        check_profiles(responses, "body"),
        "valid",
        "violations",
        *PROFILE_CONTRACT.columns,
        when(is_invalid, col("body")).alias("body"),
    ).checkpoint()
    rejected = validated.filter(is_invalid).select("response_id", "violations", "body")
    publish(rejected, f"{resolve_output_dir(spark, output_dir)}/quarantine")
    return validated.drop("body")


def payload_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payload hash of each profile body, as stored in the snapshot table."""
    responses = filter_non_error_profile_responses(
        load_table(spark, data_dir, "responses")
    )
    return deduplicate_attempts(
        with_payload_hash(responses, "body"), "company_number", "payload_hash"
    )
