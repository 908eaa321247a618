"""Queries that check the request log against the retry, quota and cooldown rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from corpledger.operators import audits
from corpledger.plans.inputs import resolve_output_dir
from corpledger.policy import DEFAULT_POLICY, FetchPolicy
from corpledger.runtime import run_concurrently
from corpledger.sources.raw import load_table
from corpledger.storage.tables import publish


def audit_retry_waits(
    spark: SparkSession, data_dir: str, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return retried failures, flagging retries sent before Retry-After or the backoff elapsed."""
    return audits.audit_retry_waits(load_table(spark, data_dir, "responses"), policy)


def audit_rate_window(
    spark: SparkSession, data_dir: str, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Check each attempt's position in its credential's sliding window against the quota."""
    return audits.audit_rate_window(load_table(spark, data_dir, "responses"), policy)


def audit_cooldowns(
    spark: SparkSession, data_dir: str, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the active cooldown for each attempt and flag violations."""
    return audits.audit_cooldowns(load_table(spark, data_dir, "responses"), policy)


def audit_retry_policy(
    spark: SparkSession, data_dir: str, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find requests with excessive, unnecessary or too few retries, or gaps in the attempt log."""
    return audits.audit_retry_policy(load_table(spark, data_dir, "responses"), policy)


def audit_shared_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of runs that used the same credential concurrently."""
    return audits.audit_shared_credentials(load_table(spark, data_dir, "responses"))


def audit_unlogged_usage(
    spark: SparkSession, data_dir: str, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return server-reported quota usage missing from the log, per credential and window."""
    return audits.audit_unlogged_usage(load_table(spark, data_dir, "responses"), policy)


def credential_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish and return the daily ``report`` per credential. Write breaches to ``evidence``."""
    output_dir = resolve_output_dir(spark, output_dir)
    audited = audits.audit_attempts(
        load_table(spark, data_dir, "responses"), policy
    ).checkpoint()
    report, _ = run_concurrently(
        spark,
        lambda: publish(audits.credential_scorecard(audited), f"{output_dir}/report"),
        lambda: publish(
            audited.filter(greatest(*audits.BREACHES)), f"{output_dir}/evidence"
        ),
    )
    return report


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find API or network outage periods across all runs."""
    return audits.find_outage_episodes(load_table(spark, data_dir, "responses"))
