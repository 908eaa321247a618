"""Streaming jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from corpledger.operators import attempts
from corpledger.policy import DEFAULT_POLICY, FetchPolicy
from corpledger.streaming.job import StreamJob, build_derived_job, build_upsert_job

_SLIDES_PER_WINDOW = 5


def run_progress(
    responses: DataFrame, output_dir: str, policy: FetchPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Maintain request counts by run and outcome, reclassifying requests as retries arrive."""
    return build_derived_job(
        attempts.resolve_attempts(responses, policy, carry=()),
        output_dir,
        fact_key=["request_id"],
        key=["run_id"],
        group=["run_id"],
        derive=attempts.run_progress,
    )


def quota_usage(
    responses: DataFrame, output_dir: str, policy: FetchPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Count attempts per credential in quota windows that slide by a fifth of their duration."""
    duration = policy.window_micros
    slide = policy.window_micros // _SLIDES_PER_WINDOW
    window = F.window("sent_at", f"{duration} microseconds", f"{slide} microseconds")
    attempt_count = col("attempts")
    usage_df = (
        responses.select("response_id", "credential_id", "sent_at", "http_status")
        .dropDuplicates(["response_id"])
        .groupBy("credential_id", window)
        .agg(
            count("*").alias("attempts"),
            count_if(col("http_status") == 429).alias("throttled"),
        )
        .select(
            "credential_id",
            col("window.start").alias("window_start"),
            attempt_count,
            "throttled",
            (attempt_count / policy.max_requests).alias("quota_share"),
            (attempt_count > policy.max_requests).alias("over_quota"),
        )
    )
    return build_upsert_job(usage_df, output_dir, key=["credential_id", "window_start"])
