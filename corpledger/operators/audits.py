"""Audits of a request log against the retry, quota and cooldown rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from corpledger.functions.http import is_outage, is_retriable
from corpledger.functions.time import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_to_micros,
    micros_between,
)
from corpledger.operators.attempts import deduplicate_attempts, with_throttle_columns
from corpledger.operators.grouping import skew_join, union_all
from corpledger.operators.ordered import (
    Ordering,
    order_by_time,
    agg_count,
    agg_max,
    with_lead,
    with_lag,
    with_running_aggregates,
)
from corpledger.operators.temporal import find_overlapping_intervals, with_rolling_sum
from corpledger.policy import DEFAULT_POLICY, FetchPolicy

BREACHES = ("early_retry", "quota_breach", "cooldown_breach")


def audit_retry_waits(
    responses: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """For each failed attempt that was retried, flag whether the retry was ``too_early``.

    The required delay is the server's Retry-After if present, otherwise the exponential backoff.
    Jitter is ignored because it can only increase the delay.
    """
    status = col("http_status")
    retry_after = col("retry_after")
    attempts = deduplicate_attempts(
        with_throttle_columns(responses),
        "request_id",
        "attempt",
        "sent_at",
        "received_at",
        is_retriable(status).alias("retriable"),
        when(status.isNotNull() & is_retriable(status), retry_after).alias(
            "retry_after"
        ),
    )
    attempt_order = Ordering(["request_id"], ["attempt", "response_id"])
    retried = with_lead(attempts, attempt_order, retried_at="sent_at").filter(
        col("retriable") & isnotnull("retried_at")
    )
    backoff = policy.initial_backoff_seconds * F.pow(2.0, col("attempt") - 1.0)
    required_seconds = coalesce(
        retry_after, least(backoff, lit(policy.max_backoff_seconds))
    )
    waited_micros = micros_between("received_at", "retried_at")
    return retried.select(
        "response_id",
        "request_id",
        "attempt",
        when(retry_after.isNull(), "backoff").otherwise("retry_after").alias("basis"),
        required_seconds.alias("required_seconds"),
        (waited_micros / MICROS_PER_SECOND).alias("waited_seconds"),
        (waited_micros < F.round(required_seconds * MICROS_PER_SECOND)).alias(
            "too_early"
        ),
    )


def audit_rate_window(
    responses: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add each attempt's per-credential sliding window count, ``in_window``, and flag breaches.

    An attempt sent exactly one window earlier is excluded from the count.
    """
    counted = _with_window_count(
        deduplicate_attempts(responses, "credential_id", "sent_at"), policy
    )
    return counted.withColumn("breach", col("in_window") > policy.max_requests)


def audit_cooldowns(
    responses: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Check each attempt against the latest cooldown deadline previously reported by the server."""
    attempts = deduplicate_attempts(
        with_throttle_columns(responses),
        "credential_id",
        "sent_at",
        _quota_reset_deadline(policy),
    )
    return _with_cooldown(attempts).withColumn("breach", _violates_cooldown())


def audit_retry_policy(
    responses: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find requests retried too often or unnecessarily, abandoned early, or misnumbered."""
    sort_key = struct("attempt", "response_id")
    is_terminal = ~is_retriable(col("http_status"))
    attempt_count = count("*")
    last_attempt = F.max("attempt")
    is_contiguous = (
        (F.min("attempt") == 1)
        & (last_attempt == attempt_count)
        & (count_distinct("attempt") == attempt_count)
    )
    flags = {
        "over_cap": last_attempt > policy.max_attempts,
        "retried_after_final": coalesce(
            F.min(when(is_terminal, sort_key)) < F.max(sort_key), lit(False)
        ),
        "abandoned": ~max_by(is_terminal, sort_key)
        & (last_attempt < policy.max_attempts),
        "misnumbered": ~is_contiguous,
    }
    return (
        deduplicate_attempts(responses, "request_id", "attempt", "http_status")
        .groupBy("request_id")
        .agg(
            attempt_count.alias("attempts"),
            *(flag.alias(name) for name, flag in flags.items()),
        )
        .filter(greatest(*flags))
    )


def audit_shared_credentials(responses: DataFrame) -> DataFrame:
    """Find pairs of runs that used a credential concurrently and count attempts in each overlap.

    Rate limiting is per run, so concurrent runs can exceed the shared quota without detecting it.
    """
    run_key = ["credential_id", "run_id"]
    run_intervals = responses.groupBy(run_key).agg(
        F.min("sent_at").alias("start"), F.max("received_at").alias("end")
    )
    overlaps = find_overlapping_intervals(
        run_intervals, ["credential_id"], "run_id", "start", "end"
    ).select(
        "credential_id",
        least("run_id", "later_run_id").alias("run_a"),
        greatest("run_id", "later_run_id").alias("run_b"),
        col("later_start").alias("overlap_start"),
        least("end", "later_end").alias("overlap_end"),
    )

    # A run's attempt count in an overlap is its running count at the end minus that just before
    # the start. Unioning boundary rows with the attempts avoids joining attempts to every overlap.
    sign = col("sign")
    boundaries = (
        overlaps.withColumn("run_id", explode(array("run_a", "run_b")))
        .withColumn("sign", explode(lit([-1, 1])))
        .withColumn("sent_at", expr("if(sign < 0, overlap_start, overlap_end)"))
    )
    attempts = deduplicate_attempts(responses, *run_key, "sent_at").withColumn(
        "sign", lit(0)
    )
    ordering = order_by_time(
        run_key, "sent_at", "sign", "response_id", "run_a", "run_b"
    )
    timeline = with_running_aggregates(
        union_all(attempts, boundaries), ordering, so_far=agg_count(sign == 0)
    )
    return (
        timeline.filter(sign != 0)
        .groupBy(overlaps.columns)
        .agg(F.sum(sign * col("so_far")).alias("attempts"))
    )


def audit_unlogged_usage(
    responses: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the usage missing from the log for each quota window reported by the server."""
    window_end = col("window_end")
    windows = (
        with_throttle_columns(responses)
        .withColumn("window_end", epoch_to_micros(col("reset_epoch")))
        .filter((window_end - unix_micros("sent_at")).between(1, policy.window_micros))
        .groupBy("credential_id", "window_end")
        .agg((policy.max_requests - F.min("remaining")).alias("server_used"))
    )
    # Add a zero-weight row at each window's last microsecond, sorted after any tied attempts.
    timeline = union_all(
        deduplicate_attempts(
            responses, "credential_id", unix_micros("sent_at").alias("at")
        ),
        windows.withColumn("at", window_end - 1),
    )
    counted = with_rolling_sum(
        timeline,
        "logged",
        keys=["credential_id"],
        micros=col("at"),
        ties=["window_end", "response_id"],
        width=policy.window_micros,
        weight=window_end.isNull().cast("int"),
    )
    return counted.filter(window_end.isNotNull()).select(
        "credential_id",
        timestamp_micros(window_end).alias("window_end"),
        "server_used",
        "logged",
        greatest(col("server_used") - col("logged"), lit(0)).alias("unlogged"),
    )


def audit_attempts(
    responses: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each attempt with the retry, quota and cooldown flags listed in `BREACHES`."""
    attempts = deduplicate_attempts(
        with_throttle_columns(responses),
        "credential_id",
        "run_id",
        "sent_at",
        "http_status",
        _quota_reset_deadline(policy),
    )
    early_retries = audit_retry_waits(responses, policy).filter("too_early")
    return (
        _with_cooldown(_with_window_count(attempts, policy))
        .join(early_retries.select("response_id", "too_early"), "response_id", "left")
        .withColumns(
            {
                "early_retry": isnotnull("too_early"),
                "quota_breach": col("in_window") > policy.max_requests,
                "cooldown_breach": _violates_cooldown(),
            }
        )
        .drop("too_early")
    )


def credential_scorecard(audited: DataFrame) -> DataFrame:
    """Aggregate the output of `audit_attempts` by credential and day."""
    return audited.groupBy("credential_id", to_date("sent_at").alias("day")).agg(
        count("*").alias("attempts"),
        count_distinct("run_id").alias("runs"),
        count_if(col("http_status") == 429).alias("throttled"),
        count_if("early_retry").alias("early_retries"),
        count_if("quota_breach").alias("quota_breaches"),
        count_if("cooldown_breach").alias("cooldown_breaches"),
        F.max("in_window").alias("peak_in_window"),
        bool_and(~greatest(*BREACHES)).alias("compliant"),
    )


def find_outage_episodes(
    responses: DataFrame, min_failures: int = 3, max_gap_minutes: int = 5
) -> DataFrame:
    """Find API or network outages across all credentials.

    A minute counts as an outage if at least ``min_failures`` of its attempts, and at least half,
    failed. Outage minutes that start at most ``max_gap_minutes`` apart form one episode.
    """
    attempts = deduplicate_attempts(
        responses,
        "run_id",
        date_trunc("minute", "sent_at").alias("minute"),
        is_outage(col("http_status")).alias("failed"),
    )
    failures = col("failures")
    outage_minutes = (
        attempts.groupBy("minute")
        .agg(count("*").alias("attempts"), count_if("failed").alias("failures"))
        .filter((failures >= min_failures) & (2 * failures >= col("attempts")))
    )
    minute_order = order_by_time([], "minute")
    is_same_episode = (
        micros_between("previous", "minute") <= max_gap_minutes * MICROS_PER_MINUTE
    )
    episode_minutes = with_running_aggregates(
        with_lag(outage_minutes, minute_order, previous="minute"),
        minute_order,
        started_at=agg_max(when(is_same_episode, None).otherwise(col("minute"))),
    ).checkpoint()
    episodes = episode_minutes.groupBy("started_at").agg(
        (F.max("minute") + expr("INTERVAL 1 MINUTE")).alias("ended_at"),
        count("*").alias("bad_minutes"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
    )
    affected_runs = (
        skew_join(attempts.filter("failed"), episode_minutes, ["minute"], "inner")
        .groupBy("started_at")
        .agg(count_distinct("run_id").alias("runs_hit"))
    )
    return episodes.join(affected_runs, "started_at")


def _with_window_count(attempts: DataFrame, policy: FetchPolicy) -> DataFrame:
    return with_rolling_sum(
        attempts,
        "in_window",
        keys=["credential_id"],
        micros=unix_micros("sent_at"),
        ties=["response_id"],
        width=policy.window_micros,
        weight=lit(1),
    )


def _quota_reset_deadline(policy: FetchPolicy) -> Column:
    """Return the reset time if the quota is nearly exhausted and resets after the response."""
    reset_micros = epoch_to_micros(col("reset_epoch"))
    is_quota_low = col("remaining") <= policy.safety_margin
    needs_cooldown = is_quota_low & (reset_micros > unix_micros("received_at"))
    return when(needs_cooldown, timestamp_micros(reset_micros)).alias("deadline")


def _with_cooldown(attempts: DataFrame) -> DataFrame:
    return with_running_aggregates(
        attempts,
        order_by_time(["credential_id"], "sent_at", "response_id"),
        cooldown_until=agg_max("deadline", include_current=False),
    ).drop("deadline")


def _violates_cooldown() -> Column:
    return coalesce(col("sent_at") < col("cooldown_until"), lit(False))
