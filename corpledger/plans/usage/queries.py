"""Queries on request quota efficiency and which keys to fetch next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from corpledger.functions.time import add_months
from corpledger.operators import fetches, usage
from corpledger.plans.inputs import AS_OF, load_listed_keys, resolve_output_dir
from corpledger.policy import DEFAULT_POLICY, FetchPolicy
from corpledger.sources.raw import load_table
from corpledger.storage.tables import publish


def fetch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each run's profile attempts that returned new or changed content."""
    return fetches.compute_fetch_yield(load_table(spark, data_dir, "responses"))


def mistyped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed keys that are invalid company numbers, with their wasted quota and likely fix."""
    return fetches.mistyped_keys(
        load_listed_keys(spark, data_dir),
        load_table(spark, data_dir, "responses"),
        load_table(spark, data_dir, "profile_snapshots"),
    )


def approx_company_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``daily_sketches`` and estimate distinct companies served per day, week and month."""
    sketches = usage.build_daily_company_sketches(
        load_table(spark, data_dir, "responses")
    )
    published_sketches = publish(
        sketches, f"{resolve_output_dir(spark, output_dir)}/daily_sketches"
    )
    return usage.estimate_rolling_coverage(published_sketches)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per day and endpoint."""
    return usage.estimate_latency_percentiles(load_table(spark, data_dir, "responses"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: keys that account for at least 0.1% of all profile attempts."""
    return usage.find_heavy_hitters(load_table(spark, data_dir, "responses"))
