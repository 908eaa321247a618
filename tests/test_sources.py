"""Tests for source file discovery and the JSON Lines request log. Corrupt lines are synthetic."""

import json
import re
from datetime import date

import pytest
from pyspark.sql.functions import concat, length, lit, repeat

from corpledger.operators.grouping import exclude_existing_keys
from corpledger.session import configure
from corpledger.sources.response_log import ResponseLog, parse_log_lines
from tests.support import at, collect_sorted_rows


def entry(response_id, **overrides):
    time = "2026-04-01T00:00:00.000001Z"
    required = {
        "run_id": "1",
        "request_id": "r",
        "attempt": 1,
        "credential_id": "label",
    }
    return json.dumps(
        {
            "response_id": response_id,
            "sent_at": time,
            "received_at": time,
            **required,
            **overrides,
        }
    )


def test_partition_discovery_parallelism_is_limited_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    try:
        n_tasks = int(configure(spark).conf.get(config_key))
    finally:
        spark.conf.set(config_key, original_value)
    assert n_tasks == max(spark.sparkContext.defaultParallelism, 32)


def test_large_body_is_not_flagged_as_malformed(spark):
    prefix, suffix = entry(1, body="@").split("@")
    line = concat(lit(prefix), repeat("id", 21_000_000), lit(suffix)).alias("line")
    parsed_df = parse_log_lines(spark.range(1).select(line))
    assert collect_sorted_rows(parsed_df.select("damage", length("entry.body"))) == [
        (None, 21_000_000)
    ]


def test_ingestion_deduplicates_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path
):
    valid = [entry(1, body='{"é": \n', headers={"A": None}), entry(2, body="", other=1)]
    malformed = [
        entry(3)[:-1],
        entry(4) + entry(5),
        entry(6, attempt="x"),
        f"[{entry(7)}]",
    ]
    incomplete = [entry(8, run_id=None)]
    log_path = tmp_path / "log.jsonl"
    log_path.write_text("\n".join([*valid, "", *malformed, *incomplete, *valid]))

    log = ResponseLog(spark, str(tmp_path / "log"))
    log.land(str(log_path))
    log.land(str(log_path))
    ingested_df = log.attempts.read()
    assert collect_sorted_rows(
        ingested_df, "response_id", "sent_day", "sent_at", "body", "headers"
    ) == [
        (1, date(2026, 4, 1), at(0.000001), '{"é": \n', [("A", None)]),
        (2, date(2026, 4, 1), at(0.000001), "", None),
    ]
    assert dict(collect_sorted_rows(log.quarantine.read(), "line", "damage")) == {
        **dict.fromkeys(malformed, "malformed"),
        **dict.fromkeys(incomplete, "missing_field"),
    }
    assert log.attempts.versions() == log.quarantine.versions() == [1]
    assert (tmp_path / "log/attempts/version=1/sent_day=2026-04-01").is_dir()
    new_df = exclude_existing_keys(
        ingested_df.checkpoint(), log.attempts.read(), log.attempts.key
    )
    plan = new_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*sent_day#\d+ >= 2026-04-01", plan)
