"""Tests for physical plan properties that determine scalability."""

import re

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id, unix_micros, zeroifnull

from corpledger.operators import ordered, search, temporal
from corpledger.operators.batches import get_listed_requests
from corpledger.operators.grouping import skew_join
from corpledger.operators.snapshots import snapshot_history
from corpledger.plans.catalog import discover_queries
from corpledger.runtime import materialize
from tests.support import data_dir, make_df, profile, raw


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_records(rows, column):
    """Execute ``rows`` and count the records written by shuffles that include ``column``."""
    rows.collect()
    nodes = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    for node in nodes:
        if node.nodeName() == "Exchange" and f"{column}#" in node.output().toString():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = [node.children().apply(n) for n in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total


@pytest.fixture
def query_plan(spark, settings, monkeypatch):
    """Return a function that renders a query's plan after those of its materialized window inputs."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    materialized_inputs = []

    def spy_materialize(rows):
        materialized_inputs.append(rows)
        return materialize(rows)

    def render_plans(name):
        result_df = discover_queries()[name](spark, data_dir("sf0.001"))
        return "\n".join(map(plan_of, [*materialized_inputs, result_df]))

    monkeypatch.setattr(ordered, "materialize", spy_materialize)
    return render_plans


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame spanning ten days, with a third of the rows sharing one key."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id % 5000) AS key",
        "timestamp_seconds(id * 10) AS time",
    )


@pytest.mark.parametrize(
    "name",
    ["resolve_attempts", "audit_cooldowns", "snapshot_counts", "new_snapshots"],
)
def test_unused_body_and_payload_columns_are_pruned(query_plan, name):
    scans = re.findall(r"ReadSchema: .*", query_plan(name))
    assert scans and not any(re.search(r"\b(body|payload):", scan) for scan in scans)


@pytest.mark.parametrize(
    "name", ["latest_profiles", "status_history", "compliance_rollup"]
)
def test_profiles_are_parsed_once_without_python_udfs(query_plan, name):
    plan = query_plan(name)
    assert plan.count("from_json(") == 1 and "Python" not in plan


def test_status_filter_is_pushed_down_and_hashing_uses_one_arrow_udf(query_plan):
    plan = query_plan("lost_reversions")
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(http_status,200\)", plan)
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def numbered(rows):
    ordering = ordered.order_by_time(["key"], "time", "id")
    return ordered.with_running_aggregates(rows, ordering, n=ordered.agg_count())


def recent_rows(rows):
    return temporal.with_rolling_sum(
        rows, "n", ["key"], unix_micros("time"), ["id"], width=10**8, weight=lit(1)
    )


def looked_up(rows):
    lookup_df = rows.filter("id < 5000")
    joined_df = temporal.as_of_join(rows, lookup_df, ["key"], "time", ["time", "id"])
    return joined_df.withColumn("n", zeroifnull("match.id") + 1)


@pytest.mark.parametrize("time", ["time", "timestamp_seconds(0)"])
@pytest.mark.parametrize("window", [numbered, recent_rows, looked_up])
def test_hot_key_is_split_across_partitions_even_with_tied_times(
    lopsided, settings, window, time
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = window(lopsided.withColumn("time", expr(time)).repartition("key")).filter(
        "n > 0"
    )
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 5


def test_window_shuffles_each_row_once_with_small_summary_overhead(lopsided):
    assert 90_000 < count_shuffled_records(numbered(lopsided), "key") < 91_000


def test_skew_join_with_aggregate_splits_hot_key(lopsided, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    joined_df = skew_join(lopsided, lopsided.groupBy("key").count(), ["key"], "left")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_single_run_shuffles_only_its_bodies_and_detects_cross_run_retries(spark):
    target_responses = [
        {
            "run_id": "m",
            "company_number": "a",
            "request_id": "request-3a",
            "body": profile(),
        },
        {
            "run_id": "m",
            "company_number": "b",
            "request_id": "shared",
            "http_status": 503,
        },
        {
            "run_id": "z",
            "company_number": "b",
            "request_id": "shared",
            "attempt": 2,
            "body": "{}",
        },
    ]
    other_responses = [{"run_id": "az"[n % 2], "body": profile()} for n in range(500)]
    keys = make_df(
        spark, "run_id string, company_number string", ("m", "a"), ("m", "b")
    )
    requests = get_listed_requests(
        keys, raw(spark, "responses", *target_responses, *other_responses)
    )
    assert count_shuffled_records(requests, "body") == 2
    assert [(row.company_number, row.outcome) for row in requests.collect()] == [
        ("a", "ok")
    ]


def test_snapshot_lookup_shuffles_only_requested_company_payloads(spark):
    snapshots = raw(
        spark, "profile_snapshots", *({"company_number": str(n % 9)} for n in range(90))
    )
    history = snapshot_history(
        snapshots, make_df(spark, "company_number string", ("1",), ("7",))
    )
    assert count_shuffled_records(history, "payload") == 20


@pytest.mark.parametrize("name", ["select_search_pages", "search_completeness"])
def test_search_filter_is_pushed_down_to_skip_profile_bodies(
    query_plan, monkeypatch, name
):
    # Stub follow_chain: it materializes its input, which would hide the scans from the plan.
    monkeypatch.setattr(
        search, "follow_chain", lambda df, *_: df.withColumn("complete", lit(True))
    )
    scans = re.findall(r"PushedFilters: .*\bbody:", query_plan(name))
    assert scans and all("IsNotNull(search_text)" in scan for scan in scans)
