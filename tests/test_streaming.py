"""Tests for streaming output between micro-batches, including late data, replays and crashes."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from corpledger.sources.raw import read_stream
from corpledger.sources.schemas import RAW_TABLE_SCHEMAS
from corpledger.storage.tables import Table
from corpledger.streaming import feed, requests
from corpledger.streaming.compliance import live_compliance, live_exposure
from tests.support import at, profile, raw, collect_sorted_rows


class StreamJobHarness:
    """Run a streaming job one batch at a time, rebuilding it from storage for each batch."""

    def __init__(self, spark, base_dir, make_job, *table_names):
        self.spark = spark
        self.make_job = make_job
        self.output_dir = str(base_dir / "out")
        self.inboxes = {
            name: Table(spark, str(base_dir / name), RAW_TABLE_SCHEMAS[name])
            for name in table_names
        }
        self.delivered = 0
        for source in self.inboxes.values():
            source.location.create()

    def job(self):
        sources = self.inboxes.values()
        streams = [
            read_stream(self.spark, source.location.path, source.schema)
            for source in sources
        ]
        return self.make_job(*streams, self.output_dir)

    def deliver(self, **rows_by_table):
        for name, rows in rows_by_table.items():
            source = self.inboxes[name]
            batch_df = raw(self.spark, name, *rows, first=self.delivered + 1).coalesce(
                1
            )
            source.write(batch_df, source.latest_version() + 1)
            self.delivered += len(rows)

    def after(self, **rows_by_table):
        self.deliver(**rows_by_table)
        job = self.job()
        job.catch_up()
        return job.read()


@pytest.fixture
def feeder(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    return partial(StreamJobHarness, spark, tmp_path)


def change(time, status="active", **overrides):
    return {
        "timepoint": time,
        "published_at": at(time),
        "payload": profile(status),
        **overrides,
    }


def test_deleted_profile_is_restored_only_by_newer_valid_change(feeder):
    harness = feeder(feed.current_profiles, "change_feed")
    assert harness.after(change_feed=[change(1)]).count() == 1
    assert (
        harness.after(
            change_feed=[change(5, event_type="deleted", payload=None)]
        ).count()
        == 0
    )
    assert harness.after(change_feed=[change(3), change(7, payload="{")]).count() == 0
    assert collect_sorted_rows(
        harness.after(change_feed=[change(6, None)]), "company_status"
    ) == [(None,)]


def test_late_event_supersedes_status_alert(feeder):
    harness = feeder(feed.status_alerts, "change_feed")
    alerts = harness.after(change_feed=[change(1), change(9, "dissolved")])
    assert collect_sorted_rows(alerts, "timepoint", "new_status") == [(9, "dissolved")]
    alerts = harness.after(change_feed=[change(5, "dissolved"), change(9, "replayed")])
    assert collect_sorted_rows(alerts, "timepoint", "new_status") == [(5, "dissolved")]


def test_silence_alert_opens_updates_duration_and_closes(feeder):
    def collect_alerts_after(*deliveries):
        rows = [
            {"shard": shard, "received_at": at(hours=hour)}
            for shard, hour in deliveries
        ]
        return collect_sorted_rows(
            harness.after(change_feed=rows), "shard", "resumed_at", "silent_seconds"
        )

    harness = feeder(feed.silence_alerts, "change_feed")
    assert collect_alerts_after(("a", 0), ("b", 0), ("b", 6)) == []
    assert collect_alerts_after(("b", 7)) == [("a", None, 7 * 3600)]
    assert collect_alerts_after(("a", 8)) == [("a", at(hours=8), 8 * 3600)]


def test_change_is_rematched_when_earlier_fetch_arrives(feeder):
    harness = feeder(feed.change_to_fetch, "change_feed", "responses")
    after_cutoff, at_cutoff, immediate = (
        [{"sent_at": at(t)}] for t in (86_410.5, 86_410, 10)
    )
    lags = [
        collect_sorted_rows(
            harness.after(change_feed=[change(10)], responses=after_cutoff),
            "lag_seconds",
        ),
        collect_sorted_rows(harness.after(responses=at_cutoff), "lag_seconds"),
        collect_sorted_rows(harness.after(responses=immediate), "lag_seconds"),
    ]
    assert lags == [[(None,)], [(86_400,)], [(0,)]]


def test_retry_updates_request_outcome_and_run(feeder):
    harness = feeder(requests.run_progress, "responses")
    counts = harness.after(responses=[{"request_id": "r", "http_status": 500}])
    assert collect_sorted_rows(counts, "run_id", "ok", "incomplete") == [("run", 0, 1)]
    counts = harness.after(
        responses=[{"request_id": "r", "attempt": 2, "run_id": "next"}]
    )
    assert collect_sorted_rows(counts, "run_id", "ok", "incomplete") == [("next", 1, 0)]


def test_company_is_removed_when_last_role_ends(feeder):
    harness = feeder(
        partial(live_compliance, as_of=date(2026, 7, 1)), "officers", "controllers"
    )
    active = {"appointment_id": 1, "fetched_at": at(5)}
    resigned = {"appointment_id": 1, "fetched_at": at(9), "ended_on": date(2026, 7, 1)}
    assert collect_sorted_rows(
        harness.after(officers=[active]), "roles", "compliance"
    ) == [(1, "pending")]
    assert harness.after(officers=[resigned]).count() == 0
    assert harness.after(officers=[active]).count() == 0


def test_cyclic_exposure_clears_when_source_is_verified_and_ignores_stale_record(
    feeder,
):
    harness = feeder(partial(live_exposure, as_of=date(2026, 7, 1)), "controllers")
    unverified = {"control_id": 100, "company_number": "00000001", "fetched_at": at(5)}
    verified = {
        **unverified,
        "fetched_at": at(9),
        "verification": {"verified_on": at().date()},
    }
    ownership_edges = [
        {
            "controller_kind": "corporate",
            "registration_number": parent,
            "company_number": child,
        }
        for parent, child in [("1", "00000002"), ("2", "00000003"), (" 3", "00000002")]
    ]
    assert collect_sorted_rows(
        harness.after(controllers=[unverified, *ownership_edges])
    ) == [
        ("00000001", 0, "00000001", False),
        ("00000002", 1, "00000001", True),
        ("00000003", 2, "00000001", True),
    ]
    assert harness.after(controllers=[verified]).count() == 0
    assert harness.after(controllers=[unverified]).count() == 0


@pytest.mark.parametrize("crash_after_writing", [False, True])
def test_crash_recovery_does_not_lose_or_duplicate_rows(feeder, crash_after_writing):
    def simulate_crash(batch_df, version):
        if crash_after_writing:
            job.merge(batch_df, version)
        raise ConnectionError

    harness = feeder(requests.quota_usage, "responses")
    harness.after(responses=[{"response_id": 1, "sent_at": at(1)}])
    harness.deliver(responses=[{"response_id": 2, "sent_at": at(2)}])
    job = harness.job()
    with pytest.raises(StreamingQueryException):
        replace(job, merge=simulate_crash).catch_up()
    usage = harness.after(
        responses=[{"response_id": n, "sent_at": at(n)} for n in (1, 2, 3)]
    )
    assert collect_sorted_rows(usage, "window_start", "attempts") == [
        (at(minutes=m), 3) for m in range(-4, 1)
    ]


def test_replayed_batch_is_stored_and_quarantined_once(spark, feeder):
    harness = feeder(feed.ingest_snapshots, "change_feed")
    batch = [
        {"delivery_id": 1},
        {"delivery_id": 2, "payload": "[]"},
        {"delivery_id": 3, "event_type": "deleted", "payload": None},
    ]
    harness.after(change_feed=batch)
    assert collect_sorted_rows(harness.after(change_feed=batch), "fetched_at") == [
        (at(1),)
    ]
    quarantined_df = feed.open_feed_quarantine(spark, harness.output_dir).read()
    assert collect_sorted_rows(quarantined_df, "delivery_id", "violations") == [
        (2, "not_object")
    ]
