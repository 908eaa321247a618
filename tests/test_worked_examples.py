"""Report tests on small datasets with hand-computed expected results, including ties and nulls."""

from datetime import date

import pytest

from corpledger.plans.catalog import discover_queries
from corpledger.storage.tables import read_published
from tests.support import at, profile, collect_sorted_rows, write_raw_tables

ONE, TWO, THREE, FOUR = (f"0000000{n}" for n in range(1, 5))
A, B = profile("active"), profile("dissolved")
APRIL, MAY, JUNE, JULY = (date(2026, month, 1) for month in range(4, 8))


@pytest.fixture
def register(spark, tmp_path):
    """Provide a factory that writes raw tables and returns a function to run queries by name."""

    def make_query_runner(**tables):
        input_dir = write_raw_tables(tmp_path, **tables)
        return lambda name, **options: collect_sorted_rows(
            discover_queries()[name](spark, input_dir, **options)
        )

    return make_query_runner


def test_snapshot_reports(register):
    run_query = register(
        key_lines=[{"line_text": text} for text in (ONE, f" {ONE}", "1", "unknown")],
        profile_snapshots=[
            {"fetched_at": at(days=70), "payload": A, "payload_hash": "stale"},
            {"fetched_at": at(), "payload": A},
            {"fetched_at": at(), "payload": profile(None)},
            {"company_number": TWO, "fetched_at": at(), "payload": "[]"},
        ],
    )
    recency = [row[:3] for row in run_query("snapshot_history")]
    assert recency == [(1, ONE, 1), (2, ONE, 3), (3, ONE, 2)]
    assert run_query("snapshot_counts") == [
        (ONE, 3, 2, at(), at(days=70)),
        (TWO, 1, 1, at(), at()),
    ]
    assert run_query("status_transitions") == [
        ("active", "unknown", 1, 1, 1.0, 0.0),
        ("unknown", "active", 1, 1, 1.0, 70.0),
    ]
    assert run_query("profile_field_changes") == [
        (1, "company_status", ONE, at(days=70), "changed", "null", '"active"'),
        (3, "company_status", ONE, at(), "changed", '"active"', "null"),
    ]
    assert run_query("register_month_ends") == [
        (APRIL, "unknown", "unknown", 1, 1),
        (MAY, "unknown", "unknown", 1, 0),
        (JUNE, "active", "unknown", 1, 0),
    ]
    assert run_query("snapshot_integrity") == [
        (1, "hash_mismatch", ONE),
        (1, "repeated_content", ONE),
        (2, "missing_hash", ONE),
        (3, "missing_hash", ONE),
        (4, "invalid_profile", TWO),
        (4, "missing_hash", TWO),
    ]


def test_retry_reports(spark, register, tmp_path):
    attempts = [("hasty", 1, 503, 0), ("hasty", 2, 200, 0.5), ("stubborn", 1, 404, 10)]
    attempts += [
        ("stubborn", 2, 200, 20),
        ("quitter", 1, None, 30),
        ("late", 6, 200, 40),
    ]
    responses = [
        {
            "request_id": request_id,
            "attempt": attempt,
            "http_status": status,
            "sent_at": at(offset),
        }
        for request_id, attempt, status, offset in attempts
    ]
    run_query = register(responses=responses)
    assert run_query("audit_retry_policy") == [
        ("late", 1, True, False, False, True),
        ("quitter", 1, False, False, True, False),
        ("stubborn", 2, False, True, False, False),
    ]
    scorecard = run_query("credential_scorecard", output_dir=str(tmp_path))
    assert [row[:8] + row[9:] for row in scorecard] == [
        ("label", APRIL, 6, 1, 0, 1, 0, 0, False)
    ]
    assert collect_sorted_rows(
        read_published(spark, f"{tmp_path}/evidence"), "response_id"
    ) == [(1,)]


def test_feed_reports(register):
    deliveries = [
        ("a", 1, 0, 600),
        ("a", 1, 0, 600.5),
        ("a", 5, 3600, 3599),
        ("b", 3, 10, 10),
    ]
    feed = [
        {
            "shard": shard,
            "timepoint": offset,
            "published_at": at(sent),
            "received_at": at(received),
        }
        for shard, offset, sent, received in deliveries
    ]
    run_query = register(change_feed=feed)
    assert run_query("feed_gaps") == [("a", 2, 4, 3, at(0), at(3600))]
    assert run_query("stream_feed_volume") == [
        ("a", at(0), 2, 1, 1, 1, 600.5),
        ("a", at(3600), 1, 1, 0, 0, -1.0),
        ("b", at(0), 1, 1, 0, 0, 0.0),
    ]


def test_verification_reports(register):
    def make_officer(appointment_id, company_number, verified_on=None, **overrides):
        verification = {"verified_on": verified_on, "due_on": MAY}
        row = {
            "appointment_id": appointment_id,
            "company_number": company_number,
            "person_id": 7,
        }
        return {**row, "verification": verification, **overrides}

    birth_fields = {"birth_year": 1970, "birth_month": 4}
    late_date = date(2026, 5, 4)
    officers = [
        make_officer(1, ONE, MAY),
        make_officer(1, ONE),
        make_officer(1, ONE, late_date),
        make_officer(2, TWO),
        make_officer(3, TWO),
    ]
    officers += [
        make_officer(4, THREE, person_id=8, full_name="VANE, Ida", **birth_fields)
    ]
    controller = {
        "full_name": "Dr Ida Vane",
        "verification": {"verified_on": MAY, "due_on": MAY},
    }
    run_query = register(officers=officers, controllers=[controller | birth_fields])
    assert run_query("verification_changes") == [
        ("controller", 1, 1, ONE, at(1), "verified", None, MAY),
        ("director", 1, 1, ONE, at(1), "verified", None, MAY),
        ("director", 2, 1, ONE, at(2), "withdrawn", MAY, None),
        ("director", 3, 1, ONE, at(3), "verified", None, late_date),
    ]
    assert run_query("verification_timeliness") == [
        ("controller", MAY, 1, 1, 0, 0, None),
        ("director", MAY, 4, 0, 1, 3, 3.0),
    ]
    assert run_query("director_exposure") == [
        (7, 2, 1, 1, True, 1),
        (8, 1, 1, 1, False, 1),
    ]
    assert run_query("person_clusters") == [
        ("controller", 1, "director", 4, 2, False),
        ("director", 1, "director", 1, 3, False),
        ("director", 2, "director", 1, 3, True),
        ("director", 3, "director", 1, 3, True),
        ("director", 4, "director", 4, 2, True),
    ]
    assert [
        (row[1], row[3], row[6], row[9]) for row in run_query("company_timeline")[:7]
    ] == [
        (1, "controller", "first_seen", None),
        (2, "controller", "verified", MAY),
        (3, "director", "first_seen", None),
        (4, "director", "verified", MAY),
        (5, "director", "withdrawn", None),
        (6, "director", "verified", late_date),
        (1, "director", "first_seen", None),
    ]
    trend = {
        row[0]: row[2:] for row in run_query("compliance_trend") if row[1] == "director"
    }
    assert (len(trend), trend[APRIL], trend[JUNE]) == (
        12,
        (0, 0, 0, 0, None),
        (4, 1, 0, 3, 0.25),
    )


def test_ownership_reports(register):
    def make_owner(registration_number, company_number, **overrides):
        statement = {
            "controller_kind": "corporate",
            "registration_number": registration_number,
        }
        return {**statement, "company_number": company_number, **overrides}

    controllers = [
        {},
        make_owner("1", TWO, natures=["shares-25-to-50"], full_name="Acme Limited"),
        make_owner(
            " 0 1",
            TWO,
            natures=["shares-50-to-75", "votes-75-to-100"],
            full_name="Twin Ltd",
        ),
        make_owner("2", THREE, started_on=JULY, full_name="ACME"),
        make_owner("3", THREE),
        make_owner("junk", FOUR, full_name="The Acme"),
        make_owner("1", FOUR, ended_on=JULY),
    ]
    same_name_profiles = [
        {"company_number": n, "payload": profile(company_name="TWIN")}
        for n in (TWO, THREE)
    ]
    run_query = register(
        controllers=controllers, profile_snapshots=[{}, *same_name_profiles]
    )
    edges = run_query("ownership_edges")
    assert edges == [(ONE, TWO, 2, 0.5), (TWO, THREE, 1, 0), (THREE, THREE, 1, 0)]
    assert run_query("unverified_propagation") == [
        (ONE, 0, ONE, False),
        (TWO, 1, ONE, True),
        (THREE, 2, ONE, True),
    ]
    assert run_query("exposure_changes") == [
        (THREE, "exposed", 2, ONE),
        (FOUR, "cleared", 1, ONE),
    ]
    ultimate_controllers = [row[:4] for row in run_query("ultimate_controllers")]
    assert ultimate_controllers == [
        (ONE, 1, ONE, 0),
        (TWO, 1, ONE, 1),
        (THREE, 1, ONE, 2),
    ]
    assert run_query("corporate_groups") == [
        (n, ONE, 3, n == ONE, 1, 1) for n in (ONE, TWO, THREE)
    ]
    assert [row[3:] for row in run_query("owner_link_checks")][:5] == [
        ("confirmed", None),
        ("ambiguous", None),
        ("contradicts", ONE),
        ("unmatched", None),
        ("mends", ONE),
    ]


def test_monitoring_reports(register):
    responses = [{"sent_at": at(days=day)} for day in (*range(80, 88), 87, 89, 90)]
    run_query = register(
        responses=responses,
        officers=[{"fetched_at": at(days=88)}, {"fetched_at": at(days=92)}],
        profile_snapshots=[
            {"fetched_at": at(), "payload": '{"type": null, "a.b": {"c": [{"d": 1}]}}'},
            {"fetched_at": at(), "payload": "[]"},
            {"fetched_at": at(days=61), "payload": '{"type": null}'},
            {"fetched_at": at(-1.5, days=88), "payload": '{"type": 1}'},
        ],
    )
    assert run_query("source_freshness") == [
        ("controllers", None, None, "error"),
        ("officers", at(days=88), 259_200, "warn"),
        ("profile_snapshots", at(-1.5, days=88), 259_201, "error"),
        ("responses", at(days=90), 86_400, "pass"),
    ]
    volumes = run_query("volume_anomalies")
    assert volumes[7] == ("responses", date(2026, 6, 27), 2, 1.0, 0.0, "high")
    expected_statuses = ["no_baseline"] * 7 + ["high", "silent", "normal", "normal"]
    assert [row[-1] for row in volumes] == expected_statuses
    assert run_query("payload_schema_drift") == [
        (APRIL, r"a\.b", "object", 1, 1.0, APRIL, False),
        (APRIL, r"a\.b.c", "array", 1, 1.0, APRIL, False),
        (APRIL, "type", "null", 1, 1.0, APRIL, True),
        (JUNE, "type", "null", 1, 0.5, APRIL, True),
        (JUNE, "type", "number", 1, 0.5, JUNE, True),
    ]


def test_rollup_and_mistyped_keys(register):
    run_query = register(
        key_lines=[{"line_text": text} for text in (ONE, "1", " 1", "sc 12", "0 2")],
        responses=[{"company_number": "1", "http_status": 404}],
        profile_snapshots=[
            {"payload": profile(type="ltd", jurisdiction="wales")},
            {"company_number": TWO, "payload": profile(None, type="ltd")},
            {"company_number": THREE, "payload": B},
        ],
        officers=[
            {"verification": {"verified_on": MAY}},
            {"company_number": TWO, "verification": {"due_on": MAY}},
            {"company_number": THREE},
        ],
    )
    compliant = (1, 1, 0, 1, 1.0)
    overdue = (1, 0, 1, 1, 0.0)
    totals = (2, 1, 1, 2, 0.5)
    assert run_query("compliance_rollup") == [
        ("both", "unknown", "ltd", *overdue),
        ("both", "wales", "ltd", *compliant),
        ("company_type", "all", "ltd", *totals),
        ("jurisdiction", "unknown", "all", *overdue),
        ("jurisdiction", "wales", "all", *compliant),
        ("total", "all", "all", *totals),
    ]
    assert run_query("mistyped_keys") == [
        ("0 2", 1, 0, TWO),
        ("1", 2, 1, ONE),
        ("sc 12", 1, 0, None),
    ]
