"""Tests for the incremental exposure table against a breadth-first search from every source."""

import random

import pytest

from corpledger.jobs import exposure
from corpledger.jobs.exposure import ExposureTable
from corpledger.storage.tables import KeyedTable
from tests.support import make_df, collect_sorted_rows

FACTS_SCHEMA = (
    "control_id bigint, company_number string, parent_number string, unverified boolean"
)


def brute_force_exposure(facts):
    paths_by_company = {}
    for source in {company for _, company, _, unverified in facts if unverified}:
        frontier, visited, depth = {source}, set(), 0
        while frontier:
            for company in frontier:
                paths_by_company.setdefault(company, []).append((depth, source))
            visited |= frontier
            frontier = {
                company for _, company, parent, _ in facts if parent in frontier
            } - visited
            depth += 1
    return sorted(
        (company, *min(paths), any(source != company for _, source in paths))
        for company, paths in paths_by_company.items()
    )


def chain(prefix, length, first_id):
    """Build the facts for an unverified source company and a chain of ``length`` subsidiaries."""
    edges = [
        (first_id + n, f"{prefix}{n}", f"{prefix}{n - 1}", False)
        for n in range(1, length + 1)
    ]
    return [(first_id, f"{prefix}0", None, True), *edges]


@pytest.fixture
def merge(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "2"})

    def merge_and_collect(facts, version):
        table = ExposureTable(spark, str(tmp_path))
        table.merge(make_df(spark, FACTS_SCHEMA, *facts).coalesce(1), version)
        return collect_sorted_rows(table.read())

    return merge_and_collect


def test_incremental_merge_matches_brute_force_at_every_version(merge):
    rng = random.Random(3)
    companies = [f"c{n}" for n in range(40)]

    def make_random_fact(control_id):
        edge = (rng.choice(companies), False)
        attributes = rng.choice([edge, edge, edge, edge, (None, True), (None, False)])
        return control_id, rng.choice(companies), *attributes

    current_facts = {}
    for version, batch_size in enumerate([60, 6, 0, 20], 1):
        batch = {n: make_random_fact(n) for n in rng.sample(range(70), batch_size)}
        current_facts |= batch
        assert merge(batch.values(), version) == brute_force_exposure(
            current_facts.values()
        )


def test_edge_removal_writes_only_tombstones_for_all_descendants(
    spark, merge, tmp_path, monkeypatch
):
    monkeypatch.setattr(exposure, "STEPWISE_LEVELS", 1)
    long_chain = chain("a", 9, first_id=0)
    other_chain = chain("b", 3, first_id=100)
    merge(long_chain + other_chain, 1)
    assert merge([(2, "a2", None, False)], 2) == brute_force_exposure(
        long_chain[:2] + other_chain
    )
    written = spark.read.parquet(str(tmp_path / "table" / "version=2"))
    assert collect_sorted_rows(written, "company_number", "deleted") == [
        (f"a{n}", True) for n in range(2, 10)
    ]


def test_retry_recovers_from_failure_between_table_writes(merge, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    facts = chain("a", 2, first_id=0)
    new_source = [(9, "a1", None, True)]
    merge(facts, 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "replace", raise_connection_error)
        merge(new_source, 2)
    assert (
        merge(new_source, 2)
        == merge(new_source, 2)
        == brute_force_exposure(facts + new_source)
    )
