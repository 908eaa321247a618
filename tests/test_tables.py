"""Tests for published, keyed and derived tables, and shared storage configuration."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from corpledger.operators import grouping
from corpledger.runtime import new_scratch_path, get_shared_folder
from corpledger.storage import tables
from corpledger.storage.files import Location
from corpledger.storage.tables import (
    DerivedTable,
    KeyedTable,
    LiveTable,
    VersionedFolder,
    publish,
    read_published,
)
from tests.support import make_df, collect_sorted_rows

SCHEMA = "id int, team string"


@pytest.fixture
def members(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    schema = StructType.fromDDL(SCHEMA)
    return KeyedTable(spark, str(tmp_path / "members"), schema, ["id"], group=["team"])


def test_publish_replaces_table_without_affecting_existing_readers(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    original_df = publish(spark.range(3), str(tmp_path))
    publish(spark.range(0), str(tmp_path))
    assert (
        read_published(spark, str(tmp_path)).count() == 0 and original_df.count() == 3
    )


def test_staged_folder_commits_as_next_version_after_write_conflict(
    spark, tmp_path, monkeypatch
):
    folder = VersionedFolder(spark, str(tmp_path))
    staged = folder.stage(spark.range(2).write.parquet)
    committed = Location(spark, folder.add(spark.range(1).write.parquet))
    monkeypatch.setattr(committed, "exists", lambda: False)
    assert not staged.promote(committed)
    assert spark.read.parquet(folder.commit_next(staged)).count() == 2
    assert spark.read.parquet(committed.path).count() == 1


def test_keyed_table_versions_upserts_and_deletes_and_ignores_replays(spark, members):
    rng, state, snapshots = random.Random(9), {}, [[]]
    for version in range(1, 8):
        changes = [(n, rng.choice(["a", None]), rng.random() < 0.3) for n in range(8)]
        changes = rng.sample(changes, 4)
        members.merge(make_df(spark, f"{SCHEMA}, deleted boolean", *changes), version)
        state |= {key: (team, deleted) for key, team, deleted in changes}
        snapshots.append(
            [(k, team) for k, (team, deleted) in sorted(state.items()) if not deleted]
        )
    members.merge(make_df(spark, SCHEMA, (99, "replayed")), 6)
    assert [
        collect_sorted_rows(members.read(version)) for version in range(8)
    ] == snapshots


def test_small_batches_prune_partitions_and_avoid_full_table_rewrite(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    monkeypatch.setattr(tables, "PACK_RETENTION_SECONDS", 0)
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["id"])
    table.merge(spark.range(50_000).selectExpr("int(id) AS id", "'a' AS team"), 1)
    for version in range(2, 8):
        table.merge(make_df(spark, SCHEMA, (7, str(version))), version)

    assert len(list(tmp_path.glob("version=7/bucket=*"))) == 1
    assert len(list(tmp_path.glob("_packed/*/bucket=*"))) == 2
    result_df = table.read(
        only=grouping.KeyFilter(make_df(spark, SCHEMA, (7, None)), ["id"])
    )
    scans = re.findall(
        "FileScan .*", result_df._jdf.queryExecution().executedPlan().toString()
    )
    pattern = r"PartitionFilters: \[[^]]*bucket.*PushedFilters: \[[^]]*LessThanOrEqual\(id,7\)"
    assert len(scans) == 2 and all(re.search(pattern, scan) for scan in scans)
    assert (
        collect_sorted_rows(result_df) == [(7, "7")] and table.read().count() == 50_000
    )
    assert collect_sorted_rows(table.read(3).filter("id = 7")) == [(7, "3")]


def test_live_table_expires_only_versions_from_current_writer(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return LiveTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["id"])

    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    monkeypatch.setattr(tables, "PACK_RETENTION_SECONDS", 0)
    open_table().merge(make_df(spark, SCHEMA, (0, "first"), (9, "first")), 1)
    table = open_table()
    expected = {0: "first", 9: "first"}
    for version in range(2, 14):
        previous_rows = sorted(expected.items())
        key = version % 4
        deleted = version % 3 == 0
        change_df = make_df(
            spark, f"{SCHEMA}, deleted boolean", (key, str(version), deleted)
        )
        table.merge(change_df, version)
        expected[key] = str(version)
        if deleted:
            del expected[key]
        assert collect_sorted_rows(table.read(version - 1)) == previous_rows
        assert len(list(tmp_path.rglob("version=*"))) <= 8

    assert collect_sorted_rows(open_table().read()) == sorted(expected.items())
    assert collect_sorted_rows(open_table().read(1)) == [(0, "first"), (9, "first")]
    with pytest.raises(FileNotFoundError, match="expired"):
        table.read(4)


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_key_filtering_is_exact_with_and_without_broadcast(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(grouping, "BROADCAST_KEYS", broadcast_keys)
    batch_df = make_df(spark, SCHEMA, (1, "a"), (2, "b"), (3, None))
    existing_df = make_df(spark, SCHEMA, (1, "a"), (1, "a"), (2, "c"), (3, None))
    key_filter = grouping.KeyFilter(batch_df, ["team"])
    assert key_filter.is_small == bool(broadcast_keys)
    assert collect_sorted_rows(key_filter(existing_df), "id") == [(1,), (1,), (3,)]
    assert collect_sorted_rows(
        grouping.exclude_existing_keys(batch_df, existing_df, ["id", "team"]), "id"
    ) == [(2,), (3,)]


def test_derived_table_catches_up_after_interrupted_merge(spark, members, tmp_path):
    def count_by_team(df):
        return df.groupBy("team").agg(count("*").alias("size"))

    teams = DerivedTable(members, str(tmp_path / "teams"), ["team"], count_by_team)
    teams.merge(make_df(spark, SCHEMA, (1, "a"), (2, "b"), (3, "c")), 1)
    members.merge(make_df(spark, SCHEMA, (1, "b")), 2)
    teams.merge(make_df(spark, SCHEMA, (4, "d")), 3)
    assert collect_sorted_rows(teams.read()) == [("b", 2), ("c", 1), ("d", 1)]


def test_scratch_path_is_under_configured_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: "/shared/1", applicationId="app")
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
    )
    assert new_scratch_path(session, "table").startswith("/shared/app/table-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
