"""Versioned Parquet tables laid out as ``<table>/version=<n>/``.

Spark writes each change to a staging folder, which is committed as the next version with a single
rename. Readers therefore never see partial writes, replaying a write is a no-op, and exactly one
of any concurrent writers can commit a given version. Versions are immutable.
Like Spark's own streaming checkpoints, this requires a file system with atomic folder renames.

To limit the number of folders per read, small versions are periodically compacted into a sorted
copy (a "pack"), ``<table>/_packed/version=<n>/``, which covers a range of versions ending at n.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from corpledger.operators.grouping import (
    KeyFilter,
    hash_bucket,
    get_latest_rows,
    union_all,
    exclude_existing_keys,
)
from corpledger.storage.files import Location, StagingFolder

# Compaction is triggered once a read would have to open more folders than this.
MAX_PARTS = 8
# How long a superseded folder is retained for in-flight readers.
PACK_RETENTION_SECONDS = 3600

_VERSION_PREFIX = "version="
_FIRST_VERSION_MARKER = "_from-"


class VersionedFolder:
    """A folder of immutable versions, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        names = [
            name
            for name in self.location.children()
            if name.startswith(_VERSION_PREFIX)
        ]
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(self.versions(), default=0)

    def path_of(self, version: int) -> str:
        """Return the folder path for ``version``."""
        return f"{self.location.path}/{_VERSION_PREFIX}{version}"

    def stage(self, write_fn: Callable[[str], None]) -> StagingFolder:
        """Call ``write_fn`` with a new staging path that is hidden from readers."""
        staged = StagingFolder(self.location)
        write_fn(staged.path)
        return staged

    def commit(self, staged: StagingFolder, version: int) -> bool:
        """Commit ``staged`` as ``version``. Return False if that version already exists."""
        return staged.promote(Location(self.spark, self.path_of(version)))

    def commit_next(self, staged: StagingFolder) -> str:
        """Commit ``staged`` as the next available version and return its path."""
        version = self.latest_version() + 1
        while not self.commit(staged, version):
            version += 1
        return self.path_of(version)

    def add(self, write_fn: Callable[[str], None]) -> str:
        """Commit the output of ``write_fn`` as the next version and return its path."""
        return self.commit_next(self.stage(write_fn))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a DataFrame over the written files."""
    version_path = VersionedFolder(df.sparkSession, path).add(df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written to ``path`` by `publish`."""
    folder = VersionedFolder(spark, path)
    version = folder.latest_version()
    if not version:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(folder.path_of(version))


class _VersionSegment(NamedTuple):
    """A single version, or a pack covering versions ``first`` through ``last``."""

    first: int
    last: int
    is_pack: bool


class Table(VersionedFolder):
    """A table with a declared schema whose contents are the union of all its versions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._packs = VersionedFolder(spark, f"{self.location.path}/_packed")
        self._own_packs: dict[int, StagingFolder] = {}
        self._superseded: list[tuple[float, StagingFolder]] = []

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later commits."""
        return self._read_parts(self._parts(self.versions())).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, adding each row's version number as a ``version`` column."""
        return self._read_from(self, versions)

    def write(self, df: DataFrame, version: int) -> bool:
        """Commit ``df`` as ``version``. If it already exists, change nothing and return False."""
        return version not in self.versions() and self._settle(
            self.stage_rows(df), version
        )

    def stage_rows(self, df: DataFrame) -> StagingFolder:
        """Write ``df`` to a staging folder using the table's columns and partitioning."""
        writer = df.select(self.schema.names).write.partitionBy(self.partition_by)
        return self.stage(writer.parquet)

    def _settle(self, staged: StagingFolder, version: int) -> bool:
        committed = self.commit(staged, version)
        if not committed:
            staged.discard()
        return committed

    def _read_from(self, folder: VersionedFolder, versions: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField("version", IntegerType())])
        reader = self.spark.read.schema(schema)
        if not versions:
            return reader.parquet().limit(0)
        reader = reader.option("basePath", folder.location.path)
        return reader.parquet(*map(folder.path_of, versions)).select(schema.names)

    def _parts(self, versions: Sequence[int]) -> list[_VersionSegment]:
        """Return segments that cover exactly ``versions``, using packs where available.

        ``versions`` must start at the table's first version.
        """
        packed_versions = set(self._packs.versions())
        segments = []
        for last in reversed(versions):
            if segments and last >= segments[-1].first:
                continue
            first = last
            if last in packed_versions:
                names = Location(self.spark, self._packs.path_of(last)).children()
                (marker,) = (
                    name for name in names if name.startswith(_FIRST_VERSION_MARKER)
                )
                first = int(marker.removeprefix(_FIRST_VERSION_MARKER))
            segments.append(_VersionSegment(first, last, last in packed_versions))
        return segments[::-1]

    def _read_parts(self, segments: Sequence[_VersionSegment]) -> DataFrame:
        df = self.read_versions(
            [segment.last for segment in segments if not segment.is_pack]
        )
        packed_versions = [segment.last for segment in segments if segment.is_pack]
        return (
            df.union(self._read_from(self._packs, packed_versions))
            if packed_versions
            else df
        )

    def _due_parts(self) -> list[_VersionSegment]:
        """Select the segments to compact once there are more than ``MAX_PARTS``.

        Takes the newest segments, stopping before one that is larger than their combined size.
        A large segment is therefore rewritten only after an equal amount of data has been added.
        """
        segments = self._parts(self.versions())
        if len(segments) <= MAX_PARTS:
            return []
        paths = [
            (self._packs if seg.is_pack else self).path_of(seg.last) for seg in segments
        ]
        sizes = [Location(self.spark, path).size() for path in paths]
        start = len(segments) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return segments[start:]

    def _pack(
        self,
        segments: Sequence[_VersionSegment],
        df: DataFrame,
        sort_cols: Sequence[Column | str],
    ) -> None:
        """Sort ``df``, verify its checksum and commit it as a pack superseding ``segments``."""
        first, last = segments[0].first, segments[-1].last
        staged = self.stage_rows(df.orderBy(*self.partition_by, *sort_cols))
        if self._fingerprint(staged.read(self.schema)) != self._fingerprint(df):
            staged.discard()
            raise OSError(f"packing {self.location.path} would have changed its rows")
        (staged / f"{_FIRST_VERSION_MARKER}{first}").create()
        if not self._packs.commit(staged, last):
            staged.discard()
            return

        # Only folders created by this writer are ever deleted.
        now = time.monotonic()
        while (
            self._superseded and now - self._superseded[0][0] >= PACK_RETENTION_SECONDS
        ):
            self._superseded.pop(0)[1].discard()
        self._superseded += [
            (now, folder) for folder in self._give_up(range(first, last))
        ]
        self._own_packs[last] = staged

    def _give_up(self, versions: range) -> list[StagingFolder]:
        """Untrack and return this writer's folders superseded by a pack covering ``versions``."""
        return [self._own_packs.pop(v) for v in list(self._own_packs) if v in versions]

    def _fingerprint(self, df: DataFrame) -> Row:
        row_string = struct(*self.schema.names).cast("string")
        return df.agg(
            count("*"), F.sum(xxhash64(row_string).cast("decimal(28)"))
        ).first()


class AppendOnlyTable(Table):
    """An append-only table with a unique ``key`` that supports concurrent writers.

    Include any ``partition_by`` columns in the key so an append scans only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)

    def append(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose key is not yet stored. Expects one row per key.

        Uses optimistic concurrency: a writer commits only on top of the versions it has checked
        for existing keys, and retries the check if another writer commits first.
        """
        df = df.checkpoint()
        while True:
            base_versions = self.versions()
            version = max(base_versions, default=0) + 1
            existing_df = self._read_parts(self._parts(base_versions))
            new_df = (
                exclude_existing_keys(df, existing_df, self.key)
                if base_versions
                else df
            )
            staged = self.stage_rows(self._arrange(new_df, base_versions))
            if staged.read(self.schema).isEmpty():
                staged.discard()
                return self.read_versions([]).drop("version")
            if self._settle(staged, version):
                self._pack_whole(self._due_parts())
                return self.read_versions([version]).drop("version")

    def compact(self) -> None:
        """Compact the whole table into files sorted by key, so lookups can skip most of them."""
        self._pack_whole(self._parts(self.versions()))

    def read_after(self, version: int) -> DataFrame:
        """Return the rows appended after ``version``."""
        return self.read_versions([v for v in self.versions() if v > version]).drop(
            "version"
        )

    def _pack_whole(self, segments: Sequence[_VersionSegment]) -> None:
        if segments and segments[-1].is_pack and len(segments) > 1:
            # Only one pack can end at a given version, so commit an empty version for the new pack.
            self.write(self.read_versions([]), segments[-1].last + 1)
            segments = self._parts(self.versions())
        if segments and not segments[-1].is_pack:
            self._pack(segments, self._read_parts(segments), self._order())

    def _order(self) -> list[Column | str]:
        return self.key

    def _arrange(self, new_df: DataFrame, base_versions: Sequence[int]) -> DataFrame:
        """Prepare new rows for writing on top of ``base_versions``."""
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        return (
            new_df.hint("rebalance", *self.partition_by)
            if self.partition_by
            else new_df
        )


class KeyedTable(Table):
    """A single-writer, merge-on-read table with one row per ``key``, for upserts and deletes.

    Each version stores only changed rows, and reads take the latest row for each key. Files are
    hash-partitioned and sorted by the ``group`` columns (the key by default), so reading a few
    groups prunes the other partitions and most row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        group: Sequence[str] | None = None,
    ):
        meta_fields = [
            StructField("deleted", BooleanType()),
            StructField("bucket", IntegerType()),
        ]
        super().__init__(
            spark, path, StructType([*schema, *meta_fields]), partition_by=["bucket"]
        )
        self.key = list(key)
        self.group = list(group or key)
        self.columns = schema.names
        # A row that changes group leaves a tombstone in the old one, so groups read independently.
        self._place = list(dict.fromkeys([*self.group, *key]))

    def read(
        self, version: int | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``only`` filters on key or group columns.
        """
        segments = self._parts(
            [v for v in self.versions() if version is None or v <= version]
        )
        df = self._read_parts(segments)
        if only is not None:
            is_group_filter = only.keys == self.group
            df = only(
                df.filter(col("bucket").isin(only.buckets)) if is_group_filter else df
            )
        latest_df = (
            get_latest_rows(df, self._place, ["version"]) if len(segments) > 1 else df
        )
        return latest_df.filter(~col("deleted")).select(self.columns)

    def merge(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` (one row per key), deleting keys whose optional ``deleted`` flag is true.

        Merging an existing version is a no-op. If the group columns are not all part of the key,
        ``df`` is read several times and stored keys are scanned for rows that changed group.
        """
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        if version > self.latest_version() > 0 and len(self._place) > len(self.key):
            key = struct(*self.key).alias("_key")
            group = struct(*self.group)
            existing_df = self.read(only=KeyFilter(df, self.key)).select("*", key)
            joined_df = existing_df.join(
                df.select(key, group.alias("_new_group")), "_key"
            )
            moved_df = joined_df.filter(group != col("_new_group"))
            df = union_all(df, moved_df.withColumn("deleted", lit(True)))
        self._commit_changes(df, version)

    def replace(self, old_df: DataFrame, new_df: DataFrame, version: int) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
        row = struct(*self.columns)
        join_key = struct(*self._place).alias("place")
        joined_df = new_df.select(join_key, row.alias("new")).join(
            old_df.select(join_key, row.alias("old")), "place", "full"
        )
        diff_df = joined_df.filter(~col("new").eqNullSafe(col("old")))
        changes_df = diff_df.select(
            coalesce("new", "old").alias("row"), isnull("new").alias("deleted")
        )
        self._commit_changes(changes_df.select("row.*", "deleted"), version)

    def _commit_changes(self, changes_df: DataFrame, version: int) -> None:
        if version <= self.latest_version():
            return
        bucketed_df = changes_df.withColumn(
            "bucket", hash_bucket(xxhash64(*self.group))
        )
        if not self.write(
            bucketed_df.sortWithinPartitions("bucket", *self._place), version
        ):
            raise FileExistsError(
                f"another writer has committed {self.path_of(version)}"
            )
        if segments := self._due_parts():
            latest_df = get_latest_rows(
                self._read_parts(segments), self._place, ["version"]
            )
            is_full_compaction = segments[0].first <= self.versions()[0]
            self._pack(
                segments,
                latest_df.filter("NOT deleted") if is_full_compaction else latest_df,
                self._place,
            )


class LiveTable(KeyedTable):
    """A `KeyedTable` for long-running writers whose storage scales with row count, not history.

    Versions committed by this writer must be numbered consecutively. Once compacted, they expire
    in the same way as superseded packs. Versions from earlier writers are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        group: Sequence[str] | None = None,
    ):
        super().__init__(spark, path, schema, key, group)
        self._own_versions: dict[int, StagingFolder] = {}

    def read(
        self, version: int | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read like `KeyedTable.read`, but raise if ``version`` has expired or never existed."""
        if version and version not in self.versions():
            raise FileNotFoundError(
                f"{self.path_of(version)} has expired or was never written"
            )
        return super().read(version, only)

    def _settle(self, staged: StagingFolder, version: int) -> bool:
        committed = super()._settle(staged, version)
        if committed:
            self._own_versions[version] = staged
        return committed

    def _give_up(self, versions: range) -> list[StagingFolder]:
        # Expire newest first, so any version still listed has all the versions it depends on.
        compacted_versions = [v for v in reversed(self._own_versions) if v in versions]
        return [
            *map(self._own_versions.pop, compacted_versions),
            *super()._give_up(versions),
        ]


class DerivedTable:
    """An incrementally maintained table, computed per group from stored facts.

    ``derive`` maps the facts of any set of complete groups to their output rows. Only the groups
    affected by a batch are recomputed, so late-arriving facts correct earlier output exactly.
    """

    def __init__(
        self,
        facts: KeyedTable,
        path: str,
        key: Sequence[str],
        derive: Callable[[DataFrame], DataFrame],
    ):
        self.facts = facts
        self._rows = LiveTable(
            facts.spark, path, derive(facts.read(0)).schema, key, facts.group
        )
        self._derive = derive

    def read(self) -> DataFrame:
        """Return the current derived rows."""
        return self._rows.read()

    def merge(self, facts_df: DataFrame, version: int) -> None:
        """Upsert ``facts_df`` as ``version`` and refresh the derived rows up to that version."""
        self.facts.merge(facts_df, version)
        # Multiple versions are pending only if the job stopped between the two tables' writes.
        for pending_version in range(self._rows.latest_version() + 1, version + 1):
            if pending_version == 1:
                self._rows.merge(
                    self._derive(self.facts.read(pending_version)), pending_version
                )
                continue
            group_filter = KeyFilter(
                self.facts.read_versions([pending_version]), self.facts.group
            )
            new_df = self._derive(self.facts.read(pending_version, only=group_filter))
            self._rows.replace(
                self._rows.read(pending_version - 1, only=group_filter),
                new_df,
                pending_version,
            )
