"""Helpers for multi-step jobs: shared scratch space and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from corpledger.storage.files import Location, StagingFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_transient_folder: ContextVar[str | None] = ContextVar("transient_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subfolder of `get_shared_folder`."""
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which is also made to receive checkpoints.

    A local session without the setting gets a temporary folder. On a cluster the setting is
    required, since one machine's disk is neither shared nor safe.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="corpledger-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared folder as Parquet and reading them back.

    This costs more than ``checkpoint()``, but downstream plans get accurate size statistics and
    column pruning, which pays off for tables that are joined repeatedly.
    """
    if folder := _transient_folder.get():
        return _write_and_read_back(rows, f"{folder}/{uuid.uuid4().hex}")
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def transient_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote inside the ``with`` block.

    Use this for work that persists its own results and repeats indefinitely, such as micro-batches.
    """
    folder = StagingFolder(Location(spark, get_shared_folder(spark)))
    token = _transient_folder.set(folder.path)
    try:
        yield
    finally:
        _transient_folder.reset(token)
        folder.discard()


class ScratchSpace:
    """Context manager that stores intermediate tables in the shared folder.

    The tables are deleted on exit, so `materialize` any result that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = StagingFolder(Location(spark, get_shared_folder(spark)))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back. Upstream shuffle files are cleaned up immediately."""
        return self.save_all([rows])

    def save_all(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """`save` one or more DataFrames with the same columns, sequentially, as one table.

        Unlike a union of separately saved DataFrames, this adds a single scan to downstream plans.
        """
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        cleanup_was_disabled = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
        if cleanup_was_disabled:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            for df in dfs:
                df.write.mode("append").parquet(path)
            return df.sparkSession.read.schema(df.schema).parquet(path)
        finally:
            # Only the call that enabled cleanup disables it, so concurrent jobs never leave it on.
            if cleanup_was_disabled:
                self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
