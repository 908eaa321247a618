"""Incremental maintenance of the table of companies exposed to an unverified controller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from corpledger.operators.grouping import KeyFilter, skew_join, union_all
from corpledger.operators.ownership import (
    to_exposure_sources,
    propagate_exposure,
    include_subsidiaries,
)
from corpledger.runtime import materialize
from corpledger.storage.tables import LiveTable

# Number of levels traversed breadth-first, shuffling only reachable edges. Deeper levels use
# pointer doubling over all edges, which needs few iterations even for long chains.
STEPWISE_LEVELS = 16

_FACTS_SCHEMA = (
    "control_id bigint, company_number string, parent_number string, unverified boolean"
)
_EXPOSURE_SCHEMA = (
    "company_number string, depth int, source_number string, inherited boolean"
)
_COMPANY = ["company_number"]
_PARENT = ["parent_number"]


class ExposureTable:
    """Table of exposed companies and their nearest exposure source, stored under ``output_dir``.

    A changed statement can affect only its company and that company's descendants. Their rows are
    recomputed from their own statements and the stored rows of their unaffected parents. Their old
    rows are ignored, so an ownership cycle does not stay exposed after its source is removed.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        facts_schema = StructType.fromDDL(_FACTS_SCHEMA)
        exposure_schema = StructType.fromDDL(_EXPOSURE_SCHEMA)
        edge_cols = _COMPANY + _PARENT
        self._facts = LiveTable(
            spark, f"{output_dir}/facts", facts_schema, ["control_id"], edge_cols
        )
        self._rows = LiveTable(spark, f"{output_dir}/table", exposure_schema, _COMPANY)

    def read(self) -> DataFrame:
        """Return the currently exposed companies."""
        return self._rows.read()

    def merge(self, facts: DataFrame, version: int) -> None:
        """Upsert `derive_control_facts` rows as ``version`` and refresh exposure to match."""
        is_irrelevant = isnull("parent_number") & ~col("unverified")
        self._facts.merge(facts.withColumn("deleted", is_irrelevant), version)
        # Multiple versions are pending only after an interruption between the two table writes.
        for pending_version in range(self._rows.latest_version() + 1, version + 1):
            if pending_version == 1:
                self._rows.merge(
                    _compute_exposure(self._facts.read(pending_version)),
                    pending_version,
                )
            else:
                self._refresh(self._affected(pending_version), pending_version)

    def _affected(self, version: int) -> DataFrame:
        """Return the companies with any statement change in ``version``, plus their descendants."""
        changed = self._facts.read_versions([version])
        visited = frontier = materialize(changed.select(_COMPANY).distinct())
        for _ in range(STEPWISE_LEVELS):
            children = _read_rows_by_keys(self._facts, version, frontier.toDF(*_PARENT))
            frontier = materialize(
                _exclude_companies(children.select(_COMPANY), visited)
            )
            if frontier.isEmpty():
                return visited
            visited = visited.union(frontier)
        descendants = include_subsidiaries(
            frontier, _get_parent_edges(self._facts.read(version))
        )
        return materialize(visited.union(descendants).distinct())

    def _refresh(self, affected: DataFrame, version: int) -> None:
        facts = materialize(_read_rows_by_keys(self._facts, version, affected))
        parents = _exclude_companies(
            _get_parent_edges(facts).select(_PARENT).toDF(*_COMPANY), affected
        )
        parent_exposure = _read_rows_by_keys(
            self._rows, version - 1, materialize(parents)
        )
        stale = _read_rows_by_keys(self._rows, version - 1, affected)
        self._rows.replace(stale, _compute_exposure(facts, parent_exposure), version)


def _compute_exposure(
    facts: DataFrame, parent_exposure: DataFrame | None = None
) -> DataFrame:
    """Compute exposure for the companies in ``facts``, given their unaffected parents' exposure."""
    sources = to_exposure_sources(facts.filter("unverified"))
    if parent_exposure is None:
        return propagate_exposure(_get_parent_edges(facts), sources)
    exposed = propagate_exposure(
        _get_parent_edges(facts), union_all(sources, parent_exposure)
    )
    return exposed.join(parent_exposure, _COMPANY, "left_anti")


def _get_parent_edges(facts: DataFrame) -> DataFrame:
    return facts.dropna(subset=_PARENT).select(*_PARENT, *_COMPANY).distinct()


def _exclude_companies(companies: DataFrame, excluded: DataFrame) -> DataFrame:
    return companies.distinct().join(excluded, _COMPANY, "left_anti")


def _read_rows_by_keys(table: LiveTable, version: int, keys: DataFrame) -> DataFrame:
    """Read the rows of ``table`` as of ``version`` that match ``keys``."""
    prefiltered = table.read(version, only=KeyFilter(keys, keys.columns))
    return skew_join(prefiltered, keys, keys.columns, "left_semi")
