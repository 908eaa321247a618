"""Tables that track every valid fetch, including content reversions that snapshots cannot record.

Merges are idempotent, and the result does not depend on batch boundaries or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from corpledger.operators.fetches import extract_observations
from corpledger.operators.grouping import KeyFilter, get_latest_rows
from corpledger.operators.history import (
    extract_fetch_observations,
    extract_snapshot_observations,
    build_status_periods,
)
from corpledger.storage.tables import DerivedTable, KeyedTable

PROFILE_FIELDS = ["company_name", "company_status", "company_type"]

_COMPANY_KEY = ["company_number"]
_START_VERSION = 1


class CurrentProfiles:
    """Table of each company's latest name, status and type, with its last-seen timestamp."""

    # Initial rows have a null response_id, so a fetch with the same timestamp takes precedence.
    _RECENCY = ["last_seen_at", "response_id"]
    _SCHEMA = """
        company_number string, company_name string, company_status string, company_type string,
        last_seen_at timestamp, response_id bigint
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, StructType.fromDDL(self._SCHEMA), _COMPANY_KEY
        )

    def start_from(self, profiles: DataFrame) -> None:
        """Initialise the table from the latest stored profiles; a no-op if it already exists."""
        recency_cols = {
            "last_seen_at": col("fetched_at"),
            "response_id": lit(None).cast("bigint"),
        }
        self._table.merge(profiles.withColumns(recency_cols), _START_VERSION)

    def merge(self, responses: DataFrame) -> None:
        """Upsert each company's latest valid fetch in a batch, unless the stored row is newer."""
        version = self._table.latest_version()
        fetched = extract_observations(responses, *PROFILE_FIELDS)
        fetched = fetched.withColumnRenamed("received_at", "last_seen_at")
        fetched = get_latest_rows(fetched, _COMPANY_KEY, self._RECENCY).checkpoint()
        recency = struct(*self._RECENCY)
        stored = self._table.read(version, only=KeyFilter(fetched, _COMPANY_KEY))
        joined = fetched.join(
            stored.select(*_COMPANY_KEY, recency.alias("stored")), _COMPANY_KEY, "left"
        )
        upserts = joined.filter(isnull("stored") | (recency > col("stored")))
        self._table.merge(upserts, version + 1)

    def read(self) -> DataFrame:
        """Return the current profiles with each company's net ``action`` since the initial load."""
        fields = struct(*PROFILE_FIELDS)
        initial = self._table.read(_START_VERSION).select(
            *_COMPANY_KEY, fields.alias("at_start")
        )
        action = (
            when(isnull("at_start"), "inserted")
            .when(isnull("response_id"), "untouched")
            .when(fields != col("at_start"), "updated")
            .otherwise("confirmed")
        )
        return (
            self._table.read()
            .join(initial, _COMPANY_KEY, "left")
            .select(
                *_COMPANY_KEY, *PROFILE_FIELDS, "last_seen_at", action.alias("action")
            )
        )


class StatusPeriods:
    """Status periods per company. Observations are retained, as late data may split a period."""

    _SIGHTINGS = """
        company_number string, from_log boolean, sighting_id bigint, seen_at timestamp,
        company_status string
    """

    def __init__(self, spark: SparkSession, path: str):
        observations = KeyedTable(
            spark,
            f"{path}/sightings",
            StructType.fromDDL(self._SIGHTINGS),
            key=[*_COMPANY_KEY, "from_log", "sighting_id"],
            group=_COMPANY_KEY,
        )
        self._periods = DerivedTable(
            observations,
            f"{path}/periods",
            key=[*_COMPANY_KEY, "period_no"],
            derive=lambda df: build_status_periods(df).drop("sightings", "next_status"),
        )

    def start_from(self, snapshots: DataFrame) -> None:
        """Initialise the table from the snapshot history; a no-op if it already exists."""
        self._periods.merge(extract_snapshot_observations(snapshots), _START_VERSION)

    def merge(self, responses: DataFrame) -> None:
        """Extend, close, open and split periods according to a batch of the request log."""
        observations = extract_fetch_observations(
            extract_observations(responses, "company_status")
        )
        self._periods.merge(observations, self._periods.facts.latest_version() + 1)

    def read(self) -> DataFrame:
        """Return the latest version of the status periods."""
        return self._periods.read()
