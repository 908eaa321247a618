"""Data quality tests, each expressed as a DataFrame of failing rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import StructType

from corpledger.operators.contracts import parse_valid_profiles
from corpledger.operators.grouping import skew_join, union_all

# The statuses a company can have in the register.
ACCEPTED_STATUSES = (
    "active",
    "dissolved",
    "liquidation",
    "administration",
    "receivership",
)


class DataTestError(Exception):
    """Raised when a table fails a data quality test."""


@dataclass(frozen=True)
class TableTestSuite:
    """A table, its row id column, and its failing rows keyed by test name."""

    rows: DataFrame
    row_id: str
    failing: dict[str, DataFrame]


def find_duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows that share a non-null ``key`` with another row."""
    duplicate_keys = df.groupBy(*key).count().filter(col("count") > 1)
    return skew_join(df, duplicate_keys, key, "left_semi")


def find_orphan_rows(df: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose non-null ``join_key`` has no match in ``parents``."""
    children = df.filter(isnotnull(join_key))
    return skew_join(
        children, parents.select(join_key).distinct(), [join_key], "left_anti"
    )


def find_invalid_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``key`` values that are duplicated or contain a null, with their count in ``rows``."""
    has_null = array_contains(array(*map(isnull, key)), True)
    return (
        df.groupBy(*key)
        .agg(count("*").alias("rows"))
        .withColumn("has_null", has_null)
        .filter("has_null OR rows > 1")
    )


def has_schema(df: DataFrame, expected_ddl: str) -> bool:
    """Return whether the column names, types and order exactly match ``expected_ddl``."""
    return df.schema.simpleString() == StructType.fromDDL(expected_ddl).simpleString()


def build_raw_table_tests(
    snapshots: DataFrame, officers: DataFrame, controllers: DataFrame
) -> list[TableTestSuite]:
    """Build the standard test suites for the snapshot, officer and controller tables."""
    unknown_status = ~col("company_status").isin(*ACCEPTED_STATUSES)
    verified_after_fetch = col("verification.verified_on") > to_date("fetched_at")
    missing_natures = zeroifnull(array_size("natures")) == 0
    snapshot_tests = {
        "snapshot_unique": find_duplicate_key_rows(
            snapshots, ["company_number", "payload_hash"]
        ),
        "status_accepted": parse_valid_profiles(snapshots, "payload").filter(
            unknown_status
        ),
    }
    officer_tests = {
        "officer_start_filled": officers.filter(isnull("started_on")),
        "officer_dates_ordered": officers.filter(col("ended_on") < col("started_on")),
        "officer_verified_in_past": officers.filter(verified_after_fetch),
        "officer_company_known": find_orphan_rows(
            officers, snapshots, "company_number"
        ),
    }
    controller_tests = {
        "controller_company_known": find_orphan_rows(
            controllers, snapshots, "company_number"
        ),
        "controller_natures_filled": controllers.filter(missing_natures),
    }
    return [
        TableTestSuite(snapshots, "snapshot_id", snapshot_tests),
        TableTestSuite(officers, "record_id", officer_tests),
        TableTestSuite(controllers, "record_id", controller_tests),
    ]


def failing_rows(suites: Sequence[TableTestSuite]) -> DataFrame:
    """Return each distinct failing ``row`` as JSON, with its ``row_id`` and ``test_name``."""
    failures = [
        failing_df.select(
            lit(name).alias("test_name"),
            col(suite.row_id).alias("row_id"),
            to_json(struct(*suite.rows.columns)).alias("row"),
        )
        for suite in suites
        for name, failing_df in suite.failing.items()
    ]
    return union_all(*failures).distinct()


def summarise_tests(suites: Sequence[TableTestSuite], failures: DataFrame) -> DataFrame:
    """Count each test's distinct ``checked`` rows and `failing_rows`, and flag if it passed."""
    row_counts = [
        suite.rows.agg(count_distinct(suite.row_id).alias("checked")).withColumn(
            "test_name", explode(lit(list(suite.failing)))
        )
        for suite in suites
    ]
    return (
        union_all(*row_counts, failures.select("test_name", "row_id"))
        .groupBy("test_name")
        .agg(F.max("checked").alias("checked"), count("row_id").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def require_passed(summary: DataFrame) -> None:
    """Raise `DataTestError` to fail the build if any test in the summary failed."""
    failed_tests = (
        summary.filter(~col("passed")).agg(collect_list("test_name")).first()[0]
    )
    if failed_tests:
        raise DataTestError(f"failed data tests: {', '.join(sorted(failed_tests))}")
