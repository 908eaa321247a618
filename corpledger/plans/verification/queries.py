"""Queries on whether directors and individual controllers have verified their identity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from corpledger.functions.time import add_months
from corpledger.jobs.warehouse import (
    WarehouseModel,
    build_warehouse,
    write_audit_publish,
    get_standard_models,
)
from corpledger.operators import linking, timeline, verification
from corpledger.operators.data_tests import DataTestError
from corpledger.plans.inputs import (
    AS_OF,
    load_role_records,
    load_full_roster,
    resolve_output_dir,
    load_latest_profiles,
)
from corpledger.sources.raw import load_table


def verification_roster(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Classify each active director and individual controller as verified, pending or overdue."""
    return load_full_roster(spark, data_dir, as_of, carry=["full_name"])


def compliance_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build, test and publish each company's verification compliance under the ``as_of`` date."""
    model = get_standard_models(as_of)["compliance_mart"]
    mart = model.build(
        load_latest_profiles(spark, data_dir), load_full_roster(spark, data_dir, as_of)
    )
    return _publish_model(model, mart, resolve_output_dir(spark, output_dir))


def company_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a timeline of profile versions, roles and verifications, sorted by company."""
    key = timeline.TIMELINE_KEY
    inputs = ["profile_snapshots", "role_records"]
    model = WarehouseModel(
        "timeline",
        "mart",
        inputs,
        timeline.company_timeline,
        timeline.TIMELINE_SCHEMA,
        key,
    )
    snapshots = load_table(spark, data_dir, "profile_snapshots")
    events = model.build(snapshots, load_role_records(spark, data_dir))
    return _publish_model(
        model, events.orderBy(key), resolve_output_dir(spark, output_dir)
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build, test and publish the five warehouse tables, and return the size of each."""
    raw_tables = {
        "profile_snapshots": load_table(spark, data_dir, "profile_snapshots"),
        "officers": load_table(spark, data_dir, "officers"),
        "controllers": load_table(spark, data_dir, "controllers"),
    }
    models = list(get_standard_models(as_of).values())
    return build_warehouse(
        spark, raw_tables, models, resolve_output_dir(spark, output_dir)
    )


def compliance_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up compliance by jurisdiction and company type, with subtotals and a grand total."""
    roles = load_full_roster(spark, data_dir, as_of)
    return verification.compliance_rollup(load_latest_profiles(spark, data_dir), roles)


def compliance_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute point-in-time verification metrics for the first day of each of twelve months."""
    records = load_role_records(spark, data_dir)
    return verification.compliance_trend(
        records, add_months(as_of, -11), add_months(as_of, 0)
    )


def verification_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each role's verification was first seen, withdrawn or re-dated."""
    return verification.verification_changes(load_role_records(spark, data_dir))


def verification_timeliness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the roles verified on time, verified late or still unverified, by deadline month."""
    return verification.verification_timeliness(
        load_full_roster(spark, data_dir, as_of)
    )


def director_exposure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank directors by the number of companies at which they are unverified."""
    records = verification.normalise_officer_records(
        load_table(spark, data_dir, "officers")
    )
    return verification.director_exposure(
        verification.build_roster(records, as_of, ["person_id"])
    )


def person_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster roles by person and flag whether that person is verified in another role."""
    return linking.person_clusters(
        load_full_roster(spark, data_dir, as_of, linking.PERSON_COLUMNS)
    )


def _publish_model(model: WarehouseModel, df: DataFrame, output_dir: str) -> DataFrame:
    result = write_audit_publish(model, df, output_dir)
    if result.rows is None:
        raise DataTestError(f"{model.name} failed its tests: {result.failures}")
    return result.rows
