"""The staging, intermediate and mart tables, and the data tests that gate their publication."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from corpledger.operators import history, ownership, verification
from corpledger.operators.data_tests import DataTestError, find_invalid_keys, has_schema
from corpledger.operators.grouping import union_all
from corpledger.runtime import run_concurrently
from corpledger.storage.tables import VersionedFolder, publish

LAYERS = ("staging", "intermediate", "mart")


@dataclass(frozen=True)
class WarehouseModel:
    """A warehouse table definition and its data contract.

    Attributes:
        name: The name that downstream models reference.
        layer: One of `LAYERS`. Its inputs are raw tables or models of earlier layers.
        inputs: The tables passed to ``build``, in order.
        build: The function that builds the model's DataFrame.
        schema: The expected schema as a DDL string.
        key: The primary key columns, which must be unique together and non-null.
        partition: The partition that a build overwrites; defaults to the whole table.
    """

    name: str
    layer: str
    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    schema: str
    key: Sequence[str]
    partition: str = ""

    def path(self, output_dir: str) -> str:
        """Return the path the table is published to."""
        return f"{output_dir}/{self.layer}/{self.name}/{self.partition}".rstrip("/")


@dataclass(frozen=True)
class PublishResult:
    """A model's failure count per test, and its published rows if all tests passed."""

    failures: dict[str, int]
    rows: DataFrame | None = None


def get_standard_models(as_of: date) -> dict[str, WarehouseModel]:
    """Return the five compliance warehouse models, keyed by name."""

    def build_verification_roster(
        officers: DataFrame, controllers: DataFrame
    ) -> DataFrame:
        records = verification.role_records(officers, controllers)
        return verification.build_roster(records, as_of, carry=["full_name"])

    models = [
        WarehouseModel(
            name="latest_profiles",
            layer="staging",
            inputs=["profile_snapshots"],
            build=history.latest_profiles,
            schema="""
                company_number string, snapshot_id bigint, fetched_at timestamp,
                company_name string, company_status string, company_type string,
                date_of_creation date, jurisdiction string, locality string, postal_code string,
                first_sic_code string, accounts_next_due date
            """,
            key=["company_number"],
        ),
        WarehouseModel(
            name="verification_roster",
            layer="staging",
            inputs=["officers", "controllers"],
            build=build_verification_roster,
            schema="""
                role_kind string, role_id bigint, company_number string, full_name string,
                verified_on date, due_on date, status string, days_overdue int
            """,
            key=["role_kind", "role_id"],
        ),
        WarehouseModel(
            name="status_history",
            layer="intermediate",
            inputs=["profile_snapshots"],
            build=history.status_history,
            schema="""
                company_number string, period_no bigint, company_status string,
                valid_from timestamp, valid_to timestamp, snapshots bigint
            """,
            key=["company_number", "period_no"],
        ),
        WarehouseModel(
            name="ownership_edges",
            layer="intermediate",
            inputs=["controllers"],
            build=partial(ownership.ownership_edges, as_of=as_of),
            schema="""
                parent_number string, company_number string, statements bigint, min_share double
            """,
            key=["parent_number", "company_number"],
        ),
        WarehouseModel(
            name="compliance_mart",
            layer="mart",
            inputs=["latest_profiles", "verification_roster"],
            build=verification.compliance_mart,
            schema="""
                company_number string, company_name string, company_status string,
                directors bigint, directors_verified bigint, controllers bigint,
                controllers_verified bigint, overdue bigint, next_due_on date, compliance string
            """,
            key=["company_number"],
            partition=f"as_of={as_of}",
        ),
    ]
    return {model.name: model for model in models}


def write_audit_publish(
    model: WarehouseModel, df: DataFrame, output_dir: str
) -> PublishResult:
    """Stage ``df``, test the staged data, and publish it only if all tests pass."""
    if not has_schema(df, model.schema):
        return PublishResult({"schema": 1})
    folder = VersionedFolder(df.sparkSession, model.path(output_dir))
    staged = folder.stage(df.write.parquet)
    invalid_keys = find_invalid_keys(staged.read(model.schema), model.key)
    failure_counts = invalid_keys.agg(
        count_if("has_null").alias("key_not_null"),
        count_if(col("rows") > 1).alias("key_unique"),
    )
    failures = {"schema": 0, **failure_counts.first().asDict()}
    if any(failures.values()):
        staged.discard()
        return PublishResult(failures)
    published_path = folder.commit_next(staged)
    return PublishResult(
        failures, df.sparkSession.read.schema(model.schema).parquet(published_path)
    )


def build_warehouse(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    models: Sequence[WarehouseModel],
    output_dir: str,
) -> DataFrame:
    """Build, test and publish ``models`` layer by layer, and return their row and company counts.

    A model that fails a test keeps its last published table, and downstream models are skipped.
    All outcomes are recorded in ``test_results`` before `DataTestError` is raised.
    """
    tables = dict(raw_tables)
    test_results = []

    def build_model(model: WarehouseModel) -> PublishResult:
        if not all(name in tables for name in model.inputs):
            return PublishResult({"inputs_published": 1})
        return write_audit_publish(
            model, model.build(*map(tables.get, model.inputs)), output_dir
        )

    for layer in LAYERS:
        layer_models = [model for model in models if model.layer == layer]
        publish_results = run_concurrently(
            spark, *(partial(build_model, model) for model in layer_models)
        )
        for model, publish_result in zip(layer_models, publish_results):
            test_results += [
                (model.name, *result) for result in publish_result.failures.items()
            ]
            if publish_result.rows is not None:
                tables[model.name] = publish_result.rows

    report = spark.createDataFrame(
        test_results, "model string, test string, failures bigint"
    )
    publish(report.coalesce(1), f"{output_dir}/test_results")
    failed_tests = [
        f"{model}.{test}" for model, test, failures in test_results if failures
    ]
    if failed_tests:
        raise DataTestError(f"the build failed at {', '.join(failed_tests)}")
    return union_all(
        *(_compute_model_stats(model, tables[model.name]) for model in models)
    )


def _compute_model_stats(model: WarehouseModel, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(model.name).alias("model"),
        lit(model.layer).alias("layer"),
        count("*").alias("row_count"),
        count_distinct("company_number").alias("companies"),
    )
