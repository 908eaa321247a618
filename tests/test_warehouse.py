"""Tests for warehouse publishing and its data quality checks."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from corpledger.jobs.warehouse import WarehouseModel, build_warehouse
from corpledger.operators.data_tests import DataTestError
from corpledger.plans.verification.queries import compliance_mart
from corpledger.storage.tables import VersionedFolder, read_published
from tests.support import make_df, collect_sorted_rows, write_raw_tables

SCHEMA = "company_number string"
STAGING_MODEL = WarehouseModel(
    "staged", "staging", ["raw"], lambda df: df, SCHEMA, ["company_number"]
)
MART_MODEL = replace(STAGING_MODEL, name="final", layer="mart", inputs=["staged"])
UNRELATED_MODEL = replace(STAGING_MODEL, name="unrelated", layer="mart")


@pytest.mark.parametrize(
    ("fault", "failed_test"),
    [
        (lambda df: df.union(df), "key_unique"),
        (lambda df: df.replace("1", None), "key_not_null"),
        (lambda df: df.withColumn("company_number", lit(1)), "schema"),
    ],
)
def test_failed_model_keeps_published_version_and_blocks_downstream_models(
    spark, tmp_path, fault, failed_test
):
    output_dir = str(tmp_path)
    tables = {"raw": make_df(spark, SCHEMA, ("1",), ("2",))}
    counts_df = build_warehouse(spark, tables, [MART_MODEL, STAGING_MODEL], output_dir)
    assert collect_sorted_rows(counts_df) == [
        ("final", "mart", 2, 2),
        ("staged", "staging", 2, 2),
    ]

    with pytest.raises(DataTestError, match=f"staged.{failed_test}"):
        build_warehouse(
            spark,
            tables,
            [replace(STAGING_MODEL, build=fault), MART_MODEL, UNRELATED_MODEL],
            output_dir,
        )
    for model in (STAGING_MODEL, MART_MODEL, UNRELATED_MODEL):
        assert VersionedFolder(spark, model.path(output_dir)).versions() == [1]
        assert collect_sorted_rows(read_published(spark, model.path(output_dir))) == [
            ("1",),
            ("2",),
        ]
    failures_df = read_published(spark, f"{output_dir}/test_results").filter(
        "failures > 0"
    )
    assert collect_sorted_rows(failures_df, "model", "test") == [
        ("final", "inputs_published"),
        ("staged", failed_test),
    ]


def test_mart_rebuild_overwrites_only_its_date_partition(spark, tmp_path):
    june = date(2026, 6, 1)
    july = date(2026, 7, 1)
    output_dir = str(tmp_path / "out")
    for director_count, as_of in [(1, june), (2, july), (3, july)]:
        compliance_mart(
            spark,
            write_raw_tables(tmp_path, officers=[{}] * director_count),
            output_dir,
            as_of,
        )
    for director_count, as_of in [(1, june), (3, july)]:
        mart_df = read_published(
            spark, f"{output_dir}/mart/compliance_mart/as_of={as_of}"
        )
        assert collect_sorted_rows(mart_df, "directors") == [(director_count,)]
