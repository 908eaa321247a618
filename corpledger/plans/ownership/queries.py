"""Queries over the corporate ownership graph."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corpledger.functions.time import add_months
from corpledger.operators import linking, ownership
from corpledger.operators.verification import (
    normalise_controller_records,
    filter_fetched_before,
    build_roster,
)
from corpledger.plans.inputs import AS_OF, load_full_roster, load_latest_profiles
from corpledger.runtime import run_concurrently
from corpledger.sources.raw import load_table


def ownership_edges(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build ownership edges from statements with manually entered registration numbers."""
    return ownership.ownership_edges(load_table(spark, data_dir, "controllers"), as_of)


def unverified_propagation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find companies with a direct or indirect unverified controller."""
    controllers = load_table(spark, data_dir, "controllers")
    return ownership.unverified_propagation(
        *_build_edges_and_individuals(controllers, as_of)
    )


def exposure_changes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find companies that gained or lost exposure to an unverified controller since last month."""
    controllers = load_table(spark, data_dir, "controllers")

    def compute_exposure(day: date) -> DataFrame:
        known_controllers = filter_fetched_before(controllers, day)
        return ownership.unverified_propagation(
            *_build_edges_and_individuals(known_controllers, day)
        )

    before, after = run_concurrently(
        spark,
        partial(compute_exposure, add_months(as_of, -1)),
        partial(compute_exposure, as_of),
    )
    return ownership.exposure_changes(before, after)


def ultimate_controllers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the individuals who control each company directly or through other companies."""
    controllers = load_table(spark, data_dir, "controllers")
    return ownership.ultimate_controllers(
        *_build_edges_and_individuals(controllers, as_of)
    )


def ownership_cycles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find cycles in the ownership graph."""
    return ownership.find_ownership_cycles(ownership_edges(spark, data_dir, as_of))


def corporate_groups(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the connected components of the ownership graph with their unverified roles."""
    edges = ownership_edges(spark, data_dir, as_of)
    return ownership.corporate_groups(edges, load_full_roster(spark, data_dir, as_of))


def effective_ownership(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each company's minimum effective ownership by all and by unverified individuals."""
    controllers = load_table(spark, data_dir, "controllers")
    return ownership.compute_effective_ownership(
        *_build_edges_and_individuals(controllers, as_of, ["natures"])
    )


def approx_control_reach(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the number of companies reachable from each unverified controller."""
    controllers = load_table(spark, data_dir, "controllers")
    return ownership.estimate_control_reach(
        *_build_edges_and_individuals(controllers, as_of)
    )


def approx_owner_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match corporate controller names against company names."""
    controllers = load_table(spark, data_dir, "controllers")
    statements = ownership.get_latest_corporate_statements(controllers, "full_name")
    return linking.match_owner_names(statements, load_latest_profiles(spark, data_dir))


def owner_link_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each corporate controller's name confirms, corrects or contradicts its number."""
    controllers = load_table(spark, data_dir, "controllers")
    columns = ("company_number", "registration_number", "full_name")
    statements = ownership.get_latest_corporate_statements(controllers, *columns)
    return linking.check_owner_links(statements, load_latest_profiles(spark, data_dir))


def _build_edges_and_individuals(
    controllers: DataFrame, as_of: date, carry: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    individuals = build_roster(normalise_controller_records(controllers), as_of, carry)
    return ownership.ownership_edges(controllers, as_of), individuals
