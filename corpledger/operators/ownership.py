"""Build the company ownership graph and propagate exposure to unverified controllers through it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from corpledger.functions.text import normal_company_number
from corpledger.operators.graph import (
    FRACTION_WEIGHTS,
    connected_components,
    find_cyclic_components,
    propagate,
    reverse_edges,
)
from corpledger.operators.grouping import get_latest_rows, skew_join, union_all
from corpledger.operators.ordered import (
    agg_count,
    agg_min,
    agg_sum,
    with_group_aggregates,
)
from corpledger.operators.verification import RECORD_ORDER, is_active, is_verified
from corpledger.runtime import materialize

# Lower bound of each declared shareholding band.
MIN_SHARE_BY_BAND = {
    "shares-25-to-50": 0.25,
    "shares-50-to-75": 0.5,
    "shares-75-to-100": 0.75,
}


def min_guaranteed_share(natures_col: str = "natures") -> Column:
    """Return the highest lower bound among a statement's shareholding bands, or 0 if it has none."""
    lower_bounds = (
        when(array_contains(natures_col, band), share)
        for band, share in MIN_SHARE_BY_BAND.items()
    )
    return greatest(lit(0.0), *lower_bounds)


def get_latest_corporate_statements(controllers: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each statement's latest record, for corporate controllers only."""
    records = controllers.select(
        "control_id", *RECORD_ORDER, "controller_kind", *columns
    )
    latest = get_latest_rows(records, ["control_id"], RECORD_ORDER)
    return latest.filter(col("controller_kind") == "corporate").select(
        "control_id", *columns
    )


def ownership_edges(controllers: DataFrame, as_of: date) -> DataFrame:
    """Build one edge per parent and company from active statements with a valid parent number."""
    statements = get_latest_corporate_statements(
        controllers.withColumn("share", min_guaranteed_share()),
        "company_number",
        "registration_number",
        "share",
        "started_on",
        "ended_on",
    )
    return (
        statements.withColumn(
            "parent_number", normal_company_number("registration_number")
        )
        .filter(is_active(lit(as_of)) & isnotnull("parent_number"))
        .groupBy("parent_number", "company_number")
        .agg(count("*").alias("statements"), F.max("share").alias("min_share"))
    )


def derive_control_facts(controllers: DataFrame, as_of: date) -> DataFrame:
    """Derive control facts on ``as_of`` from each statement's latest record (batch or streaming).

    Each fact links a company to a ``parent_number``, flags an ``unverified`` individual, or neither.
    """
    as_of_date = lit(as_of)
    active_kind = when(is_active(as_of_date), col("controller_kind"))
    parent = when(
        active_kind == "corporate", normal_company_number("registration_number")
    )
    verified = coalesce(col("verification.verified_on") <= as_of_date, lit(False))
    records = controllers.select(
        "control_id",
        *RECORD_ORDER,
        "company_number",
        parent.alias("parent_number"),
        (active_kind.eqNullSafe("individual") & ~verified).alias("unverified"),
    )
    return get_latest_rows(records, ["control_id"], RECORD_ORDER).drop(*RECORD_ORDER)


def unverified_propagation(edges: DataFrame, controllers: DataFrame) -> DataFrame:
    """Find companies with an unverified controller on the roster, and all their descendants."""
    return propagate_exposure(
        edges, to_exposure_sources(controllers.filter(~is_verified()))
    )


def to_exposure_sources(df: DataFrame) -> DataFrame:
    """Return each distinct company in ``df`` as its own exposure source at ``depth`` 0."""
    source_cols = {"depth": lit(0), "source_number": col("company_number")}
    return df.select("company_number").distinct().withColumns(source_cols)


def propagate_exposure(edges: DataFrame, exposed: DataFrame) -> DataFrame:
    """Return the ``exposed`` companies and all their descendants.

    ``exposed`` must have ``depth`` and ``source_number`` columns. Each company gets its nearest
    source and its ``depth`` below it. ``inherited`` is true if any source other than the company
    itself reaches it, which only requires tracking the minimum and maximum source.
    """

    def build_state(
        depth: Column, source: Column, min_source: Column, max_source: Column
    ) -> Column:
        nearest = struct(depth.alias("depth"), source.alias("source_number"))
        return struct(
            nearest.alias("nearest"),
            min_source.alias("least"),
            max_source.alias("greatest"),
        )

    def merge_states(value: Column) -> Column:
        nearest = F.min(value.nearest)
        min_source = F.min(value.least)
        max_source = F.max(value.greatest)
        return build_state(nearest.depth, nearest.source_number, min_source, max_source)

    node = col("node")
    value = col("value")
    source = col("source_number")
    seeds = exposed.select(
        "company_number", build_state(col("depth"), source, source, source)
    )
    depth = value.nearest.depth + col("weight")
    message = build_state(
        depth, value.nearest.source_number, value.least, value.greatest
    )
    return propagate(
        seeds.toDF("node", "value"), _to_unit_weight_edges(edges), merge_states, message
    ).select(
        node.alias("company_number"),
        "value.nearest.*",
        ((value.least != node) | (value.greatest != node)).alias("inherited"),
    )


def include_subsidiaries(companies: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``company_number`` of ``companies`` and their direct and indirect subsidiaries."""
    reachable = propagate(
        _to_graph_nodes(companies).withColumn("value", lit(0)),
        _to_unit_weight_edges(edges),
        F.min,
    )
    return reachable.select(col("node").alias("company_number"))


def exposure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the companies newly exposed or cleared between two `unverified_propagation` results."""
    return union_all(
        after.join(before, "company_number", "left_anti").withColumn(
            "change", lit("exposed")
        ),
        before.join(after, "company_number", "left_anti").withColumn(
            "change", lit("cleared")
        ),
    ).select("company_number", "change", "depth", "source_number")


def ultimate_controllers(edges: DataFrame, controllers: DataFrame) -> DataFrame:
    """Return, for each company, every individual on the roster who controls it at any ``depth``."""
    direct_controllers = controllers.select(
        col("role_id").alias("control_id"),
        col("company_number").alias("via_number"),
        "status",
    ).checkpoint()
    seeds = direct_controllers.select(
        col("via_number").alias("node"), "via_number", lit(0).alias("value")
    ).distinct()
    reachable = propagate(
        seeds,
        _to_unit_weight_edges(edges),
        F.min,
        expr("value + weight"),
        by=["via_number"],
    )
    return reachable.join(direct_controllers, "via_number").select(
        col("node").alias("company_number"),
        "control_id",
        "via_number",
        col("value").alias("depth"),
        "status",
    )


def find_ownership_cycles(edges: DataFrame) -> DataFrame:
    """Find companies that directly or indirectly own themselves, and the cycle each belongs to."""
    graph_edges = materialize(_to_graph_edges(edges))
    cycles = with_group_aggregates(
        find_cyclic_components(graph_edges), ["component"], ring_size=agg_count()
    )
    self_loops = graph_edges.filter(col("src") == col("dst")).toDF("node", "itself")
    return cycles.join(self_loops, "node", "left").select(
        col("node").alias("company_number"),
        col("component").alias("ring_id"),
        "ring_size",
        isnotnull("itself").alias("owns_itself"),
    )


def corporate_groups(edges: DataFrame, roles: DataFrame) -> DataFrame:
    """Group companies by connected component of the ownership graph, with role counts per group."""
    graph_edges = materialize(_to_graph_edges(edges))
    subsidiaries = graph_edges.filter(col("src") != col("dst")).select(
        col("dst").alias("node"), "src"
    )
    role_statuses = roles.select(col("company_number").alias("node"), "status")
    members = (
        union_all(connected_components(graph_edges), subsidiaries, role_statuses)
        .groupBy("node")
        .agg(
            F.max("component").alias("component"),
            (count("src") == 0).alias("is_top"),
            count("status").alias("roles"),
            count_if(~is_verified()).alias("unverified"),
        )
        .filter(isnotnull("component"))
    )
    groups = with_group_aggregates(
        members,
        ["component"],
        group_id=agg_min("node"),
        group_size=agg_count(),
        group_roles=agg_sum("roles"),
        group_unverified=agg_sum("unverified"),
    )
    return groups.withColumnRenamed("node", "company_number").select(
        "company_number",
        "group_id",
        "group_size",
        "is_top",
        "group_roles",
        "group_unverified",
    )


def compute_effective_ownership(edges: DataFrame, controllers: DataFrame) -> DataFrame:
    """Compute the minimum share of each company held by all individuals and by unverified ones.

    ``controllers`` is a roster with ``natures``. Shares are multiplied along a path and summed
    across paths. Edges within a cycle are excluded to avoid counting a holding repeatedly.
    """
    graph_edges = materialize(_to_graph_edges(edges, col("min_share").alias("weight")))
    cycles = find_cyclic_components(graph_edges).checkpoint()
    for endpoint in ("src", "dst"):
        graph_edges = skew_join(
            graph_edges, cycles.toDF(endpoint, f"{endpoint}_ring"), [endpoint], "left"
        )
    is_outside_cycle = coalesce(col("src_ring") != col("dst_ring"), lit(True))
    acyclic_edges = graph_edges.filter(is_outside_cycle & (col("weight") > 0)).select(
        "src", "dst", "weight"
    )

    def build_shares(traced: Column, unverified: Column) -> Column:
        return struct(
            traced.alias("traced_share"), unverified.alias("unverified_share")
        )

    def merge_shares(value: Column) -> Column:
        return build_shares(F.sum(value.traced_share), F.sum(value.unverified_share))

    direct_share = min_guaranteed_share()
    value = col("value")
    stake = col("weight")
    message = build_shares(value.traced_share * stake, value.unverified_share * stake)
    holdings = controllers.filter(direct_share > 0).select(
        col("company_number").alias("node"),
        build_shares(
            direct_share, when(is_verified(), 0.0).otherwise(direct_share)
        ).alias("value"),
    )
    return (
        propagate(holdings, acyclic_edges, merge_shares, message, FRACTION_WEIGHTS)
        .select(col("node").alias("company_number"), "value.*")
        .filter(col("traced_share") > 0)
    )


def estimate_control_reach(edges: DataFrame, controllers: DataFrame) -> DataFrame:
    """Estimate how many companies each unverified controller controls, directly or indirectly.

    Company sets are propagated from subsidiaries to parents as theta sketches. These are exact up
    to 4,096 companies. Above that, they have a 1.6% standard error and use 32 KB at any group size.
    """
    reversed_edges = reverse_edges(_to_unit_weight_edges(edges)).checkpoint()
    sketches = (
        reversed_edges.select(
            col("dst").alias("node"), explode(array("src", "dst")).alias("member")
        )
        .groupBy("node")
        .agg(theta_sketch_agg(xxhash64("member")).alias("value"))
    )
    estimates = propagate(sketches, reversed_edges, theta_union_agg).select(
        col("node").alias("company_number"),
        theta_sketch_estimate("value").alias("reach"),
    )
    return skew_join(
        controllers.filter(~is_verified()), estimates, ["company_number"], "left"
    ).select(
        col("role_id").alias("control_id"),
        "company_number",
        "status",
        coalesce("reach", lit(1)).alias("reach"),
    )


def _to_graph_edges(edges: DataFrame, *columns: Column) -> DataFrame:
    endpoints = col("parent_number").alias("src"), col("company_number").alias("dst")
    return edges.select(*endpoints, *columns)


def _to_unit_weight_edges(edges: DataFrame) -> DataFrame:
    return _to_graph_edges(edges, lit(1).alias("weight"))


def _to_graph_nodes(df: DataFrame) -> DataFrame:
    return df.select(col("company_number").alias("node")).distinct()
