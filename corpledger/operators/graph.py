"""Graph algorithms on an edge list with the columns ``src`` and ``dst``.

Each hop is a join and a partial aggregation, so the neighbours of a high-degree node are never
collected in one task. Every iteration is checkpointed to the shared checkpoint directory. The
algorithms run until convergence; there is no depth limit.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from corpledger.operators.grouping import skew_join, union_all
from corpledger.runtime import materialize, run_concurrently

# Path doubling stops once the two-hop path count exceeds this multiple of the input edge count.
_GROWTH_LIMIT = 4
_CONTRACTION_HOPS = 4
_TRIM_HOPS = 6


@dataclass(frozen=True)
class WeightOperators:
    """Operators that combine edge weights ``along`` a path and ``across`` parallel paths."""

    along: Callable[[Column, Column], Column]
    across: Callable[[Column], Column]


LENGTH_WEIGHTS = WeightOperators(along=operator.add, across=F.min)
FRACTION_WEIGHTS = WeightOperators(along=operator.mul, across=F.sum)


def propagate(
    initial_state: DataFrame,
    edges: DataFrame,
    merge: Callable[[Column], Column],
    message: Column | str = "value",
    weights: WeightOperators = LENGTH_WEIGHTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Propagate values along all paths and return the final ``value`` of each ``node``.

    Uses path doubling: each iteration self-joins the edges, so the next reaches twice as far and
    a depth of d takes about log d iterations. In a hierarchy this adds no edges. If a path count
    computed beforehand exceeds the growth limit, the last edge set is traversed one hop at a time.

    Args:
        initial_state: ``node``, the ``by`` columns and an initial ``value``.
        edges: The edge list, with a ``weight`` on each edge.
        merge: Aggregates the values at a node. On a cyclic graph it must be idempotent, like
            minimum or set union; a sum requires an acyclic graph.
        message: The expression sent to the destination, in terms of ``value`` and path ``weight``.
        weights: Operators that combine edge weights into path weights.
        by: Grouping columns that identify independent propagations.
    """
    spark = initial_state.sparkSession
    keys = ["node", *by]
    value = col("value")
    is_message = col("offered")
    has_changed = ~merge(value).eqNullSafe(merge(when(is_message.isNull(), value)))
    delta = when(has_changed, merge(when(is_message, value)))

    def run_iteration(
        state: DataFrame, senders: DataFrame, edges: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Send messages one hop and return the new state and frontier (None if converged)."""
        messages = _join_outgoing_edges(senders, edges).select(
            "dst", *by, message, lit(True)
        )
        grouped = union_all(state, messages.toDF(*keys, "value", "offered")).groupBy(
            keys
        )
        merged = grouped.agg(
            merge(value).alias("value"), delta.alias("news")
        ).checkpoint()
        frontier = merged.select(*keys, col("news").alias("value")).dropna(
            subset="value"
        )
        return merged.drop("news"), None if frontier.isEmpty() else frontier

    state, edges = run_concurrently(
        spark, initial_state.checkpoint, partial(materialize, edges)
    )
    edge_limit = _GROWTH_LIMIT * edges.count()
    senders, is_doubling = state, True
    while True:
        advance_state = partial(run_iteration, state, senders, edges)
        if is_doubling:
            double_paths = partial(_build_two_hop_edges, edges, weights, edge_limit)
            (state, frontier), two_hop_edges = run_concurrently(
                spark, advance_state, double_paths
            )
            is_doubling = two_hop_edges is not None
        else:
            state, frontier = advance_state()
        if frontier is None:
            return state
        senders, edges = (state, two_hop_edges) if is_doubling else (frontier, edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its weakly connected ``component``.

    Each node takes the minimum random rank within a few hops, and nodes with the same rank are
    contracted into one. The graph shrinks by a constant factor, so the number of iterations is
    logarithmic in its size. ``edges`` is read twice, so pass a materialised DataFrame.
    """
    levels = []
    for level in itertools.count():
        endpoints = array("src", "dst")
        adjacency = materialize(
            edges.select(explode(endpoints).alias("a"), endpoints.alias("ends"))
            .select(col("a").alias("src"), explode("ends").alias("dst"))
            .distinct()
        )
        rank = struct(xxhash64("src", lit(level)), col("src").alias("component"))
        ranks = adjacency.groupBy(col("dst").alias("node")).agg(
            F.min(rank).alias("rank")
        )
        for _ in range(_CONTRACTION_HOPS):
            ranks = _group_by_destination(ranks, adjacency).agg(
                F.min("rank").alias("rank")
            )
        levels.append(ranks.select("node", "rank.component").checkpoint())
        contracted = (
            _with_labels(edges, levels[-1], "component")
            .select(
                col("src_component").alias("src"), col("dst_component").alias("dst")
            )
            .filter(col("src") != col("dst"))
            .distinct()
        )
        edges = materialize(contracted)
        if edges.isEmpty():
            break

    components = levels.pop()
    for fine_labels in reversed(levels):
        coarse_labels = components.toDF("component", "merged_into")
        components = skew_join(
            fine_labels, coarse_labels, ["component"], "left"
        ).select("node", coalesce("merged_into", "component").alias("component"))
    return components


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with the minimum node of its strongly connected ``component``.

    Mutually reachable nodes share the same minimum ancestor and minimum descendant. When these
    are the same node, its component is resolved. Edges between nodes with different labels cannot
    lie on a cycle and are dropped; the rest go to the next iteration. ``edges`` is read several
    times, so pass a materialised DataFrame.
    """
    edges = edges.select("src", "dst")
    components = [edges.toDF("node", "component").limit(0)]
    while True:
        edges = materialize(_trim_sources_and_sinks(edges))
        if edges.isEmpty():
            return union_all(*components)
        candidates = _with_labels(edges, _find_min_reachable_nodes(edges), "least")
        candidates = materialize(
            candidates.filter(col("src_least") == col("dst_least"))
        )
        is_resolved = col("src_least.ancestor") == col("src_least.descendant")
        members = (
            candidates.filter(is_resolved)
            .select("src", "src_least.ancestor")
            .distinct()
        )
        components.append(members.toDF("node", "component"))
        edges = candidates.filter(~is_resolved).select("src", "dst")
        if edges.isEmpty():
            return union_all(*components)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def _join_outgoing_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each row of ``nodes`` to the outgoing edges of its ``node``."""
    return skew_join(edges, nodes.withColumnRenamed("node", "src"), ["src"], "inner")


def _group_by_destination(nodes: DataFrame, edges: DataFrame) -> GroupedData:
    """Join ``nodes`` to their outgoing edges and group by the destination, aliased as ``node``."""
    return _join_outgoing_edges(nodes, edges).groupBy(col("dst").alias("node"))


def _build_two_hop_edges(
    edges: DataFrame, weights: WeightOperators, limit: int
) -> DataFrame | None:
    """Merge two-hop paths into one edge per node pair; return None if paths exceed ``limit``."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("enters", "node"))
    paths_via = F.sum("enters").cast("double") * F.sum(1 - col("enters"))
    n_paths = (
        endpoints.groupBy("node")
        .agg(paths_via.alias("routes"))
        .agg(F.sum("routes"))
        .first()[0]
    )
    if not n_paths:
        return edges.limit(0)
    if n_paths > limit:
        return None
    first_hop = edges.select("src", "dst", "weight").toDF(
        "origin", "node", "first_weight"
    )
    weight = weights.across(weights.along(col("first_weight"), col("weight")))
    joined = _join_outgoing_edges(first_hop, edges).groupBy("origin", "dst").agg(weight)
    return materialize(joined.toDF("src", "dst", "weight"))


def _with_labels(edges: DataFrame, nodes: DataFrame, label: str) -> DataFrame:
    """Return the edges between ``nodes``, adding ``src_<label>`` and ``dst_<label>`` columns."""
    for endpoint in ("src", "dst"):
        labels = nodes.select("node", label).toDF(endpoint, f"{endpoint}_{label}")
        edges = skew_join(edges, labels, [endpoint], "inner")
    return edges


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return union_all(
        edges.withColumn("forward", lit(True)),
        reverse_edges(edges).withColumn("forward", lit(False)),
    )


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Iteratively remove source and sink nodes, which eliminates nearly all of a hierarchy."""
    bidirectional = _add_reverse_edges(edges)
    is_internal = (F.min("forward") != F.max("forward")).alias("alive")
    nodes = (
        bidirectional.groupBy(col("dst").alias("node")).agg(is_internal).filter("alive")
    )
    for _ in range(_TRIM_HOPS):
        nodes = (
            _group_by_destination(nodes, bidirectional).agg(is_internal).filter("alive")
        )
    return _with_labels(edges, nodes.checkpoint(), "alive").select("src", "dst")


def _find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's minimum ancestor and descendant as ``least``, counting itself as both."""
    bidirectional = _add_reverse_edges(edges).select(
        *(
            struct(col(name).alias("id"), "forward").alias(name)
            for name in ("src", "dst")
        ),
        lit(1).alias("weight"),
    )
    nodes = bidirectional.select(explode(array("src", "dst")).alias("node")).distinct()
    min_labels = propagate(
        nodes.withColumn("value", col("node.id")), bidirectional, F.min
    )
    is_forward = col("node.forward")
    return min_labels.groupBy(col("node.id").alias("node")).agg(
        struct(
            F.min(when(is_forward, col("value"))).alias("ancestor"),
            F.min(when(~is_forward, col("value"))).alias("descendant"),
        ).alias("least")
    )
