"""Window functions for skewed groups that are too large for one task.

A standard window sends a whole group to one task, and here one company or credential can be a
third of a table, even at a single timestamp. These functions split groups into blocks at sampled
boundaries, so a large group gets many blocks and nearly every small group gets one. The rows are
materialized and then shuffled once. Only one partial aggregate row per block is passed between
blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    named_struct,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from corpledger.operators.grouping import get_shuffle_partitions, skew_join, union_all
from corpledger.runtime import materialize

_BOUNDARIES_PER_PARTITION = 8


@dataclass(frozen=True)
class Ordering:
    """The grouping keys and sort order of a window.

    Attributes:
        keys: The columns to group by.
        order: The columns to sort each group by. Rows that tie on all of them share a block, and
            their relative order is undefined.
        descending: Whether to sort in descending order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = False

    def reversed(self) -> Ordering:
        """Return this ordering with the opposite sort direction."""
        return replace(self, descending=not self.descending)


def order_by_time(keys: Sequence[str], time_col: str, *ties: str) -> Ordering:
    """Order each group by the timestamp ``time_col``, then by the tie-breakers in ``ties``."""
    return Ordering(keys, [time_col, *ties])


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed by merging partial results.

    Attributes:
        value: The column or expression to aggregate.
        aggregate: The aggregate function, also used to merge the partial results.
        include_current: Whether a running aggregate includes the current row.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    include_current: bool = True


def agg_sum(value: Column | str) -> MergeableAggregate:
    """Build an aggregate that sums ``value``, treating nulls as 0."""
    return MergeableAggregate(zeroifnull(value), F.sum)


def agg_count(condition: Column | None = None) -> MergeableAggregate:
    """Build an aggregate that counts all rows, or only those that match ``condition``."""
    return agg_sum(lit(1) if condition is None else condition.cast("int"))


def agg_min(value: Column | str) -> MergeableAggregate:
    """Build an aggregate for the minimum non-null ``value``."""
    return MergeableAggregate(value, F.min)


def agg_max(value: Column | str, include_current: bool = True) -> MergeableAggregate:
    """Build an aggregate for the maximum non-null ``value``."""
    return MergeableAggregate(value, F.max, include_current)


def agg_last_non_null(
    value: Column | str, include_current: bool = True
) -> MergeableAggregate:
    """Build an aggregate for the last non-null ``value``, for `with_running_aggregates` only."""
    return MergeableAggregate(value, _last_non_null, include_current)


def with_lag(df: DataFrame, ordering: Ordering, **values: Column | str) -> DataFrame:
    """Add ``values`` from the previous row in each group, or null for the first row."""
    value = named_struct(*(arg for name in values for arg in (lit(name), values[name])))
    lagged = with_running_aggregates(
        df, ordering, _before=agg_last_non_null(value, include_current=False)
    )
    return lagged.select(*df.columns, "_before.*")


def with_lead(df: DataFrame, ordering: Ordering, **values: Column | str) -> DataFrame:
    """Add ``values`` from the next row in each group, or null for the last row."""
    return with_lag(df, ordering.reversed(), **values)


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: MergeableAggregate
) -> DataFrame:
    """Add running ``aggregates`` from the first row of each group up to the current row.

    Each block of a split group starts with a temporary carry row that aggregates all earlier blocks.
    """
    keys = ordering.keys
    sort_key = struct(*ordering.order)
    frame_start = Window.unboundedPreceding
    direction, last_by = (desc, min_by) if ordering.descending else (asc, max_by)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_block"))
        .rowsBetween(frame_start, -1)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        "_own", *map(direction, ordering.order)
    )

    input_cols = {"_own": lit(True)}
    partial_aggs = []
    carry_cols = {"_own": lit(False)}
    output_cols = []
    for name, agg in aggregates.items():
        value_col = f"_value_{name}"
        input_cols[value_col] = (
            col(agg.value) if isinstance(agg.value, str) else agg.value
        )
        if agg.aggregate is _last_non_null:
            partial_aggs.append(
                last_by(value_col, when(isnotnull(value_col), sort_key)).alias(
                    value_col
                )
            )
        else:
            partial_aggs.append(agg.aggregate(value_col).alias(value_col))
        carry_cols[value_col] = agg.aggregate(value_col).over(prior_blocks_window)
        running_window = block_window.rowsBetween(
            frame_start, 0 if agg.include_current else -1
        )
        output_cols.append(agg.aggregate(value_col).over(running_window).alias(name))

    blocks = _assign_blocks(df, ordering).withColumns(input_cols)
    carry_rows = (
        blocks.filter("_is_cut")
        .groupBy(*keys, "_block")
        .agg(*partial_aggs)
        .withColumns(carry_cols)
    )
    aggregated = union_all(blocks, carry_rows).select("_own", *df.columns, *output_cols)
    return aggregated.filter("_own").drop("_own")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Add group-level ``aggregates`` to every row. Null keys also form a group."""
    materialized = materialize(df).withColumn("_group", struct(*keys))
    agg_exprs = (
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    )
    groups = materialized.groupBy("_group").agg(*agg_exprs)
    return skew_join(materialized, groups, ["_group"], "left").drop("_group")


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a global 1-based row number by ``order``, using a distributed sort."""
    sorted_rows = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
        # Range boundaries are sampled, so both uses below must see the same evaluation.
        .checkpoint()
    )
    # One row per range partition, regardless of data size.
    partition_stats = sorted_rows.groupBy("_range").agg(
        count("*").alias("size"), F.max("_id").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("last")
    offsets = partition_stats.select("_range", offset.alias("_shift"))
    row_number = col("_id") + col("_shift")
    return sorted_rows.join(broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(name)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null integer ``value`` per group with non-null keys.

    Spark's built-in median keeps all distinct values of a group in one task's memory.
    """
    value_counts = df.groupBy(*keys, value).agg(count("*").alias("_ties"))
    cumulative_counts = with_running_aggregates(
        value_counts, Ordering(keys, [value]), _up_to=agg_sum("_ties")
    )
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    contains_midpoint = expr("_size BETWEEN 2 * (_up_to - _ties) AND 2 * _up_to")
    middle_values = skew_join(cumulative_counts, group_sizes, keys, "inner").filter(
        contains_midpoint
    )
    return middle_values.groupBy(*keys).agg(avg(value).alias("median"))


def _last_non_null(value: Column | str) -> Column:
    return last(value, ignorenulls=True)


def _assign_blocks(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Materialize ``df``, add each row's ``_block`` index and flag split groups with ``_is_cut``.

    Block boundaries are sampled by hash, so they are deterministic across reads and retries. They
    are broadcast, and their number is bounded by the shuffle partition count, not the data size.
    """
    materialized = materialize(
        df.withColumn("_group", xxhash64(lit(0), *ordering.keys))
    )
    keyed = materialized.withColumns(
        {"_place": struct(*ordering.order), "_block": lit(0)}
    )
    sample_size = _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df)
    max_boundaries = 2 * sample_size - 1
    stride = materialized.count() // sample_size + 1
    boundaries = (
        keyed.selectExpr("xxhash64(_group, _place) AS lot", "_group", "_place")
        .filter(f"lot % {stride} = 0")
        .orderBy("lot", "_group", "_place")
        .limit(max_boundaries)
        .groupBy("_group")
        .agg(expr("sort_array(collect_list(_place)) AS _cuts"))
    )

    # Binary search for the block index: the number of the group's boundaries at or before the row.
    blocks = keyed.join(broadcast(boundaries), "_group", "left")
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"_block + {1 << bit}"
        step = f"if(try_element_at(_cuts, {candidate}) <= _place, {candidate}, _block)"
        blocks = blocks.withColumn("_block", expr(step))
    return blocks.select(*df.columns, "_block", isnotnull("_cuts").alias("_is_cut"))
