"""As-of, sliding-window and interval joins that avoid a Cartesian product within each key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from corpledger.operators.grouping import (
    repartition_for_fan_out,
    disable_broadcast,
    union_all,
)
from corpledger.operators.ordered import (
    Ordering,
    order_by_time,
    agg_last_non_null,
    agg_count,
    agg_sum,
    with_running_aggregates,
)

_CANDIDATES_PER_TILE = 256


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_order: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, as the struct ``match``.

    Args:
        left: The rows to look up. All are kept; unmatched rows have a null ``match``.
        right: The time series to match against.
        keys: The join keys, which must be non-null.
        left_time_col: The left timestamp column.
        right_order: The right timestamp column, followed by its tie-breaker columns.
        forward: Match the earliest right row at or after the left timestamp instead.
    """
    right_time_col, *ties = right_order
    # Left rows with equal timestamps need no ordering, but salting lets them be split into blocks.
    salted_left = left.withColumns(
        {"_time": col(left_time_col), "_salt": xxhash64(*left.columns)}
    )
    timeline = union_all(
        right.select(
            *keys,
            col(right_time_col).alias("_time"),
            lit(0).alias("_side"),
            struct(*ties).alias("_tie"),
            struct(*(name for name in right.columns if name not in keys)).alias(
                "_right"
            ),
        ),
        salted_left.withColumn("_side", lit(-1 if forward else 1)),
    )
    ordering = order_by_time(keys, "_time", "_side", "_tie", "_salt")
    filled = with_running_aggregates(
        timeline,
        ordering.reversed() if forward else ordering,
        match=agg_last_non_null("_right"),
    )
    return filled.filter(col("_side") != 0).select(*left.columns, "match")


def with_rolling_sum(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    micros: Column,
    ties: Sequence[str],
    width: int,
    weight: Column,
) -> DataFrame:
    """Add a rolling sum of ``weight`` over each row and preceding rows less than ``width`` older.

    Each weight is added to a running sum at its timestamp and subtracted ``width`` microseconds
    later. A sliding range frame would instead recompute the whole window for every row.
    """
    events = df.withColumn("_enters", explode(array(lit(True), lit(False))))
    is_entry = col("_enters")
    event_time = when(is_entry, micros).otherwise(micros + width)
    events = events.withColumns({"_at": event_time, "_tie": struct(*ties)})
    delta_sum = agg_sum(when(is_entry, weight).otherwise(-weight))
    summed = with_running_aggregates(
        events, Ordering(keys, ["_at", "_enters", "_tie"]), **{name: delta_sum}
    )
    return summed.filter(is_entry).select(*df.columns, name)


def find_overlapping_intervals(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Find pairs of intervals in the same group that overlap for a non-zero duration.

    Returns ``keys``, the earlier interval's columns, and the other's prefixed with ``later_``.
    With intervals ranked by start, each one matches the contiguous range of later ranks that start
    before it ends, so the cost scales with the number of actual overlaps.
    """
    endpoints = array(
        struct(col(start_col).alias("_time"), lit(True).alias("_opens")),
        struct(col(end_col).alias("_time"), lit(False).alias("_opens")),
    )
    events = intervals.filter(col(start_col) < col(end_col)).select(
        "*", inline(endpoints)
    )
    ranked = (
        with_running_aggregates(
            events,
            order_by_time(keys, "_time", "_opens", id_col),
            _started=agg_count(col("_opens")),
        )
        .groupBy(*keys, id_col, start_col, end_col)
        .agg(F.min("_started").alias("rank"), F.max("_started").alias("last_partner"))
        .checkpoint()
    )

    def get_tile(rank: Column) -> Column:
        return floor(rank / _CANDIDATES_PER_TILE)

    # Split rank ranges into tiles so an interval with millions of overlaps is spread across tasks.
    first_rank = col("rank") + 1
    last_rank = col("last_partner")
    tile = col("tile")
    ranks_in_tile = sequence(
        greatest(first_rank, tile * _CANDIDATES_PER_TILE),
        least(last_rank, (tile + 1) * _CANDIDATES_PER_TILE - 1),
    )
    tiles = ranked.filter(first_rank <= last_rank).withColumn(
        "tile", explode(sequence(get_tile(first_rank), get_tile(last_rank)))
    )
    overlap_ranks = repartition_for_fan_out(tiles, *keys, "rank", "tile").select(
        *keys, id_col, start_col, end_col, explode(ranks_in_tile).alias("rank")
    )
    later_cols = [
        col(name).alias(f"later_{name}") for name in (id_col, start_col, end_col)
    ]
    later_intervals = ranked.select(*keys, "rank", *later_cols)
    return overlap_ranks.join(disable_broadcast(later_intervals), [*keys, "rank"]).drop(
        "rank"
    )


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, similarly sized batches by a non-null number or timestamp."""
    position = col(arrival_col).cast("double")
    probabilities = [batch / num_batches for batch in range(1, num_batches)]
    quantiles = df.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    bounds = [-math.inf, *(quantiles or [0.0] * len(probabilities)), math.inf]
    return [
        df.filter((position > low) & (position <= high))
        for low, high in pairwise(bounds)
    ]
