"""Skew-resistant aggregations and joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from corpledger.runtime import run_concurrently
from corpledger.session import MAX_IN_FILTER_KEYS

# Maximum number of key hashes to broadcast, at eight bytes each.
BROADCAST_KEYS = 1_000_000
# Number of hash partitions in a keyed table. Stored tables depend on this value.
NUM_BUCKETS = 8
TILE_ROWS = 1024

_TILE_COLUMNS = ("left_tile", "right_tile")
_RANGE_FILTER_TYPES = (StringType, IntegralType, DateType)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row of each group, ordered by ``order_by``.

    Uses an aggregation, so each task shuffles one row per group. All columns are retained, so
    select the ones you need first.
    """
    return _select_row_per_group(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by))
    )


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_by``; see `get_latest_rows`."""
    return _select_row_per_group(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by))
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if both sides were shuffled for it. A side that was just
    grouped by ``keys`` keeps its partitioning, so all rows of a hot key end up in one task.
    Adding a hash of the keys to the join key forces the shuffle without changing the result.
    """
    key_hash = xxhash64(*keys)
    joined = left.withColumn("_key_hash", key_hash).join(
        right.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that is far larger than Spark estimates.

    Spark's size estimates assume short strings and ignore upstream row fan-out.
    """
    return df.hint("merge")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    member: str,
    condition: Column,
    how: str,
) -> DataFrame:
    """Join ``left`` as ``a`` with ``right`` as ``b`` on ``key`` and ``condition``.

    Every row must have ``n_left`` and ``n_right``, the row counts for its key on each side. Hot
    keys are salted by the hash of ``member`` into tiles of bounded size, spread across tasks.
    """

    def count_tiles(side: str) -> Column:
        return greatest(ceil(col(f"n_{side}") / TILE_ROWS), lit(1))

    a, b = _salt_and_replicate(left, right, member, count_tiles)
    return _join_tiles(a, b, key, condition, how)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    member: str,
    condition: Column,
    how: str,
    weight: int = 1,
) -> DataFrame:
    """Join like `tiled_join`, with shuffle size linear rather than quadratic in rows per key.

    Tiles per key are capped at the number needed to fill all shuffle partitions; beyond that the
    tiles grow. For an expensive ``condition``, count each row as ``weight`` rows to get smaller
    tiles. A semi join returns a row once for each tile in which it has a match.
    """
    max_tiles = math.ceil(math.sqrt(get_shuffle_partitions(left)))

    def count_tiles(side: str) -> Column:
        target_tiles = ceil(col(f"n_{side}") * weight / TILE_ROWS)
        return least(greatest(target_tiles, lit(1)), lit(max_tiles))

    a, b = (
        repartition_for_fan_out(df, key, *_TILE_COLUMNS)
        for df in _salt_and_replicate(left, right, member, count_tiles)
    )
    return _join_tiles(a, b, key, condition, how)


def hash_bucket(key_hash: Column) -> Column:
    """Map a key's ``xxhash64`` to one of `NUM_BUCKETS` buckets."""
    return pmod(key_hash, lit(NUM_BUCKETS)).cast("int")


class KeyFilter:
    """Filters large tables to the keys in a batch, with occasional false positives.

    The range of each key column is pushed down to the scan to prune partitions and row groups. Up
    to `MAX_IN_FILTER_KEYS` keys are pushed down as an IN predicate, which also skips the data
    between them in a sorted table. The batch's keys are also hashed and counted. For a small
    batch, the hashes are broadcast and the large table is filtered without a shuffle.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._hash = xxhash64(*keys)
        range_keys = [
            key
            for key in keys
            if isinstance(batch.schema[key].dataType, _RANGE_FILTER_TYPES)
        ]
        key_stats = batch.agg(
            # Doubling the estimate gives a margin of twenty standard errors.
            least(count("*"), 2 * approx_count_distinct(self._hash)),
            collect_set(hash_bucket(self._hash)),
            *(
                struct(F.min(key), F.max(key), bool_or(isnull(key)))
                for key in range_keys
            ),
        )
        leading_keys = range_keys[:1]
        distinct_keys = batch.select(
            self._hash.alias("_wanted"), *leading_keys
        ).distinct()
        distinct_keys, (max_key_count, self.buckets, *bounds) = run_concurrently(
            batch.sparkSession, distinct_keys.checkpoint, key_stats.first
        )
        self._hashes = distinct_keys.select("_wanted")
        self.is_small = max_key_count <= BROADCAST_KEYS
        self.in_range = lit(True)
        for key, (lower, upper, has_null) in zip(range_keys, bounds):
            self.in_range &= col(key).between(lower, upper) | (
                isnull(key) & bool(has_null)
            )
        if leading_keys and 1 < max_key_count <= 2 * MAX_IN_FILTER_KEYS:
            self.in_range &= _build_in_predicate(distinct_keys, *leading_keys)

    def __call__(self, df: DataFrame) -> DataFrame:
        hashes = (
            broadcast(self._hashes)
            if self.is_small
            else disable_broadcast(self._hashes)
        )
        return df.filter(self.in_range).join(
            hashes, self._hash == col("_wanted"), "left_semi"
        )

    def cheaply(self, df: DataFrame) -> DataFrame:
        """Pre-filter ``df`` as far as possible without a shuffle, ahead of an exact match."""
        return self(df) if self.is_small else df.filter(self.in_range)


def exclude_existing_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a checkpointed ``batch`` whose ``keys`` are not in ``existing``.

    Only the key columns of ``existing`` are read. For a small batch, only matching keys are
    shuffled.
    """
    candidates = KeyFilter(batch, keys).cheaply(existing)
    return batch.join(candidates.select(*keys).distinct(), list(keys), "left_anti")


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all shuffle partitions before a step that multiplies its rows.

    AQE sizes tasks by input bytes and would otherwise give that step too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_and_replicate(
    left: DataFrame, right: DataFrame, member: str, count_tiles: Callable[[str], Column]
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to one tile on its side and replicate it for every tile on the other."""

    def salt_side(df: DataFrame, side: str, other: str) -> DataFrame:
        df = df.withColumn(f"{side}_tile", pmod(xxhash64(member), count_tiles(side)))
        return df.withColumn(
            f"{other}_tile", explode(sequence(lit(0), count_tiles(other) - 1))
        )

    return salt_side(left, "left", "right"), salt_side(right, "right", "left")


def _join_tiles(
    a: DataFrame, b: DataFrame, key: str, condition: Column, how: str
) -> DataFrame:
    key_conditions = [
        col(f"a.{name}") == col(f"b.{name}") for name in (key, *_TILE_COLUMNS)
    ]
    return a.alias("a").join(
        disable_broadcast(b.alias("b")), [*key_conditions, condition], how
    )


def _build_in_predicate(df: DataFrame, key: str) -> Column:
    """Build an IN predicate for a small set of ``key`` values, falling back to a literal true."""
    values = [value for (value,) in df.select(key).take(MAX_IN_FILTER_KEYS + 1)]
    # Invalid UTF-8 is altered when collected, so it would not match the stored value.
    has_invalid_utf8 = any(
        "\N{REPLACEMENT CHARACTER}" in str(value) for value in values
    )
    # A single key is already covered by the range predicate.
    if len(values) > MAX_IN_FILTER_KEYS or has_invalid_utf8 or len(set(values)) == 1:
        return lit(True)
    return col(key).isin(sorted(set(values) - {None})) | (
        isnull(key) & (None in values)
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], row_agg: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(row_agg.alias("_winner")).select(*keys, "_winner.*")
