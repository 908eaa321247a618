"""Distributed traversal of linked lists in which each row points to the offset of the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

OFFSETS_PER_BLOCK = 4096

_END = -1


def follow_chain(
    df: DataFrame,
    keys: Sequence[str],
    offset: Column,
    next_offset: Column,
    block_size: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Return the rows of each group that are reachable from offset 0.

    A group must have at most one row per 32-bit ``offset``. ``next_offset`` must be greater, or
    null on a terminal row. The added ``complete`` column is true if a terminal row was reached.

    Offsets are partitioned into blocks. Each block is traversed from each of its entry offsets,
    and the resulting segments are then traversed the same way. A task therefore holds one block's
    rows or one group's segments, never an entire long chain, and the number of stages is fixed.
    """
    value_columns = [name for name in df.columns if name not in keys]
    link = _build_link(
        offset, coalesce(next_offset, lit(_END)), struct(*value_columns).alias("row")
    )
    links = df.filter(offset >= 0).select(*keys, link.alias("link"))

    src_offset = col("link.at")
    dst_offset = col("link.next")
    src_block = floor(src_offset / block_size)
    dst_block = floor(dst_offset / block_size)
    is_block_entry = col("jumps")
    segments = (
        links.withColumn("jumps", explode(array(lit(False), lit(True))))
        .filter(~is_block_entry | (dst_block > src_block))
        .groupBy(
            *keys, when(is_block_entry, dst_block).otherwise(src_block).alias("block")
        )
        .agg(
            sort_array(collect_list(when(~is_block_entry, col("link")))).alias("links"),
            collect_set(
                when(is_block_entry, dst_offset).when(src_offset == 0, src_offset)
            ).alias("entries"),
        )
        .select(
            *keys,
            "links",
            explode(array_intersect("entries", "links.at")).alias("entry"),
        )
        .select(*keys, "entry", _follow_links(col("links"), col("entry")).alias("leg"))
        .checkpoint()
    )
    paths = (
        segments.groupBy(*keys)
        .agg(
            sort_array(collect_list(_build_link(col("entry"), col("leg.next")))).alias(
                "legs"
            )
        )
        .select(*keys, _follow_links(col("legs"), lit(0)).alias("route"))
        .select(
            *keys,
            explode("route.taken.at").alias("entry"),
            (col("route.next") == _END).alias("complete"),
        )
    )
    return segments.join(paths, [*keys, "entry"]).select(
        *keys, inline("leg.taken.row"), "complete"
    )


def _build_link(offset: Column, next_offset: Column, *extra_fields: Column) -> Column:
    return struct(
        offset.cast("bigint").alias("at"),
        next_offset.cast("bigint").alias("next"),
        *extra_fields,
    )


def _follow_links(links: Column, start: Column) -> Column:
    """Traverse sorted ``links`` from ``start``, returning those visited and the next offset."""

    def build_state(next_offset: Column, visited: Column) -> Column:
        return struct(next_offset.alias("next"), visited.alias("taken"))

    def advance(acc: Column, link: Column) -> Column:
        next_state = build_state(link["next"], concat(acc["taken"], array(link)))
        return when(link["at"] == acc["next"], next_state).otherwise(acc)

    return aggregate(
        links, build_state(start.cast("bigint"), F.slice(links, 1, 0)), advance
    )
