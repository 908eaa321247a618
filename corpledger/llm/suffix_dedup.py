"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus does not fit on one machine, so the corpus is sharded by content:

1. Assign each window of ``min_bytes`` an anchor (minimizer), the minimum hash of its shorter
   substrings. Equal windows have equal anchors. Adjacent windows sharing an anchor form a segment.
2. Find repeated anchors and count duplicate segments, shuffling only digests.
3. Partition the distinct segments of those anchors into shards by anchor. Each shard's suffix
   array and longest common prefix (LCP) array identify exactly which of its windows repeat.
4. Join the repeated spans back to every copy of their segment and merge them per document.

A skewed anchor whose segments exceed the shard size is split by recursing on those segments,
with each window as its own anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from corpledger.llm.arrays import (
    as_list,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    group_spans_by_text,
)
from corpledger.llm.frames import (
    DOC_KEY,
    SPANS_TYPE,
    join_texts,
    select_keyed_texts,
    let,
    text_or_empty,
    join_doc_results,
    remove_spans,
)
from corpledger.llm.suffixes import compute_lcp_array, build_suffix_array_two_stage
from corpledger.llm.tasks import iter_text_chunks
from corpledger.operators.grouping import disable_broadcast, skew_join
from corpledger.runtime import ScratchSpace, materialize

_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENTS_SCHEMA = """
    doc_no long, doc_tag long, copies long, start int, size int, anchor long, digest long,
    anchor_recurs boolean
"""
_ANCHOR_CHUNK_BYTES = 256 * 1024
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1024 * 1024
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    All occurrences are removed, including the first, within or across documents and even if they
    overlap. Matches never cross document boundaries. Nothing is removed from null, empty or short
    texts, and duplicate rows count as repeated occurrences.

    Returns:
        ``docs`` with ``removed_spans`` (the maximal removed UTF-8 byte ranges) and the binary
        ``kept_bytes``, replacing any columns with those names. A span boundary may fall inside a
        multi-byte character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_keyed_texts(docs, lit(1).cast("long").alias("copies"))
    with ScratchSpace(docs.sparkSession) as scratch:
        spans = _find_repeated_spans(
            texts, min_bytes, max(min_bytes // 4, 1), shard_bytes, scratch
        )
        spans = materialize(scratch.save(spans))

    def apply_removals(doc_result: Column) -> Column:
        removed_spans = coalesce(doc_result["spans"], array().cast(SPANS_TYPE))
        kept_bytes = remove_spans(text_or_empty(), removed_spans).cast("binary")
        return struct(
            removed_spans.alias("removed_spans"), kept_bytes.alias("kept_bytes")
        )

    return join_doc_results(docs, spans, apply_removals)


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    shard_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the repeated ``spans`` of each text that has any. Each row counts ``copies`` times."""
    segments = texts.mapInArrow(
        partial(_split_into_segments, window, anchor_bytes), _SEGMENTS_SCHEMA
    )
    segments = scratch.save(segments)
    occurrence_count = F.sum(col("copies") + col("anchor_recurs").cast("long"))
    repeated_anchors = (
        segments.groupBy("anchor").agg(occurrence_count.alias("n")).filter("n > 1")
    )
    segments = scratch.save(
        skew_join(
            segments, disable_broadcast(repeated_anchors), ["anchor"], "left_semi"
        )
    )
    distinct_segments = scratch.save(_deduplicate_segments(segments, texts))

    can_split = lit(anchor_bytes < window)
    is_skewed = can_split & (col("anchor_size") > shard_bytes)
    segment_spans = (
        distinct_segments.filter(~is_skewed)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, window, shard_bytes),
            f"anchor long, digest long, spans {SPANS_TYPE}",
        )
    )
    skewed = distinct_segments.filter(is_skewed).select(*_SEGMENT_KEY, "text", "copies")
    if not skewed.isEmpty():
        skewed = skewed.toDF(*DOC_KEY, "text", "copies")
        segment_spans = segment_spans.union(
            _find_repeated_spans(skewed, window, window, shard_bytes, scratch)
        )

    start, span = col("start"), col("span")
    doc_span = struct(
        (start + span["start"]).alias("start"), (start + span["end"]).alias("end")
    )
    return (
        skew_join(segments, disable_broadcast(segment_spans), _SEGMENT_KEY, "inner")
        .select(*DOC_KEY, "start", explode("spans").alias("span"))
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_list(doc_span)).alias("spans"))
        .withColumn("spans", let(col("spans"), _merge_sorted_spans))
    )


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return distinct segments with their ``text``, ``copies`` and total bytes per anchor."""
    first = F.min(struct(*DOC_KEY, "start", "size")).alias("first")
    distinct_segments = segments.groupBy(_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"), first
    )
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum("first.size").alias("anchor_size")
    )
    segment_struct = struct(
        *_SEGMENT_KEY, "copies", "anchor_size", "first.start", "first.size"
    )
    segments_by_doc = (
        skew_join(
            distinct_segments, disable_broadcast(anchor_sizes), ["anchor"], "inner"
        )
        .groupBy(*(col("first")[name].alias(name) for name in DOC_KEY))
        .agg(collect_list(segment_struct).alias("segments"))
    )

    def add_segment_text(data: Column) -> Column:
        return transform(
            "segments",
            lambda s: s.withField("text", substring(data, s["start"] + 1, s["size"])),
        )

    segments_with_text = let(col("text").cast("binary"), add_segment_text)
    return (
        join_texts(segments_by_doc, texts)
        .select(inline(segments_with_text))
        .drop("start", "size")
    )


def _merge_sorted_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap_before(index: Column) -> Column:
        has_gap = get(spans, index - 1)["end"] < get(spans, index)["start"]
        return coalesce(has_gap, lit(True))

    starts = F.filter(spans["start"], lambda _, index: has_gap_before(index))
    ends = F.filter(spans["end"], lambda _, index: has_gap_before(index + 1))
    return zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))


def _split_into_segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments so that every window belongs to exactly one segment."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], _ANCHOR_CHUNK_BYTES):
            data, offsets = b"".join(texts), lengths_to_offsets(
                [len(text) for text in texts]
            )
            window_starts = concat_ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
            )
            if not len(window_starts):
                continue
            anchors, ends_with_anchor = (
                arr[window_starts]
                for arr in _compute_minimizers(data, window, anchor_bytes)
            )
            is_boundary = np.append(run_start_mask(anchors), True)
            is_boundary[np.searchsorted(window_starts, offsets)] = True
            run_bounds = np.flatnonzero(is_boundary)
            # The anchor never changes in periodic text, so split long runs into fixed-size chunks.
            for run in np.flatnonzero(np.diff(run_bounds) > window):
                is_boundary[run_bounds[run] : run_bounds[run + 1] : window] = True
            boundaries = np.flatnonzero(is_boundary)
            starts = window_starts[boundaries[:-1]]
            sizes = np.diff(boundaries) + window - 1
            text_indices = np.searchsorted(offsets, starts, side="right") - 1
            byte_ranges = zip(starts.tolist(), (starts + sizes).tolist())
            digests = np.array(
                [xxh3_64_intdigest(data[a:b]) for a, b in byte_ranges], np.uint64
            )
            yield pa.record_batch(
                {
                    name: batch[name][rows].take(text_indices)
                    for name in (*DOC_KEY, "copies")
                }
                | {
                    "start": (starts - offsets[text_indices]).astype(np.int32),
                    "size": sizes.astype(np.int32),
                    "anchor": anchors[boundaries[:-1]].view(np.int64),
                    "digest": digests.view(np.int64),
                    "anchor_recurs": np.logical_or.reduceat(
                        ends_with_anchor & ~is_boundary[:-1], boundaries[:-1]
                    ),
                }
            )


def _compute_minimizers(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer and whether its last ``anchor_bytes`` have that hash."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    width = 1
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        mixed = hashes[:-step] * np.uint64(_HASH_BASE + 2 * width)
        hashes = (mixed ^ mixed >> np.uint64(29)) + hashes[step:]
        width = width + step
    minimizers = hashes = hashes * np.uint64(_HASH_BASE)
    while width < window:
        step = min(width - anchor_bytes + 1, window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    return minimizers, minimizers == hashes[window - anchor_bytes :]


def _search_shards(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group anchor-sorted segments into shards without splitting anchors, and search each shard."""
    shard, size = [], 0
    for batch in batches:
        columns = (as_list(batch[name]) for name in (*_SEGMENT_KEY, "copies", "text"))
        for anchor, digest, copies, text in zip(*columns):
            # Small shards sort faster, so flush early. Only a large anchor fills a whole shard.
            if shard and size >= shard_bytes // 4 and anchor != shard[-1][0]:
                yield _search_shard(window, *zip(*shard))
                shard, size = [], 0
            shard.append((anchor, digest, copies, text))
            size += len(text)
    if shard:
        yield _search_shard(window, *zip(*shard))


def _search_shard(
    window: int, anchors: tuple, digests: tuple, copies: tuple, texts: tuple
) -> pa.RecordBatch:
    data = b"\0".join(texts)
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    n_windows = np.diff(offsets) - window
    occurrences = np.zeros(len(data), np.int8)
    occurrences[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        np.minimum(copies, 2), n_windows
    )

    suffix_array = build_suffix_array_two_stage(data)
    group_ids = np.cumsum(compute_lcp_array(data, suffix_array) < window)
    weights = occurrences[suffix_array]
    is_repeated = np.zeros(len(data), np.bool_)
    is_repeated[suffix_array] = (weights > 0) & (np.bincount(group_ids, weights) > 1)[
        group_ids
    ]

    starts = np.flatnonzero(is_repeated)
    spans = group_spans_by_text(*merge_spans(starts, starts + window), offsets)
    return pa.record_batch(
        {"anchor": list(anchors), "digest": list(digests), "spans": spans}
    )
