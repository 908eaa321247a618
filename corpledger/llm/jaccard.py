"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis (2012). Shingles are sorted by
ascending frequency, and two similar sets must have a prefix shingle in common. Sets with the same
size and prefix form a group. Size and positional filters are applied to pairs of groups, and only
the remaining pairs are expanded to their members and verified against the full sets.

As a corpus grows, more sets share a rare shingle by chance. A count filter on the number of shared
shingles in each prefix prunes nearly all of these before candidate pairs are generated.

Only connected components are needed, so a large cluster of near-duplicates does not require an
all-pairs comparison. The groups in each shingle's posting list are first compared with a single
pivot. The exhaustive pass that follows skips only the pairs that are already connected.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from corpledger.llm.arrays import (
    WHITESPACE,
    TokenizedTexts,
    as_list,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from corpledger.llm.frames import DOC_KEY, join_texts, select_keyed_texts
from corpledger.llm.tasks import iter_text_chunks, text_udf, aggregate_counts
from corpledger.operators.graph import connected_components
from corpledger.operators.grouping import disable_broadcast, skew_join, tiled_join
from corpledger.runtime import ScratchSpace, materialize

# A posting with more candidate pairs than this is hot. Pivot passes repeat as long as they
# substantially reduce the number of pairs from hot postings.
_PAIRS_PER_POSTING = 16
_POSTING_COLUMNS = ["shingle", "group", "size", "rest", "n_shared"]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_bits: int = 20,
) -> DataFrame:
    """Find the connected components of the document similarity graph.

    Text is split on ASCII whitespace and only A-Z is lowercased. Each document is represented by
    the set of its 64-bit shingle hashes; a text shorter than ``shingle_words`` is one shingle. Null
    texts and texts without words have no shingles and match nothing. Duplicate rows each produce an
    output row, rows with the same id but different text are separate documents, and other columns
    are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity (inclusive) for two documents to match.
        sketch_bits: Shingle frequencies are estimated over all documents with a broadcast sketch
            of ``2**sketch_bits`` counters. A larger sketch reduces work on very large corpora and
            never affects the result.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
        in its component. Null ids sort last, so ``component_id`` is null only if every id in the
        component is null.
    """
    components = _compute_components(docs, shingle_words, threshold, sketch_bits)
    return components.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_bits: int = 20,
) -> DataFrame:
    """Keep the row with the smallest id in each component from `find_near_duplicate_components`.

    All columns are preserved. Ties between rows with the same id and text are broken arbitrarily.
    All documents without words are kept.
    """
    components = _compute_components(docs, shingle_words, threshold, sketch_bits)
    canonical_keys = disable_broadcast(
        components.select("first.*").select(DOC_KEY).distinct()
    )
    rows = select_keyed_texts(docs, struct("*").alias("row")).drop("text")
    return (
        rows.join(canonical_keys, DOC_KEY, "left_semi")
        .dropDuplicates(DOC_KEY)
        .select("row.*")
    )


def _compute_components(
    docs: DataFrame, width: int, threshold: float, sketch_bits: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``first`` for each input row.

    ``first`` holds the key and id of the component's canonical row.
    """
    if width < 1 or not 0 < threshold <= 1 or not 1 <= sketch_bits <= 26:
        raise ValueError(
            "need shingle_words >= 1, 0 < threshold <= 1 and 1 <= sketch_bits <= 26"
        )
    texts = select_keyed_texts(docs, "doc_id")
    doc_ref = struct(*DOC_KEY, "doc_id")
    with ScratchSpace(docs.sparkSession) as scratch:
        join = _PrefixJoin(
            texts, width, Fraction(threshold).limit_denominator(10**6), scratch
        )
        profiles = scratch.save(join.profiles(sketch_bits))
        non_empty_profiles = profiles.filter("size > 0")
        sets = non_empty_profiles.groupBy("digest", "group").agg(
            F.min(doc_ref).alias("first")
        )
        sets = sets.withColumn("set_id", monotonically_increasing_id())
        sets = join.connect(
            scratch.save(sets), scratch.save(join.shared_postings(non_empty_profiles))
        )

        canonical_docs = sets.groupBy("component").agg(F.min("first").alias("first"))
        labels = _inner_skew_join(
            sets.select("digest", "component"), canonical_docs, "component"
        )
        rows = skew_join(profiles, disable_broadcast(labels), ["digest"], "left")
        canonical_ref = coalesce("first", doc_ref).alias("first")
        return materialize(
            rows.select("doc_id", col("size").alias("n_shingles"), canonical_ref)
        )


@dataclass(frozen=True)
class _PrefixJoin:
    """Stages of the prefix join. A posting maps a prefix ``shingle`` to a group containing it."""

    texts: DataFrame
    width: int
    threshold: Fraction
    scratch: ScratchSpace

    def profiles(self, sketch_bits: int) -> DataFrame:
        """Compute the ``size``, ``digest``, ``prefix`` and ``group`` of each document's set."""
        width = self.width
        threshold = self.threshold
        low_bits = np.uint64(64 - sketch_bits)

        def count_shingles(batch: pa.RecordBatch, counters: np.ndarray) -> None:
            for _, texts in iter_text_chunks(batch["text"]):
                buckets = np.concatenate(_hash_shingles(texts, width)) >> low_bits
                np.add.at(counters, buckets.view(np.int64), 1.0)

        counts = aggregate_counts(
            self.texts.select("text"), count_shingles, 2**sketch_bits
        )
        ranks = np.argsort(np.argsort(counts, kind="stable"))
        # Replacing a hash's high bits with its bucket's frequency rank introduces no collisions.
        xor_masks = (ranks ^ np.arange(len(ranks))).astype(np.uint32)
        masks_bc = self.texts.sparkSession.sparkContext.broadcast(xor_masks)

        def compute_profiles(texts: list[bytes]) -> tuple:
            sets = [
                _deduplicate_hashes(
                    hashes
                    ^ masks_bc.value[hashes >> low_bits].astype(np.uint64) << low_bits
                )
                for hashes in _hash_shingles(texts, width)
            ]
            prefixes = [s[: len(s) - math.ceil(threshold * len(s)) + 1] for s in sets]
            return (
                list(map(len, sets)),
                list(map(xxh3_128_digest, sets)),
                _hashes_to_list_array(prefixes),
            )

        profile = text_udf(
            compute_profiles, "size long, digest binary, prefix array<long>"
        )("text")
        return (
            self.texts.select(*DOC_KEY, "doc_id", profile.alias("profile"))
            .select(*DOC_KEY, "doc_id", "profile.*")
            .withColumn("group", xxhash64("size", "prefix"))
        )

    def shared_postings(self, profiles: DataFrame) -> DataFrame:
        """Return the postings whose shingle could be the first common shingle of two similar sets.

        ``rest`` is the number of shingles from this position onward, an upper bound on the pair's
        overlap. ``n_shared`` counts those that are in the set's own prefix and may also be in the
        prefix of a similarly sized set.
        """
        digest = xxhash64("digest")
        weight = when(F.min(digest) == F.max(digest), 1).otherwise(2).alias("weight")
        postings = (
            profiles.groupBy("group", "size", "prefix")
            .agg(weight)
            .select(
                "group",
                "size",
                "weight",
                posexplode("prefix").alias("position", "shingle"),
            )
        )
        n_sets, min_size, max_size = map(col, ["n_sets", "least_size", "most_size"])
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(F.sum("weight"), F.min("size"), F.max("size"))
            .toDF("shingle", "n_sets", "least_size", "most_size")
            .filter(
                (n_sets > 2)
                | ((n_sets == 2) & self._suffices(min_size, min_size, max_size))
            )
            .select("shingle")
        )
        # Each window partition holds at most one prefix.
        reverse_window = Window.partitionBy("group").orderBy(desc("position"))
        postings = self.scratch.save(
            _inner_skew_join(postings, shared_shingles, "shingle")
            .withColumn("rest", col("size") - col("position"))
            .withColumn("n_shared", row_number().over(reverse_window))
            .select(*_POSTING_COLUMNS, "weight")
        )
        same_shingle = col("a.shingle") == col("b.shingle")
        sets_differ = (col("a.group") != col("b.group")) | (col("a.weight") > 1)
        a = postings.alias("a")
        b = disable_broadcast(postings.alias("b"))
        return a.join(
            b, same_shingle & sets_differ & self._may_be_similar(), "semi"
        ).drop("weight")

    def connect(self, sets: DataFrame, postings: DataFrame) -> DataFrame:
        """Add a ``component`` column to ``sets`` identifying each set's connected component."""
        sets = sets.withColumn("component", col("set_id"))
        prev_cost = math.inf
        for iteration in itertools.count():
            postings = self.scratch.save(_get_unresolved_postings(postings, sets))
            n_pairs = col("n_parts") * col("all_parts").cast("double")
            is_hot = col("outside") & (n_pairs > _PAIRS_PER_POSTING)
            n_postings, cost = postings.agg(
                F.count("*"), F.sum(when(is_hot, n_pairs))
            ).first()
            if not n_postings:
                break
            if not cost or cost > 0.75 * prev_cost:
                return self._linked(sets, self._all_open_pairs(postings, sets))
            sets = self._linked(sets, self._pivot_pairs(postings, sets, iteration))
            prev_cost = cost
        return sets

    def _pivot_pairs(
        self, postings: DataFrame, sets: DataFrame, iteration: int
    ) -> DataFrame:
        """Pair the sets in each shingle's posting list with one pivot set from that list.

        The first iteration picks the most representative pivot; later ones pick pseudorandomly.
        """
        position = col("size") - col("rest")
        sort_keys = [~col("outside"), xxhash64("group", lit(iteration))]
        sort_keys = sort_keys if iteration else [position, col("size"), col("group")]
        pivot = min_by(struct(*_POSTING_COLUMNS, "component"), struct(*sort_keys))
        pivots = postings.groupBy("shingle").agg(pivot.alias("b"))
        group_pairs = (
            _inner_skew_join(
                postings.select("shingle", struct("*").alias("a")), pivots, "shingle"
            )
            .filter(self._may_link())
            .select("a.group", col("b.group").alias("pivot"))
            .distinct()
        )
        pivot_set_id = min_by("set_id", xxhash64("digest", lit(iteration))).alias(
            "other"
        )
        pivot_sets = sets.groupBy(col("group").alias("pivot")).agg(pivot_set_id)
        return _inner_skew_join(
            _inner_skew_join(group_pairs, pivot_sets, "pivot"), sets, "group"
        )

    def _all_open_pairs(self, postings: DataFrame, sets: DataFrame) -> DataFrame:
        """Return all pairs of sets in different components whose groups pass the filters."""
        outside_postings = postings.filter("outside")
        group_cols = col("a.group"), col("b.group")
        group_pairs = (
            tiled_join(
                outside_postings,
                postings,
                "shingle",
                "group",
                self._may_link(),
                "inner",
            )
            .select(
                least(*group_cols).alias("group"),
                greatest(*group_cols).alias("other_group"),
            )
            .distinct()
        )
        # Join through each group's components to avoid enumerating pairs within a component.
        members = sets.select("group", "component", "set_id")
        other_members = members.toDF("other_group", "other_component", "other")
        other_components = other_members.drop("other").distinct()
        partial_pairs = _inner_skew_join(
            _inner_skew_join(group_pairs, members, "group"),
            other_components,
            "other_group",
        )
        partial_pairs = partial_pairs.filter(col("component") != col("other_component"))
        return _inner_skew_join(
            partial_pairs, other_members, "other_group", "other_component"
        )

    def _linked(self, sets: DataFrame, candidates: DataFrame) -> DataFrame:
        """Verify candidate (``set_id``, ``other``) pairs and merge the components of each match."""
        edge_cols = least("set_id", "other").alias("src"), greatest(
            "set_id", "other"
        ).alias("dst")
        pairs = self.scratch.save(
            candidates.select(*edge_cols).filter("src != dst").distinct()
        )
        if pairs.isEmpty():
            return sets
        shingles = self.scratch.save(self._shingles_of(sets, pairs))
        for side in ("src", "dst"):
            pairs = _inner_skew_join(
                pairs, shingles.toDF(side, f"{side}_component", f"{side}_set"), side
            )
        overlap = F.size(array_intersect("src_set", "dst_set"))
        edges = pairs.filter(
            self._suffices(overlap, F.size("src_set"), F.size("dst_set"))
        )
        edges = edges.select("src_component", "dst_component").toDF("src", "dst")
        edges = self.scratch.save(edges)
        if edges.isEmpty():
            return sets
        component_mapping = connected_components(edges).toDF("component", "merged")
        sets = skew_join(sets, component_mapping, ["component"], "left")
        sets = sets.withColumn("component", coalesce("merged", "component")).drop(
            "merged"
        )
        return self.scratch.save(sets)

    def _shingles_of(self, sets: DataFrame, pairs: DataFrame) -> DataFrame:
        width = self.width

        def build_shingle_sets(texts: list[bytes]) -> tuple:
            return (
                _hashes_to_list_array(
                    [
                        _deduplicate_hashes(hashes)
                        for hashes in _hash_shingles(texts, width)
                    ]
                ),
            )

        candidate_ids = pairs.select(
            explode(array("src", "dst")).alias("set_id")
        ).distinct()
        candidate_sets = sets.join(candidate_ids, "set_id").select(
            "set_id", "component", "first.*"
        )
        shingles = text_udf(build_shingle_sets, "shingles array<long>")("text")[
            "shingles"
        ]
        return join_texts(candidate_sets, self.texts).select(
            "set_id", "component", shingles.alias("set")
        )

    def _may_link(self) -> Column:
        """Check that postings ``a`` and ``b`` pass the filters and are not yet connected."""
        is_disconnected = coalesce(col("a.component") != col("b.component"), lit(True))
        return is_disconnected & self._may_be_similar()

    def _may_be_similar(self) -> Column:
        """Build the size, positional and count filter predicate for postings ``a`` and ``b``.

        Assumes the postings are for the sets' first common shingle. Any common shingle is either
        in both prefixes or in the suffix of the set whose prefix ends first.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        max_suffix_len = call_function(
            "div", numerator * greatest("a.size", "b.size") - 1, lit(denominator)
        )
        max_overlap = least(
            "a.rest", "b.rest", least("a.n_shared", "b.n_shared") + max_suffix_len
        )
        return self._suffices(max_overlap, col("a.size"), col("b.size"))

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        overlap = overlap.cast("long")
        numerator, denominator = self.threshold.as_integer_ratio()
        return (numerator + denominator) * overlap >= numerator * (
            size.cast("long") + other_size
        )


def _get_unresolved_postings(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the postings of shingles whose sets are not all connected yet.

    Each posting gets its group's ``component``, or null if the group spans several components
    (counted in ``n_parts``). ``outside`` is true unless the posting belongs to the most common
    component for its shingle.
    """
    components_by_group = sets.select("group", "component").distinct().groupBy("group")
    single_component = when(F.count("*") == 1, F.min("component")).alias("component")
    group_stats = components_by_group.agg(
        single_component, F.count("*").alias("n_parts")
    )
    postings = _inner_skew_join(postings.select(_POSTING_COLUMNS), group_stats, "group")

    component_freq = when(isnotnull("component"), struct("n", "component"))
    unresolved_shingles = (
        postings.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"), F.sum("n_parts").alias("n_parts"))
        .groupBy("shingle")
        .agg(F.max(component_freq), F.sum("n"), F.sum("n_parts"))
        .toDF("shingle", "main", "n_right", "all_parts")
        .withColumn("n_left", col("n_right") - coalesce("main.n", lit(0)))
        .filter("n_left > 0")
    )
    is_outside_main = coalesce(col("component") != col("main.component"), lit(True))
    return (
        _inner_skew_join(postings, unresolved_shingles, "shingle")
        .withColumn("outside", is_outside_main)
        .drop("main")
    )


def _inner_skew_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    return skew_join(left, disable_broadcast(right), keys, "inner")


def _hash_shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's shingle hashes in document order, including duplicates."""
    tokens = TokenizedTexts([text.lower() for text in texts], WHITESPACE)
    token_ids, vocabulary = tokens.numbered()
    token_hashes = np.fromiter(map(xxh3_64_intdigest, as_list(vocabulary)), np.uint64)
    token_counts = np.diff(tokens.offsets())
    offsets = lengths_to_offsets(token_counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], token_counts)] = token_hashes[token_ids]
    hashes = padded
    for shift in range(1, width):
        hashes = (hashes ^ hashes >> np.uint64(31))[:-1] * _HASH_MULTIPLIER + padded[
            shift:
        ]
    shingle_counts = np.maximum(token_counts - width + 1, token_counts > 0)
    return [
        hashes[start : start + count]
        for start, count in zip(offsets.tolist(), shingle_counts.tolist())
    ]


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[run_start_mask(sorted_hashes)]


def _hashes_to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays).view(np.int64),
        lengths_to_offsets(list(map(len, arrays))),
    )
