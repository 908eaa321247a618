"""Corpus-wide exact and near-duplicate line removal, implemented in pure Spark SQL.

Exact duplicates are removed by a 128-bit hash. Distinct lines go through a segment-partition join
(Li, Deng, Wang and Feng 2011, "Pass-Join"): given ``k + 1`` disjoint segments of a line, any line
within ``k`` edits contains one of them unchanged and shifted by at most ``k``.

Segments have a fixed width, so a line's probe count grows with its length rather than the square of
its threshold. There are four segmentation schemes: two widths of segments that start at a space,
wide segments that start anywhere, and narrow segments. A line is indexed with the first scheme that
yields enough segments and probes that scheme and all earlier ones, so two matching lines always
share a bucket in the earlier of their schemes.

Common phrases cause false positives, so a segment only matches if its continuation, the following
text of the same width, may also be within one edit. This adds no false negatives: of the edits from
one segment up to the next, the first invalidates that segment and only a second invalidates the
previous one.

Probes are several times larger than their text. They are shuffled once, split across passes, and
only those that match a segment of another line are kept, along with the matched segments.

Most buckets retain only a few entries, and their lines are paired directly. Lines whose hot buckets
mostly have the same first line form a cluster called a family. Each member is first compared with
that line and with the most frequent member, which resolves most near duplicates. Unmatched lines
then look up candidate families rather than individual members, once per group of buckets with the
same families, and scan each candidate family until they find a match. Hot-bucket pairs are thus
never stored or shuffled, though a line just outside the threshold is compared with every member.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    encode,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    ltrim,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from corpledger.llm.edit_distance import (
    edit_distance,
    piecewise_distance,
    wide_edit_distance,
)
from corpledger.llm.frames import (
    DOC_KEY,
    join_texts,
    index_range,
    select_keyed_texts,
    let,
    evaluate_once,
    text_or_empty,
    join_doc_results,
)
from corpledger.operators.grouping import (
    grid_join,
    disable_broadcast,
    get_shuffle_partitions,
    skew_join,
    union_all,
)
from corpledger.runtime import ScratchSpace, materialize

_SEGMENT_CHARS = 14
# Segment widths for the first segmentation schemes, whose segments start at a space.
_SPACED_WIDTHS = (_SEGMENT_CHARS, 12)
_CLASSES_PER_DOUBLING = 4
# Approximate number of indexing passes, chosen so one pass's probes are about the corpus size.
_TURNS = 8
# Inputs of up to this many characters are not worth splitting into multiple passes.
_LEAST_TURN_CHARS = 2**23
# Approximate characters indexed per task's hash table. Without spaces, each yields one entry.
_TASK_CHARS = 2**20
# A bucket with more shared entries than this is hot, and its pairs are not enumerated.
_HOT_BUCKET_ENTRIES = 8
_CONTINUATION_BITS = 15
# Longer lines are compared piecewise first, which is faster and confirms most matches.
_LONG_LINE_CHARS = 256
# Text comparison is expensive, so a line counts as this many entries in a grid join tile.
_LINE_WEIGHT = 8
# Any character histogram bounds the edit distance. The choice only affects pruning efficiency.
_CHARS_BY_FREQUENCY = " etnaoirshdlucmfgwpbyvkqzxj"
_HISTOGRAM_CHARS = _CHARS_BY_FREQUENCY + string.digits


class _EditThreshold(NamedTuple):
    """Maximum edit distance: ``percent`` of the longer line's length, and at least ``edits``."""

    edits: int
    percent: int

    def between(self, size: Column, other_size: Column) -> Column:
        """Return the maximum edit distance allowed between lines of these lengths."""
        return self._share(greatest(size, other_size), 100)

    def reach(self, size: Column) -> Column:
        """Return the maximum edit distance between a line of ``size`` and any possible match."""
        return self._share(size, 100 - self.percent)

    def narrow_width(self, min_size: int) -> int:
        """Return a width that gives lines of at least ``min_size`` more segments than `reach`."""
        unedited_percent = 100 - self.percent
        width_by_percent = (
            min_size * unedited_percent // (min_size * self.percent + unedited_percent)
        )
        return min(min_size // (self.edits + 1), width_by_percent, _SEGMENT_CHARS)

    def _share(self, size: Column, denominator: int) -> Column:
        relative_edits = floor(size.cast("long") * self.percent / denominator)
        return greatest(relative_edits.cast("int"), lit(self.edits))


class _BucketPass(NamedTuple):
    """A pass over the buckets of some length ``classes``, or one ``part``, using ``n_tasks``."""

    classes: list[int]
    part: int = 0
    n_parts: int = 1
    n_tasks: int = 1


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_near_chars: int = 24, edit_percent: int = 0
) -> DataFrame:
    """Remove every line that is an exact or near duplicate of an earlier line in the corpus.

    The edit distance threshold is ``max_edits`` or ``edit_percent`` of the longer line's length,
    whichever is greater.

    Lines are split on line feeds and ordered by ``doc_id`` and position. They are compared against
    the input, so a line is removed even if its earlier match is also removed. An edit inserts,
    deletes or replaces one code point. Fuzzy matching only applies between lines of at least
    ``min_near_chars``, since any two short lines are a few edits apart. Blank lines are always kept.

    Null text stays null. Rows with the same id and text are treated as one document and get the
    same result. Different texts with the same id are ordered by hash, and null ids sort last.

    Returns:
        ``docs`` with the cleaned ``text``, the original non-blank line count ``n_lines``, and the
        removed line count ``n_removed``. Existing columns with these names are replaced.
    """
    if not 0 <= edit_percent < 100:
        raise ValueError("edit_percent must lie between 0 and 99")
    threshold = _EditThreshold(max_edits, edit_percent)
    if threshold.narrow_width(min_near_chars) < 2:
        raise ValueError(
            "min_near_chars must leave two characters for each of the segments"
        )
    texts = select_keyed_texts(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        occurrences = scratch.save(_find_first_occurrences(texts))
        entries = _find_shared_entries(
            occurrences, texts, threshold, min_near_chars, scratch
        )
        hot_entries = entries.filter("is_crowded").drop("is_crowded")
        pairs = scratch.save(_find_small_bucket_pairs(entries, threshold))
        families = scratch.save(_families(hot_entries))
        candidates = scratch.save(_select_candidate_lines(occurrences, pairs, families))
        # A histogram costs more than one comparison, so it only pays off for lines compared often.
        histogram = when(isnotnull("family"), _char_histogram())
        lines = scratch.save(
            _with_line_text(candidates, texts).withColumn("counts", histogram)
        )
        matched_ids = _matched(
            _get_likeliest_pairs(candidates), pairs, lines, threshold, scratch
        )
        candidate_families = scratch.save(
            _find_candidate_families(
                hot_entries, lines, matched_ids, threshold, scratch
            )
        )
        family_matches = scratch.save(
            _find_family_matches(candidate_families, lines, threshold, scratch)
        )
        near_duplicates = disable_broadcast(matched_ids.union(family_matches))
        retained = occurrences.join(near_duplicates, "line_id", "left_anti")
        retained = materialize(
            retained.groupBy(DOC_KEY).agg(collect_list("line_no").alias("kept"))
        )
    return join_doc_results(
        docs, retained, lambda result: evaluate_once(_rebuild_text(result["kept"]))
    )


def _has_content(line: Column) -> Column:
    return ltrim(line, lit(" \t\v\f\r")) != ""


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct line's first `DOC_KEY` and ``line_no``, ``copies`` and ordered id."""
    line = col("line")
    return (
        texts.select(*DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(_has_content(line))
        .select(
            xxhash64(line), xxhash64(length(line), line), struct(*DOC_KEY, "line_no")
        )
        .toDF("digest", "second_digest", "place")
        .groupBy("digest", "second_digest")
        .agg(F.min("place").alias("place"), F.count("*").alias("copies"))
        .select("place.*", "copies")
        .orderBy(*DOC_KEY, "line_no")
        .withColumn("line_id", monotonically_increasing_id())
    )


def _with_line_text(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace the position columns of ``occurrences`` with the ``line`` text and its ``size``."""
    occurrence = struct(*occurrences.drop(*DOC_KEY).columns)
    by_doc = occurrences.groupBy(DOC_KEY).agg(collect_list(occurrence).alias("at"))

    def extract_lines(all_lines: Column) -> Column:
        return transform(
            "at", lambda item: item.withField("line", all_lines[item.line_no])
        )

    lines = join_texts(by_doc, texts).select(
        inline(let(split("text", "\n"), extract_lines))
    )
    return lines.drop("line_no").withColumn("size", length("line"))


def _find_shared_entries(
    occurrences: DataFrame,
    texts: DataFrame,
    threshold: _EditThreshold,
    min_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute the `_shared` entries of every pass, then delete the temporary copy of the lines."""
    with ScratchSpace(occurrences.sparkSession) as index_scratch:
        lines = _with_line_text(occurrences.drop("copies"), texts).filter(
            col("size") >= min_size
        )
        lines = index_scratch.save(lines)

        def build_pass_entries(bucket_pass: _BucketPass) -> DataFrame:
            return _shared(
                _build_index_entries(lines, threshold, min_size, bucket_pass),
                threshold,
                bucket_pass.n_tasks,
            )

        # Compact the output: each task of each pass writes a small file, and it is read many times.
        entries = index_scratch.save_all(map(build_pass_entries, _turns(lines)))
        return scratch.save(entries.coalesce(get_shuffle_partitions(entries)))


def _length_class(size: Column) -> Column:
    return floor(log2(size) * _CLASSES_PER_DOUBLING).cast("int")


def _turns(lines: DataFrame) -> list[_BucketPass]:
    """Plan passes that cover each bucket once, keeping each roughly within a character budget."""
    # Safe to collect: there are at most 124 length classes, regardless of corpus size.
    class_sizes = lines.groupBy(_length_class(col("size"))).agg(F.sum("size")).collect()
    capacity = max(
        sum(n_chars for _, n_chars in class_sizes) // _TURNS, _LEAST_TURN_CHARS
    )
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    passes = []
    pending = dict(sorted(class_sizes, key=lambda row: (-row[1], row[0])))
    while pending:
        classes, pass_chars = [], 0
        for length_class in list(pending):
            if not classes or pass_chars + pending[length_class] <= capacity:
                classes.append(length_class)
                pass_chars += pending.pop(length_class)
        n_parts = -(-pass_chars // capacity)
        n_tasks = max(pass_chars // n_parts // _TASK_CHARS, n_cores)
        passes += [
            _BucketPass(classes, part, n_parts, n_tasks) for part in range(n_parts)
        ]
    return passes or [_BucketPass([])]


def _cuts(lines: DataFrame, threshold: _EditThreshold, min_size: int) -> DataFrame:
    """Explode each line into one row per segmentation scheme (``cut``), up to its own.

    Only the line's own scheme has ``n_segments`` above 0. In ``marked``, a line feed marks the
    start of each segment that begins at a space.
    """
    size, scheme, own_scheme, width = map(col, ["size", "cut", "own_cut", "width"])
    max_distance = threshold.reach(size)
    n_spaced = len(_SPACED_WIDTHS)
    n_markers = octet_length("marked") - octet_length(replace("marked", lit("\n")))
    # Prepend a space so a segment can start at the beginning. Edit distances are unaffected.
    initial_columns = {
        "line": concat(lit(" "), "line"),
        "marked": lit(""),
        "n_marks": lit(0),
    }
    lines = lines.withColumns({**initial_columns, "own_cut": lit(0)})
    has_enough_segments = col("n_marks") > max_distance
    for scheme_id, n_chars in enumerate(_SPACED_WIDTHS):
        marked = regexp_replace("line", f"(?s) .{{{n_chars - 1}}}", "\n".ljust(n_chars))
        lines = lines.withColumns(
            {
                "marked": when(has_enough_segments, col("marked")).otherwise(marked),
                "own_cut": when(has_enough_segments, own_scheme).otherwise(scheme_id),
            }
        ).withColumn(
            "n_marks", when(has_enough_segments, col("n_marks")).otherwise(n_markers)
        )
    is_narrow = floor((size + 1) / _SEGMENT_CHARS) <= max_distance
    last_scheme = when(has_enough_segments, own_scheme).otherwise(
        n_spaced + is_narrow.cast("int")
    )
    widths = lit([*_SPACED_WIDTHS, _SEGMENT_CHARS, threshold.narrow_width(min_size)])
    n_segments = when(scheme < n_spaced, col("n_marks")).otherwise(
        ((size + 1) / width).cast("int")
    )
    return (
        lines.withColumn("own_cut", last_scheme)
        .withColumn("cut", explode(sequence(lit(0), own_scheme)))
        .withColumn("width", widths[scheme])
        .withColumn("n_segments", when(scheme == own_scheme, n_segments).otherwise(0))
    )


def _build_index_entries(
    lines: DataFrame, threshold: _EditThreshold, min_size: int, bucket_pass: _BucketPass
) -> DataFrame:
    """Build an index entry for each segment and probe in a pass.

    Each entry has a ``bucket``, an offset (``at``) and continuation hashes (``sequel``). Segments
    carry their line's ``n_segments``, which is 0 for other substrings. Two lines are joined in the
    shorter one's length class, so a line also emits entries to lower classes within the threshold:
    its segments, and its probes for the schemes in which it has no segments.
    """
    size, offset, scheme, length_class = map(col, ["size", "at", "cut", "length_class"])
    width = col("width")
    n_segments = col("n_segments")
    classes = sequence(
        _length_class(size - threshold.between(size, size)), _length_class(size)
    )

    def to_utf32(text: Column | str) -> Column:
        # A fixed four bytes per character allows substring access without a scan.
        return encode(text, "UTF-32")

    def slice_chars(
        column: str, n_chars: Column | int, skip: Column | int = 0
    ) -> Column:
        return substring(column, 4 * (offset + skip) + 1, 4 * n_chars)

    def char_equals(column: str, character: str) -> Column:
        return slice_chars(column, 1) == lit(character.encode("utf-32-be"))

    is_spaced = scheme < len(_SPACED_WIDTHS)
    is_segment_start = when(is_spaced, char_equals("marked", "\n")).otherwise(
        offset % width == 0
    )
    half_width = shiftright(width - 2, 1)

    def pack_hash(slot: int, skip: Column | int) -> Column:
        bits = xxhash64(slice_chars("line", half_width, width + skip)).bitwiseAND(
            2**_CONTINUATION_BITS - 1
        )
        return shiftleft(bits, slot * _CONTINUATION_BITS)

    shifted_hashes = when(
        n_segments > 0, pack_hash(2, half_width) + pack_hash(3, half_width + 2)
    ).otherwise(0)
    # Use a column rather than literals so that all passes reuse the same generated code.
    pass_struct = struct(
        *(lit(value).alias(name) for name, value in bucket_pass._asdict().items())
    )
    lines = (
        lines.withColumn("turn", evaluate_once(pass_struct))
        .withColumn("length_class", explode(classes))
        .filter(array_contains("turn.classes", length_class))
    )
    return (
        _cuts(lines, threshold, min_size)
        .withColumn("probes", (length_class == _length_class(size)) | (n_segments == 0))
        .withColumns({"line": to_utf32("line"), "marked": to_utf32("marked")})
        .withColumn("at", explode(index_range(size - width + 2)))
        .filter(~is_spaced | char_equals("line", " "))
        .withColumn("n_segments", when(is_segment_start, n_segments).otherwise(0))
        .filter(col("probes") | (n_segments > 0))
        .withColumn(
            "bucket", xxhash64(length_class, scheme, slice_chars("line", width))
        )
        .filter(pmod("bucket", "turn.n_parts") == col("turn.part"))
        .withColumn(
            "sequel", pack_hash(0, 0) + pack_hash(1, half_width + 1) + shifted_hashes
        )
        .select("bucket", "line_id", "size", "at", "n_segments", "sequel")
    )


def _shared(entries: DataFrame, threshold: _EditThreshold, n_tasks: int) -> DataFrame:
    """Keep the segments matched by another line and the entries that match them.

    ``is_crowded`` flags entries in hot buckets. Segments are semi-joined to all entries, and entries
    only to the few matched segments, which avoids large sorts. An entry in a hot bucket stops at
    its first match.
    """
    is_match = (col("a.line_id") != col("b.line_id")) & _entries_match(threshold)
    is_same_entry = (col("a.line_id") == col("b.line_id")) & (
        col("a.at") == col("b.at")
    )

    def semi_join(a: DataFrame, b: DataFrame, condition: Column) -> DataFrame:
        same_bucket = col("a.bucket") == col("b.bucket")
        return a.alias("a").join(
            b.alias("b").hint("shuffle_hash"), same_bucket & condition, "semi"
        )

    # Exchange reuse requires that the optimiser push no side-specific filter below the shuffle.
    # Apply the filters it would infer explicitly, and use a generator to block the others.
    entries = entries.filter(isnotnull("line_id") & isnotnull("size"))
    entries = entries.repartition(n_tasks, "bucket")
    entries = entries.withColumn("n_segments", evaluate_once(col("n_segments")))
    matched_segments = semi_join(entries.filter("n_segments > 0"), entries, is_match)
    shared_entries = semi_join(entries, matched_segments, is_same_entry | is_match)
    n_shared = F.count("*").over(Window.partitionBy("bucket"))
    return shared_entries.withColumn("is_crowded", n_shared > _HOT_BUCKET_ENTRIES)


def _segment_matches_probe(segment_side: str, other: str) -> Column:
    """Check that ``segment_side`` is a segment whose continuation may be one edit from ``other``'s.

    ``sequel`` packs the hashes of the continuation's two halves and, for a segment, of the second
    half shifted by one character in each direction. A single edit either leaves the first half
    intact or at most shifts the second. A null ``sequel`` is a wildcard.
    """

    def unpack_hash(side: str, slot: int) -> Column:
        return shiftright(f"{side}.sequel", slot * _CONTINUATION_BITS).bitwiseAND(
            2**_CONTINUATION_BITS - 1
        )

    hashes_match = unpack_hash(segment_side, 0) == unpack_hash(other, 0)
    for slot in (1, 2, 3):
        hashes_match |= unpack_hash(segment_side, slot) == unpack_hash(other, 1)
    return (col(f"{segment_side}.n_segments") > 0) & coalesce(hashes_match, lit(True))


def _entries_match(threshold: _EditThreshold) -> Column:
    """Check that entries ``a`` and ``b`` match in either direction, within the allowed shift."""
    shift = col("a.at") - col("b.at")
    size_diff = col("a.size") - col("b.size")
    max_distance = threshold.between(col("a.size"), col("b.size"))
    is_aligned = F.abs(shift) + F.abs(size_diff - shift) <= max_distance
    return (
        _segment_matches_probe("a", "b") | _segment_matches_probe("b", "a")
    ) & is_aligned


def _find_small_bucket_pairs(
    entries: DataFrame, threshold: _EditThreshold
) -> DataFrame:
    """Return the candidate (``line_id``, ``earlier_id``) pairs from small buckets.

    An edit invalidates at most one segment, so all remaining segments of one line must occur in the
    other. Segments in hot buckets are assumed to match.
    """
    small_bucket_entries = entries.filter("not is_crowded")
    segments = entries.filter("n_segments > 0")
    line_id = col("a.line_id")
    other_id = col("b.line_id")
    join_condition = (
        (col("a.bucket") == col("b.bucket"))
        & (line_id != other_id)
        & _segment_matches_probe("a", "b")
    )
    n_required = col("a.n_segments") - threshold.between(col("a.size"), col("b.size"))
    pairs = (
        segments.filter("not is_crowded")
        .alias("a")
        .join(
            disable_broadcast(small_bucket_entries.alias("b")),
            join_condition & _entries_match(threshold),
        )
        .groupBy(line_id, other_id.alias("other_id"))
        .agg((F.min(n_required) - F.count("*")).alias("n_missing"))
    )
    hot_counts = (
        segments.filter("is_crowded")
        .groupBy("line_id")
        .agg(F.count("*").alias("n_crowded"))
    )
    return (
        skew_join(pairs, disable_broadcast(hot_counts), ["line_id"], "left")
        .filter("n_missing <= coalesce(n_crowded, 0)")
        .select(greatest("line_id", "other_id"), least("line_id", "other_id"))
        .toDF("line_id", "earlier_id")
    )


def _select_candidate_lines(
    occurrences: DataFrame, pairs: DataFrame, families: DataFrame
) -> DataFrame:
    """Filter ``occurrences`` to the lines that appear in ``pairs`` or have a ``family``."""
    paired_ids = pairs.select(explode(array("line_id", "earlier_id")).alias("line_id"))
    candidates = (
        union_all(paired_ids, families)
        .groupBy("line_id")
        .agg(F.max("family").alias("family"))
    )
    return occurrences.join(disable_broadcast(candidates), "line_id")


def _families(entries: DataFrame) -> DataFrame:
    """Assign each line a ``family``: the id of the line that is most often first in its buckets.

    If no line is first in more than one of them, the line's own id is used.
    """
    entries = entries.select("bucket", "line_id")
    first_ids = entries.groupBy("bucket").agg(F.min("line_id").alias("first_id"))
    most_common_id = max_by("first_id", struct("votes", -col("first_id")))
    return (
        _inner_skew_join(entries, first_ids, "bucket")
        .groupBy("line_id", "first_id")
        .agg(F.count("*").alias("votes"))
        .groupBy("line_id")
        .agg(
            when(F.max("votes") > 1, most_common_id)
            .otherwise(col("line_id"))
            .alias("family")
        )
    )


def _get_likeliest_pairs(members: DataFrame) -> DataFrame:
    """Pair each line with its family's first and most frequent lines, where those are earlier."""
    most_frequent_id = max_by("line_id", struct("copies", -col("line_id"))).alias(
        "most_copied"
    )
    candidate_id = explode(array_distinct(array("family", "most_copied")))
    return (
        _inner_skew_join(
            members, members.groupBy("family").agg(most_frequent_id), "family"
        )
        .select("line_id", candidate_id.alias("earlier_id"))
        .filter("earlier_id < line_id")
    )


def _group_hot_buckets(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Assign the same group id (``crowd``) to all buckets that contain the same families.

    One passage spans many buckets. Relative to each bucket's ``origin``, its offset in the first
    line, they all have about the same offset in any other line.
    """
    first_line_aggs = F.min("line_id").alias("line_id"), min_by("at", "line_id").alias(
        "at"
    )
    return (
        _inner_skew_join(entries, members.select("line_id", "family"), "line_id")
        .groupBy("bucket", "family")
        .agg(*first_line_aggs)
        .groupBy("bucket")
        .agg(*first_line_aggs, bit_xor(xxhash64("family")).alias("crowd"))
        .select("bucket", "crowd", col("at").alias("origin"))
    )


def _summarize_lines(entries: DataFrame, bucket_groups: DataFrame) -> DataFrame:
    """Summarize per bucket group and line, counting ``n_entries`` and segments (``n_held``)."""
    offset = col("at") - col("origin")
    suffix_size = col("size") - offset
    segment_count = count_if(col("n_segments") > 0)
    return (
        _inner_skew_join(entries, bucket_groups, "bucket")
        .withColumns(
            {
                "least_at": offset,
                "most_at": offset,
                "least_rest": suffix_size,
                "most_rest": suffix_size,
            }
        )
        .groupBy("crowd", "line_id")
        .agg(
            *_summary_aggregates(),
            F.count("*").alias("n_entries"),
            segment_count.alias("n_held"),
        )
    )


def _summarize_families(line_summaries: DataFrame) -> DataFrame:
    """Summarize per bucket group and family, keeping ``counts`` only for single-line summaries."""
    histogram = when(F.count("*") == 1, first("counts")).alias("counts")
    first_id = F.min("line_id").alias("line_id")
    by_family = line_summaries.groupBy("crowd", "n_left", "n_right", "family")
    return by_family.agg(*_summary_aggregates(), first_id, histogram)


def _summary_aggregates() -> list[Column]:
    """Return aggregates that merge summaries into one that matches whatever any input matches."""
    n_segments = col("n_segments")
    same_continuation = bool_and(isnotnull("sequel")) & (
        F.min("sequel") == F.max("sequel")
    )
    return [
        *(F.min(name).alias(name) for name in ["least_at", "least_rest"]),
        *(F.max(name).alias(name) for name in ["most_at", "most_rest", "size"]),
        coalesce(F.min(when(n_segments > 0, n_segments)), lit(0)).alias("n_segments"),
        when(same_continuation, F.min("sequel")).alias("sequel"),
    ]


def _may_match_earlier(threshold: _EditThreshold) -> Column:
    """Check whether the line in summary ``a`` may match an earlier line in summary ``b``."""

    def range_gap(name: str) -> Column:
        gaps = (
            col(f"{x}.least_{name}") - col(f"{y}.most_{name}") for x, y in ["ab", "ba"]
        )
        return greatest(*gaps, lit(0))

    is_aligned = range_gap("at") + range_gap("rest") <= threshold.between(
        col("a.size"), col("b.size")
    )
    is_earlier = col("b.line_id") < col("a.line_id")
    passes_histogram = isnull("b.counts") | _passes_histogram_filter(threshold)
    return (
        is_earlier
        & (_segment_matches_probe("a", "b") | _segment_matches_probe("b", "a"))
        & is_aligned
        & passes_histogram
    )


def _find_candidate_families(
    entries: DataFrame,
    lines: DataFrame,
    matched_ids: DataFrame,
    threshold: _EditThreshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Pair each ``line_id`` not in ``matched_ids`` with every ``family`` that may contain a match.

    An edit invalidates at most one segment, so all remaining segments of one line must occur in the
    other.
    """

    def count_unmatched(segment_side: str, other: str, count_column: str) -> Column:
        is_match = _segment_matches_probe(segment_side, other)
        n_segments = F.min(when(is_match, col(f"{segment_side}.n_segments")))
        return n_segments - F.sum(when(is_match, col(count_column)))

    members = lines.filter(isnotnull("family")).select("line_id", "family", "counts")
    summaries = _summarize_lines(
        entries, scratch.save(_group_hot_buckets(entries, members))
    )
    summaries = scratch.save(_inner_skew_join(summaries, members, "line_id"))
    size_aggs = F.count("*").alias("n_left"), count_distinct("family").alias("n_right")
    summaries = scratch.save(
        _inner_skew_join(summaries, summaries.groupBy("crowd").agg(*size_aggs), "crowd")
    )
    join_sides = summaries.join(
        disable_broadcast(matched_ids), "line_id", "left_anti"
    ), _summarize_families(summaries)
    min_unmatched = least(
        count_unmatched("a", "b", "a.n_held"), count_unmatched("b", "a", "a.n_entries")
    )
    max_distance = F.max(threshold.between(col("a.size"), col("b.size"))).alias("most")
    return (
        grid_join(
            *join_sides, "crowd", "line_id", _may_match_earlier(threshold), "inner"
        )
        .groupBy("a.line_id", "b.family")
        .agg(min_unmatched.alias("n_spoilt"), max_distance)
        .filter("n_spoilt <= most")
        .select("line_id", "family")
    )


def _matched(
    likeliest: DataFrame,
    rest: DataFrame,
    lines: DataFrame,
    threshold: _EditThreshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each ``line_id`` with a verified match, trying ``likeliest`` pairs before ``rest``."""
    earlier_lines = lines.select(
        col("line_id").alias("earlier_id"), "line", "size", "counts"
    )
    max_distance = threshold.between(col("a.size"), col("b.size"))
    is_piecewise_match = (
        piecewise_distance(col("a.line"), col("b.line"), max_distance) <= max_distance
    )
    is_near_duplicate = when(
        (col("a.size") > _LONG_LINE_CHARS) & is_piecewise_match, True
    )
    is_near_duplicate = when(
        _passes_histogram_filter(threshold),
        is_near_duplicate.otherwise(_is_within_edit_threshold(threshold)),
    )
    join_condition = (col("a.line_id") == col("b.line_id")) & is_near_duplicate

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = disable_broadcast(
            _inner_skew_join(pairs, earlier_lines, "earlier_id").alias("b")
        )
        return scratch.save(
            lines.alias("a").join(candidates, join_condition, "semi").select("line_id")
        )

    matched_ids = verify_pairs(likeliest)
    rest = rest.join(disable_broadcast(matched_ids), "line_id", "left_anti").distinct()
    return matched_ids.union(verify_pairs(rest))


def _find_family_matches(
    candidate_families: DataFrame,
    lines: DataFrame,
    threshold: _EditThreshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each ``line_id`` within the threshold of an earlier line in a candidate family."""
    sizes = _inner_skew_join(
        candidate_families.groupBy("family").agg(F.count("*").alias("n_left")),
        lines.groupBy("family").agg(F.count("*").alias("n_right")),
        "family",
    )
    sizes = scratch.save(sizes)
    lines = lines.drop("copies")
    query_lines = lines.withColumnRenamed("family", "tried_id")
    query_lines = _inner_skew_join(
        _inner_skew_join(candidate_families, sizes, "family"), query_lines, "line_id"
    )
    members = _inner_skew_join(lines, sizes, "family")
    member_id = col("b.line_id")
    should_compare = (member_id < col("a.line_id")) & (member_id != col("a.tried_id"))
    is_match = when(
        should_compare & _passes_histogram_filter(threshold),
        _is_within_edit_threshold(threshold),
    )
    join_sides = map(scratch.save, (query_lines, members))
    matches = grid_join(
        *join_sides, "family", "line_id", is_match, "semi", _LINE_WEIGHT
    )
    return matches.select("line_id").distinct()


def _char_histogram() -> Column:
    """Count the occurrences of each of `_HISTOGRAM_CHARS` in ``line``, ignoring case."""

    # Remove each character after counting it, so later characters scan a shorter string.
    def count_and_remove(acc: Column, character: Column) -> Column:
        def update_acc(rest: Column) -> Column:
            count = array(octet_length(acc["rest"]) - octet_length(rest))
            return struct(rest.alias("rest"), concat(acc["all"], count).alias("all"))

        return let(replace(acc["rest"], character), update_acc)

    def merge_cases(acc: Column) -> Column:
        n = len(_HISTOGRAM_CHARS)
        lower = F.slice(acc["all"], 1, n)
        upper = F.slice(acc["all"], n + 1, n)
        return zip_with(lower, upper, lambda a, b: a + coalesce(b, lit(0)))

    initial = struct(col("line").alias("rest"), array().cast("array<int>").alias("all"))
    characters = split(lit(_HISTOGRAM_CHARS + _CHARS_BY_FREQUENCY.upper()), "")
    return aggregate(characters, initial, count_and_remove, merge_cases)


def _passes_histogram_filter(threshold: _EditThreshold) -> Column:
    """Check whether the lengths and histograms (``counts``, if present) allow a match.

    A single edit changes at most two counts by one, or one count and the length.
    """
    size_diff = F.abs(col("a.size") - col("b.size"))
    count_diffs = zip_with("a.counts", "b.counts", lambda a, b: F.abs(a - b))
    total_diff = aggregate(count_diffs, size_diff, lambda acc, diff: acc + diff)
    max_distance = threshold.between(col("a.size"), col("b.size"))
    return (size_diff <= max_distance) & (
        coalesce(total_diff, size_diff) <= 2 * max_distance
    )


def _is_within_edit_threshold(threshold: _EditThreshold) -> Column:
    a, b = col("a.line"), col("b.line")
    max_distance = threshold.between(col("a.size"), col("b.size"))
    distance = when(
        max_distance > threshold.edits, wide_edit_distance(a, b, max_distance)
    )
    return distance.otherwise(edit_distance(a, b, threshold.edits)) <= max_distance


def _inner_skew_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return skew_join(left, disable_broadcast(right), [key], "inner")


def _rebuild_text(retained_indices: Column) -> Column:
    retained_indices = coalesce(retained_indices, array())

    def rebuild_from_lines(lines: Column) -> Column:
        def build_result(blank_indices: Column) -> Column:
            output_lines = transform(
                sort_array(concat(retained_indices, blank_indices)), lambda i: lines[i]
            )
            n_lines = (F.size(lines) - F.size(blank_indices)).cast("long")
            return struct(
                when(isnotnull("text"), array_join(output_lines, "\n")).alias("text"),
                n_lines.alias("n_lines"),
                (n_lines - F.size(retained_indices)).alias("n_removed"),
            )

        blank_indices = F.filter(
            index_range(F.size(lines)), lambda i: ~_has_content(lines[i])
        )
        return let(blank_indices, build_result)

    return let(split(text_or_empty(), "\n"), rebuild_from_lines)
