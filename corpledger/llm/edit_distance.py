"""Banded bit-parallel edit distance as a Spark SQL expression (Myers 1999; Hyyrö 2003)."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    concat,
    encode,
    get,
    getbit,
    least,
    left,
    length,
    lit,
    log2,
    position,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from corpledger.llm.frames import index_range, let

# The band has 2 * max_edits + 1 diagonals and must fit in a long with room for a carry bit.
MAX_SUPPORTED_EDITS = 30

_PIECE_CHARS = 32
_ANCHOR_CHARS = 10
# If a segment reaches this length with no anchor match, stop searching and return max_edits + 1.
_MAX_PART_CHARS = 512


def characters(text: Column) -> Column:
    """Split ``text`` into an array of strings, one per code point."""
    return when(text != "", split(text, "")).otherwise(array())


def edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}")
    char_arrays = transform(_strip_common_affixes(a, b), characters)
    return let(char_arrays, lambda pair: _banded_distance(pair[0], pair[1], max_edits))


def wide_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Compute `edit_distance` with Spark's banded ``levenshtein``, for any per-row threshold."""
    # For unrelated texts, the built-in exits early in less time than stripping affixes would take.
    n_chars = lit(_ANCHOR_CHARS)
    has_common_affix = a.startswith(left(b, n_chars)) | a.endswith(right(b, n_chars))
    stripped = when(has_common_affix, _strip_common_affixes(a, b)).otherwise(
        array(a, b)
    )
    return let(stripped, lambda pair: _levenshtein(pair[0], pair[1], max_edits))


def piecewise_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Return an upper bound on `wide_edit_distance` that is much faster for long, similar texts.

    Both texts are split wherever the prefix of a chunk of ``a`` occurs at roughly the same position
    in ``b``. The per-segment edits together transform one text into the other, so their total is
    an upper bound.
    """

    def make_state(segment: Column, remainder: Column, edits: Column) -> Column:
        return struct(
            segment.alias("part"), remainder.alias("rest"), edits.alias("edits")
        )

    def add_segment_edits(acc: Column, other_segment: Column) -> Column:
        segment, edits = acc["part"], acc["edits"]
        segment_edits = _levenshtein(segment, other_segment, max_edits - edits)
        return when((edits > max_edits) | (segment == other_segment), edits).otherwise(
            edits + segment_edits
        )

    def process_chunk(acc: Column, chunk: Column) -> Column:
        segment, remainder = acc["part"], acc["rest"]
        anchor = left(chunk, lit(_ANCHOR_CHARS))
        size = length(segment)
        anchor_pos = position(
            anchor, left(remainder, 2 * size + _PIECE_CHARS), shiftright(size, 1)
        )

        def split_at(pos: Column) -> Column:
            next_state = make_state(
                chunk,
                substr(remainder, pos),
                add_segment_edits(acc, left(remainder, pos - 1)),
            )
            edits = when(size < _MAX_PART_CHARS, acc["edits"]).otherwise(max_edits + 1)
            return when(pos > 0, next_state).otherwise(
                make_state(concat(segment, chunk), remainder, edits)
            )

        return when(acc["edits"] > max_edits, acc).otherwise(let(anchor_pos, split_at))

    chunks = regexp_extract_all(
        substr(a, lit(_PIECE_CHARS + 1)), lit(f"(?s).{{1,{_PIECE_CHARS}}}"), 0
    )
    initial_state = make_state(left(a, lit(_PIECE_CHARS)), b, lit(0))
    return aggregate(
        chunks,
        initial_state,
        process_chunk,
        lambda acc: add_segment_edits(acc, acc["rest"]),
    )


def _levenshtein(a: Column, b: Column, max_edits: Column) -> Column:
    result = call_function("levenshtein", a, b, max_edits)
    return let(
        result, lambda distance: when(distance < 0, max_edits + 1).otherwise(distance)
    )


def _strip_common_affixes(a: Column, b: Column) -> Column:
    """Strip the common prefix and suffix from both texts, which preserves their edit distance."""

    def strip_affixes(encoded: Column) -> Column:
        sizes = [shiftright(length(encoded[side]), 2) for side in (0, 1)]

        def get_affix_length(max_len: Column, from_end: bool) -> Column:
            def extend_match(matched: Column, exponent: Column) -> Column:
                step = call_function("shiftleft", lit(1), exponent)
                pos = -4 * (matched + step) if from_end else 4 * matched + 1
                is_match = substring(encoded[0], pos, 4 * step) == substring(
                    encoded[1], pos, 4 * step
                )
                return when(
                    (matched + step <= max_len) & is_match, matched + step
                ).otherwise(matched)

            exponents = sequence(log2(max_len + 1).cast("int"), lit(0), lit(-1))
            return aggregate(exponents, lit(0), extend_match)

        def strip_given_prefix(prefix_len: Column) -> Column:
            def slice_texts(suffix_len: Column) -> Column:
                lengths = (size - prefix_len - suffix_len for size in sizes)
                return array(
                    *(
                        substr(text, prefix_len + 1, n)
                        for text, n in zip((a, b), lengths)
                    )
                )

            return let(
                get_affix_length(least(*sizes) - prefix_len, from_end=True), slice_texts
            )

        return let(get_affix_length(least(*sizes), from_end=False), strip_given_prefix)

    # UTF-32 is fixed-width (four bytes per character), so substrings can be located without a scan.
    return let(array(encode(a, "UTF-32"), encode(b, "UTF-32")), strip_affixes)


def _banded_distance(row_chars: Column, col_chars: Column, max_edits: int) -> Column:
    """Compute the edit distance in a band around the matrix's main diagonal, one column per step.

    Bit ``k`` is the cell ``k - max_edits`` rows below the main diagonal. The ``up`` and ``down``
    fields mark vertical deltas of +1 and -1 from the cell above. ``distance`` is tracked along the
    diagonal that ends in the last cell. It never decreases, so the computation short-circuits once
    it exceeds ``max_edits``.
    """
    width = 2 * max_edits + 1
    band_mask = _long_literal(2**width - 1)
    above_first_row = _long_literal(2**max_edits - 1)
    length_diff = F.size(row_chars) - F.size(col_chars)

    def make_state(v_plus: Column, v_minus: Column, distance: Column) -> Column:
        return struct(
            v_plus.alias("up"), v_minus.alias("down"), distance.alias("distance")
        )

    def process_column(acc: Column, col_idx: Column) -> Column:
        v_plus, v_minus = acc["up"], acc["down"]

        def get_match_bit(k: int) -> Column:
            is_match = get(row_chars, col_idx + (k - max_edits)) == col_chars[col_idx]
            return when(is_match, _long_literal(2**k)).otherwise(_long_literal(0))

        def compute_diag_zero(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(v_plus) + v_plus).bitwiseXOR(v_plus)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(v_minus)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diag_zero: Column) -> Column:
            h_plus = v_minus.bitwiseOR(bitwise_not(diag_zero.bitwiseOR(v_plus)))
            shifted = shiftright(diag_zero, 1)
            next_v_plus = diag_zero.bitwiseAND(v_plus).bitwiseOR(
                bitwise_not(shifted.bitwiseOR(h_plus))
            )
            distance = acc["distance"] + 1 - getbit(diag_zero, length_diff + max_edits)
            return make_state(
                next_v_plus.bitwiseAND(band_mask), shifted.bitwiseAND(h_plus), distance
            )

        match_mask = reduce(operator.add, map(get_match_bit, range(width)))
        next_state = let(let(match_mask, compute_diag_zero), compute_next_state)
        return when(acc["distance"] > max_edits, acc).otherwise(next_state)

    initial_state = make_state(
        band_mask - above_first_row, above_first_row, F.abs(length_diff)
    )
    final_state = aggregate(
        index_range(F.size(col_chars)), initial_state, process_column
    )
    return least(final_state["distance"], lit(max_edits + 1))


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
