"""Test suffix arrays and the FM-index against naive sorting and searching."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from corpledger.llm.fm_index import FmIndex
from corpledger.llm.suffixes import (
    compute_lcp_array,
    build_suffix_array_doubling,
    build_suffix_array_two_stage,
)

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"\0",
    b"\xff",
    b"ab",
    b"cba",
    b"a" * 11,
    b"\0" * 9,
    b"hgfedcba",
]
REPETITIVE_BYTES = st.lists(
    st.sampled_from(BYTE_FRAGMENTS), min_size=1, max_size=40
).map(b"".join)
SYMBOLS = st.lists(st.sampled_from([1, 2, 3, 70]), min_size=1, max_size=200)


@settings(max_examples=400, deadline=None)
@given(REPETITIVE_BYTES | st.binary(min_size=1), st.integers(1, 3))
def test_two_stage_suffix_array_and_lcp_match_naive_sort(fragment, repeats):
    data = fragment * repeats
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array_two_stage(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]])) for a, b in pairwise(expected)
    ]
    assert compute_lcp_array(data, suffix_array).tolist() == [0, *expected_lcp]


@settings(deadline=None)
@given(SYMBOLS, st.sampled_from([1, 2**24]))
def test_prefix_doubling_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array_doubling(np.array(symbols) * scale).tolist() == expected


@settings(deadline=None)
@given(SYMBOLS, st.data())
def test_fm_index_locates_every_occurrence(symbols, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FmIndex(np.array(symbols))
    (row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos
        for pos in range(len(symbols))
        if symbols[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected
