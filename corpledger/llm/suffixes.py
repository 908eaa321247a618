"""Suffix array and longest common prefix (LCP) array construction for one corpus shard."""

from __future__ import annotations

import numpy as np

from corpledger.llm.arrays import lengths_to_offsets, run_start_mask

_FIRST_KEY_BYTES = 5
_LATER_KEY_BYTES = 3


class _Ranking:
    """An incrementally refined sort order. Tied items use their group's first position as rank."""

    def __init__(self, size: int):
        self.order = np.arange(size)
        self.rank = np.zeros(size, np.int64)

    def refine(self, positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Break ties at ``positions`` by non-negative ``keys``; return the positions still tied."""
        if not len(positions):
            return positions
        items = self.order[positions]
        keys = self.rank[items] * (int(keys.max()) + 1) + keys
        index_bits = len(keys).bit_length()
        if int(keys.max()).bit_length() + index_bits < 64:
            # Sorting keys packed with their index takes less than half the time of an argsort.
            packed = np.sort(keys << index_bits | np.arange(len(keys)))
            items = items[packed & ((1 << index_bits) - 1)]
            keys = packed >> index_bits
        else:
            key_order = np.argsort(keys)
            items, keys = items[key_order], keys[key_order]
        is_group_start = run_start_mask(keys)
        self.order[positions] = items
        self.rank[items] = np.maximum.accumulate(positions * is_group_start)
        return np.compress(
            ~(is_group_start & np.append(is_group_start[1:], True)), positions
        )

    def finish(self, tied: np.ndarray, depth: int) -> np.ndarray:
        """Finish the suffix sort by prefix doubling. Ties must share a ``depth``-item prefix."""
        while len(tied):
            next_starts = self.order[tied] + depth
            keys = (self.rank.take(next_starts, mode="clip") + 1) * (
                next_starts < len(self.rank)
            )
            tied, depth = self.refine(tied, keys), depth * 2
        return self.order


def build_suffix_array_doubling(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative integers. Supports vocabulary-sized alphabets."""
    shifted = symbols.astype(np.int64) + 1
    pairs = shifted * (int(shifted.max(initial=0)) + 1)
    pairs[:-1] += shifted[1:]
    ranking = _Ranking(len(symbols))
    return ranking.finish(ranking.refine(np.arange(len(symbols)), pairs), depth=2)


def build_suffix_array_two_stage(data: bytes) -> np.ndarray:
    """Build the suffix array by two-stage sorting (Itoh and Tanaka 1999; Ko and Aluru 2003).

    Only S-type suffixes (those smaller than their successors) are sorted directly. The order of
    the remaining L-type suffixes is induced from them in one scan over the first-byte buckets.
    """
    text = np.frombuffer(data, np.uint8)
    run_starts = np.flatnonzero(run_start_mask(text))
    is_s_type_run = np.zeros(len(run_starts), np.bool_)
    is_s_type_run[:-1] = text[run_starts[:-1]] < text[run_starts[1:]]
    is_s_type = np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))
    return _induced_sort(
        text, is_s_type, _sort_s_type_suffixes(data, np.flatnonzero(is_s_type))
    )


def compute_lcp_array(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each sorted suffix and the previous one.

    Bytes are compared only for irreducible values, where the two suffixes are preceded by
    different bytes. Every other value is one less than that of the suffix starting one byte
    earlier (Kärkkäinen, Manzini and Puglisi 2009).
    """
    preceding = np.frombuffer(data, np.uint8)[suffix_array - 1].astype(np.int16)
    preceding[suffix_array == 0] = -1
    rows = np.flatnonzero(preceding[1:] != preceding[:-1])
    starts = suffix_array[rows + 1]
    prev_starts = suffix_array[rows]
    limits = len(data) - np.maximum(starts, prev_starts)
    windows = _uint64_windows(data)
    match_ends = np.arange(len(data))
    depth = 0
    byte_thresholds = np.array([1 << 8 * i for i in range(8)], np.uint64)
    while len(starts):
        diff_bits = windows[starts + depth] ^ windows[prev_starts + depth]
        depth += 8
        match_lengths = depth - np.searchsorted(
            byte_thresholds, diff_bits, side="right"
        )
        match_ends[starts] = starts + np.minimum(match_lengths, limits)
        active = np.flatnonzero((diff_bits == 0) & (depth < limits))
        starts = starts[active]
        prev_starts = prev_starts[active]
        limits = limits[active]
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _sort_s_type_suffixes(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Sort the S-type suffixes, given their start positions in text order.

    Bytes are compared up to the next ascending byte pair. That determines where the next S-type
    suffix starts, so remaining ties are broken by the ranks of the following S-type suffixes.
    """
    text = np.frombuffer(data, np.uint8)
    windows = _uint64_windows(data)

    def build_sort_keys(positions: np.ndarray, width: int) -> np.ndarray:
        prefixes = (windows[positions] >> np.uint64(64 - 8 * width)).view(np.int64)
        # Include the unpadded length to distinguish end-of-text padding from real zero bytes.
        return prefixes * 8 + np.minimum(len(text) - positions, width)

    ascent_ends = np.where(text[starts] < text[starts + 1], starts + 2, len(text) + 1)
    next_ascent_ends = np.minimum.accumulate(
        np.append(ascent_ends, len(text) + 1)[::-1]
    )[::-1][1:]
    ranking = _Ranking(len(starts))
    depth = _FIRST_KEY_BYTES
    tied = ranking.refine(np.arange(len(starts)), build_sort_keys(starts, depth))
    compare_lengths = next_ascent_ends - starts
    deferred_ties = [tied[:0]]
    while len(tied):
        has_more_bytes = compare_lengths[ranking.order[tied]] > depth
        deferred_ties.append(tied[~has_more_bytes])
        tied = tied[has_more_bytes]
        tied = ranking.refine(
            tied, build_sort_keys(starts[ranking.order[tied]] + depth, _LATER_KEY_BYTES)
        )
        depth += _LATER_KEY_BYTES
    return starts[
        ranking.finish(np.sort(np.concatenate(deferred_ties), kind="stable"), depth=1)
    ]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Induce the suffix array by scanning buckets in order and enqueuing L-type predecessors."""
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def enqueue_predecessors(suffixes: np.ndarray) -> None:
        l_type = np.compress(follows_l_type[suffixes], suffixes) - 1
        l_type = l_type[np.argsort(text[l_type], kind="stable")]
        for block in np.split(l_type, np.flatnonzero(run_start_mask(text[l_type])))[1:]:
            queues[text[block[0]]].append(block)

    enqueue_predecessors(np.array([len(text)]))
    bucket_offsets = lengths_to_offsets(np.bincount(text[sorted_s_type], minlength=256))
    for byte, queue in enumerate(queues):
        # Runs of the same byte append to this queue during iteration.
        for block in queue:
            enqueue_predecessors(block)
        queue.append(sorted_s_type[bucket_offsets[byte] : bucket_offsets[byte + 1]])
        enqueue_predecessors(queue[-1])
    return np.concatenate([block for queue in queues for block in queue])


def _uint64_windows(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=(1,)).astype(
        np.uint64
    )
