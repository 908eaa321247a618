"""Vectorised NumPy and Arrow helpers for the words, characters and spans in a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())


class TokenizedTexts:
    """A batch of texts split into words on ``separators``, which must include the newline byte.

    Attributes:
        data: The concatenated texts, with a newline before and after each.
        text_starts: Start offset of each text in ``data``, followed by the length of ``data``.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes):
        joined = b"\n".join([b"", *texts, b""])
        is_word_byte = bytes(code not in separators for code in range(256))
        self.data = np.frombuffer(joined, np.uint8)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self._inside = np.frombuffer(joined.translate(is_word_byte), np.bool_)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()

    def offsets(self) -> np.ndarray:
        """Return the number of words before each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning indices and a binary array of distinct words."""
        buffers = [
            lengths_to_offsets(self.ends - self.starts),
            np.compress(self._inside, self.data),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def split_off_last_byte(self, indices: np.ndarray) -> None:
        """Split the last byte of each word at ``indices`` into a separate word."""
        split_offsets = self.ends[indices] - 1
        self.starts = np.insert(self.starts, indices + 1, split_offsets)
        self.ends = np.insert(self.ends, indices, split_offsets)

    def join_with_next(self, indices: np.ndarray) -> None:
        """Merge each word at ``indices`` with the next, including the separators between them."""
        self._inside = self._inside.copy()
        self._inside[
            concat_ranges(
                self.ends[indices], self.starts[indices + 1] - self.ends[indices]
            )
        ] = True
        self.starts, self.ends = np.delete(self.starts, indices + 1), np.delete(
            self.ends, indices
        )


def as_list(values: pa.Array) -> list:
    """Convert a binary or string array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_letter_lookup(code_points: np.ndarray) -> np.ndarray:
    """Build an is-letter lookup table for all code points up to the largest in ``code_points``."""
    return np.char.isalpha(
        np.arange(int(code_points.max(initial=0)) + 1, dtype=np.uint32).view("U1")
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), np.bool_)
    mask[1:] = values[1:] != values[:-1]
    return mask


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""
    starts = np.sort(starts, kind="stable")
    ends = np.sort(ends, kind="stable")
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, text_starts: np.ndarray
) -> pa.Array:
    """Group sorted spans of concatenated texts into one list per text, relative to its start."""
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    bounds = [pa.array(bound - base_offsets, pa.int32()) for bound in (starts, ends)]
    return to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
