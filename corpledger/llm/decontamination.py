"""Detect and remove evaluation benchmark contamination in training documents.

Each task builds an FM-index per document shard and queries it for the benchmark's phrases.
Documents are never shuffled. The benchmark is broadcast in size-limited blocks, and each block
requires one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length

from corpledger.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    merge_spans,
    concat_ranges,
    group_spans_by_text,
)
from corpledger.llm.fm_index import FmIndex
from corpledger.llm.frames import (
    SPANS_TYPE,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
    remove_spans,
)
from corpledger.llm.tasks import CHUNK_BYTES, broadcast_with_worker_cache, text_udf
from corpledger.runtime import materialize

BenchmarkItem = tuple[str | None, bytes]

_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)
_BYTES_PER_ITEM = 64
_END_OF_TEXT_ID = 1
_FIRST_WORD_ID = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 8 * 1024 * 1024,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Annotate each document with the spans that match a benchmark phrase.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared after lowercasing
    A-Z. An item's phrases are its n-grams of ``window_words`` words, or the whole item if it is
    shorter. Documents and items whose text is null or has no words never match. Items that share
    an id count as one, and items with a null id produce hits but are omitted from ``item_ids``.
    Each document row is evaluated independently, regardless of its id.

    Args:
        docs: DataFrame with a ``text`` column.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        window_words: Phrase length in words.
        min_hit_percent: Minimum percentage of matched words to flag a document as contaminated.
        block_bytes: Maximum bytes of benchmark text per broadcast, to within one item.
        shard_bytes: Bytes of document text per index, to within one document.

    Returns:
        ``docs`` with ``n_words``, ``n_hit``, ``hit_spans`` (merged UTF-8 byte ranges),
        ``item_ids`` (sorted strings) and ``contaminated``, replacing any columns with those names.
    """
    no_hits = {
        "hit_spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    annotated_df = docs.withColumns(no_hits)
    for block_idx, block in enumerate(_blocks(benchmark, block_bytes)):
        input_df = materialize(annotated_df) if block_idx else annotated_df
        annotated_df = _search_benchmark_block(
            input_df, block, window_words, shard_bytes
        )
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return annotated_df.withColumn("contaminated", is_contaminated)


def remove_contamination(annotated_df: DataFrame) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and remove matched spans from the rest."""
    cleaned_text = remove_spans(col("text"), col("hit_spans"))
    return annotated_df.filter(~col("contaminated")).withColumn("text", cleaned_text)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[BenchmarkItem]]:
    """Yield deduplicated items in one or more blocks, collecting one partition at a time."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary")
    )
    items = items.toDF("item_id", "text").distinct()
    total_bytes = items.agg(F.sum(length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    block, size = [], 0
    for item_id, text in items.repartition(
        total_bytes // block_bytes + 1
    ).toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text) + _BYTES_PER_ITEM
    yield block


def _search_benchmark_block(
    annotated_df: DataFrame,
    block: list[BenchmarkItem],
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    get_phrases = broadcast_with_worker_cache(
        annotated_df.sparkSession,
        lambda items: _BenchmarkPhrases(items, window_words),
        block,
    )

    def search_shard(
        texts: list[bytes], prev_spans: pa.Array, prev_ids: pa.Array
    ) -> tuple:
        words = TokenizedTexts([text.lower() for text in texts], ASCII_NON_ALPHANUMERIC)
        starts, ends, matched_ids = get_phrases().occurrences(words)
        prev_starts, prev_ends = _as_word_spans(prev_spans, words)
        starts, ends = merge_spans(
            np.append(starts, prev_starts), np.append(ends, prev_ends)
        )
        offsets = words.offsets()
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        return (
            np.diff(offsets),
            np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
            group_spans_by_text(
                words.starts[starts], words.ends[ends - 1], words.text_starts
            ),
            [
                sorted(new.union(old))
                for new, old in zip(matched_ids, prev_ids.to_pylist())
            ],
        )

    hits = text_udf(search_shard, _HITS_SCHEMA, shard_bytes)(
        text_or_empty(), "hit_spans", "item_ids"
    )
    return with_struct_fields(annotated_df, evaluate_once(hits))


def _as_word_spans(byte_spans: pa.Array, words: TokenizedTexts) -> list[np.ndarray]:
    text_offsets = np.repeat(
        words.text_starts[:-1], byte_spans.value_lengths().to_numpy()
    )
    bounds = byte_spans.flatten().flatten()
    return [
        np.searchsorted(words.starts, text_offsets + bound.to_numpy())
        for bound in bounds
    ]


class _BenchmarkPhrases:
    """The phrases in one benchmark block, stored as slices of the tokenized items."""

    def __init__(self, items: list[BenchmarkItem], window_words: int):
        words = TokenizedTexts(
            [text.lower() for _, text in items], ASCII_NON_ALPHANUMERIC
        )
        offsets = words.offsets()
        n_words = np.diff(offsets)
        n_phrases = np.maximum(n_words - window_words + 1, n_words > 0)
        self._words, self._vocabulary = words.numbered()
        self._starts = concat_ranges(offsets[:-1], n_phrases)
        self._lengths = np.repeat(np.minimum(n_words, window_words), n_phrases)
        self._item_ids = np.repeat(
            np.array([item_id for item_id, _ in items], object), n_phrases
        )

    def occurrences(
        self, shard: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
        """Return the [start, end) word offsets of matches in ``shard``, and item ids per text."""
        word_ids, vocabulary = shard.numbered()
        offsets = shard.offsets()
        index = FmIndex(
            np.insert(word_ids + _FIRST_WORD_ID, offsets[1:], _END_OF_TEXT_ID)
        )

        mapped_ids = (
            pc.index_in(self._vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self._words]
        )
        oov_cumsum = np.concatenate([[0], np.cumsum(mapped_ids < 0)])
        candidates = np.flatnonzero(
            oov_cumsum[self._starts] == oov_cumsum[self._starts + self._lengths]
        )
        lengths = self._lengths[candidates]
        rows, counts = index.search(
            mapped_ids + _FIRST_WORD_ID, self._starts[candidates], lengths
        )

        # Deduplicate phrases shared by several items so that each is located only once.
        has_match = counts > 0
        matches = np.stack([rows, counts, lengths])[:, has_match]
        (rows, counts, lengths), phrase_ids = np.unique(
            matches, axis=1, return_inverse=True
        )
        items_by_phrase = [set() for _ in rows]
        for phrase_id, item_id in zip(
            phrase_ids.ravel(), self._item_ids[candidates[has_match]]
        ):
            items_by_phrase[phrase_id].add(item_id)

        positions = index.locate(concat_ranges(rows, counts))
        text_indices = (
            np.searchsorted(offsets + np.arange(len(offsets)), positions, side="right")
            - 1
        )
        item_ids = [set() for _ in offsets[1:]]
        for pair_key in np.unique(
            text_indices * len(rows) + np.repeat(np.arange(len(rows)), counts)
        ).tolist():
            item_ids[pair_key // len(rows)] |= items_by_phrase[pair_key % len(rows)] - {
                None
            }
        starts = positions - text_indices
        return starts, starts + np.repeat(lengths, counts), item_ids
