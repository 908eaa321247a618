"""Test byte-level substring deduplication against brute-force sliding-window counts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import pytest

from corpledger.llm import queries
from corpledger.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    write_tables,
)
from tests.support import sort_rows, collect_sorted_rows


def brute_force(rows, window_size):
    """Yield each row's ID, byte length, removed byte and span counts, and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[pos : pos + window_size]
        for t in texts
        for pos in range(len(t) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = [True] * len(text)
        for pos in range(len(text) - window_size + 1):
            if counts[text[pos : pos + window_size]] > 1:
                keep_mask[pos : pos + window_size] = [False] * window_size
        n_removed_spans = sum(not kept for kept, _ in groupby(keep_mask))
        yield doc_id, len(text), keep_mask.count(False), n_removed_spans, bytes(
            compress(text, keep_mask)
        )


def test_report_matches_brute_force(spark, tmp_path):
    at_threshold = generate_text(1, 200, "abcdefgh")[:400]
    below_threshold = generate_text(2, 200, "abcdefgh")[:399]
    rows = [
        *sample("documents", "doc_id", "text")[:150],
        *make_edge_case_rows(),
        (5001, f"<{at_threshold}>{below_threshold}!"),
        (5002, f"[{at_threshold}]{below_threshold}?"),
        (5003, "z" * 401),
        (5004, "y" * 400),
        (5005, "ab" * 3000),
        (5006, at_threshold[:200]),
        (5007, at_threshold[200:]),
    ]
    report = queries.suffix_dedup(
        spark, write_tables(tmp_path, documents=(DOCS_SCHEMA, rows))
    )
    expected = [
        (*row[:4], sha256(row[4]).hexdigest()) for row in brute_force(rows, 400)
    ]
    assert collect_sorted_rows(report) == sort_rows(expected)
    assert [row[2] for row in expected[-7:]] == [400, 400, 401, 0, 6000, 0, 0]


@pytest.mark.parametrize("shard_bytes", [200, 100_000])
def test_finds_frequent_passage_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(3)

    def make_noise():
        return "".join(rng.choices("abé", k=rng.randint(0, 30)))

    rows = [
        (n, make_noise() + "a common passage" * (n % 3 == 0) + make_noise())
        for n in range(300)
    ]
    cleaned = remove_repeated_substrings(
        documents(spark, rows), min_bytes=20, shard_bytes=shard_bytes
    )
    expected = [(row[0], row[4], "extra") for row in brute_force(rows, 20)]
    assert collect_sorted_rows(cleaned, "doc_id", "kept_bytes", "spans") == expected
