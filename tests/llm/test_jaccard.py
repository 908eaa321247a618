"""Test the grouped prefix-filter join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from corpledger.llm import jaccard, queries
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    write_tables,
)
from tests.support import sort_rows, collect_sorted_rows


def brute_force(rows, width, percent):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({b" ".join(words[pos : pos + width]) for pos in starts})
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        passes_size_filter = (
            100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) > 0
        )
        if (
            passes_size_filter
            and labels[i] != labels[j]
            and 100 * len(a & b) >= percent * len(a | b)
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {label: [] for label in labels}
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    component_ids = [min(ids_by_label[label], default=None) for label in labels]
    return sort_rows(
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    )


def mutate_words(rng, text, n_changes):
    words = text.split()
    for _ in range(n_changes):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"][
            : rng.randint(0, 3)
        ]
    return " ".join(words)


def test_report_matches_brute_force(spark, tmp_path):
    def make_numbered_words(prefix, start, end):
        return " ".join(f"{prefix}{n}" for n in range(start, end))

    rows = [
        *sample("documents", "doc_id", "text")[:500],
        *make_edge_case_rows(),
        (None, "Two words"),
    ]
    rows += [(5001, "two\tWORDS"), (5002, "two words more"), (5003, "É"), (5004, "é")]
    rows += [
        (5005, make_numbered_words("a", 0, 23)),
        (5006, make_numbered_words("a", 0, 20)),
    ]
    rows += [
        (5007, make_numbered_words("b", 0, 22)),
        (5008, make_numbered_words("b", 0, 19)),
    ]
    rows += [
        (6000 - n, make_numbered_words("chain", 5 * n, 5 * n + 100)) for n in range(30)
    ]
    report = queries.jaccard_components(
        spark, write_tables(tmp_path, documents=(DOCS_SCHEMA, rows))
    )
    expected = brute_force(rows, 4, 85)
    assert collect_sorted_rows(report) == expected
    assert {(5006, 17, 5005), (5008, 16, 5008), (6000, 97, 5971)} <= set(expected)


@pytest.mark.parametrize("width, percent, sketch_bits", [(5, 80, 20), (1, 70, 1)])
def test_large_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, width, percent, sketch_bits
):
    monkeypatch.setattr("corpledger.operators.grouping.TILE_ROWS", 16)
    rng = random.Random(width)
    texts = [
        mutate_words(rng, generate_text(n % 2, 100), rng.randint(1, 5))
        for n in range(240)
    ]
    texts += [" ".join(rng.sample("abcdefghijklmnopqr", 6)) for _ in range(120)]
    rows = list(enumerate(texts))
    docs = documents(spark, rows)
    components = jaccard.find_near_duplicate_components(
        docs, width, percent / 100, sketch_bits
    )
    assert collect_sorted_rows(components) == brute_force(rows, width, percent)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_shingles_of = jaccard._PrefixJoin._shingles_of

    def spy_shingles_of(join, shingle_sets, pairs):
        pair_counts.append(pairs.count())
        return original_shingles_of(join, shingle_sets, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "_shingles_of", spy_shingles_of)
    rng = random.Random(1)
    base = generate_text(1, 200)
    rows = [(n, mutate_words(rng, base, 1)) for n in range(2000)] + [
        (7000, None),
        (7001, "x"),
    ] * 2
    deduplicated = jaccard.drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(deduplicated, "doc_id", "row") == [
        (0, "extra"),
        (7000, "extra"),
        (7001, "extra"),
    ]
    assert sum(pair_counts) < 10 * len(rows)


def test_large_cluster_among_duplicate_pairs_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_shingles_of = jaccard._PrefixJoin._shingles_of

    def spy_shingles_of(join, shingle_sets, pairs):
        pair_counts.append(pairs.count())
        return original_shingles_of(join, shingle_sets, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "_shingles_of", spy_shingles_of)
    rng = random.Random(2)
    component_ids = [0] * 100 + [n - n % 2 for n in range(100, 1500)]
    rows = [
        (n, mutate_words(rng, generate_text(component_id, 200), 1))
        for n, component_id in enumerate(component_ids)
    ]
    components = jaccard.find_near_duplicate_components(documents(spark, rows))
    assert collect_sorted_rows(components, "doc_id", "component_id") == list(
        enumerate(component_ids)
    )
    assert sum(pair_counts) < len(rows)


def test_incidental_rare_shingle_overlap_produces_no_candidate_pairs(
    spark, monkeypatch
):
    group_counts = []
    original_connect = jaccard._PrefixJoin.connect

    def spy_connect(join, shingle_sets, postings):
        group_counts.append(postings.select("group").distinct().count())
        return original_connect(join, shingle_sets, postings)

    def make_text(n):
        unique_words = (f"own{n}-{k}" for k in range(5))
        common_words = (f"common{k}" for k in range(79))
        rare_words = (f"rare{(n + k) % 200}" for k in range(2))
        return " ".join(
            [
                *unique_words,
                *rare_words,
                *(f"late{n}-{k % 14}" for k in range(56)),
                *common_words,
            ]
        )

    monkeypatch.setattr(jaccard._PrefixJoin, "connect", spy_connect)
    rows = [*((n, make_text(n)) for n in range(200)), (200, f"{make_text(7)} more")]
    components = jaccard.find_near_duplicate_components(
        documents(spark, rows), shingle_words=1
    )
    assert collect_sorted_rows(components) == brute_force(rows, 1, 80)
    assert (200, 101, 7) in collect_sorted_rows(components) and group_counts == [2]
