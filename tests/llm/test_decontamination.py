"""Test benchmark decontamination against brute-force and SQL reference implementations."""

import re

import pytest

from corpledger.llm import queries
from corpledger.llm.decontamination import find_contamination, remove_contamination
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.sql import assert_matches_sql
from tests.support import data_dir, make_df, sort_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        doc_words, hit_positions, matched_ids = words(text), set(), set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(doc_words) - ngram_size + 1):
                if item_ids := ngram_index.get(
                    tuple(doc_words[start : start + ngram_size])
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(doc_words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(doc_words)


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 500, "shard_bytes": 300}])
def test_matches_brute_force_across_block_and_shard_sizes(spark, sizes):
    item_words = generate_text("item", 30).split()
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (3, "Ka, LO!"),
        (3, "mi"),
    ]
    items += [
        (4, None),
        (5, " ... "),
        (None, "漢字"),
        (6, "unheard of"),
        (2, " ".join(item_words)),
    ]
    rows = [
        *make_edge_case_rows(),
        (1, "-".join(item_words[:13]).replace("k", "K") + " x" * 247),
        (2, " ".join(item_words[:13]) + " x" * 248),
        (3, " ".join(item_words[:12])),
        (4, " ".join(item_words[12:25] + ["gap"] + item_words)),
        (5, "unheard"),
        (6, "of"),
    ]
    annotated_df = find_contamination(
        documents(spark, rows), make_df(spark, ITEMS_SCHEMA, *items), **sizes
    )
    actual = collect_sorted_rows(
        annotated_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert actual == sort_rows(brute_force(rows, items))
    assert [row[-1] for row in actual if row[0] in (1, 2)] == [True, False]


def test_drops_contaminated_documents_and_removes_remaining_matched_spans(spark):
    filler = " é" * 100
    rows = [
        (1, f"Über: One, two three!{filler}"),
        (2, "one two"),
        (3, filler),
        (4, None),
    ]
    benchmark_df = make_df(spark, ITEMS_SCHEMA, (1, "one two"), (2, "two three"))
    cleaned_df = remove_contamination(
        find_contamination(documents(spark, rows), benchmark_df)
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, f"Über: !{filler}"),
        (3, filler),
        (4, None),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    annotated_df = find_contamination(
        documents(spark, [(1, "a b")]), make_df(spark, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(annotated_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]


def test_report_matches_reference_sql(spark):
    report_df = queries.benchmark_contamination(spark, data_dir("sf0.001"))
    assert_matches_sql(report_df, "benchmark_contamination", data_dir("sf0.001"))
