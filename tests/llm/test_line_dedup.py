"""Test line deduplication and edit distance against all-pairs dynamic programming."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, length, lit, raise_error
from corpledger.llm import line_dedup, queries
from corpledger.llm.edit_distance import (
    edit_distance,
    piecewise_distance,
    wide_edit_distance,
)
from corpledger.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import DOCS_SCHEMA, documents, make_edge_case_rows, generate_text
from tests.support import make_df, sort_rows, collect_sorted_rows


def distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits:
        return max_edits + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
        if min(row) > max_edits:
            break
    return min(row[-1], max_edits + 1)


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "🙂"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force(rows, max_edits, min_chars):
    seen_lines, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        kept_lines, n_lines = [], 0
        for line in (lines := (text or "").split("\n")):
            if not line.strip(" \t\v\f\r"):
                kept_lines.append(line)
                continue
            candidates = (
                other for other in seen_lines if min(len(line), len(other)) >= min_chars
            )
            if line not in seen_lines and all(
                distance(line, other, max_edits) > max_edits for other in candidates
            ):
                kept_lines.append(line)
            n_lines += 1
            seen_lines.add(line)
        results[doc_id, text] = (
            text and "\n".join(kept_lines),
            n_lines,
            len(lines) - len(kept_lines),
        )
    return sort_rows((row[0], *results[row]) for row in rows)


@pytest.mark.parametrize("most", [0, 1, 2, 5])
def test_banded_edit_distance_matches_dynamic_programming(spark, most):
    rng = random.Random(most)
    texts = [
        "".join(rng.choices("abé🙂", k=rng.choice([0, 1, 3, 8, 70])))
        for _ in range(800)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, most + 3)))
        for text in texts
    ]
    result = make_df(spark, "a string, b string", *pairs).withColumn(
        "distance", edit_distance(col("a"), col("b"), most)
    )
    assert collect_sorted_rows(result) == sorted(
        (a, b, distance(a, b, most)) for a, b in pairs
    )


@pytest.mark.parametrize("most", [1, 2, 3])
def test_removed_lines_match_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr("corpledger.operators.grouping.TILE_ROWS", 8)
    rng = random.Random(most)
    base_lines = [
        generate_text(size, 30)[:size]
        for size in [*range(20, 36), 47, 48, 63, 64, 65, 72]
    ]

    def make_line():
        if rng.random() < 1 / 3:
            return f"This page was printed for customer {rng.randrange(10**5)}"
        variant = apply_random_edits(
            rng, rng.choice(base_lines), rng.randint(0, most + 2)
        )
        return rng.choice([variant] * 8 + ["", "ok"])

    rows = [
        (rng.randrange(10**9), "\n".join(make_line() for _ in range(4)))
        for _ in range(70)
    ]
    rows += make_edge_case_rows()
    cleaned = remove_repeated_lines(documents(spark, rows), max_edits=most).toArrow()
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "n_lines", "n_removed"
    ) == brute_force(rows, most, 24)
    assert set(collect_sorted_rows(cleaned, "line", "kept", "_found")) == {
        ("extra",) * 3
    }


def test_very_long_lines_are_compared_without_truncation(spark):
    line = generate_text(1, 3000)
    rows = [(1, line), (2, f"X{line[1:-1]}X"), (3, f"Y{line[1:9000]}Y{line[9001:-1]}Y")]
    cleaned = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(cleaned, "doc_id", "n_removed") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_wide_edit_distance_matches_dynamic_programming(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abé🙂", k=rng.choice([0, 1, 8, 90]))) for _ in range(400)
    ]
    cases = [
        (text, apply_random_edits(rng, text, rng.randint(0, 70)), rng.randint(0, 40))
        for text in texts
    ]
    result = make_df(spark, "a string, b string, most int", *cases).withColumn(
        "distance", wide_edit_distance(col("a"), col("b"), col("most"))
    )
    assert collect_sorted_rows(result) == sorted(
        (*case, distance(*case)) for case in cases
    )


def test_length_scaled_threshold_matches_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr("corpledger.operators.grouping.TILE_ROWS", 4)
    rng, lines = random.Random(5), []
    for size in [24, 38, 41, 42, 56, 57, 59, 60, 76, 95, 107, 127, 128, 190, 255, 640]:
        for separator in [" ", "", "🙂漢字 ", "-longer-words "]:
            base = generate_text(f"{size}{separator}", size).replace(" ", separator)[
                :size
            ]
            with_insertions = "#".join(
                base[pos : pos + 19] for pos in range(0, size, 19)
            )
            lines += [
                base,
                with_insertions,
                base[size // 20 :],
                base.replace(" ", "_", size // 20),
            ]
            lines += [
                apply_random_edits(rng, base, rng.randint(1, size // 12 + 2))
                for _ in range(3)
            ]
    rng.shuffle(lines)
    docs = make_df(spark, DOCS_SCHEMA, *enumerate(lines))
    max_edits_sql = "greatest(2, greatest(length(a.text), length(b.text)) div 20)"
    join_condition = f"""b.doc_id < a.doc_id and abs(length(a.text) - length(b.text)) <= {max_edits_sql}
        and levenshtein(a.text, b.text) <= if(least(len(a.text), len(b.text)) < 24, 0, {max_edits_sql})"""
    expected = docs.alias("a").join(docs.alias("b"), expr(join_condition), "left_semi")
    removed = remove_repeated_lines(docs, edit_percent=5).filter("n_removed = 1")
    assert collect_sorted_rows(removed, "doc_id") == collect_sorted_rows(
        expected, "doc_id"
    )


def test_probes_reuse_shuffle_and_common_phrase_probes_are_pruned(spark, monkeypatch):
    shared_entries = []
    original_shared = line_dedup._shared

    def spy_shared(*args):
        entries = original_shared(*args)
        shared_entries.extend(entries.collect())
        assert (
            "ReusedExchange" in entries._jdf.queryExecution().executedPlan().toString()
        )
        return entries

    monkeypatch.setattr(line_dedup, "_shared", spy_shared)
    letters = "abcdefghijklmnopqrstuvwxyz"
    lines = [
        f"It is said that {generate_text(n, 60, letters)}"[:120] for n in range(300)
    ]
    docs = make_df(spark, DOCS_SCHEMA, *enumerate([*lines, f"{lines[0]}!"]))
    removed = remove_repeated_lines(docs, edit_percent=5).filter("n_removed = 1")
    assert collect_sorted_rows(removed, "doc_id") == [(300,)]
    assert len({entry.line_id for entry in shared_entries}) < 60


def test_multiple_passes_find_all_matches_regardless_of_edit_position(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_TURNS", 2)
    monkeypatch.setattr(line_dedup, "_LEAST_TURN_CHARS", 1)
    rng, lines = random.Random(7), []
    for size in [26, 30, 44, 60, 80] * 100 + [100] * 400:
        base = "".join(rng.choices("cdefghijklmnopqrstuvwxyz     ", k=size))
        lines += rng.sample(
            [base, apply_random_edits(rng, base, max(2, size // 20))], 2
        )
    docs = make_df(spark, DOCS_SCHEMA, *enumerate(lines))
    passes = line_dedup._turns(docs.select(length("text").alias("size")))
    assert [dedup_pass.n_parts for dedup_pass in passes] == [2, 2, 1]
    cleaned = remove_repeated_lines(docs, edit_percent=5)
    assert collect_sorted_rows(cleaned, "doc_id", "n_removed") == [
        (n, n % 2) for n in range(len(lines))
    ]


def test_materialized_lines_are_deleted_before_matching(spark, monkeypatch):
    files = []
    remaining_counts = []
    original_turns = line_dedup._turns
    original_matched = line_dedup._matched

    def record_input_files(lines):
        files.extend(Path(urlparse(uri).path) for uri in lines.inputFiles())
        assert all(file.exists() for file in files)
        return original_turns(lines)

    def count_remaining_files(*args):
        remaining_counts.append(sum(file.exists() for file in files))
        return original_matched(*args)

    monkeypatch.setattr(line_dedup, "_turns", record_input_files)
    monkeypatch.setattr(line_dedup, "_matched", count_remaining_files)
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        (1, generate_text(1, 30)),
        (2, generate_text(2, 30)),
        (3, f"{generate_text(1, 30)}!"),
    )
    assert collect_sorted_rows(remove_repeated_lines(docs), "doc_id", "n_removed") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]
    assert files and remaining_counts == [0]


def test_piecewise_distance_is_upper_bound(spark):
    rng = random.Random(1)
    texts = [
        generate_text(n, 60)[: rng.choice([0, 1, 32, 33, 70, 150])] for n in range(200)
    ]
    texts += ["ab🙂" * 40] * 20
    cases = [
        (text, apply_random_edits(rng, text, rng.randint(0, 12)), rng.randint(0, 12))
        for text in texts
    ]
    result = make_df(spark, "a string, b string, most int", *cases).withColumn(
        "bound", piecewise_distance(col("a"), col("b"), col("most"))
    )
    assert all(
        distance(a, b, max_edits) <= bound <= max_edits + 1
        for a, b, max_edits, bound in collect_sorted_rows(result)
    )


def test_isolated_near_duplicates_skip_clustering_and_wide_edit_distance(
    spark, monkeypatch
):
    entry_counts = []
    original_families = line_dedup._families

    def spy_families(entries):
        entry_counts.append(entries.count())
        return original_families(entries)

    monkeypatch.setattr(line_dedup, "_families", spy_families)
    monkeypatch.setattr(line_dedup, "wide_edit_distance", lambda a, *_: raise_error(a))
    lines = [generate_text(n, 400) for n in range(5)]
    lines += [apply_random_edits(random.Random(line), line, 40) for line in lines]
    cleaned = remove_repeated_lines(
        make_df(spark, DOCS_SCHEMA, *enumerate(lines)), edit_percent=5
    )
    assert collect_sorted_rows(cleaned, "doc_id", "n_removed") == [
        (n, n // 5) for n in range(10)
    ]
    assert entry_counts == [0]


def test_lines_sharing_only_a_repeated_word_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "wide_edit_distance", lambda a, *_: raise_error(a))
    lines = ["again " * 100 + f"{letter * 4} " * 100 for letter in "bcdeFHJK"]
    cleaned = remove_repeated_lines(
        make_df(spark, DOCS_SCHEMA, *enumerate(lines)), edit_percent=5
    )
    assert collect_sorted_rows(cleaned, "doc_id", "n_removed") == [
        (n, 0) for n in range(len(lines))
    ]


def test_line_with_long_words_probes_only_at_word_boundaries(spark):
    line = " ".join(f"{n:012}" for n in range(40))
    lines = make_df(spark, "line_id long, line string, size int", (0, line, len(line)))
    (dedup_pass,) = line_dedup._turns(lines)
    entries = line_dedup._build_index_entries(
        lines, line_dedup._EditThreshold(2, 5), 24, dedup_pass
    )
    assert {entry.at for entry in entries.collect()} == set(range(0, len(line), 13))


def test_lines_match_across_length_buckets_and_segment_boundaries(spark):
    rng, lines = random.Random(11), []
    for size in [64, 128, 256, 512]:
        for word_chars in [*range(3, 24)] * 4:
            letters = (rng.choices("cdefghijklmnop", k=word_chars) for _ in range(size))
            line = longer_line = " ".join(map("".join, letters))[: size - 1]
            for inserted_char in rng.choice(" x") * (size // 20):
                pos = rng.randrange(size)
                longer_line = longer_line[:pos] + inserted_char + longer_line[pos:]
            lines += rng.sample([line, longer_line], 2)
    cleaned = remove_repeated_lines(
        make_df(spark, DOCS_SCHEMA, *enumerate(lines)), edit_percent=5
    )
    assert collect_sorted_rows(cleaned, "doc_id", "n_removed") == [
        (n, n % 2) for n in range(len(lines))
    ]


def test_index_entries_are_computed_once_and_avoid_sort_merge_join(spark):
    texts = [generate_text(1, 40), f"{generate_text(1, 40)}!"]
    rows = ((n, text, len(text)) for n, text in enumerate(texts))
    lines = make_df(spark, "line_id long, line string, size int", *rows)
    threshold, (dedup_pass,) = line_dedup._EditThreshold(2, 5), line_dedup._turns(lines)
    shared_entries = line_dedup._shared(
        line_dedup._build_index_entries(lines, threshold, 24, dedup_pass), threshold, 2
    )
    assert {entry.line_id for entry in shared_entries.collect()} == {0, 1}
    plan = (
        shared_entries._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert (
        plan.count("- Exchange hashpartitioning") <= 3 and "SortMergeJoin" not in plan
    )
    assert plan.count("regexp_replace") == len(line_dedup._SPACED_WIDTHS)


@pytest.mark.parametrize("shared", ["word", "passage", "phrase"])
def test_hot_key_lookup_produces_few_join_rows_per_line(spark, monkeypatch, shared):
    row_counts = []
    original_grid_join = line_dedup.grid_join

    def spy_grid_join(*args):
        joined = original_grid_join(*args)
        row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(line_dedup, "grid_join", spy_grid_join)
    prefixes = {
        "word": "again " * 30,
        "passage": generate_text(4, 30),
        "phrase": "Incontrovertibly:so ",
    }
    rng = random.Random(4)
    suffixes = (
        "".join(rng.choices("cdefghijklmnopqrstuvwxyz     ", k=60)) for _ in range(200)
    )
    lines = [prefixes[shared] + suffix for suffix in suffixes]
    lines += [apply_random_edits(rng, line, 3) for line in lines[100:120]]
    cleaned = remove_repeated_lines(
        make_df(spark, DOCS_SCHEMA, *enumerate(lines)), edit_percent=5
    )
    assert collect_sorted_rows(cleaned, "doc_id", "n_removed") == [
        (n, n // 200) for n in range(220)
    ]
    assert 0 < max(row_counts) < 10 * len(lines)


def test_overlapping_common_prefix_and_suffix_are_stripped_once(spark):
    texts = [
        unit * n for unit in ["a", "a🙂", "\ufeffé"] for n in [0, 1, 7, 8, 15, 16, 17]
    ]
    texts += [f"{text}b{text}" for text in texts]
    pairs = [(a, b) for a in texts for b in texts]
    a, b = col("a"), col("b")
    result = make_df(spark, "a string, b string", *pairs).withColumns(
        {"narrow": edit_distance(a, b, 5), "wide": wide_edit_distance(a, b, lit(5))}
    )
    assert collect_sorted_rows(result) == sorted(
        (*pair, *[distance(*pair, 5)] * 2) for pair in pairs
    )
