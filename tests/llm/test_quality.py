"""Test quality metrics against a pure-Python reference and check threshold rule results."""

import re
from collections import Counter

from corpledger.llm import queries
from corpledger.llm.quality import QualityRule, apply_quality_rules
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    write_tables,
)
from tests.support import (
    data_dir,
    sort_rows,
    collect_sorted_rows,
    collect_column_values,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(doc_id, text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            pos + k
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, n_repeated_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_repeated_lines,
        n_repeated_words,
        failed,
    )


def test_quality_metrics_match_brute_force(spark, tmp_path):
    repeated_text = " ".join(f"w{n}" for n in range(25))
    unique_text = " ".join(f"v{n}" for n in range(49))
    rows = [
        *sample("documents", "doc_id", "text"),
        *make_edge_case_rows(),
        (1, "a a a a"),
        (2, "a a a"),
    ]
    rows += [(3, "x\n \n \nx\nx\r\n#")]
    rows += [
        (4, f"{repeated_text} {repeated_text} {unique_text}"),
        (5, f"{repeated_text} {repeated_text} {unique_text} z"),
    ]
    report = queries.quality_rules(
        spark, write_tables(tmp_path, documents=(DOCS_SCHEMA, rows))
    ).toArrow()
    expected = sort_rows(brute_force(doc_id, text or "") for doc_id, text in rows)
    assert collect_sorted_rows(report, *report.column_names[:7]) == expected
    assert (True, True) not in collect_sorted_rows(report, "base_failed", "kept")


def test_each_default_rule_flags_its_violation(spark):
    lines = [f"The {generate_text(n, 9)}" for n in range(10)]
    texts_by_rule = {
        "": "\n".join(lines),
        "length_floor": lines[0],
        "word_length": "\n".join(lines) + "x" * 2000,
        "symbols": "\n".join(line + "##" for line in lines),
        "stop_words": generate_text(1, 100, ["ka", "zü", "ren", "vo"]),
        "repeated_words": " ".join(lines * 2),
        "repeated_lines": "\n".join(lines + ["menu"] * 6),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    result = apply_quality_rules(
        documents(spark, list(enumerate(texts_by_rule.values())))
    )
    assert collect_column_values(result, "doc_id", "failed_rules") == [
        name.split() for name in texts_by_rule
    ]


def test_custom_rule_bounds_are_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", least=0.25, most=0.5)]
    docs = documents(spark, list(enumerate(["a b c #", "a #", "#", "a", None])))
    kept_flags = collect_column_values(
        apply_quality_rules(docs, rules), "doc_id", "kept"
    )
    assert kept_flags == [True, True, False, False, False]


def test_keeps_high_quality_documents_without_shuffle_or_python_udf(spark):
    report = queries.quality_rules(spark, data_dir("sf0.01"))
    assert not re.search(
        "Exchange|Python|Generate", report._jdf.queryExecution().toString()
    )
    labels = dict(sample("labels", "doc_id", "quality"))
    predictions = collect_sorted_rows(
        report.filter("not base_failed"), "doc_id", "kept"
    )
    label_matches = [
        kept == labels[doc_id] for doc_id, kept in predictions if doc_id in labels
    ]
    assert sum(label_matches) > 0.95 * len(label_matches)
