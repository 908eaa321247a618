"""Tests for key normalization, and for the trigram similarity join against brute force."""

import random

import pytest

from corpledger.functions.text import (
    company_name_key,
    normal_company_number,
    person_name_key,
)
from corpledger.operators.similarity import find_similar_texts
from tests.support import make_df, collect_sorted_rows, collect_column_values


def apply(spark, column_func, *texts):
    df = make_df(spark, "id int, text string", *enumerate(texts))
    return collect_column_values(df.withColumn("out", column_func("text")), "id", "out")


def jaccard(a, b):
    left, right = ({text[n : n + 3] for n in range(len(text) - 2)} for text in (a, b))
    return len(left & right) / len(left | right) if left and right else 0


def test_company_numbers_are_normalized_or_rejected(spark):
    raw_numbers = [
        "417",
        "00 000417",
        "ab 123456",
        "123456789",
        "A1234567",
        "ß123456",
        "1\n",
        "",
        None,
    ]
    expected = ["00000417", "00000417", "AB123456", *[None] * 6]
    assert apply(spark, normal_company_number, *raw_numbers) == expected


def test_name_keys(spark):
    names = ["RÉY, Li Li", "Dr. li-LI  Re\N{COMBINING ACUTE ACCENT}y", "Mrs 3", None]
    assert apply(spark, person_name_key, *names) == ["li li réy", "li li réy", "", None]
    assert apply(spark, company_name_key, "The 3 Théatres Ltd.", "PLC") == [
        "3théatres",
        "",
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(8)
    alphabet = "abcdefgh\N{DESERET SMALL LETTER LONG I}"
    lengths = [*range(2, 30), *range(95, 112), 130, 400]
    base_texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]

    def generate_variants():
        texts = set(base_texts)
        for base_text in base_texts * 3:
            edit_start = rng.choice([0, len(base_text), rng.randrange(len(base_text))])
            replacement = rng.choice(["", *alphabet])
            edit_end = edit_start + rng.randrange(9)
            texts.add(base_text[:edit_start] + replacement + base_text[edit_end:])
        return sorted(texts)

    left = generate_variants()
    right = generate_variants()
    scored_pairs = [(a, b, jaccard(a, b)) for a in left for b in right]
    dfs = [
        make_df(spark, "text string", (None,), *zip(texts * 2))
        for texts in (left, right)
    ]
    assert collect_sorted_rows(find_similar_texts(*dfs, threshold)) == [
        p for p in scored_pairs if p[2] >= threshold
    ]
