"""Tests for language and toxicity classification on held-out documents, and for deobfuscation."""

import random
from itertools import product

import numpy as np
import pytest

from corpledger.llm import deobfuscation, language, queries
from corpledger.llm.arrays import to_code_points
from corpledger.llm.deobfuscation import deobfuscate
from corpledger.llm.language import identify_languages, train_language_model
from corpledger.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    write_tables,
)
from tests.support import data_dir, make_df, collect_sorted_rows, collect_column_values

LABELS_SCHEMA = "doc_id long, toxic int"
LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
# Synthetic obfuscations of mild insults, mapped to the expected deobfuscated text.
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "M0R0N!": "moron!",
    "$tup!d": "stupid",
    "i d i o t.": "idiot.",
    "m.o.r.o.n": "moron",
    "stuuuupid": "stupid",
    "stuupid": "stupid",
    "id​iot": "idiot",
    "5 7 u p 1 d": "stupid",
    "m000r0nnn": "moron",
}


@pytest.fixture(scope="module")
def toxicity_model(spark):
    insults = ["idiot", "moron", "stupid"]
    rows = [
        (n, generate_text(n, 40) + f" {insults[n % 3]}" * (n % 5 == 0))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9005, 0),
        (9005, 0),
        (0, 0),
        (10**6, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows + make_edge_case_rows()),
        make_df(spark, LABELS_SCHEMA, *labels),
    )


def test_deobfuscates_words_and_preserves_other_text(spark, toxicity_model):
    clean_texts = ["Kalo, MIREN (suvo)!\n\n3.14 2024  tha-vo", ""]
    texts = [f"Kalo {word}\nwen" for word in OBFUSCATION_CASES] + clean_texts
    restored_df = deobfuscate(
        documents(spark, list(enumerate(texts))), toxicity_model.character_model
    )
    expected = [
        f"Kalo {word}\nwen" for word in OBFUSCATION_CASES.values()
    ] + clean_texts
    assert collect_column_values(restored_df, "doc_id", "restored_text") == expected


def test_restores_split_words_and_words_without_letters(spark):
    # These insults and their obfuscations are synthetic test data.
    rows = [
        (n, f"{generate_text(n, 40)} {['idiot', 'stupid', 'ass'][n % 3]}")
        for n in range(300)
    ]
    model = deobfuscation.train_character_model(make_df(spark, DOCS_SCHEMA, *rows))
    obfuscations = {
        "ass": ["@$$", "4$$", "@ $ $"],
        "idiot": ["id iot", "1d 10t", "i  d  i  o  t", "i\td\ti\to\tt", "idio t"],
        "stupid": ["stu pid", "st up  id", "s tupid"],
    }
    for word, variants in obfuscations.items():
        texts = [f"Kalo {variant} Miren".encode() for variant in variants]
        assert deobfuscation.restore(texts, model) == [f"Kalo {word} Miren"] * len(
            texts
        )
    clean_texts = [
        "Ka  lo mi su 10 1000 $100 1,000,000 +++",
        "id\niot",
        "id",
        "iot",
        "",
    ]
    assert (
        deobfuscation.restore([text.encode() for text in clean_texts], model)
        == clean_texts
    )


def test_viterbi_finds_minimum_cost_path(toxicity_model):
    rng = random.Random(1)
    model = toxicity_model.character_model

    def compute_path_cost(path):
        cost, state = 0, 0
        for candidate, arc_cost in zip(
            candidates[range(7), path], costs[range(7), path]
        ):
            cost += arc_cost
            if candidate >= 0:
                symbol = deobfuscation._codes_to_symbols(np.array([candidate]))[0]
                cost += model[state * 32 + symbol]
                state = (state * 32 + symbol) % 32**3 if symbol else 0
        return cost

    for _ in range(30):
        word = "".join(rng.choices("kaao10.$", k=6))
        candidates, costs = deobfuscation._build_channel_candidates(
            to_code_points(f"{word}\n"), np.array([7])
        )
        paths = product(*(np.flatnonzero(np.isfinite(row)) for row in costs))
        decoded_path = deobfuscation._viterbi_decode(
            candidates, costs, np.array([0]), model
        )
        assert compute_path_cost(decoded_path) == pytest.approx(
            min(map(compute_path_cost, paths)), abs=1e-3
        )


def test_flags_obfuscated_insults_at_any_position_but_not_edge_case_rows(
    spark, toxicity_model
):
    texts = [f"{generate_text(1, 20)} {word}" for word in OBFUSCATION_CASES] + [
        f"{generate_text(2, 50_000)} “IDIOT”"
    ]
    rows = [*enumerate(texts, 100), *make_edge_case_rows(), (1, "k4" * 5000)]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, rows), toxicity_model), "doc_id", "score"
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == list(
        range(100, 100 + len(texts))
    )


def test_predicts_non_toxic_when_trained_without_labels(spark):
    docs_df = documents(spark, [(1, "idiot"), (2, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA))
    )
    assert max(collect_column_values(scored_df, "doc_id", "score")) < 0.5


def test_predicts_held_out_toxicity_without_label_leakage(spark, tmp_path):
    report = collect_sorted_rows(queries.toxicity(spark, data_dir("sf0.01")))
    labels = dict(sample("labels", "doc_id", "toxic"))
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in report if is_held_out
    }
    correct = [
        predicted == labels[doc_id]
        for doc_id, predicted in held_out.items()
        if doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct)

    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out else toxic)
        for doc_id, toxic in labels.items()
    ]
    docs = sample("documents", "doc_id", "text")
    input_dir = write_tables(
        tmp_path, documents=(DOCS_SCHEMA, docs), labels=(LABELS_SCHEMA, flipped_labels)
    )
    assert collect_sorted_rows(queries.toxicity(spark, input_dir)) == report


def test_predicts_held_out_languages_without_label_leakage(spark, tmp_path):
    report = collect_sorted_rows(queries.language_id(spark, data_dir("sf0.01")))
    docs = sample("documents", "doc_id", "text", "lang")
    held_out = {
        doc_id: predicted for doc_id, is_held_out, predicted, _ in report if is_held_out
    }
    assert sum(held_out.get(doc_id) == lang for doc_id, _, lang in docs) >= 0.97 * len(
        held_out
    )

    masked_docs = [
        (doc_id, text, "xx" if doc_id in held_out else lang)
        for doc_id, text, lang in docs
    ]
    input_dir = write_tables(tmp_path, documents=(LABELLED_DOCS_SCHEMA, masked_docs))
    assert collect_sorted_rows(queries.language_id(spark, input_dir)) == report


def test_language_id_handles_edge_cases_ties_and_text_without_letters(spark):
    greek_text = generate_text(1, 200, ["λα", "το", "νι"])
    training_rows = [
        (1, greek_text, "el"),
        (2, greek_text, "el2"),
        (3, "ωωω", None),
        (4, None, "ka"),
    ]
    training_rows += [(doc_id, text, "ka") for doc_id, text in make_edge_case_rows()]
    model = train_language_model(documents(spark, training_rows, LABELLED_DOCS_SCHEMA))
    texts = [None, "", "12 + 3 🙂", "ΛΑΤΟ νιλα", "λατο " * 9 + generate_text(2, 50_000)]
    predictions = identify_languages(
        documents(spark, list(enumerate(texts))), model
    ).toArrow()
    assert collect_column_values(predictions, "doc_id", "lang_pred") == [
        "und",
        "und",
        "und",
        "el",
        "ka",
    ]
    assert collect_column_values(predictions, "doc_id", "score") == pytest.approx(
        [0, 0, 0, 0.5, 1]
    )


def test_language_model_enforces_size_limits(spark, monkeypatch):
    docs_df = make_df(
        spark, LABELLED_DOCS_SCHEMA, *((n, "text", f"l{n}") for n in range(5))
    )
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 1000)
    assert train_language_model(docs_df).log_likelihoods.shape == (5, 128)
    monkeypatch.setattr(language, "MAX_LANGUAGES", 4)
    with pytest.raises(ValueError, match="more than 4"):
        train_language_model(docs_df)
