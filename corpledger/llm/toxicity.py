"""Toxicity scoring on deobfuscated text.

The classifier is a logistic regression over binary word and stem features. Its weights are
constrained to be non-negative, so benign text cannot offset a toxic term, and document length does
not dilute the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, log, when, xxhash64

from corpledger.llm.arrays import (
    ASCII_NON_LETTERS,
    TokenizedTexts,
    as_list,
    to_list_array,
    run_start_mask,
)
from corpledger.llm.deobfuscation import deobfuscate, restore, train_character_model
from corpledger.llm.frames import evaluate_once, text_or_empty, with_struct_fields
from corpledger.llm.tasks import iter_text_chunks, text_udf
from corpledger.runtime import ScratchSpace

_NON_ASCII_NON_LETTER_PATTERN = r"[^\pL\pM\x00-\x7F]"
_STEM_LENGTHS = (4, 5)
_STEM_MARK = "-"
# Minimum G-test statistic for selecting a term, corresponding to a p-value of about 0.001.
_MIN_EVIDENCE = 10.0
_L1_PENALTY, _L2_PENALTY = 0.05, 0.01
_FIT_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """The character model for deobfuscation, and the log-odds that each term adds to ``bias``."""

    character_model: np.ndarray
    terms: list[str]
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 4_000,
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on those labelled 0 or 1.

    Null labels and labels with a null or unmatched ``doc_id`` are ignored. An id with conflicting
    labels counts as toxic, and an id with several texts uses the first in sort order. Unless both
    classes are present, all texts get the same score, which is low if there are no examples.

    Args:
        docs: Rows of ``doc_id`` and ``text``.
        labels: Rows of ``doc_id`` and ``toxic``.
        max_examples: The maximum number of labelled documents to train on, sampled by a hash of
            their ids. Bounds the size of the label broadcast and the number of collected rows.
        max_terms: The maximum number of words and stems to use as features.
    """
    character_model = train_character_model(docs)
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic in (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        restored = deobfuscate(examples, character_model).select(
            "toxic", "restored_text"
        )
        restored = scratch.save(restored.toDF("toxic", "text"))
        terms = _select_toxic_terms(restored, max_terms)
        weights, bias = _fit_logistic_regression(
            _count_term_combinations(restored, terms), len(terms)
        )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        character_model, [terms[i] for i in nonzero], weights[nonzero], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic after deobfuscation.

    Null and empty texts score the same as a text with no matching terms. Only ``text`` is read, so
    duplicate rows get the same score. An existing ``score`` column is replaced.
    """
    model_fields = model.character_model, model.terms, model.weights, model.bias
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_fields)

    def toxicity_score(texts: list[bytes]) -> tuple:
        character_model, terms, weights, bias = broadcast_model.value
        rows, term_ids = _find_present_terms(restore(texts, character_model), terms)
        return (_sigmoid(bias + np.bincount(rows, weights[term_ids], len(texts))),)

    return with_struct_fields(
        docs, evaluate_once(text_udf(toxicity_score, "score double")(text_or_empty()))
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the top terms overrepresented in toxic examples, ranked by G-test statistic."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in iter_text_chunks(batch["text"]):
                labels = batch["toxic"][chunk].to_numpy()
                word_rows, word_ids, term_arrays = _extract_terms(texts)
                for encoded in map(pc.dictionary_encode, term_arrays):
                    terms = encoded.dictionary.cast(pa.string())
                    rows, term_ids = _deduplicate_pairs(
                        word_rows, encoded.indices.to_numpy()[word_ids]
                    )
                    counts = {
                        "n": np.bincount(term_ids),
                        "n_toxic": np.bincount(term_ids, labels[rows]),
                    }
                    yield pa.record_batch(
                        {"term": terms} | {k: v * 1.0 for k, v in counts.items()}
                    )

    base_rate = examples.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    n, n_toxic = col("n"), col("n_toxic")

    def compute_g_component(observed: Column, rate: float) -> Column:
        return when(observed > 0, 2 * observed * log(observed / (n * rate))).otherwise(
            0
        )

    g_statistic = compute_g_component(n_toxic, base_rate) + compute_g_component(
        n - n_toxic, 1 - base_rate
    )
    ranked_terms = (
        examples.mapInArrow(count_terms, "term string, n double, n_toxic double")
        .groupBy("term")
        .agg(F.sum(n).alias("n"), F.sum(n_toxic).alias("n_toxic"))
        .filter((n_toxic > n * (1 + base_rate) / 2) & (g_statistic >= _MIN_EVIDENCE))
        .orderBy(g_statistic.desc(), "term")
    )
    return [row.term for row in ranked_terms.take(max_terms)]


def _count_term_combinations(examples: DataFrame, terms: list[str]) -> pa.Table:
    """Count total (``n``) and toxic (``n_toxic``) examples per observed combination of terms."""

    def term_pattern(texts: list[bytes]) -> tuple:
        rows, term_ids = _find_present_terms(texts, terms)
        return (
            to_list_array(
                term_ids.astype(np.int32),
                np.searchsorted(rows, np.arange(len(texts) + 1)),
            ),
        )

    patterns = with_struct_fields(
        examples, text_udf(term_pattern, "terms array<int>")("text")
    )
    counts = count("*").alias("n"), F.sum("toxic").alias("n_toxic")
    patterns = (
        patterns.groupBy("terms").agg(*counts).withColumn("order", xxhash64("terms"))
    )
    return patterns.toArrow().sort_by("order")


def _fit_logistic_regression(
    patterns: pa.Table, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights using projected Adam.

    A benign pseudo-example with no terms keeps the bias finite when such examples are scarce.
    """
    n = np.append(patterns["n"].to_numpy(), 1)
    n_toxic = np.append(patterns["n_toxic"].to_numpy(), 0.1)
    terms = patterns["terms"].combine_chunks()
    rows = pc.list_parent_indices(terms).to_numpy()
    columns = terms.flatten().to_numpy()
    parameters, moment1, moment2 = np.zeros((3, n_terms + 1))
    weights = parameters[:-1]
    for step in range(_FIT_STEPS):
        log_odds = parameters[-1] + np.bincount(rows, weights[columns], len(n))
        errors = n * _sigmoid(log_odds) - n_toxic
        weight_gradient = (
            np.bincount(columns, errors[rows], n_terms)
            + _L1_PENALTY
            + _L2_PENALTY * weights
        )
        gradient = np.append(weight_gradient, errors.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        parameters -= (
            0.2 * (1 - step / _FIT_STEPS) * moment1 / (np.sqrt(moment2) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _extract_terms(
    texts: list[str] | list[bytes],
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's row index and vocabulary id, plus the lowercased vocabulary and stems."""
    cleaned = pc.replace_substring_regex(
        pa.array(texts, pa.large_string()), _NON_ASCII_NON_LETTER_PATTERN, " "
    )
    words = TokenizedTexts(as_list(cleaned.view(pa.large_binary())), ASCII_NON_LETTERS)
    word_ids, vocabulary = words.numbered()
    lower = pc.utf8_lower(vocabulary.view(pa.large_string()))
    stems = [
        pc.utf8_replace_slice(lower, size, 2**31 - 1, _STEM_MARK)
        for size in _STEM_LENGTHS
    ]
    return (
        np.repeat(np.arange(len(texts)), np.diff(words.offsets())),
        word_ids,
        [lower, *stems],
    )


def _find_present_terms(
    texts: list[str] | list[bytes], terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, term index) pairs for the ``terms`` found in each text."""
    rows, word_ids, term_arrays = _extract_terms(texts)
    term_set = pa.array(terms, pa.large_string())
    term_ids = np.stack(
        [pc.index_in(arr, term_set).fill_null(-1).to_numpy() for arr in term_arrays], 1
    )
    matches = np.flatnonzero((term_ids >= 0).any(axis=1)[word_ids])
    match_indices, term_types = np.nonzero(term_ids[word_ids[matches]] >= 0)
    return _deduplicate_pairs(
        rows[matches[match_indices]],
        term_ids[word_ids[matches[match_indices]], term_types],
    )


def _deduplicate_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | term_ids)
    return np.divmod(pairs[run_start_mask(pairs)], 2**32)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
