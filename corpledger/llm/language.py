"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts and shuffles only the counts. The model is a
single matrix of log-probabilities, whose size is capped before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corpledger.llm.arrays import (
    to_code_points,
    build_letter_lookup,
    lengths_to_offsets,
)
from corpledger.llm.frames import evaluate_once, text_or_empty, with_struct_fields
from corpledger.llm.tasks import iter_text_chunks, text_udf, aggregate_counts

UNDETERMINED = "und"
MAX_LANGUAGES = 2048
MAX_MODEL_CELLS = 2**24

_CHUNK_BYTES = 256 * 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and n-gram bucket log-likelihoods for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int


def train_language_model(
    docs: DataFrame, max_ngram: int = 4, bucket_bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the ``text`` of all rows with a non-null ``lang``, including duplicates.

    Uses ``2**bucket_bits`` hash buckets, or fewer if needed to keep a model with many languages
    within `MAX_MODEL_CELLS`. Raises ``ValueError`` for more than `MAX_LANGUAGES` distinct labels.
    """
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    lang_counts = sorted(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not lang_counts:
        return LanguageModel([], np.zeros(0), np.zeros((0, 2), np.float32), max_ngram)
    languages, n_docs = map(list, zip(*lang_counts))
    bits = min(bucket_bits, (MAX_MODEL_CELLS // len(languages)).bit_length() - 1)

    def count_ngrams(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        labels = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            letters, offsets = _encode_letters(texts, max_ngram)
            label_offsets = np.repeat(labels[rows] << bits, np.diff(offsets))
            for buckets in _iter_ngram_buckets(letters, max_ngram, bits):
                np.add.at(counters, label_offsets + buckets, 1.0)

    counts = aggregate_counts(labelled, count_ngrams, len(languages) << bits).reshape(
        len(languages), -1
    )
    # N-grams with no letters hash to bucket 0. Exclude it and any unseen buckets from scoring.
    counts[:, 0] = 0
    seen_mask = counts.any(axis=0)
    smoothed = counts[:, seen_mask] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[:, seen_mask] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(np.array(n_docs) / sum(n_docs))
    return LanguageModel(languages, log_priors, log_likelihoods, max_ngram)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full ``text``, adding ``lang_pred`` and ``score``.

    The score is the posterior probability, and ties are broken by language name. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Only
    ``text`` is read. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    max_ngram = model.longest_gram
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_likelihoods)
    )

    def predict_languages(texts: list[bytes]) -> tuple:
        log_priors, log_likelihoods = model_bc.value
        if not len(log_priors):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        letters, offsets = _encode_letters(texts, max_ngram)
        bits = log_likelihoods.shape[1].bit_length() - 1
        # The buckets and offsets form a sparse count matrix with one row per text.
        scores = np.repeat(log_priors[:, None], len(texts), axis=1)
        for buckets in _iter_ngram_buckets(letters, max_ngram, bits):
            for lang_scores, weights in zip(scores, log_likelihoods):
                lang_scores += np.add.reduceat(
                    weights.take(buckets), offsets[:-1], dtype=np.float64
                )
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter = np.maximum.reduceat(letters, offsets[:-1]) > 0
        return (
            labels[np.where(has_letter, scores.argmax(axis=0), -1)],
            posterior * has_letter,
        )

    predict_udf = text_udf(
        predict_languages, "lang_pred string, score double", _CHUNK_BYTES
    )
    return with_struct_fields(docs, evaluate_once(predict_udf(text_or_empty())))


def _encode_letters(
    texts: list[bytes], max_ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points (0 for non-letters) and the offsets of the padded texts."""
    padding = " " * max_ngram
    padded = [
        f"{padding}{text.decode(errors='replace').lower()}{padding}" for text in texts
    ]
    code_points = to_code_points("".join(padded))
    return code_points * build_letter_lookup(code_points).take(
        code_points
    ), lengths_to_offsets(list(map(len, padded)))


def _iter_ngram_buckets(
    letters: np.ndarray, max_ngram: int, bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash buckets of the n-grams ending at each position."""
    hashes = np.zeros(len(letters), np.uint32)
    for shift in range(max_ngram):
        hashes = (
            (hashes ^ hashes >> np.uint32(15)) + np.roll(letters, shift)
        ) * _HASH_MULTIPLIER
        yield (hashes >> np.uint32(32 - bits)).astype(np.int64)
