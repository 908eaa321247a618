"""Predefined reports over a directory of ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each report applies one operator to a whole table and summarizes its output per row, replacing long
values with digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import zlib
from importlib import resources
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from corpledger.llm import bpe, warc
from corpledger.llm.arrays import lengths_to_offsets
from corpledger.llm.decontamination import find_contamination
from corpledger.llm.frames import text_or_empty
from corpledger.llm.jaccard import find_near_duplicate_components
from corpledger.llm.language import identify_languages, train_language_model
from corpledger.llm.line_dedup import remove_repeated_lines
from corpledger.llm.quality import apply_quality_rules
from corpledger.llm.suffix_dedup import remove_repeated_substrings
from corpledger.llm.token_files import read_token_files, write_token_files
from corpledger.llm.tokenizing import read_tokenizer
from corpledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from corpledger.runtime import materialize, new_scratch_path
from corpledger.session import configure

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.5
LINE_EDIT_PERCENT = 5

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, configuring the session to use small Arrow batches by default."""
    if configure(spark).conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_duckdb_sql(name: str) -> str:
    """Return the named report's equivalent DuckDB query over views of the tables, for tests."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def warc_revisits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC with duplicate payloads as revisits, and report the records read back."""
    pages = load_corpus_table(spark, data_dir, "pages")
    archive_dir = warc.write_archives(
        pages, output_dir or new_scratch_path(spark, "archives")
    )
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = materialize(
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_stats)
        .drop("payload")
    )
    resolved = warc.resolve_revisits(records, inherited=list(payload_stats))
    return resolved.select("page_id", *payload_stats, "record_type", "refers_to")


def orc_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents as token ids, read them back, and report each one's offset and checksum."""
    docs = load_corpus_table(spark, data_dir, "documents")
    path = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(docs, path, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID)
    checksum = arrow_udf(_ids_crc32, "long")("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text statistics and rule results. ``base_failed`` flags short or repetitive texts."""
    evaluated = apply_quality_rules(load_corpus_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = arrays_overlap(
        "failed_rules", lit(["length_floor", "repeated_words"])
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept", failed_rules
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark and the items it matches."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, load_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report the removals per document."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_substrings(
        load_corpus_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, read_tokenizer(TOKENIZER_FILE)).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one of five folds."""
    labels = load_corpus_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return train_toxicity_model(load_corpus_table(spark, data_dir, "documents"), labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity and whether its label was ``held_out`` from training."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, within two edits or 5%."""
    docs = load_corpus_table(spark, data_dir, "documents")
    cleaned = remove_repeated_lines(docs, edit_percent=LINE_EDIT_PERCENT)
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and 85% Jaccard similarity."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_components(docs, shingle_words=4, threshold=0.85)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of documents ``held_out`` from training."""
    docs = load_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(_assign_fold(3) != 1))
    )
    held_out = _assign_fold(3).eqNullSafe(1).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def _assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold by ``doc_id``. Null ids are neither trained on nor held out."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _ids_crc32(ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().to_numpy().astype("<u4")
    bounds = pairwise(lengths_to_offsets(ids.value_lengths().to_numpy()).tolist())
    return pa.array(
        [zlib.crc32(flat_ids[start:end]) for start, end in bounds], pa.int64()
    )
