"""Test byte-pair encoding and token files against the ``tokenizers`` library."""

import json
import zlib
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.orc as orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpledger.llm import queries, tokenizing
from corpledger.llm.bpe import BytePairCodec, decode_ids, encode_texts
from corpledger.llm.token_files import read_token_files, write_token_files
from corpledger.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    write_tables,
)
from tests.support import make_df, sort_rows, collect_sorted_rows, collect_column_values

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [*"aAsSİΣé.,!'1 \n\x1c\x85 ́क़", "ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@cache
def built(kind, name):
    return kind(read_tokenizer(name))


def library_ids(text, name=WORDS):
    return (
        built(Tokenizer.from_str, name).encode(text or "", add_special_tokens=False).ids
    )


def reference_decode(ids, name=WORDS):
    return built(Tokenizer.from_str, name).decode(ids, skip_special_tokens=False)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encoders_and_decoder_match_reference(name, texts):
    expected = [library_ids(text, name) for text in texts]
    utf8_texts = [text.encode() for text in texts]
    assert built(Encoder, name).encode(utf8_texts).to_pylist() == expected
    codec = built(BytePairCodec, name)
    ids = codec.encode(utf8_texts)
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference_decode(row, name) for row in expected
    ]


@pytest.mark.parametrize("kind", [Encoder, BytePairCodec])
def test_words_that_skip_normalization_match_reference(kind):
    template = (
        "{0} a{0} {0}a A{0}É {0}{0} 1{0}2 '{0} {0}'S !{0}'ll ?'{0}e {0}<|endoftext|>"
    )
    texts = [template.format(chr(code_point)) for code_point in range(0x530)]
    ids = built(kind, WORDS).encode([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(library_ids, texts))


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 10)
    encoder = Encoder(read_tokenizer(WORDS))
    for text in (
        generate_text(1, 300).title(),
        generate_text(1, 300),
        generate_text(2, 300),
    ):
        assert encoder.encode([text.encode()]).to_pylist() == [library_ids(text)]


def test_round_trip_report_matches_reference(spark, tmp_path):
    rows = [
        *sample("documents", "doc_id", "text")[:300],
        *make_edge_case_rows(),
        (1, "ab" * 20_000),
    ]
    report = queries.bpe_round_trip(
        spark, write_tables(tmp_path, documents=(DOCS_SCHEMA, rows))
    )
    expected = []
    for doc_id, text in rows:
        ids = library_ids(text)
        digests = (
            sha256(data).hexdigest()
            for data in (pack_token_ids(ids), reference_decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(report) == sort_rows(expected)


def test_byte_level_ids_decode_to_original_text(spark):
    rows = make_edge_case_rows()[:6]
    tokenizer = read_tokenizer(BYTES)
    decoded = decode_ids(encode_texts(documents(spark, rows), tokenizer), tokenizer)
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_df(
        spark, "n int, token_ids array<int>", (1, None), (2, [0, None, -1, 10**6, 1])
    )
    assert collect_column_values(
        decode_ids(df, read_tokenizer(WORDS)), "n", "decoded"
    ) == ["", '! "']


def test_rejects_unsupported_tokenizer(spark):
    spec = json.loads(read_tokenizer(WORDS))
    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="only plain BPE"):
        encode_texts(make_df(spark, DOCS_SCHEMA), json.dumps(spec))


def test_token_files_form_single_stream_ordered_by_doc_id(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *sample("documents", "doc_id", "text")[:300],
        *make_edge_case_rows()[:7],
        *make_edge_case_rows()[-2:],
    ]
    report = queries.orc_token_files(
        spark, write_tables(tmp_path, documents=(DOCS_SCHEMA, rows))
    )
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    token_ids = [[*library_ids(text), 1] for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert collect_sorted_rows(report) == sort_rows(expected)


def test_orc_stripes_are_read_in_parallel_and_pruned_by_index(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "100000",
        }
    )
    docs = make_df(
        spark, DOCS_SCHEMA, *((2 * n, generate_text(n, 8)) for n in range(16_000))
    )
    write_token_files(
        docs, str(tmp_path), read_tokenizer(WORDS), end_id=1, stripe_bytes=65_536
    )
    (path,) = tmp_path.glob("version=1/tokens/*.orc")
    assert orc.ORCFile(path).nstripes > 2 and orc.ORCFile(path).row_index_stride == 1000
    orc_df = spark.read.orc(str(path))
    assert orc_df.selectExpr("spark_partition_id()").distinct().count() > 2

    def count_scanned_rows(doc_id):
        filtered = orc_df.filter(f"doc_id = {doc_id}")
        filtered.collect()
        scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The odd ID falls within the stored min/max range, so only a Bloom filter can rule it out.
    assert (count_scanned_rows(5000), count_scanned_rows(5001)) == (1000, 0)
    result = read_token_files(spark, str(tmp_path)).filter("doc_id = 5000")
    assert result.first().token_ids == [*library_ids(generate_text(2500, 8)), 1]
