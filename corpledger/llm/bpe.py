"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` file.

This module implements merging and decoding. Text is split by the file's own normaliser and
pre-tokeniser, so that the pieces follow the Unicode tables used to build the vocabulary.

All three operators work row by row without a shuffle, so document ids, duplicate rows and other
columns do not affect the result. Output columns replace existing columns of the same name.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from corpledger.llm.arrays import as_list, to_list_array, lengths_to_offsets
from corpledger.llm.frames import evaluate_once, text_or_empty, with_struct_fields
from corpledger.llm.tasks import broadcast_with_worker_cache, text_udf
from corpledger.llm.tokenizing import Encoder, byte_level_alphabet

_NO_SYMBOL = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``token_ids`` for each ``text``, untruncated; null or empty text gives an empty array."""
    get_codec = broadcast_with_worker_cache(
        docs.sparkSession, BytePairCodec, _validate_tokenizer(tokenizer_json)
    )

    def bpe_encode(texts: list[bytes]) -> tuple:
        return (get_codec().encode(texts),)

    return with_struct_fields(
        docs,
        evaluate_once(text_udf(bpe_encode, "token_ids array<int>")(text_or_empty())),
    )


def decode_ids(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, skipping null and unknown ids."""
    get_codec = broadcast_with_worker_cache(
        df.sparkSession, BytePairCodec, _validate_tokenizer(tokenizer_json)
    )

    def bpe_decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return df.withColumn("decoded", arrow_udf(bpe_decode, "string")("token_ids"))


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode each full ``text`` in one pass, to show the input a model will receive.

    Adds ``packed_ids``, as little-endian unsigned 32-bit integers, and ``decoded``. Both are empty
    for a null or empty text.
    """
    get_codec = broadcast_with_worker_cache(
        docs.sparkSession, BytePairCodec, _validate_tokenizer(tokenizer_json)
    )

    def bpe_round_trip(texts: list[bytes]) -> tuple:
        ids = get_codec().encode(texts)
        flat_ids = ids.flatten().to_numpy().astype("<u4")
        packed = [
            flat_ids[start:end].tobytes()
            for start, end in pairwise(ids.offsets.to_pylist())
        ]
        return packed, get_codec().decode(ids)

    round_trip_udf = text_udf(bpe_round_trip, "packed_ids binary, decoded string")
    return with_struct_fields(docs, evaluate_once(round_trip_udf(text_or_empty())))


class BytePairCodec(Encoder):
    """An `Encoder` with its own implementation of BPE merging and decoding."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab = self._vocabulary = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(self._merges)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._normalizer = self.tokenizer.normalizer
        self._pre_tokenizer = self.tokenizer.pre_tokenizer

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._is_byte_level = spec["decoder"] is not None
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_level_alphabet())
        }
        id_to_token = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if self._is_byte_level
                else token
            )
            for token, token_id in vocab.items()
        } | {token_id: token for token, token_id in self._special.items()}
        self._strings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

    def text_ids(self, text: str) -> list[int]:
        """Encode ``text`` as token ids. Special tokens appearing in the text map to their ids."""
        ids = []
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                ids.append(self._special[part])
                continue
            normalized = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                ids += self.piece_ids(piece)
        return ids

    def piece_ids(self, piece: str) -> list[int]:
        """Apply BPE merges, lowest rank and then leftmost first, in O(n log n) for n characters.

        The symbols form a doubly linked list whose ends point to a shared sentinel. Heap entries
        made stale by a merge are deleted lazily: they are skipped when popped.
        """
        get_id = self._vocabulary.get
        get_rank = self._ranks.get
        merges = self._merges
        symbols = [
            *map(get_id, piece[:-1]),
            get_id(piece[-1:] + self._word_end),
            _NO_SYMBOL,
        ]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        next_index = list(range(1, len(symbols)))
        prev_index = list(range(-1, len(symbols)))
        ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, left) for left, rank in ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            left_id, right_id, merged_id = merges[rank]
            if (
                symbols[left] != left_id
                or symbols[right := next_index[left]] != right_id
            ):
                continue
            symbols[left], symbols[right] = merged_id, _NO_SYMBOL
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            if (rank := get_rank((symbols[before], merged_id))) is not None:
                heappush(heap, (rank, before))
            if (rank := get_rank((merged_id, symbols[after]))) is not None:
                heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids into a string.

        With a byte-level decoder, tokens are mapped back to their original bytes and concatenated.
        Without a decoder, tokens are left unchanged and joined with spaces.
        """
        unknown_id = len(self._strings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._strings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        if not self._is_byte_level:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").view(
                pa.string()
            )
        texts = as_list(pc.binary_join(to_list_array(tokens, offsets), b""))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _validate_tokenizer(tokenizer_json: str) -> str:
    spec = json.loads(tokenizer_json)
    unsupported_flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    if (
        spec["model"]["type"] != "BPE"
        or any(map(spec["model"].get, _UNSUPPORTED_OPTIONS))
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        or spec["pre_tokenizer"] is None
        or (spec["decoder"] is not None and spec["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(
            "only plain BPE, with a byte-level decoder or none, is supported"
        )
    return tokenizer_json
