"""Encode texts as token ids using a ``tokenizers`` file, caching the ids of each distinct word."""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from corpledger.llm.arrays import (
    WHITESPACE,
    TokenizedTexts,
    as_list,
    to_list_array,
    lengths_to_offsets,
)

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 48
_TRAILING_PUNCTUATION = b".,;:!?"

# Normalizers and pre-tokenizers that lowercase, drop whitespace and split letters from
# punctuation. A tokenizer with this configuration encodes each word independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable ASCII, plus the Latin and Cyrillic letters that the steps above only lowercase.
# "<" is excluded because special tokens contain it.
_PLAIN_WORD_PATTERN = re.compile(r"[!-;=-~À-ÖØ-öø-įı-ſЀ-џ]+")
# The pre-tokenizer pattern, adapted to the UTF-8 bytes of a lowercased plain word.
_PLAIN_PIECE_PATTERN = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z\x80-\xff]+|[0-9]|[^a-z0-9\x80-\xff]+"
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file is only needed on the driver. It is broadcast, so oversized files are rejected.
    """
    path = Path(os.environ["TOKENIZER_DIR"] if folder is None else folder, name)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return path.read_text(encoding="utf-8")


def byte_level_alphabet() -> str:
    """Return each byte's character: printable Latin-1 unchanged, the rest starting at U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    replacements = {byte: 0x100 + index for index, byte in enumerate(unprintable)}
    return "".join(chr(replacements.get(byte, byte)) for byte in range(256))


class Encoder:
    """Encodes chunks of texts with the ``tokenizers`` library, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(tokenizer_json))
        self._alphabet = byte_level_alphabet()
        self._cache: dict[bytes, bytes] = {}

    def text_ids(self, text: str) -> list[int]:
        """Return the token ids of arbitrary text using the full tokenizer pipeline."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def piece_ids(self, piece: str) -> list[int]:
        """Return the token ids of one normalized, pre-tokenized piece."""
        return [token.id for token in self.tokenizer.model.tokenize(piece)]

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Return a list of int32 token ids for each text."""
        if not self._by_word:
            ids = [self.text_ids(text.decode(errors="replace")) for text in texts]
            return pa.array(ids, pa.list_(pa.int32()))
        words = TokenizedTexts(texts, WHITESPACE)
        punctuated = np.flatnonzero(
            np.isin(words.data[words.ends - 1], list(_TRAILING_PUNCTUATION))
        )
        prev_bytes = words.data[words.ends[punctuated] - 2] | 0x20
        words.split_off_last_byte(
            punctuated[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
        )
        word_ids, vocabulary = words.numbered()
        self._trim_cache()
        packed = pa.array(
            self._packed_ids(as_list(vocabulary)), pa.large_binary()
        ).take(word_ids)
        offsets = (
            lengths_to_offsets(pc.binary_length(packed).to_numpy())[words.offsets()]
            // 4
        )
        return to_list_array(
            np.frombuffer(packed.buffers()[2], np.int32, offsets[-1]), offsets
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        get_cached = self._cache.get
        encode_and_cache = self._learn
        return [get_cached(word) or encode_and_cache(word) for word in words]

    def _learn(self, word: bytes) -> bytes:
        """Encode and cache a word. Plain words skip preprocessing, which costs more than merges."""
        if word.isalpha():
            if (lower := word.lower()) != word:
                return self._cache.get(lower) or self._learn(lower)
            ids = self.piece_ids(word.decode())
        elif not _PLAIN_WORD_PATTERN.fullmatch(text := word.decode(errors="replace")):
            ids = self.text_ids(text)
        elif (pieces := _PLAIN_PIECE_PATTERN.findall(text.lower().encode())) == [word]:
            ids = self.piece_ids(charmap_decode(word, "strict", self._alphabet)[0])
        else:
            return b"".join(self._packed_ids(pieces))
        packed = array("i", ids).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._cache[word] = packed
        return packed

    def _trim_cache(self) -> None:
        if len(self._cache) >= _CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newer entries.
            for word in list(islice(self._cache, _CACHED_WORDS // 2, None)):
                del self._cache[word]


def _encodes_words_independently(config: dict) -> bool:
    special_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all("<" in token for token in special_tokens)
        and not set("".join(special_tokens).encode())
        & set(WHITESPACE + _TRAILING_PUNCTUATION)
    )
