"""Normalize leetspeak, inserted spaces and repeated letters with a noisy-channel model.

The source model is a character language model trained on the whole corpus. The channel model gives
the candidate replacements for each observed character and their costs. Together they define a
lattice for each suspicious word, and Viterbi decoding finds its lowest-cost path. Costs are
negative natural log probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from corpledger.llm.arrays import (
    ASCII_NON_LETTERS,
    WHITESPACE,
    TokenizedTexts,
    as_list,
    to_code_points,
    build_letter_lookup,
    concat_ranges,
    run_start_mask,
)
from corpledger.llm.frames import evaluate_once, text_or_empty, with_struct_fields
from corpledger.llm.tasks import iter_text_chunks, text_udf, aggregate_counts

# Maps each leetspeak digit or symbol to the letters it can represent.
LEET = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
}

_LEET_COST = 2.5
_ATTACHED_SYMBOL_COST = 3.0
# A word without letters has zero language model cost, so its characters are penalized more here.
_BARE_DIGIT_COST, _BARE_SYMBOL_COST = 4.0, 7.0
# One double letter or one hyphen is ordinary spelling. More of them are probably padding.
_ORDINARY_DROP_COST = 7.0
_PADDING_DROP_COST = 1.0

# The model's alphabet: the word boundary, a to z, and a few buckets for all other letters.
_N_SYMBOLS = 32
_NGRAM_ORDER = 4
_N_STATES = _N_SYMBOLS ** (_NGRAM_ORDER - 1)
_BREAK, _NOTHING = 0, -1
_LINE_FEED, _SPACE = ord("\n"), ord(" ")
_PUNCTUATION_CODES = [ord(char) for char in ".,;:!?()\"'"]

# Longer runs without whitespace are decoded in consecutive lattices of this many characters.
_LATTICE_CHARS = 64
_MIN_SPACED_CHARS = 3
_GAP_PATTERN = r"[ \t\v\f\r]{2,}|[\t\v\f\r]"


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a character 4-gram model on the words in the ``text`` column.

    Returns a fixed-size (4 MiB) table with the cost of each symbol given the previous three in the
    same word. Lower orders are interpolated using Witten-Bell smoothing.
    """

    def count_ngrams(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        for _, texts in iter_text_chunks(batch["text"]):
            word_ids, vocabulary = TokenizedTexts(texts, ASCII_NON_LETTERS).numbered()
            codes, _, lengths = _encode_vocabulary(vocabulary)
            symbols = _codes_to_symbols(codes)
            ngrams = symbols.copy()
            in_word = np.ones(len(codes), np.bool_)
            for lag in range(1, _NGRAM_ORDER):
                prev_symbols = np.roll(symbols, lag)
                in_word &= prev_symbols != _BREAK
                ngrams += prev_symbols * in_word * _N_SYMBOLS**lag
            np.add.at(
                counters,
                ngrams,
                np.repeat(np.bincount(word_ids).astype(float), lengths),
            )

    texts_df = docs.select(text_or_empty().alias("text"))
    counts = aggregate_counts(texts_df, count_ngrams, _N_SYMBOLS**_NGRAM_ORDER)
    counts[_BREAK] = 0
    probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
        n_distinct = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (order_counts + n_distinct * probabilities) / (
            order_counts.sum(-1, keepdims=True) + n_distinct
        )
    costs = -np.log(probabilities).astype(np.float32).reshape(-1)
    costs[_BREAK] = 0
    return costs


def deobfuscate(docs: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Add ``restored_text``: ``text`` with obfuscated words replaced by lowercase corrections.

    Null text produces an empty string. Each row is processed independently, using only ``text``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(character_model)

    def restore_texts(texts: list[bytes]) -> tuple:
        return (restore(texts, broadcast_model.value),)

    return with_struct_fields(
        docs,
        evaluate_once(text_udf(restore_texts, "restored_text string")(text_or_empty())),
    )


def restore(texts: list[bytes], character_model: np.ndarray) -> list[str]:
    """Deobfuscate one chunk of texts, decoding each distinct word only once."""
    words = TokenizedTexts(texts, WHITESPACE)
    same_line = _same_line_mask(words)
    merge_mask = same_line & _split_word_mask(words, character_model)
    merge_mask[_find_spaced_letters(words, same_line)] = True
    words.join_with_next(np.flatnonzero(merge_mask))
    word_ids, vocabulary = words.numbered()
    corrections = _find_corrections(
        pc.replace_substring_regex(vocabulary, _GAP_PATTERN, " "), character_model
    )
    changed = np.flatnonzero(
        np.isin(word_ids, np.fromiter(corrections, np.int64), kind="table")
    )
    rows = np.searchsorted(words.text_starts, words.starts[changed], side="right") - 1
    starts, ends = (
        np.stack([words.starts[changed], words.ends[changed]]) - words.text_starts[rows]
    )

    segments = [[] for _ in texts]
    cursors = [0] * len(texts)
    for row, start, end, word_id in np.stack(
        [rows, starts, ends, word_ids[changed]], 1
    ).tolist():
        segments[row] += texts[row][cursors[row] : start], corrections[word_id]
        cursors[row] = end
    return [
        b"".join([*row_segments, text[cursor:]]).decode(errors="replace")
        for row_segments, text, cursor in zip(segments, texts, cursors)
    ]


def _same_line_mask(words: TokenizedTexts) -> np.ndarray:
    """Return whether each pair of adjacent words is on the same line."""
    starts_line = np.zeros(len(words.starts) + 1, np.bool_)
    starts_line[
        np.searchsorted(words.starts, np.flatnonzero(words.data == _LINE_FEED))
    ] = True
    return ~starts_line[1:-1]


def _split_word_mask(words: TokenizedTexts, character_model: np.ndarray) -> np.ndarray:
    """Return whether each pair of adjacent words may be fragments of a single word.

    The model's context extends beyond fragments shorter than its order, so a pair of them is
    always passed to the decoder. Other pairs are passed only if merging them lowers the language
    model cost by more than the cost of deleting the gap.
    """
    word_ids, vocabulary = words.numbered()
    if len(word_ids) < 2:
        return np.zeros(0, np.bool_)
    codes, starts, lengths = _encode_vocabulary(vocabulary)
    letters, is_attached = _get_leet_candidates(codes)
    symbols = _codes_to_symbols(np.where(is_attached, letters[:, 0], codes))
    is_word = np.logical_or.reduceat((symbols != _BREAK) & ~_is_digit(codes), starts)

    def get_affixes(offsets: np.ndarray, step: int) -> np.ndarray:
        affixes = symbols.take(
            offsets + step * np.arange(_NGRAM_ORDER - 1)[:, None], mode="wrap"
        )
        return (
            affixes * np.logical_and.accumulate(affixes != _BREAK) * is_word
        ).astype(np.int32)

    def compute_cost(state: np.ndarray | int, next_symbols: np.ndarray) -> np.ndarray:
        total = 0
        for symbol in next_symbols:
            ngram = state * _N_SYMBOLS + symbol
            total = total + character_model[ngram]
            state = ngram % _N_STATES * (symbol != _BREAK)
        return total

    prefixes = get_affixes(starts, 1)
    suffixes = get_affixes(starts + lengths - 2, -1)
    states = sum(symbol * _N_SYMBOLS**lag for lag, symbol in enumerate(suffixes))
    left = word_ids[:-1]
    right = word_ids[1:]
    is_short = lengths <= _NGRAM_ORDER
    split_cost = (
        character_model[states * _N_SYMBOLS][left] + compute_cost(0, prefixes)[right]
    )
    states = states[left]
    prefixes = prefixes.take(right, axis=1)
    lowers_cost = split_cost - compute_cost(states, prefixes) > _ORDINARY_DROP_COST
    return (
        (states != _BREAK)
        & (prefixes[0] != _BREAK)
        & (lowers_cost | is_short[left] & is_short[right])
    )


def _find_spaced_letters(words: TokenizedTexts, same_line: np.ndarray) -> np.ndarray:
    """Return the indices of words to merge with the next word in runs of single characters."""
    first_bytes = words.data[words.starts]
    extra_bytes = (
        words.ends - words.starts - 1 - (first_bytes >= 0xC0) - (first_bytes >= 0xE0)
    )
    single_chars = np.flatnonzero(extra_bytes[:-1] == 0)
    next_words = single_chars + 1
    ends_with_punct = (extra_bytes[next_words] == 1) & np.isin(
        words.data[words.ends[next_words] - 1], _PUNCTUATION_CODES
    )
    merge_indices = single_chars[
        same_line[single_chars] & (ends_with_punct | (extra_bytes[next_words] == 0))
    ]
    run_ids = np.cumsum(np.diff(merge_indices, prepend=-2) > 1)
    return merge_indices[np.bincount(run_ids)[run_ids] >= _MIN_SPACED_CHARS - 1]


def _find_corrections(
    vocabulary: pa.Array, character_model: np.ndarray
) -> dict[int, bytes]:
    """Map word ids to their lowest-cost decoding, omitting unchanged words."""
    codes, starts, lengths = _encode_vocabulary(vocabulary)
    if not len(codes):
        return {}
    is_letter = build_letter_lookup(codes)[codes]
    is_inner = (codes != _LINE_FEED) & (np.roll(codes, -1) != _LINE_FEED)
    is_leet = np.isin(codes, list(map(ord, LEET)))
    is_suspicious = is_leet | (codes == np.roll(codes, 1)) | (is_inner & ~is_letter)
    has_suspicious, has_letter, has_leet = np.logical_or.reduceat(
        [is_suspicious, is_letter, is_leet], starts, 1
    )
    suspicious_ids = np.flatnonzero(has_suspicious & (has_letter | has_leet))
    if not len(suspicious_ids):
        return {}

    lengths = lengths[suspicious_ids]
    codes = codes[concat_ranges(starts[suspicious_ids], lengths)]
    char_offsets = concat_ranges(0 * lengths, lengths)
    candidates, costs = _build_channel_candidates(codes, lengths)
    arcs = _viterbi_decode(
        candidates,
        costs,
        np.flatnonzero(char_offsets % _LATTICE_CHARS == 0),
        character_model,
    )
    decoded = candidates[np.arange(len(arcs)), arcs]
    flags = [arcs > 0, arcs > 1, _is_digit(decoded)]
    is_changed, has_substitution, has_digit = np.logical_or.reduceat(
        flags, np.where(char_offsets == 0)[0], 1
    )
    # Leave numbers and symbol sequences unchanged unless they decode to a word.
    is_changed &= has_letter[suspicious_ids] | (has_substitution & ~has_digit)
    decoded = decoded[np.repeat(is_changed, lengths)]
    corrected_bytes = (
        decoded[decoded != _NOTHING]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
        .encode()
    )
    return dict(zip(suspicious_ids[is_changed].tolist(), corrected_bytes.split(b"\n")))


def _build_channel_candidates(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates and costs per character: keep, delete and up to two substitutions."""
    is_letter = build_letter_lookup(codes)[codes]
    letters, is_attached = _get_leet_candidates(codes)

    def count_in_word(flags: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.add.reduceat(flags * 1, np.cumsum(lengths) - lengths), lengths
        )

    is_content = is_letter | is_attached
    content_cumsum = np.cumsum(is_content)
    word_end_cumsum = content_cumsum[np.cumsum(lengths) - 1]
    follows_content = content_cumsum - is_content > np.repeat(
        np.append(0, word_end_cumsum[:-1]), lengths
    )
    is_separator = (
        ~is_content
        & follows_content
        & (content_cumsum < np.repeat(word_end_cumsum, lengths))
    )

    is_run_start = run_start_mask(codes)
    run_ids = np.cumsum(is_run_start)
    # A space counts as padding only between single characters.
    is_boundary = np.isin(codes, [_SPACE, _LINE_FEED])
    between_single_chars = np.roll(is_boundary, 2) & np.roll(
        is_boundary | np.isin(codes, _PUNCTUATION_CODES), -2
    )
    may_be_padding = is_separator & ((codes != _SPACE) | between_single_chars)
    has_letter = count_in_word(is_letter) > 0
    is_repeat = is_content & ~is_run_start & (has_letter | ~_is_digit(codes))
    is_padding = np.where(
        is_repeat,
        np.bincount(run_ids)[run_ids] > 2,
        may_be_padding & (count_in_word(may_be_padding) > 1),
    )
    drop_costs = np.where(is_padding, _PADDING_DROP_COST, _ORDINARY_DROP_COST)
    drop_costs[~is_repeat & ~is_separator] = np.inf
    bare_costs = np.where(_is_digit(codes), _BARE_DIGIT_COST, _BARE_SYMBOL_COST)
    keep_costs = is_attached * np.where(has_letter, _ATTACHED_SYMBOL_COST, bare_costs)

    candidates = np.column_stack([codes, np.full(len(codes), _NOTHING), letters])
    return candidates, np.column_stack(
        [keep_costs, drop_costs, np.where(letters > 0, _LEET_COST, np.inf)]
    )


def _get_leet_candidates(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return up to two candidate letters per character and a mask of non-punctuation leetspeak."""
    letters = np.zeros((129, 2), np.int64)
    for leet_char, replacements in LEET.items():
        letters[ord(leet_char), : len(replacements)] = to_code_points(replacements)
    letters = letters[np.minimum(codes, 128)]
    return letters, (letters[:, 0] > 0) & ~np.isin(codes, _PUNCTUATION_CODES)


def _is_digit(codes: np.ndarray) -> np.ndarray:
    return (codes >= ord("0")) & (codes <= ord("9"))


def _viterbi_decode(
    candidates: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    character_model: np.ndarray,
) -> np.ndarray:
    """Return the lowest-cost path's arc at each character, vectorized across all lattices."""
    symbols = np.where(
        candidates == _NOTHING, _NOTHING, _codes_to_symbols(np.maximum(candidates, 0))
    )
    is_valid_arc = np.isfinite(costs)
    is_last = np.zeros(len(costs), np.bool_)
    is_last[starts - 1] = True
    position = starts - 1
    state = np.zeros(len(starts), np.int64)
    cost = np.zeros(len(starts))
    active, backpointers = np.arange(len(starts)), []
    while len(active):
        parent, arc = np.nonzero(is_valid_arc[position[active] + 1])
        parent = active[parent]
        position = position[parent] + 1
        state = state[parent]
        symbol = symbols[position, arc]
        emits = symbol != _NOTHING
        ngram = state * _N_SYMBOLS + symbol
        cost = cost[parent] + costs[position, arc] + emits * character_model[ngram]
        state = (
            np.where(emits, ngram % _N_STATES * (symbol != _BREAK), state)
            * ~is_last[position]
        )

        # Keep only the lowest-cost path for each (position, state) pair.
        node_key = position * _N_STATES + state
        order = np.argsort(node_key + cost / (cost.max() + 1), kind="stable")
        best = order[run_start_mask(node_key[order])]
        position = position[best]
        state = state[best]
        cost = cost[best]
        backpointers.append((position, arc[best], parent[best]))
        active = np.flatnonzero(~is_last[position])

    arcs = np.zeros(len(costs), np.int64)
    path_indices = active
    for position, arc, parent in reversed(backpointers):
        path_indices = np.append(path_indices, np.flatnonzero(is_last[position]))
        arcs[position[path_indices]] = arc[path_indices]
        path_indices = parent[path_indices]
    return arcs


def _encode_vocabulary(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points, offsets and lengths of the lowercased, newline-terminated words."""
    codes = to_code_points(
        b"\n".join([*as_list(vocabulary), b""]).decode(errors="replace").lower()
    )
    ends = np.flatnonzero(codes == _LINE_FEED) + 1
    lengths = np.diff(ends, prepend=0)
    return codes, ends - lengths, lengths


def _codes_to_symbols(codes: np.ndarray) -> np.ndarray:
    is_letter = build_letter_lookup(codes)
    all_codes = np.arange(len(is_letter))
    symbol_lookup = np.where(
        all_codes < 128, all_codes % 32, 27 + all_codes % (_N_SYMBOLS - 27)
    )
    return (symbol_lookup * is_letter)[codes]
