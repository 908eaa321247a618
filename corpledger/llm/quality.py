"""Heuristic quality rules, compiled from a table of thresholds into a single Spark projection.

No shuffles or UDFs are needed: every count is an expression over the row's own text.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    exists,
    flatten,
    get,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from corpledger.llm.frames import index_range, let, text_or_empty, with_struct_fields


class QualityRule(NamedTuple):
    """Inclusive bounds on the ``count`` statistic, or on its ratio to ``per`` if given."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# The thresholds mostly follow Rae et al. (2021), "Scaling Language Models", appendix A.
DEFAULT_RULES = (
    QualityRule("length_floor", "n_words", least=50),
    QualityRule("length_ceiling", "n_words", most=100_000),
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.02),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that for it with as was on be by at this have from or are
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par au pas sur
    de la que el en y a los se del las un por con no una su para es al lo
""".split()

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLETS = ("- ", "* ", "•", "‣", "◦", "▪")
_ELLIPSES = ("...", "…")
_WINDOW_WORDS = 3
_POSITION_BITS = 31


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = tuple(STOP_WORDS),
) -> DataFrame:
    """Add text statistics, the names of any ``failed_rules``, and a ``kept`` flag if all pass.

    Words are split on ASCII whitespace, and blank lines are ignored. All counts are 0 for null
    text, and a ratio with a zero denominator is 0. Rows are evaluated independently, regardless of
    id, and the new columns replace any with the same name. Rules can use these statistics:

    - ``n_words`` and ``word_chars``: the number of words and their total length.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_stop_words``: stop words in lowercase, capitalised or uppercase form.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    - ``n_lines``, including ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and
      ``n_ellipsis_lines``.
    """
    text = text_or_empty()
    all_words = array_remove(split(text, _WHITESPACE_PATTERN), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
    )
    text_stats = let(
        all_words,
        lambda words: let(
            all_lines, lambda lines: _compute_text_stats(text, words, lines, stop_words)
        ),
    )

    def evaluate_rules(stats: Column) -> Column:
        rule_names = array(
            *(when(_violates_rule(rule, stats), rule.name) for rule in rules)
        )
        failed = F.filter(
            rule_names.cast("array<string>"), lambda name: name.isNotNull()
        )
        return stats.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(docs, let(text_stats, evaluate_rules))


def _violates_rule(rule: QualityRule, stats: Column) -> Column:
    value = stats[rule.count]
    if rule.per is not None:
        value = coalesce(try_divide(value, stats[rule.per]), lit(0))
    return coalesce((value < lit(rule.least)) | (value > lit(rule.most)), lit(False))


def _compute_text_stats(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    case_fns = (str.lower, str.capitalize, str.upper)
    stop_word_forms = sorted(
        {case_fn(word) for word in stop_words for case_fn in case_fns}
    )

    def starts_with_bullet(line: Column) -> Column:
        return exists(
            lit(list(_BULLETS)), lambda prefix: ltrim(line).startswith(prefix)
        )

    def ends_with_ellipsis(line: Column) -> Column:
        return exists(lit(list(_ELLIPSES)), lambda suffix: rtrim(line).endswith(suffix))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(F.filter(lines, starts_with_bullet)),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sort the n-grams by hash to find the few candidates, then sort those by text to verify them.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_position(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashes = transform(
        index_range(size(words) - _WINDOW_WORDS + 1), pack_hash_and_position
    )
    candidates = _filter_duplicates_by_key(
        hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    starts = _filter_duplicates_by_key(
        transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )["start"]
    covered_positions = transform(
        starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the ``values`` whose ``key`` is not unique. ``key`` must be their leading sort key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key = key(get(sorted_values, index - 1))
            next_key = key(get(sorted_values, index + 1))
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_sorted)
