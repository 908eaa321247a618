"""Normalisation of manually entered keys, company numbers and names."""

from __future__ import annotations

import unicodedata
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    translate,
    when,
)

# Stop words that do not help identify a person or a company.
PERSONAL_TITLES = ("mr", "mrs", "ms", "mx", "dr")
COMPANY_STOP_WORDS = ("the", "limited", "ltd", "plc", "llp")

_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def normalize_code(typed: Column | str) -> Column:
    """Remove spaces from a code, such as a postcode or status, and uppercase its ASCII letters."""
    return translate(typed, f"{ascii_lowercase} ", ascii_uppercase)


def normal_company_number(typed: Column | str) -> Column:
    """Normalise a company number to eight digits, or two letters and six digits; null if invalid.

    Removes spaces, uppercases letters and restores leading zeros.
    """
    number = normalize_code(typed)
    return when(
        number.rlike(r"\A([0-9]{1,8}|[A-Z]{2}[0-9]{6})\z"), lpad(number, 8, "0")
    )


def normalize_text(text: Column | str) -> Column:
    """Convert text to Unicode NFC and lowercase it. Spark has no built-in Unicode normalisation."""

    def normalize_names(names: pa.Array) -> pa.Array:
        normalized = [
            name and unicodedata.normalize("NFC", name).lower()
            for name in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return arrow_udf(normalize_names, "string")(text)


def tokenize_person_name(normalized_name: Column | str) -> Column:
    """Split a normalised personal name into tokens, preserving order and dropping titles."""
    return _words(normalized_name, r"\p{L}+", PERSONAL_TITLES)


def person_name_key(name: Column | str) -> Column:
    """Build a match key that ignores word order, case and titles; empty if there are no tokens."""
    return array_join(sort_array(tokenize_person_name(normalize_text(name))), " ")


def company_name_key(name: Column | str) -> Column:
    """Build a company name match key that ignores case, punctuation, spaces and stop words."""
    return array_join(
        _words(normalize_text(name), r"[\p{L}\p{Nd}]+", COMPANY_STOP_WORDS), ""
    )


def extract_trigrams(text: Column | str) -> Column:
    """Return the distinct alphanumeric character trigrams in ``text``."""
    return array_distinct(regexp_extract_all(text, lit(r"(?=([\p{L}\p{Nd}]{3}))"), 1))


def _words(text: Column | str, pattern: str, stop_words: tuple[str, ...]) -> Column:
    tokens = regexp_extract_all(text, lit(pattern), 0)
    for word in stop_words:
        tokens = array_remove(tokens, word)
    return tokens
