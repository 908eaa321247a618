"""Strict, typed access to raw JSON text, evaluated inside the JVM.

A document is a struct with one variant per requested top-level field; other fields are skipped.
Variants preserve their JSON type, so a number is never mistaken for a string.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

# Requested fields are parsed recursively, so limit their depth to avoid a stack overflow.
MAX_NESTING = 2500

_QUOTED_DATE_PATTERN = r'\A"(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})"\z'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(MAX_NESTING + 2),
    "columnNameOfCorruptRecord": "unreadable",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_FIELD_NAME_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
# The parser rejects field names over 50,000 UTF-16 code units, and the limit is not configurable.
_LONG_FIELD_NAME_CHARS = 25_000


def with_json_object(
    df: DataFrame, name: str, text: Column | str, fields_ddl: str
) -> DataFrame:
    """Add the struct ``name``; null unless ``text`` is one JSON object matching ``fields_ddl``.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    inside an array, between two sentinel objects that hold the text's own checksum.
    """
    checksum = col("_checksum")
    sentinel = concat(lit('{"_checksum":"'), checksum, lit('"}'))
    wrapped = concat(
        lit('{"parts":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    schema = f"parts array<struct<{fields_ddl}, _checksum string>>, unreadable string"
    first, middle, last = (get("_frame.parts", index) for index in range(3))
    sentinels_match = (first["_checksum"] == checksum) & (last["_checksum"] == checksum)
    parsed = when(
        sentinels_match & isnull("_frame.unreadable"), middle.dropFields("_checksum")
    )

    df = df.withColumn("_checksum", F.hex(xxhash64(text)))
    df = with_column_evaluated_once(
        df, "_frame", from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    return with_column_evaluated_once(df, name, parsed).drop("_frame", "_checksum")


def with_document(
    df: DataFrame, text: Column | str, fields: Iterable[str]
) -> DataFrame:
    """Add a ``document`` struct of ``fields``; null unless ``text`` is exactly one JSON object."""
    # Names this long are never in ``fields``, so they can be replaced with an empty name.
    long_name_pattern = (
        rf'"{_FIELD_NAME_CHAR_PATTERN}{{{_LONG_FIELD_NAME_CHARS},}}+(")(?=\s*+:)'
    )
    shortened = regexp_replace(
        text, f"{long_name_pattern}|({_JSON_STRING_PATTERN})", "$1$1$2"
    )
    text = coalesce(when(octet_length(text) > _LONG_FIELD_NAME_CHARS, shortened), text)
    return with_json_object(df, "document", text, _build_variant_schema(fields))


def exceeds_max_nesting(text: Column | str) -> Column:
    """Return true if bracket depth in ``text`` exceeds `MAX_NESTING`, ignoring string literals."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        step = (
            when(depth > MAX_NESTING, 0).when(bracket.isin("[", "{"), 1).otherwise(-1)
        )
        return depth + step

    brackets = split(
        regexp_replace(text, _JSON_STRING_PATTERN + r'|[^"\[\]{}]++', ""), ""
    )
    is_long = octet_length(text) > MAX_NESTING
    return is_long & (aggregate(brackets, lit(0), update_depth) > MAX_NESTING)


def variant_to_document(value: Column, fields: Iterable[str]) -> Column:
    """Cast a variant to a document struct of ``fields``; null unless the variant is an object."""
    return value.try_cast(f"struct<{_build_variant_schema(fields)}>")


def get_variant_at_path(value: Column | str, path: str) -> Column:
    """Return the nested variant at a path such as ``$.a`` or ``$[0]``, or null if absent."""
    return try_variant_get(value, path, "variant")


def is_missing(value: Column) -> Column:
    """Return true if a variant is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_json_string(value: Column) -> Column:
    """Return true if a variant is a JSON string; never null."""
    # to_json is far cheaper than a cast, but it also quotes numbers that overflow a double.
    is_definitely_string = to_json(value).rlike(r'\A"(?!-?Infinity")')
    return value.isNotNull() & (is_definitely_string | as_text(value).isNotNull())


def as_text(value: Column) -> Column:
    """Return a variant's text if it is a JSON string, else null. Only strings cast to binary."""
    return value.try_cast("binary").cast("string")


def variant_to_double(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, else null."""
    return to_json(value).try_cast("double")


def as_date(value: Column) -> Column:
    """Return a variant as a date if it is a valid yyyy-MM-dd date string, else null."""
    return regexp_extract(to_json(value), _QUOTED_DATE_PATTERN, 1).try_cast("date")


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    The optimiser inlines a projected expression into every filter that references it. It cannot do
    that with the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def _build_variant_schema(fields: Iterable[str]) -> str:
    return ", ".join(f"`{field}` variant" for field in fields)
