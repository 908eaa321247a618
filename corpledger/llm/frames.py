"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    length,
    lit,
    sequence,
    size,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from corpledger.operators.grouping import disable_broadcast

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOC_KEY = ["doc_no", "doc_tag"]

SPANS_TYPE = "array<struct<start: int, end: int>>"

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the `DOC_KEY` columns, ``text`` and ``extra_cols`` for each document."""
    doc_no, doc_tag = _doc_key_columns()
    key_cols = [doc_no.alias("doc_no"), doc_tag.alias("doc_tag")]
    return docs.select(*key_cols, text_or_empty().alias("text"), *extra_cols)


def join_texts(keys_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join ``text`` from ``texts_df`` onto ``keys_df``, which must have one row per `DOC_KEY`."""
    joined_df = texts_df.select(*DOC_KEY, "text").join(
        disable_broadcast(keys_df), DOC_KEY
    )
    return joined_df.dropDuplicates(DOC_KEY)


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left-join results onto ``docs`` and add the struct fields returned by ``build_struct``.

    ``results_df`` must have at most one row per `DOC_KEY`. ``build_struct`` receives the matching
    row as a struct, or null if there is no match.
    """
    temp_col = _get_unused_column_name(docs)
    right_df = disable_broadcast(results_df.select(F.struct("*").alias(temp_col)))
    join_conditions = [
        key == col(temp_col)[field] for key, field in zip(_doc_key_columns(), DOC_KEY)
    ]
    return with_struct_fields(
        docs.join(right_df, join_conditions, "left"), build_struct(col(temp_col))
    ).drop(temp_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column with the same name."""
    temp_col = _get_unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def evaluate_once(value: Column) -> Column:
    """Prevent the optimizer from inlining ``value`` into downstream filters.

    The result must be used as a top-level output column.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``. Spans must be sorted, non-overlapping UTF-8 byte ranges."""

    def concat_gaps(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(data)))
        gaps = zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )
        return array_join(gaps, "")

    return when(size(spans) > 0, let(text.cast("binary"), concat_gaps)).otherwise(text)


def _doc_key_columns() -> tuple[Column, Column]:
    doc_no = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return doc_no, xxhash64(isnull("doc_id"), text_or_empty())


def _get_unused_column_name(df: DataFrame) -> str:
    name = "_found"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
