"""Running numpy code over texts inside Spark tasks, a bounded chunk at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 1024 * 1024

_SLICE_CELLS = 4096
_TASKS_PER_SUBTOTAL = 512


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Runs of rows with their UTF-8 texts, of at most ``chunk_bytes`` plus one text each."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    first, size = 0, 0
    for after, text in enumerate(encoded, 1):
        size += len(text) + 1
        if size >= chunk_bytes or after == len(encoded):
            yield slice(first, after), encoded[first:after]
            first, size = after, 0


def text_udf(
    compute: Callable[..., Sequence], fields: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A function from a text column, and any further columns, to a struct of ``fields``.

    ``compute`` gets a chunk of texts and the same rows of the further columns, and returns one
    sequence per field.
    """
    schema = StructType.fromDDL(fields)
    struct = to_arrow_type(schema)

    def per_chunk(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], struct)]
        for rows, texts in iter_text_chunks(columns[0], chunk_bytes):
            values = compute(texts, *(column[rows] for column in columns[1:]))
            arrays = [
                pa.array(value, field.type) for value, field in zip(values, struct)
            ]
            parts.append(pa.StructArray.from_arrays(arrays, fields=list(struct)))
        return pa.concat_arrays(parts)

    per_chunk.__name__ = compute.__name__
    return arrow_udf(per_chunk, schema)


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Any], Any], data: Any
) -> Callable[[], Any]:
    """Broadcast ``data`` and return a getter for ``build(data)``, made once per Python worker."""
    shared = spark.sparkContext.broadcast({"data": data})

    def get() -> Any:
        held = shared.value
        if "built" not in held:
            held["built"] = build(held["data"])
        return held["built"]

    return get


def aggregate_counts(
    rows: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int
) -> np.ndarray:
    """A vector of ``size`` counters to which ``count(batch, counters)`` has added all ``rows``.

    Each task fills a vector of its own. Spark sums these slice by slice and in two levels, so
    only the finished vector is collected, however many tasks there are.
    """
    n_slices = -(-size // _SLICE_CELLS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((n_slices, _SLICE_CELLS))
        for batch in batches:
            count(batch, counters.reshape(-1)[:size])
        used = np.flatnonzero(counters.any(axis=1))
        cells = pa.array(list(counters[used]), pa.list_(pa.float64()))
        yield pa.record_batch({"slice": used, "cells": cells})

    summed = Summarizer.sum(col("cells")).alias("cells")
    subtotal = floor(spark_partition_id() / _TASKS_PER_SUBTOTAL).alias("subtotal")
    slices = (
        rows.mapInArrow(count_partition, "slice long, cells array<double>")
        .select("slice", subtotal, array_to_vector(col("cells")).alias("cells"))
        .groupBy("slice", "subtotal")
        .agg(summed)
        .groupBy("slice")
        .agg(summed)
        .select("slice", vector_to_array(col("cells")).alias("cells"))
        .toArrow()
    )
    totals = np.zeros((n_slices, _SLICE_CELLS))
    for number, cells in zip(slices["slice"].to_pylist(), slices["cells"]):
        totals[number] = cells.values
    return totals.reshape(-1)[:size]
