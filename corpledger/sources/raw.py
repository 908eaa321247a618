"""Readers for raw tables, each stored as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corpledger.session import configure
from corpledger.sources.schemas import RAW_TABLE_SCHEMAS


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return (
        configure(spark)
        .read.schema(RAW_TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or its subfolders.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of about that size.
    """
    rate_limit_options = (
        {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    )
    reader = configure(spark).readStream.schema(schema)
    return reader.options(recursiveFileLookup=True, **rate_limit_options).parquet(
        input_dir
    )
