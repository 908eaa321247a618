"""Read and write token ids as ORC files sorted by document id.

ORC stores the ids as run-length encoded integers, in stripes that are read in parallel. Each row
group has an index entry and a Bloom filter on ``doc_id``, so a filter on it skips row groups that
cannot match. Each row stores its offset within its shard, and a small table of shard offsets
converts that to a global position in the token stream without a second pass over the token ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from corpledger.llm.arrays import to_list_array
from corpledger.llm.frames import text_or_empty
from corpledger.llm.tasks import broadcast_with_worker_cache, iter_text_chunks
from corpledger.llm.tokenizing import Encoder
from corpledger.storage.tables import VersionedFolder

_TOKEN_ROWS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    stripe_bytes: int = 32 * 1024 * 1024,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and commit the ids as a new version of ``path``.

    A null or empty text produces only ``end_id``. All rows are written, including duplicates. Rows
    with the same id are ordered by a hash of their text, and null ids sort last. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input produces files with no rows.

    Args:
        docs: The documents to tokenize.
        path: An output directory writable by all executors.
        tokenizer_json: The contents of a ``tokenizers`` file.
        end_id: The end-of-document token id.
        stripe_bytes: The ORC stripe size, the unit of parallel reads.
        index_stride: Documents per row index entry, the unit of data skipping; at least 1000.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_with_worker_cache(spark, Encoder, tokenizer_json)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                ids = get_encoder().encode(texts)
                raw_offsets = ids.offsets.to_numpy()
                terminated_ids = np.insert(
                    ids.flatten().to_numpy(), raw_offsets[1:], end_id
                )
                offsets = raw_offsets + np.arange(len(raw_offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "shard": np.full(len(texts), shard, np.int32),
                        "shard_offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_list_array(terminated_ids, offsets),
                    }
                )
                tokens_written += offsets[-1]

    sort_keys = [asc_nulls_last("doc_id"), col("tie")]
    encoded = (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, _TOKEN_ROWS_SCHEMA)
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }

    def write_version(folder: str) -> None:
        encoded.write.options(**orc_options).orc(f"{folder}/tokens")
        token_rows = spark.read.schema(_TOKEN_ROWS_SCHEMA).orc(f"{folder}/tokens")
        shard_sizes = token_rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        # This unpartitioned window holds only one row per file.
        start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        shard_sizes.select("shard", start.alias("shard_start")).write.orc(
            f"{folder}/shards"
        )

    VersionedFolder(spark, path).add(write_version)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` from the latest version.

    ``start`` is the total token count of all preceding documents. Filters on ``doc_id`` are pushed
    down to the ORC indexes.
    """
    versions = VersionedFolder(spark, path)
    folder = versions.path_of(versions.latest_version())
    token_rows = spark.read.schema(_TOKEN_ROWS_SCHEMA).orc(f"{folder}/tokens")
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{folder}/shards")
    start = (col("shard_start") + col("shard_offset")).alias("start")
    return token_rows.join(shards, "shard").select(
        "doc_id", start, "n_tokens", "token_ids"
    )
