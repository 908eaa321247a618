"""Read and write web archives (WARC 1.1, ISO 28500) with payload deduplication.

Only headers are shuffled by payload digest, and each digest's original is selected with partial
aggregation, so heavily duplicated payloads do not cause skew. File I/O uses Spark's own writer and
reader, so it works on any Hadoop file system and a lost executor leaves no partial files.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    nullif,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corpledger.llm.tasks import CHUNK_BYTES
from corpledger.operators.grouping import disable_broadcast, skew_join
from corpledger.storage.tables import VersionedFolder

WARC_SUFFIX = ".warc.gz"

# Standard profile URI for a revisit with the same payload digest as the record it refers to.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNKNOWN_URL = "about:blank"
_MAX_GZIP_MEMBER_BYTES = 2**24 - 1
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    records_per_file: int = 2000,
) -> str:
    """Write one record per page as a new version of ``path``, and return that version's folder.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the smallest
    ``page_id`` is written as a response record and the others as revisits of it. Null ids sort last
    and the URL breaks ties. Rows with the same id, URL and payload count as one capture and produce
    identical records. A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes
    ``about:blank``. Characters not allowed in a URI are percent-encoded. Other columns are ignored,
    and empty input produces a folder with no records.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        path: Output folder, which must be writable by all executors.
        min_revisit_bytes: Smaller payloads are always stored, as a reference would save no space.
        captured_at: Capture timestamp for all records. Defaults to the current time.
        records_per_file: Maximum records per file. Readers hold each compressed file in memory.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    capture = struct(
        isnull("page_id").alias("lacks_id"),
        col("page_id").cast("long").alias("page_id"),
        coalesce(nullif(col("url"), lit("")), lit(_UNKNOWN_URL)).alias("url"),
    )
    captures = pages.select(
        capture.alias("capture"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    headers = (
        captures.where(length("payload") >= min_revisit_bytes)
        .drop("payload")
        .checkpoint()
    )
    originals = (
        headers.groupBy("digest")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = (
        skew_join(headers, disable_broadcast(originals), ["digest"], "inner")
        .where(col("capture") != col("original"))
        .distinct()
    )
    records = skew_join(
        captures, disable_broadcast(revisits), ["capture", "digest"], "left"
    )
    members = records.mapInArrow(partial(_compress_records, date), "member binary")

    # The text writer appends a separator to every row, so use it to restore the final zero byte.
    writer = members.select(col("member").cast("string")).write.option("lineSep", "\0")
    folder = VersionedFolder(pages.sparkSession, path)
    staged = folder.stage(writer.option("maxRecordsPerFile", records_per_file).text)
    staged.change_suffixes(".txt", WARC_SUFFIX)
    return folder.commit_next(staged)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all ``.warc.gz`` files in ``folder``.

    The columns are ``record_id``, ``record_type``, ``refers_to_record``, ``page_id``, ``url``,
    ``date``, ``stated_digest`` and the stored ``payload``, which is empty for a revisit. A corrupt
    file fails the job rather than silently dropping records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{WARC_SUFFIX}")
        .load(folder)
    )
    return files.select("content").mapInArrow(
        _parse_files, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited`` columns and ``refers_to`` page id from its response.

    These columns are null if the response is missing. ``records`` is scanned three times.
    """
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    originals = (
        responses.select("record_id", "page_id", *inherited)
        .toDF("refers_to_record", "refers_to", *inherited)
        .dropDuplicates(["refers_to_record"])
    )
    revisits = records.where(is_revisit).drop(*inherited)
    resolved = skew_join(
        revisits, disable_broadcast(originals), ["refers_to_record"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _compress_records(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress each record into its own gzip members and drop the final byte.

    That is the most significant byte of the gzip size field, so it is zero below 16 MiB.
    """
    for batch in batches:
        members = []
        for row in batch.to_pylist():
            record = _serialize_record(row, date)
            chunks = (
                record[i : i + _MAX_GZIP_MEMBER_BYTES]
                for i in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
            )
            members.append(
                b"".join(zlib.compress(chunk, 1, wbits=31) for chunk in chunks)[:-1]
            )
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _serialize_record(row: dict, date: str) -> bytes:
    def encode_uri(capture: dict) -> str:
        return quote(capture["url"], safe=punctuation)

    def build_record_id(capture: dict) -> str:
        name = f"{encode_uri(capture)} {date} {capture['page_id']} {row['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    capture = row["capture"]
    original = row["original"]
    block = _HTTP_HEADER_TEMPLATE.format(len(row["payload"])).encode() + (
        b"" if original else row["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(capture),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = encode_uri(original)
        fields["WARC-Refers-To-Date"] = date
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for content in (content for batch in batches for content in batch["content"]):
        for fields, block in _parse_file(content.as_py()):
            if fields.get("warc-type") not in ("response", "revisit"):
                continue
            is_http = fields.get("content-type", "").startswith("application/http")
            rows.append(
                {
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields["warc-type"],
                    "refers_to_record": fields.get("warc-refers-to"),
                    "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                    "url": fields.get("warc-target-uri"),
                    "date": fields.get("warc-date"),
                    "stated_digest": fields.get("warc-payload-digest"),
                    "payload": block.partition(b"\r\n\r\n")[2] if is_http else block,
                }
            )
            buffered_bytes += len(block)
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _parse_file(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a WARC record, found {version[:40]!r}"
            )
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not end where it says"
            )
        yield fields, block
