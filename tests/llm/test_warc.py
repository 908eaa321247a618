"""Test the file format, round trip and report of deduplicated WARC archives."""

import gzip
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from corpledger.llm import queries
from corpledger.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpora import documents, sample, write_tables
from tests.llm.sql import assert_matches_sql
from tests.support import sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics a boundary between two WARC records.
HTML_WITH_WARC_HEADERS = "<p>é\0</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4


def test_report_matches_reference_sql(spark, tmp_path):
    payloads = ["é" * 50, "x" * 99, HTML_WITH_WARC_HEADERS, None, ""]
    rows = [(5000 - n, f"http://example.com/{n}", payloads[n % 5]) for n in range(200)]
    input_dir = write_tables(
        tmp_path, pages=(PAGES_SCHEMA, rows + sample("pages", "page_id", "url", "html"))
    )
    assert_matches_sql(
        queries.warc_revisits(spark, input_dir), "warc_revisits", input_dir
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (None, "http://a", HTML_WITH_WARC_HEADERS),
        (4, "http://b", HTML_WITH_WARC_HEADERS),
        (4, "http://b", HTML_WITH_WARC_HEADERS),
        (4, "http://c", HTML_WITH_WARC_HEADERS),
        (5, "http://é\r\nWARC-Type: x", None),
        (6, None, "long " * 3_500_000),
    ]
    archive_dir = write_archives(
        documents(spark, rows, PAGES_SCHEMA), str(tmp_path), records_per_file=2
    )
    records = resolve_revisits(read_archives(spark, archive_dir)).toArrow()
    assert collect_sorted_rows(
        records, "page_id", "url", "record_type", "refers_to"
    ) == [
        (None, "http://a", "revisit", 4),
        (4, "http://b", "response", None),
        (4, "http://b", "response", None),
        (4, "http://c", "revisit", 4),
        (5, "http://%C3%A9%0D%0AWARC-Type:%20x", "response", None),
        (6, "about:blank", "response", None),
    ]
    expected_payloads = sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert collect_sorted_rows(records, "page_id", "payload") == expected_payloads


def test_archives_are_standard_gzip_and_deduplicate_payloads(spark, tmp_path):
    pages = documents(
        spark, [(1, "http://a", "z" * 100), (2, "http://b", "z" * 100)], PAGES_SCHEMA
    )
    archive_dir = write_archives(
        pages, str(tmp_path), captured_at=datetime(2026, 7, 1, tzinfo=UTC)
    )
    text = "".join(
        gzip.decompress(f.read_bytes()).decode()
        for f in Path(archive_dir).glob("*.warc.gz")
    )
    response, revisit = sorted(text.split("WARC/1.1\r\n")[1:])
    original_id = re.search("WARC-Record-ID: (<urn:uuid:.*>)", response)[1]
    assert response.startswith("WARC-Type: response") and response.endswith(
        "z" * 100 + "\r\n\r\n"
    )
    assert (
        f"WARC-Refers-To: {original_id}\r\nWARC-Refers-To-Target-URI: http://a\r\n"
        in revisit
    )
    assert "WARC-Date: 2026-07-01T00:00:00Z" in revisit and "zz" not in revisit


def test_truncated_record_raises_error(spark, tmp_path):
    # Synthetic record whose body is shorter than its declared Content-Length.
    truncated_record = (
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort"
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(truncated_record))
    with pytest.raises(PythonException, match="does not end where it says"):
        read_archives(spark, str(tmp_path)).collect()
