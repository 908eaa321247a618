"""Tests for batch ingestion through the Python API and the CLI."""

from datetime import date

import pytest

from corpledger.cli import main
from corpledger.operators.batches import clean_keys, get_listed_requests
from corpledger.plans.catalog import build_duckdb_sql
from tests.support import at, data_dir, profile, raw, write_raw_tables

LOG = [
    {"company_number": "good", "request_id": "retried", "http_status": 503},
    {
        "company_number": "good",
        "request_id": "retried",
        "attempt": 2,
        "body": profile(),
    },
    {"company_number": "gone", "http_status": 404},
    {"company_number": "locked", "http_status": 401},
    {"company_number": "spoilt", "body": profile(company_name=None)},
    {"company_number": "unlisted", "body": profile()},
]


def make_key_lines(spark, **keys_by_run):
    rows = [
        {"run_id": run, "line_text": key}
        for run, keys in keys_by_run.items()
        for key in keys
    ]
    return raw(spark, "key_lines", *rows)


@pytest.mark.parametrize(
    ("keys", "options", "exit_code", "message"),
    [
        ("good\ngone\n", [], 0, "1 of 2 keys succeeded"),
        ("gone\nlocked\n", [], 1, "0 of 2 keys succeeded"),
        ("good\n", ["--max-attempts", "1"], 1, "0 of 1 keys succeeded"),
        ("", [], 0, "0 of 0 keys succeeded"),
    ],
)
def test_ingest_command_fails_only_if_every_key_fails(
    spark, tmp_path, caplog, keys, options, exit_code, message
):
    folder = write_raw_tables(tmp_path, responses=LOG)
    (tmp_path / "run.txt").write_text(keys)
    paths = [f"{folder}/{name}" for name in ("run.txt", "responses.parquet", "table")]
    assert main(["ingest", *paths, *options]) == exit_code
    assert message in caplog.text
    assert spark.read.parquet(paths[2]).count() == int(message[0])
