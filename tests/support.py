"""Test data builders and result comparison helpers.

All companies, people, credential labels and malformed strings in the tests are synthetic.
"""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpledger.sources.schemas import RAW_TABLE_SCHEMAS

START = datetime(2026, 4, 1, tzinfo=UTC)


def data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds=0.0, **kwargs):
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(seconds=seconds, **kwargs)


def profile(status="active", **overrides):
    """Return a valid profile as a JSON string, with optional field overrides."""
    document = {
        "company_number": "00000001",
        "company_name": "ACME LTD",
        "company_status": status,
    }
    return json.dumps({**document, **overrides})


def _default_row(name, n):
    person = {"record_id": n, "company_number": "00000001", "fetched_at": at(n)}
    return {
        "key_lines": {"run_id": "run", "line_no": n},
        "responses": {
            "response_id": n,
            "run_id": "run",
            "request_id": f"request-{n}",
            "attempt": 1,
            "credential_id": "label",
            "company_number": "00000001",
            "sent_at": at(n),
            "http_status": 200,
        },
        "profile_snapshots": {
            "snapshot_id": n,
            "company_number": "00000001",
            "fetched_at": at(n),
            "http_status": 200,
            "payload": profile(),
        },
        "change_feed": {
            "delivery_id": n,
            "shard": "a",
            "timepoint": n,
            "published_at": at(n),
            "received_at": at(n),
            "event_type": "changed",
            "company_number": "00000001",
            "payload": profile(),
        },
        "officers": {**person, "appointment_id": n, "officer_role": "director"},
        "controllers": {**person, "control_id": n, "controller_kind": "individual"},
        "match_labels": {"label_id": n, "labelled_at": at(n)},
        "identity_labels": {"label_id": n, "labelled_at": at(n)},
    }[name]


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_raw_table(name, rows, first=1):
    """Build a raw Arrow table, using defaults for omitted columns. IDs start at ``first``."""
    full_rows = [{**_default_row(name, n), **row} for n, row in enumerate(rows, first)]
    if name == "responses":
        full_rows = [{"received_at": row["sent_at"], **row} for row in full_rows]
    return make_arrow_table(RAW_TABLE_SCHEMAS[name], full_rows)


def raw(spark, name, *rows, first=1):
    return spark.createDataFrame(make_raw_table(name, rows, first))


def make_df(spark, schema, *rows):
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table(schema, (dict(zip(names, row)) for row in rows))
    )


def write_raw_tables(folder, **tables):
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in RAW_TABLE_SCHEMAS:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(table, *columns):
    """Collect the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = table.select(list(columns)) if columns else table
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    def sort_key(value):
        return (
            value is not None,
            round(value, 7) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def collect_column_values(table, key, column):
    """Collect the values of ``column``, ordered by ``key``."""
    return [value for _, value in collect_sorted_rows(table, key, column)]


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(result, sql, folder):
    expected = run_sql(sql, folder)
    assert result.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
