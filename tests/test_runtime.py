"""Tests for the lifecycle of materialized intermediate tables."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

from corpledger.runtime import materialize, run_concurrently, transient_tables


def is_stored(table):
    return Path(urlparse(table.inputFiles()[0]).path).exists()


def test_transient_context_removes_only_tables_materialized_inside_it(spark):
    create_table = partial(materialize, spark.range(3))
    existing_table = create_table()
    with transient_tables(spark):
        scoped_tables = [
            create_table(),
            *run_concurrently(spark, create_table, create_table),
        ]
        assert all(map(is_stored, scoped_tables))
    assert not any(map(is_stored, scoped_tables))
    assert is_stored(existing_table) and is_stored(create_table())
