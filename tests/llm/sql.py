"""Compare a corpus report with its DuckDB reference query."""

from pathlib import Path

import duckdb
import pyarrow as pa

from corpledger.llm.queries import get_duckdb_sql
from tests.support import collect_sorted_rows


def assert_matches_sql(report_df, query_name, input_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            if (path := Path(input_dir, f"{table}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table)
        expected = pa.table(connection.sql(get_duckdb_sql(query_name)))
    assert report_df.columns == expected.column_names
    assert collect_sorted_rows(report_df) == collect_sorted_rows(expected)
