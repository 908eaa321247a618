"""Tests that each query with a reference SQL implementation returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from corpledger.plans.catalog import discover_queries, build_duckdb_sql, list_sql_names
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import assert_matches_sql, data_dir

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(list_sql_names()))


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    input_dirs = {
        "sample": data_dir("sf0.01"),
        "odd": EdgeCaseTableGenerator(seed=1).write(tmp_path_factory.mktemp("odd")),
    }

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, input_dirs[tables]),
            build_duckdb_sql(name),
            input_dirs[tables],
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, request, name, tables):
    comparisons[request.node.nodeid].result()
