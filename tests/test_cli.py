"""Tests for the CLI commands, excluding successful ingestion."""

import pyarrow.parquet as pq
import pytest

from corpledger.cli import main
from corpledger.storage.tables import read_published
from tests.support import at, profile, collect_sorted_rows, write_raw_tables


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "ingest {0}",
        "ingest {0}/absent {0} {0}/table",
        "ingest {0} {0} {0}/table --max-attempts 0",
        "run no_such_query {0} --output-dir {0}/out",
        "stream quota_usage {0} {0}/out",
    ],
)
def test_invalid_arguments_print_usage_and_write_nothing(
    spark, tmp_path, capsys, arguments
):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.format(tmp_path).split())
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "snapshot_counts: The number of stored versions" in capsys.readouterr().out


def test_run_publishes_query_result_for_as_of_date(spark, tmp_path):
    folder = write_raw_tables(
        tmp_path, officers=[{"verification": {"due_on": at().date()}}]
    )
    arguments = (
        f"run verification_roster {folder} --output-dir {folder}/out --as-of 2026-04-03"
    )
    assert main(arguments.split()) == 0
    roster = read_published(spark, f"{folder}/out/result")
    assert collect_sorted_rows(roster, "status", "days_overdue") == [("overdue", 2)]


@pytest.mark.parametrize(
    ("status", "failing"), [("active", []), ("Active", [("status_accepted", 1)])]
)
def test_data_tests_set_exit_code_and_publish_failing_rows(
    spark, tmp_path, status, failing
):
    folder = write_raw_tables(
        tmp_path, profile_snapshots=[{"payload": profile(status)}]
    )
    assert main(["test", folder, f"{folder}/out"]) == len(failing)
    published = read_published(spark, f"{folder}/out/failing_rows")
    assert collect_sorted_rows(published, "test_name", "row_id") == failing
