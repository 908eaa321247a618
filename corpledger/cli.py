"""Command-line interface. Exit codes: 0 for success, 1 for a failed check, 2 for a usage error."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from corpledger.jobs.ingestion import ingest, ingest_pending
from corpledger.operators.data_tests import DataTestError, require_passed
from corpledger.plans.catalog import discover_queries
from corpledger.plans.inputs import AS_OF
from corpledger.plans.quality.queries import data_tests
from corpledger.policy import FetchPolicy
from corpledger.session import get_spark
from corpledger.sources.key_files import read_key_lines
from corpledger.sources.raw import read_stream
from corpledger.sources.response_log import ResponseLog
from corpledger.sources.schemas import RAW_TABLE_SCHEMAS, RESPONSES_SCHEMA
from corpledger.storage.files import Location
from corpledger.storage.snapshot_table import SnapshotTable
from corpledger.storage.tables import publish
from corpledger.streaming import compliance, feed, requests

logger = logging.getLogger("corpledger")

# Maps each streaming job name to its factory and raw source tables.
STREAMS = {
    "ingest_snapshots": (feed.ingest_snapshots, ["change_feed"]),
    "current_profiles": (feed.current_profiles, ["change_feed"]),
    "status_alerts": (feed.status_alerts, ["change_feed"]),
    "hourly_volume": (feed.hourly_volume, ["change_feed"]),
    "silence_alerts": (feed.silence_alerts, ["change_feed"]),
    "change_to_fetch": (feed.change_to_fetch, ["change_feed", "responses"]),
    "run_progress": (requests.run_progress, ["responses"]),
    "quota_usage": (requests.quota_usage, ["responses"]),
    "live_compliance": (compliance.live_compliance, ["officers", "controllers"]),
    "live_exposure": (compliance.live_exposure, ["controllers"]),
}


class UsageError(Exception):
    """Raised for invalid arguments, before anything is written."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.policy = _build_fetch_policy(args)
        return args.command(args)
    except UsageError as error:
        parser.error(str(error))
    except DataTestError as error:
        logger.error("%s", error)
        return 1


def _cmd_ingest(args: argparse.Namespace) -> int:
    if args.pending and args.run_id is not None:
        raise UsageError(
            "--pending takes the runs from the files' names, not from --run-id"
        )
    spark = _create_session_for_inputs(args.keys, args.request_log)
    common_args = (
        spark.read.schema(RESPONSES_SCHEMA).parquet(args.request_log),
        SnapshotTable(spark, args.table, args.table_name),
        args.output_dir or f"{args.table.rstrip('/')}_ingestion",
        args.policy,
    )
    if args.pending:
        report = ingest_pending(args.keys, *common_args)
    else:
        report = ingest(read_key_lines(spark, args.keys, args.run_id), *common_args)
    return int(report is not None and report.failed_runs > 0)


def _cmd_compact(args: argparse.Namespace) -> int:
    SnapshotTable(_create_session_for_inputs(args.table), args.table).compact()
    return 0


def _cmd_land(args: argparse.Namespace) -> int:
    ResponseLog(_create_session_for_inputs(args.files), args.log_dir).land(args.files)
    return 0


def _cmd_test(args: argparse.Namespace) -> int:
    summary = data_tests(
        _create_session_for_inputs(args.data_dir), args.data_dir, args.output_dir
    )
    summary = publish(summary, f"{args.output_dir}/result")
    summary.orderBy("test_name").show(truncate=False)
    require_passed(summary)
    return 0


def _cmd_run(args: argparse.Namespace) -> int:
    query = discover_queries().get(args.query)
    if query is None:
        raise UsageError(
            f"there is no query {args.query}; the command 'list' shows them all"
        )
    df = query(
        _create_session_for_inputs(args.data_dir),
        args.data_dir,
        **_get_supported_options(query, args),
    )
    if args.output_dir is not None:
        df = publish(df, f"{args.output_dir}/result")
    df.show()
    return 0


def _cmd_stream(args: argparse.Namespace) -> int:
    make_job, tables = STREAMS[args.job]
    input_dirs = {name: f"{args.inbox}/{name}" for name in tables}
    spark = _create_session_for_inputs(*input_dirs.values())
    sources = [
        read_stream(spark, input_dirs[t], RAW_TABLE_SCHEMAS[t], args.batch_bytes)
        for t in tables
    ]
    args.table = args.table and SnapshotTable(spark, args.table)
    make_job(*sources, **_get_supported_options(make_job, args)).start(
        args.every
    ).awaitTermination()
    return 0


def _cmd_list(_: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_fetch_policy(args: argparse.Namespace) -> FetchPolicy:
    try:
        policy = FetchPolicy.from_env()
        if args.max_attempts is None:
            return policy
        return replace(policy, max_attempts=args.max_attempts)
    except ValueError as error:
        raise UsageError(f"invalid setting: {error}") from error


def _create_session_for_inputs(*paths: str) -> SparkSession:
    spark = get_spark()
    for path in paths:
        if not Location(spark, path).exists():
            raise UsageError(f"{path} does not exist")
    return spark


def _get_supported_options(
    function: Callable[..., Any], args: argparse.Namespace
) -> dict[str, Any]:
    """Return the common options that ``function`` accepts."""
    accepted = inspect.signature(function).parameters
    names = ("output_dir", "as_of", "policy", "table")
    return {name: getattr(args, name) for name in names if name in accepted}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="corpledger", description=__doc__)
    parser.set_defaults(max_attempts=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., int], summary: str
    ) -> Callable[..., Any]:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    as_of = {
        "type": date.fromisoformat,
        "default": AS_OF,
        "help": "reporting date (%(default)s)",
    }
    data_dir = {"help": "folder with the raw tables as <name>.parquet"}

    add_arg = add_command(
        "ingest", _cmd_ingest, "store the profiles of listed keys; fail if any run does"
    )
    add_arg("keys", help="a key file, or a folder of them")
    add_arg("request_log", help="the landed request log, as Parquet")
    add_arg("table", help="folder of the snapshot table; created if absent")
    add_arg("--run-id", help="the run the keys belong to (the file's name)")
    add_arg(
        "--pending", action="store_true", help="skip the runs that were ingested before"
    )
    add_arg(
        "--table-name", help="namespace.table to offer the table under in the catalog"
    )
    add_arg(
        "--output-dir", help="folder for the ledger and quarantine (<table>_ingestion)"
    )
    add_arg("--max-attempts", type=int, help="attempts that count per request (5)")

    add_arg = add_command(
        "compact", _cmd_compact, "sort a snapshot table by company for cheap lookups"
    )
    add_arg("table", help="folder of the snapshot table")

    add_arg = add_command(
        "land", _cmd_land, "load JSON Lines files into the request log"
    )
    add_arg("files", help="a JSON Lines file, or a folder of them")
    add_arg("log_dir", help="folder of the tables 'attempts' and 'quarantine'")

    add_arg = add_command(
        "test", _cmd_test, "test the raw tables; fail if any test fails"
    )
    add_arg("data_dir", **data_dir)
    add_arg("output_dir", help="folder for the result and the failing rows")

    add_arg = add_command("run", _cmd_run, "run one of the ready-made queries")
    add_arg("query", help="its name")
    add_arg("data_dir", **data_dir)
    add_arg(
        "--output-dir", help="folder for the result and whatever else the query writes"
    )
    add_arg("--as-of", **as_of)

    add_arg = add_command(
        "stream", _cmd_stream, "keep a table current from files as they land"
    )
    add_arg("job", choices=STREAMS, metavar="job", help="one of %(choices)s")
    add_arg("inbox", help="folder with a subfolder of Parquet files for each raw table")
    add_arg("output_dir", help="folder for the job's tables and saved progress")
    add_arg(
        "--every", help="interval such as '1 minute'; without it, catch up and stop"
    )
    add_arg(
        "--batch-bytes", type=int, help="input per micro-batch (all that has arrived)"
    )
    add_arg(
        "--table", help="snapshot table for ingest_snapshots (<output_dir>/snapshots)"
    )
    add_arg("--as-of", **as_of)

    add_command("list", _cmd_list, "list the ready-made queries")
    return parser
