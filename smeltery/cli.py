"""Command-line interface. Run with ``python -m smeltery <command>`` or through spark-submit."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from smeltery.access.documents import audit_under_document
from smeltery.functions.times import midnight
from smeltery.operators.quality import QualityGateError
from smeltery.plans import marts, orders, refresh, sheets, users
from smeltery.plans.model_tests import check_stored_models, load_standard_test_config
from smeltery.plans.runs import Run, new_run_id
from smeltery.plans.sql_scripts import ScriptRunner
from smeltery.queries import all_queries
from smeltery.session import build_session
from smeltery.sources.inputs import read_input
from smeltery.streaming.jobs import LIVE_TABLES, STREAMING_JOBS, start_streaming_job
from smeltery.tables.declared import (
    ACCESS_OUTCOMES,
    BRONZE_ORDERS,
    BRONZE_SHEETS,
    BRONZE_USERS,
)
from smeltery.tables.lake import Lake
from smeltery.tables.plain import LAYERS, Table
from smeltery.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

# Exit code for a run that executed correctly but failed its data quality checks.
EXIT_CHECKS_FAILED = 3

Action = Callable[[Namespace], int | None]

_FOLDER_JOBS = {
    "workbooks": (
        sheets.run_gated_job,
        "reload workbooks, clean, gate, publish sales KPIs",
    ),
    "workbooks-direct": (
        sheets.run_direct_job,
        "reload workbooks, publish KPIs of the raw rows",
    ),
    "users": (users.run_users_job, "load API pages, clean, gate, summarise per city"),
    "users-all-loads": (
        partial(users.run_users_job, deduplicate=False),
        "the users job without deduplication",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", stream=sys.stderr
    )
    logging.getLogger("smeltery").setLevel(logging.INFO)
    try:
        return args.action(args) or 0
    except QualityGateError as error:
        log.error("%s", error)
        return EXIT_CHECKS_FAILED


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="smeltery", description="Bronze, silver and gold jobs."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    source, lake, run, folder, table = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument("--input", default=".", help="folder of <name>.parquet inputs")
    lake.add_argument("--lake", required=True, help="root folder of the layers")
    lake.add_argument(
        "--prefix", default="", help="goes before the layers' database names"
    )
    run.add_argument("--run-id", help="resume this run instead of starting a new one")
    run.add_argument("--stop-after", metavar="STEP", help="bronze, silver or gate")
    run.add_argument(
        "--retry-delay", type=float, default=60, help="seconds before a retry"
    )
    folder.add_argument(
        "--folder", help="read the .xlsx or .json files in here instead of --input"
    )
    table.add_argument("table", help="a versioned bronze table, such as orders")

    def add_command(
        name: str, action: Action, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "orders",
        _run_orders_job,
        "load batches, clean, gate, publish revenue KPIs",
        source,
        lake,
        run,
    )
    for name, (job, summary) in _FOLDER_JOBS.items():
        add_command(
            name, partial(_run_folder_job, job), summary, source, lake, run, folder
        )
    add_command(
        "refresh",
        _run_refresh,
        "run the orders, workbooks and users jobs",
        source,
        lake,
        run,
    )

    add_command(
        "order-models",
        _build_order_models,
        "rebuild silver and gold orders from bronze",
        lake,
    )
    add_command(
        "sheet-models",
        _build_sheet_models,
        "rebuild the spreadsheet models from bronze",
        lake,
    )
    add_command(
        "build-user-models", _build_user_models, "build the detailed user models", lake
    )
    add_command(
        "test-user-models", _test_user_models, "run the user model's column tests", lake
    )
    tests_parser = add_command(
        "test-models", _test_models, "run declared tests on stored tables", lake
    )
    tests_parser.add_argument(
        "--tests", help="YAML document of tests; by default the standard ones"
    )
    audit_parser = add_command(
        "audit",
        _run_access_audit,
        "judge the logged requests by a rules document",
        source,
        lake,
    )
    audit_parser.add_argument("rules", help="location of the JSON rules document")
    mart_parser = add_command(
        "mart",
        _publish_mart,
        "rebuild a further gold table from the bronze orders",
        lake,
    )
    mart_parser.add_argument("name", choices=marts.MARTS)

    add_command(
        "tables", _list_tables, "list the layers' tables with their row counts", lake
    )
    add_command(
        "obsolete",
        _list_obsolete_folders,
        "list the folders that refreshes and drops left behind",
        lake,
    )
    sql_parser = add_command(
        "sql", _run_sql_script, "run a SQL script against the layers", lake
    )
    sql_parser.add_argument("script", help="file to run, or - for standard input")

    rollback_parser = add_command(
        "rollback", _rollback, "make an old snapshot the newest", table, lake
    )
    rollback_parser.add_argument("snapshot_id", type=int)
    expire_parser = add_command(
        "expire", _expire_snapshots, "fold the history before a UTC day", table, lake
    )
    expire_parser.add_argument("day", type=midnight, help="yyyy-MM-dd")

    stream_parser = add_command(
        "stream",
        _run_streaming_job,
        "follow an input as its files land",
        source,
        lake,
        folder,
    )
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="most files to take in one increment"
    )

    query_parser = add_command(
        "query", _run_query, "run a ready-made query in scratch space", source
    )
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    add_command("queries", _list_queries, "list the ready-made queries")
    return parser


def _spark(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _lake(args: Namespace) -> Lake:
    return Lake(_spark(args), args.lake, args.prefix)


def _get_versioned_table(args: Namespace) -> VersionedTable:
    return VersionedTable(_lake(args), Table("bronze", args.table))


def _create_run(args: Namespace) -> Run:
    run = Run(args.run_id or new_run_id(), args.stop_after, args.retry_delay)
    log.info("run id: %s", run.id)
    return run


def _show(df: DataFrame, args: Namespace) -> None:
    if df.columns:
        df.show(args.show, truncate=False)


def _run_orders_job(args: Namespace) -> None:
    _show(orders.run_orders_job(_lake(args), args.input, _create_run(args)), args)


def _run_folder_job(job: Callable[..., DataFrame], args: Namespace) -> None:
    _show(job(_lake(args), args.input, _create_run(args), args.folder), args)


def _run_refresh(args: Namespace) -> int:
    lake = _lake(args)
    outcomes = refresh.refresh_all(lake, args.input, _create_run(args))
    _show(outcomes, args)
    _show(refresh.count_table_rows(lake), args)
    return (
        0
        if outcomes.where(outcomes.outcome == refresh.GATE_FAILED).isEmpty()
        else EXIT_CHECKS_FAILED
    )


def _build_order_models(args: Namespace) -> None:
    _show(orders.rebuild_from_bronze(_lake(args)), args)


def _build_sheet_models(args: Namespace) -> None:
    lake = _lake(args)
    _show(sheets.run_models(lake, lake.read(BRONZE_SHEETS)), args)


def _build_user_models(args: Namespace) -> None:
    lake = _lake(args)
    _show(users.build_models(lake, lake.read(BRONZE_USERS)), args)


def _test_user_models(args: Namespace) -> int:
    report = users.run_model_tests(_lake(args))
    _show(report, args)
    return 0 if report.where(~report.passed).isEmpty() else EXIT_CHECKS_FAILED


def _test_models(args: Namespace) -> int:
    test_config = (
        Path(args.tests).read_text("utf-8")
        if args.tests
        else load_standard_test_config()
    )
    report = check_stored_models(_lake(args), test_config)
    _show(report, args)
    return 0 if report.where(report.outcome != "pass").isEmpty() else EXIT_CHECKS_FAILED


def _run_access_audit(args: Namespace) -> None:
    requests = read_input(_spark(args), args.input, "access_requests")
    outcomes = audit_under_document(requests, args.rules)
    _show(
        _lake(args).replace(ACCESS_OUTCOMES, outcomes).groupBy("outcome").count(), args
    )


def _list_obsolete_folders(args: Namespace) -> None:
    lake = _lake(args)
    for layer in LAYERS:
        for name in lake.files.names(lake.location(layer)):
            for folder in lake.obsolete_folders(Table(layer, name)):
                print(folder)


def _publish_mart(args: Namespace) -> None:
    lake = _lake(args)
    _show(marts.publish_mart(lake, args.name, lake.read(BRONZE_ORDERS)), args)


def _list_tables(args: Namespace) -> None:
    _show(refresh.count_table_rows(_lake(args)), args)


def _run_sql_script(args: Namespace) -> None:
    script = (
        sys.stdin.read() if args.script == "-" else Path(args.script).read_text("utf-8")
    )
    for result in ScriptRunner(_lake(args), LIVE_TABLES).run(script):
        _show(result, args)


def _rollback(args: Namespace) -> None:
    table = _get_versioned_table(args)
    table.rollback(args.snapshot_id)
    _show(table.snapshots(), args)


def _expire_snapshots(args: Namespace) -> None:
    table = _get_versioned_table(args)
    table.expire_snapshots(args.day)
    for folder in table.batches.obsolete_folders():
        print(f"no longer needed: {folder}")


def _run_streaming_job(args: Namespace) -> None:
    options = args.every, args.max_files, args.folder
    start_streaming_job(_lake(args), args.input, args.job, *options).awaitTermination()


def _run_query(args: Namespace) -> None:
    result = all_queries()[args.name](_spark(args), args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def _list_queries(_: Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name:30}{query.__doc__.splitlines()[0]}")
