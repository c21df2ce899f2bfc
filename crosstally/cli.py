"""The command line: ``python -m crosstally --config deployment.json COMMAND``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from crosstally.deployment import Deployment
from crosstally.operators.file_audit import skipped_files
from crosstally.plans.analysis import (
    Analysis,
    export_master,
    ledger_parameters,
    run_sql,
    run_sql_file,
)
from crosstally.plans.ingest_files import (
    FaultyWorkbookError,
    ingest_files,
    ingest_folder,
)
from crosstally.plans.ingest_rows import rebuild_masters
from crosstally.plans.inspection import audit_store, count_store
from crosstally.session import build_session
from crosstally.sources import paths
from crosstally.sources.store import Store
from crosstally.streaming.drop_folder import watch_folder

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 200

# Exit code for a run that completed but skipped invalid files.
_EXIT_FAULTY_FILES = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crosstally").setLevel(logging.INFO)
    spark = build_session()
    deployment = Deployment.from_json(paths.read_text(spark, arguments.config))
    try:
        return (
            arguments.command(deployment, Store(spark, deployment.store), arguments)
            or 0
        )
    except FaultyWorkbookError as error:
        log.error("Stopped at %s", error)
        return 1


def _ingest(deployment: Deployment, store: Store, arguments: argparse.Namespace) -> int:
    """Ingest new workbooks from the drop folder in name order, or the specified files in the order given."""
    if arguments.files:
        result = ingest_files(
            store,
            deployment.feeds,
            arguments.files,
            stop_at_fault=arguments.stop_at_fault,
        )
    else:
        result = ingest_folder(
            store,
            deployment.feeds,
            deployment.drop_folder,
            stop_at_fault=arguments.stop_at_fault,
        )
    return _EXIT_FAULTY_FILES if result.any_faulty else 0


def _watch(deployment: Deployment, store: Store, arguments: argparse.Namespace) -> int:
    """Stream new workbooks from the drop folder in batches; the most recently modified file takes precedence."""
    batch_results = watch_folder(store, deployment.feeds, deployment.drop_folder)
    return (
        _EXIT_FAULTY_FILES if any(result.any_faulty for result in batch_results) else 0
    )


def _rebuild(
    deployment: Deployment, store: Store, arguments: argparse.Namespace
) -> None:
    """Rebuild every master table from its full history."""
    rebuild_masters(store, deployment.feeds)


def _report(
    deployment: Deployment, store: Store, arguments: argparse.Namespace
) -> None:
    """Write one standard report; 'reconcile' writes both ledgers' unmatched records and their counts."""
    analysis = Analysis.of_store(
        store, *deployment.ledgers, deployment.report_writer(), deployment.status_column
    )
    if arguments.name == "status_distribution":
        analysis.status_distribution(arguments.month, arguments.year)
    else:
        getattr(analysis, arguments.name)()


def _sql(deployment: Deployment, store: Store, arguments: argparse.Namespace) -> None:
    """Write the result of a SQL file as a report, or preview the result of an inline statement."""
    parameters = dict(pair.split("=", 1) for pair in arguments.param)
    with suppress(LookupError):
        default_parameters = ledger_parameters(
            *deployment.ledgers, deployment.status_column, deployment.amount_column
        )
        parameters = default_parameters | parameters
    if arguments.file:
        run_sql_file(
            store,
            deployment.feeds,
            arguments.file,
            deployment.report_writer(),
            parameters,
        )
    else:
        run_sql(store, deployment.feeds, arguments.statement, parameters).show(
            _PREVIEW_ROWS, truncate=60
        )


def _status(
    deployment: Deployment, store: Store, arguments: argparse.Namespace
) -> None:
    """Show row counts per month for the history and master tables."""
    _print_rows(count_store(store, deployment.feeds).orderBy("feed", "layer", "period"))


def _skipped(
    deployment: Deployment, store: Store, arguments: argparse.Namespace
) -> None:
    """Show every skipped file in the ingest log and the reason it was skipped."""
    skipped_df = skipped_files(store.ingest_log.read()).select(
        "run_time", "file_path", "feed", "reason", "fault"
    )
    _print_rows(skipped_df.orderBy("run_time", "file_path"))


def _export(
    deployment: Deployment, store: Store, arguments: argparse.Namespace
) -> None:
    """Export each feed's full master table as a report."""
    writer = deployment.report_writer()
    for feed in deployment.feeds:
        export_master(store, feed, writer)


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _audit(deployment: Deployment, store: Store, arguments: argparse.Namespace) -> int:
    """Check the history and master table invariants, and fail if any is violated."""
    inconsistent_months = (
        audit_store(store, deployment.feeds)
        .filter("NOT sound")
        .orderBy("feed", "period")
        .collect()
    )
    for month in inconsistent_months:
        log.error("Inconsistent: %s", month.asDict())
    return int(bool(inconsistent_months))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crosstally", description="Consolidate extracts and reconcile two ledgers."
    )
    parser.add_argument(
        "--config", required=True, help="JSON file with the folders and feeds"
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (
        _ingest,
        _watch,
        _rebuild,
        _report,
        _export,
        _sql,
        _status,
        _skipped,
        _audit,
    ):
        commands[command] = subparsers.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        commands[command].set_defaults(command=command)

    commands[_ingest].add_argument("files", nargs="*")
    commands[_ingest].add_argument(
        "--stop-at-fault", action="store_true", help="end at the first faulty workbook"
    )
    reports = [
        "reconcile",
        "unmatched_settlements",
        "unmatched_invoices",
        "gap_counts",
        "status_distribution",
    ]
    commands[_report].add_argument("name", choices=reports)
    commands[_report].add_argument(
        "--month", type=int, default=3, help="month of the status distribution"
    )
    commands[_report].add_argument(
        "--year", type=int, help="its year; all years by default"
    )
    source_group = commands[_sql].add_mutually_exclusive_group(required=True)
    source_group.add_argument("--file", help="UTF-8 file with one Spark SQL statement")
    source_group.add_argument("--statement")
    commands[_sql].add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE", help="fills :NAME"
    )
    return parser
