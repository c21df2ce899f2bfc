"""Month-end close in one call: ingest pending data, then reconcile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crosstally.feeds import Feed
from crosstally.operators.validation import require_columns
from crosstally.plans.analysis import STATUS_COLUMN, Analysis
from crosstally.plans.ingest_files import ingest_folder
from crosstally.plans.ingest_rows import ingest_rows
from crosstally.session import map_concurrently, run_concurrently
from crosstally.sources.reports import Report, ReportWriter
from crosstally.sources.store import Store


def close_month(
    store: Store,
    settlements: tuple[Feed, DataFrame],
    invoices: tuple[Feed, DataFrame],
    load_order: Sequence[str],
    writer: ReportWriter,
    status_column: str = STATUS_COLUMN,
) -> DataFrame:
    """Load each feed's pending rows, then write the three reconciliation reports once both masters are updated.

    Returns the summary from `Analysis.reconcile`. Rerunning with the same rows leaves the store unchanged.
    """
    batches = [settlements, invoices]
    for feed, rows in batches:
        require_columns(rows, feed)
    map_concurrently(
        store.spark, lambda batch: ingest_rows(store, *batch, load_order), batches
    )
    return Analysis.of_store(
        store, settlements[0], invoices[0], writer, status_column
    ).reconcile()


def reconcile_folder(
    store: Store,
    feeds: Sequence[Feed],
    folder: str,
    ledgers: tuple[Feed, Feed],
    writer: ReportWriter,
    status_column: str,
) -> list[Report]:
    """Ingest a landing folder's files for ``ledgers`` (settlements, invoices) and report their unmatched rows.

    Files are routed across all ``feeds``, but those for other feeds stay pending.
    """
    ingest_folder(store, feeds, folder, only=ledgers, run_time=writer.run_time)
    analysis = Analysis.of_store(store, *ledgers, writer, status_column)
    return run_concurrently(
        store.spark, analysis.unmatched_settlements, analysis.unmatched_invoices
    )
