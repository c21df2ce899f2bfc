"""Standard reconciliation reports and custom SQL reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path, PurePosixPath
from typing import Any

from pyspark.sql import DataFrame

from crosstally.feeds import Feed
from crosstally.functions.columns import column, quote_identifier
from crosstally.functions.months import MONTH_COLUMNS
from crosstally.operators import reconciliation, statuses
from crosstally.operators.sifting import without_sure_matches
from crosstally.operators.views import MASTER, FeedView
from crosstally.session import map_concurrently, run_concurrently
from crosstally.sources import paths
from crosstally.sources.reports import Report, ReportWriter
from crosstally.sources.store import Store
from crosstally.workspace import checkpoint

log = logging.getLogger(__name__)

STATUS_COLUMN = "expense_status"
AMOUNT_COLUMN = "amount_cents"


@dataclass(frozen=True)
class Analysis:
    """Builds the standard reports from a settlements view and an invoices view."""

    settlements: FeedView
    invoices: FeedView
    writer: ReportWriter
    status_column: str = STATUS_COLUMN

    @classmethod
    def of_store(
        cls,
        store: Store,
        settlements: Feed,
        invoices: Feed,
        writer: ReportWriter,
        status_column: str = STATUS_COLUMN,
    ) -> Analysis:
        return cls(
            store.view_or_empty(settlements),
            store.view_or_empty(invoices),
            writer,
            status_column,
        )

    def unmatched_settlements(self) -> Report:
        """Report settlements with an actual or unknown expense difference and no invoice in any month, sorted by date."""
        return self._list(
            "unmatched_settlements",
            _checkpoint_gaps(self._to_follow_up(self.settlements), self.invoices),
        )

    def unmatched_invoices(self) -> Report:
        """Report invoices with no settlement of any status in any month, sorted by date."""
        return self._list(
            "unmatched_invoices", _checkpoint_gaps(self.invoices, self.settlements)
        )

    def gap_counts(self) -> Report:
        """Report the number of gaps (unmatched rows) per direction and month.

        Unlike `unmatched_settlements`, this includes settlements with no expense difference.
        """
        counts = reconciliation.count_gaps(
            reconciliation.find_gap_rows(self.settlements, self.invoices)
        )
        return self.writer.write("gap_counts", counts)

    def status_distribution(self, month: int = 3, year: int | None = None) -> Report:
        """Report settlement counts per expense status for one month, with a total."""
        return report_statuses(
            self.settlements, self.writer, self.status_column, month, year
        )

    def reconcile(self) -> DataFrame:
        """Write both unmatched reports and the gap counts, computing the gaps once per direction.

        Returns the gap count ``n`` per direction and month, and ``n_listed``, the number in the unmatched reports.
        """
        spark = self.settlements.rows.sparkSession
        with without_sure_matches(self.settlements, self.invoices) as views:
            settlement_gaps, invoice_gaps = run_concurrently(
                spark,
                partial(_checkpoint_gaps, *views),
                partial(_checkpoint_gaps, *reversed(views)),
            )
        uncleared_gaps = self._to_follow_up(settlement_gaps)
        counts = reconciliation.count_gaps(
            reconciliation.union_gaps(settlement_gaps, invoice_gaps)
        )
        run_concurrently(
            spark,
            partial(self._list, "unmatched_settlements", uncleared_gaps),
            partial(self._list, "unmatched_invoices", invoice_gaps),
            partial(self.writer.write, "gap_counts", counts),
        )
        listed_counts = reconciliation.count_gaps(
            reconciliation.union_gaps(uncleared_gaps, invoice_gaps)
        ).withColumnRenamed("n", "n_listed")
        return counts.join(listed_counts, ["gap", *MONTH_COLUMNS], "left").fillna(
            {"n_listed": 0}
        )

    def _list(self, name: str, gaps: FeedView) -> Report:
        return self.writer.write(name, reconciliation.sort_by_date(gaps))

    def _to_follow_up(self, settlements: FeedView) -> FeedView:
        if self.status_column not in settlements.rows.columns:
            log.warning(
                "The settlements have no column %r, so none is cleared by its status",
                self.status_column,
            )
            return settlements
        is_uncleared = reconciliation.is_uncleared(column(self.status_column))
        return replace(settlements, rows=settlements.rows.filter(is_uncleared))


def _checkpoint_gaps(view: FeedView, other: FeedView) -> FeedView:
    """Checkpoint the unmatched rows, because sorting reads its input twice and would repeat the expensive join."""
    return replace(
        view, rows=checkpoint(reconciliation.find_unmatched(view, other).rows)
    )


def report_statuses(
    settlements: FeedView,
    writer: ReportWriter,
    status_column: str = STATUS_COLUMN,
    month: int = 3,
    year: int | None = None,
) -> Report:
    """Write the `Analysis.status_distribution` report without requiring an invoices view."""
    return writer.write(
        "status_distribution",
        statuses.count_by_status(settlements.rows, status_column, month, year),
    )


def export_master(store: Store, feed: Feed, writer: ReportWriter) -> Report | None:
    """Export the full master as a report named after the feed. Undeclared workbook columns keep their cell text."""
    view = store.stored_view(feed)
    if view is None:
        return None
    master_df = (
        view.rows if view.layer == MASTER else FeedView.master_of(feed, view.rows).rows
    )
    if writer.file_format == "csv":
        master_df = master_df.withColumn(feed.date, column(feed.date).cast("string"))
    return writer.write(feed.name, master_df, flat=True)


def ledger_parameters(
    settlements: Feed,
    invoices: Feed,
    status_column: str = STATUS_COLUMN,
    amount_column: str = AMOUNT_COLUMN,
) -> dict[str, Any]:
    """Build the parameters that make SQL portable across stores: ``IDENTIFIER(:name)`` values and a default ``month``.

    ``settlements`` and ``invoices`` are the view names, each with a ``_key`` and a ``_date`` parameter. ``status`` and
    ``amount`` are column names. ``_key`` is omitted for a feed with a composite key.
    """
    identifiers = {"status": status_column, "amount": amount_column}
    for side, feed in (("settlements", settlements), ("invoices", invoices)):
        identifiers |= {side: feed.name, f"{side}_date": feed.date}
        if len(feed.keys) == 1:
            identifiers[f"{side}_key"] = feed.keys[0]
    return {"month": 3} | {
        parameter: quote_identifier(name) for parameter, name in identifiers.items()
    }


def run_sql(
    store: Store,
    feeds: Sequence[Feed],
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register a view for each feed and run one Spark SQL statement. Feeds with no data get an empty view.

    ``parameters`` are bound to ``:name`` markers. If feeds named settlements and invoices are both present,
    their `ledger_parameters` are used as defaults.
    """

    def register_view(feed: Feed) -> None:
        view = store.view_or_empty(feed)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "View %s has %d rows (%s)", feed.name, view.rows.count(), view.layer
            )

    map_concurrently(store.spark, register_view, feeds)
    ledgers = [
        feed
        for name in ("settlements", "invoices")
        for feed in feeds
        if feed.name == name
    ]
    defaults = ledger_parameters(*ledgers) if len(ledgers) == 2 else {}
    return store.spark.sql(sql, args=defaults | dict(parameters or {}))


def run_sql_file(
    store: Store,
    feeds: Sequence[Feed],
    path: str,
    writer: ReportWriter,
    parameters: Mapping[str, Any] | None = None,
) -> Report:
    """Run the statement in a UTF-8 file and write its result as a report named after the file."""
    result = run_sql(store, feeds, paths.read_text(store.spark, path), parameters)
    return writer.write(PurePosixPath(path).stem, result)


def saved_sql_path(name: str) -> str:
    """Return the path of a bundled SQL file. These files are templates to copy and customize."""
    return f"file:{Path(__file__).with_name('saved_sql') / name}.sql"
