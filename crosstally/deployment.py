"""Deployment configuration, loaded by the CLI from a JSON file."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from crosstally.feeds import Feed
from crosstally.plans.analysis import AMOUNT_COLUMN, STATUS_COLUMN
from crosstally.sources.reports import ReportWriter


@dataclass(frozen=True)
class Deployment:
    """Folders, feeds and report settings.

    Attributes:
        drop_folder: The landing folder for incoming workbooks.
        store: The root path of the history tables, master tables and raw archive.
        reports: The output folder for reports.
        feeds: The source feeds, in the order their patterns are matched against a file name.
        settlements: The name of the feed on the settlements side of the reconciliation.
        invoices: The name of the feed on the invoices side.
        status_column: The expense status column of the settlements feed, always read as a string.
        amount_column: The amount column of both ledgers, used by the bundled SQL queries.
        report_format: ``xlsx``, ``csv`` or ``parquet``.
        period_column: The result column used to split a report into a summary and one section per period.
        gap_column: The fallback result column, used to split a report into one section per gap.
        cut_columns: The columns whose text may be truncated to fit a spreadsheet cell.
    """

    drop_folder: str
    store: str
    reports: str
    feeds: tuple[Feed, ...]
    settlements: str = "settlements"
    invoices: str = "invoices"
    status_column: str = STATUS_COLUMN
    amount_column: str = AMOUNT_COLUMN
    report_format: str = "xlsx"
    period_column: str = "period"
    gap_column: str = "gap"
    cut_columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        names = [feed.name for feed in self.feeds]
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(f"Feed names must differ by more than case: {names}")
        feeds = (
            (
                feed.with_text_column(self.status_column)
                if feed.name == self.settlements
                else feed
            )
            for feed in self.feeds
        )
        object.__setattr__(self, "feeds", tuple(feeds))

    @classmethod
    def from_json(cls, text: str) -> Deployment:
        settings = json.loads(text)
        return cls(
            **{**settings, "feeds": tuple(Feed(**entry) for entry in settings["feeds"])}
        )

    def feed(self, name: str) -> Feed:
        feeds_by_name = {feed.name: feed for feed in self.feeds}
        if name not in feeds_by_name:
            raise LookupError(
                f"There is no feed {name!r}; configured are {list(feeds_by_name)}"
            )
        return feeds_by_name[name]

    @property
    def ledgers(self) -> tuple[Feed, Feed]:
        return self.feed(self.settlements), self.feed(self.invoices)

    def report_writer(self) -> ReportWriter:
        return ReportWriter(
            self.reports,
            self.report_format,
            period_column=self.period_column,
            gap_column=self.gap_column,
            cut_columns=self.cut_columns,
        )
