"""Storage layout of a deployment.

::

    <root>/<feed>/history/year=YYYY/month=MM/    one row per key and month
    <root>/<feed>/master/year=YYYY/month=MM/     one row per key
    <root>/<feed>/columns/                       workbook headers and their observed cell types
    <root>/<feed>/journal/                       every valid row loaded, if journaling is enabled
    <root>/<feed>/withdrawn/                     withdrawn files
    <root>/<feed>/quarantine/<run time>/         rejected rows
    <root>/<feed>/changes/<run time>/            master rows changed by a load
    <root>/raw/feed=<feed>/                      exact copies of ingested workbooks
    <root>/ingest_log/                           ingestion status of each file
    <root>/checkpoints/                          streaming checkpoints
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.months import with_month
from crosstally.operators.sheet_tables import with_cell_types
from crosstally.operators.views import HISTORY, FeedView
from crosstally.sources import paths
from crosstally.sources.archive import RawArchive
from crosstally.sources.column_register import ColumnRegistry
from crosstally.sources.ingest_log import IngestLog
from crosstally.sources.journal import Journal
from crosstally.sources.month_table import MonthPartitionedTable

log = logging.getLogger(__name__)

ARCHIVE_FOLDER = "raw"
LOG_FOLDER = "ingest_log"
CHECKPOINT_FOLDER = "checkpoints"


@dataclass(frozen=True)
class Store:
    """History tables, master tables and the raw archive under one root, on any file system Spark can write to.

    With ``keep_journal``, a feed that has no history yet gets a `Journal`, which all subsequent loads append to. This
    roughly doubles the feed's storage and allows extracts to be withdrawn.
    """

    spark: SparkSession
    root: str
    compression: str = "snappy"
    keep_journal: bool = False

    def folder(self, *parts: str) -> str:
        return paths.join(self.root, *parts)

    def feed_folder(self, feed: Feed, *parts: str) -> str:
        if feed.name in (ARCHIVE_FOLDER, LOG_FOLDER, CHECKPOINT_FOLDER):
            raise ValueError(
                f"{feed.name!r} cannot name a feed: the store uses that folder itself"
            )
        return self.folder(feed.name, *parts)

    def history(self, feed: Feed) -> MonthPartitionedTable:
        return MonthPartitionedTable(
            self.spark, self.feed_folder(feed, "history"), feed.keys, self.compression
        )

    def master(self, feed: Feed) -> MonthPartitionedTable:
        return MonthPartitionedTable(
            self.spark, self.feed_folder(feed, "master"), feed.keys, self.compression
        )

    def sheet_columns(self, feed: Feed) -> ColumnRegistry:
        return ColumnRegistry(self.spark, self.feed_folder(feed, "columns"))

    def journal(self, feed: Feed) -> Journal:
        return Journal(self.spark, self.feed_folder(feed, "journal"))

    def keeps_journal(self, feed: Feed) -> bool:
        """Return whether loads must be journaled. A journal is only useful if it is complete from the first load."""
        return self.journal(feed).exists() or (
            self.keep_journal and not self.history(feed).exists()
        )

    @property
    def archive(self) -> RawArchive:
        return RawArchive(self.spark, self.folder(ARCHIVE_FOLDER))

    @property
    def ingest_log(self) -> IngestLog:
        return IngestLog(self.spark, self.folder(LOG_FOLDER))

    def import_history(self, feed: Feed, df: DataFrame) -> None:
        """Bootstrap a feed's history from externally consolidated rows, which are stored as is."""
        history = self.history(feed)
        if history.months():
            raise FileExistsError(
                f"Feed {feed.name!r} already has a history in {history.path}"
            )
        if self.keeps_journal(feed):
            self.journal(feed).add(with_month(df, feed.date))
        history.replace(with_month(df, feed.date))

    def master_is_current(self, feed: Feed) -> bool:
        """Return whether the master is up to date with the latest history revision."""
        revision = self.master(feed).revision()
        return revision is not None and revision == self.history(feed).revision()

    def view(self, feed: Feed) -> FeedView | None:
        """Return `stored_view` with each undeclared workbook column cast to the type shared by all its cells."""
        view = self.stored_view(feed)
        sheet_columns = self.sheet_columns(feed).read()
        return (
            replace(view, rows=with_cell_types(view.rows, feed, sheet_columns))
            if view and sheet_columns
            else view
        )

    def stored_view(self, feed: Feed) -> FeedView | None:
        """Return the feed's master, falling back to its full history without deduplication, or None if neither exists."""
        history = self.history(feed)
        master = self.master(feed)
        if not master.exists():
            return FeedView(feed, history.read(), HISTORY) if history.exists() else None
        if self.master_is_current(feed) or not history.exists():
            return FeedView(feed, master.read())
        log.warning(
            "The master of %s is behind its history and is derived afresh; rebuild it",
            feed.name,
        )
        return FeedView.master_of(feed, history.read())

    def view_or_empty(self, feed: Feed) -> FeedView:
        """Return `view`, registered for SQL. A feed without data is empty, so every row of the other ledger is a gap."""
        if views := self.bind_views([feed]):
            return views[feed.name]
        column_types = {
            **dict.fromkeys(feed.keys, "string"),
            feed.date: "timestamp_ntz",
            **feed.column_types,
        }
        empty_df = self.spark.range(0).select(
            *(
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in column_types.items()
            )
        )
        return FeedView(feed, with_month(empty_df, feed.date)).bind()

    def bind_views(self, feeds: Iterable[Feed]) -> dict[str, FeedView]:
        """Register a temp view for each feed that has data. Call again after an ingest, which replaces files."""
        views = {}
        for feed in feeds:
            if view := self.view(feed):
                views[feed.name] = view.bind()
            else:
                self.spark.catalog.dropTempView(feed.name)
                log.warning("Feed %s has no data, so it gets no view", feed.name)
        return views
