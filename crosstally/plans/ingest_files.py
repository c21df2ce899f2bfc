"""Workbook ingestion: route, decode and validate all files, load each feed once, then archive.

Input files are never moved or modified. The archive tracks which have been processed, so if a run is
interrupted after storing a file's rows but before archiving it, the file is simply reprocessed.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosstally.feeds import Feed
from crosstally.operators import sheet_tables
from crosstally.operators.file_audit import (
    FAULTY,
    SOUND,
    audit_files,
    audit_totals,
    skipped_files,
)
from crosstally.operators.routing import with_feed
from crosstally.operators.sheet_tables import LINEAGE
from crosstally.plans.ingest_rows import LoadResult, ValidationStats, ingest_rows
from crosstally.session import map_concurrently
from crosstally.sources import paths
from crosstally.sources.archive import BLOB_WRITE_OPTIONS
from crosstally.sources.files import (
    estimate_decode_tasks,
    list_landing,
    list_named,
    repartition_for_decoding,
)
from crosstally.sources.ingest_log import IngestLog
from crosstally.sources.store import Store
from crosstally.sources.workbooks import read_feed_sheets, filter_valid_files
from crosstally.workspace import new_folder, scratch_folder, staged, write_table

log = logging.getLogger(__name__)

_LISTED_ORDER = ("file_seq", "file_path")
_ARRIVAL_ORDER = ("modified_at", "file_path")


class FaultyWorkbookError(ValueError):
    """Raised when ingestion encounters an invalid file and ``stop_at_fault`` is set."""

    def __init__(self, file_path: str, fault: str):
        super().__init__(f"{file_path}: {fault}")
        self.file_path = file_path
        self.fault = fault


@dataclass(frozen=True)
class Ingest:
    """Run summary: file counts by outcome and load results by feed. See the ingest log for per-file details."""

    files: dict[str, int] = field(default_factory=dict)
    loads: dict[str, LoadResult] = field(default_factory=dict)

    @property
    def any_faulty(self) -> bool:
        return FAULTY in self.files


def ingest_folder(
    store: Store,
    feeds: Sequence[Feed],
    folder: str,
    *,
    only: Collection[Feed] | None = None,
    run_time: datetime | None = None,
    stop_at_fault: bool = False,
) -> Ingest:
    """Ingest the workbooks in a landing folder that are not yet archived, in name order.

    With ``only``, files are still routed across all feeds, but those for other feeds stay pending.
    """
    with scratch_folder(store.spark) as scratch:
        files = list_landing(store.spark, folder, paths.join(scratch, "listed"))
        if only is not None:
            feed_filter = F.col("feed").isNull() | F.col("feed").isin(
                [feed.name for feed in only]
            )
            files = with_feed(files, feeds).filter(feed_filter).drop("feed")
        pending_files = store.archive.not_archived(
            files, paths.join(scratch, "waiting")
        )
        return ingest_listing(
            store, feeds, pending_files, run_time=run_time, stop_at_fault=stop_at_fault
        )


def ingest_files(
    store: Store,
    feeds: Sequence[Feed],
    file_paths: Sequence[str] | DataFrame,
    *,
    folder: str | None = None,
    run_time: datetime | None = None,
    stop_at_fault: bool = False,
) -> Ingest:
    """Ingest the given files in order, regardless of their extension or whether they were already loaded.

    For large file sets, pass a DataFrame with ``file_path`` and ``file_seq`` columns instead of a list.
    """
    with staged(list_named(store.spark, file_paths, folder)) as files:
        return ingest_listing(
            store, feeds, files, run_time=run_time, stop_at_fault=stop_at_fault
        )


def ingest_listing(
    store: Store,
    feeds: Sequence[Feed],
    files: DataFrame,
    *,
    run_time: datetime | None = None,
    stop_at_fault: bool = False,
    by_arrival: bool = False,
) -> Ingest:
    """Ingest a file listing. Every file is decoded and validated before anything is written to the store.

    Args:
        run_time: Timestamp recorded in the archive and the ingest log. Defaults to the current time.
        stop_at_fault: Load only the files before the first invalid one, then raise `FaultyWorkbookError`.
            Otherwise invalid files are logged and skipped. Unrouted files are always logged and skipped.
        by_arrival: Give precedence to the most recently modified file instead of the last one listed.
            This also applies when comparing against stored rows.
    """
    num_tasks = estimate_decode_tasks(files)
    run_time = run_time or datetime.now()
    if not num_tasks:
        log.warning("There are no new workbooks to ingest")
        return Ingest()
    file_order, first_invalid_file = (
        _ARRIVAL_ORDER if by_arrival else _LISTED_ORDER
    ), None
    known_columns = {feed.name: store.sheet_columns(feed).read() for feed in feeds}
    with scratch_folder(store.spark) as folder:
        decoded = _stage_sheets(
            read_feed_sheets(
                repartition_for_decoding(files, num_tasks), feeds, keep_content=True
            ),
            folder,
        )
        sheets, discovered_columns = sheet_tables.discover_columns(
            decoded, file_order, known_columns
        )
        if stop_at_fault and (
            first_invalid_file := sheets.filter("is_head AND fault IS NOT NULL")
            .orderBy(*file_order)
            .first()
        ):
            cutoff = F.struct(
                *(
                    F.lit(first_invalid_file[name])
                    .cast(sheets.schema[name].dataType)
                    .alias(name)
                    for name in file_order
                )
            )
            files = files.filter(F.struct(*file_order) <= cutoff)
            sheets, discovered_columns = sheet_tables.discover_columns(
                sheets.filter(F.struct(*file_order) <= cutoff),
                file_order,
                known_columns,
            )
        outcome_counts, stats_by_feed = _summarize_ingest_log(
            store.ingest_log.add(audit_files(files, sheets, feeds), run_time)
        )

        def load_feed(feed: Feed) -> tuple[str, LoadResult]:
            rows = sheet_tables.build_feed_table(
                sheets,
                feed,
                _register_columns(store, feed, discovered_columns[feed.name]),
            )
            load_order = [LINEAGE[name] for name in (*file_order, "row_no")]
            result = ingest_rows(
                store,
                feed,
                rows,
                load_order,
                in_sequence=not by_arrival,
                tally=stats_by_feed[feed.name],
            )
            return feed.name, result

        loads = dict(
            map_concurrently(
                store.spark,
                load_feed,
                [feed for feed in feeds if feed.name in discovered_columns],
            )
        )
        if loads:
            store.archive.add(filter_valid_files(sheets), run_time)
    if first_invalid_file:
        raise FaultyWorkbookError(
            first_invalid_file.file_path, first_invalid_file.fault
        )
    return Ingest(outcome_counts, loads)


def load_sheets(
    files: DataFrame, feeds: Sequence[Feed], ingest_log: IngestLog | None = None
) -> DataFrame:
    """Decode listed files for inspection, without a store.

    Invalid and unrouted files are logged without raising. Each file's outcome is written to ``ingest_log``,
    which defaults to a new log.
    """
    spark = files.sparkSession
    sheets = _stage_sheets(
        read_feed_sheets(repartition_for_decoding(files), feeds),
        new_folder(spark, "sheets"),
    )
    ingest_log = ingest_log or IngestLog(spark, new_folder(spark, "ingest_log"))
    _summarize_ingest_log(
        ingest_log.add(audit_files(files, sheets, feeds), datetime.now())
    )
    log.info("What became of each file is in %s", ingest_log.path)
    return sheets


def archive_files(
    store: Store, feeds: Sequence[Feed], files: DataFrame, run_time: datetime
) -> None:
    """Archive the valid files in a listing, marking them as processed without loading their rows."""
    store.archive.add(
        filter_valid_files(
            read_feed_sheets(repartition_for_decoding(files), feeds, keep_content=True)
        ),
        run_time,
    )


def _stage_sheets(sheets: DataFrame, folder: str) -> DataFrame:
    """Stage sheets, partitioned so that each later step scans only the file header records or one feed's rows."""
    return write_table(
        sheets, folder, partition_by=["is_head", "feed"], **BLOB_WRITE_OPTIONS
    )


def _register_columns(
    store: Store, feed: Feed, discovered_columns: Mapping[str, Collection[str]]
) -> StructType:
    """Merge discovered columns into the feed's registry before any rows are stored, and return the load schema."""
    registry = store.sheet_columns(feed)
    stored_schema = store.history(feed).schema()
    merged_columns = sheet_tables.merge_sheet_columns(
        feed, discovered_columns, registry.read(), stored_schema
    )
    registry.save(merged_columns)
    return sheet_tables.table_schema(feed, merged_columns, stored_schema)


def _summarize_ingest_log(
    log_entries: DataFrame,
) -> tuple[dict[str, int], dict[str, ValidationStats]]:
    """Log each file skipped in a run, and return file counts by outcome and validation stats by feed."""
    outcome_counts = Counter()
    stats_by_feed = {}
    totals = audit_totals(log_entries).collect()
    for group in (group for group in totals if group.year is None):
        outcome_counts[group.outcome] += group.files
        if group.outcome == SOUND:
            month_counts = {
                (row.year, row.month): row.rows_kept
                for row in totals
                if row.feed == group.feed and row.year
            }
            stats_by_feed[group.feed] = ValidationStats(
                group.null_keys, group.bad_dates, month_counts
            )
    if set(outcome_counts) - {SOUND}:
        for file in (
            skipped_files(log_entries)
            .select("file_path", "reason", "fault")
            .toLocalIterator()
        ):
            log.warning(
                "Skipped %s (%s): %s",
                file.file_path,
                file.reason,
                file.fault or "its name fits no feed",
            )
    log.info("Files by outcome: %s", dict(outcome_counts))
    return dict(outcome_counts), stats_by_feed
