"""Batch ingestion: validate rows, upsert them into the month-partitioned history, and refresh the master.

Every step is idempotent. To recover from an interruption at any point, load the same batch again.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.columns import with_pushdown_barrier
from crosstally.functions.dates import format_run_timestamp
from crosstally.functions.months import MONTH_COLUMNS, Month, with_month
from crosstally.operators import validation
from crosstally.operators.consolidation import (
    deduplicate_batch,
    latest_per_key,
    drop_superseded_rows,
)
from crosstally.operators.corrections import find_master_changes
from crosstally.operators.layout import estimate_month_volumes
from crosstally.operators.schemas import (
    conform_to_schema,
    union_all,
    union_with_source_label,
)
from crosstally.operators.sheet_tables import merge_sheet_columns
from crosstally.operators.sifting import split_repeated
from crosstally.operators.views import HISTORY, MASTER
from crosstally.session import map_concurrently, run_concurrently
from crosstally.sources.month_table import MonthPartitionedTable, count_by_month
from crosstally.sources.store import Store
from crosstally.workspace import scratch_folder, staged, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationStats:
    """Validation counts for a batch: rejected rows by reason and valid rows by month."""

    null_keys: int
    bad_dates: int
    months: dict[Month, int]

    @property
    def rows_kept(self) -> int:
        return sum(self.months.values())

    @property
    def rows_read(self) -> int:
        return self.null_keys + self.bad_dates + self.rows_kept


@dataclass(frozen=True)
class LoadResult:
    """Load summary: validation stats and the resulting row counts for each rewritten month and the master."""

    tally: ValidationStats
    month_rows: dict[Month, int]
    master_rows: int


@dataclass(frozen=True)
class _StagedBatch:
    """A validated batch, deduplicated to the last row per key and month, with approximate row counts by month."""

    tally: ValidationStats
    winners: DataFrame
    months: dict[Month, int]


def ingest_rows(
    store: Store,
    feed: Feed,
    rows: DataFrame,
    load_order: Sequence[str],
    *,
    in_sequence: bool = True,
    tally: ValidationStats | None = None,
) -> LoadResult:
    """Load raw rows into a feed's history and master.

    For each key and month, the valid row with the greatest ``load_order`` replaces the entire stored row.
    All columns are stored, so the ordering columns are retained for lineage. If the master is current, only
    its affected months are rewritten. If it is missing, or stale after an interrupted run, it is rebuilt.

    Args:
        in_sequence: Whether this batch is newer than all stored data. If false, as with an out-of-order
            stream, a stored row is replaced only by one with a greater ``load_order``.
        tally: Precomputed result of `compute_validation_stats`, if available.
    """
    is_incremental = store.master_is_current(feed) or not (
        store.history(feed).exists() or store.master(feed).exists()
    )
    with _prepare_batch(store, feed, rows, load_order, in_sequence, tally) as batch:
        if is_incremental:
            run_concurrently(
                store.spark,
                partial(_upsert_history, store, feed, batch),
                partial(_refresh_master, store, feed, batch),
            )
        else:
            _upsert_history(store, feed, batch)
            _build_master_from_history(store, feed)
    return _finalize_load(store, feed, batch)


def upsert_history(
    store: Store,
    feed: Feed,
    rows: DataFrame,
    load_order: Sequence[str],
    *,
    in_sequence: bool = True,
) -> ValidationStats:
    """Like `ingest_rows`, but upsert into the history only. Only months that receive rows are read and rewritten."""
    with _prepare_batch(store, feed, rows, load_order, in_sequence) as batch:
        _upsert_history(store, feed, batch)
    return batch.tally


def ingest_with_changes(
    store: Store,
    feed: Feed,
    rows: DataFrame,
    load_order: Sequence[str],
    payload: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Like `ingest_rows`, but first publish the inserted, moved and updated master rows to ``<feed>/changes/``.

    A row counts as updated if any ``payload`` column differs. Returns the published table.
    Retry an interrupted load with a new ``run_time``. Delivery is at-least-once, so a change may be published twice.
    """
    master = store.master(feed)
    if not store.master_is_current(feed):
        rebuild_master(store, feed)
    with _prepare_batch(store, feed, rows, load_order) as batch, staged(
        _get_master_updates(master, feed, batch)
    ) as updates_df:
        current_df = (
            union_all([updates_df.limit(0), master.read()])
            if master.exists()
            else updates_df.limit(0)
        )
        changes_df = find_master_changes(
            current_df, union_all([updates_df, current_df.limit(0)]), feed, payload
        )
        published_df = write_table(
            changes_df,
            store.feed_folder(feed, "changes", format_run_timestamp(run_time)),
        )
        master_tasks = (
            [partial(master.replace_keys, updates_df, updates_df)]
            if batch.months
            else []
        )
        run_concurrently(
            store.spark, partial(_upsert_history, store, feed, batch), *master_tasks
        )
    _finalize_load(store, feed, batch)
    return published_df


def rebuild_master(store: Store, feed: Feed) -> int | None:
    """Rebuild a master from the full history. Returns its row count, or None if there is no history."""
    _build_master_from_history(store, feed)
    return (
        _count_stored(store, feed, ())[1] if _mark_master_current(store, feed) else None
    )


def rebuild_masters(store: Store, feeds: Sequence[Feed]) -> dict[str, int]:
    """Run `rebuild_master` for each feed. Returns the row count of each master that was written."""
    counts = map_concurrently(store.spark, partial(rebuild_master, store), feeds)
    return {feed.name: count for feed, count in zip(feeds, counts) if count is not None}


def quarantine_rows(
    store: Store, feed: Feed, rows: DataFrame, run_time: datetime
) -> DataFrame:
    """Quarantine the rows that fail validation, with all their columns and a ``rejection_reason``."""
    folder = store.feed_folder(feed, "quarantine", format_run_timestamp(run_time))
    return write_table(validation.rejected_rows(rows, feed), folder)


def compute_validation_stats(rows: DataFrame, feed: Feed) -> ValidationStats:
    """Count a batch's valid and rejected rows in one scan of its key and date columns."""
    date = with_pushdown_barrier(validation.business_date(rows, feed))
    checks_df = with_month(
        rows.select(
            validation.lacks_key(rows, feed).alias("keyless"), date.alias("date")
        ),
        "date",
    )
    groups = (
        checks_df.groupBy("keyless", *MONTH_COLUMNS)
        .agg(F.count("*").alias("n"))
        .collect()
    )
    return ValidationStats(
        null_keys=sum(group.n for group in groups if group.keyless),
        bad_dates=sum(
            group.n for group in groups if not group.keyless and group.year is None
        ),
        months={
            (group.year, group.month): group.n
            for group in groups
            if not group.keyless and group.year
        },
    )


def _log_validation_stats(feed: Feed, tally: ValidationStats) -> None:
    level = logging.WARNING if tally.rows_kept < tally.rows_read else logging.INFO
    message = "%s: %d rows read, %d dropped for a null key, %d for a bad date"
    log.log(
        level, message, feed.name, tally.rows_read, tally.null_keys, tally.bad_dates
    )


def _widen_workbook_columns_to_text(store: Store, feed: Feed, rows: DataFrame) -> None:
    """Widen workbook columns to text when loaded from a non-workbook source, which may contain arbitrary strings."""
    registry = store.sheet_columns(feed)
    non_workbook_columns = {
        field.name.lower() for field in rows.schema if "header" not in field.metadata
    }
    if known_columns := registry.read():
        text_columns = {
            header: ["text"]
            for header, entry in known_columns.items()
            if entry.name.lower() in non_workbook_columns
        }
        registry.save(merge_sheet_columns(feed, text_columns, known_columns))


@contextmanager
def _prepare_batch(
    store: Store,
    feed: Feed,
    rows: DataFrame,
    load_order: Sequence[str],
    in_sequence: bool = True,
    counted: ValidationStats | None = None,
) -> Iterator[_StagedBatch]:
    """Validate, deduplicate and stage a batch. A bad batch fails here, before anything is written to the store."""
    if not load_order:
        raise ValueError(
            "Name the columns that give the load order: a DataFrame's rows have none of their own"
        )
    history = store.history(feed).recover()
    stored_schema = history.schema()
    valid = conform_to_schema(validation.valid_rows(rows, feed), stored_schema)
    with scratch_folder(store.spark) as folder:
        stage_batch = partial(_deduplicate_and_stage, valid, feed, load_order, folder)
        tally, deduplicated_df = run_concurrently(
            store.spark,
            lambda: counted or compute_validation_stats(rows, feed),
            stage_batch,
        )
        _log_validation_stats(feed, tally)
        _widen_workbook_columns_to_text(store, feed, rows)
        if tally.months and store.keeps_journal(feed):
            store.journal(feed).add(
                valid, in_sequence, estimate_month_volumes(tally.months)
            )
        if in_sequence or not set(load_order) <= set(stored_schema.names):
            yield _StagedBatch(tally, deduplicated_df, tally.months)
            return
        history_keys = [*feed.keys, *MONTH_COLUMNS]
        with staged(
            drop_superseded_rows(
                deduplicated_df,
                history.read(tally.months),
                history_keys,
                load_order,
                wins_ties=False,
            )
        ) as newer_df:
            yield _StagedBatch(tally, newer_df, count_by_month(newer_df))


def _deduplicate_and_stage(
    valid: DataFrame, feed: Feed, load_order: Sequence[str], folder: str
) -> DataFrame:
    with split_repeated(valid, [*feed.keys, *MONTH_COLUMNS]) as (
        duplicate_candidates_df,
        unique_df,
    ):
        deduplicated_df = deduplicate_batch(duplicate_candidates_df, feed, load_order)
        return write_table(
            (
                deduplicated_df
                if unique_df is None
                else union_all([deduplicated_df, unique_df])
            ),
            folder,
        )


def _upsert_history(store: Store, feed: Feed, batch: _StagedBatch) -> None:
    if batch.months:
        store.history(feed).upsert(batch.winners, batch.months)
    else:
        # Evolve the schema anyway, so that a feed's columns don't depend on whether the batch had valid rows.
        store.history(feed).add_columns(batch.winners.schema)
        store.master(feed).add_columns(batch.winners.schema)


def _get_master_updates(
    master: MonthPartitionedTable, feed: Feed, batch: _StagedBatch
) -> DataFrame:
    """Return the batch's latest row per key, excluding keys that the master already has in a later month."""
    latest_df = latest_per_key(batch.winners, feed)
    if not (batch.months and master.exists()):
        return latest_df
    later_months_df = master.read(
        month for month in master.months() if month > min(batch.months)
    )
    return drop_superseded_rows(
        latest_df, later_months_df, feed.keys, MONTH_COLUMNS, wins_ties=True
    )


def _refresh_master(store: Store, feed: Feed, batch: _StagedBatch) -> None:
    master = store.master(feed)
    if not batch.months:
        return
    if not master.exists():
        master.replace(
            _get_master_updates(master, feed, batch),
            estimate_month_volumes(batch.months),
        )
        return
    with staged(_get_master_updates(master, feed, batch)) as updates_df:
        master.replace_keys(updates_df, updates_df)


def _build_master_from_history(store: Store, feed: Feed) -> None:
    history = store.history(feed).recover()
    if not history.exists():
        return
    with split_repeated(history.read(), feed.keys) as (
        duplicate_candidates_df,
        unique_df,
    ):
        max_volumes = history.volumes(history.months()) if unique_df is None else None
        store.master(feed).replace(
            latest_per_key(duplicate_candidates_df, feed),
            max_volumes,
            laid_out=unique_df,
        )


def _mark_master_current(store: Store, feed: Feed) -> bool:
    """Mark the completed master as in sync with the current history. Returns False if there is no history."""
    history = store.history(feed)
    master = store.master(feed)
    if not history.exists():
        log.warning("%s has no history, so it gets no master", feed.name)
        return False
    if revision := history.revision():
        master.set_revision(revision)
    else:
        history.set_revision(master.revision())
    return True


def _count_stored(
    store: Store, feed: Feed, months: Iterable[Month]
) -> tuple[dict[Month, int], int]:
    """Log and return row counts for the given history months and the master. Counts come from Parquet footers."""
    layers = {
        HISTORY: store.history(feed).read(months),
        MASTER: store.master(feed).read(),
    }
    stored_df = union_with_source_label(
        "layer", {layer: rows.select(*MONTH_COLUMNS) for layer, rows in layers.items()}
    )
    counts = sorted(stored_df.groupBy("layer", *MONTH_COLUMNS).count().collect())
    month_counts = {
        (year, month): n for layer, year, month, n in counts if layer == HISTORY
    }
    master_count = sum(n for layer, *_, n in counts if layer == MASTER)
    for month, count in month_counts.items():
        log.info("%s: month %04d-%02d has %d rows", feed.name, *month, count)
    log.info("%s: the master has %d rows", feed.name, master_count)
    return month_counts, master_count


def _finalize_load(store: Store, feed: Feed, batch: _StagedBatch) -> LoadResult:
    return LoadResult(
        batch.tally,
        *(
            _count_stored(store, feed, batch.months)
            if _mark_master_current(store, feed)
            else ({}, 0)
        ),
    )
