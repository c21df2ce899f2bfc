"""Roll back extracts that were loaded by mistake, leaving the store as if they had never been ingested."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.columns import columns
from crosstally.functions.months import MONTH_COLUMNS
from crosstally.operators.consolidation import keep_last
from crosstally.operators.sifting import prefilter_for_join
from crosstally.plans.ingest_rows import rebuild_master
from crosstally.sources.journal import LOAD_ID_COLUMN
from crosstally.sources.month_table import count_by_month
from crosstally.sources.store import Store
from crosstally.workspace import materialize, read_table, staged

log = logging.getLogger(__name__)


def withdraw_files(
    store: Store, feed: Feed, files: DataFrame, load_order: Sequence[str]
) -> DataFrame:
    """Delete the rows loaded from the given files and restore their previous versions from the feed's journal.

    ``files`` holds the lineage columns that identify a file, such as ``file_id``. Only the affected months are
    rewritten. The operation is idempotent, so an interrupted withdrawal can be completed by rerunning it.

    Returns the keys whose master row came from one of the files, with that ``old`` row and the ``new`` one, if any.
    """
    history = store.history(feed).recover()
    master = store.master(feed)
    if not store.journal(feed).exists():
        raise ValueError(
            f"Feed {feed.name!r} has no journal to restore rows from; start its store with keep_journal"
        )
    files = materialize(files.distinct())
    withdrawn_files = _record_withdrawn_files(store, feed, files)
    _rebuild_master_if_stale(store, feed)
    keys = list(feed.keys)
    history_keys = [*feed.keys, *MONTH_COLUMNS]
    affected_master_df = materialize(
        master.read().join(files, files.columns, "left_semi")
    )
    with staged(
        history.read()
        .join(files, files.columns, "left_semi")
        .select(*columns(history_keys))
    ) as affected_keys_df:
        if month_counts := count_by_month(affected_keys_df):
            journal_df = prefilter_for_join(
                store.journal(feed).read(history.schema(), month_counts),
                affected_keys_df,
                history_keys,
            )
            candidates_df = journal_df.join(
                withdrawn_files, files.columns, "left_anti"
            ).join(affected_keys_df, history_keys, "left_semi")
            with staged(
                _get_last_loaded_rows(
                    candidates_df, feed, [LOAD_ID_COLUMN, *load_order]
                ).drop(LOAD_ID_COLUMN)
            ) as restored_df:
                history.replace_keys(
                    affected_keys_df, restored_df, within=month_counts, by_month=True
                )
        log.info(
            "%s: %d rows withdrawn from %d months",
            feed.name,
            sum(month_counts.values()),
            len(month_counts),
        )
    _rebuild_master_if_stale(store, feed)
    old_df = affected_master_df.select(*columns(keys), F.struct("*").alias("old"))
    new_df = prefilter_for_join(master.read(), affected_master_df, keys).select(
        *columns(keys), F.struct("*").alias("new")
    )
    return old_df.join(new_df, keys, "left")


def _record_withdrawn_files(store: Store, feed: Feed, files: DataFrame) -> DataFrame:
    """Record the files and return all those withdrawn to date, so that later withdrawals never restore their rows."""
    folder = store.feed_folder(feed, "withdrawn")
    with staged(
        files.subtract(read_table(store.spark, folder, files.schema))
    ) as new_files:
        if not new_files.isEmpty():
            new_files.write.mode("append").parquet(folder)
    return read_table(store.spark, folder, files.schema)


def _rebuild_master_if_stale(store: Store, feed: Feed) -> None:
    if not store.master_is_current(feed):
        rebuild_master(store, feed)


def _get_last_loaded_rows(
    df: DataFrame, feed: Feed, load_order: Sequence[str]
) -> DataFrame:
    """Return the last row per key and month. Imported rows have no load order, so they tie and one per date is kept."""
    last_per_date_df = keep_last(df, [*feed.keys, feed.date], load_order)
    window = Window.partitionBy(*columns([*feed.keys, *MONTH_COLUMNS])).orderBy(
        F.struct(*columns(load_order)).desc()
    )
    return (
        last_per_date_df.withColumn("_rank", F.rank().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )
