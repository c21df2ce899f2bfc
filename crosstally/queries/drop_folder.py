"""Queries that ingest raw workbooks into history, master and archive tables and export spreadsheet reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.columns import column
from crosstally.functions.dates import timestamp_ntz_literal
from crosstally.functions.months import period_label
from crosstally.operators import sheet_tables
from crosstally.operators.file_audit import FAULTY, UNROUTED, skipped_files
from crosstally.operators.reconciliation import SETTLEMENT_ONLY, union_gaps
from crosstally.operators.routing import add_routing_columns, with_feed
from crosstally.operators.schemas import union_all
from crosstally.operators.sheet_tables import LINEAGE
from crosstally.operators.views import FeedView
from crosstally.plans import ingest_files as ingest
from crosstally.plans.analysis import (
    export_master,
    ledger_parameters,
    run_sql_file,
    saved_sql_path,
)
from crosstally.plans.close import reconcile_folder
from crosstally.queries.snapshot import INVOICES, SETTLEMENTS, Snapshot
from crosstally.session import map_concurrently
from crosstally.sources.files import list_landing, assign_file_sequence
from crosstally.sources.month_table import MonthPartitionedTable
from crosstally.streaming.drop_folder import watch_folder
from crosstally.workspace import empty_table, new_folder, write_table

log = logging.getLogger(__name__)

STATUS_HEADER = "Expense Difference"
AMOUNT_TYPE = {"Amount": "double"}

# Settlement columns returned by `union_drifted_workbooks`: output name -> (source header, data type).
SETTLEMENT_COLUMNS = {
    "tracking_no": ("Tracking number", "string"),
    "settlement_month": ("Settlement month(eg:202305)", "string"),
    "expense_status": (STATUS_HEADER, "string"),
    "remark": ("Remark", "string"),
    "ref_no": ("Ref. no", "string"),
    "amount": ("Amount", "double"),
    "tax_rate": ("Tax rate", "double"),
    "insured": ("Insured", "boolean"),
}

_STORED_ROWS = (
    "feed string, key_text string, business_date timestamp_ntz, year int, month int, "
    "file_path string, row_no long, amount double"
)


def _stored_rows(
    spark: SparkSession,
    feeds: Sequence[Feed],
    layer: Callable[[Feed], MonthPartitionedTable],
) -> DataFrame:
    """Union one storage layer across all feeds into a common schema with lineage columns."""
    views = (
        FeedView(feed, layer(feed).read()) for feed in feeds if layer(feed).exists()
    )
    feed_dfs = [
        view.rows.select(
            F.lit(view.feed.name).alias("feed"),
            view.key_text.alias("key_text"),
            column(view.feed.date).alias("business_date"),
            "year",
            "month",
            *(F.col(LINEAGE[name]).alias(name) for name in ("file_path", "row_no")),
            F.col("Amount").alias("amount"),
        )
        for view in views
    ]
    return union_all(feed_dfs) if feed_dfs else empty_table(spark, _STORED_ROWS)


def _landing_sheets(snapshot: Snapshot) -> DataFrame:
    return ingest.load_sheets(
        list_landing(snapshot.spark, snapshot.restore_drop_folder()),
        snapshot.workbook_feeds(),
    )


def _get_feeds_and_ledgers(snapshot: Snapshot) -> tuple[list[Feed], tuple[Feed, Feed]]:
    """Return all feeds and the (settlements, invoices) pair, with the settlement status typed as a string."""
    feeds = {feed.name: feed for feed in snapshot.workbook_feeds()}
    feeds[SETTLEMENTS.name] = feeds[SETTLEMENTS.name].with_text_column(STATUS_HEADER)
    return list(feeds.values()), (feeds[SETTLEMENTS.name], feeds[INVOICES.name])


def landing_scan(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List the top-level ``.xlsx`` files pending ingestion, with their load order (``file_seq``) and size."""
    folder = Snapshot(spark, snapshot_dir).restore_drop_folder()
    return assign_file_sequence(list_landing(spark, folder), "file_path").select(
        "file_path", "file_seq", "size_bytes"
    )


def route_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Route each file in the drop folder to a ``feed`` using only its file name.

    A null feed means the file would be skipped. ``patterns_matched`` above 1 flags an ambiguous file name.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    return add_routing_columns(
        snapshot.table("drop_files").select("file_path"), snapshot.workbook_feeds()
    )


ROUTE_FILES_SQL = """
    SELECT file_path, base_name, arg_min(feed, match_order) AS feed, count(feed)::INT AS patterns_matched
    FROM (SELECT file_path, string_split(file_path, '/')[-1] AS base_name FROM drop_files)
    LEFT JOIN feeds ON contains(lower(base_name), lower(name_pattern))
    GROUP BY ALL
"""


def load_workbook_cells(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load valid workbooks in long format, one row per non-null cell, for inspecting raw files.

    Values are not validated or cast. Each row has the cell's location, header, ``cell_type`` and ``cell_text``.
    """
    return sheet_tables.explode_cells(
        _landing_sheets(Snapshot(spark, snapshot_dir)), ["file_path", "row_no"]
    )


def infer_column_types(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count ``files`` by feed, column and ``inferred_type``.

    Columns with conflicting inferred types should be declared in `Feed.column_types`.
    """
    return sheet_tables.column_type_census(
        _landing_sheets(Snapshot(spark, snapshot_dir))
    )


def union_drifted_workbooks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Union all valid settlement workbooks by header into one Parquet table, without row-level validation.

    The table has the merged schema of all files. Returns the `SETTLEMENT_COLUMNS` and lineage columns.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    feeds = snapshot.workbook_feeds(dict(SETTLEMENT_COLUMNS.values()))
    settlements = next(feed for feed in feeds if feed.name == SETTLEMENTS.name)
    landing_df = with_feed(list_landing(spark, snapshot.restore_drop_folder()), feeds)
    sheets_df = ingest.load_sheets(
        landing_df.filter(F.col("feed") == settlements.name), feeds
    )
    sheets_df, columns_by_feed = sheet_tables.discover_columns(sheets_df)
    schema = sheet_tables.table_schema(
        settlements,
        sheet_tables.merge_sheet_columns(
            settlements, columns_by_feed.get(settlements.name, {})
        ),
    )
    settlements_df = write_table(
        sheet_tables.build_feed_table(sheets_df, settlements, schema),
        new_folder(spark, "settlements"),
    )
    return settlements_df.select(
        *(F.col(LINEAGE[name]).alias(name) for name in ("file_path", "row_no")),
        *(
            column(header).alias(name)
            for name, (header, _) in SETTLEMENT_COLUMNS.items()
        ),
    )


def archive_raw(
    spark: SparkSession,
    snapshot_dir: str,
    run_time: datetime = datetime(2026, 7, 1, 6, 30),
) -> DataFrame:
    """Write valid workbooks to the raw archive so they can be restored byte for byte.

    Returns the archive entries with a SHA-256 checksum of the stored content.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store()
    landing_df = list_landing(spark, snapshot.restore_drop_folder())
    ingest.archive_files(store, snapshot.workbook_feeds(), landing_df, run_time)
    digest = F.sha2("content", 256).alias("sha256")
    return store.archive.read().select(
        "file_path", "feed", "archived_name", "size_bytes", digest
    )


def audit_drop_folder(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Dry-run ingestion so invalid files can be rejected before any data is loaded.

    Returns one row per pending workbook: feed, ``outcome``, ``fault``, missing columns, and dropped/kept row counts.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    ingest_log = snapshot.restore_store().ingest_log
    ingest.load_sheets(
        list_landing(spark, snapshot.restore_drop_folder()),
        snapshot.workbook_feeds(),
        ingest_log,
    )
    return ingest_log.read().drop("run", "run_time", "reason", "months")


def ingest_drop_folder(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the drop folder into the history, master and archive tables for all configured feeds.

    Returns the master rows with their source file and sheet row number.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store()
    feeds = snapshot.workbook_feeds(AMOUNT_TYPE)
    ingest.ingest_folder(store, feeds, snapshot.restore_drop_folder())
    return _stored_rows(spark, feeds, store.master).drop("year", "month")


def ingest_named_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild a store from a manifest of all delivered files, oldest first, regardless of folder or extension.

    Returns the history rows with their source file and sheet row number.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store()
    feeds = snapshot.workbook_feeds(AMOUNT_TYPE)
    manifest_df = assign_file_sequence(
        snapshot.table("drop_files").drop("file_bytes"), "modified_at", "file_path"
    )
    ingest.ingest_files(
        store, feeds, manifest_df, folder=snapshot.restore_drop_folder()
    )
    return _stored_rows(spark, feeds, store.history)


def ingest_restart_after_stop(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest in fail-fast mode and, if a file is invalid, resume from the archive while skipping invalid files.

    Returns one row per pending file with its ``outcome`` (which run loaded it) and ``master_rows`` count.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store()
    feeds = snapshot.workbook_feeds(AMOUNT_TYPE)
    folder = snapshot.restore_drop_folder()
    first_run_time = datetime.now()
    try:
        ingest.ingest_folder(
            store, feeds, folder, run_time=first_run_time, stop_at_fault=True
        )
    except ingest.FaultyWorkbookError as error:
        log.warning(
            "The ingest stopped at %s; resuming without the faulty files", error
        )
        ingest.ingest_folder(store, feeds, folder)

    archived_df = store.archive.read().select(
        "file_path",
        (F.col("ingested_at") == timestamp_ntz_literal(first_run_time)).alias("first"),
    )
    master_counts_df = (
        _stored_rows(spark, feeds, store.master).groupBy("file_path").count()
    )
    outcome = (
        F.when(F.col("feed").isNull(), UNROUTED)
        .when(F.col("first"), "first_run")
        .when(~F.col("first"), "restart")
        .otherwise(FAULTY)
    )
    return (
        with_feed(list_landing(spark, folder), feeds)
        .join(archived_df, "file_path", "left")
        .join(master_counts_df, "file_path", "left")
        .select(
            "file_path",
            "feed",
            outcome.alias("outcome"),
            F.coalesce("count", F.lit(0)).alias("master_rows"),
        )
    )


def reconcile_drop_folder(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the drop folder and export unmatched settlements and unmatched invoices as XLSX reports.

    Returns the rows read back from both reports.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    feeds, ledgers = _get_feeds_and_ledgers(snapshot)
    store = snapshot.restore_store()
    folder = snapshot.restore_drop_folder()
    writer = snapshot.report_writer("xlsx")
    reports = reconcile_folder(store, feeds, folder, ledgers, writer, STATUS_HEADER)
    gaps_df = union_gaps(
        *(FeedView(feed, report.rows.read()) for feed, report in zip(ledgers, reports)),
        [STATUS_HEADER],
    )
    status = (
        column(STATUS_HEADER)
        if STATUS_HEADER in gaps_df.columns
        else F.lit(None).cast("string")
    )
    return gaps_df.select(
        "gap",
        "shipment_no",
        "business_date",
        F.when(F.col("gap") == SETTLEMENT_ONLY, status).alias("expense_status"),
    )


def log_skipped_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the drop folder and return the skipped files recorded in the ingest log.

    The ``reason`` is ``unrouted``, ``unreadable``, ``missing_sheet`` or ``missing_columns``. For
    ``missing_columns``, the ``missing`` and ``available`` headers are listed.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store()
    ingest.ingest_folder(
        store, snapshot.workbook_feeds(), snapshot.restore_drop_folder()
    )
    return skipped_files(store.ingest_log.read()).select(
        "file_path", "feed", "reason", "missing", "available"
    )


def export_consolidated_feeds(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the drop folder in two batches with inferred column types, then export each full master table as CSV.

    Returns each non-null source column value as exported, with its source file and sheet row number.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store()
    feeds = snapshot.workbook_feeds()
    writer = snapshot.report_writer("csv")
    landing_df = assign_file_sequence(
        list_landing(spark, snapshot.restore_drop_folder()), "file_path"
    )
    is_first_batch = F.col("file_seq") <= landing_df.count() // 2
    for batch_filter in (is_first_batch, ~is_first_batch):
        ingest.ingest_listing(store, feeds, landing_df.filter(batch_filter))

    def export_and_unpivot(feed: Feed) -> DataFrame:
        header_to_column = {
            header: entry.name
            for header, entry in store.sheet_columns(feed).read().items()
        }
        header_to_column[feed.date_column] = feed.date
        cell_map = F.create_map(
            *(
                expr
                for header, name in header_to_column.items()
                for expr in (F.lit(header), column(name))
            )
        )
        return (
            export_master(store, feed, writer)
            .rows.read()
            .select(
                F.lit(feed.name).alias("feed"),
                *(F.col(LINEAGE[name]).alias(name) for name in ("file_path", "row_no")),
                F.explode(cell_map).alias("column_name", "value_text"),
            )
        )

    empty_df = empty_table(
        spark,
        "feed string, file_path string, row_no long, column_name string, value_text string",
    )
    exported_dfs = map_concurrently(
        spark,
        export_and_unpivot,
        [feed for feed in feeds if store.master(feed).exists()],
    )
    return union_all([empty_df, *exported_dfs]).dropna(subset="value_text")


def shipped_sql_after_ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the drop folder, then run the four bundled SQL analyses against the store, unmodified.

    Returns one row per ``report`` row: its ``section``, ``item`` (a key, month or status) and count ``n``,
    plus the row counts of its section and report.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store, writer, (feeds, ledgers) = (
        snapshot.restore_store(),
        snapshot.report_writer(),
        _get_feeds_and_ledgers(snapshot),
    )
    ingest.ingest_folder(store, feeds, snapshot.restore_drop_folder())
    report_columns: dict[str, tuple[Column, Column]] = {
        "unmatched_settlements": (column(ledgers[0].keys[0]), F.lit(1)),
        "unmatched_invoices": (column(ledgers[1].keys[0]), F.lit(1)),
        "gap_counts": (period_label(), F.col("n")),
        "status_distribution": (F.col("expense_status"), F.col("n")),
    }

    def run_report(name: str, item_col: Column, count_col: Column) -> DataFrame:
        table = run_sql_file(
            store,
            feeds,
            saved_sql_path(name),
            writer,
            ledger_parameters(*ledgers, STATUS_HEADER),
        ).rows
        section_col = (
            (F.col("gap") if name == "gap_counts" else F.lit(None))
            .cast("string")
            .alias("section")
        )
        return table.read().select(
            F.lit(name).alias("report"),
            section_col,
            item_col.alias("item"),
            count_col.cast("long").alias("n"),
        )

    reports_df = union_all(
        run_report(name, *columns) for name, columns in report_columns.items()
    )
    row_counts_df = reports_df.groupBy("report", F.col("section").alias("counted")).agg(
        F.count("*").alias("section_rows")
    )
    # Safe to broadcast: the four reports have only five sections in total.
    row_counts_df = F.broadcast(
        row_counts_df.withColumn(
            "report_rows", F.expr("sum(section_rows) OVER (PARTITION BY report)")
        )
    )
    return (
        reports_df.join(row_counts_df, "report")
        .filter("section <=> counted")
        .drop("counted")
    )


def stream_drop_folder(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Replay delivered files into a watched folder in two batches, oldest first, running the stream after each.

    Returns the master rows, where the most recently arrived file takes precedence.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store()
    feeds = snapshot.workbook_feeds(AMOUNT_TYPE)
    folder = new_folder(spark, "drop")
    arrivals_df = snapshot.table("drop_files")
    median_time = timestamp_ntz_literal(
        arrivals_df.agg(F.percentile_approx("modified_at", 0.5)).first()[0]
        or datetime.now()
    )
    for batch_filter in (
        F.col("modified_at") <= median_time,
        F.col("modified_at") > median_time,
    ):
        watch_folder(
            store,
            feeds,
            snapshot.restore_drop_folder(folder, batch_filter),
            arrivals=arrivals_df,
        )
    return _stored_rows(spark, feeds, store.master).drop("year", "month")
