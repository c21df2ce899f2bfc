"""Data quality checks that run on pending extracts before ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.operators import extract_quality, validation
from crosstally.operators.routing import check_headers, match_feed
from crosstally.operators.schemas import union_with_source_label
from crosstally.plans.ingest_rows import quarantine_rows
from crosstally.queries.definitions import strip_whitespace_sql, with_ctes
from crosstally.queries.snapshot import LEDGERS, SURCHARGES, Snapshot
from crosstally.session import map_concurrently
from crosstally.workspace import checkpoint


def _routed_extracts(snapshot: Snapshot, feeds: list[Feed]) -> DataFrame:
    files_df = snapshot.table("extract_files").withColumn(
        "feed", match_feed(F.col("file_name"), feeds)
    )
    return files_df.filter(F.col("feed").isNotNull())


def required_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check each registered extract's header for the required columns and report whether it is ``ok`` to load.

    ``missing`` lists the absent key and date columns, and ``available`` lists the columns present.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    feeds = snapshot.workbook_feeds()
    checked_df = check_headers(_routed_extracts(snapshot, feeds), feeds)
    return checked_df.select(
        "file_id", "feed", (F.size("missing") == 0).alias("ok"), "missing", "available"
    )


REQUIRED_COLUMNS_SQL = with_ctes("""
    SELECT file_id, feed, len(missing) = 0 AS ok, missing, available FROM (
        SELECT *, list_filter(list_append(key_columns, date_column), lambda name: name NOT IN available) AS missing
        FROM routed_extracts)
""")


def header_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Detect schema drift in each feed's headers, to catch upstream export changes early.

    Returns one row per file and column ``added`` or ``removed`` since the feed's previous file.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    return extract_quality.detect_header_changes(
        _routed_extracts(snapshot, snapshot.workbook_feeds())
    )


HEADER_DRIFT_SQL = with_ctes("""
    SELECT feed, file_id, previous_file_id, column_name, if(column_name IN available, 'added', 'removed') AS change
    FROM (
        SELECT *, unnest(list_distinct(available || earlier)) AS column_name FROM (
            SELECT *, lag(file_id) OVER by_id AS previous_file_id, lag(available) OVER by_id AS earlier
            FROM routed_extracts WHERE len(available) > 0 WINDOW by_id AS (PARTITION BY feed ORDER BY file_id)))
    WHERE (column_name IN available) <> (column_name IN earlier)
""")


def resent_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find extracts that are exact duplicates of an earlier file, identified by ``original_file_id``.

    Loading a duplicate reverts any corrections received since the original.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    pending_by_feed = {
        feed.name: snapshot.pending(feed).drop("arrived_at") for feed in LEDGERS
    }
    fingerprints = {
        name: extract_quality.compute_file_fingerprints(df)
        for name, df in pending_by_feed.items()
    }
    return extract_quality.find_duplicate_files(
        checkpoint(union_with_source_label("feed", fingerprints)), ["feed"]
    )


RESENT_FILES_SQL = """
    SELECT feed, file_id, min(file_id) OVER (PARTITION BY feed, cells) AS original_file_id, len(cells) AS n
    FROM (
        SELECT 'settlements' AS feed, file_id, list(to_json(cells) ORDER BY cells.row_no) AS cells
        FROM (SELECT file_id, struct_pack(*COLUMNS(* EXCLUDE (file_id, arrived_at))) AS cells FROM settlement_rows)
        GROUP BY file_id
        UNION ALL
        SELECT 'invoices', file_id, list(to_json(cells) ORDER BY cells.row_no)
        FROM (SELECT file_id, struct_pack(*COLUMNS(* EXCLUDE (file_id, arrived_at))) AS cells FROM invoice_rows)
        GROUP BY file_id)
    QUALIFY file_id > original_file_id
"""


def rejection_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile row counts per pending extract: ``rows_read`` = ``null_keys`` + ``bad_dates`` + ``rows_kept``."""
    snapshot = Snapshot(spark, snapshot_dir)
    audits = {
        feed.name: validation.rejection_audit(snapshot.pending(feed), feed, ["file_id"])
        for feed in LEDGERS
    }
    audit_df = union_with_source_label("feed", audits).join(
        snapshot.table("extract_files"), "file_id", "left"
    )
    return audit_df.select(
        "feed",
        "file_id",
        "file_name",
        "rows_read",
        "null_keys",
        "bad_dates",
        "rows_kept",
    )


REJECTION_AUDIT_SQL = with_ctes("""
    SELECT feed, file_id, file_name, count(*) AS rows_read, count(*) FILTER (reason = 'null_key') AS null_keys,
           count(*) FILTER (reason = 'bad_date') AS bad_dates, count(*) FILTER (reason IS NULL) AS rows_kept
    FROM both_pending LEFT JOIN extract_files USING (file_id) GROUP BY ALL
""")


def quarantine_rejected_rows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write rejected rows to a quarantine table per feed, so that none are silently dropped.

    Returns what the sender needs to fix each row: its file and row number, the ``reason``, and the raw key and date.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store()
    run_time = datetime.now()

    def quarantine_feed(feed: Feed) -> tuple[str, DataFrame]:
        renames = {
            "rejection_reason": "reason",
            feed.keys[0]: "raw_key",
            feed.date_column: "raw_date",
        }
        rejected_df = quarantine_rows(store, feed, snapshot.pending(feed), run_time)
        return feed.name, rejected_df.select(
            "file_id", "row_no", *renames, "amount_cents"
        ).withColumnsRenamed(renames)

    return union_with_source_label(
        "feed", dict(map_concurrently(spark, quarantine_feed, LEDGERS))
    )


QUARANTINE_REJECTED_ROWS_SQL = with_ctes(
    "SELECT feed, file_id, row_no, reason, raw_key, raw_date, amount_cents FROM both_pending WHERE reason IS NOT NULL"
)


def batch_periods(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the valid row count ``n`` and ``distinct_keys`` per pending extract and month.

    Each month listed is a partition that the load has to rewrite.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    periods = {
        feed.name: validation.batch_periods(snapshot.valid(feed), feed, ["file_id"])
        for feed in LEDGERS
    }
    return union_with_source_label("feed", periods)


BATCH_PERIODS_SQL = with_ctes("""
    SELECT feed, file_id, year(business_date)::INT AS year, month(business_date)::INT AS month,
           count(*) AS n, count(DISTINCT raw_key) AS distinct_keys
    FROM both_pending WHERE reason IS NULL GROUP BY ALL
""")


def parse_undeclared_dates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Show how each surcharge date is parsed, given that the feed declares no date format.

    ``form`` is the format that matched, and ``ambiguous`` flags dates whose day and month could be swapped.
    """
    pending_df = Snapshot(spark, snapshot_dir).pending(SURCHARGES)
    parsed_df = extract_quality.explain_dates(
        pending_df, SURCHARGES.date_column, SURCHARGES.date
    )
    return parsed_df.select("file_id", "row_no", "charged_on", "form", "ambiguous")


PARSE_UNDECLARED_DATES_SQL = with_ctes("""
    SELECT file_id, row_no, charged_on,
           CASE charged_on WHEN iso THEN 'iso' WHEN month_first THEN 'month_first' WHEN day_first THEN 'day_first'
                ELSE 'unreadable' END AS form,
           coalesce(month_first <> day_first, false) AS ambiguous
    FROM dated_surcharges
""")


def late_arrival_triangle(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure late-arriving data per month, to help decide how long to wait before closing a month.

    Returns the row count ``n`` per feed, ``period`` and ``months_late``, with the cumulative ``share_arrived``.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    triangles = {
        feed.name: extract_quality.build_arrival_triangle(
            snapshot.valid(feed), feed.date, "arrived_at"
        )
        for feed in LEDGERS
    }
    return union_with_source_label("feed", triangles)


LATE_ARRIVAL_TRIANGLE_SQL = with_ctes("""
    SELECT *, sum(n) OVER (same_month ORDER BY months_late) / sum(n) OVER same_month AS share_arrived
    FROM (
        SELECT feed, strftime(business_date, '%Y-%m') AS period,
               date_diff('month', business_date, arrived_at)::INT AS months_late, count(*) AS n
        FROM both_pending WHERE reason IS NULL GROUP BY ALL)
    WINDOW same_month AS (PARTITION BY feed, period)
""")


def profile_raw_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile each string column of the pending rows for nulls, blanks, padding, cardinality and skew."""
    snapshot = Snapshot(spark, snapshot_dir)
    return union_with_source_label(
        "feed",
        {
            feed.name: extract_quality.profile_text(snapshot.pending(feed))
            for feed in LEDGERS
        },
    )


PROFILE_RAW_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{name}' AS column_name, count(*) AS n, count(*) - count(v) AS nulls,
           count(*) FILTER (bare = '') AS blanks, count(*) FILTER (bare NOT IN ('', v)) AS padded,
           count(DISTINCT v) AS distinct_values, max(length(v))::INT AS max_length,
           first(v ORDER BY copies DESC, v) AS top_value, coalesce(max(copies), 0) AS top_n
    FROM (SELECT {name} AS v, {strip_whitespace_sql(name)} AS bare, count({name}) OVER (PARTITION BY {name}) AS copies FROM {table})
    """
    for feed, table, column_names in (
        (
            "settlements",
            "settlement_rows",
            "tracking_no settlement_month expense_status service dest_zone remark",
        ),
        (
            "invoices",
            "invoice_rows",
            "waybill_no invoice_date carrier service dest_zone replaces_no",
        ),
    )
    for name in column_names.split()
)
