"""Queries for the standard reports, user-defined SQL and report output layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.months import period_label
from crosstally.operators import reconciliation
from crosstally.plans.analysis import (
    Analysis,
    report_statuses,
    run_sql_file,
    saved_sql_path,
)
from crosstally.plans.ingest_rows import rebuild_master, rebuild_masters
from crosstally.queries.definitions import with_ctes
from crosstally.queries.snapshot import INVOICES, LEDGERS, SETTLEMENTS, Snapshot


def _build_analysis(spark: SparkSession, snapshot_dir: str) -> Analysis:
    snapshot = Snapshot(spark, snapshot_dir)
    return Analysis(
        *(master.bind() for master in snapshot.masters()), snapshot.report_writer()
    )


def unmatched_settlements(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report settlements with no matching invoice, excluding those with status ``No Difference``.

    Writes a flat report sorted by date and returns its rows with all master columns.
    """
    return _build_analysis(spark, snapshot_dir).unmatched_settlements().rows.read()


UNMATCHED_SETTLEMENTS_SQL = with_ctes(
    "SELECT * FROM settlement_gaps WHERE expense_status IS DISTINCT FROM 'No Difference'"
)


def unmatched_invoices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report invoices with no matching settlement in any month or with any status.

    Writes a flat report sorted by date and returns its rows with all master columns.
    """
    return _build_analysis(spark, snapshot_dir).unmatched_invoices().rows.read()


UNMATCHED_INVOICES_SQL = with_ctes("SELECT * FROM invoice_gaps")


def gap_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the number of gaps ``n`` between the ledgers per direction, year and month.

    Writes one section per direction. All statuses are counted, so ``n`` can exceed the rows in the unmatched reports.
    """
    return _build_analysis(spark, snapshot_dir).gap_counts().rows.read()


GAP_COUNTS_SQL = with_ctes(
    "SELECT gap, year, month, count(*) AS n FROM all_gaps GROUP BY ALL"
)


def status_distribution(
    spark: SparkSession, snapshot_dir: str, month: int = 3, year: int | None = None
) -> DataFrame:
    """Report the settlement master's row count ``n`` per expense status for one month, plus a ``TOTAL`` row.

    If ``year`` is omitted, the month is aggregated across all years. Writes a flat report sorted by descending count.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    settlements = snapshot.master(SETTLEMENTS).bind()
    return report_statuses(
        settlements, snapshot.report_writer(), month=month, year=year
    ).rows.read()


STATUS_DISTRIBUTION_SQL = with_ctes("""
    SELECT expense_status, count(*) AS n FROM settlement_master WHERE month = 3 GROUP BY ALL
    UNION ALL SELECT 'TOTAL', count(*) FROM settlement_master WHERE month = 3
""")


def gap_counts_without_master(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute `gap_counts` on a store whose settlement master has not been built yet.

    Settlements fall back to the history table, where a key is counted in every month it appears in. ``layer``
    identifies the table that was read.
    """
    store = Snapshot(spark, snapshot_dir).restore_store(*LEDGERS)
    rebuild_master(store, INVOICES)
    settlements, invoices = (store.view_or_empty(feed) for feed in LEDGERS)
    layer = F.when(
        F.col("gap") == reconciliation.SETTLEMENT_ONLY, settlements.layer
    ).otherwise(invoices.layer)
    return reconciliation.count_gaps(
        reconciliation.find_gap_rows(settlements, invoices)
    ).withColumn("layer", layer)


GAP_COUNTS_WITHOUT_MASTER_SQL = with_ctes("""
    SELECT 'settlement_only' AS gap, year(settled_on)::INT AS year, month(settled_on)::INT AS month,
           count(*) AS n, 'history' AS layer
    FROM settlement_history WHERE tracking_no NOT IN (SELECT waybill_no FROM invoice_history) GROUP BY ALL
    UNION ALL SELECT 'invoice_only', year, month, count(*), 'master' FROM invoice_gaps GROUP BY ALL
""")


def run_saved_sql(
    spark: SparkSession, snapshot_dir: str, sql_file: str | None = None
) -> DataFrame:
    """Run a user's SQL file against the ``settlements`` and ``invoices`` views and return the report rows.

    The default file lists every gap with its ``period``, which produces a summary and one section per month.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store(*LEDGERS)
    rebuild_masters(store, LEDGERS)
    return run_sql_file(
        store,
        LEDGERS,
        sql_file or saved_sql_path("gaps_by_period"),
        snapshot.report_writer(),
    ).rows.read()


GAPS_BY_PERIOD_SQL = with_ctes(
    "SELECT period, gap, shipment_no, business_date, amount_cents FROM all_gaps"
)


def sql_rows_per_feed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the saved SQL that returns each master's row count ``n``, ``first_date`` and ``last_date``."""
    return run_saved_sql(spark, snapshot_dir, saved_sql_path("rows_per_feed"))


ROWS_PER_FEED_SQL = with_ctes("""
    SELECT feed, count(*) AS n, min(business_date) AS first_date, max(business_date) AS last_date
    FROM both_masters GROUP BY ALL
""")


def report_by_period(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the gaps partitioned by month, so that each section can be sent to whoever closes that month.

    Returns the report summary (``n`` per period and direction) joined with ``section_rows``, the row count read back
    from that period's files.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    gaps_df = reconciliation.find_gap_rows(*snapshot.masters(), ["amount_cents"])
    report_df = gaps_df.select(
        period_label().alias("period"),
        "gap",
        "shipment_no",
        "business_date",
        "amount_cents",
    )
    report = snapshot.report_writer().write("report_by_period", report_df)
    section_counts_df = (
        report.rows.read().groupBy("period").agg(F.count("*").alias("section_rows"))
    )
    return report.summary.read().join(section_counts_df, "period")


REPORT_BY_PERIOD_SQL = with_ctes("""
    SELECT period, gap, count(*) AS n, (sum(count(*)) OVER (PARTITION BY period))::BIGINT AS section_rows
    FROM all_gaps GROUP BY period, gap
""")


def report_by_gap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the gaps partitioned by direction, since each direction is followed up with a different party.

    Returns every written row with its ``section``.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    gaps_df = reconciliation.find_gap_rows(*snapshot.masters(), ["amount_cents"]).drop(
        "year", "month"
    )
    report = snapshot.report_writer().write("report_by_gap", gaps_df)
    return report.rows.read().withColumnRenamed("gap", "section")


REPORT_BY_GAP_SQL = with_ctes(
    "SELECT gap AS section, shipment_no, business_date, amount_cents FROM all_gaps"
)


def export_workbooks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Export the full settlement master to Excel workbooks, with separate sheets for each expense status.

    Returns the rows read back from the files, each with its ``workbook`` and ``sheet_name``.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    master_df = (
        snapshot.master(SETTLEMENTS)
        .rows.drop("year", "month")
        .orderBy("expense_status", "tracking_no")
    )
    report = snapshot.report_writer("xlsx").write(
        "export_workbooks", master_df, section="expense_status"
    )
    columns = ("tracking_no", "settled_on", "amount_cents", "remark", "expense_status")
    lineage_columns = (
        F.col("_workbook").alias("workbook"),
        F.col("_sheet_name").alias("sheet_name"),
    )
    return report.rows.read_sheets(*columns).select(*columns, *lineage_columns)
