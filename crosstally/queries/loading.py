"""Queries that ingest pending rows into history and master tables and inspect the store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.operators.consolidation import deduplicate_batch_with_counts
from crosstally.operators.inventory import count_rows_by_layer
from crosstally.operators.schemas import union_with_source_label
from crosstally.operators.validation import valid_rows
from crosstally.plans import ingest_rows as loads
from crosstally.plans import inspection
from crosstally.plans.close import close_month
from crosstally.plans.withdrawal import withdraw_files
from crosstally.queries.definitions import with_ctes
from crosstally.queries.snapshot import (
    INVOICES,
    LEDGERS,
    LOAD_ORDER,
    SETTLEMENT_PAYLOAD,
    SETTLEMENTS,
    SURCHARGES,
    Snapshot,
)


def _ingest(snapshot: Snapshot, feed: Feed, *stored: Feed) -> DataFrame:
    pending_df = snapshot.pending(feed)
    store = snapshot.restore_store(*stored)
    loads.ingest_rows(store, feed, pending_df, LOAD_ORDER)
    master_df = (
        store.master(feed).read()
        if store.master(feed).exists()
        else valid_rows(pending_df, feed).limit(0)
    )
    return master_df.drop(*LOAD_ORDER, "arrived_at")


def _select_common_columns(
    rows: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    return rows.select(
        F.col(feed.keys[0]).alias("shipment_no"),
        F.col(feed.date).alias("business_date"),
        *extra_columns,
    )


def ingest_settlements(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the pending settlements into the history table and refresh the master.

    Returns the updated master, one row per tracking number.
    """
    return _ingest(Snapshot(spark, snapshot_dir), SETTLEMENTS, SETTLEMENTS)


INGEST_SETTLEMENTS_SQL = with_ctes("""
    SELECT tracking_no, settled_on, expense_status, seller_id, service, dest_zone, weight_g, amount_cents,
           remark, year, month
    FROM settlement_master_after
""")


def ingest_invoices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the pending invoices, whose schema has dropped ``depot`` and added ``fuel_cents``.

    Returns the updated master with both columns; each is null for rows whose source did not include it.
    """
    return _ingest(Snapshot(spark, snapshot_dir), INVOICES, INVOICES)


INGEST_INVOICES_SQL = with_ctes("""
    SELECT waybill_no, invoiced_on, carrier, service, dest_zone, weight_g, amount_cents, replaces_no, depot,
           fuel_cents, year, month
    FROM invoice_master_after
""")


def ingest_surcharges(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the initial load of surcharges, a configuration-only feed with a composite key and mixed date formats.

    Returns the master, one row per parcel number and fee code.
    """
    return _ingest(Snapshot(spark, snapshot_dir), SURCHARGES)


INGEST_SURCHARGES_SQL = with_ctes("SELECT * FROM surcharge_master")


def dedupe_invoice_batch(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate the pending invoices as a load would, keeping the last row per waybill and month.

    Each row includes its ``file_id``, ``row_no`` and ``copies``, the number of valid rows before deduplication.
    """
    valid_df = Snapshot(spark, snapshot_dir).valid(INVOICES)
    batch_df = valid_df.select(
        "waybill_no",
        "year",
        "month",
        "invoiced_on",
        *LOAD_ORDER,
        "carrier",
        "amount_cents",
    )
    return deduplicate_batch_with_counts(batch_df, INVOICES, LOAD_ORDER)


DEDUPE_INVOICE_BATCH_SQL = with_ctes("""
    SELECT waybill_no, year(invoiced_on)::INT AS year, month(invoiced_on)::INT AS month, invoiced_on,
           file_id, row_no, carrier, amount_cents, copies
    FROM invoice_winners
""")


def upsert_settlement_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the pending settlements into the history table only, for when masters are rebuilt later or not needed.

    Returns the updated history. ``file_id`` is null for rows that no extract replaced.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    pending_df = snapshot.pending(SETTLEMENTS)
    store = snapshot.restore_store(SETTLEMENTS)
    loads.upsert_history(store, SETTLEMENTS, pending_df, LOAD_ORDER)
    return (
        store.history(SETTLEMENTS)
        .read()
        .select("tracking_no", "settled_on", *SETTLEMENT_PAYLOAD, "file_id")
    )


UPSERT_SETTLEMENT_HISTORY_SQL = with_ctes("""
    SELECT tracking_no, settled_on, expense_status, seller_id, service, dest_zone, weight_g, amount_cents,
           remark, file_id
    FROM settlements_after
""")


def rebuild_masters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild both masters from their history tables, for example after a migration or repair.

    Returns the union of both masters with common column names.
    """
    store = Snapshot(spark, snapshot_dir).restore_store(*LEDGERS)
    loads.rebuild_masters(store, LEDGERS)
    columns = ("year", "month", "service", "weight_g", "amount_cents")
    masters = {
        feed.name: _select_common_columns(store.master(feed).read(), feed, *columns)
        for feed in LEDGERS
    }
    return union_with_source_label("feed", masters)


REBUILD_MASTERS_SQL = with_ctes("SELECT * FROM both_masters")


def refresh_master_changes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the pending settlements and publish the master's changes so that consumers can read incrementally.

    Returns one row per key that was ``added``, ``moved`` to another month or ``updated``, with its old and new values.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    pending_df = snapshot.pending(SETTLEMENTS)
    store = snapshot.restore_store(SETTLEMENTS)
    changes_df = loads.ingest_with_changes(
        store, SETTLEMENTS, pending_df, LOAD_ORDER, SETTLEMENT_PAYLOAD, datetime.now()
    )
    fields = {
        "settled_on": "settled_on",
        "status": "expense_status",
        "cents": "amount_cents",
    }
    values = (
        F.col(side)[name].alias(f"{side}_{suffix}")
        for suffix, name in fields.items()
        for side in ("old", "new")
    )
    return changes_df.select("tracking_no", "change", *values)


REFRESH_MASTER_CHANGES_SQL = with_ctes(f"""
    SELECT tracking_no,
           CASE WHEN o.settled_on IS NULL THEN 'added' WHEN o.settled_on <> n.settled_on THEN 'moved'
                ELSE 'updated' END AS change,
           o.settled_on AS old_settled_on, n.settled_on AS new_settled_on,
           o.expense_status AS old_status, n.expense_status AS new_status,
           o.amount_cents AS old_cents, n.amount_cents AS new_cents
    FROM settlement_master_after n LEFT JOIN settlement_master o USING (tracking_no)
    WHERE {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in ("settled_on", *SETTLEMENT_PAYLOAD))}
""")


def history_lineage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each history row's ``month_folder`` and ``source_file``, for tracing bad records."""
    store = Snapshot(spark, snapshot_dir).restore_store(*LEDGERS)
    columns = ("amount_cents", "month_folder", "source_file")
    lineage = {
        feed.name: _select_common_columns(
            store.history(feed).read_with_lineage(), feed, *columns
        )
        for feed in LEDGERS
    }
    return union_with_source_label("feed", lineage)


def store_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the row count ``n`` per feed and ``layer`` (a single month, the history or the master)."""
    counts = {
        history.feed.name: count_rows_by_layer(
            history.rows, history.rows.select(*history.key_parts).distinct()
        )
        for history in Snapshot(spark, snapshot_dir).histories()
    }
    return union_with_source_label("feed", counts)


STORE_COUNTS_SQL = with_ctes("""
    SELECT feed, 'month' AS layer, strftime(business_date, '%Y-%m') AS period, count(*) AS n
    FROM both_histories GROUP BY ALL
    UNION ALL SELECT feed, 'history', 'all', count(*) FROM both_histories GROUP BY feed
    UNION ALL SELECT feed, 'master', 'all', count(*) FROM both_masters GROUP BY feed
""")


def audit_store(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the pending invoices into a store with an existing master, then check the store's consistency.

    Returns one row per month with the row counts of both layers, the violation counts and a ``sound`` flag.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store(INVOICES)
    loads.rebuild_master(store, INVOICES)
    loads.ingest_rows(store, INVOICES, snapshot.pending(INVOICES), LOAD_ORDER)
    return inspection.audit_store(store, [INVOICES])


AUDIT_STORE_SQL = with_ctes("""
    SELECT *, repeated = 0 AS sound FROM (
        SELECT 'invoices' AS feed, strftime(invoiced_on, '%Y-%m') AS period, count(*) AS history_rows,
               count(m.year) AS master_rows, 0::BIGINT AS misfiled, count(*) - count(DISTINCT waybill_no) AS repeated,
               0::BIGINT AS missing_from_master, 0::BIGINT AS stray_in_master
        FROM invoices_after LEFT JOIN invoice_master_after m USING (waybill_no, invoiced_on) GROUP BY ALL)
""")


def one_month_statement(
    spark: SparkSession, snapshot_dir: str, year: int = 2025, month: int = 12
) -> DataFrame:
    """Return one month's settlement count ``n`` and total amount per seller and status from the history table.

    Only that month's partition is read, so the cost does not grow as history accumulates.
    """
    history = (
        Snapshot(spark, snapshot_dir).restore_store(SETTLEMENTS).history(SETTLEMENTS)
    )
    return (
        history.read([(year, month)])
        .groupBy("seller_id", "expense_status")
        .agg(F.count("*").alias("n"), F.sum("amount_cents").alias("amount_cents"))
    )


ONE_MONTH_STATEMENT_SQL = """
    SELECT seller_id, expense_status, count(*) AS n, sum(amount_cents)::BIGINT AS amount_cents
    FROM settlement_history WHERE year(settled_on) = 2025 AND month(settled_on) = 12 GROUP BY ALL
"""


def withdraw_extracts(
    spark: SparkSession, snapshot_dir: str, year: int = 2026, month: int = 4
) -> DataFrame:
    """Ingest all pending settlements, then roll back every file that arrived in the given month.

    Returns one row per key whose master row came from a withdrawn file, showing whether an earlier row was
    ``restored`` or the key was ``removed``, along with its current master values.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store(SETTLEMENTS, keep_journal=True)
    pending_df = snapshot.pending(SETTLEMENTS)
    loads.ingest_rows(store, SETTLEMENTS, pending_df, LOAD_ORDER)
    file_ids_df = pending_df.filter(
        (F.year("arrived_at") == year) & (F.month("arrived_at") == month)
    ).select("file_id")
    return withdraw_files(store, SETTLEMENTS, file_ids_df, LOAD_ORDER).select(
        "tracking_no",
        F.col("old.file_id").alias("withdrawn_file_id"),
        F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("outcome"),
        *(
            f"new.{name}"
            for name in ("settled_on", "expense_status", "amount_cents", "file_id")
        ),
    )


WITHDRAW_EXTRACTS_SQL = with_ctes("""
    WITH withdrawn AS (SELECT file_id FROM settlement_rows WHERE strftime(arrived_at, '%Y-%m') = '2026-04'),
    winners AS (
        FROM valid_settlements ANTI JOIN withdrawn USING (file_id)
        QUALIFY row_number() OVER (PARTITION BY tracking_no, settled_on ORDER BY file_id DESC, row_no DESC) = 1),
    rest AS (
        FROM winners UNION ALL BY NAME FROM settlement_history h ANTI JOIN winners w
          ON w.tracking_no = h.tracking_no AND w.settled_on = date_trunc('month', h.settled_on)),
    new AS (FROM rest QUALIFY settled_on = max(settled_on) OVER (PARTITION BY tracking_no))
    SELECT tracking_no, old.file_id AS withdrawn_file_id, if(new.settled_on IS NULL, 'removed', 'restored') AS outcome,
           new.settled_on, new.expense_status, new.amount_cents, new.file_id
    FROM (FROM settlement_master_after SEMI JOIN withdrawn USING (file_id)) old LEFT JOIN new USING (tracking_no)
""")


def monthly_close(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the monthly close: ingest both feeds, then write both gap reports and the gap counts.

    Returns the gap count ``n`` per direction and month, and ``n_listed``, the number included in the gap reports.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    batches = [(feed, snapshot.pending(feed)) for feed in LEDGERS]
    return close_month(
        snapshot.restore_store(*LEDGERS), *batches, LOAD_ORDER, snapshot.report_writer()
    )


MONTHLY_CLOSE_SQL = with_ctes("""
    SELECT 'settlement_only' AS gap, year, month, count(*) AS n,
           count(*) FILTER (expense_status IS DISTINCT FROM 'No Difference') AS n_listed
    FROM settlement_master_after WHERE tracking_no NOT IN (SELECT waybill_no FROM invoices_after) GROUP BY ALL
    UNION ALL
    SELECT 'invoice_only', year, month, count(*), count(*)
    FROM invoice_master_after WHERE waybill_no NOT IN (SELECT tracking_no FROM settlements_after) GROUP BY ALL
""")
