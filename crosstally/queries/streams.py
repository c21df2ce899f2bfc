"""Streaming queries that process all pending rows and then terminate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.queries.definitions import with_ctes
from crosstally.queries.snapshot import LEDGERS, LOAD_ORDER, SETTLEMENTS, Snapshot
from crosstally.streaming.history import stream_into_history
from crosstally.streaming.open_gaps import OpenGaps
from crosstally.streaming.overdue import OverdueInvoices
from crosstally.streaming.rejection_rates import RejectionRates
from crosstally.streaming.status_counts import StatusCounts
from crosstally.workspace import new_folder


def stream_settlement_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """`upsert_settlement_history` as a stream, whose batches may come in any order.

    Returns the history, with the ``file_id`` and ``row_no`` of the rows that were streamed in.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    store = snapshot.restore_store(SETTLEMENTS)
    pending_df = snapshot.pending_stream(SETTLEMENTS)
    stream_into_history(
        store, SETTLEMENTS, pending_df, LOAD_ORDER, refresh_master=False
    ).awaitTermination()
    history_df = store.history(SETTLEMENTS).read()
    return history_df.select(
        "tracking_no", "settled_on", "expense_status", "amount_cents", *LOAD_ORDER
    )


STREAM_SETTLEMENT_HISTORY_SQL = with_ctes(
    "SELECT tracking_no, settled_on, expense_status, amount_cents, file_id, row_no FROM settlements_after"
)


def stream_open_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Track reconciliation gaps across both feeds, using the history tables as the initial state.

    Returns the keys that remain unmatched, with the ``period`` of their latest date.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    gaps = OpenGaps(spark, new_folder(spark, "open_gaps"))
    gaps.start(
        *snapshot.histories(), *map(snapshot.pending_stream, LEDGERS)
    ).awaitTermination()
    return gaps.read()


STREAM_OPEN_GAPS_SQL = with_ctes("""
    SELECT shipment_no, if(min(feed) = 'settlements', 'settlement_only', 'invoice_only') AS gap,
           strftime(max(business_date), '%Y-%m') AS period
    FROM (
        SELECT feed, shipment_no, business_date FROM both_histories
        UNION ALL SELECT feed, raw_key, business_date FROM both_pending WHERE reason IS NULL)
    GROUP BY shipment_no HAVING count(DISTINCT feed) = 1
""")


def stream_status_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Maintain shipment counts by month and status. A correction moves its shipment to the new group."""
    counts = StatusCounts(
        spark,
        new_folder(spark, "status_counts"),
        SETTLEMENTS,
        "expense_status",
        LOAD_ORDER,
    )
    counts.start(
        Snapshot(spark, snapshot_dir).pending_stream(SETTLEMENTS)
    ).awaitTermination()
    return counts.read()


STREAM_STATUS_COUNTS_SQL = with_ctes("""
    SELECT settled_on, expense_status, count(*) AS n
    FROM (SELECT * FROM settlement_winners QUALIFY settled_on = max(settled_on) OVER (PARTITION BY tracking_no))
    GROUP BY ALL
""")


def stream_rejection_rates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Maintain data quality metrics (rows read and ``rejected_share``) by feed and arrival day."""
    snapshot = Snapshot(spark, snapshot_dir)
    rates = RejectionRates(spark, new_folder(spark, "rejection_rates"))
    rates.start(
        {feed: snapshot.pending_stream(feed) for feed in LEDGERS}, "arrived_at"
    ).awaitTermination()
    return rates.read()


STREAM_REJECTION_RATES_SQL = with_ctes("""
    SELECT feed, arrived_at::DATE AS arrival_day, count(*) AS rows_read,
           count(*) FILTER (reason = 'null_key') AS null_keys, count(*) FILTER (reason = 'bad_date') AS bad_dates,
           count(reason) / count(*) AS rejected_share
    FROM both_pending GROUP BY ALL
""")


def stream_overdue_invoices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Emit alerts for settlements with no invoice within 14 days, marking the invoice ``late`` or ``missing``."""
    snapshot = Snapshot(spark, snapshot_dir)
    alerts = OverdueInvoices(spark, new_folder(spark, "overdue_invoices"))
    alerts.start(
        *((feed, snapshot.pending_stream(feed)) for feed in LEDGERS), "arrived_at"
    ).awaitTermination()
    return alerts.read()


STREAM_OVERDUE_INVOICES_SQL = with_ctes("""
    SELECT tracking_no, if(invoice_arrived IS NULL, 'missing', 'late') AS state, settlement_arrived, invoice_arrived
    FROM (SELECT tracking_no, min(arrived_at) AS settlement_arrived FROM valid_settlements GROUP BY ALL)
    LEFT JOIN (SELECT waybill_no, min(arrived_at) AS invoice_arrived FROM valid_invoices GROUP BY ALL)
      ON waybill_no = tracking_no
    WHERE settlement_arrived + INTERVAL 14 DAY < coalesce(invoice_arrived, (SELECT max(arrived_at) FROM both_pending))
""")
