"""Analyses of the two stored ledgers: match rates, amount differences, gap aging and data completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.operators import billing, gap_analysis, reconciliation, statuses
from crosstally.operators.consolidation import keep_last
from crosstally.operators.views import HISTORY, FeedView
from crosstally.queries.definitions import with_ctes
from crosstally.queries.snapshot import (
    INVOICES,
    LEDGERS,
    LOAD_ORDER,
    SETTLEMENTS,
    SURCHARGES,
    Snapshot,
)
from crosstally.workspace import new_folder, write_table


def _build_snapshot_ledger(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return reconciliation.build_ledger(*Snapshot(spark, snapshot_dir).masters())


def reconciliation_ledger(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Join the two master tables and materialize the result, one row per shipment with its match ``state``.

    Match rates, aging and differences can all be computed from that table without another join.
    """
    return write_table(
        _build_snapshot_ledger(spark, snapshot_dir), new_folder(spark, "ledger")
    )


RECONCILIATION_LEDGER_SQL = with_ctes("""
    SELECT coalesce(tracking_no, waybill_no) AS shipment_no,
           CASE WHEN waybill_no IS NULL THEN 'settlement_only' WHEN tracking_no IS NULL THEN 'invoice_only'
                ELSE 'matched' END AS state,
           settled_on, expense_status, s.amount_cents AS settled_cents,
           invoiced_on, carrier, i.amount_cents AS invoiced_cents, s.amount_cents - i.amount_cents AS difference_cents
    FROM settlement_master s FULL JOIN invoice_master i ON tracking_no = waybill_no
""")


def match_rate_by_month(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the match rate per ledger and month, counting matches from earlier, same and later months."""
    return gap_analysis.match_rates(_build_snapshot_ledger(spark, snapshot_dir))


MATCH_RATE_BY_MONTH_SQL = with_ctes("""
    SELECT feed, year, month, count(*) AS n, count(*) FILTER (delay < 0) AS matched_earlier,
           count(*) FILTER (delay = 0) AS matched_same, count(*) FILTER (delay > 0) AS matched_later,
           count(*) - count(delay) AS unmatched, count(delay) / count(*) AS match_rate
    FROM (
        SELECT a.*, date_diff('month', a.business_date, b.business_date) AS delay
        FROM both_masters a LEFT JOIN both_masters b ON a.shipment_no = b.shipment_no AND a.feed <> b.feed)
    GROUP BY ALL
""")


def amount_differences(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sum over- and under-settled cents for matched shipments by carrier and settlement month.

    ``mislabelled`` counts pairs whose amounts differ despite a ``No Difference`` status.
    """
    return billing.total_differences(_build_snapshot_ledger(spark, snapshot_dir))


AMOUNT_DIFFERENCES_SQL = with_ctes("""
    SELECT carrier, year, month, count(*) AS pairs, count(*) - count(d) AS unpriced,
           count(*) FILTER (d <> 0) AS differing,
           sum(greatest(d, 0))::BIGINT AS over_cents, sum(greatest(-d, 0))::BIGINT AS under_cents,
           count(*) FILTER (d <> 0 AND expense_status = 'No Difference') AS mislabelled
    FROM (
        SELECT s.*, carrier, s.amount_cents - i.amount_cents AS d
        FROM settlement_master s JOIN invoice_master i ON tracking_no = waybill_no)
    GROUP BY ALL
""")


def reconcile_surcharges(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate surcharges by month and parcel match state: matched, in one ledger only, or ``unknown`` to both."""
    snapshot = Snapshot(spark, snapshot_dir)
    latest_df = keep_last(
        snapshot.valid(SURCHARGES), SURCHARGES.keys, ["year", "month", *LOAD_ORDER]
    )
    return billing.total_surcharges(
        FeedView(SURCHARGES, latest_df), _build_snapshot_ledger(spark, snapshot_dir)
    )


RECONCILE_SURCHARGES_SQL = with_ctes(rf"""
    SELECT year, month, coalesce(state, 'unknown') AS state, count(DISTINCT parcel_no) AS parcels, count(*) AS fees,
           coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
    FROM surcharge_master LEFT JOIN ({RECONCILIATION_LEDGER_SQL})
      ON shipment_no = regexp_replace((parcel_no + 0)::VARCHAR, '\.0$', '')
    GROUP BY ALL
""")


def gap_aging(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate gap counts and amounts by direction and age ``bucket``. Recent gaps may close; old ones need action."""
    return gap_analysis.age_gaps(_build_snapshot_ledger(spark, snapshot_dir))


GAP_AGING_SQL = with_ctes("""
    SELECT gap, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
                     ELSE '91+' END AS bucket,
           count(*) AS n, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents, max(age)::INT AS oldest_days
    FROM (SELECT *, (SELECT max(business_date)::DATE FROM both_histories) - business_date::DATE AS age FROM all_gaps)
    GROUP BY ALL
""")


def gap_changes_after_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the keys whose gaps a load ``opened`` or ``closed``, so only the changes need review."""
    snapshot = Snapshot(spark, snapshot_dir)
    batches = (FeedView(feed, snapshot.valid(feed), HISTORY) for feed in LEDGERS)
    return gap_analysis.find_gap_changes(*snapshot.histories(), *batches)


GAP_CHANGES_AFTER_LOAD_SQL = with_ctes("""
    WITH afterwards AS (
        SELECT coalesce(tracking_no, waybill_no) AS shipment_no,
               if(waybill_no IS NULL, 'settlement_only', 'invoice_only') AS gap
        FROM settlement_master_after FULL JOIN invoice_master_after ON tracking_no = waybill_no
        WHERE tracking_no IS NULL OR waybill_no IS NULL)
    SELECT shipment_no, gap, 'opened' AS change FROM afterwards ANTI JOIN all_gaps USING (shipment_no)
    UNION ALL SELECT shipment_no, gap, 'closed' FROM all_gaps ANTI JOIN afterwards USING (shipment_no)
""")


def gap_backlog_by_month(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Track the backlog by counting gaps ``opened``, ``closed`` and ``open_at_end`` per direction and month."""
    return gap_analysis.compute_monthly_backlog(
        *Snapshot(spark, snapshot_dir).histories()
    )


GAP_BACKLOG_BY_MONTH_SQL = with_ctes("""
    WITH monthly AS (SELECT *, date_trunc('month', business_date) AS m FROM both_histories),
    firsts AS (
        SELECT min(m) FILTER (feed = 'settlements') AS s, min(m) FILTER (feed = 'invoices') AS i
        FROM monthly GROUP BY shipment_no),
    spells AS (
        SELECT 'settlement_only' AS gap, s AS opens, i AS closes FROM firsts WHERE i IS NULL OR s < i
        UNION ALL SELECT 'invoice_only', i, s FROM firsts WHERE s IS NULL OR i < s),
    calendar AS (
        SELECT m, unnest(['settlement_only', 'invoice_only']) AS gap
        FROM (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM monthly))
    SELECT gap, strftime(m, '%Y-%m') AS period, count(*) FILTER (opens = m) AS opened,
           count(*) FILTER (closes = m) AS closed,
           count(*) FILTER (opens <= m) - count(*) FILTER (closes <= m) AS open_at_end
    FROM calendar LEFT JOIN spells USING (gap) GROUP BY ALL
""")


def status_trend_by_month(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count settlements (``n``) by month and status, with their ``share`` and month-over-month ``n_change``."""
    return statuses.monthly_trend(
        Snapshot(spark, snapshot_dir).master(SETTLEMENTS).rows, "expense_status"
    )


STATUS_TREND_BY_MONTH_SQL = with_ctes("""
    WITH counts AS (SELECT year, month, expense_status, count(*) AS n FROM settlement_master GROUP BY ALL)
    SELECT a.*, a.n / sum(a.n) OVER (PARTITION BY a.year, a.month) AS share, a.n - coalesce(b.n, 0) AS n_change
    FROM counts a LEFT JOIN counts b
      ON a.expense_status IS NOT DISTINCT FROM b.expense_status AND a.year * 12 + a.month = b.year * 12 + b.month + 1
""")


def top_gap_sellers(
    spark: SparkSession, snapshot_dir: str, places: int = 10
) -> DataFrame:
    """Rank each month's top sellers by total uncleared, unmatched settlement amount to prioritize follow-up."""
    gaps_df = reconciliation.find_unmatched(
        *Snapshot(spark, snapshot_dir).masters()
    ).rows
    return gap_analysis.rank_sellers(
        gaps_df.filter(reconciliation.is_uncleared(F.col("expense_status"))), places
    )


TOP_GAP_SELLERS_SQL = with_ctes("""
    SELECT year, month, (row_number() OVER by_money)::INT AS place, seller_id, n, amount_cents
    FROM (
        SELECT year, month, seller_id, count(*) AS n, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
        FROM settlement_gaps WHERE expense_status IS DISTINCT FROM 'No Difference' AND seller_id IS NOT NULL
        GROUP BY ALL)
    WINDOW by_money AS (PARTITION BY year, month ORDER BY amount_cents DESC, seller_id) QUALIFY place <= 10
""")


def gap_audit_sample(
    spark: SparkSession, snapshot_dir: str, per_stratum: int = 25
) -> DataFrame:
    """Draw a deterministic sample of gaps for manual audit, stratified by direction and month.

    Multiply a finding by its sampling ``weight`` to extrapolate to the whole stratum.
    """
    return gap_analysis.sample_gaps_for_audit(
        reconciliation.find_gap_rows(*Snapshot(spark, snapshot_dir).masters()),
        per_stratum,
    )


GAP_AUDIT_SAMPLE_SQL = with_ctes("""
    SELECT gap, period, shipment_no, count(*) OVER stratum AS stratum_size,
           stratum_size / least(stratum_size, 25) AS weight
    FROM all_gaps WINDOW stratum AS (PARTITION BY gap, period)
    QUALIFY row_number() OVER (stratum ORDER BY sha256(shipment_no)) <= 25
""")


def rebilled_waybills(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find possible duplicate charges: waybills invoiced in multiple ``months``. The master keeps only the latest.

    ``hidden_cents`` sums the superseded invoices, and ``same_amount_rows`` counts those matching the master amount.
    """
    return billing.find_duplicate_billings(
        Snapshot(spark, snapshot_dir).history(INVOICES).rows, INVOICES, "amount_cents"
    )


REBILLED_WAYBILLS_SQL = """
    SELECT waybill_no, count(DISTINCT date_trunc('month', invoiced_on)) AS months, min(invoiced_on) AS first_on,
           last_on, master_cents, coalesce(sum(amount_cents) FILTER (invoiced_on < last_on), 0)::BIGINT AS hidden_cents,
           count(*) FILTER (invoiced_on < last_on AND amount_cents = master_cents) AS same_amount_rows
    FROM (
        SELECT *, first(invoiced_on) OVER latest AS last_on, first(amount_cents) OVER latest AS master_cents
        FROM invoice_history WINDOW latest AS (PARTITION BY waybill_no ORDER BY invoiced_on DESC))
    GROUP BY waybill_no, last_on, master_cents HAVING months > 1
"""


def missing_carrier_months(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Detect likely missing data: ranges of months in which an otherwise active carrier has no invoices.

    ``rows_before`` and ``rows_after`` are the adjacent months' row counts, which indicate the missing volume.
    """
    return billing.find_inactive_periods(
        Snapshot(spark, snapshot_dir).history(INVOICES).rows, INVOICES, "carrier"
    )


MISSING_CARRIER_MONTHS_SQL = """
    SELECT carrier, strftime(lag(m) OVER in_time + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
           strftime(m - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
           (date_diff('month', lag(m) OVER in_time, m) - 1)::INT AS months,
           lag(n) OVER in_time AS rows_before, n AS rows_after
    FROM (SELECT carrier, date_trunc('month', invoiced_on) AS m, count(*) AS n FROM invoice_history GROUP BY ALL)
    WHERE carrier IS NOT NULL WINDOW in_time AS (PARTITION BY carrier ORDER BY m) QUALIFY months > 0
"""
