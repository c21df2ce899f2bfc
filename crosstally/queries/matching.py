"""Queries that match records missed by an exact key join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import key_repair, reissues
from crosstally.operators.attribute_matching import find_nearest_invoices
from crosstally.operators.gap_causes import gaps_by_cause
from crosstally.operators.reconciliation import find_gap_rows
from crosstally.queries.definitions import with_ctes
from crosstally.queries.snapshot import INVOICES, SETTLEMENTS, Snapshot


def near_miss_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Match gaps whose shipment numbers differ only by spreadsheet formatting.

    Both keys normalize to the same ``plain_key``. Pairs that are ``one_to_one`` are safe to merge.
    """
    return key_repair.match_normalized_keys(
        key_repair.find_unmatched_keys(*Snapshot(spark, snapshot_dir).histories())
    )


NEAR_MISS_KEYS_SQL = with_ctes(r"""
    WITH plain AS (
        SELECT *, ltrim(upper(regexp_replace(whole, '[^A-Za-z0-9]', '', 'g')), '0') AS plain_key
        FROM (SELECT gap, shipment_no, regexp_replace(shipment_no, '\.0$', '') AS whole FROM all_gaps))
    SELECT s.shipment_no AS tracking_no, i.shipment_no AS waybill_no, plain_key,
           count(*) OVER (PARTITION BY plain_key) = 1 AS one_to_one
    FROM plain s JOIN plain i USING (plain_key)
    WHERE s.gap = 'settlement_only' AND i.gap = 'invoice_only' AND plain_key <> ''
""")


def mistyped_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Match gaps whose keys differ by one substituted, inserted or deleted character, and report the ``edit`` type."""
    return key_repair.match_keys_one_edit_apart(
        key_repair.find_unmatched_keys(*Snapshot(spark, snapshot_dir).histories())
    )


MISTYPED_KEYS_SQL = with_ctes("""
    WITH cut AS (
        SELECT gap, k, i, left(k, i - 1) || substr(k, i + 1) AS rest
        FROM (SELECT gap, shipment_no AS k, unnest(generate_series(1, length(shipment_no))) AS i FROM all_gaps)
        WHERE length(k) >= 8),
    s AS (SELECT * FROM cut WHERE gap = 'settlement_only'),
    w AS (SELECT * FROM cut WHERE gap = 'invoice_only')
    SELECT s.k AS tracking_no, w.k AS waybill_no, 'substituted' AS edit FROM s JOIN w USING (i, rest)
    UNION SELECT s.k, w.k, 'inserted' FROM s JOIN w ON s.k = w.rest
    UNION SELECT s.k, w.k, 'deleted' FROM s JOIN w ON s.rest = w.k
""")


def match_numeric_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check whether each surcharged parcel is ``settled`` by matching its floating-point number to the string keys.

    Returns one row per integer parcel number, formatted as ``key_text``, with its surcharge row count ``n``.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    return key_repair.match_numbers_to_text(
        snapshot.table("surcharge_rows"), "parcel_no", snapshot.settled_numbers()
    )


MATCH_NUMERIC_KEYS_SQL = """
    SELECT key_text, n, key_text IN (
        SELECT tracking_no FROM settlement_history
        UNION ALL SELECT tracking_no FROM settlement_rows WHERE tracking_no IS NOT NULL) AS settled
    FROM (
        SELECT parcel_no::BIGINT::VARCHAR AS key_text, count(*) AS n FROM surcharge_rows
        WHERE parcel_no = floor(parcel_no) AND parcel_no >= 0 AND parcel_no < 1e15 AND NOT isnan(parcel_no)
        GROUP BY ALL)
"""


def match_gaps_by_attributes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Suggest an unmatched invoice for each unmatched settlement by parcel attributes, for when key matching fails.

    ``candidates`` have the same service, zone and weight and a nearby date. The closest in amount is suggested.
    """
    attributes = ["service", "dest_zone", "weight_g"]
    gaps_df = find_gap_rows(
        *Snapshot(spark, snapshot_dir).masters(), [*attributes, "amount_cents"]
    )
    return find_nearest_invoices(gaps_df, attributes, "amount_cents")


MATCH_GAPS_BY_ATTRIBUTES_SQL = with_ctes("""
    SELECT tracking_no, waybill_no, abs(s.amount_cents - i.amount_cents) AS amount_distance,
           count(*) OVER (PARTITION BY tracking_no) AS candidates
    FROM settlement_gaps s JOIN invoice_gaps i USING (service, dest_zone, weight_g)
    WHERE invoiced_on::DATE - settled_on::DATE BETWEEN -31 AND 62
    QUALIFY row_number() OVER (PARTITION BY tracking_no ORDER BY amount_distance NULLS LAST, waybill_no) = 1
""")


def resolve_reissue_chains(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Trace each reissued waybill back to its ``origin_no`` and check whether that number was settled.

    A reissued invoice looks like a gap if the settlement kept the old number. ``looped`` flags chains with a cycle.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    edges_df = reissues.build_reissue_edges(snapshot.master(INVOICES), "replaces_no")
    return reissues.trace_origins(edges_df, snapshot.history(SETTLEMENTS))


RESOLVE_REISSUE_CHAINS_SQL = with_ctes("""
    WITH RECURSIVE links AS (SELECT waybill_no, replaces_no FROM invoice_master WHERE replaces_no IS NOT NULL),
    reached AS (
        SELECT waybill_no, replaces_no AS number FROM links
        UNION SELECT r.waybill_no, l.replaces_no FROM reached r JOIN links l ON l.waybill_no = r.number),
    walks AS (
        SELECT r.waybill_no, min(number) FILTER (l.waybill_no IS NULL) AS origin_no, count(*) AS steps
        FROM reached r LEFT JOIN links l ON l.waybill_no = r.number GROUP BY ALL)
    SELECT waybill_no, origin_no, if(origin_no IS NULL, NULL, steps)::INT AS hops, origin_no IS NULL AS looped,
           coalesce(origin_no IN (SELECT tracking_no FROM settlement_history), false) AS origin_settled
    FROM walks
""")


def reconcile_reissue_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare settled and invoiced amounts per parcel, where a parcel is a connected component of the reissue graph.

    Returns one row per component, identified by its smallest shipment number.
    """
    settlements, invoices = Snapshot(spark, snapshot_dir).masters()
    edges_df = reissues.build_reissue_edges(invoices, "replaces_no")
    return reissues.reconcile_groups(edges_df, settlements, invoices, "amount_cents")


RECONCILE_REISSUE_GROUPS_SQL = with_ctes("""
    WITH RECURSIVE edges AS (
        SELECT waybill_no AS a, replaces_no AS b FROM invoice_master WHERE replaces_no IS NOT NULL
        UNION ALL SELECT replaces_no, waybill_no FROM invoice_master WHERE replaces_no IS NOT NULL),
    reached AS (SELECT a, a AS b FROM edges UNION SELECT r.a, e.b FROM reached r JOIN edges e ON e.a = r.b)
    SELECT group_no, count(*) AS numbers, count(tracking_no) AS settlements, count(waybill_no) AS invoices,
           coalesce(sum(s.amount_cents), 0)::BIGINT AS settled_cents,
           coalesce(sum(i.amount_cents), 0)::BIGINT AS invoiced_cents
    FROM (SELECT a, min(b) AS group_no FROM reached GROUP BY a)
    LEFT JOIN settlement_master s ON tracking_no = a LEFT JOIN invoice_master i ON waybill_no = a
    GROUP BY ALL
""")


def explain_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Break down each month's gap count and amount by ``cause``.

    The causes are a reissue, a malformed key and a typo; all other gaps are ``unexplained``.
    """
    return gaps_by_cause(
        *Snapshot(spark, snapshot_dir).masters(), "amount_cents", "replaces_no"
    )


EXPLAIN_GAPS_SQL = with_ctes(f"""
    SELECT gap, year, month,
           CASE WHEN shipment_no IN (
                    SELECT unnest([waybill_no, origin_no]) FROM ({RESOLVE_REISSUE_CHAINS_SQL}) WHERE origin_settled)
                THEN 'reissued'
                WHEN shipment_no IN (SELECT unnest([tracking_no, waybill_no]) FROM ({NEAR_MISS_KEYS_SQL}))
                THEN 'damaged_key'
                WHEN shipment_no IN (SELECT unnest([tracking_no, waybill_no]) FROM ({MISTYPED_KEYS_SQL}))
                THEN 'mistyped_key' ELSE 'unexplained' END AS cause,
           count(*) AS n, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
    FROM all_gaps GROUP BY 1, 2, 3, 4
""")
