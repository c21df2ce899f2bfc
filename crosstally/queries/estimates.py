"""Sketch-based estimates for sizing a load or setting a threshold without a full reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.operators import sketches
from crosstally.operators.reconciliation import build_ledger
from crosstally.operators.schemas import union_with_source_label
from crosstally.queries.snapshot import (
    HISTORY_TABLES,
    LEDGERS,
    PENDING_TABLES,
    Snapshot,
)
from crosstally.workspace import new_folder, write_table


def approx_distinct_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate distinct shipments per feed by month, year and ``all`` time, alongside the exact row count ``n``.

    Monthly sketches are stored and then merged to roll up to the longer periods.
    """
    histories = Snapshot(spark, snapshot_dir).histories()
    monthly_sketches_df = union_with_source_label(
        "feed",
        {view.feed.name: sketches.monthly_key_sketches(view) for view in histories},
    )
    return sketches.distinct_keys_by_period(
        write_table(monthly_sketches_df, new_folder(spark, "key_sketches")), ["feed"]
    )


def approx_ledger_overlap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate key cardinality and overlap for every pair among the history and pending tables.

    A single scan predicts how much of a load updates existing keys and how many gaps will remain.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    keys_by_table = {
        table_names[feed]: feed.keys
        for table_names in (HISTORY_TABLES, PENDING_TABLES)
        for feed in LEDGERS
    }
    return sketches.estimate_overlaps(
        {
            name: snapshot.table(name).select(*keys)
            for name, keys in keys_by_table.items()
        }
    )


def frequent_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find heavy-hitter keys (at least 1% of a feed's pending rows) and their ``estimated_rows``.

    These are placeholder keys, which a load deduplicates to one row per key and month.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    keys_by_feed = {
        feed.name: snapshot.table(PENDING_TABLES[feed]).select(*feed.keys)
        for feed in LEDGERS
    }
    return union_with_source_label(
        "feed",
        {
            name: sketches.find_heavy_hitters(keys_df)
            for name, keys_df in keys_by_feed.items()
        },
    )


def approx_difference_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th ``percentile`` of non-zero absolute amount differences per carrier.

    Use these to choose an outlier threshold for investigation.
    """
    return sketches.difference_percentiles(
        build_ledger(*Snapshot(spark, snapshot_dir).masters())
    )


def screen_incoming_invoices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run a cheap pre-check of pending waybills against a Bloom filter of all settled tracking numbers.

    If ``maybe_settled`` is false, the waybill is definitely unmatched. True may rarely be a false positive.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    incoming_df = snapshot.table("invoice_rows").dropna(subset="waybill_no")
    waybill_counts_df = incoming_df.groupBy("waybill_no").agg(F.count("*").alias("n"))
    return sketches.KeyFilter.of(snapshot.settled_numbers()).screen(
        waybill_counts_df, F.col("waybill_no"), "maybe_settled"
    )
