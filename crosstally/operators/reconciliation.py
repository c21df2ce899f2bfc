"""Reconcile two ledgers to find records that exist in only one of them.

Keys are compared as exact strings and match across all months. Both ledgers grow over time, so the joins
use no hints: each shuffles on the join key, which is unique in a master table and cannot cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import all_of, column, columns, quote_identifier
from crosstally.functions.months import MONTH_COLUMNS, with_month
from crosstally.operators.schemas import union_with_source_label
from crosstally.operators.views import MASTER, FeedView

MATCHED = "matched"
SETTLEMENT_ONLY = "settlement_only"
INVOICE_ONLY = "invoice_only"

# The only expense status for which a settlement needs no follow-up.
NO_DIFFERENCE = "No Difference"


def is_uncleared(status: Column) -> Column:
    """Return true unless the status is exactly `NO_DIFFERENCE`. Null and unknown statuses count as uncleared."""
    return ~status.cast("string").eqNullSafe(NO_DIFFERENCE)


def join_key_columns(view: FeedView, other: FeedView) -> dict[str, Column]:
    if len(view.feed.keys) != len(other.feed.keys):
        raise ValueError(
            f"The keys {view.feed.keys} and {other.feed.keys} have different numbers of columns"
        )
    return {f"_key_{i}": key_col for i, key_col in enumerate(view.key_parts)}


def find_unmatched(view: FeedView, other: FeedView) -> FeedView:
    """Return the rows of ``view`` with no matching key in ``other``, keeping all columns."""
    other_keys = join_key_columns(other, view)
    keys_df = other.rows.select(
        *(key_col.alias(name) for name, key_col in other_keys.items())
    )
    condition = all_of(
        key_col == F.col(name)
        for name, key_col in join_key_columns(view, other).items()
    )
    return replace(
        view,
        rows=view.rows.join(
            keys_df if other.layer == MASTER else keys_df.distinct(),
            condition,
            "left_anti",
        ),
    )


def sort_by_date(view: FeedView) -> DataFrame:
    """Sort rows by date. The key breaks ties, so the sort can split a month of any size across partitions."""
    return view.rows.orderBy(column(view.feed.date), *columns(view.feed.keys))


def full_outer_join_masters(settlements: FeedView, invoices: FeedView) -> DataFrame:
    """Return one row per key in either master table, with ``_key``, ``_state``, ``settlement.*`` and ``invoice.*``."""
    if not settlements.layer == invoices.layer == MASTER:
        raise ValueError(
            "Only masters can be laid side by side: repeated keys would multiply"
        )
    left_keys = join_key_columns(settlements, invoices)
    right_keys = join_key_columns(invoices, settlements)
    left_df = settlements.rows.withColumns(
        {**left_keys, "_settled": F.lit(True)}
    ).alias("settlement")
    right_df = invoices.rows.withColumns(
        {**right_keys, "_invoiced": F.lit(True)}
    ).alias("invoice")
    state = (
        F.when(F.col("_invoiced").isNull(), SETTLEMENT_ONLY)
        .when(F.col("_settled").isNull(), INVOICE_ONLY)
        .otherwise(MATCHED)
    )
    return left_df.join(right_df, list(left_keys), "full").withColumns(
        {"_key": F.concat_ws("|", *left_keys), "_state": state}
    )


def union_gaps(
    settlement_gaps: FeedView, invoice_gaps: FeedView, carried: Sequence[str] = ()
) -> DataFrame:
    """Union two `find_unmatched` results into the output schema of `find_gap_rows`."""
    views_by_gap = {SETTLEMENT_ONLY: settlement_gaps, INVOICE_ONLY: invoice_gaps}
    projected_dfs = {
        gap: view.rows.select(
            view.key_text.alias("shipment_no"),
            column(view.feed.date).alias("business_date"),
            *columns(name for name in carried if name in view.rows.columns),
        )
        for gap, view in views_by_gap.items()
    }
    return with_month(union_with_source_label("gap", projected_dfs), "business_date")


def find_gap_rows(
    settlements: FeedView, invoices: FeedView, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the unmatched rows from both sides, regardless of status.

    Columns: ``gap``, ``shipment_no``, ``business_date``, the ``carried`` pass-through columns, ``year`` and ``month``.
    Two master tables are scanned and shuffled once for both directions; a history table requires two anti joins.
    """
    if not settlements.layer == invoices.layer == MASTER:
        return union_gaps(
            find_unmatched(settlements, invoices),
            find_unmatched(invoices, settlements),
            carried,
        )

    def coalesce_sides(settlement_col: str, invoice_col: str) -> Column:
        sides = [
            ("settlement", settlements, settlement_col),
            ("invoice", invoices, invoice_col),
        ]
        return F.coalesce(
            *(
                f"{side}.{quote_identifier(name)}"
                for side, view, name in sides
                if name in view.rows.columns
            )
        )

    gaps_df = full_outer_join_masters(settlements, invoices).filter(
        F.col("_state") != MATCHED
    )
    projected_df = gaps_df.select(
        F.col("_state").alias("gap"),
        F.col("_key").alias("shipment_no"),
        coalesce_sides(settlements.feed.date, invoices.feed.date).alias(
            "business_date"
        ),
        *(coalesce_sides(name, name).alias(name) for name in carried),
    )
    return with_month(projected_df, "business_date")


def count_gaps(gaps_df: DataFrame) -> DataFrame:
    """Count `find_gap_rows` output, grouped and sorted by direction and month. Months without gaps are omitted."""
    return (
        gaps_df.groupBy("gap", *MONTH_COLUMNS)
        .agg(F.count("*").alias("n"))
        .orderBy("gap", *MONTH_COLUMNS)
    )


def build_ledger(settlements: FeedView, invoices: FeedView) -> DataFrame:
    """Return one row per shipment with its settlement, its invoice and the difference between their amounts."""
    settled_cents = F.col("settlement.amount_cents")
    invoiced_cents = F.col("invoice.amount_cents")
    return full_outer_join_masters(settlements, invoices).select(
        F.col("_key").alias("shipment_no"),
        F.col("_state").alias("state"),
        F.col(f"settlement.{quote_identifier(settlements.feed.date)}").alias(
            "settled_on"
        ),
        "settlement.expense_status",
        settled_cents.alias("settled_cents"),
        F.col(f"invoice.{quote_identifier(invoices.feed.date)}").alias("invoiced_on"),
        "invoice.carrier",
        invoiced_cents.alias("invoiced_cents"),
        (settled_cents - invoiced_cents).alias("difference_cents"),
    )
