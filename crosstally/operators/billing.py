"""Billing amount and completeness checks on stored ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.columns import column, columns, total
from crosstally.functions.months import (
    MONTH_COLUMNS,
    month_label,
    month_number,
    with_month,
)
from crosstally.operators.ordered_groups import (
    SLICE_ROWS,
    OrderedGroups,
    group_aggregate,
)
from crosstally.operators.reconciliation import MATCHED, NO_DIFFERENCE
from crosstally.operators.views import FeedView


def total_differences(ledger_df: DataFrame) -> DataFrame:
    """Aggregate the amount differences of matched pairs by carrier and settlement month.

    ``mislabelled`` counts the pairs whose amounts differ although their status reports no difference.
    """
    difference = F.col("difference_cents")
    matched_df = with_month(ledger_df.filter(F.col("state") == MATCHED), "settled_on")
    return matched_df.groupBy("carrier", *MONTH_COLUMNS).agg(
        F.count("*").alias("pairs"),
        F.count_if(difference.isNull()).alias("unpriced"),
        F.count_if(difference != 0).alias("differing"),
        total(F.when(difference > 0, difference)).alias("over_cents"),
        total(F.when(difference < 0, -difference)).alias("under_cents"),
        F.count_if(
            (difference != 0) & (F.col("expense_status") == NO_DIFFERENCE)
        ).alias("mislabelled"),
    )


def total_surcharges(surcharges: FeedView, ledger_df: DataFrame) -> DataFrame:
    """Aggregate surcharge counts and amounts by month and the ledger ``state`` of the parcel (the first key column).

    The state ``unknown`` marks orphaned fees, whose parcel is in neither ledger. Fees are pre-aggregated
    by parcel and month so that a shared shipment number cannot skew the join.
    """
    parcel_fees_df = surcharges.rows.groupBy(
        surcharges.key_parts[0].alias("shipment_no"), *MONTH_COLUMNS
    ).agg(F.count("*").alias("fees"), total("amount_cents").alias("amount_cents"))
    return (
        parcel_fees_df.join(ledger_df, "shipment_no", "left")
        .groupBy(*MONTH_COLUMNS, F.coalesce("state", F.lit("unknown")).alias("state"))
        .agg(
            F.count("*").alias("parcels"),
            total("fees").alias("fees"),
            total("amount_cents").alias("amount_cents"),
        )
    )


def find_duplicate_billings(
    history_df: DataFrame, feed: Feed, amount_col: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the keys billed in multiple months, with the earlier amounts omitted from the deduplicated master."""
    key_cols = columns(feed.keys)
    bill_date = F.col("_bill.date")
    bill_cents = F.col("_bill.cents")
    bill = F.struct(column(feed.date).alias("date"), column(amount_col).alias("cents"))
    ordered_bills = OrderedGroups.of(
        history_df.select(*key_cols, bill.alias("_bill")),
        feed.keys,
        ["_bill"],
        slice_rows,
    )
    annotated_df = ordered_bills.annotate(
        _first=group_aggregate(F.min, "_bill"), _last=group_aggregate(F.max, "_bill")
    ).rows.withColumns(
        {
            "first_on": F.col("_first.date"),
            "last_on": F.col("_last.date"),
            "master_cents": F.col("_last.cents"),
        }
    )
    is_superseded = bill_date < F.col("last_on")
    return (
        annotated_df.filter(month_number("first_on") < month_number("last_on"))
        .groupBy(*key_cols, "first_on", "last_on", "master_cents")
        .agg(
            F.count_distinct(month_number(bill_date)).alias("months"),
            total(F.when(is_superseded, bill_cents)).alias("hidden_cents"),
            F.count_if(is_superseded & (bill_cents == F.col("master_cents"))).alias(
                "same_amount_rows"
            ),
        )
        .select(
            *key_cols,
            "months",
            "first_on",
            "last_on",
            "master_cents",
            "hidden_cents",
            "same_amount_rows",
        )
    )


def find_inactive_periods(
    history_df: DataFrame, feed: Feed, sender_col: str
) -> DataFrame:
    """Return each sender's ranges of consecutive missing months between two active months."""
    known_senders_df = history_df.filter(column(sender_col).isNotNull())
    monthly_counts_df = known_senders_df.groupBy(
        column(sender_col), month_number(column(feed.date)).alias("at")
    ).count()
    sender_window = Window.partitionBy(column(sender_col)).orderBy("at")
    lagged_df = monthly_counts_df.withColumn(
        "last", F.lag(F.struct("at", "count")).over(sender_window)
    )
    first_missing = F.col("last.at") + 1
    last_missing = F.col("at") - 1
    return lagged_df.filter(first_missing <= last_missing).select(
        column(sender_col),
        month_label(first_missing).alias("first_missing"),
        month_label(last_missing).alias("last_missing"),
        (last_missing - first_missing + 1).alias("months"),
        F.col("last.count").alias("rows_before"),
        F.col("count").alias("rows_after"),
    )
