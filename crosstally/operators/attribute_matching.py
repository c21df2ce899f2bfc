"""Suggest invoices for unmatched settlements by parcel attributes when the join keys are unrecoverable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import all_of, column, columns
from crosstally.operators.ordered_groups import (
    SLICE_ROWS,
    OrderedGroups,
    next_non_null,
    group_aggregate,
    previous_non_null,
)
from crosstally.operators.reconciliation import INVOICE_ONLY, SETTLEMENT_ONLY
from crosstally.operators.schemas import union_all
from crosstally.workspace import checkpoint, materialize


def find_nearest_invoices(
    gaps_df: DataFrame,
    attributes: Sequence[str],
    amount_col: str,
    days_before: int = 31,
    days_after: int = 62,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the candidate invoice with the nearest amount for each unmatched settlement.

    Candidates have equal, non-null ``attributes`` and a date within the window around the settlement date.
    If distances are tied, or undefined because an amount is null, the smallest waybill number is chosen.

    Pairs are never enumerated. Settlements with the same date and attributes share their candidates, so both
    sides are sorted together by amount and each settlement is compared with the previous and next invoice.
    """
    eligible_df = checkpoint(
        gaps_df.filter(
            all_of(value.isNotNull() for value in columns(attributes))
        ).select(
            "gap",
            "shipment_no",
            *columns(attributes),
            F.col("business_date").cast("date").alias("day"),
            column(amount_col).alias("cents"),
        )
    )
    settlements_df = eligible_df.filter(
        F.col("gap") == SETTLEMENT_ONLY
    ).withColumnRenamed("day", "settled_day")
    date_range = F.sequence(
        F.date_sub("settled_day", days_before), F.date_add("settled_day", days_after)
    )
    # Materialize the calendar so Spark knows its size and broadcasts it instead of shuffling by day.
    calendar_df = materialize(
        settlements_df.select("settled_day")
        .distinct()
        .withColumn("day", F.explode(date_range))
    )
    block_cols = [*attributes, "settled_day"]
    candidates_df = (
        eligible_df.filter(F.col("gap") == INVOICE_ONLY)
        .join(calendar_df, "day")
        .groupBy(*columns(block_cols), "cents")
        .agg(F.min("shipment_no").alias("waybill_no"), F.count("*").alias("invoices"))
        .withColumn(
            "offer", F.when(F.col("cents").isNotNull(), F.struct("cents", "waybill_no"))
        )
    )
    combined_df = checkpoint(union_all([settlements_df, candidates_df]))
    ordered_groups = OrderedGroups.of(
        combined_df, block_cols, ["cents", "shipment_no"], slice_rows
    )
    neighbours_df = ordered_groups.annotate(
        below=previous_non_null("offer"),
        above=next_non_null("offer"),
        candidates=group_aggregate(F.sum, "invoices"),
        smallest=group_aggregate(F.min, "waybill_no"),
    ).rows

    def build_sort_key(neighbour_col: str) -> Column:
        distance = F.abs(F.col("cents") - F.col(f"{neighbour_col}.cents"))
        return F.when(
            distance.isNotNull(),
            F.struct(distance.alias("distance"), F.col(f"{neighbour_col}.waybill_no")),
        )

    nearest = F.least(build_sort_key("below"), build_sort_key("above"))
    return neighbours_df.filter(
        F.col("shipment_no").isNotNull() & F.col("candidates").isNotNull()
    ).select(
        F.col("shipment_no").alias("tracking_no"),
        F.coalesce(nearest["waybill_no"], F.col("smallest")).alias("waybill_no"),
        nearest["distance"].alias("amount_distance"),
        "candidates",
    )
