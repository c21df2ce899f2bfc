"""Compute expense status distributions and transitions for settlements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.columns import column, columns, total
from crosstally.functions.months import MONTH_COLUMNS
from crosstally.operators.ordered_groups import (
    SLICE_ROWS,
    OrderedGroups,
    previous_non_null,
)
from crosstally.operators.schemas import union_all

TOTAL = "TOTAL"


def count_by_status(
    df: DataFrame, status_col: str, month: int = 3, year: int | None = None
) -> DataFrame:
    """Count a month's rows per status, plus a `TOTAL` row, in descending order. Covers all years unless one is given.

    The total row is included even when it is 0, and is kept separate from a status with the same name.
    The filter is on the partition columns, so partition pruning limits a stored table's scan to those months.
    """
    if not 1 <= month <= 12:
        raise ValueError(f"There is no month {month}")
    month_df = df.filter(
        (F.col("month") == month)
        & (F.lit(True) if year is None else F.col("year") == year)
    )
    counts_df = month_df.groupBy(
        column(status_col).cast("string").alias(status_col)
    ).agg(F.count("*").alias("n"))
    total_df = counts_df.agg(
        F.lit(TOTAL).alias(status_col),
        total("n").alias("n"),
        F.lit(True).alias("_is_total"),
    )
    return (
        union_all([counts_df, total_df])
        .orderBy(F.desc("n"), F.desc("_is_total"), column(status_col))
        .drop("_is_total")
    )


def monthly_trend(df: DataFrame, status_col: str) -> DataFrame:
    """Count rows per month and status, with their ``share`` of the month and the month-over-month ``n_change``."""
    counts_df = df.groupBy(*MONTH_COLUMNS, column(status_col)).agg(
        F.count("*").alias("n")
    )
    prev_month_window = (
        Window.partitionBy(column(status_col))
        .orderBy(F.col("year") * 12 + F.col("month"))
        .rangeBetween(-1, -1)
    )
    return counts_df.withColumns(
        {
            "share": F.col("n") / F.sum("n").over(Window.partitionBy(*MONTH_COLUMNS)),
            "n_change": F.col("n")
            - F.coalesce(F.sum("n").over(prev_month_window), F.lit(0)),
        }
    )


def transitions(
    history_df: DataFrame,
    valid_df: DataFrame,
    feed: Feed,
    status_col: str,
    load_order: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Count the occurrences and distinct keys of each status transition.

    Within a key, stored rows come first, ordered by date, followed by incoming rows in load order.
    """
    state = F.struct(column(status_col).alias("status")).alias("_state")
    timeline_df = union_all(
        [
            history_df.select(
                *columns([*feed.keys, feed.date]),
                F.lit(False).alias("_incoming"),
                state,
            ),
            valid_df.select(
                *columns([*feed.keys, *load_order]),
                F.lit(True).alias("_incoming"),
                state,
            ),
        ]
    )
    ordered_groups = OrderedGroups.of(
        timeline_df, feed.keys, ["_incoming", feed.date, *load_order], slice_rows
    )
    transitions_df = ordered_groups.annotate(
        _before=previous_non_null("_state")
    ).rows.filter(F.col("_before").isNotNull())
    return (
        transitions_df.groupBy(
            *columns(feed.keys),
            F.col("_before.status").alias("from_status"),
            F.col("_state.status").alias("to_status"),
        )
        .agg(F.count("*").alias("_steps"))
        .groupBy("from_status", "to_status")
        .agg(total("_steps").alias("n"), F.count("*").alias("shipments"))
    )
