"""Audit the ingestion outcome of each incoming file and its rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crosstally.feeds import Feed
from crosstally.functions.cells import cell
from crosstally.functions.columns import any_of, with_pushdown_barrier, total
from crosstally.functions.dates import parse_date
from crosstally.functions.months import MONTH_COLUMNS, with_month
from crosstally.operators.routing import check_headers, with_feed
from crosstally.operators.schemas import union_all
from crosstally.operators.sheet_tables import TOO_MANY_COLUMNS
from crosstally.operators.validation import BAD_DATE, NULL_KEY, rejection_reason_expr
from crosstally.sources.xlsx_reader import MISSING_COLUMNS, MISSING_SHEET

SOUND = "sound"
FAULTY = "faulty"
UNROUTED = "unrouted"


def classify_files(
    files_df: DataFrame, sheets_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return each listed file's ``feed``, ``outcome``, ``fault`` and ``headers``, based on its decoded sheet."""
    outcome = F.when(F.col("fault").isNull(), SOUND).otherwise(FAULTY)
    routed_df = sheets_df.filter("is_head").select(
        "file_path", "feed", outcome.alias("outcome"), "fault", "headers"
    )
    unrouted_df = (
        with_feed(files_df, feeds)
        .filter("feed IS NULL")
        .select("file_path", F.lit(UNROUTED).alias("outcome"))
    )
    return union_all([routed_df, unrouted_df])


def audit_files(
    files_df: DataFrame, sheets_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Extend `classify_files` with each file's skip ``reason`` and its ``missing`` and ``available`` columns.

    Also counts the rows read, dropped and kept. ``months`` holds the file's kept row count per month.
    """

    def dispatch_by_feed(
        build_expr: Callable[[Feed], Column], data_type: str
    ) -> Column:
        branches = (
            F.when(F.col("feed") == feed.name, build_expr(feed)) for feed in feeds
        )
        return F.coalesce(*branches, F.lit(None).cast(data_type))

    def parse_feed_date(feed: Feed) -> Column:
        return parse_date(
            cell(feed.date_column)["cell_text"], StringType(), feed.date_form
        )

    has_null_key = dispatch_by_feed(
        lambda feed: any_of(cell(key).isNull() for key in feed.keys), "boolean"
    )
    date = dispatch_by_feed(parse_feed_date, "timestamp_ntz")
    dated_df = with_month(
        sheets_df.filter("NOT is_head").withColumn("date", with_pushdown_barrier(date)),
        "date",
    )
    rejection_reason = F.col("dropped")
    row_count = F.col("n")
    grouped = dated_df.groupBy(
        "file_path",
        rejection_reason_expr(has_null_key, F.col("date")).alias("dropped"),
        *MONTH_COLUMNS,
    )
    outcomes_df = classify_files(files_df, sheets_df, feeds)
    per_file_df = (
        union_all([outcomes_df, grouped.agg(F.count("*").alias("n"))])
        .groupBy("file_path")
        .agg(
            *(
                F.any_value(name, ignoreNulls=True).alias(name)
                for name in outcomes_df.columns[1:]
            ),
            total(row_count).alias("rows_read"),
            total(F.when(rejection_reason == NULL_KEY, row_count)).alias("null_keys"),
            total(F.when(rejection_reason == BAD_DATE, row_count)).alias("bad_dates"),
            total(F.when(rejection_reason.isNull(), row_count)).alias("rows_kept"),
            F.sort_array(
                F.collect_list(
                    F.when(
                        rejection_reason.isNull() & (row_count > 0),
                        F.struct(*MONTH_COLUMNS, row_count),
                    )
                )
            ).alias("months"),
        )
    )
    return check_headers(per_file_df, feeds).withColumn("reason", _skip_reason())


def _skip_reason() -> Column:
    reason = F.when(F.col("outcome") == UNROUTED, UNROUTED).when(
        F.col("outcome") == SOUND, None
    )
    for prefix in (MISSING_SHEET, MISSING_COLUMNS, TOO_MANY_COLUMNS):
        reason = reason.when(
            F.col("fault").startswith(prefix), prefix.replace(" ", "_")
        )
    return reason.otherwise("unreadable")


def audit_totals(audit_df: DataFrame) -> DataFrame:
    """Aggregate by feed and outcome: total ``files`` and dropped rows under a null month, and ``rows_kept`` per month."""
    exploded_df = audit_df.select("*", F.inline(F.array_prepend("months", F.lit(None))))
    rejected_totals = (total(name).alias(name) for name in ("null_keys", "bad_dates"))
    grouped = exploded_df.groupBy("feed", "outcome", *MONTH_COLUMNS)
    return grouped.agg(
        F.count("*").alias("files"), *rejected_totals, total("n").alias("rows_kept")
    )


def skipped_files(audit_df: DataFrame) -> DataFrame:
    """Return the files that were not loaded. ``missing`` and ``available`` are empty unless the reason is missing columns."""
    has_missing_columns = F.col("reason") == "missing_columns"
    empty_array = F.array().cast("array<string>")
    column_lists = {
        name: F.when(has_missing_columns, F.col(name)).otherwise(empty_array)
        for name in ("missing", "available")
    }
    return audit_df.filter(F.col("outcome") != SOUND).withColumns(column_lists)
