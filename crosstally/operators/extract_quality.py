"""Pre-load data quality checks for extracts: schema drift, duplicate files, late-arriving rows and dirty values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crosstally.functions.columns import column, columns, row_hash, total
from crosstally.functions.dates import DateCandidates, parse_date_candidates
from crosstally.functions.months import month_label, month_number
from crosstally.functions.text import strip
from crosstally.operators.ordered_groups import (
    SLICE_ROWS,
    OrderedGroups,
    group_aggregate,
    previous_non_null,
)

_FINGERPRINT_WORDS = 2


def detect_header_changes(
    files_df: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the columns each file (``feed``, ``file_id``, ``headers``) adds or removes since the feed's previous file."""
    comparable_df = files_df.select(
        "feed", "file_id", F.array_distinct(F.array_compact("headers")).alias("names")
    ).filter(F.col("feed").isNotNull() & (F.size("names") > 0))
    headers_df = comparable_df.select(
        "feed", "file_id", F.struct("file_id", "names").alias("this")
    )
    feed_groups = OrderedGroups.of(headers_df, ["feed"], ["file_id"], slice_rows)
    pairs_df = feed_groups.annotate(last=previous_non_null("this")).rows.filter(
        F.col("last").isNotNull()
    )

    def diff_headers(present_in: str, absent_from: str, change_type: str) -> Column:
        col_names = F.array_except(f"{present_in}.names", f"{absent_from}.names")
        return F.transform(
            col_names,
            lambda name: F.struct(
                name.alias("column_name"), F.lit(change_type).alias("change")
            ),
        )

    changes = F.concat(
        diff_headers("this", "last", "added"), diff_headers("last", "this", "removed")
    )
    return pairs_df.select(
        "feed",
        "file_id",
        F.col("last.file_id").alias("previous_file_id"),
        F.inline(changes),
    )


def compute_file_fingerprints(df: DataFrame) -> DataFrame:
    """Compute the row count ``n`` and a 128-bit ``fingerprint`` of all other columns for each ``file_id``.

    The columns must include the row number. Row hashes are combined by XOR, so a file of any size is
    aggregated map-side and only fingerprints are shuffled.
    """
    hash_words = [
        F.bit_xor(row_hash(df.drop("file_id").schema, seed))
        for seed in range(_FINGERPRINT_WORDS)
    ]
    return df.groupBy("file_id").agg(
        F.count("*").alias("n"), F.array(*hash_words).alias("fingerprint")
    )


def find_duplicate_files(
    fingerprints_df: DataFrame,
    group_cols: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the files whose cells exactly duplicate an earlier file's, with the earliest as ``original_file_id``."""
    fingerprint_groups = OrderedGroups.of(
        fingerprints_df, [*group_cols, "n", "fingerprint"], ["file_id"], slice_rows
    )
    with_original_df = fingerprint_groups.annotate(
        original_file_id=group_aggregate(F.min, "file_id")
    ).rows
    return with_original_df.filter(F.col("file_id") > F.col("original_file_id")).select(
        *group_cols, "file_id", "original_file_id", "n"
    )


def build_arrival_triangle(
    valid_df: DataFrame, date_col: str, arrival_col: str
) -> DataFrame:
    """Count rows per business month and arrival delay in months, with the cumulative share of the month's rows."""
    business_month = month_number(column(date_col))
    counts_df = valid_df.groupBy(
        business_month.alias("own"),
        (month_number(column(arrival_col)) - business_month).alias("months_late"),
    ).count()
    month_window = Window.partitionBy("own")
    cumulative_share = F.sum("count").over(month_window.orderBy("months_late")) / F.sum(
        "count"
    ).over(month_window)
    period = month_label(F.col("own")).alias("period")
    return counts_df.select(
        period,
        "months_late",
        F.col("count").alias("n"),
        cumulative_share.alias("share_arrived"),
    )


def profile_text(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and padded counts, exact cardinality, max length and most frequent value."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    cells = [
        F.struct(F.lit(index).alias("at"), column(name).alias("value"))
        for index, name in enumerate(string_cols)
    ]
    frequencies_df = df.select(F.inline(F.array(*cells))).groupBy("at", "value").count()
    # Add a zero count per column so that the columns of an empty table still appear in the profile.
    zero_counts_df = df.sparkSession.range(len(string_cols), numPartitions=1).select(
        F.col("id").cast("int").alias("at"), F.lit(0).alias("count")
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    profile_df = (
        frequencies_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("at")
        .agg(
            total(count).alias("n"),
            total(F.when(value.isNull(), count)).alias("nulls"),
            total(F.when(strip(value) == "", count)).alias("blanks"),
            total(F.when((strip(value) != "") & (strip(value) != value), count)).alias(
                "padded"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_n"),
        )
    )
    return profile_df.withColumn(
        "at", F.get(F.lit(string_cols), "at")
    ).withColumnRenamed("at", "column_name")


def explain_dates(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Parse dates with no declared format into ``output_col``, adding the matched ``form`` and an ``ambiguous`` flag."""
    dates_by_form = {form: F.col(f"_{form}") for form in DateCandidates._fields}
    candidates_df = df.withColumns(
        {
            f"_{form}": date
            for form, date in parse_date_candidates(column(text_col))._asdict().items()
        }
    )
    matched_forms = (
        F.when(date.isNotNull(), form) for form, date in dates_by_form.items()
    )
    return candidates_df.select(
        *columns(df.columns),
        F.coalesce(*dates_by_form.values()).alias(output_col),
        F.coalesce(*matched_forms, F.lit("unreadable")).alias("form"),
        F.coalesce(
            dates_by_form["month_first"] != dates_by_form["day_first"], F.lit(False)
        ).alias("ambiguous"),
    )
