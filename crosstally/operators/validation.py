"""Validate the rows of an extract and audit those that are rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.columns import any_of, column, columns, with_pushdown_barrier
from crosstally.functions.dates import parse_date
from crosstally.functions.months import MONTH_COLUMNS, with_month
from crosstally.functions.text import is_floating

NULL_KEY = "null_key"
BAD_DATE = "bad_date"

# Columns added during a load, whether persisted or temporary.
RESERVED_COLUMNS = (*MONTH_COLUMNS, "_rank", "_origin", "_file", "_load")


class MissingColumnsError(ValueError):
    """Raised when an extract is missing one of its feed's key or date columns."""

    def __init__(self, feed: str, missing: Sequence[str], available: Sequence[str]):
        super().__init__(
            f"Feed {feed!r} is missing the columns {list(missing)}; available are {list(available)}"
        )
        self.missing = list(missing)
        self.available = list(available)


def require_columns(df: DataFrame, feed: Feed) -> None:
    """Raise `MissingColumnsError` unless the key and date columns are present under their exact names."""
    missing = [name for name in feed.required_columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(feed.name, missing, df.columns)


def business_date(df: DataFrame, feed: Feed) -> Column:
    """Return the parsed date of a raw row, or null if it cannot be parsed."""
    require_columns(df, feed)
    return parse_date(
        column(feed.date_column), df.schema[feed.date_column].dataType, feed.date_form
    )


def lacks_key(df: DataFrame, feed: Feed) -> Column:
    """Check whether any key column is null or NaN. Empty and whitespace-only strings are valid keys."""
    require_columns(df, feed)
    float_keys = [name for name in feed.keys if is_floating(df.schema[name].dataType)]
    return any_of(
        [key.isNull() for key in columns(feed.keys)]
        + [F.isnan(key) for key in columns(float_keys)]
    )


def rejection_reason_expr(has_null_key: Column, date: Column) -> Column:
    """Return a row's rejection reason, or null if it is valid. A null key takes precedence over a bad date."""
    return F.when(has_null_key, NULL_KEY).when(date.isNull(), BAD_DATE)


def with_rejection_reason(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``rejection_reason`` column to raw rows using `rejection_reason_expr`."""
    reason = rejection_reason_expr(lacks_key(df, feed), business_date(df, feed))
    return df.withColumn("rejection_reason", with_pushdown_barrier(reason))


def valid_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows with a complete key and a valid date, parsing the date and adding ``year`` and ``month``."""
    parsed_df = df.filter(~lacks_key(df, feed)).withColumn(
        feed.date_column, with_pushdown_barrier(business_date(df, feed))
    )
    valid_df = parsed_df.withColumnRenamed(feed.date_column, feed.date).filter(
        column(feed.date).isNotNull()
    )
    if reserved := [
        name for name in valid_df.columns if name.lower() in RESERVED_COLUMNS
    ]:
        raise ValueError(
            f"The names {reserved} are reserved; rename them or set the feed's parsed_date_column"
        )
    return with_month(valid_df, feed.date)


def rejected_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that `valid_rows` drops, unmodified, with their ``rejection_reason``."""
    return with_rejection_reason(df, feed).dropna(subset="rejection_reason")


def rejection_counts() -> list[Column]:
    """Return aggregates over ``rejection_reason`` that count the rows read, rejected for each reason, and kept."""
    reason = F.col("rejection_reason")
    return [
        F.count("*").alias("rows_read"),
        F.count_if(reason == NULL_KEY).alias("null_keys"),
        F.count_if(reason == BAD_DATE).alias("bad_dates"),
        F.count_if(reason.isNull()).alias("rows_kept"),
    ]


def rejection_audit(
    df: DataFrame, feed: Feed, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `rejection_counts` for each group of raw rows, for example per file."""
    return with_rejection_reason(df, feed).groupBy(*group_cols).agg(*rejection_counts())


def batch_periods(
    valid_df: DataFrame, feed: Feed, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows and distinct keys for each month in a batch."""
    key_counts_df = valid_df.groupBy(
        *group_cols, *MONTH_COLUMNS, *columns(feed.keys)
    ).agg(F.count("*").alias("_copies"))
    return key_counts_df.groupBy(*group_cols, *MONTH_COLUMNS).agg(
        F.sum("_copies").alias("n"), F.count("*").alias("distinct_keys")
    )
