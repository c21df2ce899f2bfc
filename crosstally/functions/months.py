"""Calendar month helpers: partition columns, sequential month numbers and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import column

Month = tuple[int, int]

MONTH_COLUMNS = ("year", "month")


def with_month(df: DataFrame, date_column: str) -> DataFrame:
    """Add ``year`` and ``month`` partition columns derived from ``date_column``."""
    return df.withColumns(
        {"year": F.year(column(date_column)), "month": F.month(column(date_column))}
    )


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a `month_number` as ``YYYY-MM``."""
    return period_label(F.floor(month_index / 12), month_index % 12 + 1)


def period_label(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Format a year and month as ``YYYY-MM``."""
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))
