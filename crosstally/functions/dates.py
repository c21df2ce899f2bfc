"""Business date parsing.

Each value is parsed independently of other rows and of the session time zone. Leading and trailing
whitespace is ignored. Invalid dates and values that do not fully match a format become null.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from crosstally.functions.text import as_text

# The date formats that a feed can declare.
YEAR_MONTH = "YYYYMM"
DAY_FIRST = "DD-MM-YYYY"

_YEAR = "((?!0000)[0-9]{4})"
_TIME = "( (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
_YEAR_FIRST = f"{_YEAR}-([0-9][0-9])-([0-9][0-9])"
_YEAR_LAST = f"([0-9][0-9]?)[-/.]([0-9][0-9]?)[-/.]{_YEAR}"
_PADDING = r"\p{IsWhite_Space}*+"


class DateCandidates(NamedTuple):
    """A string's parse result for each format, in the order of precedence used when no format is declared."""

    iso: Column
    month_first: Column
    day_first: Column


def parse_date_candidates(text: Column) -> DateCandidates:
    return DateCandidates(
        iso=_parse_with_pattern(text, _YEAR_FIRST + _TIME, "$1-$2-$3$4"),
        month_first=_parse_with_pattern(text, _YEAR_LAST + _TIME, "$3-$1-$2$4"),
        day_first=_parse_with_pattern(text, _YEAR_LAST + _TIME, "$3-$2-$1$4"),
    )


def parse_year_month(text: Column) -> Column:
    """Parse exactly six digits, such as ``202305``, as midnight on the first day of that month."""
    return _parse_with_pattern(text, _YEAR + "(0[1-9]|1[0-2])", "$1-$2")


def parse_day_first(text: Column) -> Column:
    """Parse ``15-03-2026``, ``15/3/2026``, ``15.3.2026`` or an ISO date, each with an optional time."""
    return _parse_with_pattern(
        text, f"(?:{_YEAR_LAST}|{_YEAR_FIRST}){_TIME}", "$3$4-$2$5-$1$6$7"
    )


def parse_undeclared(text: Column) -> Column:
    """Try the ISO, month-first and day-first formats in order, and return the first valid date."""
    return F.coalesce(*parse_date_candidates(text))


def parse_date(value: Column, data_type: DataType, date_format: str | None) -> Column:
    """Convert a column to ``timestamp_ntz``. Dates and timestamps are cast; other types are parsed as strings."""
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return F.when(F.year(value).between(1, 9999), value.cast("timestamp_ntz"))
    parse = {YEAR_MONTH: parse_year_month, DAY_FIRST: parse_day_first}.get(
        date_format, parse_undeclared
    )
    return parse(as_text(value, data_type))


def format_run_timestamp(run_time: datetime) -> str:
    """Format a run timestamp for use in report and archive file names."""
    return run_time.strftime("%Y%m%d_%H%M%S")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a wall-clock time; ``lit`` would tie it to a time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _parse_with_pattern(text: Column, pattern: str, iso_replacement: str) -> Column:
    """Rewrite a string to ISO format in one pass and cast it. A non-match leaves only dashes, which cast to null."""
    iso_text = F.regexp_replace(
        text, rf"(?s)\A(?:{_PADDING}{pattern}{_PADDING}\z|.*)", iso_replacement
    )
    return iso_text.try_cast("timestamp_ntz")
