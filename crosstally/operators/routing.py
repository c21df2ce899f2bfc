"""Route files to feeds by file name and validate their headers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.text import base_name


def _matches_name_pattern(file_name: Column, feed: Feed) -> Column:
    return F.lower(file_name).contains(F.lower(F.lit(feed.name_pattern)))


def match_feed(file_name: Column, feeds: Sequence[Feed]) -> Column:
    """Return the name of the first feed whose pattern occurs in the file name (case-insensitive), or null."""
    return F.coalesce(
        *(F.when(_matches_name_pattern(file_name, feed), feed.name) for feed in feeds),
        F.lit(None).cast("string"),
    )


def feed_setting(
    feeds: Sequence[Feed], get_setting: Callable[[Feed], object], data_type: str
) -> Column:
    """Look up a setting for the feed named in each row's ``feed`` column."""
    cases = (
        F.when(F.col("feed") == feed.name, F.lit(get_setting(feed)).cast(data_type))
        for feed in feeds
    )
    return F.coalesce(*cases, F.lit(None).cast(data_type))


def with_feed(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the ``feed`` that matches each ``file_path``. Directory names are ignored."""
    return files_df.withColumn("feed", match_feed(base_name(F.col("file_path")), feeds))


def add_routing_columns(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the ``base_name`` of ``file_path``, its ``feed``, and a ``patterns_matched`` count to detect ambiguous names."""
    file_name = base_name(F.col("file_path"))
    match_count = sum(
        (_matches_name_pattern(file_name, feed).cast("int") for feed in feeds), F.lit(0)
    )
    return files_df.withColumns(
        {
            "base_name": file_name,
            "feed": match_feed(file_name, feeds),
            "patterns_matched": match_count,
        }
    )


def check_headers(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add each file's ``available`` columns and ``missing`` required columns, based on its ``feed`` and ``headers``."""
    available = F.array_compact(F.coalesce("headers", F.array().cast("array<string>")))
    required = feed_setting(
        feeds, lambda feed: list(feed.required_columns), "array<string>"
    )
    missing = F.filter(required, lambda name: ~F.array_contains(available, name))
    return files_df.withColumns({"missing": missing, "available": available})
