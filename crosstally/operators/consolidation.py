"""Deduplication and upsert conflict resolution for rows that share a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.columns import all_of, columns, quote_identifier
from crosstally.functions.months import MONTH_COLUMNS
from crosstally.operators.schemas import union_all

_STORED, _REMOVED, _INCOMING = range(3)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most that many rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*columns(group_cols)).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def keep_last(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values in each group."""
    return top_per_group(
        df, group_cols, [col.desc() for col in columns(order_cols)], 1, "_rank"
    ).drop("_rank")


def deduplicate_batch(
    valid_df: DataFrame, feed: Feed, load_order: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert: the last loaded row per key and month."""
    return keep_last(valid_df, [*feed.keys, *MONTH_COLUMNS], load_order)


def deduplicate_batch_with_counts(
    valid_df: DataFrame, feed: Feed, load_order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `deduplicate_batch` and add ``copies``, the number of input rows per key and month."""
    group_cols = [*feed.keys, *MONTH_COLUMNS]
    payload = F.struct(
        *columns(name for name in valid_df.columns if name not in group_cols)
    )
    latest_payload = F.max_by(payload, F.struct(*columns(load_order)))
    deduplicated_df = valid_df.groupBy(*columns(group_cols)).agg(
        latest_payload.alias("_winner"), F.count("*").alias("copies")
    )
    return deduplicated_df.select(*columns(group_cols), "_winner.*", "copies")


def latest_per_key(history_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the master records: the latest row per key by business date, not by load order."""
    return keep_last(history_df, feed.keys, [feed.date])


def union_changes(
    stored_df: DataFrame, incoming_df: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Union stored rows, incoming rows and keys to delete by column name, tagging their origin for `apply_changes`."""
    dfs_by_origin = {_STORED: stored_df, _REMOVED: removed, _INCOMING: incoming_df}
    return union_all(
        df.withColumn("_origin", F.lit(origin))
        for origin, df in dfs_by_origin.items()
        if df is not None
    )


def apply_changes(changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge the rows tagged by `union_changes`. For each key, an incoming row or a delete supersedes the stored rows."""
    precedence = F.rank().over(
        Window.partitionBy(*columns(key_cols)).orderBy(F.desc("_origin"))
    )
    return (
        changes_df.withColumn("_rank", precedence)
        .filter(f"_rank = 1 AND _origin != {_REMOVED}")
        .drop("_rank", "_origin")
    )


def drop_superseded_rows(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    join_keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    wins_ties: bool,
) -> DataFrame:
    """Return the incoming rows that are newer by ``order_cols`` than the matching stored row, or have no match.

    Ties are kept if ``wins_ties`` is set. Nulls in a stored row's order columns sort before any other value.
    """
    # An anti join cannot broadcast its left side. Pre-filtering with a semi join lets Spark broadcast the
    # incoming keys and avoids shuffling a large stored table.
    existing_df = stored_df.join(
        incoming_df.select(*columns(join_keys)), list(join_keys), "left_semi"
    )
    existing_df = existing_df.select(
        *columns(join_keys), F.struct(*columns(order_cols)).alias("_rank")
    ).alias("rival")
    updates_df = incoming_df.withColumn("_rank", F.struct(*columns(order_cols))).alias(
        "challenger"
    )
    keys_match = all_of(
        F.col(f"challenger.{quote_identifier(name)}")
        == F.col(f"rival.{quote_identifier(name)}")
        for name in join_keys
    )
    stored_rank = F.col("rival._rank")
    incoming_rank = F.col("challenger._rank")
    is_superseded = (
        stored_rank > incoming_rank if wins_ties else stored_rank >= incoming_rank
    )
    return updates_df.join(existing_df, keys_match & is_superseded, "left_anti").drop(
        "_rank"
    )
