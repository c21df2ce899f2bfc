"""Prefilter rows to reduce shuffle size when only a few keys need to be shuffled.

Those keys are computed from the key columns alone, and a Bloom filter built from them splits the table during the scan.
The filter only selects rows for exact processing, so false positives cost time but never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import any_of, columns
from crosstally.operators.reconciliation import join_key_columns
from crosstally.operators.sketches import KeyFilter
from crosstally.operators.views import FeedView
from crosstally.workspace import staged

# Up to this size, shuffling the whole table is faster than running the prefilter jobs.
SMALL_TABLE_BYTES = 8 * 1024 * 1024

# Caps the Bloom filter at 32 MB. Beyond about 16 million keys, the false positive rate rises instead of the size.
_MOST_BLOCKS = 2**20


def is_small(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate is within `SMALL_TABLE_BYTES`. Does not trigger a job."""
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= SMALL_TABLE_BYTES
    )


def split_by_key_hash(
    rows: DataFrame, key: Sequence[Column], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``xxhash64`` of ``key`` may be in the materialized ``hashes_df``, and the rest."""
    bloom_filter = KeyFilter.of(hashes_df, _MOST_BLOCKS)
    flagged_df = replace(bloom_filter, blocks=F.broadcast(bloom_filter.blocks)).screen(
        rows, F.xxhash64(*key), "_passes"
    )
    return flagged_df.filter("_passes").drop("_passes"), flagged_df.filter(
        "NOT _passes"
    ).drop("_passes")


def prefilter_for_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop nearly all ``rows`` with no join match in ``lookup_df``, a materialized table with the same key types."""
    return (
        rows
        if is_small(rows)
        else split_by_key_hash(
            rows, columns(on), lookup_df.select(F.xxhash64(*columns(on)))
        )[0]
    )


@contextmanager
def split_repeated(
    rows: DataFrame, group: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Yield the possible duplicates by ``group`` and the rows known to be unique. A small table is not split."""
    if is_small(rows):
        yield rows, None
        return
    counts_df = rows.groupBy(F.xxhash64(*columns(group)).alias("digest")).count()
    with staged(counts_df.filter("count > 1").select("digest")) as duplicate_hashes_df:
        yield split_by_key_hash(rows, columns(group), duplicate_hashes_df)


@contextmanager
def without_sure_matches(
    ours: FeedView, theirs: FeedView
) -> Iterator[Sequence[FeedView]]:
    """Yield both views with nearly all matched keys dropped. A key is dropped from both or neither, preserving gaps."""
    views = (ours, theirs)
    if all(is_small(view.rows) for view in views):
        yield views
        return
    key_cols = list(join_key_columns(ours, theirs))
    left_df, right_df = (
        view.rows.select(*view.key_parts, F.lit(side))
        for side, view in enumerate(views, 1)
    )
    keys_df = (
        left_df.union(right_df)
        .toDF(*key_cols, "sides")
        .groupBy(key_cols)
        .agg(F.bit_or("sides").alias("sides"))
    )
    unmatched_df = keys_df.filter(
        (F.bit_count("sides") == 1)
        | any_of(key_col.isNull() for key_col in columns(key_cols))
    )
    with staged(
        unmatched_df.select(F.xxhash64(*key_cols).alias("digest"))
    ) as hashes_df:
        yield [
            replace(
                view, rows=split_by_key_hash(view.rows, view.key_parts, hashes_df)[0]
            )
            for view in views
        ]
