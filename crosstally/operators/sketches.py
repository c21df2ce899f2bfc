"""Approximate aggregations using small mergeable sketches, for queries that do not justify shuffling every key."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from crosstally.functions.columns import all_of, column, total
from crosstally.functions.months import MONTH_COLUMNS, period_label
from crosstally.operators.schemas import union_all
from crosstally.operators.views import FeedView

# 2^14 buckets give both HyperLogLog and Theta sketches a standard error of about 0.8%.
_LOG2_BUCKETS = 14

# A frequent-items sketch of this size has a count error below 0.05% of the total row count.
_TRACKED_KEYS = 8_192

# The rank error of an approximate percentile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1_000

# Table-wide sketches are merged in two stages so that no single task receives a sketch from every scan task.
_MERGE_GROUPS = 512


def _group_for_merge(keys_df: DataFrame) -> GroupedData:
    """Rename the single column to ``key``, drop nulls, and group by partition ID rather than by value."""
    return (
        keys_df.toDF("key")
        .dropna()
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
    )


def monthly_key_sketches(history: FeedView) -> DataFrame:
    """Return each month's row count ``n`` and a HyperLogLog ``sketch`` of its keys (about 8 KB)."""
    # Hash the keys first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(*history.key_parts), _LOG2_BUCKETS)
    return history.rows.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("n"), sketch.alias("sketch")
    )


def distinct_keys_by_period(
    sketches_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Roll up `monthly_key_sketches` into row counts and estimated ``distinct_keys`` per month, per year and overall."""
    periods = F.array(period_label(), F.lpad("year", 4, "0"), F.lit("all"))
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy(*group_cols, "period")
        .agg(
            total("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
        )
        .withColumn("distinct_keys", F.least("distinct_keys", "n"))
    )


def estimate_overlaps(key_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the cardinality of both sets and their intersection for each pair of single-column key tables."""
    sketch = F.theta_sketch_agg(F.xxhash64("key"), _LOG2_BUCKETS)
    partials_df = union_all(
        _group_for_merge(df).agg(sketch.alias(name)).drop("group")
        for name, df in key_sets.items()
    )
    merged_df = partials_df.agg(
        *(
            F.theta_union_agg(column(name), _LOG2_BUCKETS).alias(name)
            for name in key_sets
        )
    )

    def estimate_pair(left: str, right: str) -> Column:
        cardinalities = [
            F.theta_sketch_estimate(column(name)) for name in (left, right)
        ]
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(column(left), column(right))
        )
        return F.struct(
            F.lit(left).alias("left_table"),
            F.lit(right).alias("right_table"),
            cardinalities[0].alias("left_keys"),
            cardinalities[1].alias("right_keys"),
            F.least(intersection_size, *cardinalities).alias("shared_keys"),
        )

    pairs = [
        estimate_pair(left, right)
        for left, right in itertools.combinations(sorted(key_sets), 2)
    ]
    return merged_df.select(F.inline(F.array(*pairs)))


def find_heavy_hitters(keys_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every key with at least ``min_share`` of a single-column table's non-null rows, and none below half that."""
    if not 40 / _TRACKED_KEYS <= min_share <= 1:
        raise ValueError(f"A share of {min_share} is finer than the sketch can tell")
    sketch = F.expr(f"approx_top_k_accumulate(key, {_TRACKED_KEYS})")
    partials_df = _group_for_merge(keys_df).agg(
        F.count("*").alias("n"), sketch.alias("sketch")
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_KEYS}), {math.ceil(2 / min_share)})"
    )
    # Group by a constant so that an empty table, which has no sketch to combine, produces no row.
    summary_df = partials_df.groupBy(F.lit(True)).agg(
        total("n").alias("feed_rows"), top_k.alias("leaders")
    )
    return (
        summary_df.select("feed_rows", F.inline("leaders"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("feed_rows"))
        .select(
            F.col("item").alias("shipment_no"),
            "feed_rows",
            F.col("count").alias("estimated_rows"),
        )
    )


def difference_percentiles(
    ledger_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of a ledger's absolute non-zero differences per carrier."""
    quantiles = F.percentile_approx(
        F.abs("difference_cents"), [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        ledger_df.filter(F.col("difference_cents") != 0)
        .groupBy("carrier")
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.count("*").alias("n"),
            quantiles.alias("size_cents"),
        )
        .select("carrier", "n", F.inline(F.arrays_zip("percentile", "size_cents")))
        .select("carrier", "percentile", "n", "size_cents")
    )


@dataclass(frozen=True)
class KeyFilter:
    """A split-block Bloom filter stored as a DataFrame, so it does not have to fit on a single machine.

    A key sets one bit in each word of one block. This uses about 2.5 bytes per key, with a false positive
    rate of about 1 in 300. Spark broadcasts the table while it is small and shuffles it otherwise.
    """

    blocks: DataFrame
    block_count: int

    WORDS = ("_word_0", "_word_1", "_word_2", "_word_3")
    KEYS_PER_BLOCK = 16

    @classmethod
    def of(cls, keys_df: DataFrame, max_blocks: float = math.inf) -> KeyFilter:
        """Build a filter from a single-column table, sized by its row count, which Parquet provides without a scan."""
        block_count = min(keys_df.count() // cls.KEYS_PER_BLOCK + 1, max_blocks)
        block_index, masks = cls._address(F.col("key"), block_count)
        words = (F.bit_or(mask).alias(word) for word, mask in zip(cls.WORDS, masks))
        return cls(
            keys_df.toDF("key")
            .dropna()
            .groupBy(block_index.alias("_block"))
            .agg(*words),
            block_count,
        )

    def screen(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add the boolean column ``output_col``, which is false only for keys that are definitely absent."""
        block_index, masks = self._address(key, self.block_count)
        all_bits_set = all_of(
            F.col(word).bitwiseAND(mask) != 0 for word, mask in zip(self.WORDS, masks)
        )
        joined_df = df.join(self.blocks, block_index == F.col("_block"), "left")
        return joined_df.withColumn(
            output_col, F.coalesce(all_bits_set, F.lit(False))
        ).drop("_block", *self.WORDS)

    @classmethod
    def _address(cls, key: Column, block_count: int) -> tuple[Column, list[Column]]:
        key_hash = F.xxhash64(key)
        offsets = (
            F.shiftright(F.hash(key_hash), 6 * i).bitwiseAND(63)
            for i in range(len(cls.WORDS))
        )
        one = F.lit(1).cast("long")
        return F.pmod(key_hash, block_count), [
            F.call_function("shiftleft", one, offset) for offset in offsets
        ]
