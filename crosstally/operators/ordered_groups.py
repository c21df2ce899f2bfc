"""Skew-tolerant window functions for groups that may be too large for one task.

A standard window sends each group to a single task, and one hot key can account for a third of a feed.
Here a hot group is range-partitioned by its sort order into slices that are processed independently.
One summary row per slice then propagates counts and neighbouring values across slice boundaries, so the
result is identical to that of a standard window. All other groups use a standard window directly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crosstally.functions.columns import all_of, column, columns
from crosstally.workspace import checkpoint

SLICE_ROWS = 50_000

# Beyond this many boundaries the slices grow instead, which limits the data collected and broadcast below.
MAX_SLICE_BOUNDARIES = 50_000

_SAMPLES_PER_SLICE = 10


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        within: Evaluates the function over the ordered rows of one slice.
        summary: Aggregates a slice into a summary value, given the sort key of its rows.
        across: Computes the other slices' contribution from the named summary column over the ordered slices.
        combine: Merges the ``within`` and ``across`` results into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def position() -> SlicedWindowFunction:
    """Compute the 1-based row number within the group."""
    return SlicedWindowFunction(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda sort_key: F.count("*"),
        across=lambda count_col, window: F.sum(count_col).over(window)
        - F.col(count_col),
        combine=lambda row_number, offset: row_number + offset,
    )


def previous_non_null(col_name: str) -> SlicedWindowFunction:
    """Find the nearest non-null value of a column before the current row. Wrap values in a struct to include nulls."""
    return _nearest_non_null(col_name, "lag", F.max_by)


def next_non_null(col_name: str) -> SlicedWindowFunction:
    """Find the nearest non-null value of a column after the current row."""
    return _nearest_non_null(col_name, "lead", F.min_by)


def group_aggregate(
    agg_func: Callable[[str], Column], col_name: str
) -> SlicedWindowFunction:
    """Compute the ``sum``, ``min`` or ``max`` of a column over the whole group."""

    def aggregate_unbounded(value_col: str, window: WindowSpec) -> Column:
        return agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return SlicedWindowFunction(
        within=lambda window: aggregate_unbounded(col_name, window),
        summary=lambda sort_key: agg_func(col_name),
        across=aggregate_unbounded,
        combine=lambda slice_value, group_value: group_value,
    )


def _nearest_non_null(
    col_name: str, offset_func: str, summary_func: Callable[[str, Column], Column]
) -> SlicedWindowFunction:
    def find_nearest(value_col: str, window: WindowSpec) -> Column:
        return F.expr(f"{offset_func}({value_col}) IGNORE NULLS").over(window)

    return SlicedWindowFunction(
        within=lambda window: find_nearest(col_name, window),
        summary=lambda sort_key: summary_func(
            col_name, F.when(F.col(col_name).isNotNull(), sort_key)
        ),
        across=find_nearest,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered ascending with nulls first within each group. Create instances with `of`.

    Attributes:
        ordinary: Rows of the groups that are small enough for one task.
        hot: Rows of the skewed groups, if any, each with its ``_slice`` ID.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        slice_rows: int = SLICE_ROWS,
    ) -> OrderedGroups:
        """Detect hot groups in one scan of the group and order columns, and split them into slices.

        ``order_cols`` must uniquely identify a row within its group. Hot rows are checkpointed, so pass
        only the columns needed.
        """
        range_key = F.struct(
            F.struct(*columns(group_cols)).alias("group"),
            F.struct(*columns(order_cols)).alias("order"),
        )
        range_keys_df = df.select(range_key.alias("_cut"))
        boundaries_table = _sample_slice_boundaries(range_keys_df, slice_rows).toArrow()
        if not boundaries_table.num_rows:
            return cls(tuple(group_cols), tuple(order_cols), df)
        boundaries_df = df.sparkSession.createDataFrame(
            boundaries_table, range_keys_df.schema
        )
        hot_groups_df = F.broadcast(
            boundaries_df.select(F.col("_cut.group").alias("_hot")).distinct()
        )
        ordinary_df, hot_df = (
            df.join(hot_groups_df, _null_safe_equals_struct("_hot", group_cols), how)
            for how in ("left_anti", "left_semi")
        )
        return cls(
            tuple(group_cols),
            tuple(order_cols),
            ordinary_df,
            checkpoint(
                _with_slice_id(
                    hot_df, range_key, boundaries_df, boundaries_table.num_rows
                )
            ),
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop("_slice"))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a function that filters rows or adds columns. Slice assignments are unchanged."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def annotate(self, **window_funcs: SlicedWindowFunction) -> OrderedGroups:
        """Add one column per window function, named after its keyword."""

        def apply_window_funcs(
            df: DataFrame, partition_cols: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*columns(partition_cols)).orderBy(
                *columns(self.order)
            )
            return df.withColumns(
                {name: func.within(window) for name, func in window_funcs.items()}
            )

        ordinary_df = apply_window_funcs(self.ordinary, self.group)
        if self.hot is None:
            return replace(self, ordinary=ordinary_df)
        slice_key = [*self.group, "_slice"]
        joined_df = apply_window_funcs(self.hot, slice_key).join(
            F.broadcast(self._across(window_funcs)),
            _null_safe_equals_struct("_across", slice_key),
        )
        combined_cols = {
            name: func.combine(F.col(name), F.col("_across")[name])
            for name, func in window_funcs.items()
        }
        return replace(
            self,
            ordinary=ordinary_df,
            hot=joined_df.withColumns(combined_cols).drop("_across"),
        )

    def _across(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute each slice's contribution from the rest of its group. Yields fewer than 2 * `MAX_SLICE_BOUNDARIES` rows."""
        sort_key = F.struct(*columns(self.order))
        summaries_df = self.hot.groupBy(*columns(self.group), "_slice").agg(
            *(func.summary(sort_key).alias(name) for name, func in window_funcs.items())
        )
        window = Window.partitionBy(*columns(self.group)).orderBy("_slice")
        cross_slice_df = summaries_df.withColumns(
            {name: func.across(name, window) for name, func in window_funcs.items()}
        )
        return cross_slice_df.select(F.struct("*").alias("_across"))


def _null_safe_equals_struct(struct_col: str, col_names: Sequence[str]) -> Column:
    return all_of(
        column(name).eqNullSafe(F.col(struct_col)[name]) for name in col_names
    )


def _sample_slice_boundaries(range_keys_df: DataFrame, slice_rows: int) -> DataFrame:
    """Sample a few rows per slice by hash, and use every nth sample in each group as a slice boundary.

    An oversized sample is downsampled before the shuffle, so no task receives many more rows than the sample limit.
    """
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    sample_hash = F.xxhash64("_cut")
    sample_df = checkpoint(
        range_keys_df.filter(sample_hash % (slice_rows // samples_per_slice) == 0)
    )
    max_samples = MAX_SLICE_BOUNDARIES * samples_per_slice
    if (num_samples := sample_df.count()) > max_samples:
        sample_df = (
            sample_df.filter(sample_hash / 2.0**64 + 0.5 < max_samples / num_samples)
            .orderBy(sample_hash)
            .limit(max_samples)
        )
    row_number = F.row_number().over(
        Window.partitionBy("_cut.group").orderBy("_cut.order")
    )
    return (
        sample_df.withColumn("chosen", row_number % samples_per_slice == 0)
        .filter("chosen")
        .select("_cut")
    )


def _with_slice_id(
    df: DataFrame, range_key: Column, boundaries_df: DataFrame, num_boundaries: int
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row, using a binary search of the sorted boundaries."""
    sorted_boundaries = boundaries_df.agg(F.sort_array(F.collect_list("_cut"))).scalar()
    df = df.withColumns({"_place": range_key, "_slice": F.lit(0)})
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        reaches_boundary = F.get(sorted_boundaries, candidate_slice - 1) <= F.col(
            "_place"
        )
        df = df.withColumn(
            "_slice",
            F.when(reaches_boundary, candidate_slice).otherwise(F.col("_slice")),
        )
    return df.drop("_place")
