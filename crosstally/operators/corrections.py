"""Analyze how a load changes stored rows, and what the whole-row, latest-month-wins merge rules hide or overwrite.

``valid_df`` is a validated batch and ``latest_df`` holds its last row per key and month. ``period_cols``
names the columns that identify a row's month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.columns import column, columns, total
from crosstally.functions.months import MONTH_COLUMNS
from crosstally.functions.text import as_text
from crosstally.operators.ordered_groups import (
    SLICE_ROWS,
    OrderedGroups,
    next_non_null,
    group_aggregate,
    position,
    previous_non_null,
)
from crosstally.operators.schemas import union_all
from crosstally.workspace import materialize


def _null_safe_struct(col_names: Sequence[str], alias: str) -> Column:
    """Pack columns into a struct, which is never null and whose null fields compare as equal."""
    return F.struct(*columns(col_names)).alias(alias)


def filter_to_affected_months(history_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Filter the history to the months in a batch. The broadcast is small, with one row per month."""
    return history_df.join(
        F.broadcast(valid_df.select(*MONTH_COLUMNS).distinct()),
        list(MONTH_COLUMNS),
        "left_semi",
    )


def preview_upsert(
    history_df: DataFrame,
    latest_df: DataFrame,
    feed: Feed,
    payload_cols: Sequence[str],
    period_cols: Sequence[str] = MONTH_COLUMNS,
) -> DataFrame:
    """Count the rows an upsert would insert, change, match unchanged or leave untouched, for each month in the batch."""
    join_keys = [*feed.keys, *period_cols]
    joined_df = latest_df.select(
        *columns(join_keys), _null_safe_struct(payload_cols, "_new")
    ).join(
        history_df.select(*columns(join_keys), _null_safe_struct(payload_cols, "_old")),
        join_keys,
        "full",
    )
    old, new = F.col("_old"), F.col("_new")
    counts_df = joined_df.groupBy(*columns(period_cols)).agg(
        F.count_if(old.isNull()).alias("inserted"),
        F.count_if(old != new).alias("changed"),
        F.count_if(old == new).alias("unchanged"),
        F.count_if(new.isNull()).alias("untouched"),
        F.count("*").alias("rows_after"),
    )
    return counts_df.filter(F.col("untouched") < F.col("rows_after"))


def find_erased_values(
    history_df: DataFrame,
    latest_df: DataFrame,
    feed: Feed,
    payload_cols: Sequence[str],
    period_cols: Sequence[str] = MONTH_COLUMNS,
) -> DataFrame:
    """Return each incoming row once per stored value it would set to null, with ``column_name`` and ``lost_value``."""
    join_keys = [*feed.keys, *period_cols]

    def build_lost_value_struct(name: str) -> Column:
        stored_value = as_text(F.col("_old")[name], history_df.schema[name].dataType)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.when(column(name).isNull(), stored_value).alias("lost_value"),
        )

    joined_df = latest_df.join(
        history_df.select(*columns(join_keys), _null_safe_struct(payload_cols, "_old")),
        join_keys,
    )
    return joined_df.select(
        *columns(latest_df.columns),
        F.inline(F.array(*map(build_lost_value_struct, payload_cols))),
    ).dropna(subset="lost_value")


def find_master_changes(
    master_df: DataFrame, updates_df: DataFrame, feed: Feed, payload_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose master row is ``added``, ``moved`` to another date or ``updated`` by ``updates_df``.

    ``old`` and ``new`` are structs of the date and the payload.
    """
    compare_cols = [feed.date, *payload_cols]
    joined_df = updates_df.select(
        *columns(feed.keys), _null_safe_struct(compare_cols, "new")
    ).join(
        master_df.select(*columns(feed.keys), _null_safe_struct(compare_cols, "old")),
        list(feed.keys),
        "left",
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(old[feed.date] != new[feed.date], "moved")
        .when(old != new, "updated")
    )
    return joined_df.select(
        *columns(feed.keys), change_type.alias("change"), old, new
    ).filter(F.col("change").isNotNull())


def find_shadowed_rows(
    history_df: DataFrame,
    valid_df: DataFrame,
    feed: Feed,
    load_order: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Return each key's last loaded row if a row with a later date (``master_month``) keeps it out of the master."""
    key_date_cols = columns([*feed.keys, feed.date])
    incoming_df = valid_df.select(
        *key_date_cols,
        _null_safe_struct([*load_order, feed.date, *output_cols], "_row"),
    )
    combined_df = union_all([incoming_df, history_df.select(*key_date_cols)])
    per_key_df = combined_df.groupBy(*columns(feed.keys)).agg(
        F.max("_row").alias("_last"), F.max(column(feed.date)).alias("master_month")
    )
    shadowed_df = per_key_df.filter(F.col("_last")[feed.date] < F.col("master_month"))
    return shadowed_df.select(*columns(feed.keys), "_last.*", "master_month")


def find_reverted_corrections(
    valid_df: DataFrame,
    resent_files_df: DataFrame,
    feed: Feed,
    load_order: Sequence[str],
    payload_cols: Sequence[str],
) -> DataFrame:
    """Return the keys and months whose stored values would differ if the resent files were excluded.

    ``resent_files_df`` identifies those files by the first column of ``load_order``. ``winner`` is the resent row
    and ``undone`` is the last row from the other files. Each is a struct of the load order and the row's ``values``.
    """
    # Materialize the list so Spark knows its size and can broadcast it, or else split a large file's skewed partition.
    resent_flags_df = materialize(
        resent_files_df.select(column(load_order[0]), F.lit(True).alias("_resent"))
    )
    row_struct = F.struct(
        *columns(load_order), _null_safe_struct(payload_cols, "values")
    )
    return (
        valid_df.join(resent_flags_df, load_order[0], "left")
        .groupBy(*columns([*feed.keys, *MONTH_COLUMNS]))
        .agg(
            F.max(row_struct).alias("winner"),
            F.max(F.when(F.col("_resent").isNull(), row_struct)).alias("undone"),
        )
        .filter(F.col("winner.values") != F.col("undone.values"))
    )


def build_scd2_history(
    valid_df: DataFrame,
    feed: Feed,
    tracked_cols: Sequence[str],
    load_order: Sequence[str],
    arrival_col: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history per key and date, with a new version whenever ``tracked_cols`` change.

    Each version has ``version_no``, ``valid_from``, ``valid_to`` and ``deliveries``, its number of source rows.
    """
    group_cols = [*feed.keys, feed.date]
    tracked_df = valid_df.select(
        *columns([*group_cols, *load_order, arrival_col]),
        _null_safe_struct(tracked_cols, "_values"),
        F.lit(1).alias("_one"),
    )
    deliveries = OrderedGroups.of(
        tracked_df, group_cols, load_order, slice_rows
    ).annotate(
        _before=previous_non_null("_values"),
        _delivery=position(),
        _deliveries=group_aggregate(F.sum, "_one"),
    )
    version_starts = deliveries.transform(
        lambda df: df.filter(~F.col("_values").eqNullSafe(F.col("_before"))).withColumn(
            "_start",
            F.struct(
                column(arrival_col).alias("time"), F.col("_delivery").alias("delivery")
            ),
        )
    )
    return version_starts.annotate(
        version_no=position(), _next=next_non_null("_start")
    ).rows.select(
        *columns([*group_cols, *load_order]),
        "version_no",
        "_values.*",
        column(arrival_col).alias("valid_from"),
        F.col("_next.time").alias("valid_to"),
        (
            F.coalesce("_next.delivery", F.col("_deliveries") + 1) - F.col("_delivery")
        ).alias("deliveries"),
    )


def count_superseded_rows(
    history_df: DataFrame, valid_df: DataFrame, feed: Feed, file_col: str
) -> DataFrame:
    """Count each file's valid rows superseded within the file, by later files or by later months, or still in the master.

    Files are loaded in ascending ``file_col`` order. Input rows are counted at each level and the counts subtracted
    instead of ranking the rows, so a hot key is reduced to one row per file and month before the shuffle.
    """
    key_month_cols = columns([*feed.keys, *MONTH_COLUMNS])
    per_file_df = valid_df.groupBy(*key_month_cols, file_col).agg(
        F.count("*").alias("_rows")
    )
    candidates_df = union_all(
        [valid_df.select(*key_month_cols, file_col), history_df.select(*key_month_cols)]
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*columns(feed.keys)).orderBy(F.desc("year"), F.desc("month"))
    )
    stored_df = (
        candidates_df.groupBy(*key_month_cols)
        .agg(F.max(file_col).alias(file_col))
        .select(file_col, (recency_rank == 1).alias("_latest"))
    )
    combined_df = union_all(
        [
            per_file_df.select(file_col, "_rows"),
            stored_df.filter(F.col(file_col).isNotNull()),
        ]
    )
    return combined_df.groupBy(file_col).agg(
        total("_rows").alias("valid_rows"),
        (total("_rows") - F.count("_rows")).alias("replaced_in_file"),
        (F.count("_rows") - F.count("_latest")).alias("replaced_later"),
        F.count_if(~F.col("_latest")).alias("history_only"),
        F.count_if("_latest").alias("in_master"),
    )
