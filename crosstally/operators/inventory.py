"""Row counts and integrity checks for a feed's history and master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.columns import column, columns, row_hash, total
from crosstally.functions.months import MONTH_COLUMNS, month_number, period_label
from crosstally.operators.consolidation import latest_per_key
from crosstally.operators.schemas import union_all
from crosstally.operators.views import HISTORY, MASTER


def count_rows_by_layer(history: DataFrame, master: DataFrame) -> DataFrame:
    """Return the row count ``n`` of each history month, the full history and the master; empty for an empty feed."""
    period_by_layer = F.create_map(
        F.lit("month"), period_label(), F.lit(HISTORY), F.lit("all")
    )
    history_counts_df = (
        history.groupBy(*MONTH_COLUMNS)
        .count()
        .select(F.explode(period_by_layer).alias("layer", "period"), "count")
        .groupBy("layer", "period")
        .agg(total("count").alias("n"))
    )
    master_count_df = master.agg(
        F.lit(MASTER).alias("layer"),
        F.lit("all").alias("period"),
        F.count("*").alias("n"),
    )
    return history_counts_df.unionByName(master_count_df.filter("n > 0"))


def check_layers(history: DataFrame, master: DataFrame, feed: Feed) -> DataFrame:
    """Count rows and integrity violations per month partition; ``sound`` is true if there are no violations.

    ``misfiled`` rows are in the wrong partition for their date, and ``repeated`` rows duplicate a key in a partition.
    ``missing_from_master`` counts latest rows absent from the master, and ``stray_in_master`` counts unexpected
    master rows. Rows are compared by a hash of all their columns, so only keys and hashes are shuffled.
    """
    key_cols = columns(feed.keys)
    date = column(feed.date)
    digest = row_hash(history.schema).alias("_digest")
    in_wrong_partition = ~month_number(date).eqNullSafe(
        F.col("year") * 12 + F.col("month") - 1
    )
    history_checks_df = history.groupBy(*key_cols, *MONTH_COLUMNS).agg(
        F.count("*").alias("history_rows"),
        F.count_if(in_wrong_partition).alias("misfiled"),
        (F.count("*") - 1).alias("repeated"),
    )
    expected_df = latest_per_key(
        history.select(*key_cols, date, *MONTH_COLUMNS, digest), feed
    )
    actual_df = union_all([master, history.limit(0)]).select(
        *MONTH_COLUMNS, digest, F.lit(1).alias("master_rows")
    )
    count_diff = F.count("master_rows") - F.count_if(F.col("master_rows").isNull())
    master_checks_df = (
        union_all([expected_df.select(*MONTH_COLUMNS, "_digest"), actual_df])
        .groupBy(*MONTH_COLUMNS, "_digest")
        .agg(
            F.count("master_rows").alias("master_rows"),
            F.greatest(-count_diff, F.lit(0)).alias("missing_from_master"),
            F.greatest(count_diff, F.lit(0)).alias("stray_in_master"),
        )
    )
    violation_cols = ["misfiled", "repeated", "missing_from_master", "stray_in_master"]
    return (
        union_all([history_checks_df.drop(*key_cols), master_checks_df])
        .groupBy(period_label().alias("period"))
        .agg(
            *(
                total(name).alias(name)
                for name in ["history_rows", "master_rows", *violation_cols]
            )
        )
        .withColumn("sound", F.greatest(*violation_cols) == 0)
    )
