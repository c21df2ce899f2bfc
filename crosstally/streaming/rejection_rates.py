"""Monitor each feed's daily row rejection rate."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosstally.feeds import Feed
from crosstally.functions.columns import column
from crosstally.operators.schemas import union_with_source_label
from crosstally.operators.validation import rejection_counts, with_rejection_reason
from crosstally.sources import paths
from crosstally.streaming import runner


@dataclass(frozen=True)
class RejectionRates:
    """A persisted table of rejection rates, with one row per feed and arrival date.

    Counts are kept in Spark's state store, so each row is counted exactly once across restarts. State grows by
    only a few rows per day, so no watermark is needed and late data is always counted under its arrival date.
    """

    spark: SparkSession
    folder: str

    def start(
        self,
        streams: Mapping[Feed, DataFrame],
        arrival_col: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on each feed's raw stream; ``arrival_col`` names the arrival timestamp column."""
        arrival_day = column(arrival_col).cast("date").alias("arrival_day")
        validated_streams = {
            feed.name: with_rejection_reason(stream, feed).select(
                arrival_day, "rejection_reason"
            )
            for feed, stream in streams.items()
        }
        counts_df = (
            union_with_source_label("feed", validated_streams)
            .groupBy("feed", "arrival_day")
            .agg(*rejection_counts())
        )
        rejection_rate = (F.col("null_keys") + F.col("bad_dates")) / F.col("rows_read")
        rates_df = counts_df.withColumn("rejected_share", rejection_rate).drop(
            "rows_kept"
        )

        def write_rates(batch_df: DataFrame) -> None:
            batch_df.write.mode("overwrite").parquet(paths.join(self.folder, "rates"))

        return runner.start(
            rates_df,
            write_rates,
            paths.join(self.folder, "checkpoint"),
            interval,
            "complete",
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(
            paths.escape_glob(paths.join(self.folder, "rates"))
        )
