"""Incrementally maintain monthly status counts from a stream that includes corrections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosstally.feeds import Feed
from crosstally.functions.columns import columns
from crosstally.functions.months import MONTH_COLUMNS
from crosstally.operators.consolidation import keep_last, drop_superseded_rows
from crosstally.operators.schemas import union_all
from crosstally.operators.validation import valid_rows
from crosstally.sources import paths
from crosstally.sources.month_table import MonthPartitionedTable, count_by_month
from crosstally.streaming import runner
from crosstally.workspace import staged


@dataclass(frozen=True)
class StatusCounts:
    """A persisted table of key counts by current date and status.

    A correction must retract the row it supersedes, which a streaming count cannot do. Each key's current row
    is therefore kept in a narrow table, where a micro-batch finds the rows it supersedes in a single lookup.
    Only the month partitions that gain or lose rows are then recounted and rewritten.
    """

    spark: SparkSession
    folder: str
    feed: Feed
    status: str
    load_order: Sequence[str]

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a raw stream. A key's current row is its latest by date, then by load order."""
        required_cols = [
            *self.feed.keys,
            self.feed.date,
            self.status,
            *self.load_order,
            *MONTH_COLUMNS,
        ]
        valid_df = valid_rows(stream, self.feed).select(*columns(required_cols))
        return runner.start(
            valid_df, self._apply, paths.join(self.folder, "checkpoint"), interval
        )

    def read(self) -> DataFrame:
        return self._counts.read().drop(*MONTH_COLUMNS)

    @property
    def _counts(self) -> MonthPartitionedTable:
        return MonthPartitionedTable(
            self.spark, paths.join(self.folder, "counts"), [self.feed.date, self.status]
        )

    def _count(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*columns([self.feed.date, self.status, *MONTH_COLUMNS])).agg(
            F.count("*").alias("n")
        )

    def _apply(self, batch_df: DataFrame) -> None:
        """Write the counts, then upsert the rows: after the upsert, a replayed batch cannot tell which months lost rows."""
        keys = list(self.feed.keys)
        order_cols = [self.feed.date, *self.load_order]
        current_table = MonthPartitionedTable(
            self.spark, paths.join(self.folder, "current"), keys
        ).recover()
        with staged(keep_last(batch_df, keys, order_cols)) as latest_df:
            if not current_table.exists():
                self._counts.replace(self._count(latest_df))
                current_table.replace(latest_df)
                return
            with staged(
                current_table.read().join(latest_df, keys, "left_semi")
            ) as existing_df:
                # Incoming rows win ties so that a replayed batch can finish an interrupted move between partitions.
                upserts_df = drop_superseded_rows(
                    latest_df, existing_df, keys, order_cols, wins_ties=True
                )
                affected_months = count_by_month(
                    union_all(
                        [upserts_df, existing_df.join(upserts_df, keys, "left_semi")]
                    )
                )
                merged_df = union_all(
                    [
                        upserts_df,
                        current_table.read(affected_months).join(
                            upserts_df, keys, "left_anti"
                        ),
                    ]
                )
                with staged(self._count(merged_df)) as counts_df:
                    self._counts.recover().replace_months(counts_df, affected_months)
                current_table.replace_keys(
                    upserts_df, upserts_df, within=affected_months
                )
