"""Incrementally maintain the table of unmatched shipments from the settlement and invoice streams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.columns import column
from crosstally.functions.months import month_number, period_label
from crosstally.operators.reconciliation import INVOICE_ONLY, SETTLEMENT_ONLY
from crosstally.operators.schemas import union_all
from crosstally.operators.validation import valid_rows
from crosstally.operators.views import HISTORY, FeedView
from crosstally.sources import paths
from crosstally.sources.month_table import MonthPartitionedTable
from crosstally.streaming import runner


@dataclass(frozen=True)
class OpenGaps:
    """A persisted table of the keys that appear in only one ledger.

    A matching record closes a gap no matter how late it arrives, so state is never evicted. RocksDB tracks the feeds
    and month range in which each key was seen, and a micro-batch updates only its own keys. It scans only the month
    partitions for those keys, and rewrites the partitions in which gaps are inserted, moved or deleted.
    """

    spark: SparkSession
    folder: str

    def start(
        self,
        settlements: FeedView,
        invoices: FeedView,
        settlement_stream: DataFrame,
        invoice_stream: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on two raw streams. On the first run only, the stored views seed the state as a third stream."""
        seed_path = paths.join(self.folder, "seed")
        seed_marker_path = paths.join(self.folder, "_seeded")
        seed_df = _build_key_events(settlements, invoices)
        if not paths.exists(self.spark, seed_marker_path):
            seed_df.write.mode("append").parquet(seed_path)
            paths.write_text(self.spark, seed_marker_path, "")
        stream_views = (
            FeedView(view.feed, valid_rows(stream, view.feed), HISTORY)
            for view, stream in (
                (settlements, settlement_stream),
                (invoices, invoice_stream),
            )
        )
        events_df = _build_key_events(*stream_views).union(
            self.spark.readStream.schema(seed_df.schema).parquet(
                paths.escape_glob(seed_path)
            )
        )
        # Only min and max are aggregated, so out-of-order and duplicate events do not affect the result.
        presence_flags = (F.max(name).alias(name) for name in ("settled", "invoiced"))
        state_df = events_df.groupBy("shipment_no").agg(
            *presence_flags, F.min("at").alias("first_at"), F.max("at").alias("at")
        )
        return runner.start_update_stream(
            state_df, self._apply, paths.join(self.folder, "checkpoint"), interval
        )

    def read(self) -> DataFrame:
        """Return ``shipment_no``, ``gap`` and the ``period`` of the latest date for each unmatched key."""
        gap = F.when(F.col("settled"), SETTLEMENT_ONLY).otherwise(INVOICE_ONLY)
        return self._gaps.read().select(
            "shipment_no", gap.alias("gap"), period_label().alias("period")
        )

    @property
    def _gaps(self) -> MonthPartitionedTable:
        return MonthPartitionedTable(
            self.spark, paths.join(self.folder, "gaps"), ["shipment_no"]
        )

    def _apply(self, updates_df: DataFrame) -> None:
        gaps_table, (min_month, max_month) = (
            self._gaps.recover(),
            updates_df.agg(F.min("first_at"), F.max("at")).first(),
        )
        months = [
            (year, month)
            for year, month in gaps_table.months()
            if min_month and min_month <= year * 12 + month - 1 <= max_month
        ]
        unmatched_df = updates_df.filter("settled != invoiced")
        gaps_df = unmatched_df.selectExpr(
            "shipment_no", "settled", "int(at DIV 12) AS year", "at % 12 + 1 AS month"
        )
        gaps_table.replace_keys(updates_df, gaps_df, within=months)


def _build_key_events(settlements: FeedView, invoices: FeedView) -> DataFrame:
    return union_all(
        view.rows.select(
            view.key_text.alias("shipment_no"),
            month_number(column(view.feed.date)).alias("at"),
            F.lit(is_settlement).alias("settled"),
            F.lit(not is_settlement).alias("invoiced"),
        )
        for is_settlement, view in ((True, settlements), (False, invoices))
    )
