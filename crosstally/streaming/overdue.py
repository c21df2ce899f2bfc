"""Alerts for settled shipments whose invoice does not arrive within the grace period."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosstally.feeds import Feed
from crosstally.functions.columns import column
from crosstally.functions.dates import timestamp_ntz_literal
from crosstally.functions.months import MONTH_COLUMNS, with_month
from crosstally.operators.schemas import union_all
from crosstally.operators.validation import with_rejection_reason
from crosstally.operators.views import FeedView
from crosstally.sources import paths
from crosstally.sources.month_table import MonthPartitionedTable
from crosstally.streaming import runner
from crosstally.workspace import empty_table, staged

_ALERT_SCHEMA = "tracking_no string, state string, settlement_arrived timestamp_ntz, invoice_arrived timestamp_ntz"
_FIRST_ARRIVAL_COLUMNS = ("settlement_arrived", "invoice_arrived")


@dataclass(frozen=True)
class OverdueInvoices:
    """A persisted table with one alert per key whose invoice arrived ``late`` or is still ``missing``.

    RocksDB tracks each key's earliest arrival in each feed. There is no watermark, because late data can still
    retract an alert. Keys without an on-time invoice are stored in a deadlines table and evaluated against the maximum
    arrival time across all rows. A micro-batch rewrites only the month partitions in which alerts are raised,
    updated or retracted.
    """

    spark: SparkSession
    folder: str
    grace: timedelta = timedelta(days=14)

    def start(
        self,
        settlements: tuple[Feed, DataFrame],
        invoices: tuple[Feed, DataFrame],
        arrival_col: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on two raw streams; ``arrival_col`` names the arrival timestamp column."""
        sources = zip((settlements, invoices), _FIRST_ARRIVAL_COLUMNS)
        events_df = union_all(
            _build_arrival_events(feed, stream, arrival_col, name)
            for (feed, stream), name in sources
        )
        state_df = events_df.groupBy("tracking_no").agg(
            *(F.min(name).alias(name) for name in _FIRST_ARRIVAL_COLUMNS),
            F.max(F.coalesce(*_FIRST_ARRIVAL_COLUMNS)).alias("clock"),
        )
        return runner.start_update_stream(
            state_df, self._apply, paths.join(self.folder, "checkpoint"), interval
        )

    def read(self) -> DataFrame:
        alerts_table = self._table("alerts")
        return (
            alerts_table.read().drop(*MONTH_COLUMNS)
            if alerts_table.exists()
            else empty_table(self.spark, _ALERT_SCHEMA)
        )

    def _table(self, name: str) -> MonthPartitionedTable:
        """Return the named table, partitioned by settlement arrival month."""
        return MonthPartitionedTable(
            self.spark, paths.join(self.folder, name), ["tracking_no"]
        )

    @property
    def _horizon_file(self) -> str:
        return paths.join(self.folder, "horizon.txt")

    def _horizon(self) -> datetime:
        """Return the arrival cutoff of already evaluated settlements, or ``datetime.min`` if it is missing or invalid."""
        with suppress(ValueError):
            if paths.exists(self.spark, self._horizon_file):
                return datetime.fromisoformat(
                    paths.read_text(self.spark, self._horizon_file)
                )
        return datetime.min

    def _apply(self, updates_df: DataFrame) -> None:
        max_arrival = (
            updates_df.filter(F.col("tracking_no").isNull())
            .agg(F.max("clock"))
            .first()[0]
        )
        if max_arrival is None:
            return
        settlement_ts, invoice_ts = map(F.col, _FIRST_ARRIVAL_COLUMNS)
        alert_state = (
            F.when(invoice_ts.isNull(), "missing")
            .when(invoice_ts > settlement_ts + self.grace, "late")
            .alias("state")
        )
        updated_keys_df = updates_df.filter(F.col("tracking_no").isNotNull()).select(
            "tracking_no", alert_state, *_FIRST_ARRIVAL_COLUMNS
        )
        pending_df = with_month(
            updated_keys_df.dropna(subset=["state", "settlement_arrived"]),
            "settlement_arrived",
        )
        deadlines_table = self._table("deadlines").recover()
        deadlines_table.replace_keys(updated_keys_df, pending_df)

        prev_cutoff = self._horizon()
        cutoff = max_arrival - self.grace
        due_months = (
            month
            for month in deadlines_table.months()
            if (prev_cutoff.year, prev_cutoff.month)
            <= month
            <= (cutoff.year, cutoff.month)
        )
        newly_due_df = deadlines_table.read(due_months).filter(
            (settlement_ts >= timestamp_ntz_literal(prev_cutoff))
            & (settlement_ts < timestamp_ntz_literal(cutoff))
        )
        with staged(
            union_all(
                [
                    pending_df.filter(
                        settlement_ts < timestamp_ntz_literal(prev_cutoff)
                    ),
                    newly_due_df,
                ]
            )
        ) as alerts_df:
            self._table("alerts").recover().replace_keys(
                union_all([updated_keys_df, alerts_df]), alerts_df
            )
        paths.write_text(self.spark, self._horizon_file, cutoff.isoformat())


def _build_arrival_events(
    feed: Feed, df: DataFrame, arrival_col: str, output_col: str
) -> DataFrame:
    """Emit a keyed event for each valid row, plus a null-key event for every row to track the maximum arrival time."""
    null_key = F.lit(None).cast("string")
    keys = F.when(
        F.col("rejection_reason").isNull(),
        F.array(null_key, FeedView(feed, df).key_text),
    )
    return with_rejection_reason(df, feed).select(
        F.explode(keys.otherwise(F.array(null_key))).alias("tracking_no"),
        column(arrival_col).cast("timestamp_ntz").alias(output_col),
    )
