"""Access to a snapshot of a deployment's configuration, drop folder, pending rows and histories as Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.dates import DAY_FIRST, YEAR_MONTH
from crosstally.functions.months import with_month
from crosstally.operators.validation import require_columns, valid_rows
from crosstally.operators.views import HISTORY, FeedView
from crosstally.session import map_concurrently
from crosstally.sources import paths
from crosstally.sources.files import write_files
from crosstally.sources.reports import ReportWriter
from crosstally.sources.store import Store
from crosstally.workspace import new_folder

SETTLEMENTS = Feed(
    "settlements", ("tracking_no",), "settlement_month", YEAR_MONTH, "settled_on"
)
INVOICES = Feed("invoices", ("waybill_no",), "invoice_date", DAY_FIRST, "invoiced_on")
SURCHARGES = Feed(
    "surcharges", ("parcel_no", "fee_code"), "charge_date", None, "charged_on"
)
LEDGERS = (SETTLEMENTS, INVOICES)

LOAD_ORDER = ("file_id", "row_no")
SETTLEMENT_PAYLOAD = (
    "expense_status",
    "seller_id",
    "service",
    "dest_zone",
    "weight_g",
    "amount_cents",
    "remark",
)

# Maximum bytes read per streaming micro-batch, which also bounds how much is reprocessed after a restart.
_BATCH_BYTES = 2**40

_LINEAGE_DDL = "file_id long, row_no long, arrived_at timestamp_ntz"
_PARCEL_DDL = "service string, dest_zone string, weight_g long, amount_cents long"
_SETTLEMENT_DDL = f"expense_status string, seller_id long, {_PARCEL_DDL}, remark string"
_INVOICE_DDL = f"carrier string, {_PARCEL_DDL}, replaces_no string"

SCHEMAS = {
    "feeds": "feed string, match_order long, name_pattern string, key_columns array<string>, "
    "date_column string, date_form string, sheet_index int",
    "drop_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "extract_files": "file_id long, file_name string, arrived_at timestamp_ntz, headers array<string>",
    "settlement_rows": f"{_LINEAGE_DDL}, tracking_no string, settlement_month string, {_SETTLEMENT_DDL}",
    "invoice_rows": f"{_LINEAGE_DDL}, waybill_no string, invoice_date string, {_INVOICE_DDL}, fuel_cents long",
    "surcharge_rows": f"{_LINEAGE_DDL}, parcel_no double, fee_code string, charge_date string, amount_cents long",
    "settlement_history": f"tracking_no string, settled_on timestamp_ntz, {_SETTLEMENT_DDL}",
    "invoice_history": f"waybill_no string, invoiced_on timestamp_ntz, {_INVOICE_DDL}, depot string",
}

PENDING_TABLES = {
    SETTLEMENTS: "settlement_rows",
    INVOICES: "invoice_rows",
    SURCHARGES: "surcharge_rows",
}
HISTORY_TABLES = {SETTLEMENTS: "settlement_history", INVOICES: "invoice_history"}


@dataclass(frozen=True)
class Snapshot:
    """A directory containing a ``<table>.parquet`` file or subdirectory for each table in `SCHEMAS`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def pending(self, feed: Feed) -> DataFrame:
        """Read a feed's raw pending rows with their source schema and check for the required columns."""
        df = self.spark.read.parquet(self._path(PENDING_TABLES[feed]))
        require_columns(df, feed)
        return df

    def pending_stream(self, feed: Feed) -> DataFrame:
        """Read the `pending` rows as a file stream. The path is a glob so that single-file tables also work."""
        name = PENDING_TABLES[feed]
        pattern = paths.join(paths.escape_glob(self.folder), "{" + name + ".parquet}")
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", _BATCH_BYTES)
            .parquet(pattern)
        )

    def valid(self, feed: Feed) -> DataFrame:
        """Return the pending rows that pass validation."""
        return valid_rows(self.table(PENDING_TABLES[feed]), feed)

    def history(self, feed: Feed) -> FeedView:
        return FeedView(
            feed, with_month(self.table(HISTORY_TABLES[feed]), feed.date), HISTORY
        )

    def histories(self) -> list[FeedView]:
        return [self.history(feed) for feed in LEDGERS]

    def master(self, feed: Feed) -> FeedView:
        return FeedView.master_of(feed, self.table(HISTORY_TABLES[feed]))

    def masters(self) -> list[FeedView]:
        return [self.master(feed) for feed in LEDGERS]

    def settled_numbers(self) -> DataFrame:
        """Return the ``tracking_no`` of every stored or pending settlement row."""
        history_df, pending_df = (
            self.table(tables[SETTLEMENTS])
            for tables in (HISTORY_TABLES, PENDING_TABLES)
        )
        return history_df.select("tracking_no").union(pending_df.select("tracking_no"))

    def workbook_feeds(
        self, column_types: Mapping[str, str] | None = None
    ) -> list[Feed]:
        """Return the feed configurations for the files in the drop folder, in routing order."""
        return [
            Feed(
                row.feed,
                row.key_columns,
                row.date_column,
                row.date_form,
                pattern=row.name_pattern,
                sheet=row.sheet_index,
                column_types=column_types or {},
            )
            for row in sorted(
                self.table("feeds").collect(), key=lambda row: row.match_order
            )
        ]

    def restore_store(self, *feeds: Feed, keep_journal: bool = False) -> Store:
        """Create a new store and import the history tables of the given feeds."""
        store = Store(
            self.spark, new_folder(self.spark, "store"), keep_journal=keep_journal
        )
        map_concurrently(
            self.spark,
            lambda feed: store.import_history(feed, self.table(HISTORY_TABLES[feed])),
            feeds,
        )
        return store

    def restore_drop_folder(
        self, folder: str | None = None, predicate: Column | None = None
    ) -> str:
        """Write the drop files, optionally filtered by ``predicate``, to ``folder`` (a new folder by default)."""
        folder = folder or new_folder(self.spark, "drop")
        files_df = self.table("drop_files").withColumnRenamed("file_bytes", "content")
        write_files(
            files_df.filter(F.lit(True) if predicate is None else predicate), folder
        )
        return folder

    def report_writer(self, file_format: str = "parquet") -> ReportWriter:
        return ReportWriter(
            new_folder(self.spark, "reports"), file_format, cut_columns=["remark"]
        )

    def _path(self, name: str) -> str:
        return paths.escape_glob(paths.join(self.folder, f"{name}.parquet"))
