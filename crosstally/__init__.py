"""Consolidate periodic extracts by month and reconcile two ledgers, on Apache Spark."""

from crosstally.feeds import Feed
from crosstally.plans.analysis import Analysis, export_master, run_sql, run_sql_file
from crosstally.plans.close import close_month, reconcile_folder
from crosstally.plans.ingest_files import (
    FaultyWorkbookError,
    ingest_files,
    ingest_folder,
)
from crosstally.plans.ingest_rows import ingest_rows, rebuild_masters
from crosstally.plans.withdrawal import withdraw_files
from crosstally.session import build_session
from crosstally.sources.reports import ReportWriter
from crosstally.sources.store import Store
from crosstally.streaming.drop_folder import watch_folder

__all__ = [
    "Analysis",
    "FaultyWorkbookError",
    "Feed",
    "ReportWriter",
    "Store",
    "build_session",
    "close_month",
    "export_master",
    "ingest_files",
    "ingest_folder",
    "ingest_rows",
    "rebuild_masters",
    "reconcile_folder",
    "run_sql",
    "run_sql_file",
    "watch_folder",
    "withdraw_files",
]
