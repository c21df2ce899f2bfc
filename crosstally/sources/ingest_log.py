"""Ingest log that records the audit results for every file inspected in a run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstally.functions.dates import timestamp_ntz_literal, format_run_timestamp
from crosstally.sources import paths
from crosstally.workspace import read_table, write_table

_SCHEMA = (
    "run_time timestamp_ntz, file_path string, feed string, outcome string, reason string, fault string, "
    "missing array<string>, available array<string>, rows_read long, null_keys long, bad_dates long, rows_kept long, "
    "months array<struct<year: int, month: int, n: long>>"
)


@dataclass(frozen=True)
class IngestLog:
    """An append-only table partitioned by run, with one row per file."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, f"{_SCHEMA}, run string")

    def add(self, audit_df: DataFrame, run_time: datetime) -> DataFrame:
        """Append the log entries for one run and return them."""
        entries_df = audit_df.withColumn(
            "run_time", timestamp_ntz_literal(run_time)
        ).to(StructType.fromDDL(_SCHEMA))
        partition_dir = paths.join(
            self.path, f"run={format_run_timestamp(run_time)}-{uuid.uuid4().hex}"
        )
        return write_table(entries_df.hint("rebalance"), partition_dir)
