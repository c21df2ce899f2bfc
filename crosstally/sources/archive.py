"""Raw archive that stores the original bytes of each ingested workbook as a row in a Parquet table."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.dates import timestamp_ntz_literal, format_run_timestamp
from crosstally.functions.text import base_name
from crosstally.operators.consolidation import keep_last
from crosstally.sources import blobs, paths
from crosstally.sources.files import DELIVERY
from crosstally.workspace import read_table, write_table

_SCHEMA = (
    "file_path string, archived_name string, size_bytes long, modified_at timestamp_ntz, "
    "ingested_at timestamp_ntz, sha256 string, content binary, feed string, run string"
)

# By default, Parquet buffers at least 100 rows before checking the page size. Here each row holds an entire file.
BLOB_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
}


@dataclass(frozen=True)
class RawArchive:
    """An append-only table partitioned by feed and run, also used to track which files have been processed."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, _SCHEMA)

    def not_archived(self, files: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the listed files that are not yet archived, materialized in the new directory ``scratch_dir``.

        Copying or restoring a file changes its modification time, and reloading it would overwrite later corrections.
        A file with a new timestamp therefore also counts as archived if its checksum matches the latest archived
        version of the same path. Only files that need this comparison are opened.
        """
        if not paths.exists(self.spark, self.path):
            return files
        archived_df = self.read().drop("content")
        latest_df = keep_last(
            archived_df, ["file_path"], ["ingested_at", "modified_at"]
        )
        unmatched_df = files.join(archived_df, DELIVERY, "left_anti")
        join_keys = ["file_path", "size_bytes"]
        candidates_df = unmatched_df.join(
            latest_df.select(*join_keys, "sha256"), join_keys, "left"
        )
        checksum = F.arrow_udf(blobs.digests, "string")(
            F.when(F.col("sha256").isNotNull(), F.col("uri"))
        )
        repartitioned_df = candidates_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        compared_df = write_table(
            repartitioned_df.withColumn("same", checksum == F.col("sha256")),
            scratch_dir,
        )
        return compared_df.filter("same IS NOT TRUE").select(files.columns)

    def add(self, files: DataFrame, run_time: datetime) -> None:
        """Archive a file listing that includes ``feed`` and ``content`` columns. Idempotent for a given run.

        Each feed's files are committed atomically. After a partial commit, a restart could reapply
        an earlier file on top of a later one.
        """
        run_ts = format_run_timestamp(run_time)
        archived_name = F.regexp_replace(
            base_name(F.col("file_path")), r"(?s)\A(.*?)(\.[^.]*)?\z", f"$1_{run_ts}$2"
        )
        entries_df = files.select(
            "file_path",
            archived_name.alias("archived_name"),
            F.length("content").cast("long").alias("size_bytes"),
            "modified_at",
            timestamp_ntz_literal(run_time).alias("ingested_at"),
            F.sha2("content", 256).alias("sha256"),
            "content",
            "feed",
            F.lit(f"{run_ts}-{uuid.uuid4().hex}").alias("run"),
        )
        if paths.glob(self.spark, self.path, f"feed=*/run={run_ts}-*"):
            stored_df = self.read().filter(F.col("run").startswith(run_ts))
            entries_df = entries_df.join(
                stored_df.select("file_path", "sha256"),
                ["file_path", "sha256"],
                "left_anti",
            )
        # The run's partitions are new, so nothing is overwritten. Dynamic overwrite commits each one atomically.
        writer = entries_df.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **BLOB_WRITE_OPTIONS
        )
        writer.partitionBy("feed", "run").parquet(self.path)
