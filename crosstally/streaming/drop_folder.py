"""Incremental ingestion from a drop folder: each run loads only new workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.plans.ingest_files import Ingest, ingest_listing
from crosstally.sources import paths
from crosstally.sources.files import DELIVERY, LISTING, list_landing
from crosstally.sources.store import CHECKPOINT_FOLDER, Store
from crosstally.streaming import runner
from crosstally.workspace import read_table, scratch_folder

# By default Spark ignores files over a week older than the newest, which could skip those left by an interrupted run.
_UNLIMITED_FILE_AGE = "365000d"


def watch_folder(
    store: Store,
    feeds: Sequence[Feed],
    folder: str,
    *,
    files_per_batch: int = 100_000,
    arrivals: DataFrame | None = None,
) -> list[Ingest]:
    """Ingest the files that arrived since the last run in micro-batches, and return each batch's result.

    The folder is read as a stream of deliveries. Any change in a file's size or modification time is a new delivery, so
    a partially copied file is loaded once complete, and a correction may reuse a file name. For each key and month, the
    row from the most recently modified file takes precedence, regardless of which run loaded it. Invalid and unrouted
    files are reported once per delivery and do not stop the stream.

    Args:
        arrivals: A lookup table of ``file_path`` and ``modified_at`` that overrides file modification times,
            for storage that does not preserve the time at which a file was sent.
    """
    spark = store.spark
    queue_path = store.folder(CHECKPOINT_FOLDER, "deliveries", "queue")
    results = []
    with scratch_folder(spark) as scratch:
        _enqueue(
            list_landing(spark, folder, scratch), queue_path, files_per_batch, arrivals
        )

    def ingest_batch(files_df: DataFrame) -> None:
        with scratch_folder(spark) as batch_scratch:
            results.append(
                ingest_listing(
                    store,
                    feeds,
                    store.archive.not_archived(files_df, batch_scratch),
                    by_arrival=True,
                )
            )

    if paths.exists(spark, queue_path):
        reader = spark.readStream.schema(LISTING).options(
            maxFilesPerTrigger=1, maxFileAge=_UNLIMITED_FILE_AGE
        )
        checkpoint_path = store.folder(CHECKPOINT_FOLDER, "deliveries", "progress")
        runner.start(
            reader.parquet(paths.escape_glob(queue_path)), ingest_batch, checkpoint_path
        ).awaitTermination()
    return results


def _enqueue(
    files_df: DataFrame,
    queue_path: str,
    files_per_batch: int,
    arrivals: DataFrame | None,
) -> None:
    """Append new deliveries to the queue, writing one Parquet file per micro-batch.

    Spark's built-in file source would list all subfolders, skip empty and hidden files, and never reprocess a path.
    """
    if arrivals is not None:
        overrides_df = arrivals.select(
            "file_path", F.col("modified_at").alias("registered_at")
        )
        sent_at = F.coalesce("registered_at", "modified_at")
        files_df = (
            files_df.join(overrides_df, "file_path", "left")
            .withColumn("modified_at", sent_at)
            .drop("registered_at")
        )
    new_files_df = files_df.join(
        read_table(files_df.sparkSession, queue_path, LISTING), DELIVERY, "left_anti"
    )
    if not new_files_df.isEmpty():
        new_files_df.hint("rebalance").write.mode("append").option(
            "maxRecordsPerFile", files_per_batch
        ).parquet(queue_path)
