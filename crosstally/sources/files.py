"""File listings as DataFrames.

A *listing* has one row per file: ``file_path`` (the user-facing path), ``file_seq``, ``uri``, ``size_bytes`` and
``modified_at``. Files are loaded in order of the nullable ``file_seq``, then by name. Spark's ``binaryFile``
source silently skips empty files and names that start with ``_`` or ``.``, so this module lists the files and
executors open them directly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.columns import array_literal, total
from crosstally.sources import blobs, paths
from crosstally.workspace import checkpoint, new_folder, read_table

WORKBOOK_SUFFIX = ".xlsx"
LISTING = "file_path string, file_seq long, uri string, size_bytes long, modified_at timestamp_ntz"

# Columns that identify a file delivery. A correction that reuses a file name differs in size or modification time.
DELIVERY = ["file_path", "size_bytes", "modified_at"]

# Directory entries per listing page. Each page is the input for one task.
PAGE_ENTRIES = 100_000

# Workbooks are compressed about 10:1, and decoding them is slow compared to a Parquet scan.
_BYTES_PER_TASK = 4 * 1024 * 1024
_MAX_TASKS_PER_CORE = 32

_ENTRIES = "file_path string, size_bytes long, modified_at timestamp_ntz"


def list_landing(
    spark: SparkSession, folder: str, scratch: str | None = None
) -> DataFrame:
    """List the workbooks in ``folder`` non-recursively, with a null ``file_seq``. A missing directory yields no rows.

    Raw directory entries are written in pages to ``scratch`` (a new directory by default), then processed by Spark.
    """
    folder = paths.qualify_path(spark, folder)
    scratch = scratch or new_folder(spark, "listing")
    file_system, path = blobs.locate(folder)
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    for page_number, page in enumerate(itertools.batched(entries, PAGE_ENTRIES)):
        with blobs.create(paths.join(scratch, f"page-{page_number}.parquet")) as stream:
            pq.write_table(
                pa.table(
                    {
                        "file_path": [entry.base_name for entry in page],
                        **blobs.extract_file_metadata(page),
                    }
                ),
                stream,
            )
    files_df = read_table(spark, scratch, _ENTRIES).dropna(subset="size_bytes")
    return files_df.filter(F.col("file_path").endswith(WORKBOOK_SUFFIX)).select(
        "file_path",
        F.lit(None).cast("long").alias("file_seq"),
        F.concat(F.lit(paths.join(folder, "")), "file_path").alias("uri"),
        "size_bytes",
        "modified_at",
    )


def list_named(
    spark: SparkSession, named: Sequence[str] | DataFrame, folder: str | None = None
) -> DataFrame:
    """List the given files, sequenced in input order and relative to ``folder`` if set. Executors fetch the metadata.

    ``named`` is a list of paths or a DataFrame of ``file_path`` and ``file_seq`` (see `assign_file_sequence`).
    Duplicate paths keep their highest sequence number. Missing files are listed with a null size.
    """
    if not isinstance(named, DataFrame):
        arrays = {
            "file_path": pa.array(map(str, named), pa.string()),
            "file_seq": pa.arange(1, len(named) + 1),
        }
        named = spark.createDataFrame(pa.table(arrays))
    path = F.col("file_path")
    uri = F.concat(
        F.lit(paths.join(paths.qualify_path(spark, folder or "."), "")), path
    )
    if not folder:
        absolute_uri = F.concat(
            F.lit(paths.qualify_path(spark, "/").removesuffix("/")), path
        )
        uri = (
            F.when(path.rlike(r"\A[\w+.-]+:/"), path)
            .when(path.startswith("/"), absolute_uri)
            .otherwise(uri)
        )
    grouped_by_path = named.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    ).groupBy("file_path")
    deduplicated_df = grouped_by_path.agg(
        F.max("file_seq").cast("long").alias("file_seq")
    )
    return deduplicated_df.withColumn("uri", uri).mapInArrow(blobs.describe, LISTING)


def assign_file_sequence(files: DataFrame, *order_by: str) -> DataFrame:
    """Set ``file_seq`` to the 1-based row number by ``order_by``, using a range sort and per-partition offsets."""
    temp_cols = {
        "_part": F.spark_partition_id(),
        "_within": F.monotonically_increasing_id() % 2**33,
    }
    df = checkpoint(files.orderBy(*order_by).withColumns(temp_cols))
    counts = dict(df.groupBy("_part").count().collect())
    offsets = list(
        itertools.accumulate(
            (counts.get(part, 0) for part in range(max(counts, default=0))), initial=1
        )
    )
    return df.withColumn(
        "file_seq", F.get(array_literal(offsets, "long"), "_part") + F.col("_within")
    ).drop(*temp_cols)


def estimate_decode_tasks(files: DataFrame) -> int:
    """Estimate the task count from file sizes, as Spark only sees the listing's own size. Returns 0 for no files."""
    file_count, total_bytes = files.agg(F.count("*"), total("size_bytes")).first()
    cores = files.sparkSession.sparkContext.defaultParallelism
    return min(
        math.ceil((total_bytes + 1) / (cores * _BYTES_PER_TASK)) * cores,
        _MAX_TASKS_PER_CORE * cores,
        file_count,
    )


def repartition_for_decoding(
    files: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Repartition a listing by path into ``num_tasks`` partitions, defaulting to `estimate_decode_tasks`."""
    return files.repartition(
        num_tasks or estimate_decode_tasks(files) or 1, "file_path"
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``file_path`` under ``folder``, for example to restore an archive."""
    folder = paths.qualify_path(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["content"]
            ):
                if ".." in file_path.split("/"):
                    raise ValueError(f"{file_path!r} leads out of {folder}")
                with blobs.create(f"{folder}/{file_path}") as stream:
                    stream.write(content.as_py())
            yield batch.select(["file_path"])

    written_df = files.select("file_path", "content").mapInArrow(
        write_partition, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()
