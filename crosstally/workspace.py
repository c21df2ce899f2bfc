"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import itertools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstally.session import temporary_settings
from crosstally.sources import paths

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

CheckpointFn = Callable[[DataFrame], DataFrame]

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    Only a local session may leave it unset, in which case a temporary folder is created and deleted on process exit.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="crosstally-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return paths.join(
        paths.qualify_path(spark, shared_folder(spark)), f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which enables column pruning and accurate size statistics for joins."""
    return write_table(rows, new_folder(rows.sparkSession, "table"))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a `new_folder` path and delete it on exit."""
    folder = new_folder(spark, "scratch")
    try:
        yield folder
    finally:
        file_system, path = paths.resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def staged(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit so that long-running jobs do not accumulate files."""
    with scratch_folder(rows.sparkSession) as folder:
        yield write_table(rows, folder, **options)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like `materialize` for multi-step jobs, and delete all the tables it wrote on exit.

    A materialized table survives executor loss, so its upstream shuffle files are released as soon as it is written.
    Spark also knows its size, so it can broadcast a small table or split skewed partitions in a join.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    table_ids = itertools.count()
    with scratch_folder(spark) as folder, temporary_settings(spark, settings):
        yield lambda rows: write_table(rows, paths.join(folder, str(next(table_ids))))


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the folder already exists."""
    rows.write.options(**options).partitionBy(*partition_by).parquet(folder)
    return read_table(rows.sparkSession, folder, rows.schema)


def read_table(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not paths.exists(spark, folder):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(paths.escape_glob(folder))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognise and prune from the plan."""
    return spark.createDataFrame([], schema).limit(0)
