"""Per-feed journal of every valid row loaded, including rows since superseded in the history table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstally.functions.months import MONTH_COLUMNS, Month
from crosstally.operators.layout import Volumes, find_bulk_months, in_months
from crosstally.sources import paths
from crosstally.workspace import read_table

LOAD_ID_COLUMN = "_load"


@dataclass(frozen=True)
class Journal:
    """An append-only table partitioned by load and month. `LOAD_ID_COLUMN` holds the sequential load ID."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return paths.exists(self.spark, self.path)

    def add(
        self, df: DataFrame, in_sequence: bool = True, volumes: Volumes | None = None
    ) -> None:
        """Append ``df`` as a new load, or to the latest load if it does not follow all stored rows in sequence.

        If per-month ``volumes`` are given, only rows in low-volume months are shuffled, to avoid small files.
        """
        load_count = len(paths.glob(self.spark, self.path, f"{LOAD_ID_COLUMN}=*"))
        load_dir = paths.join(
            self.path,
            f"{LOAD_ID_COLUMN}={load_count if in_sequence else max(load_count - 1, 0)}",
        )
        is_bulk_month = in_months(
            find_bulk_months(volumes or {}, self.spark.sparkContext.defaultParallelism)
        )
        output_df = (
            df.filter(~is_bulk_month)
            .hint("rebalance", *MONTH_COLUMNS)
            .union(df.filter(is_bulk_month))
        )
        output_df.write.mode("append").partitionBy(*MONTH_COLUMNS).parquet(load_dir)

    def read(self, schema: StructType, months: Collection[Month]) -> DataFrame:
        """Read the given months using the history table's schema plus the load ID."""
        df = read_table(
            self.spark,
            self.path,
            StructType(list(schema)).add(LOAD_ID_COLUMN, "integer"),
        )
        return df.filter(in_months(months))
