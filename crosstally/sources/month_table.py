"""A Parquet table partitioned as ``year=YYYY/month=MM`` and updated by overwriting month partitions."""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosstally.functions.columns import columns, row_hash
from crosstally.functions.months import MONTH_COLUMNS, Month
from crosstally.operators.consolidation import apply_changes, union_changes
from crosstally.operators.layout import (
    FILE_BYTES,
    Volumes,
    find_bulk_months,
    in_months,
    repartition_by_output_file,
    estimate_month_volumes,
)
from crosstally.operators.schemas import (
    merge_schemas,
    union_all,
    union_with_source_label,
)
from crosstally.sources import paths
from crosstally.workspace import empty_table, read_table

_MANIFEST = "_table.json"
_FOLDER_FORMAT = "year={:04d}/month={:02d}"
_FOLDER_PATTERN = "year=([0-9]+)/month=([0-9]+)"


def count_by_month(rows: DataFrame) -> dict[Month, int]:
    """Count rows per month. The result is bounded by the number of months, so it is safe to collect."""
    return {
        (year, month): n
        for year, month, n in sorted(rows.groupBy(*MONTH_COLUMNS).count().collect())
    }


def _parse_partition_month(folder: str) -> Month | None:
    match = re.search(_FOLDER_PATTERN + "$", folder)
    return (int(match[1]), int(match[2])) if match else None


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table with one row per ``keys``, ``year`` and ``month``. The partition columns are stored only in the path.

    A small manifest in the table root holds the merged schema of all writes, so that partitions with different
    columns can be read as one table without opening every file. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    compression: str = "snappy"

    def months(self) -> list[Month]:
        return sorted(
            filter(
                None,
                map(
                    _parse_partition_month,
                    paths.glob(self.spark, self.path, "year=*/month=*"),
                ),
            )
        )

    def volumes(self, months: Iterable[Month]) -> Volumes:
        """Return the size of each given month that exists, in units of `FILE_BYTES`, without reading any data."""
        patterns = ",".join(_FOLDER_FORMAT.format(*month) for month in months)
        sizes = (
            paths.get_folder_sizes(self.spark, self.path, "{" + patterns + "}")
            if patterns
            else {}
        )
        return {
            _parse_partition_month(folder): size / FILE_BYTES
            for folder, size in sizes.items()
        }

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._manifest() or self.months())

    def schema(self) -> StructType:
        """Return the merged schema of all partitions, or an empty schema if the table does not exist."""
        if manifest := self._manifest():
            return StructType.fromJson(manifest["schema"])
        if months := self.months():
            reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
            return reader.parquet(*self._folders(months)).schema
        return StructType()

    def revision(self) -> str | None:
        """Return the revision token, which changes as soon as any write begins."""
        return self._manifest().get("revision")

    def set_revision(self, revision: str) -> None:
        self._save_manifest(self.schema(), revision)

    def add_columns(self, schema: StructType) -> None:
        """Add missing columns to an existing table without rewriting data files. Existing rows read them as null."""
        stored_schema = self.schema()
        if (
            stored_schema.fields
            and merge_schemas(stored_schema, schema) != stored_schema
        ):
            self._save_manifest(merge_schemas(stored_schema, schema), self.revision())

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read the whole table or only the given months. Files in other partitions are not listed."""
        schema = self.schema()
        if not schema.fields:
            raise FileNotFoundError(f"Nothing is stored in {self.path}")
        if missing := self._absent_months():
            raise FileNotFoundError(
                f"A write to {self.path} removed the months {missing} and has not put them back"
            )
        if months is None:
            return read_table(self.spark, self.path, schema)
        partition_dirs = self._folders(sorted(set(months) & set(self.months())))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return (
            reader.parquet(*partition_dirs)
            if partition_dirs
            else empty_table(self.spark, schema)
        )

    def read_with_lineage(self) -> DataFrame:
        """Read all rows with their ``month_folder`` and ``source_file``, both relative to the table root."""
        uri = F.col("_metadata.file_path")
        pattern = f"(({_FOLDER_PATTERN})/[^/]+)$"
        return self.read().withColumns(
            {
                "month_folder": F.regexp_extract(uri, pattern, 2),
                "source_file": F.regexp_extract(uri, pattern, 1),
            }
        )

    def replace(
        self,
        rows: DataFrame,
        max_volumes: Volumes | None = None,
        laid_out: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. For a new table, per-month upper bounds in ``max_volumes`` avoid a count.

        ``laid_out`` holds additional rows that are already partitioned by month and are written without a shuffle.
        """
        stored_months = self.months()
        volumes = (
            estimate_month_volumes(count_by_month(rows))
            if stored_months or max_volumes is None
            else max_volumes
        )
        output_df = repartition_by_output_file(rows, volumes, row_hash(rows.schema))
        emptied = set(stored_months) - set(volumes)
        if laid_out is not None:
            output_df = union_all([output_df, laid_out])
            emptied -= set(count_by_month(laid_out.filter(in_months(emptied))))
        self._write(output_df, rows.schema, replacing=stored_months, emptied=emptied)

    def replace_months(self, rows: DataFrame, months: Collection[Month]) -> None:
        """Overwrite only the partitions in ``months``. All ``rows`` must belong to those months."""
        existing = sorted(set(months) & set(self.months()))
        volumes = estimate_month_volumes(count_by_month(rows))
        output_df = repartition_by_output_file(rows, volumes, row_hash(rows.schema))
        self._write(
            output_df,
            merge_schemas(self.schema(), rows.schema),
            existing,
            set(existing) - set(volumes),
        )

    def upsert(self, rows: DataFrame, month_counts: Mapping[Month, int]) -> None:
        """Upsert ``rows`` by key and month. ``month_counts`` gives their count per month and may be approximate.

        Only those partitions are read and rewritten, in a single shuffle. The operation is idempotent.
        """
        self._merge(rows, None, month_counts, emptied=())

    def replace_keys(
        self,
        keys_df: DataFrame,
        rows: DataFrame,
        *,
        within: Collection[Month] | None = None,
        by_month: bool = False,
    ) -> None:
        """Delete the rows matching ``keys_df`` from all months and upsert ``rows``.

        Only the key columns are scanned to find matches, and only the affected partitions are rewritten.

        Args:
            within: The months that may contain the keys, if known. Other partitions are pruned from the scan.
            by_month: Match on both key and month instead of on the key alone.
        """
        join_keys = [*self.keys, *MONTH_COLUMNS] if by_month else list(self.keys)

        def read_matching_keys(months: Iterable[Month] | None) -> DataFrame:
            stored_keys_df = self.read(months).select(
                *columns([*self.keys, *MONTH_COLUMNS])
            )
            return stored_keys_df.join(
                keys_df.select(*columns(join_keys)), join_keys, "left_semi"
            )

        if not self.exists():
            self.replace(rows)
            return
        sources = {
            "gained": rows,
            "stored": self.read(within),
            "lost": read_matching_keys(within),
        }
        labeled = union_with_source_label(
            "move", {label: df.select(*MONTH_COLUMNS) for label, df in sources.items()}
        )
        counts: dict[Month, Counter] = defaultdict(Counter)
        for label, year, month, n in (
            labeled.groupBy("move", *MONTH_COLUMNS).count().collect()
        ):
            counts[year, month][label] = n
        affected_months = {
            month: n["gained"]
            for month, n in counts.items()
            if n["gained"] or n["lost"]
        }
        emptied = [
            month
            for month, n in counts.items()
            if n["lost"] == n["stored"] + n["gained"]
        ]
        self._merge(rows, read_matching_keys(affected_months), affected_months, emptied)

    def recover(self) -> MonthPartitionedTable:
        """Recover from an interrupted write and return the table. Writers call this before reading.

        Spark overwrites a partition by deleting its directory and then moving the staged one into place. After a crash
        between those steps, the staged directory is complete and is the only copy of the partition. Stale staging
        directories from earlier crashes are recorded in the manifest before the write begins, and are ignored.
        """
        for month in self._absent_months():
            for staging_dir in set(self._staging_folders()) - set(
                self._manifest().get("leftovers", ())
            ):
                staged_path = paths.join(
                    self.path, staging_dir, _FOLDER_FORMAT.format(*month)
                )
                if paths.exists(self.spark, staged_path):
                    paths.move(self.spark, staged_path, self._folder(month))
        return self

    def _staging_folders(self) -> list[str]:
        return [
            path.rpartition("/")[2]
            for path in paths.glob(self.spark, self.path, ".spark-staging-*")
        ]

    def _absent_months(self) -> list[Month]:
        replacing = {tuple(month) for month in self._manifest().get("replacing", ())}
        return sorted(replacing - set(self.months())) if replacing else []

    def _merge(
        self,
        rows: DataFrame,
        deletes_df: DataFrame | None,
        month_counts: Mapping[Month, int],
        emptied: Iterable[Month],
    ) -> None:
        schema = merge_schemas(self.schema(), rows.schema)
        existing = self.volumes(month_counts)
        incoming_volumes, unshuffled_dfs = estimate_month_volumes(month_counts), []
        if bulk := find_bulk_months(
            incoming_volumes, self.spark.sparkContext.defaultParallelism
        ):
            # Write bulk-month rows without a shuffle. Only their keys are shuffled, to delete the rows they replace.
            keys_df = rows.filter(in_months(set(bulk) & set(existing))).select(
                *columns([*self.keys, *MONTH_COLUMNS])
            )
            deletes_df = (
                keys_df if deletes_df is None else union_all([deletes_df, keys_df])
            )
            rows, unshuffled_dfs = rows.filter(~in_months(bulk)), [
                rows.filter(in_months(bulk))
            ]
            incoming_volumes = {**incoming_volumes, **dict.fromkeys(bulk, 0)}
        volumes = {
            month: volume + existing.get(month, 0)
            for month, volume in incoming_volumes.items()
        }
        key_hash = F.xxhash64(*columns(self.keys))
        if existing:
            changes_df = union_changes(self.read(existing), rows, deletes_df)
            output_df = apply_changes(
                repartition_by_output_file(changes_df, volumes, key_hash),
                [*self.keys, "_file"],
            )
        else:
            output_df = repartition_by_output_file(rows, volumes, key_hash)
        self._write(
            union_all([output_df, *unshuffled_dfs]), schema, sorted(existing), emptied
        )

    def _write(
        self,
        df: DataFrame,
        schema: StructType,
        replacing: list[Month],
        emptied: Iterable[Month],
    ) -> None:
        """Write the partitions, saving the manifest before and after so that an interrupted write can be detected."""
        self._save_manifest(schema, replacing=replacing)
        self._swap_in(df.drop("_file"))
        # Dynamic partition overwrite skips months with no rows, so clear those explicitly.
        for month in emptied:
            empty_table(self.spark, schema).drop(*MONTH_COLUMNS).write.mode(
                "overwrite"
            ).parquet(self._folder(month))
        self._save_manifest(schema)

    def _swap_in(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. Spark commits them only after every task has succeeded."""
        padded_df = rows.withColumns(
            {"year": F.lpad("year", 4, "0"), "month": F.lpad("month", 2, "0")}
        )
        writer = padded_df.write.mode("overwrite").partitionBy(*MONTH_COLUMNS)
        writer.options(
            partitionOverwriteMode="dynamic", compression=self.compression
        ).parquet(self.path)

    def _folder(self, month: Month) -> str:
        return paths.join(self.path, _FOLDER_FORMAT.format(*month))

    def _folders(self, months: Iterable[Month]) -> list[str]:
        return [paths.escape_glob(self._folder(month)) for month in months]

    def _manifest(self) -> dict:
        """Return the manifest, or ``{}`` if it is missing or truncated. The schema is then inferred from the files."""
        path = paths.join(self.path, _MANIFEST)
        try:
            return (
                json.loads(paths.read_text(self.spark, path))
                if paths.exists(self.spark, path)
                else {}
            )
        except json.JSONDecodeError:
            return {}

    def _save_manifest(
        self,
        schema: StructType,
        revision: str | None = None,
        replacing: Sequence[Month] = (),
    ) -> None:
        reordered = StructType(
            sorted(schema.toNullable(), key=lambda field: field.name in MONTH_COLUMNS)
        )
        manifest = {
            "revision": revision or uuid.uuid4().hex,
            "replacing": replacing,
            "schema": reordered.jsonValue(),
        }
        if replacing:
            manifest["leftovers"] = self._staging_folders()
        paths.write_text(
            self.spark, paths.join(self.path, _MANIFEST), json.dumps(manifest)
        )
