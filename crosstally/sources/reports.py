"""Write a result as a report under ``<name>_<run time>/``, with a layout inferred from its columns.

* With a ``period`` column: ``summary/`` with row counts per period (and gap), and one section per period.
* Otherwise, with a ``gap`` column: one section per gap.
* Otherwise: flat (unpartitioned).

Data rows are written to ``rows/``. A section is a partition directory in Parquet and CSV and a sheet in XLSX, and
omits the section column. Reading the files in name order preserves the row order of the result.

Two values need sentinels to survive a round trip. An empty-string section label is written as ``~``, and a null in a
single-column CSV file as ``\\N``. Values that collide with these sentinels are escaped with a leading ``~`` or backslash.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from crosstally.functions.columns import reserve_unique_name, column, columns
from crosstally.functions.dates import format_run_timestamp
from crosstally.functions.text import as_text, is_floating
from crosstally.operators.schemas import conform_to_schema
from crosstally.sources import paths
from crosstally.sources.workbooks import (
    sort_by_section_within_partitions,
    read_manifest,
    read_workbooks,
    write_workbooks,
)
from crosstally.workspace import checkpoint

log = logging.getLogger(__name__)

FORMATS = ("csv", "parquet", "xlsx")

# Use RFC 4180 quoting and preserve whitespace, which is significant in keys.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # The default is the NUL character, which would then be stripped from strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Partition values that Spark would read back as null, with any leading escape characters.
_RESERVED_LABEL_PATTERN = r"(~*(?:__HIVE_DEFAULT_PARTITION__)?)\z"


@dataclass(frozen=True)
class ReportTable:
    """A persisted report table, either flat or partitioned by section."""

    spark: SparkSession
    path: str
    file_format: str
    schema: StructType
    section: str | None = None

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        file_format: str,
        title: str,
        section: str | None = None,
        cut_columns: Collection[str] = (),
    ) -> ReportTable:
        """Write ``df`` as a report table. Arrays, maps and structs are serialized as JSON for CSV and XLSX."""
        nested_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (ArrayType, MapType, StructType))
        ]
        if nested_columns and file_format != "parquet":
            df = df.withColumns(
                {name: F.to_json(column(name)) for name in nested_columns}
            )
        table = cls(df.sparkSession, path, file_format, df.schema, section)
        if file_format == "xlsx":
            write_workbooks(
                df, path, section=section, title=title, cut_columns=cut_columns
            )
        else:
            escaped_df = df.select(
                *(table._as_written(field).alias(field.name) for field in df.schema)
            )
            writer = sort_by_section_within_partitions(
                escaped_df, section
            ).write.format(file_format)
            writer = writer.options(**_CSV_OPTIONS) if file_format == "csv" else writer
            (writer.partitionBy(section) if section else writer).save(path)
        return table

    def read(self) -> DataFrame:
        """Read the table back, restoring the section column. XLSX timestamps have only second precision."""
        if self.file_format == "xlsx":
            return self.read_sheets().select(*columns(self.schema.names))
        fields = [
            StructField(field.name, StringType()) if self._is_alone(field) else field
            for field in self.schema
        ]
        reader = self.spark.read.schema(StructType(fields)).format(self.file_format)
        if self.file_format == "csv":
            # With a null marker that never occurs, only an unquoted empty field is null and "" stays an empty string.
            reader = reader.options(
                **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
            )
        df = reader.load(paths.escape_glob(self.path))
        return df.select(
            *(self._as_read(field).alias(field.name) for field in self.schema)
        )

    def section_rows(self) -> DataFrame:
        """Return the written row count ``n`` per ``section`` (as a string). A flat table has a single null section."""
        if self.file_format == "xlsx":
            return (
                read_manifest(self.spark, self.path)
                .groupBy("section")
                .agg(F.sum("n").alias("n"))
            )
        label = (column(self.section) if self.section else F.lit(None)).cast("string")
        return self.read().groupBy(label.alias("section")).agg(F.count("*").alias("n"))

    def _is_alone(self, field: StructField) -> bool:
        """Return whether ``field`` is the only CSV column, where a null would be a blank line that readers skip."""
        return self.file_format == "csv" and set(self.schema.names) - {
            self.section
        } == {field.name}

    def _as_written(self, field: StructField) -> Column:
        value = column(field.name)
        if field.name == self.section:
            return (
                F.regexp_replace(value, rf"\A{_RESERVED_LABEL_PATTERN}", "~$1")
                if field.dataType == StringType()
                else value
            )
        if self.file_format == "csv" and is_floating(field.dataType):
            value = F.coalesce(as_text(value, field.dataType), value.cast("string"))
        if self._is_alone(field):
            return F.coalesce(
                F.regexp_replace(value.cast("string"), r"\A(\\+N)\z", r"\\$1"),
                F.lit(r"\N"),
            )
        return value

    def _as_read(self, field: StructField) -> Column:
        value = column(field.name)
        if field.name == self.section and field.dataType == StringType():
            return F.regexp_replace(value, rf"\A~{_RESERVED_LABEL_PATTERN}", "$1")
        if self._is_alone(field):
            return F.regexp_replace(
                F.nullif(value, F.lit(r"\N")), r"\A\\(\\+N)\z", "$1"
            ).cast(field.dataType)
        return value

    def read_sheets(self, *column_names: str) -> DataFrame:
        """Read an XLSX table with `read_workbooks`. Spark cannot prune sheet columns, so pass the ones needed."""
        fields = [
            field
            for field in self.schema
            if not column_names or field.name in (*column_names, self.section)
        ]
        return read_workbooks(self.spark, self.path, StructType(fields), self.section)


@dataclass(frozen=True)
class Report:
    path: str
    rows: ReportTable
    summary: ReportTable | None = None


@dataclass(frozen=True)
class ReportWriter:
    """Writer for the reports of a single run. Existing reports are never overwritten.

    In XLSX, strings over the cell limit are truncated in ``cut_columns`` and fail the write in any other column.
    """

    folder: str
    file_format: str = "csv"
    run_time: datetime = field(default_factory=datetime.now)
    period_column: str = "period"
    gap_column: str = "gap"
    cut_columns: Collection[str] = ()

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"Unknown report format {self.file_format!r}; choose one of {FORMATS}"
            )

    def write(
        self,
        name: str,
        df: DataFrame,
        section: str | None = None,
        *,
        flat: bool = False,
    ) -> Report:
        """Write ``df`` as the report ``name``. Pass ``section`` or ``flat`` to override the inferred layout.

        Duplicate column names, e.g. from ``SELECT *`` over a join, are numbered to make them unique.
        """
        used_names: set[str] = set()
        df = conform_to_schema(
            df.toDF(
                *(reserve_unique_name(col_name, used_names) for col_name in df.columns)
            ),
            StructType(),
        )
        path = paths.join(self.folder, f"{name}_{format_run_timestamp(self.run_time)}")
        layout_columns = [
            col_name
            for col_name in (self.period_column, self.gap_column)
            if col_name in df.columns
        ]
        if section is None and layout_columns and len(df.columns) > 1 and not flat:
            section = layout_columns[0]
        if section and not _is_ordered(df):
            # Rebalance so that tasks do not each write a small file for every section.
            df = df.hint("rebalance", column(section))
        summary_table = None
        if section == self.period_column:
            df = checkpoint(df)
            counts_df = count_by_labels(df, layout_columns)
            summary_table = ReportTable.write(
                counts_df, paths.join(path, "summary"), self.file_format, "summary"
            )
        rows_table = ReportTable.write(
            df,
            paths.join(path, "rows"),
            self.file_format,
            name,
            section,
            self.cut_columns,
        )
        if log.isEnabledFor(logging.INFO):
            _log_row_counts(name, rows_table)
        return Report(path, rows_table, summary_table)


def _is_ordered(df: DataFrame) -> bool:
    """Return whether the logical plan may carry an explicit sort order."""
    plan = df._jdf.queryExecution().analyzed()
    return plan.outputOrdering().nonEmpty() or "Sort [" in plan.toString()


def _log_row_counts(name: str, table: ReportTable) -> None:
    total_rows = 0
    for label, row_count in table.section_rows().orderBy("section").toLocalIterator():
        total_rows += row_count
        if table.section:
            log.info("Report %s, section %s: %d rows", name, label, row_count)
    log.info("Report %s has %d rows, in %s", name, total_rows, table.path)


def count_by_labels(df: DataFrame, label_columns: list[str]) -> DataFrame:
    """Return row counts grouped and sorted by ``label_columns``. Nulls form their own group."""
    return (
        df.groupBy(*columns(label_columns))
        .agg(F.count("*").alias("n"))
        .orderBy(*columns(label_columns))
    )
