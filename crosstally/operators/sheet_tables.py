"""Convert decoded sheets to tables, handling columns that are added, dropped, reordered or retyped between files."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from crosstally.feeds import Feed
from crosstally.functions.cells import cell, cell_value
from crosstally.functions.columns import (
    any_of,
    array_literal,
    reserve_unique_name,
    column,
    total,
)
from crosstally.operators.consolidation import top_per_group
from crosstally.operators.schemas import union_all
from crosstally.operators.validation import RESERVED_COLUMNS

# Maps each lineage column's name in decoded sheets to its stored name.
LINEAGE = {
    "file_path": "_file_path",
    "file_seq": "_file_seq",
    "modified_at": "_modified_at",
    "row_no": "_row_no",
}

# Rescued data column: maps headers to the text of cells that do not fit the declared type. Null in nearly every row.
MISFITS = "_misfits"

# If a feed has more distinct headers than fit in one sheet, some of its files have data rows misread as headers.
MAX_HEADERS = 16_384
TOO_MANY_COLUMNS = "too many columns"

_TYPES = {"number": DoubleType(), "boolean": BooleanType(), "date": TimestampNTZType()}
_KINDS = ("text", *_TYPES)

CellTypesByHeader = Mapping[str, Collection[str]]


class SheetColumn(NamedTuple):
    """The target column name and observed cell types for a header."""

    name: str
    kinds: tuple[str, ...] = ()


def explode_cells(sheets_df: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Return one row per non-null cell, with ``column_name``, ``cell_type`` and ``cell_text``."""
    cells_df = sheets_df.select(
        *carried, F.explode("cells").alias("column_name", "cell")
    )
    return cells_df.select(*carried, "column_name", "cell.*")


def _count_cells(
    sheets_df: DataFrame,
    group_cols: Sequence[str],
    cell_types: Column,
    counted_types: Iterable[str],
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Count ``files``, ``cells`` and cells of each counted type, per group and header of a valid file.

    ``debut`` is the header's first occurrence. ``cell_types`` gives the type of each cell in a row. Most rows
    share the same types, so they are pre-aggregated before being exploded into cells.
    """
    row_signatures = sheets_df.filter("NOT is_head").groupBy(
        *group_cols, F.map_keys("cells").alias("column_name"), cell_types.alias("kind")
    )
    cells_df = row_signatures.count().select(
        *group_cols, "count", F.inline(F.arrays_zip("column_name", "kind"))
    )
    header_rows_df = sheets_df.filter("is_head AND fault IS NULL")
    headers_df = header_rows_df.select(
        "*", F.posexplode("headers").alias("position", "column_name")
    )
    headers_df = headers_df.select(
        *group_cols,
        "column_name",
        "position",
        F.struct(*order_cols, "position").alias("debut"),
    )
    return (
        union_all([cells_df, headers_df])
        .groupBy(*group_cols, "column_name")
        .agg(
            F.min("debut").alias("debut"),
            F.min("position").alias("position"),
            F.count("position").alias("files"),
            total("count").alias("cells"),
            *(
                total(F.when(F.col("kind") == cell_type, F.col("count"))).alias(
                    cell_type
                )
                for cell_type in counted_types
            ),
        )
    )


def column_types_by_file(sheets_df: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` and the number of non-null ``cells`` for each column of each file."""

    def classify_cell(decoded_cell: Column) -> Column:
        is_integer = (decoded_cell["cell_type"] == "number") & ~decoded_cell[
            "cell_text"
        ].contains(".")
        return F.when(is_integer, "whole").otherwise(decoded_cell["cell_type"])

    counts_df = _count_cells(
        sheets_df,
        ["feed", "file_path"],
        F.transform(F.map_values("cells"), classify_cell),
        ["whole", *_TYPES],
    )
    cell_count = F.col("cells")
    inferred_type = (
        F.when(cell_count == 0, "empty")
        .when(cell_count == F.col("whole"), "long")
        .when(cell_count == F.col("whole") + F.col("number"), "double")
        .when(cell_count == F.col("boolean"), "boolean")
        .when(cell_count == F.col("date"), "timestamp")
        .otherwise("string")
    )
    return counts_df.select(
        "feed",
        "file_path",
        "column_name",
        inferred_type.alias("inferred_type"),
        "cells",
    )


def column_type_census(sheets_df: DataFrame) -> DataFrame:
    """Count files and cells per feed, column and inferred type. Multiple rows for a column indicate schema drift."""
    return (
        column_types_by_file(sheets_df)
        .groupBy("feed", "column_name", "inferred_type")
        .agg(F.count("*").alias("files"), F.sum("cells").alias("cells"))
    )


def discover_columns(
    sheets_df: DataFrame,
    order_cols: Sequence[str] = ("file_path",),
    known_headers: Mapping[str, Collection[str]] | None = None,
) -> tuple[DataFrame, dict[str, CellTypesByHeader]]:
    """Collect the cell types per header for each feed with valid files, in first-seen order by ``order_cols``.

    A feed is limited to `MAX_HEADERS`, including ``known_headers``. Over that limit, the headers found in the most
    files are kept and files with any other header are rejected, so the updated sheets are returned as well.
    """
    counts_df = _count_cells(
        sheets_df, ["feed"], F.map_values("cells")["cell_type"], _KINDS, order_cols
    )
    frequency_order = [F.desc("files"), F.asc("position"), F.asc("column_name")]
    ranked_df = top_per_group(
        counts_df, ["feed"], frequency_order, MAX_HEADERS + 1, "rank"
    )
    headers = sorted(ranked_df.collect(), key=lambda row: row.rank)
    for feed in {header.feed for header in headers}:
        names = dict.fromkeys(
            [
                *(known_headers or {}).get(feed, ()),
                *(row.column_name for row in headers if row.feed == feed),
            ]
        )
        if len(names) > MAX_HEADERS:
            return discover_columns(
                _reject_unexpected_headers(sheets_df, feed, list(names)[:MAX_HEADERS]),
                order_cols,
                known_headers,
            )
    types_by_feed: dict[str, dict[str, list[str]]] = {}
    for header in sorted(headers, key=lambda row: row.debut):
        types_by_feed.setdefault(header.feed, {})[header.column_name] = [
            cell_type for cell_type in _KINDS if header[cell_type]
        ]
    return sheets_df, types_by_feed


def _reject_unexpected_headers(
    sheets_df: DataFrame, feed: str, allowed_headers: Sequence[str]
) -> DataFrame:
    """Set ``fault`` on the feed's files that have headers outside ``allowed_headers``, and drop their data rows."""
    extra_headers = F.array_except("headers", array_literal(allowed_headers, "string"))
    is_rejected = (
        (F.col("feed") == feed)
        & F.col("fault").isNull()
        & (F.array_size(extra_headers) > 0)
    )
    error_message = F.concat(
        F.lit(f"{TOO_MANY_COLUMNS} for its feed, such as "),
        extra_headers[0],
        F.lit("; is row 1 the header?"),
    )
    header_rows_df = sheets_df.filter("is_head")
    data_rows_df = sheets_df.filter("NOT is_head").join(
        header_rows_df.filter(is_rejected).select("file_path"), "file_path", "left_anti"
    )
    return header_rows_df.withColumn(
        "fault", F.when(is_rejected, error_message).otherwise(F.col("fault"))
    ).unionByName(data_rows_df)


def merge_sheet_columns(
    feed: Feed,
    discovered: CellTypesByHeader,
    existing: Mapping[str, SheetColumn] | None = None,
    stored: Sequence[StructField] = (),
) -> dict[str, SheetColumn]:
    """Merge discovered and configured headers and their cell types into the ``existing`` columns, keyed by header.

    A header reuses the ``stored`` column that another load type created for it. Spark column names are
    case-insensitive, so a colliding name gets a numeric suffix; configured headers take priority.
    """
    existing, reserved = existing or {}, {
        *RESERVED_COLUMNS,
        *LINEAGE.values(),
        MISFITS,
        feed.date,
    }
    names = {
        field.metadata.get("header", field.name): field.name
        for field in stored
        if field.name not in reserved
    }
    known_types = dict.fromkeys(names, ("text",)) | {
        header: entry.kinds for header, entry in existing.items()
    }
    names |= {header: entry.name for header, entry in existing.items()} | {
        name: name for name in feed.required_columns
    }
    used_names = {name.lower() for name in (*reserved, *names.values())}
    for header in [*feed.column_types, *discovered]:
        names[header] = names.get(header) or reserve_unique_name(header, used_names)
    return {
        header: SheetColumn(
            names[header],
            tuple(sorted({*known_types.get(header, ()), *discovered.get(header, ())})),
        )
        for header in [
            *existing,
            *discovered,
            *feed.required_columns,
            *feed.column_types,
        ]
    }


def table_schema(
    feed: Feed,
    sheet_columns: Mapping[str, SheetColumn],
    stored: Sequence[StructField] = (),
) -> StructType:
    """Build the storage schema from each column's stored type, falling back to its declared type and then string.

    Key and date columns are always read as strings. The header is kept in the field's metadata.
    """
    stored_types = {field.name: field.dataType for field in stored}
    fields = []
    for header, (name, _) in sheet_columns.items():
        declared_type = (
            DataType.fromDDL(feed.column_types[header])
            if header in feed.column_types
            else StringType()
        )
        data_type = (
            StringType()
            if header in feed.required_columns
            else stored_types.get(name, declared_type)
        )
        fields.append(StructField(name, data_type, metadata={"header": header}))
    return StructType(fields)


def with_cell_types(
    rows: DataFrame, feed: Feed, sheet_columns: Mapping[str, SheetColumn]
) -> DataFrame:
    """Cast each undeclared column of the stored rows whose cells were all numbers, all booleans or all dates.

    Numbers are cast to double, matching their spreadsheet representation.
    """
    return rows.withColumns(
        {
            name: column(name).cast(_TYPES[cell_types[0]])
            for header, (name, cell_types) in sheet_columns.items()
            if len(cell_types) == 1 and cell_types[0] in _TYPES and name in rows.columns
            if header not in feed.required_columns and header not in feed.column_types
        }
    )


def build_feed_table(sheets_df: DataFrame, feed: Feed, schema: StructType) -> DataFrame:
    """Return all data rows of a feed's valid files, with the `table_schema` columns plus `LINEAGE` and `MISFITS`."""
    value_cols, failed_casts = [], {}
    for field in schema:
        header = field.metadata["header"]
        value = cell_value(cell(header), field.dataType)
        value_cols.append(value.alias(field.name, metadata=field.metadata))
        if not isinstance(field.dataType, StringType):
            failed_casts[header] = F.when(value.isNull(), cell(header)["cell_text"])
    text_by_header = F.create_map(
        *(
            part
            for header, text in failed_casts.items()
            for part in (F.lit(header), text)
        )
    )
    rescued_data = F.map_filter(
        text_by_header.cast("map<string,string>"), lambda _, text: text.isNotNull()
    )
    return sheets_df.filter((F.col("feed") == feed.name) & ~F.col("is_head")).select(
        *value_cols,
        *(F.col(name).alias(stored_name) for name, stored_name in LINEAGE.items()),
        F.when(
            any_of(text.isNotNull() for text in failed_casts.values()), rescued_data
        ).alias(MISFITS),
    )
