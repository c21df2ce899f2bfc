"""Read and write workbooks on the executors. Workbooks are not splittable, so the unit of parallelism is a file.

Reading produces *decoded sheets*: one row per sheet row, numbered by ``row_no``.

* Row 1 (``is_head``) is always present and holds file metadata: ``headers``, ``fault`` (null for a valid file)
  and, if requested, ``content``.
* The remaining rows are data rows. ``cells`` maps each header to its cell, omitting nulls.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from crosstally.feeds import Feed
from crosstally.functions.cells import cell, cell_value, enforce_cell_limit, row_xml
from crosstally.functions.columns import column
from crosstally.operators.routing import feed_setting, with_feed
from crosstally.sources import paths, xlsx_reader, xlsx_writer
from crosstally.workspace import write_table

# Strings that are read as null in an extract.
NULL_TEXTS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MANIFEST_SCHEMA = from_arrow_schema(xlsx_writer.MANIFEST_SCHEMA)


def read_feed_sheets(
    files: DataFrame,
    feeds: Sequence[Feed],
    *,
    keep_content: bool = False,
    null_texts: Collection[str] = NULL_TEXTS,
) -> DataFrame:
    """Decode the configured sheet of each listed file that matches a feed.

    Rows include ``feed``, ``file_path``, ``file_seq`` and ``modified_at``. A file is invalid if it is not a
    readable workbook, or is missing the sheet or a required header. An invalid file produces no data rows,
    and its metadata row holds the error.
    """
    feeds_with_sheet_index = [feed for feed in feeds if isinstance(feed.sheet, int)]
    feeds_with_sheet_name = [feed for feed in feeds if isinstance(feed.sheet, str)]
    requests_df = with_feed(files, feeds).withColumns(
        {
            "sheet_index": feed_setting(
                feeds_with_sheet_index, lambda feed: feed.sheet, "int"
            ),
            "sheet_name": feed_setting(
                feeds_with_sheet_name, lambda feed: feed.sheet, "string"
            ),
            "required": feed_setting(
                feeds, lambda feed: list(feed.required_columns), "array<string>"
            ),
        }
    )
    passthrough_columns = ["feed", "file_path", "file_seq", "modified_at"]
    sheets_df = _decode(
        requests_df.dropna(subset="feed"),
        passthrough_columns,
        xlsx_reader.DecodeOptions(null_texts, keep_content),
    )
    return sheets_df.withColumn("is_head", F.col("row_no") == 1)


def filter_valid_files(sheets_df: DataFrame) -> DataFrame:
    """Return the metadata row of each file that was decoded without error."""
    return sheets_df.where("is_head AND fault IS NULL")


def write_workbooks(
    df: DataFrame,
    folder: str,
    *,
    section: str | None = None,
    title: str = "report",
    sheet_rows: int = xlsx_writer.MAX_SHEET_ROWS,
    cut_columns: Collection[str] = (),
) -> DataFrame:
    """Write each partition of ``df`` as one workbook, with a sheet for each value of ``section``.

    There is no shuffle and row order is preserved, so a section may span several workbooks in file name
    order. A section that exceeds ``sheet_rows`` rolls over to a new sheet. Strings over the cell limit are
    truncated in ``cut_columns`` and fail the job in any other column.

    Returns the manifest, also stored in the folder: ``workbook``, ``sheet_name``, ``section`` and ``n``.
    """
    spark = df.sparkSession
    fields = [field for field in df.schema if field.name != section]
    if (
        len(fields) > xlsx_writer.MAX_SHEET_COLUMNS
        or not 2 <= sheet_rows <= xlsx_writer.MAX_SHEET_ROWS
    ):
        raise ValueError(
            f"A sheet cannot have {len(fields)} columns and {sheet_rows} rows"
        )
    write_partition = partial(
        xlsx_writer.pack_workbook,
        folder=paths.qualify_path(spark, folder),
        stem=title,
        headers=[field.name for field in fields],
        unnamed="(none)" if section else title,
        sheet_rows=sheet_rows,
    )
    typed_values = [
        (enforce_cell_limit(field, field.name in cut_columns), field.dataType)
        for field in fields
    ]
    xml_df = sort_by_section_within_partitions(df, section).select(
        (column(section) if section else F.lit(None)).cast("string").alias("section"),
        row_xml(typed_values).cast("binary").alias("xml"),
    )
    manifest_df = write_table(
        xml_df.mapInArrow(write_partition, _MANIFEST_SCHEMA),
        paths.join(folder, "manifest"),
    )
    if not paths.glob(spark, folder, "*.xlsx"):
        header_only_df = spark.sql("SELECT CAST(NULL AS STRING) AS section, X'' AS xml")
        header_only_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).collect()
    return manifest_df


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest that `write_workbooks` wrote to ``folder``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        paths.escape_glob(paths.join(folder, "manifest"))
    )


def read_workbooks(
    spark: SparkSession, folder: str, schema: StructType, section: str | None = None
) -> DataFrame:
    """Read the columns in ``schema`` from the output of `write_workbooks`, using one task per sheet.

    Each row also includes ``_workbook``, ``_sheet_name`` and ``_sheet_row``.
    """
    manifest_df = read_manifest(spark, folder)
    requests_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), F.desc("n"), "workbook", "sheet_name"
    ).withColumns(
        {
            "uri": F.concat(F.lit(paths.qualify_path(spark, folder) + "/"), "workbook"),
            "sheet_index": F.lit(None).cast("int"),
            "required": F.array().cast("array<string>"),
        }
    )
    options = xlsx_reader.DecodeOptions(only=schema.names, streamed=True)
    decoded_df = _decode(requests_df, ["workbook", "sheet_name", "section"], options)
    decode_error = F.raise_error(F.concat_ws(": ", "workbook", "fault"))
    data_df = decoded_df.where(
        F.when(F.col("fault").isNull(), F.col("row_no") > 1).otherwise(decode_error)
    )
    data_columns = {
        field.name: cell_value(cell(field.name), field.dataType) for field in schema
    }
    if section:
        data_columns[section] = F.col("section").cast(schema[section].dataType)
    lineage_columns = {
        "_workbook": F.col("workbook"),
        "_sheet_name": F.col("sheet_name"),
        "_sheet_row": F.col("row_no"),
    }
    return data_df.select(
        *(
            value.alias(name)
            for name, value in {**data_columns, **lineage_columns}.items()
        )
    )


def sort_by_section_within_partitions(df: DataFrame, section: str | None) -> DataFrame:
    """Stable-sort each partition by ``section``, preserving row order within each section."""
    if section is None:
        return df
    indexed_df = df.withColumn("_place_in_result", F.monotonically_increasing_id())
    return indexed_df.sortWithinPartitions(column(section), "_place_in_result").drop(
        "_place_in_result"
    )


def _decode(
    requests_df: DataFrame, carried: list[str], options: xlsx_reader.DecodeOptions
) -> DataFrame:
    decode_partition = partial(
        xlsx_reader.decode_files, carried=carried, options=options
    )
    schema = StructType(
        [
            *requests_df.select(*carried).schema,
            *from_arrow_schema(xlsx_reader.SHEET_SCHEMA),
        ]
    )
    return requests_df.select(
        *dict.fromkeys([*carried, *xlsx_reader.REQUEST])
    ).mapInArrow(decode_partition, schema)
