"""Tests for parsing hand-written workbook XML and writing workbooks that an independent reader can parse."""

import zipfile
from datetime import date, datetime
from decimal import Decimal
from xml.dom import minidom

import pyarrow as pa
import pytest
from pyspark import TaskContext

from crosstally import Feed
from crosstally.operators.sheet_tables import explode_cells
from crosstally.sources import xlsx_reader
from crosstally.sources.files import list_landing
from crosstally.sources.workbooks import (
    read_feed_sheets,
    read_workbooks,
    write_workbooks,
)
from crosstally.sources.xlsx_writer import sheet_name
from tests.support import spreadsheets
from tests.support.spreadsheets import package, rows_xml, make_workbook
from tests.support.tables import to_multiset, list_relative_paths, make_df, to_tuples

HEADER_XML = rows_xml([["Key", "Date"]])
SHARED_STRINGS_XML = "<si><t>007</t></si><si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>"

CELLS = {
    '<c t="s"><v>0</v></c>': ("text", "007"),
    '<c t="s"><v>1</v></c>': ("text", "rich text"),
    '<c t="str"><f>A1</f><v>computed</v></c>': ("text", "computed"),
    '<c t="inlineStr"><is><t>a_x000D__x005F_x0041_</t></is></c>': (
        "text",
        "a\r_x0041_",
    ),
    '<c t="inlineStr"><is><t>_xD83D__xDCE6_</t></is></c>': ("text", "📦"),
    "<c><v>1.23456789012E+11</v></c>": ("number", "123456789012"),
    "<c><v>202603.0</v></c>": ("number", "202603"),
    "<c><v>-0.0</v></c>": ("number", "0"),
    "<c><v>0.10000000000000001</v></c>": ("number", "0.1"),
    "<c><v>1.5E-7</v></c>": ("number", "0.00000015"),
    '<c s="3"><v>3</v></c>': ("number", "3"),
    '<c s="1"><v>1E+12</v></c>': ("number", "1000000000000"),
    '<c t="b"><v>0</v></c>': ("boolean", "false"),
    '<c s="1"><v>46096.499999999</v></c>': ("date", "2026-03-15 12:00:00"),
    '<c s="2"><v>46096</v></c>': ("date", "2026-03-15 00:00:00"),
    '<c t="d"><v>2026-03-15T01:02:03</v></c>': ("date", "2026-03-15 01:02:03"),
    '<c t="e"><v>#DIV/0!</v></c>': None,
    '<c t="inlineStr"><is><t>#N/A N/A</t></is></c>': None,
    '<c s="1"/>': None,
}


def decode(spark, tmp_path, content, sheet=0, **options):
    (tmp_path / "feed.xlsx").write_bytes(content)
    return read_feed_sheets(
        list_landing(spark, str(tmp_path)),
        [Feed("feed", ["Key"], "Date", sheet=sheet)],
        **options,
    )


def cells(sheets_df):
    return sorted(to_tuples(explode_cells(sheets_df, ["row_no"])))


def test_parses_all_cell_types_without_cell_references(spark, tmp_path):
    content = package(
        HEADER_XML + "".join(f"<row><c/>{xml}</row>" for xml in CELLS),
        shared=SHARED_STRINGS_XML,
    )
    expected = [
        (row_no, "Date", *cell) for row_no, cell in enumerate(CELLS.values(), 2) if cell
    ]
    assert cells(decode(spark, tmp_path, content)) == expected


def test_handles_1904_date_system_and_skipped_rows(spark, tmp_path):
    content = package(
        HEADER_XML + '<row r="9"><c r="B9" s="1"><v>1</v></c></row>',
        properties='<workbookPr date1904="1"/>',
    )
    assert cells(decode(spark, tmp_path, content)) == [
        (9, "Date", "date", "1904-01-02 00:00:00")
    ]


@pytest.mark.parametrize("sheet", [1, "Tab 1"])
def test_reads_sheet_by_index_or_name_with_custom_null_values(spark, tmp_path, sheet):
    content = make_workbook(
        [["cover"]], [["Key", "Date"], ["NA", "-"]], [["notes"]], [["more"]]
    )
    assert cells(decode(spark, tmp_path, content, sheet, null_texts=["-"])) == [
        (2, "Key", "text", "NA")
    ]


def test_large_sheet_is_fully_read_or_rejected_if_truncated(spark, tmp_path):
    sheet_xml = rows_xml([["Key", "Date"], *([n, "x" * 300] for n in range(25_000))])
    keys_df = (
        decode(spark, tmp_path, package(sheet_xml))
        .filter("row_no > 1")
        .selectExpr("row_no", "cells.Key.cell_text")
    )
    assert sorted(to_tuples(keys_df)) == [(n + 2, str(n)) for n in range(25_000)]
    [(row_no, error)] = to_tuples(
        decode(spark, tmp_path, package(sheet_xml + "<row>")).select("row_no", "fault")
    )
    assert row_no == 1 and error.startswith("unreadable workbook")


@pytest.mark.parametrize("options", [{}, {"streamed": True}])
def test_large_sheet_is_not_held_in_memory(tmp_path, options):
    num_rows, text = 8_000, "x" * 10_000
    path = tmp_path / "long.xlsx"
    path.write_bytes(package(rows_xml([["Key"], *[[text]] * num_rows])))
    request = {
        "uri": f"file:{path}",
        "sheet_index": 0,
        "sheet_name": None,
        "required": ["Key"],
    }
    baseline_bytes = pa.total_allocated_bytes()
    rows_read = 0
    for batch in xlsx_reader.decode_files(
        [pa.RecordBatch.from_pylist([request])],
        [],
        xlsx_reader.DecodeOptions(**options),
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < num_rows * len(text) / 3
        rows_read += len(batch)
    assert rows_read == num_rows + 1


def test_read_workbooks_raises_on_truncated_sheet(spark, tmp_path):
    df = spark.range(1, numPartitions=1)
    write_workbooks(df, str(tmp_path), title="Tab 0")
    # Simulate a corrupt sheet by leaving the last <row> element unclosed.
    next(tmp_path.glob("*.xlsx")).write_bytes(
        package(rows_xml([["id"], *zip(range(25_000))]) + "<row>")
    )
    with pytest.raises(Exception, match="unreadable workbook"):
        read_workbooks(spark, str(tmp_path), df.schema).collect()


def test_writer_maps_spark_types_to_cell_types(spark, tmp_path):
    schema = "`a<b` string, n long, x double, d decimal(5,2), b boolean, day date, at timestamp_ntz, none int, c string"
    row = (
        "=007",
        -5,
        0.25,
        Decimal("1.50"),
        True,
        date(2026, 3, 1),
        datetime(2026, 3, 1, 23, 59, 59),
        None,
    )
    write_workbooks(
        make_df(spark, schema, [(*row, "é" * 40_000)]), str(tmp_path), cut_columns=["c"]
    )
    [path] = tmp_path.glob("*.xlsx")
    sheet = spreadsheets.read(path.read_bytes())["report"]
    assert sheet[1]["A"] == ("text", "a<b")
    assert sheet[2] == {
        "A": ("text", "=007"),
        "B": ("number", "-5"),
        "C": ("number", "0.25"),
        "D": ("number", "1.5"),
        "E": ("boolean", "true"),
        "F": ("date", "2026-03-01 00:00:00"),
        "G": ("date", "2026-03-01 23:59:59"),
        "I": ("text", "é" * 32_767),
    }
    with zipfile.ZipFile(path) as archive:
        overrides = minidom.parseString(
            archive.read("[Content_Types].xml")
        ).getElementsByTagName("Override")
        part_names = {
            f"/{name}"
            for name in archive.namelist()
            if name.startswith("xl/") and name.endswith(".xml")
        }
        assert {entry.getAttribute("PartName") for entry in overrides} == part_names


def test_splits_large_section_across_sheets_with_repeated_header(spark, tmp_path):
    column_exprs = [f"id + {i} AS column_{i}" for i in range(30)]
    df = spark.range(7, numPartitions=1).selectExpr(
        "if(id = 3, null, 'a') AS status", *column_exprs
    )
    manifest_df = write_workbooks(df, str(tmp_path), section="status", sheet_rows=4)
    assert to_tuples(manifest_df.drop("workbook")) == [
        ("(none)", None, 1),
        ("a", "a", 3),
        ("a (2)", "a", 3),
    ]
    last_sheet = spreadsheets.read(next(tmp_path.glob("*.xlsx")).read_bytes())["a (2)"]
    assert [row["AD"][1] for row in last_sheet.values()] == [
        "column_29",
        "33",
        "34",
        "35",
    ]
    assert to_multiset(
        read_workbooks(spark, str(tmp_path), df.schema, "status").select(df.columns)
    ) == to_multiset(df)


def test_task_retries_leave_no_corrupt_or_duplicate_workbooks(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    df = spark.range(80_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    manifest_df = write_workbooks(df, str(tmp_path))
    assert sorted(to_tuples(manifest_df.select("workbook", "n"))) == [
        (name, 40_000) for name in list_relative_paths(tmp_path, "*.xlsx")
    ]
    assert to_multiset(
        read_workbooks(spark, str(tmp_path), df.schema).select("id")
    ) == to_multiset(zip(range(80_000)))


def test_empty_dataframe_writes_header_only_workbook(spark, tmp_path):
    write_workbooks(spark.range(0), str(tmp_path))
    assert spreadsheets.read(next(tmp_path.glob("*.xlsx")).read_bytes()) == {
        "report": {1: {"A": ("text", "id")}}
    }


def test_sheet_names_are_valid_and_unique_ignoring_case():
    expected = {
        "Total": "Total",
        "TOTAL": "TOTAL (2)",
        "a/b[c]": "a_b_c_",
        "'quoted'": "quoted",
        " ": "(blank)",
    }
    expected |= {"x" * 40: "x" * 31, "x" * 41: "x" * 27 + " (2)", "📦" * 20: "📦" * 15}
    used_names = set()
    assert {label: sheet_name(label, used_names) for label in expected} == expected


def test_text_over_cell_limit_raises_with_column_name(spark, tmp_path):
    df = make_df(spark, "key string, remark string", [("k" * 32_768, "")])
    with pytest.raises(Exception, match="Column 'key' has text of over 32767"):
        write_workbooks(df, str(tmp_path), cut_columns=["remark"])
