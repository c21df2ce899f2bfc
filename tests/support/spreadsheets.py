"""Helpers for building and reading XLSX files independently of the library under test."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
EXCEL_EPOCH = datetime(1899, 12, 30)

# Cell formats: general, a built-in date, a custom date, and a number whose quoted unit looks like a date code.
STYLES = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd\\-mm\\-yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


def package(*sheet_data, shared="", properties=""):
    """Build XLSX bytes from each sheet's row XML. Sheet files are numbered in reverse tab order."""

    def build_relationships(targets):
        entries = (
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in targets
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    sheet_paths = [
        f"worksheets/sheet{len(sheet_data) - i}.xml" for i in range(len(sheet_data))
    ]
    sheets_xml = "".join(
        f'<sheet name="Tab {i}" r:id="r{i}"/>' for i in range(len(sheet_paths))
    )
    workbook_rels = [
        *(("worksheet", path) for path in sheet_paths),
        ("styles", "/xl/styles.xml"),
        ("sharedStrings", "texts.xml"),
    ]
    parts = {
        "_rels/.rels": build_relationships(
            enumerate([("officeDocument", "xl/workbook.xml")])
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(enumerate(workbook_rels)),
        "xl/styles.xml": STYLES,
        "xl/texts.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared}</sst>',
    }
    for path, rows in zip(sheet_paths, sheet_data):
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def rows_xml(rows):
    def render_cell(cell_ref, value):
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{cell_ref}" s="1"><v>{(value - EXCEL_EPOCH) / timedelta(days=1)}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    column_letters = [
        first + second for first in ("", *ascii_uppercase) for second in ascii_uppercase
    ]
    return "".join(
        f'<row r="{row_no}">{"".join(render_cell(f"{column}{row_no}", value) for column, value in zip(column_letters, row))}</row>'
        for row_no, row in enumerate(rows, 1)
    )


def make_workbook(*sheets):
    """Build XLSX bytes from rows of Python values, one list of rows per sheet."""
    return package(*map(rows_xml, sheets))


def read(content):
    """Parse XLSX bytes into ``{sheet name: {row number: {column letters: (cell type, cell text)}}}``, in tab order."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def extract_text(node, tag):
        raw = "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw)

    parts = {}
    for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship"):
        for name in (rel.getAttribute("Id"), rel.getAttribute("Type").rsplit("/")[-1]):
            parts[name] = "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
    shared_strings = (
        [
            extract_text(item, "t")
            for item in find_elements(parts["sharedStrings"], "si")
        ]
        if "sharedStrings" in parts
        else []
    )
    custom_formats = find_elements(parts["styles"], "numFmt")
    date_format_ids = {
        "14",
        "22",
        *(
            fmt.getAttribute("numFmtId")
            for fmt in custom_formats
            if "yy" in fmt.toxml()
        ),
    }
    is_date = [
        xf.getAttribute("numFmtId") in date_format_ids
        for xf in find_elements(parts["styles"], "cellXfs")[0].childNodes
    ]

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = extract_text(cell, "v")
        if cell_type in ("s", "inlineStr"):
            return "text", (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else extract_text(cell, "t")
            )
        if cell_type == "b":
            return "boolean", str(raw_value == "1").lower()
        if is_date[int(cell.getAttribute("s") or 0)]:
            return "date", str(
                EXCEL_EPOCH + timedelta(seconds=round(Decimal(raw_value) * 86400))
            )
        return "number", f"{Decimal(str(float(raw_value))).normalize():f}"

    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): {
                re.sub(r"\d", "", c.getAttribute("r")): parse_cell(c)
                for c in row.childNodes
            }
            for row in find_elements(parts[sheet.getAttribute("r:id")], "row")
        }
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }
