"""Write XLSX files from sheet rows that Spark has already rendered as XML."""

from __future__ import annotations

import itertools
import re
import zipfile
from collections.abc import Iterator
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark import TaskContext

from crosstally.sources import blobs

# XLSX format limits.
MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384
MAX_CELL_CHARACTERS = 32_767
MAX_SHEET_NAME = 31

# Row number placeholder in rendered XML. Values cannot contain it, because their "<" is escaped.
ROW_NUMBER = "<#>"

# Markup for an inline string, which spreadsheet applications never interpret as a number or a formula.
TEXT_START = ' t="inlineStr"><is><t xml:space="preserve">'
TEXT_END = "</t></is>"

# Regex replacements for cell text: substrings that resemble XLSX escape sequences, XML special characters, and
# carriage returns, which XML parsers would normalize to line feeds.
TEXT_ESCAPES = {
    "_(?=x[0-9A-Fa-f]{4})": "_x005F_",
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    "\r": "&#13;",
}

# Indices into the cell formats (cellXfs) of `_STYLES`.
DATE_STYLE = 1
TIMESTAMP_STYLE = 2

MANIFEST_SCHEMA = pa.schema(
    [
        ("workbook", pa.string()),
        ("sheet_name", pa.string()),
        ("section", pa.string()),
        ("n", pa.int64()),
    ]
)

_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_PROLOGUE = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_STYLES = (
    f'<styleSheet xmlns="{_MAIN}"><numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="yyyy\\-mm\\-dd\\ hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/>'
    '</fill></fills><borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" xfId="0"/><xf numFmtId="164" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="165" xfId="0" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
_NOT_IN_XML = [
    chr(code) for code in (*range(0x20), 0xFFFE, 0xFFFF) if chr(code) not in "\t\n\r"
]
_NOT_IN_SHEET_NAMES = re.compile(r"[\[\]:*?/\\\x00-\x1f\ufffe\uffff]")
_CHUNK_ROWS = 200

# Roll over to a new sheet at this size to stay well below the 2 GiB limit of a non-ZIP64 entry.
_MAX_SHEET_BYTES = 2**30


def column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def sheet_name(label: str, used_names: set[str]) -> str:
    """Return a valid, unique sheet name for ``label`` and add its case-folded form to ``used_names``."""
    sanitized = _NOT_IN_SHEET_NAMES.sub("_", label).encode("utf-16-le")
    for attempt in itertools.count(1):
        suffix = f" ({attempt})" if attempt > 1 else ""
        truncated = (
            sanitized[: 2 * (MAX_SHEET_NAME - len(suffix))]
            .decode("utf-16-le", "ignore")
            .strip("'")
        )
        name = (truncated if truncated.strip() else "(blank)") + suffix
        if name.casefold() not in used_names:
            used_names.add(name.casefold())
            return name


def pack_workbook(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    stem: str,
    headers: list[str],
    unnamed: str,
    sheet_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Stream ``xml`` rows, pre-grouped by ``section``, to a workbook and yield its manifest. Used with ``mapInArrow``."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["section"].to_pylist(), batch["xml"].to_pylist())
    )
    if (first_row := next(rows, None)) is None:
        return
    file_name = f"{stem}-{TaskContext.get().partitionId():06d}.xlsx"
    # "History" is a reserved sheet name in Excel.
    header = _header_row(headers)
    sheets = []
    used_names = {"history"}
    with blobs.create(f"{folder}/{file_name}") as stream:
        with zipfile.ZipFile(
            stream, "w", zipfile.ZIP_DEFLATED, compresslevel=2
        ) as package:
            for section, group in itertools.groupby(
                itertools.chain([first_row], rows), key=lambda row: row[0]
            ):
                remaining = (xml for _, xml in group)
                for first_data_row in remaining:
                    body = itertools.chain(
                        [header, first_data_row],
                        itertools.islice(remaining, sheet_rows - 2),
                    )
                    rows_written = _write_sheet(
                        package, len(sheets) + 1, filter(None, body)
                    )
                    name = sheet_name(
                        unnamed if section is None else section, used_names
                    )
                    sheets.append(
                        {
                            "workbook": file_name,
                            "sheet_name": name,
                            "section": section,
                            "n": rows_written - 1,
                        }
                    )
            _write_workbook_parts(package, [sheet["sheet_name"] for sheet in sheets])
    yield pa.RecordBatch.from_pylist(sheets, MANIFEST_SCHEMA)


def _header_row(headers: list[str]) -> bytes:
    cells = []
    for i, text in enumerate(headers):
        for pattern, replacement in TEXT_ESCAPES.items():
            text = re.sub(pattern, replacement, text)
        cells.append(f'<c r="{column_letters(i)}1"{TEXT_START}{text}{TEXT_END}</c>')
    return f'<row r="1">{"".join(cells)}</row>'.encode()


def _write_sheet(package: zipfile.ZipFile, number: int, rows: Iterator[bytes]) -> int:
    rows_written, placeholder = 0, ROW_NUMBER.encode()
    with package.open(f"xl/worksheets/sheet{number}.xml", "w") as part:
        sheet_format = '<sheetFormatPr defaultColWidth="20" defaultRowHeight="15"/>'
        bytes_written = part.write(
            f'{_PROLOGUE}<worksheet xmlns="{_MAIN}">{sheet_format}<sheetData>'.encode()
        )
        while bytes_written < _MAX_SHEET_BYTES and (
            chunk := list(itertools.islice(rows, _CHUNK_ROWS))
        ):
            xml = b"".join(
                row.replace(placeholder, b"%d" % row_no)
                for row_no, row in enumerate(chunk, rows_written + 1)
            )
            for character in _NOT_IN_XML:
                xml = xml.replace(character.encode(), b"_x%04X_" % ord(character))
            bytes_written += part.write(xml)
            rows_written += len(chunk)
        part.write(b"</sheetData></worksheet>")
    return rows_written


def _write_workbook_parts(package: zipfile.ZipFile, sheet_names: list[str]) -> None:
    """Write the content types, relationships, workbook and styles parts of the package."""
    targets = [
        ("worksheet", f"worksheets/sheet{i}.xml")
        for i in range(1, len(sheet_names) + 1)
    ]
    targets.append(("styles", "styles.xml"))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>'
        for i, name in enumerate(sheet_names, 1)
    )
    content_types = "".join(
        f'<Override PartName="/xl/{path}" '
        f'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.{part_type}+xml"/>'
        for part_type, path in [("sheet.main", "workbook.xml"), *targets]
    )
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_SCHEMAS}/package/2006/content-types"><Default Extension="rels" '
        f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>{content_types}</Types>',
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(targets),
        "xl/styles.xml": _STYLES,
    }
    for path, xml in parts.items():
        package.writestr(path, _PROLOGUE + xml)


def _relationships_xml(targets: list[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{i}" Type="{_LINKS}/{rel_type}" Target="{path}"/>'
        for i, (rel_type, path) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">{relationships}</Relationships>'
