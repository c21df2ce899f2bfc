"""Parse cell values from an XLSX sheet, the only ingestion step for which Spark has no built-in reader.

Only values are read. Casting, validation and all other processing happen downstream in Spark.
"""

from __future__ import annotations

import io
import posixpath
import re
import tempfile
import zipfile
import zlib
from collections.abc import Collection, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import Decimal
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

import pyarrow as pa

from crosstally.sources import blobs

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CHARACTER_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
_CHUNK_BYTES = 64 * 1024
_CHUNK_ROWS = 10_000
_BATCH_BYTES = 4 * 1024 * 1024

# Exceptions raised when unzipping or parsing a truncated, encrypted or malformed workbook.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    ArithmeticError,
    RuntimeError,
)

# Columns of a decode request: the file URI, the sheet index (or name, if the index is null) and the required headers.
REQUEST = ["uri", "sheet_index", "sheet_name", "required"]

_CELL = pa.struct([("cell_type", pa.string()), ("cell_text", pa.string())])
SHEET_SCHEMA = pa.schema(
    [
        ("row_no", pa.int64()),
        ("cells", pa.map_(pa.string(), _CELL)),
        ("headers", pa.list_(pa.string())),
        ("fault", pa.string()),
        ("content", pa.binary()),
    ]
)
_SHEET_ROW = pa.struct(SHEET_SCHEMA)

# Error message prefixes for workbooks that are readable but invalid.
MISSING_SHEET = "missing sheet"
MISSING_COLUMNS = "missing columns"

_MISSING_FILE = "the file does not exist"

Cell = tuple[str, str]


class _SheetNotFoundError(Exception):
    """Raised when a readable workbook does not contain the requested sheet."""


class DecodeOptions(NamedTuple):
    """Options for decoding a sheet.

    Attributes:
        null_texts: Strings to read as null.
        keep_content: Whether to include a valid file's raw bytes in its metadata row (row 1).
        only: The headers to read, or None for all. If set, rows are kept even when all selected cells are null.
        streamed: Whether to emit rows before the file is validated, for callers that fail on any invalid file.
    """

    null_texts: Collection[str] = ()
    keep_content: bool = False
    only: Collection[str] | None = None
    streamed: bool = False


class _Workbook:
    """An XLSX package with the shared strings, date styles and epoch needed to decode its cells."""

    def __init__(self, source: BinaryIO):
        self.package = zipfile.ZipFile(source)
        workbook_part = dict(self._related("").values())["officeDocument"]
        root = self._xml(workbook_part)
        relationships = self._related(workbook_part)
        parts_by_type = dict(relationships.values())
        self.namespace = root.tag[: root.tag.find("}") + 1]
        self.tabs = {
            sheet.get("name"): relationships[rel_id][1]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904_epoch = any(
            entry.get("date1904") in ("1", "true")
            for entry in root.iterfind("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        shared_strings = (
            self._children(parts_by_type["sharedStrings"], "{*}sst")
            if "sharedStrings" in parts_by_type
            else ()
        )
        self.strings = [self._text(item) for item in shared_strings]
        self.date_styles = (
            _date_styles(self._xml(parts_by_type["styles"]))
            if "styles" in parts_by_type
            else set()
        )

    def rows(
        self, sheet: int | str
    ) -> Iterator[tuple[int, dict[int, ElementTree.Element]]]:
        """Yield each row's number and its cell elements keyed by column number. ``sheet`` is a name or a tab index."""
        part = {**self.tabs, **dict(enumerate(self.tabs.values()))}.get(sheet)
        if part is None:
            raise _SheetNotFoundError(f"{MISSING_SHEET} {sheet!r}")
        row_no, column_numbers = 0, {}
        for row in self._children(part, f"*/{self.namespace}sheetData"):
            row_no = int(row.get("r") or row_no + 1)
            col_no = 0
            elements = {}
            for element in row:
                letters = element.get("r", "").rstrip("0123456789")
                if letters not in column_numbers:
                    column_numbers[letters] = sum(
                        26**i * (ord(c) - 64) for i, c in enumerate(letters[::-1])
                    )
                col_no = column_numbers[letters] or col_no + 1
                elements[col_no] = element
            yield row_no, elements

    def cell(self, element: ElementTree.Element) -> Cell | None:
        """Return a cell's type and text, or None if it is blank or contains an error."""
        cell_type = element.get("t")
        if cell_type == "inlineStr":
            item = element.find(self.namespace + "is")
            return None if item is None else ("text", self._text(item))
        value = element.findtext(self.namespace + "v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return "text", self.strings[int(value)]
        if cell_type == "str":
            return "text", _unescape(value)
        if cell_type == "b":
            return "boolean", "true" if value in ("1", "true") else "false"
        if cell_type == "d":
            return "date", datetime.fromisoformat(value).replace(tzinfo=None).isoformat(
                " ", "seconds"
            )
        if element.get("s", "0") in self.date_styles:
            with suppress(OverflowError):
                return "date", (
                    self.epoch + timedelta(seconds=round(float(value) * 86400))
                ).isoformat(" ")
        return "number", _format_number(value)

    def _text(self, item: ElementTree.Element) -> str:
        """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
        tag = self.namespace + "t"
        text = item.findtext(tag)
        if text is None:
            text = "".join(
                run.findtext(tag, "") for run in item.findall(self.namespace + "r")
            )
        return _unescape(text)

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each of a part's relationships, keyed by relationship ID."""
        folder, name = posixpath.split(part)
        return {
            rel.get("Id"): (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join("/", folder, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in self._xml(posixpath.join(folder, "_rels", name + ".rels"))
        }

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.package.read(part))

    def _children(self, part: str, parent_path: str) -> Iterator[ElementTree.Element]:
        """Yield an element's children, parsing incrementally because the part may not fit in memory as a tree."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.package.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.iterfind(parent_path):
                    # The last child may not be fully parsed yet.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(parent_path + "/*")


def _date_styles(styles: ElementTree.Element) -> set[str]:
    is_date_format = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[custom_format.get("numFmtId")] = bool(
            re.search("[dmyhs]", format_code, re.IGNORECASE)
        )
    cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(style_id)
        for style_id, entry in enumerate(cell_formats)
        if is_date_format.get(entry.get("numFmtId"))
    }


def _format_number(stored: str) -> str:
    if stored.lstrip("-").isdigit():
        return str(int(stored))
    value = Decimal(repr(float(stored)))
    return str(int(value)) if value == int(value) else format(value, "f")


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _CHARACTER_ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _read_sheet(
    source: BinaryIO, sheet: int | str, options: DecodeOptions, headers: dict[str, int]
) -> Iterator[pa.StructArray]:
    """Yield data rows in chunks and populate ``headers`` from row 1, keeping the leftmost of any duplicate headers."""
    workbook = _Workbook(source)
    null_cells = {None, *(("text", text) for text in options.null_texts)}
    projection, rows, char_count = [], [], 0
    for row_no, row in workbook.rows(sheet):
        if row_no == 1:
            for col_no in sorted(row):
                if (cell := workbook.cell(row[col_no])) not in null_cells:
                    headers.setdefault(cell[1], col_no)
            projection = [
                (name, i)
                for name, i in headers.items()
                if options.only is None or name in options.only
            ]
            continue
        cells = [
            (name, cell)
            for name, i in projection
            if i in row and (cell := workbook.cell(row[i])) not in null_cells
        ]
        if cells or options.only is not None:
            rows.append((row_no, cells, None, None, None))
            char_count += sum(len(text) for _, (_, text) in cells)
        if len(rows) == _CHUNK_ROWS or char_count > _BATCH_BYTES:
            yield pa.array(rows, _SHEET_ROW)
            rows, char_count = [], 0
    yield pa.array(rows, _SHEET_ROW)


def _build_file_metadata_row(
    headers: list[str] | None, fault: str | None, content: bytes | None = None
) -> pa.StructArray:
    return pa.array([(1, None, headers, fault, content)], _SHEET_ROW)


class _Sheet:
    """Reader for a requested sheet. ``headers`` and ``fault`` are only available once `chunks` is exhausted."""

    def __init__(self, request: dict, options: DecodeOptions):
        self.request, self.options = request, options
        self.headers: list[str] | None = None
        self.fault: str | None = None

    def chunks(self, source: BinaryIO) -> Iterator[pa.StructArray]:
        request, headers = self.request, {}
        try:
            sheet = (
                request["sheet_name"]
                if request["sheet_index"] is None
                else request["sheet_index"]
            )
            yield from _read_sheet(source, sheet, self.options, headers)
        except _SheetNotFoundError as error:
            self.fault = str(error)
        except _DAMAGE as error:
            self.fault = f"unreadable workbook: {error}"
        else:
            self.headers = list(headers)
            if missing := [name for name in request["required"] if name not in headers]:
                self.fault = (
                    f"{MISSING_COLUMNS} {missing}; available are {self.headers}"
                )


def _decode_file(request: dict, options: DecodeOptions) -> Iterator[pa.StructArray]:
    """Yield the metadata row, then the data rows. An invalid file yields no data rows, even if parsing fails midway.

    Rows are buffered until the file is validated, spilling to the task's local disk for large sheets.
    Storage errors propagate so that Spark retries the task instead of the file being marked invalid.
    """
    try:
        content = blobs.read_bytes(request["uri"])
    except FileNotFoundError:
        yield _build_file_metadata_row(None, _MISSING_FILE)
        return
    sheet = _Sheet(request, options)
    with tempfile.SpooledTemporaryFile(_BATCH_BYTES) as spool:
        batches = map(
            pa.RecordBatch.from_struct_array, sheet.chunks(io.BytesIO(content))
        )
        batch_sizes = [spool.write(batch.serialize()) for batch in batches]
        if sheet.fault:
            yield _build_file_metadata_row(sheet.headers, sheet.fault)
            return
        yield _build_file_metadata_row(
            sheet.headers, None, content if options.keep_content else None
        )
        spool.seek(0)
        for size in batch_sizes:
            yield pa.ipc.read_record_batch(
                pa.py_buffer(spool.read(size)), SHEET_SCHEMA
            ).to_struct_array()


def _stream_file(request: dict, options: DecodeOptions) -> Iterator[pa.StructArray]:
    """Yield data rows as they are parsed, then the metadata row, without buffering the whole file or sheet."""
    try:
        source = blobs.open_seekable(request["uri"])
    except FileNotFoundError:
        yield _build_file_metadata_row(None, _MISSING_FILE)
        return
    sheet = _Sheet(request, options)
    with source:
        yield from sheet.chunks(source)
    yield _build_file_metadata_row(sheet.headers, sheet.fault)


def decode_files(
    batches: Iterator[pa.RecordBatch], carried: list[str], options: DecodeOptions
) -> Iterator[pa.RecordBatch]:
    """Decode `REQUEST` rows into the ``carried`` pass-through columns plus `SHEET_SCHEMA`. Used with ``mapInArrow``."""

    def build_batch(
        request_batch: pa.RecordBatch,
        request_indices: list[int],
        chunks: list[pa.Array],
    ) -> pa.RecordBatch:
        arrays = (
            request_batch.select(carried).take(request_indices).columns
            + pa.concat_arrays(chunks).flatten()
        )
        return pa.record_batch(arrays, names=carried + SHEET_SCHEMA.names)

    decode = _stream_file if options.streamed else _decode_file
    for request_batch in batches:
        request_indices, chunks, buffered_bytes = [], [], 0
        for index, request in enumerate(request_batch.select(REQUEST).to_pylist()):
            for chunk in decode(request, options):
                request_indices += [index] * len(chunk)
                chunks.append(chunk)
                buffered_bytes += chunk.get_total_buffer_size()
                if buffered_bytes > _BATCH_BYTES:
                    yield build_batch(request_batch, request_indices, chunks)
                    request_indices, chunks, buffered_bytes = [], [], 0
        if chunks:
            yield build_batch(request_batch, request_indices, chunks)
