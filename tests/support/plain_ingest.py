"""Row-by-row, pure-Python reference implementation of date parsing and landing file ingestion."""

import re
import zipfile
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from crosstally.functions.text import WHITE_SPACE
from crosstally.sources.workbooks import NULL_TEXTS
from tests.support import spreadsheets


def parse_date(text, date_format):
    time = r"(?: (?P<hour>\d\d?):(?P<minute>\d\d)(?::(?P<second>\d\d))?)?"
    iso = r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)" + time
    month_first = r"(?P<month>\d\d?)[-/.](?P<day>\d\d?)[-/.](?P<year>\d{4})" + time
    day_first = r"(?P<day>\d\d?)[-/.](?P<month>\d\d?)[-/.](?P<year>\d{4})" + time
    patterns_by_format = {
        "YYYYMM": [r"(?P<year>\d{4})(?P<month>\d\d)"],
        "DD-MM-YYYY": [day_first, iso],
    }
    for pattern in patterns_by_format.get(date_format, [iso, month_first, day_first]):
        if match := re.fullmatch(pattern, (text or "").strip(WHITE_SPACE), re.ASCII):
            try:
                return datetime(
                    **{
                        "day": 1,
                        **{
                            name: int(part)
                            for name, part in match.groupdict("0").items()
                        },
                    }
                )
            except ValueError:
                continue
    return None


@dataclass
class LandingFile:
    """A landing zone file. ``rows`` maps row numbers to cells keyed by header, and is None unless the file is valid."""

    path: str
    modified_at: datetime
    content: bytes
    feed: dict | None = None
    headers: tuple = ()
    rows: dict | None = None
    reason: str | None = "unrouted"


@dataclass
class StoredRow:
    feed: str
    key: tuple
    date: datetime
    path: str
    row_no: int
    cells: dict


def cell_text(cells, header):
    return cells.get(header, (None, None))[1]


def typed_cell_value(cells, header, expected_type):
    cell_type, text = cells.get(header, (None, None))
    return (
        None
        if cell_type != expected_type
        else float(text) if cell_type == "number" else text == "true"
    )


def _decode(file):
    try:
        sheets = list(spreadsheets.read(file.content).values())
    except (zipfile.BadZipFile, ExpatError, LookupError):
        file.reason = "unreadable"
        return
    if len(sheets) <= file.feed["sheet_index"]:
        file.reason = "missing_sheet"
        return
    sheet = sheets[file.feed["sheet_index"]]
    non_null_cells = {
        row_no: {
            column: cell
            for column, cell in cells.items()
            if not (cell[0] == "text" and cell[1] in NULL_TEXTS)
        }
        for row_no, cells in sheet.items()
    }
    file.headers, file.reason = (
        tuple(dict.fromkeys(text for _, text in non_null_cells.get(1, {}).values())),
        "missing_columns",
    )
    columns = {
        header: column
        for column, (_, header) in reversed(non_null_cells.pop(1, {}).items())
    }
    if {*file.feed["key_columns"], file.feed["date_column"]} <= set(columns):
        rows = {
            row_no: {name: cells[col] for name, col in columns.items() if col in cells}
            for row_no, cells in non_null_cells.items()
        }
        file.reason, file.rows = None, {
            row_no: cells for row_no, cells in rows.items() if cells
        }


@cache
def dropped_files(snapshot_folder):
    """Return all landing files in a snapshot, sorted by path."""
    feeds = sorted(
        pq.read_table(f"{snapshot_folder}/feeds.parquet").to_pylist(),
        key=lambda feed: feed["match_order"],
    )
    files = []
    for row in pq.read_table(f"{snapshot_folder}/drop_files.parquet").to_pylist():
        name = row["file_path"].rsplit("/")[-1].lower()
        feed = next(
            (feed for feed in feeds if feed["name_pattern"].lower() in name), None
        )
        files.append(
            LandingFile(row["file_path"], row["modified_at"], row["file_bytes"], feed)
        )
        if feed:
            _decode(files[-1])
    return sorted(files, key=lambda file: file.path)


def filter_landing_files(files):
    return [
        file for file in files if "/" not in file.path and file.path.endswith(".xlsx")
    ]


def filter_valid_files(files):
    return [file for file in files if file.rows is not None]


def sort_by_arrival(files):
    return sorted(files, key=lambda file: (file.modified_at, file.path))


def histories(files):
    """Return the history rows after upserting each valid file in order, matching on feed, key and month."""
    stored_rows = {}
    for file in filter_valid_files(files):
        for row_no, cells in sorted(file.rows.items()):
            key = tuple(cell_text(cells, header) for header in file.feed["key_columns"])
            date = parse_date(
                cell_text(cells, file.feed["date_column"]), file.feed["date_form"]
            )
            if None not in key and date:
                feed_name = file.feed["feed"]
                stored_rows[feed_name, key, date.year, date.month] = StoredRow(
                    feed_name, key, date, file.path, row_no, cells
                )
    return list(stored_rows.values())


def masters(files):
    return list(
        {
            (row.feed, row.key): row
            for row in sorted(histories(files), key=lambda row: row.date)
        }.values()
    )
