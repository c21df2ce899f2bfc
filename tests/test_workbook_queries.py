"""Workbook queries match a row-by-row reference implementation in plain Python."""

import hashlib
import re
from collections import Counter

import pytest

from crosstally.queries import drop_folder, loading, reports
from crosstally.queries.definitions import with_ctes
from tests.support import plain_ingest as plain
from tests.support.snapshots import MONTH_HEADER
from tests.support.tables import to_multiset, parametrize_queries, to_tuples

SNAPSHOTS = ("awkward", "small", "empty")


@pytest.fixture
def files(snapshot_folders, snapshot):
    return plain.dropped_files(snapshot_folders[snapshot])


def to_comparable_rows(rows):
    return to_multiset(
        (
            row.feed,
            "|".join(row.key),
            row.date,
            row.path,
            row.row_no,
            plain.typed_cell_value(row.cells, "Amount", "number"),
        )
        for row in rows
    )


@parametrize_queries(drop_folder.landing_scan, *SNAPSHOTS)
def test_landing_scan(answer, files):
    assert to_multiset(answer) == to_multiset(
        (file.path, position, len(file.content))
        for position, file in enumerate(plain.filter_landing_files(files), 1)
    )


@parametrize_queries(drop_folder.load_workbook_cells, *SNAPSHOTS)
def test_load_workbook_cells(answer, files):
    assert to_multiset(answer) == to_multiset(
        (file.path, row_no, header, *cell)
        for file in plain.filter_valid_files(plain.filter_landing_files(files))
        for row_no, cells in file.rows.items()
        for header, cell in cells.items()
    )


@parametrize_queries(drop_folder.infer_column_types, *SNAPSHOTS)
def test_infer_column_types(answer, files):
    file_counts, cell_counts = Counter(), Counter()
    for file in plain.filter_valid_files(plain.filter_landing_files(files)):
        for header in file.headers:
            cells = [row[header] for row in file.rows.values() if header in row]
            cell_types = tuple({cell_type for cell_type, _ in cells})
            inferred_type = {
                (): "empty",
                ("number",): "double",
                ("boolean",): "boolean",
                ("date",): "timestamp",
            }.get(cell_types)
            if inferred_type == "double" and all(
                float(text).is_integer() for _, text in cells
            ):
                inferred_type = "long"
            file_counts[file.feed["feed"], header, inferred_type or "string"] += 1
            cell_counts[file.feed["feed"], header, inferred_type or "string"] += len(
                cells
            )
    assert to_multiset(answer) == to_multiset(
        (*column, n, cell_counts[column]) for column, n in file_counts.items()
    )


@parametrize_queries(drop_folder.union_drifted_workbooks, *SNAPSHOTS)
def test_union_drifted_workbooks(answer, files):
    text_columns = (
        "Tracking number",
        MONTH_HEADER,
        "Expense Difference",
        "Remark",
        "Ref. no",
    )
    typed_columns = (
        ("Amount", "number"),
        ("Tax rate", "number"),
        ("Insured", "boolean"),
    )
    assert to_multiset(answer) == to_multiset(
        (
            file.path,
            row_no,
            *(plain.cell_text(cells, header) for header in text_columns),
            *(plain.typed_cell_value(cells, *spec) for spec in typed_columns),
        )
        for file in plain.filter_valid_files(plain.filter_landing_files(files))
        if file.feed["feed"] == "settlements"
        for row_no, cells in file.rows.items()
    )


@parametrize_queries(drop_folder.archive_raw, *SNAPSHOTS)
def test_archive_raw(answer, files):
    assert to_multiset(answer) == to_multiset(
        (
            file.path,
            file.feed["feed"],
            file.path.removesuffix(".xlsx") + "_20260701_063000.xlsx",
            len(file.content),
            hashlib.sha256(file.content).hexdigest(),
        )
        for file in plain.filter_valid_files(plain.filter_landing_files(files))
    )


@parametrize_queries(drop_folder.audit_drop_folder, *SNAPSHOTS)
def test_audit_drop_folder(answer, files):
    expected = []
    for file in plain.filter_landing_files(files):
        rows = (file.rows or {}).values()
        rows_with_key = [
            cells for cells in rows if set(file.feed["key_columns"]) <= set(cells)
        ]
        raw_dates = (
            plain.cell_text(cells, file.feed["date_column"]) for cells in rows_with_key
        )
        valid_count = sum(
            plain.parse_date(text, file.feed["date_form"]) is not None
            for text in raw_dates
        )
        outcome = (
            "unrouted"
            if file.feed is None
            else "faulty" if file.rows is None else "sound"
        )
        expected.append(
            (
                file.path,
                outcome,
                len(rows),
                len(rows) - len(rows_with_key),
                len(rows_with_key) - valid_count,
                valid_count,
            )
        )
    assert to_multiset(
        answer.drop_columns(["feed", "fault", "missing", "available"])
    ) == to_multiset(expected)


@parametrize_queries(drop_folder.ingest_drop_folder, *SNAPSHOTS)
def test_ingest_drop_folder(answer, files):
    assert to_multiset(answer) == to_comparable_rows(
        plain.masters(plain.filter_landing_files(files))
    )


@parametrize_queries(drop_folder.ingest_named_files, *SNAPSHOTS)
def test_ingest_named_files(answer, files):
    assert to_multiset(answer.drop_columns(["year", "month"])) == to_comparable_rows(
        plain.histories(plain.sort_by_arrival(files))
    )
    for date, year, month in to_tuples(
        answer.select(["business_date", "year", "month"])
    ):
        assert (year, month) == (date.year, date.month)


@parametrize_queries(drop_folder.stream_drop_folder, *SNAPSHOTS)
def test_stream_drop_folder(answer, files):
    assert to_multiset(answer) == to_comparable_rows(
        plain.masters(plain.sort_by_arrival(plain.filter_landing_files(files)))
    )


@parametrize_queries(drop_folder.ingest_restart_after_stop, *SNAPSHOTS)
def test_ingest_restart_after_stop(answer, files):
    master_row_counts = Counter(
        row.path for row in plain.masters(plain.filter_landing_files(files))
    )
    expected, run_label = [], "first_run"
    for file in plain.filter_landing_files(files):
        outcome = (
            "unrouted"
            if file.feed is None
            else "faulty" if file.rows is None else run_label
        )
        run_label = "restart" if outcome == "faulty" else run_label
        expected.append(
            (
                file.path,
                file.feed and file.feed["feed"],
                outcome,
                master_row_counts[file.path],
            )
        )
    assert to_multiset(answer) == to_multiset(expected)


@parametrize_queries(drop_folder.reconcile_drop_folder, *SNAPSHOTS)
def test_reconcile_drop_folder(answer, files):
    master_rows = plain.masters(plain.filter_landing_files(files))
    master_keys = {(row.feed, row.key) for row in master_rows}
    expected = []
    for row in master_rows:
        status = plain.cell_text(row.cells, "Expense Difference")
        if (
            row.feed == "settlements"
            and ("invoices", row.key) not in master_keys
            and status != "No Difference"
        ):
            expected.append(("settlement_only", *row.key, row.date, status))
        if row.feed == "invoices" and ("settlements", row.key) not in master_keys:
            expected.append(("invoice_only", *row.key, row.date, None))
    assert to_multiset(answer) == to_multiset(expected)


@parametrize_queries(reports.export_workbooks, *SNAPSHOTS)
def test_exported_rows_round_trip_with_valid_sheet_names(answer, sql):
    columns = ["tracking_no", "settled_on", "amount_cents", "remark", "expense_status"]
    master = sql(with_ctes(f"SELECT {', '.join(columns)} FROM settlement_master"))
    assert to_multiset(answer.select(columns)) == to_multiset(master.fetchall())
    sheets = set(to_tuples(answer.select(["workbook", "sheet_name", "expense_status"])))
    assert len({(workbook, name.casefold()) for workbook, name, _ in sheets}) == len(
        sheets
    )
    assert all(re.fullmatch(r"[^\[\]:*?/\\]{1,31}", name) for _, name, _ in sheets)


@parametrize_queries(loading.history_lineage, *SNAPSHOTS)
def test_lineage_maps_each_row_to_file_in_its_month_partition(answer, sql):
    expected = sql(
        with_ctes(
            "SELECT *, strftime(business_date, 'year=%Y/month=%m') FROM both_histories"
        )
    )
    assert to_multiset(answer.drop_columns("source_file")) == to_multiset(
        expected.fetchall()
    )
    for partition_dir, source_file in to_tuples(
        answer.select(["month_folder", "source_file"])
    ):
        assert re.fullmatch(rf"{partition_dir}/[^/]+\.snappy\.parquet", source_file)


@parametrize_queries(drop_folder.log_skipped_files, *SNAPSHOTS)
def test_log_skipped_files(answer, files):
    expected = []
    for file in (file for file in plain.filter_landing_files(files) if file.reason):
        required = (
            [*file.feed["key_columns"], file.feed["date_column"]]
            if file.reason == "missing_columns"
            else []
        )
        missing = [header for header in required if header not in file.headers]
        expected.append(
            (
                file.path,
                file.feed and file.feed["feed"],
                file.reason,
                missing,
                file.headers,
            )
        )
    assert to_multiset(answer) == to_multiset(expected)


@parametrize_queries(drop_folder.export_consolidated_feeds, *SNAPSHOTS)
def test_export_consolidated_feeds(answer, files):
    date_column_by_feed = {
        file.feed["feed"]: file.feed["date_column"]
        for file in plain.filter_valid_files(files)
    }
    assert to_multiset(answer) == to_multiset(
        (
            row.feed,
            row.path,
            row.row_no,
            header,
            str(row.date) if header == date_column_by_feed[row.feed] else text,
        )
        for row in plain.masters(plain.filter_landing_files(files))
        for header, (_, text) in row.cells.items()
    )


@parametrize_queries(drop_folder.shipped_sql_after_ingest, *SNAPSHOTS)
def test_shipped_sql_after_ingest(answer, files):
    master_rows = plain.masters(plain.filter_landing_files(files))
    master_keys = {(row.feed, row.key) for row in master_rows}
    item_counts = Counter()
    status_counts = Counter()
    join_sides = {
        "settlements": ("invoices", "settlement_only"),
        "invoices": ("settlements", "invoice_only"),
    }
    for row in (row for row in master_rows if row.feed in join_sides):
        other_feed, gap_type = join_sides[row.feed]
        status = (
            plain.cell_text(row.cells, "Expense Difference")
            if row.feed == "settlements"
            else None
        )
        if (other_feed, row.key) not in master_keys:
            item_counts["gap_counts", gap_type, str(row.date)[:7]] += 1
            item_counts[f"unmatched_{row.feed}", None, *row.key] += (
                status != "No Difference"
            )
        status_counts[status] += row.feed == "settlements" and row.date.month == 3
    expected = [(*item_key, n) for item_key, n in (+item_counts).items()]
    expected += [
        ("status_distribution", None, *entry)
        for entry in [*(+status_counts).items(), ("TOTAL", status_counts.total())]
    ]
    row_counts = Counter(
        group_key for line in expected for group_key in (line[:2], line[0])
    )
    assert answer.column_names == [
        "report",
        "section",
        "item",
        "n",
        "section_rows",
        "report_rows",
    ]
    assert to_multiset(answer) == to_multiset(
        (*line, row_counts[line[:2]], row_counts[line[0]]) for line in expected
    )
