"""Ingesting workbooks over several runs: repeats, corrections, faults, stops and drifting types."""

import os
import re
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from crosstally import (
    FaultyWorkbookError,
    Feed,
    Store,
    ingest_files,
    ingest_folder,
    ingest_rows,
    watch_folder,
)
from crosstally.operators import sheet_tables
from crosstally.plans.ingest_files import Ingest, archive_files, load_sheets
from crosstally.session import map_concurrently, temporary_settings
from crosstally.sources import files
from crosstally.sources.archive import RawArchive
from crosstally.sources.files import list_landing, assign_file_sequence, write_files
from tests.support.spreadsheets import make_workbook
from tests.support.tables import executed_plan, list_relative_paths, make_df, to_tuples

FEED = Feed("invoices", ["No"], "Date", "DD-MM-YYYY")


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "drop {1} #2"
    path.mkdir()
    return path


def drop(folder, name, *amounts, modified=None):
    """A workbook with the given amounts for the keys 0, 1 and so on."""
    rows = [[key, "15-03-2026", amount] for key, amount in enumerate(amounts)]
    (folder / name).write_bytes(make_workbook([["No", "Date", "Amount"], *rows]))
    if modified:
        os.utime(folder / name, (modified.timestamp(), modified.timestamp()))


def master(store, *columns):
    return to_tuples(store.view(FEED).rows.orderBy("No").select(*columns or ["Amount"]))


def get_archived_paths(store):
    return sorted(
        name for (name,) in to_tuples(store.archive.read().select("file_path"))
    )


def test_no_files_is_a_no_op(store, folder):
    assert (
        ingest_folder(store, [FEED], str(folder))
        == ingest_folder(store, [FEED], f"{folder}/absent")
        == Ingest()
    )
    assert ingest_files(store, [FEED], []) == Ingest()
    assert not Path(store.root).exists()


def test_every_file_is_accounted_for_and_a_second_run_changes_nothing(store, folder):
    rows = [
        ["No", "Date"],
        [1, "15-03-2026"],
        [None, "never"],
        [2, "never"],
        ["NA", "15-03-2026"],
    ]
    (folder / "invoices dirty.xlsx").write_bytes(make_workbook(rows))
    (folder / "invoices misspelt.xlsx").write_bytes(
        make_workbook([["No", "date"], [1, "15-03-2026"]])
    )
    (folder / "notes.xlsx").write_bytes(b"")
    assert ingest_folder(store, [FEED], str(folder)).files == {
        "sound": 1,
        "faulty": 1,
        "unrouted": 1,
    }
    logged = (
        store.ingest_log.read()
        .orderBy("file_path")
        .drop("run", "run_time", "file_path", "fault")
    )
    assert to_tuples(logged) == [
        (
            "invoices",
            "sound",
            None,
            [],
            ["No", "Date"],
            4,
            2,
            1,
            1,
            [{"year": 2026, "month": 3, "n": 1}],
        ),
        (
            "invoices",
            "faulty",
            "missing_columns",
            ["Date"],
            ["No", "date"],
            0,
            0,
            0,
            0,
            [],
        ),
        (None, "unrouted", "unrouted", None, [], 0, 0, 0, 0, []),
    ]

    before = [
        list_relative_paths(store.folder(part), "*") for part in ("invoices", "raw")
    ]
    assert ingest_folder(store, [FEED], str(folder)) == Ingest(
        {"faulty": 1, "unrouted": 1}
    )
    assert [
        list_relative_paths(store.folder(part), "*") for part in ("invoices", "raw")
    ] == before
    assert len(list(folder.iterdir())) == 3


def test_a_correction_may_reuse_a_name_and_no_drifted_cell_is_lost(
    store, folder, tmp_path
):
    drop(folder, "invoices.xlsx", 1, 2)
    original = (folder / "invoices.xlsx").read_bytes()
    ingest_folder(store, [FEED], str(folder), run_time=datetime(2026, 4, 1))
    drop(folder, "invoices.xlsx", "waived")
    ingest_folder(store, [FEED], str(folder), run_time=datetime(2026, 4, 2))
    assert master(store, "Amount", "_misfits") == [("waived", None), ("2", None)]

    write_files(
        store.archive.read().selectExpr("archived_name AS file_path", "content"),
        str(tmp_path / "restored"),
    )
    assert list_relative_paths(tmp_path / "restored", "*") == [
        "invoices_20260401_000000.xlsx",
        "invoices_20260402_000000.xlsx",
    ]
    assert (
        tmp_path / "restored/invoices_20260401_000000.xlsx"
    ).read_bytes() == original


def test_headers_that_clash_keep_their_own_columns_from_run_to_run(store, folder):
    for run, headers in enumerate(
        [["Amount"], ["amount", "Month"], ["Month", "amount", "Amount"]]
    ):
        rows = [["No", "Date", *headers], [run, "15-03-2026", *headers]]
        (folder / f"invoices {run}.xlsx").write_bytes(make_workbook(rows))
        ingest_folder(store, [FEED], str(folder))
    expected = [
        ("Amount", None, None),
        (None, "amount", "Month"),
        ("Amount", "amount", "Month"),
    ]
    assert master(store, "Amount", "amount_2", "Month_2") == expected


def test_a_wide_sheet_keeps_every_column_even_those_named_like_working_columns(
    store, folder
):
    headers = ["_rank", "_file", *(f"Fee {n}" for n in range(150))]
    cells = [["No", "Date", *headers], [1, "15-03-2026", *range(len(headers))]]
    (folder / "invoices.xlsx").write_bytes(make_workbook(cells))
    ingest_folder(store, [FEED], str(folder))
    assert master(store, "_rank_2", "_file_2", *headers[2:]) == [
        tuple(range(len(headers)))
    ]


def test_named_files_apply_in_the_order_given(store, folder):
    for name in "ab":
        drop(folder, f"{name} invoices.old", name)
    names = [f"{folder}/{name} invoices.old" for name in ("a", "b", "missing", "a")]
    assert ingest_files(store, [FEED], names).files == {"sound": 2, "faulty": 1}
    assert master(store) == [("a",)]


def test_a_strict_run_keeps_what_came_before_the_faulty_file(store, folder):
    drop(folder, "a invoices.xlsx", 1)
    (folder / "b invoices.xlsx").write_bytes(make_workbook([["No", "Day"]]))
    drop(folder, "c invoices.xlsx", 3)
    with pytest.raises(
        FaultyWorkbookError,
        match=r"b invoices.xlsx: missing columns \['Date'\].*\['No', 'Day'\]",
    ):
        ingest_folder(store, [FEED], str(folder), stop_at_fault=True)
    assert (master(store), get_archived_paths(store)) == ([(1.0,)], ["a invoices.xlsx"])


@pytest.mark.parametrize("run", [ingest_folder, watch_folder])
def test_files_stored_but_not_archived_are_applied_again_and_archived_once(
    store, folder, monkeypatch, run
):
    def stop(*_):
        raise OSError("stopped")

    drop(folder, "a invoices.xlsx", 1, 1, modified=datetime(2026, 1, 1))
    drop(folder, "b invoices.xlsx", 2, modified=datetime(2026, 1, 2))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(RawArchive, "add", stop)
        run(store, [FEED], str(folder))
    run(store, [FEED], str(folder))
    assert (master(store), get_archived_paths(store)) == (
        [(2.0,), (1.0,)],
        ["a invoices.xlsx", "b invoices.xlsx"],
    )


def test_watching_skips_what_a_batch_run_did_and_lets_an_older_file_lose(store, folder):
    drop(folder, "a invoices.xlsx", 1, modified=datetime(2026, 6, 1, 1, 2, 3, 456789))
    ingest_folder(store, [FEED], str(folder))
    watch_folder(store, [FEED], str(folder))
    drop(folder, "b invoices.xlsx", 2, 2, modified=datetime(2020, 1, 1))
    watch_folder(store, [FEED], str(folder))
    assert (master(store), get_archived_paths(store)) == (
        [(1.0,), (2.0,)],
        ["a invoices.xlsx", "b invoices.xlsx"],
    )
    assert store.ingest_log.read().count() == 2


def test_archiving_again_adds_nothing_and_leaves_earlier_entries(store, folder):
    drop(folder, "a invoices.xlsx", 1)
    archive_files(
        store, [FEED], list_landing(store.spark, str(folder)), datetime(2026, 7, 1)
    )
    earlier = list_relative_paths(store.archive.path)
    drop(folder, "b invoices.xlsx", 1)
    archive_files(
        store, [FEED], list_landing(store.spark, str(folder)), datetime(2026, 7, 1)
    )
    assert get_archived_paths(store) == ["a invoices.xlsx", "b invoices.xlsx"]
    assert set(earlier) < set(list_relative_paths(store.archive.path)) and earlier[
        0
    ].startswith("feed=invoices/")


def test_restored_files_cannot_leave_their_folder(spark, folder):
    with pytest.raises(Exception, match="leads out of"):
        write_files(
            make_df(spark, "file_path string, content binary", [("../escaped", b"")]),
            str(folder),
        )


def test_drifting_types_give_one_master_however_the_files_split_into_runs(
    spark, tmp_path
):
    headers = ["No", "Date", "Ref", "Fee", "Insured", "Paid"]
    contents = {
        "a invoices.xlsx": make_workbook(
            [[*headers, "Note"], [0, "no date", "X-0", None, None, None, 5]]
        ),
        "b invoices.xlsx": make_workbook(
            [headers, [1, "15-03-2026", 12345678901, None, True, datetime(2026, 1, 2)]]
        ),
        "c invoices.xlsx": b"a made-up broken file",
        "d invoices.xlsx": make_workbook(
            [headers, [2, "15-04-2026", "X-7", 2.5, "partly", datetime(2026, 1, 3)]]
        ),
    }

    def with_restart(*arguments):
        with suppress(FaultyWorkbookError):
            ingest_folder(*arguments, stop_at_fault=True)
        ingest_folder(*arguments)

    def load(way):
        run, files_per_run = way
        root = tmp_path / f"{run.__name__} {files_per_run}"
        root.mkdir()
        store = Store(spark, str(root / "store"))
        for count, (name, content) in enumerate(contents.items(), 1):
            (root / name).write_bytes(content)
            if count % files_per_run == 0:
                run(store, [FEED], str(root))
        return master(store, *headers[2:], "Note")

    expected = [
        ("12345678901", None, "true", datetime(2026, 1, 2), None),
        ("X-7", 2.5, "partly", datetime(2026, 1, 3), None),
    ]
    ways = [
        (ingest_folder, 4),
        (ingest_folder, 1),
        (with_restart, 4),
        (watch_folder, 2),
    ]
    assert map_concurrently(spark, load, ways) == [expected] * 4


def test_a_cell_that_does_not_fit_its_declared_type_is_kept_aside(store, folder):
    drop(folder, "invoices.xlsx", "waived", 2)
    ingest_folder(
        store, [replace(FEED, column_types={"Amount": "double"})], str(folder)
    )
    assert master(store, "Amount", "_misfits") == [
        (None, [("Amount", "waived")]),
        (2.0, None),
    ]


def test_text_from_another_kind_of_load_widens_a_workbook_column(store, folder):
    drop(folder, "invoices.xlsx", 1)
    ingest_folder(store, [FEED], str(folder))
    rows = make_df(
        store.spark,
        "No string, Date string, amount string",
        [("9", "15-03-2026", "open")],
    )
    ingest_rows(store, FEED, rows, ["No"])
    assert master(store) == [("1",), ("open",)]


@pytest.mark.parametrize("run", [ingest_folder, watch_folder])
def test_touching_an_old_file_changes_neither_master_nor_archive(store, folder, run):
    drop(folder, "a invoices.xlsx", 1, modified=datetime(2026, 1, 1))
    drop(folder, "b invoices.xlsx", 2, modified=datetime(2026, 1, 2))
    run(store, [FEED], str(folder))
    (folder / "a invoices.xlsx").touch()
    run(store, [FEED], str(folder))
    assert (master(store), get_archived_paths(store)) == (
        [(2.0,)],
        ["a invoices.xlsx", "b invoices.xlsx"],
    )


def test_a_half_copied_file_is_named_once_and_loaded_when_it_is_whole(store, folder):
    (folder / "invoices.xlsx").write_bytes(make_workbook([["No", "Date"]])[:200])
    assert watch_folder(store, [FEED], str(folder)) == [Ingest({"faulty": 1})]
    assert watch_folder(store, [FEED], str(folder)) == []
    drop(folder, "invoices.xlsx", 1)
    watch_folder(store, [FEED], str(folder))
    assert master(store) == [(1.0,)]


def test_inspecting_names_every_faulty_file_and_reads_only_the_part_it_needs(
    store, folder, caplog
):
    for name in "abc":
        (folder / f"{name} invoices.xlsx").write_bytes(b"")
    sheets = load_sheets(
        list_landing(store.spark, str(folder)), [FEED], store.ingest_log
    )
    assert all(
        f"Skipped {name} invoices.xlsx (unreadable)" in caplog.text for name in "abc"
    )
    assert store.ingest_log.read().count() == 3
    rows = sheet_tables.build_feed_table(
        sheets,
        FEED,
        sheet_tables.table_schema(FEED, sheet_tables.merge_sheet_columns(FEED, {})),
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*is_head[^\]]*= invoices", executed_plan(rows)
    )


def test_a_file_that_would_give_its_feed_too_many_columns_is_set_aside(
    store, folder, monkeypatch
):
    monkeypatch.setattr(sheet_tables, "MAX_HEADERS", 4)
    drop(folder, "a invoices.xlsx", 1)
    (folder / "b invoices.xlsx").write_bytes(
        make_workbook([["No", "Date", "Amount", "p", "q"], [0, "15-03-2026", 9]])
    )
    (folder / "returns.xlsx").write_bytes(make_workbook([["No", "Date", "x", "y"]]))
    assert ingest_folder(
        store, [FEED, replace(FEED, name="returns")], str(folder)
    ).files == {"sound": 2, "faulty": 1}
    skipped = store.ingest_log.read().select("file_path", "reason").dropna()
    assert to_tuples(skipped) == [("b invoices.xlsx", "too_many_columns")]
    assert (master(store), get_archived_paths(store)) == (
        [(1.0,)],
        ["a invoices.xlsx", "returns.xlsx"],
    )


def test_the_files_of_other_feeds_can_be_left_waiting(store, folder):
    drop(folder, "invoices.xlsx", 1)
    drop(folder, "returns of invoices.xlsx", 2)
    ingest_folder(
        store, [replace(FEED, name="returns"), FEED], str(folder), only=[FEED]
    )
    assert (master(store), get_archived_paths(store)) == ([(1.0,)], ["invoices.xlsx"])
    assert not Path(store.folder("returns")).exists()


def test_files_are_numbered_across_pages_and_partitions(spark, folder, monkeypatch):
    monkeypatch.setattr(files, "PAGE_ENTRIES", 50)
    names = [
        f"{start}{number}.xlsx" for start in "aZ_é😀\uffee" for number in range(50)
    ]
    for name in [*names, "other.XLSX"]:
        (folder / name).touch()
    (folder / "folder.xlsx").mkdir()
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        listed = assign_file_sequence(list_landing(spark, str(folder)), "file_path")
    assert listed.rdd.getNumPartitions() > 1
    assert sorted(to_tuples(listed.select("file_seq", "file_path"))) == list(
        enumerate(sorted(names), 1)
    )
