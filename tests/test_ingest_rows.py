"""Tests for upserting batches into the month-partitioned history and keeping the master in sync."""

import random
import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crosstally import Feed, ingest_rows, rebuild_masters, withdraw_files
from crosstally.operators.consolidation import latest_per_key
from crosstally.operators.validation import MissingColumnsError
from crosstally.plans.ingest_rows import (
    LoadResult,
    ValidationStats,
    ingest_with_changes,
    quarantine_rows,
    upsert_history,
)
from crosstally.plans.inspection import audit_store
from crosstally.sources.month_table import MonthPartitionedTable
from tests.support.tables import to_multiset, list_relative_paths, make_df, to_tuples

FEED = Feed("settlements", ["Ref. no"], "Month (eg:202305)", "YYYYMM")
BASE_SCHEMA = "`Ref. no` string, `Month (eg:202305)` int"


def make_batch(spark, rows, payload="amount long"):
    return make_df(
        spark,
        f"{BASE_SCHEMA}, {payload}, position long",
        [(*row, i) for i, row in enumerate(rows)],
    )


def load(store, *rows, payload="amount long"):
    return ingest_rows(
        store, FEED, make_batch(store.spark, rows, payload), ["position"]
    )


def read_row_set(table, *payload):
    return set(
        to_tuples(
            table.read().selectExpr(
                "`Ref. no`", "year * 100 + month", *payload or ["amount"]
            )
        )
    )


def test_upsert_replaces_whole_rows_and_master_keeps_latest_month(store):
    first_result = load(
        store,
        ("fixed", 202603, 20),
        ("fixed", 202603, 21),
        ("moved back", 202604, 50),
        ("moved on", 202602, 60),
        ("moved on from its own month", 202501, 70),
        (None, 202603, 80),
        (None, 202600, 81),
        ("bad date", 202613, 90),
    )
    month_counts = {(2025, 1): 1, (2026, 2): 1, (2026, 3): 1, (2026, 4): 1}
    assert first_result == LoadResult(
        ValidationStats(null_keys=2, bad_dates=1, months=month_counts | {(2026, 3): 2}),
        month_counts,
        master_rows=4,
    )
    assert ("fixed", 202603, 21) in read_row_set(store.master(FEED))

    moved_rows = [("moved on", 202603, 61), ("moved on from its own month", 202603, 71)]
    second_result = load(
        store, ("fixed", 202603, None), ("moved back", 202602, 51), *moved_rows
    )
    expected_master = {("fixed", 202603, None), ("moved back", 202604, 50), *moved_rows}
    superseded_rows = {
        ("moved back", 202602, 51),
        ("moved on", 202602, 60),
        ("moved on from its own month", 202501, 70),
    }
    assert read_row_set(store.master(FEED)) == expected_master
    assert read_row_set(store.history(FEED)) == expected_master | superseded_rows
    assert (second_result.month_rows, second_result.master_rows) == (
        {(2026, 2): 2, (2026, 3): 3},
        4,
    )


def test_only_affected_partitions_are_read_and_rewritten(store):
    load(store, ("a", 202601, 1), ("b", 202602, 2))
    history_path = Path(store.history(FEED).path)
    january_file, february_file = list_relative_paths(history_path)
    assert january_file.startswith("year=2026/month=01/")
    parquet_file = pq.ParquetFile(history_path / january_file)
    assert parquet_file.schema.names == [
        "Ref. no",
        "Month (eg:202305)",
        "amount",
        "position",
    ]
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    master_january_file = list_relative_paths(store.master(FEED).path)[0]

    # Corrupt the January file so that any job reading that partition fails.
    (history_path / january_file).write_bytes(b"not parquet")
    load(store, ("b", 202602, 3))
    assert january_file in list_relative_paths(
        history_path
    ) and february_file not in list_relative_paths(history_path)
    assert master_january_file in list_relative_paths(store.master(FEED).path)
    assert to_tuples(
        store.history(FEED).read([(2026, 2), (1999, 1)]).select("amount")
    ) == [(3,)]


def test_incremental_and_replayed_batches_match_full_load_and_rebuild(store):
    rng = random.Random(3)
    rows = [
        (rng.choice("abcdefgh"), rng.choice([202511, 202512, 202601, 202602]), i)
        for i in range(24)
    ]
    for start in (0, 8, 16, 16):
        load(store, *rows[start : start + 8])
    assert read_row_set(store.history(FEED)) == set(
        {row[:2]: row for row in rows}.values()
    )
    assert to_multiset(store.master(FEED).read()) == to_multiset(
        latest_per_key(store.history(FEED).read(), FEED)
    )


def test_schema_evolution_keeps_all_partitions_readable(store):
    load(
        store,
        ("a", 202601, 1, "D-1"),
        ("b", 202602, 2, "D-2"),
        payload="amount long, depot string",
    )
    load(store, ("c", 202602, 3.0, True), payload="AMOUNT double, insured boolean")
    expected = {
        ("a", 202601, 1, "D-1", None),
        ("b", 202602, 2, "D-2", None),
        ("c", 202602, 3, None, True),
    }
    for table in (store.history(FEED), store.master(FEED)):
        assert read_row_set(table, "amount", "depot", "insured") == expected

    paths_before = list_relative_paths(store.root, "*")
    with pytest.raises(
        Exception, match="'amount' is stored as bigint and cannot hold 3.5"
    ):
        load(store, ("d", 202602, 3.5), payload="amount double")
    assert list_relative_paths(store.root, "*") == paths_before


def test_invalid_batches_fail_before_any_write(store):
    batch_df = make_batch(store.spark, [("a", 202601, 1)])
    with pytest.raises(
        MissingColumnsError, match=r"\['Ref. no'\]; available are \['ref. no', "
    ):
        ingest_rows(
            store, FEED, batch_df.withColumnRenamed("Ref. no", "ref. no"), ["position"]
        )
    with pytest.raises(ValueError, match="Year"):
        ingest_rows(
            store, FEED, batch_df.withColumnRenamed("amount", "Year"), ["position"]
        )
    with pytest.raises(ValueError, match="load order"):
        ingest_rows(store, FEED, batch_df, [])
    assert load(store, (None, 202601, 1)).master_rows == 0
    assert not Path(store.root).exists()


def test_retry_completes_partially_written_batch(store):
    load(store, ("a", 202601, 1), ("b", 202602, 2))
    rows = [("a", 202601, 10), ("b", 202602, 20)]
    upsert_history(store, FEED, make_batch(store.spark, rows[:1]), ["position"])
    load(store, *rows)
    assert (
        read_row_set(store.history(FEED))
        == read_row_set(store.master(FEED))
        == set(rows)
    )
    assert store.history(FEED).read().count() == 2


@pytest.mark.parametrize("killed_before", [False, True])
def test_partition_left_in_staging_by_crash_is_detected_and_recovered(
    store, monkeypatch, killed_before
):
    def crash_between_delete_and_rename(table, *_):
        staging_path = Path(table.path, ".spark-staging-1/year=2026")
        staging_path.mkdir(parents=True)
        Path(table.path, "year=2026/month=01").rename(staging_path / "month=01")
        raise OSError("killed")

    if killed_before:
        load(store, ("a", 202601, 0))
        history_path = Path(store.history(FEED).path)
        shutil.copytree(
            history_path / "year=2026", history_path / ".spark-staging-0/year=2026"
        )
    load(store, ("a", 202601, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(
            MonthPartitionedTable, "_swap_in", crash_between_delete_and_rename
        )
        load(store, ("b", 202601, 2))
    with pytest.raises(FileNotFoundError, match=r"\(2026, 1\)"):
        store.view(FEED)
    load(store, ("b", 202601, 2))
    assert (
        read_row_set(store.history(FEED))
        == read_row_set(store.master(FEED))
        == {("a", 202601, 1), ("b", 202601, 2)}
    )


@pytest.mark.parametrize("lost", ["history", "master"])
def test_stale_master_is_never_served_and_is_repaired_by_next_load(
    store, monkeypatch, lost
):
    load(store, ("a", 202601, 1))
    original_write = MonthPartitionedTable._write

    def failing_write(table, *args):
        if table.path.endswith(lost):
            raise OSError("stopped")
        original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(MonthPartitionedTable, "_write", failing_write)
        load(store, ("a", 202602, 2))
    expected_row = ("a", 202602, 2) if lost == "master" else ("a", 202601, 1)
    assert to_tuples(store.view(FEED).rows.select("amount")) == [expected_row[2:]]
    load(store, ("b", 202603, 3))
    assert read_row_set(store.master(FEED)) == {expected_row, ("b", 202603, 3)}


def test_view_prefers_master_falls_back_to_history_and_is_absent_without_data(store):
    assert store.bind_views([FEED]) == {} and rebuild_masters(store, [FEED]) == {}
    assert not store.spark.catalog.tableExists("settlements")
    upsert_history(
        store,
        FEED,
        make_batch(store.spark, [("a", 202601, 1), ("a", 202602, 2)]),
        ["position"],
    )
    assert (
        store.bind_views([FEED])["settlements"].layer,
        store.spark.table("settlements").count(),
    ) == ("history", 2)
    assert rebuild_masters(store, [FEED]) == {"settlements": 1}
    assert (
        store.bind_views([FEED])["settlements"].layer,
        store.spark.table("settlements").count(),
    ) == ("master", 1)


def test_load_merges_with_externally_written_partitions(store):
    for month, extra_column in ((1, "depot string"), (2, "remark string")):
        partition_path = Path(store.history(FEED).path, f"year=2026/month={month:02d}")
        partition_path.mkdir(parents=True)
        schema = f"`Ref. no` string, `Month (eg:202305)` timestamp_ntz, {extra_column}"
        df = make_df(
            store.spark, schema, [(f"key {month}", datetime(2026, month, 1), "x")]
        )
        pq.write_table(df.toArrow(), partition_path / "all.parquet")
    load(store, ("key 2", 202602, 5))
    expected = {("key 1", 202601, "x", None, None), ("key 2", 202602, None, None, 5)}
    assert read_row_set(store.master(FEED), "depot", "remark", "amount") == expected
    with pytest.raises(FileExistsError):
        store.import_history(FEED, df)


def test_initial_load_publishes_changes_and_quarantined_rows(store):
    batch_df = make_batch(store.spark, [("a", 202601, 1), ("b", 7, 2)])
    run_time = datetime(2026, 7, 1, 6, 30)
    changes_df = ingest_with_changes(
        store, FEED, batch_df, ["position"], ["amount"], run_time
    )
    assert to_tuples(changes_df.select("change", "old", "new.amount")) == [
        ("added", None, 1)
    ]
    assert to_tuples(quarantine_rows(store, FEED, batch_df, run_time)) == [
        ("b", 7, 2, 1, "bad_date")
    ]
    assert store.master_is_current(FEED)
    assert all(
        list_relative_paths(store.folder("settlements", kind, "20260701_063000"))
        for kind in ("changes", "quarantine")
    )


def test_audit_detects_file_copied_into_wrong_partition(store):
    load(store, ("a", 202601, 1), ("a", 202602, 2), ("b", 202603, 3))
    for table in (store.history(FEED), store.master(FEED)):
        shutil.copy(
            Path(table.path, list_relative_paths(table.path)[0]),
            Path(table.path, "year=2026/month=02/copy.parquet"),
        )
    assert set(to_tuples(audit_store(store, [FEED]).drop("feed"))) == {
        ("2026-01", 1, 0, 0, 0, 0, 0, True),
        ("2026-02", 2, 2, 1, 1, 0, 1, False),
        ("2026-03", 1, 1, 0, 0, 0, 0, True),
    }


def test_withdrawing_files_rolls_back_their_changes(store):
    def withdraw(file_id):
        changes_df = withdraw_files(
            store, FEED, make_df(store.spark, "file long", [(file_id,)]), ["position"]
        )
        return set(to_tuples(changes_df.select("`Ref. no`", "old.file", "new.file")))

    initial_rows = [("a", 202601, 1), ("hidden", 202601, 1), ("other", 202512, 1)]
    load(replace(store, keep_journal=True), *initial_rows, payload="file long")
    load(
        store,
        ("a", 202601, 2),
        ("hidden", 202601, 2),
        ("new", 202602, 2),
        payload="file long",
    )
    load(store, ("hidden", 202603, 3), ("a", 202601, 3), payload="file long")
    december_file = list_relative_paths(store.history(FEED).path)[0]

    assert withdraw(2) == {("new", 2, None)}
    assert read_row_set(store.history(FEED), "file") == {
        *initial_rows[1:],
        ("hidden", 202603, 3),
        ("a", 202601, 3),
    }
    assert withdraw(3) == {("a", 3, 1), ("hidden", 3, 1)}
    assert (
        read_row_set(store.history(FEED), "file")
        == read_row_set(store.master(FEED), "file")
        == set(initial_rows)
    )
    assert december_file in list_relative_paths(store.history(FEED).path)
    paths_before = list_relative_paths(store.root, "*")
    assert (withdraw(3), list_relative_paths(store.root, "*")) == (set(), paths_before)


def test_withdrawal_requires_complete_journal(store):
    load(store, ("a", 202601, 1))
    load(replace(store, keep_journal=True), ("a", 202601, 2))
    with pytest.raises(ValueError, match="no journal"):
        withdraw_files(
            store, FEED, make_df(store.spark, "amount long", [(2,)]), ["position"]
        )
