"""Tests that large tables shuffle only their keys, plus the full rows needed for deduplication or joins."""

from dataclasses import replace
from datetime import datetime

import pytest

from crosstally import Feed, ingest_rows, rebuild_masters, withdraw_files
from crosstally.operators import layout, sifting
from crosstally.operators.reconciliation import find_unmatched
from crosstally.operators.views import FeedView
from crosstally.plans.close import close_month
from crosstally.plans.ingest_rows import upsert_history
from crosstally.queries import loading
from crosstally.sources.reports import ReportWriter
from tests.support.tables import to_multiset, make_df, shuffled_bytes, to_tuples

SETTLEMENTS, INVOICES = (
    Feed(name, ["number"], "period", "YYYYMM", "day")
    for name in ("settlements", "invoices")
)
ROWS, PAYLOAD_BYTES = 4_000, 1_024


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(sifting, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(layout, "_SMALLEST_FILE", 1e-9)


def make_wide_rows(spark, first=0):
    """Build one month of rows spread over 40 source files, each row with an incompressible payload."""
    payload_expr = f"concat_ws('', transform(sequence(1, {PAYLOAD_BYTES // 32}), n -> md5(concat(id, ' ', n)))) AS block"
    lineage_exprs = ["id % 40 AS file", "id AS position"]
    return spark.range(first, first + ROWS).selectExpr(
        "string(id) AS number", "202603 AS period", payload_expr, *lineage_exprs
    )


def seed_history(store, feed):
    rows = [("100", datetime(2026, 2, 1)), ("120", datetime(2026, 3, 1))]
    store.import_history(
        feed, make_df(store.spark, "number string, day timestamp_ntz", rows)
    )


def test_close_month_does_not_shuffle_payload_of_unique_matched_rows(
    spark, store, tmp_path
):
    batches = [
        (SETTLEMENTS, make_wide_rows(spark)),
        (INVOICES, make_wide_rows(spark, first=50)),
    ]
    summary = []
    for feed, _ in batches:
        seed_history(store, feed)
    writer = ReportWriter(str(tmp_path / "reports"), "parquet")
    shuffle_size = shuffled_bytes(
        spark,
        lambda: summary.extend(
            to_tuples(close_month(store, *batches, ["position"], writer))
        ),
    )
    assert sorted(summary) == [
        (gap, 2026, 3, 50, 50) for gap in ("invoice_only", "settlement_only")
    ]
    assert (
        store.history(INVOICES).read().count(),
        store.master(INVOICES).read().count(),
    ) == (ROWS + 1, ROWS)
    assert 0 < shuffle_size < ROWS * PAYLOAD_BYTES / 2


@pytest.mark.parametrize("snapshot", ["awkward"])
def test_prefiltered_monthly_close_matches_reference_sql(
    spark, snapshot_folders, snapshot, sql
):
    expected = sql(loading.MONTHLY_CLOSE_SQL).fetchall()
    assert to_multiset(
        loading.monthly_close(spark, snapshot_folders[snapshot])
    ) == to_multiset(expected)


def test_withdrawal_does_not_shuffle_entire_journal_or_master(spark, store):
    def load_and_withdraw():
        ingest_rows(store, SETTLEMENTS, make_wide_rows(spark), ["position"])
        changes_df = withdraw_files(
            store, SETTLEMENTS, make_df(spark, "file long", [(0,)]), ["position"]
        )
        restored_dates.update(
            (number, new_row and new_row["day"])
            for number, _, new_row in to_tuples(changes_df)
        )

    restored_dates = {}
    seed_history(replace(store, keep_journal=True), SETTLEMENTS)
    shuffle_size = shuffled_bytes(spark, load_and_withdraw)
    assert restored_dates == {
        **dict.fromkeys(map(str, range(0, ROWS, 40))),
        "120": datetime(2026, 3, 1),
    }
    # Full rows are shuffled only once, to rewrite the month partition that held the withdrawn file's rows.
    assert 0 < shuffle_size < 1.5 * ROWS * PAYLOAD_BYTES


def test_rebuild_clears_only_fully_superseded_partitions(spark, store):
    schema = "number string, period int, position long"
    ingest_rows(
        store,
        INVOICES,
        make_df(spark, schema, [("stays", 202601, 1), ("moves", 202602, 2)]),
        ["position"],
    )
    upsert_history(
        store, INVOICES, make_df(spark, schema, [("moves", 202603, 3)]), ["position"]
    )
    rebuild_masters(store, [INVOICES])
    assert sorted(
        to_tuples(store.master(INVOICES).read().select("number", "month"))
    ) == [("moves", 3), ("stays", 1)]


@pytest.mark.parametrize("blocks", [1, 1_000])
def test_gaps_are_exact_regardless_of_filter_saturation(spark, monkeypatch, blocks):
    monkeypatch.setattr(sifting, "_MOST_BLOCKS", blocks)
    settlement_view = FeedView(
        SETTLEMENTS, spark.range(1_000).selectExpr("nullif(double(id), 500) AS number")
    )
    invoice_view = FeedView(
        INVOICES,
        spark.range(60, 1_060).selectExpr("nullif(string(id), '500') AS number"),
    )
    with sifting.without_sure_matches(settlement_view, invoice_view) as views:
        assert to_multiset(find_unmatched(*views).rows) == to_multiset(
            zip([*range(60), None])
        )
