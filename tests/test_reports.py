"""Tests for report layouts, row ordering, built-in reports and custom SQL."""

import csv
import logging
from datetime import datetime
from pathlib import Path

import pytest

from crosstally import (
    Analysis,
    Feed,
    ReportWriter,
    Store,
    close_month,
    run_sql,
    run_sql_file,
)
from crosstally.operators.reconciliation import find_gap_rows
from crosstally.operators.validation import MissingColumnsError
from crosstally.operators.views import HISTORY, MASTER, FeedView
from crosstally.plans.analysis import saved_sql_path
from crosstally.queries import reports
from crosstally.queries.snapshot import INVOICES, LEDGERS, SETTLEMENTS
from tests.support.snapshots import TEXTS
from tests.support.tables import to_multiset, list_relative_paths, make_df, to_tuples

RUN_TIME = datetime(2026, 7, 1, 6, 30)

SETTLEMENT_ROWS = [
    ("1001", "202601", "No Difference"),
    ("1002", "202603", "Overcharged"),
    ("1003", "202603", None),
    ("1004", "202603", "No Difference"),
    ("1005", "202604", "Overcharged"),
    ("1006", "202602", "Overcharged"),
    ("1007", "202503", "Overcharged"),
    ("1008", "202613", "Overcharged"),
    ("1005", "202602", "No Difference"),
    ("1006", "202603", "Undercharged"),
]
INVOICE_ROWS = [
    ("1001", "15-03-2026"),
    ("1002", "02-04-2026"),
    ("01003", "20-03-2026"),
    ("B2001", "28-02-2026"),
    ("1008", "05-03-2026"),
    ("B2002", "31-02-2026"),
]


def csv_rows(folder):
    """Read the rows of all CSV files under ``folder``, in file name order."""
    rows = []
    for name in list_relative_paths(folder, "*.csv"):
        with Path(folder, name).open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def list_sections(report):
    return sorted(
        path.name for path in Path(report.rows.path).iterdir() if path.is_dir()
    )


def make_batches(spark):
    def make_numbered_df(schema, rows):
        return make_df(
            spark, f"{schema}, row_no long", [(*row, i) for i, row in enumerate(rows)]
        )

    return (
        (
            SETTLEMENTS,
            make_numbered_df(
                "tracking_no string, settlement_month string, expense_status string",
                SETTLEMENT_ROWS,
            ),
        ),
        (
            INVOICES,
            make_numbered_df("waybill_no string, invoice_date string", INVOICE_ROWS),
        ),
    )


@pytest.fixture
def writer(tmp_path):
    return ReportWriter(str(tmp_path / "reports [1]"), "csv", RUN_TIME)


@pytest.fixture(scope="module")
def closed(spark, tmp_path_factory):
    """Return a store after one monthly close, with the reports written to its ``reports`` folder."""
    store = Store(spark, str(tmp_path_factory.mktemp("closed")))
    close_month(
        store,
        *make_batches(spark),
        ["row_no"],
        ReportWriter(store.folder("reports"), "csv", RUN_TIME),
    )
    return store


def test_close_month_sorts_gaps_by_date_and_counts_them_per_direction(closed):
    def read_report(name, subdir="rows"):
        return csv_rows(closed.folder("reports", f"{name}_20260701_063000", subdir))

    assert [row["tracking_no"] for row in read_report("unmatched_settlements")] == [
        "1007",
        "1003",
        "1006",
        "1005",
    ]
    assert [row["waybill_no"] for row in read_report("unmatched_invoices")] == [
        "B2001",
        "1008",
        "01003",
    ]
    counts = [
        ",".join(row.values())
        for row in read_report("gap_counts", "rows/gap=settlement_only")
    ]
    assert counts == ["2025,3,1", "2026,3,3", "2026,4,1"]
    assert read_report("gap_counts", "summary") == []


def test_close_month_validates_both_feeds_before_loading_either(store, writer):
    settlement_batch, (invoice_feed, invoices_df) = make_batches(store.spark)
    with pytest.raises(MissingColumnsError):
        close_month(
            store,
            settlement_batch,
            (invoice_feed, invoices_df.drop("waybill_no")),
            ["row_no"],
            writer,
        )
    assert not Path(store.root).exists()


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        (
            (3, None),
            ["TOTAL,5", "Overcharged,2", ",1", "No Difference,1", "Undercharged,1"],
        ),
        ((3, 2025), ["TOTAL,1", "Overcharged,1"]),
        ((12, None), ["TOTAL,0"]),
    ],
)
def test_status_distribution_lists_total_then_counts_descending(
    closed, writer, period, expected
):
    report = Analysis.of_store(closed, *LEDGERS, writer).status_distribution(*period)
    assert [",".join(row.values()) for row in csv_rows(report.path)] == expected


@pytest.mark.parametrize(
    "name", ["unmatched_settlements", "unmatched_invoices", "gap_counts"]
)
def test_saved_sql_writes_the_same_report_as_the_built_in_job(closed, writer, name):
    report = run_sql_file(closed, LEDGERS, saved_sql_path(name), writer)
    assert csv_rows(report.path) == csv_rows(
        closed.folder("reports", Path(report.path).name)
    )


def test_saved_sql_takes_parameters(closed, writer):
    report = run_sql_file(
        closed, LEDGERS, saved_sql_path("status_distribution"), writer, {"month": 4}
    )
    assert to_multiset(report.rows.read()) == to_multiset(
        [("TOTAL", 1), ("Overcharged", 1)]
    )


def test_custom_sql_supports_quoted_identifiers_and_custom_section_columns(
    closed, tmp_path, caplog
):
    path = tmp_path / "por año.sql"
    path.write_text(
        'SELECT year AS "año", "tracking_no" FROM settlements;\n', encoding="utf-8-sig"
    )
    writer = ReportWriter(str(tmp_path), "xlsx", RUN_TIME, period_column="año")
    with caplog.at_level(logging.INFO, "crosstally"):
        report = run_sql_file(
            closed, [*LEDGERS, Feed("returns", ["key"], "date")], str(path), writer
        )
    assert report.path.endswith("/por año_20260701_063000")
    assert to_tuples(report.summary.read()) == [(2025, 1), (2026, 6)]
    assert (
        "View settlements has 7 rows (master)" in caplog.text
        and "Feed returns has no data" in caplog.text
    )
    assert to_tuples(run_sql(closed, LEDGERS, "SELECT count(*) FROM invoices")) == [
        (5,)
    ]


@pytest.mark.parametrize("file_format", ["csv", "parquet", "xlsx"])
def test_edge_case_values_and_null_section_round_trip_in_every_format(
    spark, tmp_path, file_format
):
    labels = ("a/b", None, "", "~", "__HIVE_DEFAULT_PARTITION__")
    rows = [
        (gap, text, datetime(1, 1, 1, 2, 3, 4), 2**53)
        for gap in labels
        for text in [*TEXTS, '"', "\\", 'a\0"b']
    ]
    df = make_df(spark, "gap string, `a.b` string, at timestamp_ntz, n long", rows)
    assert to_multiset(
        ReportWriter(str(tmp_path), file_format).write("all", df).rows.read()
    ) == to_multiset(rows)


@pytest.mark.parametrize("file_format", ["csv", "parquet", "xlsx"])
def test_report_handles_duplicate_column_names_and_untyped_null(
    closed, tmp_path, file_format
):
    statement = "SELECT *, NULL AS note FROM settlements JOIN invoices ON tracking_no = waybill_no"
    report_df = (
        ReportWriter(str(tmp_path), file_format)
        .write("matches", run_sql(closed, LEDGERS, statement))
        .rows.read()
    )
    assert sorted(to_tuples(report_df.select("month", "month_2", "note"))) == [
        (1, 3, None),
        (3, 4, None),
    ]


def test_partitioning_by_period_takes_precedence_over_gap_and_adds_summary(
    spark, writer
):
    df = make_df(
        spark,
        "period string, gap string, key int",
        [("03", "x", 1), ("03", "x", 2), (None, "y", 3)],
    )
    period_report = writer.write("both", df)
    assert list_sections(period_report) == [
        "period=03",
        "period=__HIVE_DEFAULT_PARTITION__",
    ]
    assert list(csv_rows(period_report.rows.path)[0]) == ["gap", "key"]
    assert to_tuples(period_report.summary.read()) == [(None, "y", 1), ("03", "x", 2)]
    assert to_tuples(writer.write("period", df.drop("gap")).summary.read()) == [
        (None, 1),
        ("03", 2),
    ]

    gap_report = writer.write("gap", df.drop("period"))
    flat_report = writer.write("flat", df.select("key"))
    assert (
        list_sections(gap_report),
        gap_report.summary,
        list_sections(flat_report),
        flat_report.summary,
    ) == (["gap=x", "gap=y"], None, [], None)


def test_sections_preserve_row_order_across_files(spark, writer):
    df = spark.range(900, 0, -1, numPartitions=12).selectExpr(
        "id", "string(id % 2) AS gap"
    )
    ids = [int(row["id"]) for row in csv_rows(writer.write("ordered", df).path)]
    assert ids == [*range(900, 0, -2), *range(899, 0, -2)]


@pytest.mark.parametrize("file_format", ["csv", "xlsx"])
def test_existing_report_is_never_overwritten(spark, tmp_path, file_format):
    writer = ReportWriter(str(tmp_path), file_format)
    first_report = writer.write("once", spark.range(1))
    with pytest.raises(Exception, match="already exists"):
        writer.write("once", spark.range(5, 6))
    assert to_tuples(first_report.rows.read()) == [(0,)]


@pytest.mark.parametrize("layer", [MASTER, HISTORY])
def test_composite_keys_match_per_column_with_numbers_cast_to_strings(spark, layer):
    def make_view(schema, keys):
        df = make_df(
            spark,
            f"{schema}, at timestamp_ntz, State string",
            [(*key, RUN_TIME, "Ohio") for key in keys],
        )
        return FeedView(Feed("side", ["a", "b"], "at"), df, layer)

    numeric_view = make_view(
        "a double, b string", [(12345678901.0, "x"), (7.0, "x"), (1.0, "2|3")]
    )
    string_view = make_view(
        "a string, b string", [("12345678901", "x"), ("007", "x"), ("1|2", "3")]
    )
    assert to_multiset(
        find_gap_rows(numeric_view, string_view).select("gap", "shipment_no")
    ) == to_multiset(
        [
            ("settlement_only", "7|x"),
            ("settlement_only", "1|2|3"),
            ("invoice_only", "007|x"),
            ("invoice_only", "1|2|3"),
        ]
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [("string", ["a", None, "", r"\N", r"\\N", "N"]), ("double", [1.5, None, 1e300])],
)
def test_single_column_csv_round_trips_nulls(spark, writer, kind, values):
    df = make_df(spark, f"only {kind}", zip(values))
    assert to_multiset(writer.write("one", df).rows.read()) == to_multiset(df)


def test_csv_writes_doubles_without_exponent_or_trailing_zeros(spark, writer):
    report = writer.write(
        "numbers",
        make_df(spark, "ref double, fee double", [(12345678901.0, 0.00000015)]),
    )
    assert csv_rows(report.path) == [{"ref": "12345678901", "fee": "0.00000015"}]


def test_unsorted_result_writes_one_file_per_small_section(spark, writer):
    df = (
        spark.range(27_000)
        .repartition(16)
        .selectExpr("id", "string(id % 27) AS period")
    )
    assert (
        len(list_relative_paths(writer.write("unsorted", df).rows.path, "*.csv")) == 27
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet", "xlsx"])
def test_section_and_report_row_counts_are_logged(spark, tmp_path, caplog, file_format):
    with caplog.at_level(logging.INFO, "crosstally"):
        df = make_df(spark, "gap string, key int", [("x", 1), ("x", None), ("y", 3)])
        ReportWriter(str(tmp_path), file_format).write("r", df)
    assert all(
        line in caplog.text
        for line in (
            "r, section x: 2 rows",
            "r, section y: 1 rows",
            "Report r has 3 rows",
        )
    )


def test_status_distribution_does_not_require_invoices(
    spark, tmp_path, snapshot_folders
):
    (tmp_path / "settlement_history.parquet").symlink_to(
        f"{snapshot_folders['small']}/settlement_history.parquet"
    )
    assert reports.status_distribution(spark, str(tmp_path)).count() > 1
