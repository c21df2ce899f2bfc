"""End-to-end CLI tests for the monthly workflow, using the example configuration."""

import json
from pathlib import Path

import pytest

from crosstally.cli import main
from crosstally.deployment import Deployment
from crosstally.plans.analysis import saved_sql_path
from tests.support import spreadsheets
from tests.support.snapshots import MONTH_HEADER

EXAMPLE_CONFIG = json.loads(
    (Path(__file__).parents[1] / "examples/deployment.json").read_text()
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses the example configuration with its folders under ``tmp_path``."""

    def run_command(*args, reports="reports"):
        folders = {
            name: str(tmp_path / EXAMPLE_CONFIG[name])
            for name in ("drop_folder", "store")
        }
        (tmp_path / "deployment.json").write_text(
            json.dumps(EXAMPLE_CONFIG | folders | {"reports": str(tmp_path / reports)})
        )
        return main(["--config", str(tmp_path / "deployment.json"), *args])

    (tmp_path / "drop").mkdir()
    return run_command


def test_ingests_workbooks_and_writes_reports_end_to_end(run, tmp_path, capsys):
    def read_report(report, folder="reports"):
        [path] = (tmp_path / folder).glob(f"{report}_*/rows/*.xlsx")
        workbook = spreadsheets.read(path.read_bytes())
        return {
            name: [[text for _, text in row.values()] for row in rows.values()]
            for name, rows in workbook.items()
        }

    settlements = [
        ["Tracking number", MONTH_HEADER, "Expense Difference"],
        [1, 202603, "High"],
        [2, 202603, "Low"],
    ]
    invoices = [["NROGUIA", "FECHA"], ["1", "02-04-2026"], ["02", "02-04-2026"]]
    (tmp_path / "drop/Settlements march.xlsx").write_bytes(
        spreadsheets.make_workbook(settlements)
    )
    (tmp_path / "drop/invoices april.xlsx").write_bytes(
        spreadsheets.make_workbook(invoices)
    )
    (tmp_path / "drop/~$invoices april.xlsx").write_bytes(b"a made-up lock file")

    assert run("ingest", "--stop-at-fault") == 1
    assert run("report", "reconcile") == run("audit") == run("status") == 0
    assert read_report("gap_counts") == {
        "invoice_only": [["year", "month", "n"], ["2026", "4", "1"]],
        "settlement_only": [["year", "month", "n"], ["2026", "3", "1"]],
    }
    [(_, unmatched_row)] = read_report("unmatched_settlements").values()
    assert unmatched_row[:4] == [
        "2",
        "2026-03-01 00:00:00",
        "Low",
        "Settlements march.xlsx",
    ]

    statement = (
        'SELECT "Expense Difference" FROM settlements WHERE "Tracking number" = :key'
    )
    assert run("sql", "--statement", statement, "--param", "key=1") == 0
    assert "High" in capsys.readouterr().out

    assert run("report", "status_distribution") == run("export") == 0
    assert len(read_report("invoices")["invoices"]) == 3
    for name in (
        "unmatched_settlements",
        "unmatched_invoices",
        "gap_counts",
        "status_distribution",
    ):
        assert run("sql", "--file", saved_sql_path(name), reports="by sql") == 0
        reports = (read_report(name, folder) for folder in ("by sql", "reports"))
        sql_report, builtin_report = (
            {title: rows[1:] for title, rows in report.items()} for report in reports
        )
        assert sql_report == builtin_report
    assert (
        run("sql", "--file", saved_sql_path("gaps_by_period"))
        == run("sql", "--file", saved_sql_path("rows_per_feed"))
        == 0
    )


def test_output_lists_all_skipped_files_and_months(run, tmp_path, capsys, caplog):
    monthly_rows = [[i, f"01-{i % 12 + 1}-{2000 + i // 12}"] for i in range(300)]
    (tmp_path / "drop/invoices.xlsx").write_bytes(
        spreadsheets.make_workbook([["NROGUIA", "FECHA"], *monthly_rows])
    )
    (tmp_path / "drop/invoices empty.xlsx").touch()
    for name in ("invoices misspelt", "surcharges one tab"):
        (tmp_path / f"drop/{name}.xlsx").write_bytes(
            spreadsheets.make_workbook([["NROGUIA", "Fecha"]])
        )
    assert (run("ingest"), run("skipped"), run("status")) == (3, 0, 0)
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    skip_reasons = {
        "invoices empty": "unreadable",
        "invoices misspelt": "missing_columns",
        "surcharges one tab": "missing_sheet",
    }
    assert [(line[1], line[3]) for line in lines[1:4]] == [
        (f"{name}.xlsx", reason) for name, reason in skip_reasons.items()
    ]
    assert all(
        f"Skipped {name}.xlsx ({reason})" in caplog.text
        for name, reason in skip_reasons.items()
    )
    assert sum(line[1] == "month" for line in lines) == 300


def test_feed_names_must_be_distinct():
    with pytest.raises(ValueError, match="must differ"):
        Deployment.from_json(
            json.dumps(EXAMPLE_CONFIG | {"feeds": EXAMPLE_CONFIG["feeds"] * 2})
        )
