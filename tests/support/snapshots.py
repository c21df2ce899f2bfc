"""Builders for test snapshots. All values are synthetic, and many are deliberately malformed."""

import random
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from crosstally.queries.snapshot import SCHEMAS
from tests.support.spreadsheets import package, rows_xml, make_workbook

MONTH_HEADER = "Settlement month(eg:202305)"
FEEDS = [
    ("surcharges", 30, "Surcharges", ["Parcel", "Fee code"], "Charged", "whatever", 1),
    ("settlements", 10, "settlements", ["Tracking number"], MONTH_HEADER, "YYYYMM", 0),
    ("invoices", 20, "invoices", ["NROGUIA"], "FECHA", "DD-MM-YYYY", 0),
]

KEYS = [
    *(
        "",
        " ",
        "0",
        "7",
        "007",
        "7.0",
        "NA",
        "=1+1",
        "a|b",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "ｚ",
        "📦",
    ),
    *(
        f"{start}10000{n}{end}"
        for n in range(100, 106)
        for start in ("", "0", "qx", "QX")
        for end in ("", ".0")
    ),
    *(f"📦{n}0000000{suffix}" for n in range(5) for suffix in ("", " ", "📫")),
]
TEXTS = [None, None, "", " pad ", "NA", "=A1", "0012"]
TEXTS += ['a "b", \\"c\\', "x\r\ny\rz\n", "<&>", "_x0041_", "\0\x1b", "#包裹"]
STATUSES = [
    None,
    "",
    "TOTAL",
    "total",
    "no difference",
    "a/b:c*",
    "x" * 40 + "1",
    "x" * 40 + "2",
]
STATUSES += ["No Difference"] * 4
MONTHS = [
    *["202511", "202512", "202601", "202603"] * 6,
    *(
        None,
        "",
        "202613",
        "202600",
        "000012",
        "20263",
        "2026-03",
        "202603.0",
        "２０２６０３",
    ),
    *("\xa0202603\n", "\N{IDEOGRAPHIC SPACE}202512", "000101", "158210", "999912"),
]
DATES = [
    *(
        f"{day}-{month}"
        for day in ("01", "15", "28")
        for month in ("11-2025", "12-2025", "01-2026", "03-2026") * 2
    ),
    *(
        None,
        " ",
        "31-02-2026",
        "03-15-2026",
        "15-03-26",
        "2026-3-4",
        "1-1-0000",
        "1-3-2026 24:00",
        "1-3-2026 1:02:60",
    ),
    *(
        "3/4/2026",
        "4.3-2026 7:05",
        "\t2026-03-04 23:59:59 ",
        "29.2.2024",
        "7-9-2025 0:30",
        "1-1-0001",
        "31-12-9999",
    ),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write(folder, tables):
    """Write a Parquet snapshot from a mapping of table name to rows. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def connect(folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def make_edge_case_tables(seed=7):
    """Generate tables from small value pools so that ties, duplicates, cycles and near matches are common."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_parcel():
        return (
            pick(["express", "express", "", None]),
            pick(["Z1"] * 4 + [None]),
            pick([5, 5, 5, 0, None]),
            make_amount(),
        )

    def make_amount():
        return pick([None, -30, 0, 10, 10, 20, 30, 50])

    def make_settlement():
        return pick(STATUSES), pick([None, *range(14)]), *make_parcel(), pick(TEXTS)

    def make_invoice():
        return (
            pick([None, "", "Ñu", "ñu"]),
            *make_parcel(),
            pick([None, pick(KEYS), pick(KEYS[:9])]),
        )

    def make_month():
        return datetime(
            *pick(
                [
                    (2024, 3),
                    (2025, 3),
                    (2025, 9),
                    (2025, 11),
                    (2025, 12),
                    (2026, 1),
                    (2026, 3),
                ]
            ),
            1,
        )

    def make_pending_rows(first_id, make_row):
        files = {
            first_id + 3 * i: [make_row() for _ in range(rng.randint(1, 30))]
            for i in range(12)
        }
        # Redeliver one file in reverse row order, then partially corrected, then twice with its original content.
        original = files[first_id] = [make_row() for _ in range(20)]
        files[first_id + 87] = [
            (*row[:2], *make_row()[2:]) if i % 2 else row
            for i, row in enumerate(original)
        ]
        files |= {
            first_id + 84: original[::-1],
            first_id + 90: original,
            first_id + 93: original,
        }
        arrival_times = {
            file_id: datetime(2026, 3, 1) + timedelta(days=7 * rng.randint(0, 6))
            for file_id in files
        }
        rows = [
            (file_id, row_no, arrival_times[file_id], *row)
            for file_id, rows in files.items()
            for row_no, row in enumerate(rows, 2)
        ]
        return rng.sample(rows, len(rows))

    def make_key():
        return pick([None, "POOLED", "POOLED", *(pick(KEYS) for _ in range(4))])

    settlement_keys = dict.fromkeys(
        (pick([*KEYS, "POOLED"]), make_month()) for _ in range(70)
    )
    invoice_keys = dict.fromkeys(
        (pick(KEYS), make_month() + timedelta(hours=rng.randint(0, 640)))
        for _ in range(60)
    )
    same_month_rows = [
        ("TWICE", datetime(2026, 3, day), *make_invoice(), None) for day in (1, 2)
    ]
    cyclic_edges = {"self": "self", "l1": "l2", "l2": "l3", "l3": "l1", "a tail": "l2"}
    cyclic_rows = [
        (source, datetime(2025, 1, 1), *make_invoice()[:-1], target, None)
        for source, target in cyclic_edges.items()
    ]
    numbers = [
        None,
        float("nan"),
        float("inf"),
        0.0,
        -0.0,
        -7.0,
        7.0,
        7.5,
        1e15,
        10000100.0,
        10000101.0,
        1.2e11,
    ]
    headers = [
        None,
        "Tracking number",
        "tracking number",
        MONTH_HEADER,
        "NROGUIA",
        "FECHA",
        "Parcel",
        "Fee code",
        "",
    ]
    file_names = [
        "SETTLEMENTS.xlsx",
        "invoices_vs_settlements",
        "invoices 1",
        "surcharges",
        "notes",
    ]
    return {
        "feeds": FEEDS,
        "drop_files": _generate_landing_files(rng),
        "extract_files": [
            (
                file_id,
                pick(file_names),
                datetime(2026, 3, 1),
                pick([None, [], [None], *[rng.choices(headers, k=9)] * 6]),
            )
            for file_id in range(60)
        ],
        "settlement_rows": make_pending_rows(
            1, lambda: (make_key(), pick(MONTHS), *make_settlement())
        ),
        "invoice_rows": make_pending_rows(
            2, lambda: (make_key(), pick(DATES), *make_invoice(), make_amount())
        ),
        "surcharge_rows": make_pending_rows(
            3,
            lambda: (
                pick(numbers),
                pick([None, "", "A", "a "]),
                pick(DATES),
                make_amount(),
            ),
        ),
        "settlement_history": [(*key, *make_settlement()) for key in settlement_keys],
        "invoice_history": [
            (*key, *make_invoice(), pick(TEXTS)) for key in invoice_keys
        ]
        + same_month_rows
        + cyclic_rows,
    }


def _generate_landing_files(rng):
    pick = rng.choice
    keys = [
        None,
        "NA",
        " ",
        7,
        "7",
        "007",
        7.5,
        1.2e11,
        True,
        "é",
        "=1+1",
        *range(100, 125),
    ]
    payload_pools = {
        "Amount": [None, 1, -2.5, 1e-7, "12", "n/a", datetime(2026, 1, 1)],
        "amount": ["lower case"],
        "Expense Difference": [
            None,
            "No Difference",
            "No Difference",
            "Overcharged",
            0,
        ],
        "Remark": [None, "a\nb", "<&>", " pad "],
        "Ref. no": [1, "A-1"],
        "Tax rate": [0.19, 0],
        "Insured": [True, False, None, "yes"],
        "Year": [1999],
        "a`b": [None],
        None: ["under no header"],
        2026: [datetime(2026, 3, 4, 5, 6, 7)],
    }

    def make_sheet(**required_pools):
        pools = [
            *required_pools.items(),
            *rng.choices(list(payload_pools.items()), k=7),
        ]
        rng.shuffle(pools)
        rows = [[pick(pool) for _, pool in pools] for _ in range(rng.randint(0, 14))]
        return [[header for header, _ in pools], *rows, [], *rows[:2]]

    def make_settlements():
        return make_sheet(
            **{
                "Tracking number": keys,
                MONTH_HEADER: [*MONTHS[:28], 202603, datetime(2026, 3, 1)],
            }
        )

    def make_invoices():
        return make_sheet(
            NROGUIA=keys, FECHA=[*DATES[:30], datetime(2026, 3, 9, 8, 7, 6), 46000]
        )

    def make_surcharges():
        return make_sheet(
            **{
                "Parcel": [1, "1|", None],
                "Fee code": ["A", "|A", None],
                "Charged": DATES[20:37],
            }
        )

    files = {
        **{
            f"{prefix} settlements.xlsx": make_workbook(make_settlements())
            for prefix in ("A", "a", "100%", "%41", "#+", "_", ".")
        },
        **{
            f"{prefix} Invoices.xlsx": make_workbook(make_invoices(), [["cover"]])
            for prefix in ("[1]", "{a,b}", "*", "é", "1:2")
        },
        **{
            f"surcharges {n}.v2.xlsx": make_workbook([["cover"]], make_surcharges())
            for n in range(3)
        },
        **{
            name: make_workbook(make_settlements())
            for name in ("old/settlements.xlsx", "a=b/settlements", "settlements.XLSX")
        },
        "invoices_vs_settlements.xlsx": make_workbook(make_settlements()),
        "folder.xlsx/invoices.xlsx": make_workbook(make_invoices()),
        "settlements/notes.xlsx": make_workbook(make_settlements()),
        "notes.xlsx": make_workbook(make_settlements()),
        "b header only settlements.xlsx": make_workbook(
            [["Tracking number", MONTH_HEADER, "Unused"]]
        ),
        "c cut invoices.xlsx": make_workbook(make_invoices())[:400],
        "empty settlements.xlsx": b"",
        "malformed invoices.xlsx": package(rows_xml(make_invoices()) + "<row>"),
        "misspelt invoices.xlsx": make_workbook(
            [["NROGUIA", "Fecha"], [1, "01-03-2026"]]
        ),
        "one tab surcharges.xlsx": make_workbook(make_surcharges()),
    }
    files["copy of A settlements.xlsx"] = files["A settlements.xlsx"]
    return [
        (path, datetime(2026, rng.randint(1, 5), 1), content)
        for path, content in files.items()
    ]
