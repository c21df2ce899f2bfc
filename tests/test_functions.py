"""Tests for date parsing, string conversion and key normalization."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crosstally.functions.dates import DAY_FIRST, YEAR_MONTH, parse_date
from crosstally.functions.text import WHITE_SPACE, as_text, normalize_key
from tests.support import plain_ingest
from tests.support.tables import make_df, to_tuples


def evaluate(spark, data_type, values, build_expr):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        result
        for (result,) in to_tuples(
            df.select(build_expr(F.col("value"), df.schema[0].dataType))
        )
    ]


def parse_dates(spark, values, date_format, data_type="string"):
    return evaluate(
        spark,
        data_type,
        values,
        lambda column, dtype: parse_date(column, dtype, date_format),
    )


@pytest.mark.parametrize(
    ("form", "expected", "texts"),
    [
        (
            YEAR_MONTH,
            datetime(2023, 5, 1),
            ["202305", *(f"{space}202305{space}" for space in WHITE_SPACE)],
        ),
        (
            YEAR_MONTH,
            None,
            [
                None,
                "",
                "202313",
                "202300",
                "000005",
                "20235",
                "20230515",
                "2023-05",
                "202305.0",
            ],
        ),
        (
            DAY_FIRST,
            datetime(2026, 4, 2),
            ["02-04-2026", "2/4/2026", "2.04/2026", "2026-04-02", "2-4-2026 0:00"],
        ),
        (
            DAY_FIRST,
            datetime(2025, 9, 7, 0, 30, 5),
            ["7-9-2025 0:30:05", "2025-09-07 00:30:05"],
        ),
        (
            DAY_FIRST,
            None,
            [
                "31-02-2026",
                "03-15-2026",
                "15-03-26",
                "2026-4-2",
                "2026-04-02T10:00",
                "1-1-2026\nx",
            ],
        ),
        (None, datetime(2026, 3, 4), ["2026-03-04", "03/04/2026"]),
        ("no such form", datetime(2026, 3, 15), ["3/15/2026", "15/3/2026"]),
        (
            None,
            None,
            [
                "13/13/2026",
                "46095",
                "today",
                "epoch",
                "3/4/2026 24:00",
                "3/4/2026  1:00",
            ],
        ),
    ],
)
def test_parses_date_strings(spark, form, expected, texts):
    assert parse_dates(spark, texts, form) == [expected] * len(texts)


@pytest.mark.parametrize("form", [YEAR_MONTH, DAY_FIRST, None])
def test_fuzzed_dates_match_python_reference_parser(spark, form):
    rng = random.Random(1)

    def make_fuzzed_date():
        chars = list(
            rng.choice(
                [
                    "202602",
                    "29-02-2024",
                    "1/12/2026 9:05",
                    "2026-10-31 23:59:59",
                    "0001-01-01",
                ]
            )
        )
        for _ in range(rng.randint(0, 2)):
            i = rng.randint(0, len(chars))
            chars[i : i + rng.randint(0, 1)] = rng.choice(
                ["", *"0123456789-/.: \n\xa0٣"]
            )
        return "".join(chars)

    texts = [make_fuzzed_date() for _ in range(3000)]
    assert parse_dates(spark, texts, form) == [
        plain_ingest.parse_date(text, form) for text in texts
    ]


@pytest.mark.parametrize(
    ("data_type", "value"),
    [
        ("int", 202305),
        ("double", 202305.0),
        ("date", date(2023, 5, 1)),
        ("timestamp_ntz", datetime(2023, 5, 1)),
    ],
)
def test_year_month_accepts_numeric_and_date_types(spark, data_type, value):
    assert parse_dates(spark, [value], YEAR_MONTH, data_type) == [datetime(2023, 5, 1)]


def test_as_text_formats_numbers_without_exponent_or_redundant_decimals(spark):
    expected = {
        12345678901.0: "12345678901",
        -0.0: "0",
        1e20: "1" + "0" * 20,
        600894032141.5: "600894032141.5",
    }
    expected |= {
        1e-7: "0.0000001",
        float("nan"): None,
        None: None,
        float("inf"): "Infinity",
    }
    assert evaluate(spark, "double", expected, as_text) == list(expected.values())


def test_normalize_key_strips_spreadsheet_artifacts(spark):
    expected = {
        "0012.0": "12",
        "12.0.0": "120",
        "12.0\n": "120",
        " qx-01\xa0": "QX01",
        "0-0": "",
        "ßé7": "7",
    }
    assert evaluate(
        spark, "string", expected, lambda key, _: normalize_key(key)
    ) == list(expected.values())
