"""Table-driven tests for the column cleaning and parsing functions."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from scoreloom.functions.codes import GENDER, GRADE, TICK_BOX, flag
from scoreloom.functions.dates import clean_date, clean_month, date_text, real_date
from scoreloom.functions.numbers import (
    leading_code,
    leading_int,
    leading_real,
    safe_divide,
    strict_real,
    valid_total,
)
from scoreloom.functions.text import fingerprint, stripped, trimmed
from scoreloom.sources.tables import create_local_table

MISSING = (None, "", "  ", "--", " --\t")
UNREPAIRABLE = (
    *(
        "2022-13",
        "2/30/2021",
        "2/29/2021",
        "9/31/2021",
        "1900-2-29",
        "1 /5/2021",
        "1-5/2021",
    ),
    *(
        "5/2022",
        "unknown",
        "13/01/2021",
        "0/5/2021",
        "1/0/2021",
        "2021-0",
        "12/31/20211",
    ),
    *("01/05/2021 x", "1/ 15/2021", "1/1/0000"),
)

CASES = {
    trimmed: {None: None, "  ": None, " a b ": "a b", "\ta\xa0": "\ta\xa0"},
    stripped: {None: "", "\x1c\u2003 a\tb\xa0\n": "a\tb", "\u200ba": "\u200ba"},
    clean_date: {
        **dict.fromkeys(MISSING, ""),
        **{
            text: text
            for text in (*UNREPAIRABLE, "2021-02-30", "2022-99-99", "2022-05")
        },
        **dict.fromkeys(
            [" 2004-09-08 ", "9/8/2004", "09/08/04", "\t9/8/2004\n"], "2004-09-08"
        ),
        **dict.fromkeys(
            ["2021-1-5", "2021-1- 5", "1/ 5/2021", "1- 5-21"], "2021-01-05"
        ),
        **dict.fromkeys(["2000-2-29", "2/29/00"], "2000-02-29"),
        **dict.fromkeys(["12-05-2021", "12-5-21"], "2021-12-05"),
        "2021-5": "2021-05-01",
        "1/5/69": "1969-01-05",
        "1/5/68": "2068-01-05",
    },
    clean_month: {
        **dict.fromkeys(MISSING, ""),
        **{text: text for text in (*UNREPAIRABLE, "2022-05")},
        "2022-99-99": "2022-99",
        "2021-02-30": "2021-02",
        "2021-5": "2021-05",
        "6/12/23": "2023-06",
    },
    GENDER.clean: {
        "Male": "M",
        "m": "M",
        " f ": "F",
        "FEMALE": "F",
        "X": "",
        None: "",
        "--": "",
    },
    TICK_BOX.clean: {
        "Y": "1",
        " YES ": "1",
        "N": "0",
        "1": "0",
        "true": "0",
        None: "0",
    },
    GRADE.clean: {
        **dict.fromkeys(["6", "06", "60", "600"], "11"),
        **dict.fromkeys([*MISSING, "NA", "10", "11", "12", "6.0", "0", "106", "²"], ""),
        "7": "12",
        " 8 ": "13",
    },
    flag: {
        "1": 1,
        "TRUE": 1,
        " t ": 1,
        "no": 0,
        "F": 0,
        "2": None,
        "y\t": None,
        None: None,
    },
    date_text: {
        None: None,
        " ": None,
        "2021-12-05T00": "2021-12-05",
        " 2021-12-05": " 2021-12-0",
    },
    real_date: {
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            ["2021-02-29", "2021-2-1", " 2021-02-01", "0000-01-01", "2021-02-01\n"]
        ),
    },
    leading_real: {
        "29.9": 29.9,
        ".5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "1e+": 1.0,
        " ": None,
    },
    leading_int: {
        **dict.fromkeys(
            ["abc", "--", "- 5", "NaN", "Infinity", "0x10", "\xa012", "\t"], 0
        ),
        **dict.fromkeys(["12abc", "12d", " 12 ", "\n12", "+12"], 12),
        **dict.fromkeys([None, " ", "2147483648", "99999999999", "1e999"]),
        "-29.9": -29,
        "1,240": 1,
        "1e3": 1000,
        "-2147483648": -(2**31),
    },
    leading_code: {
        None: 0,
        "x": 0,
        "9.7": 9,
        " 09": 9,
        "1e3": 1,
        "-4": -4,
        "9" * 30: None,
    },
    strict_real: {
        **dict.fromkeys(["NaN", "--", "1,240", "12d", "\t5", "-2147483648", ""]),
        " +5 ": 5.0,
        "1e3": 1000.0,
    },
    valid_total: {
        " 400 ": 400,
        "0400": 400,
        "1600": 1600,
        "1610": None,
        "1200.0": None,
    },
}


def apply_to_texts(spark, function, texts) -> dict:
    df = create_local_table(spark, [(text,) for text in texts], "text string")
    return dict(df.repartition(2).select("text", function("text")).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    assert apply_to_texts(spark, function, CASES[function]) == CASES[function]


def test_clean_date_converts_each_format_to_iso(spark):
    days = [date(1969, 1, 1) + timedelta(days=37 * step) for step in range(980)]
    date_formats = (
        "{0.month}/{0.day}/{0:%Y}",
        "{0:%m-%d-%y}",
        "{0:%Y}-{0.month}-{0.day:2}",
    )
    expected = {
        fmt.format(day): day.isoformat() for day in days for fmt in date_formats
    }
    assert apply_to_texts(spark, clean_date, expected) == expected


def test_fingerprint_preserves_column_boundaries_and_treats_null_as_empty(spark):
    rows = [
        ("a", "bc"),
        ("ab", "c"),
        ('a","', "c"),
        ("a", '","c'),
        ("", "x"),
        (None, "x"),
    ]
    digests_df = create_local_table(spark, rows, "a string, b string").select(
        fingerprint("ab")
    )
    assert digests_df.distinct().count() == len(rows) - 1


def test_ratio_rounds_half_away_from_zero(spark):
    rows = [
        (total, count)
        for count in (40, 200, 600)
        for total in range(-900_001, 900_000, 1237)
    ]
    df = create_local_table(spark, rows, "total bigint, n bigint")
    for total, count, actual in df.select(
        "*", F.round(safe_divide("total", "n"), 2)
    ).collect():
        assert actual == float(
            (Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
