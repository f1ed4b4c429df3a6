"""DuckDB SQL reference implementations of the cleaning and conversion rules.

Each package has a `sql` module that defines the expected output of its jobs in SQL written for
clarity rather than scale. The tests run these queries in DuckDB and compare the results with the
job output. This module contains the shared expressions.
"""

from collections.abc import Iterable

from scoreloom.schema import FIELDS, RACE_FLAGS, RESULT_COLUMNS, FieldKind, sources

NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SPACE = r"[\t-\r\x1c-\x1f\x85\pZ]+"


def comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)


def trimmed(text: str) -> str:
    return f"nullif(trim({text}, ' '), '')"


def stripped(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^{_SPACE}|{_SPACE}$', '', 'g')"


def date_text(text: str) -> str:
    return f"if({trimmed(text)} IS NULL, NULL, left({text}, 10))"


def flag(text: str) -> str:
    return f"""CASE WHEN lower({trimmed(text)}) IN ('1', 'true', 't', 'y', 'yes') THEN 1
        WHEN lower({trimmed(text)}) IN ('0', 'false', 'f', 'n', 'no') THEN 0 END"""


def leading_real(text: str) -> str:
    number = rf"try_cast(regexp_extract({text}, '^[\t-\r ]*({NUMBER})', 1) AS DOUBLE)"
    return f"if({trimmed(text)} IS NULL, NULL, coalesce({number}, 0))"


def valid_total(text: str) -> str:
    return f"""if(regexp_full_match({text}, ' *[0-9]{{3,4}} *')
        AND try_cast({text} AS INT) BETWEEN 400 AND 1600, try_cast({text} AS INT), NULL)"""


def parse_iso_date(text: str) -> str:
    is_iso_format = (
        rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"if({is_iso_format}, try_cast({text} AS DATE), NULL)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for an exact integer ratio, rounded half away from zero to two decimals."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    return f"(sign({dividend}) * ((200 * abs({dividend}) + {divisor}) // (2 * {divisor})))::DOUBLE / 100"


_CONVERSIONS = {
    FieldKind.TEXT: trimmed,
    FieldKind.SCHOOL: lambda text: f"coalesce({trimmed(text)}, 'Unknown')",
    FieldKind.DATE: date_text,
    FieldKind.FLAG: flag,
    FieldKind.INTEGER: lambda text: f"try_cast(trunc({leading_real(text)}) AS INT)",
    FieldKind.REAL: leading_real,
}


def typed_feed_query(feed: str, *extra_columns: str) -> str:
    """Select all model columns from a cleaned feed, plus `row_id`, `has_result` and `school_name`."""
    columns = [
        f"{_CONVERSIONS[f.kind](f'feed.{f.source}')} AS {f.name}"
        for f in FIELDS.values()
    ]
    return f"""SELECT {comma_join(["row_id", *extra_columns, *columns])}, {trimmed("ai_name")} AS school_name,
        coalesce({comma_join(map(trimmed, RESULT_COLUMNS))}) IS NOT NULL AS has_result
        FROM {feed} feed"""


# Each date format's regex, followed by the 1-based positions of its year, month and day.
_DAY = r"(\d\d?| \d)"
DATE_FORMATS = {
    "m/d/Y": (rf"\d\d?/{_DAY}/\d\d\d\d", 3, 1, 2),
    "m/d/y": (rf"\d\d?/{_DAY}/\d\d", 3, 1, 2),
    "m-d-Y": (rf"\d\d?-{_DAY}-\d\d\d\d", 3, 1, 2),
    "m-d-y": (rf"\d\d?-{_DAY}-\d\d", 3, 1, 2),
    "Y-m-d": (rf"\d\d\d\d-\d\d?-{_DAY}", 1, 2, 3),
    "Y-m": (r"\d\d\d\d-\d\d?", 1, 2, None),
}


def parse_date_format(text: str, date_format: str) -> str:
    """Build SQL that parses stripped text in the given date format, yielding null if invalid."""
    pattern, *positions = DATE_FORMATS[date_format]
    year, month, day = (
        (
            rf"try_cast(regexp_extract_all({text}, '\d+')[{position}] AS INT)"
            if position
            else "1"
        )
        for position in positions
    )
    if date_format.endswith("y"):
        year = f"{year} + if({year} >= 69, 1900, 2000)"
    date = f"try(make_date(nullif({year}, 0), {month}, {day}))"
    return f"if(regexp_full_match({text}, '{pattern}'), {date}, NULL)"


def _clean_date(text: str, length: int) -> str:
    parsed = comma_join(
        parse_date_format(text, date_format) for date_format in DATE_FORMATS
    )
    return rf"""CASE WHEN {text} = '--' THEN ''
        WHEN regexp_full_match({text}, '\d\d\d\d-\d\d(-\d\d)?') THEN left({text}, {length})
        ELSE coalesce(left(coalesce({parsed})::VARCHAR, {length}), {text}) END"""


_CLEANING_EXPRESSIONS = {
    "birth_date": _clean_date("birth_date", 10),
    "latest_sat_date": _clean_date("latest_sat_date", 10),
    "grad_date": _clean_date("grad_date", 7),
    "gender": """CASE WHEN lower(gender) IN ('m', 'male') THEN 'M'
        WHEN lower(gender) IN ('f', 'female') THEN 'F' ELSE '' END""",
    "latest_sat_grade": """CASE trim(latest_sat_grade, '0')
        WHEN '6' THEN '11' WHEN '7' THEN '12' WHEN '8' THEN '13' ELSE '' END""",
    **{
        column: f"if(lower({column}) IN ('y', 'yes'), '1', '0')"
        for column in sources(RACE_FLAGS)
    },
}

CLEANED_FEED = f"""(
    SELECT * REPLACE ({comma_join(f"{rule} AS {column}" for column, rule in _CLEANING_EXPRESSIONS.items())})
    FROM (SELECT * REPLACE ({comma_join(f"{stripped(c)} AS {c}" for c in _CLEANING_EXPRESSIONS)}) FROM feed_raw))"""

# The student id, test date and total score of each raw row; missing or invalid values are null.
DELIVERED_RESULTS = f"""(
    SELECT row_id, file_date, latest_sat_revised, {trimmed("cb_id")} AS cb_id,
        {parse_iso_date("latest_sat_date")} AS test_date, {valid_total("latest_sat_total")} AS total
    FROM {CLEANED_FEED})"""
