"""Parsing and normalisation of the date formats used in the source feed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    substring,
    trim,
    when,
)

from scoreloom.functions.text import MISSING_MARKER, ColumnOrName, as_column, stripped

ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_MONTH = r"\A[0-9]{4}-[0-9]{2}\z"

_YEAR = r"(?!0000)(?<y>[0-9]{4})"
_MONTH = r"(?<m>[0-9]{1,2})"
_DAY = r"(?: (?![0-9]{2}))?(?<d>[0-9]{1,2})"
_MONTH_AND_DAY = rf"{_MONTH}(?<mark>[/-]){_DAY}\k<mark>"

# Supported formats as (pattern, year-month-day replacement) pairs. A one-digit day may be padded
# with a space, and two-digit years from 69 on map to the 1900s. YYYY-MM is excluded because it
# is a valid month and is not expanded to a full date.
_DATE_FORMATS = (
    (rf"\A{_YEAR}-{_MONTH}-{_DAY}\z", "${y}-${m}-${d}"),
    (rf"\A{_MONTH_AND_DAY}{_YEAR}\z", "${y}-${m}-${d}"),
    (rf"\A{_MONTH_AND_DAY}(?<y>69|[7-9][0-9])\z", "19${y}-${m}-${d}"),
    (rf"\A{_MONTH_AND_DAY}(?<y>[0-9]{{2}})\z", "20${y}-${m}-${d}"),
    (rf"\A{_YEAR}-(?<m>[0-9])\z", "${y}-${m}-1"),
)


def parse_date(text: ColumnOrName) -> Column:
    """Parse raw text as a date in any supported format, or return null."""
    value = stripped(text)
    candidates = [
        when(value.rlike(pattern), regexp_replace(value, pattern, replacement))
        for pattern, replacement in _DATE_FORMATS
    ]
    return coalesce(*candidates).try_cast("date")


def clean_date(text: ColumnOrName) -> Column:
    """Normalise a date to YYYY-MM-DD; return '' if missing or the stripped text if unparseable."""
    normalised = parse_date(text).cast("string")
    return coalesce(_keep_if_matches(text, ISO_DATE), normalised, _fallback_text(text))


def clean_month(text: ColumnOrName) -> Column:
    """Like `clean_date`, but return YYYY-MM. ISO dates are truncated without validation."""
    value = stripped(text)
    date = when(value.rlike(ISO_DATE), value).otherwise(parse_date(text).cast("string"))
    return coalesce(
        _keep_if_matches(text, ISO_MONTH), substring(date, 1, 7), _fallback_text(text)
    )


def _keep_if_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return matching text unparsed, even if it is not a valid date; otherwise return null."""
    text = as_column(text)
    return when(text.rlike(pattern), text)


def _fallback_text(text: ColumnOrName) -> Column:
    value = stripped(text)
    return when(value == MISSING_MARKER, "").otherwise(value)


def date_text(text: ColumnOrName) -> Column:
    """Truncate an untrimmed date to the ten characters the model stores, dropping any time."""
    return when(trim(text) != "", substring(text, 1, 10))


def real_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date in the years 1 to 9999, or return null."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE) & ~text.startswith("0000"), text.try_cast("date"))


def parse_iso_month(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM value as the first day of that month, or return null."""
    return real_date(concat(text, lit("-01")))
