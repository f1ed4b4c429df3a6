"""Feed row transformations in two passes: text cleaning, then conversion to model types."""

from collections.abc import Callable
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat_ws, inline, lit, struct

from scoreloom.functions.codes import GENDER, GRADE, TICK_BOX, flag
from scoreloom.functions.dates import clean_date, clean_month, date_text, parse_date
from scoreloom.functions.numbers import leading_int, leading_real, valid_total
from scoreloom.functions.text import ColumnOrName, is_blank, stripped, trimmed
from scoreloom.schema import (
    FIELDS,
    RACE_FLAGS,
    RESULT_COLUMNS,
    UNKNOWN,
    FieldKind,
    sources,
)

CODE_LISTS = {
    "gender": GENDER,
    "latest_sat_grade": GRADE,
    **dict.fromkeys(sources(RACE_FLAGS), TICK_BOX),
}
DATE_CLEANERS = {
    "birth_date": clean_date,
    "latest_sat_date": clean_date,
    "grad_date": clean_month,
}
CLEANERS: dict[str, Callable[[ColumnOrName], Column]] = {
    **DATE_CLEANERS,
    **{column: codes.clean for column, codes in CODE_LISTS.items()},
}

# Feed columns required to load a file.
LOADED_COLUMNS = tuple(field.source for field in FIELDS.values())

_CONVERTERS = {
    FieldKind.TEXT: trimmed,
    FieldKind.SCHOOL: lambda text: coalesce(trimmed(text), lit(UNKNOWN)),
    FieldKind.DATE: date_text,
    FieldKind.FLAG: flag,
    FieldKind.INTEGER: leading_int,
    FieldKind.REAL: leading_real,
}


def clean_feed(raw_df: DataFrame) -> DataFrame:
    """Normalise dates, gender, grade and race/ethnicity checkboxes; other columns pass through.

    This is not idempotent, so apply it exactly once. Cleaned checkbox and grade values are not
    valid raw codes, and a second pass would reset them to their defaults.
    """
    columns = [column for column in raw_df.columns if column.lower() in CLEANERS]
    return raw_df.withColumns(
        {column: _clean_column(column.lower()) for column in columns}
    )


@cache
def _clean_column(column: str) -> Column:
    return CLEANERS[column](column)


def is_clean_box(box: ColumnOrName) -> Column:
    return stripped(box).isin("0", "1")


def looks_cleaned() -> Column:
    """Check whether all race/ethnicity checkboxes in a row are already normalised to 0 or 1."""
    return reduce(and_, map(is_clean_box, sources(RACE_FLAGS)))


def to_stored_columns(*names: str) -> list[Column]:
    """Return expressions that convert cleaned feed values to the named model columns."""
    return [_convert_field(name) for name in names]


@cache
def _convert_field(name: str) -> Column:
    field = FIELDS[name]
    return _CONVERTERS[field.kind](field.source).alias(name)


def has_result() -> Column:
    """Check whether a cleaned feed row contains a test result as well as student data."""
    return ~is_blank(concat_ws("", *RESULT_COLUMNS))


def select_valid_results(raw_df: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Parse `cb_id`, `test_date` and `total_score`, keeping rows where all three are valid."""
    result_exprs = {
        "cb_id": trimmed("cb_id"),
        "test_date": parse_date("latest_sat_date"),
        "total_score": valid_total("latest_sat_total"),
    }
    # Block predicate pushdown: with a plain select, Spark would parse every date twice.
    parsed = inline(
        array(struct(*[expr.alias(name) for name, expr in result_exprs.items()]))
    )
    return raw_df.select(*extra_columns, parsed).dropna(subset=list(result_exprs))
