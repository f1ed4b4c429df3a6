"""Text helpers.

Feed padding is handled in two ways. The cleaning step *strips* all whitespace characters; the
load step only *trims* ASCII spaces. A *blank* value is null, empty or contains only ASCII spaces.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    lit,
    sha2,
    to_json,
    trim,
    unhex,
    when,
)

ColumnOrName = Column | str

# All Unicode whitespace (the highest is U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The source system's placeholder for a missing value.
MISSING_MARKER = "--"


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def stripped(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace; null becomes the empty string."""
    return coalesce(btrim(text, lit(WHITE_SPACE)), lit(""))


def is_missing(text: ColumnOrName) -> Column:
    """Check whether the stripped text is empty or the missing-value marker."""
    return stripped(text).isin("", MISSING_MARKER)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is blank. Never returns null, so it is safe to negate and count."""
    return coalesce(trim(text), lit("")) == ""


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII spaces; return null if the text is blank."""
    value = trim(text)
    return when(value != "", value)


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 32-byte hash of a row's string columns, treating null as the empty string.

    Grouping by the hash finds duplicates while shuffling far less data than full rows. JSON
    encoding keeps column boundaries unambiguous regardless of the values.
    """
    empty = lit("")
    values = array(*[coalesce(column, empty) for column in columns])
    return unhex(sha2(to_json(values), 256))
