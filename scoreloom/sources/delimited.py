"""Parse and serialize delimited lines.

Spark's CSV reader silently repairs malformed quoting and drops extra cells, and it requires one
schema for all files. The feed has schema drift and its malformed lines must be reported, so lines
are read as text and parsed with the expressions in this module.

A cell that starts with a double quote ends at the next unescaped quote, which must be followed by
the separator or the end of the line. Quotes inside such a cell are escaped by doubling. Quotes
anywhere else are literal text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

TAB, COMMA = "\t", ","

# Configure Spark's CSV writer to use the same quoting rules and preserve surrounding whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def split_header(line: Column, separator: Column) -> Column:
    """Split a header into column names, treating quotes as literal if the quoting is malformed."""
    raw_names = _branch_on_separator(separator, lambda sep: split(line, sep))
    return coalesce(split_cells(line, separator), raw_names)


def count_cells(line: Column, separator: Column) -> Column:
    """Return the number of cells in a line, or null if its quoting is malformed."""
    return array_size(
        _branch_on_separator(separator, lambda sep: _split_quoted_cells(line, sep))
    )


def split_cells(line: Column, separator: Column) -> Column:
    """Split a line into unquoted cells, or return null if its quoting is malformed."""
    cells = _branch_on_separator(separator, lambda sep: _split_quoted_cells(line, sep))
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(cells)


def join_cells(cells: Column, separator: Column) -> Column:
    """Join cells into a line with minimal quoting that round-trips through `split_cells`."""

    def quote(cell: Column) -> Column:
        is_single_empty_cell = (cell == "") & (size(cells) == 1)
        has_special_chars = (
            cell.contains(separator) | cell.contains('"') | cell.contains("\r")
        )
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(has_special_chars | is_single_empty_cell, quoted).otherwise(cell)

    return _branch_on_separator(
        separator, lambda sep: array_join(transform(cells, quote), sep)
    )


def _branch_on_separator(
    separator: Column, build_expr: Callable[[str], Column]
) -> Column:
    """Build one branch per separator, so that each regex is a constant compiled once."""
    return when(separator == TAB, build_expr(TAB)).when(
        separator == COMMA, build_expr(COMMA)
    )


def _split_quoted_cells(line: Column, sep: str) -> Column:
    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    cell_pattern = f'(?:"(?:[^"]++|"")*+"|(?!")[^{sep}]*+)'
    is_well_formed = line.rlike(rf"\A{cell_pattern}(?:{sep}{cell_pattern})*+\z")
    cells = regexp_extract_all(concat(line, lit(sep)), lit(f"({cell_pattern}){sep}"))
    return when(~line.contains('"'), split(line, sep)).when(is_well_formed, cells)


def _unquote(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
