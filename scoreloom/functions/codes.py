"""Mappings from source system codes to canonical values."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    trim,
    try_element_at,
    when,
)

from scoreloom.functions.literals import collection_literal
from scoreloom.functions.text import ColumnOrName, stripped

# Lowercase values that the load step parses as true (1) or false (0).
FLAG_ALIASES = {1: ("1", "true", "t", "y", "yes"), 0: ("0", "false", "f", "n", "no")}


@dataclass(frozen=True, eq=False)
class CodeList:
    """A column's canonical codes, their lowercase raw aliases and a default code."""

    spellings: Mapping[str, tuple[str, ...]]
    default: str
    padding: str = ""

    def recognise(self, text: ColumnOrName) -> Column:
        """Return the canonical code, or null for an unrecognised value."""
        value = lower(stripped(text))
        if self.padding:
            value = btrim(value, lit(self.padding))
        return _lookup_code(value, self.spellings, "string")

    def clean(self, text: ColumnOrName) -> Column:
        """Return the canonical code or the default. Most values are null and skip the lookup."""
        return coalesce(when(isnotnull(text), self.recognise(text)), lit(self.default))


# Source codes for gender, race/ethnicity checkboxes and grade level at the time of the test.
GENDER = CodeList({"M": ("m", "male"), "F": ("f", "female")}, default="")
TICK_BOX = CodeList({"1": ("y", "yes")}, default="0")
GRADE = CodeList({"11": ("6",), "12": ("7",), "13": ("8",)}, default="", padding="0")


def flag(text: ColumnOrName) -> Column:
    """Parse a boolean value as 1 or 0, or null if it is unrecognised."""
    return _lookup_code(lower(trim(text)), FLAG_ALIASES, "int")


def normalise_school_code(code: ColumnOrName) -> Column:
    """Strip a school code's leading zeros, which spreadsheets drop; return null if empty."""
    digits = regexp_replace(trim(code), r"\A0+", "")
    return when(digits != "", digits)


def _lookup_code(value: Column, aliases_by_code: Mapping, code_type: str) -> Column:
    code_by_alias = {
        alias: code for code, aliases in aliases_by_code.items() for alias in aliases
    }
    return try_element_at(
        collection_literal(code_by_alias, f"map<string, {code_type}>"), value
    )
