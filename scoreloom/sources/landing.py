"""Read and write raw feed files in landing folders.

Each entry in a landing folder is one *delivery*: a UTF-8 text file, or a folder of such files that
share a header and are read in name order. Deliveries with a `.csv` extension are comma-separated;
all others are tab-separated. The file date is parsed from the name, falling back to the
modification date.

Only the folder listing is processed on the driver. All files are read in a single scan, and their
headers, line numbers and digests are kept in DataFrames.
"""

import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, date, datetime
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    bool_and,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    lpad,
    min_by,
    monotonically_increasing_id,
    replace,
    sequence,
    size,
    split,
    url_decode,
    when,
    xxhash64,
)

from scoreloom.operators.joins import lookup_join
from scoreloom.sources.delimited import COMMA, TAB, split_cells, split_header
from scoreloom.sources.filesystem import FileEntry, Folder, escape_glob
from scoreloom.sources.tables import create_local_table
from scoreloom.sources.workspace import Workspace

LINES_PER_PART = 250_000

_SPLIT = ["entry", "part", "split_start"]
_LISTING_SCHEMA = (
    "file_date date, delivery string, entry string, separator string, stamp bigint"
)


class Delivery(NamedTuple):
    """One entry of a landing folder. Deliveries sort in the order in which they are loaded."""

    file_date: date
    name: str
    entry: str
    separator: str
    # File metadata hash that changes on any write; computed by `get_stamped_deliveries`.
    stamp: int | None = None


@dataclass(frozen=True)
class Parser:
    """Callbacks for parsing lines into rows.

    `layout` maps a header's column names to an array, or to null to reject the header. `parse`
    receives lines with that `layout` and their `cells` (null for invalid lines). It replaces
    those two columns with the output columns and adds a `looks_cleaned` flag.
    """

    layout: Callable[[Column], Column]
    parse: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LandedDeliveries:
    """Delivery metadata and parsed data lines read from a landing folder.

    `deliveries` contains `header_line` (null if missing or inconsistent across files), `accepted`
    (whether the header is valid), `line_count`, `usable_lines`, `rejected_lines`,
    `already_cleaned` (whether all usable lines look cleaned) and a content `digest`.

    `lines` contains the parsed columns plus `delivery`, `file_date`, `separator`, `line_number`
    (1-based within the delivery) and a unique `row_id` that increases with the line number.
    Invalid lines also have a `fault` code and their raw `text`.
    """

    deliveries: DataFrame
    lines: DataFrame

    @property
    def usable(self) -> DataFrame:
        return self.lines.filter(isnull("fault"))

    @property
    def rejected(self) -> DataFrame:
        """Non-empty invalid lines to quarantine, with their source and rejection reason."""
        return self.lines.filter(col("fault") != "empty").select(
            "delivery", "file_date", "line_number", col("fault").alias("reason"), "text"
        )


def list_deliveries(spark: SparkSession, landing: str) -> list[Delivery]:
    """List a folder's deliveries sorted by file date and name, regardless of arrival order."""
    folder = Folder(spark, landing)
    if not folder.exists() or folder.is_plain_file():
        raise FileNotFoundError(f"no landing folder at {landing}")
    return sorted(map(_parse_delivery, folder.entries()))


def _parse_delivery(entry: FileEntry) -> Delivery:
    name = entry.name
    if name.startswith("delivery="):
        name = unquote(name.removeprefix("delivery="))
    file_date = (
        _extract_date(name)
        or datetime.fromtimestamp(entry.modified_ms / 1000, UTC).date()
    )
    separator = COMMA if ".csv" in PurePosixPath(name.lower()).suffixes else TAB
    return Delivery(file_date, name, entry.name, separator)


def _extract_date(name: str) -> date | None:
    for date_parts in re.findall(r"([0-9]{4})-?([0-9]{2})-?([0-9]{2})", name):
        with suppress(ValueError):
            return date(*map(int, date_parts))
    return None


def get_stamped_deliveries(
    spark: SparkSession, landing: str, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Return the deliveries as a DataFrame with `stamp` populated.

    The stamp is a hash of file names, sizes and modification times. No files are opened.
    """
    files = spark.read.load(
        escape_glob(str(landing)), "binaryFile", recursiveFileLookup=True
    )
    stamps = files.groupBy(_entry_name(spark, landing)).agg(
        bit_xor(xxhash64("_metadata.file_name", "length", "modificationTime")).alias(
            "stamp"
        )
    )
    listing = create_local_table(spark, deliveries, _LISTING_SCHEMA)
    return listing.drop("stamp").join(stamps, "entry", "left").select(listing.columns)


def _entry_name(spark: SparkSession, landing: str) -> Column:
    """In a scan of the landing folder, the name of the entry that a row's file belongs to."""
    depth = len(re.split("/+", Folder(spark, landing).path.rstrip("/")))
    encoded_name = split("_metadata.file_path", "/+")[depth]
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("entry")


def read_deliveries(
    workspace: Workspace, landing: str, deliveries: Sequence[Delivery], parser: Parser
) -> LandedDeliveries:
    """Read some deliveries of a landing folder in parallel splits, each by its own header.

    A task knows only the order of lines within its split, so the lines are saved once with that
    order, which also fixes it against retries. One summary row per split then gives them their
    header and their numbers, without sorting them.
    """
    raw_lines = workspace.save(_scan_deliveries(workspace.spark, landing, deliveries))
    is_first_split = col("split_start") == 0
    splits = workspace.save(
        raw_lines.groupBy(*_SPLIT).agg(
            min_by(when(is_first_split, col("text")), "sequence").alias("header_line"),
            (F.min("sequence") + is_first_split.cast("int")).alias("first_data"),
            (count("*") - is_first_split.cast("int")).alias("lines"),
        )
    )
    headers = _resolve_headers(
        create_local_table(workspace.spark, deliveries, _LISTING_SCHEMA), splits, parser
    )
    lines = workspace.save(
        parser.parse(_with_cells(_number_lines(raw_lines, splits, headers)))
    )

    is_usable = isnull("fault")
    line_stats = lines.groupBy("delivery").agg(
        count("*").alias("line_count"),
        count_if(is_usable).alias("usable_lines"),
        count_if(col("fault") != "empty").alias("rejected_lines"),
        bool_and(when(is_usable, col("looks_cleaned"))).alias("already_cleaned"),
        bit_xor("digest").alias("digest"),
    )
    delivery_metadata = (
        headers.join(line_stats, "delivery", "left")
        .fillna(
            {
                "line_count": 0,
                "usable_lines": 0,
                "rejected_lines": 0,
                "already_cleaned": False,
            }
        )
        .withColumn("accepted", isnotnull("layout"))
        .withColumn("digest", xxhash64("header_line", "digest"))
        .drop("entry", "width", "layout")
    )
    return LandedDeliveries(
        workspace.save(delivery_metadata), lines.drop("digest", "looks_cleaned")
    )


def _scan_deliveries(
    spark: SparkSession, landing: str, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Scan the deliveries as text, filtering on file paths so other files are never opened."""
    entry = _entry_name(spark, landing)
    return (
        spark.read.text(
            escape_glob(str(landing)), lineSep="\n", recursiveFileLookup=True
        )
        .filter(entry.isin([delivery.entry for delivery in deliveries]))
        .select(
            entry,
            col("_metadata.file_path").alias("part"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("sequence"),
            expr(r"trim(TRAILING '\r' FROM value)").alias("text"),
        )
    )


def _resolve_headers(
    listing: DataFrame, splits: DataFrame, parser: Parser
) -> DataFrame:
    min_header = F.min("header_line")
    common_header = when(
        (min_header == F.max("header_line")) & is_valid_utf8(min_header), min_header
    )
    header = col("header")
    return (
        listing.join(
            splits.groupBy("entry").agg(common_header.alias("header_line")),
            "entry",
            "left",
        )
        .withColumn("header", split_header(col("header_line"), col("separator")))
        .withColumn("layout", when(header.isNotNull(), parser.layout(header)))
        .withColumn("width", array_size(header))
        .drop("header")
    )


def _number_lines(
    raw_lines: DataFrame, splits: DataFrame, headers: DataFrame
) -> DataFrame:
    """Drop headers and number the data lines. The windows only process one narrow row per split."""

    def count_preceding_lines(window) -> Column:
        return F.sum("lines").over(window.orderBy(*_SPLIT)) - col("lines")

    split_offsets = splits.select(
        *_SPLIT,
        "first_data",
        count_preceding_lines(Window.partitionBy("entry")).alias("lines_before"),
        count_preceding_lines(Window.partitionBy()).alias("rows_before"),
    ).join(headers.drop("header_line", "stamp"), "entry")
    position_in_split = col("sequence") - col("first_data") + 1
    return (
        lookup_join(raw_lines, split_offsets, _SPLIT, "inner", nulls_match=True)
        .filter(position_in_split > 0)
        .withColumn("line_number", col("lines_before") + position_in_split)
        .withColumn("row_id", col("rows_before") + position_in_split)
        .drop(*_SPLIT, "sequence", "first_data", "lines_before", "rows_before")
    )


def _with_cells(lines: DataFrame) -> DataFrame:
    text = col("text")
    # Missing cells are not an error; they are treated as empty.
    fault = (
        when(text == "", "empty")
        .when(isnull("layout"), "bad_header")
        .when(~is_valid_utf8(text), "bad_encoding")
        .when(isnull("cells"), "broken_quoting")
        .when(size("cells") > col("width"), "surplus_cells")
    )
    parsed_lines = lines.withColumn("cells", split_cells(text, col("separator")))
    output_columns = {
        "digest": xxhash64("line_number", text),
        "text": when(isnotnull("fault"), text),
        "cells": when(isnull("fault"), col("cells")),
    }
    return (
        parsed_lines.withColumn("fault", fault)
        .withColumns(output_columns)
        .drop("width")
    )


def write_deliveries(deliveries: DataFrame, lines: DataFrame, landing: str) -> None:
    """Write deliveries to a new landing folder, in parts, so that no task has a whole one.

    `deliveries` has delivery, header_line and line_count. `lines` has delivery, text and a
    line_number from 1 to that count; those of other deliveries are left out.
    """

    def get_part_id(line_number: Column) -> Column:
        return lpad(floor(line_number / LINES_PER_PART).cast("string"), 9, "0").alias(
            "part"
        )

    part_starts = explode(sequence(lit(0), "line_count", lit(LINES_PER_PART)))
    headers = deliveries.withColumn("start", part_starts).select(
        "delivery", get_part_id(col("start")), lit(0), "header_line"
    )
    (
        lookup_join(lines, deliveries.select("delivery"), ["delivery"], "semi")
        .select("delivery", get_part_id(col("line_number")), "line_number", "text")
        .union(headers)
        .repartition("delivery", "part")
        .sortWithinPartitions("delivery", "part", "line_number")
        .drop("line_number")
        .write.partitionBy("delivery", "part")
        .text(landing)
    )
