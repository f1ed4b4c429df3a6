"""Audits of archived feed files, run before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    when,
)

from scoreloom.operators.joins import lookup_join
from scoreloom.schema import FEED_COLUMNS
from scoreloom.sources.delimited import count_cells
from scoreloom.sources.tables import read_table

_LINE_CATEGORIES = ("empty", "broken", "long", "short", "whole")


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per file, checking its header against the schema and lines against the header."""
    files = files.withColumn("names", _header_names())
    counts = _line_counts(lines, files)
    expected = split(lit(",".join(FEED_COLUMNS)), ",")
    # array_intersect keeps the order of its first argument.
    reordered = array_intersect("names", expected) != array_intersect(expected, "names")
    arrived_late = exists(
        "nights",
        lambda other: (other.file_date > col("file_date"))
        & (other.first < col("received_at")),
    )
    return (
        files.join(counts, "file_id", "left")
        .withColumn("nights", _first_arrival_per_night(files))
        .select(
            "file_id",
            sort_array(array_except(expected, "names")).alias("missing_columns"),
            sort_array(array_except("names", expected)).alias("extra_columns"),
            reordered.alias("reordered"),
            *[coalesce(column, lit(0)).alias(column) for column in counts.columns[1:]],
            arrived_late.alias("arrived_late"),
        )
    )


def _header_names() -> Column:
    separator = concat(lit(r"\Q"), "cell_separator", lit(r"\E"))
    return coalesce(
        split(lower("header_line"), separator), array().cast("array<string>")
    )


def _line_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    layouts = files.select("file_id", "cell_separator", size("names").alias("width"))
    text = col("line_text")
    cell_count_diff = col("surplus")
    line_category = (
        when(text == "", "empty")
        .when(cell_count_diff.isNull(), "broken")
        .when(cell_count_diff > 0, "long")
        .when(cell_count_diff < 0, "short")
        .otherwise("whole")
    )
    return (
        lookup_join(lines, layouts, ["file_id"], "inner")
        .withColumn("surplus", count_cells(text, col("cell_separator")) - col("width"))
        .withColumn("shape", line_category)
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            *[
                count_if(col("shape") == category).alias(f"{category}_lines")
                for category in _LINE_CATEGORIES
            ],
        )
    )


def _first_arrival_per_night(files: DataFrame) -> Column:
    """Return a scalar subquery with an array of the earliest arrival time per file date.

    All files share one array, whose size is bounded by the number of distinct dates.
    """
    first_arrivals = files.groupBy("file_date").agg(F.min("received_at").alias("first"))
    return first_arrivals.agg(collect_list(struct("file_date", "first"))).scalar()


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift, line counts by category and late arrival for each file."""
    files, lines = (
        read_table(spark, data_dir, name) for name in ("feed_files", "feed_lines")
    )
    return audit_files(files, lines)
