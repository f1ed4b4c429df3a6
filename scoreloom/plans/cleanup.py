"""Cleanup job that reads landed text files and writes cleaned files with the same layout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    isnull,
    lit,
    transform,
    try_element_at,
    when,
    zip_with,
)

from scoreloom.functions.codes import TICK_BOX
from scoreloom.functions.feed import CLEANERS, clean_feed, is_clean_box
from scoreloom.functions.literals import collection_literal
from scoreloom.schema import RACE_FLAGS
from scoreloom.sources.archive import Archive
from scoreloom.sources.delimited import join_cells
from scoreloom.sources.filesystem import Folder
from scoreloom.sources.landing import (
    LandedDeliveries,
    Parser,
    list_deliveries,
    read_deliveries,
    write_deliveries,
)
from scoreloom.sources.tables import read_table
from scoreloom.sources.workspace import (
    Workspace,
    resolve_output_folder,
    save_table,
    run_concurrently,
)

# Marker file for a landing folder whose deliveries must not be cleaned again.
_CLEANED_MARKER = "_CLEANED"

_CLEANING_RULES = list(dict.fromkeys(CLEANERS.values()))


def is_cleaned(spark: SparkSession, landing_dir: str) -> bool:
    """Whether a landing folder is the output of the cleanup job."""
    return Folder(spark, landing_dir).exists(_CLEANED_MARKER)


def clean_landing(spark: SparkSession, landing_dir: str, output: str) -> DataFrame:
    """Clean every delivery of a landing folder and return one outcome row for each.

    `output` gets `cleaned`, itself a landing folder, and the tables `rejected_lines` and
    `outcomes`. A delivery without data lines has the status 'failed' and no cleaned file. Cleaning
    twice would destroy a file's codes, so the landed files are only read, and one whose values
    are clean is refused as 'already_cleaned'.
    """
    if is_cleaned(spark, landing_dir):
        raise ValueError(f"{landing_dir} is cleaned already")
    with Workspace(spark) as workspace:
        return _write_cleaned(
            _read_cleaned(workspace, landing_dir), output, refuse_cleaned=True
        )


def _read_cleaned(workspace: Workspace, landing_dir: str) -> LandedDeliveries:
    """Read deliveries, parsing each line into `cells` with one cleaned value per header column."""
    deliveries = list_deliveries(workspace.spark, landing_dir)
    return read_deliveries(
        workspace, landing_dir, deliveries, Parser(_get_rule_indices, _clean_cells)
    )


def _get_rule_indices(header: Column) -> Column:
    """Map each header name to its cleaning rule index, or null. Only uppercase names match."""
    rule_indices = {
        column.upper(): _CLEANING_RULES.index(cleaner)
        for column, cleaner in CLEANERS.items()
    }
    rule_indices = collection_literal(rule_indices, "map<string, int>")
    return transform(header, lambda name: try_element_at(rule_indices, name))


def _clean_cells(lines: DataFrame) -> DataFrame:
    def apply_rule(rule_index: Column, cell: Column) -> Column:
        value = when(rule_index.isNull(), coalesce(cell, lit("")))
        for index, cleaner in enumerate(_CLEANING_RULES):
            value = value.when(rule_index == index, cleaner(cell))
        return value

    def is_cleaned_checkbox(cell: Column, position: Column) -> Column:
        return (
            get("layout", position) == _CLEANING_RULES.index(TICK_BOX.clean)
        ) & is_clean_box(cell)

    columns = {
        "cells": zip_with("layout", "cells", apply_rule),
        "looks_cleaned": array_size(F.filter("cells", is_cleaned_checkbox))
        == len(RACE_FLAGS),
    }
    return lines.withColumns(columns).drop("layout")


def _write_cleaned(
    landed: LandedDeliveries, output: str, *, refuse_cleaned: bool
) -> DataFrame:
    has_data = col("accepted") & (col("usable_lines") + col("rejected_lines") > 0)
    is_skipped = col("already_cleaned") & refuse_cleaned
    status = (
        when(is_skipped, "already_cleaned")
        .when(has_data, "cleaned")
        .otherwise("failed")
    )
    cleaned_lines = (
        when(is_skipped, 0).otherwise(col("usable_lines")).alias("cleaned_lines")
    )
    report = landed.deliveries.select(
        "delivery", "file_date", status.alias("status"), cleaned_lines, "rejected_lines"
    )

    spark = landed.lines.sparkSession
    cleaned_deliveries = landed.deliveries.filter(status == "cleaned")
    lines = landed.usable.withColumn("text", join_cells(col("cells"), col("separator")))
    report, *_ = run_concurrently(
        spark,
        lambda: save_table(report, f"{output}/outcomes"),
        lambda: save_table(landed.rejected, f"{output}/rejected_lines"),
        lambda: write_deliveries(cleaned_deliveries, lines, f"{output}/cleaned"),
    )
    Folder(spark, f"{output}/cleaned").create_text(_CLEANED_MARKER, "")
    return report


def feed_file_cleanup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore archived files to a landing folder, clean them, and return each line's status."""
    output = resolve_output_folder(spark, "feed_file_cleanup", output)
    archive = Archive(spark, data_dir)
    archive.restore(f"{output}/landing")
    with Workspace(spark) as workspace:
        landed = _read_cleaned(workspace, f"{output}/landing")
        lines = archive.with_line_ids(
            landed.lines.filter(~col("fault").eqNullSafe("empty"))
        )
        status = when(isnull("fault"), "cleaned").otherwise("rejected")
        line_report = lines.select(
            "line_id", "file_id", status.alias("status"), "cells"
        )
        return run_concurrently(
            spark,
            lambda: save_table(line_report, f"{output}/lines"),
            lambda: _write_cleaned(landed, output, refuse_cleaned=False),
        )[0]


def feed_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the raw feed's dates, gender, grade and race/ethnicity checkboxes."""
    return clean_feed(read_table(spark, data_dir, "feed_raw"))
