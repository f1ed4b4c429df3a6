"""Approximate distinct student counts using HyperLogLog sketches that can be stored and merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trim,
)

from scoreloom.functions.text import is_blank, trimmed
from scoreloom.sources.tables import read_table, table_path, union_all
from scoreloom.sources.workspace import resolve_output_folder, save_table

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def build_student_sketches(raw_feed: DataFrame) -> DataFrame:
    """Count rows with a student ID and build a sketch of those IDs, per district and file date."""
    return (
        raw_feed.filter(~is_blank("cb_id"))
        .groupBy(trimmed("district_name").alias("district_name"), "file_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(trim("cb_id"), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_students(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into estimates at four grains, without rescanning the feed."""
    grains = {
        "district_night": ["district_name", "file_date"],
        "district": ["district_name"],
        "night": ["file_date"],
        "all": [],
    }
    estimates = union_all(
        sketches.groupBy(*group_cols).agg(
            lit(grain).alias("grain"),
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_students"),
        )
        for grain, group_cols in grains.items()
    )
    return estimates.select(
        "grain", "district_name", "file_date", "row_count", "approx_students"
    )


def approx_distinct_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a sketch per district and file date, and estimate distinct students from the sketches."""
    path = table_path(
        resolve_output_folder(spark, "approx_distinct_students", output),
        "student_sketches",
    )
    sketches = build_student_sketches(read_table(spark, data_dir, "feed_raw"))
    return estimate_distinct_students(save_table(sketches, path))
