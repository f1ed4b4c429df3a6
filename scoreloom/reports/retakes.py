"""Retake reports: superscores, score gains and growth percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
)

from scoreloom.functions.dates import real_date
from scoreloom.functions.numbers import null_if_out_of_range, percentage
from scoreloom.operators.histograms import with_cumulative_counts, percentile_rank
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.latest import latest_per_key
from scoreloom.schema import SECTION_SCALE, TOTAL_SCALE
from scoreloom.sources.tables import read_model


def get_sittings(scores: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate scores by student and `test_date`, keeping the highest `score_key`.

    Rows with an invalid date or an out-of-range total are dropped first. Deduplication also bounds
    downstream per-student windows: even a heavily skewed key has at most one row per test date.
    """
    valid_scores = (
        scores.filter(col("total_score").between(*TOTAL_SCALE))
        .withColumn("test_date", real_date("assessment_date"))
        .dropna(subset="test_date")
    )
    return latest_per_key(
        valid_scores,
        ["student_key", "test_date"],
        ["score_key"],
        ["total_score", *extra_cols],
    )


def get_numbered_sittings(scores: DataFrame) -> DataFrame:
    """Return sittings with their `attempt` number, previous total and date, and next total."""
    student_window = Window.partitionBy("student_key").orderBy("test_date")
    return get_sittings(scores).withColumns(
        {
            "attempt": row_number().over(student_window),
            "previous_total": lag("total_score").over(student_window),
            "previous_date": lag("test_date").over(student_window),
            "next_total": lead("total_score").over(student_window),
        }
    )


def superscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's superscore (sum of best section scores), best total and latest total."""
    per_student = latest_per_key(
        get_sittings(
            read_model(spark, data_dir).scores, ["ebrw_score", "math_section_score"]
        ),
        ["student_key"],
        ["test_date"],
        ["total_score"],
        sittings=count("*"),
        best_ebrw=F.max(null_if_out_of_range(col("ebrw_score"), SECTION_SCALE)),
        best_math=F.max(null_if_out_of_range(col("math_section_score"), SECTION_SCALE)),
        best_total=F.max("total_score"),
    )
    superscore = col("best_ebrw") + col("best_math")
    return per_student.select(
        "student_key",
        "sittings",
        "best_ebrw",
        "best_math",
        superscore.alias("superscore"),
        "best_total",
        col("total_score").alias("latest_total"),
        (superscore - col("total_score")).alias("gain_over_latest"),
    )


def retake_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise retake gains by attempt number and 100-point band of the previous total."""
    previous_total = col("previous_total")
    current_total = col("total_score")
    return (
        get_numbered_sittings(read_model(spark, data_dir).scores)
        .filter(previous_total.isNotNull())
        .groupBy(
            "attempt", (previous_total - previous_total % 100).alias("previous_band")
        )
        .agg(
            count("*").alias("retakes"),
            avg(current_total - previous_total).alias("avg_gain"),
            percentage(count_if(current_total > previous_total), count("*")).alias(
                "pct_improved"
            ),
            avg(datediff("test_date", "previous_date")).alias("avg_days_between"),
            count_if((previous_total < 1200) & (current_total >= 1200)).alias(
                "crossed_1200"
            ),
        )
    )


def student_growth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retaker's latest-total percentile among peers with the same previous total."""
    total_cols = ["previous_total", "latest_total"]
    retakers = (
        get_numbered_sittings(read_model(spark, data_dir).scores)
        .filter(isnull("next_total") & isnotnull("previous_total"))
        .select(
            "student_key", "previous_total", col("total_score").alias("latest_total")
        )
    )
    histogram = with_cumulative_counts(
        retakers.groupBy(*total_cols).count(),
        ["previous_total"],
        "latest_total",
        "count",
    )
    percentiles = histogram.select(
        *total_cols,
        col("group_size").alias("peer_count"),
        percentile_rank().alias("growth_percentile"),
    )
    return lookup_join(retakers, percentiles, total_cols)
