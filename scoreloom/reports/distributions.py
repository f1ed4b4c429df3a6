"""Total score distributions by cohort and school: shares, quartiles, percentiles and ranks.

All statistics are exact. To avoid sorting a cohort's students, they are computed from a histogram
of total scores and joined back for student-level reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sqrt, year

from scoreloom.functions.dates import real_date
from scoreloom.functions.numbers import widen_integer, percentage
from scoreloom.operators.histograms import (
    with_cumulative_counts,
    percentile_rank,
    quantile,
)
from scoreloom.operators.joins import lookup_join
from scoreloom.reports.students import get_assessed_students
from scoreloom.reports.tallies import (
    SCHOOL_COHORT_KEYS,
    Moments,
    roll_up_aggregates,
    aggregate_students,
    with_labels,
)
from scoreloom.schema import MEASURES, TOTAL_SCALE, names
from scoreloom.sources.tables import Model, read_model

TOP_N = 10
NORM_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

_SCHOOL_TOTAL_KEYS = [*SCHOOL_COHORT_KEYS, "total_score"]


def _build_total_histogram(
    model: Model, students: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    histogram = aggregate_students(
        model, students, [*group_keys, "total_score"], student_count=F.count("*")
    )
    return with_cumulative_counts(histogram, group_keys, "total_score", "student_count")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of students at or above each total score, per cohort."""
    model = read_model(spark, data_dir)
    at_or_above = col("group_size") - col("below")
    return _build_total_histogram(
        model, get_assessed_students(model), ["cohort_year"]
    ).select(
        "cohort_year",
        "total_score",
        "student_count",
        at_or_above.alias("at_or_above"),
        percentage(at_or_above, "group_size").alias("pct_at_or_above"),
    )


def school_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, quartiles and standard deviation of totals per school and cohort."""
    model = read_model(spark, data_dir)
    total = col("total_score")
    count = col("student_count")
    moments = Moments(
        F.sum(count), F.sum(count * total), F.sum(widen_integer(count * total) * total)
    )
    return (
        _build_total_histogram(model, get_assessed_students(model), SCHOOL_COHORT_KEYS)
        .groupBy(*SCHOOL_COHORT_KEYS)
        .agg(
            moments.count.alias("students_assessed"),
            F.min(total).alias("min_total"),
            quantile("total_score", 0.25).alias("q1_total"),
            quantile("total_score", 0.5).alias("median_total"),
            quantile("total_score", 0.75).alias("q3_total"),
            F.max(total).alias("max_total"),
            sqrt(moments.variance()).alias("stddev_total"),
        )
    )


def student_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's percentile rank in their cohort, overall and within their school."""
    model = read_model(spark, data_dir)
    students = get_assessed_students(model)
    cohort_total_keys = ["cohort_year", "total_score"]
    school_histogram = _build_total_histogram(model, students, SCHOOL_COHORT_KEYS)
    cohort_histogram = with_cumulative_counts(
        roll_up_aggregates(
            school_histogram.groupBy(*cohort_total_keys), ["student_count"]
        ),
        ["cohort_year"],
        "total_score",
        "student_count",
    )
    percentiles = lookup_join(
        school_histogram.select(
            *_SCHOOL_TOTAL_KEYS, percentile_rank().alias("school_percentile")
        ),
        cohort_histogram.select(
            *cohort_total_keys, percentile_rank().alias("cohort_percentile")
        ),
        cohort_total_keys,
        nulls_match=True,
    )
    labelled_students = with_labels(model, students, SCHOOL_COHORT_KEYS)
    return lookup_join(
        labelled_students, percentiles, _SCHOOL_TOTAL_KEYS, nulls_match=True
    ).select(
        "student_key", *_SCHOOL_TOTAL_KEYS, "cohort_percentile", "school_percentile"
    )


def top_students_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students ranked in the top ten per school and cohort; tied totals share a rank."""
    model = read_model(spark, data_dir)
    students = get_assessed_students(model).filter(
        col("total_score").between(*TOTAL_SCALE)
    )
    rank = col("group_size") - col("at_or_below") + 1
    top_totals = (
        _build_total_histogram(model, students, SCHOOL_COHORT_KEYS)
        .filter(rank <= TOP_N)
        .select(*_SCHOOL_TOTAL_KEYS, rank.cast("int").alias("school_rank"))
    )
    labelled_students = with_labels(model, students, SCHOOL_COHORT_KEYS)
    return lookup_join(
        labelled_students, top_totals, _SCHOOL_TOTAL_KEYS, "inner"
    ).select("student_key", "cb_id", *_SCHOOL_TOTAL_KEYS, "school_rank")


def approx_score_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build norm tables with seven nearest-rank percentiles per measure and test year.

    Norms tolerate a rank error of one percentile point, but measures have such low cardinality
    that an exact histogram is several times faster than a quantile sketch.
    """
    group_keys = ["test_year", "measure"]
    histogram = (
        read_model(spark, data_dir)
        .scores.withColumn("test_year", year(real_date("assessment_date")))
        .unpivot("test_year", names(MEASURES), "measure", "value")
        .groupBy(*group_keys, "value")
        .count()
        .filter(isnotnull("test_year") & isnotnull("value"))
    )
    scaled_rank = col("pct") * col("group_size")
    return (
        with_cumulative_counts(histogram, group_keys, "value", "count")
        .withColumn("pct", explode(lit(list(NORM_PERCENTILES))))
        .filter(
            (col("below") * 100 < scaled_rank)
            & (scaled_rank <= col("at_or_below") * 100)
        )
        .selectExpr(
            *group_keys, "pct", "group_size AS value_count", "value AS approx_value"
        )
    )
