"""Mean scores and threshold percentages by school, race/ethnicity, gender and cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    isnull,
    when,
)

from scoreloom.functions.feed import clean_feed, to_stored_columns
from scoreloom.functions.numbers import percentage
from scoreloom.functions.text import is_blank, trimmed
from scoreloom.operators.latest import latest_per_key
from scoreloom.reports.students import get_assessed_students, get_latest_scores
from scoreloom.reports.tallies import (
    AVERAGE_NAMES,
    SCHOOL_COHORT_KEYS,
    Scorecard,
    roll_up_aggregates,
    alias_columns,
    aggregate_students,
)
from scoreloom.schema import RACE_FLAGS, THRESHOLDS, names
from scoreloom.sources.tables import Model, read_model, read_table

CUBE_DIMENSIONS = ("school_name", "cohort_year", "gender", "race_ethnicity")

_SCHOOL_SCORECARD = Scorecard(tuple(AVERAGE_NAMES), THRESHOLDS, decimals=2)
_SUBGROUP_SCORECARD = Scorecard(
    ("total_score", "ebrw_score", "math_section_score"), (1200, 1400), decimals=2
)


def compute_performance(
    model: Model,
    group_cols: Sequence[str],
    scorecard: Scorecard,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Compute scorecard metrics per group of assessed students, including groups with null keys."""
    aggregated = aggregate_students(
        model,
        get_assessed_students(model, scorecard.measures, profile),
        group_cols,
        **scorecard.sums(),
    )
    return aggregated.select(*group_cols, *scorecard.figures())


def school_report(model: Model, profile: DataFrame | None = None) -> DataFrame:
    """Build the `school_performance` report from the given model."""
    report = compute_performance(model, SCHOOL_COHORT_KEYS, _SCHOOL_SCORECARD, profile)
    return report.orderBy("cohort_year", "school_name")


def race_report(model: Model, profile: DataFrame | None = None) -> DataFrame:
    """Build the `race_performance` report from the given model."""
    group_cols = ["race_ethnicity", "cohort_year"]
    return compute_performance(model, group_cols, _SUBGROUP_SCORECARD, profile).orderBy(
        *group_cols
    )


def gender_report(model: Model, profile: DataFrame | None = None) -> DataFrame:
    """Build the `gender_performance` report from the given model."""
    group_cols = ["gender", "cohort_year"]
    return compute_performance(model, group_cols, _SUBGROUP_SCORECARD, profile).orderBy(
        "cohort_year", "gender"
    )


def compute_cube_aggregates(model: Model, scorecard: Scorecard) -> DataFrame:
    """Cube a scorecard's additive aggregates over the four dimensions, including all subtotals."""
    base_aggregates = aggregate_students(
        model, get_assessed_students(model), CUBE_DIMENSIONS, **scorecard.sums()
    )
    return base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("summed_over"),
        *[F.sum(name).alias(name) for name in scorecard.sums()],
    )


def school_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six mean scores and percentages scoring 1200+, 1400+ and 1500+ by school and cohort."""
    return school_report(read_model(spark, data_dir))


def race_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean scores and percentages scoring 1200+ and 1400+ by race/ethnicity and cohort."""
    return race_report(read_model(spark, data_dir))


def gender_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean scores and percentages scoring 1200+ and 1400+ by gender and cohort."""
    return gender_report(read_model(spark, data_dir))


def performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics for every combination of the four dimensions, with all subtotals.

    `summed_over` is a bitmask of the rolled-up dimensions, from 8 for school down to 1 for
    race/ethnicity. It distinguishes a subtotal from a null dimension value.
    """
    scorecard = Scorecard(thresholds=(1200, 1400))
    cube = compute_cube_aggregates(read_model(spark, data_dir), scorecard)
    return cube.select("summed_over", *CUBE_DIMENSIONS, *scorecard.figures())


def race_flag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance by race/ethnicity flag and cohort; students count under each flag set."""
    scorecard = Scorecard(thresholds=(1200, 1400))
    selected_flags = array(*[when(col(flag) == 1, flag) for flag in names(RACE_FLAGS)])
    return (
        get_assessed_students(read_model(spark, data_dir))
        .withColumn("flag_name", explode(selected_flags))
        .filter(col("flag_name").isNotNull())
        .groupBy("flag_name", "cohort_year")
        .agg(*alias_columns(scorecard.sums()))
        .select("flag_name", "cohort_year", *scorecard.figures())
    )


def district_performance_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance by school, district and cohort.

    Reads the raw feed because it is the only source that includes districts.
    """
    scorecard = Scorecard(thresholds=(1200,))
    group_cols = ["cohort_year", "district_name", "school_name"]
    feed = (
        clean_feed(read_table(spark, data_dir, "feed_raw"))
        .filter(~is_blank("cb_id"))
        .select(
            "file_date",
            "row_id",
            *to_stored_columns(
                "cb_id", "assessment_date", "cohort_year", "total_score"
            ),
            trimmed("district_name").alias("district_name"),
            trimmed("ai_name").alias("school_name"),
        )
    )
    order_cols = ["assessment_date", "file_date", "row_id"]
    per_school = (
        latest_per_key(feed, ["cb_id"], order_cols, [*group_cols, "total_score"])
        .filter(col("total_score").isNotNull())
        .groupBy(*group_cols)
        .agg(*alias_columns(scorecard.sums()))
    )
    grains_expr = (
        "stack(3, 'all', NULL, NULL, 'district', district_name, NULL,"
        " 'school', district_name, school_name) AS (grain, district_name, school_name)"
    )
    with_grains = per_school.selectExpr(grains_expr, "cohort_year", *scorecard.sums())
    subtotals = roll_up_aggregates(
        with_grains.groupBy("grain", *group_cols), list(scorecard.sums())
    )
    return subtotals.select("grain", *group_cols, *scorecard.figures())


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students that reports include, and exclusions by reason, per school and cohort.

    `total_hidden` counts students whose latest score has no total although an earlier one does.
    """
    model = read_model(spark, data_dir)
    latest_scores = get_latest_scores(
        model.scores, ["total_score"], totals=count("total_score")
    )
    students = (
        model.students.select("student_key")
        .join(latest_scores, "student_key", "left")
        .join(model.demographics, "student_key", "left")
    )
    return aggregate_students(
        model,
        students,
        SCHOOL_COHORT_KEYS,
        student_count=count("*"),
        assessed=count("total_score"),
        without_scores=count_if(isnull("totals")),
        total_hidden=count_if(isnull("total_score") & (col("totals") > 0)),
        without_total=count_if(col("totals") == 0),
    ).withColumn("pct_assessed", percentage("assessed", "student_count"))
