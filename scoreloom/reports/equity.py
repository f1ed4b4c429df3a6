"""Score gaps between student subgroups.

Window functions run on pre-aggregated data. Each window partition holds only a few rows: one per
race/ethnicity label in a school or cohort.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, sqrt, when

from scoreloom.functions.numbers import null_if_out_of_range, safe_divide, snap_to_zero
from scoreloom.operators.joins import lookup_join
from scoreloom.reports.students import get_assessed_students
from scoreloom.reports.tallies import (
    SCHOOL_COHORT_KEYS,
    Moments,
    alias_columns,
    aggregate_students,
)
from scoreloom.schema import SKILL_SCALE, SKILLS, names
from scoreloom.sources.tables import Model, read_model

_SUBGROUP_KEYS = (*SCHOOL_COHORT_KEYS, "race_ethnicity")


def _compute_subgroup_moments(
    model: Model, profile: DataFrame | None = None
) -> tuple[DataFrame, Moments, Moments]:
    """Return aggregates by school, cohort and race/ethnicity, with group and school moments."""
    aggregates = Moments.sums("group", col("total_score"))
    group = Moments.of("group")
    school = group.over(Window.partitionBy(*SCHOOL_COHORT_KEYS))
    return (
        aggregate_students(
            model,
            get_assessed_students(model, (), profile),
            _SUBGROUP_KEYS,
            **aggregates,
        ),
        group,
        school,
    )


def _has_school_and_cohort() -> Column:
    return col("school_name").isNotNull() & col("cohort_year").isNotNull()


def equity_gap_report(model: Model, profile: DataFrame | None = None) -> DataFrame:
    """Build `school_equity_gap` for any model; group and school means share one aggregation."""
    subgroup_stats, group, school = _compute_subgroup_moments(model, profile)
    metrics = {
        "race_avg_total_score": group.mean(),
        "school_avg_total_score": when(_has_school_and_cohort(), school.mean()),
        "score_gap_vs_school_average": when(
            _has_school_and_cohort(), F.round(group.gap_to(school), 2)
        ),
        "students_in_group": group.count,
    }
    report = subgroup_stats.select(*_SUBGROUP_KEYS, *alias_columns(metrics))
    return report.orderBy("cohort_year", "school_name", "race_ethnicity")


def school_equity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each race/ethnicity group's mean total score with its school's mean, per cohort.

    Students missing a school or cohort have no meaningful comparison group, so their school mean
    and gap are null.
    """
    return equity_gap_report(read_model(spark, data_dir))


def equity_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Welch's t for each race/ethnicity group against the rest of its school and cohort."""
    subgroup_stats, group, school = _compute_subgroup_moments(
        read_model(spark, data_dir)
    )
    rest = school - group
    error_variance = safe_divide(group.variance(), group.count) + safe_divide(
        rest.variance(), rest.count
    )
    metrics = {
        "group_students": group.count,
        "rest_students": rest.count,
        "gap_vs_rest": group.gap_to(rest),
        "standard_error": sqrt(error_variance),
    }
    return (
        subgroup_stats.filter(_has_school_and_cohort())
        .select(*_SUBGROUP_KEYS, *alias_columns(metrics))
        .filter(least("group_students", "rest_students") >= 2)
        .withColumn("t_value", safe_divide("gap_vs_rest", "standard_error"))
    )


def gap_within_between_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each group's gap to its cohort mean into within- and between-school components."""
    subgroup_stats, group, school = _compute_subgroup_moments(
        read_model(spark, data_dir)
    )
    cohort_stats = (
        subgroup_stats.filter(_has_school_and_cohort())
        .withColumn("lead_in_school", group.gap_to(school) * group.count)
        .groupBy("cohort_year", "race_ethnicity")
        .agg(
            *alias_columns(
                {
                    name: F.sum(name)
                    for name in ("group_count", "group_sum", "lead_in_school")
                }
            )
        )
    )
    total_gap = group.gap_to(group.over(Window.partitionBy("cohort_year")))
    within_gap = safe_divide("lead_in_school", group.count)
    gaps = {
        "total_gap": total_gap,
        "within_school_gap": within_gap,
        "between_school_gap": total_gap - within_gap,
    }
    return cohort_stats.select(
        "cohort_year",
        "race_ethnicity",
        group.count.alias("students_in_group"),
        *[snap_to_zero(gap, 1e-9).alias(name) for name, gap in gaps.items()],
    )


def school_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the female-minus-male gap in mean total score and Cohen's d per school and cohort."""
    model = read_model(spark, data_dir)
    gender = col("gender")
    total = col("total_score")
    gender_stats = aggregate_students(
        model,
        get_assessed_students(model).filter(gender.isin("F", "M")),
        SCHOOL_COHORT_KEYS,
        **Moments.sums("female", when(gender == "F", total)),
        **Moments.sums("male", when(gender == "M", total)),
    )
    female = Moments.of("female")
    male = Moments.of("male")
    pooled_variance = safe_divide(
        female.squared_deviations() + male.squared_deviations(),
        female.count + male.count - 2,
    )
    metrics = {
        "female_students": female.count,
        "male_students": male.count,
        "female_avg_total": female.mean(),
        "male_avg_total": male.mean(),
        "score_gap": female.gap_to(male),
        "effect_size": safe_divide(female.gap_to(male), sqrt(pooled_variance)),
    }
    return gender_stats.select(*SCHOOL_COHORT_KEYS, *alias_columns(metrics))


def subscore_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare school and cohort means for the seven skills, ignoring out-of-range values."""
    model = read_model(spark, data_dir)
    skills = names(SKILLS)
    aggregates = {}
    for skill in skills:
        value = null_if_out_of_range(col(skill), SKILL_SCALE)
        aggregates |= {f"{skill}_count": count(value), f"{skill}_sum": F.sum(value)}
    stack_args = ", ".join(f"'{skill}', {skill}_count, {skill}_sum" for skill in skills)
    unpivot_expr = (
        f"stack({len(skills)}, {stack_args}) AS (skill, student_count, points)"
    )
    school_stats = (
        aggregate_students(
            model,
            get_assessed_students(model, skills),
            SCHOOL_COHORT_KEYS,
            **aggregates,
        )
        .selectExpr(*SCHOOL_COHORT_KEYS, unpivot_expr)
        .filter(col("student_count") > 0)
    )
    cohort_stats = school_stats.groupBy("cohort_year", "skill").agg(
        safe_divide(F.sum("points"), F.sum("student_count")).alias("cohort_avg")
    )
    school_avg = safe_divide("points", "student_count")
    return lookup_join(
        school_stats, cohort_stats, ["cohort_year", "skill"], nulls_match=True
    ).select(
        *SCHOOL_COHORT_KEYS,
        "skill",
        "student_count",
        school_avg.alias("school_avg"),
        "cohort_avg",
        (school_avg - col("cohort_avg")).alias("skill_gap"),
    )
