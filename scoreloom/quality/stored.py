"""Data quality checks on the stored model. Violation checks return no rows for a valid model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    greatest,
    isnull,
    last_day,
    least,
    lit,
    when,
)

from scoreloom.functions.dates import real_date, parse_iso_month
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.upsert import exclude_keys
from scoreloom.reports.students import get_latest_scores
from scoreloom.reports.tallies import roll_up_aggregates, with_labels, with_race_label
from scoreloom.schema import MEASURES
from scoreloom.sources.tables import read_model, union_all

# Aggregate race/ethnicity codes implied by the race flags. Any Hispanic flag takes precedence.
HISPANIC_BOXES = ("cuban", "mexican", "puerto_rican", "hispanic_latino")
HISPANIC_CODE = 4
SINGLE_RACE_CODES = {
    "american_indian_alaskan": 1,
    "asian": 2,
    "african_american": 3,
    "hawaiian_pacific_islander": 8,
    "white": 9,
    "other": 10,
}
NO_RESPONSE_CODE = 0
SEVERAL_RACES_CODE = 12


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a missing student or school; Parquet enforces no foreign keys."""
    model = read_model(spark, data_dir)
    foreign_keys = (
        ("scores", "student_key", "students", ["student_key", "score_key"]),
        ("demographics", "student_key", "students", ["student_key"]),
        ("demographics", "school_id", "schools", ["student_key", "school_id"]),
    )
    return union_all(
        exclude_keys(model.table(child), model.table(parent), key).select(
            lit(child).alias("table_name"),
            lit(key).alias("column_name"),
            *output_columns,
        )
        for child, key, parent, output_columns in foreign_keys
    )


def score_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range measures and totals that differ from the sum of the two section scores."""
    violation_exprs = {
        measure.name: "if({0} NOT BETWEEN {1} AND {2}, double({0}), NULL)".format(
            measure.name, *measure.scale
        )
        for measure in MEASURES
    }
    violation_exprs["total_not_sum"] = (
        "nullif(double(total_score) - ebrw_score - math_section_score, 0)"
    )
    stack_args = ", ".join(
        f"'{rule}', {expr}" for rule, expr in violation_exprs.items()
    )
    return (
        read_model(spark, data_dir)
        .scores.selectExpr(
            "*",
            f"stack({len(violation_exprs)}, {stack_args}) AS (rule_name, found_value)",
        )
        .filter(col("found_value").isNotNull())
        .select("score_key", "rule_name", "student_key", "found_value")
    )


def date_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test dates that are unparseable, before birth or after graduation.

    `is_latest` marks violations on a student's latest score, which is the one reports use.
    """
    model = read_model(spark, data_dir)
    students = (
        model.students.join(model.demographics, "student_key", "left")
        .join(get_latest_scores(model.scores), "student_key")
        .select(
            "student_key",
            real_date("birth_date").alias("born"),
            last_day(parse_iso_month("graduation_date")).alias("graduated"),
            col("score_key").alias("latest_key"),
        )
    )
    scores = model.scores.dropna(subset="assessment_date").select(
        "score_key",
        "student_key",
        "assessment_date",
        real_date("assessment_date").alias("tested"),
    )
    violations = array(
        when(isnull("tested"), "unreadable_date"),
        when(col("tested") < col("born"), "before_birth"),
        when(col("tested") > col("graduated"), "after_graduation"),
    )
    return (
        lookup_join(scores, students, ["student_key"], "inner")
        .select(
            "score_key",
            explode(violations).alias("rule_name"),
            "student_key",
            "assessment_date",
            (col("score_key") == col("latest_key")).alias("is_latest"),
        )
        .dropna(subset="rule_name")
    )


def race_code_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the feed's race/ethnicity label against the label implied by the race flags."""
    model = read_model(spark, data_dir)
    selected_codes = [
        when(col(race_flag) == 1, code) for race_flag, code in SINGLE_RACE_CODES.items()
    ]
    implied_code = (
        when(array_contains(array(*HISPANIC_BOXES), 1), HISPANIC_CODE)
        .when(least(*selected_codes) != greatest(*selected_codes), SEVERAL_RACES_CODE)
        .otherwise(coalesce(*selected_codes, lit(NO_RESPONSE_CODE)))
    )
    code_counts = model.demographics.groupBy(
        "aggregate_race_ethnicity", implied_code.alias("implied_code")
    ).agg(count("*").alias("student_count"))
    labelled = with_race_label(
        with_labels(model, code_counts, ["race_ethnicity"]),
        model.race_codes,
        col("implied_code"),
        "implied_label",
    )
    label_columns = ["race_ethnicity", "implied_label"]
    crosstab = roll_up_aggregates(labelled.groupBy(*label_columns), ["student_count"])
    return crosstab.withColumn("agrees", equal_null(*label_columns))
