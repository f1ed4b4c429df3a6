"""Build a per-student summary of a model after a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from scoreloom.operators.joins import with_sort_merge_hint
from scoreloom.reports.students import get_latest_scores
from scoreloom.sources.tables import Model

_LINEAGE_TYPES = {"row_id": "bigint", "file_date": "date"}


def build_roster(model: Model) -> DataFrame:
    """Return each student's lineage, school and score summary.

    `kept_key` is the student key for students in the initial model. For students loaded later it
    is null, and `file_date` is the night they were inserted.
    """
    students = model.students
    for column, data_type in _LINEAGE_TYPES.items():
        if column not in students.columns:
            students = students.withColumn(column, lit(None).cast(data_type))
    demographics = model.demographics.select(
        "student_key", "school_id", "cohort_year", "gender"
    )
    latest_scores = get_latest_scores(
        model.scores, ["total_score"], score_count=count("*")
    )
    return (
        students.join(with_sort_merge_hint(demographics), "student_key", "left")
        .join(with_sort_merge_hint(latest_scores), "student_key", "left")
        .select(
            when(col("row_id").isNull(), col("student_key")).alias("kept_key"),
            "cb_id",
            "school_code",
            "file_date",
            "school_id",
            "cohort_year",
            "gender",
            coalesce("score_count", lit(0)).alias("score_count"),
            col("assessment_date").alias("latest_date"),
            col("total_score").alias("latest_total"),
        )
    )
