"""Merge stored student records that share an id, so that reports count each person once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, max_by, struct, when

from scoreloom.functions.text import is_blank
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.upsert import upsert
from scoreloom.plans.load import MERGED_STUDENTS, STUDENT_TABLES
from scoreloom.plans.score_history import deduplicate_scores
from scoreloom.reports.students import get_latest_scores
from scoreloom.schema import STUDENT_FIELDS, names
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import Model, open_or_create_model_store
from scoreloom.sources.workspace import Workspace, resolve_output_folder

# The merged record takes the first non-null value of each column, in survivorship order.
_BACKFILL_COLUMNS = ("last_name", "first_name", "middle_initial", "birth_date")


def merge_students(snapshot: Snapshot) -> Snapshot:
    """Publish the model with one student per non-blank id; a no-op if already deduplicated.

    The survivor is chosen by latest test date (compared as a string), then by highest key. It gets
    the first available demographics in that order, and the deduplicated scores of all the records.
    `merged_students` maps each retired key to its survivor. Orphaned rows are left unchanged.
    """
    model = Model(snapshot.table)
    with Workspace(snapshot.spark) as workspace:
        duplicates = workspace.save(_find_duplicate_students(model))
        survivor_key = col("survivor_key")
        remapped = lookup_join(
            model.scores, duplicates["student_key", "survivor_key"], ["student_key"]
        )
        remapped = remapped.withColumn(
            "student_key", coalesce(survivor_key, "student_key")
        )
        remapped = remapped.drop("survivor_key")
        matched = lookup_join(
            remapped, model.students.select("student_key"), ["student_key"], "semi"
        )
        duplicate_score_keys = workspace.save(
            matched.select("score_key").join(
                deduplicate_scores(matched), "score_key", "anti"
            )
        )
        if duplicates.isEmpty() and duplicate_score_keys.isEmpty():
            return snapshot

        retired = duplicates.filter(col("student_key") != survivor_key)
        survivors = (
            model.students.join(
                duplicates.filter(col("student_key") == survivor_key), "student_key"
            )
            .withColumns({name: col("filled_in")[name] for name in _BACKFILL_COLUMNS})
            .select(model.students.columns)
        )
        demographics = (
            model.demographics.join(
                duplicates.filter("student_key = described_by"), "student_key"
            )
            .withColumn("student_key", survivor_key)
            .select(model.demographics.columns)
        )
        tables = {
            "students": upsert(model.students, duplicates, survivors, "student_key"),
            "demographics": upsert(
                model.demographics, duplicates, demographics, "student_key"
            ),
            "scores": remapped.join(duplicate_score_keys, "score_key", "anti"),
        }
        merge_log = {MERGED_STUDENTS: retired.select("student_key", survivor_key)}
        return snapshot.write(tables, merge_log).publish()


def _find_duplicate_students(model: Model) -> DataFrame:
    """Return students sharing an id, with their survivor, demographics source and merged values."""
    last_test_dates = model.scores.groupBy("student_key").agg(
        F.max("assessment_date").alias("last_sat")
    )
    demographic_keys = model.demographics.select(
        "student_key", col("student_key").alias("described")
    )
    students_with_id = model.students.filter(~is_blank("cb_id"))

    def latest_non_null(column: str) -> Column:
        return max_by(
            column, when(isnotnull(column), struct("last_sat", "student_key"))
        )

    groups = (
        students_with_id.join(last_test_dates, "student_key", "left")
        .join(demographic_keys, "student_key", "left")
        .groupBy("cb_id")
        .agg(
            count("*").alias("members"),
            latest_non_null("student_key").alias("survivor_key"),
            latest_non_null("described").alias("described_by"),
            struct(
                *[latest_non_null(name).alias(name) for name in _BACKFILL_COLUMNS]
            ).alias("filled_in"),
        )
        .filter(col("members") > 1)
    )
    duplicates = lookup_join(
        students_with_id.select("student_key", "cb_id"), groups, ["cb_id"], "inner"
    )
    return duplicates.drop("cb_id", "members")


def student_records_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge stored students who share an id and return a summary row per remaining student."""
    location = resolve_output_folder(spark, "student_records_merge", output)
    before = open_or_create_model_store(spark, location, data_dir, STUDENT_TABLES)
    merged = Model(merge_students(before).table)
    students_with_id = before.table("students").filter(~is_blank("cb_id"))
    id_counts = students_with_id.groupBy("cb_id").agg(count("*").alias("members"))
    latest_scores = get_latest_scores(
        merged.scores, ["total_score"], score_count=count("*")
    )
    return (
        lookup_join(merged.students, id_counts, ["cb_id"])
        .join(
            merged.demographics["student_key", "school_id", "cohort_year"],
            "student_key",
            "left",
        )
        .join(latest_scores, "student_key", "left")
        .fillna({"members": 1, "score_count": 0})
        .select(
            *(
                "student_key",
                *names(STUDENT_FIELDS),
                "school_id",
                "cohort_year",
                "members",
            ),
            *("score_count", col("total_score").alias("latest_total")),
        )
    )
