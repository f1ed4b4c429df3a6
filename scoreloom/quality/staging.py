"""Dry-run checks that preview the effects of loading the staged file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from scoreloom.functions.feed import has_result, to_stored_columns
from scoreloom.functions.text import fingerprint, is_blank
from scoreloom.operators.either_key import match_on_each_key, over_any_key
from scoreloom.operators.joins import lookup_join, shuffle_join, with_sort_merge_hint
from scoreloom.operators.latest import latest_per_key
from scoreloom.plans.load import RECENCY_ORDER, MatchStrategy
from scoreloom.schema import ADDRESS_FIELDS, FEED_COLUMNS, names
from scoreloom.sources.tables import read_model, read_table, table_path
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table

_KEYS = MatchStrategy.EITHER_KEY.value
MONITORED_COLUMNS = (
    "gender",
    "school_id",
    "phone",
    "email",
    "aggregate_race_ethnicity",
    *names(ADDRESS_FIELDS),
)


def _zero_if_null(column: str) -> Column:
    return coalesce(column, lit(0))


def either_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that match each stored student by ID or school code.

    Also reports the latest matching row and whether it has the student's own ID.
    """
    staged = read_table(spark, data_dir, "feed_staged")
    staged_rows = staged.select("row_id", *to_stored_columns(*_KEYS, "assessment_date"))
    matched = match_on_each_key(
        read_model(spark, data_dir).students,
        staged_rows,
        _KEYS,
        lambda _: {"rows": count("*"), "latest": F.max(struct(*RECENCY_ORDER))},
    )
    key_pair_counts = staged_rows.groupBy(*_KEYS).agg(count("*").alias("both"))
    id_matches = _zero_if_null("by_cb_id.rows")
    school_matches = _zero_if_null("by_school_code.rows")
    latest_row_id = over_any_key(greatest, _KEYS, "latest")["row_id"]
    latest_matches_id = when(
        latest_row_id.isNotNull(),
        latest_row_id.eqNullSafe(col("by_cb_id.latest.row_id")),
    )
    return lookup_join(matched, key_pair_counts, _KEYS).select(
        "student_key",
        id_matches.alias("id_matches"),
        school_matches.alias("school_matches"),
        (id_matches + school_matches - _zero_if_null("both")).alias("any_matches"),
        latest_row_id.alias("latest_row_id"),
        latest_matches_id.alias("latest_is_own"),
    )


def delete_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students the import would delete, with the matching key and number of scores lost.

    A score is lost unless the staged file has the same student ID with the same test date.
    """
    model = read_model(spark, data_dir)
    staged_rows = read_table(spark, data_dir, "feed_staged").select(
        to_stored_columns(*_KEYS, "assessment_date")
    )
    has_id_match = isnotnull("by_cb_id")
    has_school_match = isnotnull("by_school_code")
    matched_by = (
        when(has_id_match & has_school_match, "both")
        .when(has_id_match, "cb_id")
        .otherwise("school_code")
    )
    students_to_delete = (
        match_on_each_key(
            model.students, staged_rows, _KEYS, lambda _: {"rows": count("*")}
        )
        .filter(has_id_match | has_school_match)
        .select("student_key", "cb_id", matched_by.alias("matched_by"))
    )
    daily_score_counts = model.scores.groupBy("student_key", "assessment_date").agg(
        count("*").alias("scores")
    )
    join_keys = ["cb_id", "assessment_date"]
    staged_assessments = staged_rows.select(
        *join_keys, lit(True).alias("returns")
    ).distinct()
    return (
        lookup_join(
            students_to_delete.join(daily_score_counts, "student_key", "left"),
            staged_assessments,
            join_keys,
        )
        .groupBy("student_key", "matched_by")
        .agg(
            F.sum(_zero_if_null("scores")).alias("stored_scores"),
            F.sum(when(col("returns"), 0).otherwise(_zero_if_null("scores"))).alias(
                "scores_lost"
            ),
        )
    )


def demographics_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contact and demographic values that differ in the latest staged row per student ID."""
    model = read_model(spark, data_dir)
    staged_rows = read_table(spark, data_dir, "feed_staged").select(
        "row_id",
        *to_stored_columns("cb_id", "assessment_date"),
        array(*to_stored_columns(*MONITORED_COLUMNS)).alias("new_value"),
    )
    stored_values = model.demographics.select(
        "student_key", array(*MONITORED_COLUMNS).alias("old_value")
    )
    current = model.students.select("student_key", "cb_id").join(
        with_sort_merge_hint(stored_values), "student_key"
    )
    diff_columns = ["column_name", "old_value", "new_value"]
    change_kind = (
        when(isnull("old_value"), "filled")
        .when(isnull("new_value"), "cleared")
        .otherwise("changed")
    )
    latest = latest_per_key(staged_rows, ["cb_id"], RECENCY_ORDER, ["new_value"])
    return (
        shuffle_join(current, latest, ["cb_id"], "inner")
        .withColumn("column_name", lit(list(MONITORED_COLUMNS)))
        .select("student_key", "row_id", inline(arrays_zip(*diff_columns)))
        .filter(~equal_null("old_value", "new_value"))
        .select(
            "student_key", *diff_columns, change_kind.alias("change_kind"), "row_id"
        )
    )


def quarantine_reasons(staged: DataFrame) -> DataFrame:
    """Return `reasons` for each row that the load would drop, merge, misassign or duplicate."""
    staged_rows = staged.select(
        "row_id",
        *to_stored_columns(*_KEYS),
        is_blank("ai_name").alias("no_school_name"),
        has_result().alias("has_result"),
        fingerprint(FEED_COLUMNS).alias("content"),
    )
    school_code = coalesce("school_code", lit(""))
    multi_school_students = (
        staged_rows.groupBy("cb_id")
        .agg((F.min(school_code) != F.max(school_code)).alias("several_schools"))
        .filter("several_schools")
    )
    duplicate_groups = (
        staged_rows.groupBy("content")
        .agg(F.min("row_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    rules = {
        "no_keys": isnull("cb_id") & isnull("school_code"),
        "no_student_id": isnull("cb_id") & isnotnull("school_code"),
        "no_school_name": col("no_school_name"),
        "no_result": ~col("has_result"),
        "several_schools": col("several_schools"),
        "repeated_row": col("row_id") > col("original"),
    }
    reasons = array_compact(
        array(*[when(condition, reason) for reason, condition in rules.items()])
    )
    return (
        lookup_join(
            lookup_join(staged_rows, multi_school_students, ["cb_id"]),
            duplicate_groups,
            ["content"],
        )
        .select("row_id", reasons.alias("reasons"))
        .filter(size("reasons") > 0)
    )


def staged_row_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the staged rows partitioned by outcome and return the quarantine reasons.

    One write produces both partitions ('sound' and 'quarantined'), so each row is in exactly one.
    """
    staged = read_table(spark, data_dir, "feed_staged")
    outcome = when(isnull("reasons"), "sound").otherwise("quarantined")
    path = table_path(
        resolve_output_folder(spark, "staged_row_quarantine", output), "staged_rows"
    )
    with Workspace(spark) as workspace:
        # Materialize the flagged rows so Spark can broadcast them if they are small enough,
        # which avoids shuffling the wide staged rows.
        reasons = workspace.save(quarantine_reasons(staged))
        classified = staged.join(reasons, "row_id", "left").withColumn(
            "outcome", outcome
        )
        written = save_table(classified, path, ["outcome"])
    quarantined = written.filter(col("outcome") == "quarantined")
    return quarantined.select("row_id", explode("reasons").alias("reason"))
