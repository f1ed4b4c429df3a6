"""Maintain the scores table: incremental appends, deduplication and strict type casting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, trim, when, year

from scoreloom.functions.dates import real_date
from scoreloom.functions.feed import has_result, to_stored_columns
from scoreloom.functions.numbers import strict_real
from scoreloom.functions.text import is_blank
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.latest import latest_per_key
from scoreloom.operators.ranking import slot_in_group
from scoreloom.operators.upsert import get_rows_to_insert, exclude_keys
from scoreloom.plans.keys import KeySpace
from scoreloom.schema import MEASURES, SCORE_FIELDS, names
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import (
    open_or_create_model_store,
    read_with_inferred_schema,
    read_model,
    read_table,
    table_path,
)
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table

# The natural key of a test result within one student's scores.
RESULT_KEY_COLUMNS = ("assessment_date", "registration_number", "total_score")


def append_new_scores(
    snapshot: Snapshot, staged: DataFrame
) -> tuple[Snapshot, KeySpace]:
    """Append new staged results for stored students without rewriting existing scores.

    Each result is assigned to every student with a matching id. Results that match no stored
    student are appended to `unmatched_results`.
    """
    students = snapshot.table("students")
    scores = snapshot.table("scores")
    columns = names(SCORE_FIELDS)
    results = staged.filter(has_result()).select(
        "row_id", *to_stored_columns("cb_id", *columns)
    )

    id_counts = students.groupBy("cb_id").agg(count("*").alias("namesakes"))
    student_slots = lookup_join(students, id_counts, ["cb_id"], "inner").select(
        "cb_id",
        "student_key",
        slot_in_group(["cb_id"], "student_key", col("namesakes")).alias("slot"),
    )
    value_columns = [column for column in columns if column not in RESULT_KEY_COLUMNS]
    distinct_results = latest_per_key(
        results, ["cb_id", *RESULT_KEY_COLUMNS], ["row_id"], value_columns
    )
    candidates = lookup_join(distinct_results, student_slots, ["cb_id"], "inner")
    new_scores = get_rows_to_insert(
        scores, candidates, ["student_key", *RESULT_KEY_COLUMNS]
    )
    unmatched = exclude_keys(results, id_counts, "cb_id")
    with Workspace(snapshot.spark) as workspace:
        keys = KeySpace.measure(staged, [scores], workspace)
        inserts = keys.with_score_key(new_scores).select(
            "score_key", "student_key", *columns, "row_id"
        )
        draft = snapshot.write(
            append={"scores": inserts, "unmatched_results": unmatched}
        )
    return draft.publish(), keys


def scores_append_new(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append only new staged results for stored students, preserving their score history."""
    location = resolve_output_folder(spark, "scores_append_new", output)
    before = open_or_create_model_store(
        spark, location, data_dir, ("students", "scores")
    )
    after, keys = append_new_scores(
        before, read_with_inferred_schema(spark, data_dir, "feed_staged")
    )
    is_existing = col("score_key") <= keys.last_score_key
    return after.table("scores").select(
        when(is_existing, col("score_key")).alias("kept_key"),
        when(~is_existing, col("row_id")).alias("row_id"),
        "student_key",
        *names(SCORE_FIELDS),
    )


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Return one row per group of identical scores, with the group size in `copies`.

    The highest `score_key` is kept, so each student's latest score is unchanged.
    """
    dedup_columns = ["student_key", *names(SCORE_FIELDS)]
    return (
        scores.groupBy(*dedup_columns)
        .agg(F.max("score_key").alias("score_key"), count("*").alias("copies"))
        .select("score_key", *dedup_columns, "copies")
    )


def duplicate_scores_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scores table without exact duplicates, which the load does not remove."""
    path = table_path(
        resolve_output_folder(spark, "duplicate_scores_removal", output), "scores"
    )
    return save_table(deduplicate_scores(read_model(spark, data_dir).scores), path)


def cast_results_strictly(staged: DataFrame) -> DataFrame:
    """Cast staged results to dates and numbers; malformed values become null instead of 0."""
    source_map = {
        "assessment_date": "latest_sat_date",
        **{m.name: m.source for m in MEASURES},
    }
    typed = staged.withColumns(
        {
            "assessment_date": real_date(trim("latest_sat_date")),
            **{
                m.name: strict_real(m.source).cast(m.kind.stored_type) for m in MEASURES
            },
        }
    )
    malformed_flags = [
        (isnull(name) & ~is_blank(source)).cast("int")
        for name, source in source_map.items()
    ]
    return typed.select(
        "row_id",
        *to_stored_columns("cb_id"),
        *source_map,
        sum(malformed_flags).alias("malformed_cells"),
    )


def scores_strict_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the strictly typed staged results as a table partitioned by assessment year."""
    typed = cast_results_strictly(read_table(spark, data_dir, "feed_staged"))
    path = table_path(
        resolve_output_folder(spark, "scores_strict_typed", output), "typed_results"
    )
    with_year = typed.withColumn("assessment_year", year("assessment_date"))
    return save_table(with_year, path, ["assessment_year"]).drop("assessment_year")
