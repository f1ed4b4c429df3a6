"""Per-table loads of the staged file, for inspecting how the nightly import affects each table.

Every job writes the updated tables as `NAME.parquet` to its output folder and leaves the stored
model unchanged. `kept_key` identifies pre-existing rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from scoreloom.operators.upsert import upsert
from scoreloom.plans.keys import KeySpace
from scoreloom.plans.load import MatchStrategy, find_new_schools, plan_load
from scoreloom.schema import DEMOGRAPHIC_FIELDS, SCORE_FIELDS, STUDENT_FIELDS, names
from scoreloom.sources.tables import (
    Model,
    read_with_inferred_schema,
    read_model,
    table_path,
    union_all,
)
from scoreloom.sources.workspace import (
    Workspace,
    resolve_output_folder,
    save_table,
    run_concurrently,
)


def schools_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert staged school names that are missing from the schools table."""
    schools = read_model(spark, data_dir).schools
    new_schools = find_new_schools(
        schools, read_with_inferred_schema(spark, data_dir, "feed_staged"), lit(1)
    )
    updated = schools.withColumn("is_new", lit(False)).unionByName(
        new_schools.select(*schools.columns, lit(True).alias("is_new"))
    )
    return save_table(
        updated,
        table_path(resolve_output_folder(spark, "schools_load", output), "schools"),
    )


def students_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace students that match the staged file on ID or school code."""
    updated_model, keys = _load_tables(spark, data_dir, output, "students")
    is_existing = col("student_key") <= keys.last_student_key
    return updated_model.students.select(
        when(is_existing, col("student_key")).alias("kept_key"),
        *names(STUDENT_FIELDS),
        when(is_existing, 0).otherwise(col("staged_rows")).alias("staged_rows"),
    )


def demographics_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each reloaded student's demographics from the latest row matching either key."""
    updated_model, keys = _load_tables(
        spark, data_dir, output, "students", "demographics"
    )
    is_existing = col("student_key") <= keys.last_student_key
    return _with_new_student_ids("demographics", updated_model, keys).select(
        when(is_existing, col("student_key")).alias("kept_key"),
        "cb_id",
        "school_code",
        _source_row_id(is_existing),
        *names(DEMOGRAPHIC_FIELDS),
    )


def scores_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the scores of reloaded students with the staged results."""
    updated_model, keys = _load_tables(spark, data_dir, output, "students", "scores")
    is_existing = col("score_key") <= keys.last_score_key
    return _with_new_student_ids("scores", updated_model, keys).select(
        when(is_existing, col("score_key")).alias("kept_key"),
        _source_row_id(is_existing),
        "cb_id",
        "school_code",
        *names(SCORE_FIELDS),
    )


def _load_tables(
    spark: SparkSession, data_dir: str, output: str | None, *tables: str
) -> tuple[Model, KeySpace]:
    """Load and write `tables`: the students table followed by any child tables.

    The returned model also exposes each child table's inserted rows, with their student IDs, as
    `new_NAME`. These are left in the shared folder because the job's result reads from them.
    """
    output = resolve_output_folder(spark, f"{tables[-1]}_load", output)
    model = read_model(spark, data_dir)
    staged = read_with_inferred_schema(spark, data_dir, "feed_staged")
    with Workspace(spark) as workspace:
        plan = plan_load(model, staged, MatchStrategy.EITHER_KEY, workspace)
        updated = plan.after.tables(["students"])
        inserts = {}
        id_columns = MatchStrategy.EITHER_KEY.value
        for name in tables[1:]:
            inserts[f"new_{name}"] = new_rows = Workspace(spark).save(
                plan.added(name, *id_columns)
            )
            existing = model.table(name)
            updated[name] = upsert(
                existing, plan.departures, new_rows.drop(*id_columns), "student_key"
            )
        writes = [
            partial(save_table, updated[name], table_path(output, name))
            for name in tables
        ]
        saved_tables = dict(zip(tables, run_concurrently(spark, *writes), strict=True))
    return Model((saved_tables | inserts).get), plan.keys


def _with_new_student_ids(name: str, model: Model, keys: KeySpace) -> DataFrame:
    """Return a saved table with the student's `cb_id` and `school_code` on its inserted rows."""
    is_existing = isnull("student_key") | (col("student_key") <= keys.last_student_key)
    return union_all(
        [model.table(name).filter(is_existing), model.table(f"new_{name}")]
    )


def _source_row_id(is_existing: Column) -> Column:
    return when(~is_existing, col("row_id")).alias("row_id")
