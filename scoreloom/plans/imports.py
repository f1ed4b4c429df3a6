"""Import one staged file into all four tables in a single atomic commit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from scoreloom.plans.load import MatchStrategy, plan_load, quarantine_rows
from scoreloom.plans.roster import build_roster
from scoreloom.schema import MODEL_TABLES
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import (
    Model,
    open_or_create_model_store,
    read_with_inferred_schema,
    read_model,
    count_table_rows,
    union_all,
)
from scoreloom.sources.workspace import Workspace, resolve_output_folder


def import_staged(
    snapshot: Snapshot, staged: DataFrame, strategy: MatchStrategy
) -> Snapshot:
    """Load a cleaned file and publish the result as the model's next version.

    The version includes a `last_import` table with counts of retained, deleted and inserted rows.
    When matching on student id alone, rows without one are quarantined in `unkeyed_rows`.
    """
    with Workspace(snapshot.spark) as workspace:
        plan = plan_load(Model(snapshot.table), staged, strategy, workspace)
        draft = plan.write(snapshot, append=quarantine_rows(staged, strategy))
        lifetimes = plan.lifetimes(
            {name: (name, "true") for name in MODEL_TABLES}, draft
        )
        summary = {"last_import": lifetimes.withColumnRenamed("counted", "table_name")}
        return draft.write(summary).publish()


def summarise_import(snapshot: Snapshot) -> DataFrame:
    """Return each table's counts from the last import alongside its published row count."""
    conditions = {
        "rows_before": isnull("added_on"),
        "rows_removed": isnotnull("replaced_on"),
        "rows_added": isnotnull("added_on"),
    }
    planned_counts = [
        coalesce(F.sum(when(condition, col("rows"))), lit(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        union_all(
            [
                snapshot.table("last_import"),
                count_table_rows(Model(snapshot.table).tables()),
            ]
        )
        .groupBy("table_name")
        .agg(*planned_counts, F.sum("row_count").alias("rows_after"))
    )


def nightly_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the staged file into the four tables and return the summary counts."""
    staged = read_with_inferred_schema(spark, data_dir, "feed_staged")
    location = resolve_output_folder(spark, "nightly_import", output)
    before = open_or_create_model_store(spark, location, data_dir)
    return summarise_import(import_staged(before, staged, MatchStrategy.EITHER_KEY))


def import_by_student_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the staged file by student id alone, leaving a school's other students unchanged."""
    staged = read_with_inferred_schema(spark, data_dir, "feed_staged")
    location = resolve_output_folder(spark, "import_by_student_id", output)
    before = open_or_create_model_store(spark, location, data_dir)
    after = import_staged(before, staged, MatchStrategy.STUDENT_ID)
    return build_roster(Model(after.table)).drop("file_date", "latest_date")


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return count_table_rows(read_model(spark, data_dir).tables())
