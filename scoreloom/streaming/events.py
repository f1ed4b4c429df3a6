"""Deduplicated event streams: new results and alerts for students reaching a score threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit

from scoreloom.functions.feed import select_valid_results
from scoreloom.functions.numbers import valid_total
from scoreloom.functions.text import trimmed
from scoreloom.schema import THRESHOLDS, TOTAL_SCALE
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import Model, read_model
from scoreloom.sources.workspace import Workspace, resolve_output_folder
from scoreloom.streaming.runner import process_available_batches, read_feed_stream
from scoreloom.streaming.state import deduplicate_stream


def stream_distinct_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each distinct result once, dropping redeliveries even if formatted differently."""
    new_results = deduplicate_stream(
        select_valid_results(read_feed_stream(spark, data_dir))
    )

    def append_results(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        return snapshot.write(append={"results": batch})

    location = resolve_output_folder(spark, "stream_distinct_results", output)
    return process_available_batches(new_results, append_results, location).table(
        "results"
    )


def get_best_stored_totals(model: Model) -> DataFrame:
    """Return the highest in-range stored total per student id, across all students sharing it."""
    return (
        model.scores.filter(col("total_score").between(*TOTAL_SCALE))
        .groupBy("student_key")
        .agg(F.max("total_score").alias("best"))
        .join(model.students, "student_key")
        .groupBy("cb_id")
        .agg(F.max("best").alias("stored_best"))
    )


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert the first time an existing student's total reaches 1200, 1400 or 1500."""
    thresholds_reached = (
        read_feed_stream(spark, data_dir)
        .select(
            trimmed("cb_id").alias("cb_id"),
            valid_total("latest_sat_total").alias("total"),
        )
        .withColumn("threshold", explode(lit(list(THRESHOLDS))))
        .filter(isnotnull("cb_id") & (col("total") >= col("threshold")))
        .drop("total")
    )
    location = resolve_output_folder(spark, "stream_threshold_alerts", output)
    with Workspace(spark) as workspace:
        best_totals = workspace.save(
            get_best_stored_totals(read_model(spark, data_dir))
        )

        def append_alerts(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
            # Materialize first: a join may skip input, but streaming state needs a full batch read.
            alerts = (
                workspace.save(batch)
                .join(best_totals, "cb_id")
                .filter("stored_best < threshold")
            )
            return snapshot.write(append={"alerts": alerts})

        return process_available_batches(
            deduplicate_stream(thresholds_reached), append_alerts, location
        ).table("alerts")
