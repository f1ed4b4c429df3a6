"""Streaming upserts from the feed into the four model tables, keyed by student id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, trim

from scoreloom.functions.feed import clean_feed
from scoreloom.functions.text import is_blank
from scoreloom.operators.joins import lookup_join
from scoreloom.plans.backlog import feed_nights
from scoreloom.plans.load import (
    MatchStrategy,
    find_new_schools,
    plan_load,
    quarantine_rows,
)
from scoreloom.plans.roster import build_roster
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import Model, open_or_create_model_store
from scoreloom.sources.workspace import Workspace, resolve_output_folder
from scoreloom.streaming.runner import process_available_batches, read_feed_stream

# All received rows are retained because one file date can span multiple micro-batches.
RECEIVED_ROWS = "received_rows"


def upsert_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
    """Upsert a micro-batch so that the model does not depend on how rows were batched or ordered.

    Only the latest file date is kept for each id. Rows older than the stored file date are
    skipped, and rows with the same date are loaded together with those already received for it.
    School names are taken from all rows with an id, including skipped ones; otherwise the schools
    would depend on whether superseded rows arrived before or after their replacements.
    """
    model = Model(snapshot.table)
    draft = snapshot.write(append={RECEIVED_ROWS: batch})
    batch_rows = draft.last_appended(RECEIVED_ROWS)
    rows_to_load = rows_with_id = _filter_rows_with_id(batch_rows)
    with Workspace(snapshot.spark) as workspace:
        if "file_date" in model.students.columns:
            rows_to_load = workspace.save(
                _get_rows_to_reload(rows_with_id, model, draft.table(RECEIVED_ROWS))
            )
        load = plan_load(
            model,
            clean_feed(rows_to_load),
            MatchStrategy.STUDENT_ID,
            workspace,
            night="file_date",
        )
        added_schools = find_new_schools(model.schools, rows_with_id, lit(1)).drop(
            "night"
        )
        appends = {
            "schools": added_schools,
            **quarantine_rows(batch_rows, MatchStrategy.STUDENT_ID),
        }
        return load.write(draft, append=appends)


def _filter_rows_with_id(raw_feed: DataFrame) -> DataFrame:
    return raw_feed.filter(~is_blank("cb_id")).withColumn("cb_id", trim("cb_id"))


def _get_rows_to_reload(
    rows_with_id: DataFrame, model: Model, received_rows: DataFrame
) -> DataFrame:
    """Return received rows for each id's latest file date in the batch, unless a later is stored."""
    stored_dates = model.students.groupBy("cb_id").agg(
        F.max("file_date").alias("stored_night")
    )
    reload_keys = (
        rows_with_id.groupBy("cb_id")
        .agg(F.max("file_date").alias("file_date"))
        .join(stored_dates, "cb_id", "left")
        .filter(isnull("stored_night") | (col("file_date") >= col("stored_night")))
    )
    # The filter lets the scan skip the files of all other file dates.
    candidate_rows = _filter_rows_with_id(
        received_rows.filter(col("file_date").isin(feed_nights(rows_with_id)))
    )
    return lookup_join(candidate_rows, reload_keys, ["cb_id", "file_date"], "semi")


def stream_nightly_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed stream into the model, keeping each student's latest file date."""
    location = resolve_output_folder(spark, "stream_nightly_import", output)
    open_or_create_model_store(spark, location, data_dir)
    snapshot = process_available_batches(
        read_feed_stream(spark, data_dir), upsert_batch, location
    )
    students = build_roster(Model(snapshot.table))
    leading_columns = ["kept_key", "cb_id", "file_date"]
    return students.select(
        *leading_columns, *students.drop(*leading_columns, "latest_date").columns
    )
