"""Streaming jobs that maintain each student's latest result and the derived school report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from scoreloom.functions.feed import clean_feed, has_result, to_stored_columns
from scoreloom.functions.text import is_blank, trimmed
from scoreloom.operators.latest import latest_per_key
from scoreloom.reports.tallies import (
    SCHOOL_COHORT_KEYS,
    Scorecard,
    roll_up_aggregates,
    alias_columns,
)
from scoreloom.schema import THRESHOLDS
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import union_all
from scoreloom.sources.workspace import resolve_output_folder
from scoreloom.streaming.runner import process_available_batches, read_feed_stream
from scoreloom.streaming.state import KeyedTable

LATEST_RESULTS = KeyedTable("latest_results", ["cb_id"])
COUNTED_STUDENTS = KeyedTable("counted_students", ["cb_id"])
SCHOOL_REPORT = "school_performance"

_SCORECARD = Scorecard(thresholds=THRESHOLDS, decimals=2)


def latest_results(
    raw_feed: DataFrame, value_columns: list[Column], **aggregates: Column
) -> DataFrame:
    """Return `value_columns` from the latest cleaned row with a result for each student id.

    Rows are ordered by test date, file date and row id, so arrival order does not matter.
    """
    order_by = ["assessment_date", "file_date", "row_id"]
    results = (
        clean_feed(raw_feed)
        .filter(~is_blank("cb_id") & has_result())
        .select(
            "file_date",
            "row_id",
            *to_stored_columns("cb_id", "assessment_date"),
            *value_columns
        )
    )
    return latest_per_key(
        results, ["cb_id"], order_by, results.drop("cb_id").columns, **aggregates
    )


def stream_latest_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each student's latest result, handling late and revised results."""
    measures = ["total_score", "ebrw_score", "math_section_score"]
    feed = read_feed_stream(spark, data_dir)
    updates = latest_results(feed, to_stored_columns(*measures), rows_seen=count("*"))
    location = resolve_output_folder(spark, "stream_latest_score", output)
    return LATEST_RESULTS.read(
        process_available_batches(updates, LATEST_RESULTS.upsert, location)
    ).select("cb_id", "row_id", "file_date", "assessment_date", *measures, "rows_seen")


def move_students(snapshot: Snapshot, changed: DataFrame) -> Snapshot:
    """Retract changed students from their previous group aggregates and add them to the new ones."""
    sums = _SCORECARD.sums()

    def aggregate_deltas(students: DataFrame, sign: int) -> DataFrame:
        groups = students.dropna(subset="total_score").groupBy(*SCHOOL_COHORT_KEYS)
        return groups.agg(
            *alias_columns({name: value * sign for name, value in sums.items()})
        )

    draft = COUNTED_STUDENTS.upsert(snapshot, changed)
    changed = draft.last_appended(COUNTED_STUDENTS.name)
    partial_aggregates = [aggregate_deltas(changed, +1)]
    if SCHOOL_REPORT in snapshot:
        partial_aggregates.append(snapshot.table(SCHOOL_REPORT))
        partial_aggregates.append(
            aggregate_deltas(COUNTED_STUDENTS.read(snapshot, only=changed), -1)
        )
    report = (
        roll_up_aggregates(
            union_all(partial_aggregates).groupBy(*SCHOOL_COHORT_KEYS), list(sums)
        )
        .filter(col("students") > 0)
        .select(*SCHOOL_COHORT_KEYS, *_SCORECARD.figures(), *sums)
    )
    return draft.write({SCHOOL_REPORT: report})


def stream_school_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the school report incrementally; a newer result can also change a student's school."""
    value_columns = [
        trimmed("ai_name").alias("school_name"),
        *to_stored_columns("cohort_year", "total_score"),
    ]
    updates = latest_results(read_feed_stream(spark, data_dir), value_columns).select(
        "cb_id", *SCHOOL_COHORT_KEYS, "total_score"
    )
    location = resolve_output_folder(spark, "stream_school_performance", output)
    return (
        process_available_batches(updates, move_students, location)
        .table(SCHOOL_REPORT)
        .drop(*_SCORECARD.sums())
    )
