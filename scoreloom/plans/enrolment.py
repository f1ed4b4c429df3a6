"""School enrolment history per student (SCD Type 2), which the overwriting load does not retain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number

from scoreloom.functions.feed import to_stored_columns
from scoreloom.operators.latest import latest_per_key
from scoreloom.sources.tables import read_table, table_path
from scoreloom.sources.workspace import resolve_output_folder, save_table


def build_enrolment_periods(raw_feed: DataFrame) -> DataFrame:
    """Collapse a student's consecutive nightly records with the same school code into one row.

    `valid_to` is exclusive. Records are first deduplicated to the last row per student and file
    date, so no window partition has more rows than there are file dates.
    """
    enrolments = raw_feed.select(
        "row_id", "file_date", *to_stored_columns("cb_id", "school_code")
    ).dropna()
    latest_per_date = latest_per_key(
        enrolments, ["cb_id", "file_date"], ["row_id"], ["school_code"]
    )
    window = Window.partitionBy("cb_id").orderBy("file_date")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = latest_per_date.withColumns(
        {
            "previous_school_code": lag("school_code").over(window),
            "position": row_number().over(window),
            "past_the_end": count("*").over(full_window) + 1,
        }
    ).filter(~col("school_code").eqNullSafe(col("previous_school_code")))
    next_start = coalesce(lead("position").over(window), "past_the_end")
    return period_starts.select(
        "cb_id",
        row_number().over(window).alias("spell_number"),
        "school_code",
        "previous_school_code",
        col("file_date").alias("valid_from"),
        lead("file_date").over(window).alias("valid_to"),
        (next_start - col("position")).alias("nights_seen"),
    )


def enrolment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save each student's school enrolment history from the nightly files."""
    path = table_path(
        resolve_output_folder(spark, "enrolment_history", output), "enrolment_history"
    )
    return save_table(
        build_enrolment_periods(read_table(spark, data_dir, "feed_raw")), path
    )
