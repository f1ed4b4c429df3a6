"""Hourly volume and data quality metrics for the incoming feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, unix_date, unix_seconds, window

from scoreloom.functions.text import is_blank
from scoreloom.sources.workspace import resolve_output_folder
from scoreloom.streaming.runner import process_available_batches, read_feed_stream
from scoreloom.streaming.state import KeyedTable

ARRIVALS = KeyedTable("arrivals", ["window_start", "file_date"])

_SECONDS_PER_DAY = 86_400


def count_hourly_arrivals(raw_feed: DataFrame) -> DataFrame:
    """Count rows per file date and UTC arrival hour, regardless of the session time zone."""
    utc_day = floor(unix_seconds("window_start") / _SECONDS_PER_DAY)
    counts = {
        "row_count": F.count("*"),
        "unkeyed_rows": count_if(is_blank("cb_id")),
        "rows_without_total": count_if(is_blank("latest_sat_total")),
    }
    return (
        raw_feed.groupBy(window("received_at", "1 hour"), "file_date")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .select(col("window.start").alias("window_start"), "file_date", *counts)
        .withColumn("is_late", utc_day > unix_date("file_date"))
    )


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an hourly table of row counts, missing ids, missing totals and late arrivals."""
    location = resolve_output_folder(spark, "stream_arrival_monitor", output)
    updates = count_hourly_arrivals(read_feed_stream(spark, data_dir))
    return ARRIVALS.read(process_available_batches(updates, ARRIVALS.upsert, location))
