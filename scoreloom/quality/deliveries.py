"""Compare each nightly delivery with earlier ones: duplicates, lag, drift and score revisions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lag,
    last,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from scoreloom.functions.codes import GRADE, flag
from scoreloom.functions.dates import parse_date
from scoreloom.functions.feed import looks_cleaned, select_valid_results
from scoreloom.functions.numbers import safe_divide, valid_total
from scoreloom.functions.text import fingerprint, stripped, trimmed
from scoreloom.operators.histograms import with_cumulative_counts, quantile
from scoreloom.operators.ranking import id_blocks
from scoreloom.schema import FEED_COLUMNS, RACE_FLAGS, TOTAL_SCALE, sources
from scoreloom.sources.tables import read_table, union_all

LATE_AFTER_DAYS = 30


def _seen_on_an_earlier_night(key: str) -> Column:
    """Flag keys seen earlier. Expects one row per key and file date, which bounds window size."""
    return col("file_date") > F.min("file_date").over(Window.partitionBy(key))


def _sum_where(condition: Column, value: Column | int) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def already_cleaned_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect already cleaned deliveries and count the values a second cleanup would erase."""
    race_flags = [stripped(column) for column in sources(RACE_FLAGS)]
    return (
        read_table(spark, data_dir, "feed_raw")
        .groupBy("file_date")
        .agg(
            count("*").alias("row_count"),
            count_if(looks_cleaned()).alias("cleaned_rows"),
            F.sum(sum((value == "1").cast("int") for value in race_flags)).alias(
                "flags_at_risk"
            ),
            count_if(stripped("latest_sat_grade").isin(*GRADE.spellings)).alias(
                "grades_at_risk"
            ),
        )
        .withColumn("already_cleaned", col("cleaned_rows") == col("row_count"))
    )


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, re-sent, unkeyed, known-student and new-student rows per delivery."""
    distinct_rows = (
        read_table(spark, data_dir, "feed_raw")
        .groupBy(
            fingerprint(FEED_COLUMNS).alias("content"),
            trimmed("cb_id").alias("cb_id"),
            "file_date",
        )
        .agg(count("*").alias("copies"))
        .withColumn("resent", _seen_on_an_earlier_night("content"))
    )
    counts_by_student = (
        distinct_rows.groupBy("cb_id", "file_date")
        .agg(
            F.sum("copies").alias("rows"),
            count_if("resent").alias("resent"),
            count_if(~col("resent")).alias("fresh"),
        )
        .withColumn("known", _seen_on_an_earlier_night("cb_id"))
    )
    has_key = col("cb_id").isNotNull()
    is_known = col("known")
    new_row_count = col("fresh")
    return counts_by_student.groupBy("file_date").agg(
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") - col("resent") - new_row_count).alias("repeated_rows"),
        F.sum("resent").alias("resent_rows"),
        _sum_where(~has_key, new_row_count).alias("unkeyed_rows"),
        _sum_where(has_key & is_known, new_row_count).alias("known_student_rows"),
        _sum_where(has_key & ~is_known, new_row_count).alias("new_student_rows"),
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag in days until each result's first delivery, per test date."""
    lag_counts = (
        read_table(spark, data_dir, "feed_raw")
        .groupBy(
            trimmed("cb_id").alias("cb_id"),
            parse_date("latest_sat_date").alias("test_date"),
        )
        .agg(F.min("file_date").alias("delivered"))
        .dropna()
        .groupBy("test_date", datediff("delivered", "test_date").alias("lag"))
        .agg(count("*").alias("results"))
    )
    return (
        with_cumulative_counts(lag_counts, ["test_date"], "lag", "results")
        .groupBy("test_date")
        .agg(
            F.sum("results").alias("result_count"),
            F.min("lag").alias("min_lag_days"),
            quantile("lag", 0.5).alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
            _sum_where(col("lag") > LATE_AFTER_DAYS, col("results")).alias(
                "late_results"
            ),
        )
    )


def delivery_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance of each delivery's totals from all earlier totals."""
    histograms = (
        read_table(spark, data_dir, "feed_raw")
        .groupBy("file_date", valid_total("latest_sat_total").alias("total"))
        .count()
        .dropna()
        .groupBy("file_date")
        # The score scale has 1,201 values, which bounds the size of each delivery's histogram.
        .agg(map_from_entries(collect_list(struct("total", "count"))).alias("counts"))
    )
    score_range = sequence(*map(lit, TOTAL_SCALE))
    history_window = Window.partitionBy("total").orderBy("file_date")
    dense_counts = (
        histograms.select("file_date", "counts", explode(score_range).alias("total"))
        .withColumn("tonight", coalesce(try_element_at("counts", "total"), lit(0)))
        .withColumn("earlier", F.sum("tonight").over(history_window) - col("tonight"))
    )
    date_window = Window.partitionBy("file_date")

    def cdf(count_column: str) -> Column:
        return safe_divide(
            F.sum(count_column).over(date_window.orderBy("total")),
            F.sum(count_column).over(date_window),
        )

    def weighted_mean(count_column: str) -> Column:
        return safe_divide(F.sum(col(count_column) * col("total")), F.sum(count_column))

    return (
        dense_counts.withColumn("apart", F.abs(cdf("tonight") - cdf("earlier")))
        .groupBy("file_date")
        .agg(
            F.sum("tonight").alias("total_count"),
            weighted_mean("tonight").alias("avg_total"),
            F.sum("earlier").alias("earlier_count"),
            weighted_mean("earlier").alias("earlier_avg_total"),
            F.max("apart").alias("distance"),
        )
    )


def find_changed_totals(raw_feed: DataFrame) -> DataFrame:
    """Return rows whose total differs from the previous delivery of that student and test date.

    A result can be redelivered any number of times, so to limit skew its rows are not sorted in a
    single partition. Rows are compared within blocks of consecutive row IDs, then only the first
    row of each block is compared with the last row of the previous one, in successively larger blocks.
    """
    result_keys = ["cb_id", "test_date"]
    marked_revised = flag("latest_sat_revised").eqNullSafe(1).alias("marked_revised")
    results = select_valid_results(raw_feed, "row_id", "file_date", marked_revised)
    results = results.withColumnRenamed("total_score", "new_total")
    pending = results.withColumn("ends_with", col("new_total"))
    comparisons = []
    block_keys = ["file_date", *id_blocks("row_id")]
    for level_keys in (block_keys, block_keys[:-1], []):
        window = Window.partitionBy(*result_keys, *level_keys).orderBy(
            "file_date", "row_id"
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        previous_total = lag("ends_with").over(window)
        last_total = last("ends_with").over(full_window)
        comparisons.append(
            pending.withColumns({"old_total": previous_total, "ends_with": last_total})
        )
        pending = comparisons[-1].filter(isnull("old_total"))
    return (
        union_all(comparisons)
        .filter(col("old_total") != col("new_total"))
        .select(
            "row_id",
            *result_keys,
            "file_date",
            "old_total",
            "new_total",
            "marked_revised"
        )
    )


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a previously delivered total and whether it was flagged as revised."""
    return find_changed_totals(read_table(spark, data_dir, "feed_raw"))
