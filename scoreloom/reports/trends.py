"""School performance trends across cohorts and years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lag,
    lead,
    lit,
    when,
)

from scoreloom.functions.dates import real_date
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.latest import latest_per_key
from scoreloom.operators.ranking import with_preceding_weight
from scoreloom.reports.performance import compute_performance
from scoreloom.reports.tallies import (
    SCHOOL_COHORT_KEYS,
    Scorecard,
    roll_up_aggregates,
    aggregate_students,
)
from scoreloom.sources.tables import read_model

MIN_RANKED_STUDENTS = 10


def school_rank_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools by average total score per cohort and compare with the prior year's cohort."""
    schools = (
        compute_performance(
            read_model(spark, data_dir), SCHOOL_COHORT_KEYS, Scorecard()
        )
        .dropna(subset=SCHOOL_COHORT_KEYS)
        .filter(col("students_assessed") >= MIN_RANKED_STUDENTS)
    )
    avg_score = col("avg_total_score")
    rank_keys = ["cohort_year", "avg_total_score"]
    ranks = with_preceding_weight(
        schools.groupBy(*rank_keys).count(),
        group=["cohort_year"],
        blocks=[-floor(avg_score * 100)],
        order=avg_score.desc(),
        weight=col("count"),
    ).select(*rank_keys, (col("weight_before") + 1).cast("int").alias("cohort_rank"))

    school_window = Window.partitionBy("school_name").orderBy("cohort_year")
    is_consecutive = lag("cohort_year").over(school_window) + 1 == col("cohort_year")
    return (
        lookup_join(schools, ranks, rank_keys, nulls_match=True)
        .withColumns(
            {
                "previous_avg_total": when(
                    is_consecutive, lag(avg_score).over(school_window)
                ),
                "previous_rank": when(
                    is_consecutive, lag("cohort_rank").over(school_window)
                ),
            }
        )
        .withColumn("avg_change", avg_score - col("previous_avg_total"))
    )


def school_performance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return school performance as of the end of each year in which a test was taken.

    A student's latest score in a year is valid until the next year in which they have a score.
    Students are aggregated per validity interval first, so only the aggregates are exploded
    across the years in each interval.
    """
    model = read_model(spark, data_dir)
    scorecard = Scorecard(thresholds=(1200,))
    dated_scores = (
        model.scores.withColumn("test_date", real_date("assessment_date"))
        .dropna(subset="test_date")
        .withColumn("from_year", F.year("test_date"))
    )
    dedup_keys = ["student_key", "from_year"]
    order_columns = ["test_date", "score_key"]
    yearly_scores = (
        latest_per_key(dated_scores, dedup_keys, order_columns, ["total_score"])
        .withColumn(
            "until_year",
            lead("from_year").over(
                Window.partitionBy("student_key").orderBy("from_year")
            ),
        )
        .join(model.students, "student_key", "semi")
    )
    assessed = yearly_scores.dropna(subset="total_score").join(
        model.demographics, "student_key", "left"
    )
    interval_aggs = aggregate_students(
        model,
        assessed,
        [*SCHOOL_COHORT_KEYS, "from_year", "until_year"],
        **scorecard.sums()
    )

    # There are at most 9,999 distinct years, so collecting them into one array is safe.
    test_years = yearly_scores.agg(collect_set("from_year")).scalar()
    year = col("as_of_year")
    as_of_aggs = (
        interval_aggs.withColumn("test_years", test_years)
        .withColumn("as_of_year", explode("test_years"))
        .filter(
            (year >= col("from_year")) & coalesce(year < col("until_year"), lit(True))
        )
    )
    yearly_aggs = roll_up_aggregates(
        as_of_aggs.groupBy("as_of_year", *SCHOOL_COHORT_KEYS), list(scorecard.sums())
    )
    return yearly_aggs.select("as_of_year", *SCHOOL_COHORT_KEYS, *scorecard.figures())
