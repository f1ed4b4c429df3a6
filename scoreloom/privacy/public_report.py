"""Public report of school results by race/ethnicity, with small-cell suppression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from scoreloom.reports.performance import compute_performance
from scoreloom.reports.tallies import SCHOOL_COHORT_KEYS, Scorecard
from scoreloom.sources.delimited import CSV_OPTIONS
from scoreloom.sources.tables import Model, read_model, table_path
from scoreloom.sources.workspace import resolve_output_folder, save_table

# Metrics are suppressed for groups with fewer students than this.
MIN_GROUP_SIZE = 10


def build_suppressed_equity_report(model: Model) -> DataFrame:
    """Compute metrics per school, cohort and race/ethnicity, with nulls for small groups."""
    group_keys = [*SCHOOL_COHORT_KEYS, "race_ethnicity"]
    report = (
        compute_performance(
            model, group_keys, Scorecard(thresholds=(1200,), decimals=2)
        )
        .dropna(subset=SCHOOL_COHORT_KEYS)
        .withColumnRenamed("students_assessed", "students_in_group")
    )
    is_suppressed = col("students_in_group") < MIN_GROUP_SIZE
    metrics = [
        when(~is_suppressed, col(name)).alias(name)
        for name in report.columns[len(group_keys) :]
    ]
    return report.select(*group_keys, is_suppressed.alias("suppressed"), *metrics)


def public_equity_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report, suppressing small groups, as a table and as CSV partitioned by cohort."""
    output_dir = resolve_output_folder(spark, "public_equity_report", output)
    report = save_table(
        build_suppressed_equity_report(read_model(spark, data_dir)),
        table_path(output_dir, "equity_report"),
    )
    report.write.options(**CSV_OPTIONS).partitionBy("cohort_year").csv(
        f"{output_dir}/csv"
    )
    return report
