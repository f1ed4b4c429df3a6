"""Publish the standard reports as named views or tables, and refresh them after loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, lit, when

from scoreloom.plans.imports import import_staged
from scoreloom.plans.load import MatchStrategy, plan_load
from scoreloom.reports.equity import equity_gap_report
from scoreloom.reports.performance import gender_report, race_report, school_report
from scoreloom.reports.students import (
    build_full_profile,
    latest_score_report,
    profile_report,
    materialise_shared_profile,
)
from scoreloom.reports.tallies import SCHOOL_COHORT_KEYS
from scoreloom.sources.store import Snapshot, subscribe
from scoreloom.sources.tables import (
    Model,
    open_or_create_model_store,
    read_with_inferred_schema,
    read_model,
    table_path,
    union_all,
)
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table

# Report name -> (builder, SQL expression for students per row, SQL expression for total score).
STANDARD_REPORTS = {
    "student_latest_score": (latest_score_report, "1", "total_score"),
    "student_profile": (profile_report, "1", "total_score"),
    "school_performance": (school_report, "students_assessed", "avg_total_score"),
    "race_performance": (race_report, "students_assessed", "avg_total_score"),
    "gender_performance": (gender_report, "students_assessed", "avg_total_score"),
    "school_equity_gap": (
        equity_gap_report,
        "students_in_group",
        "race_avg_total_score",
    ),
}


def register_report_views(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    shared: bool = False,
) -> None:
    """Create or replace temporary views for a model's standard reports.

    The views refresh whenever this application publishes a version at `location`, so none exposes
    a partial load. Call this again to pick up loads from other applications.

    By default the views are lazy. Given an `output` folder, the current version's profile is
    materialised there, and all six reports read it instead of recomputing the latest scores.

    Use `shared` when a session reads several reports per version. They then reuse one profile per
    version from `materialise_shared_profile`, which remains in the shared folder. Each load blocks
    until that profile is saved.
    """
    model = read_model(spark, location)
    profile = (
        save_table(build_full_profile(model), table_path(output, "profile"))
        if output
        else None
    )
    _register_views(model, profile, shared=shared)
    subscribe(
        spark,
        location,
        lambda snapshot: _register_views(Model(snapshot.table), shared=shared),
    )


def _register_views(
    model: Model, profile: DataFrame | None = None, *, shared: bool = False
) -> None:
    if shared and profile is None:
        profile = materialise_shared_profile(
            model, Workspace(model.students.sparkSession)
        )
    for name, report in _build_reports(model, profile).items():
        report.createOrReplaceTempView(name)


def _build_reports(model: Model, profile: DataFrame | None) -> dict[str, DataFrame]:
    return {
        name: build_report(model, profile)
        for name, (build_report, _, _) in STANDARD_REPORTS.items()
    }


def write_reports(spark: SparkSession, model: Model, location: str) -> Snapshot:
    """Write the standard reports for readers outside this session, replacing them atomically."""
    with Workspace(spark) as workspace:
        reports = _build_reports(model, workspace.save(build_full_profile(model)))
        return Snapshot.open(spark, location).write(reports).publish()


def compute_report_totals(spark: SparkSession) -> DataFrame:
    """Return each view's current row count, student count and score sum for reconciliation."""
    queries = [
        f"SELECT '{name}' AS view_name, count(*) AS row_count,"
        f" coalesce(sum({student_count_expr}), 0) AS students_covered,"
        f" double(coalesce(sum({score_expr}), 0)) AS score_sum FROM {name}"
        for name, (_, student_count_expr, score_expr) in STANDARD_REPORTS.items()
    ]
    return spark.sql(" UNION ALL ".join(queries))


def publish_reporting_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the six standard report views and return their row and student counts."""
    register_report_views(
        spark, data_dir, resolve_output_folder(spark, "reporting_views", output)
    )
    return compute_report_totals(spark).drop("score_sum")


def live_reporting_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the views once and return their totals before and after importing the staged file."""
    location = resolve_output_folder(spark, "live_reporting_views", output)
    store = open_or_create_model_store(spark, location, data_dir)
    register_report_views(spark, location, shared=True)
    before = compute_report_totals(spark).select(lit("before").alias("moment"), "*")
    # Spark replans the whole query after each stage, so two queries cost less than a combined one.
    before = Workspace(spark).save(before)
    import_staged(
        store,
        read_with_inferred_schema(spark, data_dir, "feed_staged"),
        MatchStrategy.EITHER_KEY,
    )
    return before.union(compute_report_totals(spark).select(lit("after"), "*"))


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two school reports by student count and rounded mean total score."""
    combined = union_all(
        report.select(
            *SCHOOL_COHORT_KEYS,
            col("students_assessed").alias(f"students_{suffix}"),
            col("avg_total_score").alias(f"avg_total_{suffix}"),
        )
        for suffix, report in (("before", before), ("after", after))
    )
    count_cols = ["students_before", "students_after"]
    mean_cols = ["avg_total_before", "avg_total_after"]
    is_unchanged = equal_null(*count_cols) & equal_null(*mean_cols)
    change_kind = (
        when(isnull("students_before"), "added")
        .when(isnull("students_after"), "removed")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    return (
        combined.groupBy(*SCHOOL_COHORT_KEYS)
        .agg(*[F.max(column).alias(column) for column in (*count_cols, *mean_cols)])
        .withColumn("change_kind", change_kind)
        .fillna(0, count_cols)
    )


def report_refresh_after_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the school report with the staged import applied and diff it against the current one."""
    path = table_path(
        resolve_output_folder(spark, "report_refresh", output), "school_performance"
    )
    model = read_model(spark, data_dir)
    staged = read_with_inferred_schema(spark, data_dir, "feed_staged")
    with Workspace(spark) as workspace:
        load_plan = plan_load(model, staged, MatchStrategy.EITHER_KEY, workspace)
        refreshed = save_table(school_report(load_plan.after), path)
    return compare_reports(school_report(model), refreshed)
