"""Student-level reports (one row per student) that the other reports build on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from scoreloom.operators.joins import lookup_join, with_sort_merge_hint
from scoreloom.operators.latest import latest_per_key
from scoreloom.reports.tallies import AVERAGE_NAMES
from scoreloom.schema import DEMOGRAPHIC_FIELDS, SCORE_FIELDS, STUDENT_FIELDS, names
from scoreloom.sources.tables import Model, read_model
from scoreloom.sources.workspace import Workspace

# Dates compare as strings, so an unparseable value such as 'unknown' sorts after every valid date.
SCORE_RECENCY_ORDER = ("assessment_date", "score_key")

# Demographic columns that the standard reports group by.
_GROUPING_COLUMNS = ("school_id", "cohort_year", "gender", "aggregate_race_ethnicity")


def get_latest_scores(
    scores: DataFrame, extra_cols: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return the date, score key and `extra_cols` of the latest score for each student key."""
    return latest_per_key(
        scores, ["student_key"], SCORE_RECENCY_ORDER, extra_cols, **aggregates
    )


def _select_identities(model: Model) -> DataFrame:
    students = model.students.select("student_key", *names(STUDENT_FIELDS))
    return students.withColumnRenamed("school_code", "student_code")


def _select_demographics(model: Model) -> DataFrame:
    return model.demographics.select("student_key", *names(DEMOGRAPHIC_FIELDS))


def build_full_profile(model: Model) -> DataFrame:
    """Build one row per student with every column that the standard reports need.

    The result can be computed once and passed to each report as `profile`. Without it, a report
    reads only the columns it needs from the model.
    """
    score_cols = names(SCORE_FIELDS)
    latest_scores = get_latest_scores(model.scores, score_cols).select(
        "student_key", "score_key", *score_cols
    )
    schools = model.schools.select("school_id", "school_name")
    demographics = lookup_join(_select_demographics(model), schools, ["school_id"])
    return (
        _select_identities(model)
        .join(with_sort_merge_hint(demographics), "student_key", "left")
        .join(with_sort_merge_hint(latest_scores), "student_key", "left")
    )


def materialise_shared_profile(model: Model, workspace: Workspace) -> DataFrame:
    """Return the full profile, eagerly materialising the columns reports group by and average.

    Queries that use only those columns scan just the saved table. Names, addresses and subscores,
    which make up most of the profile's width, are joined in only when a query references them.
    """
    latest_scores = get_latest_scores(model.scores, list(AVERAGE_NAMES))
    materialised_cols = [*_GROUPING_COLUMNS, "score_key", *AVERAGE_NAMES]
    materialised = workspace.save(
        model.students.select("student_key")
        .join(with_sort_merge_hint(_select_demographics(model)), "student_key", "left")
        .join(with_sort_merge_hint(latest_scores), "student_key", "left")
        .select("student_key", *materialised_cols)
    )
    profile = build_full_profile(model)
    # The keys are already unique, but Spark prunes an unused left join only if the plan proves it.
    details = profile.drop(*materialised_cols).dropDuplicates(["student_key"])
    return materialised.join(
        with_sort_merge_hint(details), "student_key", "left"
    ).select(profile.columns)


def latest_score_report(model: Model, profile: DataFrame | None = None) -> DataFrame:
    """Build the `student_latest_score` report from the given model."""
    identities = _select_identities(model)
    score_cols = ["score_key", *names(SCORE_FIELDS)]
    if profile is None:
        profile = identities.join(
            with_sort_merge_hint(get_latest_scores(model.scores, score_cols)),
            "student_key",
        )
    return profile.filter(isnotnull("score_key")).select(
        *identities.columns, *score_cols
    )


def profile_report(model: Model, profile: DataFrame | None = None) -> DataFrame:
    """Build the `student_profile` report from the given model."""
    return (build_full_profile(model) if profile is None else profile).drop(
        "school_id", "score_key"
    )


def get_assessed_students(
    model: Model, measures: Sequence[str] = (), profile: DataFrame | None = None
) -> DataFrame:
    """Return the students counted in reports: those whose latest score has a non-null total.

    Each row has the student's ID and demographics, and the total and other `measures` of that score.
    """
    has_total = col("total_score").isNotNull()
    if profile is not None:
        return profile.filter(has_total)
    latest_scores = get_latest_scores(model.scores, ["total_score", *measures])
    return (
        model.students.select("student_key", "cb_id")
        .join(with_sort_merge_hint(latest_scores.filter(has_total)), "student_key")
        .join(with_sort_merge_hint(_select_demographics(model)), "student_key", "left")
    )


def student_latest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's latest score record, excluding students without scores."""
    return latest_score_report(read_model(spark, data_dir))


def student_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one wide row per student: identity, demographics, school and latest score."""
    return profile_report(read_model(spark, data_dir))
