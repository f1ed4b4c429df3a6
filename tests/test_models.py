"""Test the fitted models against dense NumPy solutions and on held-out students."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from scoreloom.models.clusters import skill_profile_clusters
from scoreloom.models.effects import school_and_date_effects
from scoreloom.models.linear import LinearModel
from scoreloom.models.retake_forecast import RetakeForecast, retake_threshold_forecast
from scoreloom.models.total_estimate import estimated_total, missing_total_estimate
from scoreloom.models.value_added import school_value_added
from scoreloom.reports.sql import LATEST_SCORES, SITTINGS
from scoreloom.schema import SKILLS, names
from scoreloom.sources.tables import read_model, create_local_table
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.made_up import read_rows, write_tables

VALID_SKILLS_PREDICATE = " AND ".join(
    f"{skill} BETWEEN 1 AND 15" for skill in names(SKILLS)
)


def least_squares(
    features: np.ndarray, labels: np.ndarray, train_mask=slice(None)
) -> np.ndarray:
    design = np.column_stack([np.ones(len(features)), features])
    return design @ np.linalg.lstsq(design[train_mask], labels[train_mask])[0]


def test_effects_match_dense_ridge_solution(spark, data_dir):
    sittings = run_sql(
        data_dir, f"FROM {SITTINGS} JOIN demographics USING (student_key)"
    )
    levels = [
        {("school", s["school_id"]), ("date", s["assessment_date"])} for s in sittings
    ]
    counts = Counter(level for pair in levels for level in pair)
    design = np.array([[level in pair for level in counts] for pair in levels], float)
    totals = np.array([sitting["total_score"] for sitting in sittings])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(counts)),
        design.T @ (totals - totals.mean()),
    )
    expected = [
        {
            "factor": factor,
            "factor_value": value,
            "sittings": count,
            "adjusted_mean": float(mean),
        }
        for ((factor, value), count), mean in zip(
            counts.items(), totals.mean() + effects, strict=True
        )
    ]
    assert_same_rows(school_and_date_effects(spark, data_dir), expected)


def test_value_added_matches_dense_fit(spark, data_dir, tmp_path):
    retakers = run_sql(
        data_dir,
        f"""SELECT school_id, arg_min(total_score, attempt) AS first,
            max(test_date) - min(test_date) AS days,
            arg_max(total_score, attempt) AS last
        FROM {SITTINGS} JOIN demographics USING (student_key)
        GROUP BY student_key, school_id HAVING count(*) > 1""",
    )
    schools, last_totals = (
        np.array([row[column] for row in retakers]) for column in ("school_id", "last")
    )
    fitted = least_squares(
        np.array([[row["first"], row["days"]] for row in retakers]), last_totals
    )
    expected = [
        {
            "school_id": school,
            "retakers": int(school_mask.sum()),
            "avg_last_total": float(last_totals[school_mask].mean()),
            "avg_expected_total": float(fitted[school_mask].mean()),
            "value_added": float((last_totals - fitted)[school_mask].mean()),
        }
        for school in set(schools.tolist())
        for school_mask in [schools == school]
    ]
    assert_same_rows(school_value_added(spark, data_dir, tmp_path), expected)
    assert (
        len(LinearModel.load(spark, f"{tmp_path}/coefficients.parquet").coefficients)
        == 3
    )


def test_linear_model_handles_collinear_and_constant_features(spark):
    rows = [(x, 2 * x + 7, 1600, x * x) for x in range(9)]
    df = create_local_table(spark, rows, "a int, b int, c int, y int")
    fitted = df.select(LinearModel.fit(df, "abc", "y").predict()).collect()
    values = np.array(rows)
    assert [row[0] for row in fitted] == pytest.approx(
        least_squares(values[:, :1], values[:, 3])
    )


def test_total_estimate_is_accurate_on_held_out_rows_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    result_df = missing_total_estimate(spark, data_dir, tmp_path)
    rows = collect_rows(result_df.orderBy("score_key"))
    scores = run_sql(
        data_dir, f"FROM scores WHERE {VALID_SKILLS_PREDICATE} ORDER BY score_key"
    )
    assert [(r["score_key"], r["held_out"], r["known_total"]) for r in rows] == [
        (
            s["score_key"],
            s["student_key"] % 5 == 0,
            s["total_score"] if s["total_score"] in range(400, 1601) else None,
        )
        for s in scores
    ]
    labels, estimates = (
        np.array([r[c] for r in rows], float)
        for c in ("known_total", "estimated_total")
    )
    held_out = np.array([row["held_out"] for row in rows])
    skills = np.array([[score[skill] for skill in names(SKILLS)] for score in scores])
    baseline = least_squares(skills, labels, ~held_out & ~np.isnan(labels))
    mse = [
        np.nanmean((predicted - labels)[held_out] ** 2)
        for predicted in (estimates, baseline)
    ]
    assert (
        mse[0] <= mse[1] * (1 + 1e-9)
        and 400 <= estimates.min() <= estimates.max() <= 1600
    )

    loaded_model = LinearModel.load(spark, f"{tmp_path}/coefficients.parquet")
    scores_df = read_model(spark, data_dir).scores.filter(VALID_SKILLS_PREDICATE)
    predicted_df = scores_df.withColumn(
        "estimated_total", estimated_total(loaded_model)
    )
    assert_same_rows(
        *(df.select("score_key", "estimated_total") for df in (predicted_df, result_df))
    )


def test_forecast_is_comparable_to_score_band_baseline_on_held_out_students(
    spark, data_dir, tmp_path
):
    result_df = retake_threshold_forecast(spark, data_dir, tmp_path)
    expected_sql = f"""SELECT student_key, arg_min(total_score, attempt) AS first_total,
        max(total_score >= 1200) FILTER (attempt = 2) AS reached_1200,
        student_key % 5 = 0 AS held_out
        FROM {SITTINGS} GROUP BY ALL"""
    assert_same_rows(result_df.drop("chance"), run_sql(data_dir, expected_sql))

    labelled = collect_rows(result_df.dropna(subset="reached_1200"))
    outcomes = defaultdict(list)
    for row in labelled:
        for band in () if row["held_out"] else (row["first_total"] // 100, "all"):
            outcomes[band].append(row["reached_1200"])
    held_out = [row for row in labelled if row["held_out"]]
    labels = np.array([row["reached_1200"] for row in held_out])
    probabilities = [row["chance"] for row in held_out]
    baseline = [
        np.mean(outcomes[row["first_total"] // 100] or outcomes["all"])
        for row in held_out
    ]
    assert (
        np.mean((probabilities - labels) ** 2)
        <= np.mean((baseline - labels) ** 2) + 0.02
    )

    loaded_model = RetakeForecast.load(spark, f"{tmp_path}/chances.parquet")
    assert_same_rows(
        result_df.withColumn("chance", loaded_model.chance(result_df.first_total)),
        result_df,
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(missing_total_estimate, "coefficients"), (retake_threshold_forecast, "chances")],
)
def test_held_out_students_do_not_leak_into_training(
    spark, odd_dir, tmp_path, job, table
):
    scores = [
        row | {"total_score": 1600} if row["student_key"] % 5 == 0 else row
        for row in read_rows(odd_dir, "scores")
    ]
    job(spark, odd_dir, tmp_path / "a")
    job(spark, write_tables(tmp_path / "data", scores=scores), tmp_path / "b")
    assert read_rows(tmp_path / "a", table) == read_rows(tmp_path / "b", table)


def test_clusters_are_consistent_and_have_lower_inertia_than_math_quartiles(
    spark, data_dir, tmp_path
):
    rows = collect_rows(
        skill_profile_clusters(spark, data_dir, tmp_path).orderBy("student_key")
    )
    scores = run_sql(
        data_dir,
        f"""FROM {LATEST_SCORES} JOIN students USING (student_key)
        WHERE {VALID_SKILLS_PREDICATE} ORDER BY student_key""",
    )
    assert [row["score_key"] for row in rows] == [
        score["score_key"] for score in scores
    ]
    skills = np.array([[score[skill] for skill in names(SKILLS)] for score in scores])
    scaled_profiles = 7 * skills - skills.sum(axis=1, keepdims=True)
    profiles = scaled_profiles / 7
    clusters = np.array([row["cluster_id"] for row in rows])
    assignments = np.column_stack([scaled_profiles, clusters])
    assert len(np.unique(assignments, axis=0)) == len(
        np.unique(scaled_profiles, axis=0)
    )

    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles - centroids[clusters]) ** 2).sum(axis=1)
    assert [row["squared_distance"] for row in rows] == pytest.approx(distances)
    saved_centroids = np.array(
        [list(row.values())[1:] for row in read_rows(tmp_path, "mean_profiles")]
    )
    assert saved_centroids == pytest.approx(centroids)

    quartiles = np.array_split(
        profiles[np.argsort(scaled_profiles[:, 4:].sum(axis=1), stable=True)], 4
    )
    assert distances.sum() < sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    )


@pytest.mark.parametrize(
    "job",
    [
        school_and_date_effects,
        school_value_added,
        missing_total_estimate,
        retake_threshold_forecast,
        skill_profile_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    score = {
        "score_key": 1,
        "student_key": 5,
        "total_score": 900,
        "assessment_date": "2020-01-01",
    }
    data_dir = write_tables(
        tmp_path,
        students=[{"student_key": 5}],
        scores=[score | dict.fromkeys(names(SKILLS), 8)],
    )
    assert missing_total_estimate(spark, data_dir).first().estimated_total is None
    assert retake_threshold_forecast(spark, data_dir).first().chance is None
    assert skill_profile_clusters(spark, data_dir).first().squared_distance == 0
