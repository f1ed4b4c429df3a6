"""Test that sketches, norm tables and the audit sample stay within their stated error bounds."""

from collections import defaultdict

import numpy as np

from scoreloom.functions.sql import parse_iso_date, trimmed
from scoreloom.quality.sampling import audit_sample, sample_per_school
from scoreloom.reports.distributions import NORM_PERCENTILES, approx_score_norms
from scoreloom.reports.sketches import (
    approx_distinct_students,
    estimate_distinct_students,
)
from scoreloom.reports.sql import MEASURED
from scoreloom.sources.tables import read_model
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.made_up import read_rows


def test_distinct_counts_are_within_tolerance_and_match_stored_sketches(
    spark, data_dir, tmp_path
):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT
            ['district_night', 'district', 'night', 'all'][grouping(district, file_date) + 1],
            district, file_date, count(*) AS n, count(DISTINCT id) AS students
        FROM (SELECT {trimmed("district_name")} AS district, {trimmed("cb_id")} AS id, file_date
            FROM feed_raw)
        WHERE id IS NOT NULL GROUP BY CUBE (district, file_date)""",
    )
    result_df = approx_distinct_students(spark, data_dir, tmp_path)
    estimates = {row[:4]: row.approx_students for row in result_df.collect()}
    assert len(estimates) == len(exact_counts)
    for *group_key, student_count in map(dict.values, exact_counts):
        assert abs(estimates[tuple(group_key)] - student_count) <= max(
            2, 0.05 * student_count
        )
    assert_same_rows(
        estimate_distinct_students(
            spark.read.parquet(f"{tmp_path}/student_sketches.parquet")
        ),
        result_df,
    )


def test_distinct_count_is_zero_for_empty_feed(spark, empty_dir):
    assert approx_distinct_students(spark, empty_dir).collect() == [
        ("all", None, None, 0, 0)
    ]


def test_norms_match_nearest_rank_percentiles(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""SELECT year({parse_iso_date("assessment_date")}) AS test_year, measure,
            list(points ORDER BY points) AS points
        FROM {MEASURED} JOIN scores USING (score_key) WHERE test_year IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        {
            "test_year": year,
            "measure": measure,
            "pct": percentile,
            "value_count": len(scores),
            "approx_value": scores[(percentile * len(scores) - 1) // 100],
        }
        for year, measure, scores in map(dict.values, groups)
        for percentile in NORM_PERCENTILES
    ]
    assert_same_rows(approx_score_norms(spark, data_dir), expected)


def test_audit_sample_draws_five_per_school_without_bias(spark, data_dir):
    strata = defaultdict(list)
    samples = defaultdict(list)
    relative_ranks = []
    for student in read_rows(data_dir, "students"):
        strata[student["school_code"]].append(student["student_key"])
    for row in audit_sample(spark, data_dir).orderBy("draw_number").collect():
        samples[row.school_code].append(row)
    assert samples.keys() == strata.keys()
    for school_code, rows in samples.items():
        keys = sorted(strata[school_code])
        assert [row.draw_number for row in rows] == [1, 2, 3, 4, 5][: len(keys)]
        assert len({row.student_key for row in rows}) == len(rows)
        assert {(row.stratum_size, row.sample_weight) for row in rows} == {
            (len(keys), len(keys) / len(rows))
        }
        relative_ranks += [
            (keys.index(row.student_key) + 0.5) / len(keys) for row in rows
        ]
    assert abs(np.mean(relative_ranks) - 0.5) < 1 / np.sqrt(len(relative_ranks))


def test_audit_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    students_df = read_model(spark, odd_dir).students
    assert_same_rows(
        sample_per_school(students_df.repartition(7), 5, 1),
        sample_per_school(students_df, 5, 1),
    )
    first_sample, second_sample = (
        collect_rows(sample_per_school(students_df, 5, seed).orderBy("student_key"))
        for seed in (1, 2)
    )
    assert first_sample != second_sample
