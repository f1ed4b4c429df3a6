"""Tests for the views and files published by the reporting and quarantine jobs."""

import pytest

from scoreloom.jobs import JOBS
from scoreloom.plans.imports import nightly_import
from scoreloom.plans.merge import student_records_merge
from scoreloom.quality.staging import staged_row_quarantine
from scoreloom.reports.performance import school_performance
from scoreloom.reports.publishing import (
    STANDARD_REPORTS,
    live_reporting_views,
    register_report_views,
    publish_reporting_views,
    report_refresh_after_import,
)
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import read_rows
from tests.settings import get_final_plan, session_settings


def test_views_are_queryable_by_name_and_replaced_by_the_next_publish(
    spark, odd_dir, empty_dir
):
    publish_reporting_views(spark, empty_dir)
    assert spark.sql("SELECT * FROM student_profile").isEmpty()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "scores.parquet" not in get_final_plan(
            publish_reporting_views(spark, odd_dir)
        )
    for name in STANDARD_REPORTS:
        report_df = JOBS[name](spark, odd_dir)
        assert spark.table(name).dtypes == report_df.dtypes
        assert_same_rows(spark.table(name), report_df)


def test_live_views_reflect_later_loads_across_sessions(spark, odd_dir, tmp_path):
    totals = collect_rows(live_reporting_views(spark, odd_dir, tmp_path))
    expected = []
    for phase, data_dir in {"before": odd_dir, "after": tmp_path}.items():
        for name, (_, count_column, score_column) in STANDARD_REPORTS.items():
            rows = collect_rows(JOBS[name](spark, data_dir))
            expected.append(
                {
                    "moment": phase,
                    "view_name": name,
                    "row_count": len(rows),
                    "students_covered": sum(row.get(count_column, 1) for row in rows),
                    "score_sum": float(sum(row[score_column] or 0 for row in rows)),
                }
            )
    assert_same_rows(totals, expected)
    assert expected[1]["row_count"] != expected[7]["row_count"]

    new_session = spark.newSession()
    register_report_views(new_session, tmp_path)
    assert new_session.table("student_profile").count() == expected[7]["row_count"]
    student_count = student_records_merge(spark, odd_dir, tmp_path).count()
    assert student_count < expected[7]["row_count"]
    assert [
        session.table("student_profile").count() for session in (spark, new_session)
    ] == [student_count] * 2


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_shared_views_match_report_schema_and_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    register_report_views(spark, data_dir, shared=True)
    for name in STANDARD_REPORTS:
        report_df = JOBS[name](spark, data_dir)
        assert spark.table(name).dtypes == report_df.dtypes
        assert_same_rows(spark.table(name), report_df)


def test_refreshed_report_matches_full_recompute_after_import(spark, odd_dir, tmp_path):
    report_refresh_after_import(spark, odd_dir, tmp_path / "report")
    nightly_import(spark, odd_dir, tmp_path / "model")
    refreshed_df = spark.read.parquet(f"{tmp_path}/report/school_performance.parquet")
    assert_same_rows(refreshed_df, school_performance(spark, tmp_path / "model"))


def test_staged_rows_are_written_unchanged_to_valid_or_quarantine_partition(
    spark, odd_dir, tmp_path
):
    flagged_ids = {
        row.row_id for row in staged_row_quarantine(spark, odd_dir, tmp_path).collect()
    }
    staged_rows = read_rows(odd_dir, "feed_staged")
    for outcome, is_flagged in {"sound": False, "quarantined": True}.items():
        partition_df = spark.read.parquet(
            f"{tmp_path}/staged_rows.parquet/outcome={outcome}"
        )
        expected = [
            row for row in staged_rows if (row["row_id"] in flagged_ids) == is_flagged
        ]
        assert_same_rows(partition_df.drop("reasons"), expected)
