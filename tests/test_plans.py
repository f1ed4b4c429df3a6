"""Tests for the query plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from scoreloom.jobs import JOBS
from scoreloom.operators import ranking
from scoreloom.plans.load import MatchStrategy, plan_load
from scoreloom.sources.tables import read_model, read_table
from scoreloom.sources.workspace import Workspace
from tests.compare import assert_same_rows, run_sql
from tests.settings import (
    FORCE_SKEW_HANDLING,
    get_final_plan,
    get_initial_plan,
    session_settings,
)
from tests.test_jobs_against_sql import STATEMENTS


def scanned_columns(plan: str, table: str) -> set[str]:
    return {
        column.partition("#")[0]
        for column_list in re.findall(
            rf"FileScan parquet \[(.*?)\].*/{table}\.parquet", plan
        )
        for column in column_list.split(",")
    }


@pytest.mark.parametrize(
    "job",
    [
        "demographics_load",
        "scores_load",
        "scores_append_new",
        "either_key_matches",
        "near_duplicate_students",
        "student_percentile_ranks",
        "school_rank_trend",
        "score_revisions",
    ],
)
def test_results_match_sql_with_salting_and_no_broadcasts(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(ranking, "BLOCK_BITS", 1)
    with session_settings(spark, FORCE_SKEW_HANDLING):
        result_df = JOBS[job](spark, odd_dir)
        assert not re.search(
            "Broadcast|Cartesian|EvalPython|SinglePartition", get_final_plan(result_df)
        )
        assert_same_rows(result_df, run_sql(odd_dir, STATEMENTS[job]))


def test_feed_cleanup_has_no_shuffle_or_python_udf(spark, odd_dir):
    assert not re.search(
        "Exchange|Python", get_final_plan(JOBS["feed_cleanup"](spark, odd_dir))
    )


def test_reports_prune_unused_columns(spark, odd_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(JOBS["gender_performance"](spark, odd_dir))
    assert scanned_columns(plan, "students") == {"student_key"}
    assert scanned_columns(plan, "demographics") == {
        "student_key",
        "gender",
        "cohort_year",
    }
    assert len(scanned_columns(plan, "scores")) == 6


def test_audit_sample_applies_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(JOBS["audit_sample"](spark, odd_dir)),
    )


def test_demographics_changes_has_no_broadcast(spark, odd_dir):
    assert "Broadcast" not in get_final_plan(
        JOBS["demographics_changes"](spark, odd_dir)
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_initial_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def broadcast_keys(*plans: str) -> set[str]:
    join_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", "\n".join(plans))
    return set(re.findall(r"(\w+)#", " ".join(join_keys)))


def test_import_has_no_broadcast_joins(spark, odd_dir, written_plans):
    JOBS["nightly_import"](spark, odd_dir)
    assert written_plans and broadcast_keys(*written_plans) == set()


def test_import_key_lookup_has_no_personal_columns_or_windows(
    spark, odd_dir, written_plans
):
    JOBS["nightly_import"](spark, odd_dir)
    [lookup_plan] = [plan for plan in written_plans if "AS demographics_row" in plan]
    assert not re.search("last_name|birth_date|Window", lookup_plan)


def test_import_counts_added_rows_without_extra_joins(spark, odd_dir, written_plans):
    JOBS["nightly_import"](spark, odd_dir)
    [counts_plan] = [plan for plan in written_plans if "AS table_name" in plan]
    assert counts_plan.count("Join") == 1


@pytest.mark.parametrize("job", ["demographics_load", "scores_load"])
def test_load_returns_student_ids_without_extra_shuffle(spark, odd_dir, job):
    assert "Exchange" not in get_final_plan(JOBS[job](spark, odd_dir))


def test_report_refresh_broadcasts_only_school_names(spark, odd_dir, written_plans):
    changes_df = JOBS["report_refresh_after_import"](spark, odd_dir)
    assert broadcast_keys(get_initial_plan(changes_df), *written_plans) == {"school_id"}


def test_live_reports_broadcast_only_lookup_tables(spark, odd_dir):
    totals_df = JOBS["live_reporting_views"](spark, odd_dir)
    assert broadcast_keys(get_initial_plan(totals_df)) == {"school_id", "race_code"}


def test_live_reports_compute_latest_scores_once_per_version(
    spark, odd_dir, written_plans
):
    totals_plan = get_initial_plan(JOBS["live_reporting_views"](spark, odd_dir))
    assert "assessment_date" not in totals_plan and "SortMergeJoin" not in totals_plan
    assert sum("Aggregate(key=[student_key" in plan for plan in written_plans) == 2


def test_live_reports_plan_each_snapshot_separately(spark, odd_dir):
    totals_plan = get_initial_plan(JOBS["live_reporting_views"](spark, odd_dir))
    assert totals_plan.count("Aggregate(keys=[], functions=[count") == 6


@pytest.fixture(scope="module")
def load(spark, odd_dir):
    model = read_model(spark, odd_dir)
    staged_df = read_table(spark, odd_dir, "feed_staged")
    with Workspace(spark) as workspace:
        yield plan_load(model, staged_df, MatchStrategy.EITHER_KEY, workspace)


def test_scores_are_cast_after_student_join(load):
    after_join, before_join = get_initial_plan(
        load.added("scores").select("total_score")
    ).split("Join")
    assert "AS total_score" in after_join and "AS total_score" not in before_join
