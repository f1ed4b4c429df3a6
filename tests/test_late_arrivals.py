"""Tests for late, corrected and already cleaned deliveries, and for mtime-only changes.

The student data is synthetic.
"""

import os
from datetime import date

import pytest
from scoreloom.plans.cleanup import clean_landing
from scoreloom.plans.load import MatchStrategy
from scoreloom.plans.nightly import run_nightly
from scoreloom.plans.roster import build_roster
from scoreloom.schema import RACE_FLAGS, sources
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import create_model_store, read_model
from tests.by_hand import cleaned
from tests.made_up import build_feed_csv

JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))
CLEAN_RACE_FLAGS = dict.fromkeys(sources(RACE_FLAGS), "0") | {"race_eth_asian": "1"}


def result(cb_id: str, school_code: str, total: int, **overrides: str) -> dict:
    return {
        "cb_id": cb_id,
        "ai_code": school_code,
        "latest_sat_total": str(total),
        **overrides,
    }


NIGHTS = {
    JANUARY: [
        result("a", "1", 900),
        result("b", "2", 910),
        result("c", "3", 920),
        {"saa": "Y"},
    ],
    FEBRUARY: [result("a", "2", 1500), result("d", "4", 1510)],
    MARCH: [result("a", "5", 1200), result("e", "4", 1210), {"saa": "Y"}],
}
# With EITHER_KEY, February's row for "a" replaces "b" by matching on school code,
# even though that row is itself replaced in March.
EXPECTED = {
    MatchStrategy.EITHER_KEY: [("", 0), ("", 0), ("a", 1200), ("c", 920), ("e", 1210)],
    MatchStrategy.STUDENT_ID: [
        ("a", 1200),
        ("b", 910),
        ("c", 920),
        ("d", 1510),
        ("e", 1210),
    ],
}


def collect_latest_totals(spark, model_dir) -> list[tuple]:
    students = build_roster(read_model(spark, model_dir)).collect()
    assert all(row.score_count == bool(row.cb_id) for row in students)
    return sorted((row.cb_id or "", row.latest_total or 0) for row in students)


def build_raw_rows(rows_by_date: dict[date, list[dict]]) -> list[dict]:
    return [
        {"row_id": 10 * file_date.month + index, "file_date": file_date, **row}
        for file_date, rows in rows_by_date.items()
        for index, row in enumerate(rows)
    ]


@pytest.mark.parametrize("name", ["20220101.csv", "20220101.csv/part-1"])
def test_loads_same_size_correction_and_skips_mtime_only_change(spark, tmp_path, name):
    landing_dir = tmp_path / "landing"
    model_dir = tmp_path / "model"
    (january_file := landing_dir / name).parent.mkdir(parents=True)
    create_model_store(spark, model_dir)

    def load_with_mtime(mtime: float) -> list[str]:
        os.utime(january_file, (mtime, mtime))
        outcomes_df = run_nightly(
            spark, landing_dir, model_dir, MatchStrategy.STUDENT_ID
        )
        return [row.status for row in outcomes_df.collect()]

    january_file.write_text(
        build_feed_csv(result("a", "1", 1000), result("b", "1", 1100))
    )
    assert load_with_mtime(1e9) == ["loaded"]
    assert load_with_mtime(2e9) == [] and Snapshot.open(spark, model_dir).version == 2
    (landing_dir / "20220201.csv").write_text(build_feed_csv(result("a", "1", 1500)))
    assert load_with_mtime(3e9) == ["loaded"]
    january_file.write_text(
        build_feed_csv(result("a", "1", 1000), result("b", "1", 1400))
    )
    assert load_with_mtime(4e9) == ["loaded"]
    assert collect_latest_totals(spark, model_dir) == [("a", 1500), ("b", 1400)]


def test_rejects_already_cleaned_file_unless_cleaning_is_disabled(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    model_dir = tmp_path / "model"
    landing_dir.mkdir()
    cleaned_row = result("a", "1", 1000, latest_sat_grade="12", **CLEAN_RACE_FLAGS)
    (landing_dir / "20220101.csv").write_text(build_feed_csv(cleaned_row))
    (landing_dir / "20220201.csv").write_text(
        build_feed_csv(cleaned_row | {"cb_id": "b"}, result("c", "1", 900))
    )
    create_model_store(spark, model_dir)

    def collect_statuses(outcomes_df) -> list[str]:
        return [row.status for row in outcomes_df.orderBy("delivery").collect()]

    assert collect_statuses(clean_landing(spark, landing_dir, tmp_path / "out")) == [
        "already_cleaned",
        "cleaned",
    ]
    assert len(list((tmp_path / "out/cleaned").glob("delivery=*"))) == 1
    nightly_args = (spark, landing_dir, model_dir, MatchStrategy.STUDENT_ID)
    assert collect_statuses(run_nightly(*nightly_args)) == ["already_cleaned", "loaded"]
    assert collect_statuses(run_nightly(*nightly_args)) == []
    assert collect_statuses(run_nightly(*nightly_args, clean=False)) == ["loaded"]
    assert read_model(spark, model_dir).scores.filter("grade_level = '12'").count() == 1
