"""Tests for table loads: match strategies, key assignment, atomic publishing and retries."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, year
from scoreloom.plans.imports import import_staged, summarise_import, nightly_import
from scoreloom.plans.load import MatchStrategy
from scoreloom.plans.merge import merge_students
from scoreloom.plans.roster import build_roster
from scoreloom.plans.score_history import append_new_scores, scores_strict_typed
from scoreloom.plans.table_loads import demographics_load, students_load
from scoreloom.quality.stored import orphan_rows
from scoreloom.sources import workspace
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import (
    Model,
    create_model_store,
    open_model_store,
    read_table,
)
from scoreloom.streaming.model import upsert_batch
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import build_arrow_table, read_rows, write_tables


def build_staged_rows(spark, *rows: tuple):
    """Build a staged DataFrame from (student id, school code, test date, total, gender) tuples."""
    columns = ("cb_id", "ai_code", "latest_sat_date", "latest_sat_total", "gender")
    records = [
        {"row_id": i, **dict(zip(columns, row, strict=False))}
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(build_arrow_table("feed_staged", records))


def collect_students(snapshot: Snapshot, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, build_roster(Model(snapshot.table)).select(*columns).collect())
    )


@pytest.mark.parametrize(
    ("identity", "first_night", "second_night"),
    [
        (MatchStrategy.EITHER_KEY, [("a", "M"), ("b", "M")], [("a", 1300)]),
        (
            MatchStrategy.STUDENT_ID,
            [("a", "F"), ("b", "M")],
            [("a", 1300), ("b", 1200)],
        ),
    ],
)
def test_match_strategy_with_shared_school(
    spark, tmp_path, identity, first_night, second_night
):
    staged_df = build_staged_rows(
        spark,
        ("a", "1", "2021-01-01", "1100", "F"),
        ("b", "1", "2021-02-01", "1200", "M"),
    )
    model = import_staged(create_model_store(spark, tmp_path), staged_df, identity)
    assert collect_students(model, "cb_id", "gender") == first_night
    model = import_staged(
        model, build_staged_rows(spark, ("a", "1", "2020-01-01", "1300")), identity
    )
    assert collect_students(model, "cb_id", "latest_total") == second_night


def test_import_matches_unique_missing_and_duplicate_keys(spark, tmp_path):
    staged_df = build_staged_rows(
        spark,
        ("lone", "1", "2021-01-01"),
        ("no school", " ", "2021-01-01"),
        (None, "2", "2021-01-01"),
        ("", None, "2021-01-01"),
        ("moved", "3", "2021-01-01"),
        ("moved", "4", "2021-02-01"),
        ("twice", "4", "2021-03-01"),
        ("twice", "4", "2021-03-01"),
    )
    model = import_staged(
        create_model_store(spark, tmp_path), staged_df, MatchStrategy.EITHER_KEY
    )
    demographics = model.table("demographics").select("student_key", "row_id").collect()
    assert sorted(demographics) == [(1, 0), (2, 1), (3, 2), (5, 5), (6, 7), (8, 7)]
    scores = (
        model.table("scores")
        .orderBy("score_key")
        .select("student_key", "row_id")
        .collect()
    )
    assert scores == [(1, 0), (2, 1), (5, 4), (5, 5), (8, 6), (8, 7), (6, 4), (6, 5)]


@pytest.mark.parametrize("identity", MatchStrategy)
def test_import_assigns_unused_keys_and_adds_no_orphans(
    spark, odd_dir, tmp_path, identity
):
    before = create_model_store(spark, tmp_path, odd_dir)
    after = import_staged(before, read_table(spark, odd_dir, "feed_staged"), identity)
    used_keys = {
        row.student_key
        for name in ("students", "demographics", "scores")
        for row in before.table(name).collect()
    }
    new_keys = {
        row.student_key
        for row in after.table("students").dropna(subset="row_id").collect()
    }
    assert new_keys and not new_keys & used_keys
    for name in ("students", "demographics", "scores"):
        rows, key_column = collect_rows(after.table(name)), after.table(name).columns[0]
        assert len({row[key_column] for row in rows}) == len(rows)
        assert {
            row["student_key"] for row in rows if row["row_id"] is not None
        } <= new_keys
    is_student_key = col("column_name") == "student_key"
    assert_same_rows(
        *(
            orphan_rows(spark, path).filter(is_student_key)
            for path in (tmp_path, odd_dir)
        )
    )


def test_keys_are_independent_of_partitioning(spark, odd_dir, tmp_path):
    staged_df = read_table(spark, odd_dir, "feed_staged")
    models = [
        import_staged(
            create_model_store(spark, tmp_path / name, odd_dir),
            df,
            MatchStrategy.EITHER_KEY,
        )
        for name, df in {
            "whole": staged_df,
            "scattered": staged_df.repartition(7),
        }.items()
    ]
    for name in ("students", "scores"):
        assert_same_rows(*(model.table(name) for model in models))


def test_students_load_does_not_reuse_orphan_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        feed_staged=[{"row_id": 1, "cb_id": "a"}],
        students=[{"student_key": 1}],
        scores=[{"score_key": 1, "student_key": 2}],
    )
    students_load(spark, data_dir, tmp_path / "out")
    assert sorted(
        row["student_key"] for row in read_rows(tmp_path / "out", "students")
    ) == [1, 3]


def test_demographics_load_keeps_unmatched_rows_and_stores_no_student_ids(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        feed_staged=[
            {"row_id": 1, "cb_id": " a "},
            {"row_id": 2, "cb_id": "a"},
            {"row_id": 3, "ai_code": "7"},
            {"row_id": 4},
        ],
        students=[{"student_key": 1, "cb_id": "a"}, {"student_key": 2, "cb_id": "b"}],
        demographics=[{"student_key": key} for key in (1, 2, 9, 9, None)],
    )
    loaded_df = demographics_load(spark, data_dir, tmp_path / "out")
    rows = loaded_df.select("kept_key", "cb_id", "school_code", "row_id").collect()
    retained = [(key, None, None, None) for key in (2, 9, 9, None)]
    assert Counter(map(tuple, rows)) == Counter(
        [*retained, (None, "a", None, 2), (None, None, "7", 3)]
    )
    before, after = (
        read_rows(path, "demographics") for path in (data_dir, tmp_path / "out")
    )
    assert len(after) == len(rows) and list(after[0]) == [*before[0], "row_id"]


def test_sparse_row_ids_get_compact_ordered_keys(spark, tmp_path):
    rows = [
        {
            "row_id": row_id,
            "cb_id": "a",
            "ai_code": str(i),
            "latest_sat_total": str(1000 + i),
        }
        for i, row_id in enumerate([-(2**63), 2, 2**62])
    ]
    feed_df = spark.createDataFrame(build_arrow_table("feed_staged", rows))
    model = import_staged(
        create_model_store(spark, tmp_path), feed_df, MatchStrategy.EITHER_KEY
    )
    assert sorted(row.score_key for row in model.table("scores").collect()) == list(
        range(1, 10)
    )
    assert collect_students(model, "score_count", "latest_total") == [(3, 1002)] * 3


def test_import_fails_on_key_overflow(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", students=[{"student_key": 2**63 - 1}])
    model = create_model_store(spark, tmp_path / "model", data_dir)
    with pytest.raises(Exception, match="64-bit"):
        import_staged(model, build_staged_rows(spark, ("a",)), MatchStrategy.STUDENT_ID)


@pytest.mark.parametrize("streamed", [False, True])
def test_single_row_load_writes_incrementally(spark, sample_dir, tmp_path, streamed):
    model = create_model_store(spark, tmp_path, sample_dir)
    known_id = Counter(
        row["cb_id"] for row in read_rows(sample_dir, "students")
    ).most_common()[-1][0]
    row = {
        "row_id": 1,
        "file_date": date(2024, 1, 1),
        "cb_id": known_id,
        "latest_sat_total": "1230",
    }
    feed_df = spark.createDataFrame(build_arrow_table("feed_raw", [row]))
    if streamed:
        after = upsert_batch(model, feed_df).publish()
    else:
        after = import_staged(model, feed_df, MatchStrategy.STUDENT_ID)
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 20
    )
    assert after.table("students").count() == model.table("students").count()
    student_df = build_roster(Model(after.table)).filter(col("cb_id") == known_id)
    assert student_df.select("score_count", "latest_total").collect() == [(1, 1230)]


def test_deleted_rows_are_purged_once_they_are_the_majority(spark, tmp_path):
    model = create_model_store(spark, tmp_path)
    stored_counts = []
    for ids in ("abcd", "d", "d", "d", "d"):
        model = import_staged(
            model, build_staged_rows(spark, *zip(ids)), MatchStrategy.STUDENT_ID
        )
        assert collect_students(model, "cb_id") == list(zip("abcd"))
        stored_counts.append(model.stored_rows("students").count())
    assert stored_counts == [4, 5, 6, 7, 4]


def test_summary_counts_only_latest_import_after_append_or_rewrite(spark, tmp_path):
    model, counts = create_model_store(spark, tmp_path), []
    for ids in ("abcc", "c", "", "ab "):
        staged_df = build_staged_rows(
            spark, *[(cb_id, None, "2021-01-01") for cb_id in ids]
        )
        model = import_staged(model, staged_df, MatchStrategy.EITHER_KEY)
        summary = {
            name: metrics for name, *metrics in summarise_import(model).collect()
        }
        counts.append(
            [summary[name] for name in ("students", "demographics", "scores")]
        )
    assert counts == [
        [[0, 0, 3, 3], [0, 0, 3, 3], [0, 0, 4, 4]],
        [[3, 1, 1, 3], [3, 1, 1, 3], [4, 2, 1, 3]],
        [[3, 0, 0, 3], [3, 0, 0, 3], [3, 0, 0, 3]],
        [[3, 2, 3, 4], [3, 2, 2, 3], [3, 2, 2, 3]],
    ]


def test_merge_adds_no_orphans_and_is_idempotent(spark, odd_dir, tmp_path):
    before = create_model_store(spark, tmp_path, odd_dir)
    merged = merge_students(before)
    keys = [
        {row.student_key for row in m.table("students").collect()}
        for m in (before, merged)
    ]
    survivor_by_key = dict(merged.table("merged_students").collect())
    assert survivor_by_key and survivor_by_key.keys() == keys[0] - keys[1]
    assert set(survivor_by_key.values()) <= keys[1]
    for name in ("demographics", "scores"):
        orphans = [
            [
                row
                for row in collect_rows(model.table(name))
                if row["student_key"] not in student_keys
            ]
            for model, student_keys in zip((before, merged), keys, strict=True)
        ]
        assert_same_rows(*orphans)
    assert merge_students(merged).version == merged.version


def test_import_by_id_is_idempotent_and_quarantines_unkeyed_rows(
    spark, odd_dir, tmp_path
):
    staged_df = read_table(spark, odd_dir, "feed_staged")
    first_run = import_staged(
        create_model_store(spark, tmp_path, odd_dir),
        staged_df,
        MatchStrategy.STUDENT_ID,
    )
    second_run = import_staged(first_run, staged_df, MatchStrategy.STUDENT_ID)
    assert_same_rows(
        build_roster(Model(second_run.table)), build_roster(Model(first_run.table))
    )
    assert_same_rows(second_run.table("schools"), first_run.table("schools"))
    unkeyed_rows = [
        row for row in collect_rows(staged_df) if not (row["cb_id"] or "").strip(" ")
    ]
    assert_same_rows(first_run.table("unkeyed_rows"), unkeyed_rows)


def test_import_fails_on_a_missing_table_or_column(spark, tmp_path):
    data_dir = Path(write_tables(tmp_path / "data"))
    model = create_model_store(spark, tmp_path / "model", data_dir)
    with pytest.raises(ValueError, match="latest_sat_total"):
        import_staged(
            model,
            build_staged_rows(spark).drop("latest_sat_total"),
            MatchStrategy.EITHER_KEY,
        )
    import_staged(
        model, build_staged_rows(spark).drop("district_name"), MatchStrategy.EITHER_KEY
    )

    (tmp_path / "partial").mkdir()
    for name in ("feed_staged", "schools", "students", "scores"):
        (tmp_path / f"partial/{name}.parquet").symlink_to(data_dir / f"{name}.parquet")
    with pytest.raises(FileNotFoundError, match="demographics"):
        nightly_import(spark, tmp_path / "partial")


def test_failed_load_publishes_nothing_and_cleans_up_staging(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "shared"))
    model = create_model_store(spark, tmp_path / "model")
    staged_df = build_staged_rows(spark, ("a", "1", "2021-01-01", "1100")).repartition(
        1
    )
    # Only the scores table reads this column, so the other three are written before the load fails.
    failing_df = staged_df.withColumn(
        "latest_sat_ebrw", raise_error(lit("lost")).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        import_staged(model, failing_df, MatchStrategy.EITHER_KEY)
    assert open_model_store(spark, tmp_path / "model").table("students").count() == 0

    assert (
        import_staged(model, staged_df, MatchStrategy.EITHER_KEY)
        .table("scores")
        .count()
        == 1
    )
    assert list((tmp_path / "shared").iterdir()) == []


def test_append_new_scores_assigns_unused_keys_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    staged_df = read_table(spark, odd_dir, "feed_staged")
    before = create_model_store(spark, tmp_path, odd_dir)
    first_run, _ = append_new_scores(before, staged_df)
    second_run, _ = append_new_scores(first_run, staged_df)
    key_counts = Counter(row.score_key for row in first_run.table("scores").collect())
    assert (
        len(key_counts) > before.table("scores").count()
        and max(key_counts.values()) == 1
    )
    assert_same_rows(second_run.table("scores"), first_run.table("scores"))
    unmatched_df = first_run.table("unmatched_results")
    assert (
        unmatched_df.count() > 0
        and unmatched_df.join(before.table("students"), "cb_id").isEmpty()
    )


def test_strictly_typed_results_are_partitioned_by_year(spark, odd_dir, tmp_path):
    typed_df = scores_strict_typed(spark, odd_dir, tmp_path)
    partition_df = spark.read.parquet(
        str(tmp_path / "typed_results.parquet/assessment_year=2021")
    )
    assert_same_rows(partition_df, typed_df.filter(year("assessment_date") == 2021))
