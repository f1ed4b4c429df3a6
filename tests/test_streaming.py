"""Streaming jobs produce the same tables regardless of batching, row order, restarts or replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.jobs import JOBS
from scoreloom.schema import TABLE_SCHEMAS
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import create_local_table
from scoreloom.streaming import sql
from scoreloom.streaming.state import KeyedTable
from tests.compare import assert_same_rows, run_sql
from tests.made_up import build_arrow_table, read_rows


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_shuffled_micro_batches_with_restarts_match_batch_result(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    (data_dir / "feed_raw.parquet").mkdir(parents=True)
    for table in TABLE_SCHEMAS.keys() - {"feed_raw"}:
        (data_dir / f"{table}.parquet").symlink_to(Path(odd_dir) / f"{table}.parquet")
    rows = read_rows(odd_dir, "feed_raw")
    random.Random(3).shuffle(rows)
    original_publish = Snapshot.publish

    def write_feed_part(part: int) -> None:
        pq.write_table(
            build_arrow_table("feed_raw", rows[part::3]),
            data_dir / f"feed_raw.parquet/{part}.parquet",
        )

    def run_and_fail_at_batch(batch_id: int, after_publish: bool) -> None:
        def failing_publish(snapshot: Snapshot, **progress):
            if progress.get("batch_id") != batch_id:
                return original_publish(snapshot, **progress)
            if after_publish:
                original_publish(snapshot, **progress)
            raise ConnectionError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(Snapshot, "publish", failing_publish)
            with pytest.raises(StreamingQueryException, match="stopped"):
                JOBS[name](spark, data_dir, output_dir)

    initial_df = JOBS[name](spark, data_dir, output_dir)
    initial_count = (
        len(read_rows(odd_dir, "students")) if name == "stream_nightly_import" else 0
    )
    assert initial_df.count() == initial_count
    write_feed_part(0)
    run_and_fail_at_batch(0, after_publish=False)
    JOBS[name](spark, data_dir, output_dir)
    write_feed_part(1)
    run_and_fail_at_batch(1, after_publish=True)
    write_feed_part(2)
    result_df = JOBS[name](spark, data_dir, output_dir)

    assert_same_rows(result_df, run_sql(odd_dir, getattr(sql, f"{name.upper()}_SQL")))
    assert result_df.dtypes == initial_df.dtypes
    final_snapshot = Snapshot.open(spark, output_dir)
    assert final_snapshot.progress["batch_id"] == 2
    if "unkeyed_rows" in final_snapshot:
        unkeyed = [row for row in rows if not (row["cb_id"] or "").strip(" ")]
        assert final_snapshot.table("unkeyed_rows").count() == len(unkeyed)
        school_ids = {
            (row["ai_name"] or "").strip(" ") for row in rows if row not in unkeyed
        } - {""}
        school_ids |= {school["school_id"] for school in read_rows(odd_dir, "schools")}
        assert sorted(
            row.school_id for row in final_snapshot.table("schools").collect()
        ) == sorted(school_ids)


def test_keyed_table_returns_latest_rows_and_compacts_at_max_batches(spark, tmp_path):
    table = KeyedTable("notes", ["key"], max_batches=2)
    expected = {}
    snapshot = Snapshot.open(spark, tmp_path)
    for updates in ({1: "z", None: "z"}, {1: "y"}, {2: "x", None: None}, {1: "a"}):
        updates_df = create_local_table(spark, updates.items(), "key int, note string")
        snapshot = table.upsert(snapshot, updates_df).publish()
        expected |= updates
        assert dict(table.read(snapshot).collect()) == expected
        assert len(snapshot.folders["notes"]) <= 2
