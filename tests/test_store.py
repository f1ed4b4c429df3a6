"""Tests for versioned table snapshots and the shared workspace directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from scoreloom.sources import store
from scoreloom.sources.store import Snapshot
from scoreloom.sources.workspace import save_table, shared_folder


def ids(snapshot: Snapshot, name: str) -> list[int]:
    return sorted(row.id for row in snapshot.table(name).collect())


def test_unpublished_writes_are_isolated_and_old_versions_stay_readable(
    spark, tmp_path
):
    initial = (
        Snapshot.open(spark, tmp_path)
        .write({"a": spark.range(1), "b": spark.range(1)})
        .publish(step=1)
    )
    unpublished = initial.write(
        {"a": spark.range(5, 6)}, append={"b": spark.range(5, 6)}
    )
    assert ids(Snapshot.open(spark, tmp_path), "a") == [0]

    unpublished.publish()
    latest = Snapshot.open(spark, tmp_path)
    assert (ids(latest, "a"), ids(latest, "b"), latest.progress) == (
        [5],
        [0, 5],
        {"step": 1},
    )
    assert ids(Snapshot.open(spark, tmp_path, version=1), "b") == [0]


def test_small_appends_are_compacted_without_rewriting_base_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 4)
    snapshot = Snapshot.open(spark, tmp_path).write({"a": spark.range(50_000)})
    base_folder = snapshot.folders["a"][0]
    for value in range(50_000, 50_009):
        snapshot = snapshot.write(
            append={"a": spark.range(value, value + 1, 1, 1)}
        ).publish()
        assert (
            len(snapshot.folders["a"]) <= 4 and snapshot.folders["a"][0] == base_folder
        )
    assert (
        ids(snapshot, "a") == list(range(50_009))
        and snapshot.last_appended("a").count() == 1
    )


def test_second_concurrent_writer_fails(spark, tmp_path):
    initial = Snapshot.open(spark, tmp_path)
    first_write, second_write = (
        initial.write({"a": spark.range(n, n + 1)}) for n in (1, 2)
    )
    first_write.publish()
    with pytest.raises(FileExistsError):
        second_write.publish()
    assert ids(Snapshot.open(spark, tmp_path), "a") == [1]


def test_save_table_does_not_overwrite_existing_output(spark, tmp_path):
    save_table(spark.range(1), str(tmp_path / "table"))
    with pytest.raises(AnalysisException):
        save_table(spark.range(2), str(tmp_path / "table"))


def session_stub(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert shared_folder(session_stub("yarn", "hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_stub("yarn", None))
