"""Intermediate tables persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources.filesystem import ScratchFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="scoreloom-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, job: str, output: str | None) -> str:
    """Return `output` if given, otherwise a unique path for the job under the shared folder."""
    return str(output) if output else f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def save_table(
    rows: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that stragglers in one don't block the rest."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class Workspace:
    """A private scratch folder for one job's intermediate tables.

    When used as a context manager, the folder is deleted on exit. Omit the `with` block if the
    job's result still reads from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = ScratchFolder(spark, shared_folder(spark))

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to truncate lineage and give the planner accurate size statistics."""
        path = self._folder.child(uuid.uuid4().hex)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(path))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()
