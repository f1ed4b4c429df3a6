"""Read the feed as a stream and apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scoreloom.schema import TABLE_SCHEMAS
from scoreloom.sources.filesystem import Folder, escape_glob
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import create_local_table, table_path

# Limits the work lost if the query is interrupted while processing a large backlog.
MAX_BYTES_PER_BATCH = 2**40

ApplyBatch = Callable[[Snapshot, DataFrame], Snapshot]


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed in `data_dir` as a stream that picks up each new Parquet file."""
    path = table_path(data_dir, "feed_raw")
    source = escape_glob(path)
    if Folder(spark, path).is_plain_file():
        # Spark only streams from directories and globs, so match a single file with a glob.
        source = f"{source[:-1]}[{source[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS["feed_raw"])
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(source)


def process_available_batches(
    updates: DataFrame, apply_batch: ApplyBatch, location: str
) -> Snapshot:
    """Apply all data since the last run to the tables at `location` and return the snapshot.

    `apply_batch` returns a draft snapshot, which is published together with the batch id. Spark
    replays interrupted batches, so the id is used to skip those already committed.
    No stream here has a watermark, since results arrive years late and none may be dropped.
    If no file has arrived yet, the tables are initialized from an empty batch.
    """
    spark = updates.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.open(spark, location)
        if batch_id > snapshot.progress.get("batch_id", -1):
            apply_batch(snapshot, batch).publish(batch_id=batch_id)
        else:
            # Already committed, but Spark's state store only advances if the batch is consumed.
            batch.write.format("noop").mode("append").save()

    (
        updates.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{location}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    snapshot = Snapshot.open(spark, location)
    if snapshot.version:
        return snapshot
    return apply_batch(
        snapshot, create_local_table(spark, [], updates.schema.toDDL())
    ).publish()
