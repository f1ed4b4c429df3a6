"""State management for streaming jobs: keyed upsert tables and stream deduplication."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from scoreloom.operators.joins import lookup_join
from scoreloom.operators.latest import latest_per_key
from scoreloom.sources.store import Snapshot

_VERSION_COLUMN = "written_in_version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: batches append changed rows, and reads return the latest per key.

    Write cost scales with batch size, not table size. The table is compacted after `max_batches`.
    """

    name: str
    keys: Sequence[str]
    max_batches: int = 16

    def upsert(self, snapshot: Snapshot, updates: DataFrame) -> Snapshot:
        if len(snapshot.folders.get(self.name, [])) >= self.max_batches:
            snapshot = snapshot.write(
                {self.name: self._newest(snapshot.table(self.name))}
            )
        versioned_updates = updates.withColumn(
            _VERSION_COLUMN, lit(snapshot.version + 1)
        )
        return snapshot.write(append={self.name: versioned_updates})

    def read(self, snapshot: Snapshot, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in `only`."""
        df = snapshot.table(self.name)
        columns = df.drop(_VERSION_COLUMN).columns
        if only is not None:
            df = lookup_join(
                df, only.select(*self.keys), self.keys, "semi", nulls_match=True
            )
        is_compacted = len(snapshot.folders[self.name]) == 1
        return (df if is_compacted else self._newest(df)).select(*columns)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, self.keys, [_VERSION_COLUMN], df.drop(*self.keys).columns
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first appears.

    `dropDuplicates` would shuffle every copy of a row to one task. Partial aggregation combines
    duplicates before the shuffle, and the batch timestamp identifies rows seen in earlier batches.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
