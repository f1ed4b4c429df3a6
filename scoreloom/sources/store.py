"""A versioned Parquet store with atomic multi-table commits.

Tables are written to new folders and committed by renaming a small numbered manifest into place.
Readers use the latest manifest, so they see all of a job's output or none of it, and a job that
fails before the rename leaves nothing visible. Earlier versions remain readable.

Write cost is proportional to the size of the change: new rows go to an additional folder, and
deleted keys are recorded as tombstones and filtered out on read.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from dataclasses import replace as amended
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.operators.upsert import exclude_keys
from scoreloom.sources.filesystem import Folder, escape_glob
from scoreloom.sources.workspace import run_concurrently

# Once a table has this many folders, the newest ones are compacted on the next append.
MAX_FOLDERS = 24

# Maps each session to its subscribed location and the callback for new versions.
_subscribers = WeakKeyDictionary()


@dataclass(frozen=True)
class Snapshot:
    """One version of the tables at a location; version 0 is the initial empty state.

    `progress` records the work already applied. It is committed atomically with the tables, so a
    restarted job skips exactly the work that readers can already see.
    `deletions` maps a table name to the single-column tombstone table holding its deleted keys.
    """

    spark: SparkSession = field(repr=False)
    location: str
    version: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    schemas: Mapping[str, dict] = field(default_factory=dict, repr=False)
    progress: Mapping[str, object] = field(default_factory=dict)
    deletions: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> "Snapshot":
        """Open the given version at a location, defaulting to the latest."""
        location = str(location)
        versions_folder = _versions_folder(spark, location)
        if version is None:
            version = _latest_version(versions_folder)
        if version == 0:
            return cls(spark, location)
        return cls(
            spark,
            location,
            version,
            **json.loads(versions_folder.read_text(_version_file_name(version))),
        )

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    def table(self, name: str) -> DataFrame:
        df = self.stored_rows(name)
        if name not in self.deletions:
            return df
        deleted_keys = self.table(self.deletions[name])
        return exclude_keys(df, deleted_keys, *deleted_keys.columns)

    def stored_rows(self, name: str) -> DataFrame:
        """Read all rows in a table's folders, including those marked as deleted."""
        if name not in self:
            raise FileNotFoundError(f"no table {name} at {self.location}")
        return self._read(name, self.folders[name])

    def last_appended(self, name: str) -> DataFrame:
        """Read only the rows added by the table's latest write."""
        return self._read(name, self.folders[name][-1:])

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        paths = [escape_glob(self._absolute(folder)) for folder in folders]
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            *paths
        )

    def adopt(self, name: str, path: str, schema: StructType) -> "Snapshot":
        """Return a draft that registers existing Parquet data as a table without copying it."""
        return self._draft(
            {name: [Folder(self.spark, path).path]}, {name: schema.jsonValue()}
        )

    def write(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> "Snapshot":
        """Replace or append to tables, returning a draft that readers cannot see until published."""
        replace, append = replace or {}, append or {}
        folders, schemas, writes = {}, {}, []

        def queue_write(name: str, df: DataFrame) -> str:
            folder = f"{name}/{self.version + 1}-{uuid.uuid4().hex}"
            writes.append(partial(df.write.parquet, self._absolute(folder)))
            return folder

        for name, table in {**replace, **append}.items():
            base_folders, schemas[name] = [], table.schema.jsonValue()
            if name in append and name in self:
                base_folders, folders_to_compact = self._split_for_merging(
                    self.folders[name]
                )
                if folders_to_compact:
                    base_folders.append(
                        queue_write(name, self._read(name, folders_to_compact))
                    )
                schemas[name] = _merge_schemas(self.schemas[name], schemas[name])
            folders[name] = [*base_folders, queue_write(name, table)]
        run_concurrently(self.spark, *writes)
        deletions = {
            name: tombstone_table
            for name, tombstone_table in self.deletions.items()
            if name not in replace
        }
        return amended(self._draft(folders, schemas), deletions=deletions)

    def _split_for_merging(self, folders: list[str]) -> tuple[list[str], list[str]]:
        """Return the folders to retain and the newer ones to compact once there are too many.

        An older folder is compacted only if it is not much larger than all newer ones combined,
        so each row is rewritten a logarithmic number of times.
        """
        if len(folders) < MAX_FOLDERS:
            return list(folders), []
        sizes = [
            Folder(self.spark, self._absolute(folder)).size() for folder in folders
        ]
        split_index = len(folders) // 2
        while split_index and sizes[split_index - 1] <= 2 * sum(sizes[split_index:]):
            split_index -= 1
        return folders[:split_index], folders[split_index:]

    def deleting(self, tombstone_table: str, tables: Iterable[str]) -> "Snapshot":
        """Return a draft whose `tables` exclude the keys in `tombstone_table` until replaced.

        Rows appended later are filtered too, so deleted keys must not be reused.
        """
        return amended(
            self, deletions={**self.deletions, **dict.fromkeys(tables, tombstone_table)}
        )

    def publish(self, **progress: object) -> "Snapshot":
        """Commit a draft as the next version; raise FileExistsError if another job did so first."""
        manifest = {
            "folders": self.folders,
            "schemas": self.schemas,
            "progress": {**self.progress, **progress},
            "deletions": self.deletions,
        }
        versions_folder = _versions_folder(self.spark, self.location)
        pending_file = f"_pending-{uuid.uuid4().hex}"
        versions_folder.create_text(pending_file, json.dumps(manifest))
        versions_folder.rename(pending_file, _version_file_name(self.version + 1))
        published = Snapshot(self.spark, self.location, self.version + 1, **manifest)
        for session, (subscribed_path, notify) in list(_subscribers.items()):
            if subscribed_path == versions_folder.path:
                notify(amended(published, spark=session))
        return published

    def _draft(self, folders: Mapping, schemas: Mapping) -> "Snapshot":
        folders = {**self.folders, **folders}
        schemas = {**self.schemas, **schemas}
        return amended(self, folders=folders, schemas=schemas)

    def _absolute(self, folder: str) -> str:
        """Resolve a folder path. Managed folders use relative paths so the store can be moved."""
        return folder if ":/" in folder else f"{self.location}/{folder}"


def subscribe(
    spark: SparkSession, location: str, notify: Callable[[Snapshot], None]
) -> None:
    """Register a callback for each version that this application publishes at a location.

    A session can subscribe to only one location at a time.
    """
    _subscribers[spark] = (_versions_folder(spark, location).path, notify)


def _merge_schemas(*schemas: dict) -> dict:
    """Merge schemas so folders can be read together; columns missing from a folder read as null."""
    columns = {
        column["name"]: column for schema in schemas for column in schema["fields"]
    }
    return {"type": "struct", "fields": list(columns.values())}


def _versions_folder(spark: SparkSession, location: str) -> Folder:
    return Folder(spark, f"{location}/_versions")


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _latest_version(versions_folder: Folder) -> int:
    manifests = versions_folder.entries() if versions_folder.exists() else []
    return max(
        (int(entry.name.removesuffix(".json")) for entry in manifests), default=0
    )
