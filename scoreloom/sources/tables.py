"""Read the feed tables and open or create the model store."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.schema import MODEL_TABLES, RACE_LABELS, TABLE_SCHEMAS
from scoreloom.sources.filesystem import Folder, escape_glob
from scoreloom.sources.store import Snapshot


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"no table {name} at {data_dir}")
    return escape_glob(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `NAME.parquet` file or folder in `data_dir` with its declared schema."""
    path = _require_table_path(spark, data_dir, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with schema inference, since a declared schema would hide missing columns."""
    return spark.read.parquet(_require_table_path(spark, data_dir, name))


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def save_parameters(
    spark: SparkSession, rows: Iterable[tuple], schema: str, path: str
) -> None:
    """Write a fitted model's small parameter set as a single-file Parquet table."""
    create_local_table(spark, rows, schema).coalesce(1).write.parquet(path)


def read_parameters(spark: SparkSession, path: str) -> list[tuple]:
    """Return the rows written by `save_parameters`, sorted."""
    return sorted(map(tuple, spark.read.parquet(escape_glob(path)).collect()))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, including empty ones."""
    tagged_rows = union_all(
        table.select(lit(name).alias("table_name"), lit(1).alias("rows"))
        for name, table in tables.items()
    )
    zero_counts = create_local_table(
        tagged_rows.sparkSession,
        [(n, 0) for n in tables],
        "table_name string, rows int",
    )
    return (
        tagged_rows.union(zero_counts)
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )


class Model:
    """The stored tables, opened lazily so that a job only requires the ones it reads."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self.table = cache(open_table)

    @property
    def schools(self) -> DataFrame:
        return self.table("schools")

    @property
    def students(self) -> DataFrame:
        return self.table("students")

    @property
    def demographics(self) -> DataFrame:
        return self.table("demographics")

    @property
    def scores(self) -> DataFrame:
        return self.table("scores")

    @property
    def race_codes(self) -> DataFrame:
        return self.table("race_codes")

    def has(self, name: str) -> bool:
        try:
            self.table(name)
        except FileNotFoundError:
            return False
        return True

    def tables(self, names: Iterable[str] = MODEL_TABLES) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}


def read_model(spark: SparkSession, location: str) -> Model:
    """Read the latest snapshot at a location, falling back to its `NAME.parquet` tables."""
    snapshot = Snapshot.open(spark, location)
    return Model(
        snapshot.table if snapshot.version else partial(read_table, spark, location)
    )


def open_model_store(
    spark: SparkSession, location: str, required_tables: Iterable[str] = MODEL_TABLES
) -> Snapshot:
    """Open the latest model snapshot for updating, checking that `required_tables` exist."""
    return _require_tables(Snapshot.open(spark, location), required_tables, location)


def create_model_store(
    spark: SparkSession,
    location: str,
    data_dir: str | None = None,
    required_tables: Iterable[str] = MODEL_TABLES,
) -> Snapshot:
    """Publish a model's first version, either empty or referencing `data_dir` tables in place."""
    draft = Snapshot.open(spark, location)
    if draft.version:
        raise FileExistsError(f"{location} holds a model already")

    def create_table(name: str, rows: Iterable[tuple] = ()) -> DataFrame:
        return create_local_table(spark, rows, TABLE_SCHEMAS[name]).coalesce(1)

    if data_dir is None:
        draft = draft.write({name: create_table(name) for name in MODEL_TABLES})
    else:
        for name in (*MODEL_TABLES, "race_codes"):
            path = table_path(data_dir, name)
            if Folder(spark, path).exists():
                draft = draft.adopt(name, path, StructType.fromDDL(TABLE_SCHEMAS[name]))
        _require_tables(draft, required_tables, data_dir)
    if "race_codes" not in draft:
        draft = draft.write(
            {"race_codes": create_table("race_codes", RACE_LABELS.items())}
        )
    return draft.publish()


def open_or_create_model_store(
    spark: SparkSession,
    location: str,
    data_dir: str,
    required_tables: Iterable[str] = MODEL_TABLES,
) -> Snapshot:
    """Open the model store at a location, or create it from the tables in `data_dir`."""
    if Snapshot.open(spark, location).version:
        return open_model_store(spark, location, required_tables)
    return create_model_store(spark, location, data_dir, required_tables)


def _require_tables(
    snapshot: Snapshot, required_tables: Iterable[str], location: str
) -> Snapshot:
    missing = [name for name in required_tables if name not in snapshot]
    if missing:
        raise FileNotFoundError(
            f"the model at {location} lacks the tables {', '.join(missing)}"
        )
    return snapshot
