"""Inserts, deletes and integrity checks, expressed as joins over immutable tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.operators.joins import shuffle_join


def get_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `source` rows whose keys are not in `target`, using null-safe equality."""
    return shuffle_join(
        source, target.select(*keys).distinct(), keys, "anti", nulls_match=True
    )


def exclude_keys(df: DataFrame, unique_keys: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in `unique_keys`, to apply deletes or find orphaned rows."""
    return shuffle_join(df, unique_keys.select(key), [key], "anti")


def upsert(
    target: DataFrame, deletes: DataFrame, inserts: DataFrame, key: str
) -> DataFrame:
    """Delete rows with a key in `deletes`, then append `inserts`; missing columns become null."""
    return exclude_keys(target, deletes, key).unionByName(
        inserts, allowMissingColumns=True
    )
