"""Equi-joins that remain eligible for Spark's skew join optimisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` with few rows per key.

    No join hint is set: Spark broadcasts the lookup if it is under the session's threshold, and
    otherwise adaptive query execution (AQE) splits a skewed partition across multiple tasks.
    AQE only does so when both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning, which never holds for a plain join to an aggregate.
    Null-safe equality partitions on derived key expressions, so it meets both conditions.

    Use `shuffle_join` when both sides grow with the data.
    """
    if not nulls_match:
        lookup = lookup.dropna(subset=list(on))
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def shuffle_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a `lookup_join` without broadcasting, for when both sides grow with the data."""
    return lookup_join(
        df, with_sort_merge_hint(lookup), on, how, nulls_match=nulls_match
    )


def with_sort_merge_hint(df: DataFrame) -> DataFrame:
    """Hint that the next join should use sort-merge, which spills instead of exhausting memory.

    The planner estimates table size from compressed file sizes, scaled to the columns read, and
    ignores steps that multiply rows. A table estimated at megabytes can actually be a gigabyte.
    """
    return df.hint("merge")
