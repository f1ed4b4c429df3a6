"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the `order` and `keep` columns of each key's latest row, ranked by `order`.

    Nulls rank lowest. `order` should end in a unique column to make the result deterministic.
    Uses an aggregate rather than a window, so every task reduces its rows to one per key
    before the shuffle and streaming is supported. `aggregates` are computed in the same pass.
    """
    columns = dict.fromkeys([*order, *keep])
    return (
        rows.groupBy(*keys)
        .agg(
            F.max(struct(*columns)).alias("_latest"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .select(*keys, "_latest.*", *aggregates)
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts into the non-null mode, breaking ties by the smallest value."""
    sort_key = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
