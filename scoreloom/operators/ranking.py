"""Ranks and positions within groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, row_number, shiftright, xxhash64

from scoreloom.operators.joins import lookup_join

# A window partition holds at most about 2 ** BLOCK_BITS rows, or 2 ** 24 block totals.
BLOCK_BITS = 16


def id_blocks(id_col: str) -> list[Column]:
    """Bucket a unique integer column into contiguous coarse blocks and nested fine blocks.

    Two levels bound the number of sub-blocks per block, regardless of how sparse the ids are.
    """
    return [
        shiftright(col(id_col).cast("bigint"), BLOCK_BITS + extra_bits)
        for extra_bits in (24, 0)
    ]


def with_preceding_weight(
    rows: DataFrame,
    group: Sequence[str],
    blocks: Sequence[Column],
    order: Column,
    weight: Column,
) -> DataFrame:
    """Add each group's exclusive prefix sum (`weight_before`) and total weight (`group_weight`).

    Rows are ordered by `blocks`, then `order`. Each block is sorted independently and offset by
    the total of the preceding blocks, which is computed recursively from one row per block.
    """
    rows = rows.withColumn("_weight", weight)
    if not blocks:
        group_window = Window.partitionBy(*group)
        rows = rows.withColumn(
            "weight_before", _sum_preceding_weight(group_window.orderBy(order))
        )
        return rows.withColumn(
            "group_weight", F.sum("_weight").over(group_window)
        ).drop("_weight")

    block_cols = {
        f"_block{level}_of_{len(blocks)}": block for level, block in enumerate(blocks)
    }
    rows = rows.withColumns(block_cols)
    block_key = [*group, *block_cols]
    *outer_blocks, inner_block = map(col, block_cols)
    block_totals = rows.groupBy(*block_key).agg(F.sum("_weight").alias("_weight"))
    offsets = with_preceding_weight(
        block_totals, group, outer_blocks, inner_block, col("_weight")
    )
    local_sums = rows.withColumn(
        "_within", _sum_preceding_weight(Window.partitionBy(*block_key).orderBy(order))
    )
    return (
        lookup_join(local_sums, offsets, block_key, nulls_match=True)
        .withColumn("weight_before", col("weight_before") + col("_within"))
        .drop(*block_cols, "_weight", "_within")
    )


def _sum_preceding_weight(window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_weight").over(running_window) - col("_weight")


def slot_in_group(group: Sequence[str], member_col: str, group_size: Column) -> Column:
    """Return a zero-based index that is unique within a group and roughly bounded by `group_size`.

    Large groups are salted into buckets, which are numbered separately and interleaved.
    """
    num_buckets = ceil(group_size / 2**BLOCK_BITS)
    salt = pmod(xxhash64(member_col), num_buckets)
    position = row_number().over(Window.partitionBy(*group, salt).orderBy(member_col))
    return (position - 1) * num_buckets + salt
