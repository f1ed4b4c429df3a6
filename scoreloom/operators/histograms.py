"""Exact order statistics computed from histograms.

Scores and day counts have low cardinality. Aggregating them into counts first means that windows
process one row per distinct value, regardless of how many students are in a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from scoreloom.functions.numbers import safe_divide


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add `below`, `at_or_below` and `group_size` to a histogram with a row per group and value."""
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_count = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {"at_or_below": running_count, "group_size": F.sum(count_col).over(full_window)}
    ).withColumn("below", col("at_or_below") - col(count_col))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a group's cumulative histogram into a linearly interpolated quantile."""
    position = (col("group_size") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.min(when(col("at_or_below") > index, col(value_col))).cast("double")

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def percentile_rank() -> Column:
    """Return the percentile rank of a cumulative histogram row, counting ties as half."""
    return safe_divide((col("below") + col("at_or_below")) * 50, "group_size")
