"""Pairwise correlations of the 18 measures, computed in a single pass over the scores."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sqrt, try_divide, when

from scoreloom.schema import FIELDS, MEASURES, names
from scoreloom.sources.tables import read_model, create_local_table, union_all

_PAIR_SCHEMA = "measure_a string, measure_b string"
_MEASURE_STATS_TEMPLATE = (
    "sum_{0} double, squares_{0} double, least_{0} double, greatest_{0} double"
)
_PAIR_SUMS_SCHEMA = f"{_PAIR_SCHEMA}, rows double, products double, {_MEASURE_STATS_TEMPLATE.format('a')}, {_MEASURE_STATS_TEMPLATE.format('b')}"


def _compute_pair_sums(scores: DataFrame, measures: list[str]) -> DataFrame:
    """Compute partial aggregates per batch and measure pair, over rows where both are in range.

    Each pair has its own set of valid rows, so SQL would need over a thousand aggregates. Instead,
    the sums come from four matrix products of the values and their validity mask.
    """
    low, high = np.array([FIELDS[measure].scale for measure in measures]).T[:, :, None]
    labels = np.array(measures)
    a, b = np.triu_indices(len(measures), 1)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch], float
            )
            is_valid = (low <= values) & (values <= high)
            # Centre on the scale midpoint to keep the sums small and their differences precise.
            x = np.where(is_valid, values - (low + high) / 2, 0)
            mask = is_valid.astype(float)
            padded = np.where(is_valid, np.array([x, -x]), np.inf)
            minima, negated_maxima = np.stack(
                [
                    padded.min(axis=2, where=row_mask, initial=np.inf)
                    for row_mask in is_valid
                ],
                axis=2,
            )
            pairwise_stats = [x @ mask.T, x * x @ mask.T, minima, -negated_maxima]
            columns = [labels[a], labels[b], (mask @ mask.T)[a, b], (x @ x.T)[a, b]]
            columns += [stat[a, b] for stat in pairwise_stats] + [
                stat[b, a] for stat in pairwise_stats
            ]
            yield pa.record_batch(
                columns, [column.split()[0] for column in _PAIR_SUMS_SCHEMA.split(",")]
            )

    return scores.select(*measures).mapInArrow(aggregate_batches, _PAIR_SUMS_SCHEMA)


def compute_measure_correlations(scores: DataFrame) -> DataFrame:
    """Compute Pearson's r for each pair of measures, over rows where both are in range."""
    measures = sorted(names(MEASURES))
    all_pairs = create_local_table(
        scores.sparkSession, combinations(measures, 2), _PAIR_SCHEMA
    )
    count = coalesce(F.sum("rows"), lit(0))

    def scaled_variance(side: str) -> Column:
        has_variance = F.min(f"least_{side}") < F.max(f"greatest_{side}")
        return when(
            has_variance,
            count * F.sum(f"squares_{side}") - F.pow(F.sum(f"sum_{side}"), 2),
        )

    scaled_covariance = count * F.sum("products") - F.sum("sum_a") * F.sum("sum_b")
    return (
        union_all([all_pairs, _compute_pair_sums(scores, measures)])
        .groupBy("measure_a", "measure_b")
        .agg(
            count.cast("bigint").alias("pair_count"),
            try_divide(
                scaled_covariance, sqrt(scaled_variance("a") * scaled_variance("b"))
            ).alias("correlation"),
        )
    )


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation for every pair of the 18 measures."""
    return compute_measure_correlations(read_model(spark, data_dir).scores)
