"""Exact Hamming distance search using the generalised pigeonhole principle.

Split the 64 bits into m partitions and assign each a threshold of at least -1, so that they sum to
`distance - m + 1`. Two fingerprints within `distance` are then within the threshold of at least
one partition (Qin et al., "GPH: Similarity search in Hamming space", 2018). Any such allocation
is exact, so each fingerprint uses the one that minimises its expected candidate count, and can
skip a partition in which its neighbourhood is dense.

Near-duplicates of one text cause skew in every partition. Skewed buckets are verified in blocks
distributed across tasks. If that costs more than enumerating each fingerprint's midpoints (the
values within half the distance), fingerprints are linked by shared midpoints instead. All
strategies are exact, and the work per fingerprint is bounded regardless of bucket size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    exists,
    isnotnull,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from scoreloom.llm.arrays import Lists, slices_by_weight
from scoreloom.operators.joins import lookup_join, shuffle_join
from scoreloom.sources.workspace import Workspace

# Candidate counts are estimated from exact histograms over segments of this many bits.
HISTOGRAM_BITS = 11
# A probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 16
# Buckets with more fingerprints than this are treated as skewed.
SMALL_BUCKET = 64
# Skewed buckets are split into slices of about this many fingerprints.
SLICE_ROWS = 1024
# At or above this fingerprint count, more probes into wider partitions is the cheaper exact plan.
WIDE_PARTITIONS_FROM = 2**29

_PROBES_PER_BATCH = 2**18
_PROBE_SCHEMA = "part tinyint, key bigint, node bigint"
_LINK_SCHEMA = "node bigint, neighbour bigint"
_BUCKET = ("part", "key")


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits, with a Hamming distance distribution for each segment.

    `nearby[segment][value, d]` is the fraction of fingerprints whose segment differs from `value`
    in exactly `d` bits.
    """

    bits: tuple[int, ...]
    nearby: list[np.ndarray]

    @property
    def mask(self) -> int:
        return _to_signed_int64(sum(1 << bit for bit in self.bits))

    def costs(self, fingerprints: np.ndarray, n_fingerprints: int) -> np.ndarray:
        """Estimate candidate count plus probe cost per fingerprint at thresholds -1, 0, 1, ..."""
        n_radii = self.nearby[0].shape[1]
        pmf = np.eye(1, n_radii).repeat(len(fingerprints), axis=0)
        for segment, distribution in zip(
            batched(self.bits, HISTOGRAM_BITS), self.nearby, strict=True
        ):
            segment_pmf = distribution[_gather_bits(fingerprints, segment)]
            convolved = [
                (pmf[:, : d + 1] * segment_pmf[:, d::-1]).sum(axis=1)
                for d in range(n_radii)
            ]
            pmf = np.stack(convolved, axis=1)
        n_probes = np.array([comb(len(self.bits), d) for d in range(n_radii)])
        return np.pad(
            (n_fingerprints * pmf + PROBE_COST * n_probes).cumsum(axis=1),
            ((0, 0), (1, 0)),
        )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Return (node, neighbour) edges that connect distinct `fingerprint`s within `max_distance`.

    Each task reduces its matching pairs to a spanning forest, which preserves the connected
    components without emitting one row per pair for dense clusters.
    """
    n_fingerprints, partitions = plan_partitions(fingerprints, max_distance)

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            costs = [
                partition.costs(values, n_fingerprints) for partition in partitions
            ]
            for part, thresholds in enumerate(allocate_thresholds(costs, max_distance)):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    flips = _flip_masks(partitions[part].bits, threshold)
                    mask = partitions[part].mask
                    yield from _generate_probes(
                        values[thresholds == threshold], part, mask, flips
                    )

    probes = fingerprints.mapInArrow(build_probes, _PROBE_SCHEMA)
    entries = _build_index_entries(fingerprints, partitions)
    size = col("count")
    size_limit = largest_verified_bucket(max_distance)
    bucket_sizes = entries.groupBy(*_BUCKET).count()
    skewed_buckets = workspace.save(
        bucket_sizes.filter(size > min(SMALL_BUCKET, size_limit))
    )
    max_skewed_size = skewed_buckets.agg(F.max(size)).first()[0] or 0

    def filter_to_skewed_buckets(rows: DataFrame, condition: Column) -> DataFrame:
        return lookup_join(rows, skewed_buckets.filter(condition), _BUCKET, "left_semi")

    edges = _find_edges_by_join(
        probes, lookup_join(entries, skewed_buckets, _BUCKET, "left_anti"), max_distance
    )
    if max_skewed_size:
        join_sides = (
            filter_to_skewed_buckets(rows, size <= size_limit)
            for rows in (probes, entries)
        )
        edges = edges.union(_find_edges_by_block(*join_sides, max_distance))
    if max_skewed_size > size_limit:
        dense_nodes = filter_to_skewed_buckets(
            probes.unionByName(entries), size > size_limit
        ).select("node")
        edges = edges.union(_find_edges_by_midpoint(dense_nodes, max_distance))
    return edges


def largest_verified_bucket(max_distance: int) -> int:
    """Return the bucket size at which the slice count equals the midpoints per fingerprint."""
    return SLICE_ROWS * sum(comb(64, d) for d in range(ceil(max_distance / 2) + 1))


def plan_partitions(
    fingerprints: DataFrame, max_distance: int
) -> tuple[int, list[BitPartition]]:
    """Count the fingerprints, group their correlated bits and compute each group's histograms."""

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = np.c_[(values[:, None] >> np.arange(64)) & 1, np.ones(len(values))]
        return (bits.T @ bits).ravel().astype(np.int64)

    cooccurrences = _sum_counters(fingerprints, count_cooccurrences, 65 * 65).reshape(
        65, 65
    )
    n_fingerprints = int(cooccurrences[64, 64])
    moments = cooccurrences / max(n_fingerprints, 1)
    covariance = moments[:64, :64] - np.outer(moments[64, :64], moments[64, :64])
    n_partitions = ceil(
        (max_distance + 1) / (2 if n_fingerprints < WIDE_PARTITIONS_FROM else 3)
    )
    groups = group_correlated_bits(covariance, n_partitions)

    n_bins = 2**HISTOGRAM_BITS
    segments = [segment for bits in groups for segment in batched(bits, HISTOGRAM_BITS)]

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        counts = [
            np.bincount(_gather_bits(values, segment), minlength=n_bins)
            for segment in segments
        ]
        return np.concatenate(counts)

    freqs = _sum_counters(
        fingerprints, compute_histograms, n_bins * len(segments)
    ).reshape(-1, n_bins) / max(n_fingerprints, 1)
    values = np.arange(n_bins)
    # Thresholds more than one above an even split need too many probes to be worthwhile.
    radii = range(ceil((max_distance + 1) / n_partitions) + 1)
    hamming_spheres = [
        values[:, None] ^ values[np.bitwise_count(values) == radius] for radius in radii
    ]
    distributions = {
        segment: np.stack(
            [histogram[sphere].sum(axis=1) for sphere in hamming_spheres], axis=1
        )
        for segment, histogram in zip(segments, freqs, strict=True)
    }
    return n_fingerprints, [
        BitPartition(
            bits, [distributions[segment] for segment in batched(bits, HISTOGRAM_BITS)]
        )
        for bits in groups
    ]


def group_correlated_bits(covariance: np.ndarray, count: int) -> list[tuple[int, ...]]:
    """Build `count` evenly sized groups by greedily adding the most correlated unassigned bit."""
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(64)), []
    for size in map(len, np.array_split(unassigned, count)):
        group = []
        while len(group) < size:
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray], max_distance: int) -> list[np.ndarray]:
    """Return, per partition, each fingerprint's threshold in its minimum-cost exact allocation.

    `costs[p][f, u]` is the cost of `u` units, equivalent to threshold `u - 1`. The units must sum
    to `max_distance + 1`. Solved by dynamic programming, adding one partition at a time.
    """
    rows = np.arange(len(costs[0]))
    total_units = max_distance + 1
    min_costs = np.where(
        np.arange(total_units + 1) == 0, np.zeros((len(rows), 1)), np.inf
    )
    choices = []
    for cost in costs:
        options = np.full((cost.shape[1], *min_costs.shape), np.inf)
        for units in range(min(cost.shape[1], total_units + 1)):
            options[units, :, units:] = (
                min_costs[:, : total_units + 1 - units] + cost[:, [units]]
            )
        choices.append(options.argmin(axis=0))
        min_costs = options.min(axis=0)
    remaining = np.full(len(rows), total_units)
    thresholds = []
    for choice in reversed(choices):
        units = choice[rows, remaining]
        thresholds.append(units - 1)
        remaining = remaining - units
    return thresholds[::-1]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most `max_flips` of the given bits."""
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array(
        [_to_signed_int64(sum(1 << bit for bit in subset)) for subset in subsets],
        np.int64,
    )


def _gather_bits(values: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
    return sum(((values >> bit) & 1) << position for position, bit in enumerate(bits))


def _sum_counters(
    fingerprints: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum a fixed-size array of counters over all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (count(batch["fingerprint"].to_numpy()) for batch in batches)
        yield pa.record_batch(
            {"at": np.arange(size), "n": sum(counts, np.zeros(size, np.int64))}
        )

    sums = (
        fingerprints.mapInArrow(sum_partition, "at bigint, n bigint")
        .groupBy("at")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _generate_probes(
    nodes: np.ndarray, part: int, mask: int, flips: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for rows in slices_by_weight(np.full(len(nodes), len(flips)), _PROBES_PER_BATCH):
        keys = ((nodes[rows, None] & mask) ^ flips).ravel()
        parts = np.full(len(keys), part, np.int8)
        yield pa.record_batch(
            {"part": parts, "key": keys, "node": nodes[rows].repeat(len(flips))}
        )


def _build_index_entries(
    fingerprints: DataFrame, partitions: list[BitPartition]
) -> DataFrame:
    masks = [lit(partition.mask).cast("bigint") for partition in partitions]
    keys = array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])
    return fingerprints.select(
        posexplode(keys).alias(*_BUCKET), col("fingerprint").alias("node")
    )


def _find_edges_by_join(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Join probes to small buckets and verify the distance to each member as part of the join."""

    def is_neighbour(other: Column) -> Column:
        distance = bit_count(other.bitwiseXOR(col("node")))
        return (other > col("node")) & (distance <= max_distance)

    buckets = entries.groupBy(*_BUCKET).agg(collect_list("node").alias("members"))
    return (
        shuffle_join(probes, buckets, _BUCKET, "inner")
        .filter(exists("members", is_neighbour))
        .select("node", F.filter("members", is_neighbour).alias("neighbours"))
        .mapInArrow(_spanning_forests, _LINK_SCHEMA)
    )


def _find_edges_by_block(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Verify each pair of probe and member slices in a bucket using one distance matrix."""

    def verify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, members in zip(
                *map(Lists.from_arrow, batch.columns), strict=True
            ):
                distances = np.bitwise_count(
                    (queries[:, None] ^ members).view(np.uint64)
                )
                row, column = np.nonzero(
                    (distances <= max_distance) & (queries[:, None] < members)
                )
                if len(row):
                    nodes, node_indices = np.unique(
                        np.r_[queries, members], return_inverse=True
                    )
                    yield _spanning_forest(
                        nodes, node_indices[np.stack([row, len(queries) + column])]
                    )

    blocks = shuffle_join(
        _split_buckets(probes, "asking"),
        _split_buckets(entries, "members"),
        _BUCKET,
        "inner",
    )
    blocks = _repartition_for_compute(
        blocks.select("asking", "members"), *map(array_min, ("asking", "members"))
    )
    return blocks.mapInArrow(verify_blocks, _LINK_SCHEMA)


def _split_buckets(rows: DataFrame, name: str) -> DataFrame:
    """Salt each bucket to collect its nodes into arrays of up to roughly `SLICE_ROWS` elements."""
    bucket_sizes = rows.groupBy(*_BUCKET).count().filter(col("count") > SLICE_ROWS)
    salt = pmod(xxhash64("node"), F.ceil(coalesce("count", lit(1)) / SLICE_ROWS))
    return (
        lookup_join(rows, bucket_sizes, _BUCKET)
        .groupBy(*_BUCKET, salt.alias("lane"))
        .agg(collect_list("node").alias(name))
        .drop("lane")
    )


def _repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy rows that Spark would otherwise put in one task."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _find_edges_by_midpoint(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect nodes within `max_distance` through shared midpoints, with no pairwise comparisons.

    Two nodes match if and only if some value is within half the distance of both, rounded down
    for one and up for the other. The number of nodes that close to any one value is bounded.
    """

    def generate_midpoints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        flips = _flip_masks(range(64), ceil(max_distance / 2))
        for batch in batches:
            yield from _generate_probes(
                batch["node"].to_numpy(), part=0, mask=-1, flips=flips
            )

    within_inner_radius = (
        bit_count(col("key").bitwiseXOR(col("node"))) <= max_distance // 2
    )
    return (
        _repartition_for_compute(nodes, "node")
        .distinct()
        .mapInArrow(generate_midpoints, _PROBE_SCHEMA)
        .repartition("key")
        .groupBy("key")
        .agg(
            F.min(when(within_inner_radius, col("node"))).alias("node"),
            collect_list("node").alias("neighbours"),
        )
        .filter(isnotnull("node") & (F.size("neighbours") > 1))
        .drop("key")
        .mapInArrow(_spanning_forests, _LINK_SCHEMA)
    )


def _spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbours = Lists.from_arrow(batch["neighbours"])
        endpoints = np.r_[
            batch["node"].to_numpy().repeat(neighbours.lengths), neighbours.values
        ]
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        yield _spanning_forest(nodes, endpoints.reshape(2, -1))


def _spanning_forest(nodes: np.ndarray, endpoints: np.ndarray) -> pa.RecordBatch:
    """Link each node to the smallest in its component, given edges as indices into `nodes`."""
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "neighbour": nodes[root[has_parent]]}
    )
