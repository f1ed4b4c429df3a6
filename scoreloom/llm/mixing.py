"""Weighted source mixing, where each shard is an unbiased sample of the mix.

Each source's documents are hashed into blocks. The source's target size determines an exact block
quota: a number of full epochs plus a partial one. A binary tree splits the quotas across shards.
Each node samples its left child's counts from the multivariate hypergeometric distribution, which
is equivalent to a global shuffle of all blocks. Nodes are seeded by their position in the tree, so
tasks compute their shards without coordination and the mix is reproducible.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from math import ceil, gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scoreloom.llm.arrays import parent_indices, concat_ranges
from scoreloom.llm.texts import word_count
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.ranking import id_blocks, with_preceding_weight
from scoreloom.sources.tables import create_local_table
from scoreloom.sources.workspace import Workspace

# NumPy's exact sampling needs a population below 10 ** 9, so block size grows to stay under that.
MAX_BLOCKS = 2**29

type Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class Mix:
    """The per-source targets and shard assignments of a mix.

    `sources` holds each source's `source_size` and `target`. `placed` has one row per document
    occurrence, with its `shard`, zero-based `epoch` and original columns in the `row` struct. Each
    shard is contained in a single partition, in shuffled order.
    """

    sources: DataFrame
    placed: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The mixed documents with only the input columns, ready to be written."""
        return self.placed.select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    *,
    budget: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    key_columns: tuple[str, ...] = ("doc_id", "text"),
    block_size: int = 2**16,
    shard_blocks: int = 32,
    seed: int = 0,
) -> Mix:
    """Plan a mix that allocates `budget` times the corpus size across `source` values by weight.

    `weights` may be a callable that receives the source names in code point order, null last. Only
    one row per source is collected to the driver. Sources without a weight are excluded, and no
    document is used more than `max_epochs` times. `size` defaults to the word count of `text`.

    Documents are never truncated, so each target is approximated with whole documents from one
    block. Null and empty texts have size zero and are selected with their block. Rows with equal
    `key_columns` are included or excluded together. Other columns pass through, and empty input
    produces an empty mix.
    """
    spark = docs.sparkSession
    source = col("source").cast("string").alias("source")
    key = xxhash64(lit(seed), *key_columns).alias("key")
    size = coalesce(word_count() if size is None else size, lit(0)).cast("bigint")
    with Workspace(spark) as staging:
        doc_sizes = staging.save(docs.select(source, key, size.alias("size")))
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("size"), F.count("*").alias("n")
        )
        totals = sorted(
            totals.collect(), key=lambda row: (row.source is None, row.source)
        )
        names = [row.source for row in totals]
        sizes = [row.size for row in totals]
        weights = weights(names) if callable(weights) else weights
        source_weights = [weights.get(name, 0) for name in names]
        targets = capped_targets(
            sizes, source_weights, Fraction(budget) * sum(sizes), max_epochs
        )

        # Count rows towards block size so that empty texts cannot skew a single block.
        loads = [row.size + row.n for row in totals]
        block_size = max(block_size, ceil(max_epochs * sum(loads) / MAX_BLOCKS))
        n_blocks = [ceil(load / block_size) for load in loads]
        passes = [
            divmod(target, max(n, 1)) for target, n in zip(targets, sizes, strict=True)
        ]
        sources = create_local_table(
            spark,
            (
                (
                    i,
                    names[i],
                    sizes[i],
                    float(targets[i]),
                    n_blocks[i],
                    epochs,
                    float(remainder),
                )
                for i, (epochs, remainder) in enumerate(passes)
            ),
            "number int, source string, source_size bigint, target double, blocks bigint, "
            "epochs bigint, rest double",
        )
        partial_blocks = Workspace(spark).save(
            _plan_partial_blocks(_assign_blocks(doc_sizes, sources))
        )

    quotas = np.array(
        [epochs * n for (epochs, _), n in zip(passes, n_blocks, strict=True)], np.int64
    )
    for partial_block in partial_blocks.select("number", "block").collect():
        quotas[partial_block.number] += partial_block.block + 1
    samples = _sample_blocks(
        spark, quotas, np.array(n_blocks, np.int64), shard_blocks, seed
    )
    samples = Workspace(spark).save(
        samples.join(partial_blocks, ["number", "epoch", "block"], "left")
    )
    keyed_docs = _assign_blocks(
        docs.select(source, key, struct("*").alias("row")), sources
    )
    sharded_docs = (
        lookup_join(keyed_docs, samples, ["number", "block"], "inner")
        .filter(isnull("only") | array_contains("only", col("key")))
        .select("shard", "epoch", "key", "row")
        .repartition("shard")
        .sortWithinPartitions("shard", xxhash64("key", "epoch"))
    )
    return Mix(
        sources.select("source", "source_size", "target"), sharded_docs.drop("key")
    )


def capped_targets(
    sizes: list[int], weights: list[float], budget: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate `budget` by weight, capping sources at `max_epochs` and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    active_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    targets = [Fraction(0)] * len(sizes)
    weight_sum = sum(active_weights.values())
    for i in sorted(active_weights, key=lambda i: sizes[i] / active_weights[i]):
        targets[i] = min(
            budget * active_weights[i] / weight_sum, Fraction(max_epochs * sizes[i])
        )
        budget = budget - targets[i]
        weight_sum = weight_sum - active_weights[i]
    return targets


def split_quotas(
    quotas: np.ndarray, n_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (shard, offsets, counts) for each shard in `shard_range`.

    For each source, `offsets` holds the number of blocks assigned to earlier shards and `counts`
    the number assigned to this shard.
    """
    total = int(quotas.sum())
    stack = [(0, n_shards, np.zeros_like(quotas), quotas)]
    while stack:
        start, stop, offsets, counts = stack.pop()
        if start >= shard_range.stop or stop <= shard_range.start:
            continue
        if stop - start == 1:
            yield start, offsets, counts
            continue
        mid = (start + stop) // 2
        n_draws = total * mid // n_shards - total * start // n_shards
        rng = np.random.default_rng([seed, start, stop])
        left = rng.multivariate_hypergeometric(counts, n_draws)
        stack += [
            (mid, stop, offsets + left, counts - left),
            (start, mid, offsets, left),
        ]


def _assign_blocks(df: DataFrame, sources: DataFrame) -> DataFrame:
    joined = lookup_join(df, sources, ["source"], "inner", nulls_match=True)
    return joined.withColumn("block", pmod("key", "blocks"))


def _plan_partial_blocks(doc_sizes: DataFrame) -> DataFrame:
    """Find the last block of each source's partial epoch and list its selected keys in `only`.

    Keys are packed greedily, largest first. The smallest skipped key is added if that brings the
    total closer to the target.
    """
    blocks = doc_sizes.groupBy("number", "epochs", "rest", "block").agg(
        F.sum("size").alias("size")
    )
    boundary_blocks = (
        with_preceding_weight(
            blocks, ["number"], id_blocks("block"), col("block"), col("size")
        )
        .withColumn("room", col("rest") - col("weight_before"))
        .filter((col("room") > 0) & (col("room") <= col("size")))
        .select("number", "block", col("epochs").alias("epoch"), "room")
    )

    def make_state(capacity: Column, keys: Column, skipped: Column) -> Column:
        return struct(
            capacity.alias("room"), keys.alias("keys"), skipped.alias("spare")
        )

    def pack_item(acc: Column, item: Column) -> Column:
        capacity, keys = acc["room"], acc["keys"]
        added = make_state(
            capacity - item["size"], array_append(keys, item["key"]), acc["spare"]
        )
        return when(item["size"] <= capacity, added).otherwise(
            make_state(capacity, keys, item)
        )

    def round_to_target(acc: Column) -> Column:
        keys, skipped = acc["keys"], acc["spare"]
        is_closer = skipped["size"] < 2 * acc["room"]
        return when(is_closer, array_append(keys, skipped["key"])).otherwise(keys)

    null_item = lit(None).cast("struct<size: bigint, key: bigint>")
    initial_state = make_state(col("room"), array().cast("array<bigint>"), null_item)
    return (
        lookup_join(doc_sizes, boundary_blocks, ["number", "block"], "inner")
        .groupBy("number", "epoch", "block", "room", "key")
        .agg(F.sum("size").alias("size"))
        .groupBy("number", "epoch", "block", "room")
        .agg(sort_array(collect_list(struct("size", "key")), asc=False).alias("units"))
        .withColumn(
            "only", aggregate("units", initial_state, pack_item, round_to_target)
        )
        .drop("room", "units")
    )


def _sample_blocks(
    spark: SparkSession,
    quotas: np.ndarray,
    n_blocks: np.ndarray,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return one row per block occurrence, giving shards disjoint ranges of each permuted quota."""
    n_shards = ceil(quotas.sum() / shard_blocks)
    rng = np.random.default_rng(seed)
    moduli = np.maximum(quotas, 1)
    shifts = rng.integers(moduli)
    coprimes = (
        next(stride for stride in count(start) if gcd(stride, modulus) == 1)
        for start, modulus in zip(
            rng.integers(moduli).tolist(), moduli.tolist(), strict=True
        )
    )
    strides = np.fromiter(coprimes, np.int64)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, offsets, counts in split_quotas(
                quotas, n_shards, shard_range, seed
            ):
                source = parent_indices(counts)
                slots = (
                    concat_ranges(offsets, counts) * strides[source] + shifts[source]
                ) % quotas[source]
                epoch, block = np.divmod(slots, n_blocks[source])
                columns = [
                    np.full(len(source), shard),
                    source.astype(np.int32),
                    epoch,
                    block,
                ]
                yield pa.record_batch(columns, ["shard", "number", "epoch", "block"])

    schema = "shard bigint, number int, epoch bigint, block bigint"
    return spark.range(n_shards).mapInArrow(sample_partition, schema)
