"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

The two halves of each vector are quantised separately, and the pair of centroids defines its cell
(Babenko and Lempitsky, "The inverted multi-index", 2012). A query pops cells from a heap ordered by
the summed distance of its halves to their centroids, where distance is the negated inner product.
The entries in those cells are then reranked by exact score.

Cells are partitioned into segments of bounded size, and a large cell can span several. A query is
routed only to the segments containing its probed cells, and a task loads one segment at a time.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice, pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from scoreloom.llm.arrays import (
    Lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from scoreloom.llm.sampling import bounded_sample
from scoreloom.sources.workspace import Workspace

MAX_CENTROIDS = 1024
_QUERY_BATCH_SIZE = 256
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vector dimensions."""

    first: np.ndarray
    second: np.ndarray

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest(first, self.first) * len(self.second) + _nearest(
            second, self.second
        )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first. The heap holds at most one candidate per grid row."""
        first, second = np.split(query, [self.first.shape[1]])
        rows = sorted(zip((self.first @ -first).tolist(), count()))
        columns = sorted(zip((self.second @ -second).tolist(), count()))
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (rows[row + 1][0] + columns[0][0], row + 1, 0))

    def depths(self, query: np.ndarray, cells: Iterable[int]) -> list[int]:
        """Return the number of probes needed to reach each cell, assuming worst-case tie order."""
        first, second = np.split(query, [self.first.shape[1]])
        distances = np.add.outer(self.first @ -first, self.second @ -second).ravel()
        return [np.count_nonzero(distances <= distances[cell]) for cell in cells]


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index of `entries` (segment, cell, vec_id, embedding) and per-cell counts.

    Searches take a DataFrame of `vec_id` and `embedding` and return (query_id, rank, vec_id, score)
    for up to `k` neighbours per query, excluding its own id. Results are ranked by exact inner
    product, with ties broken by the smaller id. Queries are deduplicated.
    """

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray
    segment_rows: int

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Search `n_probes` cells per query, probing more if they contain too few entries."""
        return self._nearest(queries, k, n_probes).drop("cell")

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force search over every segment to get the ground truth for recall."""
        return self._nearest(queries, k, None).drop("cell")

    def probes_for_recall(
        self, queries: DataFrame, k: int, target_recall: float = 0.96, sample: int = 256
    ) -> int:
        """Return the minimum probe count that reaches `target_recall` on `sample` queries."""
        sampled = _sample_vectors(filter_valid_vectors(queries), sample)
        exact = (
            self._nearest(sampled, k, None)
            .toArrow()
            .to_pandas()
            .groupby("query_id")["cell"]
        )
        true_cells = dict(list(exact))
        sampled = sampled.toArrow()
        depths = [1]
        vectors = _to_matrix(
            sampled["embedding"].combine_chunks(), self.codebooks.width
        )
        for query_id, vector in zip(
            sampled["vec_id"].to_pylist(), vectors, strict=True
        ):
            depths += self.codebooks.depths(vector, true_cells.get(query_id, ()))
        return int(np.quantile(depths, target_recall, method="higher"))

    def _nearest(self, queries: DataFrame, k: int, n_probes: int | None) -> DataFrame:
        codebooks = self.codebooks
        sizes = self.cell_sizes
        segment_rows = self.segment_rows

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(
                batches, max(2**20 // (n_probes or len(sizes)), 1)
            ):
                vectors = _to_matrix(batch["embedding"], codebooks.width)
                cells = [
                    _select_probe_cells(codebooks, sizes, vec, n_probes, k)
                    for vec in vectors
                ]
                yield _group_probes_by_segment(batch, cells, sizes, segment_rows)

        def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded_id = segment = None
            for (segment_id, is_query), runs in groupby(
                _iter_segment_runs(batches), lambda run: run[0]
            ):
                runs = (batch for _, batch in runs)
                if not is_query:
                    loaded_id = segment_id
                    segment = _Segment(runs, codebooks.width, k)
                elif segment_id == loaded_id:
                    yield from map(
                        segment.best, _split_batches(runs, _QUERY_BATCH_SIZE)
                    )

        schema = "segment bigint, vec_id bigint, embedding array<double>, cells array<bigint>"
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        probes = (
            filter_valid_vectors(queries).repartition(n_partitions, "vec_id").distinct()
        )
        # Replicate segments when queries per segment exceed their row count, to bound task size.
        n_segments = max(ceil(sizes.sum() / segment_rows), 1)
        queries_per_segment = queries.count() * min(
            (n_probes or n_segments) / n_segments, 1
        )
        n_replicas = lit(max(ceil(queries_per_segment / segment_rows), 1))
        first_replica = col("segment") * n_replicas
        probes = probes.mapInArrow(route_queries, schema).withColumn(
            "segment", first_replica + pmod(xxhash64("vec_id"), n_replicas)
        )
        replica_ids = explode(sequence(first_replica, first_replica + n_replicas - 1))
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            self.entries.withColumn("segment", replica_ids)
            .unionByName(probes, allowMissingColumns=True)
            .withColumn("asks", isnull("cell"))
            .repartition("segment")
            .sortWithinPartitions("segment", "asks", "cell", "vec_id")
            .mapInArrow(rerank, _SEARCH_RESULT_SCHEMA)
            .withColumn("rank", row_number().over(rank_window))
            .where(col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score", "cell")
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null id, a null or zero vector, or any null or non-finite component."""
    vectors = vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding").cast("array<double>").alias("embedding"),
    )
    finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return vectors.where(
        isnotnull("vec_id") & finite & exists("embedding", lambda v: v != 0)
    )


def build_index(
    vectors: DataFrame,
    *,
    cell_rows: int = 16,
    segment_rows: int = 8192,
    sample: int = 20_000,
) -> MultiIndex:
    """Build an index from the valid `vec_id` and `embedding` rows, ignoring other columns.

    Codebooks are fitted on at most `sample` rows, with enough centroids for about `cell_rows`
    entries per cell, up to `MAX_CENTROIDS` per half. Shorter vectors are zero-padded and rows are
    deduplicated. Empty input produces an index that returns no results.
    """
    vectors = filter_valid_vectors(vectors)
    n_rows, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    n_rows, dim = max(n_rows, 1), max(dim or 0, 2)
    segment_rows = ceil(n_rows / ceil(n_rows / segment_rows))
    training = _to_matrix(
        _sample_vectors(vectors, sample).toArrow()["embedding"].combine_chunks(), dim
    )
    n_centroids = min(max(isqrt(n_rows // cell_rows), 2), MAX_CENTROIDS)
    halves = np.hsplit(training, [dim // 2])
    codebooks = Codebooks(*(_k_means(half, n_centroids) for half in halves))

    @arrow_udf("bigint")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(embeddings, dim)))

    with Workspace(vectors.sparkSession) as staging:
        assigned = staging.save(
            vectors.distinct().withColumn("cell", assign_cell("embedding"))
        )
        cell_counts = assigned.groupBy("cell").count().toArrow()
        sizes = np.zeros(codebooks.cell_count, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

        @arrow_udf("bigint")
        def assign_segment(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            cell_ids = cells.to_numpy()
            positions = (
                lengths_to_offsets(sizes)[cell_ids]
                + hashes.to_numpy() % sizes[cell_ids]
            )
            return pa.array(positions // segment_rows)

        entries = assigned.withColumn(
            "segment", assign_segment("cell", xxhash64("vec_id"))
        )
        entries = Workspace(vectors.sparkSession).save(entries)
    return MultiIndex(codebooks, entries, sizes, segment_rows)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    n_hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / total if total else 1.0


def _sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    return bounded_sample(vectors, size, "vec_id", "embedding")


def _to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    lists = Lists.from_arrow(embeddings)
    matrix = np.zeros((len(lists), lists.lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lists.lengths[:, None]] = lists.values
    return matrix[:, :dim]


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_norms = (centroids**2).sum(axis=1)
    blocks = np.array_split(points, len(points) // 1024 + 1)
    return np.concatenate(
        [(sq_norms - 2 * block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _k_means(
    points: np.ndarray, max_centroids: int, n_iterations: int = 12
) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first distinct points.

    Assumes `points` is already in random order.
    """
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:max_centroids]
    ]
    for _ in range(n_iterations):
        labels = _nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, len(batch), size)
    )


def _select_probe_cells(
    codebooks: Codebooks,
    sizes: np.ndarray,
    query: np.ndarray,
    n_probes: int | None,
    k: int,
) -> np.ndarray:
    if n_probes is None:
        return np.flatnonzero(sizes)
    traversal = codebooks.traverse(query)
    cells = list(islice(traversal, n_probes))
    n_entries = sizes[cells].sum()
    while n_entries <= k and (cell := next(traversal, None)) is not None:
        cells.append(cell)
        n_entries += sizes[cell]
    cells = np.sort(cells)
    return cells[sizes[cells] > 0]


def _group_probes_by_segment(
    queries: pa.RecordBatch,
    probes: list[np.ndarray],
    sizes: np.ndarray,
    segment_rows: int,
) -> pa.RecordBatch:
    """Return one row per query and segment, listing the cells to probe in that segment."""
    query = parent_indices([len(cells) for cells in probes])
    cell = np.concatenate(probes)
    cell_offsets = lengths_to_offsets(sizes)
    starts = cell_offsets[cell] // segment_rows
    counts = (cell_offsets[cell + 1] - 1) // segment_rows - starts + 1
    query = query.repeat(counts)
    cell = cell.repeat(counts)
    segment = concat_ranges(starts, counts)
    runs = run_offsets(query, segment)
    batch = queries.take(query[runs[:-1]]).add_column(
        0, "segment", pa.array(segment[runs[:-1]])
    )
    return batch.append_column("cells", Lists(cell, runs).to_arrow())


def _iter_segment_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        segment = batch["segment"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_offsets(segment, is_query)):
            yield (segment[start], is_query[start]), batch[start:end]


class _Segment:
    """An in-memory segment of index entries, sorted by cell and id.

    Only the first `k + 1` duplicates of a vector are kept, as later ones cannot reach the top `k`.
    """

    def __init__(self, batches: Iterator[pa.RecordBatch], dim: int, k: int):
        entries = pa.concat_batches(list(batches))
        vectors = _to_matrix(entries["embedding"], dim)
        _, group_ids = np.unique(vectors, axis=0, return_inverse=True)
        groups = Lists.grouped(
            np.arange(len(group_ids)), group_ids, group_ids.max() + 1
        )
        keep_idx = np.sort(
            groups.values[
                concat_ranges(groups.offsets[:-1], np.minimum(groups.lengths, k + 1))
            ]
        )
        self.vectors = vectors[keep_idx]
        self.width = dim
        self.k = k
        self.ids = entries["vec_id"].to_numpy()[keep_idx]
        self.cells = entries["cell"].to_numpy()[keep_idx]
        self.longest = np.linalg.norm(self.vectors, axis=1).max()

    def best(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return the top `k` entries for each query from its probed cells in this segment."""
        ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["embedding"], self.width)
        probes = Lists.from_arrow(queries["cells"])
        cells, cell_indices = np.unique(probes.values, return_inverse=True)
        queries_by_cell = Lists.grouped(
            parent_indices(probes.lengths), cell_indices, len(cells)
        )
        starts, ends = np.searchsorted(self.cells, [cells, cells + 1])
        approx_scores = np.full((len(ids), len(self.ids)), -np.inf)
        for query_rows, start, end in zip(queries_by_cell, starts, ends, strict=True):
            approx_scores[query_rows, start:end] = (
                vectors[query_rows] @ self.vectors[start:end].T
            )
        approx_scores[ids[:, None] == self.ids] = -np.inf

        # Rounding in matrix products varies by position, which would make tie-breaking unstable.
        # Rescore all candidates down to the k-th best minus a tolerance, one dimension at a time.
        kth = max(len(self.ids) - self.k, 0)
        tolerance = 1e-12 * self.longest * np.linalg.norm(vectors, axis=1)
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query, entry = np.nonzero(
            (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
        )
        scores = np.zeros(len(query))
        for query_component, entry_component in zip(
            vectors.T, self.vectors.T, strict=True
        ):
            scores += query_component[query] * entry_component[entry]
        order = np.lexsort((self.ids[entry], -scores, query))
        runs = run_offsets(query)
        top_k = order[concat_ranges(runs[:-1], np.minimum(np.diff(runs), self.k))]
        columns = [
            ids[query[top_k]],
            self.ids[entry[top_k]],
            scores[top_k],
            self.cells[entry[top_k]],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score", "cell"])
