from functools import reduce
from operator import add, mul

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scoreloom.llm.jobs import nearest_neighbours
from scoreloom.llm.multi_index import Codebooks, build_index, recall
from scoreloom.sources.tables import create_local_table
from tests.llm.made_up import write_data_folder

SCHEMA = "vec_id bigint, embedding array<double>"


def inner_product(left: list, right: list) -> float:
    return reduce(add, map(mul, left, right))


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    top_k = []
    for query in query_ids:
        scored = (
            (-inner_product(vectors[query], v), n)
            for n, v in vectors.items()
            if n != query
        )
        top_k += [
            (query, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return top_k


def test_traverse_yields_all_cells_by_descending_inner_product():
    rng = np.random.default_rng(1)
    first = rng.normal(size=(7, 2))
    second = rng.normal(size=(5, 3))
    query = rng.normal(size=5)
    cell_scores = np.add.outer(first @ query[:2], second @ query[2:]).ravel()
    codebooks = Codebooks(first, second)
    assert list(codebooks.traverse(query)) == np.argsort(-cell_scores).tolist()
    assert codebooks.depths(query, codebooks.traverse(query)) == list(range(1, 36))


def test_search_handles_clustered_vectors_skewed_by_duplicates(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=1500)] + rng.normal(
        0, 0.2, (1500, 12)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_local_table(spark, vectors.items(), SCHEMA).withColumn(
        "cell", lit("clash")
    )
    index = build_index(df, cell_rows=4, segment_rows=100)
    queries = df.filter("vec_id < 150")
    assert (
        max(row[1] for row in index.entries.groupBy("segment").count().collect()) < 150
    )

    exact_df = index.search_exactly(queries, 10)
    assert sorted(map(tuple, exact_df.collect())) == brute_force_top_k(
        vectors, list(range(150)), 10
    )
    probes = index.probes_for_recall(queries, 10, sample=75)
    assert probes < index.codebooks.cell_count / 4
    assert recall(index.search(queries, 10, probes), exact_df) >= 0.9


def test_job_meets_recall_target_with_exact_scores(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    vectors = dict(df.select("vec_id", "embedding").collect())
    exact = brute_force_top_k(vectors, [n for n in vectors if n % 20 == 0], 20)
    actual = nearest_neighbours(spark, sample_dir).collect()
    assert len(actual) == len(exact)
    assert len(
        {(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in exact}
    ) >= 0.9 * len(exact)
    assert all(
        r.score == inner_product(vectors[r.query_id], vectors[r.vec_id]) for r in actual
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    rows = [(20 * (n + 1), vector) for n, vector in enumerate(invalid)] + [
        (None, [1.0, 1.0])
    ]
    rows += [(0, [1.0, 2.0]), (2, [3.0]), (1, [1.0, 1.0]), (3, [-1.0, 0.0, 9.0])] * 2
    data_dir = write_data_folder(
        tmp_path, embeddings=create_local_table(spark, rows, SCHEMA)
    )
    actual = sorted(map(tuple, nearest_neighbours(spark, data_dir).collect()))
    assert actual == [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_row_input(spark, tmp_path, rows):
    data_dir = write_data_folder(
        tmp_path, embeddings=create_local_table(spark, rows, SCHEMA)
    )
    assert nearest_neighbours(spark, data_dir).collect() == []
