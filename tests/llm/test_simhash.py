import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from scoreloom.llm import pigeonhole
from scoreloom.llm.jobs import near_duplicates
from scoreloom.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from scoreloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from scoreloom.sources.tables import create_local_table
from scoreloom.sources.workspace import Workspace
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    by_id,
    write_data_folder,
    documents,
    generate_prose,
    split_words,
)
from tests.settings import get_final_plan


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def label_components(num_nodes: int, edges) -> list[int]:
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_links(hashes: np.ndarray, max_distance: int) -> list:
    return np.argwhere(
        np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    ).tolist()


def test_allocate_thresholds_finds_minimum_cost_exact_allocation():
    rng = np.random.default_rng(4)
    costs = [
        np.c_[np.zeros(50), rng.exponential(size=(50, 3)).cumsum(axis=1)]
        for _ in range(3)
    ]
    feasible = [
        alloc for alloc in product(range(-1, 3), repeat=3) if sum(alloc) == 4 - 3 + 1
    ]
    for row, actual in enumerate(zip(*allocate_thresholds(costs, 4), strict=True)):
        totals = [
            sum(costs[p][row, t + 1] for p, t in enumerate(alloc)) for alloc in feasible
        ]
        assert actual == feasible[np.argmin(totals)]


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(5)
    bits = rng.integers(2, size=(500, 2))[:, np.arange(64) % 2] ^ (
        rng.random((500, 64)) < 0.1
    )
    groups = group_correlated_bits(np.cov(bits.T), 2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def assert_components_match_brute_force(spark, max_distance: int) -> None:
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(200)] + [2**64 - 1] * 100
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(1500)
    )
    hashes = np.unique(
        np.array([rng.choice(centres) ^ mask for mask in masks], np.uint64)
    )
    index_by_hash = {value: n for n, value in enumerate(hashes.view(np.int64).tolist())}
    df = create_local_table(spark, zip(index_by_hash), "fingerprint bigint").coalesce(3)
    edges_df = find_hamming_edges(df, max_distance, Workspace(spark))
    edges = [
        [index_by_hash[endpoint] for endpoint in edge] for edge in edges_df.collect()
    ]
    expected = label_components(len(hashes), brute_force_links(hashes, max_distance))
    assert label_components(len(hashes), edges) == expected


@pytest.mark.parametrize(
    ("distance", "wide_from"), [(0, 2**29), (4, 2**29), (4, 0), (7, 2**29)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, wide_from
):
    monkeypatch.setattr(pigeonhole, "WIDE_PARTITIONS_FROM", wide_from)
    monkeypatch.setattr(pigeonhole, "SMALL_BUCKET", 3)
    monkeypatch.setattr(pigeonhole, "SLICE_ROWS", 16)
    assert_components_match_brute_force(spark, distance)


@pytest.mark.parametrize(("distance", "most"), [(1, 1), (3, 2), (4, 1), (4, 20)])
def test_oversized_buckets_are_connected_via_midpoints(
    spark, monkeypatch, distance, most
):
    monkeypatch.setattr(pigeonhole, "largest_verified_bucket", lambda _: most)
    monkeypatch.setattr(pigeonhole, "SMALL_BUCKET", 3)
    assert_components_match_brute_force(spark, distance)


def test_job_matches_brute_force(spark, tmp_path):
    rng = random.Random(14)
    texts = [*EDGE_CASE_TEXTS, "ONE", "école", "École", generate_prose(rng, 20_000)]
    words = generate_prose(rng, 400).split()
    for step in range(60):
        words[rng.randrange(400)] = f"edit{step}"
        texts.append(" ".join(words))
    hashes = np.array([fingerprint(text) for text in texts], np.uint64)
    components = label_components(len(texts), brute_force_links(hashes, 4))
    assert len(set(components)) < len(set(hashes)) - 20
    rows = by_id(
        near_duplicates(
            spark, write_data_folder(tmp_path, documents=documents(spark, texts))
        )
    )
    assert [row.fingerprint for row in rows] == [f"{value:016x}" for value in hashes]
    assert [row.component_id for row in rows] == components


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    texts = ["a b", "A  b", "a b", "a b", "c", "d", "d", None, ""]
    docs = documents(spark, texts, ids=[2, 3, None, 2, 3, None, None, 8, 9])
    docs = docs.withColumns(
        {name: lit("clash") for name in ("row", "digest", "fingerprint")}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [row[:2] for row in by_id(deduped_df)] == [
        (2, "a b"),
        (3, "c"),
        (8, None),
        (None, "d"),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def get_probe_join_strategies(spark) -> set[str]:
    """Return the probe-to-bucket join strategies for a fingerprint table that is tiny on disk."""
    with Workspace(spark) as workspace:
        fingerprints_df = workspace.save(spark.range(40).toDF("fingerprint"))
        plan = get_final_plan(find_hamming_edges(fingerprints_df, 4, workspace))
    return set(re.findall(r"(\w+Join) .* Inner", plan))


def test_probes_are_not_broadcast(spark):
    assert get_probe_join_strategies(spark) == {"SortMergeJoin"}


def test_large_bucket_slices_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(pigeonhole, "SMALL_BUCKET", 0)
    assert get_probe_join_strategies(spark) == {"SortMergeJoin"}
