"""Test the DataFrame operators against brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, shiftright

from scoreloom.operators import ranking
from scoreloom.operators.components import connected_components
from scoreloom.operators.histograms import with_cumulative_counts, quantile
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.latest import latest_per_key
from scoreloom.operators.upsert import get_rows_to_insert, upsert
from scoreloom.sources.tables import create_local_table
from scoreloom.sources.workspace import Workspace
from tests.settings import FORCE_SKEW_HANDLING, get_final_plan, session_settings


def collect_row_set(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def test_lookup_join_matches_null_keys_only_on_request(spark):
    df = create_local_table(spark, [("a",), (None,), ("z",)], "key string")
    lookup_df = create_local_table(
        spark, [("a", 1), (None, 2)], "key string, found int"
    )
    assert collect_row_set(lookup_join(df, lookup_df, ["key"])) == {
        ("a", 1),
        (None, None),
        ("z", None),
    }
    assert (None, 2) in collect_row_set(
        lookup_join(df, lookup_df, ["key"], nulls_match=True)
    )
    assert collect_row_set(lookup_join(df, lookup_df, ["key"], "anti")) == {
        (None,),
        ("z",),
    }


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "hash(id) AS n"
    )
    counts_df = df.groupBy("key").count()
    with session_settings(spark, FORCE_SKEW_HANDLING):
        assert "skew=true" in get_final_plan(lookup_join(df, counts_df, ["key"]))
        assert "skew=true" not in get_final_plan(df.join(counts_df, "key", "left"))


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_per_key_ranks_nulls_last_and_breaks_ties(spark, partitions):
    rows = [
        ("a", None, 9, "w"),
        ("a", "x", 1, "x"),
        ("a", "x", 2, None),
        (None, None, 3, "z"),
    ]
    df = create_local_table(spark, rows, "key string, day string, id int, note string")
    latest_df = latest_per_key(
        df.repartition(partitions), ["key"], ["day", "id"], ["note"]
    )
    assert collect_row_set(latest_df) == {("a", "x", 2, None), (None, None, 3, "z")}


def test_insert_if_absent_and_upsert(spark):
    target_df = create_local_table(
        spark, [(1, "old"), (1, "older"), (None, "old")], "key int, note string"
    )
    source_df = create_local_table(
        spark, [(1, "new"), (2, "new"), (None, "new")], "key int, note string"
    )
    assert collect_row_set(get_rows_to_insert(target_df, source_df, ["key"])) == {
        (2, "new")
    }
    assert collect_row_set(
        upsert(target_df, source_df, source_df, "key")
    ) == collect_row_set(source_df) | {(None, "old")}


def test_preceding_weight_matches_running_sum(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab") if n % 5 else None, n - 90, rng.randrange(4))
        for n in range(300)
    ]
    df = create_local_table(spark, rows, "team string, id bigint, weight int")
    result_df = ranking.with_preceding_weight(
        df, ["team"], [shiftright("id", n) for n in (6, 3)], col("id"), col("weight")
    ).select("id", "weight_before", "group_weight")
    assert collect_row_set(result_df) == {
        (
            row_id,
            sum(
                weight
                for team, other_id, weight in rows
                if team == row_team and other_id < row_id
            ),
            sum(weight for team, _, weight in rows if team == row_team),
        )
        for row_team, row_id, _ in rows
    }


def test_slots_stay_distinct_and_compact_when_a_group_is_salted(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_BITS", 6)
    df = spark.range(1000).withColumn("team", lit("hot"))
    slots = collect_row_set(df.select(ranking.slot_in_group(["team"], "id", lit(1000))))
    assert len(slots) == 1000 and min(slots) == (0,) and max(slots) < (2000,)


@pytest.mark.parametrize("share", [0, 0.25, 0.5, 0.9, 1])
def test_histogram_quantile_matches_numpy(spark, share):
    samples = {"one": [5], "even": [1, 1, 4, 9], "skewed": [-3] * 7 + [0, 2, 2, 80]}
    rows = [(group, value) for group, values in samples.items() for value in values]
    counts_df = (
        create_local_table(spark, rows, "team string, value int")
        .groupBy("team", "value")
        .count()
    )
    result_df = (
        with_cumulative_counts(counts_df, ["team"], "value", "count")
        .groupBy("team")
        .agg(quantile("value", share))
    )
    assert dict(result_df.collect()) == pytest.approx(
        {g: np.quantile(v, share) for g, v in samples.items()}
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    edges_df = create_local_table(
        spark,
        [*chain, *star, (2000, 2000), (3001, 3000), (3000, 3001)],
        "node int, neighbour int",
    )
    nodes_by_component = defaultdict(list)
    with Workspace(spark) as workspace:
        for node, component in connected_components(edges_df, workspace).collect():
            nodes_by_component[component].append(node)
    expected = [list(range(401)), list(range(1000, 1300)), [3000, 3001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
