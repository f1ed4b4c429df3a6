"""Connected components by iterative graph contraction.

Implements randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Every node merges into its minimum-hash neighbour, which removes a constant
fraction of the nodes per iteration. The iteration count is logarithmic even for a long chain, each
iteration processes less data than the last, and completed components drop out.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from scoreloom.operators.joins import lookup_join
from scoreloom.sources.workspace import Workspace


def components_by_shared_link(
    memberships: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return (node, component) for nodes connected by a non-null `link`, directly or transitively.

    `memberships` has the columns `node` and `link`. Each node is connected only to the minimum node
    of its link, so a link shared by n nodes produces n - 1 edges. Isolated nodes are not returned.
    """
    memberships = (
        memberships.filter(col("link").isNotNull()).select("node", "link").distinct()
    )
    hubs = (
        memberships.groupBy("link")
        .agg(F.min("node").alias("neighbour"), count("*").alias("nodes"))
        .filter(col("nodes") > 1)
    )
    return connected_components(
        lookup_join(memberships, hubs, ["link"], "inner"), workspace
    )


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (node, component) for the endpoints of (`node`, `neighbour`) edges.

    Self-loops are ignored. Each component is labelled with an arbitrary one of its nodes. Every
    iteration is saved to the workspace, so losing an executor recomputes at most part of one.
    """
    mappings = []
    while True:
        edges, edge_count = _save_distinct_edges(edges, workspace)
        if edge_count == 0:
            break
        mappings.append(_map_nodes_to_min_hash(edges, seed=len(mappings)))
        edges = _relabel(
            _relabel(edges, mappings[-1], "node"), mappings[-1], "neighbour"
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel(mapping, components, "component")
    return workspace.save(components)


def _save_distinct_edges(
    edges: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    observation = Observation()
    saved_edges = workspace.save(
        edges.filter(col("node") != col("neighbour"))
        .select(
            least("node", "neighbour").alias("node"),
            greatest("node", "neighbour").alias("neighbour"),
        )
        .distinct()
        .observe(observation, count("*").alias("edges"))
    )
    return saved_edges, observation.get["edges"]


def _map_nodes_to_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("node", "neighbour")
    ]
    return (
        edges.withColumn("lesser", least(*hashed_endpoints))
        .withColumn("node", explode(array("node", "neighbour")))
        .groupBy("node")
        .agg(F.min("lesser")["node"].alias("component"))
    )


def _relabel(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    return (
        lookup_join(df, mapping.toDF(column, "_merged"), [column])
        .withColumn(column, coalesce("_merged", column))
        .drop("_merged")
    )
