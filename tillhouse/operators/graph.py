"""Connected components and PageRank as iterative joins, with intermediate state materialized to shared storage.

Nodes are mapped to integer ids first, which keeps rows narrow and lets table sizes be estimated from row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tillhouse.operators.joins import broadcast_if_small, skew_aware_join
from tillhouse.session import materialize, materialize_and_count

# Estimated size of a hash table entry holding a node id and one value.
NODE_BYTES = 48


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edge list (a, b) with the id of its connected `component`.

    Each iteration orders the nodes by a newly seeded hash and merges each into a nearby node with a lower hash.
    This shrinks the graph by a constant factor, so even a long chain converges in a logarithmic number of
    iterations (randomised contraction: Boegeholz, Brand and Todor, 2020). Iteration stops when no edges remain.
    """
    nodes, _, edges = _index_graph(edges.select("a", "b", lit(1).alias("weight")))
    edges, edge_count = materialize_and_count(edges.select("a", "b"))
    contractions = []
    while edge_count:
        max_nodes = 2 * edge_count
        mapping = materialize(
            _merge_into_min_neighbours(edges, max_nodes, seed=len(contractions))
        )
        contractions.append((mapping, max_nodes))
        edges, edge_count = materialize_and_count(_contract_edges(edges, mapping))

    components = edges.toDF("id", "component")
    max_nodes = 0
    for mapping, mapping_max_nodes in reversed(contractions):
        components = _compose_mappings(mapping, components, max_nodes)
        max_nodes = mapping_max_nodes
    return nodes.join(components, "id").select("node", "component")


def pagerank(
    edges: DataFrame, iterations: int, damping: float, checkpoint_interval: int = 5
) -> DataFrame:
    """Return each `node` of the undirected edges (a, b, weight) with its degree (`neighbours`) and PageRank `score`.

    Scores are initialized uniformly, propagate in proportion to edge weight, and sum to 1.
    """
    nodes, node_count, edges = _index_graph(edges)
    transitions = skew_aware_join(
        _symmetrize_edges(edges), nodes, "id", "inner"
    ).selectExpr("id", "other", "weight / strength AS share")
    # Partition by destination node so that most contributions are aggregated map-side, before the shuffle.
    transitions = materialize(transitions.hint("rebalance", "other"))

    initial_score = 1 / max(node_count, 1)
    scores = nodes.select("id", lit(initial_score).alias("score"))
    new_score = (1 - damping) * initial_score + damping * F.sum(
        col("score") * col("share")
    )
    for iteration in range(1, iterations + 1):
        # Edges are symmetric, so every node receives a contribution and none has to be joined back in.
        contribs = skew_aware_join(
            transitions,
            broadcast_if_small(scores, node_count * NODE_BYTES),
            "id",
            "inner",
        )
        scores = contribs.groupBy(col("other").alias("id")).agg(
            new_score.alias("score")
        )
        if iteration % checkpoint_interval == 0:
            scores = materialize(scores)
    return nodes.join(scores, "id").select("node", "neighbours", "score")


def _index_graph(edges: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Assign integer node ids and return the nodes, the node count and the edges relabeled by id.

    Each node has an `id`, a degree (`neighbours`) and a weighted degree (`strength`).
    """
    edges = materialize(edges)
    edges_by_node = _symmetrize_edges(edges).groupBy(col("id").alias("node"))
    nodes = edges_by_node.agg(
        count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes, node_count = materialize_and_count(
        nodes.withColumn("id", monotonically_increasing_id())
    )
    return nodes, node_count, _relabel_edges(edges, nodes.select("node", "id"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge (a, b) into two (id, other) rows, one per direction."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (id, other)", "*").drop("a", "b")


def _relabel_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using `names`, a lookup table of (old, new) labels."""
    for endpoint in "ab":
        edges = (
            skew_aware_join(edges, names.toDF(endpoint, "new"), endpoint, "inner")
            .drop(endpoint)
            .withColumnRenamed("new", endpoint)
        )
    return edges


def _merge_into_min_neighbours(
    edges: DataFrame, max_nodes: int, seed: int
) -> DataFrame:
    """Map each `id` to a `component` by taking two hops, each to the min-hash neighbour if its hash is lower."""
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), node_col) for node_col in ("id", "other")
    )
    parent = when(
        F.min(neighbour_hash) < node_hash, min_by("other", neighbour_hash)
    ).otherwise(col("id"))
    parents = _symmetrize_edges(edges).groupBy("id").agg(parent.alias("component"))
    return _compose_mappings(parents, parents, max_nodes)


def _compose_mappings(
    first: DataFrame, second: DataFrame, max_second_rows: int
) -> DataFrame:
    """Compose two (id, component) mappings, applying `first` and then `second`."""
    lookup = broadcast_if_small(
        second.toDF("component", "final"), max_second_rows * NODE_BYTES
    )
    return skew_aware_join(first, lookup, "component").select(
        "id", coalesce("final", "component").alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edges by component, dropping self-loops and duplicate edges."""
    return (
        _relabel_edges(edges, mapping)
        .filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
