"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (2020), with two
hops per iteration. Each iteration merges every node into the minimum-hash node within two hops.
This contracts a star graph in one iteration and shrinks any other graph by a constant factor, so
a path of n nodes takes O(log n) iterations, compared with n for label propagation.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from stakescope.operators.joins import lookup
from stakescope.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns ``node`` and ``component``, an arbitrary representative node of the component. Nodes
    with no edge to another node are omitted.
    """
    graph = materialize_to_parquet(_deduplicate_edges(edges.toDF("a", "b")))
    mappings = []
    while not graph.isEmpty():
        mapping = materialize_to_parquet(_min_hash_neighbour(graph, seed=len(mappings)))
        contracted = relabel(relabel(graph, "a", mapping), "b", mapping)
        graph = materialize_to_parquet(_deduplicate_edges(contracted))
        mappings.append(mapping)
    if not mappings:
        return graph.toDF("node", "component")
    return reduce(
        lambda acc, prev_mapping: materialize_to_parquet(
            relabel(prev_mapping, "component", acc)
        ),
        reversed(mappings),
    )


def relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmatched nodes unchanged."""
    return (
        lookup(df, labels.toDF(node_col, "relabelled"), node_col)
        .withColumn(node_col, coalesce("relabelled", node_col))
        .drop("relabelled")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, ignoring direction."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbour(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node within two hops, including itself."""
    directed_edges = graph.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))
        for endpoint in ("node", "neighbour")
    ]
    one_hop_min = directed_edges.groupBy("neighbour").agg(
        F.min(least(*hashed_endpoints)).alias("pick")
    )
    return (
        lookup(directed_edges, one_hop_min, "neighbour")
        .groupBy("node")
        .agg(F.min("pick")["id"].alias("component"))
    )
