"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration rehashes the nodes and merges each one into the lowest-hash node among itself and
its neighbours. This removes a constant fraction of the nodes, even in a path graph, so the number
of iterations is logarithmic in the size of the largest component. Fully contracted components
drop out of the graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from rollbook.sources.storage import checkpointed


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "neighbour"), ("neighbour", "node")]
    pairs = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select(inline(array(*pairs)))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("node") != col("neighbour"))
        .select(
            least("node", "neighbour").alias("node"),
            greatest("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to its merge ``target``: the lowest-hash node among itself and its neighbours."""

    def node_hash(col_name: str):
        return xxhash64(lit(iteration), col_name)

    target = when(node_hash("node") < node_hash("best"), col("node")).otherwise(
        col("best")
    )
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(min_by("neighbour", node_hash("neighbour")).alias("best"))
        .select("node", target.alias("target"))
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        joined = edges.join(targets.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return _normalize_edges(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected ``node, neighbour`` edge list.

    Returns ``node, component`` for every node with an edge to another node. Each component is
    labelled with one of its nodes. There is no iteration limit: the loop runs until no edges remain.
    """
    edges = checkpointed(_normalize_edges(edges))
    merge_history = []
    for iteration in count():
        if edges.isEmpty():
            break
        merge_history.append(_select_merge_targets(edges, iteration))
        edges = checkpointed(_contract_edges(edges, merge_history[-1]))

    # Propagate labels back from the last (smallest) iteration, so each join is only as large as that iteration.
    labels = edges.withColumnRenamed("neighbour", "component")
    for targets in reversed(merge_history):
        joined = targets.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels
