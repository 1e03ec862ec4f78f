"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
merges the nodes that pick the same representative, which shrinks the graph by a constant factor. The
number of iterations is therefore logarithmic even for long chains, and no iteration adds edges.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``input_edges`` (``node``, ``neighbour``) with its ``component``.

    The label is one of the component's nodes. Nodes that only have self-loops are excluded.
    """
    reversed_edges = input_edges.select(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    edges = _clean_edges(
        input_edges.select("node", "neighbour").unionByName(reversed_edges)
    )
    label_history = []
    for seed in count():
        label_history.append(_pick_labels(edges, seed))
        edges = _clean_edges(
            _relabel_and_reverse(
                _relabel_and_reverse(edges, label_history[-1]), label_history[-1]
            )
        )
        if edges.isEmpty():
            break
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        component_mapping = labels.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        labels = lookup_join(previous_labels, component_mapping, "component").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _clean_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("neighbour")).distinct())


def _pick_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest seeded hash among itself and its neighbours."""
    node_rank, neighbour_rank = (
        struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("node"))
        for name in ("node", "neighbour")
    )
    return materialize(
        edges.groupBy("node").agg(
            F.min(least(node_rank, neighbour_rank))["node"].alias("component")
        )
    )


def _relabel_and_reverse(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = lookup_join(edges, labels, "node", "inner")
    return relabelled.select(
        col("neighbour").alias("node"), col("component").alias("neighbour")
    )
