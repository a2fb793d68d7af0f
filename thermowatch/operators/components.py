"""Connected components of a graph partitioned into zones, such as sites, with no edges between zones."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.operators.joins import lookup
from thermowatch.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops, deduplicate the undirected edges and materialize the result."""
    normalized = edges.select(
        "zone", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.where(F.col("a") != F.col("b")).distinct())


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it was merged `into`, if any."""
    joined = lookup(df, merges.withColumnRenamed("node", column), column)
    return joined.withColumn(column, F.coalesce("into", column)).drop("into")


def _random_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Randomly split the nodes into sources and targets, and merge each source into an adjacent target.

    On average, at least a quarter of the nodes are merged.
    """
    directed_edges = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
    )
    is_source = F.xxhash64("node", F.lit(seed)) < 0
    is_target = F.xxhash64("other", F.lit(seed)) >= 0
    return materialize(
        edges.select(F.inline(directed_edges))
        .where(is_source & is_target)
        .groupBy("node")
        .agg(F.min("other").alias("into"))
    )


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    parents = {}

    def find_root(node: str) -> str:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in zip(edges["a"], edges["b"]):
        parents[find_root(a)] = find_root(b)
    return pd.DataFrame(
        {"node": list(parents), "into": [find_root(node) for node in parents]}
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each `zone` and `node`, given edges (`zone`, `a`, `b`) with string node IDs.

    The graph is reduced by random-mate contraction until no zone has more than `edges_per_task` edges, which
    takes a logarithmic number of passes even for one long chain. Union-find then finishes each zone in one task.
    """
    edges = _simplify_edges(edges)
    nodes = edges.select("zone", F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    passes = 0
    while (
        not edges.groupBy("zone")
        .count()
        .where(F.col("count") > edges_per_task)
        .isEmpty()
    ):
        passes += 1
        merges = _random_merges(edges, passes)
        labels = materialize(_relabel_nodes(labels, "component", merges))
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", merges), "b", merges)
        )
    merges = materialize(
        edges.groupBy("zone").applyInPandas(_union_find, "node string, into string")
    )
    return _relabel_nodes(labels, "component", merges)
