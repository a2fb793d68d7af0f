"""Connected components of linked documents, using the alternating large-star/small-star algorithm of Kiveris et al."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.sparse_joins import prepare_for_skew_join
from thermowatch.sources.scratch import materialize

# Materializes an intermediate DataFrame by writing it out and reading it back.
Store = Callable[[DataFrame], DataFrame]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("high").agg(F.min("low").alias("least")), "high"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return edges.join(_min_neighbours(edges), "high").select(
        node.alias("high"), F.col("least").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("has_lower") == 1) & (F.col("edges") > 1)).count() == 0


def find_connected_components(
    links: DataFrame, store: Store = materialize
) -> DataFrame:
    """Map each `doc_id` in `links` (two id columns) to `component_id`, the minimum id in its connected component.

    The minimum node of each component is omitted. The number of iterations is logarithmic in the longest chain of
    links, and no iteration collects a whole component in one place.
    """
    src, dst = links.columns
    edges = links.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = store(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges).distinct()).distinct())
    return edges.toDF("doc_id", "component_id")
