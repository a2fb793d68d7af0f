"""Approximate nearest neighbours using a forest of random projection trees (Dasgupta and Freund, 2008).

Each tree recursively splits the points at the median along a random direction, and a point is
compared only with the others in its leaf. Median splits keep the leaves balanced regardless of how
the points are clustered. The top levels of each tree are built from a sample and route all points to
cells. Oversized cells are split in further passes using per-cell samples. Each cell
is then split into leaves and searched within a single task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.operators.joins import lookup
from thermowatch.sources.scratch import materialize

TREES = 8
LEAF_POINTS = 256
SAMPLE_PER_CELL = 16
TOP_DEPTH = 13
DEPTH_PER_PASS = 6
CELL_POINTS = 16_384

# Each vector gets a tiny extra coordinate derived from its ID, so that even identical vectors can be split.
_TIE_BREAK = 1e-6
_ROUTED_SCHEMA = "id bigint, vector array<double>, tree bigint, cell bigint"


def _to_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _split_by_random_projection(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, list[np.ndarray]]:
    """Return a random direction biased towards high variance, the median projection and each half's row indices."""
    direction = rng.standard_normal(len(points)) @ (points - points.mean(axis=0))
    direction /= np.linalg.norm(direction) or 1.0
    direction[-1] = 1.0
    projections = points @ direction
    lower, upper = np.array_split(np.argsort(projections), 2)
    return (
        direction,
        (projections[lower[-1]] + projections[upper[0]]) / 2,
        [lower, upper],
    )


def _build_top_tree(
    sample: np.ndarray, depth: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a full tree's split directions and medians in level order: node i has children 2i + 1 and 2i + 2."""
    rng = np.random.default_rng(seed)
    nodes, directions, medians = [np.arange(len(sample))], [], []
    for node in range(2**depth - 1):
        direction, median, halves = _split_by_random_projection(
            sample[nodes[node]], rng
        )
        directions.append(direction)
        medians.append(median)
        nodes += [nodes[node][half] for half in halves]
    return np.array(directions), np.array(medians)


def _sample_vectors(points: DataFrame, size: int, total: int) -> np.ndarray:
    """Sample the vectors of `size` points. Prefiltering to about eight times as many keeps the top-k step small."""
    sample_key = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(total))
    return _to_matrix(
        points.filter(sample_key < 8 * size)
        .orderBy(sample_key, "id")
        .limit(size)
        .toArrow()["vector"]
    )


def _find_leaf_nodes(
    vectors: np.ndarray, directions: np.ndarray, medians: np.ndarray
) -> np.ndarray:
    """Traverse a full tree and return the leaf node index for each vector."""
    node = np.zeros(len(vectors), np.int64)
    for _ in range(len(medians).bit_length()):
        node = (
            2 * node
            + 1
            + (np.einsum("ij,ij->i", vectors, directions[node]) > medians[node])
        )
    return node


def _route_to_cells(points: DataFrame, total: int, samples_per_cell: int) -> DataFrame:
    """Return one row per point and `tree`, with the point's `cell` in that tree.

    Each cell holds at least its share of the sample, so every point has enough candidate neighbours.
    """
    num_cells = max(total / max(LEAF_POINTS, 2 * samples_per_cell), 1)
    depth = min(math.ceil(math.log2(num_cells)), TOP_DEPTH)
    sample = (
        _sample_vectors(points, samples_per_cell * 2**depth, total)
        if depth
        else np.empty(0)
    )
    top_trees = points.sparkSession.sparkContext.broadcast(
        [_build_top_tree(sample, depth, seed) for seed in range(TREES)]
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"])
            for tree_id, top_tree in enumerate(top_trees.value):
                node = _find_leaf_nodes(vectors, *top_tree)
                cell_columns = {"tree": np.full_like(node, tree_id), "cell": node}
                yield pa.record_batch(
                    {"id": batch["id"], "vector": batch["vector"], **cell_columns}
                )

    return points.mapInArrow(route_batches, _ROUTED_SCHEMA)


def _split_large_cells(
    routed: DataFrame, samples_per_cell: int, pass_no: int = 1
) -> DataFrame:
    """Recursively split cells until none has more than `CELL_POINTS` points.

    A large cell is hash-partitioned into shards (the `share` column). Each shard gets the same sample
    of the cell, builds the same subtree from it, and routes its own points through that subtree.
    """
    keys, routed = ["tree", "cell"], materialize(routed)
    large_cells = materialize(
        routed.groupBy(keys)
        .count()
        .filter(F.col("count") > max(CELL_POINTS, 2 * samples_per_cell))
    )
    if large_cells.isEmpty():
        return routed

    def split_shard(shard: pa.Table, sample: pa.Table) -> pa.Table:
        depth = min((len(sample) // samples_per_cell).bit_length() - 1, DEPTH_PER_PASS)
        subtree = _build_top_tree(
            _to_matrix(sample.sort_by("id")["vector"]),
            depth,
            sample["tree"][0].as_py() + TREES * pass_no,
        )
        node = (
            _find_leaf_nodes(_to_matrix(shard["vector"]), *subtree)
            if len(shard)
            else []
        )
        return shard.drop_columns("share").append_column(
            "node", pa.array(node, pa.int64())
        )

    def assign_shards(shard_id: Column) -> DataFrame:
        return (
            lookup(routed, large_cells, *keys)
            .filter(F.col("count").isNotNull())
            .withColumn("share", shard_id)
        )

    num_shards = F.ceil(F.col("count") / CELL_POINTS)
    columns = [*routed.columns, "share"]
    is_sampled = (
        F.pmod(F.xxhash64("id", F.lit(pass_no)), F.col("count"))
        < 2 * samples_per_cell * 2**DEPTH_PER_PASS
    )
    sharded = assign_shards(F.pmod(F.xxhash64("id"), num_shards)).select(columns)
    samples = materialize(
        assign_shards(
            F.explode(F.when(is_sampled, F.sequence(F.lit(0), num_shards - 1)))
        ).select(columns)
    )
    cogrouped = sharded.groupBy(*keys, "share").cogroup(samples.groupBy(*keys, "share"))
    rerouted = cogrouped.applyInArrow(
        split_shard, f"{_ROUTED_SCHEMA}, node bigint"
    ).withColumn("cell", F.xxhash64("cell", "node"))
    unchanged = (
        lookup(routed, large_cells, *keys)
        .filter(F.col("count").isNull())
        .select(routed.columns)
    )
    return _split_large_cells(
        unchanged.union(rerouted.drop("node")), samples_per_cell, pass_no + 1
    )


def _search_cell(cell: pa.Table, count: int) -> pa.Table:
    """Split a cell into leaves and find each point's `count` nearest neighbours within its leaf."""
    cell = cell.sort_by("id")
    ids = cell["id"].to_numpy()
    points = _to_matrix(cell["vector"])
    rng = np.random.default_rng([cell["tree"][0].as_py(), abs(cell["cell"][0].as_py())])
    stack, results = [np.arange(len(ids))], []
    while stack:
        indices = np.sort(stack.pop())
        if len(indices) > max(2 * LEAF_POINTS, 2 * count + 1):
            stack += [
                indices[half]
                for half in _split_by_random_projection(points[indices], rng)[2]
            ]
            continue
        leaf = points[indices, :-1]
        scores = (leaf * leaf).sum(axis=1) - 2 * leaf @ leaf.T
        np.fill_diagonal(scores, np.inf)
        nearest = np.argsort(scores, axis=1, kind="stable")[
            :, : min(count, len(indices) - 1)
        ]
        pairs = {
            "id": np.repeat(ids[indices], nearest.shape[1]),
            "neighbour_id": ids[indices][nearest].ravel(),
            "distance": np.linalg.norm(leaf[nearest] - leaf[:, None], axis=2).ravel(),
        }
        results.append(pa.table(pairs))
    return pa.concat_tables(results)


def find_nearest_neighbours(
    df: DataFrame, key: str, vector: str, count: int
) -> DataFrame:
    """Find `count` approximate nearest neighbours for each integer `key`.

    Each result row has the neighbour's rank (`place`), `neighbour_id` and exact Euclidean `distance`.
    """
    tie_break = F.xxhash64(key) / 2.0**63 * _TIE_BREAK
    points = materialize(
        df.select(
            F.col(key).alias("id"), F.array_append(vector, tie_break).alias("vector")
        )
    )
    total = points.count()
    samples_per_cell = max(SAMPLE_PER_CELL, count + 1)
    routed = _route_to_cells(points, total, samples_per_cell)
    cells = (
        _split_large_cells(routed, samples_per_cell) if total > CELL_POINTS else routed
    ).groupBy("tree", "cell")
    candidates = cells.applyInArrow(
        lambda cell: _search_cell(cell, count),
        "id bigint, neighbour_id bigint, distance double",
    )
    rank = F.dense_rank().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    nearest = (
        candidates.withColumn("place", rank).filter(F.col("place") <= count).distinct()
    )
    return nearest.select(F.col("id").alias(key), "place", "neighbour_id", "distance")
