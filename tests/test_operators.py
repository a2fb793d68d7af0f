"""Test the generic operators against plain Python, with blocks and limits small enough to hit every boundary case."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import DAY
from thermowatch.operators import neighbours
from thermowatch.operators.blocks import (
    BLOCK,
    assign_axis_blocks,
    running,
    sorted_blocks,
)
from thermowatch.operators.components import connected_components
from thermowatch.operators.frames import device_frames
from thermowatch.operators.joins import asof_join, interval_join, lookup
from thermowatch.operators.neighbours import find_nearest_neighbours
from thermowatch.operators.quantiles import exact_quantiles
from thermowatch.operators.runs import at_end, find_runs

_rng = random.Random(5)
SERIES = [
    (key, x, _rng.choice([1, 1, 1, 2, None]))
    for key in "ab"
    for x in sorted(_rng.sample(range(-200, 200), 150))
]


@pytest.fixture
def series(spark):
    return spark.createDataFrame(SERIES, "key string, x bigint, value bigint")


@pytest.mark.parametrize("width", [1, 7, 1000, None])
def test_running_aggregates_span_block_boundaries(series, width):
    blocked_df = (
        assign_axis_blocks(series, "x", width)
        if width
        else sorted_blocks(series, ["key"], ["x"])
    )
    result_df = running(
        blocked_df,
        ["key"],
        "x",
        {"before": (F.sum, F.col("value"))},
        {"next": (F.min, F.col("x"))},
    )
    expected = [
        (
            key,
            x,
            sum(value or 0 for k, other_x, value in SERIES if k == key and other_x < x),
            min(
                (other_x for k, other_x, _ in SERIES if k == key and other_x > x),
                default=None,
            ),
        )
        for key, x, _ in SERIES
    ]
    assert_same_rows(result_df.select("key", "x", "before", "next").toArrow(), expected)


def test_sorted_blocks_split_a_skewed_key(spark):
    skewed_df = spark.range(600_000).select(
        F.least("id", F.lit(100)).alias("key"), F.xxhash64("id").alias("x")
    )
    block_sizes = [
        row["count"]
        for row in sorted_blocks(skewed_df, ["key"], ["x"])
        .groupBy("key", BLOCK)
        .count()
        .collect()
    ]
    assert max(block_sizes) < 0.4 * sum(block_sizes)


@pytest.mark.parametrize("length", [6, 14, 40])
def test_frames_span_sorted_blocks_of_any_size(spark, length):
    rows = [
        (device, 10 * position, float(position))
        for device in "ab"
        for position in range(length)
    ] + [("short", 0, 1.0)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        frames_df = device_frames(
            spark.createDataFrame(
                rows, "device_id string, t bigint, temperature double"
            ),
            [],
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = frames_df.select(
        "device_id", "position", "t0", "mean_temp", BLOCK
    ).toArrow()
    expected = [
        (device, position, 10 * (position - 4), position - 2.0)
        for device in "ab"
        for position in range(4, length)
    ]
    assert_same_rows(actual.drop_columns(BLOCK), expected)
    assert len(actual[BLOCK].unique()) > 1


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_runs_are_merged_across_blocks(series, width):
    runs = []
    for (key, value), rows in groupby(SERIES, lambda row: (row[0], row[2])):
        xs = np.array([x for _, x, _ in rows])
        runs += [
            (key, value, segment[0], segment[-1], len(segment), -segment[-1])
            for segment in np.split(xs, np.flatnonzero(np.diff(xs) > 4) + 1)
        ]
    aggregations = {"n": (F.sum, F.lit(1)), "last": (at_end, -F.col("x"))}
    runs_df = find_runs(
        assign_axis_blocks(series, "x", width),
        ["key"],
        "x",
        aggregations,
        ["value"],
        max_gap=4,
        keep=F.col("n") > 1,
    )
    assert_same_rows(runs_df.toArrow(), [run for run in runs if run[4] > 1])


def test_exact_quantiles(series):
    histogram_df = series.dropna().withColumnRenamed("value", "count")
    values_by_key = {
        key: [x for k, x, count in SERIES if k == key for _ in range(count or 0)]
        for key in "ab"
    }
    expected = [
        (key, len(xs), *np.percentile(xs, [0, 50, 95], method="inverted_cdf"))
        for key, xs in values_by_key.items()
    ]
    assert_same_rows(
        exact_quantiles(
            histogram_df, ["key"], "x", {"p0": 0, "p50": 50, "p95": 95}, 16
        ).toArrow(),
        expected,
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("way", ["split", "one_pass", "streaming"])
def test_lookup_matches_left_join_when_dimension_is_too_large_to_broadcast(
    spark, tmp_path, way
):
    join_key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 7 > 0, F.col("id"))
        .cast("string")
    )
    spark.range(30_000).withColumn("key", join_key).write.parquet(
        str(tmp_path / "facts")
    )
    facts_df = spark.read.parquet(str(tmp_path / "facts"))
    dimension_df = spark.range(0, 40_000, 2).select(
        F.col("id").cast("string").alias("key"), (-F.col("id")).alias("value")
    )
    if way == "streaming":
        stream_df = lookup(
            spark.readStream.schema(facts_df.schema).parquet(str(tmp_path / "facts")),
            dimension_df,
            "key",
        )
        writer = stream_df.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        writer.start(str(tmp_path / "joined")).awaitTermination()
        joined_df = spark.read.parquet(str(tmp_path / "joined"))
    else:
        joined_df = lookup(facts_df, dimension_df, "key", one_pass=way == "one_pass")
    assert_same_rows(
        joined_df.toArrow(), facts_df.join(dimension_df, "key", "left").toArrow()
    )


def test_interval_join_with_intervals_of_any_length(spark, series):
    intervals = [
        ("a", 0, 0),
        ("a", -2048, 1024),
        ("a", 5, 4),
        ("b", -(10**11), 10**11),
        ("b", -70_000, 0),
        ("b", None, 1),
        (None, 0, 1),
    ]
    intervals_df = spark.createDataFrame(
        intervals, "key string, first bigint, last bigint"
    )
    joined_df = interval_join(
        series.select("key", (F.col("x") * 512).alias("t")),
        intervals_df,
        "key",
        "t",
        "first",
        "last",
    )
    expected = [
        (key, x * 512, *interval[1:])
        for key, x, _ in SERIES
        for interval in intervals[:5]
        if key == interval[0] and interval[1] <= x * 512 <= interval[2]
    ]
    assert_same_rows(joined_df.toArrow(), expected)


def test_asof_join_looks_back_across_multiple_days(spark, series):
    step = DAY // 20
    changes = [("a", x * step, x) for x in (-150, -20, -19, 0, 1, 5, 19, 90)]
    changes_df = spark.createDataFrame(changes, "key string, since bigint, tag bigint")
    joined_df = asof_join(
        series.select("key", (F.col("x") * step).alias("t")),
        changes_df,
        "key",
        "t",
        "since",
    )
    expected = [
        (
            key,
            x * step,
            *max(
                (change[1:] for change in changes if key == "a" and change[2] <= x),
                default=(None, None),
            ),
        )
        for key, x, _ in SERIES
    ]
    assert_same_rows(joined_df.toArrow(), expected)


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_long_chain_star_and_pairs(spark, edges_per_task):
    chain = [f"c{index}" for index in random.Random(1).sample(range(150), 150)]
    edges = [("x", a, b) for a, b in zip(chain, chain[1:])] + [
        ("x", "hub", f"s{index}") for index in range(100)
    ]
    edges += [
        ("y", "p", "q"),
        ("y", "q", "p"),
        ("y", "r", "s"),
        ("y", "alone", "alone"),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "zone string, a string, b string"), edges_per_task
    )
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    expected = [
        chain,
        ["hub", *(f"s{index}" for index in range(100))],
        ["p", "q"],
        ["r", "s"],
    ]
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, expected)
    )


def _find_neighbours(spark, points: np.ndarray) -> pa.Table:
    points_df = spark.createDataFrame(
        pa.table({"key": np.arange(len(points)), "vector": list(points)})
    )
    return (
        find_nearest_neighbours(points_df, "key", "vector", 3)
        .orderBy("key", "place")
        .toArrow()
    )


def test_nearest_neighbour_accuracy_on_random_walks_with_one_third_duplicates(spark):
    points = np.random.default_rng(0).standard_normal((15_000, 32)).cumsum(axis=1)
    points[::3] = points[0]
    approx_distances = (
        _find_neighbours(spark, points)["distance"]
        .to_numpy()
        .reshape(len(points), 3)[:600]
    )
    exact_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1:4] for point in points[:600]]
    )
    assert (approx_distances <= 1.2 * exact_distances).mean() > 0.98


def test_oversized_cells_are_split_before_search(spark, monkeypatch):
    original_search = neighbours._search_cell

    def search_with_size_limit(cell: pa.Table, count: int) -> pa.Table:
        if len(cell) > 1000:
            raise MemoryError
        return original_search(cell, count)

    overrides = {
        "TOP_DEPTH": 1,
        "DEPTH_PER_PASS": 1,
        "CELL_POINTS": 1000,
        "_search_cell": search_with_size_limit,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(neighbours, name, value)
    points = np.random.default_rng(0).standard_normal((6000, 32)).cumsum(axis=1)
    points[::3] = points[0]
    approx_distances = (
        _find_neighbours(spark, points)["distance"]
        .to_numpy()
        .reshape(len(points), 3)[:300]
    )
    exact_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1:4] for point in points[:300]]
    )
    assert (approx_distances <= 1.2 * exact_distances).mean() > 0.98


@pytest.mark.parametrize("size", [1, 2, 3])
def test_nearest_neighbours_returns_all_pairs_for_small_inputs(spark, size):
    assert _find_neighbours(spark, np.eye(3)[:size]).num_rows == size * (size - 1)
