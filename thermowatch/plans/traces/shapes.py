"""Trace segmentation and shape similarity search. Neither requires a setpoint."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.operators.neighbours import find_nearest_neighbours
from thermowatch.operators.traces import filter_plausible_rows
from thermowatch.plans.inputs import load_trace_lines

MIN_SEGMENT_ROWS = 5
MIN_GAIN = 10.0
TIE_TOLERANCE = 1e-6
SHAPE_POINTS = 32


def _load_trace_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each trace's plausible readings into time-ordered `times` and `temperatures` arrays.

    The arrays are smaller than the trace's source file.
    """
    rows = F.sort_array(F.collect_list(F.struct("t", "line_no", "temperature")))
    traces = (
        filter_plausible_rows(load_trace_lines(spark, data_dir))
        .groupBy("trace_id")
        .agg(rows.alias("rows"))
    )
    return traces.select(
        "trace_id",
        F.col("rows.t").alias("times"),
        F.col("rows.temperature").alias("temperatures"),
    )


def _find_best_split(values: np.ndarray) -> int | None:
    """Return the split index that most reduces the SSE around the mean, or None if no split gains enough."""
    n_left = np.arange(MIN_SEGMENT_ROWS, len(values) - MIN_SEGMENT_ROWS + 1)
    gains = (
        np.cumsum(values - values.mean())[n_left - 1] ** 2
        * len(values)
        / (n_left * (len(values) - n_left))
    )
    if not len(gains) or gains.max() <= MIN_GAIN + TIE_TOLERANCE:
        return None
    return int(n_left[np.argmax(gains >= gains.max() - TIE_TOLERANCE)])


def _segment_series(times: np.ndarray, values: np.ndarray) -> list[dict]:
    pending, segments = [(0, len(values))], []
    while pending:
        start, end = pending.pop()
        split = _find_best_split(values[start:end])
        if split is None:
            mean = values[start:end].mean()
            segments.append(
                {
                    "start_t": times[start],
                    "end_t": times[end - 1],
                    "n": end - start,
                    "mean_temp": mean,
                }
            )
        else:
            pending += [(start + split, end), (start, start + split)]
    return segments


def trace_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each trace at change points in its mean temperature using binary segmentation."""

    @F.pandas_udf(
        "array<struct<start_t bigint, end_t bigint, n bigint, mean_temp double>>"
    )
    def segment_udf(times: pd.Series, temperatures: pd.Series) -> pd.Series:
        return pd.Series(list(map(_segment_series, times, temperatures)), dtype=object)

    segments = _load_trace_series(spark, data_dir).select(
        "trace_id",
        F.posexplode(segment_udf("times", "temperatures")).alias("index", "part"),
    )
    return segments.select(
        "trace_id", (F.col("index") + 1).cast("long").alias("segment_no"), "part.*"
    )


def load_trace_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each trace to a `shape` vector of evenly spaced readings, relative to its first temperature.

    Traces with fewer than `SHAPE_POINTS` plausible readings are dropped.
    """
    temperatures = F.col("temperatures")
    last_index = F.size(temperatures).cast("long") - 1
    shape = F.transform(
        F.sequence(F.lit(0), F.lit(SHAPE_POINTS - 1)),
        lambda step: temperatures[F.floor(step * last_index / (SHAPE_POINTS - 1))]
        - temperatures[0],
    )
    return (
        _load_trace_series(spark, data_dir)
        .where(F.size(temperatures) >= SHAPE_POINTS)
        .select("trace_id", shape.alias("shape"))
    )


def similar_traces(
    spark: SparkSession, data_dir: str, neighbours: int = 3
) -> DataFrame:
    """Find each trace's nearest neighbours by shape, as reference cases for diagnosis."""
    return find_nearest_neighbours(
        load_trace_shapes(spark, data_dir), "trace_id", "shape", neighbours
    )
