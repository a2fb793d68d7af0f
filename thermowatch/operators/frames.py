"""Replay a series as sliding frames of consecutive rows, permanently latching its first switch-off."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermowatch.functions.detector import Detector
from thermowatch.operators.blocks import (
    OWN_ROW,
    SERIAL,
    block_window,
    block_row_offsets,
    running,
    cumulative_rows,
    sorted_blocks,
    with_block_summaries,
    with_lookahead_rows,
)
from thermowatch.settings import DEFAULTS, Settings


def _build_frames(df: DataFrame, window_spec: WindowSpec, size: int) -> DataFrame:
    """Build the frame ending at each row, as columns t0, t1, ... and temp0, temp1, ...

    A null or NaN temperature keeps its position in the frame but is excluded from `mean_temp`.
    Leading rows, whose frames are incomplete, have a null `t0`.
    """
    df = df.withColumn(
        "temperature", F.nanvl("temperature", F.lit(None).cast("double"))
    )
    lag_columns = {}
    for index in range(size):
        lag_columns[f"t{index}"] = F.lag("t", size - 1 - index).over(window_spec)
        lag_columns[f"temp{index}"] = F.lag("temperature", size - 1 - index).over(
            window_spec
        )
    temperatures = [F.col(f"temp{index}") for index in range(size)]
    total = reduce(
        add, (F.coalesce(temperature, F.lit(0.0)) for temperature in temperatures)
    )
    count = reduce(
        add, (temperature.isNotNull().cast("int") for temperature in temperatures)
    )
    return df.withColumns(lag_columns).withColumn(
        "mean_temp", F.try_divide(total, count)
    )


def _is_full_frame() -> Column:
    return F.col("t0").isNotNull()


def frame_elapsed(size: int) -> Column:
    """Return an array of the elapsed seconds from a frame's first row to each of its rows."""
    return F.array(*(F.col(f"t{index}") - F.col("t0") for index in range(size)))


def frame_sse(detector: Detector, size: int, origin: Column) -> Column:
    """Return a frame's sum of squared errors against the cooling curve starting at `origin`, ignoring nulls."""
    residuals = (
        F.col(f"temp{index}") - detector.expected(F.col(f"t{index}") - origin)
        for index in range(size)
    )
    return reduce(add, (F.coalesce(residual**2, F.lit(0.0)) for residual in residuals))


def _switch_off_candidate(detector: Detector, size: int) -> Column:
    """Return the position and start time of a frame that matches a switch-off on its own. The earliest is latched."""
    is_switch_off = ~detector.in_band(F.col("mean_temp")) & detector.fits(
        frame_sse(detector, size, F.col("t0"))
    )
    latch = F.struct(
        F.col("position").alias("latch_position"), F.col("t0").alias("onset")
    )
    return F.when(_is_full_frame() & is_switch_off, latch)


def _classify_frames(
    frames: DataFrame, latch: Column, detector: Detector, size: int
) -> DataFrame:
    return (
        frames.withColumn("latch", latch)
        .select("*", "latch.*")
        .withColumn("sse", frame_sse(detector, size, F.coalesce("onset", "t0")))
        .withColumn(
            "verdict",
            detector.frame_verdict(
                F.col("mean_temp"), F.col("sse"), F.col("onset").isNotNull()
            ),
        )
    )


def trace_window() -> WindowSpec:
    """Return a per-trace window in line order. A trace is one file, read as one value, so it always fits in a task."""
    return Window.partitionBy("trace_id").orderBy("line_no")


def trace_frames(
    df: DataFrame,
    settings: Settings = DEFAULTS,
    max_frames: int | None = None,
    keep_leading_rows: bool = False,
) -> DataFrame:
    """Build the frames of each trace in line order, optionally limited to the first `max_frames`."""
    numbered = df.withColumn("row_no", F.row_number().over(trace_window()))
    if max_frames is not None:
        numbered = numbered.filter(F.col("row_no") < max_frames + settings.frame_rows)
    indexed = numbered.withColumn("position", F.col("row_no").cast("long") - 1)
    frames = _build_frames(indexed, trace_window(), settings.frame_rows)
    return frames if keep_leading_rows else frames.filter(_is_full_frame())


def replay_trace_frames(
    frames: DataFrame, settings: Settings = DEFAULTS, detector: Detector | None = None
) -> DataFrame:
    """Add `onset`, `latch_position`, `sse` and `verdict` to the result of `trace_frames`."""
    detector = detector or Detector.fixed(settings)
    latch = F.first(
        _switch_off_candidate(detector, settings.frame_rows), ignorenulls=True
    ).over(cumulative_rows(trace_window()))
    return _classify_frames(frames, latch, detector, settings.frame_rows)


def device_frames(
    df: DataFrame, tie_breakers: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Build time-ordered frames over each device's full history, which may be far too large for one task.

    Each sorted block is extended with lookahead rows and builds the frames that start in it. Row
    numbering and frame construction share one shuffle.
    """
    keys = ["device_id"]
    lookahead = settings.frame_rows - 1
    series = df.select(*keys, "t", *tie_breakers, "temperature")
    window_spec = block_window(keys, SERIAL)
    blocks_df = sorted_blocks(series, keys, ["t", *tie_breakers], drop=tie_breakers)
    extended = with_block_summaries(
        with_lookahead_rows(blocks_df, lookahead),
        block_row_offsets(blocks_df, keys),
        keys,
    )
    position = F.col("rows_before") + F.row_number().over(window_spec) - 1
    frames = _build_frames(extended, window_spec, settings.frame_rows)
    return frames.withColumns(
        {"position": position, OWN_ROW: F.lag(OWN_ROW, lookahead).over(window_spec)}
    ).filter(OWN_ROW)


def replay_device_frames(frames: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `onset`, `latch_position`, `sse` and `verdict` to the result of `device_frames`."""
    detector = Detector.fixed(settings)
    flagged = frames.withColumn(
        "switch_off", _switch_off_candidate(detector, settings.frame_rows)
    )
    latched = running(
        flagged,
        ["device_id"],
        SERIAL,
        earlier={"earlier_switch_off": (F.min, F.col("switch_off"))},
    )
    return _classify_frames(
        latched,
        F.coalesce("earlier_switch_off", "switch_off"),
        detector,
        settings.frame_rows,
    )
