"""Store the readings of open windows once, in panes shared by the overlapping windows.

A pane groups a device's readings from one slide interval (one minute by default) that belong to the same windows: those
starting from `first_start` to `last_start`. It stores a few sums per second, so its size is bounded regardless of how
many boards share the device ID. Panes are independent of the cooling curve and record the temperature baseline of their
sums in `level`, so any profile and setpoint can still be applied when a window closes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.clock import period_start
from thermowatch.functions.values import alias_columns
from thermowatch.operators.blocks import BLOCK, assign_axis_blocks, repartition_blocks
from thermowatch.operators.windows import recentre_sums
from thermowatch.settings import Settings

_PANE_KEYS = ["device_id", "first_start", "last_start"]
_BLOCK_IN_WINDOW_LENGTHS = 6


def first_open_window_start(settings: Settings) -> Column:
    """Return the start of the first window a reading contributes to, given its `missed_windows` count."""
    preceding_start = period_start(
        F.col("t") - settings.window_seconds, settings.slide_seconds
    )
    return preceding_start + (F.col("missed_windows") + 1) * settings.slide_seconds


def aggregate_pane_seconds(
    readings: DataFrame, aggs: Mapping[str, Column], settings: Settings, tasks: int
) -> DataFrame:
    """Compute `aggs` per pane and second. The readings must have a `missed_windows` column.

    A device's adjacent panes share a partition, so their windows are partially aggregated before the next shuffle.
    """
    start_bounds = {
        "first_start": first_open_window_start(settings),
        "last_start": period_start("t", settings.slide_seconds),
    }
    in_open_windows = readings.withColumns(start_bounds).filter(
        F.col("first_start") <= F.col("last_start")
    )
    partitioned = repartition_blocks(
        assign_axis_blocks(
            in_open_windows,
            "last_start",
            _BLOCK_IN_WINDOW_LENGTHS * settings.window_seconds,
        ),
        tasks,
    )
    second_sums = (
        partitioned.groupBy(*_PANE_KEYS, BLOCK, "t")
        .agg(*alias_columns(aggs))
        .drop(BLOCK)
    )
    return second_sums.withColumn("level", F.lit(float(round(settings.setpoint))))


def pack_panes(second_sums: DataFrame) -> DataFrame:
    """Collect per-second sums into one row per pane, as a `seconds` array."""
    second_struct = F.struct(second_sums.drop(*_PANE_KEYS, "level").columns)
    return second_sums.groupBy(*_PANE_KEYS, "level").agg(
        F.collect_list(second_struct).alias("seconds")
    )


def unpack_panes(panes: DataFrame) -> DataFrame:
    """Explode each pane into one row per second, reversing `pack_panes`."""
    return panes.select(*_PANE_KEYS, "level", F.inline("seconds"))


def last_closed_window_start(cutoff: int, settings: Settings) -> int:
    """Return the start of the last window that ends at or before `cutoff`."""
    return (
        (cutoff - settings.window_seconds)
        // settings.slide_seconds
        * settings.slide_seconds
    )


def filter_open_panes(panes: DataFrame, cutoff: int, settings: Settings) -> DataFrame:
    """Keep the panes, packed or unpacked, that belong to a window ending after `cutoff`."""
    return panes.filter(F.col("last_start") > cutoff - settings.window_seconds)


def assign_closing_windows(
    second_sums: DataFrame, after: int, until: int, settings: Settings
) -> DataFrame:
    """Explode `aggregate_pane_seconds` rows over their windows that end in (`after`, `until`], adding `window_start`."""
    slide = settings.slide_seconds
    last_closed = last_closed_window_start(after, settings)
    last_closing = last_closed_window_start(until, settings)
    first_start = F.greatest("first_start", F.lit(last_closed + slide))
    last_start = F.least("last_start", F.lit(last_closing))
    window_starts = F.explode(F.sequence(first_start, last_start, F.lit(slide))).alias(
        "window_start"
    )
    assigned = second_sums.filter(first_start <= last_start).select(
        "device_id", window_starts, *second_sums.drop(*_PANE_KEYS).columns
    )
    return assigned.withColumns(recentre_sums(F.col("level"), settings)).drop("level")
