"""Frame-by-frame replay of each device's full stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.detector import Detector
from thermowatch.operators.frames import (
    device_frames,
    frame_elapsed,
    replay_device_frames,
)
from thermowatch.operators.readings import filter_timestamped
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.stored import write_table
from thermowatch.sources.tables import read_table


def _load_history_frames(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    # Use the file row index as a tiebreaker, so even a heavily duplicated reading can be split across blocks.
    readings = read_table(spark, data_dir, "readings").withColumn(
        "copy", F.col("_metadata.row_index")
    )
    return device_frames(filter_timestamped(readings), ["reading_id", "copy"], settings)


def rolling_frames(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sliding frames of consecutive readings per device, with their elapsed times and rolling mean."""
    return _load_history_frames(spark, data_dir, settings).select(
        "device_id",
        "position",
        "t0",
        frame_elapsed(settings.frame_rows).alias("elapsed"),
        "mean_temp",
        Detector.fixed(settings).in_band(F.col("mean_temp")).alias("in_band"),
    )


def replay_devices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Replay each device's history, latching its first switch-off, and write the verdict for every frame."""
    frames = replay_device_frames(
        _load_history_frames(spark, data_dir, settings), settings
    )
    return write_table(
        frames.select("device_id", "position", "t0", "onset", "sse", "verdict"),
        output,
        "replay_devices",
    )
