"""Sliding windows over historical readings, each classified independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import utc_day
from thermowatch.operators.blocks import BLOCK, key_hash
from thermowatch.operators.readings import filter_measured
from thermowatch.operators.windows import (
    WINDOW_KEYS,
    assign_windows_in_blocks,
    assign_windows,
    repartition_by_window_block,
)
from thermowatch.plans.inputs import (
    load_classified_windows,
    load_measured_history,
    load_profiled_windows,
)
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.tables import read_table


def window_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every historical window as Stable, Unstable (switched off) or Other."""
    windows = load_classified_windows(spark, data_dir, settings)
    return windows.select(
        *WINDOW_KEYS, "window_end", "n", "t0", "mean_temp", "sse", "status"
    )


def profiled_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every window using its device's own setpoint, thresholds and thermal constants."""
    windows = load_profiled_windows(spark, data_dir, settings)
    return windows.select(
        *WINDOW_KEYS, "n", "has_profile", "setpoint", "mean_temp", "sse", "status"
    )


def window_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the time series behind each verdict: the window's elapsed times and temperatures, in time order.

    This is the only job that collects a window's readings into arrays, since they are its output. No array
    holds more than one window, and readings are exploded into their windows only after the shuffle.
    """
    readings = filter_measured(read_table(spark, data_dir, "readings")).select(
        "device_id", "t", "reading_id", "temperature"
    )
    sorted_readings = F.sort_array(
        F.collect_list(F.struct("t", "reading_id", "temperature"))
    ).alias("readings")
    windowed_readings = assign_windows_in_blocks(
        repartition_by_window_block(readings, settings), settings
    )
    windows = windowed_readings.groupBy(
        key_hash(*WINDOW_KEYS), *WINDOW_KEYS, BLOCK
    ).agg(sorted_readings)
    eligible_windows = windows.filter(
        F.size("readings") >= settings.min_readings
    ).withColumn("t0", F.col("readings")[0]["t"])
    elapsed = F.transform("readings.t", lambda t: t - F.col("t0")).alias("elapsed")
    return eligible_windows.select(
        *WINDOW_KEYS, "t0", elapsed, F.col("readings.temperature").alias("temperatures")
    )


def window_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the windows with and without enough readings to be classified, per device and day."""
    window_counts = (
        assign_windows(load_measured_history(spark, data_dir), settings)
        .groupBy(*WINDOW_KEYS)
        .count()
    )
    has_min_readings = F.col("count") >= settings.min_readings
    return window_counts.groupBy(
        "device_id", utc_day("window_start").alias("utc_day")
    ).agg(
        F.count_if(has_min_readings).alias("judged_windows"),
        F.count_if(~has_min_readings).alias("thin_windows"),
        (F.count_if(has_min_readings) / F.count("*")).alias("judged_share"),
        F.max("count").alias("max_readings"),
    )
