"""Sequence analysis of historical windows: onset tracking, switch-off episodes and alert runs."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.detector import OTHER, STABLE, UNSTABLE, Detector
from thermowatch.functions.values import is_valid_temperature
from thermowatch.operators.blocks import assign_axis_blocks
from thermowatch.operators.episodes import track_episodes
from thermowatch.operators.profiles import FIT_SETTINGS
from thermowatch.operators.runs import at_start, find_runs
from thermowatch.operators.windows import WINDOW_KEYS, is_alert
from thermowatch.plans.inputs import load_classified_windows, load_profiled_windows
from thermowatch.settings import DEFAULTS, Settings


def _mean_temp_or_null() -> Column:
    return F.when(~F.isnan("mean_temp"), F.col("mean_temp"))


def episode_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every window, carrying each switch-off's onset forward until the device recovers."""
    windows = track_episodes(
        load_classified_windows(spark, data_dir, settings), settings
    )
    return windows.select(*WINDOW_KEYS, "sse", "status", "onset")


def _group_by_episode(
    tracked_windows: DataFrame, settings: Settings, *extra_keys: str
) -> GroupedData:
    """Group windows by switch-off episode, including the closing Stable window, which still has its `carried_onset`."""
    onset = F.coalesce("carried_onset", "onset").alias("onset")
    detected_at = (
        F.coalesce("carried_from", "window_start") + settings.window_seconds
    ).alias("detected_at")
    return tracked_windows.filter(onset.isNotNull()).groupBy(
        "device_id", detected_at, onset, *extra_keys
    )


def summarise_episodes(windows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate classified windows into one row per switch-off episode.

    `cooled_until` is the end of the last window that fitted the cooling curve.
    """
    status = F.col("status")
    return _group_by_episode(track_episodes(windows, settings), settings).agg(
        F.max(F.when(status == STABLE, F.col("window_end"))).alias("recovered_at"),
        F.count_if(is_alert()).alias("episode_windows"),
        F.count_if(status == UNSTABLE).alias("unstable_windows"),
        F.min(F.when(is_alert(), _mean_temp_or_null())).alias("lowest_mean"),
        F.max(F.when(status == UNSTABLE, F.col("window_end"))).alias("cooled_until"),
    )


def switch_off_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every switch-off with its onset, detection time, lowest mean temperature and recovery time."""
    return summarise_episodes(
        load_classified_windows(spark, data_dir, settings), settings
    ).drop("cooled_until")


def rescue_deadlines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    harmful_drop: float = 3.0,
) -> DataFrame:
    """Compute how long staff had between each switch-off's detection and the contents getting too cold.

    Each device is classified using its own profile, excluding probe faults and resets. `deadline` is
    when its cooling curve has fallen by `harmful_drop` degrees, or null if it never does. `too_cold_at`
    is the midpoint of the first window whose observed mean was that low, or null if there was none.
    """
    detector = Detector.per_row()
    midpoint = F.col("window_start") + settings.window_seconds // 2
    windows = load_profiled_windows(
        spark, data_dir, settings, only=is_valid_temperature(F.col("temperature"))
    )
    is_too_cold = is_alert() & (F.col("mean_temp") <= detector.setpoint - harmful_drop)
    episodes = _group_by_episode(
        track_episodes(windows, settings, detector), settings, *FIT_SETTINGS
    )
    deadline = F.try_add("onset", F.floor(detector.time_to_lose(harmful_drop)))
    return (
        episodes.agg(F.min(F.when(is_too_cold, midpoint)).alias("too_cold_at"))
        .withColumns(
            {"deadline": deadline, "seconds_to_act": deadline - F.col("detected_at")}
        )
        .drop(*FIT_SETTINGS)
    )


def alert_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collapse consecutive alert windows into one record per run.

    A run ends at a Stable window or at a time gap that no classified window covers.
    """
    windows = load_classified_windows(spark, data_dir, settings).withColumn(
        "alerting", is_alert()
    )
    is_unstable = F.col("status") == UNSTABLE
    runs = find_runs(
        assign_axis_blocks(windows, "window_start"),
        ["device_id"],
        "window_start",
        {
            "alert_windows": (F.sum, F.lit(1)),
            "unstable_windows": (F.sum, is_unstable.cast("int")),
            "began_unstable": (at_start, is_unstable),
            "lowest_mean": (F.min, _mean_temp_or_null()),
        },
        same=["alerting"],
        max_gap=settings.window_seconds,
        keep=F.col("alerting"),
    )
    return runs.select(
        "device_id",
        F.col("run_first").alias("run_start"),
        (F.col("run_last") + settings.window_seconds).alias("run_end"),
        "alert_windows",
        "unstable_windows",
        F.when(F.col("began_unstable"), UNSTABLE)
        .otherwise(OTHER)
        .alias("first_status"),
        "lowest_mean",
    )
