"""Input loaders shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import HOUR, period_index
from thermowatch.operators.blocks import BLOCK, task_count
from thermowatch.operators.joins import lookup
from thermowatch.operators.messages import parse_messages
from thermowatch.operators.profiles import (
    BAND_SETTINGS,
    WINDOW_SETTINGS,
    build_profile_detector,
    with_profiles,
)
from thermowatch.operators.readings import clean, filter_measured
from thermowatch.operators.traces import parse_traces
from thermowatch.operators.windows import (
    assign_windows_in_blocks,
    assign_windows,
    classify_assigned_windows,
    classify_windows,
    explode_window_blocks,
)
from thermowatch.settings import Settings
from thermowatch.sources.tables import INCUBATOR, read_table


def load_measured_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored readings that the detector takes as input."""
    hour = period_index(F.unix_seconds("event_time"), HOUR)
    return filter_measured(
        read_table(spark, data_dir, "readings", spread_by=F.hash("device_id", hour))
    )


def load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one plausible reading per device and second: `device_id`, `t`, `temperature`."""
    return clean(read_table(spark, data_dir, "readings")).select(
        "device_id", "t", "temperature"
    )


def load_history_with_bands(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    setting_names: Sequence[str] = BAND_SETTINGS,
) -> DataFrame:
    """Load clean history joined with each device's setpoint and tolerance."""
    profiles = read_table(spark, data_dir, "device_profiles")
    return with_profiles(
        load_clean_history(spark, data_dir),
        profiles,
        settings,
        setting_names,
        one_pass=True,
    ).drop("has_profile")


def load_classified_windows(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load stored history as windows classified with the fleet-wide settings."""
    return classify_windows(load_measured_history(spark, data_dir), settings)


def load_incubator_windows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    place_col: str,
    known_place: bool = False,
) -> DataFrame:
    """Like `load_classified_windows`, but for registered incubators only and with `place_col` (site or room)."""
    incubators = load_incubators(spark, data_dir).select("device_id", "kind", place_col)
    readings = lookup(load_measured_history(spark, data_dir), incubators, "device_id")
    incubator_readings = readings.filter(
        F.col(place_col if known_place else "kind").isNotNull()
    )
    return classify_assigned_windows(
        assign_windows(incubator_readings, settings), settings, carry=[place_col]
    )


def load_profiled_windows(
    spark: SparkSession, data_dir: str, settings: Settings, only: Column | None = None
) -> DataFrame:
    """Load windows classified with per-device settings, optionally filtering readings by the `only` predicate."""
    profiles, raw_readings = (
        read_table(spark, data_dir, name) for name in ("device_profiles", "readings")
    )
    history = (
        filter_measured(raw_readings)
        if only is None
        else filter_measured(raw_readings).filter(only)
    )
    history_with_blocks = explode_window_blocks(history, settings)
    readings = with_profiles(
        history_with_blocks,
        profiles,
        settings,
        WINDOW_SETTINGS,
        tasks=task_count(history),
    )
    windowed = assign_windows_in_blocks(readings, settings)
    detector = build_profile_detector(profiles, settings)
    return classify_assigned_windows(
        windowed, settings, detector, [BLOCK, "has_profile", *WINDOW_SETTINGS]
    ).drop(BLOCK)


def load_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the stored copy of the live topic."""
    return parse_messages(
        read_table(spark, data_dir, "sensor_messages", spread_by="message_id")
    )


def load_trace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the lines of all stored trace files."""
    return parse_traces(
        read_table(spark, data_dir, "trace_files", spread_by="trace_id")
    )


def load_incubators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incubators from the device registry."""
    return read_table(spark, data_dir, "devices").filter(F.col("kind") == INCUBATOR)
