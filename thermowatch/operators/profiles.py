"""Enrich rows with per-device detector settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.detector import Detector
from thermowatch.functions.values import is_finite
from thermowatch.operators.joins import block_lookup, lookup
from thermowatch.settings import DEFAULTS, PROFILE_SETTINGS, Settings

BAND_SETTINGS = ("setpoint", "tolerance")
FIT_SETTINGS = ("fit_below", "heat_capacity", "heat_loss", "heater_power")
WINDOW_SETTINGS = (*BAND_SETTINGS, *FIT_SETTINGS)


def is_valid_setting(name: str, value: Column | None = None) -> Column:
    """Check that a manually entered setting is finite and, except for the setpoint, positive; null if it is missing."""
    value = F.col(name) if value is None else value
    return is_finite(value) if name == "setpoint" else is_finite(value) & (value > 0)


def setting_or_default(
    name: str, settings: Settings = DEFAULTS, value: Column | None = None
) -> Column:
    """Return a manually entered setting, falling back to the fleet default if it is missing or invalid."""
    value = F.col(name) if value is None else value
    return (
        F.when(is_valid_setting(name, value), value)
        .otherwise(float(getattr(settings, name)))
        .alias(name)
    )


def with_profiles(
    df: DataFrame,
    profiles: DataFrame,
    settings: Settings = DEFAULTS,
    setting_names: Sequence[str] = PROFILE_SETTINGS,
    one_pass: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add `has_profile` and the effective value of each named setting, using an exact-match `lookup` on `device_id`.

    If `tasks` is set, `df` must have a `block` column, which `block_lookup` uses to repartition it.
    """
    raw_profiles = profiles.select(
        "device_id", *setting_names, F.lit(True).alias("has_profile")
    )
    setting_columns = {
        name: setting_or_default(name, settings) for name in setting_names
    }
    if tasks:
        joined = block_lookup(df, raw_profiles, "device_id", tasks)
    else:
        joined = lookup(df, raw_profiles, "device_id", one_pass=one_pass)
    return joined.withColumns(
        {"has_profile": F.col("has_profile").isNotNull(), **setting_columns}
    )


def build_profile_detector(
    profiles: DataFrame, settings: Settings = DEFAULTS
) -> Detector:
    """Build a detector for windows of rows enriched by `with_profiles`."""
    max_cooling_rate = profiles.agg(
        F.max(
            setting_or_default("heat_loss", settings)
            / setting_or_default("heat_capacity", settings)
        )
    ).first()[0]
    return Detector.per_row(max(max_cooling_rate or 0.0, settings.cooling_rate))
