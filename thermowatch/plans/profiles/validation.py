"""Validate profiles and reject invalid ones before they reach the detector."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.detector import Detector
from thermowatch.operators.profiles import is_valid_setting, setting_or_default
from thermowatch.operators.quantiles import exact_quantiles
from thermowatch.plans.inputs import load_clean_history
from thermowatch.settings import DEFAULTS, PROFILE_SETTINGS, Settings
from thermowatch.sources.scratch import materialize, create_scratch_folder
from thermowatch.sources.stored import write_table
from thermowatch.sources.tables import read_table

# Outcomes of checking a profile's band against its device's median temperature.
NO_HISTORY = "no_history"
FITS = "fits"
FAHRENHEIT = "fahrenheit"
OFF = "off"


def _build_validation_checks(settings: Settings) -> dict[str, Column]:
    detector = Detector(
        **{name: setting_or_default(name, settings) for name in PROFILE_SETTINGS}
    )
    converted_detector = replace(detector, setpoint=(detector.setpoint - 32) / 1.8)
    median_temp = F.col("usual_temp")
    return {
        "bad_settings": F.array_compact(
            F.array(
                *(
                    F.when(~is_valid_setting(name), name)
                    for name in sorted(PROFILE_SETTINGS)
                )
            )
        ),
        "limits_crossed": detector.fit_below > detector.misfit_above,
        "registered": F.col("registered").isNotNull(),
        "band_check": F.when(median_temp.isNull(), NO_HISTORY)
        .when(detector.in_band(median_temp), FITS)
        .when(converted_detector.in_band(median_temp), FAHRENHEIT)
        .otherwise(OFF),
    }


def validate_profiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Validate each manually entered profile against the device registry and its device's history.

    A profile is rejected if it has an invalid setting, inverted limits, or a setpoint that matches the
    device's median temperature only when interpreted as Fahrenheit. Under `output`, valid profiles are
    written unchanged to `accepted_profiles`, and the rest to `rejected_profiles` with their `reasons`.
    """
    profiles = read_table(spark, data_dir, "device_profiles")
    registry = read_table(spark, data_dir, "devices").select(
        "device_id", F.lit(True).alias("registered")
    )
    histogram = (
        load_clean_history(spark, data_dir).groupBy("device_id", "temperature").count()
    )
    medians = exact_quantiles(
        histogram, ["device_id"], "temperature", {"usual_temp": 50}, block_width=1
    )
    other_reasons = F.when(F.col("limits_crossed"), "limits_crossed"), F.when(
        F.col("band_check") == FAHRENHEIT, FAHRENHEIT
    )
    checked = materialize(
        profiles.join(registry, "device_id", "left")
        .join(medians, "device_id", "left")
        .withColumns(_build_validation_checks(settings))
        .withColumn(
            "reasons",
            F.concat("bad_settings", F.array_compact(F.array(*other_reasons))),
        )
        .withColumn("accepted", F.size("reasons") == 0)
    )
    output = output or create_scratch_folder(spark)
    write_table(
        checked.filter("accepted").select(profiles.columns), output, "accepted_profiles"
    )
    write_table(
        checked.filter(~F.col("accepted")).select(*profiles.columns, "reasons"),
        output,
        "rejected_profiles",
    )
    return checked.select(
        "device_id",
        "bad_settings",
        "limits_crossed",
        "registered",
        "usual_temp",
        "band_check",
        "accepted",
    )
