"""Enrich alerts with the ambient room temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import period_start
from thermowatch.operators.blocks import OWN_ROW, assign_axis_blocks, block_window
from thermowatch.operators.joins import lookup
from thermowatch.operators.readings import filter_plausible
from thermowatch.operators.windows import WINDOW_KEYS, is_alert
from thermowatch.plans.inputs import load_incubator_windows
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.tables import ROOM_SENSOR, read_table

MAX_AGE = 900


def _ambient_by_window_end(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return each room's latest ambient reading before each window end, if at most `MAX_AGE` seconds old."""
    sensors = (
        read_table(spark, data_dir, "devices")
        .filter(F.col("kind") == ROOM_SENSOR)
        .select("device_id", "room")
    )
    readings = filter_plausible(read_table(spark, data_dir, "readings"))
    ambient_readings = lookup(readings, sensors, "device_id").filter(
        F.col("room").isNotNull()
    )
    length = settings.window_seconds
    slide = settings.slide_seconds
    next_window_end = period_start(F.col("t") - length, slide) + slide + length
    latest_readings = ambient_readings.groupBy(
        "room", next_window_end.alias("first_end")
    ).agg(
        F.max(F.struct("t", "reading_id", "device_id", "temperature")).alias("ambient")
    )
    superseded_at = F.lead("first_end").over(block_window(["room"], "first_end"))
    return (
        assign_axis_blocks(latest_readings, "first_end", after=MAX_AGE)
        .withColumn(
            "last_end", F.least(superseded_at - 1, F.col("ambient.t") + MAX_AGE)
        )
        .filter(F.col(OWN_ROW) & (F.col("first_end") <= F.col("last_end")))
        .select(
            "room",
            F.explode(F.sequence("first_end", "last_end", F.lit(slide))).alias(
                "window_end"
            ),
            "ambient",
        )
    )


def ambient_at_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each incubator alert to the latest room temperature as of its window end."""
    alerts = load_incubator_windows(spark, data_dir, settings, "room").filter(
        is_alert()
    )
    return alerts.join(
        _ambient_by_window_end(spark, data_dir, settings),
        ["room", "window_end"],
        "left",
    ).select(
        *WINDOW_KEYS,
        "status",
        "mean_temp",
        F.col("ambient.device_id").alias("ambient_device"),
        F.col("ambient.t").alias("ambient_t"),
        F.col("ambient.temperature").alias("ambient_temp"),
    )
