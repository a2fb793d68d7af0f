"""Current device status and alert frequency reports. Each device is classified using its own profile."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.clock import utc_day
from thermowatch.functions.detector import OTHER, UNSTABLE
from thermowatch.functions.values import UNKNOWN, alias_columns
from thermowatch.operators.blocks import assign_axis_blocks
from thermowatch.operators.runs import at_end, find_runs
from thermowatch.operators.windows import is_alert
from thermowatch.plans.inputs import load_incubators, load_profiled_windows
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.tables import read_table

ALL = "(all)"


def fleet_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each device's latest status and its start time, including unregistered devices and those with no data."""
    windows = assign_axis_blocks(
        load_profiled_windows(spark, data_dir, settings), "window_start"
    )
    runs = find_runs(
        windows,
        ["device_id"],
        "window_start",
        {"mean_temp": (at_end, F.col("mean_temp"))},
        same=["status"],
    )
    run_struct = F.struct(
        F.col("run_last").alias("last_window_start"),
        "status",
        "mean_temp",
        F.col("run_first").alias("status_since"),
    )
    latest_runs = runs.groupBy("device_id").agg(F.max(run_struct).alias("latest"))
    registered_devices = read_table(spark, data_dir, "devices").withColumn(
        "registered", F.lit(True)
    )
    return registered_devices.join(latest_runs, "device_id", "full").select(
        "device_id",
        F.col("registered").isNotNull().alias("registered"),
        "site",
        "room",
        "latest.*",
    )


def site_alert_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report alert rates per room, per site and for the whole fleet."""
    device_counts = (
        load_profiled_windows(spark, data_dir, settings)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("judged"),
            F.count_if(F.col("status") == UNSTABLE).alias("unstable"),
            F.count_if(F.col("status") == OTHER).alias("other"),
        )
        .join(read_table(spark, data_dir, "devices"), "device_id", "left")
        .fillna(UNKNOWN, ["site", "room"])
    )
    alert_count = F.col("unstable") + F.col("other")
    grain = (
        F.when(F.grouping("site") == 1, "fleet")
        .when(F.grouping("room") == 1, "site")
        .otherwise("room")
    )
    aggregations = {
        "judged_devices": F.count("*"),
        "alerted_devices": F.count_if(alert_count > 0),
        "judged_windows": F.sum("judged"),
        "unstable_windows": F.sum("unstable"),
        "other_windows": F.sum("other"),
        "alert_share": F.sum(alert_count) / F.sum("judged"),
    }
    return (
        device_counts.rollup("site", "room")
        .agg(grain.alias("grain"), *alias_columns(aggregations))
        .filter(F.col("judged_devices") > 0)
        .fillna(ALL, ["site", "room"])
        .select("grain", "site", "room", *aggregations)
    )


def worst_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, places: int = 3
) -> DataFrame:
    """Return the top `places` incubators by alert count per site and UTC day, for maintenance."""
    daily_counts = (
        load_profiled_windows(spark, data_dir, settings)
        .groupBy("device_id", utc_day("window_start").alias("utc_day"))
        .agg(
            F.count_if(is_alert()).alias("alert_windows"),
            F.count("*").alias("judged_windows"),
        )
        .filter(F.col("alert_windows") > 0)
        .join(
            load_incubators(spark, data_dir).filter(F.col("site").isNotNull()),
            "device_id",
        )
    )
    # Spark also applies the rank limit before the shuffle, so even a large site shuffles few rows.
    rank = F.row_number().over(
        Window.partitionBy("site", "utc_day").orderBy(
            F.desc("alert_windows"), "device_id"
        )
    )
    ranked = daily_counts.select(
        "site",
        "utc_day",
        rank.alias("place"),
        "device_id",
        "alert_windows",
        "judged_windows",
    )
    return ranked.filter(F.col("place") <= places)
