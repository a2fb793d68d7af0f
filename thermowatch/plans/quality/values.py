"""Data quality checks on the values that probes report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import utc_day
from thermowatch.functions.detector import Detector
from thermowatch.functions.values import (
    PROBE_FAULT,
    is_finite,
    is_plausible,
    alias_columns,
    coalesce_unknown,
)
from thermowatch.operators.blocks import (
    BLOCK,
    OWN_ROW,
    assign_axis_blocks,
    block_window,
)
from thermowatch.operators.readings import (
    repartition_by_id_block,
    deduplicate_in_hour_blocks,
    filter_timestamped,
)
from thermowatch.operators.runs import find_runs
from thermowatch.plans.inputs import load_clean_history
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.tables import read_table

MIRROR_TOLERANCE = 0.01

MIN_STUCK_READINGS = 10
MIN_STUCK_SPAN = 1200
MAX_STUCK_STEP = 600

SPIKE_NEIGHBOURS = 2
MAX_NEIGHBOURHOOD_SPAN = 600
SPIKE_THRESHOLD = 1.0


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, faulty and duplicate readings per device and arrival date."""
    temperature = F.col("temperature")
    fault_checks = {
        "no_time": F.col("event_time").isNull(),
        "no_value": temperature.isNull(),
        "nan_values": F.isnan(temperature),
        "probe_faults": temperature == PROBE_FAULT,
        "out_of_range": ~is_plausible(temperature)
        & ~F.isnan(temperature)
        & (temperature != PROBE_FAULT),
        "fahrenheit_rows": F.abs(F.col("sensor2") - (temperature * 1.8 + 32))
        < MIRROR_TOLERANCE,
    }
    keys = ["device_id", "utc_day"]
    day = utc_day(F.unix_seconds("received_at")).alias("utc_day")
    readings = read_table(spark, data_dir, "readings")
    flagged = repartition_by_id_block(
        readings.select(
            coalesce_unknown("device_id"),
            day,
            "reading_id",
            *alias_columns(fault_checks),
        )
    )
    counts_per_id = flagged.groupBy(*keys, BLOCK, "reading_id").agg(
        F.count("*").alias("copies"),
        *(F.count_if(name).alias(name) for name in fault_checks),
    )
    return counts_per_id.groupBy(keys).agg(
        F.sum("copies").alias("row_count"),
        (F.sum("copies") - F.count("reading_id")).alias("repeated_rows"),
        *(F.sum(name).alias(name) for name in fault_checks),
    )


def stuck_sensors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find probes stuck at a constant value, and flag those that appear healthy because the value is in band."""
    temperature = F.col("temperature")
    readings = deduplicate_in_hour_blocks(
        filter_timestamped(read_table(spark, data_dir, "readings")).filter(
            is_finite(temperature)
        )
    )
    runs = find_runs(
        readings,
        ["device_id"],
        "t",
        {"n": (F.sum, F.lit(1))},
        same=["temperature"],
        max_gap=MAX_STUCK_STEP,
        keep=(F.col("n") >= MIN_STUCK_READINGS)
        & (F.col("run_last") - F.col("run_first") >= MIN_STUCK_SPAN),
    )
    return runs.select(
        "device_id",
        F.col("run_first").alias("start_t"),
        F.col("run_last").alias("end_t"),
        "n",
        "temperature",
        Detector.fixed(settings).in_band(temperature).alias("looks_stable"),
    )


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated readings far from the rolling median. A monotonic trend is never flagged, however steep."""
    window = block_window(["device_id"], "t")
    neighbourhood = (
        F.lag("temperature", offset).over(window)
        for offset in range(-SPIKE_NEIGHBOURS, SPIKE_NEIGHBOURS + 1)
    )
    span = F.lead("t", SPIKE_NEIGHBOURS).over(window) - F.lag(
        "t", SPIKE_NEIGHBOURS
    ).over(window)
    return (
        assign_axis_blocks(
            load_clean_history(spark, data_dir),
            "t",
            before=MAX_NEIGHBOURHOOD_SPAN,
            after=MAX_NEIGHBOURHOOD_SPAN,
        )
        .withColumns(
            {
                "local_median": F.sort_array(F.array(*neighbourhood))[SPIKE_NEIGHBOURS],
                "span": span,
            }
        )
        .withColumn("deviation", F.col("temperature") - F.col("local_median"))
        .filter(
            F.col(OWN_ROW)
            & (F.col("span") <= MAX_NEIGHBOURHOOD_SPAN)
            & (F.abs("deviation") > SPIKE_THRESHOLD)
        )
        .select("device_id", "t", "temperature", "local_median", "deviation")
    )
