"""Temperature dynamics: sharp drops, thermostat cycles and gradual drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.clock import DAY, HOUR, period_index, utc_day
from thermowatch.functions.values import zero_if_constant
from thermowatch.operators.blocks import (
    BLOCK,
    OWN_ROW,
    assign_axis_blocks,
    block_window,
    preceding_rows,
    cumulative_rows,
)
from thermowatch.operators.readings import MAX_STEP
from thermowatch.operators.runs import find_runs
from thermowatch.plans.inputs import load_history_with_bands, load_clean_history
from thermowatch.settings import DEFAULTS, Settings

# Age range of the baseline reading for a drop. The cooling curve falls by less than SHARP_FALL in that time.
MIN_BASELINE_AGE, MAX_BASELINE_AGE = 120, 300
SHARP_FALL = 1.25
MIN_FALLING_READINGS = 2

CYCLE_DEAD_BAND = 0.125
MAX_CYCLE = 1800

DRIFT_MAX_DEVIATION = 1.0
MIN_DRIFT_READINGS = 30
MIN_DRIFT_SPAN = HOUR


def sharp_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature drops that are too fast for a switch-off and suggest an open door."""
    baseline_window = block_window(["device_id"], "t").rangeBetween(
        Window.unboundedPreceding, -MIN_BASELINE_AGE
    )
    deltas = assign_axis_blocks(
        load_clean_history(spark, data_dir), "t", before=MAX_BASELINE_AGE
    ).withColumns(
        {
            "age": F.col("t") - F.last("t").over(baseline_window),
            "fall": F.last("temperature").over(baseline_window) - F.col("temperature"),
        }
    )
    falling = deltas.filter(
        (F.col("age") <= MAX_BASELINE_AGE) & (F.col("fall") >= SHARP_FALL)
    )
    measures = {
        "n": (F.sum, F.lit(1)),
        "max_fall": (F.max, F.col("fall")),
        "min_temp": (F.min, F.col("temperature")),
    }
    drops = find_runs(
        falling,
        ["device_id"],
        "t",
        measures,
        max_gap=MAX_STEP,
        keep=F.col("n") >= MIN_FALLING_READINGS,
    )
    return drops.select(
        "device_id",
        F.col("run_first").alias("start_t"),
        F.col("run_last").alias("end_t"),
        *measures
    )


def _split_daily_cycles(readings: DataFrame) -> DataFrame:
    """Split each day's high and low readings into cycles at every rising edge.

    A day's first reading is treated as a rising edge if it is `high`. Its cycle is flagged with `opens_day`.
    """
    t = F.col("t")
    high = F.col("high")
    start = F.col("cycle_start")
    window = block_window(["device_id"], "t")
    own_t = F.when(F.col(OWN_ROW), t)
    is_rising_edge = high & ~F.col("was_high").eqNullSafe(True)
    return (
        assign_axis_blocks(readings, "t", DAY, after=MAX_CYCLE)
        .withColumn("was_high", F.lag(high).over(window))
        .withColumn(
            "cycle_start",
            F.max(F.when(is_rising_edge, t)).over(cumulative_rows(window)),
        )
        .groupBy("device_id", BLOCK, start)
        .agg(
            (F.max("temperature") - F.min("temperature")).alias("swing"),
            F.bool_or(F.col("was_high").isNull()).alias("opens_day"),
            F.max(own_t).alias("last_t"),
            F.max_by(~high, own_t).alias("ends_low"),
        )
        .withColumn(
            "period", F.lead(start).over(block_window(["device_id"], start)) - start
        )
    )


def _cycle_metrics(condition: Column) -> Column:
    period, swing = (
        F.avg(F.when(condition, F.col(name))) for name in ("period", "swing")
    )
    return F.struct(
        F.count_if(condition).alias("cycles"),
        period.alias("mean_period_s"),
        swing.alias("mean_swing"),
    )


def thermostat_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the period and swing of each device's heating cycle per day, to detect worn thermostats.

    A cycle runs between consecutive rising edges through the dead band around the setpoint. Its extremes
    lie outside the dead band, so readings inside it are dropped. Whether a day's first reading is a rising
    edge depends on earlier days, so metrics are computed for both cases and one is selected at the end.
    """
    is_high = F.col("temperature") >= F.col("setpoint") + CYCLE_DEAD_BAND
    is_low = F.col("temperature") <= F.col("setpoint") - CYCLE_DEAD_BAND
    outside_dead_band = load_history_with_bands(
        spark, data_dir, settings, ["setpoint"]
    ).filter(is_high | is_low)
    is_valid_cycle = (period_index("cycle_start", DAY) == F.col(BLOCK)) & (
        F.col("period") <= MAX_CYCLE
    )
    begins_low = F.last("ends_low", ignorenulls=True).over(
        preceding_rows(Window.partitionBy("device_id").orderBy(BLOCK))
    )
    return (
        _split_daily_cycles(outside_dead_band.withColumn("high", is_high))
        .groupBy("device_id", BLOCK)
        .agg(
            _cycle_metrics(is_valid_cycle).alias("with_opening"),
            _cycle_metrics(is_valid_cycle & ~F.col("opens_day")).alias(
                "without_opening"
            ),
            F.max_by("ends_low", "last_t").alias("ends_low"),
        )
        .withColumn(
            "figures",
            F.when(begins_low, F.col("with_opening")).otherwise(
                F.col("without_opening")
            ),
        )
        .select("device_id", utc_day(F.col(BLOCK) * DAY).alias("utc_day"), "figures.*")
        .filter(F.col("cycles") > 0)
    )


def temperature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each device's daily drift in degrees per hour, to detect it before it triggers alerts.

    Only readings near the setpoint are used, so that incidents do not dominate the linear regression.
    """
    temperature = F.col("temperature")
    setpoint = F.col("setpoint")
    slope = F.regr_slope(temperature, F.pmod("t", F.lit(DAY)) / HOUR)
    return (
        load_history_with_bands(spark, data_dir, settings, ["setpoint"])
        .filter(
            (temperature > setpoint - DRIFT_MAX_DEVIATION)
            & (temperature < setpoint + DRIFT_MAX_DEVIATION)
        )
        .groupBy("device_id", utc_day("t").alias("utc_day"))
        .agg(
            F.count("*").alias("n"),
            F.max(setpoint).alias("setpoint"),
            F.avg(temperature).alias("mean_temp"),
            zero_if_constant(slope, "temperature").alias("slope_per_hour"),
            (F.max("t") - F.min("t")).alias("span"),
        )
        .filter((F.col("n") >= MIN_DRIFT_READINGS) & (F.col("span") >= MIN_DRIFT_SPAN))
        .drop("span")
    )
