"""Hourly aggregation, resampling and smoothing of clean history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import HOUR, MINUTE, period_start, utc_day
from thermowatch.functions.values import zero_if_constant
from thermowatch.operators.blocks import (
    BLOCK,
    OWN_ROW,
    assign_axis_blocks,
    block_window,
    cumulative_rows,
)
from thermowatch.operators.readings import MAX_STEP
from thermowatch.plans.inputs import load_clean_history
from thermowatch.sources.stored import write_table

# Both are in time constants. Readings older than _MARGIN have negligible weight at 64-bit precision,
# and _BLOCK is short enough that the exponentially growing weights do not overflow.
_MARGIN, _BLOCK = 40, 288


def hourly_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row of statistics per device and hour, partitioned by UTC day."""
    hourly_stats = (
        load_clean_history(spark, data_dir)
        .groupBy("device_id", period_start("t", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            F.avg("temperature").alias("mean_temp"),
            zero_if_constant(F.stddev_samp("temperature"), "temperature").alias(
                "sd_temp"
            ),
            F.min_by("temperature", "t").alias("first_temp"),
            F.max_by("temperature", "t").alias("last_temp"),
        )
        .withColumn("utc_day", utc_day("hour_start"))
    )
    return write_table(
        hourly_stats, output, "hourly_summaries", partition="utc_day"
    ).drop("utc_day")


def resample_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's readings to a common one-minute grid by linear interpolation, leaving outages unfilled."""
    t = F.col("t")
    temperature = F.col("temperature")
    minute = F.col("minute_t")
    window_spec = block_window(["device_id"], "t")
    segments = (
        assign_axis_blocks(load_clean_history(spark, data_dir), "t", after=MAX_STEP)
        .withColumns(
            {
                "step": F.lead(t).over(window_spec) - t,
                "change": F.lead(temperature).over(window_spec) - temperature,
            }
        )
        .filter(OWN_ROW)
    )
    first_minute = period_start(t + MINUTE - 1, MINUTE)
    segment_end = F.when(F.col("step") <= MAX_STEP, t + F.col("step") - 1).otherwise(t)
    interpolated = temperature + F.col("change") * (minute - t) / F.col("step")
    minutes = F.when(
        first_minute <= segment_end,
        F.sequence(first_minute, segment_end, F.lit(MINUTE)),
    )
    return segments.withColumn("minute_t", F.explode(minutes)).select(
        "device_id",
        "minute_t",
        F.when(minute == t, temperature).otherwise(interpolated).alias("temperature"),
        (minute == t).alias("measured"),
    )


def smoothed_temperature(
    spark: SparkSession, data_dir: str, time_constant: int = 300
) -> DataFrame:
    """Compute a time-based exponential moving average per device, so different sampling rates are comparable.

    Unrolled, the recurrence s = x + (previous s - x) * exp(-step / time_constant) is a weighted
    mean in which each reading's weight is the increase in exp(t / time_constant) since the previous one.
    This is a cumulative sum, which can be computed per block because old readings have negligible weight.
    """
    block_width = _BLOCK * time_constant
    temperature = F.col("temperature")
    growth = F.col("growth")
    window_spec = block_window(["device_id"], "t")
    weighted = (
        assign_axis_blocks(
            load_clean_history(spark, data_dir),
            "t",
            block_width,
            before=_MARGIN * time_constant,
        )
        .withColumn(
            "growth", F.exp((F.col("t") - F.col(BLOCK) * block_width) / time_constant)
        )
        .withColumn("weight", growth - F.lag(growth, 1, 0.0).over(window_spec))
    )
    weighted_mean = (
        F.sum(temperature * F.col("weight")).over(cumulative_rows(window_spec)) / growth
    )
    running_min = F.min(temperature).over(cumulative_rows(window_spec))
    running_max = F.max(temperature).over(cumulative_rows(window_spec))
    smoothed = weighted.withColumn(
        "smoothed", F.least(F.greatest(weighted_mean, running_min), running_max)
    )
    return smoothed.filter(OWN_ROW).select("device_id", "t", "temperature", "smoothed")
