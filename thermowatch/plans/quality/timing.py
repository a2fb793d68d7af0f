"""Reporting cadence, clock skew and reporting gaps per device."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.clock import DAY
from thermowatch.operators.blocks import (
    BLOCK,
    SERIAL,
    assign_axis_blocks,
    block_window,
    running,
    sorted_blocks,
    task_count,
)
from thermowatch.operators.quantiles import exact_quantiles
from thermowatch.operators.readings import MAX_STEP, filter_timestamped
from thermowatch.sources.tables import read_table

GAP_IN_USUAL_STEPS = 3


def _steps(readings: DataFrame) -> DataFrame:
    """Compute each interval (`step`) between a device's distinct timestamps, and their median (`usual_step`).

    Steps longer than `MAX_STEP` keep their own row, with the end time as `t`. The rest are aggregated
    per day, leaving fewer than 600 rows a day for the window functions over a device's full history.
    """
    t = F.col("t")
    step = F.col("step")
    device_window = Window.partitionBy("device_id")
    return (
        assign_axis_blocks(readings.select("device_id", "t").distinct(), "t")
        .withColumn("step", t - F.lag(t).over(block_window(["device_id"], t)))
        .groupBy(
            "device_id", BLOCK, step, F.when(step > MAX_STEP, t).alias("long_step_end")
        )
        .agg(F.count("*").alias("taken"), F.max(t).alias("t"))
        .withColumn(
            "step", F.coalesce(step, t - F.lag(t).over(device_window.orderBy(t)))
        )
        .filter(step.isNotNull())
        .withColumn(
            "reaches_half",
            2 * F.sum("taken").over(device_window.orderBy(step))
            >= F.sum("taken").over(device_window),
        )
        .select(
            "device_id",
            t,
            step,
            F.min(F.when(F.col("reaches_half"), step))
            .over(device_window)
            .alias("usual_step"),
        )
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each device's history, relative to its median reporting interval."""
    steps = _steps(filter_timestamped(read_table(spark, data_dir, "readings")))
    step = F.col("step")
    median_step = F.col("usual_step")
    return steps.filter(
        (step > MAX_STEP) & (step > GAP_IN_USUAL_STEPS * median_step)
    ).select(
        "device_id",
        (F.col("t") - step).alias("gap_start"),
        F.col("t").alias("gap_end"),
        "usual_step",
        (F.floor(step / median_step) - 1).alias("missed_readings"),
    )


def cadence_and_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each device's reporting interval, clock skew and out-of-order arrivals, using exact quantiles."""
    keys = ["device_id"]
    history = filter_timestamped(read_table(spark, data_dir, "readings")).select(
        *keys, "received_at", "t", "reading_id"
    )
    sort_keys = ["received_at", "t", "reading_id"]
    num_tasks = task_count(history)
    deduplicated = history.repartition(num_tasks, *sort_keys).distinct()
    with_lag = deduplicated.withColumn(
        "lag", F.unix_seconds("received_at") - F.col("t")
    )
    # Break arrival-time ties by event time, so readings received together do not make each other out of order.
    readings = sorted_blocks(
        with_lag, keys, sort_keys, drop=["received_at", "reading_id"], tasks=num_tasks
    )
    out_of_order_counts = (
        running(
            readings,
            keys,
            SERIAL,
            earlier={"newest_seen": (F.max, F.col("t"))},
            tasks=num_tasks,
        )
        .groupBy(*keys)
        .agg(F.count_if(F.col("newest_seen") > F.col("t")).alias("out_of_order"))
    )
    percentiles = {"min_lag_s": 0, "median_lag_s": 50, "p95_lag_s": 95}
    lag_quantiles = exact_quantiles(
        readings.groupBy(*keys, "lag").count(),
        keys,
        "lag",
        percentiles,
        block_width=DAY,
    )
    return (
        lag_quantiles.join(out_of_order_counts, keys)
        .join(_steps(readings).select(*keys, "usual_step").distinct(), keys, "left")
        .select(
            *keys,
            "n",
            F.col("usual_step").alias("median_step_s"),
            *percentiles,
            "out_of_order"
        )
    )
