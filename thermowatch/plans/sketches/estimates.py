"""Approximate quantiles, distinct counts and heavy hitters, computed without shuffling raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import DAY, HOUR, period_start, utc_day
from thermowatch.functions.values import PROBE_FAULT, coalesce_unknown
from thermowatch.operators.joins import lookup
from thermowatch.operators.readings import filter_plausible
from thermowatch.sources.stored import write_table
from thermowatch.sources.tables import read_table

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With 2**14 HyperLogLog registers, a distinct count has a standard error of 0.8%.
LOG_REGISTERS = 14


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentile of temperature per equipment model and day."""
    models = read_table(spark, data_dir, "devices").select("device_id", "model")
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = F.percentile_approx(
        "temperature", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        lookup(
            filter_plausible(read_table(spark, data_dir, "readings")),
            models,
            "device_id",
        )
        .groupBy(coalesce_unknown("model"), utc_day("t").alias("utc_day"))
        .agg(
            F.count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities))
        )
    )


def estimate_activity_per_period(
    hourly_sketches: DataFrame, period_seconds: int
) -> DataFrame:
    """Merge stored hourly sketches to estimate active and faulty devices per period. Periods must be whole hours."""
    return hourly_sketches.groupBy(
        period_start("hour_start", period_seconds).alias("period_start")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_devices"),
        F.hll_sketch_estimate(F.hll_union_agg("faulty")).alias("faulty_devices"),
    )


def approx_active_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate hourly and daily counts of active devices and of devices reporting probe faults."""
    # Hash the device ID because the sketch ignores empty strings.
    device_hash = F.xxhash64("device_id")
    hourly_sketches = (
        read_table(spark, data_dir, "readings")
        .filter(F.col("device_id").isNotNull())
        .groupBy(period_start(F.unix_seconds("received_at"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(device_hash, LOG_REGISTERS).alias("active"),
            F.hll_sketch_agg(
                F.when(F.col("temperature") == PROBE_FAULT, device_hash), LOG_REGISTERS
            ).alias("faulty"),
        )
    )
    stored_sketches = write_table(hourly_sketches, output, "hourly_device_sketches")
    hourly, daily = (
        estimate_activity_per_period(stored_sketches, period_seconds).select(
            F.lit(grain).alias("grain"), "*"
        )
        for grain, period_seconds in (("hour", HOUR), ("day", DAY))
    )
    return hourly.unionByName(daily)


def approx_chatty_senders(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find senders that account for at least 1 / `one_in` of all messages, such as many boards sharing an ID.

    A frequent-items sketch returns at most 2 * `one_in` candidates, with no false negatives. A
    second pass counts each candidate exactly and groups all other senders together.
    """
    senders = read_table(spark, data_dir, "sensor_messages").select("sender").dropna()
    candidates = senders.freqItems(["sender"], support=0.5 / one_in).first()[0]
    candidate_sender = F.when(F.col("sender").isin(candidates), F.col("sender"))
    return (
        senders.groupBy(candidate_sender.alias("sender"))
        .agg(F.count("*").alias("messages"))
        .agg(
            F.collect_list(F.struct("*")).alias("counts"),
            F.sum("messages").alias("total_messages"),
        )
        .select(F.inline("counts"), "total_messages")
        .filter(
            F.col("sender").isNotNull()
            & (F.col("messages") * one_in >= F.col("total_messages"))
        )
    )
