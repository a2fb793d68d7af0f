"""Estimate each device's setpoint from its history instead of configuring it manually.

Uses mean shift: the estimate starts at the median and is iteratively moved to the mean of nearby
temperatures, so it converges on the normal operating temperature and ignores incidents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.operators.joins import lookup
from thermowatch.operators.quantiles import exact_quantiles
from thermowatch.plans.inputs import load_clean_history
from thermowatch.sources.scratch import materialize

MIN_READINGS = 30
MEAN_SHIFT_BANDWIDTH = 0.5
CONVERGENCE_TOLERANCE = 1e-9
MAX_ITERATIONS = 100

# A probe with a resolution of 1/16 degree has at most 2,881 distinct plausible temperatures.
MAX_COLLECTED_TEMPERATURES = 4096


def _is_within_bandwidth(temperature: Column, estimate: Column) -> Column:
    return (temperature > estimate - MEAN_SHIFT_BANDWIDTH) & (
        temperature < estimate + MEAN_SHIFT_BANDWIDTH
    )


def _initial_estimate(median: Column) -> Column:
    return F.struct(
        median.alias("setpoint"),
        F.lit(0).cast("long").alias("normal_readings"),
        F.lit(False).alias("converged"),
    )


def _next_estimate(estimate: Column, total: Column, count: Column) -> Column:
    converged = F.abs(total / count - estimate) < CONVERGENCE_TOLERANCE
    return F.struct(
        (total / count).alias("setpoint"),
        count.alias("normal_readings"),
        converged.alias("converged"),
    )


def _mean_shift_in_rows(histogram: DataFrame) -> DataFrame:
    """Run mean shift within a single row per device, for histograms small enough to collect into an array."""
    zero = F.lit(0).cast("long")
    median = F.aggregate(
        "bars",
        F.struct(zero.alias("passed"), F.lit(0.0).alias("value")),
        lambda acc, entry: F.when(acc["passed"] * 2 >= F.col("n"), acc).otherwise(
            F.struct(
                (acc["passed"] + entry["count"]).alias("passed"),
                entry["temperature"].alias("value"),
            )
        ),
    )["value"]

    def shift_estimate(estimate: Column) -> Column:
        return F.aggregate(
            F.filter(
                "bars",
                lambda entry: _is_within_bandwidth(entry["temperature"], estimate),
            ),
            F.struct(F.lit(0.0).alias("total"), zero.alias("count")),
            lambda acc, entry: F.struct(
                (acc["total"] + entry["temperature"] * entry["count"]).alias("total"),
                (acc["count"] + entry["count"]).alias("count"),
            ),
            lambda acc: _next_estimate(estimate, acc["total"], acc["count"]),
        )

    final_state = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_ITERATIONS)),
        _initial_estimate(median),
        lambda state, _: F.when(state["converged"], state).otherwise(
            shift_estimate(state["setpoint"])
        ),
    )
    sorted_bins = F.sort_array(F.collect_list(F.struct("temperature", "count")))
    devices = histogram.groupBy("device_id").agg(
        F.sum("count").alias("n"), sorted_bins.alias("bars")
    )
    return devices.select("device_id", "n", final_state.alias("state"))


def _mean_shift_distributed(histogram: DataFrame) -> DataFrame:
    """Run mean shift with one aggregation per iteration, for histograms too large to collect into an array."""
    medians = exact_quantiles(
        histogram, ["device_id"], "temperature", {"median": 50}, block_width=0.001
    )
    devices = materialize(
        medians.select(
            "device_id", "n", _initial_estimate(F.col("median")).alias("state")
        )
    )
    estimate = F.col("state.setpoint")
    for _ in range(MAX_ITERATIONS):
        unconverged = devices.filter(~F.col("state.converged")).select(
            "device_id", estimate
        )
        if unconverged.isEmpty():
            break
        local_sums = (
            lookup(histogram, unconverged, "device_id")
            .filter(_is_within_bandwidth(F.col("temperature"), F.col("setpoint")))
            .groupBy("device_id")
            .agg(
                F.sum(F.col("temperature") * F.col("count")).alias("total"),
                F.sum("count").alias("count"),
            )
        )
        next_state = _next_estimate(estimate, F.col("total"), F.col("count"))
        state = F.when(F.col("count").isNull(), F.col("state")).otherwise(next_state)
        devices = materialize(
            devices.join(local_sums, "device_id", "left").select(
                "device_id", "n", state.alias("state")
            )
        )
    return devices


def calibrate_setpoints(
    spark: SparkSession,
    data_dir: str,
    listed_temperatures: int = MAX_COLLECTED_TEMPERATURES,
) -> DataFrame:
    """Estimate each device's setpoint as its mean temperature during normal operation."""
    histogram = materialize(
        load_clean_history(spark, data_dir).groupBy("device_id", "temperature").count()
    )
    bin_counts = histogram.groupBy("device_id").agg(F.count("*").alias("bars"))
    high_cardinality_devices = bin_counts.filter(F.col("bars") > listed_temperatures)
    if high_cardinality_devices.isEmpty():
        devices = _mean_shift_in_rows(histogram)
    else:
        flagged = lookup(histogram, high_cardinality_devices, "device_id")
        is_large = F.col("bars").isNotNull()
        devices = _mean_shift_in_rows(flagged.filter(~is_large)).unionByName(
            _mean_shift_distributed(flagged.filter(is_large))
        )
    return devices.filter(F.col("n") >= MIN_READINGS).select(
        "device_id", "n", "state.*"
    )
