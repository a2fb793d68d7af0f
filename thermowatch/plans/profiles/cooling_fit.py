"""Fit each incubator's heat loss and heat capacity to the switch-off incidents logged by staff.

For a fixed cooling rate, the curve is linear in the asymptotic temperature drop, so the least-squares
drop follows from two sums. Only the rate needs a grid search: a coarse grid over the full range, then
finer grids around the best point. Each round is a single aggregation across all devices.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import HOUR, period_index
from thermowatch.functions.detector import Detector
from thermowatch.operators.joins import interval_join
from thermowatch.plans.inputs import load_history_with_bands
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import materialize
from thermowatch.sources.tables import SWITCHED_OFF, read_table, repartition_if_small

MIN_POINTS = 20
MIN_HEAT_LOSS, MAX_HEAT_LOSS = 0.05, 5.0
MIN_HEAT_CAPACITY = 100.0
MAX_HEAT_CAPACITY = 20000.0

_MIN_LOG_RATE = math.log(MIN_HEAT_LOSS / MAX_HEAT_CAPACITY)
_MAX_LOG_RATE = math.log(MAX_HEAT_LOSS / MIN_HEAT_CAPACITY)
_GRID_SEARCH_ROUNDS = 4
_GRID_STEPS_PER_SIDE = 24


def _load_cooling_points(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Aggregate the temperature drop below the setpoint by device and seconds since a logged switch-off."""
    notes = read_table(spark, data_dir, "incident_notes").filter(
        F.col("cause") == SWITCHED_OFF
    )
    intervals = notes.groupBy(
        "device_id",
        F.unix_seconds("started_at").alias("start"),
        F.unix_seconds("ended_at").alias("end"),
    ).agg(F.count("*").alias("notes"))
    history = load_history_with_bands(spark, data_dir, settings, ["setpoint"])
    points = interval_join(history, intervals, "device_id", "t", "start", "end")
    drop = F.col("setpoint") - F.col("temperature")
    weight = F.col("notes")
    return points.groupBy(
        "device_id", (F.col("t") - F.col("start")).alias("elapsed")
    ).agg(
        F.sum(weight).alias("n"),
        F.sum(weight * drop).alias("drop"),
        F.sum(weight * drop * drop).alias("drop_sq"),
    )


def _search_grid(points: DataFrame, step: float, heater_power: float) -> DataFrame:
    """Return each device's best `log_rate` on a grid around the current value, with its `heat_loss` and `sse`."""
    offsets = F.lit(
        [
            step * index
            for index in range(-_GRID_STEPS_PER_SIDE, _GRID_STEPS_PER_SIDE + 1)
        ]
    )
    log_rate = F.least(
        F.greatest(F.col("log_rate") + F.col("offset"), F.lit(_MIN_LOG_RATE)),
        F.lit(_MAX_LOG_RATE),
    )
    rate = F.exp("log_rate")
    cooled_fraction = 1 - F.exp(-rate * F.col("elapsed"))
    sums = (
        points.withColumn("offset", F.explode(offsets))
        .withColumn("log_rate", log_rate)
        .groupBy("device_id", "offset", "log_rate")
        .agg(
            F.sum("drop_sq").alias("drop_sq"),
            F.sum(F.col("drop") * cooled_fraction).alias("cross"),
            F.sum(F.col("n") * cooled_fraction * cooled_fraction).alias("cooled_sq"),
        )
    )
    min_loss = F.greatest(rate * MIN_HEAT_CAPACITY, F.lit(MIN_HEAT_LOSS))
    max_loss = F.least(rate * MAX_HEAT_CAPACITY, F.lit(MAX_HEAT_LOSS))
    unbounded_loss = F.when(
        F.col("cross") > 0, heater_power * F.col("cooled_sq") / F.col("cross")
    ).otherwise(math.inf)
    heat_loss = F.greatest(
        F.least(F.greatest(unbounded_loss, min_loss), max_loss), F.lit(MIN_HEAT_LOSS)
    )
    full_drop = heater_power / F.col("heat_loss")
    sse = (
        F.col("drop_sq")
        - 2 * full_drop * F.col("cross")
        + full_drop * full_drop * F.col("cooled_sq")
    )
    candidates = sums.withColumn("heat_loss", heat_loss).withColumn(
        "sse", F.greatest(sse, F.lit(0.0))
    )
    best_fit = candidates.groupBy("device_id").agg(
        F.min(F.struct("sse", "log_rate", "heat_loss")).alias("best")
    )
    return best_fit.select("device_id", "best.*")


def fit_cooling_constants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit heat loss and heat capacity per incubator, and compare the error with that of the fleet defaults."""
    points = repartition_if_small(
        materialize(_load_cooling_points(spark, data_dir, settings)),
        "device_id",
        period_index("elapsed", HOUR),
    )
    step = (_MAX_LOG_RATE - _MIN_LOG_RATE) / 2
    points_with_rate = points.withColumn("log_rate", F.lit(_MIN_LOG_RATE + step))
    for _ in range(_GRID_SEARCH_ROUNDS):
        step /= _GRID_STEPS_PER_SIDE
        best_fit = _search_grid(points_with_rate, step, settings.heater_power)
        points_with_rate = points.join(
            best_fit.select("device_id", "log_rate"), "device_id", "left"
        )

    detector = Detector.fixed(settings)
    predicted = detector.setpoint - detector.expected(F.col("elapsed"))
    default_error = (
        F.col("drop_sq")
        - 2 * predicted * F.col("drop")
        + F.col("n") * predicted * predicted
    )
    totals = points.groupBy("device_id").agg(
        F.sum("n").alias("n"), F.sum(default_error).alias("default_sse")
    )
    capacity = F.least(
        F.greatest(F.col("heat_loss") / F.exp("log_rate"), F.lit(MIN_HEAT_CAPACITY)),
        F.lit(MAX_HEAT_CAPACITY),
    )
    return (
        totals.filter(F.col("n") >= MIN_POINTS)
        .join(best_fit, "device_id")
        .select(
            "device_id",
            "n",
            "heat_loss",
            capacity.alias("heat_capacity"),
            "sse",
            "default_sse",
        )
    )
