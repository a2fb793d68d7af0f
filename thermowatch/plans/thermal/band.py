"""Thermal exposure of device contents. Each device's band is defined by its own setpoint and tolerance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.clock import DAY, MINUTE, period_start, utc_day
from thermowatch.functions.detector import Detector
from thermowatch.functions.values import PROBE_RESET
from thermowatch.operators.blocks import (
    BLOCK,
    OWN_ROW,
    assign_axis_blocks,
    block_window,
)
from thermowatch.operators.readings import MAX_STEP
from thermowatch.operators.runs import find_runs
from thermowatch.plans.inputs import load_history_with_bands, load_clean_history
from thermowatch.settings import DEFAULTS, Settings

LOW = "low"
HIGH = "high"
MIN_EXCURSION = 600
ZERO_CELSIUS = 273.15
# In degrees. Real chamber air temperature does not deviate this far from both adjacent readings.
ISOLATED_SPIKE_THRESHOLD = 2.0


def _band_side() -> Column:
    """Return `LOW` or `HIGH` for a reading outside the band, or null for one inside it."""
    detector = Detector.per_row()
    temperature = F.col("temperature")
    return F.when(detector.too_low(temperature), LOW).when(
        detector.too_high(temperature), HIGH
    )


def _with_neighbours(readings: DataFrame) -> DataFrame:
    """Add the next timestamp (`next_t`) and adjacent temperatures (`earlier`, `later`), null across outages."""
    t = F.col("t")
    window = block_window(["device_id"], "t")

    def get_adjacent(column: str, offset: int) -> Column:
        return F.when(
            F.abs(F.lead(t, offset).over(window) - t) <= MAX_STEP,
            F.lead(column, offset).over(window),
        )

    neighbours = {
        "next_t": get_adjacent("t", 1),
        "earlier": get_adjacent("temperature", -1),
        "later": get_adjacent("temperature", 1),
    }
    return (
        assign_axis_blocks(readings, "t", before=MAX_STEP, after=MAX_STEP)
        .withColumns(neighbours)
        .filter(OWN_ROW)
    )


def _aggregate_time_weighted_by_day(
    readings: DataFrame, sum_exprs: dict[str, Column]
) -> DataFrame:
    """Sum `sum_exprs` per device and `utc_day`. They may reference `seconds`, a reading's duration within that day.

    A reading lasts until the next one, capped at `MAX_STEP`; a device's last reading has no duration. It
    can only be identified across days, so each reading before an outage is first aggregated separately.
    """
    t, gap_start = F.col("t"), F.col("loose_end")
    end_t = F.coalesce("next_t", t + MAX_STEP)
    midnight = period_start(t, DAY) + DAY
    day_segments = F.stack(
        F.lit(2), t, F.least(end_t, midnight) - t, midnight, end_t - midnight
    ).alias("since", "seconds")
    return (
        _with_neighbours(readings)
        .select(
            "*", day_segments, F.when(F.col("next_t").isNull(), t).alias("loose_end")
        )
        .filter(F.col("seconds") > 0)
        .groupBy("device_id", BLOCK, utc_day("since").alias("utc_day"), gap_start)
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .withColumn("last_t", F.max(gap_start).over(Window.partitionBy("device_id")))
        .filter(~gap_start.eqNullSafe(F.col("last_t")))
        .groupBy("device_id", "utc_day")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in sum_exprs))
    )


def mean_kinetic_temperature(
    spark: SparkSession, data_dir: str, activation_kelvin: float = 10_000.0
) -> DataFrame:
    """Compute the mean kinetic temperature (MKT) per device and day.

    MKT is the constant temperature that would age the contents as much as the observed temperatures.
    Reaction rates grow exponentially with temperature, so it exceeds the time-weighted mean.
    `activation_kelvin` is the activation energy divided by the gas constant in the Arrhenius equation.
    One bad reading would outweigh hours of valid ones, so probe reset values and isolated spikes
    are excluded and counted. Days with no valid readings have null temperatures.
    """
    temperature = F.col("temperature")
    neighbours = [F.nullif(side, F.lit(PROBE_RESET)) for side in ("earlier", "later")]
    is_spike = ~temperature.between(
        F.least(*neighbours) - ISOLATED_SPIKE_THRESHOLD,
        F.greatest(*neighbours) + ISOLATED_SPIKE_THRESHOLD,
    )
    is_valid = (temperature != PROBE_RESET) & ~is_spike.eqNullSafe(True)
    valid_seconds = F.when(is_valid, F.col("seconds"))
    sum_exprs = {
        "seconds_covered": valid_seconds,
        "readings_left_out": (~is_valid & (F.col("since") == F.col("t"))).cast("int"),
        "degree_seconds": temperature * valid_seconds,
        "ageing": F.exp(-activation_kelvin / (temperature + ZERO_CELSIUS))
        * valid_seconds,
    }
    return _aggregate_time_weighted_by_day(
        load_clean_history(spark, data_dir), sum_exprs
    ).select(
        "device_id",
        "utc_day",
        "seconds_covered",
        "readings_left_out",
        F.try_divide("degree_seconds", "seconds_covered").alias("mean_temp"),
        (
            -activation_kelvin / F.log(F.try_divide("ageing", "seconds_covered"))
            - ZERO_CELSIUS
        ).alias("kinetic_temp"),
    )


def daily_time_in_band(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the seconds per day that each device spent below, inside and above its band."""
    band_conditions = {
        "seconds_low": _band_side() == LOW,
        "seconds_in_band": _band_side().isNull(),
        "seconds_high": _band_side() == HIGH,
    }
    sum_exprs = {
        name: F.when(condition, F.col("seconds"))
        for name, condition in band_conditions.items()
    }
    daily_totals = _aggregate_time_weighted_by_day(
        load_history_with_bands(spark, data_dir, settings), sum_exprs
    )
    return daily_totals.withColumn(
        "in_band_share", F.col("seconds_in_band") / sum(map(F.col, band_conditions))
    )


def temperature_excursions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sustained excursions outside the band, with the exposure of the contents in degree-minutes."""
    readings = load_history_with_bands(spark, data_dir, settings).select(
        "device_id",
        "t",
        _band_side().alias("side"),
        F.abs(F.col("temperature") - F.col("setpoint")).alias("deviation"),
    )
    window = block_window(["device_id"], "t")
    step = F.col("t") - F.lag("t").over(window)
    continues_run = (step <= MAX_STEP) & (F.col("side") == F.lag("side").over(window))
    trapezoid_area = (
        (F.col("deviation") + F.lag("deviation").over(window)) / 2 * step / MINUTE
    )
    with_exposure = assign_axis_blocks(readings, "t", before=MAX_STEP).withColumn(
        "exposure", F.when(continues_run, trapezoid_area)
    )
    measures = {
        "n": (F.sum, F.lit(1)),
        "peak_deviation": (F.max, F.col("deviation")),
        "degree_minutes": (F.sum, F.col("exposure")),
    }
    is_sustained = F.col("side").isNotNull() & (
        F.col("run_last") - F.col("run_first") >= MIN_EXCURSION
    )
    runs = find_runs(
        with_exposure,
        ["device_id"],
        "t",
        measures,
        same=["side"],
        max_gap=MAX_STEP,
        keep=is_sustained,
    )
    return runs.select(
        "device_id",
        F.col("run_first").alias("start_t"),
        F.col("run_last").alias("end_t"),
        "side",
        *measures,
    )
