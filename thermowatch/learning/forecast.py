"""Forecast each device's mean temperature over the next five-minute slot.

A single fleet-wide linear model predicts the change from the level of the slot that has just
ended. Its features capture steady trends and the thermostat's short cycle. All are clipped
to limit the effect of outliers on the forecast.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import period_start
from thermowatch.functions.parsing import parse_time
from thermowatch.operators.blocks import OWN_ROW, assign_axis_blocks, block_window
from thermowatch.plans.inputs import load_clean_history
from thermowatch.sources.scratch import materialize, create_scratch_folder
from thermowatch.sources.stored import write_metrics

SLOT_SECONDS = 300
LAG_SLOTS = 3

# Clipping limits in degrees: roughly a thermostat's swing, and the largest drop an open door causes in one slot.
_SCALES = (0.5, 5.0)


def _clip(value: Column, limit: float) -> Column:
    return F.least(F.greatest(F.zeroifnull(value), F.lit(-limit)), F.lit(limit))


def build_slot_examples(history: DataFrame) -> DataFrame:
    """For each slot with readings, return the next slot's `actual_mean` and the features available at its start."""
    temperature = F.col("temperature")
    slot = F.col("slot")
    level = F.col("level")
    slot_fraction = F.pmod("t", F.lit(SLOT_SECONDS)) / SLOT_SECONDS
    # The level excludes the slot's minimum and maximum, which removes any isolated spike.
    trimmed_mean = (F.sum(temperature) - F.min(temperature) - F.max(temperature)) / (
        F.count("*") - 2
    )
    slots = history.groupBy(
        "device_id", period_start("t", SLOT_SECONDS).alias("slot")
    ).agg(
        F.avg(temperature).alias("mean"),
        F.when(F.count("*") > 2, trimmed_mean)
        .otherwise(F.min(temperature))
        .alias("level"),
        F.max_by(temperature, "t").alias("last"),
        F.regr_slope(temperature, slot_fraction).alias("slope"),
        F.regr_r2(temperature, slot_fraction).alias("straightness"),
    )

    window = block_window(["device_id"], "slot")

    def lag_by_slots(name: str, lag: int) -> Column:
        return F.when(
            F.lag(slot, lag).over(window) == slot - lag * SLOT_SECONDS,
            F.lag(name, lag).over(window),
        )

    lag_deltas = {
        f"back{lag}": lag_by_slots("level", lag) - level
        for lag in range(1, LAG_SLOTS + 1)
    }
    deltas = [F.col("last") - level, F.col("slope"), *map(F.col, lag_deltas)]
    clipped = [_clip(delta, scale) for delta in deltas for scale in _SCALES]
    r_squared = _clip(F.nanvl("straightness", F.lit(0.0)), 1.0)
    features = F.array(*clipped, *(delta * r_squared for delta in clipped))
    return (
        assign_axis_blocks(
            slots, "slot", before=LAG_SLOTS * SLOT_SECONDS, after=SLOT_SECONDS
        )
        .withColumns(lag_deltas)
        .withColumn("actual_mean", lag_by_slots("mean", -1))
        .filter(OWN_ROW)
        .select(
            "device_id",
            (slot + SLOT_SECONDS).alias("slot_start"),
            F.col("mean").alias("previous_mean"),
            "actual_mean",
            "level",
            features.alias("inputs"),
        )
    )


def forecast_temperature(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-03-01T00:00:00Z",
) -> DataFrame:
    """Train on the readings before `cutoff` and forecast every slot from then on.

    Writes the RMSE of the model and of a previous-mean baseline to `forecast_error.json` in `output`.
    """
    examples = materialize(build_slot_examples(load_clean_history(spark, data_dir)))
    cutoff_t = parse_time(F.lit(cutoff))
    target = F.col("actual_mean") - F.col("level")
    train_df = examples.filter(
        (F.col("slot_start") + SLOT_SECONDS <= cutoff_t) & target.isNotNull()
    )

    forecast = F.col("level")
    if not train_df.isEmpty():
        regression = LinearRegression(solver="normal", regParam=0.01, fitIntercept=True)
        model = regression.fit(
            train_df.select(
                array_to_vector("inputs").alias("features"), target.alias("label")
            )
        )
        terms = (
            F.col("inputs")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        forecast = sum(terms, forecast + model.intercept)
    forecasts = (
        examples.filter(F.col("slot_start") >= cutoff_t)
        .withColumn("forecast", forecast)
        .drop("level", "inputs")
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_mean")) ** 2)).alias(
            f"{prediction_col}_rmse"
        )

    metrics = forecasts.agg(
        F.count("actual_mean").alias("slots"), rmse("forecast"), rmse("previous_mean")
    )
    write_metrics(
        spark,
        metrics.first().asDict(),
        output or create_scratch_folder(spark),
        "forecast_error",
    )
    return forecasts
