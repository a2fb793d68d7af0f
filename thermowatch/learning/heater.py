"""Infer from temperature alone when each heater is on, resting or unpowered.

Input power is estimated from each minute's temperature change, corrected for the chamber's passive
heat loss. A hidden Markov model decodes this noisy estimate into states. It is fitted to the whole
fleet with Baum-Welch: each task sums expected counts over its own device-days, and only these
sufficient statistics, a few dozen numbers, are collected to the driver to update the model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermowatch.functions.clock import DAY, MINUTE, utc_day
from thermowatch.functions.detector import Detector
from thermowatch.operators.blocks import (
    BLOCK,
    OWN_ROW,
    assign_axis_blocks,
    block_window,
)
from thermowatch.operators.joins import lookup
from thermowatch.operators.profiles import WINDOW_SETTINGS, with_profiles
from thermowatch.plans.history.series import resample_minutes
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.scratch import materialize, create_scratch_folder
from thermowatch.sources.stored import write_metrics, write_table
from thermowatch.sources.tables import read_table

ON = "on"
RESTING = "resting"
UNPOWERED = "unpowered"


class _HiddenState(NamedTuple):
    """A hidden state with the initial `mean` and `deviation` of its power. A power of 1 holds the setpoint."""

    heater: str
    below_band: bool
    mean: float
    deviation: float


_STATES = {
    "heating": _HiddenState(ON, False, 2.0, 0.7),
    "resting": _HiddenState(RESTING, False, 0.3, 0.5),
    "warming_up": _HiddenState(ON, True, 2.0, 1.0),
    "door_just_opened": _HiddenState(ON, True, -2.0, 1.5),
    "holding_against_a_leak": _HiddenState(ON, True, 0.6, 0.5),
    "cooling_freely": _HiddenState(UNPOWERED, True, 0.0, 0.2),
}
_STATE_ARRAYS = _HiddenState(*map(np.array, zip(*_STATES.values())))

# With the door open, the estimated power is near zero for a while. To avoid misclassifying this as a
# power cut, transitions from powered, below-band states to free cooling get near-zero probability.
_MIN_PROBABILITY = 1e-9
_TRANSITION_MASK = np.where(
    np.outer(
        _STATE_ARRAYS.below_band & (_STATE_ARRAYS.heater == ON),
        _STATE_ARRAYS.heater == UNPOWERED,
    ),
    _MIN_PROBABILITY,
    1.0,
)

MAX_ITERATIONS = 12
CONVERGENCE_TOLERANCE = 0.01
# Forward-backward uses about 400 bytes of memory per minute of input.
MINUTES_PER_BATCH = 2**18
# A device counts as heated if it holds a temperature this long, this fraction of the way from ambient to fleet setpoint.
_MIN_HELD_MINUTES = 10
_HEATED_THRESHOLD = 1 / 3
_BINS_PER_SIDE = 4
_MAX_POWER = 5.0
_MIN_STDDEV = 0.05
_OUTLIER_DENSITY = 1e-6


class HeaterModel(NamedTuple):
    """HMM parameters per hidden state: transition probabilities, and the mean and standard deviation of power."""

    transitions: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _init_model() -> HeaterModel:
    return HeaterModel(
        _normalise_rows(_TRANSITION_MASK + 20 * np.eye(len(_STATES))),
        _STATE_ARRAYS.mean,
        _STATE_ARRAYS.deviation,
    )


def _estimate_thermostat_levels(minutes: DataFrame, settings: Settings) -> DataFrame:
    """Estimate each device's thermostat `level` as its mean temperature in the band where it spent the most minutes.

    Devices that never hold a temperature well above ambient show no sign of a heater and are omitted.
    """
    temperature = F.col("temperature")
    detector = Detector.fixed(settings)
    warm_minutes = minutes.filter(
        temperature > detector.setpoint - (1 - _HEATED_THRESHOLD) * detector.full_drop
    )
    bins = warm_minutes.groupBy(
        "device_id",
        F.floor(temperature / settings.tolerance * _BINS_PER_SIDE).alias("bin"),
    )
    band_window = (
        Window.partitionBy("device_id")
        .orderBy("bin")
        .rangeBetween(-_BINS_PER_SIDE, _BINS_PER_SIDE)
    )
    duration = F.sum("minutes").over(band_window)
    return (
        bins.agg(F.count("*").alias("minutes"), F.sum(temperature).alias("total"))
        .select(
            "device_id",
            duration.alias("spent"),
            (F.sum("total").over(band_window) / duration).alias("level"),
        )
        .filter(F.col("spent") >= _MIN_HELD_MINUTES)
        .groupBy("device_id")
        .agg(F.max(F.struct("spent", "level"))["level"].alias("level"))
    )


def _build_device_days(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return one row per device-day with up to 1,440 `minutes`, each with its estimated `power` and a `cold` flag."""
    profiles = read_table(spark, data_dir, "device_profiles")
    detector = Detector.per_row()
    minute = F.col("minute_t")
    temperature = F.col("temperature")
    window = block_window(["device_id"], minute)
    next_temp = F.when(
        F.lead(minute).over(window) == minute + MINUTE, F.lead(temperature).over(window)
    )
    minutes = materialize(
        resample_minutes(spark, data_dir).select("device_id", minute, temperature)
    )
    steps = assign_axis_blocks(minutes, "minute_t", DAY, after=MINUTE).withColumn(
        "reached", next_temp
    )
    # Many incubators operate far from their profile's setpoint or have none. Fall back to their estimated level.
    setpoint = F.when(
        F.abs(F.col("level") - detector.setpoint) < detector.tolerance / 2,
        detector.setpoint,
    )
    heated = with_profiles(
        _estimate_thermostat_levels(minutes, settings),
        profiles,
        settings,
        WINDOW_SETTINGS,
        one_pass=True,
    )
    heated = materialize(
        heated.withColumn("setpoint", setpoint.otherwise(F.col("level")))
    )

    above_ambient = temperature - detector.setpoint + detector.full_drop
    gain = F.try_divide(F.col("reached") - temperature, detector.heat_lost(MINUTE))
    power = F.least(
        F.greatest(
            F.try_divide(gain + above_ambient, detector.full_drop), F.lit(-_MAX_POWER)
        ),
        F.lit(_MAX_POWER),
    )
    observation = F.struct(
        minute, power.alias("power"), detector.too_low(temperature).alias("cold")
    )
    complete_steps = steps.filter(F.col(OWN_ROW) & F.col("reached").isNotNull())
    return (
        lookup(complete_steps, heated, "device_id", one_pass=True)
        .filter(F.col("level").isNotNull())
        .groupBy("device_id", BLOCK)
        .agg(F.sort_array(F.collect_list(observation)).alias("minutes"))
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole device-days that exceed `MINUTES_PER_BATCH` by less than a day."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.list_value_length(batch["minutes"]).to_numpy())
            // MINUTES_PER_BATCH
        )
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def _compute_posteriors(
    days: pa.Array, model: HeaterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return state posteriors and expected transition counts, running forward-backward on all sequences at once."""
    minute, power, is_cold = (
        field.to_numpy(zero_copy_only=False)
        for field in pc.list_flatten(days).flatten()
    )
    density = (
        np.exp(-0.5 * ((power[:, None] - model.means) / model.deviations) ** 2)
        / model.deviations
    )
    likelihood = (density + _OUTLIER_DENSITY) * np.where(
        is_cold[:, None] == _STATE_ARRAYS.below_band, 1.0, _MIN_PROBABILITY
    )
    is_boundary = (np.diff(minute) != MINUTE) | (
        np.diff(pc.list_parent_indices(days).to_numpy()) != 0
    )
    starts = np.flatnonzero(np.r_[True, is_boundary])
    lengths = np.diff(starts, append=len(minute))
    rows_by_step = [starts[lengths > step] + step for step in range(1, lengths.max())]

    forward = _normalise_rows(likelihood)
    backward = np.ones_like(likelihood)
    for rows in rows_by_step:
        forward[rows] = _normalise_rows(
            forward[rows - 1] @ model.transitions * likelihood[rows]
        )
    transition_counts = np.zeros_like(model.transitions)
    for rows in reversed(rows_by_step):
        evidence = likelihood[rows] * backward[rows]
        beta = evidence @ model.transitions.T
        transition_counts += forward[rows - 1].T @ (
            evidence / (forward[rows - 1] * beta).sum(axis=1, keepdims=True)
        )
        backward[rows - 1] = _normalise_rows(beta)
    return _normalise_rows(forward * backward), transition_counts * model.transitions


def _baum_welch_step(days: DataFrame, model: HeaterModel) -> HeaterModel:
    """Run one Baum-Welch iteration. The old model is one pseudo-observation, so unseen states keep their parameters."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            posteriors, transition_counts = _compute_posteriors(batch["minutes"], model)
            power = pc.list_flatten(batch["minutes"]).field("power").to_numpy()
            stats = np.c_[
                posteriors.sum(axis=0),
                power @ posteriors,
                power**2 @ posteriors,
                transition_counts,
            ].ravel()
            yield pa.record_batch({"cell": np.arange(len(stats)), "amount": stats})

    stats = np.c_[
        np.ones(len(_STATES)),
        model.means,
        model.means**2 + model.deviations**2,
        model.transitions,
    ]
    partial_stats = days.select("minutes").mapInArrow(
        compute_expected_counts, "cell bigint, amount double"
    )
    for cell, amount in partial_stats.groupBy("cell").sum("amount").collect():
        stats.flat[cell] += amount
    counts = stats[:, 0]
    power_sum = stats[:, 1]
    power_sq_sum = stats[:, 2]
    transition_counts = stats[:, 3:]
    variances = np.maximum(
        power_sq_sum / counts - (power_sum / counts) ** 2, _MIN_STDDEV**2
    )
    return HeaterModel(
        _normalise_rows(transition_counts * _TRANSITION_MASK + _MIN_PROBABILITY),
        power_sum / counts,
        np.sqrt(variances),
    )


def _fit(days: DataFrame) -> tuple[HeaterModel, dict]:
    """Fit the model and return it with its iteration count (`passes`) and whether it converged (`settled`)."""
    model = _init_model()
    for iteration in range(1, MAX_ITERATIONS + 1):
        previous = model
        model = _baum_welch_step(days, model)
        if np.abs(model.means - previous.means).max() < CONVERGENCE_TOLERANCE:
            return model, {"passes": iteration, "settled": True}
    return model, {"passes": MAX_ITERATIONS, "settled": False}


def _decode(days: DataFrame, model: HeaterModel) -> DataFrame:
    def predict_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_labels = pa.array(_STATE_ARRAYS.heater)
        for batch in _split_batches(batches):
            columns = {
                "device_id": batch["device_id"].take(
                    pc.list_parent_indices(batch["minutes"])
                ),
                "minute_t": pc.list_flatten(batch["minutes"]).field("minute_t"),
                "state": state_labels.take(
                    _compute_posteriors(batch["minutes"], model)[0].argmax(axis=1)
                ),
            }
            yield pa.record_batch(columns)

    return days.mapInArrow(
        predict_states, "device_id string, minute_t bigint, state string"
    )


def learn_heater_states(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Return the minutes that the heater was on, resting and unpowered, and its duty cycle, per device and day.

    The duty cycle is the fraction of powered time that the heater is on. Writes the per-minute states
    to `heater_states` in `output`, and the fitted model to `heater_model.json`, which also records
    whether fitting converged. Devices with no sign of a heater, such as room sensors, are omitted.
    """
    output = output or create_scratch_folder(spark)
    days = materialize(_build_device_days(spark, data_dir, settings))
    model, fit_summary = _fit(days)
    minutes = write_table(_decode(days, model), output, "heater_states")
    parameters = {name: values.tolist() for name, values in model._asdict().items()}
    write_metrics(spark, parameters | fit_summary, output, "heater_model")

    minutes_by_state = {
        state: F.count_if(F.col("state") == state) for state in (ON, RESTING, UNPOWERED)
    }
    return minutes.groupBy("device_id", utc_day("minute_t").alias("utc_day")).agg(
        *(count.alias(f"minutes_{state}") for state, count in minutes_by_state.items()),
        F.try_divide(
            minutes_by_state[ON], minutes_by_state[ON] + minutes_by_state[RESTING]
        ).alias("duty_cycle"),
    )
