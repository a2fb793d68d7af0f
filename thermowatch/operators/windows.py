"""Judge sliding time windows of readings, in batch or on a stream.

A window is never gathered into a list. Its mean, and its squared error against a cooling curve
that starts at any moment, both follow from a count and five sums. These combine before the
shuffle, so a name shared by thousands of boards costs one small row per window and task, and
they can be kept as streaming state or topped up by a later load.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.clock import period_index, period_start
from thermowatch.functions.detector import STABLE, Detector
from thermowatch.functions.values import alias_columns
from thermowatch.operators.blocks import (
    BLOCK,
    OWN_ROW,
    assign_axis_blocks,
    repartition_blocks,
    task_count,
)
from thermowatch.settings import DEFAULTS, MAX_TIME_CONSTANTS, Settings

WINDOW_KEYS = ("device_id", "window_start")

# Sums are taken against a curve that starts at the window's `anchor`. A reading's `heat` is the share
# of the full drop that this curve loses between the reading and one window length after the anchor.
# Its `excess` is its temperature less the fleet's setpoint in whole degrees. Both stay near zero, so
# their small differences survive being squared and summed.
SUM_COLUMNS = (
    "n",
    "sum_temp",
    "sum_excess_sq",
    "sum_heat",
    "sum_heat_sq",
    "sum_excess_heat",
)

_ROUNDING_TOLERANCE = 1e-14
_BLOCK_IN_WINDOW_LENGTHS = 12


def is_alert() -> Column:
    """Whether a judged window is anything but Stable."""
    return F.col("status") != STABLE


def assign_windows(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Repeat each reading for every window that holds its `t`, adding `window_start` and `window_end`."""
    latest_start = period_start("t", settings.slide_seconds)
    steps_back = F.lit(list(range(0, settings.window_seconds, settings.slide_seconds)))
    start = F.col("latest_start") - F.col("step_back")
    return (
        readings.select("*", latest_start.alias("latest_start"))
        .select("*", F.explode(steps_back).alias("step_back"))
        .select(
            *readings.columns,
            start.alias("window_start"),
            (start + settings.window_seconds).alias("window_end"),
        )
        .filter(F.col("t") < F.col("window_end"))
    )


def explode_window_blocks(readings: DataFrame, settings: Settings) -> DataFrame:
    """Repeat each reading for every `block` of window starts that it may count for, without dealing them out yet."""
    length = settings.window_seconds
    return assign_axis_blocks(
        readings, "t", _BLOCK_IN_WINDOW_LENGTHS * length, after=length - 1
    ).drop(OWN_ROW)


def repartition_by_window_block(
    readings: DataFrame, settings: Settings, tasks: int | None = None
) -> DataFrame:
    """Deal readings out by device and `block` of window starts, by default an hour, for `assign_in_blocks`.

    So a reading is shuffled once, or twice at a block's border, and only then repeated for each of its windows.
    """
    return repartition_blocks(
        explode_window_blocks(readings, settings), tasks or task_count(readings)
    )


def assign_windows_in_blocks(blocked: DataFrame, settings: Settings) -> DataFrame:
    """`assign_windows` for `window_blocks`. Grouping the result by window and `block` needs no further shuffle."""
    home = period_index(
        "window_start", _BLOCK_IN_WINDOW_LENGTHS * settings.window_seconds
    )
    return assign_windows(blocked, settings).filter(home == F.col(BLOCK))


def assign_open_windows(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like `assign_windows`, but only to the windows that had not ended at the reading's `published_at`."""
    return assign_windows(readings, settings).filter(
        F.unix_seconds("published_at") < F.col("window_end")
    )


def count_windows_ended_by(moment: Column, settings: Settings = DEFAULTS) -> Column:
    """How many of the windows that hold a reading's `t` end at or before `moment`."""
    length = settings.window_seconds
    slide = settings.slide_seconds
    ended = period_index(F.least(moment - length, F.col("t")), slide) - period_index(
        F.col("t") - length, slide
    )
    return F.greatest(ended, F.lit(0)).cast("int")


def _heat_term(detector: Detector, settings: Settings, elapsed: Column) -> Column:
    return detector.heat_left(elapsed) * detector.heat_lost(
        settings.window_seconds - elapsed
    )


def reading_sum_aggs(
    detector: Detector, settings: Settings, only: Column | None = None
) -> dict[str, Column]:
    """The aggregates `t0` and `SUMS` over a window's readings, or over those for which `only` holds."""
    temperature = F.col("temperature")
    excess = temperature - round(settings.setpoint)
    heat = _heat_term(detector, settings, F.col("t") - F.col("window_start"))
    terms = (F.lit(1), temperature, excess * excess, heat, heat * heat, excess * heat)

    def chosen(value: Column) -> Column:
        return value if only is None else F.when(only, value)

    return {
        "t0": F.min(chosen(F.col("t"))),
        **{name: F.sum(chosen(term)) for name, term in zip(SUM_COLUMNS, terms)},
    }


def get_sum_parameters(settings: Settings) -> dict[str, float]:
    """All that `reading_sums` take from the settings. Sums can be merged only if they agree in this."""
    names = "window_seconds", "slide_seconds", "heat_capacity", "heat_loss"
    return {
        "rounded_setpoint": round(settings.setpoint),
        **{name: getattr(settings, name) for name in names},
    }


def merge_sum_aggs() -> dict[str, Column]:
    """The aggregates that combine `reading_sums` of several parts of one window."""
    return {"t0": F.min("t0"), **{name: F.sum(name) for name in SUM_COLUMNS}}


def aggregate_windows(
    assigned: DataFrame,
    detector: Detector,
    settings: Settings,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Reduce assigned readings to `t0`, `SUMS` and their `anchor`, per window and value of the `carry` columns.

    The curve of a mistyped profile can underflow before a window's first reading. The readings of
    just those devices go the slower way, through `list_seconds`.
    """

    def from_window_start(rows: DataFrame) -> DataFrame:
        sums = rows.groupBy(*WINDOW_KEYS, *carry).agg(
            *alias_columns(reading_sum_aggs(detector, settings))
        )
        return sums.withColumn("anchor", F.col("window_start"))

    if detector.fastest_rate * settings.window_seconds <= MAX_TIME_CONSTANTS:
        return from_window_start(assigned)
    underflows = (
        detector.heat_loss / detector.heat_capacity * settings.window_seconds
        > MAX_TIME_CONSTANTS
    )
    listed = finalise_window_sums(
        aggregate_window_seconds(assigned.filter(underflows), settings, carry),
        detector,
        settings,
    )
    return from_window_start(assigned.filter(~underflows)).unionByName(listed)


def base_sum_aggs(settings: Settings) -> dict[str, Column]:
    """The aggregates of one second's readings from which the `SUMS` follow for any window and any profile."""
    excess = F.col("temperature") - round(settings.setpoint)
    terms = {
        "n": F.lit(1),
        "sum_temp": F.col("temperature"),
        "sum_excess_sq": excess * excess,
        "excess": excess,
    }
    return {name: F.sum(term) for name, term in terms.items()}


def recentre_sums(level: Column, settings: Settings) -> dict[str, Column]:
    """What becomes of `plain_sums` under these settings, if they were taken at the rounded setpoint `level`."""
    n = F.col("n")
    excess = F.col("excess")
    shift = level - round(settings.setpoint)
    gain = F.when(shift != 0, shift * (2 * excess + n * shift)).otherwise(0.0)
    return {
        "sum_excess_sq": F.col("sum_excess_sq") + gain,
        "excess": excess + n * shift,
    }


def second_sum_aggs(detector: Detector, settings: Settings) -> dict[str, Column]:
    """Like `reading_sums`, over the `plain_sums` of a window's seconds."""
    n = F.col("n")
    heat = _heat_term(detector, settings, F.col("t") - F.col("window_start"))
    terms = (
        n,
        F.col("sum_temp"),
        F.col("sum_excess_sq"),
        n * heat,
        n * heat * heat,
        F.col("excess") * heat,
    )
    return {
        "t0": F.min("t"),
        **{name: F.sum(term) for name, term in zip(SUM_COLUMNS, terms)},
    }


def aggregate_window_seconds(
    assigned: DataFrame, settings: Settings, carry: Sequence[str] = ()
) -> DataFrame:
    """Reduce assigned readings to a form that suits any profile: per window, one entry in `seconds` per second."""
    return collect_window_seconds(
        assigned.groupBy(*WINDOW_KEYS, *carry, "t").agg(
            *alias_columns(base_sum_aggs(settings))
        ),
        carry,
    )


def collect_window_seconds(seconds: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """`list_seconds` for readings that are already reduced to their `plain_sums`."""
    return seconds.groupBy(*WINDOW_KEYS, *carry).agg(
        F.min("t").alias("t0"),
        *(F.sum(name).alias(name) for name in ("n", "sum_temp", "sum_excess_sq")),
        F.collect_list(F.struct("t", "n", "excess")).alias("seconds"),
    )


def finalise_window_sums(
    windows: DataFrame, detector: Detector, settings: Settings
) -> DataFrame:
    """Complete the `SUMS` of `list_seconds`, with the curve anchored at each window's first reading."""

    def total(weight: str, power: int) -> Column:
        return F.aggregate(
            "seconds",
            F.lit(0.0),
            lambda sum_, second: sum_
            + second[weight]
            * _heat_term(detector, settings, second["t"] - F.col("t0")) ** power,
        )

    heat_sums = {
        "sum_heat": total("n", 1),
        "sum_heat_sq": total("n", 2),
        "sum_excess_heat": total("excess", 1),
    }
    return windows.withColumns({**heat_sums, "anchor": F.col("t0")}).drop("seconds")


def window_sse(
    detector: Detector, settings: Settings, origin: Column, anchor: str = "anchor"
) -> Column:
    """A summed window's squared error against the cooling curve that starts at `origin`.

    The curve is a straight line in `heat`, so the error is the scatter of the readings around that
    line plus n times the squared distance between their mean and the line's. Readings of a single
    instant need no line, which keeps their error free of rounding.
    """
    n, temp, excess_sq, heat, heat_sq, excess_heat = map(F.col, SUM_COLUMNS)
    excess = temp - n * round(settings.setpoint)
    temp_scatter = F.greatest((n * excess_sq - excess * excess) / n, F.lit(0.0))
    heat_scatter = heat_sq - heat * heat / n
    co_scatter = excess_heat - excess * heat / n

    head_start = F.col(anchor) - origin
    slope = detector.full_drop * detector.heat_left(head_start)
    offset = (temp - slope * heat) / n - detector.expected(
        head_start + settings.window_seconds
    )
    scatter = F.greatest(
        temp_scatter + slope * (slope * heat_scatter - 2 * co_scatter), F.lit(0.0)
    )
    instant_offset = temp / n - detector.expected(F.col("t0") - origin)
    return (
        F.when(excess_sq == math.inf, math.inf)
        .when(
            heat_scatter < _ROUNDING_TOLERANCE * heat_sq,
            temp_scatter + n * instant_offset**2,
        )
        .otherwise(scatter + n * offset**2)
    )


def status_from_sums(detector: Detector, settings: Settings) -> Column:
    """The status of a window from the columns of `reading_sums`; null while it has too few readings."""
    sse = window_sse(detector, settings, F.col("t0"), anchor="window_start")
    return F.when(
        F.col("n") >= settings.min_readings,
        detector.window_status(F.col("sum_temp") / F.col("n"), sse),
    )


def with_status(
    sums: DataFrame, detector: Detector, settings: Settings, name: str = "status"
) -> DataFrame:
    """Add the `status_of_sums` to windows on which further work follows."""
    judged = sums.withColumn(name, status_from_sums(detector, settings))
    # A generator keeps the long formula apart from later ones. Merged with them, it is too long for the JVM to compile.
    return judged.select(F.inline(F.array(F.struct(judged.columns))))


def classify_aggregated_windows(
    sums: DataFrame, detector: Detector, settings: Settings
) -> DataFrame:
    """Keep the summed windows that have enough readings, adding `window_end`, `mean_temp`, `sse` and `status`."""
    scored = sums.filter(F.col("n") >= settings.min_readings).withColumns(
        {
            "window_end": F.col("window_start") + settings.window_seconds,
            "mean_temp": F.col("sum_temp") / F.col("n"),
            "sse": window_sse(detector, settings, F.col("t0")),
        }
    )
    return scored.withColumn(
        "status", detector.window_status(F.col("mean_temp"), F.col("sse"))
    )


def classify_assigned_windows(
    assigned: DataFrame,
    settings: Settings = DEFAULTS,
    detector: Detector | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Judge the windows that have enough of the readings assigned to them.

    A `detector` that reads its settings from columns needs those columns in `carry`.
    """
    detector = detector or Detector.fixed(settings)
    return classify_aggregated_windows(
        aggregate_windows(assigned, detector, settings, carry), detector, settings
    )


def classify_windows(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Label every window of readings (`device_id`, `t`, `temperature`) as Stable, Unstable or Other.

    Each window stands alone: its cooling curve starts from the setpoint at its earliest reading.
    """
    return classify_assigned_windows(
        assign_windows(readings.select("device_id", "t", "temperature"), settings),
        settings,
    )
