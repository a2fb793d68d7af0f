"""Synthetic fleet data as plain Python values, plus helpers shared by the reference implementations."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import cache
from types import SimpleNamespace
from typing import NamedTuple

from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.tables import DAY
from thermowatch.settings import DEFAULTS, PROFILE_SETTINGS

TABLES = generate_edge_case_tables()
PROFILES = {
    device: dict(zip(PROFILE_SETTINGS, values))
    for device, *values in TABLES["device_profiles"]
}


class Device(NamedTuple):
    kind: str | None = None
    model: str | None = None
    site: str | None = None
    room: str | None = None


class Reading(NamedTuple):
    t: int
    reading_id: int
    value: float | None
    received: float


class WindowVerdict(NamedTuple):
    start: int
    readings: list[Reading]
    mean: float
    sse: float
    status: str


DEVICE_REGISTRY = {device: Device(*fields) for device, *fields in TABLES["devices"]}
INCUBATORS = {
    device: entry
    for device, entry in DEVICE_REGISTRY.items()
    if entry.kind == "incubator"
}


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def split_into_runs(items: Iterable, is_same_run: Callable) -> list[list]:
    """Split items into consecutive runs, starting a new run when `is_same_run(previous, item)` is false."""
    runs = []
    for item in items:
        if not runs or not is_same_run(runs[-1][-1], item):
            runs.append([])
        runs[-1].append(item)
    return runs


def epoch_to_date(t: float) -> date:
    return date(1970, 1, 1) + timedelta(days=t // DAY)


def to_micros(t: float | None) -> int | None:
    return None if t is None else round(t * 10**6)


def known(name: str | None) -> str:
    return "(unknown)" if name is None else name


def quantile(values: list, percent: int):
    return sorted(values)[-(-percent * len(values) // 100) - 1] if values else None


def resolve_settings(profile: dict | None) -> SimpleNamespace:
    """Return the default settings, overridden by any valid values in a manually entered profile."""
    finite = {
        name: value
        for name, value in (profile or {}).items()
        if value is not None and math.isfinite(value)
    }
    valid = {
        name: value for name, value in finite.items() if value > 0 or name == "setpoint"
    }
    return SimpleNamespace(**vars(DEFAULTS) | valid)


def classify_band(value: float, settings) -> str:
    low = settings.setpoint - settings.tolerance
    high = settings.setpoint + settings.tolerance
    return "in" if low < value < high else "low" if value <= low else "high"


def _build_series(predicate: Callable[[Reading], bool]) -> dict[str, list[Reading]]:
    valid_rows = [row for row in TABLES["readings"] if None not in row[1:3]]
    rows = [
        (device, Reading(math.floor(t), reading_id, value, received))
        for reading_id, device, t, received, value, _ in valid_rows
    ]
    return group_by_key(
        row for row in sorted(rows, key=lambda row: row[1][:2]) if predicate(row[1])
    )


TIMESTAMPED_SERIES = _build_series(lambda reading: True)
MEASURED_SERIES = _build_series(lambda reading: reading.value is not None)
CLEAN_SERIES = {
    device: list({reading.t: reading for reading in readings}.values())
    for device, readings in _build_series(
        lambda reading: reading.value is not None and -55 <= reading.value <= 125
    ).items()
}


def to_points(readings: Iterable[Reading]) -> list[tuple]:
    return [(reading.t, reading.value) for reading in readings]


def classify_window(
    start: int, readings: list[Reading], settings=DEFAULTS
) -> WindowVerdict:
    points = to_points(readings)
    mean = sum(reading.value for reading in readings) / len(readings)
    sse = brute_force.sse(points, None, settings)
    status = brute_force.status(points, None, settings)
    return WindowVerdict(start, readings, mean, sse, status)


@cache
def verdicts(profiled: bool = False) -> dict[str, list[WindowVerdict]]:
    """Return the classified windows for each device, in order."""
    windows = brute_force.group_by_window(
        (device, row.t, row, 0)
        for device, rows in MEASURED_SERIES.items()
        for row in rows
    )
    return group_by_key(
        (
            device,
            classify_window(
                start,
                [row for _, row in window_rows],
                resolve_settings(PROFILES.get(device) if profiled else None),
            ),
        )
        for (device, start), window_rows in windows.items()
    )


def replay_series(points: list[tuple], settings=DEFAULTS) -> list[SimpleNamespace]:
    """Classify each sliding five-row frame of a series, latching the first detected cooling onset."""
    frames, onset = [], None
    for end_index in range(4, len(points)):
        rows = points[end_index - 4 : end_index + 1]
        t0, valid_points = rows[0][0], [
            (t, value)
            for t, value in rows
            if value is not None and not math.isnan(value)
        ]
        mean = (
            sum(value for _, value in valid_points) / len(valid_points)
            if valid_points
            else None
        )
        in_band = bool(valid_points) and classify_band(mean, settings) == "in"
        frame_sse = squared_error(valid_points, t0, settings)
        if onset is None and not in_band and frame_sse < settings.fit_below:
            onset = t0
        sse = (
            frame_sse if onset is None else squared_error(valid_points, onset, settings)
        )
        fallback_verdict = (
            "inconclusive" if sse > settings.misfit_above else "undecided"
        )
        verdict = "turned_off" if sse < settings.fit_below else fallback_verdict
        frame_fields = {
            "position": end_index,
            "t0": t0,
            "elapsed": [t - t0 for t, _ in rows],
            "mean": mean,
            "in_band": in_band,
        }
        fit_fields = {"onset": onset, "own_sse": frame_sse, "sse": sse}
        frames.append(
            SimpleNamespace(
                **frame_fields,
                **fit_fields,
                verdict="normal" if in_band and onset is None else verdict,
            )
        )
    return frames


def cooling_curve(elapsed: int, settings=DEFAULTS) -> float:
    """Return the modeled cooling temperature, or infinity where it would overflow long before the onset."""
    drop = settings.heater_power / settings.heat_loss
    exponent = -elapsed * settings.heat_loss / settings.heat_capacity
    return (
        math.inf if exponent > 709 else settings.setpoint + drop * math.expm1(exponent)
    )


def squared_error(points: list[tuple], onset: int, settings=DEFAULTS) -> float:
    return sum(
        (error := value - cooling_curve(t - onset, settings)) * error
        for t, value in points
    )
