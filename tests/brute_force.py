"""The rules in plain Python, row by row, to test the jobs against."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from tests.compare import run_sql
from thermowatch.definitions import build_query
from thermowatch.settings import DEFAULTS

_NUMBER_PATTERN = re.compile(
    r" *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *",
    re.IGNORECASE | re.ASCII,
)
_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", re.ASCII
)


class ParsedMessage(NamedTuple):
    outcome: str
    device_id: str | None = None
    t: int | None = None
    temperature: float | None = None
    sensor2: float | None = None


def _parse_number(text: object) -> float | None:
    return (
        float(text)
        if isinstance(text, str) and _NUMBER_PATTERN.fullmatch(text)
        else None
    )


def _parse_timestamp(text: object) -> int | None:
    if not (isinstance(text, str) and (match := _TIMESTAMP_PATTERN.fullmatch(text))):
        return None
    try:
        moment = datetime.fromisoformat(match[1] + (match[2] or "Z"))
    except ValueError:
        return None
    return (moment - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(seconds=1)


def parse_payload(payload: bytes | None) -> ParsedMessage:
    """The outcome is `accepted`, `notice` or the reason for a reject."""
    try:
        text = (payload or b"").decode()
    except UnicodeDecodeError:
        return ParsedMessage("bad_utf8")
    if "connected" in text:
        return ParsedMessage("notice")
    try:
        fields = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return ParsedMessage("bad_json")
    preferred = fields.get("sensor1Value")
    temperature = _parse_number(
        fields.get("sensor1value") if preferred is None else preferred
    )
    t = _parse_timestamp(fields.get("timestamp"))
    device = fields.get("deviceId")
    for value, reason in (
        (temperature, "bad_temperature"),
        (t, "bad_timestamp"),
        (device, "no_device"),
    ):
        if value is None:
            return ParsedMessage(reason)
    return ParsedMessage(
        "accepted", device, t, temperature, _parse_number(fields.get("sensor2Value"))
    )


def group_by_window(
    readings: Iterable[tuple], grace: float = math.inf, settings=DEFAULTS
) -> dict[tuple, list[tuple]]:
    """The (t, temperature) points per (device, window start), in order, from (device, t, temperature, arrival)."""
    windows = defaultdict(list)
    for device, t, temperature, arrival in readings:
        for start in range(
            t - t % settings.slide_seconds,
            t - settings.window_seconds,
            -settings.slide_seconds,
        ):
            if arrival < start + settings.window_seconds + grace:
                windows[device, start].append((t, temperature))
    return {
        key: windows[key]
        for key in sorted(windows)
        if len(windows[key]) >= settings.min_readings
    }


def sse(points: list[tuple], origin: int | None = None, settings=DEFAULTS) -> float:
    origin = min(t for t, _ in points) if origin is None else origin
    drop = settings.heater_power / settings.heat_loss
    rate = settings.heat_loss / settings.heat_capacity
    return sum(
        (value - settings.setpoint - drop * math.expm1((origin - t) * rate)) ** 2
        for t, value in points
    )


def status(points: list[tuple], origin: int | None = None, settings=DEFAULTS) -> str:
    mean = sum(value for _, value in points) / len(points)
    if (
        settings.setpoint - settings.tolerance
        < mean
        < settings.setpoint + settings.tolerance
    ):
        return "Stable"
    return "Unstable" if sse(points, origin, settings) < settings.fit_below else "Other"


def _query_series(sql: str, data_dir: str) -> dict:
    series = defaultdict(list)
    for row in run_sql(sql, data_dir).to_pylist():
        series[row["key"]].append((row["t"], row["temperature"]))
    return series


def load_clean_series(data_dir: str) -> dict[str, list[tuple]]:
    """Each device's clean history as (t, temperature), in order."""
    return _query_series(
        f"SELECT device_id AS key, * FROM ({build_query('clean_readings')}) ORDER BY t",
        data_dir,
    )


def load_trace_series(data_dir: str) -> dict[int, list[tuple]]:
    """Each trace's plausible rows as (t, temperature), in order."""
    plausible = "temperature BETWEEN -55 AND 125"
    return _query_series(
        f"SELECT trace_id AS key, * FROM ({build_query('trace_rows')}) WHERE {plausible} ORDER BY t, line_no",
        data_dir,
    )
