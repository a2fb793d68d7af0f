"""Reference implementations of the jobs that process raw readings and sensor messages."""

import math
from collections import Counter
from itertools import pairwise
from statistics import fmean, linear_regression, median, stdev

from tests import brute_force
from tests.plain.fleet import (
    CLEAN_SERIES,
    PROFILES,
    DEVICE_REGISTRY,
    TABLES,
    TIMESTAMPED_SERIES,
    Device,
    epoch_to_date,
    group_by_key,
    known,
    to_micros,
    to_points,
    quantile,
    split_into_runs,
    classify_band,
    resolve_settings,
)

_SERIES_WITH_SETTINGS = [
    (device, to_points(readings), resolve_settings(PROFILES.get(device)))
    for device, readings in CLEAN_SERIES.items()
]


def hourly_summaries():
    for device, points, _ in _SERIES_WITH_SETTINGS:
        for hour, values in group_by_key(
            (t - t % 3600, value) for t, value in points
        ).items():
            std_dev = stdev(values) if len(values) > 1 else None
            yield device, hour, len(values), min(values), max(values), fmean(
                values
            ), std_dev, values[0], values[-1]


def resample_minutes():
    for device, points, _ in _SERIES_WITH_SETTINGS:
        yield from ((device, t, value, True) for t, value in points if t % 60 == 0)
        for (start, start_value), (end, end_value) in pairwise(points):
            for minute in (
                range(start - start % 60 + 60, end, 60) if end - start <= 300 else ()
            ):
                yield device, minute, start_value + (end_value - start_value) * (
                    minute - start
                ) / (end - start), False


def daily_time_in_band():
    for device, points, settings in _SERIES_WITH_SETTINGS:
        forward_filled = (
            (t, value)
            for (start, value), (end, _) in pairwise(points)
            for t in range(start, end)[:300]
        )
        for day, bands in group_by_key(
            (epoch_to_date(t), classify_band(value, settings))
            for t, value in forward_filled
        ).items():
            yield device, day, *map(bands.count, ("low", "in", "high")), bands.count(
                "in"
            ) / len(bands)


def temperature_excursions():
    for device, points, settings in _SERIES_WITH_SETTINGS:
        classified_points = [
            (t, classify_band(value, settings), abs(value - settings.setpoint))
            for t, value in points
        ]
        for run in split_into_runs(
            classified_points, lambda a, b: a[1] == b[1] and b[0] - a[0] <= 300
        ):
            if run[0][1] != "in" and run[-1][0] - run[0][0] >= 600:
                exposure = sum(
                    (a[2] + b[2]) / 2 * (b[0] - a[0]) / 60 for a, b in pairwise(run)
                )
                yield device, run[0][0], run[-1][0], run[0][1], len(run), max(
                    row[2] for row in run
                ), exposure


def sharp_drops():
    for device, points, _ in _SERIES_WITH_SETTINGS:
        baselines = [
            [
                prior_value
                for prior_t, prior_value in points
                if t - 300 <= prior_t <= t - 120
            ][-1:]
            for t, _ in points
        ]
        drops = [
            (t, prior_value - value, value)
            for (t, value), baseline in zip(points, baselines)
            for prior_value in baseline
        ]
        for run in split_into_runs(
            (row for row in drops if row[1] >= 1.25), lambda a, b: b[0] - a[0] <= 300
        ):
            if len(run) > 1:
                yield device, run[0][0], run[-1][0], len(run), max(
                    row[1] for row in run
                ), min(row[2] for row in run)


def thermostat_cycles():
    for device, points, settings in _SERIES_WITH_SETTINGS:
        deadband = resolve_settings({"setpoint": settings.setpoint, "tolerance": 0.125})
        out_of_band = [
            (t, classify_band(value, deadband))
            for t, value in points
            if classify_band(value, deadband) != "in"
        ]
        rising_edges = [
            t
            for (_, previous_band), (t, band) in pairwise(out_of_band)
            if (previous_band, band) == ("low", "high")
        ]
        cycles = [
            (start, end) for start, end in pairwise(rising_edges) if end - start <= 1800
        ]
        for day, spans in group_by_key(
            (epoch_to_date(start), (start, end)) for start, end in cycles
        ).items():
            cycle_values = [
                [value for t, value in points if start <= t < end]
                for start, end in spans
            ]
            mean_peak_to_peak = fmean(
                max(values) - min(values) for values in cycle_values
            )
            yield device, day, len(spans), fmean(
                end - start for start, end in spans
            ), mean_peak_to_peak


def temperature_drift():
    for device, points, settings in _SERIES_WITH_SETTINGS:
        near_setpoint = [
            (t, value)
            for t, value in points
            if settings.setpoint - 1 < value < settings.setpoint + 1
        ]
        for day, daily_points in group_by_key(
            (epoch_to_date(point[0]), point) for point in near_setpoint
        ).items():
            times, values = zip(*daily_points)
            if len(daily_points) >= 30 and times[-1] - times[0] >= 3600:
                slope = 3600 * linear_regression(times, values).slope
                yield device, day, len(daily_points), settings.setpoint, fmean(
                    values
                ), slope


def spike_readings():
    for device, points, _ in _SERIES_WITH_SETTINGS:
        for window in zip(*(points[offset:] for offset in range(5))):
            (t, value), window_median = window[2], median(value for _, value in window)
            if window[4][0] - window[0][0] <= 600 and abs(value - window_median) > 1:
                yield device, t, value, window_median, value - window_median


def recovery_times():
    def seconds_until_in_band(device: str, end: int) -> list[int]:
        settings = resolve_settings(PROFILES.get(device))
        recovery_readings = (
            row for row in CLEAN_SERIES.get(device, []) if end <= row.t <= end + 7200
        )
        return [
            row.t - end
            for row in recovery_readings
            if classify_band(row.value, settings) == "in"
        ][:1]

    incidents = (
        (
            (known(DEVICE_REGISTRY.get(device, Device()).model), cause),
            seconds_until_in_band(device, math.floor(ended_at)),
        )
        for _, device, _, ended_at, cause in TABLES["incident_notes"]
        if None not in (device, ended_at, cause)
    )
    for key, durations_per_incident in group_by_key(incidents).items():
        durations = sum(durations_per_incident, [])
        yield *key, len(durations_per_incident), len(durations), quantile(
            durations, 50
        ), quantile(durations, 90)


def _steps(device: str) -> list[tuple[int, int]]:
    return list(pairwise(sorted({row.t for row in TIMESTAMPED_SERIES[device]})))


def _median_interval(device: str) -> int | None:
    return quantile([end - start for start, end in _steps(device)], 50)


def reporting_gaps():
    for device in TIMESTAMPED_SERIES:
        median_interval = _median_interval(device)
        for start, end in _steps(device):
            if end - start > max(300, 3 * median_interval):
                yield device, start, end, median_interval, (
                    end - start
                ) // median_interval - 1


def cadence_and_lag():
    for device, raw_readings in TIMESTAMPED_SERIES.items():
        readings = {row.reading_id: row for row in raw_readings}.values()
        lags = [math.floor(row.received) - row.t for row in readings]
        out_of_order_count = sum(
            any(b.received < a.received and b.t > a.t for b in readings)
            for a in readings
        )
        yield device, len(lags), _median_interval(device), min(lags), quantile(
            lags, 50
        ), quantile(lags, 95), out_of_order_count


def sensor_health():
    for key, rows in group_by_key(
        ((known(row[1]), epoch_to_date(row[3])), row) for row in TABLES["readings"]
    ).items():
        values, fault_count = [row[4] for row in rows if row[4] is not None], Counter(
            row[4] for row in rows
        )[-127]
        missing_counts = (
            sum(row[2] is None for row in rows),
            len(rows) - len(values),
            sum(map(math.isnan, values)),
        )
        out_of_range_count = (
            sum(value < -55 or value > 125 for value in values) - fault_count
        )
        fahrenheit_copy_count = sum(
            None not in row[4:] and abs(row[5] - (row[4] * 1.8 + 32)) < 0.01
            for row in rows
        )
        yield *key, len(rows), len(rows) - len(
            {row[0] for row in rows}
        ), *missing_counts, fault_count, out_of_range_count, fahrenheit_copy_count


def ingest_rejects():
    for message_id, _, sender, payload in TABLES["sensor_messages"]:
        if (outcome := brute_force.parse_payload(payload).outcome) not in (
            "accepted",
            "notice",
        ):
            yield message_id, sender, outcome, len(payload or b"")


def connection_sessions():
    open_sessions = {}
    for message_id, published_at, sender, payload in sorted(
        set(TABLES["sensor_messages"]), key=lambda row: (row[1], row[0])
    ):
        is_notice = brute_force.parse_payload(payload).outcome == "notice"
        if sender in open_sessions and not is_notice:
            open_sessions[sender][-1] += 1
        elif sender in open_sessions and b"disconnected" in payload:
            *connect_fields, message_count = open_sessions.pop(sender)
            yield *connect_fields, to_micros(published_at), message_count
        elif sender is not None and is_notice and b"disconnected" not in payload:
            open_sessions.setdefault(
                sender, [message_id, sender, to_micros(published_at), 0]
            )
    yield from (
        (*connect_fields, None, message_count)
        for *connect_fields, message_count in open_sessions.values()
    )
