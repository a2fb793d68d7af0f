"""Plain-Python reference implementations of the window and frame jobs."""

import math
from collections import Counter
from itertools import combinations, product, takewhile

from tests import brute_force
from tests.plain.fleet import (
    CLEAN_SERIES,
    INCUBATORS,
    MEASURED_SERIES,
    PROFILES,
    DEVICE_REGISTRY,
    TABLES,
    TIMESTAMPED_SERIES,
    Device,
    epoch_to_date,
    group_by_key,
    classify_window,
    known,
    to_micros,
    to_points,
    replay_series,
    split_into_runs,
    resolve_settings,
    verdicts,
)


def _get_all_windows(profiled: bool = False) -> list[tuple]:
    return [
        (device, window)
        for device, windows in verdicts(profiled).items()
        for window in windows
    ]


def _summarise_statuses(labels: list[tuple]) -> tuple[Counter, set]:
    """Return the count of each status and the set of devices with an alert."""
    return Counter(status for _, status in labels), {
        device for device, status in labels if status != "Stable"
    }


def window_series():
    for device, (start, readings, *_) in _get_all_windows():
        t0 = readings[0].t
        yield device, start, t0, [row.t - t0 for row in readings], [
            row.value for row in readings
        ]


def rolling_frames():
    for device, readings in TIMESTAMPED_SERIES.items():
        for frame in replay_series(to_points(readings)):
            yield device, frame.position, frame.t0, frame.elapsed, frame.mean, frame.in_band


def replay_devices():
    for device, readings in TIMESTAMPED_SERIES.items():
        for frame in replay_series(to_points(readings)):
            yield device, frame.position, frame.t0, frame.onset, frame.sse, frame.verdict


def window_coverage():
    for device, readings in MEASURED_SERIES.items():
        sizes = Counter(
            row.t // 60 * 60 - offset
            for row in readings
            for offset in range(0, 300, 60)
        )
        for day, counts in group_by_key(
            (epoch_to_date(start), count) for start, count in sizes.items()
        ).items():
            classified = sum(count >= 4 for count in counts)
            yield device, day, classified, len(counts) - classified, classified / len(
                counts
            ), max(counts)


def alert_runs():
    for device, windows in verdicts().items():
        for run in split_into_runs(
            windows,
            lambda a, b: "Stable" not in (a.status, b.status)
            and b.start - a.start <= 300,
        ):
            if run[0].status != "Stable":
                min_mean = min(
                    (window.mean for window in run if not math.isnan(window.mean)),
                    default=None,
                )
                unstable_count = sum(window.status == "Unstable" for window in run)
                yield device, run[0].start, run[-1].start + 300, len(
                    run
                ), unstable_count, run[0].status, min_mean


def threshold_sweep():
    for tolerance, sse_limit in product((0.25, 0.5, 0.75, 1.0), (0.65, 1.3, 2.0, 2.6)):
        settings = resolve_settings({"tolerance": tolerance, "fit_below": sse_limit})
        labels = [
            (device, classify_window(*window[:2], settings).status)
            for device, window in _get_all_windows()
        ]
        counts, alerted_devices = _summarise_statuses(labels)
        yield tolerance, sse_limit, counts["Stable"], counts["Unstable"], counts[
            "Other"
        ], len(alerted_devices)


def lateness_sweep():
    for lateness in (0, 10, 60, 300, 3600, 86400):
        dropped_readings = lost_windows = changed_verdicts = 0
        for _, window in _get_all_windows():
            on_time = [
                row
                for row in window.readings
                if row.received < window.start + 300 + lateness
            ]
            dropped_readings += len(window.readings) - len(on_time)
            lost_windows += len(on_time) < 4
            changed_verdicts += (
                len(on_time) >= 4
                and classify_window(window.start, on_time).status != window.status
            )
        yield lateness, dropped_readings, lost_windows, len(
            _get_all_windows()
        ) - lost_windows, changed_verdicts


def _get_profile_versions() -> dict[str, list[tuple]]:
    """Return each device's profile history as (valid_from, profile) pairs."""
    edits = [row for row in TABLES["profile_edits"] if row[3] in ("set", "drop")]
    edits.sort(key=lambda row: (row[2], row[0]))
    versions = {
        device: [(None, PROFILES.get(device))]
        for device in [*PROFILES, *(row[1] for row in edits)]
    }
    for _, device, edited_at, operation, setpoint, tolerance in {
        row[1:3]: row for row in edits
    }.values():
        updated_profile = (versions[device][-1][1] or {}) | {
            "setpoint": setpoint,
            "tolerance": tolerance,
        }
        versions[device].append(
            (edited_at, updated_profile if operation == "set" else None)
        )
    return versions


def setpoint_history():
    for device, versions in _get_profile_versions().items():
        bands = [
            (
                to_micros(valid_from),
                resolve_settings(profile).setpoint,
                resolve_settings(profile).tolerance,
            )
            for valid_from, profile in versions
        ]
        periods = [
            run[0] for run in split_into_runs(bands, lambda a, b: a[1:] == b[1:])
        ]
        for version, ((start, *band), (end, *_)) in enumerate(
            zip(periods, [*periods[1:], (None,)]), 1
        ):
            yield device, version, start, end, *band


def verdicts_as_of_profile():
    versions = _get_profile_versions()
    for device, window in _get_all_windows():
        profiles_as_of = [
            profile
            for valid_from, profile in versions.get(device, [])
            if valid_from is None or valid_from <= window.start
        ]
        settings = resolve_settings(profiles_as_of[-1] if profiles_as_of else None)
        yield device, window.start, settings.setpoint, settings.tolerance, *classify_window(
            *window[:2], settings
        )[
            3:
        ]


def fleet_status():
    for device in DEVICE_REGISTRY.keys() | verdicts(True).keys():
        latest = [None] * 4
        entry = DEVICE_REGISTRY.get(device, Device())
        if windows := verdicts(True).get(device):
            *_, first_in_run = takewhile(
                lambda window: window.status == windows[-1].status, reversed(windows)
            )
            latest = (
                windows[-1].start,
                windows[-1].status,
                windows[-1].mean,
                first_in_run.start,
            )
        yield device, device in DEVICE_REGISTRY, entry.site, entry.room, *latest


def site_alert_rollup():
    def get_rollup_keys(device: str) -> list[tuple]:
        site, room = map(known, DEVICE_REGISTRY.get(device, Device())[2:])
        return [
            ("room", site, room),
            ("site", site, "(all)"),
            ("fleet", "(all)", "(all)"),
        ]

    keyed_labels = (
        (key, (device, window.status))
        for device, window in _get_all_windows(True)
        for key in get_rollup_keys(device)
    )
    for key, labels in group_by_key(keyed_labels).items():
        counts, alerted_devices = _summarise_statuses(labels)
        alerts = counts["Unstable"], counts["Other"]
        yield *key, len(dict(labels)), len(alerted_devices), len(labels), *alerts, sum(
            alerts
        ) / len(labels)


def worst_devices():
    daily_alerts = []
    for device, entry in INCUBATORS.items():
        for day, labels in group_by_key(
            (epoch_to_date(row.start), row.status)
            for row in verdicts(True).get(device, [])
        ).items():
            if entry.site is not None and (
                alerts := len(labels) - labels.count("Stable")
            ):
                daily_alerts.append(
                    ((entry.site, day), (-alerts, device.encode(), len(labels)))
                )
    for site_day, devices in group_by_key(daily_alerts).items():
        for rank, (alerts, device, window_count) in enumerate(sorted(devices)[:3], 1):
            yield *site_day, rank, device.decode(), -alerts, window_count


def ambient_at_alerts():
    sensors = [
        (entry.room, name)
        for name, entry in DEVICE_REGISTRY.items()
        if entry.kind == "room" and entry.room
    ]
    ambient = group_by_key(
        (room, (row.t, row.reading_id, name, row.value))
        for room, name in sensors
        for row in CLEAN_SERIES[name]
    )
    for device, window in _get_all_windows():
        if device in INCUBATORS and window.status != "Stable":
            recent = (
                row
                for row in ambient.get(INCUBATORS[device].room, [])
                if -600 <= row[0] - window.start < 300
            )
            t, _, name, value = max(recent, default=[None] * 4)
            yield device, window.start, window.status, window.mean, name, t, value


def _find_switch_off_onsets(device: str) -> dict[int, int]:
    """Map each Unstable window's start to the switch-off onset, which is carried forward until a Stable window."""
    onsets, onset = {}, None
    for window in verdicts().get(device, []):
        status = brute_force.status(to_points(window.readings), onset)
        if status == "Stable":
            onset = None
        elif status == "Unstable":
            onset = onsets[window.start] = (
                window.readings[0].t if onset is None else onset
            )
    return onsets


def room_outages():
    room_devices = [
        (entry.room, device)
        for device, entry in INCUBATORS.items()
        if entry.room is not None
    ]
    switched_off = group_by_key(
        ((room, start), device)
        for room, device in room_devices
        for start in _find_switch_off_onsets(device)
    )
    for run in split_into_runs(
        sorted(key for key in switched_off if len(switched_off[key]) > 1),
        lambda a, b: (a[0], a[1] + 60) == b,
    ):
        devices = [switched_off[key] for key in run]
        yield *run[0], run[-1][1] + 300, max(map(len, devices)), len(
            set().union(*devices)
        )


def shared_circuits():
    onsets = {
        device: set(_find_switch_off_onsets(device).values())
        for device, entry in INCUBATORS.items()
        if entry.site
    }
    components = {device: {device} for device in onsets}
    for a, b in combinations(onsets, 2):
        if INCUBATORS[a].site == INCUBATORS[b].site and any(
            abs(x - y) <= 120 for x in onsets[a] for y in onsets[b]
        ):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    for device, component in components.items():
        if len(component) > 1:
            yield device, INCUBATORS[device].site, min(component, key=str.encode), len(
                component
            )


def detection_delay():
    for note_id, device, started, ended, cause in TABLES["incident_notes"]:
        if None not in (device, started):
            start = math.floor(started)
            end = (
                start + 3600
                if ended is None or math.floor(ended) < start
                else math.floor(ended)
            )
            windows = [
                window
                for window in verdicts().get(device, [])
                if start - 300 < window.start <= end
            ]
            alerts = [
                (window.start + 300 - start, window.status)
                for window in windows
                if window.status != "Stable"
            ]
            yield note_id, cause, len(windows), len(alerts), *min(
                alerts, default=(None, None)
            )
