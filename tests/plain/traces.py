"""Reference implementations of the jobs that process stored CSV traces."""

import re
from collections import Counter
from contextlib import suppress
from datetime import datetime
from itertools import pairwise

from tests.plain.fleet import (
    PROFILES,
    TABLES,
    cooling_curve,
    replay_series,
    resolve_settings,
)

_LINE_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ),(?:([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)|(?i:nan)|)"
)
_LABELS = dict(TABLES["trace_labels"])


def _parse_trace(text: str | None) -> tuple[bool, list[tuple], int]:
    """Return whether the header is valid, the parsed (t, temperature, line number) rows, and the malformed line count."""
    header, *lines = re.split("\r?\n", (text or "").removeprefix("\ufeff"))
    if header != "timestamp,sensor1value":
        return False, [], 0
    rows = []
    for line_number, line in enumerate(lines, 2):
        if fields := _LINE_PATTERN.fullmatch(line):
            with suppress(ValueError):
                t = int(datetime.fromisoformat(fields[1]).timestamp())
                rows.append((t, fields[2] and float(fields[2]), line_number))
    return True, rows, sum(map(bool, lines)) - len(rows)


_TRACES = [
    (trace_id, _parse_trace(text)[1], resolve_settings(PROFILES.get(device)))
    for trace_id, device, text in TABLES["trace_files"]
]
_FRAMES = {
    trace_id: replay_series([row[:2] for row in rows]) for trace_id, rows, _ in _TRACES
}


def trace_file_audit():
    for trace_id, _, text in TABLES["trace_files"]:
        header_ok, rows, malformed_count = _parse_trace(text)
        times, missing_count = [row[0] for row in rows], sum(
            row[1] is None for row in rows
        )
        out_of_order_count = sum(b < a for a, b in pairwise(times))
        bounds = (min(times, default=None), max(times, default=None))
        counts = (
            len(rows),
            malformed_count,
            missing_count,
            out_of_order_count,
            len(rows) - len(set(times)),
        )
        yield trace_id, header_ok, *counts, *bounds, len(
            rows
        ) >= 5 and not out_of_order_count


def cooling_residuals():
    for trace_id, rows, _ in _TRACES:
        onset_frame = next(
            (frame for frame in _FRAMES[trace_id] if frame.onset is not None), None
        )
        cumulative_sse = 0.0
        for t, value, line_number in (
            rows[onset_frame.position - 4 :] if onset_frame else ()
        ):
            expected = cooling_curve(t - onset_frame.onset)
            residual = None if value is None else value - expected
            cumulative_sse += residual * residual if residual else 0.0
            yield trace_id, line_number, t - onset_frame.onset, expected, residual, cumulative_sse


def replay_profiled_traces():
    for trace_id, rows, settings in _TRACES:
        frames = replay_series([row[:2] for row in rows], settings)
        counts = map(
            [frame.verdict for frame in frames].count,
            ("normal", "turned_off", "inconclusive", "undecided"),
        )
        first_detection = next(
            (
                (frame.onset, frame.position)
                for frame in frames
                if frame.onset is not None
            ),
            (None, None),
        )
        yield trace_id, settings.setpoint, *counts, *first_detection


def replay_confusion():
    def classify_trace(trace_id: int) -> str:
        alarms = {frame.verdict for frame in _FRAMES[trace_id]} & {
            "turned_off",
            "inconclusive",
        }
        return max(alarms, default="quiet" if _FRAMES[trace_id] else "no_frames")

    scenarios = {trace_id: _LABELS.get(trace_id) or "(none)" for trace_id in _FRAMES}
    confusion_counts = Counter(
        (scenarios[trace_id], classify_trace(trace_id)) for trace_id in _FRAMES
    )
    for (scenario, outcome), count in confusion_counts.items():
        yield scenario, outcome, count, count / list(scenarios.values()).count(scenario)


def tune_fit_threshold():
    labelled = {trace_id for trace_id in _FRAMES if _LABELS.get(trace_id) is not None}
    rows = []
    positives = {
        trace_id for trace_id in labelled if _LABELS[trace_id] == "switched_off"
    }
    for threshold_tenths in range(1, 51):
        flagged = {
            trace_id
            for trace_id in labelled
            for frame in _FRAMES[trace_id]
            if not frame.in_band and frame.own_sse < threshold_tenths / 10
        }
        true_positives, false_positives, false_negatives = map(
            len, (flagged & positives, flagged - positives, positives - flagged)
        )
        rows.append(
            (
                threshold_tenths,
                true_positives,
                false_positives,
                false_negatives,
                2
                * true_positives
                / max(2 * true_positives + false_positives + false_negatives, 1),
            )
        )
    return ((*row, row == max(rows, key=lambda row: row[-1])) for row in rows)


def best_onset():
    for trace_id, rows, device_settings in _TRACES:
        points = [
            (t, value)
            for t, value, _ in rows
            if value is not None and -55 <= value <= 125
        ]
        settings = resolve_settings({"setpoint": device_settings.setpoint})
        sse_by_onset = {
            candidate: sum(
                (value - cooling_curve(max(t - candidate, 0), settings)) ** 2
                for t, value in points
            )
            for candidate, _ in points
        }
        if len(points) >= 5:
            onset = min(
                candidate
                for candidate, sse in sse_by_onset.items()
                if sse <= min(sse_by_onset.values()) + 1e-6
            )
            yield trace_id, len(points), onset, sse_by_onset[onset], sum(
                (value - device_settings.setpoint) ** 2 for _, value in points
            )
