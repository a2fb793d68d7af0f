"""Synthetic edge-case test data for a small device fleet.

Incidents span midnight and the Unix epoch, which are time block boundaries in the jobs. Values
and payloads are deliberately corrupted to cover a wide range of invalid input.
"""

import math
import random

from tests.compare import expected_temperature
from tests.tables import DAY, MIDNIGHT, csv_text, format_iso_time, payload

DEVICE_NAMES = [
    "a",
    "A",
    "a ",
    "",
    "\u00e9",
    "e\u0301",
    'x/"y",\\z',
    "\U0001f321",
    "\uffee",
    "long" * 70,
    "(unknown)",
    "not connected",
]
SHARED_DEVICE_NAME = "shared"
EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -127.0,
    85.0,
    -55.0,
    125.0,
    125.0625,
    -0.0,
]

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"\xff connected",
    b"Connected",
    b"[]",
    b"null",
    b"{}",
    b'{"sensor1Value": "1"}',
    b'{"sensor1Value": 1, "timestamp": "2024-03-01T00:00:00Z"}',
    b"{'sensor1Value': 1}",
    b'{"sensor1Value": 1, "deviceId": "a", "timestamp": "9999-12-31T23:59:59-23:00"}',
    b'{"sensor1Value": 1, "deviceId": "a", "timestamp": "0001-01-01T00:00:00+23:00"}',
    b'{"sensor1Value": 1, "deviceId": "a", "timestamp": "1582-10-10T00:00:00Z"}',
    payload("a", MIDNIGHT, 38.0) + b"x",
    payload("a", MIDNIGHT, 38.0)[:-1] + b",}",
]


def _scenario_temperature(scenario: str, since_onset: float) -> float:
    baseline = 38.2 + 0.35 * math.sin(since_onset / 110)
    if since_onset < 0 or scenario == "steady":
        return baseline
    if scenario == "off" or (scenario == "off_and_on" and since_onset % 1800 < 1000):
        return expected_temperature(
            since_onset if scenario == "off" else since_onset % 1800
        )
    if scenario == "door":
        return 29 + 9 * math.exp(-since_onset / 400)
    return 38.25 if scenario == "frozen" else baseline


def _generate_segment(
    rng: random.Random, scenario: str, onset: int, step: int, odd_share: float
) -> list[tuple]:
    points, t = [], onset - 1500 + rng.randrange(60)
    while t < onset + 3000:
        value = round(_scenario_temperature(scenario, t - onset) * 16) / 16
        points.append(
            (
                t + rng.choice([0, 0, 0, 0.75]),
                rng.choice(EDGE_CASE_VALUES) if rng.random() < odd_share else value,
            )
        )
        t += (
            step
            if rng.random() > odd_share
            else rng.choice([0, 1, 120, 300, 301, 600, 601])
        )
    return points


def _generate_points(rng: random.Random) -> list[tuple]:
    scenarios = ["off", "off", "off_and_on", "door", "frozen", "steady"]
    points = []
    for index, name in enumerate(DEVICE_NAMES):
        for day_index, midnight in enumerate((MIDNIGHT, MIDNIGHT - 2 * DAY, 0)):
            if day_index < 2 or index % 3 == 0:
                scenario = scenarios[(index + 5 * day_index) % len(scenarios)]
                onset = midnight - 900 + 70 * index
                segment = _generate_segment(
                    rng,
                    scenario,
                    onset,
                    rng.choice([32, 60, 69]),
                    odd_share=0.06 * (index % 4 > 1),
                )
                points += [(name, *point) for point in segment]
    points += [
        ("creeping", MIDNIGHT + t, 38 + t // 900 / 16) for t in range(-7200, 3600, 120)
    ]
    points += [("a", MIDNIGHT - DAY + 60 * minute, 25.0) for minute in range(-6, 6)]
    points += [
        (
            SHARED_DEVICE_NAME,
            MIDNIGHT + rng.uniform(-700, 700) // 0.25 / 4,
            rng.randrange(595, 625) / 16,
        )
        for _ in range(1500)
    ]
    for sensor in ("air1", "air2"):
        points += [
            (sensor, MIDNIGHT + t, 22 + rng.randrange(8) / 8)
            for t in range(-1500, 3000, 60)
            if not -30 < t < 1200
        ]
    points += [
        ("lonely", MIDNIGHT, 38.0),
        (None, MIDNIGHT, 38.0),
        *[("twins", MIDNIGHT - 1, 38.75)] * 4,
    ]
    return points


def _generate_arrival_time(rng: random.Random, event_time: float) -> float:
    true_time = event_time if event_time > DAY else event_time + MIDNIGHT
    return true_time + (
        rng.choice([0, 1])
        if rng.random() > 0.1
        else rng.choice([-7200, 10, 60, 200, 300, 3700, DAY])
    )


def _readings(rng: random.Random, points: list[tuple]) -> list[tuple]:
    rows = [
        (
            index,
            name,
            t,
            _generate_arrival_time(rng, t),
            value,
            rng.choice([None, math.nan, None if value is None else value * 1.8 + 32]),
        )
        for index, (name, t, value) in enumerate(
            rng.sample(points, len(points)), start=-50
        )
    ]
    rows.append((10**6, "a", None, MIDNIGHT, 38.0, None))
    return (
        rows
        + rng.sample(rows, 40)
        + [(10**6 + 1, SHARED_DEVICE_NAME, MIDNIGHT + 900, MIDNIGHT + 901, 38.0, None)]
        * 600
    )


def _generate_messages(rng: random.Random, points: list[tuple]) -> list[tuple]:
    recent_points = [
        point
        for point in points
        if abs(point[1] - MIDNIGHT) < 3000 or abs(point[1]) < 100
    ]
    messages = [
        (_generate_arrival_time(rng, t), name, payload(name, t, value))
        for name, t, value in recent_points
    ]
    notices = [b"connected", b"disconnected", b'{"link": "reconnected"}'] * 40
    messages += [
        (
            MIDNIGHT + rng.randrange(-20, 20) * 60,
            rng.choice([SHARED_DEVICE_NAME, "a", "", None]),
            body,
        )
        for body in notices + EDGE_CASE_PAYLOADS
    ]
    latest_time = max(published_at for published_at, _, _ in messages)
    messages += [
        (latest_time - 300, "just in time", None),
        (latest_time - 300.000001, "just too long", None),
    ]
    rows = [
        (index, *message)
        for index, message in enumerate(rng.sample(messages, len(messages)))
    ]
    return rows + rng.sample(rows, 40)


def _generate_trace_texts(rng: random.Random) -> list[str | None]:
    new_year = 1_704_067_200
    traces = [
        _generate_segment(rng, scenario, new_year - 200, step, odd_share)
        for scenario in ("off", "door", "steady", "off_and_on")
        for step, odd_share in ((69, 0), (32, 0.1))
    ]
    cooling = traces[0]
    malformed_lines = [
        "",
        "x",
        f"{format_iso_time(0)},1,2",
        f"{format_iso_time(0)}, 1",
        f'{format_iso_time(0)},"1"',
        "2023-02-29T00:00:00Z,1",
        "timestamp,sensor1value",
    ]
    return [
        *map(csv_text, traces),
        "\ufeff" + csv_text(cooling, "\r\n").rstrip(),
        csv_text(cooling[::-1]),
        csv_text([*cooling[:40], (5, 30.0), *cooling[40:]]),
        csv_text(
            [
                (t + 13 * DAY * (index // 9), value)
                for index, (t, value) in enumerate(cooling)
            ]
        ),
        csv_text(cooling[:30])
        + "\n".join(malformed_lines)
        + f"\n{format_iso_time(new_year)},+3.8e1\n{format_iso_time(new_year)},.5\n{format_iso_time(new_year)},38\r",
        csv_text([(t, None) for t, _ in cooling[:8]]),
        *[csv_text([(t, 38.0) for t, _ in cooling])] * 5,
        csv_text(cooling[:4]),
        csv_text([]).rstrip(),
        csv_text(cooling).replace("value", "Value"),
        "\n" + csv_text(cooling),
        "",
        None,
    ]


def _generate_profiles(rng: random.Random) -> list[tuple]:
    invalid_values = [None, math.nan, math.inf, 0.0, -1.0]
    choices = [
        [37.6, 38.2, 100.8],
        [0.25, 3.0],
        [0.8, 5.0],
        [2.0, 4.0],
        [610.0, 20.0],
        [0.3, 1e-6],
        [3.05, 6.1],
    ]
    return [
        (
            name,
            *(
                rng.choice(invalid_values if rng.random() < 0.4 else values)
                for values in choices
            ),
        )
        for name in [*DEVICE_NAMES[2:], SHARED_DEVICE_NAME, "nobody"]
    ]


def _generate_profile_edits(rng: random.Random) -> list[tuple]:
    rows = [
        (
            index,
            rng.choice([*DEVICE_NAMES[:8], "newcomer", *[SHARED_DEVICE_NAME] * 6]),
            MIDNIGHT
            - DAY * rng.choice([0, 0, 1, 2, 9])
            + 60 * rng.randrange(-8, 8)
            + rng.choice([0, 0, 1e-6, 30]),
            rng.choice(["set"] * 8 + ["drop", "SET"]),
            rng.choice([38.2, 38.2, 37.0, None, math.nan]),
            rng.choice([0.5, 0.5, 1.0, None, 0.0]),
        )
        for index in range(90)
    ]
    return rows + rows[:5]


def _generate_incident_notes(rng: random.Random) -> list[tuple]:
    intervals = [
        (name, MIDNIGHT - 900 + 70 * index, rng.choice([900, 1000, 2400]))
        for index, name in enumerate(DEVICE_NAMES)
    ]
    intervals += [
        ("a", -500, MIDNIGHT),
        ("A", MIDNIGHT - 3 * DAY, 9 * DAY),
        ("a", MIDNIGHT, -60),
        (SHARED_DEVICE_NAME, MIDNIGHT - 300.5, 299),
    ]
    notes = [
        (
            name,
            start,
            start + duration,
            rng.choice(["switched_off"] * 2 + ["door_open"]),
        )
        for name, start, duration in intervals
    ]
    notes += [
        *notes[:3],
        (None, MIDNIGHT, MIDNIGHT, "x"),
        ("a", None, MIDNIGHT, "x"),
        ("a", MIDNIGHT, None, None),
    ]
    return [
        (index, *note)
        for index, note in enumerate(
            [*notes, ("nobody", MIDNIGHT, MIDNIGHT, "switched_off")], start=-3
        )
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    points = _generate_points(rng)
    texts = _generate_trace_texts(rng)
    devices = [
        (
            name,
            "incubator",
            rng.choice(["m1", "m2", None]),
            "north" if index < 9 else None,
            None if index == 4 else f"r{index // 8}",
        )
        for index, name in enumerate(DEVICE_NAMES[:-1])
    ]
    devices += [(name, "room", "m3", "south", "r0") for name in ("air1", "air2")]
    devices += [
        ("twins", "Incubator", None, "(all)", "(unknown)"),
        ("nobody", None, None, None, None),
    ]
    return {
        "readings": _readings(rng, points),
        "sensor_messages": _generate_messages(rng, points),
        "trace_files": [
            (index, rng.choice([*DEVICE_NAMES, None]), text)
            for index, text in enumerate(texts, start=-2)
        ],
        "trace_labels": [
            (index, rng.choice(["switched_off", "steady", "(none)", None]))
            for index in range(len(texts))
        ],
        "devices": devices,
        "device_profiles": _generate_profiles(rng),
        "profile_edits": _generate_profile_edits(rng),
        "incident_notes": _generate_incident_notes(rng),
    }
