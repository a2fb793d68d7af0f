"""Tests for the window rules, against hand-computed cases and a pure-Python reference implementation."""

import math
from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, expected_temperature
from tests.tables import DAY, MIDNIGHT, make_readings, write_tables
from thermowatch.plans.verdicts.episodes import episode_verdicts, switch_off_episodes
from thermowatch.plans.verdicts.windows import profiled_verdicts, window_verdicts
from thermowatch.settings import DEFAULTS, Settings


@pytest.fixture(scope="module")
def by_hand(spark, tmp_path_factory):
    readings = make_readings(
        ("three readings", [(0, 38.2)] * 3),
        ("on the edge of the band", [(0, 37.75)] * 3 + [(0, 37.625)] * 2),
        ("on the edge of a window", [(300, 38.25)] * 4),
        ("too warm at one instant", [(0, 38.75)] * 4),
        ("probe fault", [(0, -127.0)] * 4),
        ("one NaN", [(0, 38.25)] * 4 + [(0, math.nan)]),
        ("one infinity", [(0, 38.25)] * 4 + [(9, math.inf)]),
        (
            "switched off",
            [(10, 37.9375), (79, 37.75), (148, 37.625), (217, 37.375), (286, 37.25)],
        ),
    )
    rows = window_verdicts(
        spark, write_tables(tmp_path_factory.mktemp("tables"), readings=readings)
    ).collect()
    return {(row.device_id, row.window_start): row for row in rows}


@pytest.mark.parametrize(
    ("device", "sse", "status"),
    [
        ("on the edge of the band", 1.269, "Unstable"),
        ("too warm at one instant", 1.21, "Unstable"),
        ("probe fault", 109_164.16, "Other"),
        ("one NaN", math.nan, "Other"),
        ("one infinity", math.inf, "Other"),
        ("switched off", 0.135, "Unstable"),
    ],
)
def test_window_sse_and_status(by_hand, device, sse, status):
    assert by_hand[device, 0].sse == pytest.approx(sse, abs=1e-3, nan_ok=True)
    assert by_hand[device, 0].status == status


def test_window_requires_four_readings(by_hand):
    assert "three readings" not in {device for device, _ in by_hand}


def test_window_start_is_inclusive_and_end_is_exclusive(by_hand):
    assert sorted(
        start for device, start in by_hand if device == "on the edge of a window"
    ) == [60, 120, 180, 240, 300]


@pytest.mark.parametrize(
    "settings",
    [
        replace(
            DEFAULTS,
            window_seconds=250,
            slide_seconds=70,
            min_readings=2,
            setpoint=37.0,
        ),
        replace(DEFAULTS, window_seconds=100, slide_seconds=400, min_readings=1),
        replace(DEFAULTS, window_seconds=5 * DAY, slide_seconds=DAY),
    ],
)
def test_custom_window_and_slide_durations_match_reference(spark, awkward, settings):
    rows = [
        (device, math.floor(t), value, 0)
        for _, device, t, _, value, _ in generate_edge_case_tables()["readings"]
        if None not in (device, t, value)
    ]
    expected = [
        (
            *key,
            len(points),
            brute_force.sse(points, settings=settings),
            brute_force.status(points, settings=settings),
        )
        for key, points in brute_force.group_by_window(rows, settings=settings).items()
    ]
    actual = window_verdicts(spark, awkward, settings).select(
        "device_id", "window_start", "n", "sse", "status"
    )
    assert_same_rows(actual.toArrow(), expected)


@pytest.mark.parametrize(
    ("heat_capacity", "heat_loss"),
    [(0.239, 1125.6), (0.1, 0.239), (0.25, 0.239), (1e9, 1e-9)],
)
def test_sse_is_accurate_for_extreme_thermal_constants(
    spark, tmp_path, heat_capacity, heat_loss
):
    points = [(t, 38 - t / 64) for t in (0, 1, 2, 70, 70, 71, 140, 299)]
    profile = ("d", None, None, None, None, heat_capacity, heat_loss, None)
    data_dir = write_tables(
        tmp_path, readings=make_readings(("d", points)), device_profiles=[profile]
    )
    settings = SimpleNamespace(
        **{**vars(DEFAULTS), "heat_capacity": heat_capacity, "heat_loss": heat_loss}
    )
    windows = brute_force.group_by_window(("d", t, value, 0) for t, value in points)
    expected = [
        (start, brute_force.sse(readings, settings=settings))
        for (_, start), readings in windows.items()
    ]
    assert_same_rows(
        profiled_verdicts(spark, data_dir).select("window_start", "sse").toArrow(),
        expected,
    )


def test_sse_equal_to_threshold_is_not_a_fit(spark, tmp_path):
    series = [(f"d{count}", [(7 * count, 37.5)] * count) for count in range(4, 40)]
    profiles = [
        (device, 37.0, None, len(points) / 4, None, None, None, None)
        for device, points in series
    ]
    verdicts = profiled_verdicts(
        spark,
        write_tables(
            tmp_path, readings=make_readings(*series), device_profiles=profiles
        ),
    )
    assert {(row.sse / row.n, row.status) for row in verdicts.collect()} == {
        (0.25, "Other")
    }


def test_sse_retains_precision_with_many_duplicates(spark, tmp_path):
    points = [(0, 38.0), (100, 38.5), *[(59, 38.3125)] * 400_000]
    verdicts = window_verdicts(
        spark, write_tables(tmp_path, readings=make_readings(("d", points)))
    )
    assert verdicts.filter("window_start = 0").first().sse == pytest.approx(
        brute_force.sse(points), rel=1e-9
    )


def test_onset_persists_across_day_boundaries_and_gaps_until_recovery(spark, tmp_path):
    onset = MIDNIGHT - 600
    elapsed = [
        *range(0, 1800, 75),
        *range(DAY, DAY + 600, 60),
        *range(5 * DAY, 5 * DAY + 600, 60),
    ]
    recovery = onset + 9 * DAY
    points = [(onset + t, expected_temperature(t) - 0.2) for t in elapsed] + [
        (recovery + t, 38.2) for t in range(4)
    ]
    data_dir = write_tables(tmp_path, readings=make_readings(("d", points)))

    verdicts = episode_verdicts(spark, data_dir).orderBy("window_start").collect()
    assert {(row.status, row.onset) for row in verdicts[:-5]} == {("Unstable", onset)}
    assert {(row.status, row.onset) for row in verdicts[-5:]} == {("Stable", None)}
    assert "Other" in {row.status for row in window_verdicts(spark, data_dir).collect()}
    (episode,) = switch_off_episodes(spark, data_dir).collect()
    assert (episode.onset, episode.detected_at, episode.recovered_at) == (
        onset,
        onset + 240,
        recovery + 60,
    )


@pytest.mark.parametrize(
    "change",
    [
        {"tolerance": 0},
        {"setpoint": math.nan},
        {"frame_rows": -1},
        {"heat_capacity": 0.01},
    ],
)
def test_invalid_fleet_settings_are_rejected(change):
    with pytest.raises(ValueError):
        Settings(**change)
