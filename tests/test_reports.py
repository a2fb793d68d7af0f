"""Test reports against hand-calculated cases."""

import json
import math

import pytest

from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, expected_temperature
from tests.tables import MIDNIGHT, make_readings, write_tables
from thermowatch.plans.incidents.logbook import unlogged_switch_offs
from thermowatch.plans.ingest.messages import alert_messages
from thermowatch.plans.profiles.validation import validate_profiles
from thermowatch.plans.thermal.band import mean_kinetic_temperature
from thermowatch.plans.verdicts.clocks import corrected_clock_verdicts
from thermowatch.plans.verdicts.episodes import rescue_deadlines


def make_cooling_points(duration_seconds: int) -> list[tuple]:
    return [
        (MIDNIGHT + t, expected_temperature(t) - 0.2)
        for t in range(0, duration_seconds, 60)
    ]


def test_mean_kinetic_temperature_excludes_spurious_readings_but_includes_sustained_heat(
    spark, tmp_path
):
    def make_points(overrides: dict[int, float]) -> list[tuple]:
        return [
            (MIDNIGHT + 60 * minute, overrides.get(minute, 38.25))
            for minute in range(241)
        ]

    series = (
        ("reset", make_points({9: 85.0})),
        ("spike", make_points({9: 70.0})),
        ("hot", make_points(dict.fromkeys(range(120), 48.25))),
    )
    daily_df = mean_kinetic_temperature(
        spark, write_tables(tmp_path, readings=make_readings(*series))
    )
    hot_kinetic_temp = (
        -10_000 / math.log((math.exp(-10_000 / 311.4) + math.exp(-10_000 / 321.4)) / 2)
        - 273.15
    )
    expected = [("reset", 1, 38.25), ("spike", 1, 38.25), ("hot", 0, hot_kinetic_temp)]
    assert_same_rows(
        daily_df.select("device_id", "readings_left_out", "kinetic_temp").toArrow(),
        expected,
    )


def test_deadlines_ignore_probe_faults_and_use_per_device_constants(spark, tmp_path):
    high_capacity = [
        (MIDNIGHT + t, expected_temperature(t / 2) - 0.4) for t in range(0, 3000, 60)
    ]
    readings = make_readings(
        ("faulty", [*make_cooling_points(500), (MIDNIGHT + 490, -127.0)]),
        ("heavy", high_capacity),
    )
    profile = ("heavy", None, None, None, None, 2 * 1125.6, None, None)
    data_dir = write_tables(tmp_path, readings=readings, device_profiles=[profile])
    faulty, high_capacity = (
        rescue_deadlines(spark, data_dir).orderBy("device_id").collect()
    )
    assert (faulty.too_cold_at, faulty.deadline - faulty.onset) == (None, 940)
    assert high_capacity.deadline - high_capacity.onset == 1881
    assert high_capacity.too_cold_at - high_capacity.onset == pytest.approx(
        1608, abs=90
    )


def test_note_anywhere_in_cooling_period_marks_switch_off_as_logged(spark, tmp_path):
    note_intervals = {
        "begun after detection": (400, 900),
        "ended just before": (-900, -200),
        "around": (-9000, 9000),
        "long before": (-3000, -400),
        "long after": (3000, 4000),
    }
    data_dir = write_tables(
        tmp_path,
        readings=make_readings(
            *((device, make_cooling_points(1800)) for device in note_intervals)
        ),
        incident_notes=[
            (note_id, device, MIDNIGHT + start, MIDNIGHT + end, "switched_off")
            for note_id, (device, (start, end)) in enumerate(note_intervals.items())
        ],
    )
    assert {
        row.device_id for row in unlogged_switch_offs(spark, data_dir).collect()
    } == {"long before", "long after"}


def test_rebuilds_only_alerts_due_during_the_outage(spark, awkward):
    parsed = [
        (published_at, brute_force.parse_payload(raw))
        for _, published_at, _, raw in generate_edge_case_tables()["sensor_messages"]
    ]
    readings = [
        (p.device_id, p.t, p.temperature, published_at)
        for published_at, p in parsed
        if p.outcome == "accepted"
    ]
    since, until = MIDNIGHT - 600, MIDNIGHT + 1200
    expected = [
        (device, start, status)
        for (device, start), points in brute_force.group_by_window(
            readings, grace=0
        ).items()
        if since <= start + 300 <= until
        and (status := brute_force.status(points)) != "Stable"
    ]
    rebuilt_messages = alert_messages(
        spark, awkward, since=since, until=until
    ).collect()
    alerts = [json.loads(key) | json.loads(value) for key, value in rebuilt_messages]
    assert (
        sorted(
            (alert["sensor"], alert["window_start"], alert["stable"])
            for alert in alerts
        )
        == expected
    )


def test_clock_skew_affects_only_the_reported_shift(spark, tmp_path):
    readings = [
        (3 * point_index + device_index, device, t - clock_skew, t, value, None)
        for point_index, (t, value) in enumerate(make_cooling_points(1800))
        for device_index, (device, clock_skew) in enumerate(
            {"right": 0, "slow": 7013, "fast": -95}.items()
        )
    ]
    verdicts = corrected_clock_verdicts(
        spark, write_tables(tmp_path, readings=readings)
    ).collect()
    assert {row.device_id: row.shift_s for row in verdicts} == {
        "right": 0,
        "slow": 7013,
        "fast": -95,
    }
    assert (
        3 * len({(row.window_start, row.n, row.status) for row in verdicts})
        == len(verdicts)
        == 3 * 28
    )
    assert all(
        (row.on_time_readings, row.on_time_status) == (row.n, row.status)
        for row in verdicts
    )


def test_invalid_profiles_are_quarantined_with_rejection_reasons(spark, tmp_path):
    valid_profiles = [
        ("fits", 37.0, *[None] * 6),
        ("off", 30.0, *[None] * 6),
        ("new", -5.0, 1.0, 2.0, *[None] * 4),
    ]
    invalid_profiles = [
        ("fahrenheit", 98.6, *[None] * 6),
        ("sloppy", math.nan, 0.0, 2.5, None, None, -1.0, None),
    ]
    readings = make_readings(
        *((device, [(0, 37.0), (1, 99.0)]) for device in ("fits", "off", "fahrenheit"))
    )
    data_dir = write_tables(
        tmp_path / "in",
        readings=readings,
        device_profiles=valid_profiles + invalid_profiles,
    )
    band_checks = dict(
        validate_profiles(spark, data_dir, output=str(tmp_path))
        .select("device_id", "band_check")
        .collect()
    )
    assert list(map(band_checks.get, ["fits", "off", "fahrenheit", "new"])) == [
        "fits",
        "off",
        "fahrenheit",
        "no_history",
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "accepted_profiles")).toArrow(),
        valid_profiles,
    )
    rejection_reasons = dict(
        spark.read.parquet(str(tmp_path / "rejected_profiles"))
        .select("device_id", "reasons")
        .collect()
    )
    assert rejection_reasons == {
        "fahrenheit": ["fahrenheit"],
        "sloppy": ["heat_loss", "setpoint", "tolerance", "limits_crossed"],
    }
