"""Search and estimation jobs match brute-force results within their error bounds."""

import math
from collections import defaultdict
from itertools import pairwise
from statistics import fmean, median_low

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.tables import DAY, make_readings, write_tables
from thermowatch.definitions import build_query
from thermowatch.operators.polylines import simplify_polylines
from thermowatch.plans.history import thinning
from thermowatch.plans.history.series import smoothed_temperature
from thermowatch.plans.history.thinning import thin_history
from thermowatch.plans.profiles.calibration import calibrate_setpoints
from thermowatch.plans.profiles.cooling_fit import fit_cooling_constants
from thermowatch.plans.sketches import estimates


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_smoothing_matches_recurrence(spark, data_dir):
    expected = []
    for device, points in brute_force.load_clean_series(data_dir).items():
        previous_t, smoothed = points[0]
        for t, value in points:
            previous_t, smoothed = t, value + (smoothed - value) * math.exp(
                (previous_t - t) / 300
            )
            expected.append((device, t, value, smoothed))
    assert_same_rows(smoothed_temperature(spark, data_dir).toArrow(), expected)


def _query_calibration_rows(data_dir: str) -> list[tuple]:
    rows = []
    for device, points in brute_force.load_clean_series(data_dir).items():
        estimate = median_low(value for _, value in points)
        for _ in range(100):
            inliers = [
                value for _, value in points if estimate - 0.5 < value < estimate + 0.5
            ]
            converged, estimate = abs(fmean(inliers) - estimate) < 1e-9, fmean(inliers)
            if converged:
                break
        rows.append((device, len(points), estimate, len(inliers), converged))
    return [row for row in rows if row[1] >= 30]


def test_calibration(spark, data_dir):
    assert_same_rows(
        calibrate_setpoints(spark, data_dir).toArrow(),
        _query_calibration_rows(data_dir),
    )


def test_calibration_handles_histograms_over_list_size_limit(spark, awkward):
    assert_same_rows(
        calibrate_setpoints(spark, awkward, listed_temperatures=25).toArrow(),
        _query_calibration_rows(awkward),
    )


def _min_points_brute_force(points: list[tuple]) -> int:
    """Return the minimum point count to reconstruct a series, extending each segment until far beyond tolerance."""
    times, values = np.array(points).T
    cost = [1] + [math.inf] * (len(points) - 1)
    for start in range(len(points) - 1):
        cost[start + 1] = min(cost[start + 1], cost[start] + 1)
        for end in range(start + 1, len(points)):
            interpolated = np.interp(
                times[start:end], times[[start, end]], values[[start, end]]
            )
            error = np.abs(interpolated - values[start:end]).max()
            if times[end] - times[end - 1] > 300 or error > 0.51:
                break
            if error <= 0.25 + 1e-9:
                cost[end] = min(cost[end], cost[start] + 1)
    return cost[-1]


def test_thinned_history_reconstructs_readings_within_tolerance(spark, data_dir):
    thinned = defaultdict(list)
    for device, t, value in thin_history(spark, data_dir).orderBy("t").collect():
        thinned[device].append((t, value))
    for device, points in brute_force.load_clean_series(data_dir).items():
        gap_endpoints = {
            point
            for pair in pairwise(points)
            if pair[1][0] - pair[0][0] > 300
            for point in pair
        }
        assert (
            {points[0], points[-1], *gap_endpoints}
            <= set(thinned[device])
            <= set(points)
        )
        times, values = np.array(points).T
        assert (
            np.abs(np.interp(times, *np.array(thinned[device]).T) - values).max()
            <= 0.25 + 1e-9
        )


def test_thinning_is_near_optimal(spark, awkward):
    assert thin_history(spark, awkward).count() <= 1.05 * sum(
        map(_min_points_brute_force, brute_force.load_clean_series(awkward).values())
    )


def test_thinning_is_optimal_for_noisy_segment():
    rng = np.random.default_rng(2)
    times = rng.integers(1, 100, 400).cumsum()
    values = 22 + rng.integers(-2, 3, 400) / 8
    assert simplify_polylines(
        np.zeros(400), times, values, 0.25
    ).sum() == _min_points_brute_force(list(zip(times, values)))


def test_thinning_reduces_long_flat_series_to_endpoints():
    values = 38 + np.random.default_rng(2).integers(-1, 2, 100_000) / 16
    assert (
        simplify_polylines(
            np.zeros(len(values)), np.arange(len(values)), values, 0.25
        ).sum()
        == 2
    )


def _min_points_by_slopes(times: np.ndarray, values: np.ndarray) -> int:
    """Compute `_min_points_brute_force` for a gap-free series using the feasible slope range from each start point."""
    cost = np.arange(1, len(times) + 1)
    for start in range(len(times) - 1):
        span = times[start + 1 :] - times[start]
        rise = values[start + 1 :] - values[start]
        above_min_slope = (
            np.maximum.accumulate((rise - 0.25 - 1e-9) / span) <= rise / span
        )
        below_max_slope = rise / span <= np.minimum.accumulate(
            (rise + 0.25 + 1e-9) / span
        )
        reachable = start + 1 + np.flatnonzero(above_min_slope & below_max_slope)
        cost[reachable] = np.minimum(cost[reachable], cost[start] + 1)
    return cost[-1]


def _generate_noisy_temperatures(
    seed: int, count: int, amplitude: float = 0.22, trend: np.ndarray | float = 0.0
) -> np.ndarray:
    return (
        38
        + np.round(
            (trend + np.random.default_rng(seed).uniform(-1, 1, count) * amplitude) * 16
        )
        / 16
    )


@pytest.mark.parametrize(("seed", "fewest"), [(8, 5), (2, 4)])
def test_thinning_is_optimal_for_day_of_stationary_noise(seed, fewest):
    assert (
        simplify_polylines(
            np.zeros(8640),
            10 * np.arange(8640),
            _generate_noisy_temperatures(seed, 8640),
            0.25,
        ).sum()
        == fewest
    )


@given(
    st.integers(0, 10**6),
    st.integers(2, 1500),
    st.floats(0, 0.3),
    st.floats(0, 1),
    st.floats(0, 20),
)
@settings(deadline=None, max_examples=40)
def test_thinning_is_optimal_for_noisy_sine_waves(
    seed, count, noise_amplitude, wave_amplitude, phase_span
):
    times = np.random.default_rng(seed).integers(1, 300, count).cumsum()
    values = _generate_noisy_temperatures(
        seed,
        count,
        noise_amplitude,
        wave_amplitude * np.sin(phase_span * times / times[-1]),
    )
    keep_mask = simplify_polylines(np.zeros(count), times, values, 0.25)
    assert (
        np.abs(np.interp(times, times[keep_mask], values[keep_mask]) - values).max()
        <= 0.25 + 1e-9
    )
    assert keep_mask.sum() == _min_points_by_slopes(times, values)


@pytest.mark.parametrize(
    ("block_readings", "factor"), [(thinning.BLOCK_READINGS, 1), (2000, 2)]
)
def test_thinning_long_noisy_series_is_within_twice_optimal(
    spark, tmp_path, monkeypatch, block_readings, factor
):
    monkeypatch.setattr(thinning, "BLOCK_READINGS", block_readings)
    times = 300 * np.arange(4500)
    series = [
        _generate_noisy_temperatures(
            seed, 4500, 0.16 + seed / 100, seed % 3 * times / times[-1]
        )
        for seed in range(8)
    ]
    readings = make_readings(
        *(
            (str(key), list(zip(times.tolist(), values)))
            for key, values in enumerate(series)
        )
    )
    thinned_count = thin_history(
        spark, write_tables(tmp_path, readings=readings)
    ).count()
    assert thinned_count <= factor * sum(
        _min_points_by_slopes(times, values) for values in series
    )


def test_thinning_merges_segments_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(thinning, "BLOCK_READINGS", 5)
    noise = np.random.default_rng(3).integers(-2, 3, 30 * DAY) / 16
    series = {
        "one kink": [
            (DAY + t, 38 - max(t - 50_000, 0) / 4000) for t in range(0, DAY, 10)
        ],
        "flat": [(t, 38.0) for t in range(-DAY, 20 * DAY, 300)],
        "noisy": [(t, 38 + noise[t]) for t in range(0, 30 * DAY, 120)],
        "outage at a border": [
            (t, 38.0) for t in (*range(-900, -100, 100), *range(200, 900, 100))
        ],
        "bends at a border": [
            (7 * DAY + t, 30 + abs(t) / 500) for t in range(-3000, 3001, 60)
        ],
        "alone before a border": [(-1, 38.0)],
    }
    thinned = (
        thin_history(
            spark, write_tables(tmp_path, readings=make_readings(*series.items()))
        )
        .orderBy("t")
        .toPandas()
    )
    for name, expected_count in zip(series, (4, 2, 2, 4, 3, 1)):
        device_rows, (times, values) = (
            thinned[thinned.device_id == name],
            np.array(series[name]).T,
        )
        assert len(device_rows) == expected_count or (
            name == "one kink" and len(device_rows) == 3
        )
        assert (
            np.abs(
                np.interp(times, device_rows.t, device_rows.temperature) - values
            ).max()
            <= 0.25 + 1e-9
        )


def _cooling_error(points: np.ndarray, heat_loss, heat_capacity) -> np.ndarray:
    elapsed, deviation = points.T
    return (
        (deviation - 3.96 / heat_loss * np.expm1(-elapsed * heat_loss / heat_capacity))
        ** 2
    ).sum(axis=-1)


def test_cooling_fit_is_no_worse_than_dense_grid_search(spark, data_dir):
    sql = f"""
        SELECT device_id, list([t - floor(epoch(started_at)), temperature - setpoint])
        FROM ({build_query("banded_readings")}) JOIN incident_notes USING (device_id)
        WHERE cause = 'switched_off' AND t BETWEEN floor(epoch(started_at)) AND floor(epoch(ended_at))
        GROUP BY device_id HAVING count(*) >= 20"""
    points = {device: np.array(rows) for device, rows in query_rows(sql, data_dir)}
    fits = fit_cooling_constants(spark, data_dir).collect()
    assert fits and sorted((fit.device_id, fit.n) for fit in fits) == sorted(
        (name, len(device_points)) for name, device_points in points.items()
    )
    capacities = np.geomspace(100, 20000, 150)[:, None]
    for fit in fits:
        device_points = points[fit.device_id]
        assert 0.05 <= fit.heat_loss <= 5 and 100 <= fit.heat_capacity <= 20000
        assert fit.sse == pytest.approx(
            _cooling_error(device_points, fit.heat_loss, fit.heat_capacity)
        )
        assert fit.default_sse == pytest.approx(
            _cooling_error(device_points, 0.239, 1125.6)
        )
        assert fit.sse <= 1.0001 * min(
            _cooling_error(device_points, loss, capacities).min()
            for loss in np.geomspace(0.05, 5, 150)
        )


@pytest.mark.parametrize(("loss", "capacity"), [(0.31, 870.0), (0.05, 100.0)])
def test_cooling_fit_recovers_constants_from_noise_free_curve(
    spark, tmp_path, loss, capacity
):
    points = [
        (t, 38.2 + 3.96 / loss * math.expm1(-t * loss / capacity))
        for t in range(0, 7200, 30)
    ]
    tables = write_tables(
        tmp_path,
        readings=make_readings(("d", points)),
        incident_notes=[(1, "d", 0, 7200, "switched_off")],
    )
    (fit,) = fit_cooling_constants(spark, tables).collect()
    assert (fit.heat_loss, fit.heat_capacity) == pytest.approx(
        (loss, capacity), rel=1e-4
    )
    assert fit.sse < 1e-6


def test_temperature_quantiles(spark, data_dir):
    sql = """
        SELECT coalesce(model, '(unknown)'), (event_time AT TIME ZONE 'UTC')::DATE,
               list(temperature ORDER BY temperature)
        FROM readings LEFT JOIN devices USING (device_id)
        WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(temperature)
            AND temperature BETWEEN -55 AND 125
        GROUP BY ALL"""
    groups = {(model, day): values for model, day, values in query_rows(sql, data_dir)}
    rows = estimates.approx_temperature_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in rows:
        for quantile, estimate in zip((0.01, 0.5, 0.99), row[3:]):
            ranks = np.flatnonzero(np.array(groups[row[:2]]) == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.002 * row.n + 1


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_active_devices(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT grain, floor(epoch(received_at) / seconds) * seconds, count(*), count(DISTINCT device_id),
               count(DISTINCT device_id) FILTER (temperature = -127)
        FROM readings, (VALUES ('hour', 3600), ('day', 86400)) AS grains(grain, seconds)
        WHERE device_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    rows = sorted(estimates.approx_active_devices(spark, data_dir).collect())
    for row, exact in zip(rows, query_rows(sql, data_dir), strict=True):
        assert row[:3] == exact[:3]
        assert row[3:] == pytest.approx(exact[3:], rel=0.03)


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_chatty_senders(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT sender, count(*) AS messages, (SELECT count(sender) FROM sensor_messages) AS total_messages
        FROM sensor_messages WHERE sender IS NOT NULL GROUP BY sender"""
    expected = [row for row in query_rows(sql, data_dir) if row[1] * 200 >= row[2]]
    assert_same_rows(
        estimates.approx_chatty_senders(spark, data_dir).toArrow(), expected
    )


def test_finds_heavy_hitters_at_threshold_among_many_low_volume_senders(
    spark, tmp_path
):
    sender_expr = (
        "if(id % 200 < 30, concat('chatty', id % 200), concat('quiet', id)) AS sender"
    )
    messages = spark.range(400_000, numPartitions=16).selectExpr(
        "id AS message_id", sender_expr
    )
    messages.write.parquet(str(tmp_path / "sensor_messages.parquet"))
    expected = [(f"chatty{index}", 2000, 400_000) for index in range(30)]
    assert_same_rows(
        estimates.approx_chatty_senders(spark, str(tmp_path)).toArrow(), expected
    )
