"""Readings under a shared device name are split into regularly reporting boards; other names are not split."""

import random
from collections import defaultdict
from itertools import pairwise
from statistics import fmean, median_low

import pytest

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.tables import DAY, MIDNIGHT, make_readings, write_tables
from thermowatch.definitions import build_query
from thermowatch.plans.quality.boards import split_shared_names
from thermowatch.plans.verdicts.boards import board_verdicts


def group_readings_by_key(rows) -> dict:
    """Return the sorted (t, reading_id, temperature) tuples for each key."""
    series = defaultdict(list)
    for key, reading in sorted(rows):
        series[key].append(reading)
    return series


def load_series_by_name(data_dir: str) -> dict[str, list[tuple]]:
    sql = f"""
        SELECT DISTINCT device_id, t, reading_id, temperature FROM ({build_query("timed_readings")})
        WHERE isfinite(temperature) AND temperature BETWEEN -55 AND 125"""
    return group_readings_by_key(
        (name, tuple(reading))
        for name, *reading in map(dict.values, run_sql(sql, data_dir).to_pylist())
    )


def load_series_by_board(spark, data_dir: str) -> dict[tuple, list[tuple]]:
    rows = map(dict.values, split_shared_names(spark, data_dir).toArrow().to_pylist())
    return group_readings_by_key(
        ((name, board), (t, reading_id, value))
        for reading_id, name, t, value, board in rows
    )


def regular(series: list[tuple]) -> int:
    if len(series) < 30:
        return 0
    median_gap = median_low(b[0] - a[0] for a, b in pairwise(series))
    return sum(
        max(median_gap - 2, 5) <= b[0] - a[0] <= median_gap + 2
        and abs(b[2] - a[2]) <= 1
        for a, b in pairwise(series)
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_splits_only_names_with_irregular_readings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    series_by_board = load_series_by_board(spark, data_dir)
    for name, series in load_series_by_name(data_dir).items():
        boards = {
            board: readings
            for (device, board), readings in series_by_board.items()
            if device == name
        }
        assert list(boards) == list(range(1, len(boards) + 1))
        assert (
            sorted(reading for readings in boards.values() for reading in readings)
            == series
        )
        if len(series) < 200 or regular(series) >= 0.8 * len(series):
            assert len(boards) == 1
        elif tables == "sample":
            assert sum(map(regular, boards.values())) >= 0.8 * len(series)


def test_recovers_series_merged_under_shared_names(spark, sample, tmp_path):
    originals = sorted(
        series
        for series in load_series_by_name(sample).values()
        if regular(series) >= 0.8 * len(series)
    )
    merged_readings = [
        (reading_id, f"pool{index // 3}", t, t, value, None)
        for index, series in enumerate(originals)
        for t, reading_id, value in series
    ]
    series_by_board = load_series_by_board(
        spark, write_tables(tmp_path, readings=merged_readings)
    )
    pairs = {pair for series in series_by_board.values() for pair in pairwise(series)}
    assert (
        fmean(pair in pairs for series in originals for pair in pairwise(series)) > 0.9
    )


def test_boards_are_not_split_at_block_boundaries(spark, tmp_path):
    # Two boards share a period, and the last reports so rarely that it is detected only after the others are assigned.
    board_specs = [(32, 37.0), (60, 22.0), (60, 30.0), (69, 45.0), (1700, 5.0)]
    originals = [
        [
            (t, temperature)
            for t in range(MIDNIGHT + 7 * index, MIDNIGHT + DAY // 2, period)
        ]
        for index, (period, temperature) in enumerate(board_specs)
    ]
    readings = make_readings(*(("shared", series) for series in originals))
    series_by_board = load_series_by_board(
        spark, write_tables(tmp_path, readings=readings)
    )
    assert (
        sorted(
            [(t, value) for t, _, value in series]
            for series in series_by_board.values()
        )
        == originals
    )


def test_splits_high_rate_readings_into_regular_boards(spark, tmp_path):
    rng, series = random.Random(1), []
    for _ in range(300):
        period = rng.choice([32, 60, 69]) + rng.uniform(-0.4, 0.4)
        start, mean, indices = (
            rng.uniform(0, 60),
            rng.gauss(38, 0.3),
            range(int(6000 / period)),
        )
        series.append(
            [
                (
                    MIDNIGHT + start + index * period,
                    round(rng.gauss(mean, 0.1) * 16) / 16,
                )
                for index in indices
            ]
        )
    series_by_board = load_series_by_board(
        spark,
        write_tables(
            tmp_path, readings=make_readings(*(("shared", points) for points in series))
        ),
    )
    assert sum(map(regular, series_by_board.values())) >= 0.8 * sum(map(len, series))


def test_detects_failing_board_masked_by_shared_name(spark, tmp_path):
    def make_board_series(start: int, temperature: float) -> list[tuple]:
        return [(t, temperature) for t in range(MIDNIGHT + start, MIDNIGHT + 3000, 32)]

    shared = [
        ("shared", make_board_series(start, temperature))
        for start, temperature in ((0, 38.5), (9, 38.5), (20, 37.0))
    ]
    readings = make_readings(
        *shared,
        ("shared", [(MIDNIGHT + 999, 90.0)]),
        ("alone", make_board_series(0, 37.0)),
    )
    output = tmp_path / "output"
    verdicts = board_verdicts(
        spark, write_tables(tmp_path, readings=readings * 2), output=str(output)
    ).toArrow()

    stored_rows = spark.read.parquet(str(output / "board_readings")).collect()
    expected = []
    device_windows = brute_force.group_by_window(
        (row.device_id, row.t, row.temperature, 0) for row in stored_rows
    )
    board_windows = brute_force.group_by_window(
        ((row.device_id, row.board_no), row.t, row, 0) for row in stored_rows
    )
    for ((name, board_no), start), members in board_windows.items():
        points, ids = [(t, row.temperature) for t, row in members], sorted(
            row.reading_id for _, row in members
        )
        board_status = brute_force.status(points)
        device_status = brute_force.status(device_windows[name, start])
        metrics = (
            len(points),
            fmean(value for _, value in points),
            brute_force.sse(points),
        )
        expected.append(
            (
                name,
                board_no,
                start,
                ids,
                *metrics,
                board_status,
                device_status,
                device_status == "Stable" != board_status,
            )
        )
    assert_same_rows(verdicts, expected)
    assert {row[:2] for row in expected if row[-1]} == {("shared", 3)}
