"""Incremental daily loads read only new files and still detect every change to the table."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.tables import DAY, MIDNIGHT, create_arrow_table, make_readings, write_tables
from thermowatch.definitions import build_query
from thermowatch.plans.verdicts.refresh import refresh_verdicts
from thermowatch.settings import DEFAULTS
from thermowatch.sources.arrivals import ArrivalLedger


def write_arrival_file(
    data_dir: Path, name: str, rows: list[tuple], mtime: int
) -> Path:
    file = data_dir / "readings.parquet" / f"{name}.parquet"
    file.parent.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table("readings", rows), file)
    os.utime(file, (mtime, mtime))
    return file


def corrupt_file(file: Path) -> None:
    """Corrupt a file so that reading it fails, preserving its size and modification time."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_daily_readings(*days: int) -> list[tuple]:
    return make_readings(("d", [(MIDNIGHT + (day - 1) * DAY, 38.2) for day in days]))


def test_ledger_tracks_added_backdated_replaced_and_removed_files(spark, tmp_path):
    def get_daily_counts() -> list[tuple]:
        ledger = ArrivalLedger(
            spark, str(tmp_path), "readings", "received_at", str(tmp_path / "ledger")
        )
        return [(arrival.day, arrival.rows) for arrival in ledger.days()]

    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    removed_file = write_arrival_file(
        tmp_path, "a b", make_daily_readings(1, 1, 2), MIDNIGHT + 10
    )
    write_arrival_file(
        tmp_path,
        "replaced",
        [*make_daily_readings(2), (9, "d", None, None, None, None)],
        MIDNIGHT + 20,
    )
    empty_file = write_arrival_file(tmp_path, "without rows", [], MIDNIGHT)
    assert get_daily_counts() == [(day1, 2), (day2, 2)]

    corrupt_file(empty_file)
    write_arrival_file(tmp_path, "backdated", make_daily_readings(1), MIDNIGHT + 5)
    write_arrival_file(tmp_path, "replaced", make_daily_readings(3, 3), MIDNIGHT + 30)
    assert get_daily_counts() == [(day1, 3), (day2, 1), (day3, 2)]

    removed_file.unlink()
    for file in removed_file.parent.iterdir():
        corrupt_file(file)
    entries = set((tmp_path / "ledger").iterdir())
    assert get_daily_counts() == [(day1, 1), (day3, 2)]
    assert set((tmp_path / "ledger").iterdir()) == entries


def test_refresh_applies_late_data_without_rereading_old_files(spark, tmp_path):
    readings = make_readings(
        ("d", [(MIDNIGHT + t, 38.2 - t % 900 / 600) for t in range(-1800, 1800, 30)])
    )
    on_time = readings[:60:2]
    late = [(*row[:3], MIDNIGHT + 5, *row[4:]) for row in readings[1:60:2]] + readings[
        60:
    ]
    output = str(tmp_path / "output")
    old_file = write_arrival_file(tmp_path, "first", on_time, MIDNIGHT)
    refresh_verdicts(spark, str(tmp_path), output=output)

    corrupt_file(old_file)
    write_arrival_file(tmp_path, "second", late, MIDNIGHT + DAY)
    expected = run_sql(
        build_query("refresh_verdicts"),
        write_tables(tmp_path / "whole", readings=on_time + late),
    )
    assert_same_rows(
        refresh_verdicts(spark, str(tmp_path), output=output).toArrow(), expected
    )
    with pytest.raises(ValueError, match="rounded_setpoint was 38"):
        refresh_verdicts(spark, str(tmp_path), replace(DEFAULTS, setpoint=36.5), output)
