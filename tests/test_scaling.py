"""Tests that expensive steps minimize shuffles and bound the number of rows per task."""

import re
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.classic.dataframe import DataFrame

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.tables import DAY, MIDNIGHT, payload, make_readings, write_tables
from tests.topics import TABLES, make_cold_messages, publish_batch, fail_on_nth_call
from thermowatch.catalog import TABLE_JOBS
from thermowatch.definitions import build_query
from thermowatch.learning import heater
from thermowatch.operators import blocks, chains
from thermowatch.operators.readings import filter_plausible
from thermowatch.plans.quality import boards
from thermowatch.plans.verdicts.boards import classify_board_windows
from thermowatch.plans.verdicts.refresh import VerdictStore, refresh_verdicts
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.files import JsonStateStore
from thermowatch.sources.scratch import materialize
from thermowatch.sources.tables import read_table
from thermowatch.streaming import backfill, causes, held_rows
from thermowatch.streaming.alerts import classify_closed_windows, run_live_alerts
from thermowatch.streaming.intake import Intake
from thermowatch.streaming.tables import read_revised_verdicts, run_revised_verdicts


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every DataFrame written, including scratch tables."""
    plans, original_write = [], DataFrame.write.fget

    def explain_and_write(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(explain_and_write))
    return plans


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning columns of each shuffle in the plan, last shuffle first."""
    return [re.findall(r"(\w+)#", line) for line in re.findall(r" Exchange .*", plan)]


def test_cause_training_shuffles_readings_once(spark, job, tmp_path, written_plans):
    readings = make_readings(
        ("d", [(MIDNIGHT + t, 30.0) for t in range(-600, 600, 30)])
    )
    data_dir = write_tables(tmp_path / "tables", readings=readings)
    causes.run_alert_causes(
        job,
        *(read_table(spark, data_dir, name) for name in ("readings", "incident_notes")),
    )
    assert get_shuffle_keys(written_plans[0]) == [["device_id", "block"]]
    assert "window_start" not in written_plans[0].split(" Exchange ")[1]


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_board_and_device_windows_are_classified_in_one_shuffle(spark, capsys):
    rows = [
        (t + 600, "shared", t, 37.0 if t % 90 == 0 else 38.5, t // 30 % 3 + 1)
        for t in range(-600, 600, 30)
    ]
    schema = "reading_id bigint, device_id string, t bigint, temperature double, board_no bigint"
    verdicts = classify_board_windows(spark.createDataFrame(rows, schema))
    verdicts.explain()
    assert get_shuffle_keys(capsys.readouterr().out) == [["device_id", "block"]]

    windows = brute_force.group_by_window(
        (board, t, key, 0) for key, _, t, _, board in rows
    )
    expected = [
        (board, start, [key for _, key in points], board == 1)
        for (board, start), points in windows.items()
    ]
    assert_same_rows(
        verdicts.select("board_no", "window_start", "reading_ids", "masked").toArrow(),
        expected,
    )


def test_heater_state_decoding_uses_bounded_memory_on_large_batch():
    days = 3000
    minutes = np.tile(np.arange(400), 3000)
    fields = {
        "minute_t": minutes * 60,
        "power": np.where(minutes % 20 < 10, 2.0, 0.3),
        "cold": minutes < 0,
    }
    minutes_by_day = pa.ListArray.from_arrays(
        np.arange(days + 1) * 400, pa.record_batch(fields).to_struct_array()
    )
    batch = pa.record_batch(
        {"device_id": list(map(str, range(days))), "minutes": minutes_by_day}
    )
    decode = heater._decode(
        SimpleNamespace(mapInArrow=lambda func, _: func), heater._init_model()
    )

    tracemalloc.start()
    states = pa.Table.from_batches(decode(iter([batch])))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 150 * 2**20
    assert (
        states["state"].to_pylist()
        == ([heater.ON] * 10 + [heater.RESTING] * 10) * 20 * days
    )
    assert states["device_id"].to_pylist() == [
        str(day) for day in range(days) for _ in range(400)
    ]


def test_find_chain_heads_limits_rows_in_iterative_joins(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        chains,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    links = [(key - 2, key, "shared", key * 5) for key in range(2, 4000)]
    heads = chains.find_chain_heads(
        spark.createDataFrame(
            links, "earlier bigint, later bigint, device_id string, t bigint"
        )
    )
    assert_same_rows(heads.toArrow(), [(key, key % 2) for key in range(2, 4000)])
    assert sum(df.count() for df in materialized) < 3 * len(links)


def test_shared_name_detection_includes_steps_across_hour_boundaries(spark, tmp_path):
    steady = [(MIDNIGHT + index * 1700, 38.0) for index in range(200)]
    jumping = [(t, 38.0 + t // 3600 % 2 * 5) for t, _ in steady]
    data_dir = write_tables(
        tmp_path, readings=make_readings(("steady", steady), ("jumping", jumping)) * 2
    )
    readings = filter_plausible(read_table(spark, data_dir, "readings"))
    assert boards._find_shared_names(
        boards._deduplicate_with_steps(readings)
    ).collect() == [("jumping",)]


def test_incremental_load_shuffles_only_overlapping_hours(spark, tmp_path, monkeypatch):
    shuffled_row_counts = []
    original_top_up = VerdictStore._top_up

    def top_up_spy(store, *dfs):
        shuffled_row_counts.append(sum(df.count() for df in dfs))
        return original_top_up(store, *dfs)

    monkeypatch.setattr(VerdictStore, "_top_up", top_up_spy)
    readings = make_readings(
        (
            "d",
            [
                (MIDNIGHT + t, 38.2 - t % 900 / 600)
                for t in range(-DAY // 2, DAY // 2, 60)
            ],
        )
    )
    late_reading = (len(readings), "d", MIDNIGHT - 9000, MIDNIGHT + 5, 20.0, None)
    data_dir = write_tables(tmp_path, readings=[*readings, late_reading])
    assert_same_rows(
        refresh_verdicts(spark, data_dir).toArrow(),
        run_sql(build_query("refresh_verdicts"), data_dir),
    )
    assert shuffled_row_counts == [0, 2 * 60 + 4 + 5]


@pytest.fixture
def in_small_tasks(spark, awkward, monkeypatch, capsys):
    """Provide a function that runs a job at 100 rows per task, checks it against its SQL and returns its plan."""
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 100)

    def run(name: str) -> str:
        result = TABLE_JOBS[name](spark, awkward)
        result.explain()
        assert_same_rows(result.toArrow(), run_sql(build_query(name), awkward))
        return capsys.readouterr().out

    return run


def get_min_partition_count(plan: str) -> int:
    """Return the smallest explicit repartition count in the plan, or 0 if Spark chooses the counts."""
    return min(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)), default=0)


def test_stuck_sensors_bounds_partition_size(in_small_tasks):
    plan = in_small_tasks("stuck_sensors")
    assert get_shuffle_keys(plan) == [["device_id", "lane"], ["device_id", "block"]]
    assert get_min_partition_count(plan) >= 40


def test_revised_verdicts_buffers_only_readings_in_open_windows(
    spark, job, monkeypatch
):
    def read_buffered_times() -> list[int]:
        folders = map(str, Path(job.checkpoint, "held_rows").glob("[0-9]*"))
        return sorted(
            row.t - MIDNIGHT
            for row in spark.read.schema("t bigint").parquet(*folders).collect()
        )

    def make_reading(t: int, received: int, temperature: float = 38.2) -> tuple:
        return t, "d", MIDNIGHT + t, MIDNIGHT + received, temperature, None

    monkeypatch.setattr(held_rows, "MAX_FOLDERS", 2)
    history = [make_reading(t, t) for t in range(0, 10_801, 60)]
    publish_batch(job, "readings", history)
    run_revised_verdicts(job)
    assert read_buffered_times() == list(range(6960, 10_801, 60))
    assert not list(Path(job.checkpoint).glob("*/state"))

    late = [
        make_reading(7201, 10_900, 20.0),
        make_reading(7202, 11_000, 20.0),
        make_reading(10_790, 11_010, 20.0),
    ]
    for row in late:
        publish_batch(job, "readings", [row])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_on_nth_call(patch, JsonStateStore, "write", 2)
        run_revised_verdicts(job)
    run_revised_verdicts(job)
    assert read_buffered_times() == sorted(
        [*range(7140, 10_801, 60), 7201, 7202, 10_790]
    )
    windows = brute_force.group_by_window(
        [(name, t, value, arrival) for _, name, t, arrival, value, _ in history + late],
        grace=3600,
    )
    expected = [
        (start, len(points), brute_force.status(points))
        for (_, start), points in windows.items()
    ]
    assert_same_rows(
        read_revised_verdicts(job).select("window_start", "n", "status").toArrow(),
        expected,
    )


def test_revised_verdicts_rejects_checkpoint_with_state_store(job):
    Path(job.checkpoint, "revised_verdicts", "state").mkdir(parents=True)
    with pytest.raises(ValueError, match="state store"):
        run_revised_verdicts(job)


def test_forecast_history_cleaning_bounds_partition_size(
    spark, awkward, monkeypatch, written_plans
):
    expected = TABLE_JOBS["forecast_temperature"](spark, awkward).toArrow()
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 100)
    assert_same_rows(
        TABLE_JOBS["forecast_temperature"](spark, awkward).toArrow(), expected
    )
    assert get_shuffle_keys(written_plans[-1])[-1] == ["device_id", "block"]
    assert get_min_partition_count(written_plans[-1]) >= 40


def test_duplicate_counting_bounds_partition_size(in_small_tasks):
    plan = in_small_tasks("sensor_health")
    assert get_shuffle_keys(plan) == [["device_id", "utc_day"], ["device_id", "block"]]
    assert get_min_partition_count(plan) >= 40


def test_streaming_closed_windows_are_classified_in_two_shuffles(job, capsys):
    plans = []

    def capture_plan(batch, _):
        classify_closed_windows(batch).explain()
        plans.append(capsys.readouterr().out)

    publish_batch(job, "sensor_messages", make_cold_messages(range(0, 600, 20)))
    Intake(job, DEFAULTS, capture_plan).run()
    assert get_shuffle_keys(plans[0]) == [
        ["device_id", "window_start"],
        ["device_id", "block"],
    ]
    assert "collect_list" not in plans[0]


@pytest.mark.parametrize(
    "settings", [DEFAULTS, Settings(window_seconds=100, slide_seconds=70)]
)
def test_window_series_is_complete_across_blocks_and_expands_after_shuffle(
    spark, tmp_path, capsys, settings
):
    points = [(t, t / 100) for t in range(-4000, 4000, 13)]
    series = TABLE_JOBS["window_series"](
        spark, write_tables(tmp_path, readings=make_readings(("d", points))), settings
    )
    series.explain()
    assert "window_start" not in capsys.readouterr().out.split(" Exchange ", 1)[1]

    windows = brute_force.group_by_window(
        (("d", t, value, 0) for t, value in points), settings=settings
    )
    expected = [
        (
            *key,
            readings[0][0],
            [t - readings[0][0] for t, _ in readings],
            [value for _, value in readings],
        )
        for key, readings in windows.items()
    ]
    assert_same_rows(series.toArrow(), expected)


@pytest.mark.parametrize("name", ["connection_sessions", "cadence_and_lag"])
def test_sorting_by_arrival_bounds_partition_size(in_small_tasks, written_plans, name):
    last_plan = in_small_tasks(name)
    sort_plan, count_plan, *_ = *written_plans, last_plan
    assert (
        get_min_partition_count(sort_plan) >= 40
        and "ENSURE_REQUIREMENTS" not in sort_plan
    )
    assert get_min_partition_count(count_plan) >= 40


def test_clock_skew_estimation_and_correction_bound_partition_size(
    in_small_tasks, written_plans
):
    plan = in_small_tasks("corrected_clock_verdicts")
    assert get_shuffle_keys(plan) == [["device_id", "block"]]
    assert (
        get_min_partition_count(plan) >= 40
        and get_min_partition_count(written_plans[0]) >= 40
    )


def test_backfill_joins_only_stored_windows_affected_by_late_readings(
    spark, job, monkeypatch
):
    late_message = (-1, MIDNIGHT + 7000, "d", payload("d", MIDNIGHT + 1000, 20.0))
    publish_batch(
        job,
        "sensor_messages",
        [*make_cold_messages(range(0, 6000, 30), 38.2), late_message],
    )
    run_live_alerts(job.finishing(), keep_verdicts=True)
    joined_row_counts = []
    overlay = backfill._overlaid
    with monkeypatch.context() as patch:
        patch.setattr(
            backfill,
            "_overlaid",
            lambda live, updates: joined_row_counts.append(live.count())
            or overlay(live, updates),
        )
        backfill.backfill_verdicts(spark, job.output)
    assert joined_row_counts == [5]
    expected = [
        ("d", MIDNIGHT + start, 10, 1, "Stable", "Other", "raised")
        for start in range(720, 1000, 60)
    ]
    assert_same_rows(
        backfill.read_backfilled_windows(spark, job.output).toArrow(), expected
    )


def test_best_onset_bounds_partition_size(in_small_tasks):
    plan = in_small_tasks("best_onset")
    assert get_shuffle_keys(plan) == [["trace_id"]]
    assert (
        get_min_partition_count(plan)
        >= sum((text or "").count("Z,") for *_, text in TABLES["trace_files"]) // 100
        > 8
    )


def test_profiled_verdicts_bounds_partition_size(in_small_tasks):
    plan = in_small_tasks("profiled_verdicts")
    assert {tuple(columns) for columns in get_shuffle_keys(plan)} == {
        ("device_id", "block")
    }
    assert get_min_partition_count(plan) >= 40


def test_worst_devices_does_not_shuffle_by_window(in_small_tasks):
    plan = in_small_tasks("worst_devices")
    assert not any("window_start" in columns for columns in get_shuffle_keys(plan))
    assert get_min_partition_count(plan) >= 40


def test_site_alert_rollup_does_not_shuffle_by_window(in_small_tasks):
    plan = in_small_tasks("site_alert_rollup")
    assert not any("window_start" in columns for columns in get_shuffle_keys(plan))
    assert get_min_partition_count(plan) >= 40


def get_shuffled_reading_columns(df: DataFrame, capsys) -> set[tuple[str, ...]]:
    """Return the sorted input columns of each shuffle of unaggregated readings."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput (.*\btemperature#.*)", capsys.readouterr().out
    )
    return {
        tuple(sorted(re.findall(r"(\w+)#", columns))) for columns in exchange_inputs
    }


@pytest.mark.parametrize(
    "name", ["worst_devices", "site_alert_rollup", "profiled_verdicts"]
)
def test_profiles_are_joined_after_readings_are_shuffled(spark, awkward, capsys, name):
    result = TABLE_JOBS[name](spark, awkward)
    assert get_shuffled_reading_columns(result, capsys) == {
        ("block", "device_id", "t", "temperature")
    }


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "name", ["site_alert_rollup", "worst_devices", "profiled_verdicts"]
)
def test_profiles_too_large_to_broadcast_are_copartitioned_with_readings(
    spark, awkward, capsys, in_small_tasks, name
):
    result = TABLE_JOBS[name](spark, awkward)
    assert get_shuffled_reading_columns(result, capsys) == {
        ("block", "device_id", "t", "temperature")
    }
    assert get_min_partition_count(in_small_tasks(name)) >= 40
