"""Evaluate models on held-out data."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, run_sql
from tests.tables import MIDNIGHT, make_readings, write_tables
from thermowatch.definitions import build_query
from thermowatch.learning.anomalies import learn_window_anomalies
from thermowatch.learning.causes import learn_incident_causes
from thermowatch.learning.clusters import FEATURES, cluster_devices
from thermowatch.learning.forecast import forecast_temperature
from thermowatch.learning.heater import learn_heater_states
from thermowatch.learning.scenarios import learn_trace_scenarios
from thermowatch.plans.quality.values import stuck_sensors
from thermowatch.sources.tables import read_table


@pytest.mark.parametrize(
    ("learn", "name", "label", "least"),
    [
        (learn_trace_scenarios, "trace_scenarios", "scenario", 0.88),
        (learn_incident_causes, "incident_causes", "cause", 0.78),
    ],
)
def test_held_out_accuracy(spark, large_sample, tmp_path, learn, name, label, least):
    held_out_rows = [
        row
        for row in learn(spark, large_sample, str(tmp_path)).collect()
        if row.held_out and row[label] is not None
    ]
    accuracy = np.mean([row.predicted == row[label] for row in held_out_rows])
    assert len(held_out_rows) >= 100 and accuracy >= least
    assert json.loads((tmp_path / f"{name}_accuracy.json").read_text()) == {
        "held_out": len(held_out_rows),
        "accuracy": pytest.approx(accuracy),
    }
    assert (tmp_path / f"{name}_model").is_dir()


@pytest.mark.parametrize(
    ("learn", "table"),
    [
        (learn_trace_scenarios, "trace_labels"),
        (learn_incident_causes, "incident_notes"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward, tmp_path, learn, table
):
    tables = generate_edge_case_tables()
    tables[table] = [
        (*row[:-1], "changed") if row[0] % 5 == 0 else row for row in tables[table]
    ]
    original_df, relabelled_df = (
        learn(spark, data_dir).drop("scenario", "cause")
        for data_dir in (awkward, write_tables(tmp_path, **tables))
    )
    assert_same_rows(relabelled_df.toArrow(), original_df.toArrow())
    assert original_df.where(F.col("predicted").isNull()).isEmpty()


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [([], None), ([(5, "steady")], None), ([(1, "steady")], "steady")],
)
def test_returns_one_row_per_trace_with_few_or_no_labels(
    spark, tmp_path, labels, predicted
):
    files = generate_edge_case_tables()["trace_files"]
    rows = learn_trace_scenarios(
        spark, write_tables(tmp_path, trace_files=files, trace_labels=labels)
    ).collect()
    assert [row.predicted for row in rows] == [predicted] * len(files)
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_returns_one_row_per_note_with_enough_readings(spark, awkward):
    sql = f"""
        SELECT note_id, count(*) AS n, note_id % 5 = 0 AS held_out, cause
        FROM incident_notes JOIN ({build_query("timed_readings")}) USING (device_id)
        WHERE temperature IS NOT NULL AND t - floor(epoch(started_at)) BETWEEN 0 AND 899
        GROUP BY note_id, cause HAVING n >= 4"""
    assert_same_rows(
        learn_incident_causes(spark, awkward).drop("predicted").toArrow(),
        run_sql(sql, awkward),
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_forecast_outperforms_previous_mean_baseline(spark, request, tmp_path, tables):
    forecast_pdf = (
        forecast_temperature(spark, request.getfixturevalue(tables), str(tmp_path))
        .dropna()
        .toPandas()
    )
    errors = {
        f"{name}_rmse": np.sqrt(
            np.mean((forecast_pdf[name] - forecast_pdf.actual_mean) ** 2)
        )
        for name in ("forecast", "previous_mean")
    }
    assert errors["forecast_rmse"] < 0.85 * errors["previous_mean_rmse"]
    assert json.loads((tmp_path / "forecast_error.json").read_text()) == pytest.approx(
        {"slots": len(forecast_pdf), **errors}
    )


def test_forecast_does_not_leak_data_from_current_or_future_slots(
    spark, awkward, tmp_path
):
    sql = f"""
        WITH slots AS (SELECT device_id, floor(t / 300) * 300 AS start, avg(temperature) AS mean
                       FROM ({build_query("clean_readings")}) GROUP BY ALL)
        SELECT a.device_id, a.start + 300 AS slot_start, a.mean AS previous_mean, b.mean AS actual_mean
        FROM slots a LEFT JOIN slots b ON a.device_id = b.device_id AND b.start = a.start + 300
        WHERE slot_start >= {MIDNIGHT}"""
    full_df = forecast_temperature(spark, awkward)
    assert_same_rows(full_df.drop("forecast").toArrow(), run_sql(sql, awkward))
    assert np.isfinite(full_df.toPandas().forecast).all()

    past_readings = [
        row
        for row in generate_edge_case_tables()["readings"]
        if (row[2] or 0) < MIDNIGHT
    ]
    past_only_df = forecast_temperature(
        spark, write_tables(tmp_path, readings=past_readings)
    )
    assert_same_rows(
        past_only_df.drop("actual_mean").toArrow(),
        full_df.where(f"slot_start = {MIDNIGHT}").drop("actual_mean").toArrow(),
    )


def test_clusters_are_compact_and_devices_are_assigned_to_nearest_centroid(
    spark, sample
):
    devices_df = cluster_devices(spark, sample)
    temperatures_by_device = {
        device: np.array(points)[:, 1]
        for device, points in brute_force.load_clean_series(sample).items()
        if len(points) >= 30
    }
    expected = [
        (
            device,
            x.mean(),
            x.std(),
            np.abs(np.diff(x)).mean(),
            np.mean((x > 37.7) & (x < 38.7)),
        )
        for device, x in temperatures_by_device.items()
    ]
    assert_same_rows(devices_df.drop("cluster_no").toArrow(), expected)

    devices_pdf = devices_df.toPandas()
    scaled = (devices_pdf[FEATURES] - devices_pdf[FEATURES].mean()) / devices_pdf[
        FEATURES
    ].std(ddof=0)
    squared_distances = (
        (
            scaled.to_numpy()[:, None]
            - scaled.groupby(devices_pdf.cluster_no).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (
        squared_distances.shape[1] == 4
        and (squared_distances.argmin(axis=1) == devices_pdf.cluster_no).all()
    )
    assert squared_distances.min(axis=1).sum() <= 0.5 * (scaled.to_numpy() ** 2).sum()


@pytest.mark.parametrize("count", [1, 3])
def test_a_few_identical_devices_form_one_cluster(spark, tmp_path, count):
    readings = make_readings(
        *(
            (f"d{index}", [(t, 38.1) for t in range(30 + index)])
            for index in range(count)
        )
    )
    devices = cluster_devices(
        spark, write_tables(tmp_path, readings=readings)
    ).collect()
    assert [device.cluster_no for device in devices] == [0] * count


def _filter_to_incidents(
    spark, data_dir: str, df, start_col: str, duration_seconds: int
):
    """Join rows to logged incidents, keeping those that start at least 300 seconds in and end within the incident."""
    within_incident = F.col(start_col).between(
        F.unix_seconds("started_at") + 300,
        F.unix_seconds("ended_at") - duration_seconds,
    )
    return df.join(read_table(spark, data_dir, "incident_notes"), "device_id").where(
        within_incident
    )


def test_anomaly_scores_detect_logged_incidents_and_in_band_stuck_sensors(
    spark, large_sample
):
    windows_df = learn_window_anomalies(spark, large_sample)
    stuck_df = stuck_sensors(spark, large_sample).where("looks_stable")

    def compute_anomaly_rate(df) -> float:
        return df.agg(F.avg(F.col("unusual").cast("int"))).first()[0]

    assert (
        compute_anomaly_rate(
            _filter_to_incidents(spark, large_sample, windows_df, "window_start", 300)
        )
        > 0.75
    )
    assert (
        compute_anomaly_rate(
            windows_df.join(stuck_df, "device_id").where(
                "window_start BETWEEN start_t AND end_t - 300"
            )
        )
        > 0.75
    )
    assert compute_anomaly_rate(windows_df.where("in_band")) < 0.05
    assert windows_df.where(F.col("score").isNull() | F.isnan("score")).isEmpty()


def test_logged_switch_offs_are_classified_as_unpowered_and_open_doors_are_not(
    spark, large_sample, tmp_path
):
    learn_heater_states(spark, large_sample, output=str(tmp_path))
    incident_minutes_df = _filter_to_incidents(
        spark,
        large_sample,
        spark.read.parquet(str(tmp_path / "heater_states")),
        "minute_t",
        60,
    )
    unpowered_rates = dict(
        incident_minutes_df.groupBy("cause")
        .agg(F.avg((F.col("state") == "unpowered").cast("int")))
        .collect()
    )
    assert unpowered_rates["switched_off"] > 0.75
    assert max(unpowered_rates["door_open"], unpowered_rates["door_ajar"]) < 0.25


def _simulate_thermostat(
    power_ratio: float, unplugged_at: int, level: float = 38.2
) -> tuple[list[tuple], list[bool]]:
    """Simulate a chamber whose heater has `power_ratio` times the power needed to hold the setpoint `level`.

    Return the readings and the heater's on/off state for each second before it is unplugged.
    """
    temperature = level
    is_heating = False
    points = []
    heater_states = []
    for t in range(8 * 3600):
        is_heating = t < unplugged_at and temperature < level + (
            0.4 if is_heating else -0.4
        )
        temperature += (
            is_heating * power_ratio * 3.96 - 3.96 - 0.239 * (temperature - level)
        ) / 1125.6
        heater_states.append(is_heating)
        if t % 30 == 0:
            points.append((MIDNIGHT + t, round(temperature * 16) / 16))
    return points, heater_states[:unplugged_at]


def test_estimates_duty_cycles_of_simulated_thermostats(spark, tmp_path: Path):
    chambers = {
        f"d{power_ratio}": _simulate_thermostat(power_ratio, 6 * 3600)
        for power_ratio in (1.6, 2.0, 2.5)
    }
    chambers["cooler, without a profile"] = _simulate_thermostat(
        2.2, 6 * 3600, level=36.5
    )
    room_series = (
        "room sensor",
        [
            (MIDNIGHT + t, 85.0 if t == 600 else 22 + t % 7 / 8)
            for t in range(0, 8 * 3600, 60)
        ],
    )
    readings = make_readings(
        room_series, *((device, points) for device, (points, _) in chambers.items())
    )
    daily_rows = learn_heater_states(
        spark, write_tables(tmp_path / "in", readings=readings), output=str(tmp_path)
    ).collect()
    assert sorted(row.device_id for row in daily_rows) == sorted(chambers)
    assert json.loads((tmp_path / "heater_model.json").read_text())["settled"]
    for row in daily_rows:
        assert row.duty_cycle == pytest.approx(
            np.mean(chambers[row.device_id][1]), abs=0.08
        )
        assert row.minutes_unpowered == pytest.approx(120, abs=6)
