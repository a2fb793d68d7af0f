"""Tests that streaming jobs match a pure-Python reference regardless of micro-batch boundaries and restarts."""

import json
import math
import threading
import time
from collections import defaultdict
from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from statistics import fmean
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import (
    MIDNIGHT,
    create_arrow_table,
    format_iso_time,
    payload,
    write_tables,
)
from tests.topics import (
    ACCEPTED_MESSAGES,
    CLOSING_NOTICE,
    MESSAGES,
    TABLES,
    WINDOWS,
    make_cold_messages,
    publish_batch,
    reprocess_last_batch,
    replay_with_restart,
)
from thermowatch.operators.alerts import ALERT
from thermowatch.settings import DEFAULTS, PROFILE_SETTINGS
from thermowatch.sources.tables import read_table
from thermowatch.streaming import (
    alerts,
    causes,
    episodes,
    feed,
    intake,
    live_table,
    silence,
    tables,
)
from thermowatch.streaming.job import Endpoint, StreamJob, messages_from_kafka

READINGS = sorted(TABLES["readings"], key=lambda row: (row[3], -row[0]))
MEASURED_READINGS = [
    (key, device, math.floor(t), arrival, value)
    for key, device, t, arrival, value, _ in READINGS
    if None not in (device, t, value)
]
PLAUSIBLE_READINGS = [row for row in MEASURED_READINGS if -55 <= row[4] <= 125]


@pytest.fixture(params=[2, 3])
def frequent_merges(request, monkeypatch):
    """Shorten the live table merge interval so tests trigger merges and end both with and without unmerged rows."""
    monkeypatch.setattr(live_table, "BATCHES_PER_MERGE", request.param)


def test_alerts(job):
    replay_with_restart(
        job, "sensor_messages", [*MESSAGES, CLOSING_NOTICE], alerts.run_live_alerts
    )
    reprocess_last_batch(job, alerts.run_live_alerts)
    labelled = [
        (device, start, start + 300, brute_force.status(points))
        for (device, start), points in WINDOWS.items()
    ]
    published = ALERT.decode(job.table(alerts.ALERTS))
    assert_same_rows(
        published.drop("payload").toArrow(),
        [row for row in labelled if row[3] != "Stable"],
    )
    assert all(
        json.loads(row.payload) == {"sensor": row.sensor, "stable": row.stable}
        for row in published.collect()
    )
    outcomes = [(row[3], brute_force.parse_payload(row[3]).outcome) for row in MESSAGES]
    rejects = [
        outcome for outcome in outcomes if outcome[1] not in ("accepted", "notice")
    ]
    assert_same_rows(
        job.table(intake.QUARANTINE).select("payload", "reason").toArrow(), rejects
    )


def test_window_is_published_when_broker_time_reaches_window_end(job):
    cold_messages = [
        (index, MIDNIGHT + index, "d", payload("d", MIDNIGHT + index, 20.0))
        for index in range(1, 5)
    ]
    fast_clock_message = (0, MIDNIGHT, "fast", payload("fast", MIDNIGHT + 7200, 38.2))
    steps = [
        ([fast_clock_message], []),
        ([*cold_messages, (5, MIDNIGHT + 59.999, "d", None)], []),
        ([(6, MIDNIGHT + 60, "d", None)], [MIDNIGHT + 60]),
    ]
    for messages, expected_ends in steps:
        publish_batch(job, "sensor_messages", messages)
        alerts.run_live_alerts(job)
        assert [
            row.window_end for row in ALERT.decode(job.table(alerts.ALERTS)).collect()
        ] == expected_ends


def test_out_of_order_messages_within_allowed_lateness_are_not_dropped(job):
    job = replace(job, disorder_seconds=120)
    publish_batch(job, "sensor_messages", [(9, MIDNIGHT + 100, "other", b"connected")])
    alerts.run_live_alerts(job)
    publish_batch(
        job,
        "sensor_messages",
        [*[(1, MIDNIGHT, "d", payload("d", MIDNIGHT, 20.0))] * 4, CLOSING_NOTICE],
    )
    alerts.run_live_alerts(job)
    assert job.table(alerts.ALERTS).count() == 5


@pytest.mark.parametrize(
    "extra_profiles",
    [[], [("a", None, None, 900.0, None, 0.1, None, None)]],
    ids=["usual", "absurd"],
)
def test_profiled_alerts(spark, job, tmp_path, extra_profiles):
    profile_rows = TABLES["device_profiles"] + extra_profiles
    data_dir = write_tables(
        tmp_path / "tables", device_profiles=profile_rows, devices=TABLES["devices"]
    )
    static_tables = [
        read_table(spark, data_dir, name) for name in ("device_profiles", "devices")
    ]
    replay_with_restart(
        job,
        "sensor_messages",
        [*MESSAGES, CLOSING_NOTICE],
        lambda job: alerts.run_profiled_alerts(job, *static_tables),
    )

    profiles = {
        device: dict(zip(PROFILE_SETTINGS, values)) for device, *values in profile_rows
    }
    locations = {device: (site, room) for device, _, _, site, room in TABLES["devices"]}
    expected = []
    for (device, start), points in WINDOWS.items():
        overrides = {
            name: value
            for name, value in profiles.get(device, {}).items()
            if value is not None and math.isfinite(value)
        }
        settings = SimpleNamespace(
            **vars(DEFAULTS)
            | {
                name: value
                for name, value in overrides.items()
                if value > 0 or name == "setpoint"
            }
        )
        if (status := brute_force.status(points, settings=settings)) != "Stable":
            expected.append(
                (
                    device,
                    start,
                    len(points),
                    settings.setpoint,
                    status,
                    *locations.get(device, (None, None)),
                )
            )
    assert_same_rows(
        alerts.ADDRESSED_ALERT.decode(job.table(alerts.ALERTS))
        .drop("payload")
        .toArrow(),
        expected,
    )


def read_alert_window_ends(job: StreamJob) -> list[int]:
    return sorted(
        row.window_end - MIDNIGHT
        for row in ALERT.decode(job.table(alerts.ALERTS)).collect()
    )


def test_idle_source_closes_windows_by_source_time_and_can_be_flushed(job):
    job = replace(job, disorder_seconds=30)
    for seconds in (range(2), range(2, 3), range(3, 4)):
        publish_batch(job, "sensor_messages", make_cold_messages(seconds))
    alerts.run_quiet_topic(replace(job, source_time=MIDNIGHT + 120))
    assert read_alert_window_ends(job) == [60, 120]
    alerts.run_quiet_topic(job)
    assert read_alert_window_ends(job) == [60, 120, 180, 240, 300]
    assert (
        job.table(intake.QUARANTINE).isEmpty()
        and job.table(intake.LATE_READINGS).isEmpty()
    )
    assert {path.name for path in Path(job.output).iterdir()} == {
        "alerts",
        "rejected_messages",
        "late_readings",
    }


def test_running_job_publishes_alerts_while_source_is_idle(spark, job):
    publish_batch(job, "sensor_messages", make_cold_messages(range(4)))
    job_thread = threading.Thread(
        target=alerts.run_live_alerts,
        args=(replace(job, trigger_seconds=1, idle_seconds=60),),
    )
    job_thread.start()
    try:
        deadline = time.monotonic() + 120
        while (
            not any(Path(job.checkpoint).glob("source_time/*.csv"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active * 2:
            query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert read_alert_window_ends(job) == [60, 120, 180, 240, 300]


def test_readings_behind_watermark_are_recorded_as_late(job):
    for messages in (
        [(9, MIDNIGHT + 130, "other", b"connected")],
        make_cold_messages(range(4)),
    ):
        publish_batch(job, "sensor_messages", messages)
        alerts.run_live_alerts(job if len(messages) == 1 else job.finishing())
    assert read_alert_window_ends(job) == [180, 240, 300]
    expected_late = [(key, "d", MIDNIGHT + key, 0, 2, 20.0) for key in range(4)]
    assert_same_rows(job.table(intake.LATE_READINGS).toArrow(), expected_late)


def test_restart_picks_up_arbitrary_profile_changes(spark, job, tmp_path):
    extreme_profile = ("never reports", None, None, None, None, 0.1, 1125.6, None)
    old_profiles = [("d", 37.0, *[None] * 6)]
    new_profiles = [("d", 36.0, *[None] * 6), extreme_profile]
    for deployment, seconds, profiles in (
        (job, range(2), old_profiles),
        (job.finishing(), range(2, 4), new_profiles),
    ):
        data_dir = write_tables(
            tmp_path / f"tables{seconds[0]}", device_profiles=profiles
        )
        publish_batch(job, "sensor_messages", make_cold_messages(seconds))
        static_tables = [
            read_table(spark, data_dir, name) for name in ("device_profiles", "devices")
        ]
        alerts.run_profiled_alerts(deployment, *static_tables)
    published = alerts.ADDRESSED_ALERT.decode(job.table(alerts.ALERTS))
    assert [(row.n, row.setpoint) for row in published.collect()] == [(4, 36.0)] * 5


def test_predicted_causes_match_held_out_incident_notes(spark, job, large_sample):
    history, notes = (
        read_table(spark, large_sample, name) for name in ("readings", "incident_notes")
    )
    job = replace(
        job,
        source=Endpoint.folder(large_sample, pathGlobFilter="sensor_messages.parquet"),
    )
    causes.run_alert_causes(
        job.finishing(), history, notes, learn_before="2024-03-01T21:40:00Z"
    )
    labelled_alerts = (
        causes.evaluate_alert_causes(job, notes).dropna(subset="logged_cause").collect()
    )
    accuracy = fmean(row.predicted == row.logged_cause for row in labelled_alerts)
    assert len(labelled_alerts) >= 2000 and accuracy >= 0.83
    metrics = json.loads(Path(job.output, f"{causes.ACCURACY}.json").read_text())
    assert metrics == {
        "logged_alerts": len(labelled_alerts),
        "accuracy": pytest.approx(accuracy),
    }


def test_prediction_falls_back_to_most_common_past_cause_without_labelled_alerts(
    spark, job, tmp_path
):
    rows = [
        (1, "x", 0, 60, "door_open"),
        (2, "d", MIDNIGHT + 60, MIDNIGHT + 240, "door_ajar"),
    ]
    rows += [
        (3, "d", MIDNIGHT + 180, MIDNIGHT + 240, "overheating"),
        (4, "d", MIDNIGHT, None, "door_ajar"),
    ]
    data_dir = write_tables(tmp_path / "tables", incident_notes=rows)
    history, notes = (
        read_table(spark, data_dir, name) for name in ("readings", "incident_notes")
    )
    publish_batch(job, "sensor_messages", make_cold_messages(range(4)))
    causes.run_alert_causes(
        job.finishing(), history, notes, learn_before=format_iso_time(MIDNIGHT)
    )
    published = (
        causes.evaluate_alert_causes(job, notes).orderBy("window_start").collect()
    )
    assert [row.predicted for row in published] == ["door_open"] * 5
    assert [row.logged_cause for row in published] == [
        None,
        "door_ajar",
        "door_ajar",
        None,
        None,
    ]


def test_episodes(job):
    replay_with_restart(
        job, "sensor_messages", [*MESSAGES, CLOSING_NOTICE], episodes.run_live_episodes
    )
    reprocess_last_batch(job, episodes.run_live_episodes)
    onsets, expected = {}, []
    for (device, start), points in WINDOWS.items():
        status = brute_force.status(points, onsets.get(device))
        if status == "Stable":
            onsets.pop(device, None)
        elif status == "Unstable":
            onsets.setdefault(device, min(t for t, _ in points))
        expected.append(
            (device, start, start + 300, len(points), status, onsets.get(device))
        )
    assert_same_rows(job.table(episodes.VERDICTS).toArrow(), expected)
    published = ALERT.decode(job.table(alerts.ALERTS)).drop("payload")
    assert_same_rows(
        published.toArrow(),
        [(*row[:3], row[4]) for row in expected if row[4] != "Stable"],
    )


def expected_status_changes() -> list[tuple]:
    state_by_device, changes = {}, []
    for (device, start), points in WINDOWS.items():
        previous_status, previous_start = state_by_device.get(device, ("Stable", None))
        if (status := brute_force.status(points)) != previous_status:
            changes.append((device, start, previous_status, status, previous_start))
            state_by_device[device] = status, start
    return changes


def read_status_changes(job: StreamJob):
    return (
        episodes.STATUS_CHANGE.decode(job.table(episodes.STATUS_CHANGES))
        .drop("payload")
        .toArrow()
    )


def test_status_changes(job):
    replay_with_restart(
        job, "sensor_messages", [*MESSAGES, CLOSING_NOTICE], episodes.run_status_changes
    )
    assert_same_rows(read_status_changes(job), expected_status_changes())


def test_job_with_processing_time_trigger_runs_until_stopped(spark, job):
    job = replace(job, trigger_seconds=0.2)
    job_thread = threading.Thread(target=episodes.run_status_changes, args=(job,))
    job_thread.start()
    try:
        while not spark.streams.active and job_thread.is_alive():
            time.sleep(0.1)
        publish_batch(job, "sensor_messages", [*MESSAGES, CLOSING_NOTICE])
        for query in spark.streams.active * 3:
            query.processAllAvailable()
        assert job_thread.is_alive()
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert_same_rows(read_status_changes(job), expected_status_changes())


def test_query_failure_stops_all_queries_in_job(spark, job):
    job = replace(job, trigger_seconds=0.2)
    publish_batch(job, "sensor_messages", MESSAGES[:5])
    with pytest.raises(StreamingQueryException), job.running() as queries:
        queries.append("healthy", job.messages())
        queries.append(
            "broken", job.messages().selectExpr("message_id div 0 AS nonsense")
        )
    assert not spark.streams.active


def test_late_readings(job):
    replay_with_restart(job, "sensor_messages", MESSAGES, alerts.run_late_readings)
    readings_with_lateness = [
        (
            key,
            parsed.device_id,
            parsed.t,
            math.floor(published_at) - parsed.t,
            sum(
                parsed.t - parsed.t % 60 + end <= published_at
                for end in range(60, 301, 60)
            ),
            parsed.temperature,
        )
        for key, published_at, parsed in ACCEPTED_MESSAGES
    ]
    assert_same_rows(
        job.table(intake.LATE_READINGS).toArrow(),
        [row for row in readings_with_lateness if row[4]],
    )


def test_feed_health(job):
    replay_with_restart(
        job, "sensor_messages", [*MESSAGES, CLOSING_NOTICE], feed.run_feed_health
    )
    rows_by_minute, expected = defaultdict(list), []
    for _, published_at, _, raw in MESSAGES:
        rows_by_minute[int(published_at // 60 * 60)].append(
            (math.floor(published_at), len(raw or b""), brute_force.parse_payload(raw))
        )
    for minute, rows in rows_by_minute.items():
        delays = [
            published_at - parsed.t
            for published_at, _, parsed in rows
            if parsed.outcome == "accepted"
        ]
        notice_count = sum(parsed.outcome == "notice" for _, _, parsed in rows)
        counts = (
            len(rows),
            len(delays),
            notice_count,
            len(rows) - len(delays) - notice_count,
        )
        expected.append(
            (
                minute,
                *counts,
                sum(size for _, size, _ in rows),
                max(delays, default=None),
            )
        )
    assert_same_rows(job.table(feed.FEED_HEALTH).toArrow(), expected)


@pytest.mark.usefixtures("frequent_merges")
def test_measurements_are_ingested_exactly_once(job):
    replay_with_restart(job, "sensor_messages", MESSAGES, feed.run_ingest_once)
    reprocess_last_batch(job, feed.run_ingest_once)
    first_by_key = {}
    for key, _, parsed in sorted(ACCEPTED_MESSAGES, key=lambda row: (row[1], row[0])):
        first_by_key.setdefault(
            (parsed.device_id, parsed.t), (key, parsed.temperature, parsed.sensor2)
        )
    assert_same_rows(
        feed.read_measurements(job).toArrow(),
        [(*key, *first) for key, first in first_by_key.items()],
    )


def test_deduplication_breaks_ties_by_message_id_across_batches(job):
    for message_id, value in ((2, 30.0), (1, 31.0), (3, 32.0)):
        publish_batch(
            job,
            "sensor_messages",
            [(message_id, MIDNIGHT, "d", payload("d", MIDNIGHT, value))],
        )
    feed.run_ingest_once(job)
    assert_same_rows(
        feed.read_measurements(job).toArrow(), [("d", MIDNIGHT, 1, 31.0, 50.0)]
    )


def read_silences(job: StreamJob):
    silences = silence.read_silences(job)
    return silences.selectExpr(
        "sender", "unix_micros(last_seen)", "unix_micros(resumed_at)"
    ).toArrow()


def test_silent_senders(job):
    replay_with_restart(job, "sensor_messages", MESSAGES, silence.run_silent_senders)
    reprocess_last_batch(job, silence.run_silent_senders)
    times_by_sender = defaultdict(list)
    now = round(MESSAGES[-1][1] * 10**6)
    for _, published_at, sender, _ in MESSAGES:
        times_by_sender[sender].append(round(published_at * 10**6))
    gaps = [
        (sender, *gap)
        for sender, times in times_by_sender.items()
        if sender is not None
        for gap in pairwise([*times, None])
    ]
    assert_same_rows(
        read_silences(job),
        [gap for gap in gaps if (gap[2] or now) - gap[1] > 300 * 10**6],
    )


def test_ongoing_silence_is_flagged_and_closed_when_sender_resumes(job):
    steps = [
        ((0, "d"), []),
        ((300, None), []),
        ((301, None), [("d", 0, None)]),
        ((500, "d"), [("d", 0, 500 * 10**6)]),
    ]
    for (published_at, sender), expected in steps:
        publish_batch(
            job, "sensor_messages", [(published_at, published_at, sender, None)]
        )
        silence.run_silent_senders(job)
        assert_same_rows(read_silences(job), expected)


@pytest.mark.usefixtures("frequent_merges")
def test_revised_verdicts(job):
    replay_with_restart(job, "readings", READINGS, tables.run_revised_verdicts)
    reprocess_last_batch(job, tables.run_revised_verdicts)
    readings = [
        (device, t, value, arrival)
        for _, device, t, arrival, value in MEASURED_READINGS
    ]
    on_time_windows = brute_force.group_by_window(
        readings, grace=0, settings=replace(DEFAULTS, min_readings=1)
    )
    expected = []
    for key, points in brute_force.group_by_window(readings, grace=3600).items():
        on_time = on_time_windows.get(key, [])
        first_status = brute_force.status(on_time) if len(on_time) >= 4 else None
        expected.append(
            (
                *key,
                len(points),
                len(points) - len(on_time),
                first_status,
                brute_force.status(points),
            )
        )
    assert_same_rows(tables.read_revised_verdicts(job).toArrow(), expected)


def test_latest_readings(job):
    replay_with_restart(job, "readings", READINGS, tables.run_latest_readings)
    reprocess_last_batch(job, tables.run_latest_readings)
    rows_by_device = defaultdict(list)
    for key, device, t, _, value in PLAUSIBLE_READINGS:
        rows_by_device[device].append((t, key, value))
    expected = [
        (device, *max(rows), min(row[2] for row in rows), max(row[2] for row in rows))
        for device, rows in rows_by_device.items()
    ]
    assert_same_rows(tables.read_latest_readings(job).toArrow(), expected)


@pytest.mark.parametrize(
    ("run", "source", "table", "row"),
    [
        (
            tables.run_latest_readings,
            "readings",
            "latest_readings",
            lambda device, t: (t, device, t, t, 38.0, None),
        ),
        (
            silence.run_silent_senders,
            "sensor_messages",
            "silences",
            lambda sender, t: (t, t, sender, None),
        ),
    ],
    ids=["latest readings", "silent senders"],
)
def test_batch_writes_only_changed_devices_and_table_stays_complete(
    job, run, source, table, row
):
    publish_batch(job, source, [row(f"d{index}", 0) for index in range(20)])
    publish_batch(job, source, [row("d7", 10)])
    run(job)
    assert [job.table(name).count() for name in (f"{table}.work/recent/1", table)] == [
        1,
        20,
    ]


@pytest.mark.usefixtures("frequent_merges")
def test_ambient_gap(spark, job, awkward):
    def run(job: StreamJob) -> None:
        tables.run_ambient_gap(job, read_table(spark, awkward, "devices"))

    replay_with_restart(job, "readings", READINGS, run)
    reprocess_last_batch(job, run)
    device_lookup = {
        device: (kind, room)
        for device, kind, _, _, room in TABLES["devices"]
        if room is not None
    }
    incubator_temps = defaultdict(list)
    room_temps = defaultdict(list)
    for _, device, t, _, value in PLAUSIBLE_READINGS:
        kind, room = device_lookup.get(device, (None, None))
        if kind == "incubator":
            incubator_temps[device, t - t % 300, room].append(value)
        elif kind == "room":
            room_temps[t - t % 300, room].append(value)
    expected = []
    for key, values in incubator_temps.items():
        ambient = fmean(room_temps[key[1:]]) if key[1:] in room_temps else None
        expected.append(
            (
                *key,
                fmean(values),
                ambient,
                None if ambient is None else fmean(values) - ambient,
            )
        )
    assert_same_rows(tables.read_ambient_gap(job).toArrow(), expected)


def test_kafka_records_map_to_message_schema_with_unique_ids(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = spark.createDataFrame(
        [(b"d", b"{}", 0, 1, None), (None, None, 1, 0, None), (b"d", b"", 1, 1, None)],
        schema,
    )
    messages = messages_from_kafka(records)
    assert (
        messages.toArrow().schema.types
        == create_arrow_table("sensor_messages", []).schema.types
    )
    assert len({row.message_id for row in messages.collect()}) == 3
