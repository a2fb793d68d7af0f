"""Streaming jobs read each message once, evaluate its lateness once, and store each reading in state once."""

import json
import math
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import MIDNIGHT, payload
from tests.topics import (
    ACCEPTED_MESSAGES,
    ARRIVALS,
    MESSAGES,
    WINDOWS,
    SimulatedCrash,
    make_cold_messages,
    publish_batch,
    replay_with_restart,
    fail_on_nth_call,
)
from thermowatch import cli
from thermowatch.operators.alerts import ALERT
from thermowatch.settings import DEFAULTS, Settings
from thermowatch.sources.batch_log import BatchLog
from thermowatch.sources.files import Location, JsonStateStore
from thermowatch.streaming import alerts, backfill, intake
from thermowatch.streaming.job import StreamJob

SINGLE_READING_SETTINGS = replace(DEFAULTS, min_readings=1)
UNEVEN_SLIDE_SETTINGS = Settings(window_seconds=100, slide_seconds=30)


def run_alerts_with_verdicts(job: StreamJob, settings: Settings = DEFAULTS) -> None:
    alerts.run_live_alerts(job, settings, keep_verdicts=True)


def reference_status(points: list[tuple]) -> str | None:
    return brute_force.status(points) if len(points) >= 4 else None


def test_each_message_is_fetched_once(job, monkeypatch):
    queries = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(original_start(writer)) or queries[-1],
    )
    publish_batch(job, "sensor_messages", MESSAGES)
    run_alerts_with_verdicts(job)
    assert [
        progress.numInputRows for query in queries for progress in query.recentProgress
    ] == [len(MESSAGES)]
    assert all(
        job.table(name).count()
        for name in (alerts.ALERTS, intake.QUARANTINE, intake.LATE_READINGS)
    )


@pytest.mark.parametrize(
    ("disorder", "settings"), [(0, DEFAULTS), (90, UNEVEN_SLIDE_SETTINGS)]
)
def test_out_of_order_readings_are_counted_or_recorded_as_late_for_every_window(
    job, disorder, settings
):
    job, rng = replace(job, disorder_seconds=disorder), random.Random(disorder)
    shuffled = sorted(MESSAGES, key=lambda row: row[1] + rng.expovariate(1 / 400))
    replay_with_restart(
        job,
        "sensor_messages",
        shuffled,
        lambda job: run_alerts_with_verdicts(job, settings),
    )
    alerts.run_quiet_topic(job, settings)

    def get_window_starts(t: int) -> list[int]:
        return sorted(
            range(
                t - t % settings.slide_seconds,
                t - settings.window_seconds,
                -settings.slide_seconds,
            )
        )

    late_rows = job.table(intake.LATE_READINGS).collect()
    missed_counts = Counter(
        (row.device_id, start)
        for row in late_rows
        for start in get_window_starts(row.t)[: row.missed_windows]
    )
    live_counts = Counter(
        {
            (row.device_id, row.window_start): row.n
            for row in job.table(alerts.LIVE_VERDICTS).collect()
        }
    )
    assert live_counts + missed_counts == Counter(
        (device, start) for device, t, *_ in ARRIVALS for start in get_window_starts(t)
    )
    assert any(
        get_window_starts(row.t)[0] + settings.window_seconds > row.t + row.delay_s
        for row in late_rows
    )


def test_state_stores_each_reading_once_and_evicts_it_when_its_windows_close(
    spark, job
):
    def read_pane_state() -> list[tuple]:
        (pane_dir,) = Path(job.checkpoint, "panes").iterdir()
        counts_df = spark.read.parquet(str(pane_dir)).select(
            F.col("last_start") - MIDNIGHT, "seconds.n"
        )
        return sorted(
            (pane_start, len(counts), sum(counts))
            for pane_start, counts in counts_df.collect()
        )

    publish_batch(job, "sensor_messages", make_cold_messages(range(0, 120, 20)) * 50)
    alerts.run_live_alerts(job)
    assert read_pane_state() == [(0, 3, 150), (60, 3, 150)]
    for second in (300, 301):
        publish_batch(
            job, "sensor_messages", [(second, MIDNIGHT + second, "d", b"connected")]
        )
    alerts.run_live_alerts(job)
    assert read_pane_state() == [(60, 3, 150)]


def test_open_panes_are_compacted_only_on_window_close_or_folder_limit(
    job, monkeypatch
):
    def run_and_list_pane_batch_ids(*batches: list[tuple]) -> list[int]:
        for messages in batches:
            publish_batch(job, "sensor_messages", messages)
        run_alerts_with_verdicts(job)
        return sorted(
            int(pane_dir.name.partition("-")[0])
            for pane_dir in Path(job.checkpoint, "panes").iterdir()
        )

    monkeypatch.setattr(intake, "MAX_PANE_FOLDERS", 2)
    first, second, third, fourth, closing_batch = (
        [message] for message in make_cold_messages(range(0, 61, 15))
    )
    assert run_and_list_pane_batch_ids(
        first, second, [(20, MIDNIGHT + 20, "d", b"connected")]
    ) == [0, 1]
    assert run_and_list_pane_batch_ids(third, fourth) == [3, 4]
    assert run_and_list_pane_batch_ids(closing_batch) == [5]
    assert_same_rows(
        job.table(alerts.LIVE_VERDICTS).select("window_end", "n").toArrow(),
        [(MIDNIGHT + 60, 4)],
    )


def test_restart_applies_new_setpoint_to_all_readings_in_open_windows(job):
    new_settings = replace(DEFAULTS, setpoint=36.5)
    max_drop = new_settings.heater_power / new_settings.heat_loss
    cooling_rate = new_settings.heat_loss / new_settings.heat_capacity
    cooling_points = [
        (MIDNIGHT + t, 36.5 - max_drop * (1 - math.exp(-cooling_rate * t)))
        for t in (0, 100, 170, 230, 290)
    ]
    messages = [
        (t, t, "d", payload("d", t, temperature)) for t, temperature in cooling_points
    ]
    publish_batch(job, "sensor_messages", messages[:3])
    alerts.run_live_alerts(job)
    publish_batch(job, "sensor_messages", messages[3:])
    alerts.run_quiet_topic(job, new_settings)
    alerts_df = ALERT.decode(job.table(alerts.ALERTS)).filter(
        F.col("window_start") == MIDNIGHT
    )
    assert [row.stable for row in alerts_df.collect()] == ["Unstable"]


def test_rejects_restart_or_backfill_incompatible_with_stored_aggregates(spark, job):
    publish_batch(job, "sensor_messages", make_cold_messages(range(4)))
    run_alerts_with_verdicts(job)
    with pytest.raises(ValueError, match="slide_seconds was 60"):
        intake.Intake(job, UNEVEN_SLIDE_SETTINGS, lambda *_: None).run()
    with pytest.raises(ValueError, match="sums was"):
        alerts.run_late_readings(job)
    with pytest.raises(ValueError, match="heat_loss was 0.239"):
        run_alerts_with_verdicts(job, replace(DEFAULTS, heat_loss=0.5))
    with pytest.raises(ValueError, match="rounded_setpoint was 38"):
        backfill.backfill_verdicts(
            spark, job.output, settings=replace(DEFAULTS, setpoint=36.5)
        )
    alerts.run_quiet_topic(job, replace(DEFAULTS, tolerance=1.0))
    assert job.table(alerts.ALERTS).count() == 5


def test_alerts_are_published_exactly_once_despite_crash_at_each_batch_step(
    job, monkeypatch
):
    publish_batch(job, "sensor_messages", MESSAGES[: len(MESSAGES) // 2])
    publish_batch(job, "sensor_messages", MESSAGES[len(MESSAGES) // 2 :])
    seen_files = set()
    for crash_point in (
        (Location, "move_to", 2),
        (JsonStateStore, "write", 1),
        (intake, "asdict", 1),
        (intake, "asdict", 2),
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            fail_on_nth_call(patch, *crash_point)
            alerts.run_live_alerts(job)
        seen_files |= set(Path(job.output).glob("*/part*"))
    alerts.run_quiet_topic(job)
    labelled_windows = [
        (device, start, start + 300, brute_force.status(points))
        for (device, start), points in WINDOWS.items()
    ]
    alerts_df = ALERT.decode(job.table(alerts.ALERTS)).drop("payload")
    assert_same_rows(
        alerts_df.toArrow(), [row for row in labelled_windows if row[3] != "Stable"]
    )
    assert seen_files <= set(Path(job.output).glob("*/part*"))
    assert len(list(Path(job.checkpoint, "panes").iterdir())) == 1


def test_rejects_enabling_keep_verdicts_on_existing_checkpoint(job):
    publish_batch(job, "sensor_messages", make_cold_messages(range(4)))
    alerts.run_live_alerts(job)
    with pytest.raises(ValueError, match="not stored"):
        run_alerts_with_verdicts(job)


def test_backfills_between_runs_apply_late_readings_exactly_once_despite_crash(
    spark, job, monkeypatch
):
    def run_and_backfill(job: StreamJob) -> None:
        run_alerts_with_verdicts(job)
        backfill.backfill_verdicts(spark, job.output)

    job = replace(job, disorder_seconds=600)
    publish_batch(job, "sensor_messages", MESSAGES[: len(MESSAGES) // 2])
    run_alerts_with_verdicts(job)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_on_nth_call(patch, BatchLog, "append", 2)
        backfill.backfill_verdicts(spark, job.output)
    publish_batch(job, "sensor_messages", MESSAGES[len(MESSAGES) // 2 :])
    for job_config in (job, job.finishing(), job.finishing()):
        run_and_backfill(job_config)

    live_windows = brute_force.group_by_window(ARRIVALS, 0, SINGLE_READING_SETTINGS)
    expected = []
    for key, points in brute_force.group_by_window(
        ARRIVALS, math.inf, SINGLE_READING_SETTINGS
    ).items():
        on_time = live_windows.get(key, [])
        was_alert, is_alert = (
            status not in (None, "Stable")
            for status in (reference_status(on_time), reference_status(points))
        )
        change_types = {
            (False, True): "raised",
            (True, False): "withdrawn",
            (True, True): "relabelled",
        }
        change = (
            change_types.get((was_alert, is_alert), "none")
            if reference_status(on_time) != reference_status(points)
            else "none"
        )
        if len(points) > len(on_time):
            expected.append(
                (
                    *key,
                    len(on_time),
                    len(points) - len(on_time),
                    reference_status(on_time),
                    reference_status(points),
                    change,
                )
            )
    assert_same_rows(
        backfill.read_backfilled_windows(spark, job.output).toArrow(), expected
    )
    assert backfill.read_live_verdicts(spark, job.output).agg(F.sum("n")).first()[
        0
    ] == 5 * len(ACCEPTED_MESSAGES)


def test_late_readings_raise_withdraw_and_relabel_alerts(spark, job, tmp_path):
    # On-time and late temperatures per device. All share one event time, and the late readings miss one window.
    temperatures_by_device = {
        "raised": ([20.0] * 3, [20.0]),
        "withdrawn": ([37.6] * 4, [38.5]),
        "relabelled": ([37.65] * 4, [30.0]),
        "none": ([38.2] * 3, [38.2]),
    }
    for batch_index, published_at in enumerate((MIDNIGHT, MIDNIGHT + 60)):
        payloads = [
            payload(device, MIDNIGHT, value)
            for device, values in temperatures_by_device.items()
            for value in values[batch_index]
        ]
        publish_batch(
            job,
            "sensor_messages",
            [
                (message_id, published_at, None, raw)
                for message_id, raw in enumerate(payloads)
            ],
        )
    path_args = [
        f"--source={job.source.options['path']}",
        f"--checkpoint={job.checkpoint}",
    ]
    cli.main(
        [
            "live_alerts",
            f"--output={job.output}",
            *path_args,
            "--keep-verdicts",
            "--finish",
        ]
    )
    for _ in range(2):
        cli.main(
            [
                "backfill_late_readings",
                f"--output={job.output}",
                f"--sink=text:{tmp_path}/changes",
            ]
        )
    cli.main(
        [
            "compact_alert_log",
            f"--output={tmp_path}/changes",
            "--first-unfinished-day=2024-03-02",
        ]
    )
    lines = (
        BatchLog(spark, f"{tmp_path}/changes").located().filter("compacted").collect()
    )
    window = {"window_start": MIDNIGHT - 240, "window_end": MIDNIGHT + 60}
    assert sorted(
        (json.loads(line.value) for line in lines),
        key=lambda message: message["sensor"],
    ) == [
        {
            "sensor": "raised",
            **window,
            "stable": "Other",
            "was": None,
            "change": "raised",
        },
        {
            "sensor": "relabelled",
            **window,
            "stable": "Other",
            "was": "Unstable",
            "change": "relabelled",
        },
        {
            "sensor": "withdrawn",
            **window,
            "stable": "Stable",
            "was": "Other",
            "change": "withdrawn",
        },
    ]
