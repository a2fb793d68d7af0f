"""Test that quarantined readings are recovered exactly once. All messages are synthetic."""

import math

import pytest

from tests.compare import assert_same_rows
from tests.tables import MIDNIGHT, payload, write_tables
from tests.topics import SimulatedCrash, fail_on_nth_call
from thermowatch.plans.ingest.messages import MESSAGE_READINGS, ingest_messages
from thermowatch.plans.ingest.recovery import Quarantine, recover_rejects
from thermowatch.sources.stored import StoredTable

INVALID_TIMESTAMP_PAYLOAD = (
    b'{"timestamp": "yesterday", "deviceId": "d", "sensor1value": "-127"}'
)
VALUE_ONLY_PAYLOAD = b'{"sensor1Value": 30}'
# Pairs of input message and expected (reason, outcome, device, time, whether broker time was used, temperature).
CASES = [
    ((1, MIDNIGHT, "d", payload("d", MIDNIGHT, math.nan)), None),
    (
        (2, MIDNIGHT, "d", payload(None, MIDNIGHT, math.nan)),
        ("no_device", "duplicate", "d", MIDNIGHT, False, math.nan),
    ),
    (
        (3, MIDNIGHT + 5, "D ", payload(None, MIDNIGHT, 38.0)),
        ("no_device", "recovered", "D ", MIDNIGHT, False, 38.0),
    ),
    (
        (5, MIDNIGHT + 9.1, None, INVALID_TIMESTAMP_PAYLOAD),
        ("bad_timestamp", "duplicate", "d", MIDNIGHT + 9, True, -127.0),
    ),
    (
        (4, MIDNIGHT + 9.9, "x", INVALID_TIMESTAMP_PAYLOAD),
        ("bad_timestamp", "recovered", "d", MIDNIGHT + 9, True, -127.0),
    ),
    (
        (6, -0.5, "e", VALUE_ONLY_PAYLOAD),
        ("bad_timestamp", "recovered", "e", -1, True, 30.0),
    ),
    (
        (7, MIDNIGHT, None, VALUE_ONLY_PAYLOAD),
        ("bad_timestamp", "unusable", None, None, None, None),
    ),
    (
        (8, MIDNIGHT, "d", payload("d", MIDNIGHT, None)),
        ("bad_temperature", "unusable", None, None, None, None),
    ),
    ((9, MIDNIGHT, "d", b"\xff\x00"), ("bad_utf8", "unusable", None, None, None, None)),
]


def test_readings_are_recovered_exactly_once_despite_crash_and_reruns(
    spark, tmp_path, monkeypatch
):
    messages = [message for message, _ in CASES]
    data_dir = write_tables(tmp_path / "in", sensor_messages=[*messages, messages[2]])
    output_dir = str(tmp_path / "out")
    ingest_messages(spark, data_dir, output_dir)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("out/**/*.parquet")
    }
    fail_on_nth_call(monkeypatch, StoredTable, "append", 2)
    with pytest.raises(SimulatedCrash):
        recover_rejects(spark, data_dir, output_dir)

    expected_outcomes = [
        (message[0], *outcome) for message, outcome in CASES if outcome
    ]
    expected_recovered = [
        (message_id, device, t, value, True)
        for message_id, _, outcome, device, t, _, value in expected_outcomes
        if outcome == "recovered"
    ]
    for _ in range(2):
        assert_same_rows(
            recover_rejects(spark, data_dir, output_dir).toArrow(), expected_outcomes
        )
        readings_df = spark.read.parquet(f"{output_dir}/{MESSAGE_READINGS}")
        stored_readings = readings_df.select(
            "message_id", "device_id", "t", "temperature", "recovered"
        ).toArrow()
        assert_same_rows(
            stored_readings, [(1, "d", MIDNIGHT, math.nan, False), *expected_recovered]
        )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    remaining_rejects = (
        Quarantine(spark, output_dir)
        .remaining()
        .select("message_id", "payload")
        .toArrow()
    )
    assert_same_rows(
        remaining_rejects,
        [(message_id, raw) for message_id, _, _, raw in messages[-3:]],
    )
