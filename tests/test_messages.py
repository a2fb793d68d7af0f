"""Tests for raw message parsing. All payloads are synthetic, and many are deliberately malformed."""

import json
import math
import random

import pyarrow as pa

from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.tables import MIDNIGHT, payload
from thermowatch.operators.messages import parse_messages
from thermowatch.plans.ingest.archive import alert_on_archive
from thermowatch.plans.ingest.messages import ingest_messages

NEW_YEAR = 1_704_067_200


def make_message(**overrides) -> bytes:
    fields = {
        "timestamp": "2024-01-01T00:00:00Z",
        "deviceId": "d",
        "sensor1Value": "38.5",
    }
    return json.dumps(fields | overrides).encode()


def assert_parsed_as(spark, cases: list[tuple], **options) -> None:
    payloads_df = spark.createDataFrame(
        pa.table({"payload": pa.array([raw for raw, _ in cases], pa.binary())})
    )
    value_exprs = (
        f"if(outcome = 'accepted', {name}, NULL) AS {name}"
        for name in brute_force.ParsedMessage._fields[1:]
    )
    parsed_df = parse_messages(payloads_df, **options).selectExpr(
        "payload", "coalesce(reason, outcome) AS outcome", *value_exprs
    )
    assert_same_rows(
        parsed_df.toArrow(),
        [(raw, *brute_force.ParsedMessage(*expected)) for raw, expected in cases],
    )


def test_parses_valid_temperatures(spark):
    valid_values = {
        "38.5": 38.5,
        38.5: 38.5,
        " +3.85E1 ": 38.5,
        ".5": 0.5,
        "5.": 5.0,
        "-127": -127.0,
        "1e999": math.inf,
    }
    valid_values |= {
        "NaN": math.nan,
        "-nan": math.nan,
        "INF": math.inf,
        "-Infinity": -math.inf,
    }
    assert_parsed_as(
        spark,
        [
            (make_message(sensor1Value=text), ("accepted", "d", NEW_YEAR, value))
            for text, value in valid_values.items()
        ],
    )


def test_unquoted_number_overflows_to_infinity(spark):
    cases = [
        (
            make_message().replace(b'"38.5"', b"-1e999"),
            ("accepted", "d", NEW_YEAR, -math.inf),
        ),
        (make_message(sensor1Value='"Infinity"'), ("bad_temperature",)),
    ]
    assert_parsed_as(spark, cases)


def test_unquoted_device_id_is_preserved_verbatim(spark):
    device_ids = ["1.50", "1.5", "1e3", "-0", "7" * 1500]
    cases = [
        (
            make_message().replace(b'"d"', device_id.encode()),
            ("accepted", device_id, NEW_YEAR, 38.5),
        )
        for device_id in device_ids
    ]
    escaped_key_case = (
        make_message().replace(b'Id": "d"', b'\\u0049d" :2.0'),
        ("accepted", "2.0", NEW_YEAR, 38.5),
    )
    embedded_key_case = (
        make_message(deviceId='"deviceId": 1.0'),
        ("accepted", '"deviceId": 1.0', NEW_YEAR, 38.5),
    )
    assert_parsed_as(
        spark,
        [
            *cases,
            escaped_key_case,
            embedded_key_case,
            (make_message().replace(b'"d"', b"01"), ("bad_json",)),
        ],
    )


def test_accepts_extra_fields_of_any_depth_and_length(spark):
    extras = [
        b"[" * 1200 + b"]" * 1200,
        b'{"a":' * 5000 + b"1" + b"}" * 5000,
        b"9" * 1500,
        b"0." + b"1" * 1500,
    ]
    cases = [
        (
            make_message()[:-1] + b', "x": ' + extra + b"}",
            ("accepted", "d", NEW_YEAR, 38.5),
        )
        for extra in extras
    ]
    assert_parsed_as(
        spark,
        [
            *cases,
            (make_message()[:-1] + b', "x": ' + b"[" * 1200 + b"}", ("bad_json",)),
        ],
    )


def test_rejects_invalid_temperatures(spark):
    invalid_values = [
        "",
        "1d",
        "1f",
        "1_0",
        "38,5",
        "0x10",
        "38.5C",
        "38.5\n",
        "--1",
        "e5",
        "\u0663",
        True,
        [1],
        {},
        None,
    ]
    assert_parsed_as(
        spark,
        [
            (make_message(sensor1Value=text), ("bad_temperature",))
            for text in invalid_values
        ],
    )


def test_fallback_temperature_field_is_used_only_if_primary_is_missing(spark):
    cases = [
        (make_message(sensor1value="1"), ("accepted", "d", NEW_YEAR, 38.5)),
        (
            make_message(sensor1Value=None, sensor1value="1"),
            ("accepted", "d", NEW_YEAR, 1.0),
        ),
        (make_message(sensor1Value="x", sensor1value="1"), ("bad_temperature",)),
        (make_message(sensor1Value=None, SENSOR1VALUE="1"), ("bad_temperature",)),
        (
            make_message()[:-1] + b', "sensor1Value": 2, "sensor2Value": "n/a"}',
            ("accepted", "d", NEW_YEAR, 2.0),
        ),
    ]
    assert_parsed_as(spark, cases)


def test_timestamp_parsing(spark):
    valid_timestamps = {
        "2024-01-01T01:00:00.9+01:00": NEW_YEAR,
        "2023-12-31T23:30:00-00:30": NEW_YEAR,
        "2024-01-01T00:00:00": NEW_YEAR,
        "2024-01-01T00:00:00.99999999999Z": NEW_YEAR,
        "1969-12-31T23:59:59.5Z": -1,
        "2024-02-29T00:00:00Z": MIDNIGHT - 86_400,
    }
    invalid_timestamps = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-01-01 00:00:00",
    ]
    invalid_timestamps += [
        "2024-01-01",
        "2024-01-01T00:00:00+0100",
        "2024-01-01T00:00:00.Z",
        "2024-01-01T00:00:00Z\n",
        NEW_YEAR,
    ]
    cases = [
        (make_message(timestamp=text), ("accepted", "d", t, 38.5))
        for text, t in valid_timestamps.items()
    ]
    assert_parsed_as(
        spark,
        cases
        + [
            (make_message(timestamp=text), ("bad_timestamp",))
            for text in invalid_timestamps
        ],
    )


def test_payload_must_be_a_single_strict_json_object(spark):
    valid_payload = make_message()
    malformed_payloads = [
        valid_payload[:-1],
        valid_payload + valid_payload,
        valid_payload + b"," + valid_payload,
        valid_payload + b"]",
        b"[" + valid_payload + b"]",
        valid_payload.replace(b'"', b"'"),
    ]
    malformed_payloads += [
        valid_payload + b',{"_seal":""}]',
        make_message(extra=math.nan),
        b"\xef\xbb\xbf" + valid_payload,
        b"null",
        b"5",
        b"",
        None,
    ]
    cases = [(raw, ("bad_json",)) for raw in malformed_payloads]
    assert_parsed_as(
        spark,
        [*cases, (b" " + valid_payload + b"\r\n", ("accepted", "d", NEW_YEAR, 38.5))],
    )


def test_string_only_objects_follow_the_same_validation_rules(spark):
    accepted = ("accepted", "d", NEW_YEAR, 38.5)
    cases = [
        (make_message().replace(b", ", b",").replace(b": ", b":"), accepted),
        (make_message(**{f"field{index}": "x" for index in range(20_000)}), accepted),
        (
            json.dumps(
                json.loads(make_message()), indent="\t", separators=(" ,", " : ")
            ).encode(),
            accepted,
        ),
        (make_message(_seal="1", _damaged="x", note="}{"), accepted),
        (make_message(note="x").replace(b'"x"', b'"\t"'), ("bad_json",)),
        (make_message()[:-1] + b', "a": "\\", "}": "b"}', ("bad_json",)),
        (make_message()[:-1] + b",}", ("bad_json",)),
    ]
    assert_parsed_as(spark, cases)


def test_notices_are_detected_by_case_sensitive_substring_match(spark):
    cases = [
        (b"connected", ("notice",)),
        (b"disconnected", ("notice",)),
        (make_message(deviceId="bench-connected"), ("notice",)),
        (b"Connected", ("bad_json",)),
        (b"\xc3connected", ("bad_utf8",)),
    ]
    assert_parsed_as(spark, cases)
    assert_parsed_as(
        spark,
        [(b"online", ("notice",)), (b"connected", ("bad_json",))],
        notice_word="online",
    )


def test_fuzzed_payloads_match_reference_parser(spark):
    rng = random.Random(3)
    seed_payloads = [
        make_message(sensor2Value=1.5, more=[1, {"a": "\\\u00e9"}]),
        make_message(timestamp="2024-02-29T13:59:07.25-03:30"),
    ]
    fuzzed_payloads = set()
    for _ in range(20_000):
        raw = bytearray(rng.choice(seed_payloads))
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(raw) + 1)
            raw[offset : offset + rng.choice([0, 1])] = rng.choices(
                b'{}[]",:.+-0139eEZ \\\t\n\x00/\xc3', k=rng.choice([0, 1, 1])
            )
        fuzzed_payloads.add(bytes(raw))
    assert_parsed_as(
        spark, [(raw, brute_force.parse_payload(raw)) for raw in fuzzed_payloads]
    )


def test_ingest_accounts_for_every_message_and_is_idempotent(spark, awkward, tmp_path):
    messages = generate_edge_case_tables()["sensor_messages"]
    outcomes = [brute_force.parse_payload(raw).outcome for *_, raw in messages]
    rejects = [
        (row[0], row[3], outcome)
        for row, outcome in zip(messages, outcomes)
        if outcome not in ("accepted", "notice")
    ]
    for _ in range(2):
        assert ingest_messages(spark, awkward, str(tmp_path)).count() == outcomes.count(
            "accepted"
        )
    counts = json.loads((tmp_path / "message_counts.json").read_text())
    assert counts == {
        "accepted": outcomes.count("accepted"),
        "notice": outcomes.count("notice"),
        "rejected": len(rejects),
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "rejected_messages"))
    assert_same_rows(
        quarantine_df.select("message_id", "payload", "reason").toArrow(), rejects
    )
    assert (tmp_path / "message_readings" / "utc_day=2024-03-01").is_dir()


def test_archive_alerts_are_independent_of_line_order_and_file_layout(spark, tmp_path):
    lines = [
        raw or b"" for *_, raw in generate_edge_case_tables()["sensor_messages"]
    ] + [payload("new\nline", MIDNIGHT, 20.0)] * 4
    (tmp_path / "archive" / "older").mkdir(parents=True)
    (tmp_path / "archive" / "one.jsonl").write_bytes(b"\n".join(lines[::2]) + b"\n")
    (tmp_path / "archive" / "older" / "two.jsonl").write_bytes(
        b"\r\n".join(lines[1::2]) + b"\r\n"
    )
    parsed = [brute_force.parse_payload(line) for line in lines]
    windows = brute_force.group_by_window(
        (p.device_id, p.t, p.temperature, 0) for p in parsed if p.outcome == "accepted"
    )
    labelled_windows = [
        (device, start, start + 300, brute_force.status(points))
        for (device, start), points in windows.items()
    ]
    expected = [row for row in labelled_windows if row[3] != "Stable"]

    for _ in range(2):
        assert_same_rows(
            alert_on_archive(
                spark, str(tmp_path / "archive"), str(tmp_path / "out")
            ).toArrow(),
            expected,
        )
    written_alerts = [
        json.loads(line)
        for file in (tmp_path / "out" / "alerts").glob("part*")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(tuple(alert.values()) for alert in written_alerts) == sorted(expected)
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected_lines")).select(
        "payload", "reason"
    )
    assert_same_rows(
        rejected_df.toArrow(),
        [
            (raw, p.outcome)
            for raw, p in zip(lines, parsed)
            if p.outcome not in ("accepted", "notice")
        ],
    )
