"""The CLI can run every type of job."""

import os
from pathlib import Path

import pytest

from tests.tables import MIDNIGHT, csv_text, payload
from thermowatch import cli

JOBS = [*cli.STREAM_JOBS, *cli.MAINTENANCE_JOBS, *cli.FOLDER_JOBS, *cli.TABLE_JOBS]


def test_every_job_has_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert "--output" in capsys.readouterr().out


@pytest.mark.parametrize("document", ["README.md", "docs/jobs.md"])
def test_every_job_is_documented(document):
    text = (Path(__file__).parents[1] / document).read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in text] == []


def test_table_job_accepts_detector_settings(spark, awkward, tmp_path):
    cli.main(
        [
            "window_verdicts",
            "--tables",
            awkward,
            "--output",
            str(tmp_path),
            "--setpoint",
            "22.4",
            "--tolerance",
            "1",
        ]
    )
    verdicts = spark.read.parquet(str(tmp_path / "window_verdicts"))
    assert {row.status for row in verdicts.filter("device_id = 'air1'").collect()} == {
        "Stable"
    }


def test_folder_job_accepts_job_specific_options(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "bench.csv").write_text(
        csv_text([(60 * minute, 38.25) for minute in range(20)])
    )
    cli.main(
        [
            "replay_opening_report",
            "--folder",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
            "--frames",
            "2",
        ]
    )
    report = "".join(
        path.read_text() for path in (tmp_path / "out" / "report").glob("part*")
    )
    assert (
        report
        == "Trace bench, minute 4: working normally\nTrace bench, minute 5: working normally\n"
    )


def test_streaming_job_publishes_to_configured_sink(spark, awkward, tmp_path):
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("sink", "output", "checkpoint")
    ]
    glob_filter = "pathGlobFilter=sensor_messages.parquet"
    cli.main(
        [
            "live_profiled_alerts",
            "--source",
            awkward,
            "--source-option",
            glob_filter,
            "--tables",
            awkward,
            *path_args,
        ]
    )
    published = spark.read.parquet(str(tmp_path / "sink"))
    assert published.columns == ["key", "value"] and published.count() > 0


def test_streaming_job_reads_and_writes_json_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # Synthetic messages: four cold readings, then a status message whose arrival closes their first window.
    for second, lines in (
        (0, [payload("bench", MIDNIGHT, 20.0)] * 4),
        (60, [b"connected"]),
    ):
        file = tmp_path / "in" / f"{second}.jsonl"
        file.write_bytes(b"\n".join(lines))
        os.utime(file, (MIDNIGHT + second, MIDNIGHT + second))
    path_args = [f"--{name}={tmp_path / name}" for name in ("output", "checkpoint")]
    cli.main(
        [
            "live_alerts",
            f"--source=text:{tmp_path}/in",
            f"--sink=text:{tmp_path}/alerts",
            *path_args,
        ]
    )
    published = "".join(
        path.read_text() for path in (tmp_path / "alerts").glob("part*")
    )
    assert published == '{"sensor":"bench","stable":"Other"}\n'


def test_parses_kafka_endpoint():
    endpoint = cli.parse_endpoint(
        "kafka://one:9092,two:9092/sensors", "subscribe", ["startingOffsets=earliest"]
    )
    servers = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    assert endpoint.format == "kafka"
    assert endpoint.options == {
        **servers,
        "subscribe": "sensors",
        "startingOffsets": "earliest",
    }
