"""Helpers that feed synthetic messages to a streaming job through a file source and simulate restarts."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.tables import DAY, MIDNIGHT, create_arrow_table, payload
from thermowatch.streaming.job import StreamJob

TABLES = generate_edge_case_tables()
MESSAGES = sorted(TABLES["sensor_messages"], key=lambda row: (row[1], -row[0]))
CLOSING_NOTICE = (-1, MIDNIGHT + 100 * DAY, None, b"disconnected")
ACCEPTED_MESSAGES = [
    (row[0], row[1], parsed)
    for row in MESSAGES
    if (parsed := brute_force.parse_payload(row[3])).outcome == "accepted"
]
ARRIVALS = [
    (parsed.device_id, parsed.t, parsed.temperature, published)
    for _, published, parsed in ACCEPTED_MESSAGES
]
WINDOWS = brute_force.group_by_window(ARRIVALS, grace=0)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def fail_on_nth_call(monkeypatch, target: object, method_name: str, n: int) -> None:
    """Patch a method to raise `SimulatedCrash` on its `n`th call only."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(method_name)
        if len(calls) == n:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def make_cold_messages(seconds: range, temperature: float = 20.0) -> list[tuple]:
    return [
        (second, MIDNIGHT + second, "d", payload("d", MIDNIGHT + second, temperature))
        for second in seconds
    ]


def publish_batch(job: StreamJob, table_name: str, rows: list[tuple]) -> None:
    source_dir = Path(job.source.options["path"])
    batch_index = len(list(source_dir.iterdir()))
    staging_path = source_dir / f".{batch_index}"
    pq.write_table(create_arrow_table(table_name, rows), staging_path)
    os.utime(staging_path, (MIDNIGHT + batch_index, MIDNIGHT + batch_index))
    staging_path.rename(source_dir / f"{batch_index}.parquet")


def replay_with_restart(
    job: StreamJob, table_name: str, rows: list[tuple], run_job
) -> None:
    """Publish the rows in four batches, restarting the job after the second."""
    for index, (start, end) in enumerate(
        pairwise(len(rows) * percent // 100 for percent in (0, 20, 45, 70, 100))
    ):
        publish_batch(job, table_name, rows[start:end])
        if index % 2:
            run_job(job)


def reprocess_last_batch(job: StreamJob, run_job) -> None:
    """Rerun the job as if it had crashed between writing its last batch and committing it to the checkpoint."""
    for commits_dir in Path(job.checkpoint).glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
    run_job(job)
