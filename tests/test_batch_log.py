"""BatchLog exposes each row to readers and each file to subscribers exactly once, despite crashes or compaction."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.tables import DAY
from tests.topics import SimulatedCrash, fail_on_nth_call
from thermowatch.sources import files
from thermowatch.sources.batch_log import BatchLog
from thermowatch.sources.files import Location, JsonStateStore

THIRD_DAY = date(1970, 1, 3)


@pytest.fixture
def log(spark, tmp_path) -> BatchLog:
    return BatchLog(spark, str(tmp_path / "a log")).create("t bigint", "writer")


def add(log: BatchLog, batch_id: int, *times: int) -> None:
    log.append(
        log.spark.range(1).select(
            F.explode(F.lit(list(times)).cast("array<bigint>")).alias("t")
        ),
        batch_id,
        "t",
    )


def read_timestamps(log: BatchLog) -> list[int]:
    return sorted(row.t for row in log.read().collect())


def list_all_paths(log: BatchLog) -> set[Path]:
    return set(Path(log.path).rglob("*"))


def list_visible_paths(log: BatchLog) -> set[Path]:
    return set(Path(log.path).glob("[!._]*"))


def test_empty_or_replayed_batch_writes_nothing(log):
    assert read_timestamps(log) == []
    add(log, 0, 5, DAY + 5)
    paths_before = list_all_paths(log)
    add(log, 0, 5, DAY + 5)
    add(log, 1)
    assert (list_all_paths(log), read_timestamps(log)) == (paths_before, [5, DAY + 5])
    log.compact(THIRD_DAY)
    compacted_paths = list_all_paths(log)
    add(log, 0, 5, DAY + 5)
    log.compact(THIRD_DAY)
    assert (list_all_paths(log), list_visible_paths(log), read_timestamps(log)) == (
        compacted_paths,
        set(),
        [5, DAY + 5],
    )


@pytest.mark.parametrize(
    "step",
    [(Location, "move_to", 1), (Location, "move_to", 3), (JsonStateStore, "write", 1)],
)
def test_interrupted_batch_is_published_exactly_once_on_retry(log, monkeypatch, step):
    fail_on_nth_call(monkeypatch, *step)
    with pytest.raises(SimulatedCrash):
        add(log, 0, 5, DAY + 5)
    published_paths = list_visible_paths(log)
    add(log, 0, 5, DAY + 5)
    assert (
        read_timestamps(log) == [5, DAY + 5]
        and published_paths <= list_visible_paths(log)
        and len(list_visible_paths(log)) == 2
    )


def test_compacts_completed_days_without_redelivering_to_subscribers(
    spark, log, tmp_path
):
    def run_subscriber() -> list[int]:
        stream = (
            spark.readStream.schema("t bigint")
            .parquet(log.path)
            .writeStream.trigger(availableNow=True)
        )
        stream.start(
            str(tmp_path / "seen"), checkpointLocation=str(tmp_path / "subscriber")
        ).awaitTermination()
        return sorted(
            row.t for row in spark.read.parquet(str(tmp_path / "seen")).collect()
        )

    times = list(range(-DAY, 3 * DAY, DAY // 25))
    log.append(
        spark.createDataFrame(zip(times), "t bigint"),
        15,
        "t",
        own_batch=F.floor((F.col("t") + DAY) / 23_000),
    )
    assert run_subscriber() == times
    current_day_paths = {
        path for path in list_visible_paths(log) if str(THIRD_DAY) in path.name
    }
    assert log.compact(THIRD_DAY, rows_per_file=10) == []
    assert (read_timestamps(log), run_subscriber(), list_visible_paths(log)) == (
        times,
        times,
        current_day_paths,
    )
    rows = log.located().collect()
    assert all(row.compacted == (row.t < 2 * DAY) for row in rows)
    assert all((row.utc_day - THIRD_DAY).days == row.t // DAY - 2 for row in rows)
    row_counts = Counter((row.utc_day, row.file_path) for row in rows if row.compacted)
    assert max(row_counts.values()) <= 10 and len(
        {path for _, path in row_counts}
    ) == len(row_counts)
    assert set(Counter(day for day, _ in row_counts).values()) <= {3, 4, 5, 6}


@pytest.mark.parametrize(
    ("method", "call"), [("move_to", 1), ("discard", 2), ("discard", 3)]
)
def test_interrupted_compaction_does_not_duplicate_or_lose_rows(
    log, monkeypatch, method, call
):
    add(log, 0, 1, 2)
    add(log, 1, 3, 2 * DAY)
    fail_on_nth_call(monkeypatch, Location, method, call)
    with pytest.raises(SimulatedCrash):
        log.compact(THIRD_DAY)
    assert read_timestamps(log) == [1, 2, 3, 2 * DAY]
    log.compact(THIRD_DAY)
    assert (
        read_timestamps(log) == [1, 2, 3, 2 * DAY] and len(list_visible_paths(log)) == 1
    )


def test_compaction_rewrites_only_days_with_new_batches(log):
    add(log, 0, 1, DAY)
    log.compact(THIRD_DAY)
    second_day_row = log.located().filter(f"t = {DAY}").first()
    add(log, 1, 2)
    assert read_timestamps(log) == [1, 2, DAY]
    log.compact(date(1970, 1, 2))
    assert (
        read_timestamps(log) == [1, 2, DAY]
        and log.located().filter(f"t = {DAY}").first() == second_day_row
    )
    assert len([path for path in list_all_paths(log) if path.suffix == ".parquet"]) == 2


def test_file_count_does_not_grow_with_batch_count(log):
    log = replace(log, subscriber_seconds=0)
    for batch_id in range(13):
        add(log, batch_id, batch_id * DAY // 4)
    assert read_timestamps(log) == list(range(0, 3 * DAY + 1, DAY // 4))
    assert len([path for path in list_all_paths(log) if path.suffix == ".parquet"]) == 4


def test_files_from_another_run_are_superseded_but_not_deleted(log, monkeypatch):
    add(log, 0, 1)
    previous_run_paths = list_visible_paths(log)
    monkeypatch.setattr(files, "_MADE_IN_THIS_RUN", set())
    add(log, 1, 2)
    assert (
        set(map(Path, log.compact(THIRD_DAY)))
        == list_visible_paths(log)
        == previous_run_paths
    )
    assert read_timestamps(log) == [1, 2]


def test_create_rejects_different_writer_or_non_empty_directory(spark, log, tmp_path):
    for path in (log.path, str(tmp_path)):
        with pytest.raises(FileExistsError):
            BatchLog(spark, path).create("t bigint", "another")


def test_state_store_returns_previous_state_after_truncated_write(spark, tmp_path):
    state_store = JsonStateStore(Location(spark, str(tmp_path)))
    for value in (1, 2):
        state_store.write({"value": value})
    Location(spark, str(tmp_path / "even.json")).write('[2, {"val')
    assert state_store.read() == {"value": 2}
