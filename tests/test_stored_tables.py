"""Tests that merges into stored tables are idempotent, incremental and recoverable after a crash."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.tables import MIDNIGHT, make_readings, write_tables
from thermowatch.definitions import build_query
from thermowatch.operators.messages import select_accepted
from thermowatch.plans.ingest.history import HistoryStore, clean_readings
from thermowatch.plans.inputs import load_clean_history, load_parsed_messages
from thermowatch.plans.profiles.edits import ProfileStore, apply_profile_edits
from thermowatch.plans.verdicts.refresh import VerdictStore, refresh_verdicts
from thermowatch.sources.files import Location
from thermowatch.sources.scratch import create_scratch_folder
from thermowatch.sources.stored import StoredTable
from thermowatch.sources.tables import read_table
from thermowatch.streaming import live_table


class SimulatedCrash(Exception):
    pass


def add(stored, new):
    return (
        stored.unionByName(new)
        .groupBy("key", "part")
        .agg(F.sum("total").alias("total"))
    )


@pytest.mark.parametrize("notes_written", [0, 1, 2, 3])
def test_interrupted_merge_is_applied_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, notes_written
):
    table = StoredTable(
        spark, str(tmp_path / "totals"), "key string, total bigint, part int", "part"
    )
    table.seed(
        spark.createDataFrame([("a", 1, 0), ("b", 1, 0), ("c", 1, 1)], table.schema)
    )
    changes = spark.createDataFrame([("a", 10, 0), ("d", 10, 2)], table.schema)
    original_write = Location.write
    completed_writes = []

    def write_then_crash(location, text):
        if len(completed_writes) < notes_written:
            completed_writes.append(original_write(location, text))
        if len(completed_writes) == notes_written:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "write", write_then_crash)
        table.merge(changes, add, batch=7)
    if notes_written == 1:
        # Simulate the worst-case crash during the copy: the old partition is deleted but not yet replaced.
        shutil.rmtree(tmp_path / "totals" / "part=0")
    table.merge(changes, add, batch=7)
    assert_same_rows(
        table.read().toArrow(), [("a", 11, 0), ("b", 1, 0), ("c", 1, 1), ("d", 10, 2)]
    )


def test_live_table_update_is_idempotent_per_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_table, "BATCHES_PER_MERGE", 3)
    stored = StoredTable(
        spark, str(tmp_path / "totals"), "key string, total bigint, part int", "part"
    )
    table = live_table.LiveTable(stored, ["part", "key"])
    totals = Counter()
    for batch_id, keys in enumerate(["ab", "bc", "a", "", "", "", "cd", "a"]):
        changes = spark.createDataFrame(
            [(key, 1, ord(key) % 2) for key in keys], stored.schema
        )
        totals.update(keys)
        for _ in range(2):
            table.update(changes, add, batch_id)
        assert_same_rows(
            table.read().toArrow(),
            [(key, total, ord(key) % 2) for key, total in totals.items()],
        )
    assert_same_rows(stored.read().toArrow(), [("a", 2, 1), ("b", 2, 0), ("c", 1, 1)])


def test_update_reads_only_affected_partitions(spark, tmp_path):
    stored = StoredTable(
        spark, str(tmp_path / "totals"), "key string, total bigint, part int", "part"
    )
    stored.seed(spark.createDataFrame([("a", 1, 0), ("b", 1, 1)], stored.schema))
    for file in (tmp_path / "totals" / "part=1").glob("part*"):
        file.write_text("corrupted on purpose, so that reading it would fail")
    table = live_table.LiveTable(stored, ["part", "key"])
    for batch_id in range(2):
        table.update(spark.createDataFrame([("a", 1, 0)], stored.schema), add, batch_id)
    assert_same_rows(table.read().filter("part = 0").toArrow(), [("a", 3, 0)])


def test_message_merge_is_idempotent_and_skips_unaffected_partitions(
    spark, awkward, tmp_path
):
    store = HistoryStore(spark, str(tmp_path))
    store.start_from(load_clean_history(spark, awkward))
    unaffected_partition = tmp_path / "history" / "utc_day=2024-02-28"
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in unaffected_partition.iterdir()
    }
    for _ in range(2):
        store.merge(select_accepted(load_parsed_messages(spark, awkward)))
        assert_same_rows(
            store.readings().toArrow(),
            run_sql(build_query("merge_messages_into_history"), awkward),
        )
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in unaffected_partition.iterdir()
    }


def test_profile_edits_tolerate_out_of_order_batches_and_replay(
    spark, awkward, tmp_path
):
    expected = run_sql(build_query("apply_profile_edits"), awkward)
    store = ProfileStore(spark, str(tmp_path))
    store.start_from(read_table(spark, awkward, "device_profiles"))
    for bucket in range(3):
        store.apply(
            read_table(spark, awkward, "profile_edits").filter(
                F.col("edit_id") % 3 == bucket
            )
        )
    assert_same_rows(store.profiles().toArrow(), expected)
    assert_same_rows(
        apply_profile_edits(spark, awkward, str(tmp_path)).toArrow(), expected
    )


def test_daily_loads_are_resumable_and_idempotent(spark, awkward, tmp_path):
    expected = run_sql(build_query("refresh_verdicts"), awkward)
    readings = read_table(spark, awkward, "readings")
    store = VerdictStore(spark, str(tmp_path))
    store.catch_up(awkward, before=date(2024, 3, 1))
    store.load(readings, date(2024, 3, 1))
    assert (tmp_path / "finished_loads" / "2024-02-29").exists()
    assert not (tmp_path / "finished_loads" / "2024-03-01").exists()

    assert_same_rows(
        refresh_verdicts(spark, awkward, output=str(tmp_path)).toArrow(), expected
    )
    store.load(readings, date(2024, 2, 29))
    assert_same_rows(store.verdicts().toArrow(), expected)


def test_incomplete_day_is_reloaded(spark, tmp_path):
    readings = make_readings(
        ("d", [(MIDNIGHT + t, 38.2 - t % 900 / 600) for t in range(-1800, 1800, 30)])
    )
    for run_index, available_readings in enumerate((readings[:90:2], readings)):
        data_dir = write_tables(
            tmp_path / f"tables{run_index}", readings=available_readings
        )
        refreshed = refresh_verdicts(spark, data_dir, output=str(tmp_path))
    assert_same_rows(
        refreshed.toArrow(), run_sql(build_query("refresh_verdicts"), data_dir)
    )
    assert refreshed.count() == 62


def test_merge_handles_more_than_max_named_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("thermowatch.sources.stored.MAX_NAMED_PARTITIONS", 1)
    table = StoredTable(
        spark, str(tmp_path / "totals"), "key string, total bigint, part int", "part"
    )
    table.seed(
        spark.createDataFrame([("a", 1, 0), ("b", 1, 1), ("c", 1, 2)], table.schema)
    )
    table.merge(spark.createDataFrame([("a", 10, 0), ("d", 10, 2)], table.schema), add)
    assert_same_rows(
        table.read().toArrow(), [("a", 11, 0), ("b", 1, 1), ("c", 1, 2), ("d", 10, 2)]
    )


def test_cleaning_row_counts_reconcile_and_rerun_overwrites_table(
    spark, awkward, empty, tmp_path
):
    valid_count = (
        clean_readings(spark, awkward, str(tmp_path)).agg(F.sum("copies")).first()[0]
    )
    invalid_counts = dict(
        spark.read.parquet(str(tmp_path / "invalid_readings"))
        .groupBy("reason")
        .count()
        .collect()
    )
    assert set(invalid_counts) == {
        "no_device",
        "no_time",
        "no_value",
        "probe_fault",
        "out_of_range",
    }
    assert (
        valid_count + sum(invalid_counts.values())
        == read_table(spark, awkward, "readings").count()
    )
    (tmp_path / "unrelated.txt").write_text("stays")
    assert clean_readings(spark, empty, str(tmp_path)).count() == 0
    assert (tmp_path / "unrelated.txt").exists()


@pytest.mark.parametrize(
    ("job", "table"),
    [(clean_readings, "clean_readings"), (refresh_verdicts, "stored_verdicts")],
)
def test_job_refuses_to_overwrite_folder_it_did_not_create(
    spark, awkward, tmp_path, job, table
):
    (tmp_path / table).mkdir()
    (tmp_path / table / "precious.txt").write_text("stays")
    with pytest.raises(FileExistsError):
        job(spark, awkward, output=str(tmp_path))
    assert (tmp_path / table / "precious.txt").exists()


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert Path(create_scratch_folder(spark)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark)
