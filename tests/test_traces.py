"""Tests for the CSV trace jobs, using synthetic files, some of them deliberately corrupted."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, run_sql
from tests.tables import DAY, csv_text, format_iso_time, make_readings, write_tables
from thermowatch.definitions import build_query
from thermowatch.plans.history.export import export_traces
from thermowatch.plans.traces.folder import (
    load_trace_folder,
    replay_folder_by_manifest,
    replay_trace_folder,
    report_trace_folder,
)
from thermowatch.plans.traces.shapes import similar_traces, trace_segments
from thermowatch.settings import DEFAULTS
from thermowatch.sources.tables import read_table
from thermowatch.sources.trace_folder import read_trace_folder


def write_trace_folder(root: Path, contents_by_name: dict) -> str:
    folder = root / "traces"
    folder.mkdir()
    for name, text in contents_by_name.items():
        (folder / f"{name}.csv").write_bytes((text or "").encode())
    return str(folder)


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory) -> str:
    return write_trace_folder(
        tmp_path_factory.mktemp("files"),
        {name: text for name, _, text in generate_edge_case_tables()["trace_files"]},
    )


def test_load_folder_matches_reference_sql_and_is_idempotent(
    spark, awkward, awkward_folder, tmp_path
):
    for _ in range(2):
        loaded_df = load_trace_folder(
            spark,
            awkward_folder,
            str(tmp_path),
            read_table(spark, awkward, "trace_files"),
        )
        assert_same_rows(
            loaded_df.toArrow(), run_sql(build_query("trace_rows"), awkward)
        )


def test_replay_folder_matches_reference_sql(spark, awkward, awkward_folder, tmp_path):
    verdicts = replay_trace_folder(spark, awkward_folder, str(tmp_path))
    assert_same_rows(
        verdicts.toArrow(),
        run_sql(build_query("trace_verdicts"), awkward).select(verdicts.columns),
    )


def test_malformed_lines_and_files_are_quarantined_with_source_location(
    spark, tmp_path
):
    contents = {
        "a+b 100% \u00e9": csv_text([(0, 1.0)]) + "\nnonsense\n",
        "empty": "",
        "headless": "x,y\n1,2\n",
    }
    folder = write_trace_folder(tmp_path, contents)
    Path(folder, "notes.txt").write_text("not a trace")
    loaded_df = load_trace_folder(spark, folder, str(tmp_path / "out"))
    assert_same_rows(loaded_df.toArrow(), [("a+b 100% \u00e9", 2, None, 0, 1.0)])
    expected = [
        ("a+b 100% \u00e9", 4, "bad_line", "nonsense"),
        ("empty", 1, "bad_header", ""),
        ("headless", 1, "bad_header", "x,y"),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "rejected_lines")).toArrow(), expected
    )


def test_latched_replay_uses_only_sse_and_ignores_recovery(spark, tmp_path):
    cooling = zip(
        [0, 31, 63, 94, 126, 157, 189],
        [37.3125, 37.125, 36.875, 36.6875, 36.5, 36.25, 36.3125],
    )
    folder = write_trace_folder(
        tmp_path,
        {"ajar": csv_text([*cooling, *((t, 37.625) for t in range(900, 1200, 32))])},
    )
    verdicts = replay_trace_folder(
        spark, folder, str(tmp_path / "out"), replace(DEFAULTS, setpoint=37.6)
    )
    frames = verdicts.orderBy("position").collect()
    assert [frame.sse for frame in frames[:3]] == pytest.approx(
        [1.253, 1.821, 2.091], abs=1e-3
    )
    assert [frame.verdict for frame in frames] == ["turned_off", "undecided"] + [
        "inconclusive"
    ] * 11
    assert {frame.onset for frame in frames} == {0}


@pytest.mark.parametrize("frames", [60, 7])
def test_report_lists_first_frames_in_order(
    spark, awkward, awkward_folder, tmp_path, frames
):
    report = report_trace_folder(spark, awkward_folder, str(tmp_path), frames=frames)
    predicate = f"position < {frames + 4} AND verdict <> 'undecided'"
    expected = run_sql(
        f"SELECT trace_id, position AS minute_no, verdict FROM ({build_query('trace_verdicts')}) WHERE {predicate}",
        awkward,
    )
    assert_same_rows(report.drop("report_line").toArrow(), expected)

    part_contents = [path.read_text() for path in (tmp_path / "report").glob("part*")]
    rows = report.orderBy("minute_no").collect()
    for trace_id in {row.trace_id for row in rows}:
        trace_report = "".join(
            f"{row.report_line}\n" for row in rows if row.trace_id == trace_id
        )
        assert sum(trace_report in text for text in part_contents) == 1


def test_exported_traces_match_clean_history(spark, awkward, tmp_path):
    files = export_traces(spark, awkward, str(tmp_path / "my export")).collect()
    series = brute_force.load_clean_series(awkward)
    assert len({file.file_path for file in files}) == len(
        {(device_id, t // DAY) for device_id in series for t, _ in series[device_id]}
    )
    for file in files:
        points = [
            (t, value)
            for t, value in series[file.device_id]
            if format_iso_time(t).startswith(str(file.utc_day))
        ]
        header, *lines = Path(file.file_path).read_text().splitlines()
        assert header == "timestamp,sensor1value"
        assert [(line[:20], float(line[21:])) for line in lines] == [
            (format_iso_time(t), value) for t, value in points
        ]
        assert (file.data_lines, file.first_t, file.last_t) == (
            len(points),
            points[0][0],
            points[-1][0],
        )
        assert file.mean_temp == pytest.approx(np.mean([value for _, value in points]))


def test_second_export_contains_only_manifest_files(spark, tmp_path):
    for devices in (["kept", "retired"], ["kept"]):
        readings = make_readings(*((device_id, [(0, 38.0)]) for device_id in devices))
        files = export_traces(
            spark,
            write_tables(tmp_path / devices[-1], readings=readings),
            str(tmp_path),
        ).collect()
    assert [str(path) for path in (tmp_path / "traces" / "2").rglob("*.csv")] == [
        file.file_path for file in files
    ]
    assert [Path(file.file_path).parent.name for file in files] == ["1970-01-01"]


def test_read_folder_is_recursive_and_includes_empty_files(spark, tmp_path):
    contents = {
        "a": "x",
        "b/a": "y",
        "b/c d/a": "",
        "b/none": "",
        "_hidden/none": "",
        "b/.draft": "",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.csv").write_text(text)
    expected = [("a", "x"), ("b/a", "y"), ("b/c d/a", None), ("b/none", None)]
    assert_same_rows(read_trace_folder(spark, f"{tmp_path}/").toArrow(), expected)


def test_replay_by_manifest_applies_device_profiles(
    spark, awkward, awkward_folder, tmp_path
):
    lookup_dfs = [
        read_table(spark, awkward, name) for name in ("trace_files", "device_profiles")
    ]
    verdicts = replay_folder_by_manifest(
        spark, awkward_folder, str(tmp_path), *lookup_dfs
    )
    assert_same_rows(
        verdicts.toArrow(), run_sql(build_query("profiled_trace_verdicts"), awkward)
    )
    report = spark.read.text(str(tmp_path / "profiled_report"))
    assert report.count() == verdicts.filter("verdict <> 'undecided'").count()


def test_per_trace_setpoint_overrides_profile(spark, tmp_path):
    folder = write_trace_folder(
        tmp_path,
        dict.fromkeys([1, 2, 3, 4], csv_text([(60 * row, 36.5) for row in range(5)])),
    )
    tables = {
        "trace_files": [(1, "d", None), (2, "d", None)],
        "device_profiles": [("d", 30.0, *[None] * 6)],
    }
    lookup_dfs = [
        read_table(spark, write_tables(tmp_path / name, **tables), name)
        for name in tables
    ]
    setpoints = spark.createDataFrame(
        [(1, 36.5), (3, 36.5)], "trace_id bigint, setpoint double"
    )
    verdicts = replay_folder_by_manifest(
        spark, folder, str(tmp_path / "out"), *lookup_dfs, setpoints
    )
    expected = [
        ("1", 36.5, "normal"),
        ("2", 30.0, "inconclusive"),
        ("3", 36.5, "normal"),
        ("4", 38.2, "inconclusive"),
    ]
    assert_same_rows(
        verdicts.select("trace_id", "setpoint", "verdict").toArrow(), expected
    )


def _split_into_segments(points: list[tuple]) -> list[list[tuple]]:
    values = np.array([value for _, value in points])
    gains = {
        split: len(values) * values.var()
        - split * values[:split].var()
        - (len(values) - split) * values[split:].var()
        for split in range(5, len(values) - 4)
    }
    if (best_gain := max(gains.values(), default=0)) <= 10 + 1e-6:
        return [points]
    split = min(split for split, gain in gains.items() if gain >= best_gain - 1e-6)
    return _split_into_segments(points[:split]) + _split_into_segments(points[split:])


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_segments_match_exhaustive_split_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (
            trace_id,
            segment_no,
            segment[0][0],
            segment[-1][0],
            len(segment),
            np.mean([value for _, value in segment]),
        )
        for trace_id, points in brute_force.load_trace_series(data_dir).items()
        for segment_no, segment in enumerate(_split_into_segments(points), start=1)
    ]
    assert_same_rows(trace_segments(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_similar_traces_are_approximate_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = {
        trace_id: np.array(
            [
                points[step * (len(points) - 1) // 31][1] - points[0][1]
                for step in range(32)
            ]
        )
        for trace_id, points in brute_force.load_trace_series(data_dir).items()
        if len(points) >= 32
    }
    matrix = np.array(list(vectors.values()))
    rows = sorted(
        similar_traces(spark, data_dir).collect(),
        key=lambda row: (row.trace_id, row.distance, row.neighbour_id),
    )
    assert [(row.trace_id, row.place) for row in rows] == [
        (trace_id, rank) for trace_id in sorted(vectors) for rank in (1, 2, 3)
    ]
    assert len(
        {
            (row.trace_id, row.neighbour_id)
            for row in rows
            if row.trace_id != row.neighbour_id
        }
    ) == len(rows)
    hit_count = 0
    for row in rows:
        assert row.distance == pytest.approx(
            np.linalg.norm(vectors[row.trace_id] - vectors[row.neighbour_id])
        )
        hit_count += (
            row.distance
            <= 1.2
            * np.sort(np.linalg.norm(matrix - vectors[row.trace_id], axis=1))[row.place]
        )
    assert hit_count >= 0.99 * len(rows)
