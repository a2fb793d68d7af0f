"""A folder of CSV traces, including subfolders. A trace's ID is its file's relative path without the extension."""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.sources.files import Location, write_named_files

TRACE_EXTENSION = ".csv"

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})


def _trace_id(path: Column) -> Column:
    return F.left(path, F.length(path) - len(TRACE_EXTENSION)).alias("trace_id")


def _expand_folders(
    batches: Iterator[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its empty trace files. Subfolders are searched if `recursive`, else emitted."""
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        entries = []
        for entry in batch.to_pylist():
            if not entry["is_folder"]:
                entries.append(entry)
                continue
            for file_info in fs.get_file_info(
                pyarrow.fs.FileSelector(root + entry["path"], recursive=recursive)
            ):
                path = file_info.path.removeprefix(root)
                should_emit = (
                    file_info.size == 0 and path.endswith(TRACE_EXTENSION)
                    if file_info.is_file
                    else not recursive
                )
                if should_emit and not re.search("/[._]", path):
                    entries.append({"path": path, "is_folder": not file_info.is_file})
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _find_empty_traces(spark: SparkSession, folder: Location) -> DataFrame:
    """Find empty trace files by listing folders on the executors. Spark's scan skips them, but they must be reported."""
    expand_folders = partial(_expand_folders, uri=folder.arrow_uri())
    schema = "path string, is_folder boolean"
    root_entry = spark.range(1, numPartitions=1).select(
        F.lit("").alias("path"), F.lit(True).alias("is_folder")
    )
    top_level_entries = root_entry.mapInArrow(
        partial(expand_folders, recursive=False), schema
    ).repartition("path")
    empty_files = top_level_entries.mapInArrow(
        partial(expand_folders, recursive=True), schema
    )
    return empty_files.select(_trace_id(F.substr("path", F.lit(2))))


def read_trace_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per CSV file, with its `trace_id` and its contents as `csv_text` (null for an empty file)."""
    location = Location(spark, folder)
    files_df = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter=f"*{TRACE_EXTENSION}",
        recursiveFileLookup=True,
    )
    root_depth = len(re.split("/+", location.uri().rstrip("/")))
    relative_path = F.split("_metadata.file_path", "/+", root_depth + 1)[root_depth]
    # Escape plus signs: they are literal in a URI path, but url_decode would turn them into spaces.
    trace_id = _trace_id(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    )
    traces = files_df.filter(F.col("length") > 0).select(
        trace_id, F.col("content").cast("string").alias("csv_text")
    )
    # Repartition now: whole files shuffle faster than individual lines, and downstream steps run per trace.
    return traces.unionByName(
        _find_empty_traces(spark, location), allowMissingColumns=True
    ).repartition("trace_id")


def write_trace_folder(traces: DataFrame, folder: str) -> None:
    """Write each row's `csv_text` to a file named after its `trace_id`."""
    file_name = F.concat(F.col("trace_id").cast("string"), F.lit(TRACE_EXTENSION))
    write_named_files(
        traces.select(
            file_name.alias("file_name"),
            F.coalesce("csv_text", F.lit("")).alias("text"),
        ),
        folder,
    )
