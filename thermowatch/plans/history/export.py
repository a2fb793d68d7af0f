"""Export stored history as CSV traces for replay."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.clock import format_iso_time, utc_day
from thermowatch.operators.traces import TRACE_HEADER, filter_data_rows, parse_traces
from thermowatch.plans.inputs import load_clean_history
from thermowatch.sources.files import Location
from thermowatch.sources.scratch import cached, create_scratch_folder
from thermowatch.sources.stored import claim_output_path, write_table
from thermowatch.sources.trace_folder import (
    TRACE_EXTENSION,
    read_trace_folder,
    write_trace_folder,
)


def export_traces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one CSV trace per device and UTC day, then read the files back and return per-file statistics.

    Each run writes to a new folder (`traces/1`, `traces/2`, ...) with a subfolder per day, so files
    from different exports never mix. Device IDs can be too long or unsafe for file names, so files
    are named by the ID's SHA-256 hash, and the `manifest` table maps each file of the latest export
    to its device. A file has at most one row per second of its day.
    """
    output = output or create_scratch_folder(spark)
    export_root = claim_output_path(spark, f"{output}/traces")
    run_dir = next(
        f"{export_root}/{run}"
        for run in count(1)
        if not Location(spark, f"{export_root}/{run}").exists()
    )
    csv_line = F.concat(
        format_iso_time("t"),
        F.lit(","),
        F.col("temperature").cast("string"),
        F.lit("\n"),
    )
    # Lines start with an ISO timestamp, so lexicographic order is chronological.
    csv_text = F.concat(
        F.lit(f"{TRACE_HEADER}\n"),
        F.array_join(F.sort_array(F.collect_list("line")), ""),
    )
    traces = (
        load_clean_history(spark, data_dir)
        .withColumn("utc_day", utc_day("t"))
        .repartition("device_id", "utc_day")
        .withColumn("line", csv_line)
        .groupBy("device_id", "utc_day")
        .agg(csv_text.alias("csv_text"))
        .withColumn(
            "trace_id",
            F.concat_ws("/", F.col("utc_day").cast("string"), F.sha2("device_id", 256)),
        )
    )
    with cached(traces):
        write_trace_folder(traces, run_dir)
        file_path = F.concat(
            F.lit(f"{run_dir}/"), "trace_id", F.lit(TRACE_EXTENSION)
        ).alias("file_path")
        manifest = write_table(
            traces.select("trace_id", "device_id", "utc_day", file_path),
            output,
            "manifest",
        )

    trace_stats = (
        filter_data_rows(parse_traces(read_trace_folder(spark, run_dir)))
        .groupBy("trace_id")
        .agg(
            F.count("*").alias("data_lines"),
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
            F.avg("temperature").alias("mean_temp"),
        )
    )
    return manifest.join(trace_stats, "trace_id").select(
        "device_id",
        "utc_day",
        "data_lines",
        "first_t",
        "last_t",
        "mean_temp",
        "file_path",
    )
