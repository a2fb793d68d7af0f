"""Input tables. Each is stored in the data folder as `<name>.parquet`, either a file or a folder."""

from pyspark.sql import Column, DataFrame, SparkSession

from thermowatch.settings import PROFILE_SETTINGS

SCHEMAS = {
    "readings": (
        "reading_id bigint, device_id string, event_time timestamp, received_at timestamp, "
        "temperature double, sensor2 double"
    ),
    "sensor_messages": "message_id bigint, published_at timestamp, sender string, payload binary",
    "trace_files": "trace_id bigint, device_id string, csv_text string",
    "trace_labels": "trace_id bigint, scenario string",
    "devices": "device_id string, kind string, model string, site string, room string",
    "device_profiles": "device_id string, "
    + ", ".join(f"{name} double" for name in PROFILE_SETTINGS),
    "profile_edits": (
        "edit_id bigint, device_id string, changed_at timestamp, edit_kind string, setpoint double, tolerance double"
    ),
    "incident_notes": "note_id bigint, device_id string, started_at timestamp, ended_at timestamp, cause string",
}

# Values of `kind` in the `devices` table.
INCUBATOR = "incubator"
ROOM_SENSOR = "room"

# The label that staff use for a switch-off in `trace_labels` and `incident_notes`.
SWITCHED_OFF = "switched_off"


def repartition_if_small(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row processing.

    A DataFrame that already has enough partitions, as every large one does, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: Column | str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, applying `repartition_if_small` if `spread_by` is given."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df if spread_by is None else repartition_if_small(df, spread_by)
