"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from thermowatch.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage and return its path. It is deleted when the application exits."""
    folder = f"{_get_shared_folder(spark).rstrip('/')}/thermowatch-{uuid.uuid4().hex}"
    Location(spark, folder).make_temporary_folder()
    return folder


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for the jobs that run inside this block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete a write's shuffle files as soon as it finishes, instead of at the next JVM GC."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
