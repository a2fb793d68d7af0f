"""Apply vectorised kernels to the text in a DataFrame, in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermowatch.llm.columns import add_fields, sanitise_text
from thermowatch.sources.scratch import session_setting

# Target batch size in bytes of text, or in elements for list columns. A single oversized value is never split.
BATCH_BYTES = 2 * 2**20

Kernel = Callable[..., Sequence]
Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks.

    The arguments must be plain data, since executors may not have this package installed.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Built], *arguments):
        self._build = factory
        self._shipped = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        cache = self._shipped.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call this only when no query plan still depends on it."""
        self._shipped.destroy()


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batches Spark sends to Python at twice `BATCH_BYTES`, to limit JVM and Python memory use."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2 * BATCH_BYTES)
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about `size` (default `BATCH_BYTES`), measured on the first column."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[0].type)
            else pc.binary_length
        )
        slice_ids = np.cumsum(
            length_fn(batch[0]).fill_null(0).to_numpy(), dtype=np.int64
        ) // (size or BATCH_BYTES)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _apply_kernel(
    kernel: Kernel, batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(kernel(*batch.columns), schema, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def add_computed(
    df: DataFrame, schema: str, kernel: Kernel, *inputs: Column, size: int | None = None
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to Arrow arrays of `inputs` (default: the text column).

    The other columns never leave the JVM, and are pruned if unused.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        input_batches = split_batches(
            map(pa.RecordBatch.from_struct_array, batches), size
        )
        for batch in _apply_kernel(kernel, input_batches, arrow_schema):
            yield batch.to_struct_array()

    return add_fields(
        df, F.arrow_udf(compute, schema)(F.struct(*(inputs or [sanitise_text()])))
    )


def flat_map(df: DataFrame, schema: str, kernel: Kernel) -> DataFrame:
    """Map each batch to any number of rows with `schema`. `kernel` receives all columns; the first must be text."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _apply_kernel(kernel, split_batches(batches), arrow_schema),
        schema,
    )
