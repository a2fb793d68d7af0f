"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.operators.blocks import assign_axis_blocks, running


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    block_width: float,
) -> DataFrame:
    """Compute the total count `n` and each named percentile per key, using the nearest-rank method.

    `histogram` has a `count` per key and value. Cumulative counts are computed in blocks of values.
    """
    count = F.col("count")
    blocked = assign_axis_blocks(histogram, value_col, block_width)
    running_counts = running(
        blocked,
        keys,
        value_col,
        earlier={"below": (F.sum, count)},
        later={"above": (F.sum, count)},
    )
    cumulative_count = F.col("below") + count
    total = cumulative_count + F.col("above")
    return running_counts.groupBy(*keys).agg(
        F.sum(count).alias("n"),
        *(
            F.min(F.when(cumulative_count * 100 >= total * p, F.col(value_col))).alias(
                name
            )
            for name, p in percentiles.items()
        ),
    )
