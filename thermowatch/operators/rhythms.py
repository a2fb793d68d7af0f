"""Infer the reporting period of each reading's board when several boards share a device ID.

Periods are scored on a histogram of readings, where each cell is one second at one quantised temperature level.
Spark computes the counts. A six-hour block has a bounded number of cells, regardless of how many boards share the ID.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.functions.clock import HOUR
from thermowatch.operators.blocks import (
    BLOCK,
    OWN_ROW,
    assign_axis_blocks,
    repartition_blocks,
    task_count_for_size,
)

MIN_PERIOD = 5
MAX_PERIOD = 1800
MAX_JITTER = 2
MAX_CHANGE = 1.0

_CELL_KEYS = ["t", "level", "device_id"]
_BLOCK_SECONDS = 6 * HOUR
_LEVELS_PER_DEGREE = 4
_BASELINE_LAGS = 31
_PEAK_CONTRAST_KERNEL = (-0.75, -0.75, 1, 1, 1, -0.75, -0.75)
_EXPLAINED_SHARE = 0.6
_PERIODS_PER_ROUND = 8
_MAX_ROUNDS = 5
# Keep searching for periods while each round explains at least this fraction of the remaining cells.
_MIN_PROGRESS = 0.25
_MIN_ON_PERIOD_COUNT = 3
# Weights for a step with 0, 1 or 2 seconds of jitter, for each level of temperature change, and for the end of a chain.
_JITTER_WEIGHTS = (1.0, 0.4, 0.02)
_LEVEL_CHANGE_WEIGHT = 0.4
_CHAIN_BREAK_WEIGHT = 0.01
_MESSAGE_PASSING_ITERATIONS = 20
# Approximate cost of scoring one reading, in ordinary rows. With fewer tasks, the blocks of a hot device ID would queue up.
_ROWS_PER_READING = 16


def _is_approximate_divisor(periods: np.ndarray, multiple: int) -> np.ndarray:
    """Return a mask of the periods that divide `multiple`, allowing for rounding to whole seconds."""
    cycles = np.rint(multiple / periods)
    return np.abs(multiple - cycles * periods) <= cycles / 2


def _find_candidate_periods(
    times: np.ndarray, counts: np.ndarray, known_periods: np.ndarray
) -> list[int]:
    """Return the lags of the highest autocorrelation peaks, excluding `known_periods` and peaks explained by shorter periods."""
    per_second = np.bincount(times - times[0], counts)
    fft_size = 2 ** (len(per_second) + MAX_PERIOD + _BASELINE_LAGS).bit_length()
    autocorr = np.rint(np.fft.irfft(np.abs(np.fft.rfft(per_second, fft_size)) ** 2))
    baseline_windows = sliding_window_view(
        np.roll(autocorr, _BASELINE_LAGS // 2), _BASELINE_LAGS
    )[: MAX_PERIOD + 1]
    excess = (autocorr[: MAX_PERIOD + 1] - np.median(baseline_windows, axis=1)) * (
        np.arange(MAX_PERIOD + 1) >= MIN_PERIOD
    )
    peaks = np.flatnonzero(
        (excess > 0) & (excess >= np.roll(excess, 1)) & (excess > np.roll(excess, -1))
    )
    contrast = np.convolve(
        np.pad(per_second, (0, 2 * MAX_PERIOD)), _PEAK_CONTRAST_KERNEL, "same"
    )
    padded_counts = np.pad(per_second, (0, MAX_PERIOD))
    occupied = np.flatnonzero(per_second)

    def is_periodic(lag: int) -> bool:
        """Check for a third reading at twice the lag, to reject peaks from the phase offset between boards with the same period."""
        return (padded_counts[occupied] * padded_counts[occupied + lag]) @ contrast[
            occupied + 2 * lag
        ] > excess[lag] / 2

    # A non-integer period spreads its peak over two adjacent lags.
    height = excess + np.maximum(np.roll(excess, 1), np.roll(excess, -1)).clip(0)
    periods = np.zeros(0, np.int64)
    for lag in peaks[height[peaks] > height.max() / 8]:
        is_explained = (
            height[periods[_is_approximate_divisor(periods, lag)]].sum()
            >= _EXPLAINED_SHARE * height[lag]
        )
        if (
            not is_explained
            and (np.abs(known_periods - lag) > 1).all()
            and is_periodic(lag)
        ):
            periods = np.append(periods, lag)
    candidates = periods[height[periods] > height.max() / 4]
    return sorted(
        candidates,
        key=lambda lag: (
            _is_approximate_divisor(candidates[candidates < lag], lag).any(),
            -height[lag],
        ),
    )[:_PERIODS_PER_ROUND]


def _iter_candidate_steps(
    times: np.ndarray, levels: np.ndarray, periods: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield the source cells, target cells and weights of the candidate steps for each period."""
    num_levels = np.ptp(levels) + 1
    keys = times * num_levels + levels
    for period_idx, period in enumerate(periods):
        # Prefer a period over its multiples and over later candidates derived from the cells it left unexplained.
        prior = 0.5 ** _is_approximate_divisor(
            periods[:period_idx], period
        ).any() / np.sqrt(period_idx + 1)
        steps = []
        for lag in range(max(period - MAX_JITTER, MIN_PERIOD), period + MAX_JITTER + 1):
            for targets in (
                keys.searchsorted(keys + lag * num_levels) - [[1], [0]]
            ) % len(keys):
                level_change = np.abs(levels[targets] - levels)
                sources = np.flatnonzero(
                    (times[targets] == times + lag)
                    & (level_change <= MAX_CHANGE * _LEVELS_PER_DEGREE)
                )
                weights = (
                    prior
                    * _JITTER_WEIGHTS[abs(lag - period)]
                    * _LEVEL_CHANGE_WEIGHT ** level_change[sources]
                )
                steps.append((sources, targets[sources], weights))
        yield list(map(np.concatenate, zip(*steps)))


def _score_periods(
    times: np.ndarray, levels: np.ndarray, counts: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return two [period, cell] matrices: the fraction of readings with the period, and the fraction linked in both directions.

    Each reading has one incoming and one outgoing step of the same period. Belief propagation passes messages between
    cells along the candidate steps, so a long chain with one period outweighs chance matches with other periods.
    """
    sources, targets, weights = zip(*_iter_candidate_steps(times, levels, periods))
    counts = counts.astype(float)

    def sum_messages(
        cells: Sequence[np.ndarray], messages: Sequence[np.ndarray]
    ) -> np.ndarray:
        return _CHAIN_BREAK_WEIGHT + np.stack(
            [
                np.bincount(*cell_messages, len(times))
                for cell_messages in zip(cells, messages)
            ]
        )

    def update_message(
        cell: np.ndarray,
        opposite_sums: np.ndarray,
        received: np.ndarray,
        weighted_previous: np.ndarray,
    ) -> np.ndarray:
        count = counts[cell]
        opposite_sum = opposite_sums[cell]
        remaining_total = np.maximum(
            totals[cell] - opposite_sum * received / count, _CHAIN_BREAK_WEIGHT**2
        )
        return np.sqrt(weighted_previous * count * opposite_sum / remaining_total)

    backward, forward = list(weights), list(weights)
    for _ in range(_MESSAGE_PASSING_ITERATIONS):
        outgoing = sum_messages(sources, backward)
        incoming = sum_messages(targets, forward)
        totals = (outgoing * incoming).sum(axis=0)
        for period_idx, (backward_msg, forward_msg, weight) in enumerate(
            zip(backward, forward, weights)
        ):
            backward[period_idx] = update_message(
                targets[period_idx],
                outgoing[period_idx],
                forward_msg,
                backward_msg * weight,
            )
            forward[period_idx] = update_message(
                sources[period_idx],
                incoming[period_idx],
                backward_msg,
                forward_msg * weight,
            )
    return (
        np.stack(
            [
                outgoing * incoming,
                (outgoing - _CHAIN_BREAK_WEIGHT) * (incoming - _CHAIN_BREAK_WEIGHT),
            ]
        )
        / totals
    )


def _assign_periods(cells: pa.Table) -> pa.Table:
    """Return one row per cell and period, with the range of reading ranks (`after`, `until`] assigned to that period."""
    cells = cells.sort_by([("t", "ascending"), ("level", "ascending")])
    times, levels, counts = (cells[name].to_numpy() for name in ("t", "level", "count"))
    periods = tried_periods = np.zeros(0, np.int64)
    unexplained = np.ones(len(times), bool)
    for round_no in range(_MAX_ROUNDS):
        if not unexplained.any() or not (
            candidates := _find_candidate_periods(
                times[unexplained], counts[unexplained], tried_periods
            )
        ):
            break
        periods = np.append(periods, candidates)
        tried_periods = np.append(tried_periods, candidates)
        shares, on_period_shares = _score_periods(times, levels, counts, periods)
        prev_unexplained_count = unexplained.sum()
        is_supported = on_period_shares @ counts >= _MIN_ON_PERIOD_COUNT
        periods = periods[is_supported]
        shares = shares[is_supported]
        unexplained = on_period_shares.sum(axis=0) < 0.5
        if (
            round_no
            and unexplained.sum() > (1 - _MIN_PROGRESS) * prev_unexplained_count
        ):
            break
    if not len(periods):
        # If no period is detected, fall back to the shortest, which forms regular chains as well as any other.
        periods = np.array([MIN_PERIOD + MAX_JITTER])
        shares = np.ones((1, len(times)))
    order = np.argsort(-shares, axis=0)
    upper_ranks = np.rint(
        np.take_along_axis(shares, order, 0).cumsum(axis=0)
        / shares.sum(axis=0)
        * counts
    ).astype(np.int64)
    rank_bounds = np.vstack([np.zeros_like(counts), np.maximum(upper_ranks, 1)])
    row, cell = np.nonzero(
        (np.diff(rank_bounds, axis=0) > 0) & cells[OWN_ROW].to_numpy()
    )
    assignments = {
        "period": periods[order[row, cell]],
        "after": rank_bounds[row, cell],
        "until": rank_bounds[row + 1, cell],
    }
    return pa.table({name: cells[name].take(cell) for name in _CELL_KEYS} | assignments)


def with_periods(readings: DataFrame) -> DataFrame:
    """Add a `period` in seconds to readings with a `reading_id`, `device_id`, `t` and plausible `temperature`."""
    binned = readings.withColumn(
        "level", F.floor(F.col("temperature") * _LEVELS_PER_DEGREE)
    )
    blocks = assign_axis_blocks(
        binned.groupBy(_CELL_KEYS).count(), "t", _BLOCK_SECONDS, MAX_PERIOD, MAX_PERIOD
    )
    schema = "t bigint, level bigint, device_id string, period bigint, after bigint, until bigint"
    tasks = task_count_for_size(
        readings.sparkSession, readings.count() * _ROWS_PER_READING
    )
    assignments = (
        repartition_blocks(blocks, tasks)
        .groupBy("device_id", BLOCK)
        .applyInArrow(_assign_periods, schema)
    )
    rank = F.row_number().over(
        Window.partitionBy(_CELL_KEYS).orderBy("temperature", "reading_id")
    )
    ranked = binned.withColumn("rank", rank).join(assignments, _CELL_KEYS)
    return ranked.filter(
        F.col("rank").between(F.col("after") + 1, F.col("until"))
    ).select(*readings.columns, "period")
