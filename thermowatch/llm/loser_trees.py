"""Merge sorted runs of strings with LCP-aware loser trees (Bingmann, Eberle, Sanders).

Each node stores the loser of its match and the length of its longest common prefix (LCP) with the winner. After a tree
outputs a string, the LCP with that string is therefore known for the next string in the same run and for every loser on
its path to the root. Of two such strings, the one with the longer LCP is smaller. Bytes are compared only when the LCPs
are equal, starting after the common prefix.

Each merge is range-partitioned, with one tree per partition. All trees advance in lockstep using vectorised matches.
"""

from itertools import pairwise

import numpy as np

from thermowatch.llm.arrays import lengths_to_offsets, ranges
from thermowatch.llm.string_runs import Runs, distinct_runs

TREE_HEIGHT = 4
_SAMPLE_STEP = 8
_SAMPLES_PER_LANE = 8
# Sentinel LCP for an exhausted run, which loses every match without a comparison.
_EXHAUSTED = -1


class _StringComparator:
    """Vectorised, LCP-aware comparator for strings referenced by index."""

    def __init__(self, strings: np.ndarray):
        self._width = strings.itemsize
        self._bytes = np.concatenate([strings.view(np.uint8), np.zeros(8, np.uint8)])
        self._words = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)

    def compare(
        self, current: np.ndarray, other: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's LCP and whether `other` is smaller, skipping the first `known_lcp` bytes."""
        current = current * self._width
        other = other * self._width
        lcp = known_lcp.copy()
        active = np.arange(len(current))
        while len(active):
            offset = lcp[active]
            diff_bits = (
                self._words[current[active] + offset]
                ^ self._words[other[active] + offset]
            )
            offset += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
            lcp[active] = offset
            active = active[(diff_bits == 0) & (offset < self._width)]
        lcp = np.minimum(lcp, self._width)
        return lcp, (lcp < self._width) & (
            self._bytes[other + lcp] < self._bytes[current + lcp]
        )

    def play(
        self,
        current: np.ndarray,
        current_lcp: np.ndarray,
        other: np.ndarray,
        other_lcp: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the winners, their LCPs with the last output string, the losers and their LCPs with the winners."""
        other_wins = other_lcp > current_lcp
        pair_lcp = np.minimum(current_lcp, other_lcp)
        ties = np.flatnonzero((current_lcp == other_lcp) & (pair_lcp != _EXHAUSTED))
        pair_lcp[ties], other_wins[ties] = self.compare(
            current[ties], other[ties], pair_lcp[ties]
        )
        swap_mask = (current ^ other) * other_wins
        return (
            current ^ swap_mask,
            np.maximum(current_lcp, other_lcp),
            other ^ swap_mask,
            pair_lcp,
        )


def _partition_merges(runs: Runs, fan_in: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition each merge of `fan_in` runs by regular sampling. Return [partition, leaf] starts and ends."""
    starts, ends = [], []
    for first_run in range(0, len(runs.offsets) - 1, fan_in):
        offsets = runs.offsets[first_run : first_run + fan_in + 1]
        splitters = np.sort(runs.strings[offsets[0] : offsets[-1] : _SAMPLE_STEP])[
            _SAMPLES_PER_LANE::_SAMPLES_PER_LANE
        ]
        bounds = np.zeros((len(splitters) + 2, fan_in), np.int64)
        for leaf, (start, end) in enumerate(pairwise(offsets)):
            bounds[0, leaf], bounds[-1, leaf] = start, end
            bounds[1:-1, leaf] = start + runs.strings[start:end].searchsorted(splitters)
        starts.append(bounds[:-1])
        ends.append(bounds[1:])
    return np.concatenate(starts), np.concatenate(ends)


def _merge_once(runs: Runs, height: int) -> tuple[Runs, np.ndarray]:
    """Merge every `2**height` consecutive runs into one."""
    fan_in = 2**height
    n_strings = len(runs.strings)
    comparator = _StringComparator(runs.strings)
    starts, ends = _partition_merges(runs, fan_in)
    lengths = ends - starts
    leaf_ids = np.empty(n_strings, np.int64)
    leaf_ids[ranges(starts.ravel(), lengths.ravel())] = np.repeat(
        np.arange(lengths.size) % fan_in, lengths.ravel()
    )
    next_lcps = np.append(runs.shared[1:], _EXHAUSTED)
    next_lcps[ends[lengths > 0] - 1] = _EXHAUSTED

    # Sort partitions by descending size so that the active ones are always at the front.
    sizes = lengths.sum(axis=1)
    by_size = np.argsort(-sizes)[: np.count_nonzero(sizes)]
    out_starts = lengths_to_offsets(sizes)[by_size]
    sizes = sizes[by_size]
    tree_bases = np.arange(len(by_size)) * fan_in
    losers, loser_lcps = np.zeros((2, len(by_size), fan_in), np.int64)
    winner = starts[by_size].ravel()
    lcp = np.where(lengths[by_size].ravel() > 0, 0, _EXHAUSTED)
    for n_matches in 2 ** np.arange(height)[::-1]:
        winner, lcp, loser, pair_lcp = comparator.play(
            winner[::2], lcp[::2], winner[1::2], lcp[1::2]
        )
        losers[:, n_matches : 2 * n_matches] = loser.reshape(-1, n_matches)
        loser_lcps[:, n_matches : 2 * n_matches] = pair_lcp.reshape(-1, n_matches)
    losers = losers.ravel()
    loser_lcps = loser_lcps.ravel()

    order, out_lcps = np.empty((2, n_strings), np.int64)
    for step in range(sizes[0]):
        positions = out_starts[: len(winner)] + step
        order[positions], out_lcps[positions] = winner, lcp
        winner = winner[: np.count_nonzero(sizes > step + 1)]
        node, winner, lcp = fan_in + leaf_ids[winner], winner + 1, next_lcps[winner]
        for _ in range(height):
            node >>= 1
            idx = tree_bases[: len(winner)] + node
            winner, lcp, losers[idx], loser_lcps[idx] = comparator.play(
                winner, lcp, losers[idx], loser_lcps[idx]
            )

    offsets = np.append(runs.offsets[:-1:fan_in], n_strings)
    boundaries = np.setdiff1d(out_starts, offsets)
    out_lcps[boundaries] = comparator.compare(
        order[boundaries - 1], order[boundaries], np.zeros_like(boundaries)
    )[0]
    return distinct_runs(runs.strings, order, out_lcps, offsets)


def merge_runs(runs: Runs) -> tuple[Runs, np.ndarray]:
    """Merge and deduplicate all runs. Return the merged run and the position of each input string in it."""
    positions = np.arange(len(runs.strings))
    while len(runs.strings) and len(runs.offsets) > 2:
        runs, merged_positions = _merge_once(
            runs, min((len(runs.offsets) - 2).bit_length(), TREE_HEIGHT)
        )
        positions = merged_positions[positions]
    return runs, positions
