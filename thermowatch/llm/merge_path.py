"""Align two tokenizations of the same bytes using merge-path partitioning (Odeh, Green, Mwassi, Shmueli and Birk).

Merging the token end offsets of A and B traces a path through a grid, one step per offset. Binary search finds where
the path crosses a diagonal without traversing it, so evenly spaced diagonals split it into partitions of equal work,
regardless of text length. Partitions are independent and are processed in lockstep, one array operation per step.
"""

from typing import NamedTuple

import numpy as np

from thermowatch.llm.arrays import lengths_to_offsets

STEPS_PER_PARTITION = 128
_END_SENTINEL = np.iinfo(np.int64).max


class Overlaps(NamedTuple):
    """The A token index, B token index and group index of each pair of tokens that share a byte, in order."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray

    def group_offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of each group's tokens in A and in B."""
        last_in_group = np.flatnonzero(np.diff(self.group, append=-1))
        return np.append(0, self.a[last_in_group] + 1), np.append(
            0, self.b[last_in_group] + 1
        )


def search_diagonals(
    ends_a: np.ndarray, ends_b: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, return how many of the first d merged end offsets come from A. On ties, A comes first."""
    low = np.maximum(diagonals - len(ends_b), 0)
    high = np.minimum(diagonals, len(ends_a))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        a_precedes_b = ends_a[mid] <= ends_b[diagonals[active] - mid - 1]
        low[active[a_precedes_b]] = mid[a_precedes_b] + 1
        high[active[~a_precedes_b]] = mid[~a_precedes_b]
    return low


def find_overlaps(
    ends_a: np.ndarray, ends_b: np.ndarray, partition_size: int = STEPS_PER_PARTITION
) -> Overlaps:
    """Find overlapping tokens, given two ascending arrays of end offsets with the same final value.

    A group ends at each token boundary common to A and B. Each partition numbers its groups from zero. Adding the count
    of groups completed by earlier partitions makes these ids global, so a group that spans partitions gets a single id.
    """
    diagonals = np.arange(0, len(ends_a) + len(ends_b), partition_size)
    idx_a = search_diagonals(ends_a, ends_b, diagonals)
    idx_b = diagonals - idx_a
    starts_a, starts_b = (
        np.concatenate([[0], ends, [_END_SENTINEL]]) for ends in (ends_a, ends_b)
    )
    prev_end = np.maximum(starts_a[idx_a], starts_b[idx_b])
    group_counts = np.zeros(len(diagonals), np.int32)
    output = np.empty((3, partition_size, len(diagonals)), np.int32)
    has_overlap = np.empty((partition_size, len(diagonals)), bool)
    for step in range(partition_size):
        end_a = starts_a[1:].take(idx_a, mode="clip")
        end_b = starts_b[1:].take(idx_b, mode="clip")
        end = np.minimum(end_a, end_b)
        output[0, step], output[1, step], output[2, step] = idx_a, idx_b, group_counts
        has_overlap[step] = (prev_end < end) & (end < _END_SENTINEL)
        from_a = end_a <= end_b
        idx_a = idx_a + from_a
        idx_b = idx_b + ~from_a
        prev_end = end
        group_counts = group_counts + (end_a == end_b)
    output[2] += lengths_to_offsets(group_counts)[:-1]
    overlap_positions = np.flatnonzero(has_overlap.T)
    return Overlaps(*(indices.T.take(overlap_positions) for indices in output))
