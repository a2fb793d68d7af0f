"""Sorted runs of byte strings with longest common prefix (LCP) arrays, and their front coding for the shuffle.

Strings are fixed-width, zero-padded NumPy bytes, so they must not end in a zero byte.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from thermowatch.llm.arrays import lengths_to_offsets

_LENGTHS = np.dtype([("shared", "<i4"), ("rest", "<i4")])


@dataclass(frozen=True)
class Runs:
    """Concatenated runs, each containing distinct strings in ascending order.

    `shared` is the LCP array: each string's common prefix length with its predecessor, or 0 at the start of a run.
    """

    strings: np.ndarray
    shared: np.ndarray
    offsets: np.ndarray

    def cut(self, offsets: np.ndarray) -> "Runs":
        """Split a single run at `offsets`."""
        lcp = self.shared.copy()
        lcp[offsets[:-1]] = 0
        return Runs(self.strings, lcp, offsets)


def as_matrix(strings: np.ndarray) -> np.ndarray:
    """View the array as a byte matrix with one row per string or record."""
    return strings.view(np.uint8).reshape(len(strings), strings.itemsize)


def as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask with `width` columns, where row `i` has its first `lengths[i]` entries set."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each string's LCP length with its predecessor. Equal strings get the full padded width."""
    matrix = as_matrix(strings)
    mismatches = np.ones((len(strings), strings.itemsize + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def distinct_runs(
    strings: np.ndarray, order: np.ndarray, lcp: np.ndarray, offsets: np.ndarray
) -> tuple[Runs, np.ndarray]:
    """Apply `order` and drop adjacent duplicates. Return the runs and each input string's index in them."""
    is_first = lcp < strings.itemsize
    distinct_counts = lengths_to_offsets(is_first)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = distinct_counts[1:] - 1
    return (
        Runs(strings[order[is_first]], lcp[is_first], distinct_counts[offsets]),
        inverse,
    )


def sort_strings(strings: np.ndarray) -> tuple[Runs, np.ndarray]:
    """Sort and deduplicate strings into one run. Return the run and each input string's index in it."""
    order = np.argsort(strings)
    return distinct_runs(
        strings,
        order,
        common_prefix_lengths(strings[order]),
        np.array([0, len(strings)]),
    )


def pack_records(records: np.ndarray, offsets: Iterable[int]) -> list[bytes]:
    """Compress each slice of records, transposing it into byte planes first since most bytes of a number vary little."""
    compress = zstandard.ZstdCompressor(level=1).compress
    matrix = as_matrix(records)
    return [compress(matrix[start:end].T.tobytes()) for start, end in pairwise(offsets)]


def unpack_records(
    packed: Sequence[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the output of `pack_records` into the original records and offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(frame), np.uint8).reshape(dtype.itemsize, -1)
        for frame in packed
    ]
    matrix = np.hstack([np.empty((dtype.itemsize, 0), np.uint8), *planes]).T
    return np.frombuffer(bytearray(matrix.tobytes()), dtype), lengths_to_offsets(
        [plane.shape[1] for plane in planes]
    )


def _suffix_mask(lcp: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    return prefix_mask(lengths, width) ^ prefix_mask(lcp, width)


def front_code(runs: Runs) -> tuple[list[bytes], list[bytes]]:
    """Front-code each run, returning its compressed prefix and suffix lengths and its compressed suffix bytes."""
    lengths = np.strings.str_len(runs.strings)
    suffixes = as_matrix(runs.strings)[
        _suffix_mask(runs.shared, lengths, runs.strings.itemsize)
    ]
    headers = np.empty(len(lengths), _LENGTHS)
    headers["shared"], headers["rest"] = runs.shared, lengths - runs.shared
    compress = zstandard.ZstdCompressor().compress
    byte_offsets = lengths_to_offsets(headers["rest"])[runs.offsets]
    return pack_records(headers, runs.offsets), [
        compress(suffixes[start:end]) for start, end in pairwise(byte_offsets)
    ]


def front_decode(
    lengths: Sequence[bytes], suffixes: Sequence[bytes], width: int
) -> Runs:
    """Decode the output of `front_code`. The LCP array is part of the encoding, so no strings are compared."""
    headers, offsets = unpack_records(lengths, _LENGTHS)
    lcp = headers["shared"].astype(np.int64)
    matrix = np.zeros((len(headers), width), np.uint8)
    suffix_bytes = b"".join(map(zstandard.ZstdDecompressor().decompress, suffixes))
    matrix[_suffix_mask(lcp, lcp + headers["rest"], width)] = np.frombuffer(
        suffix_bytes, np.uint8
    )
    fill_rows = np.arange(len(headers))
    for column in range(lcp.max(initial=0)):
        # Forward-fill this prefix byte from the nearest preceding string that stores it.
        fill_rows = fill_rows[lcp[fill_rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(np.diff(fill_rows, prepend=-1) > 1, fill_rows - 1, 0)
        )
        matrix[:, column][fill_rows] = matrix[:, column][source_rows]
    return Runs(as_strings(matrix), lcp, offsets)
