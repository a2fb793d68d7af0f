"""Build sortable suffix records and detect repeated substrings from their sort order.

A window is a substring of the minimum repeat length. Its anchor is the start of its minimizer: the key with the
smallest hash, where a key is a third of the window length. Equal windows have their anchors at the same offset, and
adjacent windows usually share an anchor. Only suffixes at anchors therefore need sorting, about one per 18 bytes. Each
is truncated at the end of its last window and followed by its lookbehind bytes, back to the start of its first window:

    range id (4 bytes) | lookahead bytes | lookbehind bytes, reversed | lookbehind length + 1

The windows starting `n` bytes before two anchors are equal if and only if the suffixes share a prefix of `window - n`
bytes and `n` lookbehind bytes. Sorting the anchors thus resolves every window by exact bytes rather than by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from thermowatch.llm.arrays import coverage_mask, mix64, find_runs, unpack_binary
from thermowatch.llm.string_runs import (
    Runs,
    as_matrix,
    as_strings,
    prefix_mask,
    common_prefix_lengths,
)

RANGE_BYTES = 4
CHUNK_BYTES = 2**16
_MAX_LOOKBEHIND = 254
_POSITION_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Anchors(NamedTuple):
    """Anchor positions in a chunk, the extents of their windows, and their range partitioning keys."""

    places: np.ndarray
    behind: np.ndarray
    ahead: np.ndarray
    keys: np.ndarray
    hashes: np.ndarray


def _rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return `width` bytes from each start offset, zero-padded beyond either end of the data."""
    return sliding_window_view(np.pad(data, width), width)[starts + width]


def _iter_chunks(
    texts: pa.Array, window_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield bounded chunks of the concatenated texts as (offset, bytes, mask of windows within a single text)."""
    data, offsets = unpack_binary(texts)
    for start in range(0, len(data) - window_size + 1, CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES + window_size - 1]
        count = len(chunk) - window_size + 1
        ends = (
            offsets[slice(*offsets.searchsorted([start, start + len(chunk)]))] - start
        )
        yield start, chunk, ~coverage_mask(
            np.maximum(ends - window_size + 1, 0), np.minimum(ends, count), count
        )


@dataclass(frozen=True)
class SuffixLayout:
    """Defines which suffixes are sorted and how they are range-partitioned.

    Attributes:
        window: minimum repeat length, in bytes.
        splitters: lower-bound keys of the ranges. Suffixes with the same key always go to the same range.
        slices: number of independent sorts across which keys are hash-partitioned. All use the same splitters.
        crowded: hashes of hot keys, which occur in too many distinct windows for one range. To avoid skew, each such
            window is sorted as its own suffix, keyed on all its bytes, which spreads them across many ranges.
    """

    window: int
    splitters: np.ndarray = field(default_factory=lambda: np.empty(0, "S1"))
    slices: int = 1
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @property
    def most_behind(self) -> int:
        return min(self.window - max(self.window // 3, 1), _MAX_LOOKBEHIND)

    @property
    def key_bytes(self) -> int:
        return self.window - self.most_behind

    @property
    def width(self) -> int:
        return RANGE_BYTES + self.window + self.most_behind + 1

    @property
    def ranges(self) -> int:
        return self.slices * (len(self.splitters) + 1)

    def fitted(
        self, sample: pa.Array, num_ranges: int, samples_per_range: int
    ) -> "SuffixLayout":
        """Return a layout with about `num_ranges` balanced ranges, fitted to a sample of distinct windows."""

        def collect_anchor_field(layout: SuffixLayout, field_name: str) -> np.ndarray:
            anchors_by_chunk = (
                layout._anchors(*chunk)
                for _, *chunk in _iter_chunks(sample, self.window)
            )
            return np.concatenate(
                [getattr(anchors, field_name) for anchors in anchors_by_chunk]
            )

        if not len(sample):
            return self
        hashes, counts = np.unique(
            collect_anchor_field(self, "hashes"), return_counts=True
        )
        layout = replace(self, crowded=hashes[counts > samples_per_range])
        splitters = np.sort(collect_anchor_field(layout, "keys"))[
            samples_per_range::samples_per_range
        ].copy()
        return replace(
            layout,
            splitters=splitters,
            slices=max(round(num_ranges / (len(splitters) + 1)), 1),
        )

    def suffixes(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's suffix records and the byte offsets of their anchors in the concatenated texts."""
        body_width = self.width - RANGE_BYTES
        for start, data, is_valid_window in _iter_chunks(texts, self.window):
            positions, lookbehind, lookahead, keys, _ = self._anchors(
                data, is_valid_window
            )
            is_lookahead = prefix_mask(lookahead, body_width)
            is_lookbehind = (
                prefix_mask(lookahead + lookbehind, body_width) ^ is_lookahead
            )
            body = _rows(data, positions, body_width) * is_lookahead
            body |= (
                _rows(data[::-1], len(data) - positions - lookahead, body_width)
                * is_lookbehind
            )
            body[np.arange(len(body)), lookahead + lookbehind] = lookbehind + 1
            yield as_strings(
                np.hstack([as_matrix(self._range_of(keys).astype(">u4")), body])
            ), start + positions

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum key hash, with the position of its first occurrence in the low bits."""
        num_keys = len(data) - self.key_bytes + 1
        words = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
        hashes = np.ones(num_keys, np.uint64)
        for offset in range(0, self.key_bytes, 8):
            hashes += words[offset : offset + num_keys] & np.uint64(
                256 ** min(self.key_bytes - offset, 8) - 1
            )
            hashes *= _HASH_MULTIPLIER
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            num_keys, dtype=np.uint64
        )
        span = 1
        while step := min(span, self.most_behind + 1 - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        return minimizers

    def _anchors(self, data: np.ndarray, is_valid_window: np.ndarray) -> _Anchors:
        minimizers = self._least_hashes(data)
        anchor_ids = (
            (minimizers & (2**_POSITION_BITS - 1)).astype(np.int32) + 1
        ) * is_valid_window
        starts, ends = find_runs(anchor_ids, np.array([0, len(anchor_ids)]))
        is_hot_key = np.isin(minimizers[starts] >> _POSITION_BITS, self.crowded)
        if is_hot_key.any():
            is_hot_window = coverage_mask(
                starts[is_hot_key], ends[is_hot_key], len(anchor_ids)
            )
            starts, ends = find_runs(
                anchor_ids,
                np.append(np.flatnonzero(is_hot_window), [0, len(anchor_ids)]),
            )
            is_hot_key = is_hot_window[starts]
        positions = np.where(is_hot_key, starts, anchor_ids[starts] - 1)
        key_mask = prefix_mask(
            np.where(is_hot_key, self.window, self.key_bytes), self.window
        )
        keys = as_strings(_rows(data, positions, self.window) * key_mask)
        return _Anchors(
            positions,
            positions - starts,
            ends - 1 + self.window - positions,
            keys,
            minimizers[starts] >> _POSITION_BITS,
        )

    def _range_of(self, keys: np.ndarray) -> np.ndarray:
        range_ids = self.splitters.searchsorted(keys, "right")
        if self.slices > 1:
            hashes = mix64(
                as_matrix(keys) @ mix64(np.arange(1, self.window + 1, dtype=np.uint64))
            )
            range_ids += (hashes % self.slices).astype(np.int64) * (
                len(self.splitters) + 1
            )
        return range_ids


def range_numbers(suffixes: np.ndarray) -> np.ndarray:
    return as_matrix(suffixes)[:, :RANGE_BYTES].view(">u4")[:, 0].astype(np.int64)


def suffix_extents(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lookbehind and lookahead lengths of each suffix record, in bytes."""
    last_index = np.strings.str_len(suffixes) - 1
    lookbehind = (
        as_matrix(suffixes)[np.arange(len(suffixes)), last_index].astype(np.int64) - 1
    )
    return lookbehind, last_index - RANGE_BYTES - lookbehind


def _max_common_prefix_lengths(lcp: np.ndarray) -> np.ndarray:
    """Return the length of each sorted string's longest common prefix (LCP) with any other string."""
    return np.maximum(lcp, np.roll(lcp, -1))


def repeated_extents(
    run: Runs, min_ids: np.ndarray, layout: SuffixLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the extents, before and after each anchor, of its windows that also occur in a suffix with a smaller id.

    All windows of an anchor overlap, so the two extents describe their union. Both are zero if there are no such windows.
    """
    repeat_behind, repeat_ahead = np.zeros((2, len(run.strings)), np.int64)
    candidates = np.flatnonzero(
        _max_common_prefix_lengths(run.shared) >= RANGE_BYTES + layout.key_bytes
    )
    suffixes = run.strings[candidates]
    lcp_ahead = run.shared[candidates] - RANGE_BYTES
    ids = min_ids[candidates]
    lookbehind, lookahead = suffix_extents(suffixes)

    # Also sort the lookbehind bytes within each group of suffixes that share a key.
    key_ids = np.cumsum(lcp_ahead < layout.key_bytes).astype(">u4")
    tails = _rows(
        suffixes.view(np.uint8),
        np.arange(len(candidates)) * layout.width + RANGE_BYTES + lookahead,
        layout.width,
    )
    lookbehind_keys = as_strings(
        np.hstack([as_matrix(key_ids), tails[:, : layout.most_behind]])
    )
    order = np.argsort(lookbehind_keys)
    lcp_behind = common_prefix_lengths(lookbehind_keys[order]) - key_ids.itemsize
    rank = np.argsort(order)
    max_behind = np.minimum(lookbehind, _max_common_prefix_lengths(lcp_behind)[rank])
    max_ahead = np.minimum(lookahead, _max_common_prefix_lengths(lcp_ahead))

    for offset in range(layout.most_behind + 1):
        eligible = np.flatnonzero(
            (max_behind >= offset) & (max_ahead >= layout.window - offset)
        )
        ahead_groups = np.cumsum(lcp_ahead < layout.window - offset)[eligible]
        behind_groups = np.cumsum(lcp_behind < offset)[rank[eligible]]
        window_ids = np.unique(ahead_groups << 32 | behind_groups, return_inverse=True)[
            1
        ]
        duplicates = candidates[
            eligible[
                ids[eligible] > min_id_per_group(window_ids, ids[eligible])[window_ids]
            ]
        ]
        repeat_behind[duplicates] = offset
        repeat_ahead[duplicates] = np.maximum(
            repeat_ahead[duplicates], layout.window - offset
        )
    return repeat_behind, repeat_ahead


def min_id_per_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each group. Groups are numbered from zero."""
    min_ids = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids
