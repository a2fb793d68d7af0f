"""Represent the words in a batch of texts as array offsets, to avoid allocating a Python object per word."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from thermowatch.llm.arrays import (
    coverage_mask,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    ranges,
    find_runs,
    to_struct_array,
    unpack_binary,
)

_LONG_WORD_BYTES = 48
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """The words (runs of `word_bytes`) in a batch of texts, indexed across the whole batch.

    Word `i` spans bytes `starts[i]` to `ends[i]` of `data`, and text `t` contains words `offsets[t]` to
    `offsets[t + 1]`. With `fold_case`, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, fold_case: bool = True
    ):
        self._source, self._text_offsets = unpack_binary(texts)
        content = (
            self._source.tobytes().lower() if fold_case else self._source.tobytes()
        )
        self.data = np.frombuffer(content + bytes(8), np.uint8)
        self.starts, self.ends = find_runs(
            np.frombuffer(content.translate(word_bytes), bool), self._text_offsets
        )
        self.offsets = np.searchsorted(self.starts, self._text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, vectorized across words in eight-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(lengths.astype(np.uint64))
            ^ blocks[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ blocks[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
            for i in pending
        ]
        return hashes

    def windows(
        self, size: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word indices of every sliding window of `size` words within a text.

        With `short_texts`, a text with at least one word but fewer than `size` yields a single window.
        """
        start_indices = np.arange(len(self))
        text_ends = self.offsets[1:][self.texts]
        is_valid = start_indices + size <= text_ends
        if short_texts:
            is_valid[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        return (
            start_indices[is_valid],
            np.minimum(start_indices + size, text_ends)[is_valid],
        )

    def phrase_hashes(
        self, start_indices: np.ndarray, end_indices: np.ndarray, family: int = 0
    ) -> np.ndarray:
        """Return a position-independent 64-bit hash of each word range. `family` (0 or 1) selects the hash function."""
        base = _HASH_BASES[family]
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * _powers(base, len(self)))]
        )
        return mix64(
            (prefix_sums[end_indices] - prefix_sums[start_indices])
            * _powers(pow(base, -1, 2**64), len(self))[start_indices]
        ).view(np.int64)

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Return the words in each range, joined by single spaces."""
        words_and_gaps = pack_binary(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        words = words_and_gaps.take(
            2 * ranges(start_indices, end_indices - start_indices)
        )
        return pc.binary_join(
            to_list_array(words, lengths_to_offsets(end_indices - start_indices)),
            pa.scalar(b" ", pa.large_binary()),
        )

    def spans(self, word_mask: np.ndarray) -> pa.ListArray:
        """Return, for each text, the character spans of consecutive words selected by `word_mask`."""
        start_indices, end_indices = find_runs(word_mask, self.offsets)
        continuation_offsets = np.flatnonzero(self._source & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self._text_offsets[self.texts[start_indices]],
                self.starts[start_indices],
                self.ends[end_indices - 1],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return to_list_array(
            to_struct_array(start=starts - text_starts, end=ends - text_starts),
            np.searchsorted(start_indices, self.offsets),
        )

    def without(self, word_mask: np.ndarray) -> pa.LargeBinaryArray:
        """Return the original texts with the spans selected by `word_mask` removed."""
        start_indices, end_indices = find_runs(word_mask, self.offsets)
        starts = self.starts[start_indices]
        ends = self.ends[end_indices - 1]
        bytes_removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(start_indices, self.offsets)
        ]
        return pack_binary(
            self._source[~coverage_mask(starts, ends, len(self._source))],
            self._text_offsets - bytes_removed_before,
        )
