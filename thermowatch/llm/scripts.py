"""Tokenize text into single-script words and extract their character n-grams."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermowatch.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    row_sums,
    find_runs,
    unpack_binary,
)

# Unicode blocks per script, as inclusive code point ranges. Letters outside these blocks fall back to "other".
SCRIPT_RANGES = {
    "other": [(0, sys.maxunicode)],
    "Latin": [(0x41, 0x36F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids start at 1. A combining mark is encoded as its script id plus `_MARK`.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 1
_MARK = 0x80

GRAM_ORDERS = 4
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def character_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Anything other than a letter or mark maps to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    categories = np.frombuffer(
        "".join(
            unicodedata.category(chr(code))[0] for code in range(len(table))
        ).encode(),
        "S1",
    )
    return np.select([categories == b"L", categories == b"M"], [table, table | _MARK])


class ScriptWords:
    """The lowercased words in a batch of texts, indexed across the whole batch.

    `starts`, `ends` and `text_offsets` are in code points. Text `t` spans words `offsets[t]` to `offsets[t + 1]`.
    `forms` maps each word to the id of its distinct spelling, and `form_scripts` holds each form's script id.
    """

    def __init__(self, texts: pa.Array, script_table: np.ndarray):
        codes = np.frombuffer(
            str(unpack_binary(pc.utf8_lower(texts))[0], "utf-8").encode("utf-32-le"),
            "<u4",
        )
        self.text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        char_classes = script_table.take(codes)
        self.starts, self.ends = find_runs(
            char_classes & (_MARK - 1), self.text_offsets
        )
        marks = np.flatnonzero(char_classes >= _MARK)
        has_letter = (
            np.searchsorted(marks, self.ends) - np.searchsorted(marks, self.starts)
            < self.ends - self.starts
        )
        self.starts, self.ends = self.starts[has_letter], self.ends[has_letter]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

        words_and_gaps = pack_binary(
            codes, np.append(np.column_stack([self.starts, self.ends]), len(codes))
        )
        encoded = words_and_gaps.take(
            2 * np.arange(len(self.starts))
        ).dictionary_encode()
        self.forms = encoded.indices.to_numpy()
        spellings, offsets = unpack_binary(encoded.dictionary)
        self._spellings = spellings.view("<u4")
        self._form_offsets = offsets // 4
        self.form_scripts = script_table[self._spellings[self._form_offsets[:-1]]] & (
            _MARK - 1
        )

    def grams(self, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed n-grams of the space-padded forms as `buckets[n - 1, position]`, plus per-form offsets.

        Bucket 0 means there is no n-gram at that position.
        """
        padded = np.insert(
            self._spellings, np.repeat(self._form_offsets, 2)[1:-1], ord(" ")
        )
        offsets = self._form_offsets + 2 * np.arange(len(self._form_offsets))
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(padded))
        hashes = np.zeros(len(padded), np.uint32)
        buckets = []
        for order in range(1, GRAM_ORDERS + 1):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(padded, 1 - order)
            ) * _GRAM_MULTIPLIER
            buckets.append((hashes >> (32 - hash_bits)) * (remaining >= order))
        return np.stack(buckets), offsets

    def form_scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights[bucket]` over the n-grams of each form."""
        buckets, offsets = self.grams(len(weights).bit_length() - 1)
        return row_sums(
            sum(weights.take(order_buckets, axis=0) for order_buckets in buckets),
            offsets,
        )
