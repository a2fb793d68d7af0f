"""Word shingling, bottom-k sketches, and estimated and exact Jaccard similarity between documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from thermowatch.llm.batches import add_computed
from thermowatch.llm.words import Words

PARITY_WORDS = 32


@dataclass(frozen=True)
class Similarity:
    """Threshold and sketch parameters for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity of a near-duplicate pair.
    percent: int = 75
    # Number of smallest shingle hashes kept in a sketch (the k in bottom-k).
    sketch_size: int = 2048
    # Length of the sketch prefix used to filter out documents with no possible match. Most never need a full sketch.
    screen_size: int = 64
    # Maximum false negative probability, per sketch size, for a pair exactly at the threshold.
    miss_chance: float = 1e-9

    def __post_init__(self):
        sizes = self.screen_size, self.sketch_size
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not all(map(self.least_shared, sizes))
        ):
            raise ValueError(
                f"these sketches cannot keep to their chance of a miss: {self}"
            )

    def least_shared(self, size: int) -> int:
        """Return the binomial lower bound on a near-duplicate pair's overlap in a union sketch of this size."""
        if self.percent == 100:
            return size
        log_p = math.log(self.percent / 100)
        log_q = math.log(1 - self.percent / 100)
        log_ratios = (
            math.log((size - count) / (count + 1)) + log_p - log_q
            for count in range(size)
        )
        pmf = map(math.exp, accumulate(log_ratios, initial=size * log_q))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with `overlap` shared shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def may_reach(
        self,
        overlap: Column,
        size: Column,
        other_size: Column,
        prefix_size: int | None = None,
    ) -> Column:
        """Check whether a pair may meet the threshold, given the overlap of its sketches or sketch prefixes."""
        return self.reached(overlap, size, other_size) | (
            overlap >= self.least_shared(prefix_size or self.sketch_size)
        )


def _hashed_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    words = Words(texts)
    window_starts, window_ends = words.windows(shingle_words, short_texts=True)
    hashes = words.phrase_hashes(window_starts, window_ends)
    for start, stop in pairwise(np.searchsorted(window_starts, words.offsets)):
        ordered = np.sort(hashes[start:stop])
        yield np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def add_screens(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Add the `size`, 128-bit `digest` and sketch prefix (`screen`) of each document's shingle set."""

    def compute_screens(texts: pa.Array) -> list:
        hash_sets = list(_hashed_sets(texts, similarity.shingle_words))
        prefixes = [hashes[: similarity.screen_size] for hashes in hash_sets]
        return [
            list(map(len, hash_sets)),
            list(map(xxhash.xxh3_128_digest, hash_sets)),
            prefixes,
        ]

    return add_computed(
        documents, "size long, digest binary, screen array<long>", compute_screens
    )


def add_sketches(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Add each document's `sketch` and a `parity` bitmap in which each sketch value toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sketches' symmetric difference.
    """

    def compute_sketches(texts: pa.Array) -> list:
        sketches = [
            hashes[: similarity.sketch_size]
            for hashes in _hashed_sets(texts, similarity.shingle_words)
        ]
        flip_counts = (
            np.bincount(values % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
            for values in sketches
        )
        return [
            sketches,
            [np.packbits(counts & 1).view(np.int64) for counts in flip_counts],
        ]

    return add_computed(
        documents, "sketch array<long>, parity array<long>", compute_sketches
    )


def union_sketch(sketch: np.ndarray, other: np.ndarray, size: int) -> tuple[int, int]:
    """Return the union sketch's shared and total value counts. Their ratio estimates the Jaccard similarity."""
    merged = np.sort(np.concatenate([sketch, other]))
    shared_idx = np.flatnonzero(merged[1:] == merged[:-1])
    return np.count_nonzero(shared_idx - np.arange(len(shared_idx)) < size), min(
        len(merged) - len(shared_idx), size
    )


def shingle_set(text: bytes, shingle_words: int) -> set[tuple]:
    """Return a text's shingles as word tuples rather than hashes. Assumes the text has at least one word."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(shingle_words)))) or {
        tuple(words)
    }
