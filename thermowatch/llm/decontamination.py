"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Every document window is looked up in that set, and
each hit is verified by exact word comparison. The documents are never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.arrays import (
    coverage_mask,
    to_list_array,
    lengths_to_offsets,
    ranges,
    row_sums,
)
from thermowatch.llm.batches import WorkerSingleton, add_computed, flat_map
from thermowatch.llm.columns import SPANS_TYPE, temp_column_name, sanitise_text
from thermowatch.llm.words import ALPHANUMERIC, Words
from thermowatch.sources.scratch import materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_WINDOW = 48


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left * 2**32 + right), 2**32)


class _BenchmarkWindowIndex:
    """Inverted index from each distinct benchmark window to the items that contain it."""

    def __init__(self, windows: pa.Table):
        windows = windows.sort_by([("hash", "ascending"), ("phrase", "ascending")])
        encoded_phrases = (
            windows["phrase"]
            .combine_chunks()
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        self._phrases = encoded_phrases.dictionary
        self._item_offsets = lengths_to_offsets(
            np.bincount(encoded_phrases.indices.to_numpy())
        )
        self._hashes = windows["hash"].to_numpy()[self._item_offsets[:-1]]
        self._items = (
            windows["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self._sizes = pc.unique(windows["size"]).to_pylist()
        self._occupied = np.zeros(2 ** (8 * len(self._hashes)).bit_length(), bool)
        self._occupied[self._hashes & (len(self._occupied) - 1)] = True

    def _occurrences(self, words: Words, size: int) -> np.ndarray:
        """Return the start and end word offsets and the window id of each match of an indexed `size`-word window."""
        start, end = words.windows(size)
        hashes = words.phrase_hashes(start, end)
        prefiltered = np.flatnonzero(self._occupied[hashes & (len(self._occupied) - 1)])
        low, high = (
            np.searchsorted(self._hashes, hashes[prefiltered], side)
            for side in ("left", "right")
        )
        hits = prefiltered[low < high]
        candidates = np.unique(ranges(low, high - low))
        indices = (
            pc.index_in(
                words.phrases(start[hits], end[hits]), self._phrases.take(candidates)
            )
            .fill_null(-1)
            .to_numpy()
        )
        verified = hits[indices >= 0]
        return np.stack(
            [start[verified], end[verified], candidates[indices[indices >= 0]]]
        )

    def scan(self, words: Words) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words covered by matching windows, and the matching item ids for each text."""
        matches = [self._occurrences(words, size) for size in self._sizes]
        start, end, window_ids = np.concatenate(
            [np.empty((3, 0), np.int64), *matches], axis=1
        )
        rows, window_ids = _distinct_pairs(words.texts[start], window_ids)
        counts = self._item_offsets[window_ids + 1] - self._item_offsets[window_ids]
        items = self._items.indices.to_numpy()[
            ranges(self._item_offsets[window_ids], counts)
        ]
        rows, items = _distinct_pairs(np.repeat(rows, counts), items)
        item_ids = to_list_array(
            self._items.dictionary.take(items),
            np.searchsorted(rows, np.arange(len(words.offsets))),
        )
        return coverage_mask(start, end, len(words)), item_ids


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def extract_windows(texts: pa.Array, item_ids: pa.Array) -> list:
        words = Words(texts, ALPHANUMERIC)
        start, end = words.windows(window_words, short_texts=True)
        window_item_ids = item_ids.take(words.texts[start])
        return [
            words.phrase_hashes(start, end),
            words.phrases(start, end),
            end - start,
            window_item_ids,
        ]

    items = benchmark.select(
        sanitise_text().alias("text"), F.col("item_id").cast("string")
    )
    return flat_map(
        items, "hash long, phrase binary, size int, item_id string", extract_windows
    )


def _match_windows(documents: DataFrame, windows: pa.Table, hits_col: str) -> DataFrame:
    """Match one shard of windows, accumulating matched word positions in `hits_col` and matched items in `item_ids`."""
    window_index = WorkerSingleton(
        documents.sparkSession, _BenchmarkWindowIndex, windows
    )

    def scan(texts: pa.Array, prior_hits: pa.ListArray) -> list:
        words = Words(texts, ALPHANUMERIC)
        is_hit, item_ids = window_index.get().scan(words)
        is_hit[
            np.repeat(words.offsets[:-1], prior_hits.value_lengths())
            + prior_hits.flatten().to_numpy()
        ] = True
        n_hit = row_sums(is_hit, words.offsets)
        positions = to_list_array(
            np.flatnonzero(is_hit) - np.repeat(words.offsets[:-1], n_hit),
            lengths_to_offsets(n_hit),
        )
        return [np.diff(words.offsets), n_hit, words.spans(is_hit), positions, item_ids]

    new_ids_col = temp_column_name()
    schema = f"n_words long, n_hit long, spans {SPANS_TYPE}, {hits_col} array<int>, {new_ids_col} array<string>"
    scanned = add_computed(documents, schema, scan, sanitise_text(), F.col(hits_col))
    return scanned.withColumn("item_ids", F.array_union("item_ids", new_ids_col)).drop(
        new_ids_col
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `spans` and `item_ids`, describing overlap with benchmark items (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item, or the whole item if it is shorter. A document word counts as a hit if a matching
    window covers it. `item_ids` lists the matching items as sorted, distinct strings.

    Null and empty texts have no words, in either table. Items with a null id produce hits but are omitted from
    `item_ids`, and items that share an id count as one. Duplicate documents get identical results. If the estimated
    size of the windows exceeds `broadcast_bytes`, they are sharded and the documents are scanned once per shard. Long
    texts are never split. Empty input returns no rows, and an empty benchmark produces no hits.
    """
    windows = materialize(_benchmark_windows(benchmark, window_words))
    window_bytes = (
        _BYTES_PER_WINDOW
        + F.octet_length("phrase")
        + F.zeroifnull(F.octet_length("item_id"))
    )
    n_shards = math.ceil(
        (windows.agg(F.sum(window_bytes)).first()[0] or 1) / broadcast_bytes
    )
    window_shard = F.pmod(F.xxhash64("hash", "item_id"), F.lit(n_shards))

    hits_col = temp_column_name()
    initial_columns = {
        "item_ids": F.array().cast("array<string>"),
        hits_col: F.array().cast("array<int>"),
    }
    scanned = documents.withColumns(initial_columns)
    for shard in range(n_shards):
        # Materialize between scans so that an executor holds only one shard at a time.
        scanned = materialize(scanned) if shard else scanned
        scanned = _match_windows(
            scanned,
            windows.filter(window_shard == shard).distinct().toArrow(),
            hits_col,
        )
    return scanned.withColumn(
        "item_ids", F.sort_array(F.array_compact("item_ids"))
    ).drop(hits_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no `find_contamination` hits, with their columns unchanged."""
    scanned = find_contamination(
        documents.select("text", F.struct("*").alias("document")),
        benchmark,
        window_words,
    )
    return scanned.filter(F.col("n_hit") == 0).select("document.*")


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    def remove_from_text(text: str, text_spans: list[dict]) -> str:
        boundaries = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        return "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    return [list(map(remove_from_text, texts.to_pylist(), spans.to_pylist()))]


def remove_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the `find_contamination` spans from `text`, keeping all rows. Clean and null texts are unchanged."""
    scanned = find_contamination(
        documents.select("text", F.struct("*").alias("document")),
        benchmark,
        window_words,
    )
    has_hits = F.col("n_hit") > 0
    cleaned = add_computed(
        scanned,
        "rest string",
        _remove_spans,
        F.when(has_hits, sanitise_text()).otherwise(""),
        F.col("spans"),
    )
    document = F.col("document").withField(
        "text", F.when(has_hits, F.col("rest")).otherwise(F.col("text"))
    )
    return cleaned.select(document.alias("document")).select("document.*")
