"""Deduplicate passages across and within documents using content-defined chunking.

A rolling gear hash is computed over each text. In every window of `max_chunk_words` word ends, the one with the minimum
hash becomes a chunk boundary. Boundaries therefore depend only on nearby words: a passage is chunked the same way
wherever it appears, and an insertion affects only adjacent chunks. Short chunks would often match by chance, so each
digest also covers the following chunks until it spans enough words to indicate a true duplicate. Chunks are then
deduplicated by that digest.

Repeats rarely start or end on a chunk boundary, so sliding windows of that length are compared at every word around the
matched chunks to extend each repeat to its exact boundaries.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.arrays import coverage_mask, mix64, lengths_to_offsets, row_sums
from thermowatch.llm.batches import add_computed, flat_map
from thermowatch.llm.columns import SPANS_TYPE, row_key, temp_column_name, sanitise_text
from thermowatch.llm.sparse_joins import sparse_inner_join, sparse_left_join
from thermowatch.llm.words import NOT_SPACE, Words
from thermowatch.sources.scratch import materialize

PASSAGE_WORDS = 50
MAX_CHUNK_WORDS = 12

# hash = (hash << 4) + _GEAR[byte] in 32 bits, so only the last eight bytes count. All whitespace hashes the same.
_GEAR = mix64(
    np.arange(1, 257, dtype=np.uint64) * np.frombuffer(NOT_SPACE, np.uint8) + 1
).astype(np.uint32)
_GEAR_SHIFT = 4
# Maximum number of word ends at the start of a passage whose hash still depends on the preceding text.
_WARM_UP_WORDS = 4
_DIGESTS = "digest long, check int, doc_id long, text_hash long, first int, end int, first_in_text boolean"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each byte. Each iteration doubles the number of bytes covered."""
    hashes = _GEAR.take(data)
    for distance in (1, 2, 4):
        hashes[distance:] += hashes[:-distance] << (_GEAR_SHIFT * distance)
    return hashes


def find_chunk_boundaries(words: Words, max_chunk_words: int) -> np.ndarray:
    """Return each chunk's starting word index, plus the end of the last chunk. Every text starts a new chunk."""
    is_boundary = np.zeros(len(words) + 1, bool)
    is_boundary[words.offsets] = True
    window_starts, _ = words.windows(max_chunk_words)
    if len(window_starts):
        min_hash_offsets = sliding_window_view(
            gear_hashes(words.data)[words.ends - 1], max_chunk_words
        ).argmin(axis=1)
        is_boundary[window_starts + min_hash_offsets[window_starts] + 1] = True
    return np.flatnonzero(is_boundary)


def _hash_spans(
    words: Words, documents: pa.StructArray, starts: np.ndarray, ends: np.ndarray
) -> list:
    text_indices = words.texts[starts]
    digest = words.phrase_hashes(starts, ends)
    checksum = words.phrase_hashes(starts, ends, family=1).astype(np.int32)
    first_in_text = np.zeros(len(starts), bool)
    first_in_text[np.unique(digest + text_indices, return_index=True)[1]] = True
    text_starts = words.offsets[text_indices]
    return [
        digest,
        checksum,
        *documents.take(text_indices).flatten(),
        starts - text_starts,
        ends - text_starts,
        first_in_text,
    ]


def _hash_chunks(
    texts: pa.Array, documents: pa.StructArray, max_chunk_words: int, digest_words: int
) -> list:
    words = Words(texts, fold_case=False)
    boundaries = find_chunk_boundaries(words, max_chunk_words)
    starts = boundaries[:-1][
        boundaries[:-1] + digest_words
        <= words.offsets[words.texts[boundaries[:-1]] + 1]
    ]
    return _hash_spans(
        words,
        documents,
        starts,
        boundaries[np.searchsorted(boundaries, starts + digest_words)],
    )


def _repeat_masks(
    words: Words, repeats: pa.ListArray, reach: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return word masks for all repeats and for later occurrences only, padding each span by `reach` words."""
    text_indices = np.repeat(
        np.arange(len(repeats)), repeats.value_lengths().fill_null(0)
    )
    text_starts = words.offsets[text_indices]
    text_ends = words.offsets[text_indices + 1]
    starts, ends, is_duplicate = map(np.asarray, repeats.flatten().flatten())
    starts = np.maximum(text_starts + starts - reach, text_starts)
    ends = np.minimum(text_starts + ends + reach, text_ends)
    return coverage_mask(starts, ends, len(words)), coverage_mask(
        starts[is_duplicate], ends[is_duplicate], len(words)
    )


def _hash_windows(
    texts: pa.Array,
    documents: pa.StructArray,
    repeats: pa.ListArray,
    size: int,
    reach: int,
    edges_only: bool,
) -> list:
    """Hash the windows within `reach` words of a repeat or, if `edges_only`, only those that would extend one."""
    words = Words(texts, fold_case=False)
    starts, ends = words.windows(size)

    def is_fully_covered(mask: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(mask)
        return prefix_sums[ends] - prefix_sums[starts] == size

    selected, near_removed = map(is_fully_covered, _repeat_masks(words, repeats, reach))
    if edges_only:
        repeated, removed = map(is_fully_covered, _repeat_masks(words, repeats))
        selected = selected & ~repeated | near_removed & ~removed
    return _hash_spans(words, documents, starts[selected], ends[selected])


def _find_duplicate_spans(digests: DataFrame) -> DataFrame:
    """Return the `document` and `span` for every occurrence of a duplicated digest."""
    duplicate_digests = materialize(
        digests.groupBy("digest", F.col("check").alias("first_check"))
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .drop("occurrences")
    )
    is_duplicate = ~(
        F.col("doc_id").eqNullSafe(F.col("first_id")) & F.col("first_in_text")
    )
    span = F.struct("first", "end", is_duplicate.alias("is_copy"))
    return (
        sparse_inner_join(digests, duplicate_digests, "digest")
        .filter(F.col("check") == F.col("first_check"))
        .select(F.struct("doc_id", "text_hash").alias("document"), span.alias("span"))
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return materialize(
        spans.groupBy("document").agg(F.collect_set("span").alias("repeats"))
    )


def _extend_repeats(
    texts: DataFrame, doc_repeats: DataFrame, size: int, reach: int
) -> DataFrame:
    """Extend each document's `repeats` with the duplicate windows at their edges.

    An edge window in one text may fall in the middle of a repeat in another, so it is matched against all windows.
    """
    matched_docs = materialize(
        sparse_inner_join(texts, doc_repeats, "document").select(
            "text", "document", "repeats"
        )
    )
    edge_windows, all_windows = (
        flat_map(
            matched_docs,
            _DIGESTS,
            partial(_hash_windows, size=size, reach=reach, edges_only=edges_only),
        )
        for edges_only in (True, False)
    )
    matches = materialize(
        sparse_inner_join(
            all_windows, materialize(edge_windows.select("digest").distinct()), "digest"
        )
    )
    return _group_spans_by_document(
        _find_duplicate_spans(matches).union(
            doc_repeats.select("document", F.explode("repeats"))
        )
    )


def _remove_repeats(texts: pa.Array, repeats: pa.ListArray) -> list:
    words = Words(texts, fold_case=False)
    repeated, removed = _repeat_masks(words, repeats)
    counts = [
        np.diff(words.offsets),
        row_sums(repeated, words.offsets),
        row_sums(removed, words.offsets),
    ]
    return [*counts, words.spans(removed), words.without(removed)]


def find_repeated_passages(
    documents: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    max_chunk_words: int = MAX_CHUNK_WORDS,
) -> DataFrame:
    """Find duplicate passages and remove all but their first occurrence. Adds:

    - `n_words`: the number of words, split on ASCII whitespace;
    - `n_repeated_words`: the number of words in repeated passages, including first occurrences;
    - `n_removed_words` and `removed_spans`: the words in later occurrences, and `clean_text` with them removed.

    Every exact repeat longer than `passage_words` words is detected in full. Repeats shorter than
    `passage_words - 2 * max_chunk_words - 2` words (24 by default) are left unchanged. The first occurrence is the
    earliest one in the document with the smallest id. Null ids sort last, and rows tied on the smallest id all keep it.
    A null text has no words and an empty `clean_text`. Very long texts are chunked in full. Empty input returns no rows.

    Only digests are shuffled for the whole corpus; a text is shuffled only if it contains a repeat.
    """
    digest_words = passage_words + 1 - _WARM_UP_WORDS - (2 * max_chunk_words - 1)
    if max_chunk_words < 1 or digest_words < 1:
        raise ValueError(
            f"chunks of up to {max_chunk_words} words cannot find every passage of {passage_words}"
        )
    texts = documents.select(sanitise_text().alias("text"), row_key().alias("document"))
    chunks = flat_map(
        texts,
        _DIGESTS,
        partial(
            _hash_chunks, max_chunk_words=max_chunk_words, digest_words=digest_words
        ),
    )
    # Any `passage_words + 1` consecutive words of a repeat contain a hashed chunk, which bounds the distance to its edges.
    doc_repeats = _extend_repeats(
        texts,
        _group_spans_by_document(_find_duplicate_spans(chunks)),
        digest_words,
        passage_words + 1 - digest_words,
    )
    join_key = temp_column_name()
    repeats_col = temp_column_name()
    keyed_repeats = doc_repeats.toDF(join_key, repeats_col)
    with_repeats = sparse_left_join(
        documents.withColumn(join_key, row_key()), keyed_repeats, join_key
    )
    schema = f"n_words long, n_repeated_words long, n_removed_words long, removed_spans {SPANS_TYPE}, clean_text string"
    return add_computed(
        with_repeats, schema, _remove_repeats, sanitise_text(), F.col(repeats_col)
    ).drop(join_key, repeats_col)
