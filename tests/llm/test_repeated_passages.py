"""Test that passage deduplication finds all long repeats, removes only repeated text and keeps the first occurrence."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from thermowatch.llm import repeated_passages
from thermowatch.llm.queries import deduplicated_passages
from thermowatch.llm.repeated_passages import (
    find_chunk_boundaries,
    find_repeated_passages,
    gear_hashes,
)
from thermowatch.llm.words import Words


def count_words_in_repeated_windows(texts: list[str], size: int) -> list[int]:
    windows = [
        list(zip(*(words[offset:] for offset in range(size))))
        for words in map(split_words, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    starts = [
        [start for start, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]
    return [
        len(
            {
                position
                for start in doc_starts
                for position in range(start, start + size)
            }
        )
        for doc_starts in starts
    ]


def test_gear_hashes_match_rolling_hash_reference():
    data = np.frombuffer(generate_text(1, 30).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 4) + int(repeated_passages._GEAR[byte])
        ) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    prefix = generate_text(1, 500)
    suffix = generate_text(2, 500)
    original, changed = (
        find_chunk_boundaries(Words(pa.array([f"{prefix}{insertion}{suffix}"])), 12)
        for insertion in (" ", " put in here ")
    )
    assert 1 <= np.diff(original).min() < np.diff(original).max() <= 12
    assert all(
        abs(boundary - 500) <= 16
        for boundary in set(original)
        ^ set(np.where(changed > 500, changed - 3, changed))
    )


def parse_spans(serialised_spans: str) -> list[tuple[int, int]]:
    return [
        (int(start), int(end))
        for start, end in re.findall(r"(\d+):(\d+)", serialised_spans)
    ]


def find_duplicate_word_positions(texts: list[str], size: int) -> list[set[int]]:
    """Return each text's word positions covered by a window already seen in the same or an earlier text."""
    seen = set()
    positions_by_text = [set() for _ in texts]
    for words, positions in zip(map(split_words, texts), positions_by_text):
        for start, window in enumerate(
            zip(*(words[offset:] for offset in range(size)))
        ):
            if window in seen:
                positions.update(range(start, start + size))
            seen.add(window)
    return positions_by_text


def test_report_is_bounded_by_long_and_short_window_repeats(spark, sample):
    doc_ids, texts = zip(*(row[:2] for row in sorted(read_rows(sample))))
    results = {
        row.doc_id: row for row in deduplicated_passages(spark, sample).collect()
    }
    lower_bounds, upper_bounds = (
        count_words_in_repeated_windows(texts, size) for size in (51, 24)
    )
    for doc_id, text, lower_bound, upper_bound in zip(
        doc_ids, texts, lower_bounds, upper_bounds
    ):
        assert results[doc_id].n_words == len(split_words(text))
        assert (
            results[doc_id].n_removed_words
            <= results[doc_id].n_repeated_words
            <= upper_bound
        )
        assert results[doc_id].has_repeat or not lower_bound
        assert results[doc_id].n_repeated_words >= lower_bound
    assert (
        sum(row.n_repeated_words for row in results.values())
        > 0.9 * sum(lower_bounds)
        > 0
    )
    for doc_id, text, required_removals, allowed_removals in zip(
        doc_ids,
        texts,
        *(find_duplicate_word_positions(texts, size) for size in (51, 24)),
    ):
        removed_offsets = {
            offset
            for start, end in parse_spans(results[doc_id].removed_spans)
            for offset in range(start, end)
        }
        words = enumerate(re.finditer(r"[^\x20\x09-\x0D]+", text))
        actual_removals = {
            position for position, word in words if word.start() in removed_offsets
        }
        assert (
            required_removals <= actual_removals <= allowed_removals
            and len(actual_removals) == results[doc_id].n_removed_words
        )
        assert results[doc_id].clean_text == "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )


def test_passages_just_over_threshold_are_removed_from_later_document_only(spark):
    rng, documents = random.Random(1), []
    for seed in range(0, 1200, 4):
        # One-letter words are the worst case: the rolling hash depends on the preceding text for the most words.
        passage = " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=51))
        for doc_id in (seed, seed + 1):
            documents.append(
                (
                    doc_id,
                    f"É{generate_text(doc_id, rng.randint(1, 30))} {passage} {generate_text(doc_id + 2, 20)}",
                )
            )
    for row in find_repeated_passages(create_dataframe(spark, documents)).collect():
        assert row.n_repeated_words == 51
        if row.doc_id % 2 == 0:
            assert (row.n_removed_words, row.removed_spans, row.clean_text) == (
                0,
                [],
                row.text,
            )
        else:
            ((start, end),) = row.removed_spans
            assert row.clean_text == row.text[:start] + row.text[end:]
            assert (
                list(map(len, row.text[start:end].split())) == [1] * row.n_removed_words
            )


def test_duplicates_and_quotations_of_duplicated_texts_are_fully_removed(spark):
    documents, expected = [], []
    for seed in range(40):
        short_text = generate_text(seed, 24 + seed)
        long_text = generate_text(100 + seed, 200)
        quotation = " ".join(long_text.split()[60 + seed : 111 + seed])
        documents += [
            short_text,
            short_text,
            long_text,
            long_text,
            f"I {quotation} I{seed}",
        ]
        expected += [short_text, "", long_text, "", f"I  I{seed}"]
    rows = (
        find_repeated_passages(create_dataframe(spark, list(enumerate(documents))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.clean_text for row in rows] == expected


def test_edge_cases_ties_and_within_document_repeats(spark):
    passage = generate_text(1, 200)
    documents = [
        *make_edge_case_documents(),
        (None, passage),
        (7, passage),
        (8, f"{generate_text(2, 100)} {generate_text(2, 100)}"),
    ]
    rows = find_repeated_passages(create_dataframe(spark, documents)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in documents
    )
    assert {row.doc_id for row in rows if row.n_repeated_words} == {
        None,
        7,
        8,
        9005,
        9010,
    }
    assert {row.doc_id for row in rows if row.n_removed_words} == {None, 8, 9010}
    assert all(
        row.clean_text == (row.text or "") for row in rows if not row.n_removed_words
    )
    assert next(row for row in rows if row.doc_id == 8).clean_text.startswith(
        generate_text(2, 100)
    )


def test_conflicting_columns_and_empty_table(spark, empty_corpus):
    assert_conflicting_columns_preserved(
        find_repeated_passages(
            with_conflicting_columns(create_dataframe(spark, [(1, "a")]))
        ),
        "n_words",
        "clean_text",
    )
    assert deduplicated_passages(spark, empty_corpus).collect() == []


def test_rejects_chunk_size_too_large_for_passage_length(spark):
    with pytest.raises(ValueError):
        find_repeated_passages(create_dataframe(spark, []), passage_words=20)
