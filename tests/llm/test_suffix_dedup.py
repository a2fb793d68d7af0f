"""Check removed bytes against a reference that indexes every byte window in a dictionary. All texts are synthetic."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from thermowatch.llm import loser_trees
from thermowatch.llm.arrays import lengths_to_offsets
from thermowatch.llm.queries import repeated_byte_spans
from thermowatch.llm.string_runs import Runs, front_code, front_decode, sort_strings
from thermowatch.llm.suffix_dedup import SortSizes, remove_repeated_bytes
from thermowatch.llm.suffixes import SuffixLayout, range_numbers

WIDTH = 21
STRINGS_STRATEGY = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"aaaaa"]), max_size=4
).map(lambda p: b"".join(p) + b"a")
RUNS_STRATEGY = st.lists(
    st.lists(STRINGS_STRATEGY, min_size=1, max_size=60), min_size=1, max_size=40
)


def reference_suffix_dedup(documents: list[tuple], size: int = 50) -> list[tuple]:
    """Return the ID, byte length, removed spans and kept bytes of each document."""
    texts = [(row[0], (row[1] or "").encode()) for row in documents]
    min_doc_id_by_window = {}
    results = []
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - size + 1):
            min_doc_id_by_window.setdefault(text[start : start + size], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - size + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[text[start : start + size]] < doc_id:
                removal_mask[start : start + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_reference(
    spark, documents: list[tuple], size: int, sort_sizes: SortSizes = SortSizes()
) -> None:
    rows = remove_repeated_bytes(
        create_dataframe(spark, documents), size, sort_sizes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_suffix_dedup(documents, size), key=repr
    )


def build_runs(string_lists: list[list[bytes]], width: int = WIDTH) -> Runs:
    runs = [sort_strings(np.array(strings, f"S{width}"))[0] for strings in string_lists]
    strings = np.concatenate([run.strings for run in runs])
    prefix_lengths = np.concatenate([run.shared for run in runs])
    return Runs(
        strings, prefix_lengths, lengths_to_offsets([len(run.strings) for run in runs])
    )


def test_repeated_byte_spans_match_reference(spark, corpus):
    expected = [
        (
            doc_id,
            length,
            length - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, length, spans, kept_bytes in reference_suffix_dedup(
            read_rows(corpus)
        )
    ]
    assert sum(row[2] > 0 for row in expected) > 100
    assert_same_rows(
        repeated_byte_spans(spark, corpus).drop("removed_spans").toArrow(), expected
    )


def test_handles_boundary_lengths_overlaps_duplicate_ids_and_split_characters(spark):
    text = generate_text(1, 80)
    documents = [
        (5, text),
        (6, f"#{text[7:56]}#"),
        (7, f"#{text[7:57]}#"),
        (8, text[100:160] + text[20:90]),
    ]
    documents += [
        (9, text[135:160] + text[20:45]),
        (10, text[:25]),
        (11, text[25:50]),
        (None, text),
        (5, text),
    ]
    documents += [
        (5, f"{text} again"),
        (12, generate_text(2, 30) * 2),
        (None, generate_text(3, 30)),
        (13, generate_text(3, 30)),
    ]
    documents += [
        (14, f"é{text[:60]}é"),
        (15, f"©{text[:60]}è"),
        (16, text[:70]),
        (16, generate_text(4, 30)),
        (17, None),
    ]
    documents += [
        (18, "\0" * 200),
        (19, "\0" * 50),
        (20, "ab" * 70_000),
        (21, "ba" * 70_000 + "c"),
    ]
    assert_matches_reference(spark, documents, 50)


@pytest.mark.parametrize(
    ("size", "sizes"),
    [
        (1, SortSizes()),
        (14, SortSizes(block_suffixes=1)),
        (
            20,
            SortSizes(
                range_bytes=2000, fan_out=4, samples_per_range=4, most_samples=40
            ),
        ),
        (
            50,
            SortSizes(
                block_suffixes=1, range_bytes=5000, fan_out=8, samples_per_range=2
            ),
        ),
        (400, SortSizes()),
    ],
)
def test_random_two_letter_texts_match_reference_for_any_sort_partitioning(
    spark, size, sizes
):
    rng, texts = random.Random(size), [""]
    for _ in range(400):
        fragments = [
            rng.choice(texts)[rng.randrange(300) :][: rng.randrange(size + 70)]
            for _ in range(4)
        ]
        texts.append(
            "".join(
                fragment + "".join(rng.choices("ab", k=rng.randrange(200)))
                for fragment in fragments
            )
        )
    assert_matches_reference(
        spark, list(zip(rng.sample(range(-500, 500), len(texts)), texts)), size, sizes
    )


def test_common_phrase_does_not_skew_range_partitions():
    phrase = "as every single one of these documents says"
    texts = [
        f"{generate_text(seed, 5)} {phrase} {generate_text(seed + 3000, 5)}".encode()
        for seed in range(3000)
    ]
    windows = sorted(
        {text[start : start + 50] for text in texts for start in range(len(text) - 49)}
    )

    def max_range_fraction(layout: SuffixLayout) -> float:
        range_ids = np.concatenate(
            [
                range_numbers(suffixes)
                for suffixes, _ in layout.suffixes(pa.array(texts))
            ]
        )
        return max(Counter(range_ids).values()) / len(range_ids)

    layout = SuffixLayout(50).fitted(
        pa.array(random.Random(1).sample(windows, 6400)), 100, 64
    )
    assert (
        max_range_fraction(layout) < 0.03
        and max_range_fraction(SuffixLayout(50, layout.splitters)) > 0.09
    )


@given(RUNS_STRATEGY)
@settings(deadline=None)
def test_merging_front_coded_runs_returns_sorted_strings_and_common_prefix_lengths(
    string_lists,
):
    runs = build_runs(string_lists)
    merged, merged_indices = loser_trees.merge_runs(
        front_decode(*front_code(runs), WIDTH)
    )
    expected = sorted({string for strings in string_lists for string in strings})
    padded = [string.ljust(WIDTH, b"\0") for string in expected]
    assert (
        merged.strings.tolist() == expected
        and merged.strings[merged_indices].tolist() == runs.strings.tolist()
    )
    assert merged.shared.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *padded], padded)
    ]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(1)
    original_compare = loser_trees._StringComparator.compare
    matched_byte_counts = []

    def compare_spy(self, left, right, known_lengths):
        prefix_lengths, right_is_smaller = original_compare(
            self, left, right, known_lengths
        )
        matched_byte_counts.append((prefix_lengths - known_lengths).sum())
        return prefix_lengths, right_is_smaller

    monkeypatch.setattr(loser_trees._StringComparator, "compare", compare_spy)
    monkeypatch.setattr(loser_trees, "_SAMPLES_PER_LANE", 10**6)
    strings = [
        b"x" * 500 + f"{number:06}".encode()
        for number in rng.sample(range(10**6), 1600)
    ]
    runs = build_runs([strings[start::16] for start in range(16)], 506)
    merged, _ = loser_trees.merge_runs(runs)
    assert sum(matched_byte_counts) == merged.shared.sum() - runs.shared.sum()


def test_preserves_extra_columns(spark):
    assert_conflicting_columns_preserved(
        remove_repeated_bytes(
            with_conflicting_columns(
                create_dataframe(
                    spark, [(1, generate_text(1, 20)), (2, generate_text(1, 20))]
                )
            )
        )
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert repeated_byte_spans(spark, empty_corpus).collect() == []
