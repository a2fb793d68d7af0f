"""Test language identification on held-out documents, and Viterbi decoding against a reference implementation."""

import random
import re
import tracemalloc
import zlib
from dataclasses import replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from thermowatch.llm import language_id
from thermowatch.llm.batches import split_batches
from thermowatch.llm.language_id import identify_languages, train_language_profiles
from thermowatch.llm.queries import document_languages
from thermowatch.llm.viterbi import viterbi_decode

# Synthetic languages, each with a different alphabet.
ALPHABETS = {"first": "aeibcdfg", "second": "aeouklmn", "third": "аеибвгдж"}


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def report(spark, corpus):
    return document_languages(spark, corpus).toArrow()


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_text(seed, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    return train_language_profiles(
        with_conflicting_columns(
            create_dataframe(spark, [*rows, (1, "123", "digits")])
        ),
        documents_per_language=20,
    )


@pytest.mark.parametrize(
    ("labels", "penalty"), [(1, 5), (2, 0), (3, 12), (4, 40), (3, 100_000)]
)
def test_viterbi_finds_optimal_path(labels, penalty):
    offsets = np.array([0, 0, 1, 128, 130, 130, 1500, 1537])
    scores = np.random.default_rng(penalty).integers(
        -9, 1, (labels, offsets[-1]), dtype=np.int32
    )
    decoded = viterbi_decode(scores, offsets, penalty)
    for start, end in pairwise(offsets):
        best_scores = np.zeros(labels, int)
        for position in range(start, end):
            best_scores = (best_scores - penalty * (1 - np.eye(labels, dtype=int))).max(
                axis=1
            ) + scores[:, position]
        path = decoded[start:end]
        assert (
            scores[path, np.arange(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def test_held_out_accuracy(sample, report):
    true_labels = {
        doc_id: lang for doc_id, _, lang, _ in read_rows(sample) if is_held_out(doc_id)
    }
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in report.to_pylist()
        if row["doc_id"] in true_labels
    ]
    assert len(is_correct) > 300 and np.mean(is_correct) > 0.98


def test_only_texts_without_letters_are_undetermined(corpus, report):
    expected = [
        (row[0], is_held_out(row[0]), not any(map(str.isalpha, row[1] or "")))
        for row in read_rows(corpus)
    ]
    undetermined = [[lang == "und" for lang in report["lang_pred"].to_pylist()]]
    assert_same_rows(
        report.select(["doc_id", "held_out"]).append_column(
            "undetermined", undetermined
        ),
        expected,
    )
    assert all(0 <= score <= 1 for score in report["score"].to_pylist())


def test_held_out_labels_and_sources_do_not_affect_predictions(
    spark, corpus, report, tmp_path
):
    rows = [
        (doc_id, text, "changed" if is_held_out(doc_id) else lang, "changed")
        for doc_id, text, lang, _ in read_rows(corpus)
    ]
    assert_same_rows(
        document_languages(spark, write_corpus(tmp_path, documents=rows)).toArrow(),
        report,
    )


def test_spans_in_mixed_language_texts(spark, profiles):
    first, second, third = (
        generate_text(99, count, alphabet)
        for alphabet, count in zip(ALPHABETS.values(), (30, 90, 1))
    )
    texts = [
        f"\U0001f600 {first}. {second.upper()}, {third}!",
        f"{first} klmnou {first}",
        "ελληνικά",
        "\u0301 42",
    ]
    mixed, loanword, unknown_script, combining_mark = sorted(
        identify_languages(
            create_dataframe(spark, list(enumerate(texts))), profiles
        ).collect()
    )
    segments = [
        (span.lang, mixed.text[span.start : span.end].lower()) for span in mixed.spans
    ]
    assert segments == [("first", first), ("second", second), ("third", third)]
    assert (mixed.lang_pred, mixed.score) == ("second", pytest.approx(0.75, abs=0.06))
    assert [span.lang for span in loanword.spans] == ["first"]
    assert (unknown_script.lang_pred, unknown_script.score) == ("first", 0)
    assert (combining_mark.lang_pred, combining_mark.score, combining_mark.spans) == (
        "und",
        0,
        [],
    )


def reference_word_scores(word: str, profiles) -> np.ndarray:
    padded = f" {word} "
    scores = np.zeros(len(ALPHABETS))
    for start in range(len(padded)):
        ngram_hash = 0
        for char in padded[start : start + 4]:
            ngram_hash = (
                ((ngram_hash ^ ngram_hash >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            )
            scores += profiles.weights[ngram_hash >> 15]
    same_script = np.array(
        [alphabet.isascii() == word.isascii() for alphabet in ALPHABETS.values()]
    )
    return np.where(
        same_script,
        np.rint(np.maximum(scores - scores[same_script].max(), -8) * 256) / 256,
        -np.inf,
    )


def reference_language_id(text: str, profiles) -> tuple:
    """Return the language, score and spans using standard word-level Viterbi decoding with explicit paths."""
    words, paths = list(re.finditer(r"\S+", text)), [(0.0, [])] * len(ALPHABETS)
    scores = [reference_word_scores(word[0], profiles) for word in words]
    for word_scores in scores:
        best_score, best_labels = max(paths, key=lambda path: path[0])
        predecessors = [
            path if path[0] >= best_score - 12 else (best_score - 12, best_labels)
            for path in paths
        ]
        paths = [
            (total + word_scores[label], [*labels, label])
            for label, (total, labels) in enumerate(predecessors)
        ]
    labelled = list(zip(max(paths, key=lambda path: path[0])[1], words, scores))
    letter_counts = [
        sum(len(word[0]) for label, word, _ in labelled if label == candidate)
        for candidate in range(len(ALPHABETS))
    ]
    dominant_label = letter_counts.index(max(letter_counts))
    totals = sum(
        word_scores for label, _, word_scores in labelled if label == dominant_label
    )
    runs = [list(run) for _, run in groupby(labelled, key=lambda entry: entry[0])]
    spans = [
        (run[0][1].start(), run[-1][1].end(), profiles.languages[run[0][0]])
        for run in runs
    ]
    return (
        profiles.languages[dominant_label],
        max(letter_counts)
        / sum(letter_counts)
        / np.exp(totals - totals[dominant_label]).sum(),
        spans,
    )


def test_languages_scores_and_spans_match_reference(spark, profiles):
    rng = random.Random(1)
    alphabets = [*ALPHABETS.values(), "ae", "aeibkl"]
    segments = (
        generate_text(seed, rng.randint(1, 12), rng.choice(alphabets))
        for seed in range(1000, 9000)
    )
    texts = [
        " ".join(next(segments) for _ in range(rng.randint(1, 6))) for _ in range(300)
    ]
    for row in identify_languages(
        create_dataframe(spark, list(enumerate(texts))), profiles
    ).collect():
        lang, score, spans = reference_language_id(row.text, profiles)
        assert (row.lang_pred, row.score, list(map(tuple, row.spans))) == (
            lang,
            pytest.approx(score, abs=1e-3),
            spans,
        )


def test_peak_memory_is_bounded_with_100_languages(spark, profiles, monkeypatch):
    def measure_peak_bytes(_df, _schema, kernel, size) -> int:
        tracemalloc.start()
        for batch in split_batches(
            [
                pa.record_batch(
                    {"text": [generate_text(seed, 400) for seed in range(150)]}
                )
            ],
            size,
        ):
            kernel(batch[0])
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    language_indices = np.arange(100) % 2
    large_profiles = replace(
        profiles,
        weights=profiles.weights[:, language_indices].copy(),
        candidates=profiles.candidates[:, language_indices],
    )
    monkeypatch.setattr(language_id, "add_computed", measure_peak_bytes)
    peak_bytes = identify_languages(
        create_dataframe(spark, []),
        replace(large_profiles, languages=list(map(str, range(100)))),
    )
    assert peak_bytes - large_profiles.weights.nbytes < 100e6


def test_conflicting_columns_and_empty_tables(spark, profiles, empty_corpus):
    documents_df = create_dataframe(spark, [(1, "abc")])
    assert profiles.languages == list(ALPHABETS)
    assert_conflicting_columns_preserved(
        identify_languages(with_conflicting_columns(documents_df), profiles),
        "score",
        "spans",
    )
    assert (
        identify_languages(documents_df, train_language_profiles(documents_df))
        .first()
        .lang_pred
        == "und"
    )
    assert document_languages(spark, empty_corpus).collect() == []
