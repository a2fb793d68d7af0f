"""Check weights, scores and ranks against a reference that hashes joined n-grams. All texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    ascii_lower,
    create_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from thermowatch.llm import resampling
from thermowatch.llm.queries import resampled_documents
from thermowatch.llm.resampling import (
    NgramFeatures,
    add_weights,
    sample_documents,
    resample_documents,
)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def hash_ngrams(text: str | None, features: NgramFeatures) -> list[int]:
    words = tokenize_words(text)
    lengths = range(features.shortest, features.longest + 1)
    ngrams = (
        " ".join(words[start : start + length])
        for length in lengths
        for start in range(len(words) - length + 1)
    )
    return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]


def gumbel_noise(doc_id: int | None) -> int:
    hash_value = int(
        hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
            :8
        ],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 4294967296)))


def reference_resampling(
    documents: list[tuple],
    target: list[tuple],
    features: NgramFeatures = NgramFeatures(),
    percent: int = 10,
):
    source_counts, target_counts = (
        Counter(b for row in rows for b in hash_ngrams(row[1], features))
        for rows in (documents, target)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    rows = []
    for doc_id, text, *_ in documents:
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in hash_ngrams(text, features)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        rows.append(
            [
                doc_id,
                len(tokenize_words(text)),
                len(ratios),
                weight,
                weight + gumbel_noise(doc_id),
                None,
            ]
        )
    eligible = sorted(
        (row for row in rows if row[1] >= 20),
        key=lambda row: (-row[4], row[0] is None, row[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return list(map(tuple, rows))


def test_resampled_documents_match_reference(spark, corpus):
    expected = reference_resampling(read_rows(corpus), read_rows(corpus, "benchmark"))
    assert sum(row[5] is not None for row in expected) > 80
    assert_same_rows(
        resampled_documents(spark, corpus).toArrow(),
        [(row[0], *row[2:], row[1]) for row in expected],
    )


@pytest.mark.parametrize(
    "target",
    [[], [(1, generate_text(9005, 30)), (2, None)]],
    ids=["no target", "target"],
)
def test_longer_ngrams_match_reference_on_edge_cases(spark, target):
    features = NgramFeatures(2, 3, 97)
    documents = make_edge_case_documents()
    sampled_df = resample_documents(
        with_conflicting_columns(create_dataframe(spark, documents)),
        create_dataframe(spark, target, "benchmark"),
        features,
        100,
    )
    assert_same_rows(
        sampled_df.toArrow(), reference_resampling(documents, target, features, 100)
    )


@given(
    st.text("aB9 .\n\x1cé\u00a0", max_size=60),
    st.integers(1, 3),
    st.integers(0, 3),
    st.integers(1, 20),
)
def test_incremental_checksums_match_joined_ngrams_for_any_chunk_size(
    text, min_length, extra_length, chunk_bytes
):
    features = NgramFeatures(min_length, min_length + extra_length, 2**22)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(resampling, "CHUNK_BYTES", chunk_bytes)
        chunks = list(features.of(text.encode()))
    assert sum(count for count, _ in chunks) == len(tokenize_words(text))
    assert sorted(bucket for _, buckets in chunks for bucket in buckets) == sorted(
        hash_ngrams(text, features)
    )


def test_breaks_score_ties_by_lowest_id_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (doc_id, 20, -gumbel_noise(doc_id)) for doc_id in [None, *range(200, 0, -1)]
    ] + [(0, 19, 10**6)]
    sampled_df = sample_documents(
        session.createDataFrame(rows, "doc_id long, n_words long, weight long"),
        percent=60,
    )
    expected = [
        (doc_id, doc_id if doc_id and doc_id <= 120 else None) for doc_id, _, _ in rows
    ]
    assert_same_rows(sampled_df.select("doc_id", "rank").toArrow(), expected)


def test_samples_documents_similar_to_target(spark):
    documents = [
        (doc_id, generate_text(doc_id, 40, "ab" if doc_id % 10 == 3 else "xyz"))
        for doc_id in range(200)
    ]
    sampled_df = resample_documents(
        create_dataframe(spark, documents),
        create_dataframe(spark, [(1, generate_text(-1, 2000, "ab"))], "benchmark"),
    )
    assert {row.doc_id for row in sampled_df.dropna().collect()} == set(
        range(3, 200, 10)
    )


def test_preserves_extra_columns(spark):
    weighted_df = add_weights(
        with_conflicting_columns(create_dataframe(spark, [(1, generate_text(1, 30))])),
        [1] * 10_000,
    )
    assert_conflicting_columns_preserved(
        sample_documents(weighted_df), "n_words", "score"
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert resampled_documents(spark, empty_corpus).collect() == []
