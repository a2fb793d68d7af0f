"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    create_dataframe,
    generate_text,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from thermowatch.llm import near_duplicates
from thermowatch.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from thermowatch.llm.queries import near_duplicate_groups
from thermowatch.llm.shingles import Similarity, add_sketches, union_sketch


def reference_near_duplicates(documents: list[tuple]) -> list[tuple]:
    doc_ids = [row[0] for row in documents]
    shingle_sets = []
    for words in (split_words(ascii_lower(row[1])) for row in documents):
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    groups, inverted_index = {doc_id: {doc_id} for doc_id in doc_ids}, defaultdict(list)
    for i, shingles in (
        (i, shingles)
        for i, shingles in enumerate(shingle_sets)
        if doc_ids[i] is not None
    ):
        for j, n_shared in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if (
                100 * n_shared >= 75 * (len(shingles) + len(shingle_sets[j]) - n_shared)
                and doc_ids[j] not in groups[doc_ids[i]]
            ):
                merged_group = groups[doc_ids[i]] | groups[doc_ids[j]]
                groups |= dict.fromkeys(merged_group, merged_group)
        for shingle in shingles:
            inverted_index[shingle].append(i)
    return [
        (doc_id, len(shingles), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, shingles in zip(doc_ids, shingle_sets)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def assign_shuffled_ids(texts: list[str]) -> list[tuple]:
    return list(zip(random.Random(1).sample(range(len(texts)), len(texts)), texts))


def spy_on_pair_counts(monkeypatch, function_name: str) -> list[int]:
    """Patch a function and return a list that records its input pair count on each call."""
    counts = []
    original = getattr(near_duplicates, function_name)

    def spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, function_name, spy)
    return counts


@pytest.fixture
def candidates(monkeypatch) -> list[int]:
    return spy_on_pair_counts(monkeypatch, "_estimated")


def generate_templated_pages(n_pages: int) -> list[str]:
    """Generate 200-word pages that differ only in twelve placeholders, each with five possible values."""
    rng = random.Random(4)
    words = generate_text(6, 200).split()
    template = " ".join(
        word + "{}" * (position % 16 == 10) for position, word in enumerate(words)
    )
    return [template.format(*rng.choices("01234", k=12)) for _ in range(n_pages)]


def test_report_matches_brute_force(spark, corpus):
    expected = reference_near_duplicates(read_rows(corpus))
    assert sum(not row[-1] for row in expected) > 50
    assert_same_rows(near_duplicate_groups(spark, corpus).toArrow(), expected)


def test_transitive_matches_thresholds_short_texts_and_groups_without_original(
    spark, candidates
):
    rng = random.Random(2)
    chain_words = generate_text(1, 400).split()
    words = generate_text(2, 104).split()
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 10)]
    texts += [" ".join(words), " ".join(words[:79]), " ".join(words[26:]).upper()]
    texts += ["a b c", "A  b\nc", "a b", "a b c d e", "é", "É"]
    texts += [apply_random_edits(generate_text(3, 120), 2, rng) for _ in range(60)]
    texts += [
        apply_random_edits(generate_text(4, 150), rng.randint(1, 4), rng)[
            rng.randrange(150) :
        ]
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(5, 60)} {generate_text(100 + n_extra, n_extra)}"
        for n_extra in range(4, 30)
    ]
    documents = assign_shuffled_ids(texts)
    assert_same_rows(
        group_near_duplicates(create_dataframe(spark, documents)).toArrow(),
        reference_near_duplicates(documents),
    )
    assert len(candidates) == 2


def test_large_groups_and_shared_passage_produce_few_candidate_pairs(spark, candidates):
    rng = random.Random(3)
    texts = [generate_text(1, 80)] * 500 + [
        apply_random_edits(generate_text(2, 150), rng.randint(0, 7), rng)
        for _ in range(500)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 25)}" for seed in range(10, 510)
    ]
    documents = assign_shuffled_ids(texts)
    assert_same_rows(
        group_near_duplicates(create_dataframe(spark, documents)).toArrow(),
        reference_near_duplicates(documents),
    )
    assert sum(candidates) < len(texts)


def test_templated_pages_produce_few_candidate_pairs(spark, candidates, monkeypatch):
    documents = assign_shuffled_ids(generate_templated_pages(400))
    verified_counts = spy_on_pair_counts(monkeypatch, "_verified_links")
    assert_same_rows(
        group_near_duplicates(create_dataframe(spark, documents)).toArrow(),
        reference_near_duplicates(documents),
    )
    assert sum(candidates) < 0.05 * 79_800 and sum(verified_counts) < 0.01 * 79_800


def test_shingle_sets_larger_than_sketch_size(spark):
    rng = random.Random(5)
    words = generate_text(1, 4000).split()
    texts = [
        " ".join(words[start : start + rng.randint(500, 900)])
        for start in rng.sample(range(3000), 60)
    ]
    documents = assign_shuffled_ids(
        texts
        + [
            apply_random_edits(generate_text(2, 700), rng.randint(8, 16), rng)
            for _ in range(40)
        ]
    )
    grouped_df = group_near_duplicates(
        create_dataframe(spark, documents), Similarity(sketch_size=128)
    )
    assert_same_rows(grouped_df.toArrow(), reference_near_duplicates(documents))


def test_union_sketch_estimates_jaccard_similarity(spark):
    words = generate_text(1, 3004).split()
    similarity = Similarity(sketch_size=256)
    texts = [
        " ".join(words[:2004]),
        " ".join(words[1000:]),
        " ".join(words[:14]),
        " ".join(words[:9]),
    ]
    sketches = [
        row.sketch
        for row in sorted(
            add_sketches(
                create_dataframe(spark, list(enumerate(texts))), similarity
            ).collect()
        )
    ]
    long_estimate, short_estimate = (
        np.divide(*union_sketch(*pair, 256)) for pair in (sketches[:2], sketches[2:])
    )
    assert (list(map(len, sketches)), long_estimate, short_estimate) == (
        [256, 256, 10, 5],
        pytest.approx(1 / 3, abs=0.1),
        0.5,
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    expected = [
        (1, text),
        (3, generate_text(2, 50)),
        (3, generate_text(3, 50)),
        (4, None),
        (5, ""),
        (None, text),
        (None, text),
    ]
    documents_df = with_conflicting_columns(
        create_dataframe(spark, [*expected, (1, text), (2, f"{text} more"), (4, None)])
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "kept").toArrow(),
        [(*row, "mine") for row in expected],
    )


def test_empty_table(spark, empty_corpus):
    assert near_duplicate_groups(spark, empty_corpus).collect() == []


def test_rejects_undersized_sketches():
    with pytest.raises(ValueError):
        Similarity(sketch_size=8)
