"""Test the language model's token counts, probability normalisation and generalisation to held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    create_dataframe,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from thermowatch.llm import language_model
from thermowatch.llm.arrays import mix64, lengths_to_offsets, offsets_to_row_indices
from thermowatch.llm.language_model import (
    Training,
    score_documents,
    train_language_model,
)
from thermowatch.llm.maxent import (
    FEATURES,
    SLOTS,
    Classes,
    Softmax,
    level_tables,
    weights_shape,
)
from thermowatch.llm.queries import language_model_scores


@pytest.fixture(scope="module")
def scores(spark, corpus):
    return language_model_scores(spark, corpus).toArrow()


def make_random_model() -> tuple[Classes, np.ndarray]:
    """Return random classes and weights, with up to eight leaves per slot and some zero-mass leaves."""
    rng = np.random.default_rng(1)
    depths = rng.integers(0, 4, SLOTS)
    leaf_masses = rng.integers(0, 4, (2**depths).sum()).astype(np.float32)
    leaf_masses[lengths_to_offsets(2**depths)[:-1]] += 1
    classes = Classes.of(rng.uniform(1, 50, SLOTS), depths, leaf_masses)
    return classes, rng.normal(0, 0.5, weights_shape(6)).astype(np.float32)


def get_nonempty_leaves(classes: Classes) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot and a representative token for each leaf with nonzero mass."""
    leaves = np.flatnonzero(classes.leaf_masses)
    slots = offsets_to_row_indices(lengths_to_offsets(2**classes.depths))[leaves]
    return slots, leaves - classes.first_leaves(slots)


@cache
def feature_hash(*tokens: int) -> int:
    key = np.ones(1, np.uint64)
    for token in tokens:
        key = mix64(key ^ np.uint64(token % 2**64))
    return int(key[0])


class ReferenceScorer:
    """Token-by-token reference scorer that recomputes each class's mass from the training texts."""

    def __init__(self, texts: list[str], weights: np.ndarray):
        self.weights, tokens = weights.astype(float), [
            token for text in texts for token in self.tokens_of(text)
        ]
        self.counts = Counter(token for token, _ in tokens)
        ranked_tokens = sorted(
            self.counts, key=lambda token: (-self.counts[token], token)
        )
        self.own = {
            token: rank for rank, token in enumerate(ranked_tokens[: SLOTS // 2])
        }
        self.members = defaultdict(set)
        for token, shape in tokens:
            self.members[self.slot(token, shape)].add(token)
        self.masses = [
            self.mass(self.members[slot]) + (slot >= len(self.own))
            for slot in range(SLOTS)
        ]

    @staticmethod
    def tokens_of(text: str) -> list[tuple[int, int]]:
        return list(
            zip(
                *(
                    values.tolist()
                    for values in language_model._tokenize(pa.array([text]))[:2]
                )
            )
        )

    def slot(self, token: int, shape: int) -> int:
        return self.own.get(token, len(self.own) + shape % (SLOTS - len(self.own)))

    def mass(self, tokens) -> int:
        return sum(self.counts[token] + 1 for token in tokens)

    def choice(
        self,
        level: int,
        histories: dict[str, list],
        node: int,
        logit: float,
        branch: int,
    ) -> float:
        for table, (history_type, *distances) in zip(
            self.weights[level_tables(level)], FEATURES
        ):
            history = [-1] * 3 + histories[history_type]
            index, is_negated = divmod(
                feature_hash(*(history[-distance] for distance in distances)), 2
            )
            logit += table[(index ^ node) % len(table)] * (-1) ** is_negated
        return 1 / (1 + math.exp(-logit if branch else logit))

    def chance(
        self, context: list[tuple], slot: int, token: int | None, depths: np.ndarray
    ) -> float:
        histories = {
            "token": [token for token, _ in context],
            "slot": [self.slot(*token) for token in context],
        }
        probability = 1.0
        for level in range(12):
            start, width = slot >> level + 1 << level + 1, 2**level
            left_mass, right_mass = (
                sum(self.masses[offset : offset + width])
                for offset in (start, start + width)
            )
            node = (SLOTS + slot) // (2 * width)
            probability *= self.choice(
                11 - level,
                histories,
                node,
                math.log(right_mass / left_mass),
                slot >> level & 1,
            )
        if token not in self.counts:
            return probability / self.masses[slot]
        members, n_leaves = self.members[slot], 2 ** int(depths[slot])
        probability *= self.mass(members) / self.masses[slot]
        for level in reversed(range(depths[slot])):
            branches = [
                [member for member in members if member >> level & 1 == branch]
                for branch in (0, 1)
            ]
            if all(branches):
                prior_logit = float(
                    np.float16(
                        math.log(self.mass(branches[1]) / self.mass(branches[0]))
                    )
                )
                node = int((2 ** depths[:slot]).sum()) + (
                    n_leaves + token % n_leaves
                ) // 2 ** (level + 1)
                probability *= self.choice(
                    11 + depths[slot] - level,
                    histories,
                    node,
                    prior_logit,
                    token >> level & 1,
                )
            members = branches[token >> level & 1]
        return probability * (self.counts[token] + 1) / self.mass(members)


def test_counts_and_unigram_score_match_reference(corpus, scores):
    documents = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            [*split_words(ascii_lower(text)), None],
        )
        for doc_id, text, *_ in read_rows(corpus)
    ]
    counts = Counter(
        token for _, held_out, tokens in documents if not held_out for token in tokens
    )
    total = counts.total()
    expected = []
    for doc_id, held_out, tokens in documents:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    assert_same_rows(scores.drop_columns("score"), expected)


def test_model_beats_unigram_baseline_on_held_out_documents(scores):
    scores_pdf = scores.to_pandas()
    held_out = scores_pdf[scores_pdf.held_out & scores_pdf.doc_id.between(0, 999)]
    assert np.isfinite(scores_pdf.score).all() and (scores_pdf.score < 0).all()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.05
    assert (held_out.score > held_out.base_score).mean() > 0.8


def test_scores_match_reference_and_probabilities_sum_to_one(spark, sample):
    documents = read_rows(sample)
    model = train_language_model(
        create_dataframe(spark, documents[:40]),
        Training(2, most_leaves=30_000, broadcast_tokens=0),
    )
    reference = ReferenceScorer([row[1] for row in documents[:40]], model.weights)
    depths = model.classes.depths
    test_rows = [(doc_id, text[:600]) for doc_id, text, *_ in documents[37:43]] + [
        (-1, "")
    ]
    scores = {
        row.doc_id: row.score
        for row in score_documents(create_dataframe(spark, test_rows), model).collect()
    }
    for doc_id, text in test_rows:
        tokens = reference.tokens_of(text)
        probabilities = [
            reference.chance(tokens[:i], reference.slot(*token), token[0], depths)
            for i, token in enumerate(tokens)
        ]
        assert scores[doc_id] == pytest.approx(
            sum(map(math.log10, probabilities)), rel=1e-5
        )
    outcomes = [
        (slot, token)
        for slot in range(SLOTS)
        for token in [*reference.members[slot], *[None] * (slot >= 2048)]
    ]
    context = reference.tokens_of(documents[0][1])[:3]
    assert len(outcomes) > 2 * SLOTS
    assert sum(
        reference.chance(context, *outcome, depths) for outcome in outcomes
    ) == pytest.approx(1)


def test_next_leaf_probabilities_sum_to_one():
    classes, weights = make_random_model()
    slots, tokens = (
        np.insert(targets[:, None], 0, [[7], [900]], axis=1).ravel()
        for targets in get_nonempty_leaves(classes)
    )
    probabilities = 10 ** Softmax(classes, weights).log10_chances(
        slots, tokens, np.arange(0, len(slots) + 1, 3)
    ).sum(axis=0)
    assert probabilities[2::3].sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(probabilities[::3]) < 1e-9


def test_branch_error_difference_matches_numerical_gradient():
    classes, weights = make_random_model()
    slots, tokens = (
        np.random.default_rng(2)
        .choice(np.column_stack(get_nonempty_leaves(classes)), 300)
        .T.copy()
    )
    batch = (slots, tokens, np.array([0, 100, 300]))
    errors = np.zeros((*weights.shape, 2), np.float32)
    Softmax(classes, weights).add_errors(*batch, errors)
    gradient = errors[..., 1] - errors[..., 0]
    lower, upper = (
        Softmax(classes, weights + step * gradient).log10_chances(*batch)
        for step in (-1e-4, 1e-4)
    )
    assert (upper - lower).sum() * math.log(10) / 2e-4 == pytest.approx(
        (gradient**2).sum(), rel=1e-3
    )


def test_learns_skip_grams_and_scores_match_across_join_strategies(spark):
    rng = random.Random(3)
    pairs = [("if", "then"), ("either", "or")] * 1500
    texts = [
        f"{first} w{rng.randrange(5000)} w{rng.randrange(5000)} {last}"
        for first, last in pairs
    ]
    train_df = with_conflicting_columns(create_dataframe(spark, list(enumerate(texts))))
    test_df = with_conflicting_columns(
        create_dataframe(
            spark, [(1, "if w1 w2 then"), (2, "if w1 w2 or"), (3, " ".join(texts))]
        )
    )
    broadcast_result, join_result = (
        score_documents(
            test_df,
            train_language_model(
                train_df, Training(2, table_bits=12, broadcast_tokens=limit)
            ),
        )
        .toArrow()
        .sort_by("doc_id")
        for limit in (10_000, 0)
    )
    assert_same_rows(join_result, broadcast_result)
    matched_score, mismatched_score, _ = broadcast_result["score"].to_pylist()
    assert matched_score > mismatched_score + 0.5


@pytest.mark.parametrize(
    "form",
    ["{rare} {common}", "{common} {rare}"],
    ids=["as contexts", "as predictions"],
)
def test_distinguishes_rare_words_with_same_first_and_last_letters(spark, form):
    common_word_texts = [" ".join(f"w{i}" for i in range(SLOTS))] * 41
    pairs = [("walking", "w1"), ("walking", "w2"), ("working", "w2"), ("working", "w1")]
    phrases = [form.format(rare=rare, common=common) for rare, common in pairs]
    texts = common_word_texts + phrases[::2] * 40
    model = train_language_model(create_dataframe(spark, list(enumerate(texts))))
    test_df = create_dataframe(spark, list(enumerate(phrases)))
    scores = [
        row.score for row in score_documents(test_df, model).orderBy("doc_id").collect()
    ]
    assert scores[0] > scores[1] + 0.3 and scores[2] > scores[3] + 0.3


def test_empty_training_set_and_empty_scoring_table(spark):
    model = train_language_model(create_dataframe(spark, []), Training(1, table_bits=8))
    scored_df = score_documents(
        create_dataframe(spark, [(1, "two words"), (None, None)]), model
    )
    assert sorted(scored_df.collect(), key=lambda row: row.n_tokens) == [
        (doc_id, count, 0, 0.0, pytest.approx(-count * math.log10(SLOTS)))
        for doc_id, count in ((None, 1), (1, 3))
    ]
    assert score_documents(create_dataframe(spark, []), model).collect() == []
