"""Numerical routines for a hashed maximum-entropy language model with a hierarchical softmax.

Classes form a binary tree, so each token is a path of binary decisions and its cost is logarithmic in the vocabulary
size. Each decision is a softmax over a node's two children. Its logit is the log ratio of their masses, plus one weight
per context feature. The weight's index is a hash of the feature and the node.

The first `SLOT_BITS` decisions select a slot. A slot shared by several tokens is split further on their hash bits, to
a depth that depends on the number of tokens. A node with an empty child needs no decision.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from thermowatch.llm.arrays import mix64, lengths_to_offsets

SLOT_BITS = 12
SLOTS = 2**SLOT_BITS
# The source sequence and lags of each feature: two bigrams, three skip-grams and a trigram. Slot features still
# provide a signal when the token itself is rare.
FEATURES = (
    ("token", 1),
    ("slot", 1),
    ("slot", 2),
    ("token", 3),
    ("slot", 3),
    ("token", 1, 2),
)
# Number of leading features used below the slot level, where a class rarely recurs in the same wider context.
_LOWER_FEATURES = 2

# A slot gets up to 2 ** _SPARE_BITS leaves per token, to keep hash collisions rare.
_SPARE_BITS = 8
_LOWER_LEVELS = 16
# Each weight table is loaded into the CPU cache once per batch of this many tokens.
_TOKENS_PER_BATCH = 2**17
_MAX_WEIGHT = 6.0
_BEFORE_START = -1


def level_tables(level: int) -> slice:
    """Return the slice of weight tables for a level, one per feature. Levels below the slots use tables round-robin."""
    if level < SLOT_BITS:
        return slice(len(FEATURES) * level, len(FEATURES) * (level + 1))
    start = len(FEATURES) * SLOT_BITS + level % _LOWER_LEVELS * _LOWER_FEATURES
    return slice(start, start + _LOWER_FEATURES)


def weights_shape(table_bits: int) -> tuple[int, int]:
    return len(FEATURES) * SLOT_BITS + _LOWER_FEATURES * _LOWER_LEVELS, 2**table_bits


def slot_depths(distinct_counts: np.ndarray, max_leaves: int) -> np.ndarray:
    """Return each slot's subtree depth, reduced to fit `max_leaves`. The largest slots reach depth zero last."""
    depths = np.ceil(np.log2(np.maximum(distinct_counts, 1))).astype(
        np.int64
    ) + _SPARE_BITS * (distinct_counts > 1)
    while depths.any() and (2**depths).sum() > max_leaves:
        depths = np.maximum(depths - 1, 0)
    return depths


def _log_ratios(masses: np.ndarray) -> np.ndarray:
    """Return log(right child mass / left child mass) for each internal node above these leaves, in heap order."""
    ratios = np.zeros(len(masses), np.float32)
    with np.errstate(divide="ignore", invalid="ignore"):
        while len(masses) > 1:
            ratios[len(masses) // 2 : len(masses)] = np.log(masses[1::2] / masses[::2])
            masses = masses[::2] + masses[1::2]
    return ratios


@dataclass(frozen=True)
class Classes:
    """The class tree. Leaves are numbered consecutively across slots, as are the internal nodes above them."""

    slot_masses: np.ndarray
    depths: np.ndarray
    leaf_masses: np.ndarray
    leaf_priors: np.ndarray

    @classmethod
    def of(
        cls, slot_masses: np.ndarray, depths: np.ndarray, leaf_masses: np.ndarray
    ) -> "Classes":
        priors = np.concatenate(
            list(
                map(
                    _log_ratios,
                    np.split(leaf_masses, lengths_to_offsets(2**depths)[1:-1]),
                )
            )
        )
        return cls(slot_masses, depths, leaf_masses, priors.astype(np.float16))

    def first_leaves(self, slots: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(2**self.depths)[slots]

    def leaves(self, slots: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return self.first_leaves(slots) + (tokens & (2**self.depths - 1)[slots])


def _hash_contexts(offsets: np.ndarray, **sequences: np.ndarray) -> np.ndarray:
    """Return [feature, token] hashes of the preceding tokens or slots that each feature uses."""
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    contexts = np.ones((len(FEATURES), len(positions)), np.uint64)
    for context, (source, *lags) in zip(contexts, FEATURES):
        for lag in lags:
            lagged = np.where(
                positions >= lag, np.roll(sequences[source], lag), _BEFORE_START
            )
            context[:] = mix64(context ^ lagged.view(np.uint64))
    return contexts.view(np.int64)


def _to_binary_logits(logits: np.ndarray) -> np.ndarray:
    """Expand each logit into an adjacent (-logit, logit) pair, for a node's left and right child."""
    return np.stack([-logits, logits], axis=-1).reshape(*logits.shape[:-1], -1)


class Softmax:
    """Hierarchical softmax over the next token's leaf, given the class tree and the weights.

    Evaluated level by level, because the weights for one level and feature fit in the CPU cache but the full set won't.
    """

    def __init__(self, classes: Classes, weights: np.ndarray):
        self._classes = classes
        self._tables = [
            _to_binary_logits(table.astype(np.float32)) for table in weights
        ]
        self._slot_priors = _to_binary_logits(_log_ratios(classes.slot_masses))
        self._mask = 2 * weights.shape[1] - 1

    def _paths(
        self, slots: np.ndarray, tokens: np.ndarray, contexts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield, for each level, the token rows with a decision there and their contexts, branches and prior logits."""
        for level in range(SLOT_BITS):
            branches = (SLOTS + slots) >> (SLOT_BITS - 1 - level)
            yield slice(None), contexts, branches & self._mask, self._slot_priors.take(
                branches, mode="wrap"
            )
        # Sort by descending depth so that the tokens with levels remaining are always at the front.
        rows = np.argsort(-self._classes.depths[slots].astype(np.int8), kind="stable")
        depths = self._classes.depths[slots[rows]]
        leaf_offsets = self._classes.first_leaves(slots[rows])
        leaf_nodes = 1 << depths | tokens[rows] & ((1 << depths) - 1)
        for level in range(depths[0]):
            active = slice(np.count_nonzero(depths > level))
            branches = leaf_nodes[active] >> (depths[active] - (level + 1))
            priors = self._classes.leaf_priors.take(
                leaf_offsets[active] + (branches >> 1)
            ).astype(np.float32)
            finite_idx = np.flatnonzero(np.isfinite(priors))
            branches = (
                2 * leaf_offsets[finite_idx] + branches[finite_idx]
            ) & self._mask
            signed_priors = priors[finite_idx] * (
                2 * (branches & 1).astype(np.float32) - 1
            )
            yield rows[finite_idx], contexts[:_LOWER_FEATURES].take(
                rows[finite_idx], axis=1
            ), branches, signed_priors

    def _choices(
        self, slots: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield, for each token batch and level, the active rows, their contexts, the branches taken and their odds."""
        hashes = _hash_contexts(offsets, token=tokens, slot=slots)
        for start in range(0, len(slots), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            paths = self._paths(
                slots[batch], tokens[batch], hashes[:, batch] & self._mask
            )
            for level, (rows, contexts, branches, logits) in enumerate(paths):
                for table, context in zip(self._tables[level_tables(level)], contexts):
                    logits += table.take(context ^ branches, mode="wrap")
                yield level, batch, rows, contexts, branches, np.exp(logits, out=logits)

    def log10_chances(
        self, slots: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return log10 P(slot | context) and log10 P(leaf | slot, context) for each token. `offsets` delimits texts."""
        probs = np.ones((2, len(slots)))
        for level, batch, rows, _, _, odds in self._choices(slots, tokens, offsets):
            probs[int(level >= SLOT_BITS), batch][rows] *= odds / (1 + odds)
        return np.log10(probs)

    def add_errors(
        self,
        slots: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        errors: np.ndarray,
    ) -> None:
        """Accumulate the residual (1 - probability) of each branch taken, for every weight that contributed to it.

        Residuals go to `errors[table, index, 1]` if the weight was added, and to `errors[table, index, 0]` if it was
        subtracted. The difference is the gradient of the log-likelihood.
        """
        for level, _, _, contexts, branches, odds in self._choices(
            slots, tokens, offsets
        ):
            residuals = 1 / (1 + odds)
            for sums, context in zip(errors[level_tables(level)], contexts):
                np.add.at(sums.reshape(-1), context ^ branches, residuals)


def gradient_step(
    gradient: np.ndarray, errors: np.ndarray, learning_rate: float, damping: float
) -> np.ndarray:
    """Return a damped Newton step, using `errors / 2` as curvature. `damping` limits updates to rarely used weights."""
    return learning_rate * gradient / (errors / 2 + damping)


def apply_gradient_step(weights: np.ndarray, step: np.ndarray) -> None:
    """Update the weights in place, clipping them so that their sums cannot overflow the softmax."""
    np.clip(weights + step, -_MAX_WEIGHT, _MAX_WEIGHT, out=weights)
