"""Batched Viterbi decoding with a constant penalty for every label change."""

from collections.abc import Callable

import numpy as np

_LANE_STEPS = 128


def _speculative_scan(
    step_fn: Callable[..., np.ndarray], initial_state: np.ndarray, *inputs: np.ndarray
) -> np.ndarray:
    """Return every state of `state = step_fn(state, *inputs at i)`, with `i` on the last axis of inputs and result.

    The steps are split into lanes that run in parallel, each guessing `initial_state` as its start. A lane is rerun
    until its start state equals the previous lane's end state. States converge quickly, so few passes are needed.
    """
    num_steps = inputs[0].shape[-1]
    num_lanes = -(-num_steps // _LANE_STEPS)

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        padded = np.zeros((*values.shape[:-1], num_lanes * _LANE_STEPS), values.dtype)
        padded[..., :num_steps] = values
        return np.moveaxis(
            padded.reshape(*values.shape[:-1], num_lanes, _LANE_STEPS), -1, 0
        ).copy()

    inputs = list(map(split_into_lanes, inputs))
    start_states = np.repeat(initial_state[..., None], num_lanes, axis=-1)
    states = np.empty((_LANE_STEPS, *start_states.shape), initial_state.dtype)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        state = start_states.take(stale_lanes, axis=-1)
        new_states = []
        for values in zip(*(values.take(stale_lanes, axis=-1) for values in inputs)):
            state = step_fn(state, *values)
            new_states.append(state)
        states[..., stale_lanes] = new_states
        is_mismatch = states[-1, ..., :-1] != start_states[..., 1:]
        stale_lanes = (
            np.flatnonzero(is_mismatch.any(axis=tuple(range(initial_state.ndim)))) + 1
        )
        start_states[..., 1:] = states[-1, ..., :-1]
    return np.moveaxis(states, 0, -1).reshape(*initial_state.shape, -1)[..., :num_steps]


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return the item labels that maximize each sequence's total score, minus `penalty` per label change.

    `scores[label, item]` are 32-bit integers, and `offsets` delimits the sequences. Ties prefer keeping the current
    label, then the lowest label.
    """
    if not scores.shape[1]:
        return np.zeros(0, np.int64)
    is_boundary = np.zeros(scores.shape[1] + 1, bool)
    is_boundary[offsets] = True

    def step_forward(
        previous_scores: np.ndarray, score: np.ndarray, is_first: np.ndarray
    ) -> np.ndarray:
        totals = np.maximum(previous_scores, -penalty) * ~is_first + score
        return totals - totals.max(axis=0)

    def backtrack(
        next_label: np.ndarray, can_keep_label: np.ndarray, best_label: np.ndarray
    ) -> np.ndarray:
        return np.where(
            can_keep_label[next_label, np.arange(len(next_label))],
            next_label,
            best_label,
        )

    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = _speculative_scan(
        step_forward, np.zeros(len(scores), np.int32), scores, is_boundary[:-1]
    )
    can_keep_label = (path_scores >= -penalty) & ~is_boundary[1:]
    return _speculative_scan(
        backtrack,
        np.zeros((), np.int64),
        can_keep_label[:, ::-1],
        path_scores.argmax(axis=0)[::-1],
    )[::-1]
