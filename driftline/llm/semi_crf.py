"""Per-task training and decoding for a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling segments a token sequence into entities of bounded length and single outside (non-entity) tokens,
which have label 0 and score 0. The score of a labelling is the sum of its entities' feature weights and the
transition weights between adjacent labels.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 32
_LEARNING_RATE = 0.3
# Most features belong to easily classified segments and end up with negligible weights.
_WEIGHT_PRUNING_THRESHOLD = 0.01


class Example(NamedTuple):
    """A sequence's candidate segments: `first` and `last` token indices, `features`, and gold labels (0 if none)."""

    n_tokens: int
    first: np.ndarray
    last: np.ndarray
    features: np.ndarray
    labels: np.ndarray


class Segment(NamedTuple):
    last: int
    first: int
    label: int
    score: float


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm.

    `scores` and the marginals are indexed by sequence, last token, length - 1 and label. Positions before
    and after a sequence are treated as having the outside label.
    """
    n_sequences, n_tokens, max_length, n_labels = scores.shape
    logsumexp = np.logaddexp.reduce
    # Forward pass, by boundary and label: log-sum over prefixes that end with the label or transition into it.
    alpha_end = np.full((n_sequences, n_tokens + 1, n_labels), -np.inf)
    alpha_end[:, 0, 0] = 0
    alpha_start = np.full_like(alpha_end, -np.inf)
    segment_alpha = np.full_like(scores, -np.inf)
    for token in range(n_tokens):
        alpha_start[:, token] = logsumexp(
            alpha_end[:, token, :, None] + transitions, axis=1
        )
        offsets = np.arange(min(max_length, token + 1))
        segment_alpha[:, token, offsets] = alpha_start[:, token - offsets]
        alpha_end[:, token + 1] = logsumexp(
            segment_alpha[:, token] + scores[:, token], axis=1
        )

    # Backward pass, by boundary and label: log-sum over suffixes that start with the label or follow it.
    beta_start = np.full_like(alpha_end, -np.inf)
    beta_end = np.full_like(alpha_end, -np.inf)
    beta_start[:, n_tokens, 0], beta_end[:, n_tokens] = 0, transitions[:, 0]
    for token in reversed(range(n_tokens)):
        offsets = np.arange(min(max_length, n_tokens - token))
        beta_start[:, token] = logsumexp(
            scores[:, token + offsets, offsets] + beta_end[:, token + offsets + 1],
            axis=1,
        )
        beta_end[:, token] = logsumexp(
            transitions + beta_start[:, token, None, :], axis=2
        )

    log_z = beta_end[:, 0, 0, None, None, None]
    marginals = np.exp(segment_alpha + scores + beta_end[:, 1:, None, :] - log_z)
    return marginals, np.exp(
        alpha_end[..., None] + transitions + beta_start[:, :, None, :] - log_z
    ).sum(axis=(0, 1))


def train(
    examples: Sequence[Example], n_labels: int, epochs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximise the conditional likelihood with AdaGrad and return the features, per-label weights and transitions."""
    feature_ids = np.sort(
        np.concatenate([example.features for example in examples]), axis=None
    )
    feature_ids = feature_ids[np.append(True, feature_ids[1:] != feature_ids[:-1])]
    examples = [
        example._replace(
            features=feature_ids.searchsorted(example.features).astype(np.int32)
        )
        for example in examples
    ]

    weights = np.zeros((len(feature_ids), n_labels))
    transitions = np.zeros((n_labels, n_labels))
    weight_accumulator = np.full_like(weights, 0.01)
    transition_accumulator = np.full_like(transitions, 0.01)
    shuffle = np.random.default_rng(0).permutation
    for _ in range(epochs):
        for batch in np.array_split(
            shuffle(len(examples)), max(1, len(examples) // _BATCH_SIZE)
        ):
            active_features, weight_grad, transition_grad = _compute_gradient(
                [examples[i] for i in batch], weights, transitions
            )
            weight_accumulator[active_features] += weight_grad**2
            weights[active_features] += (
                _LEARNING_RATE
                * weight_grad
                / np.sqrt(weight_accumulator[active_features])
            )
            transition_accumulator += transition_grad**2
            transitions += (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_accumulator)
            )
    keep_mask = np.abs(weights).max(axis=1) >= _WEIGHT_PRUNING_THRESHOLD
    return feature_ids[keep_mask], weights[keep_mask], transitions


def compute_pruning_thresholds(transitions: np.ndarray) -> np.ndarray:
    """Return the per-label score at or below which a segment can be pruned.

    Such a segment cannot outscore labelling its tokens as outside, regardless of the adjacent labels.
    """
    max_entry_gain = (transitions - transitions[:, :1]).max(axis=0)
    max_exit_gain = (transitions - transitions[:1]).max(axis=1)
    return np.append(np.inf, -(max_entry_gain + max_exit_gain)[1:])


def decode_segments(
    candidates: Sequence[Segment], transitions: np.ndarray
) -> list[Segment]:
    """Return the entities of the highest-scoring labelling in order, decoding boundaries and labels jointly.

    A path is a tuple of (score, last segment, previous path). Tokens between segments score zero,
    so the Viterbi search iterates over segments rather than tokens.
    """
    transition_scores = transitions.tolist()
    paths_by_end = defaultdict(list)
    # The best path that has returned to the outside label after each end position.
    end_positions = [-2]
    outside_paths = [(0.0, None, None)]
    for segment in sorted(candidates):
        gap_path = outside_paths[bisect_left(end_positions, segment.first - 1) - 1]
        predecessors = [(gap_path[0] + transition_scores[0][segment.label], gap_path)]
        predecessors += [
            (path[0] + transition_scores[path[1].label][segment.label], path)
            for path in paths_by_end[segment.first - 1]
        ]
        score, previous = max(predecessors, key=lambda predecessor: predecessor[0])
        paths_by_end[segment.last].append((score + segment.score, segment, previous))
        if (
            exit_score := score + segment.score + transition_scores[segment.label][0]
        ) > outside_paths[-1][0]:
            end_positions.append(segment.last)
            outside_paths.append((exit_score, segment, previous))

    entities, path = [], outside_paths[-1]
    while path[1]:
        entities.append(path[1])
        path = path[2]
    return entities[::-1]


def _compute_gradient(
    batch: list[Example], weights: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradient as observed minus expected counts.

    Returns the features active in the batch, their per-label gradients, and the transition gradients.
    """
    lengths, *columns = zip(*batch)
    first, last, features, labels = map(np.concatenate, columns)
    seq_idx = np.repeat(
        np.arange(len(batch)), [len(example.first) for example in batch]
    )
    n_labels = len(transitions)

    scores = np.full(
        (len(batch), max(lengths), (last - first).max() + 1, n_labels), -np.inf
    )
    scores[seq_idx, last, last - first, 1:] = weights[features].sum(axis=1)[:, 1:]
    scores[:, :, 0, 0] = 0
    marginals, expected_transitions = compute_marginals(scores, transitions)

    errors = np.eye(n_labels)[labels] - marginals[seq_idx, last, last - first]
    errors[:, 0] = 0
    active_features, feature_idx = np.unique(features.ravel(), return_inverse=True)
    weight_grad = np.column_stack(
        [
            np.bincount(feature_idx, np.repeat(error, features.shape[1]))
            for error in errors.T
        ]
    )

    from_labels, to_labels = np.zeros((2, len(batch), max(lengths) + 1), int)
    is_entity = labels > 0
    from_labels[seq_idx[is_entity], last[is_entity] + 1] = to_labels[
        seq_idx[is_entity], first[is_entity]
    ] = labels[is_entity]
    observed_transitions = np.bincount(
        (from_labels * n_labels + to_labels).ravel(), minlength=n_labels**2
    ).reshape(n_labels, n_labels)
    transition_grad = observed_transitions - expected_transitions
    transition_grad[0, 0] = 0
    return active_features, weight_grad, transition_grad
