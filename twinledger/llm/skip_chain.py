"""A skip-chain conditional random field (Sutton and McCallum, 2004), decoded by loopy belief propagation.

Each token has a unary potential computed from the features in its context window. Adjacent tokens share the
`chain` potential. All mentions of a word in a text share the `skip` potential with their anchor, the mention
most likely to be an entity, so evidence from its context propagates to the others regardless of distance.
Label 0 means no entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Number of context tokens on each side of a token, and of padding tokens around each text.
CONTEXT_RADIUS = 2
PROPAGATION_ITERATIONS = 6

_OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
_MIN_LOG_POTENTIAL = -25
_EPOCHS = 12
_LEARNING_RATE = 0.5
_DECAY = 0.01


class Tokens(NamedTuple):
    """A batch of concatenated token sequences, with padding around each text.

    Token i has the feature ids `features[codes[i]]`; the last row of `features` is for the padding token.
    Tokens with the same nonzero id in `mentions` are mentions of the same word in the same text.
    """

    features: np.ndarray
    codes: np.ndarray
    mentions: np.ndarray


class Messages(NamedTuple):
    """Unary beliefs and incoming messages by source, each of shape (labels, tokens), plus the skip edge endpoints."""

    own: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray
    from_afar: np.ndarray
    anchors: np.ndarray
    others: np.ndarray

    def marginals(self) -> np.ndarray:
        return _normalize_beliefs(
            self.own * self.from_left * self.from_right * self.from_afar
        )


@dataclass(frozen=True)
class SkipChainCRF:
    """Log potentials: `unary[offset, feature, label]`, `chain[left, right]` and `skip[anchor, other mention]`."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def label(self, tokens: Tokens) -> np.ndarray:
        """Predict the most probable label for each token."""
        marginals = self.propagate(tokens).marginals()
        labels = np.zeros(len(tokens.codes), np.int64)
        entity_candidates = np.flatnonzero(marginals[0] < 0.5)
        labels[entity_candidates] = marginals[:, entity_candidates].argmax(axis=0)
        return labels

    def propagate(
        self, tokens: Tokens, sweeps: int = PROPAGATION_ITERATIONS
    ) -> Messages:
        """Run sum-product message passing on all edges in parallel.

        The iteration count is fixed so that texts in a batch do not affect each other. Repeated mentions of a
        word are not independent evidence, so an anchor receives the geometric mean of their messages.
        """
        unary_beliefs = self._own_beliefs(tokens)
        anchors, others = _build_skip_edges(tokens.mentions, unary_beliefs[0])
        unique_anchors, edge_offsets, degrees = np.unique(
            anchors, return_index=True, return_counts=True
        )
        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        from_left, from_right, from_skip = (
            np.ones_like(unary_beliefs) for _ in range(3)
        )
        for _ in range(sweeps):
            unary_with_skip = unary_beliefs * from_skip
            from_left[:, 1:] = _normalize_beliefs(
                chain.T @ (unary_with_skip * from_left)
            )[:, :-1]
            from_right[:, :-1] = _normalize_beliefs(
                chain @ (unary_with_skip * from_right)
            )[:, 1:]
            anchor_beliefs, other_beliefs = (
                unary_beliefs[:, idx] * from_left[:, idx] * from_right[:, idx]
                for idx in (anchors, others)
            )
            from_skip[:, others] = _normalize_beliefs(skip.T @ anchor_beliefs)
            log_message_sums = np.add.reduceat(
                np.log(_normalize_beliefs(skip @ other_beliefs)), edge_offsets, axis=1
            )
            from_skip[:, unique_anchors] = _normalize_beliefs(
                np.exp(log_message_sums / degrees)
            )
        return Messages(
            unary_beliefs, from_left, from_right, from_skip, anchors, others
        )

    def _own_beliefs(self, tokens: Tokens) -> np.ndarray:
        scores = np.zeros((len(tokens.codes), len(self.chain)), np.float32)
        for weights, context_codes in zip(self.unary, _get_context_codes(tokens)):
            scores_by_code = sum(
                weights.take(feature_ids, axis=0) for feature_ids in tokens.features.T
            )
            scores[CONTEXT_RADIUS:-CONTEXT_RADIUS] += scores_by_code.take(
                context_codes, axis=0
            )
        scores = np.ascontiguousarray(scores.T)
        beliefs = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL))
        beliefs[1:, tokens.codes == len(tokens.features) - 1] = 0
        return _normalize_beliefs(beliefs)


def fit_crf(
    batches: Sequence[tuple[Tokens, np.ndarray]], n_features: int, n_labels: int
) -> SkipChainCRF:
    """Fit a CRF on (tokens, labels) batches by maximizing the likelihood with AdaGrad.

    Marginals are approximated by belief propagation.
    """
    shapes = (
        (len(_OFFSETS), n_features, n_labels),
        (n_labels, n_labels),
        (n_labels, n_labels),
    )
    weights = [np.zeros(shape, np.float32) for shape in shapes]
    accumulators = [np.ones(shape, np.float32) for shape in shapes]
    model = SkipChainCRF(*weights)
    for tokens, labels in _EPOCHS * list(batches):
        for weight, accumulator, gradient in zip(
            weights, accumulators, _compute_gradients(model, tokens, labels)
        ):
            gradient = gradient - _DECAY / len(batches) * weight
            accumulator += np.minimum(gradient**2, 1)
            weight += _LEARNING_RATE * np.clip(gradient, -1, 1) / np.sqrt(accumulator)
    return model


def _compute_gradients(
    model: SkipChainCRF, tokens: Tokens, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unary, chain and skip gradients: observed feature counts minus the model's expected counts."""
    messages = model.propagate(tokens)
    marginals = messages.marginals().astype(np.float64)
    one_hot = np.eye(len(model.chain))[:, labels]
    unary_grad = np.zeros_like(model.unary)
    for offset, context_codes in enumerate(_get_context_codes(tokens)):
        for label, errors in enumerate(
            (one_hot - marginals)[:, CONTEXT_RADIUS:-CONTEXT_RADIUS]
        ):
            errors_by_code = np.bincount(
                context_codes, errors, len(tokens.features)
            ).repeat(tokens.features.shape[1])
            unary_grad[offset, :, label] = np.bincount(
                tokens.features.ravel(), errors_by_code, unary_grad.shape[1]
            )

    left_beliefs = (marginals / messages.from_right)[:, :-1]
    right_beliefs = (marginals / messages.from_left)[:, 1:]
    chain_grad = one_hot[:, :-1] @ one_hot[:, 1:].T - _compute_expected_pair_counts(
        left_beliefs, model.chain, right_beliefs
    )
    local_beliefs = marginals / messages.from_afar
    anchors = messages.anchors
    others = messages.others
    skip_grad = one_hot[:, anchors] @ one_hot[
        :, others
    ].T - _compute_expected_pair_counts(
        local_beliefs[:, anchors], model.skip, local_beliefs[:, others]
    )
    return unary_grad, chain_grad, skip_grad


def _compute_expected_pair_counts(
    source_beliefs: np.ndarray, log_potential: np.ndarray, target_beliefs: np.ndarray
) -> np.ndarray:
    """Sum the pairwise beliefs over a set of edges, given endpoint beliefs that exclude each edge's own messages."""
    potential = np.exp(log_potential)
    normalizers = (source_beliefs * (potential @ target_beliefs)).sum(axis=0)
    return potential * ((source_beliefs / normalizers) @ target_beliefs.T)


def _build_skip_edges(
    mentions: np.ndarray, non_entity_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Connect each word's anchor, the mention most likely to be an entity, to its other mentions.

    Return the edges as (anchor indices in ascending order, indices of the other endpoints).
    """
    token_indices = np.flatnonzero(mentions)
    token_indices = token_indices[
        np.lexsort((non_entity_probs[token_indices], mentions[token_indices]))
    ]
    is_anchor = np.diff(mentions[token_indices], prepend=0) != 0
    anchors = token_indices[is_anchor][np.cumsum(is_anchor) - 1][~is_anchor]
    order = np.argsort(anchors, kind="stable")
    return anchors[order], token_indices[~is_anchor][order]


def _get_context_codes(tokens: Tokens) -> list[np.ndarray]:
    """Return the codes at each context offset for every token except the outermost padding."""
    return [
        tokens.codes[
            CONTEXT_RADIUS + offset : len(tokens.codes) - CONTEXT_RADIUS + offset
        ]
        for offset in _OFFSETS
    ]


def _normalize_beliefs(beliefs: np.ndarray) -> np.ndarray:
    beliefs *= 1 / beliefs.sum(axis=0)
    return beliefs
