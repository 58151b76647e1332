"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wealthloom.llm.arrays import Incidence, lengths_to_offsets, concat_ranges

_EPOCHS = 4
_LEARNING_RATE = 0.2


class Batch(NamedTuple):
    """Concatenated labelled sequences. ``word`` maps each position to its row in ``features``."""

    features: Incidence
    word: np.ndarray
    label: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Chain:
    """A CRF with emission weights per label and feature, and transition weights per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[Batch], num_labels: int, num_features: int
    ) -> "Chain":
        """Maximise the conditional likelihood with mini-batch AdaGrad."""
        model = cls(
            np.zeros((num_labels, num_features), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
        for batch in list(batches) * _EPOCHS:
            params = (model.weights, model.transitions)
            for param, gradient, accumulator in zip(
                params, model.gradients(batch), accumulators
            ):
                accumulator += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def scores(self, features: Incidence) -> np.ndarray:
        """Return the emission score for each word and label, excluding transition scores."""
        return np.column_stack([features.row_sums(weights) for weights in self.weights])

    def gradients(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Return the emission and transition gradients as observed minus expected counts."""
        lattice = Lattice(
            self.scores(batch.features), batch.word, batch.lengths, self.transitions
        )
        one_hot = np.eye(len(self.weights))[batch.label]
        residuals = (one_hot - lattice.marginals()).T
        word_gradients = (
            np.bincount(batch.word, residual, batch.features.shape[0])
            for residual in residuals
        )
        feature_gradients = list(map(batch.features.column_sums, word_gradients))
        next_positions = np.flatnonzero(concat_ranges(0, batch.lengths))
        observed = one_hot[next_positions - 1].T @ one_hot[next_positions]
        return np.array(feature_gradients), observed - lattice.expected_transitions()


class Lattice:
    """The forward-backward algorithm over a batch of sequences.

    Positions are packed in time-major order with the longest sequences first, so each time step
    is one matrix product across the batch. Forward and backward messages are normalised at every
    step to prevent overflow on long sequences.
    """

    def __init__(
        self,
        scores: np.ndarray,
        word_ids: np.ndarray,
        lengths: np.ndarray,
        transitions: np.ndarray,
    ):
        self._step = concat_ranges(0, lengths)
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        offsets = lengths_to_offsets(np.bincount(self._step))
        self._place = offsets[self._step] + np.repeat(rank, lengths)
        self._moves = np.exp(transitions)

        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        self._evidence = np.empty((len(word_ids), len(transitions)))
        self._evidence[self._place] = emissions[word_ids]
        self._forward = self._evidence.copy()
        self._backward = np.ones_like(self._evidence)

        offsets = offsets.tolist()
        steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]
        ones = np.ones_like(self._moves)
        for previous, current in steps:
            forward_message = self._forward[previous].dot(self._moves)
            self._forward[current] *= forward_message / forward_message.dot(ones)
        for previous, current in reversed(steps):
            backward_message = (self._evidence[current] * self._backward[current]).dot(
                self._moves.T
            )
            self._backward[previous] = backward_message / backward_message.dot(ones)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position, given its sequence."""
        probabilities = (self._forward * self._backward)[self._place]
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        return probabilities

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_positions = np.flatnonzero(self._step)
        forward = self._forward[self._place[next_positions - 1]]
        backward = (self._evidence * self._backward)[self._place[next_positions]]
        totals = (forward @ self._moves * backward).sum(axis=1, keepdims=True)
        return self._moves * (forward.T @ (backward / totals))
