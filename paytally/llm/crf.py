"""A binary linear-chain conditional random field (CRF) whose transition weights depend on the step kind.

See Lafferty, McCallum and Pereira, "Conditional Random Fields", ICML 2001. Training maximizes the L2-regularized
conditional log-likelihood, with gradients from the forward-backward algorithm.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

# Training is vectorized across chains, so longer chains are split into chunks of this length. Decoding never splits.
_TRAINING_CHAIN_LENGTH = 64
_EPOCHS = 120
_RATE = 0.2
_MOMENTUM = 0.85
_SMOOTHING = 0.95


class FeatureChain(NamedTuple):
    """The feature names at each position, and the step kind id of each transition between adjacent positions."""

    features: list[list[str]]
    steps: list[int]


@dataclass(frozen=True)
class RandomField:
    """A CRF with feature weights for label 1, and transition scores indexed by step kind, previous and next label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, chain: FeatureChain) -> list[int]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties go to label 0."""
        emissions = [
            sum(map(self.weights.get, names, repeat(0.0))) for names in chain.features
        ]
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission, step in zip(emissions[1:], chain.steps):
            from_0, from_1 = self.transitions[step]
            to_0 = (score_0 + from_0[0], score_1 + from_1[0])
            to_1 = (score_0 + from_0[1], score_1 + from_1[1])
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            score_0, score_1 = max(to_0), max(to_1) + emission
        labels = [int(score_1 > score_0)]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]

    @classmethod
    def fit(
        cls,
        chains: Sequence[FeatureChain],
        labels: Sequence[Sequence[int]],
        step_kinds: int,
        l2_penalty: float = 1.0,
    ) -> "RandomField":
        """Fit the model to labelled chains with full-batch Adam. Empty training data gives all-zero weights."""
        likelihood = _LogLikelihood(chains, labels, step_kinds)
        parameters, first_moment, second_moment = np.zeros(
            (3, len(likelihood.numbers) + 4 * step_kinds)
        )
        for epoch in range(1, _EPOCHS + 1):
            gradient = likelihood.gradient(parameters) - l2_penalty * parameters
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - _MOMENTUM**epoch)
                / (np.sqrt(second_moment / (1 - _SMOOTHING**epoch)) + 1e-8)
            )
            parameters += _RATE * (1 - epoch / (_EPOCHS + 1)) * update
        weights, transitions = likelihood.split(parameters)
        return cls(
            dict(zip(likelihood.numbers, weights.tolist())), transitions.tolist()
        )


class _LogLikelihood:
    """The log-likelihood of labelled chains, which are concatenated into one flat array of positions."""

    def __init__(
        self,
        chains: Sequence[FeatureChain],
        labels: Sequence[Sequence[int]],
        step_kinds: int,
    ) -> None:
        position_features = [names for chain in chains for names in chain.features]
        self.numbers: dict[str, int] = {}
        feature_ids = [
            self.numbers.setdefault(name, len(self.numbers))
            for names in position_features
            for name in names
        ]
        self._features = np.array(feature_ids, int)
        self._owners = np.repeat(
            np.arange(len(position_features)),
            [len(names) for names in position_features],
        )
        self._labels = np.array(
            [label for chain_labels in labels for label in chain_labels], int
        )
        self._steps = np.array(
            [step for chain in chains if chain.features for step in (0, *chain.steps)],
            int,
        )
        self._step_kinds = step_kinds
        timesteps = np.array(
            [
                i % _TRAINING_CHAIN_LENGTH
                for chain in chains
                for i in range(len(chain.features))
            ],
            int,
        )
        self._layers = [
            np.flatnonzero(timesteps == t)
            for t in range(1, timesteps.max(initial=0) + 1)
        ]
        self._followers = np.flatnonzero(timesteps)

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the parameter vector into feature weights and transition weights."""
        return parameters[: len(self.numbers)], parameters[len(self.numbers) :].reshape(
            self._step_kinds, 2, 2
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the observed count minus the model's expected count for each feature and transition."""
        weights, transitions = self.split(parameters)
        emissions = np.zeros((len(self._labels), 2))
        emissions[:, 1] = np.bincount(
            self._owners, weights[self._features], len(self._labels)
        )
        scores = transitions[self._steps] + emissions[:, None, :]

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self._layers:
            forward[idx] = np.logaddexp(
                forward[idx - 1, :1] + scores[idx, 0],
                forward[idx - 1, 1:] + scores[idx, 1],
            )
        for idx in reversed(self._layers):
            backward[idx - 1] = np.logaddexp(
                scores[idx, :, 0] + backward[idx, :1],
                scores[idx, :, 1] + backward[idx, 1:],
            )

        idx = self._followers
        residuals = self._labels - _softmax(forward + backward)[:, 1]
        pair_residuals = -_softmax(
            (forward[idx - 1, :, None] + scores[idx] + backward[idx, None, :]).reshape(
                -1, 4
            )
        )
        pair_residuals[
            np.arange(len(idx)), 2 * self._labels[idx - 1] + self._labels[idx]
        ] += 1
        transition_gradient = (
            np.eye(self._step_kinds)[self._steps[idx]].T @ pair_residuals
        )
        return np.append(
            np.bincount(self._features, residuals[self._owners], len(weights)),
            transition_gradient,
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of log scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
