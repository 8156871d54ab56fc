"""A linear-chain conditional random field (CRF) with binary labels.

A step's emission score for label 1 is the sum of its feature weights. Adjacent labels are scored by a
transition matrix selected by the relation between their steps.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 1_000

_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 10


class Examples(NamedTuple):
    """Concatenated labelled sequences. Step ``feature_steps[i]`` has the feature ``names[features[i]]``."""

    lengths: np.ndarray
    labels: np.ndarray
    relations: np.ndarray
    feature_steps: np.ndarray
    features: np.ndarray
    names: Sequence[str]


@dataclass(frozen=True)
class ChainModel:
    """A fitted CRF: feature ``weights`` by name, and ``transitions[relation][previous label][current label]``.

    ``converged`` is false if training stopped at the iteration limit.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]
    converged: bool = True

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ChainModel:
        return cls(**json.loads(text))

    def decode(
        self, features: Iterable[Iterable[str]], relations: Iterable[int]
    ) -> list[bool]:
        """Return the most likely labels for one sequence using Viterbi decoding. Unknown features are ignored."""
        best_0, best_1, backpointers = 0.0, 0.0, []
        for names, relation in zip(features, relations):
            (trans_00, trans_01), (trans_10, trans_11) = (
                self.transitions[relation] if backpointers else ((0, 0), (0, 0))
            )
            scores_0 = (best_0 + trans_00, best_1 + trans_10)
            scores_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((scores_0[1] > scores_0[0], scores_1[1] > scores_1[0]))
            best_0 = max(scores_0)
            best_1 = max(scores_1) + sum(map(self.weights.get, names, repeat(0.0)))
        label, labels = best_1 > best_0, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_crf(
    examples: Examples,
    relation_count: int,
    l2_penalty: float,
    max_iterations: int = MAX_ITERATIONS,
) -> ChainModel:
    """Fit a CRF by maximising the conditional log-likelihood minus ``l2_penalty`` times half the squared L2 norm."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(examples, parameters)
        return (
            loss + l2_penalty * parameters @ parameters / 2,
            gradient + l2_penalty * parameters,
        )

    parameters, converged = _minimize_lbfgs(
        objective, np.zeros(len(examples.names) + 4 * relation_count), max_iterations
    )
    weights, transitions = np.split(parameters, [len(examples.names)])
    return ChainModel(
        dict(zip(examples.names, weights.tolist())),
        transitions.reshape(-1, 2, 2).tolist(),
        converged,
    )


def negative_log_likelihood(
    examples: Examples, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient with the forward-backward algorithm.

    ``parameters`` contains the feature weights followed by the flattened transition matrices.
    """
    lengths, labels, relations, feature_steps, features, names = examples
    weights = parameters[: len(names)]
    transitions = parameters[len(names) :].reshape(-1, 2, 2)
    emissions = np.zeros((len(labels), 2))
    emissions[:, 1] = np.bincount(feature_steps, weights[features], len(labels))
    log_potentials = transitions[relations] + emissions[:, None, :]

    # Vectorize across sequences, processing one position at a time.
    starts = np.cumsum(lengths) - lengths
    steps_by_position = [
        starts[lengths > position] + position
        for position in range(1, lengths.max(initial=0))
    ]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for steps in steps_by_position:
        forward[steps] = np.logaddexp.reduce(
            forward[steps - 1, :, None] + log_potentials[steps], axis=1
        )
    for steps in reversed(steps_by_position):
        backward[steps - 1] = np.logaddexp.reduce(
            log_potentials[steps] + backward[steps, None, :], axis=2
        )
    log_z = np.logaddexp.reduce(forward + backward, axis=1)

    non_initial = np.delete(np.arange(len(labels)), starts)
    observed_transitions = (
        relations[non_initial],
        labels[non_initial - 1],
        labels[non_initial],
    )
    pair_marginals = np.exp(
        forward[non_initial - 1, :, None]
        + log_potentials[non_initial]
        + (backward - log_z[:, None])[non_initial, None, :]
    )
    transition_gradient = np.zeros_like(transitions)
    np.add.at(transition_gradient, relations[non_initial], pair_marginals)
    np.subtract.at(transition_gradient, observed_transitions, 1)
    residuals = np.exp(forward[:, 1] + backward[:, 1] - log_z) - labels
    loss = (
        log_z[starts].sum()
        - emissions[:, 1] @ labels
        - transitions[observed_transitions].sum()
    )
    return loss, np.append(
        np.bincount(features, residuals[feature_steps], len(names)), transition_gradient
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_iterations: int,
) -> tuple[np.ndarray, bool]:
    """Minimise a strictly convex objective using L-BFGS with backtracking. Return ``(parameters, converged)``."""
    loss, gradient = objective(parameters)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(parameters + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        parameters, improvement, (loss, gradient) = (
            parameters + step,
            loss - trial[0],
            trial,
        )
        if improvement <= _TOLERANCE * loss:
            return parameters, True
    return parameters, False


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
