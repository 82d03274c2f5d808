"""Linear-chain conditional random fields: batched forward-backward inference and training."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from broadsheet.llm.words import group_offsets, group_positions

_LBFGS_HISTORY_SIZE = 8


class Observations(NamedTuple):
    """Concatenated sequences of the given ``lengths``, with indicator features at every position.

    Positions of the same kind share one feature set: position ``i`` has kind ``kinds[i]``, and
    kind ``owners[j]`` has the feature ``features[j]``.
    """

    lengths: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray
    features: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores by position and label. ``weights`` has one row per label."""
        n_kinds = self.kinds.max(initial=-1) + 1
        sums = [
            np.bincount(self.owners, row[self.features], n_kinds) for row in weights
        ]
        return np.column_stack(sums).astype(float).take(self.kinds, axis=0)

    def feature_sums(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum ``values``, indexed by position and label, into a label-by-feature matrix."""
        by_kind = (np.bincount(self.kinds, column) for column in values.T)
        rows = [
            np.bincount(self.features, sums[self.owners], n_features)
            for sums in by_kind
        ]
        return np.stack(rows)


class Crf(NamedTuple):
    """CRF parameters: emission weights (label by feature) and transitions (label by next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, obs: Observations) -> np.ndarray:
        """Return the probability of each label at each position, given the whole sequence."""
        return Lattice(
            obs.scores(self.weights), self.transitions, obs.lengths
        ).marginals


class Lattice:
    """Forward-backward inference over a batch of sequences with the given emission scores.

    Each time step is vectorised across all sequences. Messages are normalised at every step to
    stay numerically stable for sequences of any length.
    """

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._tops = np.maximum.reduce(np.ascontiguousarray(scores.T))
        self._potentials = np.exp(scores - self._tops[:, None])
        self._moves = np.exp(transitions)
        self._ones = np.ones_like(self._moves)
        self._lengths = lengths

        n_active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        self._step_bounds = group_offsets(n_active).tolist()
        step, batch_idx = group_positions(n_active)
        seq_idx = np.argsort(-lengths, kind="stable")[batch_idx]
        offsets = group_offsets(lengths)
        self._before = self._messages(offsets[seq_idx] + step, self._moves)
        self._after = self._messages(
            offsets[seq_idx + 1] - 1 - step, self._moves.T.copy()
        )

        self.marginals = self._before * self._potentials * self._after
        self._totals = np.einsum("ij->i", self.marginals)
        self.marginals /= self._totals[:, None]

    def _messages(self, order: np.ndarray, exp_transitions: np.ndarray) -> np.ndarray:
        """Compute the incoming message at each position, visiting positions in ``order``."""
        potentials = self._potentials.take(order, axis=0)
        bounds = self._step_bounds
        incoming = np.ones_like(potentials)
        for start, next_start, next_end in zip(
            bounds, bounds[1:], bounds[2:], strict=False
        ):
            active = slice(start, start + next_end - next_start)
            belief = incoming[active] * potentials[active]
            (belief / belief.dot(self._ones)).dot(
                exp_transitions, out=incoming[next_start:next_end]
            )
        potentials[order] = incoming
        return potentials

    def expectations(self) -> tuple[float, np.ndarray]:
        """Return the log partition function and the expected transition counts."""
        alpha = self._before * self._potentials
        scales = np.einsum("ij->i", alpha)
        next_pos = _non_initial_positions(self._lengths)
        beta = (self._potentials * self._after / self._totals[:, None])[next_pos]
        counts = self._moves * np.einsum(
            "ni,nj", (alpha / scales[:, None])[next_pos - 1], beta
        )
        return np.log(scales).sum() + self._tops.sum(), counts


def _non_initial_positions(lengths: np.ndarray) -> np.ndarray:
    return np.flatnonzero(group_positions(lengths)[1])


def fit_crf(
    obs: Observations,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    l2_penalty: float = 1.0,
    max_steps: int = 60,
) -> Crf:
    """Fit a CRF to per-position ``labels`` by maximum likelihood with L2 regularisation."""
    used_features, features = np.unique(obs.features, return_inverse=True)
    obs, positions = obs._replace(features=features), np.arange(len(labels))
    next_pos = _non_initial_positions(obs.lengths)
    pair_counts = np.zeros((n_labels, n_labels))
    np.add.at(pair_counts, (labels[next_pos - 1], labels[next_pos]), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.hsplit(
            params.reshape(n_labels, -1), [len(used_features)]
        )
        scores = obs.scores(weights)
        lattice = Lattice(scores, transitions, obs.lengths)
        log_z, expected = lattice.expectations()
        loss = (
            log_z - scores[positions, labels].sum() - (pair_counts * transitions).sum()
        )
        residuals = lattice.marginals
        residuals[positions, labels] -= 1
        grad = np.hstack(
            [obs.feature_sums(residuals, len(used_features)), expected - pair_counts]
        )
        return (
            loss + l2_penalty * _dot(params, params) / 2,
            grad.ravel() + l2_penalty * params,
        )

    fitted = minimise(
        objective, np.zeros(n_labels * (len(used_features) + n_labels)), max_steps
    )
    weights = np.zeros((n_labels, n_features), dtype=np.float32)
    weights[:, used_features], transitions = np.hsplit(
        fitted.reshape(n_labels, -1), [len(used_features)]
    )
    return Crf(weights, transitions.copy())


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(grad, history)
        if -_dot(step, grad) <= 1e-7 * max(1.0, abs(loss)):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(step, grad):
            step /= 2
        if _dot(step, trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads stall under load and reorder the sum."""
    return np.einsum("i,i", left, right)


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(1.0, _dot(grad, grad) ** 0.5)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
    return direction
