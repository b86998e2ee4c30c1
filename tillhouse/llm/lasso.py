"""L1-regularised (lasso) logistic regression on an in-memory sample.

The regularisation path runs from strong to weak penalties, warm-starting each fit from the previous
one. Each fit takes Newton steps on a small working set of features, and solves each step by
coordinate descent (Friedman, Hastie and Tibshirani, "Regularization paths for generalized linear
models", 2010). The first coefficient is always the intercept, which is not penalised.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

PENALTIES = np.geomspace(0.1, 1e-4, 13)
TOLERANCE = 0.02
NEW_COLUMNS_PER_STEP = 10
MAX_STEPS = 100
MAX_SWEEPS = 50


class Fold(NamedTuple):
    """A cross-validation fold. ``held`` marks held-out rows, excluded from feature selection."""

    matrix: np.ndarray
    labels: np.ndarray
    held: np.ndarray

    def held_out_losses(self) -> Iterator[np.ndarray]:
        """Fit the training rows with each of the ``PENALTIES`` and yield the held-out losses."""
        held_out_features = self.matrix[self.held]
        for coefs in _regularisation_path(
            self.matrix[~self.held], self.labels[~self.held], PENALTIES
        ):
            yield _logistic_losses(
                coefs[0] + np.einsum("ij,j->i", held_out_features, coefs[1:]),
                self.labels[self.held],
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def choose_penalty(folds: Sequence[Fold]) -> float:
    """Select the strongest penalty whose held-out loss is within one standard error of the minimum.

    The search stops early once a weaker penalty exceeds that threshold.
    """
    mean_losses, loss_threshold = [], np.inf
    for fold_losses in zip(*(fold.held_out_losses() for fold in folds)):
        losses = np.concatenate(fold_losses)
        mean_losses.append(losses.mean())
        if mean_losses[-1] > loss_threshold:
            break
        if mean_losses[-1] == min(mean_losses):
            loss_threshold = mean_losses[-1] + losses.std() / np.sqrt(len(losses))
    return next(
        penalty
        for penalty, mean_loss in zip(PENALTIES, mean_losses)
        if mean_loss <= loss_threshold
    )


def fit_lasso(features: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the mean logistic loss plus ``penalty`` times the L1 norm of the weights."""
    *_, coefs = _regularisation_path(
        features, labels, [*PENALTIES[PENALTIES > penalty], penalty]
    )
    return coefs


def _regularisation_path(
    features: np.ndarray, labels: np.ndarray, penalties: Iterable
) -> Iterator[np.ndarray]:
    design = np.vstack([np.ones(len(labels), features.dtype), features.T])
    coefs = np.zeros(len(design))
    for penalty in penalties:
        _minimise_penalised_loss(design, labels, penalty, coefs)
        yield coefs.copy()


def _minimise_penalised_loss(
    design: np.ndarray, labels: np.ndarray, penalty: float, coefs: np.ndarray
) -> None:
    """Optimise ``coefs`` in place. ``design`` has one row per coefficient."""
    l1_penalties = np.append(0.0, np.full(len(coefs) - 1, penalty))
    for _ in range(MAX_STEPS):
        logits = coefs[coefs != 0] @ design[coefs != 0]
        probs = sigmoid(logits)
        gradient = np.einsum("ij,j->i", design, probs - labels) / len(labels)
        # Per-coefficient violation of the KKT optimality conditions.
        violations = np.where(
            coefs != 0,
            abs(gradient + l1_penalties * np.sign(coefs)),
            abs(gradient) - l1_penalties,
        )
        if violations.max() <= TOLERANCE * penalty:
            break
        working_set = np.union1d(
            np.flatnonzero(coefs), [0, *np.argsort(-violations)[:NEW_COLUMNS_PER_STEP]]
        )
        working_design = design[working_set].astype(float)
        working_coefs = coefs[working_set]
        working_penalties = l1_penalties[working_set]
        hessian = (
            (working_design * np.maximum(probs * (1 - probs), 1e-6))
            @ working_design.T
            / len(labels)
        )
        step = (
            _coordinate_descent(
                hessian, gradient[working_set], working_coefs, working_penalties
            )
            - working_coefs
        )

        step_sizes = 0.5 ** np.arange(8)
        logit_deltas = step @ working_design
        candidates = working_coefs + np.outer(step_sizes, step)
        objectives = (
            _logistic_losses(logits + np.outer(step_sizes, logit_deltas), labels).mean(
                axis=1
            )
            + abs(candidates) @ working_penalties
        )
        coefs[working_set] = candidates[objectives.argmin()]


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_coefs: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by cyclic coordinate descent with soft thresholding."""
    coefs = initial_coefs.copy()
    gradient = gradient.copy()
    for _ in range(MAX_SWEEPS):
        prev_coefs = coefs.copy()
        for j in np.flatnonzero(hessian.diagonal()):
            rho = hessian[j, j] * coefs[j] - gradient[j]
            new_coef = (
                np.sign(rho) * max(abs(rho) - l1_penalties[j], 0.0) / hessian[j, j]
            )
            gradient += (new_coef - coefs[j]) * hessian[j]
            coefs[j] = new_coef
        if abs(coefs - prev_coefs).max() < 1e-4:
            break
    return coefs


def _logistic_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits) - labels * logits
