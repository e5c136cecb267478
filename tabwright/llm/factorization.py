"""A second-order factorization machine for binary features (Rendle, 2010)."""

import warnings
from dataclasses import dataclass

import numpy as np

LEARNING_RATE = 0.05
# Lasso penalties on weights and on factor norms, relative to the log loss summed over rows.
WEIGHT_PENALTY, FACTOR_PENALTY = 0.3, 3.0
# An inactive feature stays at zero unless its gradient norm exceeds the penalty by this fraction.
TOLERANCE = 0.1
SWEEP_STEPS = 200
MAX_SWEEPS = 100
MIN_NEW_FEATURES = 32
# Stop searching for interaction pairs after this many consecutive sweeps add no factors.
PAIR_SEARCHES = 4
N_PROBES = 8
INITIAL_FACTOR_NORM = 0.5

_SLICE_ENTRIES = 1 << 13


@dataclass(frozen=True)
class SparseRows:
    """A sparse boolean matrix in coordinate (COO) format, stored as distinct (row, feature) entries."""

    rows: np.ndarray
    features: np.ndarray
    shape: tuple[int, int]

    def nonzero(self) -> tuple[np.ndarray, np.ndarray]:
        return self.rows, self.features

    def only(self, feature_mask: np.ndarray) -> "SparseRows":
        """Return the submatrix of the columns selected by ``feature_mask``."""
        entries = np.flatnonzero(feature_mask[self.features])
        new_indices = np.cumsum(feature_mask) - 1
        rows = self.rows[entries].astype(np.intp)
        return SparseRows(
            rows,
            new_indices[self.features[entries]],
            (self.shape[0], feature_mask.sum()),
        )

    def row_sums(self, per_feature: np.ndarray) -> np.ndarray:
        return _scatter_add(per_feature, self.features, self.rows, self.shape[0])

    def feature_sums(self, per_row: np.ndarray) -> np.ndarray:
        return _scatter_add(per_row, self.rows, self.features, self.shape[1])


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as ``bias``, plus a weight per present feature, plus the factors' inner product per pair."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @property
    def has_effect(self) -> np.ndarray:
        return (self.weights != 0) | self.factors.any(axis=1)

    def log_odds(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Score rows given as distinct (row, feature) entries, in time linear in the number of entries."""
        linear_terms = self.weights - (self.factors**2).sum(axis=1) / 2
        total = self.bias + np.bincount(rows, linear_terms[features], n_rows)
        for factor in self.factors.T:
            total += np.bincount(rows, factor[features], n_rows) ** 2 / 2
        return total


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_factorization_machine(
    matrix: np.ndarray | SparseRows,
    labels: np.ndarray,
    row_weights: np.ndarray,
    n_factors: int,
    steps: int,
    seed: int,
) -> FactorizationMachine:
    """Minimize weighted log loss on a boolean matrix with Adam, using lasso on weights and group lasso on factors.

    Regularization matters for long texts: they contain thousands of uninformative features and millions of pairs,
    whose small spurious effects would otherwise accumulate.

    The penalty keeps most features at exactly zero, so Adam only updates an active set. Between runs, a sweep over
    all features activates those whose gradient exceeds the penalty, until none remain. A final run takes ``steps``
    steps.
    """
    rng = np.random.default_rng(seed)
    matrix = SparseRows(*matrix.nonzero(), matrix.shape)
    n_rows, n_features = matrix.shape
    row_weights = row_weights / row_weights.mean()
    base_rate = (row_weights @ labels + 0.1) / (n_rows + 1)
    model = FactorizationMachine(
        np.log(base_rate / (1 - base_rate)),
        np.zeros(n_features),
        np.zeros((n_features, n_factors)),
    )
    residuals = (base_rate - labels) * row_weights
    factor_sums = np.zeros((0, n_rows))

    searches_left = PAIR_SEARCHES if n_factors and n_features else 0
    for _ in range(MAX_SWEEPS):
        has_weight = model.weights != 0
        has_factors = model.factors.any(axis=1)
        new_weights = _select_new_features(
            matrix, residuals[None], has_weight, WEIGHT_PENALTY
        )
        new_factors = _select_new_features(
            matrix, residuals * factor_sums, has_factors, FACTOR_PENALTY
        )
        if searches_left:
            searches_left -= 1
            # Alternate between starting the search from all features and from the active ones.
            start_mask = (
                model.has_effect
                if searches_left % 2 == 0
                else np.ones(n_features, bool)
            )
            pair, gradient = _find_interaction_pair(matrix, residuals, start_mask, rng)
            if abs(gradient) * INITIAL_FACTOR_NORM > FACTOR_PENALTY:
                direction = rng.normal(size=n_factors)
                direction *= INITIAL_FACTOR_NORM / np.linalg.norm(direction)
                model.factors[pair] += np.outer([1, -np.sign(gradient)], direction)
                new_factors[pair] = True
        elif not (new_weights.any() or new_factors.any()):
            break
        active_masks = has_weight | new_weights, has_factors | new_factors
        model, residuals, factor_sums = _run_proximal_descent(
            model, matrix, *active_masks, labels, row_weights, SWEEP_STEPS
        )
        if model.factors[new_factors].any():
            searches_left = PAIR_SEARCHES
    else:
        warnings.warn(
            f"Features were still joining the machine after {MAX_SWEEPS} sweeps.",
            RuntimeWarning,
        )
    return _run_proximal_descent(
        model,
        matrix,
        model.weights != 0,
        model.factors.any(axis=1),
        labels,
        row_weights,
        steps,
    )[0]


def _select_new_features(
    matrix: SparseRows, row_gradients: np.ndarray, is_active: np.ndarray, penalty: float
) -> np.ndarray:
    """Return a mask of inactive features whose gradient exceeds the penalty.

    Only the highest-scoring candidates are selected; the rest are deferred to a later sweep.
    """
    is_selected = np.zeros_like(is_active)
    gradient_norms = np.sqrt(
        sum(matrix.feature_sums(row_gradient) ** 2 for row_gradient in row_gradients)
    )
    candidates = np.flatnonzero(
        ~is_active & (gradient_norms > (1 + TOLERANCE) * penalty)
    )
    if len(candidates):
        scores = (gradient_norms[candidates] - penalty) / np.sqrt(
            matrix.feature_sums((row_gradients**2).sum(axis=0))[candidates]
        )
        is_selected[
            candidates[
                np.argsort(-scores, kind="stable")[
                    : max(MIN_NEW_FEATURES, is_active.sum())
                ]
            ]
        ] = True
    return is_selected


def _find_interaction_pair(
    matrix: SparseRows,
    residuals: np.ndarray,
    start_mask: np.ndarray,
    rng: np.random.Generator,
) -> tuple[list[int], float]:
    """Return two features whose shared rows have biased residuals, and the sum of those residuals.

    Zero factors have zero gradient, so a pair in which neither feature is predictive alone needs an explicit search.
    This runs power iteration on the pairwise residual matrix, starting from random signs on ``start_mask`` and
    truncating the vector until one feature remains.
    """
    feature_residuals = matrix.feature_sums(residuals)

    def evaluate_probe(probe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_gradients = residuals * matrix.row_sums(probe)
        gradients = matrix.feature_sums(row_gradients) - feature_residuals * probe
        return gradients, gradients**2 / (matrix.feature_sums(row_gradients**2) + 1)

    scores = np.zeros(len(start_mask))
    top_k = len(start_mask)
    for _ in range(N_PROBES):
        gradients, probe_scores = evaluate_probe(
            start_mask * rng.choice([-1.0, 1.0], len(start_mask))
        )
        scores += probe_scores
    while True:
        top_k = max(top_k // 16, 1)
        top_features, probe = np.argpartition(-scores, top_k - 1)[:top_k], np.zeros(
            len(start_mask)
        )
        probe[top_features] = np.sign(gradients[top_features])
        gradients, scores = evaluate_probe(probe)
        if top_k == 1:
            return [top_features[0], scores.argmax()], probe[
                top_features[0]
            ] * gradients[scores.argmax()]


def _run_proximal_descent(
    model: FactorizationMachine,
    matrix: SparseRows,
    has_weight: np.ndarray,
    has_factors: np.ndarray,
    labels: np.ndarray,
    row_weights: np.ndarray,
    steps: int,
) -> tuple[FactorizationMachine, np.ndarray, np.ndarray]:
    """Run proximal Adam on the active weights and factors. Return the model and per-row residuals and factor sums."""
    linear_matrix = matrix.only(has_weight)
    interaction_matrix = matrix.only(has_factors)
    n_factors = model.factors.shape[1] if has_factors.any() else 0
    bias = _ProximalAdam(np.full((1, 1), model.bias), 0.0)
    weights = _ProximalAdam(model.weights[None, has_weight], WEIGHT_PENALTY)
    factors = _ProximalAdam(model.factors[has_factors, :n_factors].T, FACTOR_PENALTY)

    def compute_residuals_and_sums() -> tuple[np.ndarray, np.ndarray]:
        active_factors = factors.values if factors.values.any() else ()
        factor_sums = np.array(
            [interaction_matrix.row_sums(factor) for factor in active_factors]
        ).reshape(-1, len(labels))
        interactions = (
            (factor_sums**2).sum(axis=0)
            - interaction_matrix.row_sums((factors.values**2).sum(axis=0))
        ) / 2
        return (
            sigmoid(
                bias.values[0]
                + linear_matrix.row_sums(weights.values[0])
                + interactions
            )
            - labels
        ) * row_weights, factor_sums

    for step in range(1, steps + 1):
        residuals, factor_sums = compute_residuals_and_sums()
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        bias.move(np.full((1, 1), residuals.sum()), step, learning_rate)
        weights.move(linear_matrix.feature_sums(residuals)[None], step, learning_rate)
        if len(factor_sums):
            gradients = np.array(
                [
                    interaction_matrix.feature_sums(row_gradient)
                    for row_gradient in residuals * factor_sums
                ]
            )
            factors.move(
                gradients - interaction_matrix.feature_sums(residuals) * factors.values,
                step,
                learning_rate,
            )
    all_weights = np.zeros(model.weights.shape)
    all_factors = np.zeros(model.factors.shape)
    all_weights[has_weight], all_factors[has_factors, :n_factors] = (
        weights.values[0],
        factors.values.T,
    )
    return (
        FactorizationMachine(bias.values.item(), all_weights, all_factors),
        *compute_residuals_and_sums(),
    )


class _ProximalAdam:
    """Adam optimizer for parameters with one column per feature. Each step soft-thresholds the column norms."""

    def __init__(self, values: np.ndarray, penalty: float):
        self.values, self.penalty = values, penalty
        self.momentum = np.zeros_like(values)
        self.energy = np.zeros(values.shape[1])

    def move(self, gradient: np.ndarray, step: int, learning_rate: float) -> None:
        self.momentum += 0.1 * (gradient - self.momentum)
        self.energy += 0.1 * ((gradient**2).sum(axis=0) - self.energy)
        bias_correction = 1 - 0.9**step
        step_sizes = learning_rate / (np.sqrt(self.energy / bias_correction) + 1e-8)
        updated = self.values - step_sizes * self.momentum / bias_correction
        self.values = updated * np.maximum(
            1 - step_sizes * self.penalty / (np.linalg.norm(updated, axis=0) + 1e-12), 0
        )


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    sums = np.zeros(n_targets)
    for start in range(0, len(sources), _SLICE_ENTRIES):
        entries = slice(start, start + _SLICE_ENTRIES)
        np.add.at(sums, targets[entries], values.take(sources[entries]))
    return sums
