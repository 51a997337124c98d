"""A linear support vector machine for sparse examples."""

from collections.abc import Sequence

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]


def fit_linear_svm(
    examples: Sequence[SparseVector],
    is_positive: np.ndarray,
    n_features: int,
    cost: float = 1.0,
    tolerance: float = 0.05,
    max_epochs: int = 30,
) -> np.ndarray:
    """Fit the weights that minimize the regularized squared hinge loss, with balanced class weights.

    Uses dual coordinate descent (Hsieh et al., 2008). Each example is ``(indices, values)``. There is no
    intercept, so an input that shares no feature with the examples scores zero and favors neither class.
    """
    labels = np.where(is_positive, 1.0, -1.0)
    class_sizes = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    diag_penalty = class_sizes / (cost * len(examples))
    hessian_diag = diag_penalty + [values @ values for _, values in examples]
    weights = np.zeros(n_features)
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = (
                labels[i] * (weights[indices] @ values) - 1 + diag_penalty[i] * duals[i]
            )
            if gradient < 0 or duals[i] > 0:
                step = max(-duals[i], -gradient / hessian_diag[i])
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights.astype(np.float32)
