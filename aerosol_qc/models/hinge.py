"""Numerical routines for a kernel classifier on one bounded batch: feature map, loss and Newton step.

Features are signed (negated for label 0), so a point's margin `violation` is 1 - features @ weights.
The loss is a smoothed hinge with half-width `smoothing` (Chapelle, 2007). The last weight is the
intercept, which is not regularised.
"""

import numpy as np

# Smoothing half-widths. The last defines the target loss; the wider ones only warm-start the optimisation.
SMOOTHING_WIDTHS = (1.0, 0.2, 0.04, 0.01)
MAX_STEPS = 500


def gaussian_kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    exponent = (2 * gamma * left) @ right.T
    exponent -= gamma * (left * left).sum(axis=1)[:, None]
    exponent -= gamma * (right * right).sum(axis=1)
    return np.exp(exponent, out=exponent)


def choose_landmarks(points: np.ndarray, gamma: float, tolerance: float) -> np.ndarray:
    """Select landmarks by pivoted Cholesky, adding the largest-residual point until all are within `tolerance`."""
    residuals = np.ones(len(points))
    factors = np.empty((64, len(points)))
    landmark_indices = []
    norms = gamma * (points * points).sum(axis=1)
    while residuals.max() > tolerance:
        if len(landmark_indices) == len(factors):
            factors = np.vstack([factors, np.empty_like(factors)])
        pivot = residuals.argmax()
        prev_factors = factors[: len(landmark_indices)]
        kernel_row = np.exp(points @ (2 * gamma * points[pivot]) - norms - norms[pivot])
        factors[len(landmark_indices)] = (
            kernel_row - prev_factors[:, pivot] @ prev_factors
        ) / np.sqrt(residuals[pivot])
        residuals -= factors[len(landmark_indices)] ** 2
        landmark_indices.append(pivot)
    return points[landmark_indices]


class FeatureMap:
    """Nystroem kernel approximation (Williams and Seeger, 2001), with a trailing constant feature for the intercept."""

    def __init__(self, landmarks: np.ndarray, gamma: float):
        self.landmarks, self.gamma = landmarks, gamma
        gram = gaussian_kernel(landmarks, landmarks, gamma) + 1e-10 * np.eye(
            len(landmarks)
        )
        self.whitening = np.linalg.inv(np.linalg.cholesky(gram)).T

    def signed_features(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        features = np.ones((len(points), len(self.landmarks) + 1))
        features[:, :-1] = (
            gaussian_kernel(points, self.landmarks, self.gamma) @ self.whitening
        )
        features *= 2.0 * labels[:, None] - 1
        return features

    def margins(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (
            gaussian_kernel(points, self.landmarks, self.gamma)
            @ (self.whitening @ weights[:-1])
            + weights[-1]
        )


def smoothed_hinge_loss(violation: np.ndarray, smoothing: float) -> float:
    return (
        np.clip(violation + smoothing, 0, 2 * smoothing) ** 2 / (4 * smoothing)
        + np.maximum(violation - smoothing, 0)
    ).sum()


def loss_derivatives(
    features: np.ndarray, violation: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the loss gradient (first row) stacked on the Hessian (remaining rows)."""
    quadratic_region = features[np.abs(violation) < smoothing]
    gradient = -np.clip((violation + smoothing) / (2 * smoothing), 0, 1) @ features
    return np.vstack(
        [gradient, quadratic_region.T @ quadratic_region / (2 * smoothing)]
    )


def l2_penalty(weights: np.ndarray) -> float:
    return weights[:-1] @ weights[:-1] / 2


def newton_step(weights: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
    """Compute the Newton step for the regularised loss. The intercept is also damped to keep the system non-singular."""
    gradient = derivatives[0] + np.append(weights[:-1], 0)
    return -np.linalg.solve(derivatives[1:] + np.eye(len(weights)), gradient)


def has_converged(mean_margin_change: float, smoothing: float) -> bool:
    """Return whether the mean margin change of a Newton step is below the convergence tolerance."""
    return mean_margin_change < smoothing / 20


def minimise(features: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights that minimise the L2 penalty plus `cost` times the loss, using decreasing smoothing widths."""
    weights = np.zeros(features.shape[1])
    for smoothing in SMOOTHING_WIDTHS:
        for _ in range(MAX_STEPS):
            violation = 1 - features @ weights
            step = newton_step(
                weights, cost * loss_derivatives(features, violation, smoothing)
            )
            margin_change = features @ step
            best_step_size = 0.0
            best_objective = np.inf
            for step_size in 0.5 ** np.arange(40):
                objective = cost * smoothed_hinge_loss(
                    violation - step_size * margin_change, smoothing
                ) + l2_penalty(weights + step_size * step)
                if objective >= best_objective:
                    break
                best_step_size = step_size
                best_objective = objective
            weights += best_step_size * step
            if has_converged(np.abs(margin_change).mean(), smoothing):
                break
        else:
            raise RuntimeError(f"the classifier did not settle in {MAX_STEPS} steps")
    return weights
