"""NumPy reference implementations of the regression math, computed from raw rows rather than moments.

Each data matrix contains the feature columns followed by the label column.
"""

import numpy as np


def inputs(data):
    return np.column_stack([data[:, :-1], np.ones(len(data))])


@np.errstate(all="ignore")
def descend(data, rate, steps, start=None):
    x, y = inputs(data), data[:, -1]
    coefficients = np.zeros(x.shape[1]) if start is None else np.array(start)
    for _ in range(steps):
        coefficients = coefficients + 2 * rate * x.T @ (y - x @ coefficients) / len(y)
    return coefficients


def least_squares(data):
    return np.linalg.lstsq(inputs(data), data[:, -1])[0]


@np.errstate(all="ignore")
def mse(data, coefficients):
    return np.sum((data[:, -1] - inputs(data) @ coefficients) ** 2) / len(data)


@np.errstate(all="ignore")
def r2(data, coefficients):
    return (
        1 - mse(data, coefficients) / np.var(data[:, -1])
        if len(set(data[:, -1])) > 1
        else np.nan
    )


def holdout(data):
    """Split the rows into ``(train, validation)``, holding out the first 20%."""
    return data[len(data) // 5 :], data[: len(data) // 5]


def scale(data, by, columns=(0, 2)):
    scaled = data.copy()
    for i in columns:
        has_variance = len(set(by[:, i])) > 1
        scaled[:, i] = (
            (data[:, i] - by[:, i].min()) / np.ptp(by[:, i]) if has_variance else 0
        )
    return scaled


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def kmeans_cost(points, k, seed):
    """Run Lloyd's algorithm to convergence from random centroids and return the within-cluster sum of squares."""
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:k]]
    cost = np.inf
    while True:
        sq_distances = (
            np.sum(points**2, axis=1)[:, None]
            - 2 * points @ centroids.T
            + np.sum(centroids**2, axis=1)
        )
        assignments = sq_distances.argmin(axis=1)
        if sq_distances.min(axis=1).sum() >= cost - 1e-12:
            return cost
        cost = sq_distances.min(axis=1).sum()
        centroids = np.array(
            [points[assignments == i].mean(axis=0) for i in np.unique(assignments)]
        )
