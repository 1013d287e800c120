"""Unoptimised NumPy reference implementations of the models, written independently of the library."""

from collections import Counter

import numpy as np

from fitloom.runtime.algebra import solve


def standardize(train: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    std = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0), 1)
    return [(values - train.mean(axis=0)) / std for values in (train, *others)]


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.c_[x, np.ones(len(x))]


def stratified_folds(labels: np.ndarray, n_folds: int) -> np.ndarray:
    """Assign each row a stratified fold index. Rows must be sorted by id."""
    fold_ids = np.empty(len(labels), int)
    for label in set(labels):
        for fold_id, indices in enumerate(
            np.array_split(np.flatnonzero(labels == label), n_folds)
        ):
            fold_ids[indices] = fold_id
    return fold_ids


def logistic(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Fit L2-penalised logistic regression and return the weights followed by the intercept."""
    design = add_intercept(x)
    penalty_mask = np.r_[np.ones(x.shape[1]), 0]
    weights = np.zeros(x.shape[1] + 1)
    for step in range(80):
        p = probability(x, weights)
        hessian = cost * design.T * (p * (1 - p)) @ design + np.diag(penalty_mask)
        weights -= min(1, 0.1 + step / 40) * solve(
            hessian, cost * design.T @ (p - y) + penalty_mask * weights
        )
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -add_intercept(x) @ weights))


def logistic_kkt_violation(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, cost: float, l1_ratio: float
) -> float:
    """Return the largest violation of the KKT optimality conditions, relative to feature magnitude."""
    gradient = cost * add_intercept(x).T @ (probability(x, weights) - y)
    w = weights[:-1]
    smooth_grad = gradient[:-1] + (1 - l1_ratio) * w
    violation = np.where(
        w == 0,
        np.maximum(np.abs(smooth_grad) - l1_ratio, 0),
        smooth_grad + l1_ratio * np.sign(w),
    )
    return np.abs(
        np.r_[violation, gradient[-1]]
        / (cost * np.abs(add_intercept(x)).sum(axis=0) + 1)
    ).max()


def fit_penalised_regression(
    x: np.ndarray, y: np.ndarray, penalty: str, alpha: float
) -> np.ndarray:
    """Fit ridge in closed form or lasso by coordinate descent, and return the weights followed by the intercept."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred
    xty = centred.T @ y
    weights = solve(gram + alpha * np.eye(len(gram)), xty)
    for j in np.tile(np.arange(len(gram)), 2000) if penalty == "lasso" else ():
        rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
        weights[j] = (
            np.sign(rho) * max(abs(rho) - alpha * len(x), 0) / (gram[j, j] or 1)
        )
    return np.r_[weights, y.mean() - x.mean(axis=0) @ weights]


def hinge_objective(
    x: np.ndarray, signs: np.ndarray, weights: np.ndarray, cost: float = 1.0
) -> float:
    return (
        weights[:-1] @ weights[:-1] / 2
        + cost * np.maximum(1 - signs * (add_intercept(x) @ weights), 0).sum()
    )


def hinge_minimum(x: np.ndarray, signs: np.ndarray, cost: float = 1.0) -> float:
    """Return the minimum of the linear SVM objective, found by the ellipsoid method."""
    dim = x.shape[1] + 1
    centre = np.zeros(dim)
    shape_matrix = 1e4 * np.eye(dim)
    best_objective = np.inf
    for _ in range(60 * dim**2):
        best_objective = min(best_objective, hinge_objective(x, signs, centre, cost))
        subgradient = np.r_[centre[:-1], 0] - cost * (
            signs * (signs * (add_intercept(x) @ centre) < 1)
        ) @ add_intercept(x)
        if subgradient @ shape_matrix @ subgradient < 1e-14:
            break
        direction = (
            shape_matrix
            @ subgradient
            / np.sqrt(subgradient @ shape_matrix @ subgradient)
        )
        centre = centre - direction / (dim + 1)
        shape_matrix = (
            dim**2
            / (dim**2 - 1)
            * (shape_matrix - 2 / (dim + 1) * np.outer(direction, direction))
        )
    return best_objective


def hinge_dual(gram: np.ndarray, signs: np.ndarray, cost: float) -> float:
    """Return a dual lower bound on the kernel SVM objective, using SMO on the maximal violating pair."""
    dual_coef = np.zeros(len(signs))
    gradient = signs.astype(float)
    lower = np.minimum(signs * cost, 0)
    upper = np.maximum(signs * cost, 0)
    while True:
        i = np.where(dual_coef < upper, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return dual_coef @ signs - dual_coef @ gram @ dual_coef / 2
        curvature = gram[i, i] + gram[j, j] - 2 * gram[i, j] + 1e-12
        step = min(
            upper[i] - dual_coef[i],
            dual_coef[j] - lower[j],
            (gradient[i] - gradient[j]) / curvature,
        )
        dual_coef[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def softmax_probabilities(
    x: np.ndarray, y: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Fit L2-penalised softmax regression by Newton's method and return class probabilities for `queries`."""

    def predict_proba(features: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(add_intercept(features) @ weights.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    one_hot = y[:, None] == np.unique(y)
    design = add_intercept(x)
    weights = np.zeros((one_hot.shape[1], design.shape[1]))
    penalties = np.tile(np.r_[np.ones(x.shape[1]), 1e-9], len(weights))
    for step_size in [0.3] * 8 + [1] * 8:
        p = predict_proba(x)
        weighted_design = (p[:, :, None] * design[:, None]).reshape(len(x), -1)
        block_mask = np.kron(np.eye(len(weights)), np.ones((design.shape[1],) * 2))
        hessian = (
            block_mask * (weighted_design.T @ np.tile(design, len(weights)))
            - weighted_design.T @ weighted_design
            + np.diag(penalties)
        )
        gradient = ((p - one_hot).T @ design).ravel() + penalties * weights.ravel()
        weights -= step_size * solve(hessian, gradient).reshape(weights.shape)
    return predict_proba(queries)


def principal_axes(standardized: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading principal axes that together explain over 85% of the variance, and each one's percentage."""
    _, singular_values, axes = np.linalg.svd(standardized, full_matrices=False)
    variance_pct = 100 * singular_values**2 / (singular_values**2).sum()
    n_components = np.argmax(variance_pct.cumsum() > 85) + 1
    return (
        np.array(
            [
                axis * np.sign(axis[np.abs(axis).argmax()])
                for axis in axes[:n_components]
            ]
        ),
        variance_pct[:n_components],
    )


def unexplained(x: np.ndarray, feature_idx: int) -> float:
    design = add_intercept(np.delete(standardize(x)[0], feature_idx, axis=1))
    target = x[:, feature_idx]
    return (target - design @ np.linalg.lstsq(design, target)[0]).var() / target.var()


def bayes(
    x: np.ndarray, y: np.ndarray, queries: np.ndarray, smoothing: float = 1e-9
) -> np.ndarray:
    classes = np.unique(y)
    scores = []
    for class_samples in (x[y == label] for label in classes):
        variance = class_samples.var(axis=0) + smoothing * x.var(axis=0).max()
        deviance = (
            np.log(variance) + (queries - class_samples.mean(axis=0)) ** 2 / variance
        )
        scores.append(np.log(len(class_samples)) - deviance.sum(axis=1) / 2)
    return classes[np.argmax(scores, axis=0)]


def neighbours(
    query: np.ndarray, corpus: np.ndarray, metric: str, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the `k` nearest neighbours, breaking ties by the lowest index."""
    if metric == "cosine":
        norms = np.linalg.norm(corpus, axis=1) * np.linalg.norm(query)
        distances = 1 - corpus @ query / np.where(norms > 0, norms, 1)
    else:
        distances = np.linalg.norm(
            corpus - query,
            {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf}[metric],
            1,
        )
    indices = np.argsort(distances.round(9), kind="stable")[:k]
    return indices, distances[indices].round(9)


def vote(labels: np.ndarray, distances: np.ndarray, weighting: str) -> int:
    weights = np.ones(len(labels))
    class_scores = Counter()
    if weighting == "distance":
        weights = 1 / distances if distances.min() > 0 else weights * (distances <= 0)
    for label, weight in zip(labels.tolist(), weights.tolist()):
        class_scores[label] += weight
    return min(class_scores, key=lambda label: (-round(class_scores[label], 9), label))


def knn(
    x: np.ndarray, y: np.ndarray, queries: np.ndarray, metric: str, ks, weighting: str
) -> np.ndarray:
    """Return k-NN predictions with one row per query and one column per k."""
    nearest = [neighbours(query, x, metric, max(ks)) for query in queries]
    return np.array(
        [
            [vote(y[indices[:k]], distances[:k], weighting) for k in ks]
            for indices, distances in nearest
        ]
    )


def fold_accuracies(
    x: np.ndarray, y: np.ndarray, fold_ids: np.ndarray, predict
) -> np.ndarray:
    """Return validation accuracies with one row per fold and one column per output of `predict(x, y, queries)`."""
    fold_masks = [fold_ids == fold_id for fold_id in np.unique(fold_ids)]
    return np.array(
        [
            (
                predict(x[~mask], y[~mask], x[mask]).reshape(mask.sum(), -1)
                == y[mask, None]
            ).mean(axis=0)
            for mask in fold_masks
        ]
    )


def binary_scores(y: np.ndarray, y_pred: np.ndarray) -> list[float]:
    """Return accuracy, precision, recall and F1."""
    tp = (y * y_pred).sum()
    predicted_pos = y_pred.sum()
    actual_pos = y.sum()
    return [
        (y == y_pred).mean(),
        tp / (predicted_pos or 1),
        tp / (actual_pos or 1),
        2 * tp / (predicted_pos + actual_pos or 1),
    ]


def correlate(
    image: np.ndarray, kernel: np.ndarray, mode: str = "constant"
) -> np.ndarray:
    """Cross-correlate the last two axes of `image` with a centred, odd-sized kernel."""
    height, width = image.shape[-2:]
    kernel_h, kernel_w = kernel.shape
    padded = np.pad(
        image,
        [(0, 0)] * (image.ndim - 2) + [(kernel_h // 2,) * 2, (kernel_w // 2,) * 2],
        mode,
    )
    return sum(
        kernel[i, j] * padded[..., i : i + height, j : j + width]
        for i, j in np.ndindex(kernel_h, kernel_w)
    )


def resize(channel: np.ndarray, height: int, width: int) -> np.ndarray:
    def interpolate(values: np.ndarray, size: int) -> np.ndarray:
        return np.interp(
            (np.arange(size) + 0.5) * len(values) / size - 0.5,
            np.arange(len(values)),
            values,
        )

    return np.apply_along_axis(
        interpolate, 0, np.apply_along_axis(interpolate, 1, channel, width), height
    )


def pretrained_features(
    pixels: np.ndarray, tensors: dict[str, np.ndarray]
) -> np.ndarray:
    """Extract features from one digit image using the pretrained network's two convolution blocks."""
    feature_maps = pixels.reshape(1, 28, 28) / 255
    for block in ("conv1", "conv2"):
        conv_output = np.array(
            [
                sum(map(correlate, feature_maps, kernels))
                for kernels in tensors[f"{block}_weight"]
            ]
        )
        activations = np.maximum(
            conv_output + tensors[f"{block}_bias"][:, None, None], 0
        )
        pooled_size = len(feature_maps[0]) // 2
        feature_maps = activations.reshape(-1, pooled_size, 2, pooled_size, 2).max(
            axis=(2, 4)
        )
    return feature_maps.ravel()
