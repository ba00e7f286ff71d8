"""Simple, unoptimised NumPy reference implementations of the models and metrics under test."""

import numpy as np


def add_intercept(x):
    return np.column_stack([x, np.ones(len(x))])


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def softmax(scores):
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def roc_area(score, is_positive):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    negatives = np.sort(score[~is_positive])
    n_below = np.searchsorted(negatives, score[is_positive], side="left")
    n_at_or_below = np.searchsorted(negatives, score[is_positive], side="right")
    return (n_below + n_at_or_below).sum() / (2 * is_positive.sum() * len(negatives))


def pr_area(score, is_positive):
    thresholds = np.unique(score)[::-1]
    n_predicted_positive = len(score) - np.searchsorted(np.sort(score), thresholds)
    tp = is_positive.sum() - np.searchsorted(np.sort(score[is_positive]), thresholds)
    precision = tp / n_predicted_positive
    return np.trapezoid([precision[0], *precision], [0, *tp / is_positive.sum()])


def least_squares(x, y):
    """Return the ordinary least squares weights, with the intercept last."""
    return np.linalg.lstsq(add_intercept(x), y, rcond=None)[0]


def logistic(x, y, penalty=0.0):
    """Fit by Newton's method and return the weights (intercept last) and their standard errors."""
    design = add_intercept(x)
    ridge = np.diag(len(y) * penalty * np.append(x.var(axis=0, ddof=1), 0))
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = sigmoid(design @ weights)
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + ridge
        weights += np.linalg.solve(hessian, design.T @ (y - p) - ridge @ weights)
    return weights, np.sqrt(np.diag(np.linalg.inv(hessian)))


def softmax_regression(x, y, penalty=0.0):
    """Fit by Newton's method and return one weight row per class (intercept last), summing to zero."""
    design = add_intercept(x)
    targets = (y[:, None] == np.unique(y)).astype(float)
    k, d = targets.shape[1], design.shape[1]
    ridge = np.tile(len(y) * penalty * np.append(x.var(axis=0, ddof=1), 0), k)
    weights = np.zeros((k, d))
    for _ in range(15):
        p = softmax(design @ weights.T)
        gradient = ((p - targets).T @ design).ravel() + ridge * weights.ravel()
        hessian = np.diag(ridge) + np.block(
            [
                [
                    design.T @ (design * (p[:, a] * ((a == b) - p[:, b]))[:, None])
                    for b in range(k)
                ]
                for a in range(k)
            ]
        )
        weights -= np.linalg.solve(hessian + 1e-8 * np.eye(k * d), gradient).reshape(
            k, d
        )
    return weights - weights.mean(axis=0)


def naive_bayes_scores(x, y, new_x):
    classes = np.unique(y)
    counts = np.array([(y == c).sum() for c in classes])
    sums = np.array([x[y == c].sum(axis=0) for c in classes])
    log_theta = np.log((sums + 1) / (sums.sum(axis=1, keepdims=True) + x.shape[1]))
    return np.log((counts + 1) / (len(y) + len(classes))) + new_x @ log_theta.T


def hinge_loss(margin, y):
    return np.maximum(0, 1 - (2 * y - 1) * margin).mean()


def min_hinge_loss(x, y):
    """Minimise the hinge loss by majorising it with weighted least squares."""
    signed = add_intercept(x) * (2 * y - 1)[:, None]
    weights = np.zeros(signed.shape[1])
    for _ in range(1000):
        slack = np.maximum(np.abs(1 - signed @ weights), 1e-8)
        weights = np.linalg.solve(
            signed.T @ (signed / slack[:, None]), signed.T @ (1 + 1 / slack)
        )
    return hinge_loss(add_intercept(x) @ weights, y)


def greedy_tree(x, targets, depth, new_x=None):
    """Fit a decision tree by exhaustive split search and return the leaf mean for each row.

    ``targets`` is a single column for regression, or one-hot encoded for classification, where the
    reduction in squared error equals the reduction in Gini impurity.
    """
    new_x = x if new_x is None else new_x
    best_gain, best_split = 1e-12, None
    centred = targets - targets.mean(axis=0)
    for feature in range(x.shape[1] if depth and len(x) > 1 else 0):
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        n_left = np.arange(1, len(x))
        left_sums = centred[order].cumsum(axis=0)[:-1]
        gains = (left_sums**2).sum(axis=1) * (1 / n_left + 1 / (len(x) - n_left))
        gains[values[1:] == values[:-1]] = 0
        idx = gains.argmax()
        if gains[idx] > best_gain:
            best_gain = gains[idx]
            best_split = (feature, (values[idx] + values[idx + 1]) / 2)
    predictions = np.tile(targets.mean(axis=0), (len(new_x), 1))
    if best_split:
        feature, threshold = best_split
        for compare in (np.less_equal, np.greater):
            mask = compare(x[:, feature], threshold)
            new_mask = compare(new_x[:, feature], threshold)
            predictions[new_mask] = greedy_tree(
                x[mask], targets[mask], depth - 1, new_x[new_mask]
            )
    return predictions


def greedy_class_probabilities(x, y, depth, new_x=None):
    return greedy_tree(x, (y[:, None] == np.unique(y)).astype(float), depth, new_x)


def isotonic(x, y):
    """Fit by pool adjacent violators (PAVA) and return the distinct x and their fitted values."""
    knots, knot_indices = np.unique(x, return_inverse=True)
    blocks = []
    for block in zip(
        np.bincount(knot_indices, y), np.bincount(knot_indices), np.ones(len(knots))
    ):
        block = np.array(block)
        while blocks and blocks[-1][0] / blocks[-1][1] >= block[0] / block[1]:
            block += blocks.pop()
        blocks.append(block)
    return knots, np.concatenate(
        [np.full(int(width), total / n) for total, n, width in blocks]
    )


def squared_distances(x, centers):
    return ((x[:, None, :] - centers[None]) ** 2).sum(axis=2)


def within_cluster_sse(x, labels):
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        ((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels)
    )


def best_kmeans(x, k, n_init=30):
    """Return the cluster labels with the lowest within-cluster SSE over ``n_init`` random starts."""
    rng = np.random.default_rng(0)
    candidates = []
    for _ in range(n_init):
        labels = squared_distances(x, x[rng.choice(len(x), k, replace=False)]).argmin(
            axis=1
        )
        for _ in range(100):
            centers = np.array([x[labels == c].mean(axis=0) for c in np.unique(labels)])
            previous_labels, labels = labels, squared_distances(x, centers).argmin(
                axis=1
            )
            if (previous_labels == labels).all():
                break
        candidates.append(labels)
    return min(candidates, key=lambda labels: within_cluster_sse(x, labels))


def mixture_step(x, responsibilities):
    """Run one Gaussian mixture EM step and return the new responsibilities and log-likelihood."""
    densities = []
    for weights in responsibilities.T:
        centred = x - np.average(x, axis=0, weights=weights)
        covariance = centred.T @ (centred * weights[:, None]) / weights.sum()
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        normaliser = np.sqrt(np.linalg.det(2 * np.pi * covariance))
        densities.append(weights.mean() * np.exp(-mahalanobis_sq / 2) / normaliser)
    densities = np.column_stack(densities)
    return (
        densities / densities.sum(axis=1, keepdims=True),
        np.log(densities.sum(axis=1)).sum(),
    )


def mixture_from_kmeans(x, k):
    responsibilities = np.eye(k)[best_kmeans(x, k)]
    for _ in range(200):
        responsibilities, log_likelihood = mixture_step(x, responsibilities)
    return responsibilities, log_likelihood


def counts_and_rates(actual, predicted):
    """Return the confusion counts and rates for two boolean arrays; undefined rates are None."""
    tp = (actual & predicted).sum()
    fp = (~actual & predicted).sum()
    fn = (actual & ~predicted).sum()
    tn = (~actual & ~predicted).sum()

    def safe_rate(count, other_count):
        return count / (count + other_count) if count + other_count else None

    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "specificity": safe_rate(tn, fp),
        "precision": safe_rate(tp, fp),
        "npv": safe_rate(tn, fn),
        "fpr": safe_rate(fp, tn),
        "fdr": safe_rate(fp, tp),
        "fnr": safe_rate(fn, tp),
        "accuracy": safe_rate(tp + tn, fp + fn),
        "recall": safe_rate(tp, fn),
        "f1": safe_rate(2 * tp, fp + fn),
    }


def error_metrics(y, y_pred):
    mse = np.mean((y - y_pred) ** 2)
    return {
        "rmse": mse**0.5,
        "mse": mse,
        "r2": 1 - mse / y.var(),
        "mae": np.abs(y - y_pred).mean(),
    }


def student_p_value(t, dof):
    """Compute the two-sided p-value by numerical integration, with t = sqrt(dof) * tan(angle)."""
    areas = []
    for start in (np.arctan(abs(t) / np.sqrt(dof)), 0):
        angles = np.linspace(start, min(np.pi / 2, start + 10 / np.sqrt(dof)), 200_001)
        areas.append(np.trapezoid(np.cos(angles) ** (dof - 1), angles))
    return areas[0] / areas[1]


def coefficient_statistics(x, y):
    """Return one row per term (intercept last): estimate, standard error, t-value and p-value."""
    design = add_intercept(x)
    weights = least_squares(x, y)
    dof = len(y) - len(weights)
    variance = ((y - design @ weights) ** 2).sum() / dof
    std_errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * variance)
    t_values = weights / std_errors
    p_values = [student_p_value(t, dof) for t in t_values]
    return np.column_stack([weights, std_errors, t_values, p_values])


def binomial_deviance(y, p):
    return -2 * np.log(np.where(y == 1, p, 1 - p)).sum()
