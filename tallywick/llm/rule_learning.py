"""Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) to a bounded sample."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.1
_SUBSAMPLE_FRACTION = 0.5
_MIN_LEAF_ROWS = 2
_MAX_STEPS = 5_000
_CONVERGENCE_TOLERANCE = 1e-7

Sample = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A split predicate: ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the predicate on NumPy arrays or Spark columns, looked up by name."""
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def fit_rules(
    sample: Sample,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    penalty: float,
    seed: int,
) -> tuple[float, dict[Rule, float]]:
    """Fit the ensemble and return the intercept and the rules with nonzero lasso weights.

    If no split is found, the model is intercept-only and predicts the positive rate with add-one
    smoothing.
    """
    rules = {}
    for rule in sorted(
        set(boosted_paths(sample, labels, n_trees, max_depth, seed)),
        key=_rule_complexity_key,
    ):
        rules.setdefault(np.packbits(_evaluate_rule(rule, sample)).tobytes(), rule)
    if not rules:
        return _log_odds(labels), {}
    activations = np.column_stack(
        [_evaluate_rule(rule, sample) for rule in rules.values()]
    )
    intercept, weights = fit_lasso_logistic(activations, labels, penalty)
    return intercept, {rule: float(w) for rule, w in zip(rules.values(), weights) if w}


def boosted_paths(
    sample: Sample, labels: np.ndarray, n_trees: int, max_depth: int, seed: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, and yield each node's path."""
    rng = np.random.default_rng(seed)
    margins = np.full(len(labels), _log_odds(labels))
    for _ in range(n_trees if len(np.unique(labels)) > 1 else 0):
        probabilities = _sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        feature_names = rng.permutation(sorted(sample))[
            : (len(sample) + 1) // 2
        ].tolist()
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < _SUBSAMPLE_FRACTION))]
        while nodes:
            path, rows = nodes.pop()
            split = len(path) < max_depth and _find_best_split(
                sample, feature_names, rows, residuals
            )
            if split:
                for condition in (split, split._replace(is_above=False)):
                    nodes.append(
                        ((*path, condition), rows[condition.holds(sample)[rows]])
                    )
                    yield tuple(sorted((*path, condition)))
            elif path:
                leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                margins[_evaluate_rule(path, sample)] += _LEARNING_RATE * leaf_value


def fit_lasso_logistic(
    activations: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimize the mean log loss plus ``penalty`` times the L1 norm of the weights.

    Uses accelerated proximal gradient descent with restarts, on deduplicated rows.
    """
    packed = np.packbits(np.column_stack([activations, labels > 0]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    sample_weights = counts / len(labels)
    means = activations.mean(axis=0)
    labels = labels[unique_indices]
    design = np.column_stack(
        [np.ones(len(unique_indices)), activations[unique_indices] - means]
    )
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    shrinkage = np.append(0, np.full(len(means), step_size * penalty))

    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        updated = lookahead - step_size * (
            (sample_weights * (_sigmoid(design @ lookahead) - labels)) @ design
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        delta = thresholded - weights
        converged = np.abs(thresholded - lookahead).max() < _CONVERGENCE_TOLERANCE
        momentum_steps = (
            0 if (lookahead - thresholded) @ delta > 0 else momentum_steps + 1
        )
        weights = thresholded
        lookahead = thresholded + momentum_steps / (momentum_steps + 3) * delta
        if converged:
            break
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _find_best_split(
    sample: Sample, feature_names: list[str], rows: np.ndarray, residuals: np.ndarray
) -> Condition | None:
    """Return the split, midway between adjacent values, that most reduces the squared error."""
    if len(rows) < 2 * _MIN_LEAF_ROWS:
        return None
    n_below = np.arange(1, len(rows))
    n_above = n_below[::-1]
    centered = residuals[rows] - residuals[rows].mean()
    best_split, best_gain = None, 1e-9
    for name in feature_names:
        order = np.argsort(sample[name][rows], kind="stable")
        values = sample[name][rows[order]]
        gains = np.cumsum(centered[order])[:-1] ** 2 * (1 / n_below + 1 / n_above)
        gains[
            (values[1:] == values[:-1])
            | (np.minimum(n_below, n_above) < _MIN_LEAF_ROWS)
        ] = 0
        index = gains.argmax()
        if gains[index] > best_gain:
            best_split = Condition(name, True, float(values[index : index + 2].mean()))
            best_gain = gains[index]
    return best_split


def _evaluate_rule(rule: Rule, sample: Sample) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(sample) for condition in rule])


def _rule_complexity_key(rule: Rule) -> tuple[int, Rule]:
    return len(rule), rule


def _log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
