"""Sparse rule ensembles (Friedman and Popescu, 2008): logistic regression over a few interpretable rules.

Shallow boosted trees generate the candidate rules, one for the path to each node. A lasso fit then weights the
rules and eliminates most of them. The remaining rules compile to a single Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

Values = TypeVar("Values", Column, np.ndarray)

_LEARNING_RATE = 0.2
_ROW_SAMPLE_FRACTION = 0.8
_FEATURE_SAMPLE_FRACTION = 0.4
_LASSO_STEPS = 1500


class Condition(NamedTuple):
    """A predicate that compares a feature to a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values] | Column) -> Values:
        values = features[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """A binary classifier whose log-odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 for a struct column of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    *,
    num_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 0.05,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels, with an L1 regularisation strength of ``penalty / sqrt(len(labels))``.

    Unless both classes are present, the model has no rules and its score is the smoothed proportion of label 1.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = (
        _generate_candidate_rules(features, labels, prior, num_trees, max_depth, seed)
        if 0 < labels.sum() < len(labels)
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    rule_matrix = np.stack([_evaluate_rule(rule, features) for rule in rules], axis=1)
    intercept, weights = fit_lasso_logistic(
        rule_matrix, labels, penalty / np.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, l1_strength: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus ``l1_strength`` times the weights' L1 norm.

    Features are boolean. Duplicate rows are merged before running accelerated proximal gradient descent.
    """
    packed_rows = np.packbits(np.column_stack([features, labels > 0]), axis=1)
    _, unique_indices, counts = np.unique(
        packed_rows, axis=0, return_index=True, return_counts=True
    )
    means = features.mean(axis=0)
    design_matrix = np.column_stack(
        [np.ones(len(unique_indices)), features[unique_indices] - means]
    ).astype(np.float32)
    sample_weights = (counts / len(labels)).astype(np.float32)
    targets = labels[unique_indices].astype(np.float32)
    step_size = 4 / float(
        np.linalg.eigvalsh(design_matrix.T * sample_weights @ design_matrix)[-1]
    )
    soft_thresholds = np.append(0, np.full(len(means), step_size * l1_strength)).astype(
        np.float32
    )
    weights = lookahead = np.zeros_like(soft_thresholds)
    for iteration in range(_LASSO_STEPS):
        raw_weights = lookahead - step_size * (
            sample_weights
            * (_sigmoid(design_matrix @ lookahead) - targets)
            @ design_matrix
        )
        prev_weights = weights
        weights = np.sign(raw_weights) * np.maximum(
            np.abs(raw_weights) - soft_thresholds, 0
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return float(weights[0] - weights[1:] @ means), weights[1:]


def _generate_candidate_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> list[Rule]:
    """Return the distinct decision paths of gradient-boosted trees, each fit on a subsample of rows and features."""
    rng = np.random.default_rng(seed)
    sort_orders = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    rules: dict[Rule, None] = {}
    for _ in range(num_trees):
        probabilities = _sigmoid(log_odds)
        grad_hess = np.stack(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        sampled_features = rng.choice(
            list(sort_orders),
            int(np.ceil(_FEATURE_SAMPLE_FRACTION * len(sort_orders))),
            replace=False,
        ).tolist()
        row_mask = rng.random(len(labels)) < _ROW_SAMPLE_FRACTION
        for rule, is_leaf in _grow_tree(
            features,
            {name: sort_orders[name] for name in sampled_features},
            grad_hess,
            row_mask,
            (),
            max_depth,
        ):
            rules[tuple(sorted(rule))] = None
            if is_leaf:
                leaf_mask = _evaluate_rule(rule, features)
                gradient, hessian = grad_hess[:, leaf_mask & row_mask].sum(axis=1)
                log_odds[leaf_mask] += _LEARNING_RATE * gradient / (hessian + 1)
    return list(rules)


def _grow_tree(
    features: Mapping[str, np.ndarray],
    sort_orders: Mapping[str, np.ndarray],
    grad_hess: np.ndarray,
    row_mask: np.ndarray,
    path: Rule,
    remaining_depth: int,
) -> Iterator[tuple[Rule, bool]]:
    """Recursively grow a subtree, yielding ``(path, is_leaf)`` for every node except the tree's root."""
    candidate_features = sort_orders.items() if remaining_depth else ()
    splits = [
        _find_best_split(name, features[name], order[row_mask[order]], grad_hess)
        for name, order in candidate_features
    ]
    gain, name, threshold = max(splits, default=(0.0, "", 0.0))
    if path:
        yield path, gain <= 0
    if gain > 0:
        for condition in (
            Condition(name, False, threshold),
            Condition(name, True, threshold),
        ):
            yield from _grow_tree(
                features,
                sort_orders,
                grad_hess,
                row_mask & condition.holds(features),
                (*path, condition),
                remaining_depth - 1,
            )


def _find_best_split(
    name: str, values: np.ndarray, order: np.ndarray, grad_hess: np.ndarray
) -> tuple[float, str, float]:
    """Return the best split's gain, feature name and threshold, which is the midpoint of two adjacent values."""
    values = values[order]
    split_indices = np.flatnonzero(values[:-1] < values[1:])
    if not len(split_indices):
        return 0.0, name, 0.0
    cumulative_sums = np.cumsum(grad_hess[:, order], axis=1)
    parent_sums = cumulative_sums[:, -1:]
    left_sums = cumulative_sums[:, split_indices]
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + 1)
        for sums in (left_sums, parent_sums - left_sums, parent_sums)
    )
    gains = left_score + right_score - parent_score
    best_index = split_indices[gains.argmax()]
    return (
        float(gains.max()),
        name,
        float(values[best_index] + values[best_index + 1]) / 2,
    )


def _evaluate_rule(rule: Rule, features: Mapping[str, Values] | Column) -> Values:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced tree, since a chain of hundreds of additions is too deep for Spark to plan."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
