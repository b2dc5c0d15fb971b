"""A RuleFit classifier: a sparse set of weighted, interpretable rules (Friedman and Popescu 2008).

Shallow boosted trees generate candidate rules: every path from a root is a conjunction of conditions. Lasso
logistic regression then selects a small subset, which is compiled into a single Spark expression.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from factorloom.llm.fitting import fit_logistic, sigmoid_column, sigmoid

_BINS = 128
_LEARNING_RATE = 0.3
_MIN_LEAF_SIZE = 3
# Row and feature subsampling rates per tree, to diversify the rules.
_ROW_SHARE, _FEATURE_SHARE = 0.7, 0.6


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate: ``feature > cut`` if ``above`` is set, otherwise ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        return (
            features[self.feature] > self.cut
            if self.above
            else features[self.feature] <= self.cut
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        num_trees: int = 30,
        max_depth: int = 3,
        sparsity: float = 0.03,
        seed: int = 0,
    ) -> "RuleEnsemble":
        """Fit the ensemble to feature columns. The lasso penalty is ``sparsity * sqrt(len(labels))``."""
        rules_by_mask: dict[bytes, Rule] = {}
        for rule in sorted(
            set(_tree_paths(features, labels, num_trees, max_depth, seed)),
            key=lambda rule: (len(rule), rule),
        ):
            rules_by_mask.setdefault(
                np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
            )
        rules = list(rules_by_mask.values())
        design_matrix = (
            np.array([_evaluate_rule(rule, features) for rule in rules])
            .reshape(len(rules), len(labels))
            .T
        )
        intercept, weights = fit_logistic(
            design_matrix, labels, lasso=sparsity * math.sqrt(len(labels)), ridge=0
        )
        return cls(
            intercept,
            {
                rule: float(weight)
                for rule, weight in zip(rules, weights, strict=True)
                if weight
            },
        )

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct column of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return sigmoid_column(_balanced_sum([lit(self.intercept), *terms]))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms pairwise, so the expression tree's depth is logarithmic in the number of rules."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _tree_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Grow gradient-boosted trees on binned features, and yield the path to each of their nodes."""
    if not len(labels):
        return
    rng = np.random.default_rng(seed)
    quantiles = np.linspace(0, 1, _BINS + 1)[1:-1]
    bins = {
        name: np.searchsorted(np.quantile(values, quantiles), values)
        for name, values in features.items()
    }
    margins = np.full(
        len(labels), math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        gradient_stats = np.stack(
            [
                labels - probabilities,
                probabilities * (1 - probabilities),
                np.ones(len(labels)),
            ]
        )
        sampled_features = rng.choice(
            list(features), math.ceil(len(features) * _FEATURE_SHARE), replace=False
        ).tolist()
        stack = [((), np.flatnonzero(rng.random(len(labels)) < _ROW_SHARE))]
        while stack:
            rule, rows = stack.pop()
            splits = [
                (*_find_best_split(bins[name][rows], gradient_stats[:, rows]), name)
                for name in sampled_features
                if len(rule) < max_depth
            ]
            gain, split_bin, name = max(splits, default=(0, 0, ""))
            if gain <= 0:
                residual, hessian, _ = gradient_stats[:, rows].sum(axis=1)
                margins[_evaluate_rule(rule, features) if rule else slice(None)] += (
                    _LEARNING_RATE * residual / (hessian + 1)
                )
                continue
            above, values = bins[name][rows] > split_bin, features[name][rows]
            threshold = float(values[~above].max() + values[above].min()) / 2
            for side in (False, True):
                path = tuple(sorted((*rule, Condition(name, side, threshold))))
                stack.append((path, rows[above == side]))
                yield path


def _find_best_split(bins: np.ndarray, gradient_stats: np.ndarray) -> tuple[float, int]:
    """Return the best split's gain (loss reduction) and the last bin of its left child."""
    left = np.cumsum(
        [np.bincount(bins, weights, _BINS) for weights in gradient_stats], axis=1
    )
    right = left[:, -1:] - left
    scores = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
    gains = np.where(
        np.minimum(left[2], right[2]) >= _MIN_LEAF_SIZE, scores - scores[-1], 0
    )
    return gains.max(), gains.argmax()
