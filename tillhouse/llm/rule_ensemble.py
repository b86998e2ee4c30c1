"""An interpretable classifier based on a sparse, weighted rule ensemble (RuleFit).

Shallow boosted trees generate candidate rules: the path to any node is a conjunction of
comparisons. Lasso logistic regression then selects a small subset (Friedman and Popescu,
"Predictive learning via rule ensembles", 2008). The model compiles to a single Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, lit, when

from tillhouse.llm.lasso import Fold, choose_penalty, fit_lasso, sigmoid

# Maps each feature name to an array with one value per example.
FeatureColumns = Mapping[str, np.ndarray]

LEARNING_RATE = 0.3
MIN_LEAF_EXAMPLES = 2
NUM_FOLDS = 3


class Condition(NamedTuple):
    statistic: str
    above: bool
    bound: float

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        value = features[self.statistic]
        return value > self.bound if self.above else value <= self.bound

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.bound:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with at most one lower and one upper bound per feature."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, new_condition: Condition) -> Rule:
        others = (
            condition
            for condition in self.conditions
            if condition[:2] != new_condition[:2]
        )
        return Rule(tuple(sorted([*others, new_condition])))

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        """Evaluate the rule on NumPy arrays (training) or Spark columns (scoring)."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float = 0.0
    weights: Mapping[Rule, float] = field(default_factory=dict)

    @property
    def statistics(self) -> list[str]:
        """The names of the feature columns referenced by the rules."""
        return sorted(
            {
                condition.statistic
                for rule in self.weights
                for condition in rule.conditions
            }
        )

    def probability(self) -> Column:
        terms = (
            when(matches, self.weights[rule]).otherwise(0.0)
            for rule, matches in self._tests()
        )
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def strongest_objection(self) -> Column:
        """Describe the rule with the largest absolute weight that counts against a row, or null.

        A negative-weight rule counts against rows it matches, and a positive-weight rule against
        rows it does not match.
        """
        reasons = (
            (
                when(matches, str(rule))
                if self.weights[rule] < 0
                else when(~matches, f"NOT ({rule})")
            )
            for rule, matches in self._tests()
        )
        return coalesce(*reasons, lit(None).cast("string"))

    def _heaviest_first(self) -> list[tuple[Rule, float]]:
        return sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))

    def _tests(self) -> list[tuple[Rule, Column]]:
        columns = {name: col(name) for name in self.statistics}
        return [(rule, rule.holds(columns)) for rule, _ in self._heaviest_first()]

    def __str__(self) -> str:
        lines = [("always", self.intercept), *self._heaviest_first()]
        return "\n".join(f"{weight:+.2f}  {rule}" for rule, weight in lines)


def fit_rule_ensemble(
    features: FeatureColumns,
    labels: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels, or only the intercept if either class is missing.

    The penalty is chosen by cross-validation. Each fold trains its own trees to avoid leakage: a
    rule derived from a validation example could predict its label even if that label is wrong.
    """
    if len(set(labels)) < 2:
        return RuleEnsemble(_prior_log_odds(labels))

    def build_candidates(train_mask: np.ndarray) -> tuple[list[Rule], np.ndarray]:
        train_features = {name: values[train_mask] for name, values in features.items()}
        rules = _deduplicate_rules(
            generate_tree_rules(
                train_features, labels[train_mask], num_trees, max_depth, seed
            ),
            features,
        )
        columns = np.array([rule.holds(features) for rule in rules], bool)
        return rules, columns.reshape(len(rules), len(labels)).T

    holdout_masks = (
        np.arange(len(labels)) % NUM_FOLDS == fold for fold in range(NUM_FOLDS)
    )
    penalty = choose_penalty(
        [Fold(build_candidates(~mask)[1], labels, mask) for mask in holdout_masks]
    )
    rules, design_matrix = build_candidates(np.ones(len(labels), bool))
    intercept, *weights = fit_lasso(design_matrix, labels, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def generate_tree_rules(
    features: FeatureColumns,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Train boosted trees with logistic loss and yield the path to each non-root node as a rule.

    Each tree uses a random half of the features to diversify the rules.
    """
    rng = np.random.default_rng(seed)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), _prior_log_odds(labels))
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_names = rng.choice(
            list(features), -(-len(features) // 2), replace=False
        ).tolist()
        stack = [(Rule(), np.ones(len(labels), bool), 0)]
        while stack:
            rule, node_mask, depth = stack.pop()
            sorted_rows = {
                name: sort_indices[name][node_mask[sort_indices[name]]]
                for name in feature_names
                if depth < max_depth
            }
            branches = _find_best_split(features, sorted_rows, residuals, hessians)
            for branch in branches:
                stack.append(
                    (
                        rule.narrowed(branch),
                        node_mask & branch.holds(features),
                        depth + 1,
                    )
                )
                yield rule.narrowed(branch)
            if not branches:
                newton_step = residuals[node_mask].sum() / (
                    hessians[node_mask].sum() + 1
                )
                log_odds[node_mask] += LEARNING_RATE * newton_step


def _find_best_split(
    features: FeatureColumns,
    sorted_rows: Mapping[str, np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> list[Condition]:
    """Return both conditions of the highest-gain split, or an empty list if none reduces the loss.

    ``sorted_rows`` maps each candidate feature to the node's row indices, sorted by that feature.
    """
    best_gain, branches = 1e-9, []
    for name, rows in sorted_rows.items():
        values = features[name][rows]
        splits = np.flatnonzero(values[1:] > values[:-1])
        splits = splits[
            (splits + 1 >= MIN_LEAF_EXAMPLES) & (splits < len(rows) - MIN_LEAF_EXAMPLES)
        ]
        if not len(splits):
            continue
        cum_residual = np.cumsum(residuals[rows])
        cum_hessian = np.cumsum(hessians[rows])
        gains = (
            cum_residual[splits] ** 2 / (cum_hessian[splits] + 1)
            + (cum_residual[-1] - cum_residual[splits]) ** 2
            / (cum_hessian[-1] - cum_hessian[splits] + 1)
            - cum_residual[-1] ** 2 / (cum_hessian[-1] + 1)
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = splits[gains.argmax()]
            threshold = float(values[best_split] + values[best_split + 1]) / 2
            branches = [Condition(name, above, threshold) for above in (False, True)]
    return branches


def _deduplicate_rules(rules: Iterable[Rule], features: FeatureColumns) -> list[Rule]:
    """Keep one rule per distinct split of the examples: the shortest, with ties to lowest support."""
    unique_rules = {}
    for rule in sorted(
        rules, key=lambda rule: (len(rule.conditions), rule.holds(features).sum())
    ):
        matches = rule.holds(features)
        unique_rules.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    return list(unique_rules.values())


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced tree, since a long chain is too deep for Spark's recursion."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
