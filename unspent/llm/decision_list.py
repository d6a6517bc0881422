"""Decision lists: ordered conjunctions of threshold conditions, learned by sequential covering.

Each rule is grown on two thirds of the uncovered examples, one condition at a time by FOIL's
information gain, and is then pruned to the prefix that scores best on the held-out third.
See Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994), and Cohen, "Fast Effective
Rule Induction" (1995). A learned list is evaluated as a single CASE expression.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# One array of values per feature, with one element per example.
Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """The predicate `feature > threshold` if `above` is set, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays, or build the equivalent Column expression."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class DecisionList(NamedTuple):
    """Ordered rules that predict the positive class. A row that matches no rule is negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the first rule that a row matches as a string, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_rule(rule, features), " AND ".join(map(str, rule))
            )
        return case_expr


def learn_decision_list(
    examples: Examples,
    is_positive: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the positive examples. The list is empty unless both classes occur.

    Learning stops at the first rule with fewer than `min_support` true positives or a precision
    below `min_precision` on the remaining examples.
    """
    rules = []
    remaining = np.ones(len(is_positive), bool)
    while (remaining & is_positive).any():
        holdout = np.zeros_like(remaining)
        for class_mask in (remaining & is_positive, remaining & ~is_positive):
            holdout[np.flatnonzero(class_mask)[2::3]] = True
        unpruned_rule = _grow_rule(examples, is_positive, remaining & ~holdout)
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, examples, is_positive, holdout)
        covered = remaining & _matches_rule(rule, examples)
        if is_positive[covered].sum() < max(min_support, min_precision * covered.sum()):
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _matches_rule(
    rule: Rule, features: Examples | Mapping[str, Column]
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, covered: np.ndarray
) -> Rule:
    """Greedily add conditions until no negative example is covered or no split has any gain."""
    rule: Rule = ()
    while not is_positive[covered].all():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_splits(
                feature, values[covered], is_positive[covered]
            )
        ]
        if not candidates:
            break
        *_, condition = max(candidates)
        rule += (condition,)
        covered = covered & condition.holds(examples)
    return rule


def _find_best_splits(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return a feature's best (gain, margin, condition) for each direction with a positive gain.

    The margin is the gap around the threshold divided by the feature's standard deviation. It
    breaks ties in favour of the split that unseen examples are least likely to cross.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    counts_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, is_positive))[:-1]
    counts_by_direction = {
        False: (positives_below, counts_below),
        True: (is_positive.sum() - positives_below, len(values) - counts_below),
    }
    candidates = []
    for above, (positives, counts) in counts_by_direction.items():
        gains = np.round(
            positives * np.log(np.maximum(positives, 1) / counts / is_positive.mean()),
            9,
        )
        best_index = gains.argmax()
        if gains[best_index] > 0:
            low, high = unique_values[best_index : best_index + 2]
            condition = Condition(feature, above, float((low + high) / 2))
            candidates.append(
                (gains[best_index], (high - low) / values.std(), condition)
            )
    return candidates


def _prune_rule(
    rule: Rule, examples: Examples, is_positive: np.ndarray, holdout: np.ndarray
) -> Rule:
    """Return the shortest prefix of `rule` with the best accuracy on the holdout set."""

    def score_prefix(prefix: Rule) -> int:
        covered = holdout & _matches_rule(prefix, examples)
        return 2 * is_positive[covered].sum() - covered.sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
