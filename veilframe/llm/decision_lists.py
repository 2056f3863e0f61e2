"""Learn an ordered list of threshold rules by sequential covering, and compile it to a Spark expression.

Each rule is grown on two thirds of the examples by information gain and pruned on the rest, as in Cohen's
"Fast Effective Rule Induction" (1995). The examples it covers are removed before the next rule is grown.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    """A threshold predicate on one statistic: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a NumPy record array."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules for matching rows, in evaluation order."""

    rules: tuple[Conjunction, ...] = ()

    def first_match(self, statistics: Column) -> Column:
        """Build a CASE WHEN expression that returns the text of the first matching rule, or null."""
        if not self.rules:
            return F.lit(None).cast("string")
        first, *rest = [
            (_covers(rule, statistics), _format_rule(rule)) for rule in self.rules
        ]
        return reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))


def learn_decision_list(
    examples: np.ndarray,
    is_target: np.ndarray,
    *,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.75,
    min_support: float = 0.002,
) -> DecisionList:
    """Learn rules that cover the target rows of a shuffled record array.

    The decision list is empty if there are no targets or no examples.

    Args:
        min_precision: the precision a rule must reach, both on its pruning set and overall.
        min_support: the fraction of all examples that a rule must cover, with a minimum of two examples.
            This prevents overfitting to label noise.
    """
    rules: list[Conjunction] = []
    min_covered = max(2, min_support * len(examples))
    while len(rules) < max_rules and is_target.sum() >= min_covered:
        held_out = (
            np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target)) % 3 == 0
        )
        unpruned_rule = _grow_rule(
            examples[~held_out], is_target[~held_out], max_conditions
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, examples[held_out], is_target[held_out])
        covered = _covers(rule, examples)
        is_precise = all(
            is_target[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & held_out)
        )
        if covered.sum() < min_covered or not is_precise:
            break
        rules.append(rule)
        examples, is_target = examples[~covered], is_target[~covered]
    return DecisionList(tuple(rules))


def _covers(rule: Sequence[Condition], statistics):
    return reduce(and_, [condition.holds(statistics) for condition in rule])


def _format_rule(rule: Conjunction) -> str:
    return " AND ".join(map(str, rule))


def _grow_rule(
    examples: np.ndarray, is_target: np.ndarray, max_conditions: int
) -> Conjunction:
    """Greedily add the highest-gain condition until only targets are covered. Ties go to the earlier statistic."""
    rule: Conjunction = ()
    while len(rule) < max_conditions and is_target.any() and not is_target.all():
        splits = [
            _find_best_split(examples, is_target, name, above)
            for name in examples.dtype.names
            for above in (True, False)
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        rule += (condition,)
        covered = condition.holds(examples)
        examples, is_target = examples[covered], is_target[covered]
    return rule


def _find_best_split(
    examples: np.ndarray, is_target: np.ndarray, name: str, above: bool
) -> tuple[float, Condition | None]:
    values, value_indices = np.unique(examples[name], return_inverse=True)
    if len(values) < 2:
        return 0.0, None
    n_covered = np.cumsum(np.bincount(value_indices))[:-1]
    true_positives = np.cumsum(np.bincount(value_indices, is_target))[:-1]
    if above:
        n_covered = len(examples) - n_covered
        true_positives = is_target.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / is_target.mean()
    )
    best = int(np.argmax(gains))
    return float(gains[best]), Condition(
        name, above, _round_between(float(values[best]), float(values[best + 1]))
    )


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of [low, high]."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    rule: Conjunction, examples: np.ndarray, is_target: np.ndarray
) -> Conjunction:
    """Return the shortest prefix of the rule that maximizes smoothed precision on held-out examples."""

    def smoothed_precision(prefix: Conjunction) -> float:
        covered = _covers(prefix, examples)
        return (is_target[covered].sum() + 1) / (covered.sum() + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=smoothed_precision
    )
