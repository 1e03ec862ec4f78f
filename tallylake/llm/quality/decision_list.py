"""Decision lists, learned by sequential covering with reduced-error pruning.

Based on Fürnkranz and Widmer, "Incremental reduced error pruning" (1994), and Cohen, "Fast effective rule
induction" (1995).
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

_PRUNING_FRACTION = 1 / 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, np.ndarray] | DataFrame
    ) -> np.ndarray | Column:
        """Evaluate the predicate as a boolean mask for training arrays, or as a Column for a DataFrame."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A rule that predicts ``verdict`` for rows satisfying all ``conditions``."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(
        self, features: Mapping[str, np.ndarray] | DataFrame
    ) -> np.ndarray | Column:
        """Return whether each row satisfies all conditions."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered rule list. The first matching rule determines the prediction, with ``default`` as the fallback."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self, df: DataFrame) -> Column:
        """Return the prediction as a single CASE expression on ``df``."""
        return self._case(df, [rule.verdict for rule in self.rules], lit(self.default))

    def reason(self, df: DataFrame) -> Column:
        """Return the first matching rule as SQL text, or null if the default applies."""
        return self._case(
            df, [str(rule) for rule in self.rules], lit(None).cast("string")
        )

    def _case(self, df: DataFrame, outcomes: list, otherwise: Column) -> Column:
        branches = [
            (rule.covers(df), outcome)
            for rule, outcome in zip(self.rules, outcomes, strict=True)
        ]
        if not branches:
            return otherwise
        return reduce(
            lambda acc, branch: acc.when(*branch), branches[1:], when(*branches[0])
        ).otherwise(otherwise)


def fit_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float,
    min_support: int,
    seed: int = 0,
) -> DecisionList:
    """Learn rules for the minority class of the boolean ``labels``. The default is the majority class (True on a tie).

    Each rule is grown on two thirds of the uncovered rows and pruned on the rest. Training stops
    at the first rule whose precision on the pruning set is below ``min_precision``, or that
    covers fewer than ``min_support`` rows of the target class.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    remaining_mask = np.ones(len(labels), bool)
    rng, rules = np.random.default_rng(seed), []
    while (is_target & remaining_mask).any():
        pruning_mask = remaining_mask & (rng.random(len(labels)) < _PRUNING_FRACTION)
        conditions = _grow_rule(features, is_target, remaining_mask & ~pruning_mask)
        candidates = [
            Rule(conditions[:length], not default)
            for length in range(1, len(conditions) + 1)
        ]
        if not candidates:
            break
        rule = max(
            candidates,
            key=lambda candidate: _laplace_precision(
                is_target[pruning_mask & candidate.covers(features)]
            ),
        )
        covered_mask = remaining_mask & rule.covers(features)
        is_correct = is_target[covered_mask & pruning_mask]
        if (
            not is_correct.any()
            or is_correct.mean() < min_precision
            or (covered_mask & is_target).sum() < min_support
        ):
            break
        rules.append(rule)
        remaining_mask &= ~covered_mask
    return DecisionList(tuple(rules), default)


def _laplace_precision(is_correct: np.ndarray) -> float:
    return (is_correct.sum() + 1) / (len(is_correct) + 2)


def _grow_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray, row_mask: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only target rows are covered or no split has positive gain."""
    conditions = []
    while is_target[row_mask].any() and not is_target[row_mask].all():
        splits = [
            _best_split(name, values[row_mask], is_target[row_mask])
            for name, values in features.items()
        ]
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        row_mask = row_mask & condition.holds(features)
    return tuple(conditions)


def _best_split(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Condition | None]:
    """Find the split with the highest FOIL gain, trying both directions between each pair of adjacent values."""
    order = values.argsort()
    values = values[order]
    cumulative_positives = is_target[order].cumsum()
    split_indices = (values[:-1] < values[1:]).nonzero()[0]
    if not len(split_indices):
        return 0.0, None
    true_positives = np.stack(
        [
            cumulative_positives[split_indices],
            cumulative_positives[-1] - cumulative_positives[split_indices],
        ]
    )
    covered_counts = np.stack([split_indices + 1, len(values) - split_indices - 1])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / covered_counts / is_target.mean()
    )
    above, best_index = np.unravel_index(gains.argmax(), gains.shape)
    low, high = values[split_indices[best_index] : split_indices[best_index] + 2]
    return float(gains.max()), Condition(
        feature, bool(above), _choose_rounded_threshold(float(low), float(high))
    )


def _choose_rounded_threshold(low: float, high: float) -> float:
    """Return the value with the fewest decimal places in the middle half of the interval from ``low`` to ``high``."""
    midpoint = (low + high) / 2
    candidates = (round(midpoint, decimals) for decimals in range(16))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )
