"""Decision lists of threshold conjunctions, learned by sequential covering with reduced-error pruning.

The procedure follows Cohen, "Fast Effective Rule Induction" (1995): grow a rule on two thirds of the
examples, prune it on the rest, and take out what it covers before the next.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Rules are tested on arrays while they are learned, and on columns afterwards.
Values = TypeVar("Values", np.ndarray, Column)
Examples = Mapping[str, np.ndarray]

_NUM_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """One CASE expression that gives the text of the first rule that holds, and null if none does."""
    cases = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        cases = cases.when(rule.holds(features), str(rule))
    return cases


def learn_rules(
    examples: Examples, wanted: np.ndarray, min_precision: float = 0.8
) -> list[Rule]:
    """Rules, in order, that pick out the examples flagged in ``wanted``.

    Examples should come in random order. A rule is accepted if it explains more than it takes to state,
    and its precision on the examples still open, with one made-up hit and miss added, reaches
    ``min_precision``. Learning ends when no choice of the pruning third gives such a rule. Ties go to
    the earlier feature and the lower threshold.
    """
    rules = []
    while wanted.any():
        candidates = (
            _grow_and_prune(examples, wanted, fold) for fold in range(_NUM_FOLDS)
        )
        good = (
            rule
            for rule in candidates
            if rule and _is_acceptable(rule, examples, wanted, min_precision)
        )
        if not (rule := next(good, None)):
            break
        rules.append(rule)
        examples, wanted = _select_examples(examples, wanted, ~rule.holds(examples))
    return rules


def _is_acceptable(
    rule: Rule, examples: Examples, wanted: np.ndarray, min_precision: float
) -> bool:
    covered = rule.holds(examples)
    explained = (
        _description_length(wanted)
        - _description_length(wanted[covered])
        - _description_length(wanted[~covered])
    )
    statement = len(rule.conditions) * np.log(len(examples) * len(wanted))
    return explained > statement and _precision(covered, wanted) >= min_precision


def _description_length(flags: np.ndarray) -> float:
    """The nats that it takes to spell out ``flags``, given how many are set."""
    return sum(
        count * np.log(len(flags) / count) for count in np.bincount(flags) if count
    )


def _grow_and_prune(examples: Examples, wanted: np.ndarray, fold: int) -> Rule | None:
    """The best leading part of a grown rule, unless the pruning examples speak against all of them."""
    pruning = np.arange(len(wanted)) % _NUM_FOLDS == fold
    conditions = _grow_rule(*_select_examples(examples, wanted, ~pruning))
    examples, wanted = _select_examples(examples, wanted, pruning)
    leading_parts = [
        Rule(conditions[:length]) for length in range(1, len(conditions) + 1)
    ]
    best = max(
        leading_parts,
        key=lambda rule: _precision(rule.holds(examples), wanted),
        default=None,
    )
    return best if best and _precision(best.holds(examples), wanted) > 0.5 else None


def _grow_rule(examples: Examples, wanted: np.ndarray) -> tuple[Condition, ...]:
    """Add the condition of greatest information gain until the rule covers only wanted examples."""
    conditions = []
    while wanted.any() and not wanted.all():
        splits = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values, wanted)
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        examples, wanted = _select_examples(examples, wanted, condition.holds(examples))
    return tuple(conditions)


def _find_best_splits(
    feature: str, values: np.ndarray, wanted: np.ndarray
) -> list[tuple[float, Condition]]:
    """The feature's best upper and lower limit, each with its FOIL gain. Every possible threshold is tried."""
    order = np.argsort(values)
    values = values[order]
    hits = np.cumsum(wanted[order])
    cuts = np.flatnonzero(values[1:] > values[:-1])
    if not len(cuts):
        return []
    sides = {
        False: (hits[cuts], cuts + 1),
        True: (hits[-1] - hits[cuts], len(values) - cuts - 1),
    }
    splits = []
    for above, (found, covered) in sides.items():
        gains = found * np.log(
            np.maximum(found, 1) * len(values) / (covered * hits[-1])
        )
        cut = cuts[gains.argmax()]
        splits.append(
            (
                gains.max(),
                Condition(feature, above, _round_between(values[cut], values[cut + 1])),
            )
        )
    return splits


def _round_between(low: float, high: float) -> float:
    """A number with few digits from the middle half of an interval, so that rules are easy to read."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - middle) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _precision(covered: np.ndarray, wanted: np.ndarray) -> float:
    return (np.count_nonzero(covered & wanted) + 1) / (np.count_nonzero(covered) + 2)


def _select_examples(
    examples: Examples, wanted: np.ndarray, rows: np.ndarray
) -> tuple[Examples, np.ndarray]:
    return {name: values[rows] for name, values in examples.items()}, wanted[rows]
