"""Learn human-readable, editable quality rules from labelled documents.

Sequential covering learns one rule at a time (Cohen, "Fast effective rule induction", 1995). Each
rule is grown one threshold condition at a time on two thirds of the examples and pruned on the
remaining third. The examples it covers are then removed. The resulting decision list is applied as
a single SQL ``CASE`` expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, expr, lit

from tripmetrics.llm.frames import bounded_sample, deterministic_uniform
from tripmetrics.llm.text_statistics import (
    COUNT_COLUMNS,
    RATIO_EXPRESSIONS,
    text_statistics,
)
from tripmetrics.sources.scratch import materialize

FEATURES = ("n_words", *RATIO_EXPRESSIONS.values())


class Condition(NamedTuple):
    """A threshold test on a feature, given as a SQL expression over the text statistics."""

    feature: str
    above: bool
    threshold: float

    def holds(self, examples: dict[str, np.ndarray]) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (examples[self.feature] > self.threshold) == self.above

    def sql(self) -> str:
        """Render the condition as a SQL predicate."""
        return f"({self.feature}) {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Ordered quality rules. A document is kept unless it meets all conditions of some rule."""

    rules: tuple[tuple[Condition, ...], ...]

    def sql(self) -> str:
        """Render SQL for the 1-based index of the first matching rule, or null if none matches."""
        branches = [
            f"  WHEN {' AND '.join(condition.sql() for condition in rule)} THEN {number}\n"
            for number, rule in enumerate(self.rules, start=1)
        ]
        return f"CASE\n{''.join(branches)}END" if branches else "CAST(NULL AS INT)"


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Flag texts that are short or repetitive enough to reject without a learned rule."""
    word_count = col("n_words")
    return (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )


def judge_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Learn rules from ``labels`` and classify every row, scanning the texts only once.

    Returns ``doc_id``, the text statistics and the columns added by ``apply_rules``. Null or blank
    text has all-zero counts and fails the base rules. Duplicate rows and rows with a null id are
    classified normally. Other columns are ignored, and empty input returns an empty result.
    """
    statistics = materialize(text_statistics(docs).select("doc_id", *COUNT_COLUMNS))
    rules = learn_rules(statistics.filter(~base_failed()), labels, max_examples)
    return apply_rules(statistics, rules)


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, the first matching learned ``rule``, and the final ``kept`` flag."""
    flagged = statistics.withColumns(
        {"base_failed": base_failed(), "rule": expr(rules.sql())}
    )
    return flagged.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    features: Sequence[str] = FEATURES,
    min_precision: float = 0.7,
    min_support: float = 0.001,
) -> DecisionList:
    """Learn from a deterministic sample of up to ``max_examples`` labelled ``statistics`` rows.

    ``labels`` has ``doc_id`` and ``quality``, where 0 means low quality. Null labels are ignored.
    Multiple labels for a document are resolved by majority vote, with ties counted as high quality.
    Training stops at the first rule that has precision below ``min_precision`` or covers less than
    ``min_support`` of the sample. No rules are learned unless both classes are present.
    """
    majority_labels = (
        labels.groupBy("doc_id").agg((avg("quality") < 0.5).alias("poor")).dropna()
    )
    feature_cols = [
        coalesce(expr(feature).cast("double"), lit(0.0)) for feature in features
    ]
    training_data = statistics.select(
        "doc_id", array(*feature_cols).alias("values")
    ).distinct()
    training_data = training_data.join(majority_labels, "doc_id")
    sample = bounded_sample(
        training_data, max_examples, deterministic_uniform("doc_id", "values")
    ).toArrow()
    feature_matrix = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(features))
    )
    examples = dict(zip(features, feature_matrix.T))
    is_low_quality = sample["poor"].to_numpy()

    rules = []
    remaining = np.ones(len(is_low_quality), bool)
    while (remaining & is_low_quality).any():
        holdout = _holdout_mask(remaining & is_low_quality) | _holdout_mask(
            remaining & ~is_low_quality
        )
        rule = _prune_rule(
            _grow_rule(examples, is_low_quality, remaining & ~holdout),
            examples,
            is_low_quality,
            holdout,
        )
        covered = remaining & np.logical_and.reduce(
            [condition.holds(examples) for condition in rule]
        )
        eval_masks = (covered, covered & holdout)
        meets_precision = all(
            is_low_quality[mask].sum() >= min_precision * mask.sum()
            for mask in eval_masks
        )
        if (
            not rule
            or not meets_precision
            or covered.sum() < max(2, min_support * len(is_low_quality))
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _holdout_mask(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 0)


def _grow_rule(
    examples: dict[str, np.ndarray], is_low_quality: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until no high-quality example is covered."""
    rule = []
    while (covered & ~is_low_quality).any():
        candidates = [
            _best_threshold(feature, values[covered], is_low_quality[covered])
            for feature, values in examples.items()
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.holds(examples)
    return rule


def _best_threshold(
    feature: str, values: np.ndarray, is_low_quality: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the information gain, relative gap and condition for a feature's best split."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    n_below = np.cumsum(np.bincount(value_indices))
    n_low_quality_below = np.cumsum(np.bincount(value_indices, is_low_quality))
    n_covered = np.stack([n_below, len(is_low_quality) - n_below])[:, :-1]
    true_positives = np.stack(
        [n_low_quality_below, is_low_quality.sum() - n_low_quality_below]
    )[:, :-1]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / is_low_quality.mean()
    )
    above, split_index = np.unravel_index(gains.argmax(), gains.shape)
    low, high = unique_values[split_index : split_index + 2].tolist()
    relative_gap = (high - low) / (unique_values[-1] - unique_values[0])
    return (
        gains.max(),
        relative_gap,
        Condition(feature, bool(above), _round_number_between(low, high)),
    )


def _round_number_between(low: float, high: float) -> float:
    """Pick a threshold with few significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (n for n in rounded if abs(n - midpoint) < (high - low) / 4 and n < high), low
    )


def _prune_rule(
    rule: list[Condition],
    examples: dict[str, np.ndarray],
    is_low_quality: np.ndarray,
    covered: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix with the best smoothed precision on held-out examples."""
    if not (covered & is_low_quality).any():
        return tuple(rule)
    precisions = [0.0]
    for condition in rule:
        covered = covered & condition.holds(examples)
        precisions.append((is_low_quality[covered].sum() + 1) / (covered.sum() + 2))
    return tuple(rule[: np.argmax(precisions)])
