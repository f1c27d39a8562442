"""Human-readable quality rules, learned from labelled documents by sequential covering.

Each rule is a conjunction of thresholds on text statistics. It is grown on two thirds of the
examples and pruned on the rest; the examples it covers are removed, and the next rule is learned from
the remainder (IREP: Fürnkranz and Widmer, ICML 1994). The list is applied as one `CASE` expression, so
evaluating a corpus takes one scan and no shuffle.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import MAX_EXAMPLES, read_table, read_texts
from stockwright.llm.expressions import let
from stockwright.llm.text import text_or_empty
from stockwright.llm.text_statistics import (
    FEATURES,
    collect_labelled_features,
    text_statistics,
)

# Thresholds for the base rules, which are applied before the learned rules.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]

_PASSES_BASE_RULES = (
    Condition("log_words", True, math.log1p(MIN_WORDS - 0.5)),
    Condition("repeat_share", False, MAX_REPEAT_PERCENT / 100),
)


@dataclass(frozen=True)
class DecisionList:
    """Document rejection rules, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, stats: Column) -> Column:
        """Return the description of the first rule that matches a `text_statistics` struct, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            predicates = (
                condition.holds(FEATURES[condition.feature](stats))
                for condition in rule
            )
            case_expr = case_expr.when(
                reduce(operator.and_, predicates), " and ".join(map(str, rule))
            )
        return case_expr


def learn_decision_list(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that predict `quality` 0 from at most `max_examples` rows of `labels(doc_id, quality)`.

    Null labels and documents already rejected by the base rules are ignored. The list is empty
    unless both classes are present.
    """
    features, is_good = collect_labelled_features(docs, labels, max_examples)
    passes_base_rules = _coverage_mask(_PASSES_BASE_RULES, features)
    return fit_sequential_covering(
        features[passes_base_rules], ~is_good[passes_base_rules]
    )


def fit_sequential_covering(
    features: np.ndarray,
    is_bad: np.ndarray,
    min_precision: float = 0.9,
    min_cover: int = 3,
) -> DecisionList:
    """Add rules until the next one covers fewer than `min_cover` bad examples or falls below `min_precision`."""
    rules = []
    while is_bad.any():
        in_pruning_set = np.where(is_bad, is_bad.cumsum(), (~is_bad).cumsum()) % 3 == 0
        unpruned_rule = _grow_rule(features[~in_pruning_set], is_bad[~in_pruning_set])
        if not unpruned_rule:
            break
        rule = _prune_rule(
            unpruned_rule,
            features[in_pruning_set],
            is_bad[in_pruning_set],
            min_precision,
        )
        covered = _coverage_mask(rule, features)
        if is_bad[covered].sum() < min_cover or is_bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        features = features[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Rule, features: np.ndarray) -> np.ndarray:
    values_by_feature = dict(zip(FEATURES, features.T))
    return np.all(
        [condition.holds(values_by_feature[condition.feature]) for condition in rule],
        axis=0,
    )


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Greedily add conditions until the rule covers no good examples or no condition has a positive gain."""
    rule = ()
    while (
        is_bad.any()
        and not is_bad.all()
        and (condition := _find_best_condition(features, is_bad))
    ):
        rule += (condition,)
        covered = _coverage_mask((condition,), features)
        features = features[covered]
        is_bad = is_bad[covered]
    return rule


def _find_best_condition(features: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Return the condition with the highest positive FOIL gain, or None. Ties go to the widest gap between examples."""
    candidates = []
    for name, values in zip(FEATURES, features.T):
        unique_values, value_indices = np.unique(values, return_inverse=True)
        if len(unique_values) < 2:
            continue
        n_below = np.bincount(value_indices).cumsum()[:-1]
        n_bad_below = np.bincount(value_indices, is_bad).cumsum()[:-1]
        gaps = np.diff(unique_values) / values.std()
        for above, n_covered, n_bad in (
            (False, n_below, n_bad_below),
            (True, len(values) - n_below, is_bad.sum() - n_bad_below),
        ):
            gains = (
                n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
            ).round(9)
            split = np.lexsort((gaps, gains))[-1]
            candidates.append(
                (
                    gains[split],
                    gaps[split],
                    Condition(
                        name, above, _midpoint(*unique_values[split : split + 2])
                    ),
                )
            )
    gain, _, condition = max(candidates, default=(0, 0, None))
    return condition if gain > 0 else None


def _midpoint(low: float, high: float) -> float:
    """Return the midpoint, strictly below `high` even if the two are adjacent doubles."""
    return float(min((low + high) / 2, np.nextafter(high, low)))


def _prune_rule(
    rule: Rule, features: np.ndarray, is_bad: np.ndarray, min_precision: float
) -> Rule:
    """Drop trailing conditions if at least `min_precision` of the pruning examples that only they exclude are bad."""

    def score_prefix(prefix: Rule) -> float:
        covered_labels = is_bad[_coverage_mask(prefix, features)]
        return covered_labels.sum() - min_precision * len(covered_labels)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)


def verdict(rules: DecisionList) -> Column:
    """Return a struct of the `REPORTED_COUNTS`, `base_failed`, `kept` and `rejected_by` for the `text` column."""

    def evaluate_rules(stats: Column) -> Column:
        is_too_short = stats["n_words"] < MIN_WORDS
        is_repetitive = (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
        )
        reason = (
            F.when(is_too_short, "too short")
            .when(is_repetitive, "repetitive")
            .otherwise(rules.first_match(stats))
        )
        return F.struct(
            *(stats[name].alias(name) for name in REPORTED_COUNTS),
            (is_too_short | is_repetitive).alias("base_failed"),
            reason.isNull().alias("kept"),
            reason.alias("rejected_by"),
        )

    return let(text_statistics(text_or_empty()), evaluate_rules)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return `doc_id` and the `verdict` fields for every row, including duplicates.

    A null text has no words and is rejected. Empty input returns an empty DataFrame.
    """
    return docs.select("doc_id", F.inline(F.array(verdict(rules))))


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass both the base rules and the learned rules, with all their columns."""
    return docs.where(verdict(rules)["kept"])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules learned from `labels`."""
    docs = read_texts(spark, folder)
    return apply_quality_rules(
        docs, learn_decision_list(docs, read_table(spark, folder, "labels"))
    )
