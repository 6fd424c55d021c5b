"""An interpretable quality classifier built from a few weighted rules over text statistics.

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Each path in a set of
shallow boosted trees is a candidate rule. The lasso selects a sparse subset, which is compiled into
a single column expression, so scoring needs no Python UDFs or shuffles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    exp,
    greatest,
    inline,
    lit,
    regexp_count,
    size,
    struct,
    when,
)

from sluiceway.functions.text import all_of
from sluiceway.llm.columns import let, null_to_empty, words
from sluiceway.llm.labels import MAX_TRAINING_ROWS, sample_training_documents
from sluiceway.llm.logistic import fit_logistic, sigmoid
from sluiceway.llm.quality_rules import (
    SYMBOL_PATTERN,
    repeats,
    window_hashes,
    non_blank_lines,
)

_LEARNING_RATE = 0.1
_ROWS_PER_TREE = 5_000
_MIN_LEAF_ROWS = 2


def _safe_ratio(count: Column, total: Column) -> Column:
    return count / greatest(total, lit(1))


def _character_ratio(text: Column, pattern: str) -> Column:
    return _safe_ratio(regexp_count(text, lit(pattern)), F.length(text))


def _repeat_ratio(items: Column) -> Column:
    return _safe_ratio(repeats(items), size(items))


# Each statistic takes a text and its array of word tokens, and is 0 for an empty text.
STATISTICS = {
    "words": lambda text, tokens: size(tokens),
    "word_length": lambda text, tokens: _safe_ratio(
        F.length(array_join(tokens, "")), size(tokens)
    ),
    "words_per_line": lambda text, tokens: _safe_ratio(
        size(tokens), size(non_blank_lines(text))
    ),
    "symbol_share": lambda text, tokens: _character_ratio(text, SYMBOL_PATTERN),
    "capital_share": lambda text, tokens: _character_ratio(text, r"\p{Lu}"),
    "digit_share": lambda text, tokens: _character_ratio(text, "[0-9]"),
    "punctuation_share": lambda text, tokens: _character_ratio(text, "[.,;:!?]"),
    "repeated_word_share": lambda text, tokens: _repeat_ratio(tokens),
    "repeated_trigram_share": lambda text, tokens: let(
        window_hashes(tokens, 3), _repeat_ratio
    ),
    "repeated_line_share": lambda text, tokens: let(
        non_blank_lines(text), _repeat_ratio
    ),
}


class Condition(NamedTuple):
    """A predicate on one statistic: ``> threshold`` if ``above``, otherwise ``<= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on statistics given as a struct column or as NumPy arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are ``intercept`` plus the weights of matching ``rules``."""

    intercept: float
    rules: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        *,
        max_rows: int = MAX_TRAINING_ROWS,
        n_trees: int = 50,
        max_depth: int = 3,
        l1: float = 0.5,
        seed: int = 0,
    ) -> Self:
        """Fit on the statistics of up to ``max_rows`` rows from :func:`sample_training_documents`.

        Unless both classes are present, no rules are learned and all texts get the same score. With
        no labels at all, that score is 0.5.
        """
        sample_df = sample_training_documents(docs, labels, label, max_rows)
        feature_cols = inline(array(text_statistics("text", list(STATISTICS))))
        examples = (
            sample_df.select("doc_id", "label", feature_cols)
            .toArrow()
            .sort_by("doc_id")
        )
        statistics = {name: examples[name].to_numpy() for name in STATISTICS}
        targets = examples["label"].to_numpy()

        rules_by_coverage: dict[bytes, Rule] = {}
        candidates = _generate_candidate_rules(
            statistics, targets, n_trees, max_depth, np.random.default_rng(seed)
        )
        for rule in sorted(candidates, key=len):
            rules_by_coverage.setdefault(
                np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
            )
        rule_masks = np.array(
            [np.frombuffer(bits, np.uint8) for bits in rules_by_coverage]
        )
        intercept, weights = fit_logistic(
            rule_masks, np.ones(len(rule_masks)), targets, l1=l1
        )
        weighted_rules = zip(rules_by_coverage.values(), weights.tolist(), strict=True)
        return cls(
            intercept, {rule: weight for rule, weight in weighted_rules if weight}
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is of good quality.

        Only the statistics referenced by the rules are computed.
        """

        def compute_log_odds(statistics: Column) -> Column:
            terms = (
                when(all_of(cond.holds(statistics) for cond in rule), weight).otherwise(
                    0.0
                )
                for rule, weight in self.rules.items()
            )
            return sum(terms, lit(self.intercept))

        required_statistics = sorted(
            {cond.statistic for rule in self.rules for cond in rule}
        )
        return 1 / (
            1 + exp(-let(text_statistics(text, required_statistics), compute_log_odds))
        )

    def __str__(self) -> str:
        ranked_rules = sorted(self.rules.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{w:+.2f} if {' and '.join(map(str, rule))}" for rule, w in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def text_statistics(text: Column | str, names: list[str]) -> Column:
    """Return a struct of the named ``STATISTICS`` for a text, treating null as empty."""

    def compute_statistics(tokens: Column) -> Column:
        values = (
            STATISTICS[name](null_to_empty(text), tokens).cast("double")
            for name in names
        )
        return struct(
            *(value.alias(name) for name, value in zip(names, values, strict=True))
        )

    return let(words(text), compute_statistics)


def _evaluate_rule(rule: Rule, statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(statistics) for condition in rule])


def _generate_candidate_rules(
    statistics: dict[str, np.ndarray],
    targets: np.ndarray,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, and yield each node's path."""
    if len(set(targets)) < 2:
        return
    logits = np.full(len(targets), np.log(targets.mean() / (1 - targets.mean())))
    for _ in range(n_trees):
        probabilities = sigmoid(logits)
        residuals = targets - probabilities
        variances = probabilities * (1 - probabilities)
        row_indices = rng.permutation(len(targets))[
            : min(_ROWS_PER_TREE, len(targets) * 4 // 5)
        ]
        names = rng.permutation(list(statistics))[: len(statistics) // 2].tolist()
        sampled_statistics = {name: statistics[name] for name in names}
        for leaf in filter(
            None, _leaves(sampled_statistics, residuals, row_indices, max_depth)
        ):
            leaf_mask = _evaluate_rule(leaf, statistics)
            newton_step = residuals[leaf_mask].sum() / (variances[leaf_mask].sum() + 1)
            logits[leaf_mask] += _LEARNING_RATE * newton_step
            yield from (leaf[:length] for length in range(1, len(leaf) + 1))


def _leaves(
    statistics: dict[str, np.ndarray],
    residuals: np.ndarray,
    row_indices: np.ndarray,
    depth: int,
) -> Iterator[Rule]:
    """Fit a regression tree on the given rows and yield the path to each leaf."""
    gain = 0.0
    if depth and len(row_indices) >= 2 * _MIN_LEAF_ROWS:
        gain, threshold, name = max(
            (*_find_best_split(values[row_indices], residuals[row_indices]), name)
            for name, values in statistics.items()
        )
    if gain < 1e-9:
        yield ()
        return
    for above in (False, True):
        condition = Condition(name, above, threshold)
        child_indices = row_indices[condition.holds(statistics)[row_indices]]
        yield from (
            (condition, *path)
            for path in _leaves(statistics, residuals, child_indices, depth - 1)
        )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the largest reduction in squared error and the midpoint threshold that achieves it."""
    order = np.argsort(values, kind="stable")
    values, count = values[order], len(values)
    n_left = np.arange(1, count)
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    is_valid = (values[:-1] < values[1:]) & (
        np.minimum(n_left, count - n_left) >= _MIN_LEAF_ROWS
    )
    gains = np.where(is_valid, left_sums**2 * count / (n_left * (count - n_left)), 0.0)
    best_index = gains.argmax()
    return float(gains[best_index]), float(values[best_index : best_index + 2].mean())
