"""Document quality classification with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics. The path to each node is a rule, a conjunction of threshold
conditions. A lasso logistic regression selects and weights a few of the rules. Statistics and rules are Spark
expressions, so scoring is a single projection with no Python UDF and no shuffle, and the model is interpretable.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import let
from stopledger.llm.columns import (
    split_lines,
    temp_column_name,
    text_or_empty,
    split_words,
)
from stopledger.llm.sampling import sample_labelled_documents

SAMPLE_BYTES = 32 * 2**20
THRESHOLDS_PER_STATISTIC = 255
MIN_NODE_ROWS = 3
SHRINKAGE = 0.1


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a dict of arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of all matching rules."""

    intercept: float
    rules: dict[Rule, float]

    def log_odds(self, statistics: Column) -> Column:
        """Compile the rules into one log-odds expression over a ``text_statistics`` struct."""
        terms = [
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        return reduce(add, terms, F.lit(self.intercept))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if the score is at least 0.5).

        A null or empty text has 0 for every statistic and is scored like any other.
        """
        temp_name = temp_column_name(documents, "statistics")
        score = 1 / (1 + F.exp(-self.log_odds(F.col(temp_name))))
        scored_df = (
            documents.withColumn(temp_name, text_statistics())
            .withColumn("score", score)
            .drop(temp_name)
        )
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def __str__(self) -> str:
        ranked = sorted(self.rules.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def text_statistics() -> Column:
    """Return a struct of language-independent statistics computed over the full ``text`` column."""
    text = text_or_empty()

    def ratio(count: Column, total: Column) -> Column:
        return count / F.greatest(total, F.lit(1))

    def count_matches(pattern: str, column: Column = text) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def build_statistics(parts: Column) -> Column:
        words, lines, marks, length = (
            parts[name] for name in ("words", "lines", "marks", "length")
        )
        statistics = {
            "words": F.size(words),
            "characters_per_word": ratio(length, F.size(words)),
            "words_per_line": ratio(F.size(words), F.size(lines)),
            "distinct_word_share": ratio(
                F.size(F.array_distinct(words)), F.size(words)
            ),
            "short_word_share": ratio(
                F.size(F.filter(words, lambda word: F.length(word).between(2, 3))),
                F.size(words),
            ),
            "repeated_line_share": ratio(
                F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)
            ),
            "capital_share": ratio(count_matches(r"\p{Lu}", marks), length),
            "digit_share": ratio(count_matches(r"\p{N}", marks), length),
            "symbol_share": ratio(
                count_matches(r"""[^\p{L}\p{N}\p{M}.,;:'"()?-]""", marks), length
            ),
            "full_stops_per_word": ratio(count_matches(r"\.", marks), F.size(words)),
            "commas_per_word": ratio(count_matches(",", marks), F.size(words)),
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in statistics.items())
        )

    parts = F.struct(
        split_words(text).alias("words"),
        F.array_remove(split_lines(text), "").alias("lines"),
        # Lowercase ASCII letters and whitespace make up most prose, so stripping them makes the other counts cheap.
        F.regexp_replace(text, r"[a-z\s]+", "").alias("marks"),
        F.length(text).alias("length"),
    )
    return let(parts, build_statistics)


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_bytes: int = SAMPLE_BYTES,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit on at most ``sample_bytes`` of whole labelled documents. ``labels`` has ``doc_id`` and ``label``, 1 if good.

    If every text of a class exceeds that class's byte budget, its shortest is used. Only the sample's statistics are
    collected to the driver. Every tree path is a candidate rule for the lasso, and ``penalty`` is the L1 regularization
    strength relative to the mean log loss. With no labels, every text scores 0.5; with a single class, every text is
    predicted as that class.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("label").cast("int") == 1).alias("label")
    )
    sample = sample_labelled_documents(
        documents, binary_labels, sample_bytes
    ).withColumn("text", text_statistics())
    sample = (
        sample.select("label", "weight", "draw", "text.*").toArrow().sort_by("draw")
    )
    targets = sample["label"].to_numpy().astype(float)
    weights = sample["weight"].to_numpy()
    if len(np.unique(targets)) < 2:
        return RuleEnsemble(
            float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))), {}
        )
    statistics = {name: sample[name].to_numpy() for name in sample.column_names[3:]}
    weights = weights / weights.mean()

    rule_by_coverage = {}
    for rule in sorted(
        _generate_boosted_rules(
            statistics, targets, weights, trees, depth, np.random.default_rng(seed)
        ),
        key=len,
    ):
        rule_by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(rule_by_coverage.values())
    design_matrix = np.column_stack(
        [
            np.ones(len(targets), bool),
            *(_evaluate_rule(rule, statistics) for rule in rules),
        ]
    )
    # Scale the penalty with the number of conditions to favor shorter rules.
    penalties = np.array([0, *(penalty * (1 + len(rule)) / 2 for rule in rules)])
    intercept, *rule_weights = fit_lasso_logistic(
        design_matrix, targets, weights, penalties
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, rule_weights) if weight}
    )


def fit_lasso_logistic(
    design_matrix: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit coefficients for boolean features by coordinate descent on Newton steps (Friedman et al., 2010)."""
    _, first_indices, inverse = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    unique_rows = design_matrix[first_indices].astype(float)
    row_weights, positive_weights = (
        np.bincount(inverse, values) / weights.sum()
        for values in (weights, weights * targets)
    )
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(40):
        previous = coefficients.copy()
        predicted = _sigmoid(unique_rows @ coefficients)
        gradient = unique_rows.T @ (row_weights * predicted - positive_weights)
        hessian = unique_rows.T @ (
            unique_rows
            * (row_weights * np.maximum(predicted * (1 - predicted), 0.01))[:, None]
        )
        for column in np.tile(np.arange(len(coefficients)), 20):
            rho = hessian[column, column] * coefficients[column] - gradient[column]
            updated = (
                np.sign(rho)
                * max(abs(rho) - penalties[column], 0)
                / hessian[column, column]
            )
            if updated != coefficients[column]:
                gradient += hessian[column] * (updated - coefficients[column])
                coefficients[column] = updated
        if np.abs(coefficients - previous).max() < 1e-3:
            break
    return coefficients


def _generate_boosted_rules(
    statistics: dict[str, np.ndarray],
    targets: np.ndarray,
    weights: np.ndarray,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield the path to every node of gradient-boosted trees. Each tree samples half the features, for diverse rules."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in statistics.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in statistics.items()
    }
    log_odds = np.zeros(len(targets))
    for _ in range(trees):
        predicted = _sigmoid(log_odds)
        gradients, hessians = weights * (predicted - targets), weights * predicted * (
            1 - predicted
        )
        sampled_features = rng.choice(
            list(statistics), (len(statistics) + 1) // 2, replace=False
        ).tolist()
        nodes = [((), np.arange(len(targets)))]
        while nodes:
            path, rows = nodes.pop()
            split_features = sampled_features if len(path) < depth else []
            splits = [
                (
                    *_find_best_split(
                        bins[name][rows], gradients[rows], hessians[rows]
                    ),
                    name,
                )
                for name in split_features
            ]
            gain, split_bin, name = max(splits, default=(0, 0, ""))
            if gain <= 0:
                log_odds[rows] -= (
                    SHRINKAGE * gradients[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for above in (False, True):
                child_path = (
                    *path,
                    Condition(name, above, float(thresholds[name][split_bin])),
                )
                nodes.append(
                    (child_path, rows[(bins[name][rows] > split_bin) == above])
                )
                yield child_path


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent quantiles, so a threshold between two classes has a margin on both sides."""
    quantiles = np.unique(
        np.quantile(
            values, np.linspace(0, 1, THRESHOLDS_PER_STATISTIC + 1), method="nearest"
        )
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _find_best_split(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the best split's gain and the last bin of its left child. Ties resolve to the middle of the tied bins."""
    cum_count, cum_grad, cum_hess = (
        np.bincount(bins, values).cumsum() for values in (None, gradients, hessians)
    )
    gains = cum_grad**2 / (cum_hess + 1) + (cum_grad[-1] - cum_grad) ** 2 / (
        cum_hess[-1] - cum_hess + 1
    )
    gains = np.where(
        np.minimum(cum_count, cum_count[-1] - cum_count) >= MIN_NODE_ROWS,
        gains - gains[-1],
        0,
    )
    best_bins = np.flatnonzero(gains == gains.max())
    return float(gains.max()), int(best_bins[len(best_bins) // 2])


def _evaluate_rule(
    rule: Rule, statistics: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
