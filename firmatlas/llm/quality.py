"""Text quality scoring with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Gradient-boosted trees are fitted to features of labelled texts. Each tree path is a candidate rule, and lasso
logistic regression selects a small subset. The selected rules compile into a single Spark expression, so scoring
is a plain scan that computes only the features those rules reference.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    exp,
    lit,
    size,
    when,
    xxhash64,
)

from firmatlas.llm.arrays import sigmoid
from firmatlas.llm.boosting import fit_forest
from firmatlas.llm.documents import select_texts

MAX_EXAMPLES = 20_000


def _share_of_characters(char_class: str) -> str:
    return (
        f"length(regexp_replace(text, r'[^{char_class}]+', '')) / greatest(length, 1)"
    )


STATISTICS = {
    "n_words": "size(words)",
    "word_length": "length / greatest(size(words), 1)",
    "line_words": "size(words) / size(lines)",
    "word_variety": "ln(distinct_words + 2) / ln(size(words) + 2)",
    "repeated_lines": "1 - size(array_distinct(lines)) / size(lines)",
    "finished_lines": "size(filter(lines, line -> endswith(line, '.'))) / size(lines)",
    "capitals": _share_of_characters(r"\p{Lu}"),
    "digits": _share_of_characters("0-9"),
    "pauses": _share_of_characters(".,"),
    "symbols": r"length(regexp_replace(text, r'[\p{L} .,\n\p{N}]+', '')) / greatest(length, 1)",
}


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, values):
        """Evaluate the condition on a Spark column or NumPy array of feature values."""
        return values > self.threshold if self.above else values <= self.threshold


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[tuple[Condition, ...], float]

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])

    def score(self) -> Column:
        """Return the probability of good quality as an expression over the ``text_statistics`` columns."""
        terms = (
            when(
                reduce(and_, (cond.holds(col(cond.statistic)) for cond in rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-reduce(add, terms, lit(self.intercept))))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the non-null ``STATISTICS`` features of each full text. Null text is treated as empty."""
    tokens_df = select_texts(documents).selectExpr(
        "*",
        "length(text) AS length",
        r"regexp_extract_all(text, r'\S+', 0) AS words",
        r"split(text, '\n') AS lines",
    )
    counts_df = tokens_df.withColumn("distinct_words", size(array_distinct("words")))
    return counts_df.selectExpr(
        "doc_id", *(f"double({expr}) AS {name}" for name, expr in STATISTICS.items())
    )


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Train a rule ensemble on ``labels`` (``doc_id``, ``quality`` 0 or 1). A higher ``penalty`` selects fewer rules.

    Samples up to ``max_examples`` labelled documents by id hash and collects only their features to the driver.
    Labels other than 0 or 1 and labels with no matching document are ignored. Duplicate ids count once, using the
    lower label on conflict. With no training examples, every text scores 0.5.
    """
    valid_df = (
        labels.where("quality IN (0, 1)")
        .select("doc_id", "quality")
        .join(documents, "doc_id", "left_semi")
    )
    deduped_df = (
        valid_df.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(xxhash64("doc_id"))
    )
    train_df = text_statistics(
        documents.join(broadcast(deduped_df.limit(max_examples)), "doc_id", "left_semi")
    )
    train_df = (
        train_df.groupBy("doc_id")
        .agg(F.max(array(*STATISTICS)).alias("statistics"))
        .join(deduped_df, "doc_id")
    )
    rows = sorted(train_df.collect())
    features = np.array([row.statistics for row in rows]).reshape(-1, len(STATISTICS))
    return fit_rules(features, np.array([row.quality for row in rows], float), penalty)


def fit_rules(features: np.ndarray, labels: np.ndarray, penalty: float) -> RuleEnsemble:
    """Fit a rule ensemble to a feature matrix with columns in ``STATISTICS`` order."""
    forest = fit_forest(features, labels, trees=30, depth=3)
    names = list(STATISTICS)
    columns = dict(zip(STATISTICS, features.T))
    # Deduplicate rules that match the same examples, keeping the shortest.
    rules: dict[bytes, tuple[Condition, ...]] = {}
    for path in sorted(forest.paths(), key=len):
        rule = tuple(
            Condition(names[feature], above, threshold)
            for feature, above, threshold in path
        )
        rules.setdefault(
            reduce(
                and_, (cond.holds(columns[cond.statistic]) for cond in rule)
            ).tobytes(),
            rule,
        )
    if not rules:
        return RuleEnsemble(forest.bias, {})
    indicators = np.stack(
        [np.frombuffer(mask_bytes, bool) for mask_bytes in rules], axis=1
    )
    intercept, *weights = lasso_logistic(indicators, labels, penalty)
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules.values(), weights) if weight},
    )


def lasso_logistic(
    indicators: np.ndarray, labels: np.ndarray, penalty: float
) -> list[float]:
    """Return the intercept and weights that minimise mean logistic loss plus ``penalty`` times the weights' L1 norm.

    Uses proximal Newton steps, each solved by coordinate descent and followed by a backtracking line search.
    """
    packed = np.packbits(np.column_stack([indicators, labels > 0]), axis=1)
    _, unique_idx, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    features = np.column_stack([np.ones(len(unique_idx)), indicators[unique_idx]])
    labels, freqs = labels[unique_idx], counts / len(labels)

    def objective(weights: np.ndarray) -> float:
        return (
            freqs @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
            + penalty * np.abs(weights[1:]).sum()
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ weights)
        hessian = (
            features.T * (freqs * np.maximum(probs * (1 - probs), 1e-6))
        ) @ features
        new_weights = weights.copy()
        gradient = features.T @ (freqs * (probs - labels))
        for j in list(range(len(weights))) * 20:
            rho = new_weights[j] * hessian[j, j] - gradient[j]
            updated_weight = (
                rho - max(-penalty, min(penalty, rho)) * (j > 0)
            ) / hessian[j, j]
            if updated_weight != new_weights[j]:
                gradient += hessian[j] * (updated_weight - new_weights[j])
                new_weights[j] = updated_weight
        while objective(new_weights) > objective(weights) + 1e-12:
            new_weights = (new_weights + weights) / 2
        improvement, weights = objective(weights) - objective(new_weights), new_weights
        if improvement < 1e-8:
            break
    return weights.round(4).tolist()


def score_quality(documents: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` between 0 and 1 for every row, including null and empty texts.

    Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows. Features are
    computed over the full text without truncation.
    """
    return text_statistics(documents).select("doc_id", ensemble.score().alias("score"))
