"""Allow or block URLs by rule, falling back to a classifier trained on the rule-labeled URLs.

One character-level model is trained on accepted URLs and another on rejected URLs. A URL's length-normalized
log-likelihood ratio is calibrated on held-out URLs to give the probability that it is acceptable.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    inline,
    lit,
    log2,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    tanh,
    translate,
    when,
    xxhash64,
)

from firmatlas.llm.arrays import sigmoid
from firmatlas.llm.markov import MAX_ORDER, SYMBOL_BITS, ContextTree, count_ngrams
from firmatlas.llm.runtime import (
    Batches,
    Columns,
    Steps,
    map_column,
    map_partitions,
    slices,
)
from firmatlas.llm.words import Texts

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"

# One of these folds is held out from training and used for calibration.
CALIBRATION_FOLDS = 5
# Bin width for ratios during calibration. Smoothing bounds their range, and therefore the number of bins.
RATIO_STEP = 1 / 512
NEWTON_STEPS = 100
PRIOR_WEIGHT = 1e-3


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Models of accepted and rejected URLs, with a linear calibration from log-likelihood ratio to log odds."""

    tree: ContextTree
    slope: float = 1.0
    intercept: float = 0.0

    def ratio(self, spark: SparkSession, url: Column) -> Column:
        """Return the log-likelihood ratio per symbol. A null URL is scored as empty, with only the end symbol."""
        tree = spark.sparkContext.broadcast(self.tree)

        def log_ratios(urls: pa.Array) -> np.ndarray:
            texts = Texts.of(urls)
            accepted, rejected = tree.value.log_likelihoods(texts).T
            return (accepted - rejected) / (texts.lengths + 1)

        return map_column(spark, log_ratios, url, "double")

    def chance(self, ratio: Column) -> Column:
        return 0.5 + 0.5 * tanh(0.5 * (self.slope * ratio + self.intercept))


def learn_url_model(
    examples: DataFrame, order: int = 5, min_count: int = 8, max_grams: int = 500_000
) -> UrlModel:
    """Train a model on the ``url`` and ``accepted`` columns. Duplicate rows all count; rows with a null are dropped.

    A context of up to ``order`` characters is kept if it occurs at least ``min_count`` times and predicts better
    than a shorter one. The threshold is raised until at most ``max_grams`` entries (under 50 bytes each) remain,
    which bounds the data collected and broadcast. Unless both classes are present in training, every ratio is 0
    and every probability is 0.5.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    # Assign duplicate URLs to the same fold so training data does not leak into calibration.
    held_out = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    examples = examples.select("url", "accepted").dropna()
    ngrams, counts = _frequent_grams(
        examples.where(~held_out), order, min_count, max_grams
    )
    if not counts.any(axis=0).all():
        return UrlModel(ContextTree.from_counts(order, ngrams[:0], counts[:0]))
    model = UrlModel(ContextTree.from_counts(order, ngrams, counts))
    binned_ratio = (
        F.round(model.ratio(examples.sparkSession, col("url")) / RATIO_STEP)
        * RATIO_STEP
    )
    histogram = (
        examples.where(held_out)
        .select(binned_ratio.alias("ratio"), "accepted")
        .groupBy("ratio", "accepted")
        .count()
    )
    ratios, accepted, weights = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    slope, intercept = fit_sigmoid(ratios, accepted > 0, weights)
    return replace(model, slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``chance`` for each row.

    The host follows the first ``://``, with A-Z lowercased; the path ends before ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. The longest matching rule applies, with ties going to the longer host and then
    to block rules. If no rule matches, a URL is allowed when its probability (``chance``) is at least ``threshold``.
    By default, the model is trained on the pages that match a rule.

    URLs of any length are scored in full, in bounded chunks. Rows are classified independently, so null and duplicate
    ids are preserved and empty input returns no rows. Other columns are ignored, and pages are not shuffled.
    """
    output_cols = _classification_columns(pages, rules, model, threshold)
    return pages.select(
        "page_id", *(column.alias(name) for name, column in output_cols.items())
    )


def filter_allowed_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the pages that ``classify_urls`` allows, with all their columns."""
    return pages.where(
        _classification_columns(pages, rules, model, threshold)["verdict"] == ALLOW
    )


def extract_host(url: Column) -> Column:
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    return _url_part(url, 2)


def match_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-priority rule matching the URL, or null if none matches."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {invalid_verdicts.pop()!r}"
        )
    dotted_host = concat(lit("."), extract_host(url))
    path = extract_path(url)
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    ):
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            rule_struct,
        )
    return matched_rule


def fit_sigmoid(
    ratios: np.ndarray, accepted: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling, using Newton's method with backtracking line search.

    Label smoothing keeps the slope finite when the classes are separable. Weak L2 regularization towards the
    uncalibrated parameters gives a unique solution when there are too few URLs to determine one.
    """
    positives = weights[accepted].sum()
    negatives = weights[~accepted].sum()
    params = prior = np.array([1.0, 0.0])
    if not positives or not negatives:
        return 1.0, 0.0
    targets = np.where(accepted, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([ratios, np.ones(len(ratios))])

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + PRIOR_WEIGHT / 2 * np.sum((params - prior) ** 2)

    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ params)
        gradient = features.T @ (weights * (probs - targets)) + PRIOR_WEIGHT * (
            params - prior
        )
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + PRIOR_WEIGHT * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(params - step) > loss(params):
            step /= 2
        params = params - step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])


def _classification_columns(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel | None, threshold: float
) -> dict[str, Column]:
    url = col("url")
    rule = match_rule(url, rules)
    model = model or learn_url_model(
        pages.select(url, (rule["verdict"] == ALLOW).alias("accepted"))
    )
    ratio = model.ratio(pages.sparkSession, url)
    probability = model.chance(ratio)
    return {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": rule["name"],
        "verdict": coalesce(
            rule["verdict"], when(probability >= threshold, ALLOW).otherwise(BLOCK)
        ),
        "log_ratio": ratio,
        "chance": probability,
    }


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, group)


def _frequent_grams(
    examples: DataFrame, order: int, min_count: int, max_grams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of frequent contexts, with their counts in accepted and rejected URLs.

    A context is never more frequent than its suffixes, so pruning at any count threshold leaves a valid tree.
    """
    partial_counts = map_partitions(
        examples,
        partial(_count_grams, order),
        "gram long, accepted long, rejected long",
    )
    ngrams = partial_counts.groupBy("gram").agg(
        *(F.sum(label).alias(label) for label in ("accepted", "rejected"))
    )
    # The collected lists are bounded: a context has at most one n-gram for each of the 257 symbols.
    contexts = ngrams.groupBy(shiftright("gram", SYMBOL_BITS).alias("context")).agg(
        expr("sum(accepted + rejected) AS seen"),
        expr("collect_list(struct(gram, accepted, rejected)) AS grams"),
    )
    with Steps(examples.sparkSession) as steps:
        contexts = steps.store(contexts.where(col("seen") >= min_count))
        # Bin counts on a log scale (16 bins per doubling), so at most about a thousand rows are collected.
        count_bin = floor(16 * log2("seen"))
        bin_sizes = sorted(
            contexts.groupBy(count_bin).agg(F.sum(F.size("grams"))).collect(),
            reverse=True,
        )
        top_bins = [
            bin_id
            for (bin_id, _), total in zip(
                bin_sizes, np.cumsum([size for _, size in bin_sizes])
            )
            if total <= max_grams
        ]
        top_ngrams = (
            contexts.where(count_bin.isin(top_bins)).select(inline("grams")).toArrow()
        )
    return top_ngrams["gram"].to_numpy(), np.column_stack(
        [top_ngrams["accepted"].to_numpy(), top_ngrams["rejected"].to_numpy()]
    )


def _count_grams(order: int, batches: Batches) -> Iterator[Columns]:
    for batch in slices(batches, "url"):
        accepted = batch["accepted"].to_numpy(zero_copy_only=False)
        for label in (True, False):
            for ngrams, counts in count_ngrams(
                Texts.of(batch["url"].filter(accepted == label)), order
            ):
                yield {
                    "gram": ngrams,
                    "accepted": counts * label,
                    "rejected": counts * (not label),
                }
