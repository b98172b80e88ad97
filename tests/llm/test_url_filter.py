"""Test URL rules and character Markov models against reference implementations. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from firmatlas.llm import markov
from firmatlas.llm.arrays import sigmoid
from firmatlas.llm.queries import URL_RULES, read_table, url_verdicts
from firmatlas.llm.url_filter import (
    ALLOW,
    BLOCK,
    CALIBRATION_FOLDS,
    UrlRule,
    fit_sigmoid,
    match_rule,
    classify_urls,
    filter_allowed_pages,
    learn_url_model,
)
from firmatlas.llm.words import Texts

BENIGN_WORDS = (
    "library museum archive science journal history lecture garden recipe atlas".split()
)
SPAM_WORDS = (
    "casino pills bonus xxx cheap win4u free-money clickz warez jackpot".split()
)
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "://",
        "no scheme.com/en/",
        "http://a.com",
        "http://a.com?x=/en/",
        "http://a.com#/",
        "x://com/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/A",
        "http://www.example.com/EN/",
        "http://a.www.example.com/en/",
        "http://acom/",
    ),
    *(
        "http://notexample.com/en/",
        "http://example.com/en",
        "http://example.com/en/?u=http://b.net/es/",
    ),
    *(
        "http://user@a.net:80/es/",
        "http://É.İ.net/fr/é\n#é",
        "a?b://.net/es/",
        "http://a.com/\n",
        "http:///en/",
    ),
    "http://long.org/" + "ab/" * 300_000,
]


def generate_url(rng: random.Random, is_benign: bool, suffix: str) -> str:
    words = rng.choices(
        BENIGN_WORDS + SPAM_WORDS,
        [4 if is_benign else 1] * len(BENIGN_WORDS)
        + [1 if is_benign else 4] * len(SPAM_WORDS),
        k=4,
    )
    return f"https://{words[0]}{words[1]}.{suffix}/{words[2]}/{words[3]}-{rng.randrange(10_000)}"


def pages(spark, urls):
    df = spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS {column}"
            for column in ("host", "rule", "verdict", "accepted", "chance")
        ),
    )


def make_labelled_urls_df(spark, seed: int, count: int, suffix: str = "org"):
    rng = random.Random(seed)
    labels = [rng.random() < 0.7 for _ in range(count)]
    rows = [(generate_url(rng, label, suffix), label) for label in labels]
    return spark.createDataFrame(rows, "url string, accepted boolean")


def reference_rule_match(url: str | None) -> tuple:
    _, separator, rest = (url or "").partition("://")
    host, slash, path = (
        re.split("[?#]", rest)[0].partition("/") if separator else ("", "", "")
    )
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        r
        for r in URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def iter_ngram_contexts(url: str, order: int):
    symbols = ["start"] * order + list(url.encode()) + ["end"]
    for position in range(order, len(symbols)):
        yield [
            tuple(symbols[position - length : position]) for length in range(order + 1)
        ], symbols[position]


def reference_log_ratios(
    training_rows, urls, order: int, min_count: int
) -> list[float]:
    counts_by_label = {True: defaultdict(Counter), False: defaultdict(Counter)}
    for url, accepted in training_rows:
        for contexts, symbol in iter_ngram_contexts(url, order):
            for context in contexts:
                counts_by_label[accepted][context][symbol] += 1

    @cache
    def should_keep_context(context: tuple) -> bool:
        count_pairs = [
            (model[context], model[context[1:]]) for model in counts_by_label.values()
        ]
        gain = sum(
            count
            * math.log(
                count
                / counts.total()
                / (backoff_counts[symbol] / backoff_counts.total())
            )
            for counts, backoff_counts in count_pairs
            for symbol, count in counts.items()
        )
        num_parameters = 2 * (len(count_pairs[0][1] + count_pairs[1][1]) - 1)
        return sum(counts.total() for counts, _ in count_pairs) >= min_count and (
            not context or gain > num_parameters
        )

    def log_probability(accepted: bool, contexts, symbol) -> float:
        probability = 1 / 257
        for context in contexts:
            counts = counts_by_label[accepted][context]
            if counts and should_keep_context(context):
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    return [
        np.mean(
            [
                log_probability(True, *ngram) - log_probability(False, *ngram)
                for ngram in iter_ngram_contexts(url, order)
            ]
        )
        for url in urls
    ]


def test_matching_rules_take_precedence_over_model(spark):
    rng = random.Random(1)
    urls = EDGE_CASE_URLS * 2 + [
        generate_url(rng, is_benign, "com" if is_benign else "net/es")
        for is_benign in [True, False] * 50
    ]
    classified_rows = sorted(classify_urls(pages(spark, urls), URL_RULES).collect())
    assert len(classified_rows) == len(urls) and {
        row.rule for row in classified_rows
    } == {None, *(rule.name for rule in URL_RULES)}
    for row, url in zip(classified_rows, urls):
        *expected_fields, rule_verdict = reference_rule_match(url)
        assert [
            row.host,
            row.path,
            row.rule,
        ] == expected_fields and 0 <= row.chance <= 1
        assert row.verdict == (rule_verdict or (ALLOW if row.chance >= 0.5 else BLOCK))
    allowed_rows = filter_allowed_pages(pages(spark, urls), URL_RULES).collect()
    assert sorted(allowed_rows) == [
        (row.page_id, urls[row.page_id], *["mine"] * 5)
        for row in classified_rows
        if row.verdict == ALLOW
    ]


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule(BLOCK, "org", "/ab"),
        UrlRule(ALLOW, "a.org"),
        UrlRule(ALLOW, "b.org"),
        UrlRule(BLOCK, "b.org"),
    ]
    matched_df = pages(spark, ["x://a.org/ab", "x://b.org/"]).select(
        "page_id", match_rule(col("url"), rules)
    )
    assert sorted(matched_df.collect()) == [
        (0, ("a.org/", ALLOW)),
        (1, ("b.org/", BLOCK)),
    ]
    with pytest.raises(ValueError, match="deny"):
        match_rule(col("url"), [UrlRule("deny", "org")])


@pytest.mark.parametrize("order, min_count", [(0, 1), (3, 1), (6, 10)])
def test_log_ratios_match_reference(spark, order, min_count):
    labelled_df = make_labelled_urls_df(spark, 2, 300)
    training_rows = labelled_df.where(
        f"pmod(xxhash64(url), {CALIBRATION_FOLDS}) <> 0"
    ).collect()
    urls = EDGE_CASE_URLS[:-1] + [
        row.url for row in make_labelled_urls_df(spark, 3, 30).collect()
    ]
    classified_rows = sorted(
        classify_urls(
            pages(spark, urls), [], learn_url_model(labelled_df, order, min_count)
        ).collect()
    )
    expected = reference_log_ratios(
        training_rows, [url or "" for url in urls], order, min_count
    )
    assert [row.log_ratio for row in classified_rows] == pytest.approx(expected)


def test_pruned_model_is_bounded_normalised_and_independent_of_partitioning(
    spark, monkeypatch
):
    labelled_df = make_labelled_urls_df(spark, 4, 2000)
    model, repartitioned_model = (
        learn_url_model(labelled_df.repartition(num_partitions), max_grams=1500)
        for num_partitions in (1, 7)
    )
    tree = model.tree
    assert 0 < len(tree.grams) < min(1500, len(learn_url_model(labelled_df).tree.grams))
    assert (
        np.array_equal(tree.shares, repartitioned_model.tree.shares)
        and model.slope == repartitioned_model.slope
    )
    for context in (b"https", b"casin", b"?????"):
        packed_context = sum(
            (byte + 1) << markov.SYMBOL_BITS * position
            for position, byte in enumerate(reversed(context), 1)
        )
        assert tree.probabilities(packed_context + np.arange(1, markov.END + 1)).sum(
            axis=0
        ) == pytest.approx([1, 1])
    texts = Texts.of(pa.array(["", "https://casino.org/", None, "é"]))
    single_batch_scores = tree.log_likelihoods(texts)
    monkeypatch.setattr(markov, "SYMBOLS_AT_ONCE", 3)
    assert tree.log_likelihoods(texts) == pytest.approx(single_batch_scores)


def test_model_is_accurate_and_calibrated_on_holdout_urls(spark):
    model = learn_url_model(make_labelled_urls_df(spark, 5, 20_000))
    holdout_df = make_labelled_urls_df(spark, 6, 5000)
    rows = holdout_df.select(
        model.chance(model.ratio(spark, col("url"))), "accepted"
    ).collect()
    probabilities, labels = np.array(rows, float).T
    # Each URL has four words that each match its class with probability 0.8, so the best possible accuracy is 0.92.
    assert np.mean((probabilities >= 0.5) == labels) > 0.9
    for low, high in ((0, 0.3), (0.3, 0.9), (0.9, 1)):
        bin_mask = (low <= probabilities) & (probabilities <= high)
        assert probabilities[bin_mask].mean() == pytest.approx(
            labels[bin_mask].mean(), abs=0.05
        )


def test_calibration_recovers_known_coefficients_and_handles_perfect_separation():
    log_ratios = np.tile(np.linspace(-2, 2, 41), 2)
    labels = np.arange(82) < 41
    weights = 1e6 * np.where(
        labels, sigmoid(3 * log_ratios - 1), 1 - sigmoid(3 * log_ratios - 1)
    )
    assert fit_sigmoid(log_ratios, labels, weights) == pytest.approx((3, -1), abs=1e-3)
    slope, intercept = fit_sigmoid(
        np.array([40.0, 30.0]), np.array([True, False]), np.array([1e9, 1e9])
    )
    assert slope > 0 and -intercept / slope == pytest.approx(35, abs=2.5)


@pytest.mark.parametrize(
    "urls",
    [[], [None], ["http://a.org/"], [f"http://{n}.net/es/" for n in range(9)] + ["a"]],
)
def test_model_blocks_nothing_when_training_data_lacks_a_class(spark, urls):
    classified_rows = classify_urls(pages(spark, urls), URL_RULES).collect()
    assert len(classified_rows) == len(urls)
    assert all(
        (row.verdict, row.log_ratio, row.chance) == (ALLOW, 0, 0.5)
        for row in classified_rows
        if row.rule is None
    )


def test_model_mostly_agrees_with_rules_on_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    urls = dict(read_table(spark, data_dir, "pages").select("page_id", "url").collect())
    classified_rows = url_verdicts(spark, data_dir).collect()
    assert {row.page_id: row[1:4] for row in classified_rows} == {
        page_id: reference_rule_match(url)[:3] for page_id, url in urls.items()
    }
    assert (
        np.mean(
            [
                (row.chance >= 0.5) == (row.verdict == ALLOW)
                for row in classified_rows
                if row.rule
            ]
        )
        > 0.95
    )
