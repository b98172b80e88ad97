import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from firmatlas.llm import lm_scoring, queries
from firmatlas.llm.lm_scoring import ModelSettings, score_texts
from firmatlas.llm.log_bilinear import LogBilinear
from firmatlas.llm.words import Texts
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose
from tests.support import physical_plan


@pytest.fixture
def network():
    untrained = LogBilinear.untrained(np.arange(7), context=2, dimensions=3)
    return untrained.with_state(
        np.random.default_rng(1).normal(0, 0.7, untrained.state.shape)
    )


def test_probabilities_sum_to_one_per_context(network):
    contexts = np.repeat([[0, 0], [3, 6], [6, 3]], 7, axis=0)
    probabilities = np.exp(
        network.log_probabilities(contexts, np.tile(np.arange(7), 3))
    ).reshape(3, 7)
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-5)
    assert not np.allclose(probabilities[1], probabilities[2])


def test_gradient_matches_finite_differences_of_nce_loss(network):
    rng = np.random.default_rng(2)
    contexts = rng.integers(7, size=(6, 2))
    units = rng.integers(7, size=6)
    noise = rng.integers(7, size=(2, 4))

    def nce_loss(delta):
        perturbed = network.with_state(network.state + delta)
        target_logits, *noise_logits = (
            perturbed.scores(contexts, ids) - np.log(4 * network.noise[ids])
            for ids in [units, *np.repeat(noise, 3, 0).T]
        )
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        )

    numerical_gradient = [
        (nce_loss(step) - nce_loss(-step)) / 0.02
        for step in 0.01 * np.eye(network.state.shape[1])
    ]
    assert network.gradient(contexts, units, noise) == pytest.approx(
        numerical_gradient, abs=0.005
    )


def test_counts_and_base_scores_match_reference_on_edge_cases(spark):
    rows = make_edge_case_rows() + [(i, prose(i, i).title()) for i in range(40)]
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id is None or doc_id % 3
        for token in tokens
    )
    actual = score_texts(
        make_documents_df(spark, rows),
        expr("doc_id % 3 = 0"),
        ModelSettings(20, 8, block_bytes=500),
    ).collect()
    expected = [
        (
            doc_id,
            doc_id is not None and doc_id % 3 == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            round(
                math.fsum(
                    math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                    for token in tokens
                ),
                5,
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    assert Counter((*row[:5], round(row.base_score, 5)) for row in actual) == Counter(
        expected
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_scores_match_per_token_softmax(spark, monkeypatch):
    # Stub out training with fixed weights for 5 vocabulary tokens and 3 spelling classes.
    rng = np.random.default_rng(3)
    embeddings, matrices, targets = (
        rng.normal(0, 0.7, shape) for shape in [(8, 2), (2, 2, 2), (8, 3)]
    )
    state = np.tile(np.concatenate([embeddings, matrices, targets], axis=None), 2)
    monkeypatch.setattr(
        lm_scoring,
        "_trained",
        lambda model, *_: replace(model, network=model.network.with_state(state)),
    )

    texts = [None, "Unseen WORDS", *(prose(i, 3 * i) for i in range(20))]
    tokenized_docs = [[*(text or "").encode().lower().split(), b""] for text in texts]
    counts = Counter(token for tokens in tokenized_docs[2:] for token in tokens)
    vocab = sorted(counts, key=lambda token: (token != b"", -counts[token], token))[:5]

    def get_unit_id(token: bytes) -> int:
        return (
            vocab.index(token)
            if token in vocab
            else 5 + int(Texts.of(pa.array([token[-2:]])).hashes()[0]) % 3
        )

    smoothed_unit_counts = Counter()
    for token, count in counts.items():
        smoothed_unit_counts[get_unit_id(token)] += count + 1

    def log_probability(token: bytes, prev1: bytes, prev2: bytes) -> float:
        predicted = (
            embeddings[get_unit_id(prev1)] @ matrices[0]
            + embeddings[get_unit_id(prev2)] @ matrices[1]
        )
        exp_logits = [
            math.exp(predicted @ target[:2] + target[2]) for target in targets
        ]
        within_unit_prob = (
            1
            if token in vocab
            else (counts[token] + 1) / (smoothed_unit_counts[get_unit_id(token)] + 1)
        )
        return math.log10(
            exp_logits[get_unit_id(token)] / sum(exp_logits) * within_unit_prob
        )

    settings = ModelSettings(
        frequent_words=4, spelling_classes=3, dimensions=2, block_bytes=500
    )
    actual = sorted(
        score_texts(
            make_documents_df(spark, enumerate(texts)), expr("doc_id < 2"), settings
        ).collect()
    )
    expected = [
        sum(map(log_probability, tokens, [b"", *tokens], [b"", b"", *tokens]))
        for tokens in tokenized_docs
    ]
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-3)


def test_plan_shuffles_counts_but_not_blocks(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "stored", physical_plan)
    plan = score_texts(
        make_documents_df(spark, [(i, prose(i, 50)) for i in range(20)], partitions=5)
    )
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == [
        "home",
        "word",
        "word",
    ]
    assert (
        "SelectedBucketsCount: 5 out of 5" in plan
        and "Sort" not in plan
        and "BroadcastExchange" not in plan
    )


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    sequences = [
        [f"w{(start + step) % 30}" for step in range(100)]
        for start in rng.choices(range(30), k=600)
    ]
    rows = enumerate(
        map(" ".join, [rng.sample(sequences[0], 100), sequences[0], *sequences]),
        start=-2,
    )
    shuffled, ordered = sorted(
        score_texts(make_documents_df(spark, rows), expr("doc_id < 0"))
        .where("held_out")
        .collect()
    )
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert shuffled.score < ordered.base_score < 3 * ordered.score


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_texts(make_documents_df(spark, [])).collect() == []
    [row] = score_texts(
        make_documents_df(spark, [(1, "two words")]), lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0) and -math.inf < row.score < 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_root):
    scores = (
        queries.language_model_scores(spark, str(data_root / "sf0.01"))
        .where("held_out")
        .collect()
    )
    assert sum(row.score for row in scores) > sum(row.base_score for row in scores)
    assert np.mean([row.score > row.base_score for row in scores]) > 0.9
