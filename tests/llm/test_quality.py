import re

import numpy as np
import pytest

from firmatlas.llm import queries
from firmatlas.llm.arrays import sigmoid
from firmatlas.llm.quality import (
    lasso_logistic,
    learn_rules,
    score_quality,
    text_statistics,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_docs(doc_ids):
    """Generate (doc_id, text, label) rows with clean text and three kinds of synthetic low-quality text."""
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: text[:36] + " no" * 90,
    ]
    return [
        (
            doc_id,
            transforms[doc_id % 6](prose(doc_id, 30 + doc_id % 50)),
            int(doc_id % 6 < 3),
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def ensemble(spark):
    rows = make_labelled_docs(range(300))
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (None, 1),
        (0, None),
        (1, 7),
        (3, 1),
        (999, 0),
    ]
    documents_df = make_documents_df(spark, [row[:2] for row in rows * 2])
    return learn_rules(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=200
    )


def test_computes_statistics_for_short_text(spark):
    [row] = text_statistics(
        make_documents_df(spark, [(1, "Éa 12 #.\nÉa 12 #.\nb")])
    ).collect()
    assert row[1:7] == pytest.approx(
        [7, 19 / 7, 7 / 3, np.log(6) / np.log(9), 1 / 3, 2 / 3]
    )
    assert row[7:] == pytest.approx([2 / 19, 4 / 19, 2 / 19, 2 / 19])


def test_lasso_weights_satisfy_kkt_conditions():
    rng = np.random.default_rng(0)
    indicators = rng.random((500, 12)) < 0.4
    labels = (
        rng.random(500) < sigmoid(3.0 * indicators[:, 0] - 2.0 * indicators[:, 1])
    ).astype(float)
    intercept, *weights = lasso_logistic(indicators, labels, 0.02)
    residuals = labels - sigmoid(intercept + indicators @ weights)
    gradient = residuals @ indicators / 500
    active_set = np.flatnonzero(weights)
    assert {0, 1} <= set(active_set) and len(active_set) < 6
    assert residuals.mean() == pytest.approx(0, abs=1e-4)
    assert gradient[active_set] == pytest.approx(
        0.02 * np.sign(weights)[active_set], abs=1e-4
    )
    assert np.abs(gradient).max() < 0.0201


def test_sparse_ensemble_classifies_unseen_documents(spark, ensemble):
    rows = make_labelled_docs(range(300, 420))
    scores = dict(
        score_quality(
            make_documents_df(spark, [row[:2] for row in rows]), ensemble
        ).collect()
    )
    assert [round(scores[doc_id]) for doc_id, *_ in rows] == [
        label for *_, label in rows
    ]
    assert 0 < len(ensemble.weights) == str(ensemble).count(" if ") < 15


def test_scores_match_python_reference(spark, ensemble):
    def reference_score(text: str) -> float:
        words, lines = text.split(), text.split("\n")
        features = {
            "n_words": len(words),
            "word_length": len(text) / len(words),
            "line_words": len(words) / len(lines),
            "word_variety": np.log(len(set(words)) + 2) / np.log(len(words) + 2),
            "repeated_lines": 1 - len(set(lines)) / len(lines),
            "finished_lines": np.mean([line.endswith(".") for line in lines]),
            "capitals": np.mean([char.isupper() for char in text]),
            "digits": np.mean([char.isdigit() for char in text]),
            "pauses": np.mean([char in ".," for char in text]),
            "symbols": np.mean(
                [not char.isalnum() and char not in " .,\n" for char in text]
            ),
        }
        logit = ensemble.intercept
        for rule, weight in ensemble.weights.items():
            logit += weight * all(
                (features[name] > threshold) == above for name, above, threshold in rule
            )
        return 1 / (1 + np.exp(-logit))

    texts = {
        doc_id: text.replace("st ", "st, 1.\n", doc_id % 4)
        for doc_id, text, _ in make_labelled_docs(range(500, 560))
    }
    scores = dict(
        score_quality(make_documents_df(spark, texts.items()), ensemble).collect()
    )
    assert scores == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in texts.items()}
    )


def test_compiled_rules_score_edge_cases_without_python_udfs(spark, ensemble):
    def reference_score(row):
        matched_weights = (
            w
            for rule, w in ensemble.weights.items()
            if all(cond.holds(row[cond.statistic]) for cond in rule)
        )
        return sigmoid(ensemble.intercept + sum(matched_weights))

    documents_df = make_documents_df(spark, make_edge_case_rows())
    scored_df = score_quality(documents_df, ensemble)
    expected = sorted(map(reference_score, text_statistics(documents_df).collect()))
    assert sorted(row.score for row in scored_df.collect()) == pytest.approx(expected)
    assert len(expected) == len(make_edge_case_rows())
    assert not re.search(
        "Python|Arrow|Pandas", scored_df._jdf.queryExecution().executedPlan().toString()
    )


def test_single_class_or_empty_training_set_gives_constant_score(spark):
    documents_df = make_documents_df(spark, [(1, "one"), (2, "two")])
    single_class_model = learn_rules(
        documents_df, spark.createDataFrame([(1, 1), (2, 1)], LABELS_SCHEMA)
    )
    empty_model = learn_rules(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [
        row.score for row in score_quality(documents_df, single_class_model).collect()
    ] == pytest.approx([0.75, 0.75])
    assert [
        row.score for row in score_quality(documents_df, empty_model).collect()
    ] == [0.5, 0.5]
    assert (
        score_quality(make_documents_df(spark, []), single_class_model).collect() == []
    )


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = queries.quality_scores(spark, data_dir).where("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.97
