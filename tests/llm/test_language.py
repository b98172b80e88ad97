import random
import string
from collections import Counter
from itertools import product

import numpy as np
import pytest

from firmatlas.llm import queries
from firmatlas.llm.arrays import lengths_to_offsets
from firmatlas.llm.decoding import viterbi
from firmatlas.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from tests.llm.corpus import SYLLABLES, make_documents_df, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (doc_id, prose(doc_id, 200, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 4)
    ]
    return train_language_profiles(
        make_documents_df(
            spark,
            [*rows, (50, "unlabelled", None), (51, None, "dd"), (52, "12 ́", "ee")],
        )
    )


def predict_languages(spark, profiles, *texts):
    return sorted(
        identify_languages(
            make_documents_df(spark, enumerate(texts)), profiles
        ).collect()
    )


@pytest.mark.parametrize("chunk", [1, 2, 3, 5, 1024])
def test_viterbi_finds_optimal_path(chunk):
    offsets = lengths_to_offsets(np.array([3, 0, 6, 1, 6, 5, 0]))

    def score_path(scores, path):
        return scores[np.arange(len(path)), list(path)].sum() - 0.7 * np.count_nonzero(
            np.diff(path)
        )

    for seed in range(5):
        scores = np.random.default_rng(seed).normal(size=(offsets[-1], 3))
        paths = np.split(viterbi(scores, offsets, 0.7, chunk), offsets[1:-1])
        for sequence_scores, path in zip(np.split(scores, offsets[1:-1]), paths):
            best_score = max(
                score_path(sequence_scores, candidate)
                for candidate in product(range(3), repeat=len(sequence_scores))
            )
            assert score_path(sequence_scores, path) == pytest.approx(best_score)


@pytest.mark.parametrize(
    "states, penalty", [(1, 2.0), (4, 0.0), (4, 3.0), (4, 500.0), (70, 3.0)]
)
def test_chunking_preserves_viterbi_path_for_long_sequences(states, penalty):
    offsets = lengths_to_offsets(np.array([3000, 0, 64, 65, 7, 128, 1001]))
    scores = np.random.default_rng(states).normal(size=(offsets[-1], states))
    assert np.array_equal(
        viterbi(scores, offsets, penalty, chunk=64),
        viterbi(scores, offsets, penalty, chunk=3000),
    )


def test_training_uses_only_labeled_text_with_letters(profiles):
    assert profiles.languages == ["aa", "bb", "cc"]


def test_segments_mixed_text_at_language_boundaries(spark, profiles):
    segments = [
        (prose(91, 40, "aa"), "aa"),
        (prose(92, 15, "bb").upper(), "bb"),
        (prose(93, 1, "cc"), "cc"),
    ]
    text = "😀 " + ". ".join(segment for segment, _ in segments)
    [row] = predict_languages(spark, profiles, text)
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == segments
    assert row.lang_pred == "aa"
    assert row.score == pytest.approx(
        sum(map(str.isalpha, segments[0][0])) / sum(map(str.isalpha, text))
    )


def test_single_loanword_does_not_trigger_language_switch(spark, profiles):
    [row] = predict_languages(
        spark, profiles, f"{prose(94, 10)} queción {prose(95, 10)}"
    )
    assert [span.lang for span in row.spans] == ["aa"]


def test_falls_back_to_unicode_script_for_unseen_letters(spark, profiles):
    cyrillic, greek = predict_languages(spark, profiles, "юяэ", "αβγ")
    assert (cyrillic.lang_pred, cyrillic.score) == ("cc", 1)
    assert (greek.lang_pred, greek.score) == ("aa", 0)


def test_returns_one_prediction_per_edge_case_row(spark, profiles):
    rows = identify_languages(
        make_documents_df(spark, [*make_edge_case_rows(), (9, "́")], partitions=8),
        profiles,
    ).collect()
    undetermined = [row for row in rows if row.lang_pred == "und"]
    assert len(rows) == len(make_edge_case_rows()) + 1
    assert {row.doc_id for row in undetermined} == {-(2**63), -5, 9, 1001, 1002, 1007}
    assert all(row.score == 0 and row.spans == [] for row in undetermined)
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_and_training_handle_empty_input(spark, profiles):
    assert predict_languages(spark, profiles) == []
    assert predict_languages(
        spark, train_language_profiles(make_documents_df(spark, [])), "words"
    ) == [(0, "und", 0, [])]


def test_scales_to_300_languages(spark):
    def generate_language_text(language_id: int, seed: int) -> str:
        language_rng = random.Random(language_id)
        text_rng = random.Random(seed)
        syllables = [
            "".join(language_rng.choices(string.ascii_lowercase, k=3)) for _ in range(6)
        ]
        return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(40))

    languages = [f"l{i:03d}" for i in range(300)]
    trained_profiles = train_language_profiles(
        make_documents_df(
            spark,
            [
                (i, generate_language_text(i, 0), language)
                for i, language in enumerate(languages)
            ],
        )
    )
    assert (
        trained_profiles.languages == languages
        and trained_profiles.grams.nbytes + trained_profiles.gram_scores.nbytes
        < 1 << 20
    )
    assert [
        row.lang_pred
        for row in predict_languages(
            spark, trained_profiles, *(generate_language_text(i, 1) for i in range(300))
        )
    ] == languages


def test_predictions_and_scores_match_reference_ngram_model(spark, profiles):
    def extract_ngrams(word: str) -> list[tuple]:
        return [
            (size, f"{word}$"[max(end - size, 0) : end])
            for size in range(1, 5)
            for end in range(1, len(word) + 2)
        ]

    ngram_counts = {
        language: Counter(
            ngram
            for seed in seeds
            for word in prose(seed, 200, language).split()
            for ngram in extract_ngrams(word)
        )
        for language, seeds in (("aa", range(0, 12, 3)), ("bb", range(1, 12, 3)))
    }

    def compute_relative_scores(word: str) -> dict[str, float]:
        scores = {
            language: sum(
                np.log(0.99 * counts[ngram] / counts.total() + 0.01 / 65536)
                for ngram in extract_ngrams(word)
            )
            / 4
            for language, counts in ngram_counts.items()
        }
        return {
            language: max(score - max(scores.values()), -6)
            for language, score in scores.items()
        }

    # These texts are too short to overcome the switch penalty, and use letters common to both languages to keep scores close.
    texts = ["o", "e s", "i o e", "n", "u l d"]
    for text, row in zip(texts, predict_languages(spark, profiles, *texts)):
        odds = {
            language: np.exp(
                sum(compute_relative_scores(word)[language] for word in text.split())
            )
            for language in ngram_counts
        }
        assert row.lang_pred == max(odds, key=odds.get)
        assert row.score == pytest.approx(
            max(odds.values()) / sum(odds.values()), abs=0.01
        )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, profiles):
    mixed_text = " ".join(prose(7, 30, language) for language in SYLLABLES)
    documents_df = make_documents_df(
        spark,
        [(1, prose(1, 30, "aa")), (2, prose(2, 30, "bb")), (3, None), (4, mixed_text)],
    )
    assert sorted(filter_by_language(documents_df, profiles).collect()) == sorted(
        documents_df.where("doc_id < 3").collect()
    )
    assert [
        row.doc_id
        for row in filter_by_language(documents_df, profiles, ["bb"]).collect()
    ] == [2]


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, folder).where("held_out")
    rows = (
        predictions_df.join(queries.read_table(spark, folder, "documents"), "doc_id")
        .select("lang", "lang_pred")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.97
