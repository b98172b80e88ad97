"""Language identification for documents and for the spans of mixed-language documents.

A word is a run of letters in a single script. The script restricts the candidates to languages that use it, and
naive Bayes over character n-grams scores those candidates. Viterbi decoding then finds the best language sequence
for the words of a text, with a penalty for each language switch.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from firmatlas.llm.arrays import (
    GOLDEN_RATIO_64,
    as_lists,
    as_structs,
    flag_run_starts,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    segment_sums,
)
from firmatlas.llm.decoding import viterbi
from firmatlas.llm.documents import (
    deduplicate_by_id,
    with_shuffle_join_hint,
    select_texts,
)
from firmatlas.llm.runtime import (
    Batches,
    Columns,
    Steps,
    map_partitions,
    map_slices,
    slices,
    stored,
)
from firmatlas.llm.words import Texts, Words

UNDETERMINED = "und"

# Unicode ranges for each script. Letters outside these ranges share a single fallback script.
SCRIPT_RANGES = {
    "Latin": (
        (0x41, 0x36F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 16
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + _OTHER_SCRIPT + 1
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01
_MIN_WORD_SCORE = -6.0
_WRONG_SCRIPT_SCORE = -1000.0
_SCORING_BATCH_BYTES = 16 << 20
_MAX_BUFFERED_LANGUAGES = 64

RESULT_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """The hashed n-grams, n-gram log-probabilities and scripts of each language."""

    languages: list[str]
    offsets: np.ndarray
    grams: np.ndarray
    gram_scores: np.ndarray
    written_in: np.ndarray

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a (words, languages) matrix of scores relative to each word's best candidate language."""
        spellings = _Spellings.of(vocabulary)
        is_candidate = self.written_in.T[spellings.scripts]
        scores = np.zeros(is_candidate.shape, np.float32)
        ngrams_by_length = list(spellings.grams())
        for lang_idx in np.flatnonzero(is_candidate.any(axis=0)):
            lang_slice = slice(*self.offsets[lang_idx : lang_idx + 2])
            ngram_scores = np.full(
                _NUM_NGRAM_BUCKETS, np.log(_SMOOTHING / _NUM_NGRAM_BUCKETS), np.float32
            )
            ngram_scores[self.grams[lang_slice]] = self.gram_scores[lang_slice]
            scores[:, lang_idx] = sum(
                segment_sums(ngram_scores[ngrams], spellings.offsets)
                for ngrams in ngrams_by_length
            )
        scores /= _MAX_NGRAM_LENGTH
        scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
        scores = np.where(
            is_candidate,
            np.maximum(scores, _MIN_WORD_SCORE),
            np.float32(_WRONG_SCRIPT_SCORE),
        )
        return scores * is_candidate.any(axis=1, keepdims=True)


def train_language_profiles(documents: DataFrame) -> LanguageProfiles:
    """Train profiles from the n-gram and script counts in the ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. Any number of languages is supported, and each needs at least one letter of training
    text. A profile uses six bytes per distinct n-gram, and at most 400 kB regardless of the amount of training data.
    """
    labelled = documents.where("lang IS NOT NULL").select("lang", "text")
    partial_counts = map_partitions(
        labelled, _count_features, "lang string, feature int, count double"
    )
    with Steps(documents.sparkSession) as steps:
        totals = steps.store(
            partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
        )
        counts_table = totals.toArrow().sort_by(
            [("lang", "ascending"), ("feature", "ascending")]
        )
    labels = counts_table["lang"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    lang_idx = labels.indices.to_numpy()
    feature = counts_table["feature"].to_numpy()
    counts = counts_table["count"].to_numpy()
    is_ngram = feature < _NUM_NGRAM_BUCKETS
    frequencies = (
        counts / np.bincount(2 * lang_idx + is_ngram, counts)[2 * lang_idx + is_ngram]
    )
    uses_script = np.zeros((len(languages), _NUM_FEATURES - _NUM_NGRAM_BUCKETS), bool)
    uses_script[lang_idx[~is_ngram], feature[~is_ngram] - _NUM_NGRAM_BUCKETS] = (
        frequencies[~is_ngram] >= _MIN_SCRIPT_SHARE
    )
    ngram_scores = np.log(
        (1 - _SMOOTHING) * frequencies[is_ngram] + _SMOOTHING / _NUM_NGRAM_BUCKETS
    ).astype(np.float32)
    offsets = lengths_to_offsets(np.bincount(lang_idx[is_ngram]))
    return LanguageProfiles(
        languages,
        offsets,
        feature[is_ngram].astype(np.uint16),
        ngram_scores,
        uses_script,
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 10.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and language ``spans`` (as code point offsets) for each row.

    ``lang_pred`` is the language whose spans cover the most letters, with ties broken by name. ``score`` is that
    fraction of the letters times the probability of the language given those spans; letters in a script that no
    known language uses lower it. If the text is null or has no letters, or the profiles are empty, the result is
    ``und`` with score 0 and no spans. Null and duplicate ids pass through, other columns are ignored, and empty input
    returns no rows. Each text, however long, is decoded exactly in a single task, with one score per word and language.
    """
    texts = select_texts(documents)
    if not profiles.languages:
        undetermined = struct("doc_id", lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{RESULT_SCHEMA}>"
        )
        return texts.select(undetermined.alias("row")).select("row.*")
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)

    def predict_batch(rows: pa.RecordBatch) -> Columns:
        return {
            "doc_id": rows["doc_id"],
            **_predict_languages(
                rows["text"], broadcast_profiles.value, switch_penalty
            ),
        }

    return map_slices(
        texts,
        predict_batch,
        RESULT_SCHEMA,
        limit=_SCORING_BATCH_BYTES // max(len(profiles.languages), 4),
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents identified as one of ``languages`` (default: all trained) with a score of at least ``min_score``.

    All columns are preserved, and ids are deduplicated by ``deduplicate_by_id``.
    """
    documents = deduplicate_by_id(documents)
    is_accepted = col("lang_pred").isin(
        profiles.languages if languages is None else languages
    ) & (col("score") >= min_score)
    rejected_ids = (
        identify_languages(documents, profiles).where(~is_accepted).select("doc_id")
    )
    return documents.join(
        with_shuffle_join_hint(stored(rejected_ids)), "doc_id", "left_anti"
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables by code point: lowercase form, script (0 unless a letter or mark), and letter flag."""
    size = sys.maxunicode + 1
    lowercase = np.zeros(size, np.uint32)
    scripts = np.full(size, _OTHER_SCRIPT, np.uint8)
    is_letter = np.zeros(size, bool)
    characters = list(map(chr, range(SCRIPT_RANGES["Han"][-1][1] + 1)))
    categories = np.array(
        [category[0] for category in map(unicodedata.category, characters)]
    )
    word_chars = np.flatnonzero((categories == "L") | (categories == "M"))
    lowercase[word_chars] = [
        ord(characters[code_point].lower()[0]) for code_point in word_chars.tolist()
    ]
    is_letter[: len(characters)] = categories == "L"
    for script, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script
    return lowercase, scripts * (lowercase > 0), is_letter


def _tokenize(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words as lowercase UTF-32, and the text offsets in code points."""
    texts = [
        text.decode(errors="replace")
        for text in column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    lowercase, scripts, _ = _character_tables()
    return (
        Words.from_runs(lowercase[code_points], scripts[code_points], offsets),
        offsets,
    )


@dataclass(frozen=True)
class _Spellings:
    """Words stored as concatenated, zero-terminated code point sequences."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "_Spellings":
        words = Texts.of(vocabulary)
        offsets = words.offsets // 4
        return cls(
            np.insert(words.data.view(np.uint32), offsets[1:], 0),
            offsets + np.arange(len(offsets)),
        )

    @property
    def scripts(self) -> np.ndarray:
        return _character_tables()[1][self.points[self.offsets[:-1]]]

    @property
    def letters(self) -> np.ndarray:
        return segment_sums(_character_tables()[2][self.points], self.offsets)

    def grams(self) -> Iterator[np.ndarray]:
        """For each n, yield the hashes of the n-grams ending at each position. Words are left-padded with zeros."""
        hashes = np.zeros(len(self.points), np.uint64)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = np.roll(hashes, 1)
            hashes[self.offsets[:-1]] = 0
            hashes = (hashes + self.points + np.uint64(length << 32)) * GOLDEN_RATIO_64
            yield (hashes >> np.uint64(64 - _NGRAM_HASH_BITS)).view(np.int64)


def _count_features(batches: Batches) -> Iterator[Columns]:
    counts_by_language: dict[str, np.ndarray] = {}
    for rows in slices(batches):
        (words, _), labels = _tokenize(rows["text"]), rows["lang"].dictionary_encode()
        word_labels = np.repeat(labels.indices.to_numpy(), words.counts)
        for label, language in enumerate(labels.dictionary.to_pylist()):
            word_counts = np.bincount(words.ids[word_labels == label])
            word_ids = np.flatnonzero(word_counts)
            spellings = _Spellings.of(words.vocabulary.take(word_ids))
            word_counts = word_counts[word_ids] * (spellings.letters > 0).astype(float)
            if (
                language not in counts_by_language
                and len(counts_by_language) == _MAX_BUFFERED_LANGUAGES
            ):
                yield from _flush_counts(counts_by_language)
            counts = counts_by_language.setdefault(language, np.zeros(_NUM_FEATURES))
            counts[_NUM_NGRAM_BUCKETS:] += np.bincount(
                spellings.scripts, word_counts, _NUM_FEATURES - _NUM_NGRAM_BUCKETS
            )
            weights = np.repeat(word_counts, np.diff(spellings.offsets))
            for ngrams in spellings.grams():
                counts[:_NUM_NGRAM_BUCKETS] += np.bincount(
                    ngrams, weights, _NUM_NGRAM_BUCKETS
                )
    yield from _flush_counts(counts_by_language)


def _flush_counts(counts_by_language: dict[str, np.ndarray]) -> Iterator[Columns]:
    while counts_by_language:
        language, counts = counts_by_language.popitem()
        feature_ids = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(language, len(feature_ids)),
            "feature": feature_ids,
            "count": counts[feature_ids],
        }


def _predict_languages(
    column: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> Columns:
    words, text_offsets = _tokenize(column)
    spellings = _Spellings.of(words.vocabulary)
    word_doc = parent_indices(words.counts)
    scores = profiles.word_scores(words.vocabulary).take(words.ids, axis=0)
    states = viterbi(scores, words.offsets, switch_penalty)

    span_bounds = run_offsets(flag_run_starts(word_doc, states))
    first_word = span_bounds[:-1]
    last_word = span_bounds[1:] - 1
    span_doc = word_doc[first_word]
    span_lang = states[first_word]
    span_offsets = np.searchsorted(first_word, words.offsets)
    known_script_letters = (
        spellings.letters * profiles.written_in.any(axis=0)[spellings.scripts]
    )
    coverage = np.zeros((len(column), len(profiles.languages)))
    np.add.at(
        coverage,
        (span_doc, span_lang),
        segment_sums(known_script_letters[words.ids], span_bounds),
    )
    best_lang = coverage.argmax(axis=1)
    letter_counts = segment_sums(spellings.letters[words.ids], words.offsets)

    logits = segment_sums(
        segment_sums(scores, span_bounds) * (span_lang == best_lang[span_doc])[:, None],
        span_offsets,
    ).astype(float)
    likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(column)), best_lang] / likelihoods.sum(
        axis=1
    )
    labels = pa.array([*profiles.languages, UNDETERMINED])
    spans = as_structs(
        start=words.starts[first_word] - text_offsets[span_doc],
        end=words.starts[last_word]
        + np.diff(spellings.offsets)[words.ids[last_word]]
        - 1
        - text_offsets[span_doc],
        lang=labels.take(span_lang),
    )
    return {
        "lang_pred": labels.take(
            np.where(letter_counts > 0, best_lang, len(profiles.languages))
        ),
        "score": confidence * coverage.max(axis=1) / np.maximum(letter_counts, 1),
        "spans": as_lists(
            spans.filter(letter_counts[span_doc] > 0),
            lengths_to_offsets(np.diff(span_offsets) * (letter_counts > 0)),
        ),
    }
