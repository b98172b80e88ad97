"""Test periodic runs and grammar extensions against reference implementations, using synthetic texts."""

import hashlib
import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm.periodic_runs import find_runs, find_periodic_runs
from firmatlas.llm.queries import periodic_run_report
from firmatlas.llm.recompression import Grammar
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose

# Generates symbol sequences with recursively nested repeats.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda children: st.lists(st.tuples(children, st.integers(1, 5)), max_size=3).map(
        lambda segments: [
            symbol for segment, n_repeats in segments for symbol in segment * n_repeats
        ][:250]
    ),
    max_leaves=8,
)


def reference_runs(
    words, min_words: int = 6, min_exponent: int = 4
) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        for is_equal, group in itertools.groupby(
            word == shifted for word, shifted in zip(words, words[period:])
        ):
            size = len(list(group))
            if is_equal and size + period >= max(min_words, min_exponent * period):
                run = words[start : start + size + period]
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((start, len(run), period))
            start += size
    return sorted(runs)


def reference_collapse(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ),
    )


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    _, runs, collapsed = reference_collapse(text)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(part.encode()).hexdigest()
        for part in (serialized_runs, collapsed)
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def fibonacci_word(length: int) -> list[int]:
    previous, current = [1], [0]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(max_examples=150, database=None, deadline=None)
@given(NESTED_REPEATS_STRATEGY)
def test_longest_common_extensions_match_reference_in_both_directions(symbols):
    sequence = np.array([3, *symbols, 4])
    left, right = np.triu_indices(len(sequence), 1)
    forward_grammar = Grammar.of(sequence)
    for grammar, text in (
        (forward_grammar, sequence),
        (forward_grammar.mirrored(), sequence[::-1]),
    ):
        lce_table = np.zeros((len(text) + 1, len(text) + 1), int)
        for pos in reversed(range(len(text))):
            lce_table[pos, :-1] = (text == text[pos]) * (lce_table[pos + 1, 1:] + 1)
        assert (
            grammar.extensions(left, right).tolist() == lce_table[left, right].tolist()
        )


def test_grammar_is_shallow_with_one_rule_per_symbol():
    levels = Grammar.of(np.array(fibonacci_word(50_000) + [0] * 50_000)).levels
    assert (
        len(levels) < 120
        and sum(len(set(level.symbols.tolist())) for level in levels) < 1000
    )
    for level, parent in itertools.pairwise(levels):
        rules = {
            (lhs, tuple(rhs))
            for lhs, rhs in zip(
                parent.symbols, np.split(level.symbols, level.cuts[1:-1])
            )
        }
        assert (
            len(rules)
            == len({lhs for lhs, _ in rules})
            == len({rhs for _, rhs in rules})
        )
        assert all(
            len(set(rhs)) == 1 if level.has_blocks else len(rhs) <= 2
            for _, rhs in rules
        )


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.lists(NESTED_REPEATS_STRATEGY, max_size=4), st.integers(1, 9), st.integers(2, 5)
)
def test_runs_match_reference_and_respect_text_boundaries(
    texts, min_words, min_exponent
):
    counts = np.array(list(map(len, texts)), np.int64)
    ids = np.array(sum(texts, []), np.int32)
    expected = [
        (start + offset, length, period)
        for text, offset in zip(texts, np.cumsum(counts) - counts)
        for start, length, period in reference_runs(text, min_words, min_exponent)
    ]
    assert (
        list(map(tuple, find_runs(ids, counts, min_words, min_exponent).T)) == expected
    )


def test_finds_all_squares_in_fibonacci_word():
    words = fibonacci_word(1500)
    assert list(
        map(tuple, find_runs(np.array(words), np.array([1500]), 2, 2).T)
    ) == reference_runs(words, 2, 2)


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(11)
    periodic = (
        f"{prose(seed, 9)} {(prose(-seed, rng.randint(1, 12)) + ' ') * rng.randint(3, 7)}"
        for seed in range(80)
    )
    borderline = [
        "a " * 5,
        "a " * 6,
        "a b " * 3 + "a",
        "a b " * 4,
        "a\tA " * 4,
        "é\xa0é " * 9,
        "a " * 8 + "b c " * 8,
    ]
    nested = ["x " + ("a\n" * 7 + "b ") * 5 + "y", "a b " * 5 + "a a a a a a"]
    # Exclude edge-case document 1004, which is too long for the brute-force reference.
    return [
        *enumerate([*periodic, *borderline, *nested]),
        *(row for row in make_edge_case_rows() if row[0] != 1004),
    ]


def test_document_runs_and_collapsed_texts_match_reference(spark, rows):
    actual = find_periodic_runs(make_documents_df(spark, rows)).collect()
    expected = ((doc_id, *reference_collapse(text)) for doc_id, text in rows)
    assert Counter(
        (*row[:2], tuple(map(tuple, row.runs)), row.collapsed) for row in actual
    ) == Counter(
        (doc_id, count, tuple(runs), collapsed)
        for doc_id, count, runs, collapsed in expected
    )


def test_report_selects_run_with_highest_exponent(spark, rows):
    assert Counter(
        map(tuple, periodic_run_report(make_documents_df(spark, rows)).collect())
    ) == Counter(reference_report(*row) for row in rows)


def test_searches_20_mb_text_without_truncation(spark):
    phrase = " ".join(f"word{i:012d}" for i in range(290_000))
    [row] = find_periodic_runs(
        make_documents_df(
            spark, [(1, " ".join(["start", *[phrase] * 4, "end" + " end" * 99_999]))]
        )
    ).collect()
    assert list(map(tuple, row.runs)) == [
        (1, 1_160_000, 290_000),
        (1_160_001, 100_000, 1),
    ]
    assert row.collapsed == f"start {phrase} end"


def test_handles_empty_input_and_rejects_exponent_below_two(spark):
    assert periodic_run_report(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(make_documents_df(spark, []), min_exponent=1)
