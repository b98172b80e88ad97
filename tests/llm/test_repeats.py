import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm import queries, repeats
from firmatlas.llm.repeats import split_on_repeats, remove_repeats
from firmatlas.llm.run_index import RunIndex
from firmatlas.llm.words import Texts
from tests.llm.corpus import (
    edited,
    make_documents_df,
    make_edge_case_rows,
    prose,
    deduplicate_by_id,
)


def reference_spans(
    texts: dict[int, str], length: int, keep_first: bool = False
) -> dict[int, list[tuple[int, int]]]:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[pos : pos + length]
        for data in encoded.values()
        for pos in range(len(data) - length + 1)
    )
    spans, seen = {}, set()
    for doc_id, data in encoded.items():
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            window = data[pos : pos + length]
            if window in seen or window_counts[window] > 1 and not keep_first:
                repeat_mask[pos : pos + length] = b"x" * length
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", repeat_mask)]
    return spans


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=25).map(bytes), max_size=6)
)
def test_matching_statistics_equal_longest_match_at_other_positions(passages):
    suffixes = [passage[pos:] for passage in passages for pos in range(len(passage))]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:pos] + suffixes[pos + 1 :]
            ),
            default=0,
        )
        for pos, suffix in enumerate(suffixes)
    ]
    actual = np.full(len(suffixes), -1)
    index = RunIndex(Texts.of(pa.array(passages, pa.binary())))
    for positions, lengths in index.matching_statistics(np.arange(len(passages))):
        actual[positions] = lengths
    assert actual.tolist() == expected


def test_duplicate_texts_add_few_index_runs():
    text = prose(1, 300)
    assert (
        RunIndex(Texts.of(pa.array([text] * 50))).runs
        < RunIndex(Texts.of(pa.array([text]))).runs + 5
    )


@pytest.mark.parametrize(
    "length, crowded_from, keep_first", [(48, 3, False), (5, 256, False), (48, 3, True)]
)
def test_spans_match_sliding_window_reference(
    spark, setting, length, crowded_from, keep_first
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(length)
    passage = prose(1, 25, "bb")
    base_text = prose(2, 700, "cc")
    rows = make_edge_case_rows() + [
        (i, f"{prose(i, 5)} {passage} {prose(-i, 3)}") for i in range(10, 50)
    ]
    rows += [(i, edited(base_text, i, i % 4)) for i in range(50, 62)]
    rows += [(i, "".join(rng.choices("ab", [20, 1], k=150))) for i in range(62, 70)]
    rows += [
        (70, "Q" * length),
        (71, "R" * (length + 1)),
        (72, "S" * (length - 1)),
        (73, "S" * (length - 1)),
    ]
    rows += [
        (74, "no " * 3000),
        (75, prose(75, 30) * 2),
        (76, passage[:60]),
        (77, passage[:60]),
    ]
    actual = split_on_repeats(
        make_documents_df(spark, [*rows, (-3, passage[30:])]),
        length,
        crowded_from,
        keep_first,
    ).collect()
    expected = reference_spans(
        deduplicate_by_id([*rows, (-3, passage[30:])]), length, keep_first
    )
    assert {row.row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected


def test_windows_with_hot_hash_are_removed_only_on_exact_byte_match(spark):
    texts_df = spark.createDataFrame(
        [(b"1", b"abcXabc"), (b"2", b"bcXYZ")], "id binary, data binary"
    )
    runs = repeats._compare_windows(
        texts_df, repeats._SearchContext(3, 2, False, None)
    ).collect()
    assert sorted(runs) == [(b"1", 0, 2), (b"1", 4, 1), (b"2", 0, 1)]


def test_removal_preserves_utf8_boundaries_and_unaffected_documents(spark):
    shared = "a passage that three documents have in common"
    rows = [
        (1, f"\ufffdne é{shared}é en\ufffd"),
        (2, f"two ĩ{shared}è stop"),
        (3, f" {shared}\n"),
    ]
    rows += [(4, None), (5, " "), (6, "own")]
    documents_df = make_documents_df(spark, rows)
    actual = sorted(remove_repeats(documents_df, 30).collect())
    assert [(row.text, row.n_chars) for row in actual[:2]] == [
        ("\ufffdne  en\ufffd", 8),
        ("two  stop", 9),
    ]
    assert actual[2:] == sorted(documents_df.where("doc_id > 3").collect())
    assert actual[0].spans == "mine"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_deduplication_report_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = deduplicate_by_id(
        queries.read_table(spark, data_dir, "documents").collect()
    )
    expected = []
    for doc_id, spans in reference_spans(texts, 400).items():
        deduped = data = texts[doc_id].encode()
        for start, end in reversed(spans):
            deduped = deduped[:start] + deduped[end:]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, queries.deduplicated_texts(spark, data_dir).collect()))
        == expected
    )


def test_deduplication_threshold_counts_bytes_not_words(spark, tmp_path):
    # Synthetic passages: 100 words in 399 bytes, and 41 words (220 characters) in 400 bytes.
    short = " ".join(str(i) for i in range(100, 200))
    long = "жщфы " * 40 + "ю" * 20
    texts = [f"<{short}>", f"[{short}]", f"<{long}>", f"[{long}]", prose(1, 200)]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(queries.deduplicated_texts(spark, str(tmp_path)).collect())
    expected_texts = [texts[0], texts[1], "<>", "[]", texts[4]]
    assert [row.n_bytes for row in actual] == [401, 401, 402, 402, len(texts[4])]
    assert [(row.n_removed, row.n_spans) for row in actual] == [
        (0, 0),
        (0, 0),
        (400, 1),
        (400, 1),
        (0, 0),
    ]
    assert [row.kept_sha256 for row in actual] == [
        hashlib.sha256(text.encode()).hexdigest() for text in expected_texts
    ]
