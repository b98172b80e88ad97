import hashlib
import random
import re
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col, expr, lit

from firmatlas.llm.queries import fingerprint_report
from firmatlas.llm.winnowing import (
    CHARACTERS,
    fingerprints,
    jaccard_similarity,
    shared_positions,
    window_minima,
    winnow,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    deduplicate_by_id,
)

SPARK_HASH_SEED = 42


def reference_fingerprints(text, k, window_size):
    """Compute fingerprints by brute force, hashing each k-gram and scanning each window independently."""
    words = re.findall(r"\S+", text or "", re.ASCII)
    token_hashes = [
        xxhash.xxh64_intdigest(word.lower().encode(), SPARK_HASH_SEED) for word in words
    ]
    kgrams = (
        (token_hashes[i : i + k] + [0] * k)[:k]
        for i in range(max(len(token_hashes) - k + 1, bool(token_hashes)))
    )
    hashes = [
        reduce(
            lambda acc, token_hash: (acc << 1 | acc >> 63) % 2**64 ^ token_hash, kgram
        )
        for kgram in kgrams
    ]
    hashes = [value - (value >> 63 << 64) for value in hashes]
    windows = (
        range(i, min(i + window_size, len(hashes)))
        for i in range(max(len(hashes) - window_size + 1, bool(hashes)))
    )
    return [
        (hashes[i], i)
        for i in sorted(
            {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
        )
    ]


@pytest.mark.parametrize("k, window", [(5, 8), (1, 1), (2, 3)])
def test_fingerprints_match_reference(spark, k, window):
    rows = (
        make_edge_case_rows()
        + [(size, prose(size, size)) for size in range(45)]
        + [(50, "no " * 40), (51, "a b " * 30)]
    )
    actual = [
        (doc_id, list(map(tuple, fingerprint)))
        for doc_id, fingerprint in fingerprints(
            make_documents_df(spark, rows), k, window
        ).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, reference_fingerprints(text, k, window)) for doc_id, text in rows),
        key=str,
    )


def test_window_minima_selects_rightmost_hash_on_ties(spark):
    [[minima]] = (
        spark.range(1).select(window_minima(lit([4, 1, 1, 9, 9, 9, 9]), 3)).collect()
    )
    assert minima == [(1, 2), (9, 5), (9, 6)]


def test_locates_shared_passage_at_guarantee_threshold(spark):
    rng = random.Random(0)

    def generate_words(count):
        return [str(rng.random()) for _ in range(count)]

    rows = [(prefix_length, generate_words(12)) for prefix_length in range(40)]
    rows = [
        (
            n,
            " ".join(generate_words(n) + passage + generate_words(9)),
            " ".join(generate_words(7) + passage + generate_words(n)),
        )
        for n, passage in rows
    ]
    pairs_df = spark.createDataFrame(rows, "before int, left string, right string")
    fingerprints_df = pairs_df.withColumns(
        {side: winnow(col(side), k=5, window=8) for side in ("left", "right")}
    )
    for prefix_length, matches in fingerprints_df.select(
        "before", shared_positions(col("left"), col("right"))
    ).collect():
        assert matches and all(
            0 <= left_pos - prefix_length == right_pos - 7 < 8
            for left_pos, right_pos in matches
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = prose(1, 300)
    rows = [
        (text, other_text)
        for other_text in (
            text.upper().replace(" ", ", "),
            text[:1000],
            prose(2, 300, "cc"),
        )
    ]
    rows += [("", None), ("a", "")]
    pairs_df = spark.createDataFrame(rows, "left string, right string")
    fingerprints_df = pairs_df.select(
        *(
            winnow(col(side), 20, 10, CHARACTERS).alias(side)
            for side in pairs_df.columns
        )
    )
    similarities = [
        value
        for [value] in fingerprints_df.select(
            jaccard_similarity(col("left"), col("right"))
        ).collect()
    ]
    assert similarities == [1, pytest.approx(1000 / len(text), abs=0.1), 0, 1, 0]


def test_fingerprints_handle_empty_input_and_use_no_python_udf_or_shuffle(spark):
    fingerprints_df = fingerprints(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert fingerprints_df.collect() == []
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("count", [0, 1, 200])
def test_report_similarities_match_serialized_fingerprints(spark, count):
    def reference_jaccard(*serialized_fingerprints: str) -> float:
        left, right = (
            {entry.split("@")[0] for entry in fingerprint.split()}
            for fingerprint in serialized_fingerprints
        )
        return len(left & right) / len(left | right) if left | right else 1

    rows = [
        (7 * i, f"{prose(i // 3, 60)} {prose(i, 30)}") for i in range(200, 200 + count)
    ]
    rows += make_edge_case_rows() * (count > 1)
    texts = deduplicate_by_id(rows)
    report_rows = sorted(
        fingerprint_report(
            make_documents_df(spark, rows), expr("text || next_text")
        ).collect()
    )
    assert [row.doc_id for row in report_rows] == list(texts)
    for row, next_row in zip(report_rows, report_rows[1:] + report_rows[:1]):
        assert (
            row.edited_sha256
            == hashlib.sha256(
                (texts[row.doc_id] + texts[next_row.doc_id]).encode()
            ).hexdigest()
        )
        assert row.near_next == reference_jaccard(row.fingerprint, next_row.fingerprint)
        assert row.near_edited == reference_jaccard(
            row.fingerprint, row.edited_fingerprint
        )
        positions = [int(entry.split("@")[1]) for entry in row.fingerprint.split()]
        assert all(
            0 < current - previous <= 8
            for previous, current in zip([-1, *positions], positions)
        )
