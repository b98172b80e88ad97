import random
import re

import pytest

from firmatlas.llm import queries
from firmatlas.llm.postings import (
    build_index,
    measure_contamination,
    decontaminate,
    find_matches,
    find_overlaps,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    deduplicate_by_id,
    run_reference_sql,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(texts, items, window, slop):
    for doc_id, doc_words in (
        (doc_id, tokenize_words(text)) for doc_id, text in texts.items()
    ):
        for item_id, item_words in (
            (item_id and str(item_id), tokenize_words(text)) for item_id, text in items
        ):
            for offset in range(max(len(item_words) - window + 1, bool(item_words))):
                phrase = item_words[offset : offset + window]
                for start in (
                    pos for pos, word in enumerate(doc_words) if word == phrase[0]
                ):
                    candidates = enumerate(
                        doc_words[start : start + len(phrase) + slop], start + 1
                    )
                    ends = [
                        next((end for end, word in candidates if word == term), None)
                        for term in phrase
                    ]
                    if ends[-1]:
                        yield doc_id, item_id, offset, start, ends[-1]


@pytest.mark.parametrize("slop", [0, 2])
def test_index_lookup_matches_brute_force_scan(spark, slop):
    rng = random.Random(slop)

    def make_random_text(max_words):
        return rng.choice(" ,\n").join(
            rng.choices(["a", "B", "b", "é", "É", "7"], k=rng.randint(0, max_words))
        )

    rows = make_edge_case_rows() + [(i, make_random_text(40)) for i in range(60)]
    items = [(i, make_random_text(9)) for i in range(1, 14)]
    items += [
        (None, "GREATER version!"),
        (20, None),
        (21, "..."),
        (22, "last id"),
        (22, "the last"),
        (23, "no such"),
    ]
    index = build_index(make_documents_df(spark, rows), segment_bytes=300)
    matches_df = find_matches(
        index,
        spark.createDataFrame(items, ITEMS_SCHEMA).coalesce(1),
        4,
        slop,
        block_bytes=150,
    )
    expected = list(brute_force_matches(deduplicate_by_id(rows), items, 4, slop))
    assert sorted(map(tuple, matches_df.collect()), key=str) == sorted(
        expected, key=str
    )

    def summarize_matches(doc_id, text):
        doc_matches = [match for match in expected if match[0] == doc_id]
        hit_positions = {
            pos for *_, start, end in doc_matches for pos in range(start, end)
        }
        return (
            doc_id,
            len(tokenize_words(text)),
            len(hit_positions),
            sorted({match[1] for match in doc_matches} - {None}),
        )

    overlaps_df = find_overlaps(
        index,
        spark.createDataFrame(items, ITEMS_SCHEMA).coalesce(1),
        4,
        slop,
        block_bytes=150,
    )
    actual = sorted(map(tuple, measure_contamination(index, overlaps_df).collect()))
    assert actual == [
        summarize_matches(*row) for row in deduplicate_by_id(rows).items()
    ]


def test_repeated_matches_merge_into_one_overlap_row(spark):
    index = build_index(make_documents_df(spark, [(1, "la " * 2000)]))
    [row] = find_overlaps(
        index, spark.createDataFrame([(i, "la " * 50) for i in range(5)], ITEMS_SCHEMA)
    ).collect()
    assert (row.spans, row.item_ids) == ([(0, 2000)], list("01234"))


def test_phrase_does_not_match_across_documents(spark):
    documents_df = make_documents_df(
        spark, [(1, "one two"), (2, "one two"), (3, "two one!")], partitions=1
    )
    clean_df = decontaminate(
        documents_df, spark.createDataFrame([(1, "two one")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2]


def test_decontaminate_handles_empty_documents_or_benchmark(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []),
            spark.createDataFrame([(1, "one")], ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert (
        decontaminate(
            make_documents_df(spark, [(1, "one"), (2, None)]),
            spark.createDataFrame([], ITEMS_SCHEMA),
        ).count()
        == 2
    )


def test_benchmark_overlap_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    actual = sorted(map(tuple, queries.benchmark_overlap(spark, data_dir).collect()))
    assert actual == run_reference_sql("benchmark_overlap", data_dir)
    assert any(contaminated for *_, contaminated in actual)
