import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmatlas.llm import queries
from firmatlas.llm.packing import optimal_widths, pack_batches
from firmatlas.llm.tokenizing import token_counts
from tests.llm.corpus import make_documents_df, make_edge_case_rows, deduplicate_by_id

LENGTHS_SCHEMA = "doc_id long, n_tokens long, bucket string, count string"


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_widths_minimize_padding(histogram, max_buckets):
    def total_padded_length(widths):
        return sum(
            count * min(width for width in widths if width >= size)
            for size, count in histogram.items()
        )

    sizes, counts = np.array(sorted(histogram.items())).T
    widths = optimal_widths(sizes, counts, max_buckets)
    candidates = (
        (*smaller, sizes[-1])
        for k in range(max_buckets)
        for smaller in combinations(sizes[:-1], k)
    )
    assert len(widths) <= max_buckets
    assert total_padded_length(widths) == min(map(total_padded_length, candidates))


def test_packs_every_token_once_into_full_batches(spark):
    rng = random.Random(1)
    lengths = {
        doc_id: 17 if doc_id % 3 == 0 else rng.randint(1, 150) for doc_id in range(600)
    } | {600: 5000}
    edge_cases = [(None, 5), (700, None), (701, 0), (0, 3), (0, 17)]
    lengths_df = spark.createDataFrame(
        [(*row, "mine", None) for row in [*lengths.items(), *edge_cases]],
        LENGTHS_SCHEMA,
    )
    rows = sorted(
        pack_batches(
            lengths_df, max_length=64, buckets=4, token_budget=200, lane_rows=20
        ).collect()
    )
    packed_counts = defaultdict(int)
    batches = defaultdict(list)
    for row in rows:
        assert row.start == packed_counts[row.doc_id] == 64 * row.piece
        packed_counts[row.doc_id] += row.n_tokens
        batches[row.batch_id].append(row)
    assert packed_counts == lengths
    assert sorted(batches) == list(range(len(batches)))
    widths = optimal_widths(
        *np.unique([row.n_tokens for row in rows], return_counts=True), 4
    )
    assert all(
        row.padded_length == widths[row.bucket] == widths[widths >= row.n_tokens][0]
        for row in rows
    )
    for batch_id, batch_rows in batches.items():
        [width] = {row.padded_length for row in batch_rows}
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length != width
        )
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert (
            len(batch_rows) == 200 // width
            or is_last_in_bucket
            and len(batch_rows) < 200 // width
        )
    assert sorted(pack_batches(lengths_df.repartition(5), 64, 4, 200).collect()) == rows


def test_empty_input_returns_no_batches(spark):
    assert pack_batches(spark.createDataFrame([], LENGTHS_SCHEMA)).collect() == []


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="budget"):
        pack_batches(
            spark.createDataFrame([], LENGTHS_SCHEMA), max_length=100, token_budget=99
        )


def test_blank_texts_count_as_one_end_token(spark):
    counts = token_counts(
        make_documents_df(spark, make_edge_case_rows()), queries.tokenizer_path()
    ).collect()
    assert len(counts) == len(make_edge_case_rows())
    assert {doc_id for doc_id, count in counts if count == 1} == {
        -(2**63),
        -5,
        1001,
        1007,
    }


def test_training_batches_contain_every_corpus_token_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    texts = deduplicate_by_id(
        queries.read_table(spark, data_dir, "documents").collect()
    )
    packed_counts = Counter()
    for row in queries.training_batches(spark, data_dir).collect():
        packed_counts[row.doc_id] += row.n_tokens
    assert packed_counts == {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in texts.items()
    }
