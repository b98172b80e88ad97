import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmatlas.llm import queries, simple8b
from firmatlas.llm.token_files import TokenFile, read_token_files, write_token_files
from firmatlas.llm.tokenizing import Encoder
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    deduplicate_by_id,
)

RUNS_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        st.integers(1, 300),
    )
)


def reference_token_ids(texts, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@settings(deadline=None, max_examples=60)
@given(
    RUNS_STRATEGY,
    st.sampled_from([1, 7, 1024]),
    st.sampled_from([0, 255, 2**32 - 1]),
    st.data(),
)
def test_simple8b_round_trips_any_range(runs, block_size, escape_threshold, data):
    ids = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    encoded = simple8b.encode(ids, block_size, escape_threshold)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert encoded.decode().tolist() == ids.tolist()
    assert encoded.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("selector", range(2, 15))
def test_simple8b_uses_densest_selector_for_bit_width(selector):
    ids = np.full(simple8b.COUNTS[selector], 2 ** simple8b.WIDTHS[selector] - 2)
    [word] = simple8b.encode(ids, escape_from=2**32 - 1).words.tolist()
    assert word >> 60 == selector


def test_escaping_outliers_reduces_packed_word_count():
    ids = np.tile([1] * 9 + [70_000], 100)
    assert len(simple8b.encode(ids, escape_from=3).words) < 0.6 * len(
        simple8b.encode(ids, escape_from=2**20).words
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        "a b\x85c  d's 's\n\n'll",
        "<|endof text|> <|startoftext|>x",
    ]
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    for suffix in ("", ".", ",", "..", "\u0301"):
        shuffled = random.Random(suffix).sample(letters, len(letters))
        texts.append(
            " ".join(
                f"{first}{suffix} {first}{second}{suffix}"
                for first, second in zip(letters, shuffled)
            )
        )
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
    ) as file:
        encoder = Encoder(file.read())
    expected = reference_token_ids(texts, name)
    for _ in ("new words", "remembered words"):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_edge_case_rows() + [
        (doc_id, prose(doc_id, doc_id)) for doc_id in range(60)
    ]
    output_dir = tmp_path / "token files"
    write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        queries.tokenizer_path(),
        end_id=2,
        file_ids=100,
    )
    written_files = sorted(output_dir.glob("*.s8b"))
    (output_dir / "tokens-of-a-lost-task.s8b").write_bytes(
        written_files[0].read_bytes()
    )
    expected, offset = [], 0
    for doc_id, ids in zip(
        deduplicate_by_id(rows), reference_token_ids(deduplicate_by_id(rows).values())
    ):
        expected.append((doc_id, offset, len(ids) + 1, [*ids, 2]))
        offset += len(ids) + 1
    assert len(written_files) > 1
    assert (
        sorted(map(tuple, read_token_files(spark, str(output_dir)).collect()))
        == expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, rows),
            str(output_dir),
            queries.tokenizer_path(),
            end_id=2,
        )
    with pytest.raises(ValueError, match="cut off"):
        TokenFile.from_bytes(written_files[0].read_bytes()[:-8])


def test_token_files_round_trip_empty_input(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), queries.tokenizer_path(), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_checksums_match_reference_token_ids(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = deduplicate_by_id(
        queries.read_table(spark, data_dir, "documents").collect()
    )
    token_arrays = [
        np.array([*ids, 2], "<u4") for ids in reference_token_ids(texts.values())
    ]
    offsets = np.cumsum([0, *map(len, token_arrays)]).tolist()
    expected = [
        (doc_id, offset, len(tokens), zlib.crc32(tokens.tobytes()))
        for doc_id, offset, tokens in zip(texts, offsets, token_arrays)
    ]
    assert (
        sorted(map(tuple, queries.token_file_checksums(spark, data_dir).collect()))
        == expected
    )
