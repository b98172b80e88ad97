"""Check that no operator truncates a synthetic 20 MB text by placing the content under test at its end."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, size
from tokenizers import Tokenizer

from firmatlas.llm import queries
from firmatlas.llm.language import identify_languages, train_language_profiles
from firmatlas.llm.quality import text_statistics
from firmatlas.llm.repeats import repeated_spans
from firmatlas.llm.runtime import stored
from firmatlas.llm.winnowing import fingerprints, shared_positions, winnow
from tests.llm.corpus import make_documents_df, prose

TEXT_SUFFIX = " ".join(f"last{i}" for i in range(100))


@pytest.fixture(scope="module")
def words() -> list[str]:
    """Generate long words so the text reaches its target size without taking minutes to process."""
    vocabulary = [prose(seed, 4).replace(" ", "") for seed in range(5000)]
    return random.Random(0).choices(vocabulary, k=1_000_000) + TEXT_SUFFIX.split()


@pytest.fixture(scope="module")
def text(words) -> str:
    joined = " ".join(words)
    assert len(joined) > 20_000_000
    return joined


@pytest.fixture
def table(spark, tmp_path):
    """Return a helper that writes columns to a Parquet table in ``tmp_path`` and reads it back as a DataFrame."""

    def create_table(name: str, **columns: list):
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        return queries.read_table(spark, str(tmp_path), name)

    return create_table


def test_extraction_keeps_last_paragraph(spark, table, tmp_path, words):
    paragraphs = [
        " ".join(words[start : start + 150]) + "."
        for start in range(0, len(words), 150)
    ]
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    html = f'<body><nav><a href="/">Home</a></nav><article>{article}</article><footer>Imprint</footer></body>'
    table("pages", page_id=[1], url=["https://example.com/"], html=[html])
    [page] = queries.page_texts(spark, str(tmp_path)).collect()
    assert zlib.crc32(page.text.encode()) == zlib.crc32(
        "\n\n".join(paragraphs).encode()
    )


def test_detects_repeated_span_at_end_of_text(table, text):
    actual = repeated_spans(
        table("documents", doc_id=[1, 2], text=[text, TEXT_SUFFIX])
    ).collect()
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in actual}
    assert spans == {
        1: [(len(text) - len(TEXT_SUFFIX), len(text))],
        2: [(0, len(TEXT_SUFFIX))],
    }


def test_fingerprints_match_suffix_and_full_text(table, text, words):
    fingerprints_df = stored(fingerprints(table("documents", doc_id=[1], text=[text])))
    text_fp = col("fingerprint")
    suffix_fp = winnow(lit(TEXT_SUFFIX))
    matches, n_suffix_entries, n_self_matches, n_text_entries = fingerprints_df.select(
        shared_positions(suffix_fp, text_fp),
        size(suffix_fp),
        size(shared_positions(text_fp, text_fp)),
        size(text_fp),
    ).first()
    assert [text_pos - suffix_pos for suffix_pos, text_pos in matches] == [
        len(words) - 100
    ] * n_suffix_entries
    assert n_suffix_entries > 0 and n_self_matches == n_text_entries > len(words) / 8


def test_language_model_scores_every_token(spark, table, tmp_path, text, words):
    table("documents", doc_id=[2], text=[text])
    [row] = queries.language_model_scores(spark, str(tmp_path)).collect()
    counts = Counter([*words, None])
    expected = math.fsum(
        count * math.log10((count + 1) / (counts.total() + len(counts) + 1))
        for count in counts.values()
    )
    assert row.n_tokens == row.n_known == counts.total()
    assert row.base_score == pytest.approx(expected) and -math.inf < row.score < 0


def test_detects_language_change_at_end_of_text(spark, table, text):
    examples = [
        (i, prose(i, 200, lang), lang) for i, lang in enumerate(["aa", "bb", "cc"])
    ]
    documents_df = table("documents", doc_id=[1], text=[f"{text} {prose(1, 50, 'cc')}"])
    [row] = identify_languages(
        documents_df, train_language_profiles(make_documents_df(spark, examples))
    ).collect()
    assert (row.lang_pred, row.spans[-1].lang, row.spans[-1].start) == (
        "aa",
        "cc",
        len(text) + 1,
    )


def test_token_files_and_batches_contain_every_token(
    spark, table, tmp_path, text, words
):
    # The tokenizer never merges across a space, so the text can be encoded in chunks that start with a space.
    chunks = [
        " " * bool(start) + " ".join(words[start : start + 5000])
        for start in range(0, len(words), 5000)
    ]
    encodings = Tokenizer.from_file(queries.tokenizer_path()).encode_batch_fast(
        chunks, add_special_tokens=False
    )
    ids = np.concatenate(
        [*(encoding.ids for encoding in encodings), [queries.END_ID]]
    ).astype("<u4")
    table("documents", doc_id=[1], text=[text])
    assert queries.token_file_checksums(spark, str(tmp_path)).collect() == [
        (1, 0, len(ids), zlib.crc32(ids))
    ]
    sequences = sorted(
        queries.training_batches(spark, str(tmp_path))
        .select("start", "n_tokens")
        .collect()
    )
    assert sequences == [
        (start, min(4096, len(ids) - start)) for start in range(0, len(ids), 4096)
    ]


def test_jaccard_join_uses_all_shingles(spark, table, tmp_path, text, words):
    versions = [
        text,
        text.removesuffix(TEXT_SUFFIX),
        " ".join(words[: len(words) // 2]),
    ]
    table("documents", doc_id=[1, 2, 3], text=versions)
    actual = sorted(queries.jaccard_classes(spark, str(tmp_path)).collect())
    assert [row.component_id for row in actual] == [1, 1, 3]
    assert actual[0].n_shingles == len(set(zip(words, words[1:], words[2:])))


def test_detects_benchmark_item_at_end_of_text(spark, table, tmp_path, text, words):
    table("documents", doc_id=[1], text=[text])
    table("benchmark", item_id=[7], text=[TEXT_SUFFIX])
    [row] = queries.benchmark_overlap(spark, str(tmp_path)).collect()
    assert (row.n_words, row.n_hit, row.n_items) == (len(words), 100, 1)


def test_quality_statistics_count_digits_in_suffix(table, text, words):
    [row] = text_statistics(table("documents", doc_id=[1], text=[text])).collect()
    assert (row[1], row[8]) == pytest.approx(
        (len(words), sum(map(str.isdigit, TEXT_SUFFIX)) / len(text))
    )
