import pytest

import corpus_pipeline
from firmatlas.llm.runtime import stored
from tests.llm.corpus import edited, make_documents_df, prose

PASSAGE, QUESTION = prose(100, 51), prose(101, 14)
CLEAN_DOCS = [
    (i, prose(i, 150, language), language)
    for i, language in enumerate(["aa", "bb", "cc"] * 4)
]
# Synthetic defects for each stage to detect, plus edge cases that every stage must handle.
DIRTY_DOCS = [
    (20, None, "aa"),
    (21, "12 34 ?!", None),
    (22, CLEAN_DOCS[0][1], "aa"),
    (23, edited(CLEAN_DOCS[1][1], 1, 2), "bb"),
    (24, f"{prose(24, 200)}.\n{PASSAGE}", "aa"),
    (25, f"{PASSAGE}\n{prose(25, 200)}", None),
    (26, f"{prose(26, 100)} {QUESTION.upper()}?", "aa"),
    (27, prose(27, 20_000), "aa"),
    (None, prose(28, 50), "aa"),
    CLEAN_DOCS[2],
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_defects(spark, folder):
    input_df = stage_df = make_documents_df(spark, CLEAN_DOCS + DIRTY_DOCS)
    clean_rows = set(input_df.where("doc_id < 20").collect())
    texts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = stored(stage(spark, stage_df, folder))
        rows = sorted(stage_df.collect())
        assert stage_df.dtypes == input_df.dtypes
        assert [row for row in rows if row.doc_id < 20] == sorted(clean_rows)
        texts_by_stage.append(
            {row.doc_id: row.text for row in rows if row.doc_id >= 20}
        )
    assert list(map(list, texts_by_stage)) == [
        [22, 23, 24, 25, 26, 27],
        [24, 25, 26, 27],
        [24, 25, 26, 27],
        [24, 25, 27],
    ]
    assert (texts_by_stage[-1][24], texts_by_stage[-1][25]) == (
        f"{prose(24, 200)}.\n{PASSAGE}",
        f"\n{prose(25, 200)}",
    )
    packed_rows = corpus_pipeline.pack(spark, stage_df, folder).collect()
    assert {row.doc_id for row in packed_rows} == {row.doc_id for row in rows}
    assert {row.doc_id for row in packed_rows if row.piece} == {27}


def test_empty_corpus_returns_no_batches(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
