"""Turn raw documents into training batches in five stages, each reading the previous stage's output.

Every stage takes a session, the documents and the directory of the corpus tables. All but the last return
documents with all their columns. Rows with a null id are dropped, and the rest are deduplicated by id.
Every stage returns empty output for empty input and processes very long texts without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.llm.documents import deduplicate_by_id
from firmatlas.llm.jaccard import drop_near_duplicates
from firmatlas.llm.language import filter_by_language, train_language_profiles
from firmatlas.llm.packing import pack_batches
from firmatlas.llm.postings import decontaminate
from firmatlas.llm.queries import read_table, tokenizer_path
from firmatlas.llm.repeats import remove_repeats
from firmatlas.llm.runtime import Steps, stored
from firmatlas.llm.tokenizing import token_counts


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Null texts and texts without letters are dropped. If no document has a label, the result is empty.
    """
    return filter_by_language(docs, train_language_profiles(docs), min_score=0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Blank texts do not count as duplicates."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents that become empty as a result.

    The minimum passage length is 250 bytes, less than fifty words of typical prose. Null and empty texts are unchanged.
    """
    return remove_repeats(docs, min_length=250, keep_first=True)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a whole benchmark item or ten consecutive words of one. Keep null and empty texts."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence a bucket, batch and slot. An empty text yields only the end token."""
    return pack_batches(token_counts(deduplicate_by_id(docs), tokenizer_path()))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with Steps(spark) as steps:
        for _, stage in STAGES[:-1]:
            docs = steps.store(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return stored(last_stage(spark, docs, sf_dir))
