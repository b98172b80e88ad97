"""Queries that run each operator with production parameters on a corpus stored as a folder of Parquet tables."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from firmatlas.llm.documents import deduplicate_by_id
from firmatlas.llm.extraction import extract_text
from firmatlas.llm.jaccard import cluster_near_duplicates
from firmatlas.llm.language import identify_languages, train_language_profiles
from firmatlas.llm.lm_scoring import score_texts
from firmatlas.llm.packing import pack_batches
from firmatlas.llm.periodic_runs import find_periodic_runs
from firmatlas.llm.postings import build_index, measure_contamination, find_overlaps
from firmatlas.llm.prefix_trie import build_prefix_trie, end_digests
from firmatlas.llm.quality import learn_rules, score_quality
from firmatlas.llm.repeats import split_on_repeats
from firmatlas.llm.successors import with_successors
from firmatlas.llm.token_files import read_token_files, write_token_files
from firmatlas.llm.tokenizing import token_counts
from firmatlas.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from firmatlas.llm.winnowing import jaccard_similarity, winnow, written
from firmatlas.sources.storage import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
GOOD_QUALITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the production tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate selecting one of ``num_folds`` deterministic, evenly distributed folds by ``doc_id`` hash."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def statement(query_name: str) -> str:
    """Load the equivalent DuckDB SQL for a query, used to test its results against a second engine."""
    return (files(__package__) / f"{query_name}.sql").read_text(encoding="utf-8")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once in the corpus."""
    return split_on_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text"), min_length=400
    ).selectExpr(
        "row.doc_id",
        "bigint(coalesce(octet_length(row.text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(binary(array_join(pieces, '')), 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's log10 probability using models trained on six of seven document folds."""
    return score_texts(read_table(spark, folder, "documents"), held_out=in_fold(2, 7))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans using profiles trained on 75% of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions_df = identify_languages(
        documents, train_language_profiles(documents.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read them back to get each document's offset and checksum."""
    output_dir = str(create_scratch_folder(spark))
    write_token_files(
        read_table(spark, folder, "documents"), output_dir, tokenizer_path(), END_ID
    )
    documents = read_token_files(spark, output_dir, as_bytes=True)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a bucket, batch and slot to each sequence in the tokenized corpus."""
    return pack_batches(
        token_counts(
            deduplicate_by_id(read_table(spark, folder, "documents")), tokenizer_path()
        )
    )


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    index = build_index(read_table(spark, folder, "documents"))
    overlaps_df = find_overlaps(
        index, read_table(spark, folder, "benchmark"), window=10
    )
    return measure_contamination(index, overlaps_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using rules trained on 80% of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    ensemble = learn_rules(
        documents, read_table(spark, folder, "labels").where(~held_out)
    )
    prediction = (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    return score_quality(documents, ensemble).select(
        "doc_id", held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block pages by longest matching rule, falling back to character models of the rule-matched URLs."""
    return classify_urls(read_table(spark, folder, "pages"), URL_RULES)


def fingerprint_report(documents: DataFrame, edited_text: Column) -> DataFrame:
    """Fingerprint each text and report its similarity to an edited version and to the next document.

    ``edited_text`` may reference ``text``, ``n_chars`` and ``next_text``. Each text is fingerprinted in full within
    a single row, regardless of length. See ``with_successors`` for edge cases.
    """
    pairs_df = with_successors(documents, own=winnow(col("text"))).withColumn(
        "n_chars", length("text")
    )
    edited_df = pairs_df.withColumn("edited_text", edited_text).withColumn(
        "edited", winnow(col("edited_text"))
    )
    return edited_df.select(
        "doc_id",
        col("n_chars").cast("long"),
        sha2("edited_text", 256).alias("edited_sha256"),
        written(col("own")).alias("fingerprint"),
        written(col("edited")).alias("edited_fingerprint"),
        jaccard_similarity(col("own"), col("edited")).alias("near_edited"),
        jaccard_similarity(col("own"), col("next_own")).alias("near_next"),
        size("own").alias("n_hashes"),
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count, highest-exponent run, and hashes of its runs and collapsed text."""
    # Cross-multiply to compare exponents exactly. Ties keep the first run in the list.
    best_run_sql = "if(best IS NULL OR run.length * best.period > best.length * run.period, run, best)"
    run_lines_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    runs_df = find_periodic_runs(documents, min_words=6, min_exponent=4)
    return runs_df.selectExpr(
        "*", f"aggregate(runs, get(runs, 0), (best, run) -> {best_run_sql}) AS top"
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "top.*",
        "1000 * top.length div top.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each node of the conversation prefix trie with a digest of the conversations that end there."""
    nodes_df, ends_df = build_prefix_trie(turns, conv_ids)
    report_df = nodes_df.join(
        end_digests(ends_df).hint("shuffle_hash"), ["conv_id", "depth"], "left"
    )
    return report_df.withColumn(
        "ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256))
    )
