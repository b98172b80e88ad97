"""Document normalization and deduplication for the operators that compare documents with each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return documents_df.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def deduplicate_by_id(documents_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all columns.

    Rows with a null id are dropped. Among duplicates, the row with the lexicographically greatest text is kept,
    with a hash of the row as the tiebreaker. If there are no duplicates, only the ids are shuffled.
    """
    valid_df = documents_df.where("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_df
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        desc("row.text"), xxhash64(to_json("row"))
    )
    ranked_df = valid_df.select(struct("*").alias("row")).withColumn(
        "place", row_number().over(dedup_window)
    )
    return ranked_df.where("place = 1").select("row.*")


def with_shuffle_join_hint(results_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join between the texts and a narrow table with at most one row per document.

    The table grows with the corpus, so it should not be broadcast based on its compressed size. Building a hash
    table per partition instead also avoids sorting the texts.
    """
    return results_df.hint("shuffle_hash")
