"""Build training batches using length buckets that minimise padding.

Every sequence is padded to the width of its bucket. Dynamic programming over the length histogram finds the
widths with the least total padding, and each bucket is then split into batches that fit a token budget.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, row_number, shiftright, size, xxhash64

from firmatlas.llm.arrays import lengths_to_offsets
from firmatlas.llm.runtime import stored

ROWS_PER_SHARD = 20_000


def optimal_widths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Return at most ``buckets`` ascending widths that minimise padding for a histogram of ascending lengths.

    Ties are broken in favour of smaller widths.
    """
    buckets = min(buckets, len(lengths))
    cum_counts = lengths_to_offsets(counts)
    # min_cost[k, j]: the minimum token count, including padding, for the j shortest lengths in k buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    best_split = np.zeros_like(min_cost)
    for stop, width in enumerate(lengths, 1):
        costs = min_cost[:-1, :stop] + width * (cum_counts[stop] - cum_counts[:stop])
        min_cost[1:, stop], best_split[1:, stop] = costs.min(axis=1), costs.argmin(
            axis=1
        )
    widths, stop = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        widths.append(lengths[stop - 1])
        stop = best_split[bucket, stop]
    return np.array(widths[::-1], np.int64)


def pack_batches(
    doc_lengths: DataFrame,
    max_length: int = 4096,
    buckets: int = 32,
    token_budget: int = 65_536,
    lane_rows: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Assign every token in ``doc_lengths`` (``doc_id``, ``n_tokens``) to a batch, returning one row per sequence.

    A document longer than ``max_length`` is split into sequences indexed by ``piece``, each covering ``n_tokens``
    tokens from ``start``. ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` give the batch assignment.
    No padded batch exceeds the budget, and only a bucket's last batch can be partial. Sequences are ordered by a
    hash of the id, so the result depends neither on the partitioning nor on ``lane_rows`` (target rows per shard).

    Rows with a null id or no tokens are dropped, ids are deduplicated by keeping the maximum length,
    other columns are ignored, and empty input returns no rows.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and the token budget must hold a sequence of max_length"
        )
    sequences = stored(_split_into_sequences(doc_lengths, max_length))
    histogram = sorted(
        sequences.groupBy("n_tokens").count().collect()
    )  # at most max_length rows
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    widths = optimal_widths(lengths, counts, buckets)
    bucket_counts = np.diff(
        lengths_to_offsets(counts)[np.searchsorted(lengths, widths, "right")], prepend=0
    )
    batch_offsets = lengths_to_offsets(-(-bucket_counts // (token_budget // widths)))

    widths_col = lit(widths.tolist()).cast("array<long>")
    bucket = size(F.filter(widths_col, lambda width: width < col("n_tokens")))
    shard_bits = max(1, (int(bucket_counts.max(initial=0)) // lane_rows).bit_length())
    ranked = _rank_within_buckets(
        sequences.withColumn("bucket", bucket), shard_bits
    ).withColumns(
        {
            "padded_length": get(widths_col, "bucket"),
            "first_batch": get(lit(batch_offsets.tolist()), "bucket"),
        }
    )
    batch_size = f"({token_budget} DIV padded_length)"
    return ranked.selectExpr(
        *sequences.columns,
        "bucket",
        "padded_length",
        f"first_batch + rank DIV {batch_size} AS batch_id",
        f"int(rank % {batch_size}) AS slot",
    )


def _split_into_sequences(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    documents = doc_lengths.where("doc_id IS NOT NULL AND n_tokens > 0").groupBy(
        "doc_id"
    )
    return (
        documents.agg(F.max("n_tokens").cast("long").alias("total"))
        .selectExpr(
            "*", f"posexplode(sequence(0L, total - 1, {max_length}L)) AS (piece, start)"
        )
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            f"least(total - start, {max_length}) AS n_tokens",
        )
    )


def _rank_within_buckets(sequences: DataFrame, shard_bits: int) -> DataFrame:
    """Rank each bucket's sequences from 0 in hash order, sharding by hash range to spread a bucket across tasks."""
    sharded = sequences.withColumn("draw", xxhash64("doc_id", "piece"))
    sharded = sharded.withColumn("lane", shiftright("draw", 64 - shard_bits))
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane")) - col(
        "count"
    )
    shard_offsets = (
        sharded.groupBy("bucket", "lane")
        .count()
        .select("bucket", "lane", offset.alias("earlier"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("bucket", "lane").orderBy("draw", "doc_id", "piece")
    )
    return sharded.join(shard_offsets, ["bucket", "lane"]).withColumn(
        "rank", col("earlier") + rank_in_shard - 1
    )
