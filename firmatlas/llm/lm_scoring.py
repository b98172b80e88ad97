"""Score each document with a log-bilinear language model trained on the same corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The network predicts each
token's *unit*: the end token, a frequent word, or the spelling class of any other word. Within a class, words use
add-one smoothed frequencies, with one slot reserved for unseen words. The model is therefore normalised over the
full vocabulary, which grows with the corpus and stays in a distributed table; only the network is broadcast.

Documents are tokenized once into materialized blocks, each with a local vocabulary. Counts are pre-aggregated per
block and word, so the most frequent word skews a shuffle no more than any other word found in most blocks. The
blocks themselves are never shuffled: word counts are routed to their partitions instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from firmatlas.llm.arrays import as_lists, lengths_to_offsets, segment_sums
from firmatlas.llm.log_bilinear import END, LogBilinear
from firmatlas.llm.runtime import (
    Batches,
    Columns,
    Settled,
    Steps,
    map_partitions,
    map_slices,
    stored,
)
from firmatlas.llm.words import WHITE_SPACE_LOWER_TABLE, Texts, Words
from firmatlas.sources.storage import WIDE_ROW_WRITE_OPTIONS

BLOCK_SCHEMA = """doc_ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary,
    words array<binary>, classes array<short>, counts array<int>"""

_END_WORD = b""
_AVERAGING_CHUNK_SIZE = 8192


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. ``averagings`` is the number of parameter averaging rounds in the single epoch."""

    frequent_words: int = 767
    spelling_classes: int = 256
    context: int = 2
    dimensions: int = 16
    averagings: int = 2
    block_bytes: int = 6 << 20


@dataclass(frozen=True)
class WordModel:
    """The network, its ``shortlist`` (end token and frequent words), and the add-one smoothed total per class."""

    network: LogBilinear
    shortlist: list[bytes]
    class_totals: np.ndarray
    train_tokens: int
    distinct_tokens: int


def score_texts(
    documents: DataFrame, held_out: Column | None = None, settings=ModelSettings()
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    text's log10 probability under an add-one unigram baseline (``base_score``) and under the model (``score``).
    Null or empty text is scored as a single end token. Null and duplicate ids pass through, duplicate rows each
    count in training, and other columns are ignored. Without training rows, scores come from the untrained model.
    Long texts are not truncated, and empty input returns no rows.
    """
    held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = documents.select(
        col("doc_id").cast("long"), "text", held_out.alias("held_out")
    )
    with Steps(documents.sparkSession) as steps:
        tokenized = map_slices(
            texts,
            partial(_tokenize_block, settings.spelling_classes),
            BLOCK_SCHEMA,
            limit=settings.block_bytes,
        )
        blocks = steps.settle(
            tokenized.withColumn("block", monotonically_increasing_id()),
            WIDE_ROW_WRITE_OPTIONS,
        )
        word_counts = blocks.rows.selectExpr(
            "inline(arrays_zip(words, classes, counts)) AS (word, class, count)"
        )
        vocabulary = steps.store(
            word_counts.where("count > 0")
            .groupBy("word", "class")
            .agg(F.sum("count").alias("count"))
        )
        model = _trained(_init_model(vocabulary, settings), blocks.rows, settings)
        model_bc = documents.sparkSession.sparkContext.broadcast(model)
        schema = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
            base_score double, score double"""
        return stored(
            map_partitions(
                _with_counts(blocks, vocabulary),
                partial(_score_blocks, model_bc),
                schema,
            )
        )


def _with_counts(blocks: Settled, vocabulary: DataFrame) -> DataFrame:
    """Add the indices of each block's words seen in training (``known``) and their global counts (``totals``)."""
    block_words = blocks.rows.selectExpr(
        "home", "block AS counted", "posexplode(words) AS (number, word)"
    )
    counts = (
        blocks.route(block_words.join(vocabulary.hint("shuffle_hash"), "word"))
        .groupBy("home", "counted")
        .agg(expr("collect_list(struct(number, count)) AS found"))
        .selectExpr(
            "home AS address",
            "counted",
            "found.number AS known",
            "found.count AS totals",
        )
    )
    # Use BETWEEN because an equality would make block a second join key, and Spark would reshuffle on both keys.
    join_condition = expr("home = address AND block BETWEEN counted AND counted")
    return blocks.rows.drop("counts").join(
        counts.hint("shuffle_hash"), join_condition, "left"
    )


def _tokenize_block(classes: int, rows: pa.RecordBatch) -> Columns:
    words = Words.of(rows["text"], WHITE_SPACE_LOWER_TABLE)
    vocabulary = pa.concat_arrays(
        [pa.array([_END_WORD], pa.large_binary()), words.vocabulary]
    )
    tokens = np.insert(words.ids + 1, words.offsets[1:], END)
    lengths = words.counts + 1
    train_mask = np.repeat(~rows["held_out"].to_numpy(zero_copy_only=False), lengths)
    return {
        "doc_ids": as_lists(rows["doc_id"], [0, len(rows)]),
        "held_out": as_lists(rows["held_out"], [0, len(rows)]),
        "lengths": [lengths],
        "tokens": [tokens.astype("<i4").tobytes()],
        "words": as_lists(vocabulary, [0, len(vocabulary)]),
        "classes": as_lists(
            Texts.of(pc.binary_slice(vocabulary, -2)).hashes() % classes,
            [0, len(vocabulary)],
        ),
        "counts": as_lists(
            np.bincount(tokens[train_mask], minlength=len(vocabulary)),
            [0, len(vocabulary)],
        ),
    }


def _init_model(vocabulary: DataFrame, settings: ModelSettings) -> WordModel:
    """Build the untrained model, collecting only the top words and one row per spelling class to the driver."""
    top_words = vocabulary.orderBy(length("word") > 0, desc("count"), "word").take(
        settings.frequent_words + 1
    )
    n_tokens, n_words = np.zeros((2, settings.spelling_classes), np.int64)
    for class_id, *totals in (
        vocabulary.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        n_tokens[class_id], n_words[class_id] = totals
    train_tokens = int(n_tokens.sum())
    distinct_tokens = int(n_words.sum())
    for _, class_id, count in top_words:
        n_tokens[class_id], n_words[class_id] = (
            n_tokens[class_id] - count,
            n_words[class_id] - 1,
        )
    shortlist = {_END_WORD: 0} | {bytes(word): count for word, _, count in top_words}
    network = LogBilinear.untrained(
        np.append([*shortlist.values()], n_tokens),
        settings.context,
        settings.dimensions,
    )
    return WordModel(
        network, list(shortlist), n_tokens + n_words + 1, train_tokens, distinct_tokens
    )


def _trained(model: WordModel, blocks: DataFrame, settings: ModelSettings) -> WordModel:
    """Train one replica per task and average the replicas, weighted by token count.

    Replicas trained from random weights diverge and average poorly, so warm-start the model on one block first.
    """
    blocks = blocks.where("array_contains(held_out, false)").drop("doc_ids", "counts")
    first_block = blocks.agg(F.min("block")).first()[0]
    round_id = pmod(xxhash64("block"), lit(settings.averagings))
    for block_filter in [
        col("block") == first_block,
        *(round_id == i for i in range(settings.averagings)),
    ]:
        model_bc = blocks.sparkSession.sparkContext.broadcast(model)
        schema = "part int, tokens double, state array<float>"
        replicas = map_partitions(
            blocks.where(block_filter), partial(_train_replica, model_bc), schema
        )
        chunks = dict(
            replicas.groupBy("part")
            .agg(Summarizer.mean(array_to_vector("state"), col("tokens")))
            .collect()
        )
        if chunks:
            state = np.concatenate(
                [chunks[chunk_id].toArray() for chunk_id in sorted(chunks)]
            )
            model = replace(model, network=model.network.with_state(state))
    return model


@dataclass(frozen=True)
class _Block:
    """A decoded block, with the unit of each vocabulary word and the unit and context of each token."""

    row: pa.RecordBatch
    lengths: np.ndarray
    tokens: np.ndarray
    word_units: np.ndarray
    units: np.ndarray
    contexts: np.ndarray

    @classmethod
    def each(cls, batches: Batches, model: WordModel) -> Iterator["_Block"]:
        shortlist = pa.array(model.shortlist, pa.binary())
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            shortlist_idx = pc.index_in(row["words"].flatten(), shortlist)
            word_units = pc.coalesce(
                shortlist_idx, pc.add(row["classes"].flatten(), len(shortlist))
            ).to_numpy()
            lengths = row["lengths"].flatten().to_numpy()
            tokens = np.frombuffer(row["tokens"][0].as_buffer(), "<i4")
            units = word_units[tokens]
            yield cls(
                row,
                lengths,
                tokens,
                word_units,
                units,
                model.network.contexts(units, lengths),
            )


def _train_replica(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    network = shared.value.network.with_state(shared.value.network.state)
    n_tokens = 0
    for block in _Block.each(batches, shared.value):
        train_mask = np.repeat(
            ~block.row["held_out"].flatten().to_numpy(zero_copy_only=False),
            block.lengths,
        )
        rng = np.random.default_rng(block.row["block"][0].as_py())
        network.learn(block.contexts[train_mask], block.units[train_mask], rng)
        n_tokens += int(train_mask.sum())
    if n_tokens:
        offsets = np.append(
            np.arange(0, network.state.size, _AVERAGING_CHUNK_SIZE), network.state.size
        )
        chunk_ids = np.arange(len(offsets) - 1)
        yield {
            "part": chunk_ids,
            "tokens": [float(n_tokens)] * len(chunk_ids),
            "state": as_lists(network.state.ravel(), offsets),
        }


def _score_blocks(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    model = shared.value
    for block in _Block.each(batches, model):
        counts = np.zeros(len(block.word_units), np.int64)
        offsets = lengths_to_offsets(block.lengths)
        counts[block.row["known"].flatten().to_numpy()] = (
            block.row["totals"].flatten().to_numpy()
        )
        spelling_class = block.word_units - len(model.shortlist)
        in_class_log_probs = np.log10(
            (counts + 1) / model.class_totals[spelling_class.clip(0)]
        ) * (spelling_class >= 0)
        unit_log_probs = model.network.log_probabilities(
            block.contexts, block.units
        ) / np.log(10)
        unigram_log_probs = np.log10(
            (counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
        )
        yield {
            "doc_id": block.row["doc_ids"].flatten(),
            "held_out": block.row["held_out"].flatten(),
            "n_tokens": block.lengths,
            "n_known": segment_sums((counts > 0)[block.tokens], offsets),
            "train_tokens": np.full(len(block.lengths), model.train_tokens),
            "base_score": segment_sums(unigram_log_probs[block.tokens], offsets),
            "score": segment_sums(
                unit_log_probs + in_class_log_probs[block.tokens], offsets
            ),
        }
