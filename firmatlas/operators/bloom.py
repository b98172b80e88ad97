"""A DataFrame-backed Bloom filter, for prefiltering a large table by a key set too large to broadcast.

Each key sets four bits of one 64-bit word, so a probe is a single lookup. The number of words is fixed, which
bounds the broadcast size; more keys only increase the false positive rate.
"""

from pyspark.sql import DataFrame

from firmatlas.functions.expressions import named

# Gives a false positive rate of about 1 in 30 with 16 million keys.
FILTER_WORDS = 1 << 21


def bloom_filter(
    df: DataFrame, key_hash: str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Build a Bloom filter of at most ``num_words`` rows from a column of 64-bit hashes."""
    by_word = df.groupBy(*named(filter_word=_word_index(key_hash, num_words)))
    return by_word.agg(*named(filter_bits=f"bit_or({_bit_mask(key_hash)})"))


def split_by_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, key_hash: str, num_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, without shuffling it."""
    probed_df = df.selectExpr("*", f"{_word_index(key_hash, num_words)} AS filter_word")
    probed_df = probed_df.join(bloom_df.hint("broadcast"), "filter_word", "left")
    might_contain = f"({_bit_mask(key_hash)} & ~coalesce(filter_bits, 0)) = 0"
    return probed_df.where(might_contain).select(df.columns), probed_df.where(
        f"NOT {might_contain}"
    ).select(df.columns)


def _word_index(key_hash: str, num_words: int) -> str:
    return f"pmod(shiftright({key_hash}, 24), {num_words})"


def _bit_mask(key_hash: str) -> str:
    return (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
        + ")"
    )
