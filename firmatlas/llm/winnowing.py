"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark SQL functions.

Each k-gram of tokens gets a rolling hash. The minimum of every ``window`` consecutive hashes is kept with its
position, taking the rightmost on ties. Texts sharing ``k + window - 1`` consecutive tokens are guaranteed to share
a fingerprint within that passage, and runs shorter than ``k`` never match. No function here triggers a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from firmatlas.llm.documents import select_texts

WORDS = r"\S+"
CHARACTERS = r"[\p{L}\p{N}]"

# Appending to an array copies it, so hashes are rolled in lanes of 2 ** _LANE_BITS k-grams that advance in lockstep.
_LANE_BITS = 5


def winnow(
    text: Column, k: int = 5, window: int = 8, token_pattern: str = WORDS
) -> Column:
    """Return the text's fingerprint as an array of ``hash`` and token ``position`` structs, ordered by position.

    Tokens are the lowercased matches of ``token_pattern``. Fewer than ``k`` tokens form a single k-gram, and fewer
    than ``window`` k-grams form a single window. Null text or text without tokens has an empty fingerprint.
    """
    if not 0 < k < 64 or window < 1:
        raise ValueError(
            "k lies between 1 and 63, and a window holds at least one k-gram"
        )
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(token_pattern), 0)
    hashes = _let(
        transform(tokens, lambda token: xxhash64(lower(token))),
        lambda token_hashes: rolling_hashes(token_hashes, k),
    )
    return _let(hashes, lambda kgram_hashes: window_minima(kgram_hashes, window))


def written(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``<hex hash>@<position>`` entries."""
    return array_join(
        transform(
            fingerprint, lambda entry: concat_ws("@", F.hex(entry.hash), entry.position)
        ),
        " ",
    )


def rolling_hashes(token_hashes: Column, k: int) -> Column:
    """Compute the rolling cyclic polynomial hash (Buzhash) of every ``k`` consecutive token hashes."""

    def hash_kgram(start: Column) -> Column:
        value = lit(0).cast("long")
        for i in range(k):
            value = value.bitwiseXOR(
                _rotate_left(coalesce(get(token_hashes, start + i), lit(0)), k - 1 - i)
            )
        return value

    def roll_lanes(deltas: Column) -> Column:
        """Roll all lanes in lockstep. Accumulator row ``s`` holds the hash of k-gram ``s`` in every lane."""

        def append_next_row(rows: Column, step: Column) -> Column:
            def roll_hash(value: Column, lane: Column) -> Column:
                return _rotate_left(value, 1).bitwiseXOR(
                    get(deltas, shiftleft(lane, _LANE_BITS).bitwiseOR(step))
                )

            return concat(rows, array(transform(element_at(rows, -1), roll_hash)))

        first_row = transform(_range(num_kgrams, lane_length), hash_kgram)
        return aggregate(
            _range(least(num_kgrams, lit(lane_length)) - 1),
            array(first_row),
            append_next_row,
            flatten_lanes,
        )

    def flatten_lanes(rows: Column) -> Column:
        def get_hash(position: Column) -> Column:
            return get(
                get(rows, position.bitwiseAND(lane_length - 1)),
                shiftright(position, _LANE_BITS),
            )

        return transform(_range(num_kgrams), get_hash)

    def compute_delta(outgoing: Column, incoming: Column) -> Column:
        return _rotate_left(outgoing, k).bitwiseXOR(incoming)

    num_kgrams = _window_count(token_hashes, k)
    lane_length = 1 << _LANE_BITS
    return _let(
        zip_with(token_hashes, _drop_first(token_hashes, k), compute_delta), roll_lanes
    )


def window_minima(hashes: Column, window: int) -> Column:
    """Return the rightmost minimum hash of each sliding window with its position, deduplicated by position.

    The minima of two spans give the minimum of their union, so the span doubles until it covers a window.
    """

    def argmin(left: Column, right: Column) -> Column:
        return when(get(hashes, right) <= get(hashes, left), right).otherwise(left)

    def merge_spans(min_indices: Column, shift: int) -> Column:
        return _let(
            min_indices,
            lambda indices: zip_with(indices, _drop_first(indices, shift), argmin),
        )

    min_indices, span = _range(size(hashes)), 1
    while span < window:
        min_indices, span = merge_spans(min_indices, min(span, window - span)), min(
            2 * span, window
        )
    positions = array_distinct(F.slice(min_indices, 1, _window_count(hashes, window)))
    return transform(
        positions,
        lambda pos: struct(get(hashes, pos).alias("hash"), pos.alias("position")),
    )


def fingerprints(
    documents: DataFrame, k: int = 5, window: int = 8, token_pattern: str = WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, computed from the full text without truncation.

    Null and duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    return select_texts(documents).select(
        "doc_id", winnow(col("text"), k, window, token_pattern).alias("fingerprint")
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size, union_size = (
        size(set_op(left["hash"], right["hash"]))
        for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return each shared hash's ``position`` in ``left`` and its first position in ``right`` as ``other_position``.

    Uses binary search to avoid a pairwise comparison of entries for very long texts.
    """

    def find_matches(sorted_right: Column) -> Column:
        bits = length(F.bin(size(sorted_right)))
        strides = transform(
            _range(bits), lambda bit: F.pow(2, bits - 1 - bit).cast("int")
        )

        def binary_search(entry: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                is_smaller = (
                    get(sorted_right, index + stride - 1)["hash"] < entry["hash"]
                )
                return when(is_smaller, index + stride).otherwise(index)

            def get_match_position(index: Column) -> Column:
                return when(
                    get(sorted_right, index)["hash"] == entry["hash"],
                    get(sorted_right, index)["position"],
                )

            other_position = aggregate(strides, lit(0), advance, get_match_position)
            return struct(
                entry["position"].alias("position"),
                other_position.alias("other_position"),
            )

        return F.filter(
            transform(left, binary_search),
            lambda pair: pair["other_position"].isNotNull(),
        )

    return _let(sort_array(right), find_matches)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` references it repeatedly or inside a loop."""
    return get(transform(array(value), body), 0)


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _range(stop: Column, step: int = 1) -> Column:
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, size(values))


def _window_count(values: Column, width: int) -> Column:
    return greatest(size(values) - (width - 1), least(size(values), lit(1)))
