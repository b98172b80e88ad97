"""Test the prefix trie against a reference dictionary of all prefixes, using synthetic chat turns."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm.numbering import with_row_number
from firmatlas.llm.prefix_forest import MergeForest
from firmatlas.llm.prefix_trie import build_prefix_trie, end_digests
from firmatlas.llm.queries import trie_report
from firmatlas.llm.runtime import Steps

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, rows):
    df = spark.createDataFrame(rows, TURNS_SCHEMA).repartition(3)
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in ("path", "step", "depth", "block", "ids")),
    )


def flatten_conversations(conversations: dict[int, list]) -> list[tuple]:
    return [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def reference_trie(conversations: dict[int, list]) -> list[tuple]:
    conv_ids = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        terminal_ids[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            conv_ids[path[:depth]].append(conv_id)
            children[path[:depth]].update(
                [path[: depth + 1]] if depth < len(path) else []
            )
    leaf_counts, words_saved, nodes = {}, {}, []
    for node in sorted(conv_ids, key=len, reverse=True):
        n_words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        words_saved[node] = (
            sum(words_saved[child] for child in children[node])
            + (len(conv_ids[node]) - 1) * n_words
        )
        position = (
            conv_ids[node][0],
            len(node),
            conv_ids[node[:-1]][0] if node else None,
        )
        digest = hashlib.sha256(",".join(terminal_ids[node]).encode()).hexdigest()
        nodes.append(
            (
                *position,
                len(conv_ids[node]),
                len(children[node]),
                leaf_counts[node],
                words_saved[node],
                digest,
            )
        )
    return sorted(nodes)


def collect_trie(nodes_df, ends_df) -> list[tuple]:
    digests = {row[:2]: row.ends_sha256 for row in end_digests(ends_df).collect()}
    empty_digest = hashlib.sha256().hexdigest()
    return sorted(
        (*node, digests.get(node[:2], empty_digest)) for node in nodes_df.collect()
    )


def generate_branching_conversations(count: int) -> dict[int, list]:
    """Generate conversations from a few distinct turns to get duplicates, prefixes and branches at every depth."""
    rng = random.Random(count)
    turns = [
        ("user", "one"),
        ("user", "two  words"),
        ("assistant", "one"),
        ("", " a\tb\nc "),
        ("user", ""),
    ]
    conversations = [
        rng.choices(turns, [9, 5, 2, 1, 1], k=rng.randint(0, 7)) for _ in range(count)
    ]
    conversations += [[turns[1], turns[0], turns[3]]] * (count // 2)
    return dict(
        zip(rng.sample(range(-50, 10 * count), len(conversations)), conversations)
    )


@settings(max_examples=200, database=None, deadline=None)
@given(st.lists(st.integers(0, 6), max_size=40))
def test_merge_nodes_match_maximal_lcp_intervals(edge_depths):
    count = len(edge_depths) + 1
    ids = np.random.default_rng(count).permutation(count)
    forest = MergeForest(ids, np.full(count, 9), np.array(edge_depths, np.int64))
    padded_depths = [-1, *edge_depths, -1]
    expected = {
        (low, high, min(edge_depths[low : high - 1]), ids[low:high].min())
        for low in range(count)
        for high in range(low + 2, count + 1)
        if min(edge_depths[low : high - 1])
        > max(padded_depths[low], padded_depths[high])
    }
    merges = zip(
        *(
            column[count : forest.size]
            for column in (forest.low, forest.high, forest.depth, forest.least_id)
        )
    )
    assert sorted(merges) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [1, 500, 1 << 20])
def test_trie_is_independent_of_block_size(spark, setting, block_bytes):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    conversations = generate_branching_conversations(400)
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    nodes_df, ends_df = build_prefix_trie(
        make_turns_df(spark, flatten_conversations(conversations)), ids_df, block_bytes
    )
    assert collect_trie(nodes_df, ends_df) == reference_trie(conversations)
    id_chunks = [row.ids for row in ends_df.collect()]
    assert sorted(sum(id_chunks, [])) == sorted(conversations)
    # A third of the conversations are identical; their IDs must not all end up in one row.
    assert max(map(len, id_chunks)) < 200


@pytest.mark.parametrize("storey, block_bytes", [(1, 1 << 20), (3, 500)])
def test_trie_is_independent_of_conversation_chunking(
    spark, setting, storey, block_bytes
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    conversations = generate_branching_conversations(300)
    # Add skew: one conversation has a third of all turns, and two others share a prefix with it.
    long_conversation = [("user", "one")] * 4 + [
        ("user", f"and {i % 7}") for i in range(900)
    ]
    conversations |= {
        -90: long_conversation[:60],
        -70: long_conversation,
        -80: long_conversation[:100] + [("user", "enough")],
    }
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, flatten_conversations(conversations)),
        ids_df,
        block_bytes,
        storey,
    )
    assert collect_trie(*trie) == reference_trie(conversations)


def test_row_numbers_match_window_function_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, id % 4, 9) AS owner", "nullif(id * 7 % 200, 0) AS value"
    )
    with Steps(spark) as steps:
        actual = with_row_number(df, "owner", ["value"], steps).collect()
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY owner ORDER BY value) - 1"
    ).collect()
    assert len(actual) == 900 and set(actual) == set(expected)


def test_trie_handles_edge_case_turns(spark):
    long_text = "word " * 4_000_000
    long_conversation = [("user", str(i)) for i in range(1500)]
    conversations = {
        -(2**63): [(None, None), ("a", "bc")],
        2**63 - 1: [("", ""), ("ab", "c")],
        1: [("user", long_text)],
        2: [("user", long_text), ("user", "é\xa0é 😀")],
        3: long_conversation,
        4: long_conversation[:1200] + [("user", "else")],
    }
    null_key_cases = [
        (5, 0, "user", "second"),
        (5, None, "user", "first"),
        (None, 0, "user", "nobody's"),
    ]
    rows = (
        flatten_conversations(conversations)
        + null_key_cases
        + [(6, 7, "user", "first")] * 2
    )
    conversations |= {
        5: [("user", "first"), ("user", "second")],
        6: [("user", "first")] * 2,
    }
    assert sorted(trie_report(make_turns_df(spark, rows)).collect()) == reference_trie(
        conversations
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(["abc", "cab", "bca"])
        for text in texts
    ]
    nodes_df = build_prefix_trie(make_turns_df(spark, rows)).nodes
    assert sorted(nodes_df.select("depth", "n_convs").collect()) == [
        (0, 3),
        (1, 3),
        (2, 3),
        (3, 3),
    ]


@pytest.mark.parametrize(
    "conversations", [{}, {7: []}, {7: [("user", "alone")]}, {7: [], 8: []}]
)
def test_trie_handles_empty_and_single_turn_inputs(spark, conversations):
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    assert sorted(
        trie_report(
            make_turns_df(spark, flatten_conversations(conversations)), ids_df
        ).collect()
    ) == reference_trie(conversations)
