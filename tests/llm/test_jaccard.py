import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from firmatlas.llm import queries
from firmatlas.llm.components import connected_components
from firmatlas.llm.crowds import split_skewed_groups
from firmatlas.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from firmatlas.llm.pigeonhole import allocate_probe_budget
from firmatlas.llm.runtime import Steps
from tests.llm.corpus import (
    edited,
    make_documents_df,
    make_edge_case_rows,
    prose,
    deduplicate_by_id,
    run_reference_sql,
)


def make_near_duplicates():
    """Return near-duplicate documents along with the edge-case rows.

    Covers groups near the similarity threshold and size-band boundaries, a transitive chain,
    a skewed group, and case and whitespace variants.
    """
    texts = [
        edited(prose(size, size), seed, seed % 4)
        for size in (2, 6, 11, 18, 34, 37, 66, 130)
        for seed in range(9)
    ]
    texts += [edited(prose(7, 70), seed, seed % 5) for seed in range(90)]
    chain_words = prose(8, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 120, 3)]
    texts += ["One\tTWO", "one two ", "one two three", "É", "é", "no " * 20, "no " * 30]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def brute_force_jaccard(rows, width, threshold):
    shingles = {}
    for doc_id, text in deduplicate_by_id(rows).items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    pairs = (
        (low, high)
        for low, high in combinations(shingles, 2)
        if not shingles[low].isdisjoint(shingles[high])
    )
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return shingles, {
        pair: float(score)
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def test_probe_budget_allocation_minimizes_cost():
    first_costs = np.array([0, 900, 3, 1, 5, 0])
    second_costs = np.array([2, 0, 0, 800, 1, 9])
    assert allocate_probe_budget(
        first_costs, second_costs, np.array([4, 2]), np.array([4, 3])
    ).tolist() == [2, 0, 1, 1, 2, 1]


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [sorted(pair) for pair in zip(chain, chain[1:])]
    edges += [[node, 300] for node in range(200, 300)] + [[400, 401]] * 2
    with Steps(spark) as steps:
        actual = connected_components(
            spark.createDataFrame(edges, "low long, high long"), steps
        ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (label, node) for node, label in expected.items() if label != node
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_clusters_match_brute_force(spark, width, threshold):
    shingles, similarities = brute_force_jaccard(
        make_near_duplicates(), width, threshold
    )
    actual = cluster_near_duplicates(
        make_documents_df(spark, make_near_duplicates()),
        width,
        threshold,
        tile_seats=16,
    ).collect()
    cluster_ids = reference_connected_components(shingles, similarities)
    assert sorted(actual) == [
        (doc_id, len(shingles[doc_id]), cluster_ids[doc_id]) for doc_id in shingles
    ]


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (1, 0.4)])
def test_similar_pairs_match_brute_force(spark, width, threshold):
    _, similarities = brute_force_jaccard(make_near_duplicates(), width, threshold)
    members_df, pairs_df = find_similar_pairs(
        make_documents_df(spark, make_near_duplicates()),
        width,
        threshold,
        tile_seats=16,
    )
    set_ids = dict(members_df.select("doc_id", "set_id").collect())
    assert all(
        (set_ids[low] == set_ids[high]) == (score == 1)
        for (low, high), score in similarities.items()
    )
    expected = {
        (*sorted([set_ids[low], set_ids[high]]), score)
        for (low, high), score in similarities.items()
        if score < 1
    }
    assert sorted(pairs_df.collect()) == sorted(expected)


def get_single_group_partitions(
    spark, token_sets: list[set[int]]
) -> dict[int, set[int]]:
    sets_df = spark.createDataFrame(
        [(set_id, [*tokens]) for set_id, tokens in enumerate(token_sets)],
        "id long, tokens array<long>",
    )
    members_df = sets_df.selectExpr(
        "0L AS pivot",
        "7 AS band",
        "2 AS scale",
        "id",
        "true AS probes",
        "true AS posted",
    )
    partitions_by_id = defaultdict(set)
    with Steps(spark) as steps:
        for row in split_skewed_groups(
            steps.store(members_df), sets_df, Fraction(9, 10), 8, steps
        ).collect():
            partitions_by_id[row.id].add(row.part)
    return partitions_by_id


def test_splitting_skewed_group_keeps_similar_pairs_colocated(spark):
    rng, template = random.Random(0), range(1, 101)
    insertions = [
        set(range(start, start + rng.randint(2, 7))) for start in range(1000, 1800, 10)
    ]
    deletions = [set(rng.sample(template, rng.randint(0, 6))) for _ in range(60)]
    token_sets = [
        set(template).union(*rng.sample(insertions, rng.randint(1, 2)))
        - rng.choice(deletions)
        for _ in range(400)
    ]
    partitions_by_id = get_single_group_partitions(spark, token_sets)
    all_pairs = [*combinations(range(len(token_sets)), 2)]
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if 10 * len(token_sets[a] & token_sets[b])
        >= 9 * len(token_sets[a] | token_sets[b])
    }
    candidate_pairs = {
        (a, b) for a, b in all_pairs if partitions_by_id[a] & partitions_by_id[b]
    }
    assert (
        len(similar_pairs) > 500
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(all_pairs) / 2
    )


def test_prunes_sets_sharing_only_template_tokens(spark):
    token_sets = [
        {*range(1, 91), *range(start, start + 10)} for start in range(1000, 4000, 10)
    ]
    assert get_single_group_partitions(
        spark, [*token_sets, token_sets[5] - {1}]
    ).keys() == {5, len(token_sets)}


def test_deduplication_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    text = prose(1, 200)
    documents_df = make_documents_df(
        spark,
        [
            (3, text),
            (2, edited(text, 1, 1)),
            (4, text),
            (5, ""),
            (6, ""),
            (7, prose(2, 200)),
        ],
    )
    actual = sorted(drop_near_duplicates(documents_df).collect())
    assert actual == sorted(documents_df.where("doc_id NOT IN (3, 4)").collect())


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_clusters_match_reference_sql(spark, data_root):
    folder = str(data_root / "sf0.01")
    assert sorted(
        queries.jaccard_classes(spark, folder).collect()
    ) == run_reference_sql("jaccard_classes", folder)
