"""Build the trie of one block of sorted sequences by union-find over neighbours' longest common prefixes (LCPs)."""

import hashlib
from dataclasses import dataclass

import numpy as np

from firmatlas.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from firmatlas.llm.words import Texts

# Binary layout of a turn in a path: a digest of its role and text, followed by its word count.
TURN = np.dtype([("digest", "V16"), ("words", ">u4")])
# Sentinel LCP length for a missing neighbouring block. It is negative because not even the root is shared.
NO_NEIGHBOUR = -1


def common_prefixes(paths: Texts) -> np.ndarray:
    """Return the LCP array: the number of leading turns that each path shares with the next."""
    turns = paths.data.view(TURN)["digest"]
    offsets = paths.offsets // TURN.itemsize
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    pair_idx = parent_indices(lcp)
    turn_idx = concat_ranges(0, lcp)
    mismatches = np.flatnonzero(
        turns[offsets[pair_idx] + turn_idx] != turns[offsets[pair_idx + 1] + turn_idx]
    )
    first_mismatches = mismatches[flag_run_starts(pair_idx[mismatches])]
    lcp[pair_idx[first_mismatches]] = turn_idx[first_mismatches]
    return lcp


class MergeForest:
    """A compacted trie of sorted sequences. The first ``len(ids)`` entries are sequences; the rest are internal nodes.

    Edges connect adjacent sequences and are processed in descending order of depth (LCP length). Components connected
    by edges of the same depth merge under one branching node, so a component always spans the contiguous range of
    sequences ``[low, high)``.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, lcp: np.ndarray):
        capacity = 2 * len(ids)
        self.size = len(ids)
        self.depth = np.resize(lengths, capacity)
        self.least_id = np.resize(ids, capacity)
        self.low = np.arange(capacity)
        self.high = np.arange(capacity) + 1
        self.parent = np.arange(capacity)
        self._leader = np.arange(capacity)
        deepest_first = np.argsort(-lcp, kind="stable")
        offsets = run_offsets(flag_run_starts(lcp[deepest_first]))
        for start, stop in zip(offsets, offsets[1:]):
            self._merge(deepest_first[start:stop], lcp[deepest_first[start]])

    def _find(self, entries: np.ndarray) -> np.ndarray:
        """Find the root of each entry's component, using path halving."""
        while (self._leader[entries] != entries).any():
            grandparents = self._leader[self._leader[entries]]
            self._leader[entries] = grandparents
            entries = grandparents
        return entries

    def _merge(self, edges: np.ndarray, depth: int) -> None:
        left = self._find(edges)
        right = self._find(edges + 1)
        is_new_node = np.append(True, left[1:] != right[:-1])
        offsets = run_offsets(is_new_node)
        nodes = self.size + np.arange(len(offsets) - 1)
        for roots in (left, right):
            self.parent[roots] = self._leader[roots] = np.repeat(
                nodes, np.diff(offsets)
            )
        self.depth[nodes] = depth
        self.low[nodes], self.high[nodes] = (
            self.low[left[offsets[:-1]]],
            self.high[right[offsets[1:] - 1]],
        )
        self.least_id[nodes] = np.minimum.reduceat(
            np.minimum(self.least_id[left], self.least_id[right]), offsets[:-1]
        )
        self.size += len(nodes)


@dataclass(frozen=True)
class BlockTrie:
    """The trie nodes on one block's paths, with the block's partial aggregates for each in ``figures``.

    Nodes that extend into the previous block (``continued``) or the next (``continues``) have partial aggregates in
    several blocks. The counts are additive: each child or leaf is counted by exactly one block, and an edge across a
    block boundary by the later block. Within this block, a node covers the paths in ``[low, high)``.
    """

    paths: Texts
    depth: np.ndarray
    parent: np.ndarray
    continued: np.ndarray
    continues: np.ndarray
    figures: dict[str, np.ndarray]
    last_nodes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, paths: Texts, prev_lcp: int, next_lcp: int
    ) -> "BlockTrie":
        """Build the trie from sorted paths and the LCP lengths of the first and last path with the adjacent blocks."""
        starts = paths.offsets[:-1] // TURN.itemsize
        lengths = paths.lengths // TURN.itemsize
        lcp = np.concatenate([[prev_lcp], common_prefixes(paths), [next_lcp]])
        forest = MergeForest(ids, lengths, lcp[1:-1])

        # Expand each forest entry into the chain of nodes between its parent's depth and its own.
        entries = np.arange(forest.size)
        entry_parents = forest.parent[entries]
        max_depth = forest.depth[entries]
        min_depth = np.where(entry_parents == entries, 0, max_depth[entry_parents] + 1)
        chain_sizes = max_depth + 1 - min_depth
        entry = parent_indices(chain_sizes)
        depth = concat_ranges(min_depth, chain_sizes)
        chain_ends = lengths_to_offsets(chain_sizes)[1:] - 1
        low, high = forest.low[entry], forest.high[entry]
        continued = (low == 0) & (depth <= prev_lcp)
        continues = (high == len(ids)) & (depth <= next_lcp)
        child_counts = np.bincount(
            entry_parents[(chain_sizes > 0) & (entry_parents != entries)],
            minlength=forest.size,
        )

        # A node saves its word count once for every adjacent pair of paths whose common prefix includes it.
        cum_words = lengths_to_offsets(paths.data.view(TURN)["words"])
        cum_saved = lengths_to_offsets(
            cum_words[starts + np.maximum(lcp[:-1], 0)] - cum_words[starts]
        )
        ancestor_words = (
            cum_words[starts[low] + np.maximum(depth - 1, 0)] - cum_words[starts[low]]
        )
        first_edge = low + ~continued
        cum_leaves = lengths_to_offsets(lcp[1:] < lengths)
        stats = {
            "conv_id": forest.least_id[entry],
            "n_convs": high - low,
            "n_children": np.where(depth < max_depth[entry], 1, child_counts[entry])
            - ((low == 0) & (depth < prev_lcp)),
            "n_leaves": cum_leaves[high] - cum_leaves[low],
            "saved_tokens": cum_saved[high]
            - cum_saved[first_edge]
            - (high - first_edge) * ancestor_words,
        }
        parent = np.where(
            depth == min_depth[entry],
            chain_ends[entry_parents[entry]],
            np.arange(len(entry)) - 1,
        )
        last_nodes = np.where(chain_sizes > 0, chain_ends, chain_ends[entry_parents])[
            : len(ids)
        ]
        return cls(
            paths, depth, parent, continued, continues, stats, last_nodes, low, high
        )

    def add_subtrees(
        self,
        child_counts: np.ndarray,
        leaf_counts: np.ndarray,
        saved_tokens: np.ndarray,
    ) -> None:
        """Add the stats of the subtree below each path: child counts to its last node, the rest to all its nodes."""
        np.add.at(self.figures["n_children"], self.last_nodes, child_counts)
        for name, prefix_sums in (
            ("n_leaves", lengths_to_offsets(leaf_counts)),
            ("saved_tokens", lengths_to_offsets(saved_tokens)),
        ):
            self.figures[name] += prefix_sums[self.high] - prefix_sums[self.low]

    def border_nodes(self) -> tuple[np.ndarray, list[bytes]]:
        """Return the nodes shared with other blocks and their prefix digests, which are the join key across blocks."""
        offsets = self.paths.offsets
        nodes = np.flatnonzero(self.continued | self.continues)
        first_digests = _prefix_digests(
            self.paths.data[: offsets[1]], self.continued.sum()
        )
        last_digests = _prefix_digests(
            self.paths.data[offsets[-2] :], self.continues.sum()
        )
        return nodes, [
            (first_digests if self.continued[node] else last_digests)[self.depth[node]]
            for node in nodes
        ]


def _prefix_digests(path: np.ndarray, count: int) -> list[bytes]:
    hasher, digests = hashlib.sha256(), []
    for depth in range(count):
        digests.append(hasher.digest())
        hasher.update(path[depth * TURN.itemsize : (depth + 1) * TURN.itemsize])
    return digests
