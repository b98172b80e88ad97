"""DOM node features for the content extractor, based on each node's subtree, attributes, ancestors and siblings."""

import numpy as np

from firmatlas.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from firmatlas.llm.dom import (
    BLOCK_KINDS,
    FROM_NAME,
    FROM_TOPIC_ID,
    BOILERPLATE_MASK,
    HINT_BITS,
    Trees,
)


class TreeAggregator:
    """Vectorized aggregations over the ancestors and descendants of every node."""

    def __init__(self, trees: Trees):
        self.trees = trees
        self.nodes = np.arange(len(trees.parent))
        self.roots = np.flatnonzero(trees.depth == 0)
        self.root = self.roots[parent_indices(trees.end[self.roots] - self.roots)]
        by_depth = np.argsort(trees.depth, kind="stable")
        self.levels = np.split(
            by_depth, np.flatnonzero(flag_run_starts(trees.depth[by_depth]))[1:]
        )[1:]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.trees.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged ancestors of each node, including the node itself."""
        return np.cumsum(
            flags - np.bincount(self.trees.end[flags], minlength=len(flags) + 1)[:-1]
        )

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor-or-self, falling back to the root."""
        ancestors = self.nodes.copy()
        for level in self.levels:
            ancestors[level] = np.where(
                flags[level], level, ancestors[self.trees.parent[level]]
            )
        return ancestors

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of ``values`` within each node's page, taking the first node on ties."""
        return np.lexsort((-values, self.root))[self.root]

    def within(self, ancestor: np.ndarray) -> np.ndarray:
        return (ancestor <= self.nodes) & (self.nodes < self.trees.end[ancestor])

    def holds(self, descendant: np.ndarray) -> np.ndarray:
        return (self.nodes <= descendant) & (descendant < self.trees.end)


def compute_node_features(agg: TreeAggregator) -> np.ndarray:
    """Return a feature matrix with one row per node."""
    trees, root = agg.trees, agg.root
    parent = trees.parent
    is_leaf = trees.characters > 0
    element = np.where(is_leaf, parent, agg.nodes)
    kinds = {name: trees.kind == kind_id for kind_id, name in enumerate(BLOCK_KINDS)}

    # Attribute token features. Heading and section ids are often generated from their text. A hinted element that
    # contains the headline may just be a layout wrapper, as may a form that contains most of the page.
    is_heading = kinds["headline"] | kinds["heading"]
    is_trusted = trees.hint_source >= np.where(
        kinds["section"] | is_heading, FROM_NAME, FROM_TOPIC_ID
    )
    has_hint = is_trusted & ~is_leaf & ~is_heading
    n_headlines = agg.below(kinds["headline"] & is_leaf)
    n_chars, n_link_chars, n_blocks = (
        agg.below(values)
        for values in (trees.characters, trees.link_characters, is_leaf)
    )
    has_main_content = (2 * n_chars > n_chars[root]) | (
        agg.below(kinds["article"] | kinds["main"]) > 0
    )
    is_wrapper = (n_headlines > 0) | (
        trees.hints & BOILERPLATE_MASK == HINT_BITS["form"]
    ) & has_main_content & (n_blocks > 3)
    in_boilerplate = agg.above(has_hint & ~is_wrapper) > 0
    hint_node = agg.nearest(has_hint)
    weak_hint_node = agg.nearest(
        (trees.hint_source == FROM_TOPIC_ID) & ~has_hint & ~is_leaf
    )
    trusted_hints = np.where(is_trusted, trees.hints, trees.hints & ~BOILERPLATE_MASK)
    tokens = [
        *(trusted_hints & bit > 0 for bit in HINT_BITS.values()),
        in_boilerplate,
        agg.above(has_hint & ~is_wrapper),
    ]
    tokens += [
        trees.hint_source,
        weak_hint_node != root,
        trees.depth - trees.depth[weak_hint_node],
    ]
    for is_content in (
        kinds["article"],
        kinds["main"],
        trusted_hints == HINT_BITS["content"],
    ):
        is_content = is_content & ~is_leaf & ~in_boilerplate
        tokens += [
            agg.above(is_content),
            agg.below(is_content),
            agg.below(is_content)[root],
        ]

    # Subtree density features. Prose is text outside links and boilerplate.
    node_prose = (trees.characters - trees.link_characters) * ~in_boilerplate
    subtree_prose = agg.below(node_prose)
    link_density = _safe_ratio(n_link_chars, n_chars)
    prose_ratio = _safe_ratio(subtree_prose, subtree_prose[root])
    density = [
        n_chars,
        n_blocks,
        _safe_ratio(n_chars, agg.below(trees.text_pieces + ~is_leaf)),
        _safe_ratio(agg.below(trees.hinted_characters), n_chars),
        _safe_ratio(n_chars, n_chars[root])[hint_node],
    ]
    for node in (agg.nodes, parent[element], parent[parent[element]], hint_node):
        density += [link_density[node], prose_ratio[node]]

    # Position features, relative to the headline and to the element whose child paragraphs contain the most prose.
    main_node = agg.best(np.bincount(parent[element], node_prose, len(is_leaf)))
    is_headline = kinds["headline"] & is_leaf
    headline = agg.best(
        is_headline
        * (2 - has_hint[hint_node] + 1 / (1 + np.abs(agg.nodes - main_node)))
    )
    article = agg.nearest(
        agg.below(node_prose * ~kinds["headline"] * ~kinds["heading"]) > 0
    )[headline]
    position = [
        trees.depth,
        trees.depth - trees.depth[main_node],
        n_headlines,
        n_headlines[root],
        agg.nodes < headline,
    ]
    position += [
        agg.within(main_node),
        agg.holds(main_node),
        agg.within(article),
        agg.holds(headline),
        prose_ratio[article],
    ]

    siblings = [stat[element] for stat in _sibling_statistics(trees, n_chars)]
    return np.stack(
        [is_leaf, *kinds.values(), *tokens, *density, *position, *siblings],
        axis=1,
        dtype=np.float32,
    )


def _sibling_statistics(trees: Trees, n_chars: np.ndarray) -> np.ndarray:
    """Compute sibling features for each node.

    Returns the number of preceding and following siblings, the fraction of siblings of the same kind, the node's
    fraction of its parent's text, and the text lengths of the previous and next sibling.
    """
    group_key = np.where(trees.depth == 0, -1 - trees.parent, trees.parent)
    order = np.argsort(group_key, kind="stable")
    sizes = np.diff(run_offsets(flag_run_starts(group_key[order])))
    position = concat_ranges(0, sizes)
    group_size = np.repeat(sizes, sizes)
    kind_key = parent_indices(sizes) * len(BLOCK_KINDS) + trees.kind[order]
    node_chars = n_chars[order]
    statistics = np.empty((6, len(order)))
    statistics[:, order] = (
        position,
        group_size - 1 - position,
        np.bincount(kind_key)[kind_key] / group_size,
        _safe_ratio(node_chars, n_chars[trees.parent[order]]),
        np.roll(node_chars, 1) * (position > 0),
        np.roll(node_chars, -1) * (position < group_size - 1),
    )
    return statistics


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
