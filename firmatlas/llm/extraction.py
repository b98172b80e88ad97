"""Extract the main text from web pages.

Boosted trees score each node of a page with the log-odds that it contains main text. The decoder then selects the
set of nodes with the highest total score, subject to two constraints: dropping an element drops all its descendants,
and every selected element must contain some selected text.
"""

from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from firmatlas.llm.arrays import flag_run_starts
from firmatlas.llm.boosting import Forest, fit_forest
from firmatlas.llm.dom import BLOCK_GAP, TEXT_SEPARATORS, NO_GAP, Trees
from firmatlas.llm.node_features import TreeAggregator, compute_node_features
from firmatlas.llm.page_layouts import example_page
from firmatlas.llm.runtime import Columns, map_slices

BUILT_IN_PAGES = 1000
MAX_LABELLED_PAGES = 1000


def fit_extractor(examples: Iterable[tuple[str, str]]) -> Forest:
    """Fit an extractor on (HTML, main text) pairs. Blocks of the main text must be separated by blank lines."""
    pages, texts = zip(*examples)
    aggregator = TreeAggregator(Trees.parse(pages))
    blocks = [
        {" ".join(block.split()) for block in text.split(TEXT_SEPARATORS[BLOCK_GAP])}
        for text in texts
    ]
    main_blocks = dict(zip(aggregator.roots, blocks))
    gaps = aggregator.trees.gaps
    is_main = aggregator.trees.characters > 0
    leaves = zip(
        aggregator.root[is_main],
        aggregator.trees.texts,
        map(min, gaps, [*gaps[1:], BLOCK_GAP]),
    )
    is_main[is_main.copy()] = [
        (
            text in main_blocks[root]
            if gap == BLOCK_GAP
            else any(f" {text} " in f" {block} " for block in main_blocks[root])
        )
        for root, text, gap in leaves
    ]
    return fit_forest(
        compute_node_features(aggregator),
        aggregator.below(is_main) > 0,
        trees=64,
        depth=6,
        rate=0.4,
        feature_share=0.4,
    )


@cache
def default_extractor() -> Forest:
    """Return the extractor trained on the built-in page layouts."""
    return fit_extractor(map(example_page, range(BUILT_IN_PAGES)))


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> Forest:
    """Train on the built-in layouts plus at most ``max_pages`` rows of ``labelled_pages`` (``html``, ``text``).

    Rows are sampled deterministically by content hash; rows with a null in either column are ignored.
    """
    sampled_rows = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .take(max_pages)
    )
    return fit_extractor([*map(example_page, range(BUILT_IN_PAGES)), *sampled_rows])


def extract_text(pages: DataFrame, extractor: Forest | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with blank lines. Null or empty HTML and pages without main text produce an empty string. Null and duplicate ids
    pass through, other columns are ignored, and empty input returns no rows. Each page, however long, is parsed in
    full by a single task, with time and memory linear in its length.
    """
    extractor = extractor or default_extractor()

    def extract_batch(rows: pa.RecordBatch) -> Columns:
        texts = extract_main_texts(
            [html.decode(errors="replace") for html in rows["html"].to_pylist()],
            extractor,
        )
        return {"page_id": rows["page_id"], "url": rows["url"], "text": texts}

    source = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS html"
    )
    return map_slices(
        source, extract_batch, "page_id long, url string, text string", "html", 1 << 20
    )


def extract_main_texts(pages: list[str], extractor: Forest) -> list[str]:
    aggregator = TreeAggregator(Trees.parse(pages))
    selected = decode(aggregator, extractor.log_odds(compute_node_features(aggregator)))
    is_leaf = aggregator.trees.characters > 0
    parts_by_root: dict[int, list[str]] = {
        root: [] for root in aggregator.roots.tolist()
    }
    trees, max_gap = aggregator.trees, NO_GAP
    for root, gap, text, is_selected in zip(
        aggregator.root[is_leaf].tolist(),
        trees.gaps,
        trees.texts,
        selected[is_leaf].tolist(),
    ):
        max_gap = max(max_gap, gap)
        if is_selected:
            parts_by_root[root] += TEXT_SEPARATORS[max_gap], text
            max_gap = NO_GAP
    return ["".join(parts[1:]) for parts in parts_by_root.values()]


def decode(aggregator: TreeAggregator, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the highest-scoring valid node selection. Subtrees that add no gain are dropped."""
    parent = aggregator.trees.parent
    # Track each subtree's best score given that its root is selected, and the child a selected element must include.
    gain = np.where(aggregator.trees.characters > 0, log_odds, -np.inf)
    is_best_child = np.zeros(len(parent), bool)
    for level in reversed(aggregator.levels):
        children = level[np.lexsort((-gain[level], parent[level]))]
        is_best_child[children] = is_first = flag_run_starts(parent[children])
        contributions = np.where(
            is_first, gain[children], np.maximum(gain[children], 0)
        )
        parents = parent[children[is_first]]
        gain[parents] = log_odds[parents] + np.add.reduceat(
            contributions, np.flatnonzero(is_first)
        )
    selected = is_best_child | (gain > 0)
    for level in aggregator.levels:
        selected[level] &= selected[parent[level]]
    return selected
