import html
import re
from itertools import product

import numpy as np
import pytest

from firmatlas.llm import extraction, queries
from firmatlas.llm.dom import Trees
from firmatlas.llm.extraction import (
    decode,
    default_extractor,
    extract_text,
    train_extractor,
    extract_main_texts,
)
from firmatlas.llm.node_features import TreeAggregator
from firmatlas.llm.page_layouts import example_page
from tests.llm.corpus import prose
from tests.llm.hand_written_pages import ARTICLE, PAGE_LAYOUTS, LINKS


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_hand_written_layouts(layout):
    [text] = extract_main_texts([PAGE_LAYOUTS[layout]], default_extractor())
    assert text.split("\n\n") == ARTICLE


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600;\n c<b>d</b><br>e<P>f < g",
            ["a &lt; b 😀 cd e", "f < g"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</SCRIPT ><style>p{}</style><!-- <p>y -->z<!-- open',
            ["z"],
        ),
        (
            """<p title="a>b" id='c>d'>one</span></div><img alt=it's>two</p>three<hr>four""",
            ["onetwo", "three", "four"],
        ),
        (
            '<p hidden>a<p style="display: none">b<p>c<button>d</button><svg/>e<svg><text>f</text></svg>',
            ["ce"],
        ),
        (
            f"&#{'0' * 5000}65; &#{'9' * 5000};<script>never closed",
            ["A \N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=["references", "raw text", "tag soup", "hidden", "long numbers"],
)
def test_parsed_text_blocks_match_browser_rendering(page, blocks):
    assert Trees.parse([page]).texts == blocks


def test_decode_finds_highest_scoring_valid_labeling():
    aggregator = TreeAggregator(
        Trees.parse(["<div>a<p>b</p><div></div></div><ul><li>c<li>d</ul>"])
    )
    parent = aggregator.trees.parent
    is_text_leaf = aggregator.trees.characters > 0
    masks = (np.array(labels) for labels in product([False, True], repeat=len(parent)))
    valid_masks = np.array(
        [
            mask
            for mask in masks
            if (mask == (aggregator.below(mask & is_text_leaf) > 0)).all()
        ]
    )
    for log_odds in np.random.default_rng(0).normal(size=(50, len(parent))):
        assert (
            decode(aggregator, log_odds).tolist()
            == valid_masks[(valid_masks @ log_odds).argmax()].tolist()
        )


def test_exact_match_rate_on_unseen_layouts():
    pages, expected_texts = zip(*map(example_page, range(10_000, 10_300)))
    assert (
        np.mean(
            np.array(extract_main_texts(list(pages), default_extractor()))
            == expected_texts
        )
        > 0.9
    )


def test_learns_site_specific_layout_from_labeled_pages(spark, monkeypatch):
    monkeypatch.setattr(extraction, "BUILT_IN_PAGES", 50)
    pages = [
        (f"<nav>{LINKS}</nav><aside>{prose(seed, 40)}</aside>", prose(seed, 40))
        for seed in range(40)
    ]
    extractor = train_extractor(
        spark.createDataFrame([*pages[1:], (None, None)], "html string, text string"),
        30,
    )
    assert extract_main_texts([pages[0][0]], extractor) == [pages[0][1]]


def test_returns_one_row_per_edge_case_page(spark):
    long_html = "".join(f"<p>{prose(seed, 20)}" for seed in range(3000))
    rows = [
        (1, None),
        (1, ""),
        (None, f"<nav>{LINKS}"),
        (2, "<div>" * 5000),
        (3, f"<article>{long_html}"),
        (4, "plain"),
    ]
    pages_df = spark.createDataFrame(
        [(*row, None, 1) for row in rows],
        "page_id long, html string, url string, text int",
    )
    expected = ["", "", "", "", long_html[3:].replace("<p>", "\n\n"), "plain"]
    assert extract_text(pages_df).collect() == [
        (page_id, None, text) for (page_id, _), text in zip(rows, expected)
    ]
    assert extract_text(pages_df.limit(0)).collect() == []


def test_extracts_article_blocks_from_every_crawled_page(spark, data_root):
    def extract_reference_text(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    folder = str(data_root / "sf0.1")
    expected = {
        row.page_id: extract_reference_text(row.html)
        for row in queries.read_table(spark, folder, "pages").collect()
    }
    actual = queries.page_texts(spark, folder).collect()
    assert [
        row.page_id
        for row in actual
        if (row.text, row.n_chars) != (text := expected[row.page_id], len(text))
    ] == []
    assert len(actual) == len(expected)
