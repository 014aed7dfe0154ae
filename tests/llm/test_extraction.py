"""Tests for main-text extraction on synthetic pages with layouts not seen in training."""

import html
import random
import re

import numpy as np
import pytest

from returnrisk.llm import lstm, queries
from returnrisk.llm.extraction import block_features, extract_main_text
from returnrisk.llm.html_blocks import ANCESTOR_BITS, leaf_blocks
from returnrisk.llm.html_layouts import generate_synthetic_page
from tests.helpers import get_data_dir
from tests.llm.corpus import generate_text, read_column

TITLE, FIRST, SECOND, THIRD = "Tides & moons", *(
    f"{generate_text(seed, 45)}." for seed in range(3)
)
ARTICLE_HTML = f"<h1>Tides &amp; moons</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE_WITH_AD_HTML = ARTICLE_HTML.replace(
    "</p>", "</p><div class=ad>Buy now.</div>", 1
)
LINK_LIST_HTML = "<ul>" + "<li><a href='/x'>Other page</a></li>" * 5 + "</ul>"
FILLER_HTML = f"<p>{generate_text(9, 50)}.</p>"
PAGE_LAYOUTS = {
    "semantic": f"""<body><header><h1>Daily Site</h1><nav>{LINK_LIST_HTML}</nav></header><main>
        <article>{ARTICLE_HTML}<section id="comments"><article>{FILLER_HTML}</article></section></article>
        <aside>{FILLER_HTML}</aside></main><footer><p>All rights reserved.</p></footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieNotice">{FILLER_HTML}</div>
        <div id="top-nav">{LINK_LIST_HTML}</div><div class="post-body">{ARTICLE_WITH_AD_HTML}
        <form><label>Your address</label><button>Send</button></form></div>
        <div class="comment-list">{FILLER_HTML * 3}</div><div class="site-footer">Imprint</div>""",
    "bare_boxes": f"""<body><div class="a1">{LINK_LIST_HTML}</div><div class="b2"><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3>{LINK_LIST_HTML}</div></div><div class="c3">Made in 2024 by us</div>""",
    "table": f"<body><table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a></table>",
}


def extract_texts(spark, labeller, pages) -> list[str]:
    pages_df = spark.createDataFrame(enumerate(pages), "page_id int, html string")
    return [
        row.text
        for row in extract_main_text(pages_df, labeller).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a<b>b</b>\n &lt;i&gt;&nbsp;&#x1F61E;<P>c<br>d", ["ab <i> 😞", "c", "d"]),
        ("<title>t</title><script>'</p>'</SCRIPT>a<!-- <p> -->b<style>p{}", ["ab"]),
        ("<div title='1 > 0'>1 < 2</span></p></div>x<a href='", ["1 < 2", "x"]),
        (
            "&#" + "9" * 5_000 + ";&#" + "0" * 5_000 + "65;",
            ["\N{REPLACEMENT CHARACTER}A"],
        ),
        ("<div>" * 50_000 + "deep" + "<!--" * 50_000, ["deep"]),
        ("", []),
    ],
    ids=["inline", "scripts", "broken", "long_numbers", "deep", "empty"],
)
def test_parses_html_into_leaf_blocks(markup, blocks):
    assert [block.text for block in leaf_blocks(markup)] == blocks


def test_end_tag_closes_unclosed_child_elements():
    blocks = leaf_blocks("<nav><ul><li>a<li><p>b</nav><p>c")
    assert [bool(block.path & ANCESTOR_BITS["menu"]) for block in blocks] == [
        True,
        True,
        False,
    ]


def test_extracts_article_from_handwritten_layouts(spark, labeller):
    actual = dict(
        zip(PAGE_LAYOUTS, extract_texts(spark, labeller, PAGE_LAYOUTS.values()))
    )
    assert actual == dict.fromkeys(
        PAGE_LAYOUTS, "\n".join([TITLE, FIRST, SECOND, THIRD])
    )


def test_handles_empty_and_very_long_pages(spark, labeller):
    paragraphs = [f"{generate_text(seed, 1 + seed % 40)}." for seed in range(10_000)]
    body = "<p>".join(paragraphs)
    long_page = f"<body><nav>{LINK_LIST_HTML}</nav><article><p>{body}</article><footer>Bye</footer>"
    actual = extract_texts(
        spark,
        labeller,
        [None, "", "<html>", f"<nav>{LINK_LIST_HTML}</nav>", long_page, long_page],
    )
    assert actual == ["", "", "", "", *["\n".join(paragraphs)] * 2]


def test_accuracy_on_held_out_layouts(labeller):
    rng = random.Random(99)
    words = generate_text(5, 500).split()
    pages, labels = zip(*(generate_synthetic_page(words, rng) for _ in range(300)))
    probabilities = lstm.predict(
        labeller, block_features(pages), np.array([len(page) for page in pages])
    )
    assert np.mean((probabilities >= 0.5) == np.concatenate(labels)) > 0.985


def test_report_matches_article_text(spark):
    expected = []
    for page in read_column("pages", "html", "sf0.1"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected.append("\n".join(filter(None, blocks)))
    report = (
        queries.html_extraction(spark, get_data_dir("sf0.1"))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.text, row.n_chars) for row in report] == [
        (text, len(text)) for text in expected
    ]
