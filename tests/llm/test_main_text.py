"""Tests for main text extraction. The pages defined here, including articles and reader comments, are synthetic."""

import html
import re
from itertools import compress, pairwise, product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from paytally.llm import queries
from paytally.llm.crf import FeatureChain, RandomField
from paytally.llm.html_blocks import parse_page
from paytally.llm.main_text import (
    bootstrap_labels,
    extract_main_text,
    extract_page_text,
    train_extractor,
)
from paytally.llm.starter_pages import starter_page
from tests.llm.helpers import random_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, REMARK = (
    f"{random_text(seed, n_words).capitalize()}."
    for seed, n_words in ((1, 60), (2, 35), (3, 90))
)
ARTICLE = f"A headline of some words\n{FIRST}\nShort.\n{SECOND}"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>The Site</a></h1><nav>{MENU}</nav></header>
        <div class="cookie-banner">We use cookies to improve this site. <button>Accept</button></div>
        <main><article><header><h1>A headline of some words</h1></header><p>{FIRST}<p>Short.
        <aside>Read also this other thing that we wrote.</aside><p>{SECOND}</article>
        <section id="comments"><h3>Comments</h3><article><p>{REMARK}</p></article></section></main>
        <form><p>Sign up for our letter today.</p><input><button>Go</button></form><footer>Imprint.</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="topNav">{MENU}</div><div class="post-body">
        <h1>A headline of some words</h1><p>{FIRST}</p><div class="ad-slot">Buy this fine product now.</div>
        <p>Short.</p><p>{SECOND}</p><div class="post-comments"><p>{REMARK}</p></div></div>
        <div class="sidebar"><p>{REMARK}</p></div><div id="footer">All rights reserved.</div></div>""",
    "unmarked": f"""<div class="x1">{MENU}</div><div class="x2"><h1>A headline of some words</h1><p>{FIRST}</p>
        <p>Short.</p><p>{SECOND}</p></div><div class="x3">{MENU}</div><div class="x4">&copy; The Site</div>""",
    "table": f"""<table><tr><td>{MENU}<td><h1>A headline of some words</h1>{FIRST}<br><br>Short.<br><br>{SECOND}
        <tr><td colspan=2>&copy; The Site</table>""",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return train_extractor(bootstrap_labels(spark.createDataFrame([], PAGE_SCHEMA)))


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>one <b>bo</b>ld\n\t word<p>two<br>three</P>four",
            ["one bold word", "two", "three", "four"],
        ),
        ("<p>&amp;lt; &eacute;&#233;&#xE9; a&nbsp;b 1 < 2", ["&lt; ééé a b 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            "<div title='a > b'>text</span></li></div><svg/>more<script>never closed",
            ["text", "more"],
        ),
        ("&#" + "9" * 5000 + ";<a href=", ["�"]),
    ],
)
def test_parse_page_splits_html_into_decoded_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = Random(0)
    for _ in range(50):
        transitions = [
            [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)] for _ in range(3)
        ]
        crf = RandomField({name: rng.gauss(0, 1) for name in "abcde"}, transitions)
        chain = FeatureChain(
            [rng.sample("abcdef", 2) for _ in range(7)], rng.choices(range(3), k=6)
        )

        def score(labels):
            emissions = (
                crf.weights.get(name, 0)
                for names in compress(chain.features, labels)
                for name in names
            )
            return sum(emissions) + sum(
                transitions[step][a][b]
                for step, (a, b) in zip(chain.steps, pairwise(labels))
            )

        assert score(crf.decode(chain)) == pytest.approx(
            max(map(score, product((0, 1), repeat=7)))
        )


def test_crf_learns_labels_that_depend_only_on_transitions():
    def make_example(seed):
        rng = Random(seed)
        first = rng.randrange(2)
        steps = rng.choices((0, 1), k=9)
        return (
            FeatureChain([[f"starts:{first}"], *[["later"]] * 9], steps),
            (np.cumsum([first, *steps]) % 2).tolist(),
        )

    crf = RandomField.fit(*zip(*map(make_example, range(40))), step_kinds=2)

    assert all(
        crf.decode(chain) == labels
        for chain, labels in map(make_example, range(40, 60))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(extractor, layout):
    assert extract_page_text(LAYOUTS[layout], extractor) == ARTICLE


def test_exact_match_rate_on_held_out_starter_pages(extractor):
    matches = [
        extract_page_text(page, extractor) == text
        for page, text in map(starter_page, range(10_000, 10_300))
    ]

    assert np.mean(matches) > 0.85


def test_returns_text_for_every_edge_case_row(spark, extractor):
    long_page = "<nav>menu</nav><article><h1>Title</h1>" + f"<p>{FIRST}" * 20_000
    nested_page = "<div>" * 20_000 + LAYOUTS["semantic"] + '<a b="' * 20_000
    rows = [(1, "u", LAYOUTS["named"])] * 2 + [
        (None, None, nested_page),
        (2, "u", None),
        (3, "u", ""),
        (4, "u", long_page),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))

    extracted = extract_main_text(pages_df, extractor).collect()

    expected = [ARTICLE, ARTICLE, ARTICLE, "", "", "Title" + f"\n{FIRST}" * 20_000]
    assert [tuple(row) for row in extracted] == [
        (*row[:2], text) for row, text in zip(rows, expected)
    ]
    assert extract_main_text(pages_df.limit(0), extractor).isEmpty()
    assert (
        extract_page_text(
            long_page, train_extractor(bootstrap_labels(pages_df, starters=0))
        )
        == ""
    )


def test_extracts_exact_article_from_every_sample_page(spark, sample_dir):
    def parse_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()

    rows = queries.page_main_texts(spark, sample_dir).collect()

    assert {row.page_id: row.text for row in rows} == {
        page["page_id"]: parse_article(page["html"]) for page in pages
    }
    assert all(row.n_chars == len(row.text) for row in rows)
