"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpora import (
    generate_text,
    create_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from weirhouse.llm import queries
from weirhouse.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    generate_training_pages,
)
from weirhouse.llm.tree_model import Forest, TreeModel

FIRST = f"{generate_text(1, 40)}."
SECOND = f"{generate_text(2, 25)}."
REMARK = f"{generate_text(3, 90)}."
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul>'
STORY = f"<h1>A title</h1><p>{FIRST}</p><h2>More</h2><p>{SECOND}</p><p>Yes.</p>"
LAYOUTS = [
    f"""<header><h1><a href="/">Site</a></h1><p>All the news.</p></header><nav>{MENU}</nav><main><article>{STORY}
        <section id="comments"><h3>Comments</h3><article><p>{REMARK}</p></article></section></article>
        <aside><p>{REMARK}</p></aside></main><footer><p>Made with care.</p></footer>""",
    f"""<div class="cookie-banner"><p>{REMARK}</p><button>OK</button></div><div id="header">{MENU}</div>
        <div class="layout has-sidebar"><div class="post">{STORY}<div class="ad-slot">Buy things now.</div>
        <form><p>Get our letter.</p><input name=mail></form></div><div class="sidebar"><p>{REMARK}</p></div></div>
        <div class="comments"><div class="comment"><p>{REMARK}</p></div></div><div class="footer">Imprint.</div>""",
    f'<div class="x1">{MENU}</div><div class="x2">{STORY}</div><div class="x3">&copy; 2020 Someone {MENU}</div>',
    f"<main><article>{STORY}</article><section><h3>Said</h3><div><b>Ann</b><p>{REMARK}</p></div></section></main>",
    f"<div><h1>Site</h1></div><div>{MENU}</div><div>{STORY.replace('p>', 'div>')}</div><div>&copy; Someone</div>",
    f"<table><tr><td>{MENU}<td>{STORY}</table><div>&copy; Someone</div>",
    f"<body><nav>{MENU}</nav>{STORY}<footer>Bye.</footer></body>",
    f'<body class="no-sidebar"><main>{STORY}<span class="ad"><span>Buy</span> it.</span><x-comments><p>{REMARK}',
    f'<form id="page"><div role="navigation">{MENU}</div><div>{STORY}</div></form>',
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_training_pages(spark))


def extract_texts(spark, model, html_pages: list) -> list[str]:
    pages_df = create_df(spark, enumerate(html_pages), "page_id bigint, html string")
    return [
        row.text
        for row in sorted(extract_main_text(pages_df, model).drop("html").collect())
    ]


def test_articles_are_extracted_exactly(spark, corpus):
    def extract_article(page: str) -> str:
        inner_html = page.rpartition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    texts = (
        (row, extract_article(row["html"] or ""))
        for row in read_records(corpus, "pages")
    )
    expected = [(row["page_id"], row["url"], text, len(text)) for row, text in texts]
    assert_rows_equal(queries.main_texts(spark, corpus), expected)


def test_extracts_same_text_from_every_layout(spark, model):
    assert extract_texts(spark, model, LAYOUTS) == [
        f"A title {FIRST} More {SECOND} Yes."
    ] * len(LAYOUTS)


def test_recall_and_precision_on_held_out_pages(spark, model):
    pages = extract_main_text(
        generate_training_pages(spark, 800).offset(600), model
    ).collect()
    matched_chars = sum(
        len(block) + 1 for page in pages for block in page.content if block in page.text
    )
    assert matched_chars >= 0.95 * sum(
        len(block) + 1 for page in pages for block in page.content
    )
    assert matched_chars >= 0.95 * sum(len(page.text) + 1 for page in pages)


def test_decodes_entities_normalizes_whitespace_and_skips_hidden_content(spark, model):
    fragment = "<p>Fish\n &amp;amp;\t<b>ch<i hidden>no</i></b>ips&#33;<br>&lt;p&gt;"
    fragment += " a<script>x='</p>'</script>b<!-- <p>no --> 1 < 2"
    page = f"<title>No</title><article><p>{FIRST}{fragment}<p hidden>No</p><style>p{{}}</style><![odd]></article>"
    assert extract_texts(spark, model, [page]) == [
        f"{FIRST} Fish &amp; chips! <p> ab 1 < 2"
    ]


def test_unclosed_hidden_element_does_not_hide_following_content(spark, model):
    items = f'<ul><li style="display: none">No<li>{REMARK}</ul>'
    page = f"<article><p>{FIRST}<p hidden>No<p>{SECOND}{items}<noscript><p>No<p>No</noscript></article>"
    assert extract_texts(spark, model, [page]) == [f"{FIRST} {SECOND} {REMARK}"]


def test_handles_pathological_html_null_ids_duplicate_rows_and_conflicting_columns(
    spark, model
):
    expected = {
        "<article>" + f"<p>{FIRST}" * 5000: " ".join([FIRST] * 5000),
        "<div>" * 5000 + f"<p>{FIRST}" + "</span>" * 5000: FIRST,
        f"<article><p>{FIRST} &#{'9' * 5000};": f"{FIRST} �",
        MENU: "",
        "": "",
        None: "",
    }
    rows = [(page_id, page) for page in expected for page_id in (1, 1, None)]
    pages_df = add_conflicting_columns(
        create_df(spark, rows, "page_id bigint, html string"), "text"
    )
    actual = check_and_drop_conflicting_columns(extract_main_text(pages_df, model))
    assert len(actual) == len(rows) and all(
        row["text"] == expected[row["html"]] for row in actual
    )


def test_belief_propagation_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    edge_types = np.array([0, 0, 1, 1, 1, 0, 1])
    model = TreeModel(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    features = rng.normal(size=(7, 3))
    children = np.flatnonzero(parents != np.arange(7))

    labelings = np.array(list(product((0, 1), repeat=7)))
    edge_scores = model.pairs[
        edge_types[children], labelings[:, parents[children]], labelings[:, children]
    ]
    potentials = np.exp(labelings @ features @ model.weights + edge_scores.sum(axis=1))
    marginals, _ = model.marginals(
        Forest(parents, np.array([0, 1, 2, 2, 1, 0, 1])), features, edge_types
    )
    assert marginals == pytest.approx(potentials @ labelings / potentials.sum())
