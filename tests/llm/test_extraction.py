"""Test main-text extraction on unseen handwritten pages, and check the decoder against brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dustline.llm.pages.boosting import fit_boosted_trees
from dustline.llm.pages.extraction import Extractor
from dustline.llm.pages.forest import Forest
from dustline.llm.trees import predict_ensemble

# All pages and their content are synthetic test data.
TITLE = "River ferry returns after repairs"
FIRST_PARAGRAPH = (
    "The ferry crossed the river again on Monday, after a winter in the yard, and all aboard cheered. "
    * 3
)
SECOND_PARAGRAPH = (
    "Its hull was patched in forty places, the engine was rebuilt, and the old brass bell hangs again. "
    * 2
)
ARTICLE_HTML = (
    f"<h1>{TITLE}</h1>\n  <p>{FIRST_PARAGRAPH}</p>\n  <p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = "\n".join([TITLE, FIRST_PARAGRAPH.strip(), SECOND_PARAGRAPH.strip()])
NAV_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "News", "Sport", "Weather")
    )
    + "</ul>"
)
COMMENT_HTML = "<p>I have taken this ferry for thirty years, and the timetable has never been worse than now.</p>"

PAGES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><script>var a = "</p><p>no";</script></head><body>
        <header><a href="/">The Daily Bank</a><nav>{NAV_HTML}</nav></header><!-- <p>old</p> -->
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h2>Comments</h2>{COMMENT_HTML * 9}</section></main>
        <aside><h3>About</h3>{COMMENT_HTML}</aside><footer><p>&copy; The Daily Bank. All rights reserved.</p></footer>""",
    "named": f"""<body class="single has-sidebar">
        <div id="cookie-notice">This site uses cookies, as all do. <button>OK</button></div>
        <div id="topMenu">{NAV_HTML}</div><div class="wrap"><div class="post-content">{ARTICLE_HTML}</div>
        <div class="comment-list"><div class="comment"><div class="comment-body">{COMMENT_HTML}</div></div></div>
        <div class="sidebar">{COMMENT_HTML}{NAV_HTML}</div></div>
        <div class="site-footer">Imprint and terms of use.</div></body>""",
    "unnamed": f"<body><div>{NAV_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_HTML}<div>Made by hand in 1999</div></div></body>",
    "table": f"<TABLE><TR><TD>{NAV_HTML}<TD>{ARTICLE_HTML}</TABLE><div><a href='/a'>Contact</a> | <a href='/b'>Jobs</a></div>",
    "interrupted": f"""<nav>{NAV_HTML}</nav><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot"><p>Buy boots now, and get a second pair for half the price.</p></div><style>p {{}}</style>
        <p hidden>Draft</p><p>{SECOND_PARAGRAPH}<form><label>Your address</label><input><button>Send</button></form>
        <div class="comments"><article class="comment">{COMMENT_HTML}</article></div>
        <footer>Filed under boats</footer></article>""",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return Extractor.fit(spark.createDataFrame([], "page_id long, html string"))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_unseen_layouts(extractor, layout):
    assert extractor.main_texts([PAGES[layout]]) == [ARTICLE_TEXT]


def test_splits_blocks_decodes_entities_and_normalizes_whitespace(extractor):
    body = """<h2>What  <i>next</i>?</h2>
        <p title="a > b">Fish &amp;\tch<b>ip</b>s&#33;<br>1 < 2 &lt;p&gt; <a href=x>see</a> it all
        <ul><li>One<li> Two </ul><blockquote>Ahoy.</blockquote><svg><text>icon</text></svg><p><b>Left open<p>End."""
    lines = [
        "What next?",
        "Fish & chips! 1 < 2 <p> see it all",
        "One",
        "Two",
        "Ahoy.",
        "Left open",
        "End.",
    ]
    assert extractor.main_texts(
        [f"<nav>{NAV_HTML}</nav><article>{ARTICLE_HTML}{body}"]
    ) == ["\n".join([ARTICLE_TEXT, *lines])]


def test_preserves_tables_code_and_links_inside_article(extractor):
    body = """<pre><code>go() <span class="comment"># now</span></code></pre><p><a href=x>The full timetable</a></p>
        <table><thead><tr><th>Day<th>Trips</thead><tbody><tr><td>Monday<td>12</table>"""
    page = f'<nav>{NAV_HTML}</nav><div class="with-sidebar"><main>{ARTICLE_HTML}{body}</main><aside>{COMMENT_HTML}</aside></div>'
    lines = ["go() # now", "The full timetable", "Day", "Trips", "Monday", "12"]
    assert extractor.main_texts([page, "<p>Hello</p>", "Just text"]) == [
        "\n".join([ARTICLE_TEXT, *lines]),
        "Hello",
        "Just text",
    ]


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_HTML}</nav><footer>Imprint</footer>": "",
        PAGES["semantic"]: ARTICLE_TEXT,
        f"<article>{ARTICLE_HTML}<script>never closed<p>text": ARTICLE_TEXT,
        f"<article>{ARTICLE_HTML}<a href='" + "<a " * 50_000: ARTICLE_TEXT,
        "<div>" * 5000 + f"<article>{ARTICLE_HTML}" + "</span>" * 5000: ARTICLE_TEXT,
        f"<article>{ARTICLE_HTML}<p>&#{'9' * 5000};"
        + f"<p>{FIRST_PARAGRAPH}"
        * 5000: "\n".join([ARTICLE_TEXT, "\ufffd", *[FIRST_PARAGRAPH.strip()] * 5000]),
    }
    rows = [*enumerate(expected), (3, PAGES["semantic"]), (None, PAGES["semantic"])]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").withColumns(
        {"text": lit(1), "url": lit(None)}
    )
    extractor = Extractor.fit(pages_df)
    actual = extractor.extract(pages_df).collect()
    assert [(row.page_id, row.text) for row in actual] == [
        (page_id, expected[html]) for page_id, html in rows
    ]
    assert extractor.extract(pages_df.filter("page_id < 0")).collect() == []


def test_decode_finds_highest_scoring_consistent_mask():
    forest = Forest.parse(["<div><p>a</p><div>b<p>c</div></div>d", "e"])
    valid_masks = [
        mask
        for mask in map(np.array, product([False, True], repeat=11))
        if (mask <= mask[forest.parent]).all()
    ]
    for scores in np.random.default_rng(0).normal(size=(50, 11)):
        assert (
            forest.decode(scores).tolist() == max(valid_masks, key=scores.dot).tolist()
        )


def test_boosting_learns_an_interaction_on_held_out_rows():
    features = np.random.default_rng(0).random((6000, 5), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 3] > 0.6)
    trees = fit_boosted_trees(features[:5000], labels[:5000], n_trees=20, depth=3)
    assert (
        np.mean((predict_ensemble(trees, features[5000:]) > 0) == labels[5000:]) > 0.95
    )
