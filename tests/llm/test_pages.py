import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm.corpus import SCHEMAS
from tallyworks.llm.pages import boosting, dom
from tallyworks.llm.pages.extraction import (
    decode,
    default_extractor,
    extract_main_text,
    predict_main_texts,
)
from tallyworks.llm.pages.features import compute_node_features
from tallyworks.llm.pages.layouts import generate_labeled_pages
from tests.llm.corpora import generate_text
from tests.support import to_multiset

# These synthetic pages are independent of the training page generator.
A, B, C, NOISE = (generate_text(seed, 40).replace("\n", " ") for seed in range(4))
NAV_LINKS = (
    '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
)
BODY = f"<h1>The title</h1><p>{A}</p><h2>Part</h2><p>{B}</p><p>Yes.</p><p>{C}</p>"
ARTICLE_TEXT = "\n".join(["The title", A, "Part", B, "Yes.", C])
BOILERPLATE_HTML = (
    f'<div class="ad-slot">{NOISE}</div><form><p>Join us</p><input></form>'
)
PAGES = {
    "bare": BODY,
    "semantic": f"<header><p>Daily paper</p><nav>{NAV_LINKS}</nav></header><main><article>{BODY}"
    f"</article><aside><h3>More</h3><p>{NOISE}</p></aside></main><footer><p>{NOISE}</p></footer>",
    "class names": f'<div id="cookie-banner"><p>{NOISE}</p></div><div class="topNav">{NAV_LINKS}</div>'
    f'<div class="post-body">{BODY}</div><div class="sidebar"><p>{NOISE}</p></div>',
    "no clues": f"<div><div>{NAV_LINKS}</div><div>{BODY}</div><div><div>{NAV_LINKS}</div>2020 Nobody</div>",
    "long comments": f'<article>{BODY}</article><section id="comments"><h2>Comments</h2>'
    + f'<article class="comment"><p>{NOISE} {NOISE}</p></article>' * 30,
    "comments inside": f'<article>{BODY}<div class="comments"><p>{NOISE}<p>{NOISE}</div></article>',
    "unnamed comments": f"<nav>{NAV_LINKS}</nav><article>{BODY}</article><section><h3>3 replies</h3>"
    + f"<div><b>Reader</b><p>{NOISE}</p></div>" * 3,
    "inserts": f"<article>{BODY.replace('<h2>', BOILERPLATE_HTML + '<h2>')}"
    f'<p class="share">{NAV_LINKS}</p><footer>Filed under news</footer></article>',
    "wrapped in a form": f'<form><div class="menu">{NAV_LINKS}</div><div id="content">{BODY}</div>',
    "layout table": f"<table><tr><td>{NAV_LINKS}<td>{BODY}<tr><td>2020 Nobody {NAV_LINKS}</table>",
}
HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <td> <b> </b> <a <!-- > " = x &'.split()


def blocks(page):
    return [text for text in dom.parse_pages([page]).texts if text]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_text(layout):
    assert predict_main_texts(default_extractor(), [PAGES[layout]]) == [ARTICLE_TEXT]


def test_preserves_article_lists_quotes_and_tables():
    extra_html = "<ul><li>one<li>two</ul><blockquote>said so</blockquote><table><tr><td>1<td>2</table>"
    page = f"<nav>{NAV_LINKS}</nav><article>{BODY}{extra_html}</article>"
    (text,) = predict_main_texts(default_extractor(), [page])
    assert text == f"{ARTICLE_TEXT}\none\ntwo\nsaid so\n1\n2"


def test_held_out_accuracy():
    forest = dom.parse_pages(generate_labeled_pages(300, seed=1))
    keep_mask = decode(
        forest, default_extractor().log_odds(compute_node_features(forest))
    )
    assert (keep_mask == forest.marked)[forest.has("text")].mean() > 0.98


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n\t<b>b</b>c<br>d </p>tail", ["a bc d", "tail"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9; a&nbsp;b</p><p>&nbsp;",
            ["<p> &amp; éé a b"],
        ),
        ('<title>t</title><SCRIPT>x="</p><p>"</SCRIPT><!-- <p>c --><p>a', ["a"]),
        ('<p title="a > b">1 < 2<p><b>unclosed<p>next', ["1 < 2", "unclosed", "next"]),
        (
            '<div hidden><p>a</div><p style="display: none">b<p>c<button>Go</button>',
            ["c"],
        ),
        ("</div><p>a</span><a href=", ["a"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(7),
)
def test_html_parsing_matches_browser_behavior(page, expected):
    assert blocks(page) == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    forest = dom.parse_pages(["".join(fragments), "<p>next"])
    assert (forest.end <= forest.end[forest.parent]).all()
    assert len(forest.roots) == 2 and forest.texts[-1] == "next"


def test_decode_prunes_descendants_of_dropped_nodes():
    forest = dom.parse_pages(["<div><p>a</p></div><div><p>b</p></div>"])
    keep_mask = decode(forest, np.array([1, -9, 2, 2, -1, 2, 2]))
    assert keep_mask.tolist() == [True, False, False, False, True, True, True]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > -0.5)
    model = boosting.fit(features[:, :4000], labels[:4000], trees=40, depth=3)
    assert ((model.log_odds(features[:, 4000:]) > 0) == labels[4000:]).mean() > 0.95


def test_handles_edge_case_pages_and_empty_table(table):
    long_page = f"<article>{f'<p>{A}' * 5000}</article>"
    rows = [
        (1, "u", BODY),
        (1, "u", BODY),
        (None, None, None),
        (2, "", ""),
        (3, "u", long_page),
    ]
    rows += [(4, "u", "<div>" * 20_000 + BODY), (5, "u", f"<nav>{NAV_LINKS}</nav>")]
    pages = table(rows, SCHEMAS["pages"]).withColumn("text", F.lit("mine"))
    texts = [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "",
        "",
        "\n".join([A] * 5000),
        ARTICLE_TEXT,
        "",
    ]
    expected = [(*row[:2], text) for row, text in zip(rows, texts, strict=True)]
    assert to_multiset(extract_main_text(pages)) == to_multiset(expected)
    assert extract_main_text(table([], SCHEMAS["pages"])).isEmpty()
