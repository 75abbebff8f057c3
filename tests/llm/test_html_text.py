"""Tests for article extraction. The pages are synthetic, with layouts not in the decision tree's training data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import html_text
from tallyhouse.llm.example_pages import generate_example_pages
from tallyhouse.llm.html_blocks import FEATURES, page_blocks
from tests.llm import plain
from tests.support import assert_rows_equal

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after "
    + "many long weeks of repairs and " * 6
    + "much debate."
)
SECOND_PARAGRAPH = (
    "Boats were said to be " + "slowly and steadily returning " * 8 + "by noon."
)
COMMENT_TEXT = (
    "I have lived here all my life and "
    + "I never saw anything like it, " * 9
    + "honestly."
)
NAVIGATION_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">World news</a><li><a href="/c">Sport</a></ul>'
ARTICLE_BODY_HTML = (
    f"<p>{FIRST_PARAGRAPH}<h2>What next?</h2><p>Yes.<p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED_ARTICLE_TEXT = (
    f"Harbour reopens\n{FIRST_PARAGRAPH}\nWhat next?\nYes.\n{SECOND_PARAGRAPH}"
)

LAYOUTS = {
    "landmarks": f"""<header><h1>The Daily Tide</h1>{NAVIGATION_HTML}</header><main><article><header><h1>Harbour reopens</h1>
        </header>{ARTICLE_BODY_HTML}<aside><p>{COMMENT_TEXT}</aside><footer>Filed under ports</footer><section class="comments">
        <article><p>{COMMENT_TEXT}</p></article></section></article></main><footer><p>{COMMENT_TEXT}</p></footer>""",
    "named divisions": f"""<body class="has-sidebar"><div id="cookieBanner">{COMMENT_TEXT}</div><div class="navbar">{NAVIGATION_HTML}
        </div><div class="content-sidebar-wrap"><div class="story"><h1>Harbour reopens</h1>{ARTICLE_BODY_HTML}<div class="share">
        Share this</div></div><div class="sidebar"><div class="content"><p>{COMMENT_TEXT}</div></div></div>""",
    "nameless divisions": f"""<div class="x1">{NAVIGATION_HTML}</div><div class="x2"><h1>Harbour reopens</h1>{ARTICLE_BODY_HTML}</div><div>
        <div><a href="/u">ann</a> wrote<p>{COMMENT_TEXT}</div></div><div>Rights reserved. <a href="/t">Terms</a></div>""",
    "table": f"<table><tr><td>{NAVIGATION_HTML}<td><h1>Harbour reopens</h1>{ARTICLE_BODY_HTML}<td>Buy boats now<tr><td>Since 1900</table>",
    "one big form": f"""<form><nav>{NAVIGATION_HTML}</nav><div id="main"><h1>Harbour reopens</h1>{ARTICLE_BODY_HTML}</div></form>""",
    "more comments than article": f"""<div class="post"><h1>Harbour reopens</h1>{ARTICLE_BODY_HTML}</div><div id="comments">
        {f"<p>{COMMENT_TEXT}" * 20}<form><label>Your name</label><textarea>Type here</textarea></form></div>""",
    "sections without names": f"""<div>{NAVIGATION_HTML}</div><div><h1>Harbour reopens</h1><div><p>{FIRST_PARAGRAPH}</div><div>
        <h2>What next?</h2><p>Yes.<p>{SECOND_PARAGRAPH}</div></div><div>{NAVIGATION_HTML}<p>Made by the sea since 1900.</div>""",
    "divisions as paragraphs": f"""<div>{NAVIGATION_HTML}</div><div><h1>Harbour reopens</h1><div>{FIRST_PARAGRAPH}</div>
        <div>What next?</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div><div>{NAVIGATION_HTML}</div>
        <div>Made by the sea since 1900.</div>""",
    "no element of its own": f"""<body><div><p>{COMMENT_TEXT}</div>{NAVIGATION_HTML}<h1>Harbour reopens</h1>{ARTICLE_BODY_HTML}{NAVIGATION_HTML}<div>
        <h3>Your say</h3><p>{COMMENT_TEXT}</div><p>Made by the sea since 1900.</body>""",
}


def extract_main_text(html: str) -> str:
    return html_text.main_texts([html], html_text.default_classifier())[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(LAYOUTS[layout]) == EXPECTED_ARTICLE_TEXT


def test_block_classifier_is_accurate_on_unseen_pages():
    is_correct = []
    for html, article in generate_example_pages(pages=150, seed=1):
        texts, features = page_blocks(html)
        predictions = html_text.default_classifier().predict(features)
        is_correct += [
            prediction == (text in article.split("\n"))
            for text, prediction in zip(texts, predictions, strict=True)
        ]
    assert sum(is_correct) / len(is_correct) > 0.99


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p> a&amp;b &lt;i&gt;&nbsp;&#233;&#x1F600;\n\t c </p>", ["a&b <i> é😀 c"]),
        (
            "<p>un<b>bro</b>ken<!-- <p>x --> one<br>line<br> <br>two",
            ["unbroken one line", "two"],
        ),
        (
            '<title>t</title><script>var a="</p>";</script><style>p{}</style><p title="a>b">x',
            ["x"],
        ),
        (
            "<div>before<p>inner</p>after</div></b></div>end",
            ["before", "inner", "after", "end"],
        ),
        (
            '<p>a <span hidden>x</span>b<div style="display: none">y</div><script>never closed',
            ["a b"],
        ),
        ("<p>1 < 2 <![odd]> and <svg/>3 > 2", ["1 < 2 and 3 > 2"]),
    ],
)
def test_parses_markup_into_visible_text_blocks(html, blocks):
    assert page_blocks(html)[0] == blocks


def test_block_features_include_adjacent_word_counts_and_link_densities():
    _, features = page_blocks(
        '<p><a href="/">a b</a><p>a <a href="/">b</a> c d<p><a name="top">a</a>'
    )
    assert dict(zip(FEATURES[:6], features[1], strict=False)) == {
        "words": 4,
        "link_density": 0.25,
        "previous_words": 2,
        "previous_link_density": 1,
        "next_words": 1,
        "next_link_density": 0,
    }


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <!-- --> &# ; ' <p> </p> <a <li> <td> <script> <h1> x".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    page = LAYOUTS["landmarks"]
    long_page = "<article>" + "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}" * 5000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", page),
        (3, "u", page),
        (3, "u", page),
        (4, "u", f"<nav>{NAVIGATION_HTML}"),
    ]
    rows += [(5, "u", long_page), (6, "u", f"<article>&#{'9' * 5000};")]
    pages_df = plain.with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )
    expected_texts = [
        "",
        "",
        EXPECTED_ARTICLE_TEXT,
        EXPECTED_ARTICLE_TEXT,
        EXPECTED_ARTICLE_TEXT,
        "",
        "\n".join([FIRST_PARAGRAPH] * 5000),
        "�",
    ]
    extracted_df = html_text.extract_text(pages_df.withColumn("text", pages_df["url"]))
    assert_rows_equal(
        extracted_df,
        [(*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)],
    )
    assert_rows_equal(html_text.extract_text(pages_df.limit(0)), [])


def test_trains_classifier_on_custom_labels(spark):
    link_only_examples = [
        (f"{NAVIGATION_HTML}{ARTICLE_BODY_HTML}", "Home\nWorld news\nSport")
    ] * 30 + [(None, None)]
    labelled_df = create_literal_df(
        spark, link_only_examples, "html string, text string"
    )
    assert html_text.main_texts(
        [LAYOUTS["table"]], html_text.train_classifier(labelled_df)
    ) == ["Home\nWorld news\nSport"]
    assert html_text.main_texts(
        [LAYOUTS["table"]], html_text.train_classifier(labelled_df.limit(0))
    ) == [""]
