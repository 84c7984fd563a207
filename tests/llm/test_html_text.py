"""HTML text extraction tests. The pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatledger.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpora import (
    conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
)

ARTICLE_TEXT = " ".join(
    ["The mill on the river was built in a year when there had been little rain."] * 3
)
COOKIE_NOTICE = " ".join(
    ["We and our partners store data on this device if you agree to it."] * 4
)
KEYWORDS = "mills rivers grain wheels flour history bread water power stones sacks barley oats rye"
HTML_FRAGMENTS = [
    *"<>/&#; ",
    "p",
    "<![",
    "<article>",
    "<div>",
    "<header>",
    "<h1>",
    "<a href>",
    "</",
]
NAV_LINKS = "<div><a href=/a>Home page</a> | <a href=/b>Latest news</a></div>"


def test_block_rules_extract_text_without_semantic_markup():
    page = f"""{NAV_LINKS}<div>Log in</div><div>{KEYWORDS}</div>
        <div><h2>The mill</h2><p>{ARTICLE_TEXT}<p>It still turns.<p>{ARTICLE_TEXT}<p>The end.</div>
        <div>Print this</div>{NAV_LINKS}<p>Served by host 7<p>&copy; Mill press"""
    assert (
        extract_page_text(page)
        == f"The mill {ARTICLE_TEXT} It still turns. {ARTICLE_TEXT} The end."
    )


def test_borderline_block_is_kept_only_next_to_content():
    borderline_text = ARTICLE_TEXT[:100].strip()
    assert (
        extract_page_text(
            f"<div>{ARTICLE_TEXT}</div><div>{borderline_text}</div>{NAV_LINKS}"
        )
        == f"{ARTICLE_TEXT} {borderline_text}"
    )
    assert (
        extract_page_text(
            f"<div>{ARTICLE_TEXT}</div>{NAV_LINKS}<div>{borderline_text}</div>{NAV_LINKS}"
        )
        == ARTICLE_TEXT
    )


def test_title_and_comments_heading_delimit_content_without_class_names():
    page = f"""<div><p>{COOKIE_NOTICE}</div>{NAV_LINKS}<div><div><h1>The mill</h1><p>{ARTICLE_TEXT * 3}<p>The end.
        <div><h3>2 Comments</h3><div><p>{COOKIE_NOTICE * 9}</div></div></div>
        <div><p>{COOKIE_NOTICE}</div></div>"""
    assert extract_page_text(page) == f"The mill {ARTICLE_TEXT * 3} The end."


@pytest.mark.parametrize("article", ["article", "main", "div class='post-content'"])
def test_removes_marked_boilerplate_even_if_it_resembles_prose(article):
    page = f"""<head><title>Mill</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <body class="sidebar-left"><form><div class="has-sidebar"><header><h1>Press</h1></header>
        <div id="cookieNotice">{COOKIE_NOTICE}</div><nav>{NAV_LINKS}</nav>
        <{article}><h1>The mill</h1><p>Short.<div class=ad>{COOKIE_NOTICE}</div><p>{KEYWORDS}</p>
        <p>{ARTICLE_TEXT * 9}<p hidden>Unseen<h3>Read on</h3>{NAV_LINKS}
        <section class=comments><article>{COOKIE_NOTICE}</article></section></{article.split()[0]}>
        <aside>{COOKIE_NOTICE}</aside><footer>{COOKIE_NOTICE}</footer></div></form>"""
    assert extract_page_text(page) == f"The mill Short. {KEYWORDS} {ARTICLE_TEXT * 9}"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<article><p> a&amp;b &lt;c&gt;\n\t&#233;&nbsp;d<br>e<b>f</b>",
            "a&b <c> é d ef",
        ),
        (
            "<article><header><h1>Title</h1><p>By me</header><p>Text</article>",
            "Title Text",
        ),
        (
            "<article><p>see <a href=x>it</a> here<!-- <p>no --><p>cut <a hre",
            "see it here cut",
        ),
        ("<p>a<![if x]>b<![odd c>d &#" + "9" * 5000 + ";", "abd \ufffd"),
        ("bare text", "bare text"),
        (f"<nav>{NAV_LINKS}</nav>{NAV_LINKS}", ""),
    ],
)
def test_parses_markup_like_a_browser(page, expected):
    assert extract_page_text(page) == expected


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extract_main_text_handles_edge_cases(spark):
    deeply_nested_html = "<div>" * 20_000 + f"<p>{ARTICLE_TEXT}</p>" * 5000
    pages = make_documents_df(
        spark, [None, "", deeply_nested_html, "<p>a", "<p>a"], ids=[None] * 5
    )
    pages = pages.toDF("page_id", "html")
    rows = extract_main_text(add_conflicting_columns(pages, "text")).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        " ".join([ARTICLE_TEXT] * 5000),
        "a",
        "a",
    ]
    assert conflicting_columns_preserved(rows)
    assert extract_main_text(pages.limit(0)).collect() == []
