"""All pages in these tests are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm import jobs
from tarnhouse.llm.html_extraction import extract_main_text, main_text
from tarnhouse.sources.literals import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    add_conflicting_columns,
)

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields were under water. Nobody was hurt."
SECOND_PARAGRAPH = "Farmers, who had moved their herds in time, said that the wall would have to be raised. Work starts in May."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End."
MENU_HTML = "<ul>" + "<li><a href='/x'>Section name</a></li>" * 9 + "</ul>"
COMMENT_HTML = "<p>I read this twice, and I must say, with respect, that I do not agree with a word of it. Not one!</p>"


def test_extracts_article_from_every_sample_page(spark, small_tables):
    def get_article_text(page: str) -> str:
        inner_html = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())

    pages = jobs.PAGES.read(spark, small_tables).collect()
    expected = sorted(
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    )
    result_df = jobs.page_texts(spark, small_tables)
    assert result_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert sorted(result_df.collect()) == expected
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=a1>{MENU_HTML}</div><div class=a2><p>Buy, pay later.</div><div class=a3>{ARTICLE_HTML}</div><div>© Us</div>",
        f"<div>{MENU_HTML}</div><div><p>We use cookies.</div><div>{ARTICLE_HTML}</div><div><p>© Us, since 1999.</div>",
        f"<table><tr><td>Our site<tr><td><a href=a>One</a> <a href=b>Two</a><td>{ARTICLE_HTML}<td><p>Weather: mild.</table>",
        f"<div>{MENU_HTML}</div><div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>End.</div></div><div>© Us</div>",
        f"<table><tr><td class=l>{MENU_HTML}<td class=m>{ARTICLE_HTML}<td class=r>Weather: mild.</table>",
        f"<div>{MENU_HTML}</div><div id=x>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br>End.</div><div id=y>All rights reserved.</div>",
        f"<main><article>{ARTICLE_HTML}</article><section id=comments><article>{COMMENT_HTML * 9}</article></section></main>",
        f"<div class='page has-sidebar'><div class=postBody>{ARTICLE_HTML}</div><div class=sideBar>{COMMENT_HTML * 9}</div></div>",
        f"<div id=cookie-notice>{COMMENT_HTML}</div><article>{ARTICLE_HTML}<form><label>Email</label></form></article>",
        f"<article><p>{FIRST_PARAGRAPH}<div class=ad-slot>{COMMENT_HTML}</div><p>{SECOND_PARAGRAPH}{MENU_HTML}<p>End.<footer>Tag</footer></article>",
        f"<header><h1>Site</h1>{COMMENT_HTML}</header>{ARTICLE_HTML}<aside>{COMMENT_HTML * 5}</aside><div hidden>{COMMENT_HTML}</div>",
        f"<title>T</title><script>a='<p>{FIRST_PARAGRAPH}</p>'</script><style>p{{}}</style>{ARTICLE_HTML}",
        f"<!-- <p>x -->{ARTICLE_HTML}<noscript>On!</noscript><svg><title/><text>Logo</text></svg>",
    ],
)
def test_removes_boilerplate_with_or_without_semantic_markup(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<article><header><h1>Flood</h1>By us</header><div>{ARTICLE_HTML}<h2>Figures</h2><ul><li>one<li>two</ul></div>"
            "<table><tr><td>3<td>4</table><blockquote><p>No</blockquote><pre>a\n  b</pre></article>",
            f"Flood {ARTICLE_TEXT} Figures one two 3 4 No a b",
        ),
        (
            f"<div>{COMMENT_HTML}</div><div><h1>Flood</h1>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 6}</div>",
            f"Flood {ARTICLE_TEXT}",
        ),
        (
            f"<title>Flood | Us</title><div><h2>Flood</h2>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 6}</div>",
            f"Flood {ARTICLE_TEXT}",
        ),
        (
            f"<form><div><h1>Flood</h1><div>{ARTICLE_HTML}</div></div></form>",
            f"Flood {ARTICLE_TEXT}",
        ),
        (
            f"<div>{COMMENT_HTML}</div><article><h1>Short title</h1><p>Yes, it is.</p></article>",
            "Short title Yes, it is.",
        ),
        (
            "<p>un<b>bro</b>ken <a title='a>b' href=x>link</a>, 1 < 2",
            "unbroken link, 1 < 2",
        ),
        ("<p>a&nbsp;&lt;p&gt; &amp;amp; &#233;&#x1F600;\n end", "a <p> &amp; é😀 end"),
        (
            "<p>before <span class=ad>Buy!</span><button>Go</button> after</p>",
            "before after",
        ),
        ("no markup at all", "no markup at all"),
        (f"<nav>{MENU_HTML}</nav><footer>{COMMENT_HTML}</footer>", ""),
    ],
)
def test_extracts_complete_article(page, text):
    assert main_text(page) == text


def test_extracts_text_from_pathological_markup():
    assert (
        main_text("<div>" * 20_000 + ARTICLE_HTML + "</span>" * 20_000) == ARTICLE_TEXT
    )
    assert main_text(f"<![bad[ x ]]><p>a &#{'9' * 5000}; b") == "a \ufffd b"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>[]&#;'=/. pax", *"</ <! <? -- li td svg script body h1 CDATA".split()]
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(pieces):
    text = main_text("".join(pieces))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, ARTICLE_HTML, None),
        (None, ARTICLE_HTML, None),
        (3, ARTICLE_HTML * 5000, "old"),
    ]
    pages_df = add_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, html string, text string")
    )
    result_rows = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [row.text for row in result_rows] == [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "",
        "",
        " ".join([ARTICLE_TEXT] * 5000),
    ]
    assert all(row.n_chars == len(row.text) for row in result_rows)
    assert_conflicting_columns_preserved(result_rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []
