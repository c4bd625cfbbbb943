"""Tests for main text extraction from synthetic HTML pages, including deliberately malformed ones."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm.html_blocks import read_page
from moodmill.llm.html_extraction import extract_main_text, main_text
from moodmill.operators import joins
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, create_df

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = [
    " ",
    *"< > </ <! -- = ' <p> </p> <b> </b> <li> <h1> </h2> <nav> <main> </main> & a".split(),
]
MARKUP_CASES = {
    "<p>a <b>b</b>c\n\t d<br>e<p>f &amp;&nbsp;&#x67; &lt;p&gt; &copy": "a bc d e\n\nf & g <p> ©",
    "x<div>y<div>z</div>w</div>v": "x\n\ny\n\nz\n\nw\n\nv",
    '<title>t</title><script>a="</p><p>"</SCRIPT><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2': "1 < 2",
    "<header>h</header><nav>n</nav><p>kept<aside>s</aside><form><p>f</form><footer>f</footer>": "kept",
    "<div class='x ad-slot'>a</div><div id=comments><article>c</article></div>": "",
    "<p hidden>h<p class=headline>kept": "kept",
    "<div class=cookieNotice>c</div><div role=navigation>n</div><p>kept<span style='display: none'>h</span>": "kept",
    "<p>out<article><header><h1>Title</h2></header><p><a href=x>link</a><footer>by</footer></article>": "Title\n\nlink",
    "<body class=sidebar><div class=has-sidebar><p>kept</div><ul><li><a href=/>Home</a><li><a>Away</a></ul>": "kept",
    "<div class='layout sidebar-left'><main><p>kept</main><p>out</div>": "kept",
    "<form id=page><article><p>kept</article></form>": "kept",
    "<ul><li class=ad>a<li>b</ul><table><tr><td>c<td>d</table></span></div><svg/>e": "b\n\nc\n\nd\n\ne",
    "<article><p>same<p>same</article><p>cut <a href='": "same\n\nsame",
    "<p>&#" + "9" * 5_000 + "; &#" + "0" * 5_000 + "65;<!-- open": "\ufffd A",
    "<nav>only furniture</nav>": "",
}


@pytest.mark.parametrize(
    ("html", "expected"), MARKUP_CASES.items(), ids=range(len(MARKUP_CASES))
)
def test_extracts_main_text_using_markup_only(html, expected):
    assert main_text(read_page(html), {}) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_nonempty_normalized_blocks(fragments):
    text = main_text(read_page("".join(fragments)), {})
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_long_deeply_nested_pages_are_not_truncated():
    assert main_text(
        read_page("<div><b>x" * 50_000 + "</i>" * 50_000), {}
    ) == "\n\n".join("x" * 50_000)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_removes_boilerplate_subtrees_repeated_within_host(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    slogan = "<div><p>Best in town<p>Since 1900</div>"
    quote = "<p>An old saying"
    pages = [
        ("http://Shop.test/", f"{slogan}<p>Story {n}", f"Story {n}") for n in range(600)
    ]
    pages += [
        (url, f"{slogan}<p>Own", "Best in town\n\nSince 1900\n\nOwn")
        for url in ("http://other.test", None, "x")
    ]
    pages += [
        (f"http://copies.test/{n}", f"<!-- {n} --><p>One article", "One article")
        for n in range(9)
    ]
    for story in (f"News {n}{quote * (n < 5)}" for n in range(10)):
        html = f"<article><p>{story}<div>Tell a friend</div>"
        pages.append(("http://news.test/", html, story.replace("<p>", "\n\n")))
    body = "A long report that is printed" + " again and" * 25 + " again."
    pages += [
        (
            "http://wire.test/",
            f"<article><h1>Day {n}</h1><p>{body}",
            f"Day {n}\n\n{body}",
        )
        for n in range(9)
    ]
    df = create_df(
        spark, PAGE_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(pages)]
    )
    assert to_multiset(extract_main_text(df).select("page_id", "text")) == to_multiset(
        enumerate(text for _, _, text in pages)
    )


def test_preserves_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, None, None),
        (1, "http://a.test", ""),
        *[(2, "http://a.test", "<p>x")] * 3,
    ]
    df = with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows), "text", "host")
    extracted = extract_main_text(df)
    assert extracted.columns == df.columns
    expected = [(None, "", "mine"), (1, "", "mine"), *[(2, "x", "mine")] * 3]
    assert to_multiset(extracted.select("page_id", "text", "_host")) == to_multiset(
        expected
    )
