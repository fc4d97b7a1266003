"""Main text of web pages.  All pages are made up for the tests."""

from __future__ import annotations

import pytest

from anchorline.llm.web_pages import extract_text, main_text

LONG = "A paragraph that somebody wrote, with many words in a row and few tags between them."
FRAME = (
    "<html><head><title>Site</title><style>p{{}}</style></head><body><header>Site name and a claim that is long</header>"
    "<nav><ul><li><a href=/>Home</a><li><a href=/x>Next</a></ul></nav>"
    "<div class='cookie-notice'>We use cookies, and it takes us a while to say so in full length.</div>{}"
    "<aside>About us</aside><div id=comments><article><p>Great text, I liked every single word of it!</p></article></div>"
    "<form><label>Mail</label><input></form><script>var a = '</p>';</script><footer>&copy; 2024</footer></body></html>"
)


@pytest.mark.parametrize("holder", ["<article>{}</article>", "<div id=content class=with-sidebar>{}</div>", "<main><div>{}</div></main>"])
def test_articles_are_kept_whole(holder):
    body = f"<h1>Title &amp;\n more</h1><p>Short.</p><p>{LONG}<br>{LONG}</p><ul><li>one<li>two</ul><p><b>{LONG}<p>End &lt;3"
    want = ["Title & more", "Short.", f"{LONG} {LONG}", "one", "two", LONG, "End <3"]
    assert main_text(FRAME.format(holder.format(body))).split("\n") == want


def test_a_short_article_wins_over_long_notices():
    assert main_text(FRAME.format("<article><header><h1>Hm.</h1></header><p>No.<footer>by me</footer></article>")) == "Hm.\nNo."


@pytest.mark.parametrize(
    ("html", "text"),
    [("", ""), ("plain  text", "plain text"), ("<p>a<p>b", "a\nb"), ("<nav>a</nav>", ""), ("a < b", "a < b"), ("<p>a<a hre", "a")],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("piece", ["<a ", "<!-- x>", "<div>x", "<![CDATA[ x>"])
def test_broken_markup_takes_no_squared_time(piece):
    main_text(piece * 20_000)


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", "<p>é😀</p>", "x"), (2, None, None, "x"), (None, "v", "", "x"), (1, "u", "<p>é😀</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = sorted(extract_text(pages).collect(), key=repr)
    assert [tuple(r) for r in got] == sorted([(1, "u", "é😀", 2), (1, "u", "é😀", 2), (2, None, "", 0), (None, "v", "", 0)], key=repr)
    assert extract_text(pages.limit(0)).count() == 0
