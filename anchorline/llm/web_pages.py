"""The main text of web pages.

The parser's events cut a page into lines, one for each block element.  The
ratio of text to tags is high where people write and low in menus and teasers;
smoothed over neighbouring lines, it splits into two clusters, and the lines of
the upper one show which regions of the page hold its content.  Those regions
are returned whole, so that short lines of an article stay with the long ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike "
    "strong sub sup time tt u var wbr br img".split()
)
# Elements that never hold content, and names that pages give to their other parts.
UNREAD = frozenset(
    "head title script style noscript template nav aside footer form button select textarea option iframe object svg canvas "
    "audio video dialog menu".split()
)
PARTS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promoted promotion recommended related replies share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
REMARKS = frozenset("comment comments disqus replies".split())
ARTICLES = ("article", "main")
# A start of one of these ends an open paragraph, list item or cell of the same kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
NAME_PARTS = re.compile(r"[a-z]+")
TAG_OPENING = re.compile(r"<[a-zA-Z/!?]")


@dataclass
class Element:
    tag: str
    hidden: bool
    region: int
    in_article: bool
    remarks: bool


@dataclass
class Line:
    text: str
    tags: int
    region: int
    in_article: bool
    hidden: bool


def _named_parts(attributes: dict[str, str]) -> set[str]:
    """Page parts that an element's class and id name, unless they say that it has or lacks them."""
    found = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split():
        words = NAME_PARTS.findall(name)
        if words and words[0] not in ("has", "no", "with", "without"):
            found.update(words)
    return found & PARTS


class PageLines(HTMLParser):
    """Collects the lines of a page while its events stream by."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [Element("", False, 0, False, False)]
        self.text: list[str] = []
        self.tags = 0
        self.elements = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        here = self.open[-1]
        if text:
            self.lines.append(Line(text, max(self.tags, 1), here.region, here.in_article, here.hidden))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        for sibling in CLOSES.get(tag, ()):
            if self.open[-1].tag == sibling:
                self.open.pop()
        self.elements += 1
        parent = self.open[-1]
        attributes = {k: v or "" for k, v in attrs}
        parts = set() if tag in ("html", "body", *ARTICLES) else _named_parts(attributes)
        remarks = parent.remarks or bool(_named_parts(attributes) & REMARKS)
        hidden = parent.hidden and not (tag in ARTICLES and not remarks)
        hidden |= remarks or tag in UNREAD or attributes.get("role", "").lower() in ROLES or "hidden" in attributes
        hidden |= "display:none" in attributes.get("style", "").replace(" ", "").lower()
        # The head of an article holds its title.
        hidden |= not parent.in_article and (tag == "header" or bool(parts)) or bool(parts - {"header"})
        in_article = parent.in_article or tag in ARTICLES
        region = parent.region if parent.in_article or tag in INLINE or tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6") else self.elements
        self.open.append(Element(tag, hidden, region, in_article, remarks))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def smooth(values: np.ndarray, deviation: float) -> np.ndarray:
    """Gaussian mean over neighbouring values."""
    reach = int(np.ceil(2 * deviation))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    total = np.convolve(values, weights)[reach : reach + len(values)]
    return total / np.convolve(np.ones(len(values)), weights)[reach : reach + len(values)]


def split_point(values: np.ndarray) -> float:
    """Value from which on the upper of two clusters begins (two-means, starting from both ends)."""
    low, high = values.min(), values.max()
    while True:
        middle = (low + high) / 2
        upper = values >= middle
        if upper.all():
            return middle
        means = values[~upper].mean(), values[upper].mean()
        if means == (low, high):
            return middle
        low, high = means


def main_text(html: str, deviation: float = 1.0) -> str:
    """The lines of the content regions of a page, in page order, joined by line feeds."""
    parser = PageLines()
    # A marked section ends at the next bracket, and so does a comment without an end.
    closed = html.rfind("-->") + 1
    html = (html[:closed] + html[closed:].replace("<!--", "<! ")).replace("<![", "<! [")
    # A tag that the page never finishes is no text; it would be tried again from each of its brackets.
    finished = html.rfind(">") + 1
    unfinished = TAG_OPENING.search(html, finished)
    parser.feed(html[: unfinished.start()] if unfinished else html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    articles = any(line.in_article and not line.hidden for line in lines)
    if articles:
        # What stands beside an article does not compete with it.
        for line in lines:
            line.hidden |= not line.in_article
    if all(line.hidden for line in lines):
        return ""
    ratios = smooth(np.array([0.0 if line.hidden else len(line.text) / line.tags for line in lines]), deviation)
    content = ratios >= split_point(ratios)
    regions = {line.region for line, chosen in zip(lines, content, strict=True) if chosen and not line.hidden}
    kept = [i for i, line in enumerate(lines) if line.region in regions and not line.hidden]
    if not articles:
        # Short blocks between the regions belong to the text.
        kept = [i for i in range(kept[0], kept[-1] + 1) if not lines[i].hidden]
    return "\n".join(lines[i].text for i in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` has one line per block of the main content, with character
    references decoded and white space folded.  It is empty for NULL, empty
    and content-free pages.  ``n_chars`` counts its code points.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py() or "") for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    columns = [F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")]
    found = pages.select(*columns).mapInArrow(extract, "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
