"""Main text of web pages.

The page is read as a stream of parser events into lines, one per block of text. Each line
has a text-to-tag ratio: its characters for every tag met since the line before. Article text
has long lines with few tags, menus and link lists the opposite. The ratios are smoothed with
a Gaussian and split into two clusters; a region of the page (an article, a section, a plain
container) is content when one of its lines falls into the upper cluster. All lines of a
content region are kept, and so are regions inside it, between two of them or beside one, unless they
are lists of links. So short paragraphs survive wherever they stand in the article. A title that
stands outside of the content is added.

Parts that a page marks as something else, such as navigation, forms, scripts, adverts or
reader comments, never count as content. Names can mislead, though: themes call the container of the
article has-sidebar or share-enabled. So names are judged once the page is read, see ``misnamed``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never part of an article.
OTHER_ELEMENTS = frozenset({
    "nav", "aside", "footer", "form", "script", "style", "head", "noscript", "template", "iframe",
    "button", "select", "textarea", "svg", "menu", "dialog", "object", "canvas",
})
# Words in a class, id or role that mark such parts.
OTHER_NAMES = frozenset({
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion", "related",
    "replies", "reply", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "widget", "complementary", "contentinfo", "alert", "alertdialog", "dialog",
})
# Words that such names are often joined with, as in related-posts or cookie-notice.
PART_WORDS = frozenset({
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form",
    "group", "header", "icons", "inner", "item", "items", "left", "link", "links", "list", "media", "panel", "post", "posts",
    "right", "row", "section", "signup", "site", "slot", "stories", "thread", "title", "top", "unit", "user", "wrap", "wrapper",
})
COMMENT_NAMES = frozenset({"comment", "comments", "disqus", "replies", "reply"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Elements that end a block of text.
BLOCKS = frozenset({
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}) | OTHER_ELEMENTS
# Elements that open a region of their own.
REGIONS = frozenset({"article", "body", "div", "header", "main", "section", "table", "td"}) | OTHER_ELEMENTS
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})
# An element that may lack its end tag ends where one of these starts.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}


@dataclass
class Line:
    """A block of text. ``other`` is set by elements, ``marks`` are the parts around it that a name marks."""

    text: str
    tags: int
    linked: int
    region: int
    other: bool
    marks: tuple[int, ...]
    article: bool
    heading: str


@dataclass
class _Open:
    tag: str
    region: int = 0
    other: bool = False
    marks: tuple[int, ...] = ()
    article: bool = False
    heading: str = ""
    link: bool = False


def marking_name(tag: str, given: dict[str, str], article: bool) -> str | None:
    """The class, id or role that names a part as something else than content.

    Ids inside articles are often made from headings (related-work), so there a name counts only
    when all its words speak of such a part. A heading's own id never counts.
    """
    names = " ".join(given.get(n, "") for n in ("class", "id", "role") if n != "id" or tag not in HEADINGS).lower().split()
    marking = [name for name in names if _words(name) & OTHER_NAMES and (not article or _names_part(name))]
    # A plain name, such as sidebar, says more than one that may describe a layout.
    return min(marking, key=lambda name: name not in OTHER_NAMES, default=None)


def _words(name: str) -> set[str]:
    return {word for word in re.split(r"[^a-z0-9]+", name) if word}


def _names_part(name: str) -> bool:
    return all(word in OTHER_NAMES or word in PART_WORDS or any(c.isdigit() for c in word) for word in _words(name))


@dataclass
class LineReader(HTMLParser):
    """Collects a page's lines from parser events."""

    lines: list[Line] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Open("")]
        self.tags, self.linked, self.parts = 0, 0, []
        self.above = [0]  # For each region the one around it.
        self.marks = []  # The name of each marked part.
        self.around_main = ()  # Marked parts around the main element.

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            at = self.open[-1]
            self.lines.append(Line(text, self.tags, self.linked, at.region, at.other, at.marks, at.article, at.heading))
            self.tags = 0
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if tag in ENDED_BY.get(self.open[-1].tag, ()):
            self.open.pop()
        above = self.open[-1]
        given = {name: value or "" for name, value in attrs}
        other = (tag in OTHER_ELEMENTS or tag == "header" and not above.article or "hidden" in given
                 or "display:none" in given.get("style", "").replace(" ", ""))
        marks = above.marks
        name = marking_name(tag, given, above.article) if tag not in ("html", "body", "article", "main") else None
        if name is not None:
            marks += (len(self.marks),)
            self.marks.append(name)
        if tag == "main":
            self.around_main += marks
        region = above.region
        if tag in REGIONS and not above.article:
            region = len(self.above)
            self.above.append(above.region)
        self.open.append(_Open(tag, region, above.other or other, marks, above.article or tag in ("article", "main"),
                               above.heading or tag * (tag in HEADINGS), above.link or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        # An end tag closes everything opened since its start tag; without one it is stray.
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if self.open[i].tag in REGIONS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.open[-1].link:
            self.linked += len(data.strip())


def _may_describe_layout(name: str) -> bool:
    return name not in OTHER_NAMES and (not _names_part(name) or bool(_words(name) & {"left", "right"}))


def misnamed(lines: list[Line], names: list[str], around_main: tuple[int, ...]) -> set[int]:
    """Marked parts that hold the article in spite of their name.

    Only parts around the page's longest text are in question, reader comments aside. Such a part is the
    article's container if the page's title or main element is in it too. So is one whose name may
    describe a layout, such as has-sidebar, if it holds more text than all that is unmarked and no
    article stands elsewhere.
    """
    comments = {mark for mark, name in enumerate(names) if _words(name) & COMMENT_NAMES and _names_part(name)}
    shown = [line for line in lines if not line.other and not comments.intersection(line.marks)]
    longest = max(shown, key=lambda line: len(line.text), default=None)
    if longest is None or not longest.marks:
        return set()
    title = next((line.marks for line in shown if line.heading == "h1"), ())
    found = set(longest.marks).intersection(title + around_main)
    free = [line for line in shown if found.issuperset(line.marks)]
    if not any(line.article for line in free):
        rest = sum(len(line.text) for line in free if not line.heading)
        found |= {mark for mark in longest.marks if _may_describe_layout(names[mark])
                  and sum(len(line.text) for line in shown if mark in line.marks) > rest}
    return found


def smooth(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing that treats both ends as if the page went on with nothing."""
    reach = int(3 * sigma + 0.5)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach), weights / weights.sum(), mode="valid")


def split_clusters(values: np.ndarray) -> float:
    """Threshold between two clusters of the values (one-dimensional two-means)."""
    threshold = float(values.mean())
    for _ in range(100):
        low, high = values[values < threshold], values[values >= threshold]
        if not len(low) or not len(high):
            break
        moved = (low.mean() + high.mean()) / 2
        if moved == threshold:
            break
        threshold = float(moved)
    return threshold


def content_regions(lines: list[Line], dense: set[int], above: list[int]) -> set[int]:
    """Regions with dense text, and those inside, between or beside them that aren't lists of links."""
    places = [i for i, line in enumerate(lines) if line.region in dense]
    # The outermost regions hold the whole page, so being inside one of them says nothing.
    around = {above[region] for region in dense if above[above[region]]}
    kept = set(dense)
    for region in {line.region for line in lines} - dense:
        own = [i for i, line in enumerate(lines) if line.region == region]
        if 2 * sum(lines[i].linked for i in own) > sum(len(lines[i].text) for i in own):
            continue
        outer = region
        while outer and outer not in dense:
            outer = above[outer]
        if outer or above[region] in around or places[0] < own[0] < places[-1]:
            kept.add(region)
    return kept


def main_text(html: str | None) -> str:
    """Blocks of the page's content regions, one per line; empty when there is no text."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    lines = reader.lines
    void = misnamed(lines, reader.marks, reader.around_main)
    other = [line.other or not void.issuperset(line.marks) for line in lines]
    candidates = [line for line, is_other in zip(lines, other) if not is_other]
    if not candidates:
        return ""
    scores = smooth(np.array([0.0 if is_other else len(line.text) / max(1, line.tags) for line, is_other in zip(lines, other)]))
    own = scores[~np.array(other)]
    # Without other parts on the page there may be one cluster only: all its lines.
    threshold = min(split_clusters(scores), own.max())
    dense = {line.region for score, line in zip(own, candidates) if score >= threshold}
    content = content_regions(candidates, dense, reader.above)
    kept = [line for line in candidates if line.region in content]
    title = next((line for line in candidates if line.heading == "h1"), None)
    if title is not None and not any(line.heading == "h1" for line in kept):
        kept = [line for line in candidates if line is title or line.region in content]
    return "\n".join(line.text for line in kept)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """All rows with ``text``, the page's main text, in place of the ``html`` column.

    Null, empty and textless pages give an empty text; broken markup is read as far as it
    makes sense. A column named ``text`` in the input is replaced.
    """
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in (html.lower(), "text")]
    return pages.select(*kept, texts(F.col(f"`{html}`")).alias("text"))
