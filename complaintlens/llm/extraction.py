"""Main text of web pages from the distribution of text over lines.

A page becomes lines, one for each block of text. Markup that never holds the article is
stripped first and leaves a gap of empty lines. Text lengths are then summed over a sliding
window of lines: the text begins where the sum surges and ends where it dives to zero, and all
lines between the two are kept, short ones too.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

WINDOW = 3
SURGE = 86

#: Elements that never hold main text.
STRIPPED = frozenset("head script style noscript template iframe object svg canvas button select option textarea".split())
#: Elements beside the main text. An article ends them, also where their end tag is missing.
BARS = frozenset("nav footer aside dialog menu".split())
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Names in class, id or role that mark page furniture anywhere. Only whole names count: "has-sidebar" says something about a wrapper.
FURNITURE = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies menu nav navbar navigation newsletter notice notices popup promo promotion related respond share sharing sidebar social sponsor sponsored subscribe widget ad-banner ad-container ad-slot cookie-banner cookie-consent cookie-notice main-menu main-nav related-articles related-posts share-buttons social-links social-share widget-area".split())
#: And those that do so outside an article only.
PAGE_FURNITURE = FURNITURE | frozenset("complementary contentinfo copyright footer header masthead search topbar page-footer page-header site-footer site-header".split())


class _Element:
    """An open or closed element and the lines ``first`` to ``last`` (exclusive) that it holds."""

    def __init__(self, tag: str, first: int, within: bool):
        self.tag, self.first, self.within = tag, first, within
        self.last, self.depth, self.closed = first, 1, True

    def holds(self, other: _Element) -> bool:
        return self.first <= other.first and other.last <= self.last


class _Lines(HTMLParser):
    """Collects the lines of a page outside stripped elements, and the elements named as furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.line: list[str] = []
        self.article = 0
        self.skipped = ""
        self.depth = 0
        self.open: list[_Element] = []
        self.named: list[_Element] = []
        self.articles: list[_Element] = []

    def break_line(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            self.lines.append((text, self.article > 0))
        self.line = []

    def gap(self) -> None:
        self.break_line()
        self.lines += [("", self.article > 0)] * WINDOW

    def _bar(self, tag: str) -> bool:
        return tag in BARS or tag == "header" and not self.article

    def _named(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag == "form" or self._bar(tag):
            return True
        names = FURNITURE if self.article or tag == "article" else PAGE_FURNITURE
        given = [x for k, v in attrs if k in ("class", "id", "role") and v for x in v.lower().replace("_", "-").split()]
        return not names.isdisjoint(given) or any(x.startswith(("comment-", "comments-")) for x in given)

    def _begin(self, tag: str, kind: list[_Element]) -> None:
        self.break_line()
        kind.append(_Element(tag, len(self.lines), any(e.tag == "article" for e in self.open)))
        self.open.append(kind[-1])

    def _end(self, ended: list[_Element]) -> None:
        if ended:
            self.break_line()
            for element in ended:
                element.last = len(self.lines)
            self.open = [e for e in self.open if e not in ended]

    def close(self) -> None:
        super().close()
        self.break_line()
        for e in self.open:
            e.closed = False
        self._end(self.open)

    def without_furniture(self) -> list[tuple[str, bool]]:
        """The lines, with a gap in place of each element that its name marks as furniture.

        The article is the fullest ``article`` element, or else ``main``. A named element stays if it
        is or holds the article, or holds most of the page's text and no article stands outside it;
        the latter counts for bars only if they have no end. Other articles with less than a quarter
        of its text are teasers and go too.
        """
        sums = np.cumsum([0] + [len(text) for text, _ in self.lines])
        size = lambda e: int(sums[e.last] - sums[e.first])
        article = max(self.articles, key=lambda e: (e.tag == "article", size(e)), default=None)
        if article and not size(article):
            article = None
        teasers = [e for e in self.articles if article and article.tag == e.tag == "article" and not e.within and 4 * size(e) < size(article)]
        lines, done = [], 0
        for e in sorted([*self.named, *teasers], key=lambda e: (e.first, -e.last)):
            if e.first < done or article and e.holds(article):
                continue
            if 2 * size(e) > sums[-1] and (e.within or not article or article.tag == "main") and not (e.closed and (e.tag in BARS or e.tag == "header")):
                continue
            lines += self.lines[done : e.first] + [("", False)] * WINDOW
            done = e.last
        return lines + self.lines[done:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            # A paragraph or list item without an end tag ends where the next block begins.
            if self.skipped not in ("p", "li") or tag in INLINE or tag in VOID:
                self.depth += tag == self.skipped
                return
            self.skipped = ""
        if tag in VOID:
            if tag not in INLINE:
                self.break_line()
            return
        if tag not in INLINE:
            self.break_line()
            self._end([e for e in self.open if e.tag in ("p", "li")])
        if tag in STRIPPED:
            self.gap()
            self.skipped, self.depth = tag, 1
            return
        for e in self.open:
            e.depth += e.tag == tag
        if tag in ("article", "main"):
            self._end([e for e in self.open if e.tag in BARS or e.tag == "header"])
            self.gap()
        if self._named(tag, attrs):
            self._begin(tag, self.named)
        if tag in ("article", "main"):
            self._begin(tag, self.articles)
            self.article += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in STRIPPED:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag == self.skipped:
                self.depth -= 1
                if not self.depth:
                    self.skipped = ""
            return
        if tag not in INLINE:
            self.break_line()
        for e in self.open:
            e.depth -= e.tag == tag
        self._end([e for e in self.open if not e.depth])
        if tag in ("article", "main") and self.article:
            self.article -= 1
            self.gap()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.line.append(data)


def main_text(html: str) -> str:
    """The main text of one page, its lines joined by a space; empty if there is none.

    Where a page marks its article, only that is looked at and none of its lines is too short.
    Elsewhere a stretch of text needs ``SURGE`` characters within ``WINDOW`` lines, unless the
    page has no such stretch: then its fullest one counts.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = parser.without_furniture()
    marked = any(inside and text for text, inside in lines)
    texts = [text if inside or not marked else "" for text, inside in lines]
    lengths = np.array([0] * (WINDOW - 1) + [len(t) for t in texts] + [0] * WINDOW)
    sums = np.convolve(lengths, np.ones(WINDOW, dtype=np.int64), "valid")  # of the window that ends with each line
    rising = np.diff(np.concatenate([[0], (sums > 0).astype(np.int8)]))
    surges, dives = np.flatnonzero(rising == 1), np.flatnonzero(rising == -1)
    if not len(surges):
        return ""
    peaks = np.maximum.reduceat(sums, surges)
    least = 1 if marked else min(SURGE, peaks.max())
    return " ".join(t for a, b, peak in zip(surges, dives, peaks) if peak >= least for t in texts[a:b] if t)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` without ``html``, with ``text`` and its length in code points, ``n_chars``.

    Every page is parsed whole. Null or empty ``html`` gives the empty text. Columns of these two
    names in the input are replaced.
    """
    rest = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*rest, "text", "n_chars"])

    kept = pages.select(*[f"`{c}`" for c in rest], "html")
    fields = [f for f in kept.schema.fields if f.name != "html"]
    return kept.mapInArrow(run, StructType([*fields, StructField("text", StringType()), StructField("n_chars", LongType())]))
