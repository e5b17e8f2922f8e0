"""Main text of web pages from streamed parser events.

The parser's events build one line per block of text, with the tags met in it. The ratio of text
to tags per line is smoothed with a Gaussian window, and the lines are split into two clusters by
a threshold. The smallest page region around all dense lines is its content. Outside it, only lines
that are nothing but links are left out, as unmarked menus. Lines in page furniture (menus, footers,
adverts, forms and the like) never count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
REGIONS = frozenset("article main section div td body".split())
FURNITURE = frozenset("nav footer aside script style noscript template head menu button select textarea iframe "
                      "svg dialog".split())
#: Elements that hold the content, whatever their class, id or role says of the page's layout.
WRAPPERS = frozenset("html body main article".split())
#: A class, id or role with one of these words names furniture, and so does a form. Such an element is
#: left out unless it turns out to hold the article or half of the page's text.
FURNITURE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent contentinfo cookie "
                            "cookies footer menu nav navbar navigation newsletter notice popup promo related share "
                            "sharing sidebar social sponsor sponsored subscribe".split())
#: Readers' comments are left out however long they are.
COMMENT_WORDS = frozenset("comment comments".split())
#: An unclosed <p>, <li> or the like ends where a tag of its own kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: A tag of the same kind outside the nearest of these stays open.
LISTS = frozenset("ul ol dl table select".split())
SPREAD = 1.0
#: Clusters whose mean logarithms lie closer than this do not tell text from menus.
LEAST_GAP = 1.0


def name_words(attrs: list[tuple[str, str | None]]) -> list[set[str]]:
    """The words of each class, id and role."""
    names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
    return [set(re.findall("[a-z]+", name)) for name in names.split()]


@dataclass
class Named:
    """An element that is furniture by its name, as far as its content doesn't say otherwise."""

    around: int
    comments: bool
    #: Whether it stands in an article.
    inside: bool = False
    #: Characters outside links, and whether there is an article in it.
    text: int = 0
    article: bool = False


class PageLines(HTMLParser):
    """Lines of text with their tag counts, the region each stands in and whether it has text
    besides links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, whether it is furniture, its region, whether it is in an article, in a link,
        #: and the nearest named element.
        self.open: list[tuple[str, bool, int, bool, bool, int]] = [("", False, 0, False, False, 0)]
        #: How many elements of each tag are open.
        self.depth: Counter[str] = Counter()
        self.named = [Named(0, False)]
        self.lines: list[tuple[str, int, int, bool, int]] = []
        self.text: list[str] = []
        #: The region around each region; it has a smaller number.
        self.around = [0]
        self.tags, self.unlinked = 0, False

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            named = self.open[-1][5]
            self.lines.append((text, self.tags, self.open[-1][2], self.unlinked, named))
            self.named[named].text += len(text) * self.unlinked
        self.text, self.tags, self.unlinked = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            if tag in SELF_CLOSING:
                near = [t[0] for t in self.open[-3:]]
                if tag in near and LISTS.isdisjoint(near[len(near) - near[::-1].index(tag):]):
                    self.handle_endtag(tag)
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, hidden, region, inside, link, named = self.open[-1]
        hidden = hidden or tag in FURNITURE or tag == "header" and not inside
        if tag in ("article", "main"):
            self.named[named].article = True
        if (attrs or tag == "form") and not hidden and tag not in WRAPPERS:
            names = name_words(attrs)
            words = FURNITURE_WORDS if inside else FURNITURE_WORDS | {"header"}
            comments = any(name & COMMENT_WORDS for name in names)
            if tag in INLINE:  # part of a line, so there is no waiting for its content
                hidden = any(name and name <= words | COMMENT_WORDS for name in names)
            elif tag == "form" or comments or any(name & words for name in names):
                self.named.append(Named(named, comments, inside))
                named = len(self.named) - 1
        if tag in REGIONS and not inside:
            self.around.append(region)
            region = len(self.around) - 1
        link = tag in INLINE and (link or tag == "a" and any(k == "href" for k, _ in attrs))
        self.open.append((tag, hidden, region, inside or tag in ("article", "main"), link, named))
        self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if not self.depth[tag]:
            return
        at = next(n for n in range(len(self.open) - 1, 0, -1) if self.open[n][0] == tag)
        if tag not in INLINE or all(t[0] in INLINE for t in self.open[at:]):
            self.depth.subtract(t[0] for t in self.open[at:])
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            self.unlinked = self.unlinked or not self.open[-1][4] and any(map(str.isalnum, data))


def furniture(named: list[Named]) -> list[bool]:
    """For each named element, whether it and all in it are left out.

    Comments always are. Others are unless they hold an article, or half of the text outside links and comments
    of an article or of a page without one.
    """
    for element in named[:0:-1]:
        named[element.around].article |= element.article
    left_out = [False] * len(named)
    for at, element in enumerate(named):
        beside = named[0].article and not element.inside and not element.article
        left_out[at] = left_out[element.around] or element.comments or beside
        element.text *= not left_out[at]
    for element in named[:0:-1]:
        named[element.around].text += element.text
    for at, element in enumerate(named):
        small = not element.article and 2 * element.text < named[0].text
        left_out[at] = left_out[at] or left_out[element.around] or small
    return left_out


def dense(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the cluster of high text-to-tag ratios after smoothing; all if the
    clusters barely differ."""
    reach = np.arange(-2, 3)
    weights = np.exp(-reach ** 2 / (2 * SPREAD ** 2))
    padded = np.pad(ratios, 2, mode="edge")
    smooth = np.log1p(np.convolve(padded, weights / weights.sum(), mode="valid"))
    threshold = smooth.mean()
    high = smooth >= threshold
    if not high.any():  # equal ratios, below their mean by rounding
        high[:] = True
    while not high.all():
        threshold = (smooth[high].mean() + smooth[~high].mean()) / 2
        if (smooth >= threshold).sum() == high.sum():
            break
        high = smooth >= threshold
    if not high.all() and smooth[high].mean() - smooth[~high].mean() < LEAST_GAP:
        high[:] = True
    return high


def content_regions(around: list[int], dense_regions: set[int]) -> list[bool]:
    """For each region, whether it lies in the smallest one around all ``dense_regions``."""
    top = max(dense_regions)
    for region in dense_regions:
        while region != top:
            region, top = (around[region], top) if region > top else (region, around[top])
    within = [False] * len(around)
    for region in range(top, len(around)):
        within[region] = region == top or within[around[region]]
    return within


def main_text(html: str) -> str:
    """The content blocks of a page, joined by blank lines; empty for a page without text."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    left_out = furniture(page.named)
    lines = [line for line in page.lines if not left_out[line[4]]]
    if not lines:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, *_ in lines])
    content = content_regions(page.around, {line[2] for line, high in zip(lines, dense(ratios)) if high})
    return "\n\n".join(text for text, _, region, unlinked, _ in lines if unlinked or content[region])


def extracted_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars`` (code points).

    The whole page is read; a null page is empty and has an empty text. Other columns are
    ignored, repeated rows are treated one by one.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(html) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text,
                                "n_chars": [len(t) for t in text]})

    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extracted_pages(read_table(spark, data_dir, "pages"))
