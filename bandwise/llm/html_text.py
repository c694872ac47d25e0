"""The main text of web pages, by tag-path ratios.

Every block of text hangs on a path of tags from the root of its page.  A page's paths are
rated by the text and the punctuation per node that they hold, outside links; each path then
shares the rating of those near it in the same container, which lifts headings, short
paragraphs and lists of an article.  Blocks on paths rated far below the page's best are left out.
Elements that by their tag or name are menus, adverts, comments and the like never count.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.tables import read_table
from bandwise.llm.words import text_slices

# Elements that are part of the line they stand in; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no text of an article.
OUTSIDE = set("aside button canvas dialog footer form head iframe menu nav noscript object script select "
              "style svg template textarea title".split())
# Words in a class, id or role that name what surrounds an article.
OUTSIDE_NAMES = set("ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment "
                    "comments consent cookie cookies disclaimer disqus footer header masthead menu modal nav navbar "
                    "navigation newsletter notice notices popup promo promotion related replies reply respond share "
                    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# What ends an element whose end tag is left out: the tags that do so, and where they stop looking.
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
UNFINISHED_TAG = re.compile(r"</?[A-Za-z!?][^<>]*\Z")
# How much of a rating reaches a path one step away, and the share of the best one to be kept.
NEARNESS, KEPT_SHARE = 0.5, 0.1
# Elements that say they hold the main text, and what text in them counts more.
ARTICLE, ARTICLE_FACTOR = {"article", "main"}, 10


class PageBlocks(HTMLParser):
    """Collects a page's ``blocks``: path, text and the length of the text in links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.open, self.outside, self.links = [], [], 0, 0
        self._start_block()

    def _start_block(self):
        self.parts, self.linked = [], 0

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((tuple(t for t, _ in self.open if t not in INLINE), text, self.linked))
        self._start_block()

    def _close(self, k: int):
        """Closes the open elements from the ``k``-th on."""
        if any(tag not in INLINE for tag, _ in self.open[k:]):
            self.end_block()
        for tag, outside in self.open[k:]:
            self.outside -= outside
            self.links -= tag == "a"
        del self.open[k:]

    def _close_last(self, tags: set[str], until: set[str]):
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                return self._close(k)
            if self.open[k][0] in until:
                return None

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._close_last({"p"}, {"table", "td", "th", "button", "li", "div", "article", "section"})
            self.end_block()
            self._close_last(*IMPLIED_ENDS.get(tag, (set(), set())))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        names = {w.lower() for name, value in attrs if name in ("class", "id", "role") for w in NAME_WORDS.findall(value or "")}
        in_article = any(t in ARTICLE for t, _ in self.open)
        outside = tag in OUTSIDE or tag == "header" and not in_article or (
            tag not in {"html", "body", *ARTICLE} and not names.isdisjoint(OUTSIDE_NAMES))
        self.open.append((tag, outside))
        self.outside += outside
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash does not end an element in HTML

    def handle_endtag(self, tag):
        self._close_last({tag}, set())

    def handle_data(self, data):
        if not self.outside:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def rate_paths(blocks: list[tuple[tuple[str, ...], str, int]]) -> dict[tuple[str, ...], float]:
    """A rating for each path: text and punctuation per node outside links, and what reaches it
    of the best rating in the containers it shares with other paths."""
    sums = {}
    for path, text, linked in blocks:
        size, unlinked, marks, nodes = sums.get(path, (0, 0, 0, 0))
        sums[path] = (size + len(text), unlinked + max(0, len(text) - linked), marks + len(PUNCTUATION.findall(text)), nodes + 1)
    in_article = {path: not ARTICLE.isdisjoint(path) for path in sums}
    own = {path: unlinked / nodes * (1 + marks / nodes) ** 0.5 * (ARTICLE_FACTOR if in_article[path] else 1)
           for path, (_, unlinked, marks, nodes) in sums.items()}
    # The best rating below each container, less what is lost on the way up.
    best = {}
    for path, rating in own.items():
        for depth in range(len(path), 0, -1):
            container = path[:depth]
            if container[-1] in ("html", "body"):
                break
            best[container] = max(best.get(container, 0.0), rating)
            rating *= NEARNESS
    lifted = {path: max((best.get(path[:depth], 0.0) * NEARNESS ** (len(path) - depth) for depth in range(1, len(path) + 1)), default=0.0)
              for path in own}
    # Outside an article, lists of links gain nothing from the text near them.
    return {path: max(own[path], lifted[path] * (1 if in_article[path] else unlinked / size))
            for path, (size, unlinked, _, _) in sums.items()}


def main_text(html: str | None) -> str:
    """The main text of one page, a block a line; empty if there is none."""
    page = PageBlocks()
    page.feed(UNFINISHED_TAG.sub("", html or ""))
    page.close()
    page.end_block()
    rated = rate_paths(page.blocks)
    least = KEPT_SHARE * max(rated.values(), default=0)
    return "\n".join(text for path, text, _ in page.blocks if rated[path] >= least)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page.

    A null, empty or broken page has what text can be read from it, or an empty one.  Repeated
    rows stay, other columns are left out, and pages of any length are read whole."""
    def extract(batches):
        for batch in text_slices(batches, "html"):
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array([main_text(h.as_py()) for h in batch["html"]], pa.string())],
                ["page_id", "url", "text"])
    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def run_page_text(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, path, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
