"""Main text of web pages from text-to-tag ratios.

Parser events are turned into lines, one a block element, with the number of tags in each. The ratios of
text to tags are smoothed with a Gaussian and cut by a threshold into content and the rest. A region is an
`article` or `main` element, or the page outside them: a region with content is kept whole, so its short
lines stay; outside articles it is all lines from the first to the last with content. Menus, headers, footers, sidebars, notices,
adverts, forms, comments, scripts and styles are known by their elements or names and never count.

Null or empty html gives an empty text. Character references are decoded, white space in a block becomes
one space, and blocks are joined by a line feed. Unclosed elements end with their parent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import table, text_slices

BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hr html li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form head header main nav ol section table ul span button".split())
REGIONS = frozenset(["article", "main"])
#: Elements that hold the article whatever they are called.
WHOLE = REGIONS | {"body", "html"}
NEVER = frozenset("aside button dialog footer form head iframe nav noscript object script select style svg template textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a block's class, id or role that mark it as something other than the article, unless the name says "has" or "no" before them.
NAMES = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|menu|modal|nav\w*|newsletter|notices?|"
    r"pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I
)
#: Standard deviation of the smoothing, in lines, and the share of the mean smoothed ratio that makes content.
SPREAD, THRESHOLD = 1.0, 0.5
#: Ratio from which a line counts as a full paragraph: longer ones don't raise the threshold for the others.
PARAGRAPH = 200


class _Lines(HTMLParser):
    """Collects (text, tags, region) for every block outside the elements that never count."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []  # element, whether it never counts, region
        self.text: list[str] = []
        self.tags = self.regions = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed, and counting them takes time."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers take sections of unknown kinds for comments; the parser would fail on them."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][2] if self.open else 0))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID or tag not in CONTAINERS and tag not in NEVER and not attrs:
            return
        hidden, region = self.open[-1][1:] if self.open else (False, 0)
        named = tag in BLOCKS and tag not in WHOLE and any(k in ("class", "id", "role") and v and NAMES.search(v) for k, v in attrs)
        if tag in REGIONS and not named:
            if not region:
                self.regions += 1
                region = self.regions
                hidden = any(x in NEVER and x != "head" for x, *_ in self.open) and hidden  # an unclosed block before it doesn't hide it
        elif tag not in ("body", "html"):
            hidden = hidden or tag in NEVER or named or tag == "header" and not region
        if tag in CONTAINERS or tag in NEVER or named:
            self.open.append((tag, hidden, region))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if self.open[at][0] in REGIONS and tag not in REGIONS and tag not in ("body", "html"):
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines are content: their smoothed text-to-tag ratio is above the threshold."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SPREAD**2))
    padded = np.pad(np.minimum(ratios, PARAGRAPH), 3)
    smooth = np.convolve(padded, kernel / kernel.sum(), "valid")
    return smooth >= THRESHOLD * smooth.mean()


def main_text(html: str | None) -> str:
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    texts, tags, regions = zip(*parser.lines)
    content = content_lines(np.array([len(t) / max(n, 1) for t, n in zip(texts, tags)]))
    regions = np.array(regions)
    chosen = np.unique(regions[content & (regions > 0)])
    first, last = np.flatnonzero(content)[[0, -1]]
    kept = np.isin(regions, chosen) if len(chosen) else (np.arange(len(texts)) >= first) & (np.arange(len(texts)) <= last)
    return "\n".join(t for t, k in zip(texts, kept) if k)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """page_id, url, main text and its number of characters for every page."""
    narrow = pages.select("page_id", "url", F.col(html).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            found = [main_text(x.as_py()) for x in part.column("html")]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return narrow.mapInArrow(extract, narrow.select("page_id", "url").schema.add("text", "string").add("n_chars", "long"))


def run_page_main_text(spark: SparkSession, base: str) -> DataFrame:
    return extract_main_text(table(spark, base, "pages"))
