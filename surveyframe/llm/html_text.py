"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams each page's events into lines of text,
one per block element, with the number of tags met in each.  The ratio of
characters to tags, smoothed with a Gaussian and cut at a threshold, tells
which lines are prose; the lowest element that holds them all is the article.
All its lines are kept, short ones too, but for menus, adverts, forms, comments
and the like, which are left out by element, role and class.  A class leaves
out no element around the article itself, such as a page "with-sidebar".
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset(
    "aside button datalist dialog footer form head header iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
_LEFT_OUT_ROLES = frozenset("alert banner complementary contentinfo dialog form navigation search".split())
#: Parts of class names and ids that mark what is not the article.
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "discussion disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that go with them in the id of such a part.
_PARTS = frozenset("area articles bar block box button buttons form links list posts section stories wrapper".split())
#: Elements whose id is often made from a heading, as in "related-work".
_HEADED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
_CONTAINERS = frozenset("article body div main section td".split())
_NAME = re.compile("[^a-z0-9]+")
#: A line's neighbours on each side that its smoothed ratio takes in.
REACH = 2


class _Lines(HTMLParser):
    """Lines of text: [pieces, tags, enclosing containers].

    A piece comes with the elements around it whose names tell that they are
    not the article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether left out, number of the element
        self.hidden = 0
        self.count = 0
        self.kinds: dict[int, str] = {0: "body"}
        self.named: tuple[int, ...] = ()
        self.around: set[int] = set()  # elements around the first article or a main element
        self.lines: list[tuple[list[tuple[str, tuple[int, ...]]], list[int], tuple[int, ...]]] = []
        self.new_line()

    def new_line(self) -> None:
        if not self.lines or self.lines[-1][0]:
            inside = (0, *(n for tag, _, n in self.open if tag in _CONTAINERS))
            self.lines.append(([], [0], inside))
        else:
            tags = self.lines.pop()[1]
            self.lines.append(([], tags, (0, *(n for tag, _, n in self.open if tag in _CONTAINERS))))

    def close_to(self, depth: int) -> None:
        self.hidden -= sum(out for _, out, _ in self.open[depth:])
        if self.named and depth < len(self.open):
            self.named = tuple(n for n in self.named if n < self.open[depth][2])
        del self.open[depth:]

    def implied_end(self, tag: str) -> None:
        """A block ends an open paragraph, and an item the item before it."""
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth][0]
            if name == "p" or name == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                return self.close_to(depth)
            if name in _BLOCKS:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.lines[-1][1][0] += 1
        if tag in _BLOCKS:
            self.implied_end(tag)
        if tag not in _VOID:
            self.count += 1
            out = tag in _LEFT_OUT
            if not out and attrs and tag not in ("html", "body", "main", "article"):
                own = dict(attrs)
                names, words = (set(_NAME.split((own.get(a) or "").lower())) - {""} for a in ("class", "id"))
                if tag not in _HEADED or words <= _LEFT_OUT_NAMES | _PARTS:
                    names |= words
                out = (own.get("role") or "").lower() in _LEFT_OUT_ROLES or "hidden" in own
                if not _LEFT_OUT_NAMES.isdisjoint(names):
                    self.named += (self.count,)
            if not self.hidden and (tag == "main" or tag == "article" and not self.around):
                self.around.update((0, *(n for _, _, n in self.open)))
            self.open.append((tag, out, self.count))
            self.kinds[self.count] = tag
            self.hidden += out
        if tag in _BLOCKS:
            self.new_line()
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1][1][0] += 1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.close_to(depth)
                break
        if tag in _BLOCKS:
            self.new_line()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.lines[-1][0].append((data, self.named))


def prose_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines have a text-to-tag ratio, smoothed or their own, in the upper cluster of smoothed ones."""
    ratio = lengths / np.maximum(tags, 1)
    kernel = np.exp(-0.5 * np.arange(-REACH, REACH + 1) ** 2)
    smooth = np.convolve(np.pad(ratio, REACH, mode="edge"), kernel / kernel.sum(), "valid")
    low, high = smooth.min(), smooth.max()
    while True:  # two clusters on a line: the cut lies midway between their means
        cut = (low + high) / 2
        upper = smooth >= cut
        if upper.all():
            return upper
        means = smooth[~upper].mean(), smooth[upper].mean()
        if means == (low, high):
            return upper | (ratio >= cut)
        low, high = means


def _prose(lines: list[tuple[str, int, tuple[int, ...]]]) -> np.ndarray:
    return prose_lines(np.array([len(x[0]) for x in lines], float), np.array([x[1] for x in lines], float))


def _around_prose(lines: list) -> set[int]:
    """Elements with a telling name that hold most of the page's prose all the same."""
    texts = [(" ".join("".join(d for d, _ in pieces).split()), tags[0], pieces) for pieces, tags, _ in lines]
    texts = [x for x in texts if x[0]]
    if not any(named for _, _, pieces in texts for _, named in pieces):
        return set()
    held: dict[int, int] = defaultdict(int)
    for (_, _, pieces), prose in zip(texts, _prose(texts)):
        for data, named in pieces if prose else ():
            for element in (0, *named):
                held[element] += len(data)
    return {e for e, n in held.items() if 2 * n > held[0]}


def main_text(html: str | None) -> str:
    """The article's blocks, one a line, white space inside each made one space."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    shown = parser.around or _around_prose(parser.lines)
    lines = []
    for pieces, tags, inside in parser.lines:
        text = " ".join("".join(data for data, named in pieces if shown.issuperset(named)).split())
        if text:
            lines.append((text, tags[0], inside))
    if not lines:
        return ""
    prose = [inside for (_, _, inside), p in zip(lines, _prose(lines)) if p]
    # the innermost article around each line of prose
    articles = [max((e for e in inside if parser.kinds[e] in ("article", "main")), default=0) for inside in prose]
    if any(articles):
        prose = [inside for inside, article in zip(prose, articles) if article]
    chosen = {max(set(prose[0]).intersection(*prose)), *filter(None, articles)}
    return "\n".join(text for text, _, inside in lines if not chosen.isdisjoint(inside))


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in place of its HTML.

    A null or empty page, and one without prose, gives an empty text.  Other
    columns are kept, but for one already named like text.
    """
    pages = pages.drop(text) if text != html else pages
    at = pages.columns.index(html)
    names = [text if c == html else c for c in pages.columns]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array([main_text(h.as_py()) for h in columns[at]], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return pages.mapInArrow(apply, pages.withColumnRenamed(html, text).schema)
