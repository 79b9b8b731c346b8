"""Main text of web pages by tree scoring.

A page is read once into its tree of elements. Every paragraph earns points for its length and its
commas and passes them to the elements around it, half at each level; an element's points shrink
with the share of its text that is links. The element with most points holds the article;
siblings are kept too unless they are mostly links. Menus, adverts, forms, scripts, comments and the like
never count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)", re.S)
_LABEL = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that never hold article text.
DROPPED = frozenset("head nav header footer aside form script style title noscript iframe template button select textarea "
                    "svg canvas object audio video dialog menu xmp".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
                   "blockquote pre figure figcaption hr address fieldset details summary center hgroup".split()) | DROPPED
#: An element that may be left open, and what opening ends it.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"}, "a": {"a"}}
#: Elements that such an open element is not looked for beyond.
_SCOPE = frozenset("html body main article section div table ul ol dl td th blockquote".split())
#: Words in a class, id or role that mark a part of the page as something other than the article.
NOISE = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr popup modal overlay "
                  "newsletter subscribe subscription signup login comment comments disqus respond replies sidebar widget widgets navbar "
                  "navigation nav breadcrumb breadcrumbs pagination pager toolbar masthead footer footnav share sharing complementary "
                  "contentinfo".split())
#: Words that do so alone or with words of page layout, but not beside others: an article has headers and related work too.
WEAK_NOISE = frozenset("banner promotion notice notices alert reply aside rail menu header copyright legal disclaimer social related "
                       "recommended recommendations trending popular search form".split())
LAYOUT = frozenset("site page global main top bottom left right bar box block container wrapper inner outer list links link items posts "
                   "articles stories news section area panel module".split())
_NEVER_NOISE = frozenset("html body main".split())
_ARTICLE = frozenset(("article", "main"))
#: Elements that hold paragraphs; text right inside them counts for themselves.
_CONTAINERS = frozenset("div section article main td body #page".split())
#: Whose opening may end another element.
_CLOSING = frozenset().union(*CLOSED_BY.values())


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in DROPPED:
        return not (in_article and tag == "header")  # it holds the article's title
    if not attributes or tag in _NEVER_NOISE:
        return False
    labels = [set(re.findall("[a-z]+", label)) for found in _LABEL.findall(attributes) for label in "".join(found).lower().split()]
    if any(words & {"has", "with", "no"} for words in labels):
        return False
    return any(words & NOISE or words & WEAK_NOISE and words <= WEAK_NOISE | LAYOUT for words in labels)


class _Page:
    """Elements as parallel lists, and the blocks of text in page order. Time is linear in the page, however deep it is."""

    def __init__(self, html: str):
        self.tags, self.parents, self.noise = ["#page"], [-1], [False]
        self._links, self._articles, self._holders = [False], [False], [0]  # inside a link, inside an article, nearest block element
        self.blocks: list[tuple[int, str, float]] = []  # (element, text, share of it in links)
        self._open, self._text, self._linked = [0], [], 0
        self._open_tags: defaultdict[str, int] = defaultdict(int)
        at = 0
        while found := _MARKUP.search(html, at):
            self._add(html[at:found.start()])
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if found[1]:
                self._end(tag)
            else:
                self._start(tag, found[3])
                if tag in RAW:
                    close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                    at = close.end() if close else len(html)
                    self._end(tag)
        self._add(html[at:])
        self._flush()

    def _add(self, text: str) -> None:
        if text and not self.noise[self._open[-1]]:
            text = unescape(text)
            self._text.append(text)
            if self._links[self._open[-1]]:
                self._linked += len(text.strip())

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._holders[self._open[-1]], text, min(1.0, self._linked / len(text))))
        self._text, self._linked = [], 0

    def _close_to(self, place: int) -> None:
        closed = [self.tags[e] for e in self._open[place:]]
        if not BLOCKS.isdisjoint(closed):
            self._flush()
        for tag in closed:
            self._open_tags[tag] -= 1
        del self._open[place:]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _CLOSING:
            for place in range(len(self._open) - 1, 0, -1):
                open_tag = self.tags[self._open[place]]
                if tag in CLOSED_BY.get(open_tag, ()):
                    self._close_to(place)
                    break
                if open_tag in _SCOPE:
                    break
        if tag in BLOCKS:
            self._flush()
        if tag == "br":
            self._add(" ")
        if tag not in VOID:
            parent, element = self._open[-1], len(self.tags)
            self.tags.append(tag)
            self.parents.append(parent)
            self.noise.append(self.noise[parent] or _is_noise(tag, attributes, self._articles[parent]))
            self._links.append(self._links[parent] or tag == "a")
            self._articles.append(self._articles[parent] or tag in _ARTICLE)
            self._holders.append(element if tag in BLOCKS else self._holders[parent])
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            place = next(p for p in range(len(self._open) - 1, 0, -1) if self.tags[self._open[p]] == tag)
            self._close_to(place)

    def around(self, element: int) -> Iterator[int]:
        while element >= 0:
            yield element
            element = self.parents[element]


def main_text(html: str | None) -> str:
    """The article of a page, one line a block; empty if the page has no text outside its furniture."""
    page = _Page(html or "")
    if not page.blocks:
        return ""
    n = len(page.tags)
    points, length, linked = [0.0] * n, [0] * n, [0.0] * n
    for element, text, links in page.blocks:
        length[element] += len(text)
        linked[element] += links * len(text)
        # A paragraph speaks for what holds it.
        speaks_for = element if page.tags[element] in _CONTAINERS else page.parents[element]
        points[speaks_for] += 1 + text.count(",") + min(len(text) // 100, 3)
    for e in range(n - 1, 0, -1):  # an element comes after its parent; each level out passes on half
        parent = page.parents[e]
        length[parent] += length[e]
        linked[parent] += linked[e]
        points[parent] += points[e] / 2
    points = [p * (1 - linked[e] / max(1, length[e])) for e, p in enumerate(points)]
    best = max(range(n), key=lambda e: (points[e], -e))
    # An article or main element marks the whole; its parts are not weighed against each other.
    best = next((e for e in page.around(best) if page.tags[e] in _ARTICLE), best)
    kept = [False] * n
    kept[best] = True
    if page.tags[best] not in _ARTICLE and best:
        for e in range(n):
            if page.parents[e] == page.parents[best] and length[e]:
                kept[e] |= points[e] >= 0.2 * points[best] or linked[e] / length[e] < 0.25
    for e in range(1, n):
        kept[e] |= kept[page.parents[e]]
    return "\n".join(text for element, text, _ in page.blocks if kept[element])


def main_texts(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with a last column ``main_text``; null or empty html gives an empty text.

    All input columns pass through except the html itself, whatever their names.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "main_text"])

    rest = [F.col(f"`{c}`") for c in pages.columns if c != html_column]
    rows = pages.select(F.struct(*(rest or [F.lit(None).alias("none")])).alias("row"), F.col(html_column).alias("html"))
    return rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, main_text string")


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every crawled page."""
    return main_texts(read_table(spark, folder, "pages")).select(
        "row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
