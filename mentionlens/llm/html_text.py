"""Main text of HTML pages by tag-path ratios.

The text of a page is summed by tag path, the way from the root to the element
that holds it.  Paths with much text and punctuation and few links point to the
article; all its blocks are kept, whatever their own length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm.text import byte_slices, widened

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that run inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)

#: Elements whose content is not markup; none holds main text.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())

#: Other elements that never hold main text.
SKIPPED = frozenset("head nav footer aside noscript template button select svg object canvas audio video dialog menu".split())

#: Elements that hold the article, and nothing but it.
ARTICLE = ("article", "main")

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

#: Names in a class, id or role that mark adverts and comments wherever they stand.
NEVER_ARTICLE = frozenset("ad ads advert advertisement comment comments consent cookie cookies disqus sponsored".split())

#: Names that mark other parts around an article or between its paragraphs.
BESIDE_ARTICLE = frozenset(
    "banner breadcrumb breadcrumbs footer menu modal nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar social sponsor subscribe toolbar "
    "complementary contentinfo".split()
)

#: Names that mark such parts only outside an article, which can have a header of its own.
OUTSIDE_ARTICLE = frozenset("header masthead search widget".split())

#: Words that say where or how a part is laid out; "site-header" is a header, "market-share" shares nothing.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons column container global group inner item items left links list main mobile outer page panel posts primary right row secondary section signup site "
    "slot sticky thread top unit wrap wrapper".split()
)

#: A path with a larger share of its text in links is a list of links.
LINK_SHARE = 0.5

#: Paths that score at least this part of the best one show where the article is.
THRESHOLD = 0.2

MARKS = re.compile(r"[.,;:!?…。、，！？]")

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)([^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+)>""")
ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++)))?+""")

#: What an opening tag ends if it is still open: (the tags that do so, the elements that they end).
IMPLIED_ENDS = (
    (frozenset(["li"]), frozenset(["li", "p"])),
    (frozenset(["dt", "dd"]), frozenset(["dt", "dd", "p"])),
    (frozenset(["td", "th"]), frozenset(["td", "th", "p"])),
    (frozenset(["tr"]), frozenset(["tr", "td", "th", "p"])),
)


class Block(NamedTuple):
    path: int
    text: str
    linked: int
    #: The innermost element around it that only holds main text if the article is in it; 0 for none.
    doubt: int


def marks_other_parts(names: set[str], in_article: bool) -> bool:
    """Whether a class, id or role names a menu, notice or the like."""
    if in_article:
        return not names.isdisjoint(BESIDE_ARTICLE)
    known = BESIDE_ARTICLE | OUTSIDE_ARTICLE | NEVER_ARTICLE
    for name in names:
        words = {*re.split(r"[^a-z]+", name)} - {""}
        if words & known and words <= known | LAYOUT_WORDS:
            return True
    return False


class PageBlocks:
    """Splits a page into blocks of text, each with its tag path.

    Paths are numbered, and each knows the path above it; those of different
    ``article`` and ``main`` elements are told apart.  The time grows with the
    length of the page, however deep or broken its markup is.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.tags, self.above = [""], [0]  # of each path; the root is path 0
        self.known: dict[tuple[int, str], int] = {}
        self.doubt_above = [0]
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, path and innermost doubt
        self.counts: Counter[str] = Counter()
        self.skipped = 0  # position in ``open`` of the outermost skipped element
        self.in_link = False
        self.linked = 0
        self.parts: list[str] = []
        self.read(html)
        self.flush()

    def read(self, html: str) -> None:
        at = 0
        while at < len(html):
            start = html.find("<", at)
            if start < 0:
                start = len(html)
            self.add(html[at:start])
            following = html[start + 1 : start + 2]
            tag = TAG.match(html, start)
            if tag:
                at = self.read_tag(html, tag)
            elif html.startswith("<!--", start):
                at = html.find("-->", start + 2) + 3
                if at < 3:
                    return
            elif following in ("!", "?", "/"):
                at = html.find(">", start) + 1
                if not at:
                    return
            elif following.isascii() and following.isalpha():
                return  # the page ends within a tag
            else:
                self.add(html[start : start + 1])
                at = start + 1

    def read_tag(self, html: str, found: re.Match[str]) -> int:
        """Open or close an element; returns where to read on."""
        tag, attributes = found[2].lower(), found[3]
        if found[1]:
            self.end(tag)
        elif tag in RAW:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, found.end())
                return end.start() if end else len(html)
        else:
            self.start(tag, attributes)
            if attributes.endswith("/") and tag not in VOID:
                self.end(tag)
        return found.end()

    def add(self, text: str) -> None:
        if text and not self.skipped:
            text = unescape(text)
            self.parts.append(text)
            if self.in_link:
                self.linked += len(text.strip())

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, path, doubt = self.open[-1]
            self.blocks.append(Block(path, text, self.linked, doubt))
        self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add(" ")
        if tag == "hr":
            self.flush()
        if tag in VOID:
            return
        if tag == "a":
            self.in_link = True
        names = {name for key, *values in ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role") for name in unescape("".join(values)).lower().split()}
        in_article = any(self.counts[name] for name in ARTICLE)
        named = tag not in ("html", "body", *ARTICLE)
        skip = tag in SKIPPED or named and not names.isdisjoint(NEVER_ARTICLE) or tag == "header" and not in_article
        if tag in INLINE:
            if not skip:
                return
        else:
            self.flush()
            self.end_implied(frozenset(["p"]))
            for tags, inside in IMPLIED_ENDS:
                if tag in tags:
                    self.end_implied(inside)
        _, path, doubt = self.open[-1]
        if tag in INLINE or (path, tag) not in self.known or tag in ARTICLE:
            self.known[path, tag] = len(self.tags)
            self.tags.append(tag)
            self.above.append(path)
        if tag == "form" or named and not skip and marks_other_parts(names, in_article):
            self.doubt_above.append(doubt)
            doubt = len(self.doubt_above) - 1
        self.open.append((tag, self.known[path, tag], doubt))
        self.counts[tag] += 1
        if skip and not self.skipped:
            self.skipped = len(self.open) - 1

    def end_implied(self, inside: frozenset[str]) -> None:
        while self.open[-1][0] in inside:
            self.leave()

    def leave(self) -> str:
        tag, _, _ = self.open.pop()
        self.counts[tag] -= 1
        if self.skipped >= len(self.open):
            self.skipped = 0
        return tag

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.counts[tag]:
            if tag not in INLINE:
                self.flush()
            while self.leave() != tag:
                pass


def path_scores(blocks: list[Block]) -> dict[int, float]:
    """How much each path looks like that of an article."""
    sums: dict[int, list[int]] = {}
    for block in blocks:
        total = sums.setdefault(block.path, [0, 0, 0])
        total[0] += len(block.text)
        total[1] += len(MARKS.findall(block.text))
        total[2] += block.linked
    lengths = [max(0, chars - 2 * linked) for chars, _, linked in sums.values()]
    marks = [m for _, m, _ in sums.values()]

    def smooth(values: list[int]) -> list[float]:
        """Each path with a part of those before and after it on the page."""
        padded = [0, *values, 0]
        return [(a + 6 * b + c) / 8 for a, b, c in zip(padded, padded[1:], padded[2:])]

    return {path: text * (1 + mark) for path, text, mark in zip(sums, smooth(lengths), smooth(marks))}


def summed_upwards(own: Counter[int], above: list[int]) -> list[int]:
    """The total of each element and all below it; elements have higher numbers than those above them."""
    totals = [own[k] for k in range(len(above))]
    for k in range(len(above) - 1, 0, -1):
        totals[above[k]] += totals[k]
    return totals


def without_doubts(page: PageBlocks) -> list[Block]:
    """Leave out doubtful elements, unless the article is in them.

    It is not if the rest of the page has an element of ARTICLE or a path that
    scores well.  Otherwise it is on the best path that has most of its text in one
    doubtful element, or outside all of them; the elements around that text stay.
    """
    blocks = page.blocks
    sure = [b for b in blocks if not b.doubt]
    if len(sure) == len(blocks):
        return sure
    in_article = [False] * len(page.tags)
    for path in range(1, len(page.tags)):
        in_article[path] = in_article[page.above[path]] or page.tags[path] in ARTICLE
    if any(in_article[b.path] for b in sure):
        return sure
    scores = path_scores(blocks)
    if sure and max(path_scores(sure).values()) >= THRESHOLD * max(scores.values()) > 0:
        return sure
    outermost = [0] * len(page.doubt_above)
    for k in range(1, len(outermost)):
        outermost[k] = outermost[page.doubt_above[k]] or k
    on_path: dict[int, list[Block]] = {}
    for block in blocks:
        on_path.setdefault(block.path, []).append(block)
    for path in sorted(scores, key=scores.__getitem__, reverse=True):
        whole, held = 0, Counter()
        for block in on_path[path]:
            whole += len(block.text)
            held[outermost[block.doubt]] += len(block.text)
        if scores[path] > 0 and 2 * max(held.values()) > whole:
            own: Counter[int] = Counter()
            for block in on_path[path]:
                own[block.doubt] += len(block.text)
            totals = summed_upwards(own, page.doubt_above)
            return [b for b in blocks if not b.doubt or 2 * totals[b.doubt] > whole]
    return sure


def article_of(page: PageBlocks, scores: dict[int, float]) -> int:
    """The path of the element that holds the article.

    Paths above the threshold select it: it is the innermost element around all of
    them.  If the best one is in an element of ARTICLE, that is taken instead, the
    innermost first: it also has the title, and leaves out other articles.
    """
    best = max(scores, key=scores.__getitem__)
    path = best
    while path:
        if page.tags[path] in ARTICLE:
            return path
        path = page.above[path]
    chosen = Counter(page.above[path] for path, score in scores.items() if score >= THRESHOLD * scores[best])
    totals = summed_upwards(chosen, page.above)
    path = page.above[best]
    while totals[path] < totals[0]:
        path = page.above[path]
    return path


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty if the page has none.

    An ``article`` element is taken whole.  Elsewhere, paths of links are left out
    before the first and after the last block of text, except headings right above it.
    """
    page = PageBlocks(html or "")
    blocks = without_doubts(page)
    if not blocks:
        return ""
    top = article_of(page, path_scores(blocks))
    within = [path == top for path in range(len(page.tags))]
    for path in range(1, len(within)):
        within[path] |= within[page.above[path]]
    inside = [b for b in blocks if within[b.path]]
    if page.tags[top] == "article":
        return "\n".join(b.text for b in inside)
    linked: dict[int, list[int]] = {}
    for block in inside:
        total = linked.setdefault(block.path, [0, 0])
        total[0] += block.linked
        total[1] += len(block.text)
    scores = path_scores(inside)
    least = THRESHOLD * max(scores.values())
    plain = [linked[b.path][0] <= LINK_SHARE * linked[b.path][1] for b in inside]
    good = [k for k, b in enumerate(inside) if plain[k] and scores[b.path] >= least]
    first, last = (good[0], good[-1]) if good else (0, -1)
    while first > 0 and page.tags[inside[first - 1].path] in HEADINGS:
        first -= 1
    return "\n".join(b.text for k, b in enumerate(inside) if plain[k] or first <= k <= last)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column by ``text``, the main text of each whole page.

    Character references are decoded and runs of white space within a block are
    one space.  Null, empty and textless pages give an empty text.  An existing
    ``text`` column is replaced; other columns pass through.
    """
    columns = [c for c in pages.columns if c not in (html, "text")]
    schema = widened(pages.select(columns), "text string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, html):
            texts = pa.array([main_text(page) for page in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), texts], names=schema.names)

    return pages.select(*columns, html).mapInArrow(extract, schema)


def run_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
