"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is a row of text blocks. What surrounds and fills a block says how much it looks
like content or like boilerplate, and these costs are its capacities to the two
terminals of a flow network. Edges between neighbours on the page and between blocks of
one parent element make it costly to part them. The minimum cut labels all blocks at once.

Names such as ``sidebar`` mark what stands beside an article, but also layouts around it
(``has-sidebar``). Names that surround the body of the page's text don't count on that page.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.llm.batches import extended, slices

# Elements that stand within a line: formatting, images and formulas.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em embed font i img input ins kbd label map mark "
                   "math mfrac mi mn mo mover mrow mspace msqrt mstyle msub msubsup msup mtext munder nobr output "
                   "picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split())
# These stand within a line too, and nothing inside them is text of the page.
EMBEDDED = frozenset("script style noscript template svg iframe object select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown, or never part of an article.
SILENT = EMBEDDED | {"head", "title", "option"}
ASIDE = frozenset("nav footer aside menu dialog".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\W_])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner\w*|nav\w*|menu\w*|sidebar\w*|side|foot\w*|masthead|"
    r"breadcrumbs?|cookies?|consent|notice\w*|popup|modal|alert|comments?|disqus|repl(?:y|ies)|respond|related|"
    r"recommend\w*|share|sharing|social|newsletter|subscri\w*|login|signup|search|pagination|pager|widget\w*|"
    r"toolbar|copyright|legal|hidden)(?=$|[\W_])", re.I)
HEADER_WORDS = re.compile(r"(?:^|[\W_])(?:site|page|top|global|main)?[\W_]?header(?=$|[\W_])", re.I)
# Names of material rather than of layouts: they surround an article only if a headline or article element shows it.
MATERIAL = re.compile(
    r"(?:^|[\W_])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice\w*|popup|modal|alert|comments?|disqus|"
    r"repl(?:y|ies)|respond|related|recommend\w*|newsletter|subscri\w*|login|signup|copyright|legal)$")
MAIN_WORDS = re.compile(r"(?:^|[\W_])(?:article\w*|post|entry|story|content|main|body|text)(?:$|[\W_])", re.I)

# Costs in tenths. An element that names its role outweighs both neighbours together.
ROLE, LINKS, SHORT, LONG, PARAGRAPH = 60, 20, 4, 12, 6
NEIGHBOURS, SAME_PARENT = 6, 8
# Text inside a marked element counts this many times less as the body of the page: with a headline or article in it, and without.
HOLDS_ARTICLE, HOLDS_NONE = 2, 10


class _Blocks(HTMLParser):
    """Collects (text, number of linked characters, parent element, role, tag) of each block."""

    def __init__(self, around_body: frozenset[str] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.around_body = around_body  # marks that don't count
        self.open: list[tuple[str, int, frozenset[str] | None, int]] = []  # tag, role, marks, element number
        self.blocks: list[tuple[str, int, int, int, str]] = []
        self.text: list[str] = []
        self.linked = self.elements = 0
        self.unlinked: Counter[frozenset[str]] = Counter()  # characters by the marks around them
        self.with_article: set[str] = set()  # marks with a headline or an article element inside

    def _marks(self, tag: str, named: str, around: int) -> set[str]:
        """What marks an element as beside the article: its names, each up to the telling word, or being a form."""
        found = [ASIDE_WORDS.finditer(named)] if named and tag not in ("html", "body") else []
        if named and around != -1:
            found.append(HEADER_WORDS.finditer(named))
        marks = {named[:hit.end()].split()[-1].lower() for hits in found for hit in hits}
        if tag == "article":  # these name its subject
            marks = {mark for mark in marks if not mark.startswith(("category-", "tag-"))}
        if tag == "form":
            marks.add(f"form {self.elements}")
        return marks - self.around_body

    def _role(self, tag: str, attributes: dict) -> tuple[int, frozenset[str] | None]:
        """2 silent, 1 beside the article, -1 article, 0 as around it; and all marks up to here, None if a tag decides."""
        around, marks = self.open[-1][1:3] if self.open else (0, frozenset())
        if around == 2 or tag in SILENT or "hidden" in attributes:
            return 2, None
        named = " ".join(attributes.get(a) or "" for a in ("class", "id", "role", "aria-label")) if attributes else ""
        if marks is None or tag in ASIDE or around != -1 and tag == "header":
            return 1, None
        own = self._marks(tag, named, around) if named or tag == "form" else ()
        if own:
            return 1, marks | own
        if tag in ("article", "main", "h1"):
            self.with_article |= marks
        if around != 1 and (tag in ("article", "main") or named and tag != "html" and MAIN_WORDS.search(named)):
            return -1, marks
        return around, marks

    def marks_of_body(self) -> frozenset[str]:
        """The marks around the body of the page's text."""
        def weight(marks: frozenset[str]) -> float:
            if any(mark not in self.with_article and MATERIAL.search(mark) for mark in marks):
                return 0
            return self.unlinked[marks] / math.prod(HOLDS_ARTICLE if m in self.with_article else HOLDS_NONE for m in marks)

        best = max(self.unlinked, key=weight, default=frozenset())
        return best if best and weight(best) else frozenset()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            outer = [x for x in self.open if x[0] not in INLINE]
            tag, role, marks, _ = outer[-1] if outer else ("", 0, frozenset(), 0)
            parent = outer[-2][3] if len(outer) > 1 else 0
            self.blocks.append((text, self.linked, parent, role, tag))
            if marks is not None and 2 * self.linked <= len(text):
                self.unlinked[marks] += len(text)
        self.text, self.linked = [], 0

    def _within_line(self, tag: str) -> bool:
        """Whether the text before and after this tag is one block."""
        return tag in INLINE or tag in EMBEDDED or bool(
            self.open and self.open[-1][1] == 2 and any(outer in EMBEDDED for outer, *_ in self.open))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
            return
        if not self._within_line(tag):
            self.end_block()
            while self.open and (self.open[-1][0] in INLINE or self.open[-1][0] == "p"
                                 or tag == "li" == self.open[-1][0] or tag == "body" and self.open[-1][0] == "head"):
                self.open.pop()
        if tag not in VOID:
            self.elements += 1
            self.open.append((tag, *self._role(tag, dict(attrs)), self.elements))

    def handle_endtag(self, tag: str) -> None:
        if tag != "br" and not self._within_line(tag):
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1] == 2:
            return
        self.text.append(data)
        if any(tag == "a" for tag, *_ in self.open[-3:]):
            self.linked += len(data.strip())


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source when the cut costs least.

    ``costs`` holds each node's capacity from the source, or to the sink if negative;
    ``edges`` joins two nodes in both directions with a capacity.
    """
    left: list[dict[int, int]] = [{} for _ in costs]
    for a, b, capacity in edges:
        left[a][b] = left[a].get(b, 0) + capacity
        left[b][a] = left[b].get(a, 0) + capacity
    costs, ways = list(costs), [list(out) for out in left]
    while True:
        # Steps from the nearest source; flow then only follows ways that lead one step on.
        steps = {i: 0 for i, cost in enumerate(costs) if cost > 0}
        sources, queue, reached = list(steps), deque(steps), False
        while queue:
            at = queue.popleft()
            reached = reached or costs[at] < 0
            for to in ways[at]:
                if to not in steps and left[at][to] > 0:
                    steps[to] = steps[at] + 1
                    queue.append(to)
        if not reached:
            return [i in steps for i in range(len(costs))]
        tried = [0] * len(costs)  # ways out of each node that are used up
        for source in sources:
            path = [source]
            while path and costs[source] > 0:
                at = path[-1]
                if costs[at] < 0:
                    flow = min(costs[source], -costs[at], *(left[a][b] for a, b in zip(path, path[1:])))
                    costs[source] -= flow
                    costs[at] += flow
                    for a, b in zip(path, path[1:]):
                        left[a][b] -= flow
                        left[b][a] += flow
                    path = [source]
                elif tried[at] == len(ways[at]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    to = ways[at][tried[at]]
                    if left[at][to] > 0 and steps.get(to) == steps[at] + 1:
                        path.append(to)
                    else:
                        tried[at] += 1


def _parsed(html: str, around_body: frozenset[str]) -> _Blocks:
    parser = _Blocks(around_body)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if there are none."""
    if not html:
        return ""
    parser = _parsed(html, frozenset())
    around_body = parser.marks_of_body()
    blocks = (_parsed(html, around_body) if around_body else parser).blocks
    costs = []
    for text, linked, _, role, tag in blocks:
        cost = -role * ROLE + (LONG if len(text) > 80 else -SHORT)
        cost += PARAGRAPH if tag in ("p", "h1", "h2", "h3", "h4", "blockquote", "pre") else 0
        costs.append(cost - (LINKS if 2 * linked > len(text) else 0))
    edges, last_of = [], {}
    for i, (_, _, parent, _, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS))
        if parent in last_of:
            edges.append((last_of[parent], i, SAME_PARENT))
        last_of[parent] = i
    return "\n".join(block[0] for block, content in zip(blocks, minimum_cut(costs, edges)) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. A null or empty
    page has an empty text. Repeated rows are read one by one, and an empty table gives an
    empty result.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(
        extract, extended(pages.select("page_id", "url").schema, "text string, n_chars long"))
