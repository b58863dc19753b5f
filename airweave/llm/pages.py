"""Main text of web pages from a tree-structured graphical model.

Every block element of a page is a node that is main text or not. A node's label
depends on its parent's, and its tag, class names, length and share of link text
depend on its label; all these probabilities are counted on labelled pages.
Sum-product messages, once up the tree and once down, give each node's
probability of being main text, and the text of nodes at one half or more is
returned. The body is a node like any other, as old pages have their text directly
in it.

White space in a block becomes one space, character references are decoded and
blocks are joined by a newline in page order. Scripts, styles, drawings and comments
are no text; formulas are read as text in their line. Null or empty pages, and pages without main text, give an empty string.
Broken or cut markup is read as far as it goes.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.page_templates import labelled_pages
from airweave.llm.tables import read_table

# Labelled pages that the model is fitted on.
TRAINING_PAGES = 1500

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr svg "
    "math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
    "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none "
    "semantics".split()
)
EMPTY = frozenset("area base col embed hr img input link meta param source track".split())
# An opening tag of the key ends an open element of the values, up to the nearest element of the last set.
CLOSES = {
    "li": frozenset(["li"]),
    "td": frozenset(["td", "th"]),
    "th": frozenset(["td", "th"]),
    "tr": frozenset(["tr", "td", "th"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "option": frozenset(["option"]),
}
HOLDERS = frozenset(["ul", "ol", "dl", "table", "select"])

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|template|iframe|select|object)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<svg\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<!/)>.*?(?:</svg\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.I | re.S | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """The body and the block elements in page order, parents before children, and the texts directly in them."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["body"])
    names: list[str] = field(default_factory=lambda: [""])
    length: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    page, stack, pieces, at, in_link = Page(), [0], [], 0, 0

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            page.blocks.append((stack[-1], text))
            page.length[stack[-1]] += len(text)

    def add(raw: str) -> None:
        text = html.unescape(raw) if "&" in raw else raw
        pieces.append(text)
        if in_link:
            page.linked[stack[-1]] += len(text)

    for mark in _MARKUP.finditer(source):
        if mark.start() > at:
            add(source[at : mark.start()])
        at = mark.end()
        tag = (mark[3] or mark[6] or "").lower()
        closing = bool(mark[2] or mark[5])
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag in ("br", "annotation"):
                pieces.append(" ")
        elif tag:
            end_block()
            in_link = 0
            if closing:
                open_at = next((i for i in range(len(stack) - 1, 0, -1) if page.tags[stack[i]] == tag), None)
                if open_at:
                    del stack[open_at:]
            elif tag == "body":
                page.names[0] = mark[4] or mark[7] or ""
            elif tag not in ("html", "head"):
                _close_implied(page, stack, tag)
                page.parents.append(stack[-1])
                page.tags.append(tag)
                page.names.append(mark[4] or mark[7] or "")
                page.length.append(0)
                page.linked.append(0)
                if tag not in EMPTY:
                    stack.append(len(page.tags) - 1)
    if at < len(source):
        add(source[at:])
    end_block()
    return page


def _close_implied(page: Page, stack: list[int], tag: str) -> None:
    if len(stack) > 1 and page.tags[stack[-1]] == "p":
        stack.pop()
    ended = CLOSES.get(tag)
    if ended:
        for i in range(len(stack) - 1, 0, -1):
            if page.tags[stack[i]] in ended:
                del stack[i:]
                return _close_implied(page, stack, tag)
            if page.tags[stack[i]] in HOLDERS:
                return None
    return None


def features(page: Page, node: int) -> list[str]:
    """What the model sees of a node."""
    length, linked = page.length[node], page.linked[node]
    found = [f"tag {page.tags[node]}", f"length {min(4, int(math.log(length + 1, 5)))}"]
    if length:
        found.append(f"links {min(3, 4 * linked // length)}")
    if page.names[node]:
        values = {word.lower() for m in _NAMES.finditer(page.names[node]) for word in _NAME_WORD.findall("".join(filter(None, m.groups())))}
        found += [f"name {word}" for word in values]
    return found


class MainTextModel:
    """Probabilities counted on labelled pages, and the messages that combine them."""

    def __init__(self, pages: Iterable[str]) -> None:
        seen: dict[str, Counter] = defaultdict(Counter)
        totals, moves, bodies = Counter(), Counter(), Counter()
        for source in pages:
            page = parse(source)
            labels = ["data-main" in name for name in page.names]
            bodies[labels[0]] += 1
            for node, label in enumerate(labels):
                totals[label] += 1
                if node:
                    moves[page.parents[node] == 0, labels[page.parents[node]], label] += 1
                for feature in features(page, node):
                    seen[feature][label] += 1
        # How much likelier each feature is in main text, with one added to every count.
        self.odds = {f: (n[True] + 1) / (totals[True] + 2) * (totals[False] + 2) / (n[False] + 1) for f, n in seen.items()}
        # Blocks in a body of main text are mostly menus and the like, so labels pass from the body by numbers of its own.
        self.move = [
            [
                [(moves[top, a, b] + 1) / (moves[top, a, False] + moves[top, a, True] + 2) for b in (False, True)]
                for a in (False, True)
            ]
            for top in (False, True)
        ]

        self.body = [(bodies[label] + 1) / (bodies.total() + 2) for label in (False, True)]

    def marginals(self, page: Page) -> list[float]:
        """Each node's probability of being main text."""
        odds = self.odds
        n = len(page.tags)
        # out, main: the likelihood of all features at and below a node under each label.
        out, main = [1.0] * n, [1.0] * n
        message = [(1.0, 1.0)] * n
        for node in range(n - 1, -1, -1):
            ratio = main[node]
            for feature in features(page, node):
                ratio *= odds.get(feature, 1.0)
            total = out[node] + ratio
            below_out, below_main = out[node] / total, ratio / total
            out[node], main[node] = below_out, below_main
            if not node:
                break
            parent = page.parents[node]
            (stay_out, enter), (leave, stay_in) = self.move[parent == 0]
            up = stay_out * below_out + enter * below_main, leave * below_out + stay_in * below_main
            message[node] = up
            out[parent], main[parent] = _scaled(out[parent] * up[0], main[parent] * up[1])
        belief = [_scaled(out[0] * self.body[0], main[0] * self.body[1])] * n
        for node in range(1, n):
            parent = page.parents[node]
            (stay_out, enter), (leave, stay_in) = self.move[parent == 0]
            above_out, above_main = belief[parent]
            up = message[node]
            above_out, above_main = above_out / up[0], above_main / up[1]
            belief[node] = _scaled(
                out[node] * (above_out * stay_out + above_main * leave),
                main[node] * (above_out * enter + above_main * stay_in),
            )
        return [main_text for _, main_text in belief]

    def main_text(self, source: str | None) -> str:
        page = parse(source or "")
        marginals = self.marginals(page)
        return "\n".join(text for node, text in page.blocks if marginals[node] >= 0.5)


def _scaled(out: float, main: float) -> tuple[float, float]:
    total = out + main
    return (out / total, main / total) if total else (0.5, 0.5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages(page_id, url, html)``."""
    model = pages.sparkSession.sparkContext.broadcast(MainTextModel(labelled_pages(TRAINING_PAGES)))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[model.value.main_text(source) for source in batch["html"]])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
