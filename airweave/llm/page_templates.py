"""Labelled pages for training the main-text model: invented layouts with their main blocks marked.

Every page mixes the layouts that sites use for the same parts: semantic
elements or plain ``div``s, class names or none, comments inside or after the
article, or text directly in the body that only line breaks part. Elements of the main text carry the attribute ``data-main``, which the
model reads as label only.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Elements and attributes that hold a page's parts; {} takes the part's blocks.
MAIN = [
    "<article data-main>{}</article>",
    "<main data-main>{}</main>",
    "<main><article class='post' data-main>{}</article></main>",
    "<div class='content' data-main>{}</div>",
    "<div id='main-content' data-main>{}</div>",
    "<div class='entry-content story' data-main>{}</div>",
    "<section class='article-body text' data-main>{}</section>",
    "<div id='main'><div class='post-body' data-main>{}</div></div>",
    "<div><div data-main>{}</div></div>",
]
AROUND = {
    "links": [
        "<nav>{}</nav>",
        "<div class='menu'>{}</div>",
        "<div id='navigation' class='navbar'>{}</div>",
        "<div class='breadcrumb'>{}</div>",
        "<aside class='related'>{}</aside>",
        "<div class='related links'>{}</div>",
        "<div class='share social'>{}</div>",
        "<div>{}</div>",
    ],
    "prose": [
        "<header>{}</header>",
        "<div class='header'>{}</div>",
        "<footer>{}</footer>",
        "<div id='footer'>{}</div>",
        "<aside>{}</aside>",
        "<div class='sidebar widget'>{}</div>",
        "<div class='ad'>{}</div>",
        "<div class='ads banner'>{}</div>",
        "<div class='advert sponsored promo'>{}</div>",
        "<div class='advertisement'>{}</div>",
        "<div class='cookie notice'>{}</div>",
        "<div class='cookies consent'>{}</div>",
        "<div class='popup modal alert'>{}</div>",
        "<form class='newsletter subscribe'>{}</form>",
        "<form class='search login'>{}</form>",
        "<form>{}</form>",
        "<section class='comments'>{}</section>",
        "<div id='comments'>{}</div>",
        "<ol class='comment-list'>{}</ol>",
        "<div class='comment reply'>{}</div>",
    ],
}
MAIN_BLOCKS = ["p", "p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "td"]
WRAPPED = {"li": "<ul{0}>{1}</ul>", "td": "<table{0}><tr{0}>{1}</tr></table>"}


def labelled_pages(count: int, seed: int = 7) -> Iterator[str]:
    """``count`` pages, the same for every call with one ``seed``."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("x" * draw.randint(2, 9) for _ in range(draw.randint(low, high)))

    def block(tag: str, text: str, mark: str = "") -> str:
        return WRAPPED.get(tag, "{1}").format(mark, f"<{tag}{mark}>{text}</{tag}>")

    def part(kind: str) -> str:
        if kind == "links":
            items = [f"<a href='#'>{words(1, 4)}</a>" for _ in range(draw.randint(2, 9))]
            inner = block("ul", "".join(f"<li>{a}</li>" for a in items)) if draw.random() < 0.7 else " ".join(items)
        else:
            tags = ["p", "p", "div", "li", "h3", "span"]
            inner = "".join(block(draw.choice(tags), words(1, 40)) for _ in range(draw.randint(1, 4)))
        return draw.choice(AROUND[kind]).format(inner)

    for _ in range(count):
        blocks = [block("h1", words(2, 12), " data-main")] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 14)):
            link = f" <a href='#'>{words(1, 3)}</a>" if draw.random() < 0.2 else ""
            longest = draw.choice([1, 3, 10, 40, 120, 400])
            blocks.append(block(draw.choice(MAIN_BLOCKS), words(1, longest) + link, " data-main"))
        if draw.random() < 0.3:
            blocks.insert(draw.randint(0, len(blocks)), part(draw.choice(["links", "prose"])))
        before, after = ([part(draw.choice(["links", "prose"])) for _ in range(draw.randint(0, 4))] for _ in range(2))
        if draw.random() < 0.1:
            lines = [words(10, draw.choice([20, 60, 200])) for _ in range(draw.randint(1, 12))]
            body = [*before, *blocks[: draw.randint(0, 2)], "<br><br>".join(lines), *after]
            yield f"<html><body data-main>{''.join(body)}</body></html>"
            continue
        body = [*before, draw.choice(MAIN).format("".join(blocks)), *after]
        if draw.random() < 0.2:
            body.insert(draw.randint(0, len(body)), words(1, 5))
        yield f"<html><body>{''.join(body)}</body></html>"
