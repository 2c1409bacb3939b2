"""Main text of web pages, told from boilerplate by a minimum cut.

A page is cut into blocks of text. A linear classifier over tags, class names, links and length
says how much each block looks like content; these costs are capacities to the two terminals.
Neighbouring blocks and blocks of one container are tied by smoothness edges, and the maximum
flow separates content from boilerplate.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|iframe|textarea)(?![^\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)(?![^\s/>])[^>]*(?:>|\Z)|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements inside a line of text; every other element begins and ends a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark object q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
    " math annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup"
    " msup mtable mtd mtext mtr munder munderover semantics".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no part of the page's text: drawings, choices of a form and templates.
_ASIDE = frozenset("svg select template".split())
#: What can't stand in a drawing or among choices: where it begins, they have ended without an end tag.
_ENDS_ASIDE = frozenset("p div h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure section article main header footer nav aside form".split())
#: An element that ends when one of these begins inside it.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_CONTENT_TAGS, _PROSE_TAGS = frozenset(("article", "main")), frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption li dd td".split())
_BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog button".split())
#: Words that name an element's purpose, alone or joined by hyphens ("site-header", "entry-content").
_CONTENT_NAMES = frozenset("article content entry main post story text".split())
_BOILERPLATE_NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|newsletter|subscri\w+|sidebar|side|widgets?|nav\w*|menus?"
    r"|breadcrumbs?|footer|masthead|comments?|replies|reply|respond|disqus|share|sharing|social|related|recommend\w*|pag(?:er|ination)|popup|modal|toolbar|search|login|complementary|contentinfo"
)
#: Beginnings of class names that say what an element is about, or what state it is in, and not what it is.
_ABOUT = re.compile(r"(?:category|tag|topic|author|format|status|type|has|with|no|is)[-_]")

#: Weights of the classifier, as log odds of content. What an element is named decides, unless all
#: around it speaks against it; length and links only lean to one side.
_INSIDE_CONTENT, _INSIDE_BOILERPLATE, _PROSE, _PER_WORD, _MOST_WORDS, _LINKED = 6.0, -14.0, 1.0, 0.05, 30, -3.0
#: Capacities of smoothness edges: to the block before, and to the one before in the same container.
#: Two neighbours on either side outweigh the links of a line, but not a name.
_ADJACENT, _SAME_CONTAINER = 0.5, 1.0
#: A form that holds this share of the page's other text is wrapped around the page, not filled in.
_WRAPS = 0.5


@dataclass(frozen=True)
class Block:
    """A run of text without a block element in it, its container, its log odds of content and the outermost form around it."""

    text: str
    container: int
    odds: float
    form: int = 0


def _purpose(name: str) -> tuple[bool, bool]:
    """Whether one class name, id or role speaks of content, and whether of boilerplate; of both is of neither."""
    if _ABOUT.match(name):
        return False, False
    words = name.replace("_", "-").split("-")
    content, boilerplate = any(w in _CONTENT_NAMES for w in words), any(map(_BOILERPLATE_NAMES.fullmatch, words))
    wraps_both = content and boilerplate and words[-1] in ("wrap", "wrapper", "container", "outer", "inner")
    return content and not wraps_both, boilerplate and not wraps_both


@lru_cache(maxsize=4096)
def _hints(tag: str, attributes: str, in_content: bool) -> tuple[bool, bool]:
    """Whether an element is named as content, and whether as boilerplate. Forms are judged by what they hold."""
    names = " ".join("".join(m) for m in _NAMED.findall(attributes)).lower().split()
    found = [_purpose(name) for name in names]
    page_header = not in_content and (tag == "header" or any("header" in name.replace("_", "-").split("-") for name in names if not _ABOUT.match(name)))
    named = tag not in ("html", "body", "form") and any(boilerplate for _, boilerplate in found)
    return tag in _CONTENT_TAGS or any(content for content, _ in found), tag in _BOILERPLATE_TAGS or page_header or named


def blocks(html: str) -> list[Block]:
    """The blocks of text of a page, in order, with their costs."""
    found: list[Block] = []
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
    plain: list[int] = []  # words of each block that isn't named boilerplate
    text: list[str] = []
    linked = at = elements = 0
    aside = 0  # where in the stack an element of _ASIDE is open, else 0

    def flush() -> None:
        nonlocal linked
        words = "".join(text).split()
        if words:
            tag, container, content, boilerplate, form = next(e for e in reversed(stack[: aside or None]) if e[0] not in _INLINE)
            joined = " ".join(words)
            odds = _PER_WORD * min(len(words), _MOST_WORDS) + _LINKED * min(1.0, linked / len(joined))
            odds += _PROSE * (tag in _PROSE_TAGS) + _INSIDE_CONTENT * content + _INSIDE_BOILERPLATE * boilerplate
            found.append(Block(joined, container, odds, form))
            plain.append(0 if boilerplate else len(words))
        text.clear()
        linked = 0

    def say(raw: str) -> None:
        nonlocal linked
        if raw and not aside:
            said = unescape(raw) if "&" in raw else raw
            text.append(said)
            if any(e[0] == "a" for e in stack[-4:]):
                linked += len(said)

    for m in _TOKEN.finditer(html):
        say(html[at : m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if aside and (m["end"] or tag in _ENDS_ASIDE):
            names = [e[0] for e in stack]
            if m["end"]:
                over = tag not in names[aside:] and tag in names[:aside]
            else:
                over = "template" not in names[aside:] and "foreignobject" not in names[aside:]
            if over:
                del stack[aside:]
                aside = 0
            elif m["end"]:
                if tag in names[aside:]:
                    del stack[len(names) - 1 - names[::-1].index(tag) :]
                    aside = aside if len(stack) > aside else 0
                continue
        if not m["end"] and (aside or tag in _ASIDE):
            if tag not in _VOID and not m["attributes"].endswith("/"):
                aside = aside or len(stack)
                stack.append((tag, *stack[-1][1:]))
            continue
        if tag in _VOID:
            if tag == "br" or tag == "hr":
                text.append("\n")
            continue
        inline = tag in _INLINE
        if not inline:
            flush()
        if m["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
                if inline and stack[depth][0] not in _INLINE:
                    break
            continue
        if not inline:
            while stack[-1][0] in _INLINE or stack[-1][0] == "p" or stack[-1][0] in _CLOSES.get(tag, ()):
                stack.pop()
        elements += 1
        _, parent, content, boilerplate, form = stack[-1]
        if inline:
            own = _hints(tag, m["attributes"], content) if m["attributes"] and tag == "span" else (False, False)
        else:
            own = _hints(tag, m["attributes"], content)
        container = parent if inline or tag in _PROSE_TAGS else elements
        stack.append((tag, container, content or own[0], boilerplate or own[1], form or elements * (tag == "form")))
    say(html[at:])
    flush()
    held: dict[int, int] = defaultdict(int)
    for block, words in zip(found, plain, strict=True):
        held[block.form] += words
    filled_in = {form for form, words in held.items() if form and words < _WRAPS * sum(plain)}
    return [
        replace(block, odds=block.odds + _INSIDE_BOILERPLATE) if words and block.form in filled_in else block
        for block, words in zip(found, plain, strict=True)
    ]


def content_side(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The content side of a minimum cut.

    Node ``i`` is tied to the content terminal by ``odds[i]`` if positive, else to the other one
    by ``-odds[i]``; ``edges`` tie two nodes by a capacity. Flow goes along shortest paths from
    nodes with some left to nodes with room. Nodes from which no room can be reached any more lie
    on the content side and are left out of later searches.
    """
    room, capacity, near = list(odds), defaultdict(float), defaultdict(set)
    for a, b, c in edges:
        capacity[a, b] += c
        capacity[b, a] += c
        near[a].add(b)
        near[b].add(a)
    content = [False] * len(odds)
    for start in range(len(odds)):
        while room[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b in near[a]:
                    if b not in came and not content[b] and capacity[a, b] > 1e-9:
                        came[b] = a
                        queue.append(b)
                        if room[b] < -1e-9:
                            end = b
                            break
            if end is None:
                for a in came:
                    content[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = [(b, a) for a, b in zip(path, path[1:], strict=False)]
            flow = min(room[start], -room[end], *(capacity[s] for s in steps))
            room[start] -= flow
            room[end] += flow
            for a, b in steps:
                capacity[a, b] -= flow
                capacity[b, a] += flow
    return content


def main_text(html: str | None) -> str:
    """The content blocks of one whole page, joined by a space; empty if there are none."""
    found = blocks(html or "")
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, _ADJACENT))
        if block.container in last:
            edges.append((last[block.container], i, _SAME_CONTAINER))
        last[block.container] = i
    kept = content_side([b.odds for b in found], edges)
    return " ".join(b.text for b, keep in zip(found, kept, strict=True) if keep)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text``, taken from each whole ``html``.

    A page that is NULL, empty, cut off or no HTML at all is read as far as it goes; without
    content its text is empty. A column already named ``main_text`` is replaced, others pass
    through, and repeated rows stay.
    """

    @F.arrow_udf("string")
    def extract(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in parts:
            yield pa.array([main_text(h.as_py()) for h in html], pa.string())

    return pages.withColumn("main_text", extract("html"))
