"""Main text of web pages by tree scoring.

Every block passes points for the length and commas of its own text to the elements
around it, fewer with each step up.  Points are discounted by the share of text in
links.  The container with most points tells whether the text is in the page's
articles.  If not, all blocks around it are kept that aren't mostly links.  Elements
that are never part of an article are left out beforehand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import Enum
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.batches import map_texts

# Elements whose content is code or data, not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Never part of the main text.
DROPPED = RAW | {"head", "nav", "footer", "aside", "button", "select", "template", "svg", "menu", "dialog", "object", "canvas"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "html", "li",
    "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLES = {"article", "main"}
# Elements that the start of one of the others ends.
ENDED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}

# Elements that hold text directly.  Their ids are anchors, whatever they say.
PROSE = HEADINGS | {"p", "li", "td", "th", "dt", "dd", "pre", "blockquote", "caption", "figcaption", "summary"}

# Words in the class or id of page furniture, and the roles that say the same.
UNWANTED = re.compile(
    r"\b(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|pager|pagination|popup|promo|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)\b",
    re.IGNORECASE,
)
# What else the names of page furniture consist of, and what names a wrapper by its neighbours.
HOLDERS = {
    "area", "article", "bar", "block", "body", "bottom", "box", "buttons", "container", "entry", "form", "header", "holder", "inner",
    "items", "left", "links", "list", "outer", "post", "reader", "right", "section", "site", "top", "user", "wrap", "wrapper",
}
BESIDE = re.compile(r"(?:has|with|without|no)-")
DISCUSSIONS = re.compile(r"\b(comments?|disqus|replies)\b", re.IGNORECASE)
UNWANTED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)|<[!?/]", re.DOTALL)
_TO_TAG_END = re.compile(r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+>")
_ATTRIBUTE = re.compile(
    r"(?<![\w-])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>\"']+))?(?=[\s/]|\Z)", re.IGNORECASE
)


class Doubt(Enum):
    """What the name of an element says against it."""

    NONE = 0
    FURNITURE = 1
    DISCUSSION = 2  # furniture that often outgrows the article


@dataclass(eq=False)
class Element:
    """An element of a page; ``parts`` holds its elements and pieces of text in order."""

    tag: str
    parent: Element | None = None
    unwanted: bool = False
    doubt: Doubt = Doubt.NONE
    in_article: bool = False  # also an article itself
    holds_article: bool = False
    parts: list = field(default_factory=list)
    length: int = 0
    linked: int = 0
    score: float = 0.0

    @property
    def prose(self) -> int:
        """Length of the text outside links."""
        return self.length - self.linked


def _judge(tag: str, attributes: str, around: Element) -> tuple[bool, Doubt]:
    """Whether an element within ``around`` is never main text, and else what its name says against it.

    Only a name that consists of nothing but page furniture counts.  Inline elements and
    headings are never judged by name, others that hold text directly only outside
    articles and by their class.
    """
    if tag in DROPPED:
        return True, Doubt.NONE
    if tag in {"html", "body"} | ARTICLES or tag not in {"header", "form"} and not attributes:
        return False, Doubt.NONE
    named = ("class", "id") if tag not in PROSE else ("class",) if not around.in_article else ()
    names = [tag]
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "role" and value.lower() in UNWANTED_ROLES:
            return True, Doubt.NONE
        if name in named:
            names += value.lower().replace("_", "-").split()
    if tag in HEADINGS or tag not in BLOCKS:
        return False, Doubt.NONE
    # The header of an article holds its title; that of a page doesn't.
    doubt = Doubt.FURNITURE if tag == "form" else Doubt.NONE
    for name in names:
        if BESIDE.match(name) or not UNWANTED.search(name) and (around.in_article or not re.search(r"\bheader\b", name)):
            continue
        if all(word in HOLDERS or UNWANTED.fullmatch(word) for word in name.split("-")):
            found = Doubt.DISCUSSION if DISCUSSIONS.search(name) else Doubt.FURNITURE
            doubt = max(doubt, found, key=lambda x: x.value)
    return False, doubt


class _Builder:
    """The open elements of a page while it is read.  Each is opened and closed once."""

    def __init__(self) -> None:
        self.root = self.at = Element("html")
        self.blocks = [self.root]  # open blocks, paragraphs included
        self.blocks_open = Counter(["html"])
        self.inline_open = [Counter()]  # open inline elements and paragraphs within each block that isn't a paragraph

    def open(self, element: Element) -> None:
        self.at = element
        if element.tag in BLOCKS:
            self.blocks.append(element)
            self.blocks_open[element.tag] += 1
        if element.tag in BLOCKS - {"p"}:
            self.inline_open.append(Counter())
        else:
            self.inline_open[-1][element.tag] += 1

    def close(self, last: Element) -> None:
        """Close all open elements up to and including ``last``."""
        while True:
            element, self.at = self.at, self.at.parent
            if element.tag in BLOCKS:
                self.blocks.pop()
                self.blocks_open[element.tag] -= 1
            if element.tag in BLOCKS - {"p"}:
                self.inline_open.pop()
            else:
                self.inline_open[-1][element.tag] -= 1
            if element is last:
                return

    def start(self, tag: str) -> None:
        """Close the elements that the start of ``tag`` ends."""
        while tag in ENDED_BY.get(self.blocks[-1].tag, ()):
            self.close(self.blocks[-1])

    def end(self, tag: str) -> None:
        """Close the nearest open ``tag``; an inline one only within its block."""
        if (self.blocks_open if tag in BLOCKS - {"p"} else self.inline_open[-1])[tag]:
            found = self.at
            while found.tag != tag:
                found = found.parent
            if found.parent:
                self.close(found)


def parse(page: str) -> Element:
    """The element tree of a page, without what is never main text.

    Missing end tags are made up for, and a ``<`` that no ``>`` follows is text.  The
    time taken grows with the length of the page, however malformed it is.
    """
    builder = _Builder()
    place, text_from, quoted = 0, 0, True
    while match := _MARKUP.search(page, place):
        place = match.end()
        if not match[0].startswith("<!--"):
            rest = _TO_TAG_END.match(page, place) if quoted else None
            # Where a quote is never closed, quotes are plain characters from here on.
            quoted = rest is not None
            end = rest.end() if rest else page.find(">", place) + 1
            if not end:
                break
            attributes, place = page[place: end - 1], end
        if match.start() > text_from:
            builder.at.parts.append(page[text_from: match.start()])
        text_from = place
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if match["end"]:
            builder.end(tag)
            continue
        builder.start(tag)
        at = builder.at
        element = Element(tag, at, *_judge(tag, attributes, at), at.in_article or tag in ARTICLES)
        at.parts.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, place)
            place = text_from = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            builder.open(element)
    builder.at.parts.append(page[text_from:])
    _drop_furniture(builder.root)
    return builder.root


def _drop_furniture(root: Element) -> None:
    """Mark the elements that their names call furniture, but for wrappers of the page's text.

    Within an article such elements go.  Elsewhere one is spared when the text outside
    of them has no article and is shorter, and what it holds is then judged like a page.
    So is a form, which may also stand within the article whose text it holds.
    """
    _measure(root)
    pages = [root]
    while pages:
        page = pages.pop()
        doubtful, rest, articles, stack = [], page.prose, False, [page]
        while stack:
            for part in stack.pop().parts:
                if isinstance(part, str) or part.unwanted:
                    continue
                if part.doubt is Doubt.NONE:
                    articles |= part.tag in ARTICLES
                    stack.append(part)
                else:
                    doubtful.append(part)
                    rest -= part.prose
        for element in doubtful:
            longest = element.prose > rest and not (rest and element.doubt is Doubt.DISCUSSION)
            if element.in_article:
                spared = longest and element.tag == "form"
            else:
                spared = not articles and (element.holds_article or longest)
            if spared:
                pages.append(element)
            else:
                element.unwanted = True


def _walk(root: Element) -> Iterator[tuple[Element | str, Element]]:
    """All wanted parts below ``root`` in page order, each element again behind its parts."""
    stack = [(part, root) for part in reversed(root.parts)]
    while stack:
        part, parent = stack.pop()
        yield part, parent
        if isinstance(part, Element) and not part.unwanted and parent is not part:
            stack.append((part, part))
            stack += [(inner, part) for inner in reversed(part.parts)]


def blocks(root: Element) -> list[str]:
    """The text of each block below ``root``: references decoded, white space made single spaces."""
    found, run = [], []
    for part, _ in [*_walk(root), (Element("div"), root)]:
        if isinstance(part, str):
            run.append(html.unescape(part) if "&" in part else part)
        elif part.tag in BLOCKS:
            if run and (text := " ".join("".join(run).split())):
                found.append(text)
            run = []
        elif part.tag == "br":
            run.append(" ")
    return found


def _measure(root: Element) -> None:
    """Find the length of all wanted text below each element, that of links, and whether it holds an article."""
    root.length = root.linked = 0
    for part, parent in _walk(root):
        if isinstance(part, str):
            parent.length += len(part.strip())
            parent.linked += len(part.strip()) if parent.tag == "a" else 0
        elif parent is not part:
            part.length = part.linked = 0
        else:  # all its parts have been seen
            parent = part.parent
            parent.length += part.length
            parent.linked += part.length if part.tag == "a" else part.linked
            parent.holds_article |= part.holds_article or part.tag in ARTICLES


def _score(root: Element) -> list[Element]:
    """Score all elements; returns those with points."""
    _measure(root)
    # The block that holds each element's text, and whether a link is in between.
    holders, texts, scored = {root: (root, False)}, {}, []
    for part, parent in _walk(root):
        if isinstance(part, str):
            block, linked = holders[parent]
            if not linked and part.strip():
                texts.setdefault(block, []).append(part)
        elif parent is not part:
            block, linked = holders[parent]
            holders[part] = (part, False) if part.tag in BLOCKS else (block, linked or part.tag == "a")
    for block, own in texts.items():
        if block.tag in HEADINGS:
            continue
        text = "".join(own)
        points, above, step = 1 + text.count(",") + min(len(text.strip()) / 100, 3), block.parent or block, 1
        while above and step <= 3:
            if not above.score:
                scored.append(above)
            above.score += points / step
            above, step = above.parent, step + 1
    for element in scored:
        element.score *= 1 - element.linked / max(element.length, 1)
    return scored


def _articles(root: Element) -> list[Element]:
    """The articles of a page that are in no other one."""
    found, stack = [], [root]
    while stack:
        part = stack.pop()
        if part.tag in ARTICLES:
            found.append(part)
        else:
            stack += [x for x in reversed(part.parts) if isinstance(x, Element) and not x.unwanted]
    return found


def _drop_link_lists(container: Element, path: set[Element]) -> None:
    """Take blocks that are mostly links out of ``container``, but for headings and elements of ``path``.

    Text and inline elements between two blocks count as one block.
    """
    kept = []
    for is_block, group in groupby(container.parts, lambda x: isinstance(x, Element) and x.tag in BLOCKS and x):
        run = list(group)
        length = sum(len(x.strip()) if isinstance(x, str) else x.length for x in run)
        linked = sum(0 if isinstance(x, str) else x.length if x.tag == "a" else x.linked for x in run)
        if 2 * linked <= length or is_block and is_block.tag in HEADINGS or not path.isdisjoint(run):
            kept += run
    container.parts = kept


def main_text(page: str) -> str:
    """The main text of a page, one block a line; empty when there is none.

    Articles are taken whole when the best container is in one or they hold most of
    the text.  Any other page gives all its text but page furniture and lists of links.
    """
    root = parse(page)
    scored = _score(root)
    # Of equal scores the innermost wins, as it was the first to get points.
    best = max(scored, key=lambda element: element.score, default=root)
    path, at = {best}, best
    while at := at.parent:
        path.add(at)
    articles = [x for x in _articles(root) if x in path or 2 * x.linked <= x.length]
    if best.in_article or articles and 2 * sum(x.prose for x in articles) > root.prose:
        return "\n".join(text for article in articles for text in blocks(article))
    for container in path if scored else ():
        if container is not best or best.tag in {"body", "html"}:
            _drop_link_lists(container, path)
    return "\n".join(blocks(root))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    A null page counts as empty; its text is empty too.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    schema = rows.select("page_id", "url", F.lit("").alias("text")).schema
    return map_texts(rows, extract, schema).withColumn("n_chars", F.length("text").cast("long"))
