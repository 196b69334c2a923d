"""Main text of web pages by scoring the element tree.

A page's tags are read into a small tree of block elements. Elements that
never hold the article (menus, footers, adverts, reader comments and the like)
are left out; a form or a class name alone never leaves out an element with
the article or most of the prose. Of an article's own header the headings stay. Each paragraph then gives its parent and, at half
weight, its grandparent points for its length and its commas; an element's
points are discounted by the share of its text inside links. The best element
is kept together with all that stands beside it and isn't mostly links, and
their blocks are joined in page order.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.llm.text import slices

# Elements that separate blocks of text; all other elements are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section "
    "select summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is no text of the article.
LEFT_OUT = frozenset("aside button dialog fieldset footer header menu nav search select".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is not markup: everything up to the end tag is skipped.
RAW = frozenset("iframe noembed noframes noscript script style svg template textarea title math object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Whole names in class, id or role that mark an element as no part of the article.
_MARK = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal"
    r"|nav[a-z]*|newsletter|notice|pager|pagination|popup|promo[a-z]*|related|replies|respond|share|sharing|sidebar"
    r"|sidenav|skip|social|sponsor[a-z]*|subscribe|toolbar|widget)"
)
UNLIKELY = re.compile(
    rf"(?:(?:{_MARK}|global|site|top)[_-])*{_MARK}"
    r"(?:[_-](?:area|bar|body|box|buttons?|container|form|inner|items?|links?|lists?|posts?|section|wrap|wrapper|[0-9]+))*"
)
# A start or end tag, comment or declaration; quoted attribute values may hold ">".
TAG = re.compile(r"""<(?:!--.*?(?:-->|$)|[!?][^>]*(?:>|$)|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|$))""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
SPACE = re.compile(r"\s+")

# Share of an element's text inside links from which it's a list of links.
MOST_LINKED = 0.25


class Element:
    """A block element with the text blocks (and their characters inside links) and elements inside it."""

    __slots__ = (
        "children", "headings_only", "holds_article", "left_out", "linked", "name", "parent", "points", "prose", "size", "unlikely",
    )

    def __init__(self, name: str, parent: Element | None, left_out: bool, unlikely: bool):
        self.name, self.parent, self.left_out, self.unlikely = name, parent, left_out, unlikely
        self.children: list[Element | tuple[str, int]] = []
        self.points = 0.0
        self.size = self.linked = 0  # characters, and those inside links
        self.prose = 0  # characters in paragraphs
        # In the header of an article only the headings belong to its text.
        self.headings_only = parent is not None and (parent.headings_only or name == "header")
        self.holds_article = name in ("article", "main") and not unlikely

    def blocks(self) -> Iterator[str]:
        waiting = [iter(self.children)]
        while waiting:
            for child in waiting[-1]:
                if isinstance(child, tuple):
                    yield child[0]
                elif not child.left_out:
                    waiting.append(iter(child.children))
                    break
            else:
                waiting.pop()

    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.size, 1))


def _marks(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is certainly no part of the article, and whether its names say so."""
    unlikely = False
    for key, value in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return True, unlikely
        if key in ("class", "id", "role") and any(map(UNLIKELY.fullmatch, value.split())):
            unlikely = True
    # Some sites wrap the whole page in a form.
    return name in LEFT_OUT, unlikely or name == "form"


def _leave_out(elements: list[Element]) -> list[Element]:
    """Leave out the elements whose names are unlikely for an article; returns the others.

    An element stays if it holds an article or main element, or most of the
    page's prose. Prose outside the article of a page that has such an element
    doesn't count: beside a short article an advert may be the longer text.
    """
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.holds_article |= element.holds_article
    root = elements[0]
    kept, inside = [root], {root} if not root.holds_article else set()
    for element in elements[1:]:
        if element.parent in inside or element.name in ("article", "main"):
            inside.add(element)
        element.left_out = element.parent.left_out or (
            element.unlikely
            and element.name not in ("html", "body", "article", "main")
            and not element.holds_article
            and not (element in inside and 2 * element.prose > root.prose)
        )
        if not element.left_out:
            kept.append(element)
    return kept


def _give_points(elements: list[Element]) -> None:
    for node in elements:
        for child in node.children:
            if isinstance(child, Element):
                continue
            block, linked = child
            node.size += len(block)
            node.linked += linked
            if node.name != "li" or len(block) > 80:
                points = 1 + block.count(",") + min(len(block) / 100, 3)
                holder = node if node.name in ("article", "body", "div", "html", "main", "section", "td") else node.parent
                if holder is not None:
                    holder.points += points
                    if holder.parent is not None:
                        holder.parent.points += points / 2
    for element in reversed(elements[1:]):  # an element also counts what lies in those inside it
        element.parent.size += element.size
        element.parent.linked += element.linked


def read_tree(page: str) -> tuple[Element, list[Element]]:
    """The tree of a page's block elements, and all elements that count, in page order."""
    root = node = Element("html", None, False, False)
    elements = [root]
    text: list[str] = []
    links = linked = 0
    skipped: list[str] = []  # open inline elements that are no part of the text

    def flush() -> None:
        nonlocal linked
        wanted = text and (node.name in HEADINGS or not node.headings_only)
        block = SPACE.sub(" ", html.unescape("".join(text))).strip() if wanted else ""
        text.clear()
        if block:
            node.children.append((block, min(linked, len(block))))
            if node.name == "p" or len(block) > 80:
                node.prose += len(block) - min(linked, len(block))
        linked = 0

    def in_article(inner: Element | None) -> bool:
        while inner is not None and inner.name not in ("article", "main"):
            inner = inner.parent
        return inner is not None

    at, end = 0, len(page)
    while at < end:
        tag = TAG.search(page, at)
        upto = tag.start() if tag else end
        if upto > at and not node.left_out and not skipped:
            text.append(page[at:upto])
            if links:
                linked += upto - at
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing:
            if not tag[3].endswith("/"):
                close = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
                at = close.end() if close else end
        elif name in BLOCKS:
            flush()
            links = 0
            skipped.clear()
            if closing:
                opened = node
                while opened is not None and opened.name != name:
                    opened = opened.parent
                if opened is not None and opened.parent is not None:
                    node = opened.parent
            elif name not in VOID and name != "html":
                # A new block ends an open paragraph, and an item the one before it.
                if node.name == "p" or (node.name == name and name in ("li", "dd", "dt", "option", "td", "th", "tr")):
                    node = node.parent or node
                left_out, unlikely = _marks(name, tag[3])
                if name == "header" and in_article(node):
                    left_out = unlikely = False
                inner = Element(name, node, node.left_out or left_out, unlikely)
                node.children.append(inner)
                node = inner
                if not inner.left_out:
                    elements.append(inner)
        elif name == "br":
            text.append(" ")
        elif name == "a":
            links = 0 if closing else 1
        elif closing:
            if skipped and skipped[-1] == name:
                skipped.pop()
        elif name not in VOID and (skipped and name == skipped[-1] or tag[3] and any(_marks(name, tag[3]))):
            skipped.append(name)
    flush()
    kept = _leave_out(elements)
    _give_points(kept)
    return root, kept


def _belongs(child: Element | tuple[str, int]) -> bool:
    """Whether what stands beside the article is text rather than links."""
    if isinstance(child, tuple):
        return child[1] < MOST_LINKED * len(child[0])
    return not child.left_out and (child.name in ("h1", "h2", "h3") or child.linked < MOST_LINKED * child.size)


def main_text(page: str | None) -> str:
    """The blocks of the article, one on each line; empty if the page has no text."""
    if not page:
        return ""
    _, elements = read_tree(page)
    holders = [e for e in elements if e.points]
    if not holders:
        return ""
    article = [e for e in holders if e.name in ("article", "main")]
    best = max(article or holders, key=Element.score)
    # What stands beside the best element belongs to the article too, on each level up to the outermost article or main.
    top = node = best
    while node.parent is not None:
        node = node.parent
        if node.name in ("article", "main"):
            top = node
    found, node = deque(best.blocks()), best
    while node.parent is not None:
        before: list[str] = []
        after: list[str] = []
        side = before
        for child in node.parent.children:
            if child is node:
                side = after
            elif _belongs(child):
                side.extend([child[0]] if isinstance(child, tuple) else child.blocks())
        found.extendleft(reversed(before))
        found.extend(after)
        if node is top:
            break
        node = node.parent
    return "\n".join(found)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page: ``id_column``, ``url_column``, ``text`` and ``n_chars``.

    One row per input row. A NULL or empty page has an empty text. Character
    references are decoded and white space inside a block is one space. Other
    columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column(2)):
                texts = [main_text(page) for page in part.column(2).to_pylist()]
                yield pa.record_batch(
                    [*part.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [id_column, url_column, "text", "n_chars"],
                )

    kinds = [pages.schema[c].dataType.simpleString() for c in (id_column, url_column)]
    return pages.select(F.col(id_column), F.col(url_column), F.col(html_column)).mapInArrow(
        extract, f"`{id_column}` {kinds[0]}, `{url_column}` {kinds[1]}, text string, n_chars long"
    )
