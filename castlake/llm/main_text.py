"""The main text of a web page, by composite text density.

Every element gets a density: its characters per tag, lowered the more of them
stand in links.  The element whose children have the largest sum of densities
holds the main text.  The least density on the way from it up to the body is
the threshold for further parts of the text elsewhere on the page.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas "
    "dialog menu audio video".split())
# Words in class, id or role that mark page furniture, adverts, notices and reader comments.  Like forms, elements
# so named are left out unless they wrap the main text.
FURNITURE = frozenset(
    "ad ads advert advertisement adsbygoogle sponsor sponsored promo banner cookie cookies consent notice popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments disqus respond share "
    "sharing social related recommended newsletter subscribe subscription pagination pager toolbar widget search "
    "complementary contentinfo".split())
# Reader comments are never opened, however long they are, unless an article lies inside.
COMMENTS = frozenset("comment comments disqus respond".split())
# Inside an article these words also name its own sections ("related work"): there they count only for lists of links.
AMBIGUOUS = frozenset(
    "related recommended search share sharing social widget toolbar menu nav navbar navigation pager pagination".split())
# The least share of the page's text outside links that makes an article element the page's own.
ARTICLE = 0.1
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
# A start tag ends an open element of these kinds, up to the nearest of the limits.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_TOKENS = re.compile(r"[a-z]+")


class Element:
    __slots__ = ("tag", "parent", "parts", "skipped", "chars", "tags", "link_chars", "link_tags", "density", "sum",
                 "doubt", "names")

    def __init__(self, tag: str, parent: Element | None, skipped: bool):
        self.tag, self.parent, self.parts, self.skipped = tag, parent, [], skipped
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0
        self.doubt = parent and parent.doubt  # the innermost element around it that may be furniture
        self.names: set[str] | frozenset[str] = frozenset()  # what its class, id and role say of that


class PageTree(HTMLParser):
    """Elements and text of a page, also where tags are left open or closed out of order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, False)
        self.order = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close({"p"}, {"table", "button"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        inside = tag == "header" and not self._within({"article", "main"})
        # An article named "search-ad-law" is still an article: names count only for other elements.
        node = Element(tag, self.open, tag in SKIPPED or hidden or inside)
        node.names = FURNITURE.intersection(_TOKENS.findall(marks))
        if tag not in ("article", "main") and node.names or tag == "form":
            node.doubt = node
        self.open.parts.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open.tag == tag and tag in ("svg", "path"):
            self.open = self.open.parent

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        node = self.open
        while node.parent is not None and node.tag != tag:
            node = node.parent
        if node.parent is not None:
            self.open = node.parent

    def handle_data(self, data):
        self.open.parts.append(data)

    def _within(self, tags) -> bool:
        node = self.open
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None

    def _close(self, tags, limits):
        node = self.open
        while node.parent is not None and node.tag not in tags and node.tag not in limits:
            node = node.parent
        if node.parent is not None and node.tag in tags:
            self.open = node.parent


def _text_sizes(order: list[Element]) -> dict[int, tuple[int, int]]:
    """Characters outside and inside links of every element that isn't skipped."""
    sizes = {}
    for node in reversed(order):
        plain = linked = 0
        if not node.skipped:
            for part in node.parts:
                more = (len("".join(part.split())), 0) if isinstance(part, str) else sizes[id(part)]
                plain, linked = plain + more[0], linked + more[1]
        sizes[id(node)] = (0, plain + linked) if node.tag == "a" else (plain, linked)
    return sizes


def _around(node: Element | None) -> set[int]:
    found = set()
    while node is not None:
        found.add(id(node))
        node = node.parent
    return found


def leave_out_furniture(order: list[Element]) -> None:
    """Skip forms and elements named as furniture, but for those around most of the text.

    Comments go first, so that long ones don't outweigh the text.  Wrappers are
    then opened from the outside in, until an article lies open.
    """
    sizes = _text_sizes(order)
    least = ARTICLE * sizes[id(order[0])][0]
    articles = [n for n in order if n.tag in ("article", "main") and sizes[id(n)][0] > least and "comment" not in n.names]
    around = set().union(*(_around(n) for n in articles))
    for node in order:
        if node.names & COMMENTS and id(node) not in around:
            node.skipped = True
    sizes = _text_sizes(order)
    page = sizes[id(order[0])][0]
    # Only the articles that comments have left count from here on.
    articles = [n for n in articles if sizes[id(n)][0] > ARTICLE * page]
    wanted, inside, opened = {id(n.doubt) for n in articles}, {id(n) for n in articles}, {id(None)}
    for node in order:
        if node.parent is not None and id(node.parent) in inside:
            inside.add(id(node))
        if node.doubt is not node or node.skipped:
            continue
        plain, linked = sizes[id(node)]
        if id(node) in inside and node.tag != "form" and node.names <= AMBIGUOUS:
            node.skipped = linked > plain
        elif wanted.isdisjoint(opened) and 2 * plain > page:
            opened.add(id(node))
        else:
            node.skipped = True


def measure(order: list[Element]) -> None:
    """Counts, densities and density sums of all elements, leaves first."""
    for node in reversed(order):
        if node.skipped:
            continue
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part) - part.count(" ") - part.count("\n")
            elif not part.skipped:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    page = order[0]
    links = page.link_chars / max(page.chars, 1)
    for node in order:
        if node.skipped or not node.chars:
            continue
        tags, link_chars, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars / plain * node.link_chars + links * node.chars + math.e)
        node.density = node.chars / tags * math.log(node.chars / link_chars * tags / link_tags + 1, max(base, 1.0001))
        if node.parent is not None:
            node.parent.sum += node.density


def blocks_of(node: Element) -> list[str]:
    """The text blocks below ``node`` in page order, white space collapsed."""
    found, now = [], []

    def end():
        if text := " ".join("".join(now).split()):
            found.append(text)
        now.clear()

    stack: list = [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            now.append(part)
        elif part is None:
            end()
        elif part.tag == "br":
            now.append(" ")
        elif not part.skipped:
            block = part.tag in BLOCKS
            if block:
                end()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end()
    return found


def main_text(html: str | None) -> str:
    """The main text of one page: blocks in page order, a blank line between them."""
    page = PageTree()
    page.feed(html or "")
    page.close()
    leave_out_furniture(page.order)
    measure(page.order)
    live = []
    shown = {id(page.root)}
    for node in page.order:
        if not node.skipped and (node.parent is None or id(node.parent) in shown):
            shown.add(id(node))
            live.append(node)
    best = max(live, key=lambda n: n.sum)
    threshold, node, article = math.inf, best, None
    while node is not None:
        threshold = min(threshold, node.density)
        if node.tag in ("article", "main") and article is None:
            article = node
        node = node.parent
    if article is not None:  # headings and short parts beside the densest one belong to the article
        return "\n\n".join(blocks_of(article))
    # Without an article element, the parts at least as dense as the way to the best one are the text.
    top = best
    while top.parent is not None and any(
        isinstance(p, str) and p.strip() or isinstance(p, Element) and p is not top and not p.skipped
        and p.density >= threshold and p.chars > 0 for p in top.parent.parts
    ):
        _leave_out_menus(top, threshold)
        top = top.parent
    _leave_out_menus(top, threshold)
    return "\n\n".join(blocks_of(top))


def _leave_out_menus(node: Element, threshold: float) -> None:
    """Skip the blocks right below ``node`` that are thin lists of links."""
    for part in node.parts:
        if (isinstance(part, Element) and part.tag in BLOCKS and part.link_tags > 1
                and part.density < threshold and 2 * part.link_chars > part.chars):
            part.skipped = True


def main_text_column(html: Column) -> Column:
    """``main_text`` of a column (null: empty)."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in column], pa.string())

    return extract(html)
