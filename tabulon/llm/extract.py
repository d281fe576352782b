"""Main text of web pages by composite text density.

A page's elements are scored by their characters per tag, weighed down by the share of link
text. The scores of an element's children add up, and the element with the largest sum is taken as
the heart of the text. The least density on the way up from it to the body is the threshold by which
all other blocks of the page are chosen, wherever they stand. If a chosen one lies in an ``article``
element, or in a ``main`` element without articles, that element's short blocks stay too. Menus,
adverts, comments and the like do not count, unless what looks like one holds the page's article: then
it is a part of the layout.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<[!?/][^<>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title xmp noembed noframes".split())
#: Elements within elements that are told apart; deeper ones are taken as siblings, as browsers do.
_DEPTH = 256
#: Elements inside a line of text; all others begin a new block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never part of an article.
_NEVER = frozenset("aside button canvas datalist footer head iframe input math menu nav object script select style svg template textarea title video audio".split())
#: Elements that stand beside an article, or around all of a page.
_ASIDE = frozenset("dialog fieldset form noscript".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in class names and ids that mark such parts.
_ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|recommended|related|replies|respond|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
#: Those of readers' comments, which are never the layout around an article.
_COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?=$|[\s_-])", re.I)
#: Characters outside marked parts that are taken for an article.
_ENOUGH = 140
#: An element that begins closes an open one of these, up to the nearest of the second set.
_CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


class _Element:
    __slots__ = ("tag", "parent", "depth", "children", "aside", "doubtful", "comments", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Element | None, aside: bool, doubtful: bool = False, comments: bool = False):
        self.tag, self.parent, self.aside, self.doubtful, self.comments = tag, parent, aside, doubtful, comments
        self.depth = parent.depth + 1 if parent else 0
        self.children, self.parts = [], []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _looks_like_comments(attributes: str) -> bool:
    return any(name.lower() in ("class", "id") and _COMMENT_WORDS.search(value.strip("\"'")) for name, value in _ATTRIBUTE.findall(attributes))


def _looks_aside(tag: str, attributes: str, parent: _Element) -> bool:
    if tag in _ASIDE:
        return True
    if tag == "header":
        while parent and parent.tag not in ("article", "main"):
            parent = parent.parent
        return parent is None
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id") and _ASIDE_WORDS.search(value) or name == "role" and value.lower() in _ASIDE_ROLES or name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


def parse(page: str) -> _Element:
    """The element tree of a page. Text that is never part of an article is left out."""
    root = at = _Element("html", None, False)
    done, size = 0, len(page)
    while done < size:
        token = _TOKEN.search(page, done)
        text = page[done : token.start()] if token else page[done:]
        if text and not at.aside:
            at.parts.append(html.unescape(text))
        if not token:
            break
        done = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            up = at
            while up and up.tag != tag:
                up = up.parent
            if up and up.parent:
                at = up.parent
            elif tag not in _INLINE:
                at.parts.append(" ")
            continue
        if tag in ("html", "body"):
            continue
        closed, within = _CLOSES.get(tag, ((), ()))
        if tag not in _INLINE and tag not in _VOID:
            closed, within = closed or ("p",), within or ("div", "article", "section", "main", "td", "li", "blockquote")
        up = at
        while closed and up and up.tag not in within:
            if up.tag in closed and up.parent:
                at = up.parent
                break
            up = up.parent
        doubtful = _looks_aside(tag, token[3], at)
        node = _Element(tag, at, at.aside or tag in _NEVER, doubtful, doubtful and _looks_like_comments(token[3]))
        at.children.append(node)
        at.parts.append(node)
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, done)
            done = end.end() if end else size
        elif tag not in _VOID and not token[3].endswith("/") and node.depth < _DEPTH:
            at = node
    return root


def _below(root: _Element) -> list[_Element]:
    """The elements that may hold text, parents first."""
    order = [root]
    for node in order:
        order += [c for c in node.children if not c.aside]
    return order


def _set_aside(root: _Element) -> None:
    """Sets aside what looks like a menu, an advert, comments and so on.

    Of such parts only those around an article stay: around the longest ``article`` (or ``main``) element that lies in
    the fewest of them, and in no comments. On a page without one, the part with the most text stays if hardly any text lies outside all of them, and
    the parts within it are judged in the same way.
    """
    order, unlinked, free, marks, replies = _below(root), {}, {}, {None: 0}, {None: False}
    for node in order:
        marks[node], replies[node] = marks[node.parent] + node.doubtful, replies[node.parent] or node.comments
    for node in reversed(order):
        text = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        inner = [p for p in node.parts if not isinstance(p, str) and not p.aside]
        unlinked[node] = 0 if node.tag == "a" else text + sum(unlinked[p] for p in inner)
        free[node] = 0 if node.tag == "a" else text + sum(free[p] for p in inner if not p.doubtful)
    articles = [n for n in order if n.tag == "article" and not replies[n]] or [n for n in order if n.tag == "main" and not replies[n]]
    if articles:
        up, around = min(articles, key=lambda node: (marks[node], -unlinked[node])), set()
        while up:
            around.add(up)
            up = up.parent
        for node in order:
            node.aside = node.doubtful and node not in around
        return
    scopes = [root]
    for scope in scopes:
        marked, inner = [], [scope]
        for node in inner:
            for child in node.children:
                if not child.aside:
                    (marked if child.doubtful else inner).append(child)
        most = max(marked, key=lambda node: (not node.comments, unlinked[node]), default=None)
        for node in marked:
            node.aside = node is not most or free[scope] >= _ENOUGH and (node.comments or unlinked[node] < 10 * free[scope])
            if not node.aside:
                scopes.append(node)


def _measure(root: _Element) -> list[_Element]:
    """Fills in counts and densities, children first; returns the elements that may hold text."""
    order = _below(root)
    for node in reversed(order):
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(order):
        if node.chars:
            tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + share * node.chars + math.e)
            weight = math.log(node.chars / links * tags / link_tags + 1e-9) / math.log(base + 1e-9) if base > 1.001 else math.log(node.chars / links * tags / link_tags + 1)
            node.density = node.chars / tags * max(weight, 0.0)
        if node.parent:
            node.parent.total += node.density
    return order


def _choose(order: list[_Element]) -> None:
    """Leaves only the chosen elements, and what leads to them, in the tree of these elements."""
    heart = max(order, key=lambda node: (node.total, node.density))
    path = [heart]
    while path[-1].parent:
        path.append(path[-1].parent)
    least, above = min(n.density for n in path), set(path[1:])
    holds_article = set()
    for node in reversed(order):
        if node.parent and (node.tag == "article" or node in holds_article):
            holds_article.add(node.parent)
    article, chosen = {None: None}, set()
    for node in order:
        article[node] = article[node.parent] or (node if node.tag == "article" or node.tag == "main" and node not in holds_article else None)
        if node is heart or node not in above and node.tag not in _INLINE and node.chars and node.density >= least:
            chosen.add(article[node] or node)
    whole, leading = set(), set()
    for node in order:
        if node.parent in whole:
            whole.add(node)
        elif node in chosen:
            whole.add(node)
            up = node.parent
            while up and up not in leading:
                leading.add(up)
                up = up.parent
    for node in leading:
        loose = node in above and not article[heart] or sum(len(p.strip()) for p in node.parts if isinstance(p, str)) >= max(least, 1)
        node.parts = [p for p in node.parts if p in whole or p in leading or loose and (isinstance(p, str) or p.tag in _INLINE or p.tag in _HEADINGS)]


def _write(node: _Element) -> str:
    out, stack = [], [iter([node])]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
        elif isinstance(part, str):
            out.append(part)
        elif not part.aside:
            if part.tag not in _INLINE:
                out.append(" ")
            stack.append(iter([*part.parts, "" if part.tag in _INLINE else " "]))
    return " ".join("".join(out).split())


def main_text(page: str) -> str:
    """The article of an HTML page as plain text, or its articles; an empty string if there is none."""
    root = parse(page)
    _set_aside(root)
    _choose(_measure(root))
    return _write(root)


def extract(df: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """``df`` with the main text of each page; a null or empty page gives an empty text.

    Equal pages give equal texts, and long ones are read whole, in time that grows with their length. Character references are decoded, white space within and between blocks is one blank, and
    nothing else of the article is changed or left out. ``into`` must not be a column of ``df``.
    """

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) if p else "" for p in pages.to_pylist()], pa.string())

    return df.withColumn(into, texts(F.col(html_column)))
