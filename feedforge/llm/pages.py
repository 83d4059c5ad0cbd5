"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered when much of its
text is link text. The subtree whose children's densities add up highest is the
article's core; the lowest density on the way from the body to it is the threshold
that tells the article's other parts, wherever they stand on the page, and under
which link lists inside them are dropped. Parts that say what they are (menus,
footers, adverts, comments) are left out before.
"""

from __future__ import annotations

import html
import re
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.store import computed, others_of, packed

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|</([a-zA-Z][^\s>]*)[^>]*>|<[!?][^>]*>|<[/a-zA-Z!?][^>]*\Z", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements without an end tag; whose content is no markup; that are no part of an article.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
BOILERPLATE = frozenset("head nav footer aside script style textarea title noscript iframe template button select dialog menu svg".split())
#: Parts of a form that say what its controls are for.
CAPTIONS = frozenset(("label", "legend", "datalist"))
#: Characters, without spaces, that a form may hold besides these and its controls; with more it holds part of the page.
SHORT_FORM = 500
#: Elements inside a line of text; all others separate blocks.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold an article as a whole; that are text wherever they stand; that belong to the text after them.
WHOLE = frozenset(("article", "main"))
PROSE = frozenset(("p", "blockquote", "pre"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters, without spaces, from which text in no such element counts as a paragraph; labels and legal lines are shorter.
PARAGRAPH = 100
#: Class, id and role words of parts that are no article.
NAMED = re.compile(
    r"(?:^|\s)(?:ads?|adverts?|advertisement|advertising|banner|sponsored|promo|cookies?|cookie-\w+|consent|notice|popup|modal|newsletter|subscribe|sidebar|"
    r"comments?|comment-(?:list|section|area|form|thread)|disqus\w*|replies|menu|nav|navbar|navigation|breadcrumbs?|footer|site-(?:header|footer)|masthead|"
    r"share|social|related|pagination|complementary|contentinfo)(?:\s|$)",
    re.I,
)
#: An opening tag ends these open elements, up to the nearest container.
CLOSES = {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
CLOSES |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("html body article section div main table ul ol dl blockquote td th".split())


class Node:
    __slots__ = ("name", "children", "chars", "tags", "link_chars", "link_tags", "dropped")

    def __init__(self, name: str, dropped: bool):
        self.name, self.dropped = name, dropped
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0


def parse(page: str) -> Node:
    """The page as a tree; unclosed and stray tags are put right as browsers do for common cases."""
    root = Node("html", False)
    stack, at = [root], 0
    forms: list[tuple[Node, bool]] = []
    ended: set[int] = set()
    while found := TAG.search(page, at):
        if found.start() > at:
            stack[-1].children.append(html.unescape(page[at : found.start()]))
        at = found.end()
        opened, attributes, closed = found.groups()
        if closed:
            closed = closed.lower()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == closed:
                    ended.add(id(stack[depth]))
                    del stack[depth:]
                    break
                if closed in INLINE and stack[depth].name not in INLINE:
                    break
        elif opened:
            name = opened.lower()
            if ends := CLOSES.get(name):
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].name in ends:
                        del stack[depth:]
                        break
                    if stack[depth].name in CONTAINERS:
                        break
            named = " ".join("".join(x) for x in ATTRIBUTE.findall(attributes)) if "=" in attributes else ""
            site_header = name == "header" and not any(x.name in ("article", "main") for x in stack)
            no_article = bool(named and name not in ("html", "body", "article", "main") and NAMED.search(named))
            caption = name in CAPTIONS and any(x.name == "form" for x in stack)
            node = Node(name, name in BOILERPLATE or site_header or caption or (no_article and name != "form"))
            stack[-1].children.append(node)
            if name == "form":
                forms.append((node, no_article))
            if name in RAW:
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif name not in VOID:
                stack.append(node)
    if at < len(page):
        stack[-1].children.append(html.unescape(page[at:]))
    if forms:
        drop_forms(root, [(form, named) for form, named in forms if id(form) in ended])
    return root


def drop_forms(root: Node, forms: list[tuple[Node, bool]]) -> None:
    """Leave out forms that are short or named as no article, unless they hold an article or most of the page's text.

    A form without an end tag reaches over whatever follows it, so it is none of ``forms``.
    """
    size: dict[int, int] = {}
    whole: set[int] = set()
    for node in reversed(in_order(root)):
        size[id(node)] = sum(len(x) - x.count(" ") if isinstance(x, str) else size.get(id(x), 0) for x in node.children)
        if node.name in WHOLE or any(id(x) in whole for x in node.children):
            whole.add(id(node))
    for form, named in forms:
        n = size.get(id(form), 0)
        form.dropped = id(form) not in whole and 2 * n < size[id(root)] and (named or n < SHORT_FORM)


def in_order(root: Node) -> list[Node]:
    """All nodes that count, parents before children."""
    nodes, at = [root], 0
    while at < len(nodes):
        nodes += [x for x in nodes[at].children if isinstance(x, Node) and not x.dropped]
        at += 1
    return nodes


def densities(nodes: list[Node]) -> dict[int, float]:
    """Composite text density of each node by id()."""
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child) - child.count(" ") if child.strip() else 0
            elif not child.dropped:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.name == "a")
        if node.name == "a":
            node.link_chars = node.chars
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    out = {}
    for node in nodes:
        chars, tags, plain = node.chars, max(node.tags, 1), max(node.chars - node.link_chars, 1)
        base = log(chars / plain * node.link_chars + linked * chars + e)
        share = chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
        out[id(node)] = chars / tags * log(max(share, 1.0)) / log(max(base, 1.0) + 1) if chars else 0.0
    return out


def blocks(node: Node, path: set[int]) -> list[Node]:
    """The node's children as blocks: text and inline elements between two others are one. Those on the ``path`` stay apart."""
    out, line = [], None
    for child in node.children:
        if isinstance(child, Node) and (child.name not in INLINE or id(child) in path):
            out.append(child)
            line = None
            continue
        if line is None:
            out.append(line := Node("", False))
        line.children.append(child)
        if isinstance(child, str):
            line.chars += len(child) - child.count(" ") if child.strip() else 0
        elif not child.dropped:
            line.chars += child.chars
            line.link_chars += child.link_chars
    return out


def article_parts(root: Node, core: Node, path: set[int], dense: set[int]) -> list[Node]:
    """The blocks that make up the article, in page order.

    ``core`` is the surest one, ``path`` holds it and the elements around it, ``dense``
    those with enough text to be a part of their own. Where the core is marked as an
    article, only others marked so join it. Else paragraphs do too, marked as such or
    long enough for one, as does what stands between two parts and a heading before
    the first; lists of links do not.
    """
    found: list[tuple[Node, bool]] = []
    stack = [root]
    while stack:
        node = stack.pop()
        if node.dropped:
            continue
        linked = 2 * node.link_chars > node.chars
        if node is core or (id(node) in dense and id(node) not in path and not linked and (core.name not in WHOLE or node.name in WHOLE)):
            found.append((node, True))
        elif id(node) in path or any(isinstance(x, Node) and x.name not in INLINE for x in node.children):
            stack += blocks(node, path)[::-1]
        elif node.chars and not linked and core.name not in WHOLE:
            found.append((node, node.name in PROSE or node.chars >= PARAGRAPH))
    sure = [i for i, (_, part) in enumerate(found) if part]
    first = sure[0]
    while first and found[first - 1][0].name in HEADINGS:
        first -= 1
    return [node for node, _ in found[first : sure[-1] + 1]]


def main_text(page: str | None) -> str:
    """The article's text: blocks in page order, joined by one space."""
    root = parse(page or "")
    nodes = in_order(root)
    density = densities(nodes)
    parent = {id(c): n for n in nodes for c in n.children if isinstance(c, Node)}
    sums = {id(n): sum(density[id(c)] for c in n.children if isinstance(c, Node) and not c.dropped) for n in nodes}
    best = max(nodes, key=lambda n: sums[id(n)])
    # an article's single paragraph, or a part of it, never stands for the whole
    top = best
    while (above := parent.get(id(top))) is not None:
        top = above
        if top.name in WHOLE:
            best = top
    threshold, node, path = density[id(best)], best, {id(best)}
    while (node := parent.get(id(node))) is not None:
        path.add(id(node))
        if node.name != "html":
            threshold = min(threshold, density[id(node)])
    dense = {id(n) for n in nodes if n.chars and max(density[id(n)], sums[id(n)]) >= threshold}
    parts: list[str] = []
    for part in article_parts(root, best, path, dense):
        stack: list[Node | str] = [part]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif not node.dropped and not (node is not part and node.name not in INLINE and 2 * node.link_chars > node.chars and density[id(node)] < threshold):
                block = node.name not in INLINE
                stack += [" "] * block + node.children[::-1] + [" "] * block
    return " ".join("".join(parts).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with html replaced by ``text``, the main text, '' where there is none. All other columns are kept."""

    def extract(column: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(page.as_py()) for page in column], pa.string())]

    found = computed(packed(pages, "html"), {"found": "string"}, lambda: extract, most=256)
    return found.select(*others_of(pages, "text", text="html"), F.col("found").alias("text"))
