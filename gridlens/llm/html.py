"""Main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridlens.llm.text import small_batches, utf8
from gridlens.session import ship_package

# Elements that close themselves, that hold no text for readers, that start a
# block of their own, and that frame a page around its article.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style noscript template svg math iframe object canvas audio video title select textarea".split())
RAW = set("script style textarea title noscript iframe".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
FRAME = set("nav footer aside form menu dialog".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
# Parts of a text, whatever their names, when they stand in an article.
PASSAGES = set("section p li dt dd blockquote pre figure figcaption tr td th".split())
# Words in a class, id or role that hint at menus, notices, adverts and comments.
FRAME_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promoted banner menu nav navbar
navigation breadcrumb breadcrumbs sidebar aside footer header masthead cookie cookies consent notice popup modal newsletter
subscribe subscription signup login share sharing social related recommended comment comments discussion disqus replies
pagination pager toolbar widget copyright complementary contentinfo dialog search""".split())
# The words that also tell a comment or advert marked up as an article from the page's own.
ASIDE_WORDS = set("ad advert advertisement comment comments promo related reply sponsored teaser".split())
# Whole names that blocks of reader comments and of notices about cookies go by, whatever their size and place.
_OUTSIDE = re.compile(r"(?:(?:reader|user|post|article)[-_]?)?comments?(?:[-_]?(?:list|area|section|thread|wrapper|container|box|form))?"
                      r"|disqus(?:[-_]?thread)?|(?:cookies?|gdpr|consent)(?:[-_]?(?:notice|banner|bar|popup|message|consent|overlay))?",
                      re.I)
# Headings of link lists that lead away from the article instead of naming its sources.
ELSEWHERE_WORDS = set("""also comments follow latest more most newest newsletter next popular previous read recommended related share
sponsored subscribe tags topics trending""".split())
# An open element of the set is closed by a start tag of the key.
_CLOSES = {"body": {"head"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_HOLDS = set("ul ol dl table td th div section article body main aside nav header footer form blockquote".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z][^>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


class Node:
    """A block element: its parts are texts and further blocks, in page order."""

    __slots__ = ("tag", "parent", "parts", "hint", "in_article", "articles", "plain", "chars", "tags", "link_chars", "link_tags",
                 "heads", "titles", "density", "total", "dense")

    def __init__(self, tag: str, parent: Node | None, hint: int = 0):
        self.tag, self.parent, self.parts, self.hint = tag, parent, [], hint
        self.in_article = tag == "article" or parent is not None and parent.in_article
        self.articles = int(tag == "article" and not hint)
        self.plain = self.heads = self.dense = 0
        self.titles = int(tag == "h1")
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _hint(tag: str, attrs: str, inside_article: bool) -> int:
    """What hints that a block frames the page: 4 if it is named as comments or a notice, 3 if it is hidden,
    2 its tag, 1 its names, 0 nothing."""
    if tag in HEADINGS or tag in ("html", "head", "body"):
        return 0
    if attrs and _HIDDEN.search(attrs):
        return 3
    names = ["".join(m) for m in _NAMES.findall(attrs)] if attrs else []
    if any(_OUTSIDE.fullmatch(name) for m in names for name in m.split()):
        return 4
    if tag in FRAME or tag == "header" and not inside_article:
        return 2
    if not names or inside_article and tag in PASSAGES:
        return 0
    named = re.split(r"[^a-z]+", " ".join(names).lower())
    return int(not (ASIDE_WORDS if tag in ("article", "main") else FRAME_WORDS).isdisjoint(named))


def parse(page: str) -> Node:
    """Tree of the blocks of a page, without scripts, styles and form controls.

    Inline elements join the text of their block. Blocks that may frame the page
    are kept with a hint, for ``content`` to weigh. End tags that are missing are
    implied by what follows.
    """
    root = node = Node("html", None)
    open_: list[tuple[str, Node]] = []  # every open element and the block that held it
    skip = link = 0  # how many open elements are left out, or are links
    kinds: list[str] = []  # "skip", "link" or "" for each open element
    at, length = 0, len(page)

    def text(part: str) -> None:
        if skip or not part:
            return
        part = html.unescape(part) if "&" in part else part
        node.parts.append(part)
        n = len("".join(part.split()))
        node.chars += n
        if link:
            node.link_chars += n
        else:
            node.plain += n

    def close(count: int) -> None:
        nonlocal node, skip, link
        for _ in range(count):
            node = open_.pop()[1]
            kind = kinds.pop()
            skip, link = skip - (kind == "skip"), link - (kind == "link")

    while m := _MARKUP.search(page, at):
        text(page[at:m.start()])
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if m["end"]:
            depth = next((i for i, (t, _) in enumerate(reversed(open_)) if t == tag), None)
            if depth is not None and (tag in BLOCKS or all(t not in BLOCKS for t, _ in open_[len(open_) - depth:])):
                close(depth + 1)
            continue
        if tag in BLOCKS:
            for i in range(len(open_) - 1, -1, -1):
                t = open_[i][0]
                if t == "p" or t in _CLOSES.get(tag, ()):
                    close(len(open_) - i)
                    break
                if t in _HOLDS:
                    break
        if tag in VOID:
            if not skip:
                node.parts.append(" ")
                if tag == "hr":
                    node.parts.append(Node("hr", node))
            continue
        left_out = (tag in SILENT or tag == "button" and node.tag not in HEADINGS
                    or tag not in BLOCKS and bool(_HIDDEN.search(m["attrs"])))
        open_.append((tag, node))
        kinds.append("skip" if left_out else "link" if tag == "a" else "")
        skip, link = skip + left_out, link + (kinds[-1] == "link")
        if kinds[-1] == "link" and not skip:
            node.link_tags += 1
        if tag in BLOCKS and not skip:
            child = Node(tag, node, _hint(tag, m["attrs"], any(t in ("article", "main") for t, _ in open_[:-1])))
            node.parts.append(child)
            node = child
        if tag in RAW:
            end = re.compile(rf"</{tag}", re.I).search(page, at)
            at = end.start() if end else length
    text(page[at:])
    return root


def _walk(root: Node) -> list[Node]:
    """All blocks, each before those inside it; no recursion, so any depth is fine."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        out.append(node)
        todo.extend(p for p in reversed(node.parts) if isinstance(p, Node))
    return out


def measure(root: Node) -> list[Node]:
    """Fill in the link-adjusted density of every block and the sum of its children's.

    A hint is dropped from a block that holds most of the page's unlinked text,
    unless the page marks up an article elsewhere. Blocks named as comments or
    notices keep theirs however long they are, unless they hold a page title.
    Blocks that keep theirs do not count in the blocks around them.
    """
    nodes = _walk(root)
    for n in reversed(nodes):
        if n.parent:
            n.parent.plain += n.plain
            n.parent.articles += n.articles
            n.parent.titles += n.titles
    for n in reversed(nodes):
        if (n.hint < 4 or n.titles) and 2 * n.plain > root.plain and (n.in_article or n.articles or not root.articles):
            n.hint = 0
        if n.tag in HEADINGS:
            n.heads = n.chars
        if n.parent and not n.hint:
            for field in ("chars", "link_chars", "link_tags", "heads"):
                setattr(n.parent, field, getattr(n.parent, field) + getattr(n, field))
            n.parent.tags += n.tags + 1
    body = max(root.chars, 1)
    for n in nodes:
        tags, links = max(n.tags + n.link_tags, 1), max(n.link_tags, 1)
        if not n.chars:
            continue
        plain = max(n.chars - n.link_chars, 1)
        base = math.log(n.chars / plain * n.link_chars + root.link_chars / body * n.chars + math.e)
        odds = n.chars / max(n.link_chars, 1) * tags / links
        n.density = n.chars / tags * (math.log(max(odds, 1.0)) / base if n.link_chars else 1.0)
    for n in nodes:
        inner = [p for p in n.parts if isinstance(p, Node) and not p.hint]
        own = n.chars - sum(p.chars for p in inner)
        n.total = sum(p.density for p in inner) + max(own, 0)
    return nodes


def _heading_before(n: Node) -> Node | None:
    """The heading that stands right before a block."""
    blocks = [p for p in n.parent.parts if isinstance(p, Node) or p.strip()]
    at = next(i for i, p in enumerate(blocks) if p is n)
    last = blocks[at - 1] if at else None
    return last if isinstance(last, Node) and last.tag in HEADINGS else None


def content(root: Node) -> Node:
    """The tree cut down to the blocks that make up the article.

    The block with the largest sum leads, and the least density on its path up to
    the body is the threshold. Blocks beside that path join if most of their text
    lies in blocks that reach the threshold; passages of the same article always
    do, and headings go with the text after them. Inside, only menus of links and
    blocks with a hint are left out, and these only below the threshold. A list of
    links under a heading of its own is no menu, unless that heading leads elsewhere.
    """
    nodes = measure(root)
    framed: set[Node] = set()
    for n in nodes:
        if n.hint or n.parent in framed:
            framed.add(n)
    best = max((n for n in nodes if n not in framed), key=lambda n: n.total, default=root)
    path, n = [], best
    while n:
        path.append(n)
        n = n.parent
    threshold = min(n.density for n in path)
    for n in reversed(nodes):
        if n.density >= threshold:
            n.dense = n.chars
        if n.parent and not n.hint:
            n.parent.dense += n.dense

    def outweighed(n: Node) -> bool:
        """Whether a block is as dense as the article and too large for its names to tell against it."""
        return n.hint == 1 and n.tags > 0 and n.density >= best.density and 4 * n.plain >= best.plain

    for below, up in zip(path, path[1:]):
        kept, leads = [], False  # from the end; whether a heading here would lead to text that is kept
        for loose, run in groupby(reversed(up.parts), lambda p: isinstance(p, str)):
            if loose:
                texts = list(run)
                if up.in_article or sum(len("".join(t.split())) for t in texts) >= threshold:
                    kept += texts
                continue
            for p in run:
                if p is below or outweighed(p):
                    fits = True
                elif p.hint < 2 and 2 * p.heads > p.chars:
                    fits = leads
                else:
                    fits = not p.hint and (2 * p.dense >= p.chars or up.in_article and p.tag in PASSAGES)
                if fits:
                    kept.append(p)
                leads = fits or leads and not p.hint and 2 * p.link_chars <= p.chars
        up.parts = kept[::-1]
    for n in _walk(best)[1:]:
        menu = n.link_tags > 2 and n.link_chars == n.chars and n.tag not in HEADINGS
        if n.hint >= 3 or (n.hint or menu) and n.density < threshold and not outweighed(n):
            before = _heading_before(n) if menu and not n.hint else None
            if before and ELSEWHERE_WORDS.isdisjoint(re.findall(r"\w+", " ".join(_lines(before)).lower())):
                continue
            n.parts = []
            if before:
                before.parts = []
    return root


def _lines(node: Node) -> Iterator[str]:
    """One line per block of text, white space made single."""
    todo: list = [node]
    line: list[str] = []
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        if clean := " ".join("".join(line).split()):
            yield clean
        line = []
        if isinstance(part, Node):
            todo.append(None)
            todo.extend(reversed(part.parts))
    if clean := " ".join("".join(line).split()):
        yield clean


def main_text(page: str) -> str:
    """The article of a page: its blocks in order, one per line; empty if there is none."""
    return "\n".join(_lines(content(parse(page))))


def extract(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """All columns of ``pages`` and ``out_col``, the main text of the whole page.

    Null, empty and textless pages give an empty text. A column of the same name
    is replaced. Pages of any length and depth are read whole.
    """
    ship_package(pages.sparkSession)
    pages = pages.drop(out_col)
    at = pages.columns.index(html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(p.decode("utf-8", "replace")) for p in utf8(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, out_col])

    return pages.mapInArrow(run, T.StructType([*pages.schema.fields, T.StructField(out_col, T.StringType())]))
