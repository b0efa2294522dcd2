"""Extraction of hot-list entries and posts from stored HTML pages.

Pages are read as forgiving HTML with the standard library's ``html.parser``: an element left
open ends with its parent, void elements (``br``, ``img``...) never hold children, character
references are decoded and an element's text joins all its descendant text. Classes match by
white-space-separated token. A page that cannot be read yields nothing instead of failing.

The functions here run on executors inside ``mapInArrow``; the module imports only the
standard library and pyarrow so that it travels to the executors with the functions.
"""

from __future__ import annotations

import re
import weakref
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
_INT = re.compile(r"[+-]?[0-9]+")
BLOCK = 200  # pages whose rows are held at a time


class Node:
    """An element. It refers to its parent weakly, so that a page's tree is freed as soon as it is read."""

    __slots__ = ("tag", "attrs", "children", "_parent", "__weakref__")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self._parent = None if parent is None else weakref.ref(parent)

    @property
    def parent(self) -> "Node | None":
        return None if self._parent is None else self._parent()

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def elements(self) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node)]

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def descendants(self) -> Iterator["Node"]:
        """Descendant elements in document order."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def find(self, tag: str, cls: str | None = None, **attrs: str) -> "Node | None":
        for node in self.descendants():
            if matches(node, tag, cls, attrs):
                return node
        return None

    def find_all(self, tag: str, cls: str | None = None, **attrs: str) -> list["Node"]:
        return [n for n in self.descendants() if matches(n, tag, cls, attrs)]

    def child(self, tag: str, nth: int = 1) -> "Node | None":
        seen = 0
        for node in self.elements():
            if node.tag == tag:
                seen += 1
                if seen == nth:
                    return node
        return None


def matches(node: Node, tag: str, cls: str | None, attrs: dict) -> bool:
    if node.tag != tag:
        return False
    if cls is not None and not node.has_class(cls):
        return False
    for k, v in attrs.items():
        if node.attrs.get(k.replace("_", "-")) != v:
            return False
    return True


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node | None:
    """Build a tree from an HTML string; None when the page cannot be read."""
    if html is None:
        return None
    try:
        builder = _TreeBuilder()
        builder.feed(html)
        builder.close()
        return builder.root
    except Exception:
        return None


def _int_text(text: str) -> int | None:
    t = text.strip()
    if _INT.fullmatch(t):
        v = int(t)
        if -(2 ** 31) <= v < 2 ** 31:
            return v
    return None


def _first_in_class(row: Node, cls: str, tag: str) -> Node | None:
    """First ``tag`` element (document order) that sits inside an element of class ``cls``
    within ``row``."""
    for node in row.descendants():
        if node.tag == tag and _inside_class(node, cls, row):
            return node
    return None


def _inside_class(node: Node, cls: str, stop: Node) -> bool:
    p = node.parent
    while p is not None and p is not stop:
        if p.has_class(cls):
            return True
        p = p.parent
    return False


# ---- extractors: one page in, rows out ------------------------------------------------------

def hot_rows(html: str | None) -> list[tuple]:
    """Ranked entries of a hot-list page: ``row_pos, rank, title, heat_text, href``.

    Candidates are the ``tr`` elements inside a ``tbody``, numbered in document order. A row is
    kept when a ``ranktop`` element holds an integer, the first of which is its rank, and a ``td-02``
    element holds a link.
    """
    root = parse(html)
    if root is None:
        return []
    out = []
    pos = 0
    for tr in root.descendants():
        if tr.tag != "tr" or not _has_ancestor(tr, "tbody"):
            continue
        pos += 1
        ranks = (_int_text(n.text()) for n in tr.descendants() if n.has_class("ranktop"))
        rank = next((rank for rank in ranks if rank is not None), None)
        if rank is None:
            continue
        link = _first_in_class(tr, "td-02", "a")
        if link is None:
            continue
        span = _first_in_class(tr, "td-02", "span")
        heat_text = span.text().split(" ")[-1] if span is not None else None
        out.append((pos, rank, link.text(), heat_text, link.attrs.get("href")))
    return out


def _has_ancestor(node: Node, tag: str) -> bool:
    p = node.parent
    while p is not None:
        if p.tag == tag:
            return True
        p = p.parent
    return False


def _list_element(root: Node) -> Node | None:
    return next((n for n in root.descendants() if n.attrs.get("id") == "pl_top_realtimehot"), None)


def lead_row(html: str | None) -> list[tuple]:
    """The first row's second cell under ``#pl_top_realtimehot > table > tbody``:
    ``title, heat_text, href``, or nothing when the path is missing."""
    root = parse(html)
    if root is None:
        return []
    node = _list_element(root)
    for tag, nth in (("table", 1), ("tbody", 1), ("tr", 1), ("td", 2)):
        node = node.child(tag, nth) if node is not None else None
    if node is None:
        return []
    link = node.child("a")
    span = node.child("span")
    return [(
        link.text() if link is not None else None,
        span.text() if span is not None else None,
        link.attrs.get("href") if link is not None else None,
    )]


def numbered_rows(html: str | None) -> list[tuple]:
    """Rows of the hot list that show a heat figure and a link, numbered from 1:
    ``number, title, heat_text``."""
    root = parse(html)
    if root is None:
        return []
    holder = _list_element(root)
    tbody = holder.find("tbody") if holder is not None else None
    if tbody is None:
        return []
    out = []
    for tr in tbody.elements():
        if tr.tag != "tr":
            continue
        span = _first_in_class(tr, "td-02", "span")
        link = _first_in_class(tr, "td-02", "a")
        if span is None or link is None:
            continue
        out.append((len(out) + 1, link.text(), span.text()))
    return out


LAYOUTS = (
    ("A", (("body", None, {}), ("div", "m-main", {}), ("div", "woo-box-flex", {}),
           ("div", "woo-box-flex", {"id": "pl_feed_main"}), ("div", "main-full", {}))),
    ("B", (("body", None, {}), ("div", "m-main", {}), ("div", "m-wrap", {}), ("div", "m-con-l", {}))),
)


def _container(root: Node) -> tuple[str, Node | None]:
    for name, path in LAYOUTS:
        node = root
        for tag, cls, attrs in path:
            node = node.find(tag, cls, **attrs) if node is not None else None
        if node is not None:
            return name, node
    return "none", None


def _card_text(card: Node) -> tuple[str, bool] | None:
    node = card
    for tag, cls in (("div", "card"), ("div", "card-feed"), ("div", "content")):
        node = node.find(tag, cls) if node is not None else None
    if node is None:
        return None
    short = node.find("p", "txt", node_type="feed_list_content")
    if short is None:
        return None
    full = node.find("p", "txt", node_type="feed_list_content_full")
    chosen = full if full is not None else short
    return chosen.text().strip(), full is not None


def page_layout(html: str | None) -> tuple[str, list[tuple[int, str, bool]], int]:
    """Layout name, posts ``(post_pos, text, from_full)`` and the number of cards of a page."""
    root = parse(html)
    if root is None:
        return "none", [], 0
    layout, container = _container(root)
    if container is None:
        return layout, [], 0
    cards = container.find_all("div", "card-wrap", action_type="feed_list_item")
    posts = []
    for pos, card in enumerate(cards, 1):
        got = _card_text(card)
        if got is not None:
            posts.append((pos, got[0], got[1]))
    return layout, posts, len(cards)


# ---- mapInArrow adapters ---------------------------------------------------------------------

def _mapper(extract, keys: tuple[str, ...], fields_schema: str):
    """A ``mapInArrow`` function: pages ``(*keys, html)`` in, ``(*keys, *fields)`` rows out."""
    arrow = {"int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [(name, arrow[kind]) for name, kind in (field.split() for field in fields_schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BLOCK):
                batch = whole.slice(at, BLOCK)
                pages, rows = [], []
                for page, html in enumerate(batch.column("html")):
                    found = extract(html.as_py())
                    pages += [page] * len(found)
                    rows += found
                of_page = pa.array(pages, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(key).take(of_page) for key in keys),
                     *(pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(fields))],
                    names=[*keys, *(name for name, _ in fields)])

    return run


def _audit(html: str | None) -> list[tuple]:
    layout, posts, n_cards = page_layout(html)
    return [(layout, n_cards, len(posts), sum(1 for p in posts if p[2]))]


def _posts(html: str | None) -> list[tuple]:
    return page_layout(html)[1]


EXTRACTORS = {
    "hot": (hot_rows, "row_pos int, rank int, title string, heat_text string, href string"),
    "lead": (lead_row, "title string, heat_text string, href string"),
    "numbered": (numbered_rows, "number int, title string, heat_text string"),
    "posts": (_posts, "post_pos int, text string, from_full boolean"),
    "audit": (_audit, "layout string, n_cards int, n_posts int, n_full int"),
}


def mapper(kind: str, keys: tuple[str, ...]):
    return _mapper(EXTRACTORS[kind][0], keys, EXTRACTORS[kind][1])
