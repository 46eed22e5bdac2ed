"""A small HTML reader: block elements as a tree, with runs of text as leaves."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins
kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var
wbr""".split())
VOID = frozenset("""area base br col embed hr img input link meta param source track
wbr""".split())
#: Elements that an opening tag ends when they are still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
        "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "body": {"head"}}
#: Where the search for an element to end stops.
BOUNDS = frozenset("table ul ol dl select div section article aside main".split())

TAG = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <svg\b(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>
  | <(?P<raw>script|style|noscript|template|title|textarea|svg|iframe)\b[^>]*>
        .*?(?:</(?P=raw)\s*>|\Z)
  | <[!?][^>]*>
  | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*+)>
""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""\b(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""",
                       re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


#: Elements that come in rows of the same kind.
ITEMS = frozenset("li tr dt dd".split())


@dataclass
class Node:
    parent: int
    tag: str
    words: set[str] = field(default_factory=set)
    main: str | None = None
    parts: list[str] | None = None
    linked: int = 0
    items: int = 0
    #: Whether it lies in an item that follows another one of the same list.
    later_item: bool = False

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts or ()).split())


def read_blocks(page: str) -> list[Node]:
    """Nodes in page order, parents first; those with ``parts`` hold text.

    A text leaf is what stands between two borders of blocks, with inline
    elements dissolved and character references decoded.
    """
    nodes, stack, leaf, in_link, at = [Node(-1, "page")], [0], None, False, 0

    def add_text(text: str) -> None:
        nonlocal leaf
        text = html.unescape(text)
        if leaf is None:
            if not text.strip():
                return
            leaf = Node(stack[-1], "text", parts=[],
                        later_item=nodes[stack[-1]].later_item)
            nodes.append(leaf)
        leaf.parts.append(text)
        if in_link:
            leaf.linked += len(text.strip())

    def close(names: set[str] | frozenset[str], bounds: frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[depth]].tag
            if tag in names:
                del stack[depth:]
                return
            if tag in bounds:
                return

    for m in TAG.finditer(page):
        if m.start() > at:
            add_text(page[at:m.start()])
        at = m.end()
        if not m["name"]:
            continue
        name = m["name"].lower()
        if name == "a":
            in_link = not m["end"]
        if name == "br":
            add_text(" ")
        if name in INLINE or name == "br":
            continue
        leaf = None
        if m["end"]:
            close({name}, frozenset())
            continue
        close({"p"}, BOUNDS)
        if name in ENDS:
            close(ENDS[name], BOUNDS)
        if name in VOID:
            continue
        above = nodes[stack[-1]]
        node = Node(stack[-1], name, later_item=above.later_item)
        if name in ITEMS:
            node.later_item |= above.items > 0
            above.items += 1
        for key, value in ATTRIBUTE.findall(m["attrs"]):
            value = value.strip("\"'")
            if key.lower() == "data-main":
                node.main = value
            else:
                node.words.update(w.lower() for w in WORD.findall(value))
        stack.append(len(nodes))
        nodes.append(node)
    add_text(page[at:])
    return nodes
