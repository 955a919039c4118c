"""Parse HTML into a flat list of visible elements and text nodes, in document order."""

import re
from collections import defaultdict
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address caption figcaption summary".split()
)
LIST_TAGS = frozenset("ul ol dl menu table figure details".split())
LIST_CHILD_TAGS = frozenset("li dt dd thead tbody tfoot tr th".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header hgroup main nav section td".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | LIST_TAGS | LIST_CHILD_TAGS | CONTAINER_TAGS | {"hr"}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg"
    " template textarea title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Maps a start tag to (tags it implicitly closes, scope tags). An open element is not closed if
# one of the scope tags was opened after it.
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}


class Node:
    """A DOM element or text node (empty tag). Text nodes in one block share a `block` index."""

    def __init__(
        self, parent: "Node | None", tag: str, attributes: dict, text="", block=0
    ):
        self.parent = parent
        self.tag = tag
        self.attributes = attributes
        self.text = text
        self.block = block
        self.children = []


def parse_html(html: str) -> list[Node]:
    """Return the body and its visible descendants. Tolerates malformed or deeply nested HTML."""
    builder = _DomBuilder()
    builder.feed(html)
    # Flush the remaining buffer only if it is text, rather than a truncated tag or comment.
    if not re.match(r"<[a-zA-Z/!?]|<\Z", builder.rawdata):
        builder.close()
    return builder.nodes


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(None, "body", {})]
        # Stack of open elements (node is None if hidden), and the stack depths of each open tag.
        self._open: list[tuple[str, Node | None]] = [("body", self.nodes[0])]
        self._depths = defaultdict(list)
        self._block, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._open[-1][1]:
            self._imply(tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        node = None if is_hidden else self._add(tag, attributes)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        self._close(self._innermost([tag]))
        if tag in BLOCK_TAGS and self._open[-1][1]:
            self._block += 1

    def handle_data(self, data: str) -> None:
        if self._add("", {}, data) and not data.isspace():
            self._after_break = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises on most of these."""
        return self.parse_bogus_comment(i, report)

    def _imply(self, tag: str) -> None:
        """Close any elements and text block that this start tag implicitly ends."""
        if tag == "br":
            self._block += self._after_break
            self._after_break = True
            self._add("", {}, " ")
        if tag in BLOCK_TAGS:
            self._block += 1
            self._close(self._innermost(["p"]))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close(close_depth)

    def _add(self, tag: str, attributes: dict, text: str = "") -> Node | None:
        if not (parent := self._open[-1][1]):
            return None
        node = Node(parent, tag, attributes, text, self._block)
        parent.children.append(node)
        self.nodes.append(node)
        return node

    def _innermost(self, tags: list[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop()[0]].pop()
