"""Extract the main text of web pages using composite text density.

Prose has many characters per tag and little link text. The element whose children have the highest
density sum is the content root, and the minimum density on its path to the body is the threshold
for other elements (Sun, Song and Liao, "DOM based content extraction via text density", 2011).
Notices and comments can be as dense as prose, so elements whose markup identifies them as
boilerplate (`is_furniture`) are counted as links.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame

from harvane.llm.corpus import encode_utf8
from harvane.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_CHILD_TAGS,
    PARAGRAPH_TAGS,
    Node,
    parse_html,
)
from harvane.llm.tasks import apply_row_udf
from harvane.operators.keyed import with_column_no_pushdown

BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Keywords in a class or id attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner promo sponsor sponsored"
    " breadcrumb breadcrumbs menu nav navbar navigation pager pagination topbar"
    " aside sidebar recommended related share sharing social"
    " comment comments replies reply"
    " consent cookie cookies gdpr modal newsletter notice popup signup subscribe"
    " copyright footer masthead".split()
)

# Modifier classes such as `has-sidebar` or `tag-social` do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Landmark levels, from the weakest to the strongest signal of main content.
_ARTICLE, _TITLE, _MAIN = 1, 2, 3

# Density sum multiplier for subtrees that contain a landmark or are inside an `<article>`.
_LANDMARK_BONUS = 3


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main content of each row's `html`, excluding boilerplate.

    Character references are decoded, and whitespace or a line break within a block is collapsed to
    one space. Blocks are joined in document order, separated by a blank line; two consecutive line
    breaks also end a block. Null HTML or a page without main content yields an empty string. Pages
    are parsed in full regardless of size, nesting depth or malformed markup. Rows are processed
    independently, with no shuffle.
    """
    text = apply_row_udf(
        lambda html: extract_main_text(html.decode(errors="replace")),
        "STRING",
        encode_utf8("html"),
    )
    return with_column_no_pushdown(pages, "text", text)


def extract_main_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    nodes_by_block = groupby(
        _ContentExtractor(parse_html(html.removeprefix("\ufeff"))).article(),
        lambda node: node.block,
    )
    blocks = (
        " ".join("".join(node.text for node in block).split())
        for _, block in nodes_by_block
    )
    return "\n\n".join(filter(None, blocks))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
):
    """Compute characters per tag, penalised for links.

    `page_link_ratio` is the fraction of the whole page's text that is link text.
    """
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    links = max(links, 1)
    log_base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / links, log_base)


class _SubtreeStats:
    """Text and tag statistics for a subtree, excluding its boilerplate."""

    chars = link_chars = tags = links = paragraphs = landmark = 0
    density = density_sum = 0.0
    is_furniture = in_link = in_code = False
    article: Node | None = None


class _ContentExtractor:
    def __init__(self, nodes: list[Node]):
        self._nodes, self._body = nodes, nodes[0]
        self._of = {node: _SubtreeStats() for node in nodes}
        self._mark_furniture()
        self._count()
        self._add_up_densities()

    def article(self) -> Iterator[Node]:
        """Yield the text nodes of the main content in document order."""
        stats, content_root = self._of, self._core()
        if stats[content_root].chars == stats[content_root].link_chars:
            return
        threshold, ancestor = stats[content_root].density, content_root
        while ancestor := ancestor.parent:
            threshold = min(threshold, stats[ancestor].density)

        siblings = (
            content_root.parent.children
            if content_root.parent and not stats[content_root].article
            else [content_root]
        )
        stack = [
            node
            for node in reversed(siblings)
            if self._continues(node, content_root, threshold)
        ]
        while stack:
            node = stack.pop()
            node_stats = stats[node]
            is_menu = (
                node.tag in BLOCK_TAGS
                and node.tag not in LIST_CHILD_TAGS
                and node_stats.links >= (3 if node.tag in PARAGRAPH_TAGS else 2)
                and 3 * node_stats.link_chars > 2 * node_stats.chars
                and node_stats.density < threshold
            )
            if not node_stats.is_furniture and not is_menu:
                stack += reversed(node.children)
                if node.text:
                    yield node

    def _mark_furniture(self) -> None:
        stats = self._of
        non_link_chars = dict.fromkeys(self._nodes, 0)
        for node in self._nodes[1:]:
            node_stats = stats[node]
            parent_stats = stats[node.parent]
            node_stats.in_link = parent_stats.in_link or (
                node.tag == "a" and "href" in node.attributes
            )
            node_stats.in_code = parent_stats.in_code or node.tag in ("pre", "code")
            node_stats.article = node if node.tag == "article" else parent_stats.article
            if node.tag == "main" or node.attributes.get("role") == "main":
                node_stats.landmark = _MAIN
            elif node.tag == "h1":
                node_stats.landmark = _MAIN if node_stats.article else _TITLE
            elif node.tag == "article":
                node_stats.landmark = _ARTICLE
        for node in reversed(self._nodes[1:]):
            non_link_chars[node.parent] += non_link_chars[node] + (
                0 if stats[node].in_link else len(node.text)
            )
        max_landmark = self._strongest_landmarks()

        for node in self._nodes[1:]:
            # A form, or an element with a class like `sidebar-layout`, may wrap the article itself.
            wraps_article = max_landmark[node] == _MAIN or (
                0 < max_landmark[node] == max_landmark[self._body]
                and 2 * non_link_chars[node] > non_link_chars[self._body]
            )
            stats[node].is_furniture = stats[node.parent].is_furniture or (
                bool(node.tag)
                and _has_boilerplate_markup(node, stats[node], wraps_article)
            )

    def _strongest_landmarks(self) -> dict[Node, int]:
        max_landmark = {
            node: node_stats.landmark for node, node_stats in self._of.items()
        }
        for node in reversed(self._nodes[1:]):
            if max_landmark[node] > max_landmark[node.parent]:
                max_landmark[node.parent] = max_landmark[node]
        return max_landmark

    def _count(self) -> None:
        """Aggregate counts bottom-up. Boilerplate counts only towards the body, as links."""
        for node in reversed(self._nodes[1:]):
            node_stats = self._of[node]
            chars = len(node.text.strip())
            is_noise = node_stats.in_link or node_stats.is_furniture
            if not node_stats.is_furniture:
                node_stats.chars += chars
                node_stats.link_chars += chars * is_noise
                chars = 0
            ancestor_stats = self._of[
                self._body if node_stats.is_furniture else node.parent
            ]
            ancestor_stats.chars += node_stats.chars + chars
            ancestor_stats.link_chars += node_stats.link_chars + chars
            if node.tag:
                ancestor_stats.tags += node_stats.tags + 1
                ancestor_stats.links += node_stats.links + (
                    is_noise and (node_stats.is_furniture or node.tag == "a")
                )
                if not node_stats.is_furniture:
                    ancestor_stats.paragraphs += (
                        node.tag in PARAGRAPH_TAGS and node.tag not in HEADING_TAGS
                    )
                    ancestor_stats.landmark = max(
                        ancestor_stats.landmark, node_stats.landmark
                    )

    def _add_up_densities(self) -> None:
        page_stats = self._of[self._body]
        page_link_ratio = page_stats.link_chars / max(page_stats.chars, 1)
        for node in reversed(self._nodes):
            node_stats = self._of[node]
            node_stats.density = composite_density(
                node_stats.chars,
                node_stats.tags,
                node_stats.link_chars,
                node_stats.links,
                page_link_ratio,
            )
            if node.parent:
                # Use a paragraph's density sum if higher, so emphasis and links do not dilute it.
                is_prose = node.tag in PARAGRAPH_TAGS or node.tag not in BLOCK_TAGS
                self._of[node.parent].density_sum += max(
                    node_stats.density, is_prose * node_stats.density_sum
                )

    def _core(self) -> Node:
        """Return the top-scoring container, or the article that encloses it or is nested in it."""
        stats = self._of

        def score_node(node: Node) -> float:
            node_stats = stats[node]
            return node_stats.density_sum * (
                _LANDMARK_BONUS if node_stats.landmark or node_stats.article else 1
            )

        def contains_article(node: Node) -> bool:
            node_stats = stats[node]
            parent_stats = stats[node.parent]
            has_most_text = (
                2 * (node_stats.chars - node_stats.link_chars)
                > parent_stats.chars - parent_stats.link_chars
            )
            is_dominant_child = (
                node_stats.landmark and has_most_text and not parent_stats.paragraphs
            )
            return (
                node.tag in CONTAINER_TAGS
                and node_stats.chars
                and (node_stats.landmark == _MAIN or is_dominant_child)
            )

        content_root = max(self._nodes, key=score_node)
        while content_root.tag not in CONTAINER_TAGS:
            content_root = content_root.parent
        while (
            not stats[content_root].article
            and len(candidates := [*filter(contains_article, content_root.children)])
            == 1
        ):
            content_root = candidates[0]
        return stats[content_root].article or content_root

    def _continues(self, node: Node, content_root: Node, threshold: float) -> bool:
        """Return whether a sibling of the content root is the article's title or a continuation."""
        node_stats = self._of[node]
        css_class = node.attributes.get("class")
        if node is content_root or content_root.tag == "main":
            return node is content_root
        if node.tag == content_root.tag and css_class == content_root.attributes.get(
            "class"
        ):
            if css_class or node.tag == "section":
                return True
        if node_stats.landmark == _TITLE and not self._of[content_root].landmark:
            return 2 * node_stats.link_chars < node_stats.chars
        if node.tag in PARAGRAPH_TAGS:
            return (
                content_root.parent is not self._body
                and node_stats.density >= threshold
            )
        is_substantial = (
            node_stats.paragraphs > 1
            and 4 * node_stats.density_sum >= self._of[content_root].density_sum
        )
        return is_substantial and node_stats.density >= threshold


def _has_boilerplate_markup(
    node: Node, node_stats: _SubtreeStats, wraps_article: bool
) -> bool:
    if node.tag in BOILERPLATE_TAGS or node.attributes.get("role") in BOILERPLATE_ROLES:
        return True
    words = set()
    if node.attributes and not node_stats.in_code:
        # Ignore heading ids, since they are generated from the heading text.
        attr_values = [
            node.attributes.get("class"),
            node.tag not in HEADING_TAGS and node.attributes.get("id"),
        ]
        identifiers = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(filter(None, attr_values))
        )
        words = {word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(identifiers)}
    is_header = (
        node.tag == "header" or "header" in words
    ) and node.tag in CONTAINER_TAGS
    is_page_header = is_header and not (
        node_stats.article
        or node.parent.tag == "main"
        or words & {"article", "entry", "post"}
    )
    return not wraps_article and (
        is_page_header or node.tag == "form" or bool(words & BOILERPLATE_KEYWORDS)
    )
