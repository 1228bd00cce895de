"""Extract the main text of web pages using composite text density.

Articles have many characters per tag and few links; menus and teasers are the opposite. Every node gets
a link-adjusted density, and the node with the highest sum of child densities contains the main content.
The minimum density on its path from the body is the threshold for additional content sections (Sun, Song
and Liao, "DOM based content extraction via text density", SIGIR 2011).

Density cannot distinguish an article from a long notice or comment, so elements marked up as boilerplate
are removed first. All remaining nodes are candidates, and a best node inside an ``<article>`` is expanded
to that element.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from stayweave.llm.batches import apply_text_udf
from stayweave.llm.page_tree import Node, parse_page

# Tags, and tokens in ids, classes and roles, that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAME_PATTERN = re.compile(
    "ads?|ad(box|slot|unit)|alert|complementary|consent|contentinfo|copyright|dialog|disqus|foot|modal|"
    ".*nav|nav(bar|igation)|notice|pagination|popup|promo|related|replies|reply|share|side|social|"
    "subscribe|widget|.*(advert|breadcrumb|comment(?!ary)|cookie|footer|menu|newsletter|sidebar|sponsor).*"
)
# These identify the site header, unless the element is the article's own header.
_HEADER_NAMES = frozenset("banner header masthead topbar".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain only a fragment of an article, never all of it.
_FRAGMENT_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dl dt figure li ol p pre ul".split()
)

# An additional content section must reach this fraction of the highest density sum.
_MIN_PART_RATIO = 0.25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each row's ``html`` with its main ``text``. The HTML is parsed without truncation.

    Blocks are in document order, separated by a blank line. Null, empty and contentless pages yield an
    empty string, and malformed markup is parsed on a best-effort basis. Ties in density sum go to the
    earlier node. An existing ``text`` column is overwritten, other columns and duplicate rows are
    preserved, and empty input yields empty output.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page or "") for page in html.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", apply_text_udf(extract_batch, "string", "html")
    ).drop("html")


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    nodes = _remove_comment_lists(_remove_boilerplate(parse_page(html)))
    body = nodes[0]
    for node in reversed(nodes[1:]):
        node.parent.n_chars += node.n_chars
        node.parent.n_link_chars += node.n_link_chars
        node.parent.n_links += node.n_links
        node.parent.n_tags += node.n_tags + (not node.text)
    densities = {node: composite_density(node, body) for node in nodes}
    density_sums = defaultdict(float)
    for node in nodes[1:]:
        # An element that wraps a single text block is treated as that block, so it has no children to sum.
        if not node.text or len(node.parent.children) > 1:
            density_sums[node.parent] += densities[node]

    best_node = max(nodes, key=density_sums.__getitem__)
    threshold = min(densities[node] for node in _iter_path_to_body(best_node))
    content_roots = {_expand_to_text_container(best_node)}
    for node in _walk(body, lambda node: densities[node] >= threshold):
        if (
            node.names
            and _get_markup_signature(node) == _get_markup_signature(best_node)
            and density_sums[node] >= _MIN_PART_RATIO * density_sums[best_node]
        ):
            content_roots.add(node)
    content_nodes = set()
    for node in nodes:
        is_menu = (
            densities[node] < threshold
            and node.n_links > 1
            and 2 * node.n_link_chars > node.n_chars
        )
        if (node in content_roots or node.parent in content_nodes) and not is_menu:
            content_nodes.add(node)
    blocks = [node for node in nodes if node.text and node in content_nodes]
    only_links = all(block.n_link_chars >= block.n_chars for block in blocks)
    return "" if only_links else "\n\n".join(block.text for block in blocks)


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, penalized by the link ratios of the node and the page."""
    if not node.n_chars:
        return 0.0
    n_tags = max(node.n_tags, 1)
    n_non_link_chars = max(node.n_chars - node.n_link_chars, 1)
    link_ratio = (
        node.n_link_chars / n_non_link_chars + max(body.n_link_chars, 1) / body.n_chars
    )
    text_to_link_ratio = (
        node.n_chars / max(node.n_link_chars, 1) * n_tags / max(node.n_links, 1)
    )
    # Without the lower bound, the logarithm's base would approach 1 on a page with very few links.
    return (
        node.n_chars
        / n_tags
        * log(text_to_link_ratio, max(log(link_ratio * node.n_chars + e), 2))
    )


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Remove subtrees whose markup identifies them as boilerplate."""
    in_article, in_main = (
        set(_find_nodes_within_tag(nodes, tag)) for tag in ("article", "main")
    )
    descendant_tags = defaultdict(set)
    for node in reversed(nodes[1:]):
        if node in descendant_tags:
            descendant_tags[node.parent] |= descendant_tags[node]
        if node.tag in ("h1", "p", "main"):
            descendant_tags[node.parent].add(node.tag)

    def should_keep(node: Node) -> bool:
        if node.tag in _BOILERPLATE_TAGS:
            return False
        if node.tag == "header" or node.names & _HEADER_NAMES:
            is_article_header = (
                node in in_article
                or node in in_main
                or bool(node.names & _ARTICLE_NAMES)
            )
            return (
                "main" in descendant_tags[node]
                or is_article_header
                and "h1" in descendant_tags[node]
            )
        # A form or a misleading class may wrap the whole page.
        if node.tag == "form" or any(
            map(_BOILERPLATE_NAME_PATTERN.fullmatch, node.names)
        ):
            return (
                node.tag == "main"
                or "main" in descendant_tags[node]
                or descendant_tags[node] >= {"h1", "p"}
            )
        # By HTML convention, a nested <article> is a comment.
        return (
            node.tag != "article"
            or node.parent not in in_article
            or "h1" in descendant_tags[node]
        )

    return _prune_tree(nodes[0], should_keep)


def _expand_to_text_container(node: Node) -> Node:
    """Expand a fragment, such as a long list or section, to the ancestor that contains its headings."""
    if articles := [
        ancestor for ancestor in _iter_path_to_body(node) if ancestor.tag == "article"
    ]:
        return articles[-1]
    while node.parent and node.tag != "main":
        has_title = any(child.tag == "h1" for child in node.children)
        sibling_tags = {
            sibling.tag
            for sibling in node.parent.children
            if sibling.n_chars > sibling.n_link_chars
        }
        has_text_siblings = (
            sibling_tags & _HEADING_TAGS
            or "p" in sibling_tags
            and node.parent.tag != "body"
        )
        if node.tag not in _FRAGMENT_TAGS and (has_title or not has_text_siblings):
            break
        node = node.parent
    return node


def _remove_comment_lists(nodes: list[Node]) -> list[Node]:
    """Remove lists of similar records, such as unlabeled comments, outside the headline's article."""
    headline = next(
        (node for node in nodes if node.tag == "h1" and not node.n_link_chars), None
    )
    if not headline or not (article_root := _find_article_container(headline)):
        return nodes

    def should_keep(node: Node) -> bool:
        signature_counts = Counter(
            _get_markup_signature(child)
            for child in node.children
            if len(child.children) > 1
        )
        return node in article_nodes or max(signature_counts.values(), default=0) < 2

    article_nodes = {
        *_iter_path_to_body(headline),
        *_walk(article_root, lambda _: True),
    }
    article_nodes.update(_find_nodes_within_tag(nodes, "article"))
    return _prune_tree(nodes[0], should_keep)


def _find_article_container(headline: Node) -> Node | None:
    """Return the headline's parent, or else its nearest article or main ancestor, if it has multiple paragraphs."""
    if sum(sibling.tag == "p" for sibling in headline.parent.children) > 1:
        return headline.parent
    container = next(
        (
            ancestor
            for ancestor in _iter_path_to_body(headline)
            if ancestor.tag in ("article", "main")
        ),
        None,
    )
    return (
        container
        if container
        and sum(node.tag == "p" for node in _walk(container, lambda _: True)) > 1
        else None
    )


def _prune_tree(body: Node, should_keep: Callable[[Node], bool]) -> list[Node]:
    """Remove the subtrees rejected by ``should_keep`` in place and return the remaining nodes."""
    remaining = list(_walk(body, should_keep))
    for node in remaining:
        node.children = []
    for node in remaining[1:]:
        node.parent.children.append(node)
    return remaining


def _get_markup_signature(node: Node) -> tuple:
    """Return the tag and names, which are shared by the columns of an article or the entries of a list."""
    return node.tag, node.names


def _find_nodes_within_tag(nodes: list[Node], tag: str) -> list[Node]:
    """Return the elements with the given tag and all their descendants."""
    matches = {}
    for node in nodes:
        if node.parent in matches or node.tag == tag:
            matches[node] = None
    return list(matches)


def _walk(root: Node, should_visit: Callable[[Node], bool]) -> Iterator[Node]:
    """Yield nodes in document order, skipping the subtrees rejected by ``should_visit``."""
    stack = [root]
    while stack:
        if should_visit(node := stack.pop()):
            yield node
            stack += reversed(node.children)


def _iter_path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
