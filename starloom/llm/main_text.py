"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its link ratio. The article root is the
node with the highest sum of child densities. The minimum density on the path from that node to the
body is the per-page threshold, used to include other parts of a split article and to filter out
link lists inside it. Text that the markup identifies as boilerplate counts as link text. If the
page has a semantic article element containing the title, the search is restricted to it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import iter_utf8_bytes
from starloom.llm.page_tree import HEADING_TAGS, PARAGRAPH_TAGS, Node, parse_page

# Tags and class, id or role tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
COMMENT_NAMES = {
    "comment",
    "comments",
    "discussion",
    "disqus",
    "replies",
    "reply",
    "respond",
}
ADVERT_NAMES = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "adverts",
    "promo",
    "sponsor",
    "sponsored",
}
BOILERPLATE_NAMES = ADVERT_NAMES | set(
    "alert alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter notice "
    "popup related share sidebar social subscribe".split()
)
# Comment section headings in English, German, French and Spanish.
COMMENT_HEADING_PATTERN = re.compile(
    r"[\W\d]*((reader|user)s?\W+)?"
    r"(comments|leave a (comment|reply)|(leser)?kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)

# Tags that are only ever part of an article, and tags that indicate an article.
_CONTENT_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol pre ul".split()
)
_ARTICLE_TAGS = {"article", "main", "h1"}
# Without this floor, short and long texts would score alike on pages with very few links.
_MIN_LINK_SHARE = 0.1
# A separate subtree is included if it reaches this fraction of the article root's density sum.
_PART_SHARE = 0.5
# An element with the title and this fraction of the text is not boilerplate, whatever its name.
_TITLED_SHARE = 0.2


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every row, including duplicates.

    ``html`` is parsed in full, with no size limit. The text is empty if ``html`` is null or has no
    article. Density ties go to the first subtree. Null ids and URLs are passed through, empty input
    returns no rows, and other columns are ignored. Does not shuffle.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            (html_to_main_text(page.decode()) for page in iter_utf8_bytes(html)),
            pa.string(),
        )

    extracted_df = pages_df.select("page_id", "url", extract("html").alias("text"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def html_to_main_text(html: str) -> str:
    """Return the article text in document order, with entities decoded and whitespace collapsed."""
    nodes = parse_page(html, ADVERT_NAMES)
    boilerplate = _find_boilerplate(nodes)
    densities = _compute_densities(nodes, boilerplate)
    density_sums = dict.fromkeys(nodes, 0.0)
    for node in nodes[1:]:
        density_sums[node.parent] += densities[node]
    if not any(density_sums.values()):
        return ""
    title_containers = _find_title_containers(nodes, boilerplate)
    article_root = _expand_to_article(
        max(
            _find_semantic_article_nodes(nodes, title_containers) or nodes,
            key=density_sums.get,
        )
    )
    threshold = min(densities[node] for node in _path_to_body(article_root))

    content_nodes = {
        article_root,
        *_find_additional_content(
            nodes, article_root, densities, density_sums, threshold
        ),
    }
    header_nodes = set(_find_article_header(nodes, article_root, title_containers))
    for node in nodes[1:]:
        is_link_list = node.link_tags > 1 and 2 * node.link_chars > node.chars
        is_prose = node.tag in PARAGRAPH_TAGS or node.parent.tag in PARAGRAPH_TAGS
        is_in_article = node.parent in content_nodes or node in header_nodes
        if is_in_article and (
            densities[node] >= threshold or is_prose or not is_link_list
        ):
            content_nodes.add(node)
    blocks = (
        "".join(node.pieces)
        for node in nodes
        if node in content_nodes and node not in boilerplate
    )
    return " ".join(" ".join(blocks).split())


def _find_boilerplate(nodes: list[Node]) -> set[Node]:
    """Return the nodes that the markup identifies as boilerplate, and their descendants.

    Article wrappers can also have boilerplate names, such as "has-sidebar". They are exempt if they
    contain the page title and much of the text, or an article and most of the text.
    """
    non_link_chars = {node: node.chars - node.link_chars for node in nodes}
    subtree_article_tags = {node: _ARTICLE_TAGS & {node.tag} for node in nodes}
    for node in reversed(nodes[1:]):
        non_link_chars[node.parent] += non_link_chars[node]
        subtree_article_tags[node.parent] |= subtree_article_tags[node]
    boilerplate = set()
    article_nodes = set()
    comment_sections = set(_find_comments_by_heading(nodes))
    for node in nodes[1:]:
        if node.tag in _ARTICLE_TAGS or node.parent in article_nodes:
            article_nodes.add(node)
        text_share = non_link_chars[node] / max(non_link_chars[nodes[0]], 1)
        is_title_wrapper = (
            subtree_article_tags[node] - {"article"} and text_share > _TITLED_SHARE
        )
        is_article_wrapper = subtree_article_tags[node] and text_share > 0.5
        is_page_header = (
            "header" in {node.tag, *node.names} and node not in article_nodes
        )
        has_boilerplate_hint = node.tag == "form" or node.names & BOILERPLATE_NAMES
        if (
            node.parent in boilerplate
            or node.tag in BOILERPLATE_TAGS
            or (
                (node.names & COMMENT_NAMES or node in comment_sections)
                and not is_title_wrapper
            )
            or (is_page_header and not is_article_wrapper)
            or (has_boilerplate_hint and not (is_title_wrapper or is_article_wrapper))
        ):
            boilerplate.add(node)
    return boilerplate


def _find_comments_by_heading(nodes: list[Node]) -> Iterator[Node]:
    """Yield elements that begin with a heading such as "12 comments"."""
    for section, heading, text_run in zip(nodes, nodes[1:], nodes[2:]):
        if (
            heading.tag in HEADING_TAGS
            and heading.parent is section
            and text_run.parent is heading
        ):
            if COMMENT_HEADING_PATTERN.fullmatch("".join(text_run.pieces)):
                yield section


def _compute_densities(nodes: list[Node], boilerplate: set[Node]) -> dict[Node, float]:
    """Roll up subtree counts in place and return each node's composite text density."""
    for node in reversed(nodes[1:]):
        if node in boilerplate:
            node.link_chars = node.chars
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags
        node.parent.link_tags += node.link_tags
    link_share = max(nodes[0].link_chars / max(nodes[0].chars, 1), _MIN_LINK_SHARE)
    return {
        node: (
            _composite_density(node, link_share)
            if node.chars > node.link_chars
            else 0.0
        )
        for node in nodes
    }


def _composite_density(node: Node, page_link_share: float) -> float:
    n_tags = max(node.tags, 1)
    inverse_link_share = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.link_tags, 1)
    )
    link_penalty = node.chars * (
        node.link_chars / (node.chars - node.link_chars) + page_link_share
    )
    return (
        node.chars
        / n_tags
        * math.log(inverse_link_share, math.log(link_penalty + math.e))
    )


def _find_title_containers(nodes: list[Node], boilerplate: set[Node]) -> set[Node]:
    """Return the visible, non-boilerplate ``h1`` nodes and their ancestors."""
    containers = set()
    for node in reversed(nodes[1:]):
        if node in containers or (
            node.tag == "h1" and not node.unseen and node not in boilerplate
        ):
            containers |= {node, node.parent}
    return containers


def _find_semantic_article_nodes(
    nodes: list[Node], title_containers: set[Node]
) -> list[Node]:
    """Return all nodes of ``article`` and ``main`` subtrees with the title and much of the text."""
    min_chars = _TITLED_SHARE * (nodes[0].chars - nodes[0].link_chars)
    article_nodes = set()
    for node in nodes[1:]:
        is_titled_article = node.tag in ("article", "main") and node in title_containers
        if node.parent in article_nodes or (
            is_titled_article and node.chars - node.link_chars > min_chars
        ):
            article_nodes.add(node)
    return [node for node in nodes if node in article_nodes]


def _expand_to_article(densest_node: Node) -> Node:
    """Return the enclosing article or container, since one long paragraph can outscore it."""
    containers = [
        node
        for node in _path_to_body(densest_node)
        if node.tag not in _CONTENT_BLOCK_TAGS
    ]
    return next((node for node in containers if node.tag == "article"), containers[0])


def _find_article_header(
    nodes: list[Node], article_root: Node, title_containers: set[Node]
) -> list[Node]:
    """Return an untitled root's preceding siblings from the title onward (heading, byline, lead).

    An ``article`` element is treated as self-contained unless its parent is a ``main`` element
    that also contains the title.
    """
    if article_root in title_containers or article_root.parent is None:
        return []
    if article_root.tag == "article" and article_root.parent.tag != "main":
        return []
    prev_siblings = [
        node
        for node in nodes[: nodes.index(article_root)]
        if node.parent is article_root.parent
    ]
    title_indices = [
        i for i, node in enumerate(prev_siblings) if node in title_containers
    ]
    return prev_siblings[title_indices[-1] :] if title_indices else []


def _find_additional_content(
    nodes: list[Node],
    article_root: Node,
    densities: dict[Node, float],
    density_sums: dict[Node, float],
    threshold: float,
) -> Iterator[Node]:
    """Yield other parts of a split article whose path from the body meets the density threshold."""
    if article_root.tag == "article":
        return
    path = set(_path_to_body(article_root))
    reachable = path - {article_root}
    for node in nodes[1:]:
        if node in path or node.parent not in reachable or densities[node] < threshold:
            continue
        reachable.add(node)
        is_matching_sibling = (node.parent, node.tag, node.names) == (
            article_root.parent,
            article_root.tag,
            article_root.names,
        )
        is_continuation = is_matching_sibling and (node.names or node.tag == "section")
        if (
            is_continuation
            or density_sums[node] >= _PART_SHARE * density_sums[article_root]
        ):
            yield node


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
