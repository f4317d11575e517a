"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. A node with the same layout and text on every page
is part of the template, while a node whose layout and text vary holds content. Both kinds of
variation are measured as entropy. The tree is a table with one row per node, built with count
aggregations, so a host of any size is distributed across all tasks.

A host may have only one page, and ads vary too. Nodes that the markup identifies as a menu, ad
or comment are therefore treated as boilerplate regardless of their entropy.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    log,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from jobweave.llm.blocks import map_blocks, with_computed
from jobweave.llm.dom import Node, parse
from jobweave.llm.expressions import sanitize_text
from jobweave.operators.joins import lookup
from jobweave.scratch import materialize

MIN_IMPORTANCE = 0.5
MAX_BROADCAST_NODES = 200_000

# Fraction of a node's importance that comes from its contents rather than its own layout.
_ATTENUATION = 0.9
# Entropy prior added to every node, so a small sample of pages is weak evidence of a template.
_PRIOR_NATS = 0.5
# Text under a headline is preferred as the article over candidates up to this many times as long.
_HEADLINE_FACTOR = 4
# A node is a template container if its layout importance is below this fraction of a child's.
_TEMPLATE_SHARE = 0.5
# Generic styles: siblings with these styles look alike regardless of their content.
_PLAIN_STYLES = ("div", "td")
_DEFAULT_IMPORTANCE = (1.0, 1.0)
_HOST_PATTERN = re.compile(
    r"\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)", re.IGNORECASE
)

Importances = Mapping[int, tuple[float, float]]


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    min_importance: float = MIN_IMPORTANCE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add a `text` column with each page's article blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space. A
    null page, or one without an article, yields an empty string. Pages without a URL are treated
    as one host. Pages are deduplicated per host when building the tree, so duplicates do not make
    their article look like a template. Pages are never truncated, and ties between articles go to
    the first. All rows are preserved, including duplicates, and only an existing `text` column is
    overwritten.

    `pages` is read twice. It is shuffled only if the trees exceed `max_broadcast_nodes`.
    """
    html = sanitize_text(html_column)
    url = sanitize_text(url_column)
    signatures = materialize(_extract_page_signatures(pages, html, url))
    tree = materialize(_build_style_tree(signatures))

    # The `text` column temporarily holds the tree nodes joined to each page.
    if tree.count() <= max_broadcast_nodes:
        shared_importances = _index_importances_by_path(tree.toArrow().to_pylist())
        pages_with_nodes = pages.withColumn(
            "text", lit(None).cast(ArrayType(tree.schema))
        )
    else:
        shared_importances = {}
        paths = signatures.select("page", explode("nodes.path").alias("path"))
        page_nodes = lookup(paths, tree, "path", "inner").groupBy("page")
        page_nodes = materialize(
            page_nodes.agg(collect_set(struct(*tree.columns)).alias("nodes"))
        )
        keyed_pages = pages.select(
            xxhash64(html, url).alias("page"), struct("*").alias("row")
        )
        row = col("row").withField("text", col("nodes"))
        pages_with_nodes = (
            lookup(keyed_pages, page_nodes, "page")
            .select(row.alias("row"))
            .select("row.*")
        )

    def extract_batch(htmls: pa.Array, urls: pa.Array, nodes: pa.Array):
        texts = []
        for page_html, page_url, tree_nodes in zip(
            htmls.to_pylist(), urls.to_pylist(), nodes.to_pylist()
        ):
            importances = (
                _index_importances_by_path(tree_nodes)
                if tree_nodes
                else shared_importances
            )
            texts.append(
                _Page(page_html, page_url).main_text(importances, min_importance)
            )
        return [texts]

    return with_computed(
        pages_with_nodes, [html, url, col("text")], "text string", extract_batch
    )


def build_site_style_tree(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Compute the `presentation` and `content` importance, from 0 to 1, of each node (`path`).

    Nodes that appear on only one page are omitted; both of their scores default to 1.
    """
    return _build_style_tree(
        _extract_page_signatures(
            pages, sanitize_text(html_column), sanitize_text(url_column)
        )
    )


def _extract_page_signatures(pages: DataFrame, html: Column, url: Column) -> DataFrame:
    """Return a content digest for each page, with hashes of each node's path, layout and text."""

    def compute_signatures(htmls: pa.Array, urls: pa.Array, page_keys: pa.Array):
        outlines = [
            _Page(*page).outline() for page in zip(htmls.to_pylist(), urls.to_pylist())
        ]
        yield page_keys, [_hash(repr(outline)) for outline in outlines], outlines

    schema = "page long, digest long, nodes array<struct<path: long, layout: long, text: long>>"
    keyed_pages = pages.select(html, url, xxhash64(html, url)).toDF(
        "html", "url", "page"
    )
    return map_blocks(keyed_pages, schema, compute_signatures)


def _build_style_tree(signatures: DataFrame) -> DataFrame:
    nodes = signatures.dropDuplicates(["digest"]).select(inline("nodes"))
    variants = nodes.selectExpr(
        "path", "stack(2, true, layout, false, text) AS (is_layout, value)"
    )
    counts = variants.groupBy("path", "is_layout", "value").agg(count("*").alias("n"))
    page_count = F.sum(when(col("is_layout"), col("n")))

    def compute_importance(is_layout: bool):
        mean_log_count = (
            F.sum(when(col("is_layout") == is_layout, col("n") * log("n"))) / page_count
        )
        entropy = log(page_count) - mean_log_count
        return F.round((entropy + _PRIOR_NATS) / (log(page_count) + _PRIOR_NATS), 6)

    tree = counts.groupBy("path").agg(
        compute_importance(True).alias("presentation"),
        compute_importance(False).alias("content"),
        page_count.alias("n"),
    )
    return tree.filter(col("n") > 1).drop("n")


def _index_importances_by_path(nodes: list[dict]) -> Importances:
    return {node["path"]: (node["presentation"], node["content"]) for node in nodes}


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _weighted_text_length(node: Node) -> int:
    return node.chars * (
        _HEADLINE_FACTOR if node.has_headline and len(node.blocks) > 1 else 1
    )


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _with_ancestors(nodes: list[Node], predicate: Callable[[Node], bool]) -> set[Node]:
    selected = set()
    for node in reversed(nodes):
        if node in selected or predicate(node):
            selected |= {node, node.parent or node}
    return selected


class _Page:
    """The non-boilerplate nodes of a page, each with its path in the host's style tree."""

    def __init__(self, html: str, url: str):
        nodes = parse(html)
        self._drop_furniture(nodes)
        self._paths = {nodes[0]: _hash(_HOST_PATTERN.match(url)[1].lower())}
        self._nodes = []
        for node in nodes:
            if node in self._paths:
                self._nodes.append(node)
                self._place_children(node)

    def outline(self) -> list[tuple[int, int, int]]:
        return [
            (
                self._paths[node],
                _hash(
                    " ".join(
                        [
                            str(len(node.blocks)),
                            *(child.style for child in node.children),
                        ]
                    )
                ),
                _hash("\n".join(text for _, text in node.blocks)),
            )
            for node in self._nodes
        ]

    def main_text(self, tree: Importances, threshold: float) -> str:
        scores, subtree_scores = self._importances(tree)
        declared_root = self._declared_article()
        candidates = self._branch(declared_root or self._nodes[0])
        best_node = max(
            candidates,
            key=lambda node: (
                scores[node] >= threshold,
                _weighted_text_length(node) * scores[node],
            ),
        )
        if not declared_root and not (
            best_node.blocks and scores[best_node] >= threshold
        ):
            return ""
        content_nodes = {node for node in candidates if scores[node] >= threshold}
        root = declared_root or self._article_around(best_node, content_nodes, tree)

        best_path, blocks, stack = set(_iter_self_and_ancestors(best_node)), [], [root]
        while stack:
            node = stack.pop()
            if scores[node] >= threshold or node in (best_node, declared_root):
                blocks += node.blocks
            stack += [
                c
                for c in node.children
                if c in best_path or subtree_scores[c] >= threshold
            ]
        return "\n".join(text for _, text in sorted(blocks))

    @staticmethod
    def _drop_furniture(nodes: list[Node]) -> None:
        """Prune boilerplate subtrees, except wrappers such as a form around the whole article."""
        sizes = Counter()
        for node in reversed(nodes):
            sizes[node] += node.chars
            sizes[node.parent] += sizes[node]
        with_headline = _with_ancestors(nodes, lambda node: node.has_headline)
        wrappers = _with_ancestors(
            nodes,
            lambda node: node.tag == "main"
            or (node.tag == "article" and node in with_headline),
        ) or {node for node in with_headline if 2 * sizes[node] > sizes[nodes[0]]}
        for node in nodes:
            node.children = [
                c for c in node.children if not c.is_furniture or c in wrappers
            ]

    def _place_children(self, node: Node) -> None:
        styles = [child.style for child in node.children]
        totals, seen = Counter(styles), Counter()
        for child, style in zip(node.children, styles):
            seen[style] += 1
            self._paths[child] = _hash(
                f"{style} {seen[style]}/{totals[style]}", self._paths[node]
            )

    def _importances(
        self, tree: Importances
    ) -> tuple[dict[Node, float], dict[Node, float]]:
        """Score each node's own text, penalized by link density, and its whole subtree."""
        scores, subtree_scores, sizes = {}, {}, {}
        for node in reversed(self._nodes):
            presentation, content = tree.get(self._paths[node], _DEFAULT_IMPORTANCE)
            link_density = min(node.link_chars / node.chars, 1) if node.chars else 1
            scores[node] = content * (1 - link_density**2)
            sizes[node] = node.chars + sum(sizes[child] for child in node.children)
            weighted_sum = node.chars * scores[node] + sum(
                sizes[c] * subtree_scores[c] for c in node.children
            )
            mean = weighted_sum / max(sizes[node], 1)
            subtree_scores[node] = (
                1 - _ATTENUATION
            ) * presentation + _ATTENUATION * mean
        return scores, subtree_scores

    def _declared_article(self) -> Node | None:
        """Return the best outermost <article>, by headline then length, falling back to <main>."""
        for tag in ("article", "main"):
            outermost, stack = [], [self._nodes[0]]
            while stack:
                node = stack.pop()
                if node.tag == tag:
                    outermost.append(node)
                else:
                    stack += reversed(node.children)
            subtrees = {node: self._branch(node) for node in outermost}
            scores = {
                node: (
                    any(n.has_headline for n in subtree),
                    sum(n.chars for n in subtree),
                )
                for node, subtree in subtrees.items()
            }
            best = max(scores, key=scores.get, default=None)
            # An <article> with no headline next to much longer text is a teaser for another page.
            max_chars = max(node.chars for node in self._nodes)
            if best and (
                scores[best][0] or _HEADLINE_FACTOR * scores[best][1] >= max_chars
            ):
                return best
        return None

    def _article_around(
        self, best_node: Node, content_nodes: set[Node], tree: Importances
    ) -> Node:
        """Find the smallest subtree containing `best_node`, its headline and similar sections."""
        best_path = set(_iter_self_and_ancestors(best_node))
        first_block = best_node.blocks[0]
        headlines = [
            node
            for node in content_nodes
            if node.has_headline and node.blocks[0] <= first_block
        ]
        headline = max(headlines, key=lambda node: node.blocks[0], default=None)
        root = next(
            node
            for node in _iter_self_and_ancestors(headline or best_node)
            if node in best_path
        )
        with_content = _with_ancestors(self._nodes, content_nodes.__contains__)

        def get_layout_score(node: Node) -> float:
            return tree.get(self._paths[node], _DEFAULT_IMPORTANCE)[0]

        def should_expand_to_parent(node: Node) -> bool:
            has_similar_siblings = (
                sum(
                    c.style == node.style and c in with_content
                    for c in node.parent.children
                )
                > 1
            )
            # A template container's other children are ads or teasers, though their text varies too.
            parent_is_template = get_layout_score(
                node.parent
            ) < _TEMPLATE_SHARE * get_layout_score(best_node)
            if node.style in _PLAIN_STYLES and (headline or parent_is_template):
                has_similar_siblings = False
            return has_similar_siblings or (
                not headline and node.parent in content_nodes
            )

        while root.parent and should_expand_to_parent(root):
            root = root.parent
        return root

    @staticmethod
    def _branch(root: Node) -> list[Node]:
        nodes = [root]
        for node in nodes:
            nodes += node.children
        return nodes
