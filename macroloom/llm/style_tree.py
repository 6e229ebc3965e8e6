"""Main-text extraction from web pages using the site style tree (Yi, Liu and Li, 2003).

The outlines of a host's pages are merged into one tree whose nodes are element paths. Each node
gets two entropy-based importance scores: presentation is high when the arrangement of its children
varies across pages, and content is high when its text is not repeated across pages. Low-importance
branches are treated as the site template and removed from every page.

Ads and comments vary as much as articles do, and a single-page host has nothing to compare against.
Branches marked up as boilerplate (``FURNITURE``) and link text therefore get zero importance.

Duplicate pages would make their article look like a template, so together they are weighted as one
page. Near-duplicates that differ only outside the article, such as in ads, are detected after a
first pruning pass.

The tree is stored as rows keyed by path and built by aggregation, so no task has to hold all of a
host's pages.
"""

from collections import Counter
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from macroloom.functions.sql import named_columns
from macroloom.llm.frames import (
    flat_map_batches,
    map_column_batches,
    checkpoint_to_parquet,
    sanitize_text,
)
from macroloom.llm.page_outline import (
    ARTICLE,
    BOX,
    FURNITURE,
    HEADLINE,
    MAIN,
    PROSE,
    Element,
    parse_outline,
)
from macroloom.operators.skew import lookup_join, salted_join, with_group_aggregates

_HOST_EXPR = "lower(regexp_extract(coalesce(url, ''), '^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)'))"

_CONTENT_TYPE = pa.struct({"feature": pa.int64(), "n_chars": pa.int32()})
_NODE_TYPE = pa.struct(
    {
        "path": pa.int64(),
        "parent": pa.int32(),
        "role": pa.int32(),
        "style": pa.int64(),
        "n_linked": pa.int32(),
        "contents": pa.list_(_CONTENT_TYPE),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "layout": pa.int64(),
        "fingerprint": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
        "blocks": pa.list_(pa.struct({"node": pa.int32(), "text": pa.string()})),
    }
)

# Broadcast threshold for the keep masks, estimated at one byte per node plus a per-layout overhead.
_BROADCAST_BYTES = 1 << 24
_BYTES_PER_LAYOUT = 64
# Branches with article markup get a bonus of this multiple of their score, plus _SHORT_ARTICLE_CHARS.
_ARTICLE_MARKUP_BONUS = 9
_SHORT_ARTICLE_CHARS = 200


def extract_main_text(pages: DataFrame, min_importance: float = 0.4) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, with one block per line.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    A container inside the article is dropped if its importance is below ``min_importance`` times
    the article's. Plain paragraphs, headings, lists and tables are kept even if other pages repeat
    them.

    Null or empty ``html`` yields empty text, and malformed markup is parsed on a best-effort basis.
    Pages without a host are treated as one site. Null and duplicate ids are passed through, and
    duplicate pages keep their article. Ties for the main branch go to the first one. Other columns
    are ignored.
    """
    source_df = pages.select(
        "page_id",
        "url",
        *named_columns(site=f"xxhash64({_HOST_EXPR})"),
        sanitize_text("html"),
    )
    schema = StructType([*source_df.schema[:3], *from_arrow_schema(_PAGE_SCHEMA)])
    parsed_df = checkpoint_to_parquet(
        flat_map_batches(source_df, "html", _parse_pages, schema), "outlines"
    )
    page_counts_df = parsed_df.groupBy("fingerprint").agg(
        *named_columns(n_copies="count(*)")
    )
    articles_df = _extract_articles(
        parsed_df,
        checkpoint_to_parquet(page_counts_df.where("n_copies > 1"), "copies"),
        min_importance,
    )
    article_key = named_columns(
        article="IF(text = '', fingerprint, xxhash64(site, text))"
    )
    versions_df = checkpoint_to_parquet(
        articles_df.groupBy("fingerprint", *article_key).count(), "versions"
    )
    article_counts_df = with_group_aggregates(
        versions_df, ["article"], "fingerprint", n_copies=("sum", "count")
    )
    duplicates_df = checkpoint_to_parquet(
        article_counts_df.where("n_copies > 1"), "copies"
    )
    if not duplicates_df.where("n_copies > count").isEmpty():
        articles_df = _extract_articles(
            parsed_df, duplicates_df.select("fingerprint", "n_copies"), min_importance
        )
    return articles_df.select("page_id", "url", "text")


def _extract_articles(
    parsed_df: DataFrame, duplicates_df: DataFrame, min_importance: float
) -> DataFrame:
    """Add a ``text`` column. ``duplicates_df`` has ``n_copies`` for each duplicated ``fingerprint``."""
    with_counts_df = lookup_join(
        parsed_df, duplicates_df, ["fingerprint"], "page_id, url", "left"
    )
    tree_df = build_site_style_tree(
        with_counts_df.selectExpr("nodes", "1 / coalesce(n_copies, 1) AS share")
    )
    masks_df = checkpoint_to_parquet(
        _compute_keep_masks(parsed_df, tree_df, min_importance), "verdicts"
    )
    estimated_bytes = (
        masks_df.agg(F.sum(F.size("kept") + _BYTES_PER_LAYOUT)).first()[0] or 0
    )
    if estimated_bytes <= _BROADCAST_BYTES:
        joined_df = parsed_df.join(F.broadcast(masks_df), "layout")
    else:
        joined_df = salted_join(parsed_df, masks_df, ["layout"], "page_id, url")
    text_expr = (
        r"array_join(filter(blocks, block -> kept[block.node]).text, '\n') AS text"
    )
    return joined_df.selectExpr("*", text_expr)


def build_site_style_tree(parsed_df: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance, from 0 to 1, for each ``path``.

    Entropies are normalized by ln(n_pages + 1), which discounts evidence from only a few pages.
    Each input row is weighted by its ``share`` column.
    """
    nodes_df = parsed_df.selectExpr("share", "inline(nodes)")
    style_stats_df = (
        nodes_df.groupBy("path", "style")
        .agg(*named_columns(n="sum(share)", n_linked="sum(share * n_linked)"))
        .groupBy("path")
        .agg(
            *named_columns(
                n_pages="sum(n)",
                n_linked="sum(n_linked)",
                style_entropy="ln(greatest(sum(n), 1)) - sum(n * ln(greatest(n, 1))) / sum(n)",
            )
        )
    )
    # Text that appears on n pages has an entropy of ln(n) across those pages.
    text_entropy_expr = "sum(n_chars * ln(greatest(n, 1))) / sum(n_chars)"
    content_stats_df = (
        nodes_df.selectExpr("path", "share", "inline(contents)")
        .groupBy("path", "feature")
        .agg(*named_columns(n="sum(share)", n_chars="sum(share * n_chars)"))
        .groupBy("path")
        .agg(*named_columns(total_chars="sum(n_chars)", text_entropy=text_entropy_expr))
    )
    # Round so that floating-point summation order cannot break ties.
    return style_stats_df.join(content_stats_df, "path", "left").selectExpr(
        "path",
        "round(style_entropy / ln(n_pages + 1), 6) AS presentation",
        "round(coalesce(1 - text_entropy / ln(n_pages + 1), 0), 6) AS content",
        "round(coalesce(total_chars, 0) / n_pages, 6) AS n_chars",
        "round(n_linked / n_pages, 6) AS n_linked",
    )


def _compute_keep_masks(
    parsed_df: DataFrame, tree_df: DataFrame, min_importance: float
) -> DataFrame:
    """Compute one node keep mask per ``layout``, shared by all pages with the same nodes."""
    nodes_df = (
        parsed_df.selectExpr("layout", "posexplode(nodes) AS (place, node)")
        .select("layout", "place", "node.path", "node.parent", "node.role")
        .distinct()
    )
    node_struct_expr = (
        "struct(place, parent, role, presentation, content, n_chars, n_linked)"
    )
    prune = partial(_prune_layouts, min_importance=min_importance)
    return (
        salted_join(nodes_df, tree_df, ["path"], "layout")
        .groupBy("layout")
        .agg(*named_columns(nodes=f"array_sort(collect_list({node_struct_expr}))"))
        .select(
            "layout", map_column_batches("nodes", prune, "array<boolean>").alias("kept")
        )
    )


def _parse_pages(pages: pa.RecordBatch) -> pa.RecordBatch:
    rows = map(_build_style_nodes, pages["html"].to_pylist(), pages["site"].to_pylist())
    parsed_columns = pa.array(list(rows), pa.struct(_PAGE_SCHEMA)).flatten()
    column_names = ["page_id", "url", "site", *_PAGE_SCHEMA.names]
    return pa.record_batch([*pages.columns[:3], *parsed_columns], column_names)


def _build_style_nodes(html: str, site: int) -> tuple:
    """Parse a page into a `_PAGE_SCHEMA` row, merging elements with the same path into one node."""
    elements, blocks = parse_outline(html)
    paths = _hash_element_paths(elements, site)
    index_by_path: dict[int, int] = {}
    nodes = []
    for element, path in zip(elements, paths, strict=True):
        if index_by_path.setdefault(path, len(nodes)) == len(nodes):
            label_runs = groupby(elements[child].label for child in element.children)
            nodes.append(
                {
                    "path": path,
                    "parent": index_by_path[paths[element.parent]] if nodes else -1,
                    "role": element.role,
                    "style": _hash(" ".join(label for label, _ in label_runs).encode()),
                    "n_linked": 0,
                    "contents": Counter(),
                }
            )
    for element, text, n_linked in blocks:
        node = nodes[index_by_path[paths[element]]]
        node["n_linked"] += n_linked
        # Strip digits so that counters and dates don't make template text look unique.
        node["contents"][_hash(text.encode().translate(None, b"0123456789"))] += len(
            text
        )
    for node in nodes:
        node["contents"] = list(node["contents"].items())
    layout_hash = _hash(repr(list(index_by_path)).encode())
    indexed_blocks = [
        (index_by_path[paths[block.element]], block.text) for block in blocks
    ]
    serialized_blocks = "".join(
        f"\n{node_index} {text}" for node_index, text in indexed_blocks
    )
    return (
        layout_hash,
        _hash(f"{layout_hash}{serialized_blocks}".encode()),
        nodes,
        indexed_blocks,
    )


def _hash_element_paths(elements: list[Element], site: int) -> list[int]:
    """Hash each element's path. Sibling containers with the same label are keyed by position."""
    paths = [site] * len(elements)
    for index, element in enumerate(elements):
        sibling_groups: dict[tuple[str, int], list[int]] = {}
        for child in element.children:
            sibling_groups.setdefault(
                (elements[child].label, elements[child].role), []
            ).append(child)
        for (label, role), children in sibling_groups.items():
            for sibling_index, child in enumerate(children):
                position = (
                    f"{sibling_index}/{len(children)}" if role in (BOX, ARTICLE) else ""
                )
                paths[child] = _hash(
                    f"{paths[index]} {label} {role} {position}".encode()
                )
    return paths


def _hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) >> 1


@dataclass(eq=False)
class _Branch:
    """A node and its descendants. ``weight`` is the mean length of important text per page."""

    role: int
    presentation: float
    n_chars: float
    n_linked: float
    weight: float
    own_weight: float
    has_headline: bool
    is_declared: bool
    children: list["_Branch"] = field(default_factory=list)

    @classmethod
    def of(cls, node: dict) -> "_Branch":
        role = node["role"]
        n_linked = 0 if role == HEADLINE else node["n_linked"]
        weight = node["content"] * (node["n_chars"] - n_linked)
        return cls(
            role,
            node["presentation"],
            node["n_chars"],
            n_linked,
            weight,
            own_weight=weight,
            has_headline=role == HEADLINE and node["n_chars"] > 0,
            is_declared=role in (ARTICLE, MAIN),
        )

    @property
    def importance(self) -> float:
        """Content importance, boosted when the presentation varies across pages."""
        content_score = self.weight / self.n_chars if self.n_chars else 0
        return content_score + content_score * (1 - content_score) * self.presentation

    @property
    def claim(self) -> float:
        """The weight, with a floor so that long text under a headline scores even if repeated."""
        n_unlinked = self.n_chars - self.n_linked
        is_titled_article = self.has_headline and n_unlinked > _SHORT_ARTICLE_CHARS
        return max(self.weight, is_titled_article * n_unlinked / 2)

    def adopt(self, child: "_Branch") -> None:
        self.children.append(child)
        self.n_chars += child.n_chars
        self.n_linked += child.n_linked
        self.weight += child.weight
        self.has_headline |= child.has_headline
        self.is_declared |= child.is_declared


def _prune_layouts(layouts: pa.Array, min_importance: float) -> pa.Array:
    keep_masks = [_node_keep_mask(nodes.as_py(), min_importance) for nodes in layouts]
    return pa.array(keep_masks, pa.list_(pa.bool_()))


def _node_keep_mask(nodes: list[dict], min_importance: float) -> list[bool]:
    branches = [_Branch.of(node) for node in nodes]
    for node, branch in zip(nodes[:0:-1], branches[:0:-1], strict=True):
        if branch.role != FURNITURE:
            branches[node["parent"]].adopt(branch)
    main_branch = _find_main_branch(branches[0], min_importance)
    is_template = (
        main_branch.importance < min_importance
        and main_branch.n_chars < _SHORT_ARTICLE_CHARS
    )
    stack = (
        []
        if is_template and not (main_branch.is_declared or main_branch.has_headline)
        else [main_branch]
    )
    kept_branches = set()
    while stack:
        branch = stack.pop()
        kept_branches.add(branch)
        for child in branch.children:
            is_menu = main_branch.role != ARTICLE and 2 * child.n_linked > child.n_chars
            is_low_importance = (
                child.importance < min_importance * main_branch.importance
            )
            if not (is_low_importance and (child.role == BOX or is_menu)):
                stack.append(child)
    return [branch in kept_branches for branch in branches]


def _find_main_branch(branch: _Branch, min_importance: float) -> _Branch:
    """Descend into the highest-scoring child for as long as it contains the whole article."""

    def score_branch(child: _Branch) -> float:
        return child.claim + child.is_declared * (
            _ARTICLE_MARKUP_BONUS * child.claim + _SHORT_ARTICLE_CHARS
        )

    while branch.children and branch.role != ARTICLE:
        best_child = max(reversed(branch.children), key=score_branch)
        important_siblings = (
            sibling
            for sibling in branch.children
            if sibling is not best_child
            and sibling.importance > min_importance * best_child.importance
        )
        if not _is_dominant_child(best_child, branch) or any(
            _is_same_article(sibling, best_child) for sibling in important_siblings
        ):
            break
        branch = best_child
    return branch


def _is_dominant_child(best_child: _Branch, parent: _Branch) -> bool:
    """Return whether the highest-scoring child could contain the whole article."""
    if best_child.is_declared:
        return True
    if best_child.role != BOX or parent.role == MAIN:
        return False
    is_dominant = (
        2 * best_child.weight > parent.weight
        and best_child.weight > 4 * parent.own_weight
    )
    return is_dominant or (best_child.has_headline and len(best_child.children) > 1)


def _is_same_article(sibling: _Branch, best_child: _Branch) -> bool:
    """Return whether an important sibling of the highest-scoring child is part of its article."""
    is_large = 4 * sibling.claim > best_child.claim
    if best_child.is_declared:
        is_peer = (
            sibling.is_declared and sibling.has_headline >= best_child.has_headline
        )
        return (is_peer and is_large) or (
            sibling.role == HEADLINE and not best_child.has_headline
        )
    if best_child.has_headline:
        return sibling.role == PROSE and is_large
    are_leaves = not sibling.children and not best_child.children
    return sibling.has_headline or sibling.role == PROSE or are_leaves or is_large
