"""Main-text extraction from web pages using tag path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios", CIKM 2013. An article's paragraphs share
a few root-to-leaf tag paths with high text and punctuation density. Both features are summed per
path, smoothed over the tag tree to retain headings and lists next to the paragraphs, combined into
one score, and compared with the page's top-scoring path. Pages are processed independently, so no
shuffle is needed.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from playmart.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    TagPathNode,
    split_blocks,
)
from playmart.llm.texts import map_texts

# Tags, and keywords in class, id and role attributes, that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe widget".split()
)
# Words indicating that a class does not describe the element itself, as in "has-sidebar".
QUALIFIERS = frozenset("category has layout no tag with without".split())
# Tags that may wrap a page's entire content, and keywords that identify a page header instead.
WRAPPER_TAGS = frozenset("article div form section".split())
HEADER_KEYWORDS = frozenset("banner header masthead".split())

# Decay factors: the fraction of a path's ratios propagated across each edge of the tag tree.
NEAR_SHARE, FAR_SHARE = 0.93, 0.15
# Score multiplier for paths marked up as the article or as a headline.
ARTICLE_MARKUP_WEIGHT = 4.0

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


def extract_main_text(pages: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Extract the article from each page's ``html``, adding or overwriting the ``text`` column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines in document order. Null, empty and boilerplate-only pages yield an empty
    string. No rows are dropped and no pages are truncated.

    Args:
        threshold: Fraction of the top path score that a path must exceed to count as content.
    """

    def extract(html: bytes) -> str:
        return extract_page_text(html.decode(errors="replace"), threshold)

    return pages.withColumn("text", map_texts(extract, "string", "html"))


def extract_page_text(html: str, threshold: float = 0.35) -> str:
    """Return the text of the page's blocks whose tag paths score as content."""
    nodes, blocks = split_blocks(html)
    in_article, is_boilerplate = _classify_regions(nodes, wrappers=set())
    if all(
        is_boilerplate[path]
        for path, node in enumerate(nodes)
        if node.tag in ("article", "h1")
    ):
        _, is_boilerplate = _classify_regions(
            nodes, _find_content_wrappers(nodes, blocks)
        )
    blocks = [block for block in blocks if not is_boilerplate[block.path]]
    if not blocks:
        return ""
    ratios, non_link_fraction = _compute_path_ratios(blocks, len(nodes))
    # Article headings often link to themselves, so exempt them from the link penalty.
    non_link_fraction[
        np.logical_and(in_article, [node.tag in HEADING_TAGS for node in nodes])
    ] = 1
    smoothed = _smooth_ratios(ratios, nodes, in_article)
    scores = smoothed.prod(axis=1) ** (1 / smoothed.shape[1]) * non_link_fraction
    scores[in_article] *= ARTICLE_MARKUP_WEIGHT
    cutoff = threshold * scores.max()
    scores[[node.tag == "h1" for node in nodes]] *= ARTICLE_MARKUP_WEIGHT
    return "\n".join(block.text for block in blocks if scores[block.path] > cutoff)


def _compute_path_ratios(
    blocks: list[TextBlock], n_paths: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-path text and punctuation counts (total and per block) and non-link fraction."""
    paths = [block.path for block in blocks]
    n_blocks = np.maximum(np.bincount(paths, minlength=n_paths), 1)
    chars = np.bincount(paths, [len(block.text) for block in blocks], n_paths)
    non_link_chars = chars - np.bincount(
        paths, [block.link_chars for block in blocks], n_paths
    )
    # Count the end of each block as punctuation so that unpunctuated text still gets a score.
    n_punct = np.bincount(
        paths, [len(_PUNCTUATION.findall(b.text)) + 1 for b in blocks], n_paths
    )
    ratios = np.column_stack(
        [non_link_chars, non_link_chars / n_blocks, n_punct, n_punct / n_blocks]
    )
    return ratios, non_link_chars / np.maximum(chars, 1)


def _smooth_ratios(
    ratios: np.ndarray, nodes: list[TagPathNode], in_article: list[bool]
) -> np.ndarray:
    """Propagate ratios through the tag tree with decay, keeping the maximum for each path.

    Ratios decay sharply when leaving a container, unless it is nested inside the article.
    """
    smoothed = ratios.copy()
    for path in range(len(nodes) - 1, 0, -1):
        parent, tag, _ = nodes[path]
        decay = (
            FAR_SHARE
            if tag in CONTAINER_TAGS and not in_article[parent]
            else NEAR_SHARE
        )
        smoothed[parent] = np.maximum(smoothed[parent], decay * smoothed[path])
    for path, node in enumerate(nodes):
        smoothed[path] = np.maximum(smoothed[path], NEAR_SHARE * smoothed[node.parent])
    return smoothed


def _find_content_wrappers(
    nodes: list[TagPathNode], blocks: list[TextBlock]
) -> set[int]:
    """Find the paths that contain a headline and most of the page's non-link text.

    If the page has no article elsewhere, these are treated as content even when their markup
    suggests boilerplate, such as a form around the whole page or a "content-sidebar-wrap" class.
    """
    chars = [0] * len(nodes)
    has_headline = [node.tag == "h1" for node in nodes]
    for block in blocks:
        chars[block.path] += len(block.text) - block.link_chars
    for path in range(len(nodes) - 1, 0, -1):
        chars[nodes[path].parent] += chars[path]
        has_headline[nodes[path].parent] |= has_headline[path]
    candidates = (path for path, node in enumerate(nodes) if node.tag in WRAPPER_TAGS)
    return {
        path for path in candidates if has_headline[path] and 2 * chars[path] > chars[0]
    }


def _classify_regions(
    nodes: list[TagPathNode], wrappers: set[int]
) -> tuple[list[bool], list[bool]]:
    """Return per-path flags for article content and for boilerplate, based on the markup."""
    in_article, is_boilerplate = [False], [False]
    for path, (parent, tag, names) in enumerate(nodes[1:], 1):
        token_sets = [set(re.findall("[a-z]+", name)) for name in names]
        words = set().union(
            *(tokens for tokens in token_sets if not tokens & QUALIFIERS)
        )
        is_page_header = "header" in (tag, *words) and not in_article[parent]
        is_flagged = (
            tag in BOILERPLATE_TAGS
            or bool(words & BOILERPLATE_KEYWORDS)
            or is_page_header
        )
        if path in wrappers and not words & HEADER_KEYWORDS:
            is_flagged = False
        is_content_root = tag in ("html", "body", "main")
        in_article.append(in_article[parent] or tag == "article")
        is_boilerplate.append(
            (is_boilerplate[parent] or is_flagged) and not is_content_root
        )
    return in_article, is_boilerplate
