"""Classifier features derived from each DOM node's markup, subtree, siblings and page context."""

import numpy as np

from tallyworks.llm import arrays
from tallyworks.llm.pages.dom import DomForest
from tallyworks.llm.pages.vocabulary import FLAGS

_BOILERPLATE_FLAGS = (
    "furniture",
    "form",
    "navigation_hint",
    "margin_hint",
    "advert_hint",
    "notice_hint",
    "comments_hint",
    "extras_hint",
)
_CONTENT_FLAGS = ("article", "main", "content_hint")


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix with one row per feature and one column per node."""
    parent = forest.parent
    roots = forest.roots
    node = np.arange(len(forest.parent))
    page_index = arrays.group_indices(forest.end[roots] - roots)
    root = roots[page_index]

    own_chars = np.array(list(map(len, forest.texts)))
    own_prose_chars = own_chars - forest.link_chars
    chars, prose_chars, num_blocks = map(
        forest.below, (own_chars, own_prose_chars, forest.has("text"))
    )
    link_density = (chars - prose_chars) / np.maximum(chars, 1)
    depth = forest.above(np.ones(len(node)))

    def sum_over_siblings(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * (node != root), len(node))[parent]

    num_siblings = np.maximum(sum_over_siblings(np.ones(len(node))), 1)
    is_boilerplate = forest.has(*_BOILERPLATE_FLAGS)
    is_content = forest.has(*_CONTENT_FLAGS)
    num_titles = forest.below(forest.has("title"))
    container = _guess_article_container(
        forest, page_index, own_prose_chars, is_boilerplate, is_content, num_titles
    )[page_index]
    on_container_path = (node <= container) & (container < forest.end)
    # Depth of the lowest common ancestor of each node and the article container.
    lca_depth = forest.above(on_container_path)
    off_container_path = ~on_container_path
    # Find the innermost element enclosing the container and a title, falling back to the container.
    is_article_candidate = on_container_path & (num_titles > 0) | (
        node == container
    ) & (num_titles[root] == 0)
    article_root = np.maximum.reduceat(node * is_article_candidate, roots)[page_index]
    link_block_ratio = forest.below(own_prose_chars < forest.link_chars) / np.maximum(
        num_blocks, 1
    )
    is_bare_text = forest.has("text") & forest.has("box", "item", "article")[parent]

    features = [
        *map(forest.has, FLAGS),
        is_boilerplate,
        depth,
        chars,
        num_blocks,
        link_density,
        chars / (forest.end - node),
        prose_chars / np.maximum(num_blocks, 1),
        prose_chars / np.maximum(prose_chars[root], 1),
        chars / np.maximum(chars[parent], 1),
        (node - parent) / (forest.end[parent] - parent),
        num_siblings,
        sum_over_siblings(forest.has("paragraph")) / num_siblings,
        sum_over_siblings(forest.has("text")) / num_siblings,
        forest.below(is_bare_text) / (num_blocks + 1),
        link_block_ratio,
        link_block_ratio[parent],
        forest.above((link_block_ratio > 0.3) & (num_blocks > 1) & off_container_path),
        chars[parent] / num_siblings,
        link_density[parent],
        link_density[parent[parent]],
        num_titles,
        on_container_path,
        (container <= node) & (node < forest.end[container]),
        (article_root <= node) & (node < forest.end[article_root]),
        node < container,
        depth[container] - lca_depth,
        depth - lca_depth,
        forest.below(forest.has("article"))[root],
        forest.above(is_boilerplate & off_container_path),
        forest.above(forest.has("header", "header_hint") & off_container_path),
        forest.above(forest.has("box") & off_container_path),
        forest.above((link_density > 0.5) & (num_blocks > 1) & off_container_path),
        forest.above(is_content & on_container_path),
        forest.above(forest.has("article") & on_container_path),
        *[
            forest.above(forest.has(flag))
            for flag in ("title", "heading", "paragraph", "list")
        ],
    ]
    return np.array(features, np.float32)


def _guess_article_container(
    forest: DomForest,
    page_index: np.ndarray,
    prose_chars: np.ndarray,
    is_boilerplate: np.ndarray,
    is_content: np.ndarray,
    num_titles: np.ndarray,
) -> np.ndarray:
    """Return each page's likely article container: the one whose own paragraphs score highest."""
    parent = forest.parent
    is_wrapper = forest.has("paragraph", "title", "heading", "quote") | (
        forest.below(prose_chars > 0) < 2
    )
    container = np.where(
        (is_wrapper & ~is_content & ~is_boilerplate)[parent], parent[parent], parent
    )
    scores = np.bincount(container, np.sqrt(prose_chars), len(parent))
    scores *= 0.03 ** np.minimum(forest.above(is_boilerplate & (num_titles == 0)), 2)
    scores *= np.where(forest.above(is_content) > 0, 3, 1) * np.where(
        num_titles > 0, 3, 1
    )
    return np.lexsort([-scores, page_index])[forest.roots]
