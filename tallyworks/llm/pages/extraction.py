"""Extract the main text of pages by scoring each DOM node and selecting the best consistent set."""

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm import arrays
from tallyworks.llm.corpus import valid_utf8_text
from tallyworks.llm.pages import boosting, dom
from tallyworks.llm.pages.boosting import BoostedTrees
from tallyworks.llm.pages.features import compute_node_features
from tallyworks.llm.pages.layouts import generate_labeled_pages
from tallyworks.operators.projection import ensure_parallelism

DEFAULT_TRAINING_PAGES = 2500


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, with one block per line.

    Character references are decoded and whitespace within a block is collapsed to single spaces.
    Null or empty ``html``, or a page without an article, produces an empty string. Malformed markup
    is parsed on a best-effort basis. Pages are processed independently, so duplicate rows and null
    ids or URLs pass through. Other columns are ignored, and empty input produces an empty result.
    """
    projected = pages.select("page_id", "url", valid_utf8_text("html"))
    extract = partial(_extract_batches, model or default_extractor())
    return ensure_parallelism(projected, "page_id").mapInArrow(
        extract, projected.schema
    )


def train_extractor(
    labeled_pages: Iterable[str], *, trees: int = 60, depth: int = 6
) -> BoostedTrees:
    """Train a node classifier on pages whose main text blocks are labeled with ``data-main``."""
    forest = dom.parse_pages(labeled_pages)
    contains_main_text = forest.below(forest.marked * forest.has("text")) > 0
    return boosting.fit(
        compute_node_features(forest), contains_main_text, trees=trees, depth=depth
    )


@cache
def default_extractor() -> BoostedTrees:
    """Return a model trained on common page layouts, for crawls with no labeled pages."""
    return train_extractor(generate_labeled_pages(DEFAULT_TRAINING_PAGES))


def decode(forest: dom.DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which every selected node's ancestors are selected.

    Scores are computed bottom-up: a node's score is its log odds plus any positive child scores.
    """
    scores = log_odds.tolist()
    parents = forest.parent.tolist()
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    return forest.above(np.array(scores) <= 0) == 0


def predict_main_texts(model: BoostedTrees, pages: Iterable[str]) -> list[str]:
    """Return the main text of each page in a batch."""
    forest = dom.parse_pages(pages)
    is_selected = decode(forest, model.log_odds(compute_node_features(forest)))
    # A page containing only links has no article, regardless of its score.
    is_prose = np.array(list(map(len, forest.texts))) > 2 * forest.link_chars
    is_selected &= forest.above(forest.below(is_prose)) > 0
    text_nodes = np.flatnonzero(is_selected & forest.has("text"))
    lines = [forest.texts[node] for node in text_nodes]
    page_offsets = [*np.searchsorted(text_nodes, forest.roots), len(text_nodes)]
    return ["\n".join(lines[start:end]) for start, end in pairwise(page_offsets)]


def _extract_batches(
    model: BoostedTrees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text"):
        texts = pa.array(
            predict_main_texts(model, batch["text"].to_pylist()), batch["text"].type
        )
        yield batch.drop_columns("text").append_column("text", texts)
