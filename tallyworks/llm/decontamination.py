"""Detect and drop documents that contain exact or approximate matches of benchmark items.

The benchmark is indexed in blocks of bounded size. Each block is sent to all tasks for one scan of
the corpus (see :mod:`tallyworks.llm.qgram_filter`), so only the matches are shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import arrays
from tallyworks.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    wrap_rows_with_key,
    valid_utf8_text,
)
from tallyworks.llm.qgram_filter import QGramIndex, MatchTolerance
from tallyworks.llm.steps import store, with_offset
from tallyworks.operators.projection import ensure_parallelism

# A block's index is about 100 times this size, plus the overflow from the block's last item.
BLOCK_CHARS = 10**6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and minimum ``edits`` for each row.

    Matching ignores case and whitespace type. Null and empty texts never match, on either side.
    An item with a null id marks a document as contaminated but is not listed. Duplicate rows each
    get a result, and other columns are ignored. An empty benchmark flags no documents.
    """
    matches = _find_benchmark_matches(docs, benchmark, tolerance, block_chars)
    joined = docs.select("doc_id", *doc_key_columns()).join(matches, DOC_KEY, "left")
    item_ids = F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids")
    return joined.select(
        "doc_id", F.isnotnull("edits").alias("contaminated"), item_ids, "edits"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    matches = _find_benchmark_matches(docs, benchmark, tolerance, block_chars)
    return wrap_rows_with_key(docs).join(matches, DOC_KEY, "left_anti").select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int
) -> DataFrame:
    texts = ensure_parallelism(
        docs.select(*doc_key_columns(), valid_utf8_text()), "doc"
    )
    block_matches = []
    for items in _blocks(benchmark, block_chars):
        index = QGramIndex(items["text"].combine_chunks(), tolerance)
        search = partial(_search_batches, index, items["item_id"].combine_chunks())
        matches = texts.mapInArrow(
            search, f"{DOC_KEY_SCHEMA}, item_id bigint, edits int"
        )
        block_matches.append(store(matches, "benchmark-matches"))
    matches = reduce(lambda acc, df: acc.union(df), block_matches)
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return store(
        matches.groupBy(*DOC_KEY).agg(item_ids, F.min("edits").alias("edits")), "leaks"
    )


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Collect the distinct benchmark items to the driver one block at a time."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_utf8_text()
    ).distinct()
    bucket = F.hash("text") % 64
    sort_cols = ["text", "item_id"]
    items_with_offset = with_offset(
        items, F.length("text"), within=[], band=bucket, order_by=sort_cols
    )
    items = store(
        items_with_offset.withColumn("block", F.floor(F.col("offset") / block_chars)),
        "benchmark",
    )
    for (block,) in items.select("block").distinct().collect() or [(0,)]:
        yield items.filter(F.col("block") == block).toArrow()


def _search_batches(
    index: QGramIndex, item_ids: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text", arrays.SLICE_BYTES // 2, rows=2048):
        row_idx, item_idx, edits = index.search(batch["text"])
        matches = (
            batch.select(DOC_KEY)
            .take(row_idx)
            .append_column("item_id", item_ids.take(item_idx))
        )
        yield matches.append_column("edits", pa.array(edits.astype(np.int32)))
