"""Exact substring deduplication using a distributed suffix array.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is its substring
with the smallest hash, so equal windows have equal anchors. A *piece* is a run of consecutive
windows that share an anchor.

1. Count the anchors. Windows whose anchor occurs only once are unique and skip the shuffle; in most
   corpora this covers the bulk of the text.
2. Shuffle the remaining pieces by anchor, deduplicating identical ones. This co-locates all
   occurrences of a window in one partition of the suffix array.
3. In each partition, sort the suffixes block by block with the difference-cover algorithm, and
   compare adjacent suffixes byte for byte to find the first occurrence of every window.
4. Remove every window that is not a first occurrence from its document.

Hashes only determine partitioning and never stand in for an equality check, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import arrays
from tallyworks.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    text_or_empty,
)
from tallyworks.llm.steps import Scratch, store
from tallyworks.llm.suffix_array import mark_first_occurrences
from tallyworks.operators.joins import flag_members
from tallyworks.operators.projection import ensure_parallelism

Batches = Iterator[pa.RecordBatch]

# Target size of a suffix array block. A block may exceed it to keep an anchor's pieces together.
BLOCK_BYTES = 2**17
# Skew threshold: an anchor whose distinct pieces exceed this size is split into single windows.
CROWDED_BYTES = 2**18
MAX_WINDOW_BYTES = 2**15
_STRIDE = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)


class Pieces(NamedTuple):
    """Per-piece arrays for a batch: source row, byte buffer offset, window count and anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings never cross document boundaries. Returns ``doc_id``, ``n_bytes``, the ``removed``
    spans (``start`` and exclusive ``end``) and the ``kept`` bytes for every row. ``kept`` is binary
    because a span boundary can fall inside a multi-byte character.

    Nothing is removed from null or short texts. Null ids sort last, and different texts with the
    same id are ordered by hash. Rows with the same id and text count as one document, and each gets
    the same result. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")
    texts = ensure_parallelism(
        docs.select("doc_id", *doc_key_columns(), text_or_empty()), "doc"
    )
    unique_spans = store(_find_unique_spans(texts, min_bytes), "unique-windows")
    with Scratch(docs.sparkSession, "repeats") as scratch:
        shared_pieces = texts.join(unique_spans, DOC_KEY, "left").mapInArrow(
            partial(_emit_shared_pieces, min_bytes),
            f"anchor bigint, piece binary, {DOC_KEY_SCHEMA}, at int",
        )
        pieces = _split_hot_anchors(
            scratch.store(_deduplicate_pieces(shared_pieces)), min_bytes
        )
        first_spans = (
            pieces.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_emit_first_occurrence_spans, min_bytes),
                f"{DOC_KEY_SCHEMA}, stretch bigint",
            )
        )
        first_spans = store(
            _collect_spans_by_document(first_spans, "firsts"), "first-windows"
        )
    texts_with_spans = texts.join(unique_spans, DOC_KEY, "left").join(
        first_spans, DOC_KEY, "left"
    )
    return texts_with_spans.mapInArrow(
        partial(_remove_duplicate_spans, min_bytes),
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )


def split_into_pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Pieces:
    """Split each text's windows into pieces. The boundaries depend only on that text."""
    anchor_bytes = max(length // 3 - 1, 1)
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_anchor_pos = -1
    for low in range(0, len(data) - length + 1, _STRIDE):
        hashes = arrays.window_hashes(
            data[low : low + _STRIDE + length - 1], anchor_bytes
        )
        hash_and_pos = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = arrays.reduce_windows(
            hash_and_pos, length - anchor_bytes + 1, np.minimum
        )
        change_points = arrays.find_run_starts(minimizers)
        anchor_pos = (minimizers[change_points] & _POSITION_MASK).view(np.int64)
        is_new = low + anchor_pos != prev_anchor_pos
        run_starts.append(low + change_points[is_new])
        anchors.append(hashes[anchor_pos[is_new]])
        prev_anchor_pos = low + anchor_pos[-1]
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors).view(np.int64)
    starts = np.sort(np.concatenate([run_starts, offsets[:-1]]))
    row = np.searchsorted(offsets[:-1], starts, "right") - 1
    n_windows = (
        np.minimum(np.append(starts[1:], len(data)), offsets[row + 1] - length + 1)
        - starts
    )
    row, starts, n_windows = (arr[n_windows > 0] for arr in (row, starts, n_windows))
    return Pieces(
        row,
        starts,
        n_windows,
        anchors[np.searchsorted(run_starts, starts, "right") - 1],
    )


def _find_unique_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's window spans whose anchor occurs only once in the corpus."""
    anchors = texts.select(*DOC_KEY, "text").mapInArrow(
        partial(_emit_anchors, length),
        f"anchor bigint, {DOC_KEY_SCHEMA}, stretch bigint",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("pieces"),
        *[F.min(name).alias(name) for name in (*DOC_KEY, "stretch")],
    )
    return _collect_spans_by_document(
        anchor_counts.filter(F.col("pieces") == 1), "unique"
    )


def _collect_spans_by_document(spans: DataFrame, name: str) -> DataFrame:
    """Collect each document's spans into a sorted array, whose size is bounded by the text length.

    Repartitions first because a task holds too few spans per document for partial aggregation
    to help.
    """
    partitioned = spans.select(*DOC_KEY, "stretch").repartition(*DOC_KEY)
    return partitioned.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("stretch")).alias(name)
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    earliest = F.min(F.struct(*DOC_KEY, "at")).alias("origin")
    return (
        pieces.groupBy("anchor", "piece")
        .agg(earliest)
        .select("anchor", "piece", "origin.*")
    )


def _split_hot_anchors(pieces: DataFrame, length: int) -> DataFrame:
    """Split anchors too large for a block into single windows, each keyed by its own hash."""
    anchor_sizes = pieces.groupBy("anchor").agg(F.sum(F.length("piece")).alias("bytes"))
    hot_anchors = store(
        anchor_sizes.filter(F.col("bytes") > CROWDED_BYTES), "crowded-anchors"
    )
    flagged = flag_members(pieces, hot_anchors, "anchor", "crowded")
    offset = F.col("skip")
    window = F.substring("piece", offset + 1, length)
    windows = (
        flagged.filter("crowded")
        .withColumn("skip", F.explode(F.sequence(F.lit(0), F.length("piece") - length)))
        .withColumns(
            {"anchor": F.xxhash64(window), "piece": window, "at": F.col("at") + offset}
        )
    )
    return (
        flagged.filter("NOT crowded")
        .drop("crowded")
        .unionByName(_deduplicate_pieces(windows))
    )


def _encode_spans(starts: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Pack each span's start offset in the text and its window count into one int64."""
    return starts.astype(np.int64) << 32 | n_windows


def _decode_spans(
    span_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack per-text span lists into byte buffer start offsets and window counts."""
    spans = span_lists.flatten().to_numpy()
    text_starts = np.repeat(offsets[:-1], span_lists.value_lengths().fill_null(0))
    return text_starts + (spans >> 32), spans & (2**32 - 1)


def _keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in DOC_KEY}


def _emit_anchors(length: int, batches: Batches) -> Batches:
    for batch in arrays.slices(batches, "text"):
        data, offsets = arrays.to_byte_buffers(batch["text"])
        row, start, n_windows, anchor = split_into_pieces(data, offsets, length)
        spans = _encode_spans(start - offsets[row], n_windows)
        yield pa.record_batch({"anchor": anchor, **_keys(batch, row), "stretch": spans})


def _emit_shared_pieces(length: int, batches: Batches) -> Batches:
    chunk_size = arrays.SLICE_BYTES // length
    for batch in arrays.slices(batches, "text"):
        data, offsets = arrays.to_byte_buffers(batch["text"])
        pieces = split_into_pieces(data, offsets, length)
        unique_idx = np.searchsorted(
            pieces.start, _decode_spans(batch["unique"], offsets)[0]
        )
        shared_idx = np.delete(np.arange(len(pieces.start)), unique_idx)
        for low in range(0, len(shared_idx), chunk_size):
            row, start, n_windows, anchor = (
                arr[shared_idx[low : low + chunk_size]] for arr in pieces
            )
            sizes = n_windows + length - 1
            text = arrays.to_binary_array(
                data[arrays.concat_ranges(start, sizes)],
                arrays.counts_to_offsets(sizes),
            )
            doc_pos = (start - offsets[row]).astype(np.int32)
            yield pa.record_batch(
                {"anchor": anchor, "piece": text, **_keys(batch, row), "at": doc_pos}
            )


def _blocks(batches: Batches) -> Batches:
    """Rebatch anchor-sorted pieces so that no anchor is split across blocks."""
    pending = []
    for batch in arrays.slices(batches, "piece", BLOCK_BYTES):
        block = pa.concat_batches([*pending, batch])
        last_anchor_start = arrays.find_run_starts(block["anchor"].to_numpy())[-1]
        pending = [block.slice(last_anchor_start)]
        if last_anchor_start:
            yield block.slice(0, last_anchor_start)
    yield from pending


def _emit_first_occurrence_spans(length: int, batches: Batches) -> Batches:
    for block in _blocks(batches):
        # Sort into corpus order so the first occurrence in the block is also first in the corpus.
        block = block.sort_by([(name, "ascending") for name in (*DOC_KEY, "at")])
        data, offsets = arrays.to_byte_buffers(block["piece"])
        is_window_start = np.zeros(len(data), bool)
        is_window_start[
            arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        ] = True
        starts, ends = arrays.find_true_runs(
            mark_first_occurrences(data, is_window_start, length), offsets
        )
        row = np.searchsorted(offsets, starts, "right") - 1
        doc_pos = block["at"].to_numpy()[row] + starts - offsets[row]
        yield pa.record_batch(
            {**_keys(block, row), "stretch": _encode_spans(doc_pos, ends - starts)}
        )


def _remove_duplicate_spans(length: int, batches: Batches) -> Batches:
    for batch in arrays.slices(batches, "text"):
        data, offsets = arrays.to_byte_buffers(batch["text"])
        sizes = np.diff(offsets)
        all_windows = (offsets[:-1], np.maximum(sizes - length + 1, 0))
        first_occurrences = [
            _decode_spans(batch[name], offsets) for name in ("unique", "firsts")
        ]
        toggles = np.zeros(len(data) + 1, bool)
        for starts, n_windows in (all_windows, *first_occurrences):
            toggles[starts[n_windows > 0]] ^= True
            toggles[(starts + n_windows)[n_windows > 0]] ^= True
        is_duplicate = np.concatenate(
            [np.zeros(length - 1, bool), np.logical_xor.accumulate(toggles)]
        )
        remove_mask = arrays.reduce_windows(is_duplicate[:-1], length, np.logical_or)

        starts, ends = arrays.find_true_runs(remove_mask, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        removed_before = arrays.counts_to_offsets(ends - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_bytes": sizes,
                "removed": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(
                    data[~remove_mask], offsets - removed_before
                ),
            }
        )
