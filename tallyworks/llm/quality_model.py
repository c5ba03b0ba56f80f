"""A quality classifier: a factorisation machine over hashed words, structure and metadata.

Each structural statistic is encoded as both a continuous feature and an order-of-magnitude bin.
Feature interactions let the model learn, for example, that a high symbol ratio is acceptable
alongside some words but not others.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyworks.llm import arrays, factorization
from tallyworks.llm.corpus import text_or_empty
from tallyworks.llm.factorization import FactorizationMachine, SparseRows
from tallyworks.llm.steps import store
from tallyworks.operators.projection import ensure_parallelism
from tallyworks.operators.windows import top_n_per_group

NUM_WORD_FEATURES = 2**16
NUM_METADATA_FEATURES = 2**12
# The fraction of a text's bytes in each class is a structural statistic.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>",
    b"!?",
    b".,;:",
    b"\n",
    b" \t",
)
_NUM_STATISTICS = len(BYTE_CLASSES) + 4
_NUM_MAGNITUDE_BINS = 20
NUM_FEATURES = (
    NUM_WORD_FEATURES
    + NUM_METADATA_FEATURES
    + _NUM_STATISTICS * (_NUM_MAGNITUDE_BINS + 1)
)
# Scales a ratio of a few percent to roughly the magnitude of the other features.
_RATIO_SCALE = 4


@dataclass(frozen=True)
class QualityModel:
    """A fitted, fixed-size factorisation ``machine`` and the ``metadata`` columns it uses."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1 for its full text.

        Null text is treated as empty, and null metadata as a separate category. Identical inputs
        get identical scores. Other columns are ignored; empty input returns an empty result.
        """
        inputs = ensure_parallelism(_select_model_inputs(docs, self.metadata), "doc_id")
        return inputs.mapInArrow(
            partial(_score_batches, self.machine), "doc_id bigint, score double"
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 20_000,
    rank: int = 8,
    epochs: int = 2,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    Only their features are collected to the driver. Null ids and labels other than 0 or 1 are
    dropped. Multiple labels for an id are averaged, and documents are deduplicated by id. Numeric
    ``metadata`` is binned by order of magnitude. With no training examples, every score is 0.5.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1) & F.isnotnull("doc_id"))
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg(label_col).alias("label"))
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        max_examples
    )
    labelled = _select_model_inputs(docs, metadata).join(
        F.broadcast(store(sample, "examples")), "doc_id"
    )
    examples = top_n_per_group(
        labelled, ["doc_id"], [F.xxhash64("text", "metadata")], 1
    ).mapInArrow(
        _featurize_batches,
        "doc_id bigint, label double, feature array<int>, value array<float>",
    )
    table = examples.toArrow().sort_by("doc_id")
    indices, values = (table[name].combine_chunks() for name in ("feature", "value"))
    offsets = arrays.counts_to_offsets(indices.value_lengths().to_numpy())
    rows = SparseRows(
        indices.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    machine = factorization.fit(
        rows,
        table["label"].to_numpy(),
        NUM_FEATURES,
        rank=rank,
        epochs=epochs,
        seed=seed,
    )
    return QualityModel(machine, tuple(metadata))


def features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse features from texts and hashed metadata. Word features have unit L2 norm."""
    data, offsets = arrays.to_byte_buffers(texts)
    words, word_offsets = arrays.word_hashes(arrays.lower_ascii(data), offsets)
    lengths = np.diff(word_offsets)
    row_ids = np.arange(len(texts))
    word_row = arrays.group_indices(lengths)
    keys = word_row * NUM_FEATURES + (words % NUM_WORD_FEATURES).view(np.int64)
    keys, term_counts = np.unique(keys, return_counts=True)
    row = keys // NUM_FEATURES

    adjacent_repeats = word_row[1:][
        (words[1:] == words[:-1]) & (word_row[1:] == word_row[:-1])
    ]
    distinct, singletons = row, row[term_counts == 1]
    word_stats = [
        np.bincount(rows, minlength=len(texts))
        for rows in (distinct, singletons, adjacent_repeats)
    ]
    ratios = np.column_stack(
        [
            _count_byte_classes(data, offsets)
            / np.maximum(np.diff(offsets), 1)[:, None],
            np.column_stack([*word_stats, lengths > 0])
            / np.maximum(lengths, 1)[:, None],
        ]
    )
    magnitude = np.minimum(
        -np.log2(np.maximum(ratios, 1e-9)), _NUM_MAGNITUDE_BINS - 1
    ).astype(int)
    bin_ids = (
        NUM_WORD_FEATURES
        + NUM_METADATA_FEATURES
        + np.arange(_NUM_STATISTICS) * _NUM_MAGNITUDE_BINS
        + magnitude
    )
    metadata_ids = NUM_WORD_FEATURES + metadata.flatten().to_numpy().reshape(
        len(texts), -1
    )
    ratio_ids = np.broadcast_to(
        np.arange(NUM_FEATURES - _NUM_STATISTICS, NUM_FEATURES), ratios.shape
    )
    extra_keys = (
        row_ids[:, None] * NUM_FEATURES + np.hstack([metadata_ids, bin_ids, ratio_ids])
    ).ravel()
    extra_values = np.hstack(
        [np.ones(metadata_ids.shape), np.ones(ratios.shape), _RATIO_SCALE * ratios**0.5]
    )

    insert_idx = np.searchsorted(keys, extra_keys)
    keys = np.insert(keys, insert_idx, extra_keys)
    values = np.insert(
        np.sqrt(term_counts / lengths[row]), insert_idx, extra_values.ravel()
    ).astype(np.float32)
    row_offsets = arrays.counts_to_offsets(np.bincount(keys // NUM_FEATURES))
    return SparseRows((keys % NUM_FEATURES).astype(np.int32), values, row_offsets)


def _count_byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    num_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(members)] = class_id
    num_texts = len(offsets) - 1
    keys = (
        np.repeat(np.arange(num_texts) * num_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    return np.bincount(keys, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )[:, 1:]


def _select_model_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(F.asinh(value))
        return F.pmod(F.xxhash64(F.lit(name), value), F.lit(NUM_METADATA_FEATURES))

    hashed_metadata = (
        F.array(*map(hash_column, metadata)).cast("array<bigint>").alias("metadata")
    )
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty(), hashed_metadata)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text"):
        indices, values, offsets = features(batch["text"], batch["metadata"])
        list_arrays = [
            arrays.to_list_array(flat, offsets) for flat in (indices, values)
        ]
        names = ["doc_id", "label", "feature", "value"]
        yield pa.record_batch([batch["doc_id"], batch["label"], *list_arrays], names)


def _score_batches(
    machine: FactorizationMachine, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text"):
        score = machine.probabilities(features(batch["text"], batch["metadata"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": score})
