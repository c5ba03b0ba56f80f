"""Executor-side text scoring: route each block's bigrams to grid cells, then sum scores per document."""

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

from tallyworks.llm import arrays
from tallyworks.llm import bigram_grid as grid
from tallyworks.llm.bigram_grid import BLOCK_BYTES, ROLES, Batches
from tallyworks.llm.bigram_training import (
    GlobalCounts,
    SamplerConfig,
    parent_probabilities,
)
from tallyworks.llm.corpus import DOC_KEY

# Log probabilities are summed as integer multiples of this unit, so sums are order-independent.
FIXED_POINT_UNIT = 2.0**-30
SUM_COLUMNS = ("tokens", "known", "base", "score")
# A run records one document's token count within one cell.
_RUN_DTYPE = np.dtype([("doc", "i8"), ("variant", "i4"), ("tokens", "i4")])
_SCORE_DTYPE = np.dtype(
    [*_RUN_DTYPE.descr, ("known", "i4"), ("base", "i8"), ("score", "i8")]
)


def request(side: int, copies: np.ndarray, batches: Batches) -> Batches:
    """Build scoring requests that route each block's bigrams to one replica of their cell.

    ``copies`` holds the replica count per cell. Cells with no replicas are skipped.
    """
    task_offsets = arrays.counts_to_offsets(copies)
    for batch in arrays.slices(batches, "text", BLOCK_BYTES):
        context, word, row_idx = grid.extract_bigrams(batch["text"])
        cells = grid.assign_bigram_cells(context, word, side)
        request_idx = np.flatnonzero((copies > 0)[cells])
        request_idx = request_idx[np.argsort(cells[request_idx], kind="stable")]
        cells = cells[request_idx].astype(np.int64)
        row_idx = row_idx[request_idx]
        cell_starts = arrays.find_run_starts(cells)
        run_starts = arrays.find_run_starts(cells * len(batch) + row_idx)
        cell_offsets = np.append(cell_starts, len(request_idx))
        target_cells = cells[cell_starts]
        doc_ids, variants = (batch[name].to_numpy() for name in DOC_KEY)
        run_lengths = np.diff(run_starts, append=len(request_idx))
        runs = np.rec.fromarrays(
            [doc_ids[row_idx[run_starts]], variants[row_idx[run_starts]], run_lengths],
            _RUN_DTYPE,
        )
        block_id = int(arrays.mix64(doc_ids.view(np.uint64)).sum() >> 1)
        yield pa.record_batch(
            {
                "task": (
                    task_offsets[target_cells] + block_id % copies[target_cells]
                ).astype(np.int32),
                "block": np.full(len(target_cells), block_id),
                "pairs": arrays.to_binary_array(
                    grid.hash_bigrams(context, word)[request_idx], cell_offsets
                ),
                "runs": arrays.to_binary_array(
                    runs, np.searchsorted(run_starts, cell_offsets)
                ),
            }
        )


def scoring_inputs(samples: Iterable[int]) -> list[str]:
    """Return the names of the model arrays that :func:`answer` reads."""
    static_names = [
        role + suffix for role in ROLES for suffix in ("", "_tokens", "_customers")
    ]
    sampled_names = ("tables", "context_tables", "word_tables", "parent_tables")
    return [
        "customers",
        *static_names,
        *[f"{name}{iteration}" for name in sampled_names for iteration in samples],
    ]


def answer(
    sampler: SamplerConfig, samples: dict[int, GlobalCounts], batches: Batches
) -> Batches:
    """Load a cell's model and sum the scores for each requested run. Model rows must come first."""
    model_batches = []
    for batch in batches:
        model_batches.append(batch.slice(0, len(batch) - batch["cell"].null_count))
        if batch["cell"].null_count:
            break
    else:
        return
    bigram_hashes, scores = _compute_bigram_log_probs(
        grid.unpack_arrays(model_batches)[1], sampler, samples
    )
    for request_batch in arrays.slices(
        chain([batch.slice(len(model_batches[-1]))], batches), "pairs", BLOCK_BYTES
    ):
        request_hashes = arrays.to_byte_buffers(request_batch["pairs"])[0].view(
            np.uint64
        )
        order = np.argsort(request_hashes)
        bigram_idx = np.empty(len(request_hashes), np.intp)
        bigram_idx[order] = np.searchsorted(bigram_hashes, request_hashes[order])
        data, offsets = arrays.to_byte_buffers(request_batch["runs"])
        runs = data.view(_RUN_DTYPE)
        sums = np.add.reduceat(
            scores.take(bigram_idx, axis=0),
            arrays.counts_to_offsets(runs["tokens"])[:-1],
        )
        partial_scores = np.rec.fromarrays(
            [*[runs[name] for name in _RUN_DTYPE.names], *sums.T], _SCORE_DTYPE
        )
        packed = arrays.to_binary_array(partial_scores, offsets // _RUN_DTYPE.itemsize)
        yield pa.record_batch({"block": request_batch["block"], "sums": packed})


def add_up(batches: Batches) -> Batches:
    """Pre-aggregate cell scores by document. A document spanning batches yields one row per batch."""
    for batch in batches:
        partial_scores = arrays.to_byte_buffers(batch["sums"])[0].view(_SCORE_DTYPE)
        table = pa.table(
            {
                name: np.ascontiguousarray(partial_scores[name])
                for name in _SCORE_DTYPE.names
            }
        )
        aggregated = table.group_by(DOC_KEY, use_threads=False).aggregate(
            [(name, "sum") for name in SUM_COLUMNS]
        )
        yield from aggregated.rename_columns([*DOC_KEY, *SUM_COLUMNS]).to_batches()


def _compute_bigram_log_probs(
    model: dict, sampler: SamplerConfig, samples: dict[int, GlobalCounts]
) -> tuple[np.ndarray, ...]:
    """Return a cell's sorted bigram hashes and a row of scores for each.

    Each row holds an in-vocabulary flag and the fixed-point unigram and bigram log10 probabilities.
    """
    context_idx, mean_probs = model["context"], 0.0
    for iteration, global_counts in samples.items():
        bigram_counts = model["customers"], model[f"tables{iteration}"]
        context_counts = (
            model["context_customers"][context_idx],
            model[f"context_tables{iteration}"][context_idx],
        )
        parent_probs = parent_probabilities(model, sampler, iteration, global_counts)
        mean_probs += sampler.contexts.predict(
            bigram_counts, context_counts, parent_probs
        ) / len(samples)
    word_counts = model["word_customers"][model["word"]]
    unigram_probs = (word_counts + 1) / (
        global_counts.tokens + global_counts.vocabulary + 1
    )
    log_probs = [
        np.rint(np.log10(probs) / FIXED_POINT_UNIT).astype(np.int64)
        for probs in (unigram_probs, mean_probs)
    ]
    bigram_hashes = grid.hash_bigrams(
        *[model[f"{role}_tokens"].view(np.uint64)[model[role]] for role in ROLES]
    )
    order = np.argsort(bigram_hashes)
    return bigram_hashes[order], np.column_stack([word_counts > 0, *log_probs]).take(
        order, axis=0
    )
