"""Task-side functions for counting bigrams and Gibbs sampling their seating arrangement.

Each token has an *owner* cell that aggregates the partial counts from the cells in its grid row and
column. Arrays whose names start with ``sent`` are shuffled to owner cells, and a numeric suffix is
the sampler iteration that an array belongs to. ``own`` holds the current cell's arrays by name, and
``turn`` is the iteration number.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyworks.llm import arrays
from tallyworks.llm import bigram_grid as grid
from tallyworks.llm.bigram_grid import BLOCK_BYTES, ROLES, Batches
from tallyworks.llm.seating import (
    PitmanYorPrior,
    Seating,
    init_seating,
    resample_seating,
)

_COUNT_DTYPES = {"context": np.uint64, "word": np.uint64, "customers": np.int32}
_MERGE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class SamplerConfig:
    """Priors for both model levels and the chain length. Each iteration runs ``sweeps`` sweeps."""

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.85, strength=20.0)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.6, strength=20.0)
    burn_in: int = 1
    samples: int = 2
    sweeps: int = 2
    seed: int = 0


class GlobalCounts(NamedTuple):
    """Corpus-wide counts of training tokens, distinct tokens, context tables and parent tables."""

    tokens: int = 0
    vocabulary: int = 0
    tables: int = 0
    parent_tables: int = 0


def count(side: int, batches: Batches) -> Batches:
    """Count each block's bigrams and group them by cell. Held-out bigrams add no customers."""
    cell_bits = (side**2).bit_length()
    for batch in arrays.slices(batches, "text", BLOCK_BYTES):
        context, word, row = grid.extract_bigrams(batch["text"])
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)[row]
        cells = grid.assign_bigram_cells(context, word, side)
        # Keep equal contexts adjacent within a cell so that the shuffle data compresses better.
        bigram_key = context << 48 | grid.hash_bigrams(context, word) >> 16
        sort_key = cells.astype(np.uint64) << 64 - cell_bits | bigram_key >> cell_bits
        counts = _sum_bigram_counts(
            sort_key, context, word, is_training.astype(np.int32)
        )
        cell_ids = grid.assign_bigram_cells(*counts[:2], side).astype(np.int64)
        starts = arrays.find_run_starts(cell_ids)
        packed = [
            arrays.to_binary_array(column, np.append(starts, len(cell_ids)))
            for column in counts
        ]
        loads = np.bincount(cells)[cell_ids[starts]]
        yield pa.record_batch(
            [cell_ids[starts], loads, *packed], ["cell", "load", *_COUNT_DTYPES]
        )


def gather(side: int, batches: Batches) -> Batches:
    """Merge a cell's counts, encoding each bigram as indices into the sorted tokens of each role."""
    cell, load, parts = None, 0, []
    for batch in arrays.slices(batches, "word", BLOCK_BYTES):
        cell = batch["cell"][0].as_py()
        load = load + batch["load"].to_numpy().sum()
        parts.append(
            [
                arrays.to_byte_buffers(batch[name])[0].view(_COUNT_DTYPES[name])
                for name in _COUNT_DTYPES
            ]
        )
        merged_size, *pending_sizes = (len(part[0]) for part in parts)
        if sum(pending_sizes) > max(merged_size, _MERGE_BATCH_SIZE):
            parts = [_merge_bigram_counts(parts)]
    if not parts:
        return

    *tokens, customers = _merge_bigram_counts(parts)
    own = {"customers": customers, "load": np.array([load])}
    for role, values in zip(ROLES, tokens, strict=True):
        own[f"{role}_tokens"], own[role] = np.unique(values, return_inverse=True)
        owners, sizes = np.unique(
            grid.assign_owner_cells(own[f"{role}_tokens"], side), return_counts=True
        )
        own |= {
            f"{role}_homes": owners,
            f"{role}_cuts": arrays.counts_to_offsets(sizes),
        }
        for name, metadata in (
            ("senders", np.full(len(owners), cell)),
            ("sizes", sizes),
        ):
            unit_offsets = np.arange(len(owners) + 1)
            yield grid.pack_parts(
                f"sent_{role}_{name}", metadata, unit_offsets, owners, cell
            )
        yield _pack_for_owner_cells(cell, own, role, "tokens", own[f"{role}_tokens"])
    yield from _emit_partial_sums(
        cell, own, customers=customers, tables0=init_seating(customers).tables
    )
    yield from grid.pack_arrays(cell, **own)


def resampling_inputs(turn: int) -> list[str]:
    """Return the names of the arrays that :func:`reseat` reads."""
    state_names = ("tables", "sizes", "context_tables", "word_tables", "parent_tables")
    static_names = [
        role + suffix for role in ROLES for suffix in ("", "_homes", "_cuts")
    ]
    return ["customers", *static_names, *[f"{name}{turn - 1}" for name in state_names]]


def reseat(
    sampler: SamplerConfig, turn: int, before: GlobalCounts, batches: Batches
) -> Batches:
    """Resample a cell's seating and send the updated table counts to the owner cells."""
    cell, own = grid.unpack_arrays(batches)
    if not own:
        return
    prev_iteration = turn - 1
    seating = init_seating(own["customers"])
    if prev_iteration:
        seating = Seating(own[f"tables{prev_iteration}"], own[f"sizes{prev_iteration}"])
    tables, sizes = resample_seating(
        seating,
        own["context"],
        own[f"context_tables{prev_iteration}"],
        parent_probabilities(own, sampler, prev_iteration, before),
        sampler.contexts,
        sampler.sweeps,
        np.random.default_rng([sampler.seed, turn, cell, 1]),
    )
    yield from _emit_partial_sums(cell, own, **{f"tables{turn}": tables})
    yield from grid.pack_arrays(
        cell, **{f"tables{turn}": tables, f"sizes{turn}": sizes}
    )


def aggregation_inputs(turn: int) -> list[str]:
    """Return the names of the arrays that :func:`total` reads."""
    names = ("senders", "sizes", "tokens", *_aggregated_array_names(turn))
    return [f"sent_{role}_{name}" for role in ROLES for name in names]


def total(
    sampler: SamplerConfig, turn: int, before: GlobalCounts | None, batches: Batches
) -> Batches:
    """Sum an owner cell's counts per token, sample the parent seating and send the totals back."""
    owner, received = grid.unpack_arrays(batches)
    for role in ROLES if received else ():
        _, token_idx = np.unique(received[f"sent_{role}_tokens"], return_inverse=True)
        totals = {
            f"{role}_{name}": np.bincount(
                token_idx, received[f"sent_{role}_{name}"]
            ).astype(np.int64)
            for name in _aggregated_array_names(turn)
        }
        if role == "word":
            child_tables = totals[f"word_tables{turn}"]
            rng = np.random.default_rng([sampler.seed, turn, owner, 2])
            parent_tables = totals[f"parent_tables{turn}"] = _sample_parent_seating(
                child_tables, sampler, before, rng
            )
            num_tokens = totals["word_customers"].sum()
            counts = GlobalCounts(
                num_tokens,
                np.count_nonzero(child_tables),
                child_tables.sum(),
                parent_tables.sum(),
            )
            yield from grid.pack_arrays(owner, census=np.array(counts))
        offsets = arrays.counts_to_offsets(received[f"sent_{role}_sizes"])
        for name, values in totals.items():
            if turn == 0 or not name.endswith("customers"):
                yield grid.pack_parts(
                    name,
                    values[token_idx],
                    offsets,
                    received[f"sent_{role}_senders"],
                    owner,
                )


def parent_probabilities(
    own: dict, sampler: SamplerConfig, turn: int, global_counts: GlobalCounts
) -> np.ndarray:
    """Return the parent (unigram) probability of the word in each of a cell's bigrams."""
    word_counts = own[f"word_tables{turn}"], own[f"parent_tables{turn}"]
    restaurant_counts = global_counts.tables, global_counts.parent_tables
    return sampler.parent.predict(
        word_counts, restaurant_counts, 1 / (global_counts.vocabulary + 1)
    )[own["word"]]


def _aggregated_array_names(turn: int) -> tuple[str, str]:
    return "customers", f"tables{turn}"


def _sum_bigram_counts(
    sort_key: np.ndarray, context: np.ndarray, word: np.ndarray, customers: np.ndarray
) -> list[np.ndarray]:
    """Sort by ``sort_key`` and sum the customer counts of adjacent records for the same bigram."""
    order = np.argsort(sort_key)
    context, word = context[order], word[order]
    starts = arrays.find_run_starts(grid.hash_bigrams(context, word))
    counts = np.add.reduceat(customers[order], starts, dtype=customers.dtype)
    return [context[starts], word[starts], counts]


def _merge_bigram_counts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Merge partial counts into one record per bigram, ordered by context."""
    context, word, customers = map(np.concatenate, zip(*parts, strict=True))
    merged = _sum_bigram_counts(
        grid.hash_bigrams(context, word), context, word, customers.astype(np.int64)
    )
    order = np.argsort(
        merged[0] >> 32 << 32 | np.arange(len(merged[0]), dtype=np.uint64)
    )
    return [column[order] for column in merged]


def _pack_for_owner_cells(
    cell: int, own: dict, role: str, name: str, values: np.ndarray
) -> pa.RecordBatch:
    offsets = own[f"{role}_cuts"]
    owners = own[f"{role}_homes"]
    return grid.pack_parts(f"sent_{role}_{name}", values, offsets, owners, cell)


def _emit_partial_sums(cell: int, own: dict, **per_bigram: np.ndarray) -> Batches:
    for role in ROLES:
        for name, values in per_bigram.items():
            yield _pack_for_owner_cells(
                cell, own, role, name, np.bincount(own[role], values).astype(np.int64)
            )


def _sample_parent_seating(
    customers: np.ndarray,
    sampler: SamplerConfig,
    before: GlobalCounts | None,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the parent's table counts from scratch, as its customers (the child tables) change."""
    seating = init_seating(customers)
    if not before:
        return seating.tables
    uniform_probs = np.full(len(customers), 1 / (before.vocabulary + 1))
    restaurant_idx = np.zeros_like(customers)
    total_tables = np.array([before.parent_tables])
    return resample_seating(
        seating,
        restaurant_idx,
        total_tables,
        uniform_probs,
        sampler.parent,
        sampler.sweeps,
        rng,
    ).tables
