"""2D partitioning of a bigram model into a square grid of cells, with one task per cell.

A bigram's context hash determines its grid row and its word hash determines its grid column. This
limits skew by spreading a frequent word across one row and one column, but no further. Tasks
exchange packed arrays because the overhead of one Spark row per token would exceed the cost of
the computation itself.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyworks.llm import arrays

Batches = Iterator[pa.RecordBatch]

# Schema for a cell's named arrays of non-negative integers, with one row per chunk.
ARRAYS_SCHEMA = "cell bigint, name string, part bigint, dtype string, data binary"
ROLES = ("context", "word")
# End-of-text token, also used as the context of a text's first word.
END_TOKEN = np.uint64(0)
# Bytes of text tokenized per block. Each block emits one row per destination cell.
BLOCK_BYTES = 2**22
_VALUES_PER_PART = 2**13


class Bigrams(NamedTuple):
    """Parallel arrays of each token's ``context`` hash, ``word`` hash and source ``row`` index."""

    context: np.ndarray
    word: np.ndarray
    row: np.ndarray


def extract_bigrams(texts: pa.Array) -> Bigrams:
    """Extract hashed bigrams after lowercasing ASCII letters and appending ``END_TOKEN`` to each text."""
    data, offsets = arrays.to_byte_buffers(texts)
    words, word_offsets = arrays.word_hashes(arrays.lower_ascii(data), offsets)
    tokens = np.insert(words, word_offsets[1:], END_TOKEN)
    return Bigrams(
        np.roll(tokens, 1), tokens, arrays.group_indices(np.diff(word_offsets) + 1)
    )


def hash_bigrams(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Compute the hash that identifies each bigram within its cell."""
    return arrays.mix64(context) ^ word


def assign_bigram_cells(
    context: np.ndarray, word: np.ndarray, width: int
) -> np.ndarray:
    """Return each bigram's cell ID, using the smallest dtype for faster sorting."""
    return (_grid_index(context, width) * width + _grid_index(word, width)).astype(
        np.min_scalar_type(width**2)
    )


def assign_owner_cells(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return the ID of the cell that aggregates each token's counts.

    Within a grid row or column, cell IDs are non-decreasing in the token hash.
    """
    return (_grid_index(tokens, width) * width + ((tokens >> 32) * width >> 32)).view(
        np.int64
    )


def pack_arrays(cell: int, **named_arrays: np.ndarray) -> Batches:
    """Serialize named arrays into rows of ``ARRAYS_SCHEMA``."""
    for name, values in named_arrays.items():
        offsets = np.append(
            np.arange(0, max(len(values), 1), _VALUES_PER_PART), len(values)
        )
        yield pack_parts(name, values, offsets, cell, np.arange(len(offsets) - 1))


def pack_parts(
    name: str,
    values: np.ndarray,
    offsets: np.ndarray,
    cell: np.ndarray | int,
    part: np.ndarray | int,
) -> pa.RecordBatch:
    """Split ``values`` at ``offsets`` and serialize each chunk as one row of ``ARRAYS_SCHEMA``."""
    num_rows = len(offsets) - 1
    downcast_values = values.astype(np.min_scalar_type(values.max(initial=0)))
    return pa.record_batch(
        {
            "cell": np.full(num_rows, cell, np.int64),
            "name": pa.repeat(name, num_rows),
            "part": np.full(num_rows, part, np.int64),
            "dtype": pa.repeat(downcast_values.dtype.str, num_rows),
            "data": arrays.to_binary_array(downcast_values, offsets),
        }
    )


def unpack_arrays(
    batches: Iterable[pa.RecordBatch],
) -> tuple[int | None, dict[str, np.ndarray]]:
    """Deserialize one cell's rows and return its ID and named arrays, cast to int64."""
    cell, parts_by_name = None, defaultdict(dict)
    for batch in batches:
        for row in batch.select(["cell", "name", "part", "dtype", "data"]).to_pylist():
            cell = row["cell"]
            parts_by_name[row["name"]][row["part"]] = np.frombuffer(
                row["data"], row["dtype"]
            )
    return cell, {
        name: np.concatenate([parts[part] for part in sorted(parts)]).astype(np.int64)
        for name, parts in parts_by_name.items()
    }


def _grid_index(tokens: np.ndarray, width: int) -> np.ndarray:
    return (tokens & 2**32 - 1) * width >> 32
