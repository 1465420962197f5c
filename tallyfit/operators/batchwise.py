"""Helpers for code that runs on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
SPLITMIX_MULTIPLIER_2 = 0x94D049BB133111EB


def get_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in a list column."""
    return pc.list_parent_indices(lists).to_numpy()


def to_lists(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into a column of ``n_rows`` lists by ``row_indices``, which must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def lookup_indices(value_set: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def compute_term_frequencies(
    token_lists: pa.Array, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute term frequencies for a column of token lists, given each token's term ID (-1 if out of vocabulary).

    Returns row indices, term IDs and frequencies for each (row, term) pair that occurs, sorted by row and term.
    Frequencies are relative to all tokens in the row, including out-of-vocabulary ones.
    """
    token_rows = get_parent_indices(token_lists)
    in_vocab = term_ids >= 0
    n_terms = int(term_ids.max(initial=0)) + 1
    pair_keys, counts = np.unique(
        token_rows[in_vocab] * n_terms + term_ids[in_vocab], return_counts=True
    )
    row_indices, pair_term_ids = np.divmod(pair_keys, n_terms)
    return row_indices, pair_term_ids, counts / np.bincount(token_rows)[row_indices]


def splitmix_uniform(hashes: np.ndarray, sample_index: int) -> np.ndarray:
    """Return the ``sample_index``-th uniform value in [0, 1) per 64-bit hash. Deterministic across task retries."""
    state = hashes.view(np.uint64) + np.uint64(
        (sample_index + 1) * SPLITMIX_INCREMENT % 2**64
    )
    state = (state ^ (state >> 30)) * np.uint64(SPLITMIX_MULTIPLIER_1)
    state = (state ^ (state >> 27)) * np.uint64(SPLITMIX_MULTIPLIER_2)
    return ((state ^ (state >> 31)) >> 11) / 2.0**53


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``batch_size`` rows. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        pending = pa.concat_batches([*remainder, batch])
        aligned_rows = pending.num_rows // batch_size * batch_size
        yield from (
            pending.slice(start, batch_size)
            for start in range(0, aligned_rows, batch_size)
        )
        remainder = (
            [pending.slice(aligned_rows)] if aligned_rows < pending.num_rows else []
        )
    yield from remainder


def deduplicate_batch(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """Deduplicate a batch by ``key``, keeping the first occurrence."""
    return batch.take(pc.index_in(batch[key].unique(), batch[key]))
