"""Shingle sets and fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.arrays import Words, combine_hashes, mixed, run_start_mask

EMPTY_BIN = np.iinfo(np.uint64).max
# Number of random low bits in a sketch entry. The high bits store the index of the pass that filled it.
VALUE_BITS = 48
# Maximum number of hashes computed at once when several passes are batched together.
DRAWS_PER_BATCH = 2**17


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles as a flat array and offsets.

    Only ASCII letters are lowercased. A text shorter than ``width`` words forms a single shingle, or none if
    it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    is_shingle_start = (words.remaining() >= width) | run_start_mask(words.rows)
    shingles = words.window_hashes(width)[is_shingle_start]
    rows = words.rows[is_shingle_start]
    text_indices = np.arange(len(texts) + 1)
    for start, end in pairwise(rows.searchsorted(text_indices).tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles) | run_start_mask(rows)
    return shingles[is_distinct], rows[is_distinct].searchsorted(text_indices)


def fast_sketches(elements: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """Compute a sketch with ``bins`` entries for each set.

    Two sketches match in a given bin with probability equal to the Jaccard similarity of their sets.

    In each of the first ``bins`` passes, every element is hashed to a bin and a value; a bin keeps the minimum
    value from the earliest pass that hits it. Each of the next ``bins`` passes assigns all elements to one bin,
    which guarantees that every bin of a non-empty set is filled. Match counts are as concentrated as with
    independent hash functions, but a set exits early once its sketch is full, after one pass for a large set.
    """
    sketches = np.full((len(offsets) - 1, bins), EMPTY_BIN)
    active_rows = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)[active_rows]
    next_pass = 0
    while len(active_rows):
        n_passes = max(
            1,
            min(next_pass // 2, DRAWS_PER_BATCH // len(elements), 2 * bins - next_pass),
        )
        passes = np.arange(next_pass, next_pass + n_passes, dtype=np.uint64)[:, None]
        hashes = mixed(elements + mixed(passes + 1))
        bin_ids = (hashes & 0xFFFFFFFF) * np.uint64(bins) >> 32
        indices = np.where(passes < bins, bin_ids, passes - bins).view(
            np.int64
        ) + np.repeat(active_rows * bins, sizes)
        np.minimum.at(
            sketches.ravel(),
            indices.ravel(),
            (passes << VALUE_BITS | hashes >> (64 - VALUE_BITS)).ravel(),
        )
        next_pass += n_passes
        has_empty = sketches[active_rows].max(axis=1) == EMPTY_BIN
        elements = elements[np.repeat(has_empty, sizes)]
        active_rows = active_rows[has_empty]
        sizes = sizes[has_empty]
    return sketches


def band_hashes(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Split each sketch into equally sized bands and return one LSH bucket hash per band."""
    coordinates = np.moveaxis(sketches.reshape(len(sketches), bands, -1), 2, 0)
    return combine_hashes(*coordinates, np.arange(bands, dtype=np.uint64))
