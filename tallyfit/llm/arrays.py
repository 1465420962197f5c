"""Flat-array helpers for texts, words and ranges, used to process Arrow batches on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyfit.operators.batchwise import (
    SPLITMIX_MULTIPLIER_1,
    SPLITMIX_INCREMENT,
    SPLITMIX_MULTIPLIER_2,
    get_parent_indices,
)

# Approximate amount of text a task processes at a time, to bound memory usage.
BATCH_BYTES = 2 * 2**20


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list. Nulls have length 0."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item of each, is less than ``limit``."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into smaller batches using ``slices_by_size``."""
    return (batch[row_slice] for row_slice in slices_by_size(sizes, limit))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to at least ``min_bytes`` each. The last batch may be smaller, but none is empty."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            merged = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield merged
    if pending:
        yield pa.concat_batches(pending)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and offsets of a string array, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array as a zero-copy view of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including the end offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1).copy()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into a flat array of their indices, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_length``. Return each chunk's parent range index, start and length."""
    n_chunks = -(-lengths // max_length)
    parents = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_offsets = (
        expand_ranges(np.zeros(len(starts), np.int64), n_chunks) * max_length
    )
    return (
        parents,
        starts[parents] + chunk_offsets,
        np.minimum(lengths[parents] - chunk_offsets, max_length),
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets using 64-bit arithmetic. The last offset must be ``len(values)``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= np.uint64(SPLITMIX_MULTIPLIER_1)
    values ^= values >> 27
    values *= np.uint64(SPLITMIX_MULTIPLIER_2)
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine 64-bit values element-wise into one 64-bit hash per position."""
    for other in others:
        hashes = hashes * np.uint64(SPLITMIX_INCREMENT) + other
    return mixed(hashes)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order. Each word has a ``vocabulary`` index and a row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = get_lengths(tokens.flatten()) > 0
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        rows = get_parent_indices(tokens)[is_word]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows,
            rows.searchsorted(np.arange(len(texts) + 1)),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word that is stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.codes)
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word, truncated at the end of its text."""
        hashes = np.concatenate(
            [self.vocabulary_hashes()[self.codes], np.zeros(width, np.uint64)]
        )
        remaining = self.remaining()
        return combine_hashes(
            *(hashes[i : i + len(remaining)] * (remaining > i) for i in range(width))
        )
