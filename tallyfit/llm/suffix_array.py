"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP arrays.

These run inside a task on one shard of bytes. Induced-sort scans are vectorized over runs of filled slots.
"""

import numpy as np

from tallyfit.llm.arrays import sliding_uint64, run_start_mask

EMPTY = -1
# A scan advances by at most 2^STEP_BITS slots at a time.
STEP_BITS = 13


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte string, in lexicographic suffix order."""
    return _sort_suffixes(np.append(data.astype(np.int64) + 1, 0), 257)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix length with its ``suffix_array`` predecessor.

    If a position continues the previous position's match, its LCP is reducible: it is one less. Only irreducible
    positions are compared (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    n = len(data)
    previous = np.full(n, n)
    previous[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data.take(previous[:-1], mode="clip")
    )

    words = sliding_uint64(data)
    match_ends = np.zeros(n, np.int64)
    starts = np.flatnonzero(~is_reducible)
    pos, prev_pos = starts, previous[starts]
    while len(starts):
        difference = words[pos] ^ words[prev_pos]
        equal_bytes = np.minimum(
            np.bitwise_count(~difference & (difference - 1)) // 8,
            n - np.maximum(pos, prev_pos),
        )
        match_ends[starts] = pos + equal_bytes
        active = np.flatnonzero(equal_bytes == 8)
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(n)


def _sort_suffixes(text: np.ndarray, n_symbols: int) -> np.ndarray:
    """Build the suffix array of ``text``, which must hold symbols below ``n_symbols`` and end in a unique 0."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    text = text.astype(np.int32 if n_symbols << STEP_BITS < 2**31 else np.int64)
    # A suffix is S-type if smaller than the next, else L-type. A run of equal symbols shares its last suffix's type.
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_ascending = np.repeat(
        (text[:-1] < text[1:]).take(run_ends), np.diff(run_ends, prepend=-1)
    )
    s_mask = np.append(is_ascending, False)
    l_mask = np.append(~is_ascending, False)
    lms_starts = np.flatnonzero(l_mask[:-1] & ~l_mask[1:]) + 1
    l_sorter = _InducedSorter(text, l_mask, n_symbols)
    s_sorter = _InducedSorter(n_symbols - 1 - text, s_mask, n_symbols)

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Induce the L-type suffix order from leftmost S-type (LMS) seeds, then the S-type order from that."""
        l_order = l_sorter.induce(seeds)
        s_order = s_sorter.induce(l_order.compress(s_mask.take(l_order - 1))[::-1])
        return l_order, np.append(len(text) - 1, s_order[::-1])

    # Inducing from LMS positions ordered only by their first symbol sorts the LMS substrings.
    sorted_lms = induce(
        np.sort(text[lms_starts].astype(np.int64) << 32 | lms_starts) & 0xFFFFFFFF
    )[1]
    sorted_lms = sorted_lms.compress(l_mask.take(sorted_lms - 1))
    ranks = _rank_lms_substrings(text, lms_starts, sorted_lms)
    n_ranks = int(ranks.max()) + 1
    l_order, s_order = induce(
        sorted_lms
        if n_ranks == len(ranks)
        else lms_starts[_sort_suffixes(ranks, n_ranks)]
    )

    suffix_array = np.empty(len(text), np.int64)
    is_l_slot = np.append(
        False, _alternating_mask(l_sorter.n_wanted, s_sorter.n_wanted[::-1])
    )
    suffix_array[is_l_slot], suffix_array[~is_l_slot] = l_order, s_order
    return suffix_array


class _InducedSorter:
    """Sorts the suffixes of one type (``is_target``), given the order of the seeds that follow each run of them.

    Each symbol's bucket holds its target suffixes followed by its seeds. In a left-to-right scan, the suffix at
    position ``i`` inserts suffix ``i - 1``, if it is a target, into the first free slot of that suffix's bucket.
    """

    def __init__(self, text: np.ndarray, is_target: np.ndarray, n_symbols: int):
        self.n_wanted = np.bincount(text.compress(is_target), minlength=n_symbols)
        n_seeds = np.bincount(
            text[1:].compress(is_target[:-1] & ~is_target[1:]), minlength=n_symbols
        )
        self.first_slots = np.cumsum(self.n_wanted + n_seeds) - self.n_wanted - n_seeds
        self.is_wanted_slot = _alternating_mask(self.n_wanted, n_seeds)
        # The preceding position's bucket, stored in the high bits; negative if that position is not a target.
        self.earlier_buckets = np.roll(((text + 1) * is_target - 1) << STEP_BITS, 1)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Return the start offsets of the target suffixes in suffix order."""
        slots = np.full(len(self.is_wanted_slot), EMPTY)
        bucket_heads = self.first_slots.copy()
        slots[~self.is_wanted_slot] = seeds
        window_offsets = np.arange(2**STEP_BITS, dtype=self.earlier_buckets.dtype)
        n_scanned = n_filled = 0
        while n_scanned < len(slots):
            window = slots[
                n_scanned : n_scanned + min(2 * n_filled + 1024, 2**STEP_BITS)
            ]
            n_filled = int(window.argmin())
            if window[n_filled] != EMPTY:
                n_filled = len(window)
            n_scanned += n_filled

            keys = (
                self.earlier_buckets.take(window[:n_filled]) + window_offsets[:n_filled]
            )
            keys.sort()
            keys = keys[np.count_nonzero(keys < 0) :].astype(np.int64)
            buckets = keys >> STEP_BITS
            insert_order = np.arange(len(keys))
            # Insert each suffix at its bucket's head, or just after the previous insertion if that is later.
            insert_slots = (
                np.maximum.accumulate(bucket_heads.take(buckets) - insert_order)
                + insert_order
            )
            slots[insert_slots] = window.take(keys & (2**STEP_BITS - 1)) - 1
            bucket_heads[buckets] = insert_slots + 1
        return slots[self.is_wanted_slot]


def _alternating_mask(true_counts: np.ndarray, false_counts: np.ndarray) -> np.ndarray:
    """Build a mask of alternating True and False runs with the given lengths."""
    return np.repeat(
        np.tile([True, False], len(true_counts)),
        np.column_stack([true_counts, false_counts]).ravel(),
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    lms_indices = np.empty(len(text), np.int64)
    lms_indices[lms_starts] = np.arange(len(lms_starts))
    lms_indices = lms_indices[sorted_lms]
    spans = np.diff(lms_starts, append=len(text) - 1)[lms_indices]

    is_new_rank = run_start_mask(spans)
    ties, depth = np.flatnonzero(~is_new_rank), 0
    while len(ties):
        differs = text[depth:].take(sorted_lms.take(ties)) != text[depth:].take(
            sorted_lms.take(ties - 1)
        )
        is_new_rank[ties.compress(differs)] = True
        depth += 1
        ties = ties.compress(~differs & (spans.take(ties) >= depth))
    ranks = np.empty(len(lms_starts), np.int64)
    ranks[lms_indices] = np.cumsum(is_new_rank) - 1
    return ranks
