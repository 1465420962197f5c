"""Logistic context mixing (Mahoney, 2005) over arrays of n-grams, each a target byte and its preceding context.

Each byte is predicted bit by bit. Every context order has a predictor, which uses an exact key to look up how often
a 0 and a 1 followed its context. A mixer sums their log-odds, with weights gated by the observation counts of the
highest-order contexts. An adaptive probability map then corrects the residual error at each confidence level.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.arrays import (
    Words,
    get_string_buffers,
    sliding_uint64,
    lengths_to_offsets,
    to_binary,
)

ORDERS = (1, 2, 3, 4, 5)
MAX_ORDER = max(ORDERS)
# A byte that never occurs in UTF-8. It pads the start of each text and is predicted as the end-of-text marker.
BOUNDARY = b"\xff"
# Each table row covers one context and one nibble: the 15 nodes of a binary tree, indexed from 1.
ROW_WIDTH = 16
# Counts are quantized to one byte: exact up to EXACT_COUNT_LIMIT, then in steps of 12%.
EXACT_COUNT_LIMIT = 32
CODE_TO_COUNT = np.concatenate(
    [
        np.arange(EXACT_COUNT_LIMIT),
        EXACT_COUNT_LIMIT * 1.12 ** np.arange(256 - EXACT_COUNT_LIMIT),
    ]
)
PSEUDO_COUNT = 0.2
# These thresholds bin the counts of the highest-order contexts. Each combination of bins has its own mixer weights.
CONFIDENCE_THRESHOLDS = (1, 3, 10, 100)
GATED_ORDERS = 3
NUM_GATES = (len(CONFIDENCE_THRESHOLDS) + 1) ** GATED_ORDERS
# The adaptive map has one cell per bit prefix of a byte and integer log-odds value within this bound.
MAX_LOG_ODDS = 12
MAP_CELLS = 256 * (2 * MAX_LOG_ODDS + 1)
# Strength of the prior on the weights and corrections, which damps early updates.
PRIOR_EVIDENCE = 10.0
NGRAMS_PER_STEP = 2048

_ZEROS, _ONES = np.meshgrid(CODE_TO_COUNT, CODE_TO_COUNT, indexing="ij")
_STATE_TO_LOG_ODDS = (
    np.log((_ONES + PSEUDO_COUNT) / (_ZEROS + PSEUDO_COUNT)).astype(np.float32).ravel()
)
_STATE_TO_CONFIDENCE = np.searchsorted(
    CONFIDENCE_THRESHOLDS, (_ZEROS + _ONES).ravel(), "right"
).astype(np.uint8)


def extract_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of each text's space-joined words and end marker, along with per-text offsets."""
    word_bytes = words.vocabulary.cast(pa.binary()).take(words.codes)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(words.offsets.astype(np.int32), word_bytes), b" "
    )
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(BOUNDARY * MAX_ORDER, joined, BOUNDARY, b"")
    )
    in_text = np.ones(len(data), bool)
    in_text[offsets[1:, None] - np.arange(1, MAX_ORDER + 1)] = False
    return sliding_uint64(data)[:-1][in_text] & (
        256 ** (MAX_ORDER + 1) - 1
    ), lengths_to_offsets(np.diff(offsets) - MAX_ORDER)


def context_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return the row keys for the high and low nibbles of each n-gram's target byte.

    A key packs the order, the context and, for the low nibble, the high nibble, so keys never collide.
    """
    key = (
        ngrams >> 8 * (MAX_ORDER - order) & (256**order - 1)
        | order << 8 * MAX_ORDER + 5
    )
    return np.stack(
        [key, key | (ngrams >> 8 * MAX_ORDER + 4 | 16) << 8 * MAX_ORDER]
    ).view(np.int64)


def iter_count_keys(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-grams' count keys for each order and nibble. Each combines the context key and the nibble value."""
    target_bytes = (ngrams >> 8 * MAX_ORDER).view(np.int64)
    for order in ORDERS:
        high_rows, low_rows = context_keys(ngrams, order) * ROW_WIDTH
        yield from (high_rows + (target_bytes >> 4), low_rows + (target_bytes & 15))


def counts_to_states(counts: np.ndarray) -> np.ndarray:
    """Convert rows of nibble counts to rows of node states, each packing the quantized counts of 0 and 1 bits."""
    states = np.zeros(counts.shape, np.uint16)
    for num_nodes in (8, 4, 2, 1):
        codes = (np.searchsorted(CODE_TO_COUNT, counts, "right") - 1).astype(np.uint16)
        states[:, num_nodes : 2 * num_nodes] = codes[:, 0::2] << 8 | codes[:, 1::2]
        counts = counts[:, 0::2] + counts[:, 1::2]
    return states


@dataclass(frozen=True)
class ContextTable:
    """Lookup table of node ``states`` by sorted context ``keys``. Missing contexts map to a final all-zero row."""

    keys: np.ndarray
    states: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "ContextTable":
        """Build from an Arrow table of ``context`` and ``states``, which may be unsorted and contain duplicates."""
        keys, first_indices = np.unique(table["context"].to_numpy(), return_index=True)
        data, _ = get_string_buffers(
            table["states"].combine_chunks().take(first_indices)
        )
        return cls(
            np.append(keys, 2**63 - 1),
            np.append(data.view(np.uint16), np.zeros(ROW_WIDTH, np.uint16)),
        )

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key."""
        indices = self.keys.searchsorted(keys)
        return np.where(self.keys.take(indices) == keys, indices, len(self.keys) - 1)

    def node_states(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the node states indexed by (order, bit, n-gram), with 0 for missing contexts."""
        target_bytes = (ngrams >> 8 * MAX_ORDER).view(np.int64)
        nodes = (
            np.stack([target_bytes >> 4, target_bytes & 15])[:, None] | 16
        ) >> np.arange(4, 0, -1)[:, None]
        keys = np.stack([context_keys(ngrams, order) for order in ORDERS])
        return self.states.take(
            self.rows(keys)[:, :, None] * ROW_WIDTH + nodes
        ).reshape(len(ORDERS), 8, -1)

    def packed_states(self, ngrams: np.ndarray) -> pa.Array:
        """Serialize each n-gram's ``node_states`` to a byte string, which is empty if all states are 0."""
        states = np.empty((len(ngrams), len(ORDERS), 8), np.uint16)
        for start in range(0, len(ngrams), NGRAMS_PER_STEP):
            states[start : start + NGRAMS_PER_STEP] = self.node_states(
                ngrams[start : start + NGRAMS_PER_STEP]
            ).transpose(2, 0, 1)
        has_states = states.any(axis=(1, 2))
        return to_binary(
            states[has_states].ravel().view(np.uint8),
            lengths_to_offsets(has_states * len(ORDERS) * 8 * states.itemsize),
        )


@dataclass(frozen=True)
class GramTable:
    """Precomputed node states for the sorted ``grams``. Can replace a ``ContextTable`` for those n-grams only."""

    grams: np.ndarray
    rows: np.ndarray
    states: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, packed_states: pa.ChunkedArray) -> "GramTable":
        """Build from distinct n-grams, in any order, and their ``packed_states``."""
        data, offsets = get_string_buffers(packed_states.combine_chunks())
        sort_indices = np.argsort(ngrams)
        has_states = np.diff(offsets) > 0
        states = np.append(
            np.zeros(len(ORDERS) * 8, np.uint16), data.view(np.uint16)
        ).reshape(-1, len(ORDERS), 8)
        return cls(
            ngrams[sort_indices],
            (np.cumsum(has_states) * has_states)[sort_indices],
            states,
        )

    def node_states(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the node states indexed by (order, bit, n-gram)."""
        return self.states[self.rows[self.grams.searchsorted(ngrams)]].transpose(
            1, 2, 0
        )


@dataclass
class Mixer:
    """Gated mixing weights and an adaptive probability map, each with its evidence (the accumulated Hessian)."""

    weights: np.ndarray = field(
        default_factory=lambda: np.full((NUM_GATES, len(ORDERS)), 1 / len(ORDERS))
    )
    evidence: np.ndarray = field(
        default_factory=lambda: np.tile(
            PRIOR_EVIDENCE * np.eye(len(ORDERS)), (NUM_GATES, 1, 1)
        )
    )
    corrections: np.ndarray = field(default_factory=lambda: np.zeros(MAP_CELLS))
    map_evidence: np.ndarray = field(
        default_factory=lambda: np.full(MAP_CELLS, PRIOR_EVIDENCE)
    )

    def bits(self, ngrams: np.ndarray, *tables: ContextTable) -> np.ndarray:
        """Return the code length in bits of each n-gram's target byte. ``tables`` must have disjoint contexts."""
        code_lengths = np.empty(len(ngrams))
        for start in range(0, len(ngrams), NGRAMS_PER_STEP):
            batch = ngrams[start : start + NGRAMS_PER_STEP]
            labels, prefixes = _bits_and_prefixes(batch)
            *_, log_odds, cells = self._mix(_lookup_states(batch, tables), prefixes)
            error_log_odds = np.clip(
                (log_odds + self.corrections.take(cells)) * (1 - 2 * labels), -30, 30
            )
            code_lengths[start : start + NGRAMS_PER_STEP] = np.log2(
                np.prod(1 + np.exp(error_log_odds), axis=0)
            )
        return code_lengths

    def learn(
        self, ngrams: np.ndarray, counts: np.ndarray, *tables: ContextTable | GramTable
    ) -> None:
        """Train on n-grams already counted in ``tables``, taking one online Newton step per mini-batch.

        Predictions use leave-one-out counts, so that training matches how unseen text is scored.
        """
        batch_size = int(np.clip(len(ngrams) // 200, 16, NGRAMS_PER_STEP))
        for start in range(0, len(ngrams), batch_size):
            batch = ngrams[start : start + batch_size]
            batch_counts = counts[start : start + batch_size]
            labels, prefixes = _bits_and_prefixes(batch)
            states = _lookup_states(batch, tables)
            label_shift = 8 * (1 - labels)
            states = states - (
                ((states >> label_shift & 255) <= EXACT_COUNT_LIMIT) << label_shift
            )
            inputs, gates, log_odds, cells = self._mix(states, prefixes)

            def sum_by_gate(values: np.ndarray) -> np.ndarray:
                return np.stack(
                    [
                        np.bincount(gates.ravel(), row.ravel(), NUM_GATES)
                        for row in values
                    ],
                    axis=1,
                )

            residuals, hessians = _log_loss_derivatives(log_odds, labels, batch_counts)
            self.evidence += np.stack(
                [sum_by_gate(inputs * (row * hessians)) for row in inputs], axis=1
            )
            self.weights += np.linalg.solve(
                self.evidence, sum_by_gate(inputs * residuals)[..., None]
            )[..., 0]

            residuals, hessians = _log_loss_derivatives(
                log_odds + self.corrections.take(cells), labels, batch_counts
            )
            self.map_evidence += np.bincount(cells.ravel(), hessians.ravel(), MAP_CELLS)
            self.corrections += (
                np.bincount(cells.ravel(), residuals.ravel(), MAP_CELLS)
                / self.map_evidence
            )

    def summary(self) -> np.ndarray:
        """Return the evidence-weighted parameters and their evidence as a vector that can be summed across mixers."""
        weighted = (
            self.evidence @ self.weights[..., None],
            self.map_evidence * self.corrections,
        )
        return np.concatenate([*weighted, self.evidence, self.map_evidence], axis=None)

    @classmethod
    def from_summary(cls, summary: np.ndarray) -> "Mixer":
        """Reconstruct a mixer from a summary or a sum of summaries."""
        sizes = [NUM_GATES * len(ORDERS), MAP_CELLS, NUM_GATES * len(ORDERS) ** 2]
        weights, corrections, evidence, map_evidence = np.split(
            summary, np.cumsum(sizes)
        )
        evidence = evidence.reshape(NUM_GATES, len(ORDERS), -1)
        weights = np.linalg.solve(evidence, weights.reshape(NUM_GATES, -1, 1))[..., 0]
        return cls(weights, evidence, corrections / map_evidence, map_evidence)

    def _mix(self, states: np.ndarray, prefixes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the predictor log-odds, gate index, mixed log-odds and adaptive map cell for each bit."""
        inputs = _STATE_TO_LOG_ODDS.take(states)
        gates = np.zeros(prefixes.shape, np.int64)
        for order_states in states[-GATED_ORDERS:]:
            gates = gates * (
                len(CONFIDENCE_THRESHOLDS) + 1
            ) + _STATE_TO_CONFIDENCE.take(order_states)
        log_odds = (self.weights.T.astype(np.float32).take(gates, axis=1) * inputs).sum(
            axis=0
        )
        confidence = (
            np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS) + MAX_LOG_ODDS + 0.5
        ).astype(np.int64)
        return inputs, gates, log_odds, confidence * 256 + prefixes


def _bits_and_prefixes(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each target byte's eight bits, most significant first, and each bit's prefix with a leading 1."""
    inclusive_prefixes = ((ngrams >> 8 * MAX_ORDER).view(np.int64) | 256) >> np.arange(
        7, -1, -1
    )[:, None]
    return inclusive_prefixes & 1, inclusive_prefixes >> 1


def _lookup_states(
    ngrams: np.ndarray, tables: Sequence[ContextTable | GramTable]
) -> np.ndarray:
    """Look up the node states across all tables, indexed by (order, bit, n-gram)."""
    return sum(table.node_states(ngrams) for table in tables).astype(
        np.int64, order="C"
    )


def _log_loss_derivatives(
    log_odds: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss, weighted by ``counts``.

    The Hessian is floored at the squared residual, so that steps on confidently wrong predictions do not overshoot.
    """
    probabilities = 0.5 + 0.5 * np.tanh(log_odds.astype(np.float64) / 2)
    residuals = labels - probabilities
    return counts * residuals, counts * np.maximum(
        probabilities * (1 - probabilities), residuals**2
    )
