"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from a sample of its labelled text. A document is greedily parsed into
the longest phrases that occur in that sample. Encoding a phrase costs about ``log2(sample bytes)`` bits, so the
phrase count times that cost estimates the cross entropy. The language with the lowest estimate is predicted.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.arrays import (
    BATCH_BYTES,
    split_batch_by_size,
    get_string_buffers,
    split_ranges,
    get_lengths,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
    to_binary,
)
from tallyfit.llm.frames import map_batches, quoted_col, sanitize_text
from tallyfit.operators.ranking import top_per_group

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
SPACE = ord(" ")
# Passage length for both sampling and vectorized parsing. Phrases never cross a passage boundary.
PASSAGE_BYTES = 256
# Two bytes that never occur in UTF-8: one separates the passages of a sample, the other pads a text's last passage.
SEPARATOR, FILLER = 0xFE, 0xFF
AUTOMATON_SCHEMA = "lang string, sample_bytes int, sources array<int>, symbols binary, targets array<int>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier holding each suffix automaton's transitions as an ``AUTOMATON_SCHEMA`` row, by ``lang``."""

    automata: pa.Table

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        label: str = "lang",
        passages: int = 256,
        max_languages: int = 256,
    ) -> "LanguageIdentifier":
        """Fit the model on rows that have a label and contain at least one letter.

        Each language's sample is the ``passages`` distinct passages with the smallest hashes across its texts, so
        duplicates count once and the result is independent of partitioning. An automaton uses at most 27 bytes per
        sample byte. To bound the model size, more than ``max_languages`` labels raise ``ValueError``.
        """

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reservoir = []
            for batch in batches:
                for chunk in split_batch_by_size(batch, get_lengths(batch["text"])):
                    reservoir = [
                        _sample_passages(
                            pa.concat_batches([*reservoir, _extract_passages(chunk)]),
                            passages,
                        )
                    ]
            yield from reservoir

        labelled = docs.filter(quoted_col(label).isNotNull())
        candidates = labelled.select(
            sanitize_text(label).alias("lang"), sanitize_text(text).alias("text")
        ).mapInArrow(sample_partition, "lang string, draw bigint, passage binary")
        samples = top_per_group(
            candidates.distinct(), ["lang"], ["draw", "passage"], passages
        )
        automata = (
            samples.groupBy("lang")
            .applyInArrow(_build_automaton_table, AUTOMATON_SCHEMA)
            .limit(max_languages + 1)
            .toArrow()
        )
        if len(automata) > max_languages:
            raise ValueError(f"Column {label} has more than {max_languages} languages.")
        return cls(automata.sort_by("lang"))

    @property
    def languages(self) -> list[str]:
        """The languages the model was fitted on, in sorted order."""
        return self.automata["lang"].to_pylist()

    def predict(
        self,
        docs: DataFrame,
        keep_cols: Sequence[str] = ("doc_id",),
        text: str = "text",
    ) -> DataFrame:
        """Return ``keep_cols`` plus ``lang_pred``, ``score`` and ``match_length`` for each row.

        ``score`` is the fraction of bits the predicted language saves over the runner-up, or over encoding each byte
        as its own phrase if that is cheaper. ``match_length`` is its mean phrase length in bytes, which is near 1 for
        a script absent from all samples. Ties go to the first language in code point order. Null texts and texts
        without letters get ``und`` with both metrics 0, as does every text if the model has no languages.
        """
        automata = docs.sparkSession.sparkContext.broadcast(self.automata)
        schema = "lang_pred string, score double, match_length double"
        return map_batches(
            docs,
            sanitize_text(text),
            lambda texts: _predict(texts, automata.value),
            schema,
            keep_cols,
            2 * BATCH_BYTES,
        )

    def keep_recognised(
        self,
        docs: DataFrame,
        text: str = "text",
        min_score: float = 0.05,
        min_match_length: float = 1.5,
    ) -> DataFrame:
        """Return the rows, unchanged, whose text is identified as one of the model's languages.

        ``min_score`` rejects texts that match two languages about equally; lower it for closely related languages.
        If the model has no languages to compare against, only texts without letters are dropped.
        """
        if not self.languages:
            return docs.filter(sanitize_text(text).rlike(LETTER_PATTERN))
        predictions = self.predict(
            docs.select(F.struct("*").alias("doc"), quoted_col(text).alias("text")),
            ["doc"],
        )
        is_recognised = (F.col("score") >= min_score) & (
            F.col("match_length") >= max(min_match_length, 1)
        )
        return predictions.filter(is_recognised).select("doc.*")


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to one space, and return the bytes and offsets.

    Texts without letters become empty.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = get_string_buffers(
        pc.if_else(pc.match_substring_regex(texts, LETTER_PATTERN), padded, "")
    )
    in_word = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    keep_mask = in_word | run_start_mask(in_word)
    keep_mask[offsets[offsets < len(data)]] = True
    return np.where(in_word, data, np.uint8(SPACE))[keep_mask], lengths_to_offsets(
        segment_sums(keep_mask, offsets)
    )


def _extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Split the texts into passages, each with its language and a content hash (``draw``) used for sampling."""
    data, offsets = _normalize_texts(batch["text"])
    rows, starts, _ = split_ranges(offsets[:-1], np.diff(offsets), PASSAGE_BYTES)
    passages = to_binary(data, np.append(starts, len(data)))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, passages.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return pa.record_batch(
        {
            "lang": batch["lang"].take(rows),
            "draw": hashes.view(np.int64),
            "passage": passages,
        }
    )


def _sample_passages(passages: pa.RecordBatch, sample_size: int) -> pa.RecordBatch:
    """Return the ``sample_size`` distinct passages with the smallest hashes for each language."""
    languages = passages["lang"].dictionary_encode().indices.to_numpy()
    hashes = passages["draw"].to_numpy()
    order = np.lexsort((hashes, languages))
    order = order[run_start_mask(languages[order]) | run_start_mask(hashes[order])]
    ranks = np.arange(len(order)) - np.searchsorted(languages[order], languages[order])
    return passages.take(order[ranks < sample_size])


def _build_automaton_table(passages: pa.Table) -> pa.Table:
    sample = bytes([SEPARATOR]).join(passages.sort_by("place")["passage"].to_pylist())
    states = build_suffix_automaton(sample)
    row = {
        "lang": passages["lang"][:1],
        "sample_bytes": pa.array([len(sample)], pa.int32()),
        "sources": [
            np.repeat(
                np.arange(len(states), dtype=np.int32), [len(edges) for edges in states]
            )
        ],
        "symbols": [b"".join(map(bytes, states))],
        "targets": [
            np.array(
                [target for edges in states for target in edges.values()], np.int32
            )
        ],
    }
    return pa.table(row)


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return each state's outgoing edges. The paths from state 0 spell exactly the substrings of ``sample``."""
    edges, suffix_link, max_length = [{}], [-1], [0]
    last = 0
    for symbol in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        # The target's shorter substrings now also end at this position, so split them into a cloned state.
        clone = len(edges)
        edges.append(dict(edges[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = suffix_link[state]
    return edges


def _count_phrases(
    passage_matrix: np.ndarray, automaton: pa.StructScalar
) -> np.ndarray:
    """Count the phrases in the greedy parse of each column of ``passage_matrix``, vectorized across columns."""
    sources = automaton["sources"].values.to_numpy()
    targets = automaton["targets"].values.to_numpy()
    symbols = np.frombuffer(automaton["symbols"].as_buffer(), np.uint8)
    alphabet = np.append(np.flatnonzero(np.bincount(symbols)), FILLER)
    byte_to_col = np.zeros(256, np.int32)
    byte_to_col[alphabet] = np.arange(1, len(alphabet) + 1)
    width = len(alphabet) + 1
    dead_state = int(targets.max()) + 1

    # Each entry is twice the offset of the next state's row, plus 1 if this byte starts a new phrase.
    restart_row = np.full(width, 2 * width * dead_state + 1, np.int32)
    restart_row[byte_to_col[symbols[sources == 0]]] = (
        2 * width * targets[sources == 0] + 1
    )
    restart_row[byte_to_col[FILLER]] -= 1
    transitions = np.tile(restart_row, dead_state + 1)
    transitions[sources * width + byte_to_col[symbols]] = 2 * width * targets

    entries = np.full(passage_matrix.shape[1], 2 * width * dead_state, np.int32)
    counts = np.zeros(passage_matrix.shape[1], np.int32)
    for current_bytes in passage_matrix:
        entries = transitions.take((entries >> 1) + byte_to_col.take(current_bytes))
        counts += entries & 1
    return counts


def _predict(
    texts: pa.Array, automata: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    if not len(automata):
        return (
            pa.repeat(UNDETERMINED, len(texts)),
            np.zeros(len(texts)),
            np.zeros(len(texts)),
        )
    data, offsets = _normalize_texts(texts)
    n_bytes = np.diff(offsets)
    rows, _, lengths = split_ranges(offsets[:-1], n_bytes, PASSAGE_BYTES)
    passages = np.full((len(rows), PASSAGE_BYTES), FILLER, np.uint8)
    passages[np.arange(PASSAGE_BYTES) < lengths[:, None]] = data
    passages = np.ascontiguousarray(passages.T)

    n_phrases = np.stack(
        [
            np.bincount(rows, _count_phrases(passages, a), len(texts))
            for a in automata.to_struct_array()
        ]
    )
    bits_per_phrase = np.array(
        [math.log2(size) for size in automata["sample_bytes"].to_pylist()]
    )
    bits = n_phrases * bits_per_phrase[:, None]
    best_idx = bits.argmin(axis=0)
    best_bits, runner_up_bits = np.sort(
        np.vstack([bits, n_bytes * bits_per_phrase[best_idx]]), axis=0
    )[:2]
    languages = pc.if_else(
        n_bytes > 0, automata["lang"].combine_chunks().take(best_idx), UNDETERMINED
    )
    best_n_phrases = np.maximum(n_phrases[best_idx, np.arange(len(texts))], 1)
    return (
        languages,
        (runner_up_bits - best_bits) / np.maximum(runner_up_bits, 1),
        n_bytes / best_n_phrases,
    )
