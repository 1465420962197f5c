"""Document scoring with a context-mixing language model and an add-one smoothed unigram baseline.

Training counts every word and byte n-gram in the corpus. The n-gram counts populate the context table, one row per
context, and are then replayed in shuffled order to train online mixers in parallel, whose weights are merged.
No sampling is used, and the model does not depend on how the corpus is partitioned.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.arrays import (
    BATCH_BYTES,
    Words,
    split_batch_by_size,
    coalesce_batches,
    get_lengths,
    mixed,
    run_start_mask,
    segment_sums,
    to_binary,
)
from tallyfit.llm.context_mixing import (
    MAX_ORDER,
    ROW_WIDTH,
    ContextTable,
    GramTable,
    Mixer,
    iter_count_keys,
    extract_ngrams,
    counts_to_states,
)
from tallyfit.llm.frames import map_batches, quoted_col, stored, sanitize_text
from tallyfit.llm.shards import PAYLOAD_SCHEMA, ShardShuffler, unpack
from tallyfit.operators.batchwise import rebatch, to_lists

# Each task pre-aggregates its counts until they reach this size, then flushes them to the shuffle.
TALLY_BYTES = 24 * 2**20
GRAMS_PER_CONTEXT_SHARD = 2**15
GRAMS_PER_MIXER = 250_000
# Suffix length and target bucket size for co-partitioning n-grams with their contexts. Shorter contexts are broadcast.
ENDING_BYTES = 3
ROWS_PER_SHARE = 2**16
SCORES = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Counts and ``contexts`` stay distributed; ``table`` broadcasts the most frequent contexts.

    ``rare_contexts`` holds the contexts that are not broadcast.
    """

    word_counts: DataFrame
    gram_counts: DataFrame
    contexts: DataFrame
    rare_contexts: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int
    table: Broadcast
    mixer: Mixer

    @classmethod
    def fit(
        cls, docs: DataFrame, text: str = "text", table_bits: int = 20
    ) -> "LanguageModel":
        """Train on all texts after ASCII lowercasing. No observed context is pruned.

        Up to ``2 ** table_bits`` of the most frequent contexts (40 bytes each) are broadcast, along with the few
        one- and two-byte contexts. The rest are looked up with a join. The broadcast size does not affect scores.

        Null or empty text adds only an end token, and duplicate rows all count. With no rows, every byte costs 8 bits.
        """
        texts = docs.select(sanitize_text(text).alias("text"))
        word_counts = _count_items(
            texts, lambda words: words.vocabulary_hashes()[words.codes], "word-counts"
        )
        gram_counts = _count_items(
            texts, lambda words: extract_ngrams(words)[0], "gram-counts"
        )
        n_distinct_words, n_words = word_counts.agg(
            F.count("*"), F.sum("count")
        ).first()
        contexts = stored(_count_contexts(gram_counts), "contexts")
        is_common = _is_most_frequent(contexts, 2**table_bits) | (
            _context_order() < ENDING_BYTES
        )
        common, rare = (
            contexts.filter(condition).select("context", "states")
            for condition in (is_common, ~is_common)
        )
        table = docs.sparkSession.sparkContext.broadcast(
            ContextTable.of(common.toArrow())
        )
        mixer = _train_mixer(gram_counts, rare, table)
        return cls(
            word_counts,
            gram_counts,
            contexts,
            rare,
            docs.count(),
            n_words or 0,
            n_distinct_words,
            table,
            mixer,
        )

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text: str = "text",
        common_words: int = 2**21,
        common_grams: int = 2**20,
    ) -> DataFrame:
        """Return each row's ``keep`` columns and the scores below. Tokens are words plus an end token, even for null text.

        - ``n_tokens``, ``n_known``, ``train_tokens``: token count, how many were seen in training, and training token count.
        - ``base_score``: the log10 probability of the tokens under the unigram model.
        - ``score``: the log10 probability of their bytes under the mixing model, also expressed as ``bits_per_byte``.

        Counts are broadcast for words with a relative frequency of at least ``1 / common_words``, which limits them
        to ``common_words`` entries. The remaining words are looked up with a join, which therefore has no hot keys.
        Likewise, bit costs are broadcast for up to ``common_grams`` of the most frequent n-grams and joined for the rest.
        """
        top_words = (
            self.word_counts.filter(F.col("count") >= self.n_words / common_words)
            .toArrow()
            .sort_by("item")
        )
        top_words = docs.sparkSession.sparkContext.broadcast(
            (top_words["item"].to_numpy(), top_words["count"].to_numpy())
        )
        top_grams = self.gram_counts.filter(
            _is_most_frequent(self.gram_counts, common_grams)
        )
        costs = self._costs(top_grams).toArrow().sort_by("item")
        costs = docs.sparkSession.sparkContext.broadcast(
            (costs["item"].to_numpy(), costs["bits"].to_numpy())
        )

        def score_batch(texts: pa.Array) -> list:
            words = Words.of(pc.ascii_lower(texts))
            grams, offsets = extract_ngrams(words)
            gram_scores = _score_common_ngrams(grams, offsets, *costs.value)
            return [
                np.diff(offsets),
                *gram_scores,
                *_score_common_words(words, *top_words.value),
            ]

        keep_cols = [name for name in keep if name.lower() not in SCORES]
        aliases = [f"key_{i}" for i in range(len(keep_cols))]
        rows = docs.select(
            *(quoted_col(name).alias(alias) for name, alias in zip(keep_cols, aliases)),
            sanitize_text(text).alias("text"),
        )
        schema = (
            "bytes bigint, bits double, other_grams array<bigint>, "
            "words bigint, known bigint, log_counts double, other_words array<bigint>"
        )
        partial_scores = map_batches(
            rows, F.col("text"), score_batch, schema, aliases, 2 * BATCH_BYTES
        )
        partial_scores = stored(
            partial_scores.withColumn("serial", F.monotonically_increasing_id()),
            "scores",
        )

        # Sum as decimals so that the result does not depend on aggregation order.
        log_count = F.log10(F.col("count") + 1).cast("decimal(18, 15)")
        rare_word_scores = (
            partial_scores.select("serial", F.explode("other_words").alias("item"))
            .join(self.word_counts.hint("merge"), "item")
            .groupBy("serial")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(log_count).cast("double").alias("rare_log_counts"),
            )
        )
        rare_grams = partial_scores.select(
            "serial", F.explode("other_grams").alias("item")
        )
        rare_costs = self._costs(
            stored(rare_grams.select("item").distinct(), "other-grams")
        )
        rare_gram_scores = (
            rare_grams.join(
                rare_costs.select("item", F.col("bits").cast("decimal(18, 15)")).hint(
                    "merge"
                ),
                "item",
            )
            .groupBy("serial")
            .agg(F.sum("bits").cast("double").alias("rare_bits"))
        )
        scored = (
            partial_scores.join(rare_word_scores.hint("merge"), "serial", "left")
            .join(rare_gram_scores.hint("merge"), "serial", "left")
            .fillna(0, ["rare_known", "rare_log_counts", "rare_bits"])
        )

        bits = F.col("bits") + F.col("rare_bits")
        n_tokens = F.col("words") + 1
        end_is_known = int(self.n_texts > 0)
        train_tokens = self.n_words + self.n_texts
        log_counts = (
            F.col("log_counts")
            + F.col("rare_log_counts")
            + math.log10(self.n_texts + 1)
        )
        return scored.select(
            *aliases,
            n_tokens,
            F.col("known") + F.col("rare_known") + end_is_known,
            F.lit(train_tokens).cast("long"),
            log_counts
            - n_tokens
            * math.log10(train_tokens + self.n_distinct_words + end_is_known + 1),
            -bits * math.log10(2),
            bits / F.col("bytes"),
        ).toDF(*keep_cols, *SCORES)

    def _costs(self, grams: DataFrame) -> DataFrame:
        """Compute the cost in ``bits`` of each ``item`` in a table of distinct n-grams, including unseen ones."""
        mixer, table = self.mixer, self.table

        def compute_costs(bucket: pa.Table, rare_table: ContextTable) -> pa.Table:
            items = np.sort(bucket["item"].to_numpy())
            return pa.table(
                {
                    "item": items,
                    "bits": mixer.bits(items.view(np.uint64), table.value, rare_table),
                }
            )

        return _map_ngrams(
            grams.select("item"),
            self.rare_contexts,
            compute_costs,
            "item bigint, bits double",
        )


def _count_items(
    texts: DataFrame, extract_items: Callable[[Words], np.ndarray], label: str
) -> DataFrame:
    """Return a materialized table with the ``count`` of each 64-bit ``item`` extracted from the texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(batch, get_lengths(batch["text"])):
                items, counts = np.unique(
                    extract_items(Words.of(pc.ascii_lower(chunk["text"]))),
                    return_counts=True,
                )
                yield pa.record_batch({"item": items.view(np.int64), "count": counts})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in coalesce_batches(count_batches(batches), TALLY_BYTES // 2):
            buffer = [_merge_counts(pa.concat_batches([*buffer, block]))]
            if buffer[0].nbytes >= TALLY_BYTES:
                yield buffer.pop()
        yield from buffer

    partial_counts = texts.mapInArrow(aggregate_partition, "item bigint, count bigint")
    return stored(
        partial_counts.groupBy("item").agg(F.sum("count").alias("count")), label
    )


def _merge_counts(partial_counts: pa.RecordBatch) -> pa.RecordBatch:
    order = np.argsort(partial_counts["item"].to_numpy(), kind="stable")
    items = partial_counts["item"].to_numpy()[order]
    counts = partial_counts["count"].to_numpy()[order]
    run_starts = np.flatnonzero(run_start_mask(items))
    return pa.record_batch(
        {"item": items[run_starts], "count": np.add.reduceat(counts, run_starts)}
    )


def _is_most_frequent(counts: DataFrame, limit: int) -> Column:
    """Return a filter for up to ``limit`` top rows by ``count``. Each ~1% count bin is kept or dropped as a whole."""
    count_bin = F.floor(100 * F.log("count"))
    for bin_id, n_rows in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        limit -= n_rows
        if limit < 0:
            return count_bin > bin_id
    return F.lit(True)


def _count_contexts(gram_counts: DataFrame) -> DataFrame:
    """Compute the ``count`` and node ``states`` of each ``context``. Each shard is encoded by a single task."""
    shuffler = ShardShuffler(gram_counts.count() // GRAMS_PER_CONTEXT_SHARD + 1)

    def iter_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, 2**17):
            for count_keys in iter_count_keys(batch["item"].to_numpy().view(np.uint64)):
                partial_counts = _merge_counts(
                    pa.record_batch({"item": count_keys, "count": batch["count"]})
                )
                keys = partial_counts["item"].to_numpy() // ROW_WIDTH
                yield partial_counts.append_column(
                    "shard", pa.array(shuffler.of(mixed(keys.view(np.uint64))))
                )

    def encode_states(payloads: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in unpack(payloads):
            buffer = []
            for block in coalesce_batches(shard, TALLY_BYTES // 2):
                buffer = [
                    _merge_counts(
                        pa.concat_batches([*buffer, block.drop_columns("shard")])
                    )
                ]
            keys, nibbles = np.divmod(buffer[0]["item"].to_numpy(), ROW_WIDTH)
            is_run_start = run_start_mask(keys)
            counts = np.zeros((is_run_start.sum(), ROW_WIDTH), np.int64)
            counts[np.cumsum(is_run_start) - 1, nibbles] = buffer[0]["count"].to_numpy()
            states = counts_to_states(counts).view(np.uint8)
            states = to_binary(
                states.ravel(), np.arange(len(states) + 1) * states.shape[1]
            )
            yield pa.record_batch(
                {
                    "context": keys[is_run_start],
                    "count": counts.sum(axis=1),
                    "states": states,
                }
            )

    payloads = gram_counts.mapInArrow(
        lambda batches: shuffler.pack(iter_partial_counts(batches)), PAYLOAD_SCHEMA
    )
    return shuffler.deliver(payloads).mapInArrow(
        encode_states, "context bigint, count bigint, states binary"
    )


def _context_order() -> Column:
    """Extract the order (length in bytes) of a ``context``, as encoded by ``context_keys``."""
    return F.shiftright("context", 8 * MAX_ORDER + 5).cast("int")


def _map_ngrams(
    grams: DataFrame,
    contexts: DataFrame,
    func: Callable[[pa.Table, ContextTable], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash distinct n-grams into buckets and apply ``func`` to each bucket and a table of its matching ``contexts``.

    Contexts must be at least ``ENDING_BYTES`` long so that all contexts of an n-gram share a suffix. Both sides are
    partitioned by it, so each row is shuffled once. N-grams with one suffix differ in only three bytes, bounding skew.
    """
    n_buckets = (grams.count() + contexts.count()) // ROWS_PER_SHARE + 1

    def assign_buckets(df: DataFrame, key: str, order: Column) -> DataFrame:
        shifted = F.call_function("shiftright", F.col(key), 8 * (order - ENDING_BYTES))
        return df.withColumn(
            "share",
            F.pmod(
                F.xxhash64(shifted.bitwiseAND(256**ENDING_BYTES - 1)), F.lit(n_buckets)
            ),
        )

    def process_bucket(bucket: pa.Table, bucket_contexts: pa.Table) -> pa.Table:
        return func(bucket, ContextTable.of(bucket_contexts))

    buckets = assign_buckets(grams, "item", F.lit(MAX_ORDER)).groupBy("share")
    return buckets.cogroup(
        assign_buckets(contexts, "context", _context_order()).groupBy("share")
    ).applyInArrow(process_bucket, schema)


def _train_mixer(
    gram_counts: DataFrame, rare_contexts: DataFrame, table: Broadcast
) -> Mixer:
    """Hash n-grams into buckets, train an online mixer on each, and merge the weights in proportion to their evidence."""
    n_mixers = math.ceil(gram_counts.count() / GRAMS_PER_MIXER)
    if not n_mixers:
        return Mixer()

    def attach_states(bucket: pa.Table, rare_table: ContextTable) -> pa.Table:
        states = rare_table.packed_states(bucket["item"].to_numpy().view(np.uint64))
        return pa.table(
            {"item": bucket["item"], "count": bucket["count"], "rare_states": states}
        )

    def train_on_bucket(bucket: pa.Table) -> pa.Table:
        grams = bucket["item"].to_numpy().view(np.uint64)
        order = np.argsort(mixed(grams))
        mixer = Mixer()
        rare_table = GramTable.of(grams, bucket["rare_states"])
        mixer.learn(
            grams[order], bucket["count"].to_numpy()[order], table.value, rare_table
        )
        summary = mixer.summary()
        return pa.table({"place": np.arange(len(summary)), "value": summary})

    train_set = _map_ngrams(
        gram_counts,
        rare_contexts,
        attach_states,
        "item bigint, count bigint, rare_states binary",
    )
    bucketed = train_set.withColumn(
        "mixer", F.pmod(F.xxhash64("item"), F.lit(n_mixers))
    )
    summaries = bucketed.groupBy("mixer").applyInArrow(
        train_on_bucket, "place bigint, value double"
    )
    merged = summaries.groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(28, 6)")).cast("double").alias("value")
    )
    return Mixer.from_summary(merged.toArrow().sort_by("place")["value"].to_numpy())


def _search_sorted(
    sorted_keys: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's insertion index in the ascending ``sorted_keys``, and a mask of the items found."""
    indices = sorted_keys.searchsorted(items)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == items[found]
    return indices, found


def _score_common_ngrams(
    grams: np.ndarray,
    offsets: np.ndarray,
    common_keys: np.ndarray,
    common_bits: np.ndarray,
) -> list:
    """Return, per text, the total bit cost of its common n-grams and a list of its remaining n-grams."""
    encoded = pa.array(grams.view(np.int64)).dictionary_encode()
    items = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    indices, found = _search_sorted(common_keys, items)
    bits = np.zeros(len(items))
    bits[found] = common_bits[indices[found]]
    rare_positions = np.flatnonzero((~found).take(codes))
    return [
        segment_sums(bits.take(codes), offsets),
        pa.ListArray.from_arrays(
            rare_positions.searchsorted(offsets).astype(np.int32),
            items[codes[rare_positions]],
        ),
    ]


def _score_common_words(
    words: Words, common_hashes: np.ndarray, common_counts: np.ndarray
) -> list:
    """Return each text's word count, common word count, their ``log10(count + 1)`` sum, and remaining word hashes."""
    hashes = words.vocabulary_hashes().view(np.int64)
    indices, found = _search_sorted(common_hashes, hashes)
    log_counts = np.zeros(len(hashes))
    log_counts[found] = np.log10(common_counts[indices[found]] + 1)
    is_rare = ~found[words.codes]
    return [
        np.diff(words.offsets),
        segment_sums(~is_rare, words.offsets),
        segment_sums(log_counts[words.codes], words.offsets),
        to_lists(
            hashes[words.codes[is_rare]], words.rows[is_rare], len(words.offsets) - 1
        ),
    ]
