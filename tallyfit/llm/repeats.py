"""Exact substring deduplication across documents, using per-shard suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the minimum hash of its half-length
substrings, so equal windows have equal anchors. A *segment* is a run of consecutive windows with the same anchor.

1. Shuffle only the anchors to find candidate segments that share one with another document. Other segments
   cannot contain duplicates, so most of the corpus never has to be sorted.
2. Partition the candidates by anchor, which co-locates all occurrences of a window. In each shard, group equal
   windows using the suffix and LCP arrays, and flag those whose document key is not the group's minimum.
3. Merge the flagged windows into spans and remove them.

A hot anchor would skew its shard, so its windows are partitioned individually by their own hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.llm.arrays import (
    BATCH_BYTES,
    slices_by_size,
    split_batch_by_size,
    get_string_buffers,
    split_ranges,
    sliding_uint64,
    expand_ranges,
    coalesce_batches,
    combine_hashes,
    get_lengths,
    mixed,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
    to_binary,
)
from tallyfit.llm.frames import quoted_col
from tallyfit.llm.shards import PAYLOAD_SCHEMA, ShardShuffler, unpack
from tallyfit.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tallyfit.operators.batchwise import get_parent_indices, to_lists
from tallyfit.operators.relational import get_shuffle_partitions

# Bytes of text per shard, bytes per suffix array, bytes hashed at a time, and maximum windows per segment.
SHARD_BYTES = 8 * 2**20
SORT_BYTES = 2**20
SCAN_BYTES = BATCH_BYTES // 16
MAX_SEGMENT_LENGTH = 64
# An anchor is hot if it occurs at least this often in the sample. The most frequent are broadcast (8 MB at most).
HOT_ANCHOR_THRESHOLD = 8
MAX_HOT_ANCHORS = 2**20
MAX_SALTED_KEYS = 10_000
SPANS_SCHEMA = "spans array<struct<start: bigint, end: bigint>>"
NO_DOCUMENT = np.iinfo(np.int64).max


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    hot_sampling: int = 1024,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller integer key.

    Returns each row's ``key``, ``n_bytes``, the maximal removed ``spans`` as zero-based byte offsets, and the
    ``kept`` bytes, which are binary because a removal may split a character. Matches are found in the original
    input and never cross document boundaries. Null text is treated as empty. Rows with the same key are not
    deduplicated against each other, and rows with a null key pass through without affecting other rows.

    Hot anchors are detected by sampling one in ``hot_sampling`` documents. Like ``shard_bytes``, this only affects
    load balancing and never changes the result.
    """
    if min_bytes < 16:
        raise ValueError("Repeats must be at least 16 bytes long.")
    content = F.coalesce(quoted_col(text).cast("binary"), F.lit(b""))
    rows = docs.select(quoted_col(key).cast("long").alias("key"), content.alias("text"))
    keyed = rows.filter(F.col("key").isNotNull())
    n_rows, n_bytes = keyed.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    shuffler = ShardShuffler(
        max((n_bytes or 0) // shard_bytes + 1, 2 * get_shuffle_partitions(docs))
    )
    sample = keyed.filter(F.pmod(F.xxhash64("key", "text"), F.lit(hot_sampling)) == 0)
    finder = _DuplicateFinder(
        min_bytes, shuffler, shard_bytes, _broadcast_hot_anchors(sample, min_bytes)
    )
    # The texts are shuffled once; all three uses read the same shuffle files.
    texts = _with_variants(keyed, n_rows)

    def join_spans(ranges: DataFrame, how: str) -> DataFrame:
        spans = shuffler.deliver(ranges).mapInArrow(
            _merge_ranges, f"of_key bigint, of_variant bigint, {SPANS_SCHEMA}"
        )
        same_salted_key = (F.col("key") == F.col("of_key")) & (
            F.col("salt") == F.shiftright("of_variant", 32)
        )
        # Compare variants by subtraction: an extra equi-join key would make Spark shuffle the texts again.
        join_condition = same_salted_key & (F.col("variant") - F.col("of_variant") == 0)
        return texts.join(spans.hint("merge"), join_condition, how).drop(
            "of_key", "of_variant"
        )

    anchors = shuffler.deliver(
        texts.filter("is_first").mapInArrow(finder.send_anchors, PAYLOAD_SCHEMA)
    )
    candidates = join_spans(
        anchors.mapInArrow(finder.find_shared_anchors, PAYLOAD_SCHEMA), "inner"
    )
    segments = shuffler.deliver(
        candidates.filter("is_first").mapInArrow(finder.send_pieces, PAYLOAD_SCHEMA)
    )
    flagged = join_spans(
        segments.mapInArrow(finder.find_repeats, PAYLOAD_SCHEMA), "left"
    ).select("key", "text", "spans")

    all_rows = flagged.unionByName(
        rows.filter(F.col("key").isNull()), allowMissingColumns=True
    )
    all_rows = all_rows.withColumn("spans", F.coalesce("spans", F.array()))
    return all_rows.mapInArrow(
        _remove_spans, f"key bigint, n_bytes bigint, {SPANS_SCHEMA}, kept binary"
    ).toDF(key, "n_bytes", "spans", "kept")


def _with_variants(df: DataFrame, n_rows: int) -> DataFrame:
    """Add ``variant``, which identifies each distinct text of a key, and ``is_first``, which is false for duplicate rows.

    Skewed keys are spread across partitions by a ``salt``, stored in the high 32 bits of the variant.
    """
    skewed_keys = (
        df.groupBy("key")
        .count()
        .filter(F.col("count") > max(n_rows / MAX_SALTED_KEYS, 2))
    )
    is_skewed = F.col("key").isin([key for key, _ in skewed_keys.collect()])
    salt = F.when(is_skewed, F.pmod(F.xxhash64("text"), F.lit(2**30))).otherwise(0)
    window_spec = Window.partitionBy("key", "salt").orderBy("text")
    rank = F.rank().over(window_spec)
    return df.withColumn("salt", salt).withColumns(
        {
            "variant": F.shiftleft("salt", 32) + rank,
            "is_first": F.row_number().over(window_spec) == rank,
        }
    )


@dataclass(frozen=True)
class _Segments:
    """A batch's segments as parallel arrays: row index, text offset, window count, anchor, and offset in ``data``."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    places: np.ndarray
    data: np.ndarray

    def records(
        self, batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        range_cols = {
            "start": self.starts.astype(np.int32),
            "count": self.counts.astype(np.uint8),
        }
        return pa.record_batch(
            {name: batch[name].take(self.rows) for name in ("key", "variant")}
            | range_cols
            | columns
        )


def _iter_segments(batch: pa.RecordBatch, window_size: int) -> Iterator[_Segments]:
    """Yield a batch's segments in chunks. If it has a ``spans`` column, only include windows starting in a span."""
    data, offsets = get_string_buffers(batch["text"])
    if "spans" in batch.schema.names:
        rows, (starts, ends) = get_parent_indices(batch["spans"]), _get_span_bounds(
            batch["spans"]
        )
    else:
        rows = np.arange(len(batch))
        starts = np.zeros(len(batch), np.int64)
        ends = np.maximum(np.diff(offsets) - window_size + 1, 0)
    parents, starts, counts = split_ranges(starts, ends - starts, SCAN_BYTES)
    rows = rows[parents]
    sizes = counts + window_size - 1

    for chunk in slices_by_size(sizes, SCAN_BYTES):
        chunk_data = data[
            expand_ranges(offsets[rows[chunk]] + starts[chunk], sizes[chunk])
        ]
        range_starts = lengths_to_offsets(sizes[chunk])[:-1]
        range_ends = range_starts + counts[chunk]
        anchors = _window_anchors(chunk_data, window_size)
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[range_starts] = is_boundary[range_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        _, positions, lengths = split_ranges(
            boundaries[:-1], np.diff(boundaries), MAX_SEGMENT_LENGTH
        )
        range_ids = range_starts.searchsorted(positions, "right") - 1
        in_range = positions < range_ends[range_ids]
        range_ids = range_ids[in_range]
        positions = positions[in_range]
        text_offsets = starts[chunk][range_ids] + positions - range_starts[range_ids]
        yield _Segments(
            rows[chunk][range_ids],
            text_offsets,
            lengths[in_range],
            mixed(anchors[positions]),
            positions,
            chunk_data,
        )


def _window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum hash of the half-length substrings of each window in ``data``."""
    half_size = window_size // 2
    words = sliding_uint64(data)
    min_hashes = combine_hashes(
        *(
            words[i : len(data) - half_size + 1 + i]
            for i in (0, (half_size - 8) // 2, half_size - 8)
        )
    )
    width = 1
    target_width = window_size - half_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _broadcast_hot_anchors(sample: DataFrame, window_size: int) -> Broadcast:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch({"anchor": chunk.anchors.view(np.int64)})
                for chunk in _iter_segments(batch, window_size)
            )

    counts = (
        sample.mapInArrow(extract_anchors, "anchor bigint").groupBy("anchor").count()
    )
    hot = (
        counts.filter(F.col("count") >= HOT_ANCHOR_THRESHOLD)
        .orderBy(F.desc("count"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    return sample.sparkSession.sparkContext.broadcast(
        np.sort(hot.toArrow()["anchor"].to_numpy().view(np.uint64))
    )


@dataclass(frozen=True)
class _DuplicateFinder:
    """Executor-side deduplication steps. A segment record covers ``count`` windows from offset ``start`` in a text."""

    window: int
    shards: ShardShuffler
    shard_bytes: int
    hot_anchors: Broadcast

    def send_anchors(self, texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route a 32-bit tag per segment to its anchor's shard. Hot anchors count as shared, so need no co-location."""

        def build_records(batch: pa.RecordBatch, segments: _Segments) -> pa.RecordBatch:
            is_hot = self._is_hot(segments.anchors)
            tagged = segments.records(
                batch, tag=segments.anchors.astype(np.uint32), hot=is_hot
            )
            return tagged.append_column(
                "shard",
                np.where(is_hot, self._homes(tagged), self.shards.of(segments.anchors)),
            )

        return self.shards.pack(
            build_records(batch, segments)
            for batch in texts
            for segments in _iter_segments(batch, self.window)
        )

    def find_shared_anchors(
        self, parcels: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find segments that are hot or share a tag with another key, and route their ranges to their text's shard."""

        def find_candidates(records: pa.RecordBatch) -> pa.RecordBatch:
            by_tag = np.sort(
                records["tag"].to_numpy().astype(np.int64) << 32
                | np.arange(len(records))
            )
            order = by_tag & 0xFFFFFFFF
            run_starts = np.flatnonzero(run_start_mask(by_tag >> 32))
            keys = records["key"].to_numpy()[order]
            is_shared = np.minimum.reduceat(keys, run_starts) < np.maximum.reduceat(
                keys, run_starts
            )
            is_candidate = (
                np.repeat(is_shared, np.diff(run_starts, append=len(keys)))
                | records["hot"].to_numpy(False)[order]
            )
            candidates = records.take(order[is_candidate])
            return self._ranges(
                candidates,
                candidates["start"].to_numpy(),
                candidates["count"].to_numpy(),
            )

        return self.shards.pack(
            find_candidates(pa.concat_batches(list(shard))) for shard in unpack(parcels)
        )

    def send_pieces(
        self, candidates: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route the bytes of each candidate segment to its anchor's shard."""

        def attach_bytes(batch: pa.RecordBatch, segments: _Segments) -> pa.RecordBatch:
            sizes = segments.counts + self.window - 1
            content = to_binary(
                segments.data[expand_ranges(segments.places, sizes)],
                lengths_to_offsets(sizes),
            )
            return segments.records(batch, anchor=segments.anchors, piece=content)

        def assign_shards(records: pa.RecordBatch) -> pa.RecordBatch:
            anchors = records["anchor"].to_numpy()
            shard_ids = np.where(
                get_lengths(records["piece"]) > 0,
                self.shards.of(anchors),
                self._homes(records),
            )
            return _replaced(records, anchor=anchors.astype(np.uint8), shard=shard_ids)

        def iter_records() -> Iterator[pa.RecordBatch]:
            batches = (
                attach_bytes(batch, segments)
                for batch in candidates
                for segments in _iter_segments(batch, self.window)
            )
            for block in coalesce_batches(batches, self.shard_bytes):
                is_hot = self._is_hot(block["anchor"].to_numpy())
                originals, duplicates = _split_duplicates(block.filter(is_hot))
                yield from (block.filter(~is_hot), duplicates)
                yield from map(
                    self._single_windows,
                    split_batch_by_size(
                        originals, get_lengths(originals["piece"]), SCAN_BYTES
                    ),
                )

        return self.shards.pack(map(assign_shards, iter_records()))

    def find_repeats(
        self, parcels: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find windows that also occur under a smaller key, and route their byte ranges to their text's shard."""
        return self.shards.pack(
            ranges
            for shard in unpack(parcels)
            for ranges in self._repeats_in_shard(shard)
        )

    def _repeats_in_shard(
        self, shard: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in coalesce_batches(shard, 2 * self.shard_bytes):
            if buffer:
                # Only duplicates can make a shard this large, and matching needs just their minimum-key occurrences.
                buffer[0], duplicates = _split_duplicates(buffer[0])
                yield self._whole_pieces(duplicates)
            buffer = [pa.concat_batches([*buffer, block])]

        (records,) = buffer
        sizes = get_lengths(records["piece"])
        anchors = records["anchor"].to_numpy()
        yield self._whole_pieces(records.filter(sizes == 0))
        n_buckets = min(
            get_lengths(records["piece"].unique()).sum() // SORT_BYTES + 1, 255
        )
        for bucket_id in range(n_buckets):
            bucket = records.filter((anchors % n_buckets == bucket_id) & (sizes > 0))
            if len(bucket):
                yield from self._repeated_windows(bucket)

    def _repeated_windows(self, records: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Build a suffix array over the distinct segments and yield ranges of windows that occur under a smaller key."""
        segments = records["piece"].dictionary_encode()
        codes = segments.indices.to_numpy()
        keys = records["key"].to_numpy()
        data, offsets = get_string_buffers(segments.dictionary)
        n_windows = np.diff(offsets) - self.window + 1
        min_keys = np.full(len(data), NO_DOCUMENT)
        min_keys[expand_ranges(offsets[:-1], n_windows)] = np.repeat(
            _min_key_per_code(codes, keys), n_windows
        )

        order = build_suffix_array(data)
        group_starts = np.flatnonzero(
            compute_permuted_lcp(data, order)[order] < self.window
        )
        min_keys[order] = np.repeat(
            np.minimum.reduceat(min_keys[order], group_starts),
            np.diff(group_starts, append=len(data)),
        )

        counts = records["count"].to_numpy().astype(np.int64)
        for chunk in slices_by_size(counts, SORT_BYTES):
            rows = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            positions = expand_ranges(offsets[codes[chunk]], counts[chunk])
            is_duplicate = min_keys[positions] < keys[rows]
            bounds = np.flatnonzero(run_start_mask(is_duplicate) | run_start_mask(rows))
            run_starts = bounds[is_duplicate[bounds]]
            lengths = np.diff(bounds, append=len(rows))[is_duplicate[bounds]]
            duplicates = records.select(["key", "variant", "start"]).take(
                rows[run_starts]
            )
            starts = (
                duplicates["start"].to_numpy()
                + positions[run_starts]
                - offsets[codes[rows[run_starts]]]
            )
            yield self._ranges(duplicates, starts, lengths + self.window - 1)

    def _single_windows(self, records: pa.RecordBatch) -> pa.RecordBatch:
        """Explode segments into single-window segments, each anchored by a hash of the entire window."""
        data, offsets = get_string_buffers(records["piece"])
        rows, positions, ones = split_ranges(
            offsets[:-1], records["count"].to_numpy().astype(np.int64), 1
        )
        words = sliding_uint64(data)
        windows = records.take(rows)
        return _replaced(
            windows,
            start=(windows["start"].to_numpy() + positions - offsets[rows]).astype(
                np.int32
            ),
            count=ones.astype(np.uint8),
            anchor=combine_hashes(
                *(
                    mixed(words[positions + min(i, self.window - 8)])
                    for i in range(0, self.window, 8)
                )
            ),
            piece=to_binary(
                data[expand_ranges(positions, ones * self.window)],
                lengths_to_offsets(ones * self.window),
            ),
        )

    def _is_hot(self, anchors: np.ndarray) -> np.ndarray:
        hot = self.hot_anchors.value
        return (
            hot.take(hot.searchsorted(anchors), mode="clip") == anchors
            if len(hot)
            else np.zeros(len(anchors), bool)
        )

    def _homes(self, records: pa.RecordBatch) -> np.ndarray:
        """Return each record's shard by hashing its key and variant, which co-locates all ranges of a text."""
        return self.shards.of(
            combine_hashes(
                *(
                    records[name].to_numpy().view(np.uint64)
                    for name in ("key", "variant")
                )
            )
        )

    def _whole_pieces(self, records: pa.RecordBatch) -> pa.RecordBatch:
        sizes = records["count"].to_numpy().astype(np.int32) + self.window - 1
        return self._ranges(records, records["start"].to_numpy(), sizes)

    def _ranges(
        self, records: pa.RecordBatch, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.RecordBatch:
        ranges = {
            "start": starts.astype(np.int32),
            "length": lengths.astype(np.int32),
            "shard": self._homes(records),
        }
        return _replaced(records.select(["key", "variant"]), **ranges)


def _replaced(
    records: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(records.schema.names, records.columns)) | columns)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _min_key_per_code(codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    min_keys = np.full(codes.max(initial=-1) + 1, NO_DOCUMENT)
    np.minimum.at(min_keys, codes, keys)
    return min_keys


def _split_duplicates(records: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into minimum-key occurrences and duplicates under larger keys, clearing the duplicates' bytes."""
    codes = _dictionary_encode(records["piece"])
    keys = records["key"].to_numpy()
    is_duplicate = _min_key_per_code(codes, keys)[codes] < keys
    return records.filter(~is_duplicate), _replaced(
        records.filter(is_duplicate), piece=pa.repeat(b"", int(is_duplicate.sum()))
    )


def _get_span_bounds(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        spans.flatten().field("start").to_numpy(),
        spans.flatten().field("end").to_numpy(),
    )


def _merge_ranges(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent or overlapping ranges into ``spans``, producing one row per text that has ranges."""
    for shard in unpack(parcels):
        ranges = pa.concat_batches(list(shard))
        text_ids = _dictionary_encode(
            pa.array(
                _dictionary_encode(ranges["key"]) << 32
                | _dictionary_encode(ranges["variant"])
            )
        )
        starts = ranges["start"].to_numpy()
        # Pack the text ID into the high bits so that ranges from different texts are never merged.
        order = np.argsort(text_ids << 32 | starts)
        packed_starts = (text_ids << 32 | starts)[order]
        max_ends = np.maximum.accumulate(
            packed_starts + ranges["length"].to_numpy()[order]
        )
        run_starts = np.flatnonzero(np.append(True, packed_starts[1:] > max_ends[:-1]))
        packed_starts = packed_starts[run_starts]
        packed_ends = max_ends[np.append(run_starts[1:], len(order)) - 1]
        spans = pa.StructArray.from_arrays(
            [packed_starts & 0xFFFFFFFF, packed_ends & 0xFFFFFFFF], ["start", "end"]
        )
        text_keys = ranges.select(["key", "variant"]).take(
            order[run_starts[run_start_mask(packed_starts >> 32)]]
        )
        yield text_keys.append_column(
            "spans", to_lists(spans, packed_starts >> 32, len(text_keys))
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch_by_size(batch, get_lengths(batch["text"])):
            data, offsets = get_string_buffers(chunk["text"])
            starts, ends = _get_span_bounds(chunk["spans"])
            keep_mask = np.ones(len(data), bool)
            keep_mask[
                expand_ranges(
                    offsets[get_parent_indices(chunk["spans"])] + starts, ends - starts
                )
            ] = False
            deduplicated = to_binary(
                data[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))
            )
            yield _replaced(
                chunk.select(["key"]),
                n_bytes=np.diff(offsets),
                spans=chunk["spans"],
                kept=deduplicated,
            )
