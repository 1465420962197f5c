"""Near-duplicate detection: LSH on sketches finds candidate pairs, which are verified on the full shingle sets.

All documents with identical shingle sets collapse into one *node*. Two similar nodes that share an LSH bucket
always end up in the same group, without enumerating all pairs in the bucket:

1. Each bucket becomes a tree in which a node points to a smaller node, its *pivot*, and is compared with it.
   This resolves every bucket whose nodes end up in one group, at a cost linear in the bucket size.
2. Similar sets share one of their rarest shingles (prefix filtering). Unresolved nodes are clustered by those
   shingles, which separates documents that merely quote the same passage.
3. Clusters that still contain several groups are compared exhaustively in blocks of bounded size, skipping pairs
   within the largest group.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.arrays import BATCH_BYTES
from tallyfit.llm.buckets import build_bucket_edges
from tallyfit.llm.frames import lookup, map_batches, row_join_key, stored, sanitize_text
from tallyfit.llm.sketching import band_hashes, fast_sketches, shingle_sets
from tallyfit.operators.batchwise import matrix_to_lists, get_parent_indices
from tallyfit.operators.components import connected_components
from tallyfit.operators.lookup import broadcast_if_small
from tallyfit.sources.storage import checkpoint, checkpoint_with_metrics

# Approximate block size in shingles. Small sets are counted at a minimum size, which also limits the sets per block.
SHINGLES_PER_BLOCK = 2**17
MIN_COUNTED_SHINGLES = 256
# Number of shingle columns per matrix multiplication when comparing two blocks.
MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    LSH misses a pair of similarity ``s`` with probability about ``(1 - s ** band_rows) ** bands``: by default
    1 in 100,000 at exactly 0.8, and 1 in 700 million at 0.85. Lower ``band_rows`` when lowering ``percent``.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 64
    band_rows: int = 8

    def holds(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing ``overlap`` shingles match. Accepts columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``component_id`` (the smallest key in its group) and ``kept``.

    A row is kept if its key equals ``component_id``. Null texts and texts without words never match other rows.
    Rows with duplicate keys are grouped independently by their own text. Null keys sort last.
    """
    grouped = _assign_duplicate_groups(docs, similarity, key, text, block_shingles)
    return grouped.select(
        F.col("row.key").alias(key), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row per group, with the smallest key. Rows with the same key and text are deduplicated."""
    grouped = _assign_duplicate_groups(docs, similarity, key, text, SHINGLES_PER_BLOCK)
    duplicates = grouped.filter(F.col("row") != F.col("first_row")).select("row")
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), row_join_key(key, text).alias("row")
    )
    return (
        keyed_docs.join(duplicates.hint("merge"), "row", "left_anti")
        .dropDuplicates(["row"])
        .select("doc.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    key: str,
    text: str,
    block_shingles: int,
) -> DataFrame:
    texts = docs.select(
        row_join_key(key, text).alias("row"), sanitize_text(text).alias("text")
    )
    sketches = stored(
        _compute_sketches(texts, similarity).withColumn(
            "serial", F.monotonically_increasing_id()
        ),
        "sketches",
    )
    sort_key = F.struct(F.col("row.key").isNull().alias("keyless"), "row", "serial")
    nodes = checkpoint(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.col("first.serial"))
    )

    buckets = sketches.select(F.col("serial").alias("node"), "buckets").join(
        nodes.select("node").hint("merge"), "node"
    )
    candidate_pairs = checkpoint(
        build_bucket_edges(buckets, sketches.count() * similarity.bands)
    )
    candidates = nodes.select("first.row", "node").join(
        _find_candidate_clusters(candidate_pairs), "node"
    )
    sets = checkpoint(
        _build_shingle_sets(
            texts.join(broadcast_if_small(candidates), "row").dropDuplicates(["row"]),
            similarity,
        )
    )

    edges = checkpoint(_verify_candidate_pairs(candidate_pairs, sets, similarity))
    unresolved = _filter_candidate_sets(
        _filter_unresolved_clusters(sets, connected_components(edges)), similarity
    )
    groups = connected_components(
        edges.union(_compare_in_blocks(unresolved, similarity, block_shingles))
    )

    members = checkpoint(_with_group(nodes, groups))
    canonical = members.groupBy("group").agg(
        F.min("first")["row"].alias("first_row"), F.sum("copies").alias("rows")
    )
    duplicate_nodes = lookup(
        canonical.filter(F.col("rows") > 1), "group", "rows"
    ).attach(members, "first_row")
    canonical_by_digest = lookup(
        duplicate_nodes.select("digest", "first_row", "copies"), "digest", "copies"
    )
    rows = canonical_by_digest.attach(
        sketches.select("row", "n_shingles", "digest"), "first_row", how="left"
    )
    rows = rows.withColumn("first_row", F.coalesce("first_row", "row"))
    return rows.withColumns(
        {
            "component_id": F.col("first_row.key"),
            "kept": F.expr("row.key <=> first_row.key"),
        }
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and its LSH ``buckets``."""

    def sketch_batch(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        sketches = fast_sketches(
            shingles, offsets, similarity.bands * similarity.band_rows
        )
        return [
            np.diff(offsets),
            digests,
            matrix_to_lists(band_hashes(sketches, similarity.bands).view(np.int64)),
        ]

    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return map_batches(
        texts, F.col("text"), sketch_batch, schema, ["row"], BATCH_BYTES // 2
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, similarity.shingle_words)
        return [
            np.diff(offsets),
            pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64)),
        ]

    return map_batches(
        texts,
        F.col("text"),
        shingle_batch,
        "size bigint, shingles array<bigint>",
        ["node", "cluster"],
    )


def _find_candidate_clusters(pairs: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``cluster`` that contains all nodes sharing a bucket with it."""
    return connected_components(pairs).toDF("node", "cluster").hint("merge")


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (node, pivot) pairs whose full shingle sets match. Skewed pivots are spread across many tasks."""
    sets = sets.select("node", "size", "shingles").hint("merge")
    pivots = (
        pairs.groupBy("pivot")
        .count()
        .join(sets.toDF("pivot", "pivot_size", "pivot_set"), "pivot")
    )
    set_pairs = lookup(pivots, "pivot", "count").attach(
        pairs.join(sets, "node"), "pivot_size", "pivot_set"
    )
    overlap = F.array_size(F.array_intersect("shingles", "pivot_set")).cast("long")
    return set_pairs.filter(
        similarity.holds(overlap, F.col("size"), F.col("pivot_size"))
    ).select("node", "pivot")


def _with_group(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    joined = nodes.join(groups.hint("merge"), "node", "left")
    return joined.withColumn("group", F.coalesce("component", "node")).drop("component")


def _filter_unresolved_clusters(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the shingle sets, with their ``group``, from clusters that contain more than one group."""
    grouped = _with_group(sets, groups)
    is_unresolved = (F.min("group") < F.max("group")).alias("is_torn")
    unresolved = (
        grouped.groupBy("cluster")
        .agg(F.count("*").alias("nodes"), is_unresolved)
        .filter("is_torn")
    )
    return lookup(unresolved, "cluster", "nodes").attach(grouped).drop("cluster")


def _filter_candidate_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Use prefix filtering to keep the sets that may match another. Any two similar sets get the same ``cluster``.

    Two similar sets lack at most ``100 - percent`` percent of each other's shingles, so with shingles sorted rarest
    first, at most that fraction of either precedes their first shared shingle (Chaudhuri, Ganti and Kaushik, 2006).
    """
    sets, metrics = checkpoint_with_metrics(sets, shingles=F.sum("size"))
    shingles = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )["shingle"]
    rare_start = F.ceil(F.col("size") * similarity.percent / 100).cast("int")
    prefixes = (
        lookup(shingle_counts, "shingle", "count")
        .attach(shingles, "count")
        .groupBy("node", "size")
        .agg(
            F.slice(by_frequency_desc, rare_start, F.col("size").cast("int")).alias(
                "buckets"
            )
        )
    )
    return checkpoint(
        sets.join(
            _find_candidate_clusters(
                build_bucket_edges(prefixes, metrics["shingles"] or 0)
            ),
            "node",
        )
    )


def _compare_in_blocks(
    sets: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return edges that connect all similar sets within each cluster.

    Sets outside a cluster's largest group are hashed into the outer blocks, and the largest group into the inner
    blocks that follow. Each outer block is compared with every block, with one task per block pair.
    """
    load = F.sum(F.greatest("size", F.lit(MIN_COUNTED_SHINGLES)))
    groups = sets.groupBy("cluster", "group").agg(load.alias("load"))
    clusters = groups.groupBy("cluster").agg(
        F.max(F.struct("load", "group"))["group"].alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / block_shingles).alias("outer_blocks"),
        F.ceil(F.max("load") / block_shingles).alias("inner_blocks"),
        F.sum("load").alias("load"),
    )
    outer = F.col("outer_blocks")
    inner = F.col("inner_blocks")
    node_hash = F.xxhash64("node")
    is_inner = F.col("group") == F.col("largest")
    block_pairs = (
        lookup(clusters.filter(outer > 0), "cluster", "load")
        .attach(sets, "largest", "outer_blocks", "inner_blocks")
        .withColumn(
            "block",
            F.when(is_inner, outer + F.pmod(node_hash, inner)).otherwise(
                F.pmod(node_hash, outer)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1
                )
            ),
        )
        .select(
            "cluster",
            F.sort_array(F.array("block", "partner")).alias("blocks"),
            "node",
            "size",
            "shingles",
        )
    )

    def compare_block_pair(members: pa.Table) -> pa.Table:
        nodes = members["node"].to_numpy()
        sizes = members["size"].to_numpy()
        overlaps = _intersection_sizes(members["shingles"].combine_chunks())
        roots = _find_component_roots(similarity.holds(overlaps, sizes[:, None], sizes))
        is_non_root = roots != np.arange(len(nodes))
        return pa.table(
            {"node": nodes[is_non_root], "pivot": nodes[roots[is_non_root]]}
        )

    return block_pairs.groupBy("cluster", "blocks").applyInArrow(
        compare_block_pair, "node bigint, pivot bigint"
    )


def _intersection_sizes(sets: pa.Array) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = get_parent_indices(sets)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, is_shared.sum(), MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(MATRIX_COLUMNS, is_shared.sum() - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
