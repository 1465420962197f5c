"""Approximate nearest neighbour search over sparse vectors, with recall measured on every run.

The vectors are sorted several times, each time by a few terms sampled in proportion to their weight
(weighted MinHash), which tends to make similar vectors adjacent. Each sorted run is split into tiles;
one matrix product scores a tile, and the task emits only each vector's top matches. Range partitioning
spreads a hot term, or a million duplicates of one vector, evenly across tasks.

An exact search on a small sample of probe vectors provides the ground truth. More sorts are added until
the probes' matches reach the target fraction of their exact top-k similarity sum.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.numeric import seeded_hash
from tallyfit.functions.vectors import squared_norm
from tallyfit.operators.batchwise import (
    deduplicate_batch,
    matrix_to_lists,
    splitmix_uniform,
    get_parent_indices,
    lookup_indices,
    rebatch,
)
from tallyfit.operators.ranking import number_rows, top_per_group
from tallyfit.operators.relational import get_shuffle_partitions
from tallyfit.operators.sparse import vectorize_term_counts
from tallyfit.operators.tfidf import (
    Dictionary,
    count_docs_per_word,
    doc_frequency_order,
    materialize_term_counts,
)
from tallyfit.sources.storage import checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)

# The number of sampled terms that make up a vector's key in one sort.
TERMS_PER_SORT_KEY = 3
# Terms are sampled in proportion to their value raised to this power, since the largest dominate cosine similarity.
SAMPLING_EXPONENT = 3
# Each pass doubles the total number of sorts, but shuffles at most this many copies of the vectors at once.
SORTS_PER_PASS = 64
# A tile's shared terms are multiplied in blocks of this size to bound task memory.
TERMS_PER_BLOCK = 4096

Metric = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def cosine(
    dots: np.ndarray, left_mass: np.ndarray, right_mass: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity from dot products and squared norms."""
    return dots / np.sqrt(left_mass) / np.sqrt(right_mass)


def jaccard(
    dots: np.ndarray, left_mass: np.ndarray, right_mass: np.ndarray
) -> np.ndarray:
    """Compute Jaccard similarity from intersection sizes and set sizes."""
    return dots / (left_mass + right_mass - dots)


@dataclass(frozen=True)
class NeighbourSearch:
    """A search for up to ``k`` neighbours per vector with a positive similarity of at least ``min_similarity``.

    The search runs until a sample of ``probes`` vectors reaches the fraction ``recall`` of its exact top-k
    similarity sum.
    """

    metric: Metric
    k: int
    min_similarity: float = 0.0
    recall: float = 0.95
    probes: int = 512
    tile_rows: int = 512
    first_sorts: int = 6

    def matches(self, vectors: DataFrame) -> DataFrame:
        """Return ``(id, other, similarity)`` matches for rows of ``id``, ``terms``, positive ``values`` and ``mass``.

        ``mass`` is the squared norm. Terms unique to one vector contribute to it, but may be omitted from ``terms``.
        ``vectors`` is scanned several times, so it should be materialized.
        """
        vectors = vectors.filter(F.array_size("terms") > 0)
        sample_hash = seeded_hash(0, "id")
        probes = (
            vectors.withColumn("lot", sample_hash)
            .orderBy("lot")
            .limit(self.probes)
            .toArrow()
        )
        is_probe = sample_hash <= max(probes["lot"].to_pylist(), default=0)
        exact_sum = (
            self._probe_exactly(vectors, probes).agg(F.sum("similarity")).first()[0]
            or 0.0
        )

        top_matches, sorts = None, range(self.first_sorts)
        while True:
            candidates = self._match_tiles(vectors, sorts)
            top_matches, metrics = checkpoint_with_metrics(
                self.best(
                    candidates
                    if top_matches is None
                    else candidates.unionByName(top_matches)
                ),
                attained=F.sum(F.when(is_probe, F.col("similarity"))),
            )
            approx_sum = metrics["attained"] or 0.0
            logger.info(
                "After %d sorts, the probes have found %.1f of %.1f.",
                sorts.stop,
                approx_sum,
                exact_sum,
            )
            if approx_sum >= self.recall * exact_sum or math.isclose(
                approx_sum, exact_sum
            ):
                return top_matches
            sorts = range(sorts.stop, sorts.stop + min(sorts.stop, SORTS_PER_PASS))

    def best(self, matches: DataFrame) -> DataFrame:
        """Deduplicate matches and keep the ``k`` most similar neighbours per id."""
        distinct = (
            matches.repartition("id")
            .groupBy("id", "other")
            .agg(F.max("similarity").alias("similarity"))
        )
        return top_per_group(
            distinct, ["id"], [F.desc("similarity"), "other"], self.k
        ).drop("place")

    def _probe_exactly(self, vectors: DataFrame, probes: pa.Table) -> DataFrame:
        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in rebatch(batches, self.tile_rows):
                yield from (
                    self._score(block, tile)
                    for block in rebatch(probes.to_batches(), self.tile_rows)
                )

        return self.best(vectors.mapInArrow(score_partition, _match_schema(vectors)))

    def _match_tiles(self, vectors: DataFrame, sorts: range) -> DataFrame:
        @F.arrow_udf("array<bigint>")
        def sort_keys(terms: pa.Array, values: pa.Array) -> pa.Array:
            return matrix_to_lists(_sort_keys(terms, values, sorts))

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in rebatch(batches, self.tile_rows):
                deduplicated = deduplicate_batch(tile, "id")
                yield self._score(deduplicated, deduplicated)

        keyed = checkpoint(vectors.withColumn("keys", sort_keys("terms", "values")))
        exploded = keyed.select(
            "id", "terms", "values", "mass", F.posexplode("keys").alias("sort", "key")
        )
        order = ["sort", "key", seeded_hash(sorts.start, "sort", "id")]
        ordered = exploded.repartitionByRange(
            get_shuffle_partitions(exploded), *order
        ).sortWithinPartitions(*order)
        return ordered.mapInArrow(score_partition, _match_schema(vectors))

    def _score(self, left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
        """Return the top ``k`` matches in ``right`` for each vector in ``left``, excluding self-matches."""
        similarity = self.metric(
            _dot_products(left, right),
            left["mass"].to_numpy()[:, None],
            right["mass"].to_numpy(),
        )
        self_indices = lookup_indices(right["id"], left["id"])
        similarity[self_indices >= 0, self_indices[self_indices >= 0]] = 0

        k = min(self.k, right.num_rows)
        rows = np.repeat(np.arange(left.num_rows), k)
        columns = np.argpartition(-similarity, k - 1, axis=1)[:, :k].ravel()
        scores = similarity[rows, columns]
        mask = (scores > 0) & (scores >= self.min_similarity)
        return pa.record_batch(
            {
                "id": left["id"].take(rows[mask]),
                "other": right["id"].take(columns[mask]),
                "similarity": scores[mask],
            }
        )


def _match_schema(vectors: DataFrame) -> str:
    id_type = vectors.schema["id"].dataType.simpleString()
    return f"id {id_type}, other {id_type}, similarity double"


def _sort_keys(terms: pa.Array, values: pa.Array, sorts: range) -> np.ndarray:
    """Pack ``TERMS_PER_SORT_KEY`` sampled term hashes into one key per vector and sort, the first in the high bits."""
    encoded = terms.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    weights = values.flatten().to_numpy() ** SAMPLING_EXPONENT
    rows = get_parent_indices(terms)
    offsets = np.searchsorted(rows, np.arange(len(terms)))
    bits = 63 // TERMS_PER_SORT_KEY

    keys = np.zeros((len(terms), len(sorts)), dtype=np.int64)
    for column, sort in enumerate(sorts):
        for draw in range(sort * TERMS_PER_SORT_KEY, (sort + 1) * TERMS_PER_SORT_KEY):
            # Taking the minimum exponential variate samples a term in proportion to its weight.
            # A term gets the same random number in every vector, which keeps the sampling consistent.
            variates = (
                -np.log1p(-splitmix_uniform(vocabulary, 2 * draw))[codes] / weights
            )
            is_sampled = variates == np.minimum.reduceat(variates, offsets)[rows]
            hashes = np.zeros(len(terms), dtype=np.int64)
            hashes[rows[is_sampled]] = (
                splitmix_uniform(vocabulary[codes[is_sampled]], 2 * draw + 1) * 2**bits
            )
            keys[:, column] = keys[:, column] << bits | hashes
    return keys


def _dot_products(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Compute pairwise dot products between different vectors, using only their shared terms."""
    if left is right:
        terms, counts = np.unique(
            left["terms"].flatten().to_numpy(), return_counts=True
        )
        shared_terms = terms[counts > 1]
    else:
        shared_terms = np.intersect1d(
            left["terms"].flatten().to_numpy(), right["terms"].flatten().to_numpy()
        )
    dots = np.zeros((left.num_rows, right.num_rows))
    for start in range(0, len(shared_terms), TERMS_PER_BLOCK):
        block_terms = pa.array(shared_terms[start : start + TERMS_PER_BLOCK])
        block = _to_dense(left, block_terms)
        dots += block @ (block if left is right else _to_dense(right, block_terms)).T
    return dots


def _to_dense(vectors: pa.RecordBatch, terms: pa.Array) -> np.ndarray:
    rows = get_parent_indices(vectors["terms"])
    columns = lookup_indices(terms, vectors["terms"].flatten())
    present = columns >= 0
    block = np.zeros((vectors.num_rows, len(terms)))
    block[rows[present], columns[present]] = (
        vectors["values"].flatten().to_numpy()[present]
    )
    return block


def collect_neighbours(keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``neighbours`` and ``similarities``, most similar first, for each row of the single-column ``keys``."""
    (key,) = keys.columns
    neighbours = matches.groupBy(F.col("id").alias(key)).agg(
        F.sort_array(F.collect_list(F.struct("similarity", "other")), asc=False).alias(
            "best"
        )
    )
    return keys.join(neighbours.hint("merge"), key, "left").select(
        key,
        F.coalesce("best.other", F.array()).alias("neighbours"),
        F.coalesce("best.similarity", F.array()).alias("similarities"),
    )


def find_similar_documents(
    docs: DataFrame, key: str, tokens: Column, k: int = 3, recall: float = 0.92
) -> DataFrame:
    """Find each document's neighbours by TF-IDF cosine similarity, in the format of ``collect_neighbours``."""
    # Every sort shuffles the vectors, so keep them compressible: encode terms as ranks instead of hashes, and skip
    # document length normalization, which does not affect cosine similarity.
    term_counts = materialize_term_counts(docs, [key], tokens).withColumn(
        "total_words", F.lit(1)
    )
    ranked, _ = number_rows(
        count_docs_per_word(term_counts, F.col("terms.word")),
        doc_frequency_order(),
        "word_index",
    )
    # Words that occur in only one document cannot produce a match. They get index -1 and only contribute to the norm.
    index = F.when(F.col("num_docs") > 1, F.col("word_index")).otherwise(-1)
    dictionary = Dictionary(ranked.withColumn("word_index", index))
    entries = F.arrays_zip(
        F.col("indices").alias("terms"), F.col("weights").alias("values")
    )
    vectors = vectorize_term_counts(term_counts, dictionary).select(
        F.col(key).alias("id"),
        F.filter(
            entries, lambda entry: (entry["terms"] >= 0) & (entry["values"] > 0)
        ).alias("shared"),
        squared_norm("weights").alias("mass"),
    )
    search = NeighbourSearch(cosine, k, recall=recall, first_sorts=4)
    matches = search.matches(
        checkpoint(vectors.select("id", "shared.terms", "shared.values", "mass"))
    )
    return collect_neighbours(docs.select(key), matches)


def find_similar_sets(
    item_tags: DataFrame,
    item: str,
    k: int = 5,
    min_similarity: float = 0.4,
    min_size: int = 1,
    recall: float = 0.97,
    **search_options,
) -> DataFrame:
    """Find each item's neighbours by Jaccard similarity, in the format of ``collect_neighbours``.

    Only items with at least ``min_size`` rows of ``(item, tag)`` are included.
    """
    tag_sets = checkpoint(
        item_tags.groupBy(F.col(item).alias("id"))
        .agg(
            F.collect_list(F.xxhash64("tag")).alias("terms"),
            F.count("*").cast("double").alias("mass"),
        )
        .filter(F.col("mass") >= min_size)
    )
    search = NeighbourSearch(jaccard, k, min_similarity, recall, **search_options)
    matches = search.matches(
        tag_sets.withColumn("values", F.array_repeat(F.lit(1.0), F.array_size("terms")))
    )
    return collect_neighbours(tag_sets.select(F.col("id").alias(item)), matches)
