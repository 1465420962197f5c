"""The document-term matrix as one sparse vector per document: ``(dimension, indices, weights)``.

Indices are sorted in ascending order, and a document without words has two empty arrays. When the IDF table is
small enough to broadcast, vectors are built within each partition and the corpus is not shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.text import hash_bucket
from tallyfit.operators.batchwise import (
    get_parent_indices,
    lookup_indices,
    compute_term_frequencies,
    to_lists,
)
from tallyfit.operators.tfidf import (
    Dictionary,
    count_terms,
    term_frequency,
    explode_terms,
)

# With this many hash buckets, the broadcast IDF array is 32 MB.
MAX_BUCKETS = 2**22


def build_tfidf_vectors(
    docs: DataFrame, keep: Sequence[str], tokens: Column, dictionary: Dictionary
) -> DataFrame:
    """Build a TF-IDF vector for each document, using a dictionary that has a ``word_index`` column.

    ``keep`` lists the passthrough columns and must uniquely identify a document. Out-of-vocabulary words are omitted.
    """
    return vectorize_term_counts(count_terms(docs, keep, tokens), dictionary)


def vectorize_term_counts(counted: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Like ``build_tfidf_vectors``, but takes the output of ``count_terms`` or ``materialize_term_counts``."""
    keep = counted.drop("total_words", "terms").columns
    vectorize = (
        _vectorize_with_broadcast
        if dictionary.lookup.fits_broadcast
        else _vectorize_with_join
    )
    dimension = F.lit(dictionary.size).cast("long").alias("dimension")
    return vectorize(counted, keep, dictionary).select(
        *keep, dimension, "indices", "weights"
    )


def _vectorize_with_broadcast(
    counted: DataFrame, keep: Sequence[str], dictionary: Dictionary
) -> DataFrame:
    idf_table = (
        dictionary.table.select("word", "word_index", "idf")
        .toArrow()
        .sort_by("word_index")
    )
    idf_broadcast = counted.sparkSession.sparkContext.broadcast(idf_table)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words, indices, idf = (
            column.combine_chunks() for column in idf_broadcast.value.columns
        )
        for batch in batches:
            terms = batch["terms"].flatten()
            rows = get_parent_indices(batch["terms"])
            vocab_positions = lookup_indices(words, terms.field("word"))
            term_order = np.argsort(rows * len(words) + vocab_positions)
            term_order = term_order[vocab_positions[term_order] >= 0]
            rows = rows[term_order]
            vocab_positions = vocab_positions[term_order]
            tf = (
                terms.field("occurrences").to_numpy()[term_order]
                / batch["total_words"].take(rows).to_numpy()
            )
            yield (
                batch.select(keep)
                .append_column(
                    "indices", to_lists(indices.take(vocab_positions), rows, len(batch))
                )
                .append_column(
                    "weights",
                    to_lists(tf * idf.to_numpy()[vocab_positions], rows, len(batch)),
                )
            )

    schema = f"{counted.select(*keep).schema.toDDL()}, indices array<bigint>, weights array<double>"
    return counted.mapInArrow(vectorize_batches, schema)


def _vectorize_with_join(
    counted: DataFrame, keep: Sequence[str], dictionary: Dictionary
) -> DataFrame:
    frequencies = term_frequency(explode_terms(counted, wordless=True))
    weights = dictionary.weigh(frequencies, "word_index", how="left")
    is_known_word = F.col("word").isNotNull() & F.col("word_index").isNotNull()
    entry = F.struct(
        F.col("word_index").alias("indices"), F.col("tf_idf").alias("weights")
    )
    vectors = weights.groupBy(*keep).agg(
        F.sort_array(F.collect_list(F.when(is_known_word, entry))).alias("cells")
    )
    return vectors.select(*keep, "cells.indices", "cells.weights")


def build_hashed_tfidf_vectors(
    docs: DataFrame, key: str, tokens: Column, buckets: int
) -> DataFrame:
    """Build a TF-IDF vector for each document using feature hashing, which needs no vocabulary.

    The extra column ``terms`` lists the document's distinct words, each with its ``bucket`` and that
    bucket's ``tf_idf``. Words that hash to the same bucket have the same weight.
    """
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(
            f"buckets must lie between 1 and {MAX_BUCKETS}, not {buckets}."
        )

    def hash_tokens(words: Column) -> Column:
        return F.transform(words, lambda word: hash_bucket(word, buckets))

    idf_table = Dictionary.fit(docs, hash_tokens(tokens)).table.toArrow()
    idf = np.zeros(buckets)
    idf[idf_table["word"].to_numpy()] = idf_table["idf"]
    idf_broadcast = docs.sparkSession.sparkContext.broadcast(idf)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, token_lists, token_buckets = batch.columns
            yield pa.record_batch(
                {
                    key: keys,
                    **_compute_bucket_weights(
                        token_lists, token_buckets, idf_broadcast.value
                    ),
                }
            )

    schema = (
        f"{docs.select(key).schema.toDDL()}, indices array<int>, weights array<double>, "
        "terms array<struct<word: string, bucket: int, tf_idf: double>>"
    )
    tokenized = docs.select(key, tokens.alias("_tokens")).withColumn(
        "_buckets", hash_tokens(F.col("_tokens"))
    )
    dimension = F.lit(buckets).cast("long").alias("dimension")
    return tokenized.mapInArrow(vectorize_batches, schema).select(
        key, dimension, "indices", "weights", "terms"
    )


def _compute_bucket_weights(
    token_lists: pa.Array, token_buckets: pa.Array, idf: np.ndarray
) -> dict[str, pa.Array]:
    """Compute the ``indices``, ``weights`` and ``terms`` columns for one batch of token lists and their buckets."""
    buckets = token_buckets.flatten().to_numpy()
    rows, indices, tf = compute_term_frequencies(token_lists, buckets)
    weights = tf * idf[indices]

    # Deduplicate by (document, word), keeping the first occurrence, then look up the weight of its bucket.
    tokens = token_lists.flatten()
    token_rows = get_parent_indices(token_lists)
    word_codes = pc.dictionary_encode(tokens).indices.to_numpy()
    _, first_idx = np.unique(token_rows * len(tokens) + word_codes, return_index=True)
    entry_idx = np.searchsorted(
        rows * len(idf) + indices, token_rows[first_idx] * len(idf) + buckets[first_idx]
    )
    terms = pa.record_batch(
        {
            "word": tokens.take(first_idx),
            "bucket": buckets[first_idx],
            "tf_idf": weights[entry_idx],
        }
    )
    return {
        "indices": to_lists(indices.astype(np.int32), rows, len(token_lists)),
        "weights": to_lists(weights, rows, len(token_lists)),
        "terms": to_lists(
            terms.to_struct_array(), token_rows[first_idx], len(token_lists)
        ),
    }
