"""Document retrieval and per-class keyword extraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.functions.numeric import rounded_sort_key
from tallyfit.functions.text import words
from tallyfit.functions.vectors import explode_sparse_vector, squared_norm, l2_normalize
from tallyfit.operators import tfidf
from tallyfit.operators.lookup import LookupTable, with_group_aggregates
from tallyfit.operators.ranking import first_row_per_group, top_per_group
from tallyfit.operators.relational import (
    filter_in,
    get_shuffle_partitions,
    with_column_once,
)
from tallyfit.operators.sparse import build_tfidf_vectors, vectorize_term_counts
from tallyfit.sources.storage import checkpoint
from tallyfit.sources.tables import create_small_df

# Cosine similarities that agree to this many decimal places rank as ties.
COSINE_DECIMALS = 9
# Maximum number of vector entries for a group to be processed in one task. Sorting this many takes a few MB.
GROUP_CELLS = 2**16


def find_words(
    docs: DataFrame, keep: Sequence[str], text: str, query_words: Sequence[str]
) -> DataFrame:
    """Return ``occurrences`` and ``first_position`` per document and matched word. ``keep`` must include the key."""
    matches = filter_in(
        tfidf.explode_tokens(docs, keep, words(text)), "word", query_words
    )
    return matches.groupBy(*keep, "word").agg(
        F.count("*").alias("occurrences"), F.min("position").alias("first_position")
    )


def _build_indexed_dictionary(docs: DataFrame, tokens: Column) -> tfidf.Dictionary:
    """Build a dictionary for comparing vectors. Indices only need to be unique, so the words are not sorted."""
    doc_frequencies = tfidf.count_docs_per_word(docs, tokens)
    return tfidf.Dictionary(
        doc_frequencies.withColumn("word_index", F.monotonically_increasing_id())
    )


def search(
    docs: DataFrame, key: str, text: str, queries: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the top ``k`` documents per query by TF-IDF cosine similarity as ``(search_text, key, place, score)``.

    Only documents containing a query term are vectorized, and only their matching terms are shuffled.
    """
    spark = docs.sparkSession
    dictionary = _build_indexed_dictionary(docs, words(text))
    query_df = create_small_df(
        spark, [(query,) for query in set(queries)], "search_text string"
    )
    query_tf = tfidf.term_frequency(
        tfidf.term_counts(query_df, ["search_text"], words("search_text"))
    )
    weighted = dictionary.table.join(F.broadcast(query_tf), "word").withColumn(
        "tf_idf", F.col("tf") * F.col("idf")
    )
    norm = F.sqrt(
        F.sum(F.col("tf_idf") * F.col("tf_idf")).over(Window.partitionBy("search_text"))
    )
    query_terms = (
        weighted.filter(F.col("tf_idf") > 0)
        .select(
            "search_text",
            "word",
            F.col("word_index").alias("index"),
            (F.col("tf_idf") / norm).alias("weight"),
        )
        .toArrow()
    )

    query_words = F.lit(query_terms["word"].unique().to_pylist()).cast("array<string>")
    matching_docs = with_column_once(docs, "_words", words(text)).filter(
        F.arrays_overlap("_words", query_words)
    )
    vectors = build_tfidf_vectors(matching_docs, [key], F.col("_words"), dictionary)
    scores = (
        vectors.withColumn("length", F.sqrt(squared_norm("weights")))
        .select(key, "length", explode_sparse_vector("indices", "weights"))
        .join(F.broadcast(spark.createDataFrame(query_terms)), "index")
        .groupBy("search_text", key)
        .agg(F.sum(F.col("weight") * F.col("value") / F.col("length")).alias("score"))
    )
    top_docs = top_per_group(
        scores,
        ["search_text"],
        [rounded_sort_key("score", COSINE_DECIMALS).desc(), key],
        k,
    )
    return top_docs.select("search_text", key, "place", "score")


def find_representative_documents(
    docs: DataFrame, key: str, text: str, group: str
) -> DataFrame:
    """Return the document nearest each non-null group's centroid, with ``similarity`` and ``documents_used``.

    A small group's vectors are shuffled once and compared with their centroid in one task. A large group's centroid
    stays distributed as a table of ``(group, word)`` sums, so no task has to hold the entire group.
    """
    term_counts = tfidf.materialize_term_counts(docs, [key, group], words(text))
    vectors = vectorize_term_counts(
        term_counts.dropna(subset=group),
        _build_indexed_dictionary(term_counts, F.col("terms.word")),
    )
    unit_vectors = checkpoint(
        vectors.select(key, group, "indices", l2_normalize("weights").alias("weights"))
    )
    dot_products = checkpoint(_centroid_dot_products(unit_vectors, key, group))
    # The unnormalized centroid is the sum of the vectors, so their dot products with it sum to its squared norm.
    with_norms = with_group_aggregates(
        dot_products, [group], documents_used=F.count("*"), length=F.sqrt(F.sum("dot"))
    )
    scored = with_norms.withColumn("similarity", F.col("dot") / F.col("length"))
    nearest_docs = first_row_per_group(
        scored, [group], [rounded_sort_key("similarity", COSINE_DECIMALS).desc(), key]
    )
    return nearest_docs.select(group, "documents_used", key, "similarity")


def _centroid_dot_products(vectors: DataFrame, key: str, group: str) -> DataFrame:
    """Return ``(group, key, dot)``: the dot product of each checkpointed non-zero vector with its group's sum."""

    def explode_entries(df: DataFrame) -> DataFrame:
        return df.select(
            key, group, explode_sparse_vector("indices", "weights")
        ).filter(F.col("value") > 0)

    def compute_dot_products(entries: DataFrame) -> DataFrame:
        return entries.groupBy(group, key).agg(
            F.sum(F.col("value") * F.col("centre")).alias("dot")
        )

    def score_small_groups(df: DataFrame) -> DataFrame:
        # Once exploded for sorting, a weight takes about four times as much memory as it does in its vector.
        entries = explode_entries(df.repartition(4 * get_shuffle_partitions(df), group))
        return compute_dot_products(
            entries.withColumn(
                "centre", F.sum("value").over(Window.partitionBy(group, "index"))
            )
        )

    group_sizes = vectors.groupBy(group).agg(
        F.sum(F.array_size("indices")).alias("_cells")
    )
    large_groups = LookupTable(
        group_sizes.filter(F.col("_cells") > GROUP_CELLS), [group], "_cells"
    )
    if not large_groups.size:
        return score_small_groups(vectors)
    with_sizes = large_groups.attach(vectors, "_cells", how="left")
    joined = with_group_aggregates(
        explode_entries(with_sizes.dropna(subset="_cells")),
        [group, "index"],
        centre=F.sum("value"),
    )
    return score_small_groups(with_sizes.filter(F.isnull("_cells"))).unionByName(
        compute_dot_products(joined)
    )


def class_profiles(
    docs: DataFrame, text: str, label: str, classes: Sequence, k: int = 20
) -> DataFrame:
    """For each of ``classes``, return the ``k`` words whose ``mean_tf_idf`` most exceeds their ``overall_mean``.

    A word's IDF is constant across documents, so term frequencies are summed before IDF weighting.
    """
    labelled = docs.withColumn(
        label, F.when(F.col(label).isin(list(classes)), F.col(label))
    )
    class_sizes = LookupTable(
        labelled.groupBy(label).agg(F.count("*").alias("class_size")),
        [label],
        "class_size",
    )
    n_docs = class_sizes.measures["uses"] or 0

    class_stats = (
        tfidf.term_frequency(tfidf.term_counts(labelled, [label], words(text)))
        .groupBy("word", label)
        .agg(F.sum("tf").alias("tf"), F.count("*").alias("num_docs"))
    )
    word_stats = class_stats.groupBy("word").agg(
        F.sum("tf").alias("all_tf"),
        F.sum("num_docs").alias("num_docs"),
        F.collect_list(F.struct(label, "tf")).alias("classes"),
    )
    class_terms = word_stats.select(
        "word", "all_tf", "num_docs", F.inline("classes")
    ).filter(F.col(label).isNotNull())
    means = class_sizes.attach(class_terms, "class_size").select(
        label,
        "word",
        (tfidf.tfidf_weight("tf", n_docs) / F.col("class_size")).alias("mean_tf_idf"),
        (tfidf.tfidf_weight("all_tf", n_docs) / n_docs).alias("overall_mean"),
    )
    mean_difference = rounded_sort_key(
        F.col("mean_tf_idf") - F.col("overall_mean"), tfidf.WEIGHT_DECIMALS
    )
    return top_per_group(means, [label], [mean_difference.desc(), "word"], k)
