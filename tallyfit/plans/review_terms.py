"""Jobs that tokenize reviews, count terms and build the corpus dictionary.

A document is a review with text or a rating. Text is tokenized by ``functions.text.words``, which lowercases it
and strips non-alphanumeric characters from each word, so ``Wi-Fi`` becomes ``wifi``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.functions.text import NOT_LOWERCASE_ASCII, has_words, strip_special, words
from tallyfit.operators import sketches, tfidf
from tallyfit.operators.ranking import assign_row_id
from tallyfit.operators.relational import head_rows, tail_rows
from tallyfit.operators.retrieval import find_words
from tallyfit.plans.inputs import (
    VOCABULARY_SIZE,
    WATCH_LIST,
    hotel_word_counts,
    read_all_reviews,
    read_corpus,
)
from tallyfit.sources.storage import checkpoint_with_metrics
from tallyfit.sources.tables import has_content, read_table


def first_reviews(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Preview the reviews with the lowest IDs.

    Reads: ``reviews``.
    Returns: all columns of ``n`` reviews.
    """
    return head_rows(read_table(spark, data_dir, "reviews"), n, ["review_id"])


def last_reviews(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Preview the reviews with the highest IDs, which are the most recently added.

    Reads: ``reviews``.
    Returns: all columns of ``n`` reviews.
    """
    return tail_rows(read_table(spark, data_dir, "reviews"), n, ["review_id"])


def review_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a consecutive, deterministic number for use as a matrix row index.

    Rows are ordered by ``posted_at`` with nulls last, regardless of the table's physical layout.

    Reads: ``reviews``.
    Returns: per ``review_id``, its 0-based ``doc_no``.
    """
    documents_df = (
        read_table(spark, data_dir, "reviews")
        .filter(has_content())
        .select("review_id", "posted_at")
    )
    return assign_row_id(
        documents_df, [F.asc_nulls_last("posted_at"), "review_id"], "doc_no"
    ).drop("posted_at")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each document's text and return it alongside the result of strip-first cleaning.

    Strip-first cleaning removes everything except ``a-z``, ``0-9`` and spaces before lowercasing, so it turns
    ``Good`` into ``ood``. Comparing the two shows what is lost in statistics computed that way.

    Reads: ``reviews``.
    Returns: per ``review_id``: ``clean_text``, the strip-first ``coded_text``, and the ``word_count`` of
        ``clean_text``.
    """
    tokenized_df = read_corpus(spark, data_dir).withColumn("words", words("review"))
    return tokenized_df.select(
        "review_id",
        F.array_join("words", " ").alias("clean_text"),
        strip_special("review", NOT_LOWERCASE_ASCII).alias("coded_text"),
        F.coalesce(F.array_size("words"), F.lit(0)).cast("long").alias("word_count"),
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each review into one row per token, with its position.

    Use this as the input for analyzing word order and context.

    Reads: ``reviews``.
    Returns: ``review_id``, 1-based ``position``, and ``word``.
    """
    return tfidf.explode_tokens(
        read_all_reviews(spark, data_dir), ["review_id"], words("review")
    )


def hotel_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact total and distinct word counts across each hotel's reviews.

    ``approx_vocabulary_per_hotel`` is an approximate alternative with a much smaller shuffle.

    Reads: ``reviews``.
    Returns: per non-null ``hotel_id``: ``total_words`` and ``distinct_words``.
    """
    return tfidf.doc_lengths(hotel_word_counts(spark, data_dir), "hotel_id")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts and term frequencies for each review.

    ``tf`` divides by the review's total word count, so its frequencies sum to 1. ``tf_distinct`` divides by the
    distinct word count, which favors repetitive reviews.

    Reads: ``reviews``.
    Returns: per ``review_id`` and ``word``: ``occurrences``, ``total_words``, ``distinct_words``, ``tf`` and
        ``tf_distinct``.
    """
    term_counts_df = tfidf.term_counts(
        read_all_reviews(spark, data_dir), ["review_id"], words("review")
    )
    term_freq_df = tfidf.term_frequency(
        tfidf.term_frequency(term_counts_df), norm="distinct", name="tf_distinct"
    )
    return term_freq_df.select(
        "review_id",
        "word",
        "occurrences",
        "total_words",
        "distinct_words",
        "tf",
        "tf_distinct",
    )


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus dictionary with each word's document frequency and IDF.

    Reads: ``reviews``.
    Returns: per ``word``: ``num_docs`` containing it, total ``occurrences``, and ``idf``, which is ``ln(documents
        / num_docs)``.
    """
    corpus_df = read_corpus(spark, data_dir)
    idf = tfidf.inverse_document_frequency(tfidf.corpus_size(corpus_df).scalar())
    return tfidf.doc_freq(tfidf.term_counts(corpus_df, [], words("review"))).withColumn(
        "idf", idf
    )


def top_vocabulary(
    spark: SparkSession, data_dir: str, *, k: int = VOCABULARY_SIZE
) -> DataFrame:
    """Select the top ``k`` words by document frequency and compute their corpus coverage.

    Coverage indicates whether a vocabulary of ``k`` words is large enough for a dense matrix.

    Reads: ``reviews``.
    Returns: per ``word``: ``word_rank``, ``num_docs``, and ``coverage``, the cumulative fraction of all occurrences
        up to and including that rank.
    """
    term_counts_df = tfidf.term_counts(
        read_corpus(spark, data_dir), [], words("review")
    )
    doc_freq_df, totals = checkpoint_with_metrics(
        tfidf.doc_freq(term_counts_df), occurrences=F.sum("occurrences")
    )
    cumulative_occurrences = F.sum("occurrences").over(Window.orderBy("word_rank"))
    return tfidf.top_vocabulary(doc_freq_df, k).select(
        "word",
        "word_rank",
        "num_docs",
        (cumulative_occurrences / totals["occurrences"]).alias("coverage"),
    )


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the corpus and its document-term matrix without building the matrix.

    If density is low or many words appear in only one document, prefer sparse vectors or a truncated vocabulary.

    Reads: ``reviews``.
    Returns: one row of ``document_count``, ``dropped_rows``, ``wordless_documents``, ``occurrences``,
        ``distinct_words``, ``single_document_words``, the matrix's ``filled_cells``, and its ``density``.
    """
    doc_freq_df = tfidf.doc_freq(
        tfidf.term_counts(read_corpus(spark, data_dir), [], words("review"))
    )
    word_stats_df = doc_freq_df.agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("distinct_words"),
        F.count_if(F.col("num_docs") == 1).alias("single_document_words"),
        F.sum("num_docs").alias("filled_cells"),
    )
    row_stats_df = read_table(spark, data_dir, "reviews").agg(
        F.count_if(has_content()).alias("document_count"),
        F.count_if(~has_content()).alias("dropped_rows"),
        F.count_if(has_content() & ~has_words("review")).alias("wordless_documents"),
    )
    combined_df = row_stats_df.unionByName(word_stats_df, allowMissingColumns=True)
    stats_df = combined_df.agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in combined_df.columns)
    )
    total_cells = F.col("document_count").cast("double") * F.col("distinct_words")
    return stats_df.withColumn("density", F.try_divide("filled_cells", total_cells))


def word_postings_lookup(
    spark: SparkSession, data_dir: str, *, watch_list: Sequence[str] = WATCH_LIST
) -> DataFrame:
    """Find reviews that contain a word from a watch list, such as complaint keywords.

    Matching is on whole tokens after normalization, so the list should be lowercase.

    Reads: ``reviews``.
    Returns: per ``review_id`` and matched ``word``: ``occurrences``, 1-based ``first_position``, and the review's
        ``rating``.
    """
    matches_df = find_words(
        read_all_reviews(spark, data_dir), ["review_id", "rating"], "review", watch_list
    )
    return matches_df.select(
        "review_id", "word", "occurrences", "first_position", "rating"
    )


def approx_top_vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = VOCABULARY_SIZE,
    tolerance: float = 0.005
) -> DataFrame:
    """Estimate the top ``k`` words by document frequency using sketches instead of counting every word.

    Memory use is constant regardless of vocabulary size. The error in each count is at most ``tolerance`` times the
    number of documents.

    Reads: ``reviews``.
    Returns: ``k`` rows of ``word_rank``, ``word`` and ``estimated_docs``.
    """
    top_words_df = sketches.frequent_words(
        read_corpus(spark, data_dir), words("review"), k, tolerance
    )
    return top_words_df.select("word_rank", "word", "estimated_docs")


def approx_vocabulary_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count for each hotel and for the whole corpus.

    This is the number of columns in the corresponding document-term matrix. Estimates are within about 1%.

    Reads: ``reviews``.
    Returns: ``scope`` (``hotel`` or ``all``), ``hotel_id``, the exact ``occurrences``, and ``estimated_words``.
    """
    vocab_sizes_df = sketches.vocabulary_sizes(
        read_all_reviews(spark, data_dir), "hotel_id", words("review")
    )
    scope = F.when(F.col("is_total"), "all").otherwise("hotel")
    return vocab_sizes_df.select(
        scope.alias("scope"), "hotel_id", "occurrences", "estimated_words"
    )
