"""TF-IDF in long format: one row per document and word.

Words are counted within each document's row, so the corpus itself is never shuffled. Only the
document frequencies are, after map-side aggregation. When all words are weighted, the term counts
are materialized first, so that each text is tokenized once regardless of the dictionary join strategy.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName, as_column
from tallyfit.functions.numeric import rounded_sort_key
from tallyfit.functions.text import (
    strip_first_words,
    group_token_runs,
    parse_token_run,
    words,
)
from tallyfit.operators.lookup import LookupTable, with_group_aggregates
from tallyfit.operators.ranking import (
    prune_top_k_candidates,
    number_rows,
    top_per_group,
    top_k_rows,
)
from tallyfit.sources.storage import checkpoint, checkpoint_with_metrics, new_folder
from tallyfit.sources.tables import write_table


class TokenizationProfile(NamedTuple):
    """A tokenizer and a length normalization mode: all ``tokens`` or only ``distinct`` ones."""

    tokenizer: Callable[[ColumnOrName], Column]
    norm: str


PROFILES = {
    "standard": TokenizationProfile(words, "tokens"),
    "strip_first": TokenizationProfile(strip_first_words, "distinct"),
}
LENGTH_COLUMNS = {"tokens": "total_words", "distinct": "distinct_words"}

# Weights are rounded to this many decimals for ranking, so floating-point evaluation order does not affect ties.
WEIGHT_DECIMALS = 12


def doc_frequency_order() -> list[Column]:
    """Return the dictionary sort order: descending document frequency, with ties in code point order."""
    return [F.desc("num_docs"), F.asc("word")]


def explode_tokens(docs: DataFrame, keep: Sequence[str], tokens: Column) -> DataFrame:
    """Return one row per token with the ``keep`` columns, its 1-based ``position`` and the ``word``."""
    exploded = docs.select(*keep, F.posexplode(tokens).alias("position", "word"))
    return exploded.withColumn("position", F.col("position").cast("long") + 1)


def term_counts(
    docs: DataFrame, keep: Sequence[str], tokens: Column, wordless: bool = False
) -> DataFrame:
    """Return ``keep``, ``total_words``, ``distinct_words``, ``word`` and ``occurrences`` per document and word.

    If ``wordless`` is set, an empty document is retained as a single row with a null word.
    """
    grouped = docs.select(*keep, tokens.alias("_tokens")).select(
        *keep,
        F.array_size("_tokens").cast("long").alias("total_words"),
        group_token_runs("_tokens").alias("_runs"),
    )
    # With an inner explode, Spark would infer a filter that tokenizes every text two more times.
    runs = grouped.withColumn(
        "distinct_words", F.array_size("_runs").cast("long")
    ).withColumn("_run", F.explode_outer("_runs"))
    if not wordless:
        runs = runs.filter(F.col("_run").isNotNull())
    return runs.select(*keep, "total_words", "distinct_words", *parse_token_run("_run"))


def count_terms(docs: DataFrame, keep: Sequence[str], tokens: Column) -> DataFrame:
    """Return ``keep``, ``total_words`` and a ``terms`` array of ``(word, occurrences)`` structs per document."""
    terms = F.transform(
        group_token_runs("_tokens"), lambda run: F.struct(*parse_token_run(run))
    )
    tokenized = docs.select(*keep, tokens.alias("_tokens"))
    return tokenized.select(
        *keep, F.array_size("_tokens").alias("total_words"), terms.alias("terms")
    )


def materialize_term_counts(
    docs: DataFrame, keep: Sequence[str], tokens: Column
) -> DataFrame:
    """Materialize ``count_terms`` to Parquet, so that building a dictionary only scans ``terms.word``."""
    return write_table(
        count_terms(docs, keep, tokens), new_folder(docs.sparkSession, "term-counts")
    )


def explode_terms(doc_terms: DataFrame, wordless: bool = False) -> DataFrame:
    """Explode the output of ``count_terms`` into the long format of ``term_counts``."""
    term_cols = F.inline_outer("terms") if wordless else F.inline("terms")
    return (
        doc_terms.select("*", F.array_size("terms").alias("distinct_words"))
        .select("*", term_cols)
        .drop("terms")
    )


def term_frequency(
    counts: DataFrame, norm: str = "tokens", name: str = "tf"
) -> DataFrame:
    """Add the term frequency: each count divided by the document length in ``tokens`` or ``distinct`` words."""
    return counts.withColumn(name, F.col("occurrences") / F.col(LENGTH_COLUMNS[norm]))


def inverse_document_frequency(
    n_docs: Column | int, num_docs: ColumnOrName = "num_docs"
) -> Column:
    """Return the unsmoothed IDF, ``ln(n_docs / num_docs)``."""
    return F.ln(F.lit(n_docs) / as_column(num_docs))


def tfidf_weight(
    tf: ColumnOrName, n_docs: Column | int, num_docs: ColumnOrName = "num_docs"
) -> Column:
    """Return the TF-IDF weight, ``tf * ln(n_docs / num_docs)``."""
    return as_column(tf) * inverse_document_frequency(n_docs, num_docs)


def corpus_size(docs: DataFrame) -> DataFrame:
    """Return a single row with the document count ``n_docs``, including empty documents."""
    return docs.agg(F.count("*").alias("n_docs"))


def doc_freq(counts: DataFrame) -> DataFrame:
    """Aggregate term counts into each word's document frequency (``num_docs``) and total ``occurrences``."""
    return counts.groupBy("word").agg(
        F.count("*").alias("num_docs"), F.sum("occurrences").alias("occurrences")
    )


def top_vocabulary(doc_freqs: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` words by document frequency, with their ``word_rank``."""
    return top_k_rows(doc_freqs, doc_frequency_order(), k, "word_rank")


def distinct_words_with_null(tokens: ColumnOrName) -> Column:
    """Return a document's distinct words plus a null sentinel.

    Every document contains the sentinel, so its document frequency is the corpus size.
    """
    return F.array_append(F.coalesce(F.array_distinct(tokens), F.array()), F.lit(None))


def count_docs_per_word(
    docs: DataFrame, tokens: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``num_docs`` per word in a single pass. The row with a null word holds the corpus size."""
    doc_words = docs.select(
        *scope, F.explode(distinct_words_with_null(tokens)).alias("word")
    )
    return doc_words.groupBy(*scope, "word").agg(F.count("*").alias("num_docs"))


class Dictionary:
    """A corpus vocabulary with document frequencies. It stays distributed regardless of size."""

    def __init__(self, doc_freqs: DataFrame, n_docs: int | None = None):
        """Wrap a table in the format of ``count_docs_per_word``. ``n_docs`` overrides the computed corpus size."""
        n_docs_expr = F.max(F.when(F.col("word").isNull(), F.col("num_docs")))
        self.lookup = LookupTable(
            doc_freqs, ["word"], "num_docs", n_docs=n_docs_expr, words=F.count("word")
        )
        self.n_docs = (
            (self.lookup.measures["n_docs"] or 0) if n_docs is None else n_docs
        )
        self.size = self.lookup.measures["words"]

    @classmethod
    def fit(
        cls, docs: DataFrame, tokens: Column, indexed: bool = False
    ) -> "Dictionary":
        """Fit a dictionary to a corpus. If ``indexed`` is set, index words from 0 by descending document frequency."""
        doc_freqs = count_docs_per_word(docs, tokens)
        if indexed:
            # The null sentinel sorts first and gets index -1.
            doc_freqs, _ = number_rows(
                doc_freqs, doc_frequency_order(), "word_index", start=-1
            )
        return cls(doc_freqs)

    @property
    def table(self) -> DataFrame:
        """One row per word, with its ``idf``."""
        vocabulary = self.lookup.table.filter(F.col("word").isNotNull())
        return vocabulary.withColumn("idf", inverse_document_frequency(self.n_docs))

    def weigh(
        self, term_freqs: DataFrame, *extra_cols: str, how: str = "inner"
    ) -> DataFrame:
        """Add ``tf_idf`` and the dictionary's ``extra_cols`` to a DataFrame with ``tf`` and ``word`` columns.

        Rows with out-of-vocabulary words are dropped, or get nulls if ``how`` is ``left``.
        """
        idf = inverse_document_frequency(self.n_docs).alias("_idf")
        joined = self.lookup.attach(term_freqs, idf, *extra_cols, how=how)
        return joined.withColumn("tf_idf", F.col("tf") * F.col("_idf")).drop("_idf")

    def transform(
        self, docs: DataFrame, keep: Sequence[str], tokens: Column
    ) -> DataFrame:
        """Compute term counts and TF-IDF weights for ``docs`` using this dictionary."""
        return self.weigh(term_frequency(term_counts(docs, keep, tokens)))


def tfidf(
    docs: DataFrame,
    key: str,
    text: str,
    top_k: int | None = None,
    profile: str | TokenizationProfile = "standard",
    n_docs: int | None = None,
) -> DataFrame:
    """Return ``(key, word, tf_idf)`` for all words, or for the ``top_k`` by document frequency.

    ``top_k`` only filters rows and never changes a weight.
    """
    tokenizer, norm = PROFILES[profile] if isinstance(profile, str) else profile
    if top_k is None:
        doc_terms = materialize_term_counts(docs, [key], tokenizer(text))
        doc_freqs = count_docs_per_word(doc_terms, F.col("terms.word"))
        counts = explode_terms(doc_terms)
    else:
        # For a small vocabulary, rescanning the texts is cheaper than materializing all term counts.
        doc_freqs = (
            count_docs_per_word(docs, tokenizer(text))
            .orderBy(*doc_frequency_order())
            .limit(top_k + 1)
        )
        counts = term_counts(docs, [key], tokenizer(text))
    return (
        Dictionary(doc_freqs, n_docs)
        .weigh(term_frequency(counts, norm))
        .select(key, "word", "tf_idf")
    )


def grouped_tfidf(
    docs: DataFrame, key: str, text: str, scope: str, heaviest: int | None = None
) -> DataFrame:
    """Return ``(key, scope, word, tf_idf)``, treating each ``scope`` value, including null, as a separate corpus.

    If ``heaviest`` is set, words that cannot rank among that many top ``keywords`` of their document may be pruned.
    The materialized counts are then weighted in one scan, even if the dictionary is too large to broadcast.
    """
    doc_terms = materialize_term_counts(docs, [key, scope], words(text))
    doc_freqs = LookupTable(
        count_docs_per_word(doc_terms, F.col("terms.word"), [scope]),
        [scope, "word"],
        "num_docs",
    )
    corpus_sizes = LookupTable(
        doc_freqs.table.filter(F.col("word").isNull()), [scope], "num_docs"
    )
    term_freqs = term_frequency(
        explode_terms(corpus_sizes.attach(doc_terms, F.col("num_docs").alias("n_docs")))
    )

    def weight_bound(fallback: Column) -> Column:
        return rounded_sort_key(
            tfidf_weight("tf", F.col("n_docs"), F.coalesce("num_docs", fallback)),
            WEIGHT_DECIMALS,
        )

    def prune_candidates(df: DataFrame) -> DataFrame:
        # A word missing from the broadcast has a document frequency of at least 1 but below the hot-key threshold.
        lower_bound = weight_bound(doc_freqs.cold_uses_bound())
        upper_bound = weight_bound(F.lit(1))
        return prune_top_k_candidates(df, key, lower_bound, heaviest, upper_bound)

    projected = term_freqs.select(key, scope, "word", "tf", "n_docs")
    if heaviest is None:
        joined = doc_freqs.attach(projected, "num_docs")
    else:
        joined = doc_freqs.attach_pruned(projected, "num_docs", prune_candidates)
    return joined.select(
        key, scope, "word", tfidf_weight("tf", F.col("n_docs")).alias("tf_idf")
    )


def aggregate_term_counts(
    chunks: DataFrame, key: str, tokens: Column, only: Sequence[str] | None = None
) -> DataFrame:
    """Return ``(key, word, occurrences)`` for documents that span multiple rows. Empty chunks count as a null word.

    If ``only`` is set, all other words map to the empty string, which preserves lengths but shrinks the shuffle.
    """
    tokenized = chunks.select(key, F.explode_outer(tokens).alias("word"))
    if only is not None:
        is_other = F.col("word").isNotNull() & ~F.col("word").isin(list(only))
        tokenized = tokenized.withColumn(
            "word", F.when(is_other, "").otherwise(F.col("word"))
        )
    return tokenized.groupBy(key, "word").agg(F.count("*").alias("occurrences"))


def doc_lengths(counts: DataFrame, key: str) -> DataFrame:
    """Compute ``total_words`` and ``distinct_words`` per document from the output of ``aggregate_term_counts``."""
    occurrences = F.when(F.col("word").isNotNull(), F.col("occurrences")).otherwise(0)
    return counts.groupBy(key).agg(
        F.sum(occurrences).alias("total_words"), F.count("word").alias("distinct_words")
    )


def tfidf_from_counts(counts: DataFrame, key: str) -> DataFrame:
    """Add ``tf_idf`` to the output of ``aggregate_term_counts`` without shuffling a whole document to one task."""
    counts = checkpoint(counts)
    lengths = LookupTable(doc_lengths(counts, key), [key], "distinct_words")
    with_doc_freqs = with_group_aggregates(
        counts.filter(F.col("word").isNotNull()), ["word"], num_docs=F.count("*")
    )
    term_freqs = term_frequency(lengths.attach(with_doc_freqs, "total_words"))
    return term_freqs.select(
        *counts.columns, tfidf_weight("tf", lengths.size).alias("tf_idf")
    )


def keywords(weights: DataFrame, key: str, k: int) -> DataFrame:
    """Return each document's top ``k`` words by TF-IDF with their rank (``place``), ties in code point order."""
    weight = rounded_sort_key("tf_idf", WEIGHT_DECIMALS)
    return top_per_group(
        prune_top_k_candidates(weights, key, weight, k),
        [key],
        [weight.desc(), "word"],
        k,
    )


def vocabulary_drift(
    old: DataFrame, new: DataFrame, text: str, k: int = 100
) -> DataFrame:
    """Compare two corpora on the words that rank in the top ``k`` by document frequency in either.

    Returns per word: document frequencies ``old_docs`` and ``new_docs``, ``old_rank`` and ``new_rank`` (null outside
    the top ``k``), and ``idf_shift``, the new IDF minus the old (null if the word is missing from either corpus).
    """
    combined = old.select(F.lit(False).alias("is_new"), text).union(
        new.select(F.lit(True), text)
    )
    doc_words = combined.select(
        "is_new", F.explode(distinct_words_with_null(words(text))).alias("word")
    )
    doc_freqs = doc_words.groupBy("word").agg(
        F.count_if(~F.col("is_new")).alias("old_docs"),
        F.count_if("is_new").alias("new_docs"),
    )
    # The null sentinel has the maximum counts, which equal the corpus sizes.
    doc_freqs, corpus_sizes = checkpoint_with_metrics(
        doc_freqs, old=F.max("old_docs"), new=F.max("new_docs")
    )

    def top_words(side: str) -> DataFrame:
        vocabulary = doc_freqs.filter(
            F.col("word").isNotNull() & (F.col(f"{side}_docs") > 0)
        )
        return top_k_rows(
            vocabulary, [F.desc(f"{side}_docs"), "word"], k, f"{side}_rank"
        )

    def idf(side: str) -> Column:
        return F.ln(F.try_divide(F.lit(corpus_sizes[side] or 0), f"{side}_docs"))

    joined = top_words("old").join(top_words("new"), doc_freqs.columns, "full")
    return joined.withColumn("idf_shift", idf("new") - idf("old"))
