"""Term counts and document frequencies, maintained incrementally as documents are inserted, updated and deleted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.text import words
from tallyfit.operators.tfidf import (
    Dictionary,
    count_terms,
    distinct_words_with_null,
    term_frequency,
)
from tallyfit.operators.versions import ChangeLog, RunningTotals

DOCUMENT_SCHEMA = (
    "doc_id bigint, version bigint, live boolean, total_words int, "
    "terms array<struct<word: string, occurrences: bigint>>"
)


class CorpusIndex:
    """A persistent, incrementally updated corpus index. Each document version is tokenized once, at merge time.

    Input rows contain a document's ``key`` and ``text``. A version where ``live`` is false deletes the document.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, text: str, live: Column
    ):
        self.documents = ChangeLog(
            spark, f"{folder}/term_counts", DOCUMENT_SCHEMA, "doc_id", ["version"]
        )
        self.holders = RunningTotals(
            spark, f"{folder}/dictionary", "word string, num_docs bigint", ["word"]
        )
        self.key = key
        self.inputs = [
            F.col(key).alias("doc_id"),
            live.alias("live"),
            F.col(text).alias("text"),
        ]

    def start_with(self, df: DataFrame) -> None:
        """Index the initial corpus if it is not indexed yet. Any later version supersedes these rows."""
        unversioned = df.select(*self.inputs, F.lit(None).cast("long").alias("version"))
        self.documents.start_with(unversioned, _count_terms)
        self.holders.follow(self.documents, _doc_frequency_deltas)

    def merge(self, df: DataFrame, version: str) -> None:
        """Upsert the rows whose ``version`` is greater than the document's stored version."""
        self.documents.record(
            df.select(*self.inputs, F.col(version).alias("version")), _count_terms
        )
        self.holders.follow(self.documents, _doc_frequency_deltas)

    def dictionary(self) -> Dictionary:
        """Return the current document frequencies."""
        return Dictionary(self.holders.read())

    def weights(self) -> DataFrame:
        """Return ``(key, word, tf_idf)`` for the current documents, using only the stored counts."""
        live_docs = self.documents.read().filter("live")
        counts = live_docs.select(
            F.col("doc_id").alias(self.key), "total_words", F.inline("terms")
        )
        return (
            self.dictionary()
            .weigh(term_frequency(counts))
            .select(self.key, "word", "tf_idf")
        )


def _count_terms(versions: DataFrame) -> DataFrame:
    return count_terms(versions, versions.columns, words("text"))


def _doc_frequency_deltas(changes: DataFrame) -> DataFrame:
    word = F.explode(distinct_words_with_null("terms.word"))
    return changes.filter("live").select(
        word.alias("word"), F.col("sign").alias("num_docs")
    )
