"""Streaming jobs for a feed of new and edited reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.functions.columns import week_start
from tallyfit.functions.text import words
from tallyfit.operators.corpus_index import CorpusIndex
from tallyfit.operators.ranking import top_per_group
from tallyfit.operators.tfidf import Dictionary, keywords, doc_frequency_order
from tallyfit.operators.versions import RunningTotals
from tallyfit.sources.batches import BatchFolder
from tallyfit.sources.tables import has_content
from tallyfit.streaming.base import StreamJob, materialize_batch, deduplicate_stream


class DocumentFrequencies(StreamJob):
    """Maintains document frequencies over the current version of every review."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.index = CorpusIndex(
            spark, folder, "review_id", "review", live=has_content()
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: self.index.merge(batch_df, "delivery_id")
        )

    def result(self) -> DataFrame:
        """Return ``num_docs`` and ``idf`` for each word."""
        return self.index.dictionary().table


class WeeklyTopWords(StreamJob):
    """Counts the deliveries containing each word by week posted. Late rows update their event-time week."""

    def __init__(self, spark: SparkSession, folder: str, k: int = 20):
        super().__init__(spark, folder)
        self.k = k
        schema = "week_start date, word string, num_docs bigint"
        self.counts = RunningTotals(
            spark, f"{folder}/weekly_counts", schema, ["week_start", "word"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        timestamped_df = stream.filter(F.col("posted_at").isNotNull())
        deliveries_df = timestamped_df.select(
            "delivery_id", week_start("posted_at").alias("week_start"), "review"
        )
        return deduplicate_stream(
            deliveries_df, "delivery_id"
        ).writeStream.foreachBatch(self.count)

    def count(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a deduplicated micro-batch to the stored weekly counts."""
        word_col = F.explode(F.array_distinct(words("review")))
        increments_df = materialize_batch(batch_df).select(
            "week_start", word_col.alias("word"), F.lit(1).alias("num_docs")
        )
        self.counts.add(batch_id, increments_df)

    def result(self) -> DataFrame:
        """Return each week's top ``k`` words by document frequency, with their rank in ``place``."""
        top_words_df = top_per_group(
            self.counts.read(), ["week_start"], doc_frequency_order(), self.k
        )
        return top_words_df.select("week_start", "word", "place", "num_docs")


class ReviewKeywords(StreamJob):
    """Appends each delivery's top ``k`` TF-IDF keywords exactly once, using a fixed dictionary."""

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: Dictionary, k: int = 3
    ):
        super().__init__(spark, folder)
        self.dictionary = dictionary
        self.k = k
        schema = "delivery_id bigint, word string, place int, tf_idf double"
        self.keywords = BatchFolder(spark, f"{folder}/keywords", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return deduplicate_stream(
            stream.select("delivery_id", "review"), "delivery_id"
        ).writeStream.foreachBatch(self.tag)

    def tag(self, batch_df: DataFrame, batch_id: int) -> None:
        """Extract and write the keywords for a deduplicated micro-batch."""
        tfidf_df = self.dictionary.transform(
            materialize_batch(batch_df), ["delivery_id"], words("review")
        )
        self.keywords.write(batch_id, keywords(tfidf_df, "delivery_id", self.k))

    def result(self) -> DataFrame:
        """Return all keywords extracted so far."""
        return self.keywords.read()
