"""Streaming jobs for artist export files and artist record updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyfit.functions.delimited import split_delimited_fields
from tallyfit.functions.text import parse_tags
from tallyfit.operators.ranking import top_with_ties
from tallyfit.operators.versions import ChangeLog, RunningTotals, VersionedTable
from tallyfit.sources.batches import BatchFolder
from tallyfit.sources.storage import checkpoint_with_metrics
from tallyfit.sources.tables import ARTIST_SCHEMA
from tallyfit.streaming.base import StreamJob

# An artist's current record is the most recently fetched one, with ties broken by the highest update_id.
VERSION_COLUMNS = ("fetched_at", "update_id")
VERSIONED_KEY_SCHEMA = "mbid string, fetched_at timestamp_ntz, update_id bigint"
# Candidates tracked per leaderboard rank. A full artist scan is needed only if nearly all candidates drop out.
CANDIDATES_PER_RANK = 10


class ExportIngest(StreamJob):
    """Parses each incoming export line into ten string columns and appends it to a table exactly once."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        fields = split_delimited_fields("line")
        columns = [
            F.get(fields, i).alias(name)
            for i, name in enumerate(StructType.fromDDL(ARTIST_SCHEMA).names)
        ]
        parsed_df = stream.select(
            "file_name", F.array_size(fields).alias("field_count"), *columns
        )
        return parsed_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/artists"
        )

    def result(self) -> DataFrame:
        """Return per-file counts of rows loaded and of rows with too few or too many fields."""
        expected_field_count = len(StructType.fromDDL(ARTIST_SCHEMA))
        loaded_df = self.spark.read.schema("file_name string, field_count int").parquet(
            f"{self.folder}/artists"
        )
        return loaded_df.groupBy("file_name").agg(
            F.count("*").alias("rows_loaded"),
            F.count_if(F.col("field_count") < expected_field_count).alias("short_rows"),
            F.count_if(F.col("field_count") > expected_field_count).alias("long_rows"),
        )


class TagCounts(StreamJob):
    """Maintains per-tag totals over each artist's current record. An update retracts the record it replaces."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        record_schema = (
            f"{VERSIONED_KEY_SCHEMA}, tags_lastfm string, scrobbles_lastfm int"
        )
        self.artists = ChangeLog(
            spark, f"{folder}/artists", record_schema, "mbid", VERSION_COLUMNS
        )
        totals_schema = (
            "tag string, artist_count bigint, with_scrobbles bigint, scrobbles bigint"
        )
        self.counts = RunningTotals(
            spark, f"{folder}/tag_counts", totals_schema, ["tag"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda updates_df, _: self.merge(updates_df)
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Apply one micro-batch of updates."""
        self.artists.record(updates_df)
        self.counts.follow(self.artists, self._amounts)

    @staticmethod
    def _amounts(changes_df: DataFrame) -> DataFrame:
        sign = F.col("sign").cast("long")
        scrobbles = F.col("scrobbles_lastfm")
        return changes_df.select(
            F.explode(F.array_distinct(parse_tags("tags_lastfm"))).alias("tag"),
            sign.alias("artist_count"),
            F.when(scrobbles.isNull(), 0).otherwise(sign).alias("with_scrobbles"),
            (sign * F.coalesce(scrobbles, F.lit(0))).alias("scrobbles"),
        )

    def result(self) -> DataFrame:
        """Return ``artist_count`` and ``scrobbles`` per tag. ``scrobbles`` is null if it is null for all the tag's artists."""
        scrobbles = F.when(F.col("with_scrobbles") > 0, F.col("scrobbles"))
        return self.counts.read().select(
            "tag", "artist_count", scrobbles.alias("scrobbles")
        )


class ScrobbleLeaderboard(StreamJob):
    """Publishes the top ``places`` artists by current scrobble count, including ties, after each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, places: int = 10):
        super().__init__(spark, folder)
        self.places = places
        value_schema = "artist_mb string, scrobbles_lastfm int"
        self.artists = VersionedTable(
            spark,
            f"{folder}/artists",
            f"{VERSIONED_KEY_SCHEMA}, {value_schema}",
            "mbid",
            VERSION_COLUMNS,
        )
        self.charts = BatchFolder(
            spark, f"{folder}/charts", f"mbid string, {value_schema}, place int"
        )
        self.contenders = BatchFolder(spark, f"{folder}/contenders", self.charts.schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.merge)

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. All artists are retained, since a corrected count can move any of them onto the leaderboard."""
        self.artists.add(batch_id, updates_df)
        candidates_df = self._contenders_after(updates_df, batch_id)
        self.contenders.write(
            batch_id,
            top_with_ties(
                candidates_df, "scrobbles_lastfm", CANDIDATES_PER_RANK * self.places
            ),
        )
        self.charts.write(
            batch_id,
            self.contenders.read([batch_id]).filter(F.col("place") <= self.places),
        )

    def _contenders_after(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return artists at or above the previous candidates' minimum scrobble count, or all artists if too few qualify."""
        previous_df = self.contenders.read(
            [
                stored_id
                for stored_id in self.contenders.numbers()
                if stored_id == batch_id - 1
            ]
        )
        (min_scrobbles,) = previous_df.agg(F.min("scrobbles_lastfm")).first()
        if min_scrobbles is None:
            return self.artists.read()
        refreshed_df = self.artists.fold(self.artists.versions_of(updates_df))
        unchanged_df = previous_df.join(
            refreshed_df.select("mbid"), "mbid", "left_anti"
        )
        merged_df = unchanged_df.unionByName(
            refreshed_df, allowMissingColumns=True
        ).filter(F.col("scrobbles_lastfm") >= min_scrobbles)
        candidates_df, metrics = checkpoint_with_metrics(merged_df, rows=F.count("*"))
        return candidates_df if metrics["rows"] >= self.places else self.artists.read()

    def result(self) -> DataFrame:
        """Return the latest leaderboard."""
        return self.charts.latest()
