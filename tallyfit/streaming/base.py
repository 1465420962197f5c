"""Shared streaming utilities: landing folder readers, job execution and deduplication of redelivered rows."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfit.operators.batchwise import deduplicate_batch
from tallyfit.sources.batches import BatchFolder
from tallyfit.sources.storage import (
    checkpoint,
    list_files,
    list_names,
    escape_glob,
    checkpoint_with_metrics,
)

logger = logging.getLogger(__name__)

# By default, Spark ignores files whose timestamp is more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Streaming state retains every key seen, so it would outgrow the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """Stream a single Parquet file, or a folder recursively. Use ``maxBytesPerTrigger`` to limit micro-batch size."""
    # Spark can stream from a single file only if the path is a glob pattern.
    folder, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    pattern = folder + separator + "{" + name.replace(",", r"\,") + "}"
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **NO_FILE_AGE_LIMIT | options)
        .parquet(pattern)
    )


def read_line_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream the text files under ``folder`` recursively as ``(file_name, line)`` rows."""
    lines_df = spark.readStream.options(
        recursiveFileLookup=True, **NO_FILE_AGE_LIMIT | options
    ).text(folder)
    return lines_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key. There is no watermark, so duplicates are dropped however late they arrive."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (deduplicate_batch(batch, key) for batch in batches)

    # The stateful operator shuffles all duplicates of a key to one task, so deduplicate map-side first.
    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def materialize_batch(batch_df: DataFrame) -> DataFrame:
    """Evaluate a micro-batch downstream of a stateful operator exactly once, regardless of how the sink uses it.

    Spark commits state only when the batch is read, and a sink skips a replayed batch that it has already written.
    """
    return checkpoint(batch_df)


class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoint and results in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results published so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint with a Spark trigger, such as ``processingTime="1 minute"``.

        The query uses the RocksDB state store unless the session overrides it. The session config is restored afterwards.
        """
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        conf = stream.sparkSession.conf
        unset_keys = [
            name for name in ROCKSDB_STATE_SETTINGS if conf.get(name, None) is None
        ]
        try:
            for name in unset_keys:
                conf.set(name, ROCKSDB_STATE_SETTINGS[name])
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for name in unset_keys:
                conf.unset(name)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def stream_new_files(
    spark: SparkSession,
    path: str,
    schema: str,
    folder: str,
    job_factory: Callable[[SparkSession, str], StreamJob],
) -> DataFrame:
    """Incrementally process a table's new files with a job stored in ``folder`` and return its result.

    Processed rows cannot be retracted. If a file from an earlier run has been modified or deleted, the job
    does a full refresh in ``<folder>/generation-<n>``, so its result always reflects the current table.
    """
    generation = sum(
        name.startswith("generation-") for name in list_names(spark, folder)
    )
    files_df = list_files(spark, path)
    while not _record_seen_files(
        files_df,
        job_folder := f"{folder}/generation-{generation}" if generation else folder,
    ):
        logger.warning(
            "Files of %s have changed since %s read them. Starting afresh beside it.",
            path,
            job_folder,
        )
        generation += 1
    job = job_factory(spark, job_folder)
    job.catch_up(read_stream(spark, path, schema))
    return job.result()


def _record_seen_files(files_df: DataFrame, folder: str) -> bool:
    """Add new files to the manifest in ``folder``. Return False without writing if a known file was modified or deleted."""
    manifest = BatchFolder(
        files_df.sparkSession, f"{folder}/sources", files_df.schema.toDDL()
    )
    combined_df = files_df.withColumn("age", F.lit(-1)).unionByName(
        manifest.read().withColumn("age", F.lit(1))
    )
    changes_df, metrics = checkpoint_with_metrics(
        combined_df.groupBy(*files_df.columns)
        .agg(F.sum("age").alias("age"))
        .filter(F.col("age") != 0),
        changed=F.count("*"),
        gone=F.count_if(F.col("age") > 0),
    )
    if metrics["changed"] and not metrics["gone"]:
        manifest.write(len(manifest.numbers()), changes_df)
    return not metrics["gone"]
