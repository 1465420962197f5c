"""A landing zone for incremental ingestion. Each run adds the new files or fails; none are silently skipped."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.sources import storage
from tallyfit.sources.batches import BatchFolder


class LandingConflict(FileExistsError):
    """Raised when a source file has the same name as an ingested file but a different fingerprint."""


class LandingZone:
    """A flat folder of data files that standard readers can scan, with a hidden manifest of their source files.

    Each delivery is staged with its manifest and committed by an atomic rename. Its data files are then moved into
    the folder. After an interruption, the next run completes any pending moves first. Existing files are not modified.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.manifests = BatchFolder(
            spark,
            f"{self.folder}/_deliveries",
            "name string, stamp string, delivery int",
        )

    def add(
        self, source_files: DataFrame, write_fn: Callable[[DataFrame, str], None]
    ) -> None:
        """Ingest the new files in ``source_files``, which has ``name`` and ``stamp`` (fingerprint) columns.

        ``write_fn(new_files, path)`` writes the data of the new files. If any name was already ingested with a
        different fingerprint, nothing is added and ``LandingConflict`` is raised.
        """
        storage.make_folder(self.spark, self.folder)
        delivery_id = max(self.manifests.numbers(), default=0) + 1
        self._move_in(delivery_id - 1)
        landed_files = self.manifests.read().select(
            "name", F.col("stamp").alias("landed_stamp")
        )
        is_new = F.col("landed_stamp").isNull()
        joined_df, metrics = storage.checkpoint_with_metrics(
            source_files.join(landed_files, "name", "left"),
            new=F.count_if(is_new),
            conflict=F.min(
                F.when(F.col("stamp") != F.col("landed_stamp"), F.col("name"))
            ),
        )
        if metrics["conflict"] is not None:
            raise LandingConflict(
                f"{self.folder} already holds another file named {metrics['conflict']!r}."
            )
        if metrics["new"]:
            new_files = joined_df.filter(is_new).drop("landed_stamp")
            with storage.staged(
                self.spark, self.manifests.path(delivery_id)
            ) as staging:
                new_files.select(
                    "name", "stamp", F.lit(delivery_id).alias("delivery")
                ).write.parquet(staging)
                write_fn(new_files, f"{staging}/_data")
            self._move_in(delivery_id)

    def files_of(self, delivery_id: int) -> str:
        """Return a glob pattern matching a delivery's data files."""
        return f"{storage.escape_glob(self.folder)}/delivery-{delivery_id}-*"

    def _move_in(self, delivery_id: int) -> None:
        data_dir = f"{self.manifests.path(delivery_id)}/_data"
        for name in storage.list_names(self.spark, data_dir):
            if not name.startswith(("_", ".")):
                storage.publish(
                    self.spark,
                    f"{data_dir}/{name}",
                    f"{self.folder}/delivery-{delivery_id}-{name}",
                )
