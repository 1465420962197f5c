"""Shared storage, checkpointing and file system helpers.

Paths are resolved through the Hadoop FileSystem API, so they can point to any storage the cluster can access.
These helpers never delete or overwrite data.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="tallyfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate ``aggregates`` over it in the same pass.

    The metrics are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list data files as ``path`` and ``stamp`` (size and modification time), without reading them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        "path",
        F.concat_ws(":", "length", F.unix_millis("modificationTime")).alias("stamp"),
    )


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever a file at or under ``path`` is added, modified or removed."""
    return str(
        list_files(spark, path).agg(F.bit_xor(F.xxhash64("path", "stamp"))).first()[0]
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the format used by ``list_files``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def staging_path(folder: str) -> str:
    """Return a unique staging path inside ``folder`` that Spark readers ignore."""
    return f"{folder}/_staging-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging: str, path: str) -> None:
    """Commit staged output by renaming it to ``path``. Like streaming checkpoints, this relies on atomic renames."""
    fs, source = _get_fs_and_path(spark, staging)
    if not fs.rename(source, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"Could not publish {staging} as {path}.")


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and atomically rename it to ``path`` on success. Fails if ``path`` exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    staging = staging_path(fs.makeQualified(hadoop_path).getParent().toString())
    yield staging
    publish(spark, staging, path)


def write_once(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Atomically write to ``path`` unless it exists, so a job can be retried after a failure at any point.

    Use only for job-generated paths whose contents are identical across runs.
    """
    if not exists(spark, path):
        with staged(spark, path) as staging:
            writer.save(staging)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a row of coefficients. Fails if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
