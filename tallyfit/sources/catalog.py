"""Helpers for creating, loading and reading catalog tables."""

import hashlib
import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyfit.sources.batches import BatchFolder


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def create_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create a database at ``location`` if needed and return its name, derived from the location by default."""
    name = name or f"tallyfit_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(location)}"
    )
    return name


def create_table(
    spark: SparkSession, name: str, schema: str, exist_ok: bool = False
) -> None:
    """Create an empty Parquet table. ``name`` may be qualified by its database."""
    spark.sql(
        f"CREATE TABLE {'IF NOT EXISTS ' if exist_ok else ''}{_quote_identifier(name)} ({schema}) USING parquet"
    )


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in a database, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def scan_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """Read a table, optionally with an alias for self-joins."""
    df = spark.table(name)
    return df.alias(alias) if alias else df


def load_append(df: DataFrame, table: str) -> None:
    """Append rows to a table, matching columns by name."""
    df.select(*df.sparkSession.table(table).columns).write.insertInto(table)


def load_overwrite(df: DataFrame, table: str) -> None:
    """Atomically overwrite a table created by ``create_table``, matching columns by name.

    Writes to a new folder under the database location, then updates the table location. Unlike ``INSERT OVERWRITE``,
    which truncates the table first, this preserves existing data on failure and does not affect concurrent readers.
    """
    spark = df.sparkSession
    meta = json.loads(
        spark.sql(
            f"DESCRIBE TABLE EXTENDED {_quote_identifier(table)} AS JSON"
        ).first()[0]
    )
    if (
        meta.get("provider", "").lower() != "parquet"
        or meta.get("partition_columns")
        or meta.get("bucket_columns")
    ):
        raise ValueError(
            f"{table} is not a plain Parquet table, so it cannot be replaced in one step."
        )
    schema = spark.table(table).schema
    database_folder = unquote(
        spark.catalog.getDatabase(meta["schema_name"]).locationUri
    )
    folder = f"{database_folder}/{meta['table_name']}-{uuid.uuid4().hex}"
    df.select(*schema.names).to(schema).write.parquet(folder)
    spark.sql(
        f"ALTER TABLE {_quote_identifier(table)} SET LOCATION {_quote_literal(folder)}"
    )


class AppendOnceTable:
    """A catalog table with one partition per batch.

    Each batch is written to ``folder`` and then registered as a partition. Both steps are idempotent,
    so a load that fails at any point can be retried without duplicating rows.
    """

    def __init__(self, spark: SparkSession, name: str, schema: str, folder: str):
        self.spark = spark
        self.name = name
        self.batches = BatchFolder(spark, folder, schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({schema}, load_name string) "
            "USING parquet PARTITIONED BY (load_name)"
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it is already loaded."""
        self.batches.write(batch_id, df)
        self._attach(self.batches.path(batch_id))

    def append_batches(self, df: DataFrame, batch_col: str) -> None:
        """Append the new batches of ``df`` one at a time. Raises if a committed batch's row count has changed."""
        self.batches.require_unchanged(df, batch_col)
        for batch_id in self.batches.numbers():
            self._attach(self.batches.path(batch_id))
        for batch_id in self.batches.write_each(df, batch_col):
            self._attach(self.batches.path(batch_id))

    def scan(self) -> DataFrame:
        """Read all loaded rows, without the partition column."""
        return scan_table(self.spark, self.name).drop("load_name")

    def _attach(self, path: str) -> None:
        load_name = path.rpartition("/")[2]
        self.spark.sql(
            f"ALTER TABLE {_quote_identifier(self.name)} ADD IF NOT EXISTS "
            f"PARTITION (load_name = {_quote_literal(load_name)}) LOCATION {_quote_literal(path)}"
        )
