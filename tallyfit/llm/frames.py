"""Column and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.llm.arrays import BATCH_BYTES, split_batch_by_size, get_lengths
from tallyfit.operators.lookup import LookupTable
from tallyfit.sources.storage import new_folder
from tallyfit.sources.tables import write_table

# Word delimiters other than the space character.
NON_SPACE_WHITESPACE = "\t\n\x0b\x0c\r"
# Large enough to broadcast every key that accounts for at least 1 in 100,000 rows.
HOT_KEY_BYTES = 8 * 2**20


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words. Splitting on a single literal character is several times faster than on a regex."""
    for whitespace in NON_SPACE_WHITESPACE:
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def row_join_key(key: str, text: str) -> Column:
    """Build a compact join key that uses the text hash to distinguish rows whose ``key`` is null or duplicated."""
    return F.struct(
        quoted_col(key).alias("key"), F.xxhash64(quoted_col(text)).alias("text_hash")
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in shared storage, so that it survives executor loss."""
    return write_table(df, new_folder(df.sparkSession, label))


def lookup(stats_df: DataFrame, key: str, frequency_col: str) -> LookupTable:
    """Build a lookup table of per-key statistics to join to a corpus.

    The table grows with the corpus, so the broadcast is limited to roughly its hot keys.
    """
    return LookupTable(stats_df, [key], frequency_col, limit=HOT_KEY_BYTES)


def map_batches(
    df: DataFrame,
    value: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Iterable[str],
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to Arrow batches, returning the ``keep`` columns followed by the ``schema`` columns.

    ``batch_fn`` receives ``value`` for a batch of rows, about ``batch_size`` bytes or list elements in total, and
    returns one array per column of ``schema``. These columns replace any ``keep`` columns of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    keep_cols = [
        name for name in keep if name.lower() not in map(str.lower, added_schema.names)
    ]
    input_df = df.select(
        *(quoted_col(name).alias(f"_{i}") for i, name in enumerate(keep_cols)),
        value.alias("value"),
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    arrow_types = to_arrow_schema(added_schema).types

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(
                batch, get_lengths(batch["value"]), batch_size
            ):
                outputs = [
                    pa.array(array, dtype)
                    for array, dtype in zip(
                        batch_fn(chunk["value"]), arrow_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [*chunk.columns[:-1], *outputs], names=output_schema.names
                )
        # The Python worker is reused across tasks, and would otherwise retain memory that the JVM needs.
        pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_partition, output_schema).toDF(
        *keep_cols, *added_schema.names
    )
