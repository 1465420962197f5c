"""Projections, filters and aggregations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName, as_column


def project(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select each column or expression in ``columns``, aliased to its key."""
    return df.select(*(as_column(expr).alias(name) for name, expr in columns.items()))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown through a projection inlines the expression into the filter, once per reference.
    Spark cannot push the filter below a generator, so a single-element explode ensures one evaluation.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Spark cannot split a Parquet row group, so such a scan may leave most cores idle. Other scans are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism, key) if is_small else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def drop_empty_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every column, or every column of ``subset``, is null."""
    return df.na.drop("all", subset=subset)


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``."""
    return df.filter(F.col(column).isin(list(values)))


def filter_nonempty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is null or the empty string. Whitespace-only values are kept."""
    return df.filter(F.col(column) != "")


def fill_nulls(
    df: DataFrame, value: float = 0.0, exclude: Sequence[str] = ()
) -> DataFrame:
    """Replace nulls with ``value`` in all numeric columns except those in ``exclude``."""
    return df.na.fill(
        value,
        [f"`{name.replace('`', '``')}`" for name in df.columns if name not in exclude],
    )


def global_max(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the maximum of ``column``, ignoring nulls."""
    return df.agg(F.max(column).alias(column))


def rows_with_max(df: DataFrame, measure: str) -> DataFrame:
    """Return all rows with the maximum ``measure``. Input rows are not shuffled, regardless of the number of ties."""
    return df.filter(F.col(measure) == global_max(df, measure).scalar())


def group_summary(
    df: DataFrame, group: str, item: str, measures: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``item_count`` and the sum of each measure's per-item maximum for each group."""
    item_stats = df.groupBy(group, item).agg(
        F.count("*").alias("row_count"), *(F.max(name).alias(name) for name in measures)
    )
    return item_stats.groupBy(group).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("item_count"),
        *(F.sum(name).alias(name) for name in measures),
    )


def head_rows(
    df: DataFrame, n: int, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def tail_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the last ``n`` rows in ascending order of the ``order_by`` columns."""
    return head_rows(df, n, [F.desc(name) for name in order_by]).orderBy(*order_by)
