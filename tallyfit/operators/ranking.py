"""Top-k, row numbering and ranking operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName
from tallyfit.operators.lookup import LookupTable
from tallyfit.operators.relational import get_shuffle_partitions
from tallyfit.sources.storage import checkpoint

SLICE_COLUMN = "_slice"
# Largest k for which a single task can merge a group's per-partition top-k rows without salting.
SMALL_K_THRESHOLD = 100


def top_k_rows(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, place: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. The window runs after the limit, over at most ``k`` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(place, F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    For a small ``k``, Spark prunes each partition before the shuffle, so skewed groups are not a problem.
    For a large ``k``, groups are first salted and pruned, with as many salt values as shuffle partitions.
    """

    def limit_per_key(input_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn(place, row_number).filter(F.col(place) <= k)

    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > min(SMALL_K_THRESHOLD, group_limit_threshold):
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id()), F.lit(get_shuffle_partitions(df))
        )
        df = limit_per_key(df.withColumn("_salt", salt), *group, "_salt").drop("_salt")
    return limit_per_key(df, *group)


def prune_top_k_candidates(
    df: DataFrame,
    group: str,
    measure: Column,
    k: int,
    upper_bound: Column | None = None,
) -> DataFrame:
    """Drop rows outside the top ``k`` by ``measure`` in each consecutive run of ``group``, keeping ties and nulls.

    Spark's own pruning sorts the whole partition and spills if it is large. This processes one Arrow batch at a
    time, and leaves little to sort when each group's rows are contiguous, as they are after an explode.

    If ``measure`` is only a lower bound, pass ``upper_bound``: a row is then dropped only if ``k`` others exceed that.
    """
    n_columns = len(df.columns)

    def build_candidate_mask(
        groups: pa.Array, values: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        is_run_start = np.ones(len(values), bool)
        if not pa.types.is_nested(groups.type):
            is_run_start[1:] = (
                pc.not_equal(groups[1:], groups[:-1])
                .fill_null(True)
                .to_numpy(zero_copy_only=False)
            )
        run_ids = np.cumsum(is_run_start) - 1
        run_starts = np.flatnonzero(is_run_start)
        kth_positions = run_starts + np.minimum(np.bincount(run_ids), max(k, 1)) - 1
        thresholds = values[np.lexsort((-values, run_ids))[kth_positions]]
        return ~(upper_bounds < thresholds[run_ids])

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            groups, *measures = batch.columns[n_columns:]
            bounds = [values.to_numpy(zero_copy_only=False) for values in measures]
            yield batch.select(range(n_columns)).filter(
                build_candidate_mask(groups, bounds[0], bounds[-1])
            )

    with_bounds = df.select(
        "*", F.col(group).alias("_group"), measure.cast("double").alias("_measure")
    )
    if upper_bound is not None:
        with_bounds = with_bounds.withColumn("_at_most", upper_bound.cast("double"))
    return with_bounds.mapInArrow(prune_batches, df.schema)


def first_row_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return top_per_group(df, group, order, 1, "_place").drop("_place")


def top_with_ties(
    df: DataFrame, measure: str, k: int, place: str = "place"
) -> DataFrame:
    """Return rows ranked in the top ``k`` by descending ``measure``. Tied rows share a rank and are all kept."""
    non_null = df.filter(F.col(measure).isNotNull())
    top_k = non_null.select(measure).orderBy(F.desc(measure)).limit(k)
    values = top_k.agg(F.sort_array(F.collect_list(measure), asc=False)).scalar()
    return non_null.withColumn(
        place, F.array_position(values, F.col(measure)).cast("int")
    ).filter(F.col(place) > 0)


def range_partition(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Split the rows into sorted range partitions of similar size, with the partition ID in ``SLICE_COLUMN``.

    The range boundaries are sampled, so checkpoint the result before reusing it.
    """
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def _range_partition_with_ids(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and checkpoint the rows, adding a ``_serial`` ID that is consecutive within each partition."""
    return checkpoint(
        range_partition(df, order).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], name: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Return the consecutively numbered rows and the row count. ``order`` should end in a unique key."""
    partitioned = _range_partition_with_ids(df, order)
    stats = (
        partitioned.groupBy(SLICE_COLUMN)
        .agg(F.count("*").alias("rows"), F.min("_serial").alias("first"))
        .collect()
    )
    stats.sort()
    starts = list(accumulate((partition.rows for partition in stats), initial=start))
    offsets = {
        partition[SLICE_COLUMN]: first_number - partition.first
        for partition, first_number in zip(stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number = F.col("_serial") + F.get(
        F.expr(f"array({offsets_sql})"), F.col(SLICE_COLUMN)
    )
    return (
        partitioned.withColumn(name, row_number).drop(SLICE_COLUMN, "_serial"),
        starts[-1] - start,
    )


def number_rows_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number each group's rows from 1. Range partitioning spreads large groups across multiple tasks."""
    partitioned = _range_partition_with_ids(df, [*group, *order])
    stats = partitioned.groupBy(SLICE_COLUMN, *group).agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group).orderBy(SLICE_COLUMN)
    )
    offsets = LookupTable(
        stats.withColumn("_shift", running_count - F.col("_last")),
        [SLICE_COLUMN, *group],
        "_rows",
    )
    numbered = offsets.attach(partitioned, "_shift").withColumn(
        name, F.col("_serial") + F.col("_shift")
    )
    return numbered.drop(SLICE_COLUMN, "_serial", "_shift")


def assign_row_id(
    df: DataFrame, order_by: Sequence[ColumnOrName] = (), name: str = "id"
) -> DataFrame:
    """Add a unique row ID that is safe to join on. IDs are consecutive from 0 only if ``order_by`` is given."""
    if order_by:
        return number_rows(df, order_by, name)[0]
    return checkpoint(df.withColumn(name, F.monotonically_increasing_id()))


def running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], **totals: str
) -> DataFrame:
    """For each ``name=column`` in ``totals``, add the column's cumulative sum per group, including the current row.

    Each range partition computes local sums and adds the group's total from preceding partitions. Only a partition's
    first group can have such an offset, so the broadcast has at most one row per partition.
    """
    partitioned = checkpoint(
        range_partition(df, [*group, *order]).withColumn(
            "_span", F.struct(SLICE_COLUMN, *group)
        )
    )
    subtotals = partitioned.groupBy("_span").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    preceding_window = (
        Window.partitionBy(*(f"_span.{name}" for name in group))
        .orderBy(f"_span.{SLICE_COLUMN}")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        "_span",
        F.count("*").over(preceding_window).alias("_earlier"),
        F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in totals)
        ).alias("_carried"),
    ).filter(F.col("_earlier") > 0)

    running_window = (
        Window.partitionBy("_span")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.coalesce(F.sum(column).over(running_window), F.lit(0))
        + F.coalesce(f"_carried.{name}", F.lit(0))
        for name, column in totals.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "_span", "left")
        .withColumns(sums)
        .select(*df.columns, *totals)
    )


def with_ranks(
    df: DataFrame, measure: str, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each ``name: group`` in ``scopes``, rank the rows by descending ``measure`` within their group.

    ``name`` is 1 plus the number of rows with a greater value, and ``<name>_cumulative`` sums the measure over rows
    with a greater or equal value. Only distinct values are sorted, so this scales to any number of ties.
    """
    group_columns = list(
        dict.fromkeys(name for group in scopes.values() for name in group)
    )
    keys = ["_scope", *(f"_in_{name}" for name in group_columns)]

    def build_scope_key(scope: str) -> list[Column]:
        """Return the scope name and group key columns. All scopes share these columns, so one sort covers them all."""
        values = [
            F.lit(scope),
            *(
                F.when(F.lit(name in scopes[scope]), F.col(name))
                for name in group_columns
            ),
        ]
        return [value.alias(key) for value, key in zip(values, keys)]

    exploded = df.select(
        F.inline(F.array(*(F.struct(*build_scope_key(scope)) for scope in scopes))),
        measure,
    )
    value_stats = exploded.groupBy(*keys, measure).agg(
        F.count("*").alias("_rows"), F.sum(measure).alias("_sum")
    )
    value_stats = running_totals(
        value_stats, keys, [F.desc(measure)], _rows_so_far="_rows", _sum_so_far="_sum"
    )
    rank_lookup = LookupTable(value_stats.drop("_sum"), [*keys, measure], "_rows")

    ranked = df
    for scope in scopes:
        rank = (F.col("_rows_so_far") - F.col("_rows") + 1).alias(scope)
        cumulative = F.col("_sum_so_far").alias(f"{scope}_cumulative")
        ranked = rank_lookup.attach(
            ranked.select("*", *build_scope_key(scope)), rank, cumulative
        ).drop(*keys)
    return ranked
