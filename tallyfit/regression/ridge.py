"""Ridge regression on sparse vectors of any dimension.

Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights; the bias is not
regularised. The solver is conjugate gradient on the centred normal equations, with a Jacobi (diagonal)
preconditioner. The model is a table of ``(index, weight)``, with the bias at ``BIAS_INDEX``.

Every eigenvalue of the system is at least ``penalty``. The sum of squared differences between the training
predictions and those of the exact solution is therefore at most the squared residual norm divided by ``penalty``.
This bound provides the stopping criterion.
"""

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.vectors import explode_sparse_vector
from tallyfit.operators.batchwise import get_parent_indices
from tallyfit.operators.lookup import LookupTable
from tallyfit.operators.moments import sum_batches
from tallyfit.operators.relational import get_shuffle_partitions
from tallyfit.sources.storage import checkpoint_with_metrics

logger = logging.getLogger(__name__)

BIAS_INDEX = -1
# Up to this dimension the weights fit in a 16 MB broadcast. Weights at higher indices stay in a DataFrame.
MAX_BROADCAST_DIMENSION = 2_000_000
MAX_PASSES = 1000


def fit_ridge(
    vectors_df: DataFrame,
    key: str,
    label: str,
    penalty: float = 1.0,
    tolerance: float = 0.01,
    max_broadcast_dimension: int = MAX_BROADCAST_DIMENSION,
) -> DataFrame:
    """Fit a ridge regression on sparse vectors stored in ``indices`` and ``values`` columns.

    Stops once the training predictions are guaranteed to be within ``tolerance`` (RMS) of the exact solution's.
    ``vectors_df`` is read in every pass, so it should be materialised, and its most frequent features should have
    the lowest indices. Indices missing from the result have weight 0.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive.")
    row_count, mean_label = vectors_df.agg(
        F.count("*"), F.coalesce(F.avg(label), F.lit(0.0))
    ).first()
    entries_df = vectors_df.select(
        key, label, explode_sparse_vector("indices", "values")
    )
    value = F.col("value")
    mean = F.sum("value") / max(row_count, 1)
    equations_df, metrics = checkpoint_with_metrics(
        entries_df.groupBy("index").agg(
            F.count("*").alias("uses"),
            mean.alias("mean"),
            (F.sum(value * value) - row_count * mean * mean + penalty).alias(
                "diagonal"
            ),
            F.sum(value * (F.col(label) - mean_label)).alias("residual"),
        ),
        dimension=F.coalesce(F.max("index") + 1, F.lit(0)),
    )
    stop_threshold = row_count * tolerance**2 * penalty
    if metrics["dimension"] <= max_broadcast_dimension:
        weights_df = _solve_by_broadcast(
            vectors_df, equations_df, metrics["dimension"], penalty, stop_threshold
        )
    else:
        weights_df = _solve_by_joins(
            vectors_df,
            key,
            equations_df,
            max_broadcast_dimension,
            penalty,
            stop_threshold,
        )
    bias = mean_label - F.coalesce(F.sum(F.col("mean") * F.col("weight")), F.lit(0.0))
    return weights_df.select("index", "weight").union(
        weights_df.agg(F.lit(BIAS_INDEX), bias)
    )


def predict_sparse(
    vectors_df: DataFrame, key_cols: Sequence[str], model: DataFrame, uses: str
) -> DataFrame:
    """Score sparse vectors, returning ``key_cols`` and ``prediction``.

    ``key_cols`` must uniquely identify a vector. ``uses`` names the model column that holds the approximate
    number of vectors containing each index.
    """
    bias_index = F.lit(BIAS_INDEX).cast("long")
    entries_with_bias = explode_sparse_vector(
        F.array_append("indices", bias_index), F.array_append("values", 1.0)
    )
    weighted_df = LookupTable(model, ["index"], uses).attach(
        vectors_df.select(*key_cols, entries_with_bias), "weight"
    )
    return weighted_df.groupBy(*key_cols).agg(
        F.sum(F.col("value") * F.col("weight")).alias("prediction")
    )


def _solve_by_broadcast(
    vectors_df: DataFrame,
    equations_df: DataFrame,
    dimension: int,
    penalty: float,
    stop_threshold: float,
) -> DataFrame:
    """Run conjugate gradient with the solver state on the driver.

    Each pass broadcasts the search direction and shuffles one value per task and index.
    """
    table = equations_df.toArrow()
    indices = table["index"].to_numpy()
    mean = np.zeros(dimension)
    residual = np.zeros(dimension)
    diagonal = np.ones(dimension)
    mean[indices], residual[indices], diagonal[indices] = (
        table["mean"],
        table["residual"],
        table["diagonal"],
    )

    weights = np.zeros(dimension)
    direction = np.zeros(dimension)
    previous_rho = math.inf
    for _ in _iterate_passes():
        if residual @ residual <= stop_threshold:
            break
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / previous_rho * direction
        matvec = (
            _gram_product(vectors_df, direction, mean @ direction) + penalty * direction
        )
        step_size = rho / (direction @ matvec)
        previous_rho = rho
        weights = weights + step_size * direction
        residual = residual - step_size * matvec
    solution = table.select(["index", "mean"]).append_column(
        "weight", pa.array(weights[indices])
    )
    return vectors_df.sparkSession.createDataFrame(solution)


def _gram_product(
    vectors_df: DataFrame, direction: np.ndarray, offset: float
) -> np.ndarray:
    """Compute ``X.T @ (X @ direction - offset)``, where the rows of ``X`` are the sparse vectors."""
    direction_broadcast = vectors_df.sparkSession.sparkContext.broadcast(direction)

    def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        indices, values = (column.flatten().to_numpy() for column in batch.columns)
        row_indices = get_parent_indices(batch["indices"])
        dot_products = (
            np.bincount(row_indices, values * direction_broadcast.value[indices])
            - offset
        )
        np.add.at(total, indices, values * dot_products[row_indices])

    product = sum_batches(
        vectors_df.select("indices", "values"), len(direction), accumulate_batch
    )
    direction_broadcast.unpersist()
    return product


def _solve_by_joins(
    vectors_df: DataFrame,
    key: str,
    equations_df: DataFrame,
    broadcast_dim: int,
    penalty: float,
    stop_threshold: float,
) -> DataFrame:
    """Run conjugate gradient with each solver vector stored as a column of one DataFrame.

    The input rows are repartitioned once and cached to avoid shuffling them in every pass.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / F.col("diagonal")
    partitioned_df = (
        vectors_df.select(key, "indices", "values")
        .repartition(get_shuffle_partitions(vectors_df), key)
        .sortWithinPartitions(key)
    )

    state_df = equations_df.withColumns({"weight": F.lit(0.0), "direction": F.lit(0.0)})
    previous_rho = math.inf
    partitioned_df.persist()
    try:
        for _ in _iterate_passes():
            residual_norm_sq, rho = state_df.agg(
                F.sum(residual * residual), F.sum(residual * preconditioned)
            ).first()
            if residual_norm_sq <= stop_threshold:
                return state_df
            direction_df = state_df.withColumn(
                "direction", preconditioned + rho / previous_rho * direction
            )
            direction_lookup = LookupTable(
                direction_df, ["index"], "uses", offset=F.sum(F.col("mean") * direction)
            )
            gram_product_df = _gram_product_table(
                partitioned_df, key, direction_lookup, broadcast_dim
            )
            matvec = F.coalesce("pull", F.lit(0.0)) + penalty * direction
            matvec_df, metrics = checkpoint_with_metrics(
                direction_lookup.table.join(
                    gram_product_df, "index", "left"
                ).withColumn("pull", matvec),
                curvature=F.sum(direction * F.col("pull")),
            )
            step_size, previous_rho = rho / metrics["curvature"], rho
            updates = {
                "weight": F.col("weight") + step_size * direction,
                "residual": residual - step_size * F.col("pull"),
            }
            state_df = matvec_df.withColumns(updates).drop("pull")
    finally:
        partitioned_df.unpersist()


def _gram_product_table(
    vectors_df: DataFrame, key: str, direction_lookup: LookupTable, broadcast_dim: int
) -> DataFrame:
    """Compute the same product as ``_gram_product``, as a DataFrame of ``index`` and ``pull``.

    Entries with an index below ``broadcast_dim`` are multiplied within each row using a broadcast of the direction.
    Only the entries of rarer features and their per-row sums are shuffled.
    """
    is_common = F.col("index") < broadcast_dim
    common_table = (
        direction_lookup.table.filter(is_common).select("index", "direction").toArrow()
    )
    common_direction = np.zeros(broadcast_dim)
    common_direction[common_table["index"].to_numpy()] = common_table["direction"]
    direction_broadcast = vectors_df.sparkSession.sparkContext.broadcast(
        common_direction
    )
    offset = direction_lookup.measures["offset"]

    rare_entries_df = direction_lookup.attach(
        vectors_df.select(key, explode_sparse_vector("indices", "values")).filter(
            ~is_common
        ),
        "direction",
    )
    rare_sums_df = rare_entries_df.groupBy(key).agg(
        F.sum(F.col("value") * F.col("direction")).alias("rare_sum")
    )

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(broadcast_dim)
        for batch in batches:
            row_indices = get_parent_indices(batch["indices"])
            indices = batch["indices"].flatten().to_numpy().astype(np.int64)
            values = batch["values"].flatten().to_numpy()
            common_mask = indices < broadcast_dim
            dot_products = np.bincount(
                row_indices[common_mask],
                values[common_mask] * direction_broadcast.value[indices[common_mask]],
                len(batch),
            )
            contributions = (
                values
                * (dot_products + batch["rare_sum"].fill_null(0).to_numpy() - offset)[
                    row_indices
                ]
            )
            np.add.at(total, indices[common_mask], contributions[common_mask])
            yield pa.record_batch(
                {"index": indices[~common_mask], "pull": contributions[~common_mask]}
            )
        yield pa.record_batch(
            {"index": np.flatnonzero(total), "pull": total[total != 0]}
        )

    partials_df = vectors_df.join(rare_sums_df.hint("merge"), key, "left").mapInArrow(
        compute_partial_products, "index bigint, pull double"
    )
    return partials_df.groupBy("index").agg(F.sum("pull").alias("pull"))


def _iterate_passes() -> Iterator[int]:
    for completed_passes in range(MAX_PASSES):
        logger.debug("The ridge fit has made %d passes.", completed_passes)
        yield completed_passes
    raise RuntimeError(f"The ridge fit did not converge in {MAX_PASSES} passes.")
