"""Feature preprocessing for numeric tables: scaling, vector assembly and validation."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructType

from tallyfit.functions.numeric import (
    finite_or_null,
    is_finite,
    seeded_uniform,
    min_max_scale_value,
)
from tallyfit.functions.vectors import dot, has_invalid_element
from tallyfit.operators.lookup import with_group_aggregates
from tallyfit.sources.storage import checkpoint_with_metrics

# Maps column name to (minimum, maximum). Both are None for a column without finite values.
Ranges = Mapping[str, tuple[float | None, float | None]]


def _range_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    return {
        f"{name}_{suffix}": agg_func(finite_or_null(name))
        for name in columns
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    }


def _bounds(ranges: Ranges, name: str) -> list[Column]:
    return [F.lit(bound).cast("double") for bound in ranges[name]]


def column_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Compute the minimum and maximum finite value of each column in a single aggregation."""
    if not columns:
        return {}
    stats = df.agg(
        *(expr.alias(name) for name, expr in _range_aggregates(columns).items())
    ).first()
    return {name: (stats[f"{name}_min"], stats[f"{name}_max"]) for name in columns}


def scaled_column(name: str, ranges: Ranges) -> Column:
    """Min-max scale a column using its entry in ``ranges``."""
    return min_max_scale_value(name, *_bounds(ranges, name))


def min_max_scale(
    df: DataFrame, columns: Sequence[str], ranges: Ranges | None = None
) -> DataFrame:
    """Scale ``columns`` to ``(x - min) / (max - min)``, computing ``ranges`` from ``df`` if not provided."""
    ranges = column_ranges(df, columns) if ranges is None else ranges
    return df.withColumns({name: scaled_column(name, ranges) for name in columns})


def min_max_scale_per_group(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Min-max scale ``columns`` using per-group ranges."""
    with_ranges = with_group_aggregates(df, [group_col], **_range_aggregates(columns))
    scaled = {
        name: min_max_scale_value(name, F.col(f"{name}_min"), F.col(f"{name}_max"))
        for name in columns
    }
    return with_ranges.withColumns(scaled).select(*df.columns)


def scaling_drift(df: DataFrame, group_col: str, ranges: Ranges) -> DataFrame:
    """Report the observed range, out-of-range count (``outside``) and ``max_shift`` per group and feature.

    ``max_shift`` is the largest difference between scaling a value by the group's range and by ``ranges``. Both
    scalings are linear, so the maximum occurs at a bound of the group's range and needs no second pass.
    """
    feature_structs = [
        F.struct(F.lit(name), F.col(name), *_bounds(ranges, name)).cast(
            "struct<feature: string, value: double, train_min: double, train_max: double>"
        )
        for name in ranges
    ]
    unpivoted = df.select(group_col, F.inline(F.array(*feature_structs))).filter(
        is_finite("value")
    )
    train_range = F.col("train_min"), F.col("train_max")
    drift = unpivoted.groupBy(group_col, "feature", "train_min", "train_max").agg(
        F.min("value").alias("own_min"),
        F.max("value").alias("own_max"),
        F.count_if(~F.col("value").between(*train_range)).alias("outside"),
    )
    group_range = F.col("own_min"), F.col("own_max")
    shifts = [
        F.abs(
            min_max_scale_value(x, *group_range) - min_max_scale_value(x, *train_range)
        )
        for x in group_range
    ]
    return drift.withColumn(
        "max_shift", F.when(train_range[0].isNotNull(), F.greatest(*shifts))
    )


def feature_array(df: DataFrame, column: str) -> Column:
    """A column of ML vectors or numeric arrays as ``array<double>``. Any other type is refused."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, VectorUDT):
        return F.when(F.col(column).isNotNull(), vector_to_array(F.col(column)))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.col(column).cast("array<double>")
    raise TypeError(
        f"Column {column} must hold vectors or numeric arrays, not {data_type.simpleString()}."
    )


def to_vector_struct(df: DataFrame, column: str) -> Column:
    """Convert a vector column to a struct of ``size``, ``indices`` (null for dense vectors) and ``values``.

    Accepts the same types as ``feature_array``, plus structs with these three fields. Sparse vectors stay sparse.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, (VectorUDT, StructType)):
        vector = (
            F.unwrap_udt(column) if isinstance(data_type, VectorUDT) else F.col(column)
        )
        size = vector["size"]
        indices = vector["indices"]
        values = vector["values"].cast("array<double>")
    else:
        size = F.lit(None)
        indices = F.lit(None)
        values = feature_array(df, column)
    size = F.coalesce(size.cast("int"), F.array_size(values))
    return F.struct(
        size.alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.alias("values"),
    )


def assemble_vector(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Concatenate scalar and vector columns into one ``array<double>`` column."""
    scalar_cols = {
        column
        for column in columns
        if isinstance(df.schema[column].dataType, NumericType)
    }
    if scalar_cols == set(columns):
        return df.withColumn(output_col, F.array(*columns).cast("array<double>"))
    arrays = [
        F.array(F.col(c).cast("double")) if c in scalar_cols else feature_array(df, c)
        for c in columns
    ]
    return df.withColumn(output_col, F.concat(*arrays))


def split_features_label(
    df: DataFrame, label: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, ``features`` and ``targets``. ``label`` defaults to the last column."""
    label = label or df.columns[-1]
    feature_cols = [name for name in df.columns if name != label and name not in keep]
    return assemble_vector(df, feature_cols).select(
        *keep, "features", F.col(label).cast("double").alias("targets")
    )


def feature_dimension(df: DataFrame, column: str) -> int:
    """Return the vector size from ML metadata, falling back to the most common size, or 0 if there are no vectors."""
    num_attrs = df.schema[column].metadata.get("ml_attr", {}).get("num_attrs")
    if num_attrs is not None:
        return num_attrs
    sizes = df.select(to_vector_struct(df, column)["size"].alias("width")).dropna()
    most_common = (
        sizes.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    )
    return most_common.width if most_common else 0


def audit_vectors(df: DataFrame, key: str, features: str, label: str) -> DataFrame:
    """Count rows, invalid feature vectors and invalid labels per ``vector_size`` (-1 for null vectors).

    ``is_first_size`` flags the size of the non-null vector with the smallest ``key``.
    """
    vector = feature_array(df, features)
    sizes = df.groupBy(
        F.coalesce(F.array_size(vector), F.lit(-1)).alias("vector_size")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(has_invalid_element(vector)).alias("bad_features"),
        F.count_if(~is_finite(label)).alias("bad_targets"),
        F.min(F.when(vector.isNotNull(), F.col(key))).alias("first_key"),
    )
    sizes, metrics = checkpoint_with_metrics(
        sizes, first_size=F.min_by("vector_size", "first_key")
    )
    return sizes.withColumn(
        "is_first_size", F.col("vector_size").eqNullSafe(metrics["first_size"])
    ).drop("first_key")


def generate_regression_data(
    keys: DataFrame, key: str, weights: Sequence[float], seed: int = 42
) -> DataFrame:
    """Generate deterministic uniform ``features`` and noise-free ``targets`` for each key.

    Pass ``spark.range(n)`` with the key ``id`` to generate a dataset of any size.
    """
    features = F.array(
        *(seeded_uniform(seed, key, F.lit(i)) for i in range(len(weights)))
    )
    return keys.select(key, features.alias("features")).withColumn(
        "targets", dot("features", weights)
    )
