"""Test that randomized jobs sample uniformly and give the same results regardless of partitioning."""

import math

import numpy as np

from tallyfit.operators.features import generate_regression_data
from tallyfit.operators.splits import shuffled_split
from tallyfit.plans import charges_data, vector_models
from tallyfit.sources.tables import read_table
from tests.support import assert_rows


def test_shuffled_split(spark, tables):
    rows = sorted(charges_data.shuffled_split(spark, tables.folder).collect())
    assert [(row.row_id,) for row in rows] == tables.rows(
        "SELECT row_id FROM insurance ORDER BY 1"
    )
    validation_mask = np.array([row.split == "validation" for row in rows])
    assert validation_mask.sum() == len(rows) // 5
    for decile in np.array_split(validation_mask, 10):
        assert abs(decile.sum() - len(decile) / 5) <= 2 * math.sqrt(len(decile)) + 1

    repartitioned_df = (
        read_table(spark, tables.folder, "insurance")
        .repartition(5, "age")
        .select("row_id")
    )
    assert_rows(shuffled_split(repartitioned_df, "row_id"), rows)


def test_synthetic_regression_table(spark, tables):
    rows = sorted(
        vector_models.synthetic_regression_table(spark, tables.folder).collect()
    )
    assert [(row.point_id,) for row in rows] == tables.rows(
        "SELECT point_id FROM labelled_points ORDER BY 1"
    )
    repartitioned_df = read_table(spark, tables.folder, "labelled_points").repartition(
        5, "targets"
    )
    assert_rows(
        generate_regression_data(repartitioned_df, "point_id", (1.5, 0.3, -0.7)),
        rows,
        tolerance=0,
    )
    if len(rows) > 2:
        features = np.array([row.features for row in rows])
        sqrt_n = math.sqrt(len(rows))
        assert ((0 <= features) & (features < 1)).all()
        assert np.allclose(
            [row.targets for row in rows],
            features @ [1.5, 0.3, -0.7],
            rtol=0,
            atol=1e-12,
        )
        assert np.abs(features.mean(axis=0) - 1 / 2).max() <= 1.5 / sqrt_n
        assert np.abs(features.var(axis=0) - 1 / 12).max() <= 0.5 / sqrt_n
        assert np.abs(np.corrcoef(features.T) - np.eye(3)).max() <= 5 / sqrt_n
