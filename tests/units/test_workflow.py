"""Tests for model training and scoring with CSV files, from Python and the command line."""

from dataclasses import replace

import numpy as np
import pytest
from tallyfit.plans.inputs import CHARGES
from tallyfit.regression import DivergenceError
from tallyfit.regression.tabular import TabularModel, export_model_csv, import_model_csv
from tallyfit.regression.workflow import run_command
from tests.support import assert_rows

HEADER = ",".join(CHARGES.columns)

# A two-file model (weights, bias), five records spanning its scoring file's feature ranges, and their known predictions.
WEIGHTS = "11517.748832689835,-275.6528209108604,11904.40422708334,535.7843823458309,23957.87135773601"
BIAS = "-2034.2010501140644"
KNOWN_PREDICTIONS = {
    "37,1,22.705,3,0": 5853.44496096056,
    "64,1,36.96,2,1": 40770.80693528481,
    "28,0,17.29,0,0": 469.6573917750302,
    "18,1,53.13,0,0": 9594.550356058415,
    "61,0,29.07,0,1": 36603.03732747278,
}


def test_model_without_ranges_matches_known_predictions_when_scaled_per_file(
    spark, tmp_path
):
    (tmp_path / "weights.csv").write_text(WEIGHTS + "\n")
    (tmp_path / "bias.csv").write_text(BIAS + "\n")
    (tmp_path / "people.csv").write_text(
        "\n".join([HEADER, *(f"{feature_row},0" for feature_row in KNOWN_PREDICTIONS)])
    )
    args = (
        spark,
        "apply",
        CHARGES,
        str(tmp_path / "people.csv"),
        str(tmp_path),
        str(tmp_path / "out"),
    )
    with pytest.raises(ValueError, match="without its ranges"):
        run_command(*args)
    predictions_df = run_command(*args, scale_by="file")
    assert_rows(
        predictions_df.select("line_id", "prediction"),
        enumerate(KNOWN_PREDICTIONS.values(), 1),
        tolerance=1e-12,
    )


def test_model_csv_preserves_precision_and_is_never_overwritten(spark, tmp_path):
    model = TabularModel(
        ("a", "b,c"),
        (0.1 + 0.2, -1e-300),
        1 / 3,
        {"a": (None, None), "b,c": (2 / 3, 7.0)},
    )
    model_dir = str(tmp_path / "model")
    export_model_csv(spark, model, model_dir)
    assert import_model_csv(spark, model_dir, model.features) == model
    with pytest.raises(FileExistsError):
        export_model_csv(spark, model, model_dir)
    with pytest.raises(ValueError, match="2 weights for 1 features"):
        import_model_csv(spark, model_dir, ["a"])


@pytest.mark.parametrize("steps", [10, 1000], ids=["still finite", "overflowed"])
def test_model_is_not_saved_when_gradient_descent_diverges(
    spark, sample, tmp_path, steps
):
    unscaled_config = replace(CHARGES, scaled=(), steps=steps)
    input_path = f"{sample.folder}/insurance.parquet"
    with pytest.raises(DivergenceError):
        run_command(
            spark,
            "train",
            unscaled_config,
            input_path,
            str(tmp_path / "model"),
            str(tmp_path),
            key="row_id",
        )
    assert not (tmp_path / "model").exists()


def test_training_raises_on_empty_input(spark, empty, tmp_path):
    input_path = f"{empty.folder}/insurance.parquet"
    with pytest.raises(ValueError, match="No training row"):
        run_command(
            spark,
            "train",
            CHARGES,
            input_path,
            str(tmp_path / "model"),
            str(tmp_path),
            key="row_id",
        )
