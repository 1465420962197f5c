"""Test helpers for comparing results and querying input tables with DuckDB."""

import json
import math
from importlib import import_module
from importlib.util import find_spec

import duckdb
import numpy as np

from tallyfit.sources.tables import SCHEMAS, table_path
from tests import brute_force


class Tables:
    """A folder of input tables, each registered as a DuckDB view."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.read_parquet(table_path(self.folder, name)).create_view(name)

    def rows(self, sql):
        return self.database.sql(sql).fetchall()

    def matrix(self, sql, width):
        """Run a query that selects one list column and return a float matrix, with nulls as NaN."""
        return np.array([row for (row,) in self.rows(sql)], dtype=float).reshape(
            -1, width
        )


def get_reference_sql(job):
    """Return the reference SQL for a job, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _nulled(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return [_nulled(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has exactly the expected rows, in any order. An expected NaN or infinity is treated as null."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(_nulled, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, tables, sql):
    """Assert that ``df`` has the same columns and rows as the query result."""
    expected = tables.database.sql(sql)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def assert_saved_model_fits(folder, coefficients, data, train_mask, predictions):
    """A job's saved coefficients give its predictions, and its ``validation.json`` holds their held-out R²."""
    coefficients = np.array(coefficients, dtype=float)
    assert np.allclose(brute_force.inputs(data) @ coefficients, predictions)
    expected_r2 = _nulled(float(brute_force.r2(data[~train_mask], coefficients)))
    assert _is_close(
        json.loads((folder / "validation.json").read_text())["r2"], expected_r2, 1e-6
    )


def physical_plan(df):
    """Return the physical plan as a string. Until ``df`` is executed, this is the initial plan."""
    return df._jdf.queryExecution().executedPlan().toString()
